"""Alerts for shipments that are not delivered in time, raised while events arrive.

Shipments on the road are kept in keyed state, in groups by a hash of their id,
each with a timer on event time for its next due shipment.  A delivery removes
the entry; otherwise the timer raises the alert as soon as any later event has
arrived.  State and progress are in the query's
checkpoint and alerts go to a file sink that commits with it, so a stop, a
crash or a replay neither loses nor repeats one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shipflow.functions.text import blank_if_null
from shipflow.functions.timestamps import wallclock_seconds

#: A shipment's events: kind is 'sent' or 'delivered', and the times are UTC.
EVENTS_SCHEMA = "transc_id string, src_id string, trg_id string, business string, kind string, at timestamp"
ALERTS_SCHEMA = "transc_id string, src_id string, trg_id string, due_at timestamp"
_COLUMNS = ["transc_id", "src_id", "trg_id", "due"]
_FOUND = "transc_id string, src_id string, trg_id string, due bigint"
_STATE = "transc_id array<string>, src_id array<string>, trg_id array<string>, due array<bigint>"
#: Groups of shipments that are followed together; a call per shipment would cost far more than its events.
GROUPS = 1024


def allowances(shipments: DataFrame, before: str) -> DataFrame:
    """(business, allowed): twice the mean transit time of each line of business, in seconds of whole hours.

    Only deliveries earlier than ``before`` count ('yyyy-MM-dd HH:mm:ss').
    """
    sent, arrived = wallclock_seconds("ship_timestamp"), wallclock_seconds("deliver_timestamp")
    known = shipments.select(blank_if_null("src_main_business").alias("business"), sent.alias("sent"), arrived.alias("arrived")).filter(
        (F.col("arrived") >= F.col("sent")) & (F.col("arrived") < wallclock_seconds(F.lit(before))))
    total = known.groupBy("business").agg(F.sum(F.col("arrived") - F.col("sent")).alias("s"), F.count(F.lit(1)).alias("n"))
    # Whole numbers throughout, so that a mean of exactly some hours is not rounded up.
    return total.select("business", (F.expr("(2 * s + 3600 * n - 1) div (3600 * n)") * 3600).alias("allowed"))


def _watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Follow the shipments of one group: its state lists those on the road and when they are due, in seconds.

    A group has few events in a batch: plain Python takes less time for them than steps on whole columns.
    """
    road = {shipment[0]: shipment for shipment in zip(*state.get, strict=True)} if state.exists else {}
    found, delivered = [], {}
    if not state.hasTimedOut:
        for events in frames:
            shipments = zip(*(events[c].tolist() for c in _COLUMNS), strict=True)
            for shipment, is_delivery in zip(shipments, events["delivered"].tolist(), strict=True):
                transc_id, *_, due = shipment
                if is_delivery:
                    delivered[transc_id] = min(due, delivered.get(transc_id, due))
                else:
                    road.setdefault(transc_id, shipment)
        arrived = [(road.pop(transc_id), at) for transc_id, at in delivered.items() if transc_id in road]
        found = [shipment for shipment, at in arrived if at > shipment[-1]]
    watermark = state.getCurrentWatermarkMs()
    found += [shipment for shipment in road.values() if shipment[-1] * 1000 < watermark]
    waiting = [shipment for shipment in road.values() if shipment[-1] * 1000 >= watermark]
    if waiting:
        state.update(tuple(map(list, zip(*waiting, strict=True))))
        state.setTimeoutTimestamp(min(shipment[-1] for shipment in waiting) * 1000)
    elif state.exists:
        state.remove()
    if found:
        yield pd.DataFrame(found, columns=_COLUMNS)


def overdue(events: DataFrame, allowed: DataFrame) -> DataFrame:
    """Stream of (transc_id, src_id, trg_id, due_at) from a stream of events that arrive in order of time.

    A shipment is overdue when an event later than ``due_at`` has arrived and
    none has told of its delivery by then.  Of events at the same time, 'sent'
    must not come after 'delivered'.  ``allowed`` comes from ``allowances``; a
    line of business that it lacks has no alerts.
    """
    # Events of the latest time seen may go on arriving; all times are whole seconds.
    timed = events.withWatermark("at", "1 millisecond").join(allowed, "business")
    group = F.pmod(F.xxhash64("transc_id"), F.lit(GROUPS)).alias("shipments")
    delivered = F.col("kind").eqNullSafe("delivered")
    # A delivery is given with its own time as ``due``.
    due = F.unix_seconds("at") + F.when(delivered, 0).otherwise(F.col("allowed"))
    found = (timed.select(group, "transc_id", "src_id", "trg_id", "at", due.alias("due"), delivered.alias("delivered"))
             .groupBy("shipments")
             .applyInPandasWithState(_watch, _FOUND, _STATE, "append", GroupStateTimeout.EventTimeTimeout))
    return found.select("transc_id", "src_id", "trg_id", F.timestamp_seconds("due").alias("due_at"))


def start_overdue_alerts(events: DataFrame, allowed: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Write alerts below ``out_path`` as they are raised; started again with the same folders, it goes on."""
    writer = (overdue(events, allowed).writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).queryName("overdue_shipments"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def raised_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """Alerts raised so far."""
    return spark.read.schema(ALERTS_SCHEMA).parquet(out_path)
