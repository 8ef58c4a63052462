"""What spreads from party to party along shipments: recalled goods, and goods that come back.

Every party keeps the smallest label that has reached it, until a round brings
nothing new.  In ``spread`` only parties whose label just changed pass it on.
Rounds are written to the shared folder, in ``trade_cycles`` several at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.functions.text import blank_if_null
from shipflow.functions.timestamps import wallclock_seconds
from shipflow.session import written

#: Rounds of labels between two writes.
ROUNDS_AT_ONCE = 4


def spread(start: DataFrame, links: DataFrame, passed: Column) -> DataFrame:
    """(id, label): the smallest label that reaches each id from ``start`` (id, label).

    ``passed`` is what a link (src, trg, ...) makes of its sender's ``label``,
    null if it passes nothing on.  It must never turn a larger label into a
    smaller one than it makes of a smaller label.
    """
    state = written(start.groupBy("id").agg(F.min("label").alias("label")).withColumn("fresh", F.lit(True)), "spread")
    while not state.filter("fresh").isEmpty():
        news = state.filter("fresh").join(links, F.col("id") == F.col("src")).select(F.col("trg").alias("id"), passed.alias("label"))
        known = state.select("id", "label", F.col("label").alias("before"))
        state = written(
            known.unionByName(news.filter("label is not null"), allowMissingColumns=True)
            .groupBy("id").agg(F.min("label").alias("label"), F.min("before").alias("before"))
            .select("id", "label", (F.col("before").isNull() | (F.col("label") < F.col("before"))).alias("fresh")), "spread")
    return state.select("id", "label")


def recall_trace(log: DataFrame, goods: str, sent_before: str) -> DataFrame:
    """(id, reached_at, via_transc_id, direct): parties that recalled goods can have reached.

    Recalled are shipments sent before the date ``sent_before`` whose item text
    contains ``goods`` in any case.  Every later shipment of a party that has
    such goods may pass them on; it must leave after they arrived.
    ``reached_at`` is the earliest arrival and ``via_transc_id`` the smallest
    shipment that brings goods then.  Shipments without two readable times, or
    delivered before they were sent, do not count.
    """
    sent, arrived = wallclock_seconds("ship_timestamp"), wallclock_seconds("deliver_timestamp")
    recalled = F.col("ship_timestamp") < sent_before
    shipments = written(
        log.filter(sent <= arrived).select(
            blank_if_null("src_id").alias("src"), blank_if_null("trg_id").alias("trg"), sent.alias("sent"),
            F.struct(arrived.alias("at"), F.col("transc_id").alias("via")).alias("arrival"),
            (recalled & F.contains(F.lower(blank_if_null("item_info")), F.lit(goods.lower()))).alias("recalled")), "shipments")
    direct = shipments.filter("recalled").select(F.col("trg").alias("id"), F.col("arrival").alias("label"))
    reached = spread(direct, shipments.select("src", "trg", "sent", "arrival"),
                     F.when(F.col("sent") > F.col("label.at"), F.col("arrival")))
    return reached.join(direct.select("id").distinct().withColumn("direct", F.lit(True)), "id", "left").select(
        "id", F.timestamp_seconds("label.at").alias("reached_at"), F.col("label.via").alias("via_transc_id"),
        F.coalesce("direct", F.lit(False)).alias("direct"))


def _without_ends(links: DataFrame, steps: int = 2) -> DataFrame:
    """``links`` without most of those that cannot be on a cycle because they start or end a chain.

    It stops once a pass finds few of them, so a long chain does not cost a pass for each link.
    """
    n, before = links.count(), None
    while before is None or n < 0.8 * before:
        for _ in range(steps):
            senders = links.select(F.col("src").alias("trg")).distinct()
            links = links.join(senders, "trg", "left_semi")
        receivers = links.select(F.col("trg").alias("src")).distinct()
        links = written(links.join(receivers, "src", "left_semi"), "links")
        n, before = links.count(), n
    return links


def _least_ends(links: DataFrame) -> DataFrame:
    """(id, first, last): the smallest ids that lead to each party, and that it leads to, itself included.

    Both are found in the same rounds: ``back`` tells in which direction a label goes.
    """
    ways = F.array(*[F.struct(F.lit(back).alias("back"), F.col(a).alias("id"), F.col(b).alias("next"))
                     for back, a, b in [(False, "src", "trg"), (True, "trg", "src"), (False, "src", "src"),
                                        (True, "src", "src"), (False, "trg", "trg"), (True, "trg", "trg")]])
    steps = written(links.select(F.inline(ways)).distinct(), "steps")
    labels = steps.filter("id = next").select("back", "id", F.col("id").alias("label"))
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            labels = steps.join(labels.select("back", "id", "label"), ["back", "id"]).groupBy("back", F.col("next").alias("id")).agg(
                F.min("label").alias("label"), F.min(F.when(F.col("id") == F.col("next"), F.col("label"))).alias("before"))
        labels = written(labels, "labels")
        if labels.filter("label < before").isEmpty():
            return labels.groupBy("id").agg(F.min(F.when(~F.col("back"), F.col("label"))).alias("first"),
                                            F.min(F.when(F.col("back"), F.col("label"))).alias("last"))


def trade_cycles(log: DataFrame) -> DataFrame:
    """(id, cycle, parties): groups of two or more parties whose goods can come back to them.

    These are the strongly connected components of the links.  Every party
    takes the smallest id that leads to it and the smallest that it leads to.
    If they are the same, the party is in that id's group.  Parties of one group
    agree in both, so only links between parties that agree are looked at again.
    ``cycle`` is the smallest id of the group.
    """
    src, trg = blank_if_null("src_id"), blank_if_null("trg_id")
    links = _without_ends(written(log.select(src.alias("src"), trg.alias("trg")).filter("src <> trg").distinct(), "links"))
    groups = links.select(F.col("src").alias("id"), F.col("src").alias("label")).filter(F.lit(False))
    while not links.isEmpty():
        ends = written(_least_ends(links), "ends")
        groups = groups.unionByName(ends.filter("first = last").select("id", F.col("first").alias("label")))
        open_ends = ends.filter("first <> last")
        end = lambda side: open_ends.select(F.col("id").alias(side), "first", "last")
        links = written(links.join(end("src"), "src").join(end("trg"), ["trg", "first", "last"]).select("src", "trg"), "links")
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("parties")).filter("parties > 1")
    return groups.join(sizes, "label").select("id", F.col("label").alias("cycle"), "parties")
