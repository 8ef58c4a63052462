"""Estimate transit times of shipments from those already delivered.

The logarithm of a transit time is the mean of its route plus an effect of the
sender's business and of leaving on a weekend.  A route without deliveries
falls back to the effects of its two cities.  The model is three small tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.functions.text import blank_if_null
from shipflow.functions.timestamps import wallclock_seconds

#: Deliveries that a fallback weighs as much as a table's own mean.
PRIOR = 2.0


@dataclass(frozen=True)
class DeliveryModel:
    """Mean log hours, and deviations from it per sender city, receiver city, route and kind of shipment."""

    mean: float
    senders: DataFrame
    receivers: DataFrame
    routes: DataFrame
    kinds: DataFrame

    def write(self, path: str) -> None:
        """Store the model's tables under ``path``, which must be new."""
        self.senders.sparkSession.range(1).select(F.lit(self.mean).alias("mean")).write.parquet(f"{path}/mean")
        for name in ("senders", "receivers", "routes", "kinds"):
            getattr(self, name).write.parquet(f"{path}/{name}")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> DeliveryModel:
        """A model stored by ``write``."""
        tables = [spark.read.parquet(f"{path}/{name}") for name in ("senders", "receivers", "routes", "kinds")]
        return cls(spark.read.parquet(f"{path}/mean").first()[0], *tables)


def shipments(log: DataFrame) -> DataFrame:
    """One row per transaction: its cities, business, weekend flag, ship and delivery seconds, and hours."""
    sent, arrived = wallclock_seconds("ship_timestamp"), wallclock_seconds("deliver_timestamp")
    rows = log.select(
        "transc_id", blank_if_null("src_area_city").alias("src_city"), blank_if_null("trg_area_city").alias("trg_city"),
        blank_if_null("src_main_business").alias("business"), sent.alias("sent"), arrived.alias("arrived"))
    # 1970-01-01 was a Thursday.
    weekday = F.pmod(F.floor(F.col("sent") / 86400) + 3, F.lit(7))
    hours = F.when(F.col("arrived") >= F.col("sent"), (F.col("arrived") - F.col("sent")) / 3600)
    return rows.dropDuplicates(["transc_id"]).withColumn("weekend", weekday >= 5).withColumn("hours", hours)


def _effect(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Mean of what is ``left`` per key, drawn towards 0 where there are few rows."""
    return rows.groupBy(*keys).agg((F.sum("left") / (F.count(F.lit(1)) + PRIOR)).alias(name))


def _add(rows: DataFrame, table: DataFrame, keys: list[str], name: str) -> DataFrame:
    return rows.join(table, keys, "left").withColumn(name, F.coalesce(name, F.lit(0.0)))


def learn(delivered: DataFrame) -> DeliveryModel:
    """Fit the model to rows of ``shipments`` with known hours."""
    # Half a minute keeps the logarithm finite for deliveries within the same second.
    rows = delivered.filter("hours is not null").withColumn("log_hours", F.log(F.greatest("hours", F.lit(1 / 120))))
    mean = rows.agg(F.coalesce(F.avg("log_hours"), F.lit(0.0))).first()[0]
    rows = rows.withColumn("left", F.col("log_hours") - mean)
    tables = []
    for keys, name in ((["src_city"], "sender"), (["trg_city"], "receiver"), (["src_city", "trg_city"], "route"),
                       (["business", "weekend"], "kind")):
        table = _effect(rows, keys, name).checkpoint()
        rows = _add(rows, table, keys, name).withColumn("left", F.col("left") - F.col(name))
        tables.append(table)
    return DeliveryModel(mean, *tables)


def estimate(rows: DataFrame, model: DeliveryModel) -> DataFrame:
    """``rows`` of ``shipments`` with ``est_hours``, positive and never null."""
    for table, keys, name in ((model.senders, ["src_city"], "sender"), (model.receivers, ["trg_city"], "receiver"),
                              (model.routes, ["src_city", "trg_city"], "route"),
                              (model.kinds, ["business", "weekend"], "kind")):
        rows = _add(rows, table, keys, name)
    total = F.lit(model.mean) + F.col("sender") + F.col("receiver") + F.col("route") + F.col("kind")
    return rows.withColumn("est_hours", F.exp(total)).drop("sender", "receiver", "route", "kind")


def mean_absolute_error(estimated: DataFrame) -> DataFrame:
    """(shipments, mean_error): over estimated shipments whose hours are known."""
    known = estimated.filter("hours is not null")
    return known.agg(F.count(F.lit(1)).alias("shipments"), F.avg(F.abs(F.col("est_hours") - F.col("hours"))).alias("mean_error"))
