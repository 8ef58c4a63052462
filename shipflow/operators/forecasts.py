"""Daily shipments per sender city in the weeks to come.

A city's forecast is its recent level times a weekday pattern.  Older days count
less.  The pattern is the city's own as far as it has shipments to show one, and
that of all cities otherwise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions.text import blank_if_null
from shipflow.functions.timestamps import text_date

#: Days after which a day counts half, and shipments per weekday that the common pattern weighs as much as.
HALF_LIFE = 60
PRIOR = 500.0


def daily_volumes(log: DataFrame) -> DataFrame:
    """(area_city, ship_date, volume): shipments that left, by readable ship date."""
    day = text_date("ship_timestamp")
    return (log.filter(day.isNotNull()).groupBy(blank_if_null("src_area_city").alias("area_city"), day.alias("ship_date"))
            .agg(F.count(F.lit(1)).alias("volume")))


def learn_volumes(volumes: DataFrame, before: date) -> DataFrame:
    """(area_city, weekday, expected) from the days earlier than ``before``; weekday 0 is Monday."""
    age = F.date_diff(F.lit(before), "ship_date")
    weight = F.pow(F.lit(0.5), age / HALF_LIFE)
    past = volumes.filter(F.col("ship_date") < F.lit(before))
    # Days without shipments count too, from the first day of the whole log on.
    days = past.agg(F.min("ship_date").alias("first")).filter("first is not null").select(
        F.explode(F.sequence("first", F.date_sub(F.lit(before), 1))).alias("ship_date"))
    weights = days.groupBy(F.weekday("ship_date").alias("weekday")).agg(F.sum(weight).alias("weight"))
    sums = past.groupBy("area_city", F.weekday("ship_date").alias("weekday")).agg(
        F.sum(F.col("volume") * weight).alias("own"), F.sum("volume").alias("seen"))
    # Seven rows; a weekday that a short log lacks has the average rate.
    rates = (volumes.sparkSession.range(7).select(F.col("id").cast("int").alias("weekday"))
             .join(weights, "weekday", "left").join(sums.groupBy("weekday").agg(F.sum("own").alias("total")), "weekday", "left")
             .select("weekday", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                     F.when(F.col("weight") > 0, F.coalesce("total", F.lit(0.0)) / F.col("weight")).alias("rate")))
    week = Window.partitionBy()
    common = rates.select("weekday", "weight", F.coalesce("rate", F.avg("rate").over(week)).alias("rate"),
                          F.sum(F.col("weight") * F.col("rate")).over(week).alias("everything"))
    cities = sums.groupBy("area_city").agg(F.sum("own").alias("all_own"), F.sum("seen").alias("all_seen"))
    grid = cities.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6)))).join(common, "weekday")
    usual = F.col("all_own") / F.col("everything") * F.col("rate")
    own = F.when(F.col("weight") > 0, F.coalesce("own", F.lit(0.0)) / F.col("weight")).otherwise(usual)
    trust = F.col("all_seen") / (F.col("all_seen") + 7 * PRIOR)
    return (grid.join(sums, ["area_city", "weekday"], "left")
            .select("area_city", "weekday", (trust * own + (1 - trust) * usual).alias("expected")))


def forecast(model: DataFrame, first: date, last: date) -> DataFrame:
    """(area_city, ship_date, expected) for every city of the model and every day from ``first`` to ``last``."""
    days = F.filter(F.sequence(F.lit(first), F.lit(last)), lambda d: F.weekday(d) == F.col("weekday"))
    return model.select("area_city", F.explode(days).alias("ship_date"), "expected")


def forecast_error(expected: DataFrame, volumes: DataFrame, before: date) -> DataFrame:
    """(days, error, repeated_week_error): root mean square errors against what left in the end.

    The second is that of repeating each city's last seven days before ``before``.
    """
    back = F.date_diff("ship_date", F.lit(before))
    week_before = F.date_add(F.lit(before), (F.pmod(back, F.lit(7)) - 7).cast("int"))
    earlier = volumes.select("area_city", F.col("ship_date").alias("past_date"), F.col("volume").alias("past"))
    both = (expected.withColumn("past_date", week_before).join(volumes, ["area_city", "ship_date"], "left")
            .join(earlier, ["area_city", "past_date"], "left").fillna(0, ["volume", "past"]))
    rms = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("volume"), F.lit(2))))
    return both.agg(F.count(F.lit(1)).alias("days"), rms("expected").alias("error"), rms("past").alias("repeated_week_error"))
