"""Parcels on the road to each city, and when there are most of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions.text import blank_if_null
from shipflow.functions.timestamps import wallclock_seconds

DAY = 86_400


def road_load_by_city(log: DataFrame) -> DataFrame:
    """(area_city, road_date, peak, peak_at): the most parcels on the road to a city at once, per day.

    A parcel is on the road from its ship time until just before its delivery.
    Every second's departures and arrivals are first summed up; the load at the
    start of a day then follows from the sums of the days before, so no task
    sees more than one city's seconds of one day, however busy the city.  The
    load at a moment sums all changes up to and including it, so those of the
    same second, and the load at midnight, need no further summing.
    Days on which nothing is on the road are left out.
    """
    sent, arrived = wallclock_seconds("ship_timestamp"), wallclock_seconds("deliver_timestamp")
    changes = (
        log.filter(sent < arrived)
        .select(blank_if_null("trg_area_city").alias("area_city"), F.inline(F.array(
            F.struct(sent.alias("at"), F.lit(1).alias("change")), F.struct(arrived.alias("at"), F.lit(-1).alias("change")))))
        .groupBy("area_city", "at").agg(F.sum("change").alias("change"))
    )
    by_day = Window.partitionBy("area_city").orderBy("day")
    days = (
        changes.groupBy("area_city", F.floor(F.col("at") / DAY).alias("day")).agg(F.sum("change").alias("change"))
        .withColumn("after", F.sum("change").over(by_day)).withColumn("next", F.lead("day").over(by_day))
    )
    # A day on which nothing leaves or arrives keeps the load of the day before.
    still = F.when(F.col("after") > 0, F.col("next") - F.col("day") - 1).otherwise(0)
    starts = days.select("area_city", "change", "after", "day", F.explode(F.sequence(F.lit(0), still)).alias("later")).select(
        "area_city", ((F.col("day") + F.col("later")) * DAY).alias("at"),
        F.when(F.col("later") == 0, F.col("after") - F.col("change")).otherwise(F.col("after")).alias("change"))
    in_day = Window.partitionBy("area_city", "day").orderBy("at")
    return (
        changes.unionByName(starts)
        .withColumn("day", F.floor(F.col("at") / DAY)).withColumn("load", F.sum("change").over(in_day))
        .groupBy("area_city", "day").agg(F.max(F.struct("load", (-F.col("at")).alias("at"))).alias("most"))
        .filter("most.load > 0")
        .select("area_city", F.date_from_unix_date(F.col("day").cast("int")).alias("road_date"),
                F.col("most.load").alias("peak"), F.timestamp_seconds(-F.col("most.at")).alias("peak_at"))
    )


# Reference SQL: the load at every event and midnight, by comparing it with all parcels of the city.
ROAD_LOAD_BY_CITY_SQL = """
WITH p AS (SELECT coalesce(trg_area_city, '') AS c, try_strptime(ship_timestamp, '%Y-%m-%d %H:%M:%S') AS s,
                  try_strptime(deliver_timestamp, '%Y-%m-%d %H:%M:%S') AS d
           FROM shipment_log
           WHERE regexp_full_match(ship_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND regexp_full_match(deliver_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
used AS (SELECT * FROM p WHERE s < d),
moments AS (SELECT c, s AS t FROM used
            UNION SELECT c, CAST(unnest(generate_series(CAST(s AS DATE) + 1, CAST(d AS DATE), INTERVAL 1 DAY)) AS TIMESTAMP) FROM used),
loads AS (SELECT m.c, m.t, count(*) AS n FROM moments m JOIN used u ON u.c = m.c AND u.s <= m.t AND m.t < u.d GROUP BY ALL)
SELECT c AS area_city, CAST(t AS DATE) AS road_date, max(n)::BIGINT AS peak, arg_min(t, (-n, t)) AS peak_at FROM loads GROUP BY 1, 2
"""
