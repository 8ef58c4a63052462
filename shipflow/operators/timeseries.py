"""Time-based views of the log: daily volumes, transit times, first shipments.

Times are read strictly (``functions.timestamps``) as wall-clock values; rows
whose times do not parse are left out of these views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.text import blank_if_null
from shipflow.functions.timestamps import seconds_to_text, text_date, wallclock_seconds


def daily_city_shipments(log: DataFrame) -> DataFrame:
    """(ship_date, src_area_city, count) over rows with a readable ship time."""
    day = text_date("ship_timestamp")
    return (
        log.filter(day.isNotNull())
        .groupBy(day.alias("ship_date"), blank_if_null("src_area_city").alias("src_area_city"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def transit_hours(log: DataFrame) -> DataFrame:
    """Rows with both times readable and delivery not before shipment.

    Adds ``transit_seconds`` (whole seconds, exact) and ``hours`` (a double).
    """
    ship = wallclock_seconds("ship_timestamp")
    deliver = wallclock_seconds("deliver_timestamp")
    return (
        log.withColumn("_ship", ship).withColumn("_deliver", deliver)
        .filter(F.col("_ship").isNotNull() & F.col("_deliver").isNotNull()
                & (F.col("_deliver") >= F.col("_ship")))
        .withColumn("transit_seconds", F.col("_deliver") - F.col("_ship"))
        .withColumn("hours", F.col("transit_seconds") / F.lit(3600.0))
        .drop("_ship", "_deliver")
    )


def transit_time_by_route(log: DataFrame) -> DataFrame:
    """Per (sender city, receiver city): used rows and mean, min, max transit hours.

    The mean sums whole seconds as integers and divides once, so it does not
    depend on the order in which partitions are added up.
    """
    secs = F.col("transit_seconds")
    return (
        transit_hours(log)
        .groupBy(blank_if_null("src_area_city").alias("src_area_city"),
                 blank_if_null("trg_area_city").alias("trg_area_city"))
        .agg(F.count(F.lit(1)).alias("shipments"), F.sum(secs).alias("_total"),
             F.min(secs).alias("_min"), F.max(secs).alias("_max"))
        .select("src_area_city", "trg_area_city", "shipments",
                (F.col("_total").cast("double") / F.col("shipments") / F.lit(3600.0)).alias("avg_hours"),
                (F.col("_min") / F.lit(3600.0)).alias("min_hours"),
                (F.col("_max") / F.lit(3600.0)).alias("max_hours"))
    )


def approx_transit_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sender city: used rows and approximate median and 90th percentile of hours.

    ``percentile_approx`` keeps a bounded sketch per city and partition; its
    rank error is at most n / ``accuracy``.
    """
    return (
        transit_hours(log)
        .groupBy(blank_if_null("src_area_city").alias("src_area_city"))
        .agg(F.count(F.lit(1)).alias("shipments"),
             F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("q"))
        .select("src_area_city", "shipments",
                F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))
    )


def monthly_new_senders(log: DataFrame) -> DataFrame:
    """(first_month, new_senders): senders by the month of their first readable ship time."""
    ship = wallclock_seconds("ship_timestamp")
    first = (
        log.select(blank_if_null("src_id").alias("id"), ship.alias("s"))
        .filter(F.col("s").isNotNull())
        .groupBy("id").agg(F.min("s").alias("s"))
    )
    month = F.date_format(F.date_from_unix_date(F.floor(F.col("s") / 86400).cast("int")), "yyyy-MM")
    return first.groupBy(month.alias("first_month")).agg(F.count(F.lit(1)).alias("new_senders"))


def approx_distinct_receivers_by_city(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per sender city: exact rows and a HyperLogLog++ estimate of distinct receivers.

    With ``rsd`` 0.01 the sketch has 2^14 registers, a few kilobytes per city
    and partition, and no (city, receiver) pairs are shuffled.  Estimates are
    kept between 1 and the city's row count, bounds that hold for the exact
    value too.
    """
    agg = (
        log.groupBy(blank_if_null("src_area_city").alias("src_area_city"))
        .agg(F.count(F.lit(1)).alias("shipments"),
             F.approx_count_distinct(blank_if_null("trg_id"), rsd).alias("estimate"))
    )
    return agg.select(
        "src_area_city", "shipments",
        F.least(F.greatest(F.col("estimate"), F.lit(1)), F.col("shipments")).cast("long").alias("receivers"))


def trial_sample(log: DataFrame, fraction: float = 0.01, seed: int = 20170701) -> DataFrame:
    """A reproducible Bernoulli sample: each row is kept alone with probability ``fraction``.

    ``log`` is read from Parquet files.  A row's file name, its place in the
    file and ``seed`` decide, so repeated rows are drawn independently and the
    same files give the same rows however they are split into tasks.
    """
    drawn = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return log.filter(F.shiftrightunsigned(drawn, 11) < int(fraction * (1 << 53)))


def _strict(c: str) -> str:
    from shipflow.operators.quality import strict_time_sql
    return strict_time_sql(c)


# Reference SQL: shipments per ship date and sender city.
DAILY_CITY_SHIPMENTS_SQL = f"""
SELECT CAST(s AS DATE) AS ship_date, coalesce(src_area_city, '') AS src_area_city, count(*)::BIGINT AS count
FROM (SELECT {_strict('ship_timestamp')} AS s, src_area_city FROM shipment_log)
WHERE s IS NOT NULL GROUP BY 1, 2
"""
_USED = f"""
SELECT coalesce(src_area_city, '') AS src_area_city, coalesce(trg_area_city, '') AS trg_area_city,
       (epoch(d) - epoch(s))::BIGINT AS secs, (epoch(d) - epoch(s)) / 3600.0 AS hours
FROM (SELECT {_strict('ship_timestamp')} AS s, {_strict('deliver_timestamp')} AS d,
             src_area_city, trg_area_city FROM shipment_log)
WHERE s IS NOT NULL AND d IS NOT NULL AND d >= s
"""
# Reference SQL: transit hours per route.
TRANSIT_TIME_BY_ROUTE_SQL = f"""
SELECT src_area_city, trg_area_city, count(*)::BIGINT AS shipments,
       sum(secs)::DOUBLE / count(*) / 3600.0 AS avg_hours,
       min(secs) / 3600.0 AS min_hours, max(secs) / 3600.0 AS max_hours
FROM ({_USED}) GROUP BY 1, 2
"""
# Reference SQL: senders per month of their first readable ship time.
MONTHLY_NEW_SENDERS_SQL = f"""
SELECT strftime(f, '%Y-%m') AS first_month, count(*)::BIGINT AS new_senders
FROM (SELECT coalesce(src_id, '') AS id, min({_strict('ship_timestamp')}) AS f FROM shipment_log GROUP BY 1)
WHERE f IS NOT NULL GROUP BY 1
"""


def delivery_bands_by_route(log: DataFrame, hours=(24, 48, 72)) -> DataFrame:
    """Per (sender city, receiver city): used rows and the share delivered within each band.

    Rows are used as in ``transit_hours``.  ``within_<h>h`` is the four-decimal
    share of used rows with at most h transit hours.
    """
    from shipflow.functions.shares import share_text
    counts = [F.sum((F.col("hours") <= F.lit(float(h))).cast("long")).alias(f"_n{h}") for h in hours]
    agg = (
        transit_hours(log)
        .groupBy(blank_if_null("src_area_city").alias("src_area_city"),
                 blank_if_null("trg_area_city").alias("trg_area_city"))
        .agg(F.count(F.lit(1)).alias("shipments"), *counts)
    )
    return agg.select("src_area_city", "trg_area_city", "shipments",
                      *[share_text(f"_n{h}", "shipments").alias(f"within_{h}h") for h in hours])


def dormant_senders(log: DataFrame, days: int = 30) -> DataFrame:
    """Senders whose last readable ship time is more than ``days`` days before the log's last one.

    Columns: src_id, last_ship (text of the latest ship time), shipments (all
    rows of the sender) and idle_days (whole days from its last ship time to
    the log's last ship time).  The log's last ship time is one global
    maximum over the per-sender maxima, used as a scalar subquery.
    """
    ship = wallclock_seconds("ship_timestamp")
    per_sender = (
        log.select(blank_if_null("src_id").alias("src_id"), ship.alias("s"), F.col("ship_timestamp"))
        .groupBy("src_id")
        .agg(F.max("s").alias("last_s"), F.count(F.lit(1)).alias("shipments"))
    )
    log_last = per_sender.agg(F.max("last_s")).scalar()
    idle = F.floor((log_last - F.col("last_s")) / 86400).cast("long")
    text = seconds_to_text("last_s")
    return (
        per_sender.filter(F.col("last_s").isNotNull())
        .filter(log_last - F.col("last_s") > F.lit(days * 86400))
        .select("src_id", text.alias("last_ship"), "shipments", idle.alias("idle_days"))
    )


# Reference SQL: share of shipments per route delivered within 24, 48 and 72 hours.
DELIVERY_BANDS_BY_ROUTE_SQL = f"""
SELECT src_area_city, trg_area_city, count(*)::BIGINT AS shipments,
       printf('%.4f', (count(*) FILTER (WHERE hours <= 24))::DOUBLE / count(*)) AS within_24h,
       printf('%.4f', (count(*) FILTER (WHERE hours <= 48))::DOUBLE / count(*)) AS within_48h,
       printf('%.4f', (count(*) FILTER (WHERE hours <= 72))::DOUBLE / count(*)) AS within_72h
FROM ({_USED}) GROUP BY 1, 2
"""
# Reference SQL: senders idle for more than 30 days at the end of the log.
DORMANT_SENDERS_SQL = f"""
WITH p AS (SELECT coalesce(src_id, '') AS src_id, max({_strict('ship_timestamp')}) AS last_s, count(*) AS shipments
           FROM shipment_log GROUP BY 1),
m AS (SELECT max(last_s) AS log_last FROM p)
SELECT src_id, strftime(last_s, '%Y-%m-%d %H:%M:%S') AS last_ship, shipments::BIGINT AS shipments,
       floor((epoch(log_last) - epoch(last_s)) / 86400)::BIGINT AS idle_days
FROM p, m WHERE last_s IS NOT NULL AND epoch(log_last) - epoch(last_s) > 30 * 86400
"""
