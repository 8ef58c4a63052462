"""How parties move and stay over time.

Only rows whose ship time is strict 'yyyy-MM-dd HH:mm:ss' text take part.  Both
jobs first reduce the log to one row per party and day or month, so a very busy
party is as small as any other before its rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions.text import blank_if_null
from shipflow.functions.timestamps import text_date, wallclock_seconds


def party_city_history(log: DataFrame) -> DataFrame:
    """(id, area_city, valid_from, valid_to): one period per stay of a party in a city.

    A party's city on a day is that of its latest shipment of the day, sent or
    received; of equal times the smallest city counts.  A period ends the day
    before the next one starts, and the last has no end.
    """
    at = wallclock_seconds("ship_timestamp")
    seen = log.filter(at.isNotNull()).select(
        text_date("ship_timestamp").alias("day"), at.alias("at"),
        F.inline(F.array(*[F.struct(blank_if_null(f"{side}_id").alias("id"), F.col(f"{side}_area_city").alias("area_city"))
                           for side in ("src", "trg")])))
    days = (
        seen.filter(F.col("area_city") != "")
        .groupBy("id", "day").agg(F.min(F.struct((-F.col("at")).alias("latest"), "area_city")).alias("last"))
        .select("id", "day", "last.area_city")
    )
    in_order = Window.partitionBy("id").orderBy("day")
    starts = days.withColumn("before", F.lag("area_city").over(in_order)).filter(
        F.col("before").isNull() | (F.col("before") != F.col("area_city")))
    return starts.select("id", "area_city", F.col("day").alias("valid_from"),
                         F.date_sub(F.lead("day").over(in_order), 1).alias("valid_to"))


def shipment_addresses(log: DataFrame) -> DataFrame:
    """(transc_id, src_city, src_since, trg_city, trg_since): where both parties of each shipment were located.

    The sender's stay is the one that covers the ship date, the receiver's the
    one that covers the delivery date; both columns are null without one.
    A party's last stay has no end and is found by the party alone.  Earlier
    stays are listed under every month they touch, so a shipment meets only its
    party's stays of one month, not all of them.
    """
    day, arrived = text_date("ship_timestamp"), text_date("deliver_timestamp")
    ends = F.array(F.struct(F.lit("src").alias("side"), blank_if_null("src_id").alias("id"), day.alias("day")),
                   F.struct(F.lit("trg").alias("side"), blank_if_null("trg_id").alias("id"), arrived.alias("day")))
    visits = (log.filter(day.isNotNull()).select("transc_id", ends.alias("ends")).dropDuplicates(["transc_id"])
              .select("transc_id", F.inline("ends")).withColumn("month", F.trunc("day", "month")))
    stays = party_city_history(log)
    last = stays.filter("valid_to is null").select("id", F.struct("area_city", F.col("valid_from").alias("since")).alias("last"))
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc("valid_to", "month"), F.expr("interval 1 month"))
    earlier = stays.filter("valid_to is not null").select(
        "id", "valid_from", "valid_to", F.explode(months).alias("month"),
        F.struct("area_city", F.col("valid_from").alias("since")).alias("earlier"))
    found = (visits.join(last, "id", "left").join(earlier, ["id", "month"], "left")
             .withColumn("covered", F.col("day").between(F.col("valid_from"), F.col("valid_to"))))
    stay = F.when(F.col("day") >= F.col("last.since"), F.col("last")).when(F.col("covered"), F.col("earlier"))
    side = lambda name: F.max(F.when(F.col("side") == name, stay))
    return found.groupBy("transc_id").agg(side("src").alias("src"), side("trg").alias("trg")).select(
        "transc_id", F.col("src.area_city").alias("src_city"), F.col("src.since").alias("src_since"),
        F.col("trg.area_city").alias("trg_city"), F.col("trg.since").alias("trg_since"))


def sender_retention(log: DataFrame) -> DataFrame:
    """(first_month, months_later, senders, share): how many new senders send again later.

    ``share`` is the part of the parties first seen in ``first_month`` that
    send ``months_later`` whole months after it.
    """
    day = text_date("ship_timestamp")
    active = log.select(blank_if_null("src_id").alias("id"), F.trunc(day, "month").alias("month")).filter(
        F.col("month").isNotNull()).distinct()
    first = F.min("month").over(Window.partitionBy("id"))
    later = F.months_between("month", "first").cast("int")
    counted = (
        active.withColumn("first", first)
        .groupBy(F.date_format("first", "yyyy-MM").alias("first_month"), later.alias("months_later"))
        .agg(F.count(F.lit(1)).alias("senders"))
    )
    # Every party is active in its first month, so that month's count is the largest.
    everyone = F.max("senders").over(Window.partitionBy("first_month"))
    return counted.select("first_month", "months_later", "senders", (F.col("senders") / everyone).alias("share"))


# Reference SQL: strict ship times come from the view ``timed`` (courier rows with ``s``).
_TIMED = """timed AS (SELECT *, CASE WHEN regexp_full_match(ship_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN try_strptime(ship_timestamp, '%Y-%m-%d %H:%M:%S') END AS s FROM courier_log)"""
PARTY_CITY_HISTORY_SQL = f"""
WITH {_TIMED},
seen AS (SELECT coalesce(src_id, '') AS id, src_area_city AS city, s FROM timed WHERE s IS NOT NULL
         UNION ALL SELECT coalesce(trg_id, ''), trg_area_city, s FROM timed WHERE s IS NOT NULL),
ranked AS (SELECT id, city, CAST(s AS DATE) AS day,
                  row_number() OVER (PARTITION BY id, CAST(s AS DATE) ORDER BY s DESC, city) AS n
           FROM seen WHERE city <> ''),
turns AS (SELECT *, lag(city) OVER (PARTITION BY id ORDER BY day) AS before FROM ranked WHERE n = 1)
SELECT id, city AS area_city, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY id ORDER BY day) - 1 AS DATE) AS valid_to
FROM turns WHERE before IS DISTINCT FROM city
"""
SENDER_RETENTION_SQL = f"""
WITH {_TIMED},
active AS (SELECT DISTINCT coalesce(src_id, '') AS id, date_trunc('month', s) AS m FROM timed WHERE s IS NOT NULL),
born AS (SELECT id, min(m) AS f FROM active GROUP BY id),
born_n AS (SELECT f, count(*) AS n FROM born GROUP BY f)
SELECT strftime(f, '%Y-%m') AS first_month, datediff('month', f, m)::INTEGER AS months_later,
       count(*)::BIGINT AS senders, count(*) / any_value(n)::DOUBLE AS share
FROM active JOIN born USING (id) JOIN born_n USING (f) GROUP BY f, m
"""
# Reference SQL: the stay that covers each date, by comparing all stays of the party.
SHIPMENT_ADDRESSES_SQL = f"""
WITH stay AS ({PARTY_CITY_HISTORY_SQL}),
shipped AS (SELECT DISTINCT transc_id, coalesce(src_id, '') AS src, coalesce(trg_id, '') AS trg,
  CAST(ship_timestamp[:10] AS DATE) AS sent,
  CAST(CASE WHEN regexp_full_match(deliver_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime(deliver_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE) AS arrived
  FROM courier_log WHERE regexp_full_match(ship_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       AND try_strptime(ship_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT transc_id, a.area_city AS src_city, a.valid_from AS src_since, b.area_city AS trg_city, b.valid_from AS trg_since
FROM shipped LEFT JOIN stay a ON a.id = src AND sent BETWEEN a.valid_from AND coalesce(a.valid_to, DATE '9999-12-31')
LEFT JOIN stay b ON b.id = trg AND arrived BETWEEN b.valid_from AND coalesce(b.valid_to, DATE '9999-12-31')
"""
