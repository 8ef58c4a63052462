"""Data-quality reports on the shipment log: repeats, empty fields, bad times.

Rows are compared on all 24 columns exactly; NULL equals NULL and differs
from ''.  Whole rows are wide, so only those whose
hash occurs more than once are brought together and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.text import blank_if_null
from shipflow.functions.timestamps import TIMESTAMP_PATTERN, wallclock_seconds
from shipflow.schema import LOG_FIELDS
from shipflow.session import written

#: Most hashes of repeated rows that are sent to every worker (some 60 bytes each).
SENT_HASHES = 4_000_000


def _by_repeated_hash(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log rows that are surely unlike all others, and the rest, which holds every repeated row.

    If too many hashes are repeated to send them around, all rows are in the rest.
    """
    rows = log.select(*LOG_FIELDS)
    row_hash = F.xxhash64(*LOG_FIELDS)
    repeated = written(rows.groupBy(row_hash.alias("row_hash")).agg(F.count(F.lit(1)).alias("n"))
                       .filter("n > 1").select("row_hash"), "repeated-hashes")
    if repeated.count() > SENT_HASHES:
        return rows.filter(F.lit(False)), rows
    hashed, repeated = rows.withColumn("row_hash", row_hash), F.broadcast(repeated)
    return tuple(hashed.join(repeated, "row_hash", how).select(*LOG_FIELDS) for how in ("left_anti", "left_semi"))


def distinct_log_rows(log: DataFrame) -> DataFrame:
    """One row per distinct log row, columns exactly as stored."""
    single, others = _by_repeated_hash(log)
    return single.unionByName(others.distinct())


def repeated_log_rows(log: DataFrame) -> DataFrame:
    """Rows occurring two or more times, with their number of ``copies``."""
    _, others = _by_repeated_hash(log)
    return (
        others.groupBy(*LOG_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def repeated_transactions(log: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows: ``rows`` and ``distinct_rows`` among them."""
    transaction = blank_if_null("transc_id").alias("transc_id")
    rows = log.groupBy(transaction).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= 2)
    surplus = repeated_log_rows(log).groupBy(transaction).agg(F.sum(F.col("copies") - 1).alias("surplus"))
    return rows.join(surplus, "transc_id", "left").select(
        "transc_id", "rows", (F.col("rows") - F.coalesce("surplus", F.lit(0))).alias("distinct_rows"))


def empty_field_profile(log: DataFrame) -> DataFrame:
    """One row per log column: rows, NULL, empty and space-padded value counts."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in LOG_FIELDS:
        v = F.col(c)
        aggs += [
            F.sum(v.isNull().cast("long")).alias(f"{c}__null"),
            F.sum((v == "").cast("long")).alias(f"{c}__empty"),
            F.sum(((v != "") & (v.startswith(" ") | v.endswith(" "))).cast("long")).alias(f"{c}__padded"),
        ]
    totals = log.agg(*aggs)
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(f"{c}__null"), F.lit(0)).alias("null_count"),
                 F.coalesce(F.col(f"{c}__empty"), F.lit(0)).alias("empty_count"),
                 F.coalesce(F.col(f"{c}__padded"), F.lit(0)).alias("padded_count"))
        for c in LOG_FIELDS
    ])
    return totals.select("rows", F.inline(per_column)).select(
        "column_name", "rows", "null_count", "empty_count", "padded_count")


def timestamp_anomalies(log: DataFrame) -> DataFrame:
    """Three rows: unreadable ship times, unreadable delivery times, delivery before ship."""
    ship = wallclock_seconds("ship_timestamp")
    deliver = wallclock_seconds("deliver_timestamp")
    totals = log.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(ship.isNull().cast("long")).alias("ship_unparsed"),
        F.sum(deliver.isNull().cast("long")).alias("deliver_unparsed"),
        F.sum(F.coalesce(deliver < ship, F.lit(False)).cast("long")).alias("deliver_before_ship"),
    )
    names = ["ship_unparsed", "deliver_unparsed", "deliver_before_ship"]
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("anomaly"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows"))
        for n in names
    ])))


_ALL = ", ".join(LOG_FIELDS)
# Reference SQL: distinct log rows.
DISTINCT_LOG_ROWS_SQL = f"SELECT DISTINCT {_ALL} FROM shipment_log"
# Reference SQL: rows occurring more than once with their copies.
REPEATED_LOG_ROWS_SQL = f"SELECT {_ALL}, count(*)::BIGINT AS copies FROM shipment_log GROUP BY ALL HAVING count(*) >= 2"
# Reference SQL: transaction ids on several rows.
REPEATED_TRANSACTIONS_SQL = f"""
WITH r AS (SELECT {_ALL}, count(*) AS n FROM shipment_log GROUP BY ALL)
SELECT coalesce(transc_id, '') AS transc_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM r GROUP BY 1 HAVING sum(n) >= 2
"""
# Reference SQL: NULL, empty and padded counts per column.
EMPTY_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    f"count(*) FILTER (WHERE {c} = '')::BIGINT AS empty_count, "
    f"count(*) FILTER (WHERE {c} <> '' AND (starts_with({c}, ' ') OR ends_with({c}, ' ')))::BIGINT AS padded_count "
    f"FROM shipment_log" for c in LOG_FIELDS
)


def strict_time_sql(c: str) -> str:
    """Reference SQL: a strictly formatted time text as TIMESTAMP, else NULL."""
    return (f"CASE WHEN regexp_full_match({c}, '{TIMESTAMP_PATTERN}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


# Reference SQL: the three timestamp anomaly counts.
TIMESTAMP_ANOMALIES_SQL = f"""
WITH t AS (SELECT {strict_time_sql('ship_timestamp')} AS s, {strict_time_sql('deliver_timestamp')} AS d FROM shipment_log)
SELECT 'ship_unparsed' AS anomaly, count(*) FILTER (WHERE s IS NULL)::BIGINT AS rows FROM t
UNION ALL SELECT 'deliver_unparsed', count(*) FILTER (WHERE d IS NULL)::BIGINT FROM t
UNION ALL SELECT 'deliver_before_ship', count(*) FILTER (WHERE d < s)::BIGINT FROM t
"""
