"""Shipment frequency tables: counts by one column, by pairs, and their shares.

Every row counts, repeated rows included; NULL counts as '' and values are
exact text.  All tables are built from one scan with partial (map-side)
aggregation, so a value that holds a large part of the log costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.shares import share_text
from shipflow.functions.text import blank_if_null
from shipflow.schema import TRAFFIC_DIMENSIONS


def count_by(log: DataFrame, column: str) -> DataFrame:
    """(column, count): rows per distinct value of one column."""
    return log.groupBy(blank_if_null(column).alias(column)).agg(F.count(F.lit(1)).alias("count"))


def traffic_profile(log: DataFrame, dimensions: list[str] = TRAFFIC_DIMENSIONS) -> DataFrame:
    """(dimension, value, count) for several columns in one scan and one shuffle.

    Each row is unpivoted into one (dimension, value) pair per column and the
    pairs are counted together.
    """
    pairs = F.array(*[
        F.struct(F.lit(d).alias("dimension"), blank_if_null(d).alias("value")) for d in dimensions
    ])
    return (
        log.select(F.inline(pairs))
        .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("count"))
    )


def traffic_shares(log: DataFrame, dimensions: list[str] = TRAFFIC_DIMENSIONS) -> DataFrame:
    """(dimension, value, count, pct): each value's share of all rows, per dimension.

    The per-dimension totals have one row per dimension, a size fixed by the
    ``dimensions`` argument, so they are broadcast.
    """
    profile = traffic_profile(log, dimensions)
    totals = profile.groupBy("dimension").agg(F.sum("count").alias("total"))
    return (
        profile.join(F.broadcast(totals), "dimension")
        .select("dimension", "value", "count", share_text("count", "total").alias("pct"))
    )


def pair_counts(log: DataFrame, first: str, second: str) -> DataFrame:
    """(first, second, count): rows per distinct pair of two columns."""
    return (
        log.groupBy(blank_if_null(first).alias(first), blank_if_null(second).alias(second))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def pair_shares(log: DataFrame, first: str, second: str) -> DataFrame:
    """(first, second, count, pct): each pair's share of the rows with its ``first`` value.

    Totals per ``first`` value are aggregated from the pair counts and joined
    back; the planner broadcasts them only when their measured size allows,
    and splits skewed keys of the join otherwise.
    """
    pairs = pair_counts(log, first, second)
    totals = pairs.groupBy(first).agg(F.sum("count").alias("_total"))
    return (
        pairs.join(totals, first)
        .select(first, second, "count", share_text("count", "_total").alias("pct"))
    )


def city_flows(log: DataFrame) -> DataFrame:
    """Origin-destination matrix of shipments between sender and receiver cities."""
    return pair_counts(log, "src_area_city", "trg_area_city")


def city_flow_shares(log: DataFrame) -> DataFrame:
    """Share of each sender city's shipments going to each receiver city."""
    return pair_shares(log, "src_area_city", "trg_area_city")


def industry_flows(log: DataFrame) -> DataFrame:
    """Shipments between sender and receiver coarse industries."""
    return pair_counts(log, "src_industry_lv1", "trg_industry_lv1")


def link_shares(log: DataFrame) -> DataFrame:
    """Share of each sender's shipments going to each receiver."""
    return pair_shares(log, "src_id", "trg_id")


def count_by_sql(column: str) -> str:
    """Reference SQL: rows per distinct value of one column."""
    return (f"SELECT coalesce({column}, '') AS {column}, count(*)::BIGINT AS count "
            f"FROM shipment_log GROUP BY 1")


def pair_counts_sql(first: str, second: str) -> str:
    """Reference SQL: rows per distinct pair of two columns."""
    return (f"SELECT coalesce({first}, '') AS {first}, coalesce({second}, '') AS {second}, "
            f"count(*)::BIGINT AS count FROM shipment_log GROUP BY 1, 2")


def pair_shares_sql(first: str, second: str) -> str:
    """Reference SQL: pair counts with their share of the first column's total."""
    return f"""
WITH p AS ({pair_counts_sql(first, second)})
SELECT {first}, {second}, count,
       CASE WHEN sum(count) OVER (PARTITION BY {first}) = 0 THEN NULL
            ELSE printf('%.4f', count::DOUBLE / (sum(count) OVER (PARTITION BY {first}))::DOUBLE) END AS pct
FROM p
"""


# Reference SQL: the six frequency tables stacked as (dimension, value, count).
TRAFFIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, coalesce({d}, '') AS value, count(*)::BIGINT AS count "
    f"FROM shipment_log GROUP BY 2" for d in TRAFFIC_DIMENSIONS
)
# Reference SQL: each value's count and share of all rows, per dimension.
TRAFFIC_SHARES_SQL = f"""
WITH p AS ({TRAFFIC_PROFILE_SQL})
SELECT dimension, value, count,
       printf('%.4f', count::DOUBLE / (sum(count) OVER (PARTITION BY dimension))::DOUBLE) AS pct
FROM p
"""

# Reference SQL: each sender city's share of all rows, as four-decimal text.
SENDER_CITY_SHARES_SQL = """
SELECT coalesce(src_area_city, '') AS area_city,
       printf('%.4f', count(*)::DOUBLE / (sum(count(*)) OVER ())::DOUBLE) AS pct
FROM shipment_log GROUP BY 1
"""
