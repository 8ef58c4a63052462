"""Count sheets: stacked frequency tables turned into shares of their totals.

A count sheet is one count file: rows of (key, count) with count as text of a
number.  Each sheet is handled alone; repeated keys and rows are not merged.
``pct`` is count / total in double precision as four-decimal text, NULL when
the sheet's total is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.shares import share_text, to_number
from shipflow.functions.text import blank_if_null
from shipflow.operators.ordering import group_positions


def sheet_rows(sheets: DataFrame, key: str = "key") -> DataFrame:
    """(sheet, key, count double): keys with NULL as '', counts parsed strictly."""
    return sheets.select("sheet", blank_if_null(key).alias("key"), to_number("count").alias("count"))


def total_count(sheets: DataFrame) -> DataFrame:
    """(sheet, total): the sum of each sheet's counts, a double."""
    return sheet_rows(sheets).groupBy("sheet").agg(F.sum("count").alias("total"))


def share_of_total(sheets: DataFrame, key: str = "key") -> DataFrame:
    """(sheet, key, count, pct) for every input row; ``key`` names the key column.

    Totals (one row per sheet) are joined back; the planner may broadcast them
    after measuring their size at run time.
    """
    rows = sheet_rows(sheets, key)
    totals = rows.groupBy("sheet").agg(F.sum("count").alias("_total"))
    return rows.join(totals, "sheet").select(
        "sheet", "key", "count", share_text("count", "_total").alias("pct"))


def share_order(key: str = "key") -> list:
    """pct descending with NULL last, then key ascending."""
    return [F.col("pct").desc_nulls_last(), F.col(key).asc()]


def shares_sorted(sheets: DataFrame, key: str = "key") -> DataFrame:
    """(sheet, key, pct, position): rows ranked by pct descending, then key, per sheet."""
    shares = share_of_total(sheets, key).select("sheet", "key", "pct")
    return group_positions(shares, ["sheet"], share_order()).select("sheet", "key", "pct", "position")


def share_checksum(sheets: DataFrame, key: str = "key") -> DataFrame:
    """(sheet, pct_sum): exact decimal sum of each sheet's four-decimal shares."""
    return (
        share_of_total(sheets, key)
        .groupBy("sheet")
        .agg(F.sum(F.col("pct").cast("decimal(10,4)")).cast("double").alias("pct_sum"))
    )


def count_sheet_profile(sheets: DataFrame) -> DataFrame:
    """Per sheet: rows, distinct keys, empty keys, zero counts and total."""
    rows = sheets.select(
        "sheet", blank_if_null("key").alias("key"),
        (F.coalesce(F.col("key"), F.lit("")) == "").alias("empty"),
        to_number("count").alias("count"))
    per_key = rows.groupBy("sheet", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("empty").cast("long")).alias("empty_rows"),
        F.sum((F.col("count") == 0).cast("long")).alias("zero_rows"),
        F.sum("count").alias("total"))
    return per_key.groupBy("sheet").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum("empty_rows").alias("empty_keys"),
        F.sum("zero_rows").alias("zero_rows"),
        F.sum("total").alias("total"))


_ROWS_SQL = "SELECT sheet, coalesce(key, '') AS key, CAST(count AS DOUBLE) AS count FROM count_sheets"
# Reference SQL: total of each count sheet.
TOTAL_COUNT_SQL = f"SELECT sheet, sum(count) AS total FROM ({_ROWS_SQL}) GROUP BY 1"
# Reference SQL: each row's share of its sheet total, as four-decimal text.
SHARE_OF_TOTAL_SQL = f"""
SELECT sheet, key, count,
       CASE WHEN sum(count) OVER (PARTITION BY sheet) = 0 THEN NULL
            ELSE printf('%.4f', count / sum(count) OVER (PARTITION BY sheet)) END AS pct
FROM ({_ROWS_SQL})
"""
# Reference SQL: shares with their place per sheet.
SHARES_SORTED_SQL = f"""
SELECT sheet, key, pct,
       row_number() OVER (PARTITION BY sheet ORDER BY pct DESC NULLS LAST, key)::INTEGER AS position
FROM ({SHARE_OF_TOTAL_SQL})
"""
# Reference SQL: per sheet, the exact sum of its rounded shares.
SHARE_CHECKSUM_SQL = f"SELECT sheet, sum(CAST(pct AS DECIMAL(10,4)))::DOUBLE AS pct_sum FROM ({SHARE_OF_TOTAL_SQL}) GROUP BY 1"
# Reference SQL: size, keys, empty keys, zero rows and total per sheet.
COUNT_SHEET_PROFILE_SQL = """
SELECT sheet, count(*)::BIGINT AS rows,
       count(DISTINCT coalesce(key, ''))::BIGINT AS distinct_keys,
       sum(CASE WHEN coalesce(key, '') = '' THEN 1 ELSE 0 END)::BIGINT AS empty_keys,
       sum(CASE WHEN CAST(count AS DOUBLE) = 0 THEN 1 ELSE 0 END)::BIGINT AS zero_rows,
       sum(CAST(count AS DOUBLE)) AS total
FROM count_sheets GROUP BY 1
"""
