"""Four-decimal share text: Python's '.4f' on the exact double, ties to even."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shipflow.functions.shares import format_share, share_text, to_number
from shipflow.operators import sheets


@pytest.mark.parametrize("count, total, pct", [
    (1, 32, "0.0312"), (3, 32, "0.0938"), (1, 160, "0.0063"), (3, 160, "0.0187"),
    (1, 20000, "0.0001"), (3, 20000, "0.0001"), (0, 5, "0.0000"), (5, 5, "1.0000"),
])
def test_edge_cases(spark, count, total, pct):
    row = spark.createDataFrame([(float(count), float(total))], "c double, t double") \
        .select(share_text("c", "t").alias("p")).first()
    assert row.p == pct


def test_matches_python_on_many_fractions(spark):
    totals = list(range(1, 161)) + [6000, 20000, 60000]
    fractions = spark.createDataFrame([(t,) for t in totals], "t long") \
        .select("t", F.explode(F.sequence(F.lit(0).cast("long"), F.col("t"))).alias("n"))
    got = fractions.select("n", "t", format_share(F.col("n") / F.col("t")).alias("pct")).collect()
    bad = [(r.n, r.t, r.pct) for r in got if format(r.n / r.t, ".4f") != r.pct]
    assert bad == []
    assert len(got) > 90000


def test_zero_total_gives_null(spark):
    df = spark.createDataFrame([("s", "a", "0"), ("s", "b", "0.0")], "sheet string, key string, count string")
    assert [r.pct for r in sheets.share_of_total(df).collect()] == [None, None]
    assert sheets.share_checksum(df).first().pct_sum is None


def test_counts_with_decimals_and_bad_text(spark):
    df = spark.createDataFrame([("3.0",), ("12",)], "c string")
    assert [r.v for r in df.select(to_number("c").alias("v")).collect()] == [3.0, 12.0]
    bad = spark.createDataFrame([("abc",)], "c string").select(to_number("c"))
    with pytest.raises(Exception, match="not a number"):
        bad.collect()


def test_repeated_keys_not_merged_and_positions(spark):
    df = spark.createDataFrame(
        [("s", "a", "1"), ("s", "a", "1"), ("s", None, "2"), ("t", "z", "5"), ("t", "y", "5")],
        "sheet string, key string, count string")
    got = sorted((r.sheet, r.position, r.key, r.pct) for r in sheets.shares_sorted(df).collect())
    assert got == [("s", 1, "", "0.5000"), ("s", 2, "a", "0.2500"), ("s", 3, "a", "0.2500"),
                   ("t", 1, "y", "0.5000"), ("t", 2, "z", "0.5000")]


def test_positions_span_many_slices(spark):
    rows = [("big", f"k{i:05d}", str(i % 7)) for i in range(3000)] + [("small", "only", "1")]
    df = spark.createDataFrame(rows, "sheet string, key string, count string").repartition(5)
    got = sheets.shares_sorted(df).collect()
    big = sorted((r for r in got if r.sheet == "big"), key=lambda r: r.position)
    assert [r.position for r in big] == list(range(1, 3001))
    order = [(-float(r.pct), r.key) for r in big]
    assert order == sorted(order)
    assert [r.position for r in got if r.sheet == "small"] == [1]
