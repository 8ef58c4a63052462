"""Strict time text: what parses, and wall-clock arithmetic without time zones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shipflow.functions.timestamps import seconds_to_text, text_date, wallclock_seconds

CASES = [
    ("2017-07-01 00:00:00", True), ("2017-12-31 23:59:59", True), ("2016-02-29 12:00:00", True),
    ("2017-02-29 12:00:00", False), ("2017-13-01 00:00:00", False), ("2017-07-01 24:00:00", False),
    ("2017-07-01 23:60:00", False), ("2017/07/01 10:00", False), ("2017-7-1 01:02:03", False),
    (" 2017-07-01 00:00:00", False), ("2017-07-01 00:00:00 ", False), ("2017-07-01T00:00:00", False),
    ("", False), (None, False), ("1970-01-01 08:00:00", True), ("２０17-07-01 00:00:00", False),
]


@pytest.mark.parametrize("text, ok", CASES)
def test_strict_parse(spark, text, ok):
    row = spark.createDataFrame([(text,)], "t string").select(
        wallclock_seconds("t").alias("s"), text_date("t").alias("d")).first()
    assert (row.s is not None) == ok
    assert (row.d is not None) == ok


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_no_time_zone_shift(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        # 2017-03-12 02:30 does not exist in New York; as wall-clock text it is fine.
        df = spark.createDataFrame([("2017-03-12 01:30:00", "2017-03-12 03:30:00")], "a string, b string")
        row = df.select((wallclock_seconds("b") - wallclock_seconds("a")).alias("d"),
                        seconds_to_text(wallclock_seconds("a")).alias("back"),
                        text_date("a").alias("day")).first()
        assert row.d == 7200
        assert row.back == "2017-03-12 01:30:00"
        assert str(row.day) == "2017-03-12"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_round_trip_many(spark):
    df = spark.range(0, 400).select(
        (F.lit(1483228800) + F.col("id") * F.lit(86399 * 3 + 7)).alias("s"))
    rows = df.select("s", wallclock_seconds(seconds_to_text("s")).alias("again")).collect()
    assert all(r.s == r.again for r in rows)
