"""Times and counts are read strictly, and count files keep any key."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shipflow.functions.shares import to_number
from shipflow.functions.timestamps import text_instant, wallclock_seconds
from shipflow.plans.writers import counts_file_to_shares
from shipflow.sources.csv_files import read_csv, write_csv


@pytest.mark.parametrize("text", ["2017-07-01 10:00:00\n", "2017-07-01 10:00:00\r", "\n2017-07-01 10:00:00",
                                  "2017-07-01 10:00:00 ", "2017-02-30 10:00:00"])
def test_times_have_nothing_around_them(spark, text):
    got = spark.range(1).select(wallclock_seconds(F.lit(text)), text_instant(F.lit(text))).first()
    assert tuple(got) == (None, None)


def test_short_time_form(spark):
    texts = spark.createDataFrame([("2017/07/01 10:05",), ("2017-07-01 10:05:00",), ("2017/07/01 10:05\n",), ("2017/7/1 10:05",)], "t string")
    a, b, c, d = [r[0] for r in texts.select(text_instant("t")).collect()]
    assert a == b == 1498903500 and c is None and d is None


@pytest.mark.parametrize("text", ["NaN", "Infinity", "12d", "0x1p3", "", "1,2", "12\n3"])
def test_counts_must_be_decimal_numbers(spark, text):
    with pytest.raises(PySparkException):
        spark.range(1).select(to_number(F.lit(text))).collect()


def test_count_file_keeps_keys_with_line_breaks(spark, scratch):
    keys = ["a\nb", "c\rd", "e,f", "", ' "g" ']
    counts = spark.createDataFrame([(k, str(i + 1)) for i, k in enumerate(keys)], "key string, count string")
    write_csv(counts, f"{scratch}/counts")
    assert counts_file_to_shares(spark, f"{scratch}/counts", "key", f"{scratch}/pct") == pytest.approx(1, abs=1e-3)
    got = {r.key: r.pct for r in read_csv(spark, f"{scratch}/pct", "key string, pct string").collect()}
    assert got == {k: f"{(i + 1) / 15:.4f}" for i, k in enumerate(keys)}
