"""Kinds of goods that the same receivers get."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.functions.text import blank_if_null
from shipflow.session import written


def goods_kind(item: Column) -> Column:
    """An item text in lower case, up to a quantity such as ' x12', without outer spaces."""
    return F.trim(F.regexp_replace(F.lower(item), r"(?s) x[0-9].*\z", ""))


def goods_bought_together(log: DataFrame, one_in: int = 10) -> DataFrame:
    """(kinds, size, receivers, share): sets of two or more kinds that one in ``one_in`` receivers got, or more.

    Only kinds that are frequent by themselves can be in such a set, so a
    receiver's basket holds no others and stays small however much it gets.
    """
    got = written(log.select(blank_if_null("trg_id").alias("id"), goods_kind(F.col("item_info")).alias("kind"))
                  .filter("kind <> ''").distinct(), "goods")
    receivers = got.select("id").distinct().count()
    least = -(-receivers // one_in)
    frequent = got.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least).select("kind")
    baskets = written(got.join(frequent, "kind").groupBy("id").agg(F.collect_set("kind").alias("items")).select("items"), "baskets")
    n = baskets.count()
    if not n:
        sets = baskets.withColumn("freq", F.lit(0).cast("bigint"))
    else:
        # Half a receiver less, so that rounding never asks for one more.
        sets = FPGrowth(minSupport=(least - 0.5) / n).fit(baskets).freqItemsets
    return sets.filter(F.size("items") > 1).select(
        F.array_join(F.array_sort("items"), " + ").alias("kinds"), F.size("items").alias("size"),
        F.col("freq").alias("receivers"), (F.col("freq") / F.lit(max(receivers, 1))).alias("share"))
