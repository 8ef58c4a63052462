"""Positions within groups without holding a whole group in one task.

``group_positions`` numbers rows 1..n inside each group in a given order.  A
window partitioned by the group alone would put a whole group in one task; here
the rows are range-partitioned on (group, order), each task numbers its own
slice, and a small table of slice sizes (at most one row per group and task)
turns local numbers into positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipflow.session import reliable_checkpoint


def group_positions(df: DataFrame, group: list[str], order: list[Column],
                    name: str = "position", kind: str = "int") -> DataFrame:
    """``df`` plus a column ``name``: the 1-based place of each row in its group.

    Groups of over two billion rows need ``kind`` "bigint".  Group columns must not be null.
    """
    keys = [F.col(g) for g in group]
    sliced = (
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_slice", F.spark_partition_id())
    )
    # Row ids and slices are fixed by writing them once to reliable storage.
    sliced = reliable_checkpoint(sliced)
    slices = sliced.groupBy(*group, "_slice").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        sliced.join(slices.select(*group, "_slice", "_first", "_offset"), [*group, "_slice"])
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast(kind))
        .drop("_row", "_slice", "_first", "_offset")
    )
