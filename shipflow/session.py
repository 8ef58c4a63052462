"""Where jobs keep intermediate and stored tables.

Jobs that cut lineage or keep state write under the shared folder named by the
session's ``spark.checkpoint.dir`` setting.  The caller owns that setting; this
module only reads it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; it must be set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/shipflow/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Unlike a checkpoint it keeps its size known, so small tables are broadcast,
    and later steps read only the columns they use.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, key: str, name: str) -> Iterator[DataFrame]:
    """``df`` written once in buckets by ``key``: joins on it move only the other side.

    The buckets are known through a table of the session's catalog, which is
    forgotten at the end of the ``with`` block; its files are in the shared folder.
    """
    spark = df.sparkSession
    buckets, table = int(spark.conf.get("spark.sql.shuffle.partitions")), f"{name}_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", fresh_dir(spark, name)).saveAsTable(table))
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Setting ``name`` of the session is ``value`` within the ``with`` block, and as before after it."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
