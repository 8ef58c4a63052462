"""Intermediate tables of the corpus operators, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.session import fresh_dir

#: Row ids, of some 16 bytes each, that may be sent to every executor.
BROADCAST_ROWS = 500_000


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps read the written rows, so a lost executor never makes an
    expensive or order-dependent step run again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_rows(df: DataFrame, name: str) -> DataFrame:
    """``stage`` with a column ``row_id`` that tells apart rows equal in all columns."""
    return stage(df.withColumn("row_id", F.monotonically_increasing_id()), name)


def packed(docs: DataFrame, *columns: str, stored: bool = False) -> DataFrame:
    """``row_id``, the named columns, and ``row``: a struct of all columns of ``docs``.

    Operators that return whole documents carry them in ``row``, where no
    column name can clash with one of their own.  ``row_id`` is a row's place in
    its file, which every scan gives again, so a row can be looked up later.
    Rows are written first to have such places; only if ``docs`` is ``stored``,
    that is read from files with at most rows or columns left out, its own
    files serve.
    """
    docs = docs if stored else stage(docs, "rows")
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    return docs.select(place.alias("row_id"), *[docs[c] for c in columns],
                       F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` but those whose ``row_id`` is in ``dropped``.

    Up to BROADCAST_ROWS ids go to all executors, so the texts stay where they
    are; more ids are joined by shuffling both sides.
    """
    dropped = stage(dropped.select("row_id").distinct(), "dropped")
    return rows.join(F.broadcast(dropped) if dropped.count() <= BROADCAST_ROWS else dropped, "row_id", "left_anti")


def only_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """``rows`` whose ``row_id`` is in ``kept``; texts stay where they are as for ``without_rows``."""
    kept = stage(kept.select("row_id").distinct(), "kept")
    return rows.join(F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept, "row_id", "left_semi")
