"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies.  Documents
are lined up within their source by size, their expected copies are summed up
along the line, one random offset is added, and a document is emitted once for
each whole number that its stretch of the line crosses.  Neighbours have nearly
the same size, so the words taken differ from the target by about one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.staging import packed, stage
from shipflow.operators.ordering import group_positions
from shipflow.sources.tables import read_table

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def shares(sizes: np.ndarray, weights: np.ndarray, volume: float, most: float) -> np.ndarray:
    """Targets that share ``volume`` by weight, none above ``most`` times its size.

    What a capped target leaves over goes to the others by weight.  The targets
    are therefore ``min(most * size, weight * level)`` for one common level.
    """
    limits = most * sizes
    if limits.sum() <= volume:
        return limits
    open_, targets = np.ones(len(sizes), bool), limits.copy()
    while open_.any():
        level = (volume - limits[~open_].sum()) / weights[open_].sum()
        above = open_ & (weights * level > limits)
        if not above.any():
            targets[open_] = weights[open_] * level
            break
        open_ &= ~above
    return targets


def copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = 1.5, most: float = 2.0,
           seed: int = 0) -> DataFrame:
    """``docs`` (row_id, doc_id, source, size) with source_size, target and copies.

    The mix takes ``volume`` times all sizes.  Null is a source of its own,
    after the others.  One row per source reaches the driver, as does the list
    of weights.  The same rows and seed always give the same copies; rows
    without words get the copies that their place gives them.
    """
    docs = stage(docs.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))), "sized")
    sources = docs.groupBy("source", "source_key").agg(F.sum("size").alias("source_size")).toPandas()
    if sources.empty:
        return docs.select("*", F.lit(0).cast("bigint").alias("source_size"), F.lit(0.0).alias("target"),
                           F.lit(0).cast("bigint").alias("copies"))
    # Python orders text by code point, as Spark does.
    sources = sources.sort_values("source", key=lambda s: pd.Series([(x is None, x or "") for x in s], index=s.index))
    sizes = sources["source_size"].to_numpy(float)
    sources["target"] = shares(sizes, np.resize(weights, len(sizes)), volume * sizes.sum(), most)
    sources["each"] = np.divide(sources["target"], sizes, out=np.zeros(len(sizes)), where=sizes > 0)
    sources["offset"] = np.random.default_rng(seed).random(len(sizes))
    table = docs.sparkSession.createDataFrame(
        sources[["source_key", "source_size", "target", "each", "offset"]],
        "source_key string, source_size bigint, target double, each double, offset double")
    placed = group_positions(docs, ["source_key"], [F.col("size"), F.col("doc_id"), F.col("row_id")], "place", "bigint")
    crossed = lambda place: F.floor(place * F.col("each") + F.col("offset"))
    return placed.join(F.broadcast(table), "source_key").withColumn(
        "copies", crossed(F.col("place")) - crossed(F.col("place") - 1)).drop("each", "offset", "place")


def mix(docs: DataFrame, stored: bool = False, **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; options as for ``copies``, ``stored`` as for ``packed``."""
    rows = packed(docs, "source", "doc_id", stored=stored)
    sized = rows.select("row_id", "doc_id", "source", word_count(F.col("row.text")).alias("size"))
    taken = copies(sized, **options).filter("copies > 0").select("row_id", F.col("copies").cast("int").alias("copies"))
    return (rows.select("row_id", "row").join(taken, "row_id")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, and how many of them a weighted mix of all sources takes."""
    docs = packed(read_table(spark, root, "documents"), "doc_id", "source", "text", stored=True)
    mixed = copies(docs.select("row_id", "doc_id", "source", word_count(docs["text"]).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
