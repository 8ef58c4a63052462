"""Labelled documents to learn from, with a fixed fifth of all documents held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.llm.staging import stage

FOLDS = 5


def fold(doc_id: Column) -> Column:
    """Fold 0 to 4 of a document by the CRC-32 of its id as text; 0 is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(1)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_docs: int) -> DataFrame:
    """(text, label, fold): distinct texts of up to ``max_docs`` labelled documents.

    Only folds 1 to 4 are drawn from, in the order of a hash of the id, so a
    rerun draws the same ones.  A document or text labelled both ways counts as 1.
    The ids drawn are at most ``max_docs`` and are therefore broadcast.
    """
    drawn = (
        labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
        .filter(fold(F.col("doc_id")) != 0)
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    )
    texts = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(drawn), "doc_id")
        .groupBy("text").agg(F.max("label").alias("label"), F.min(fold(F.col("doc_id"))).alias("fold"))
    )
    return stage(texts, "labelled")
