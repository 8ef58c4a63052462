"""Exactly equal documents, found by sorting their contents.

Sampled splitters deal the texts out in ranges, each range is sorted, and equal
texts are then neighbours that a full comparison confirms.  Ranges are cut by
the first characters, then a digest of the whole text, then the id, so the
splitters stay short and a text with very many copies spreads over several
ranges.  Only runs at the ends of a range can go on in the next one: their
totals, two for each range, are added up at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.staging import stage
from shipflow.sources.tables import read_table

#: Characters of a text that the splitters hold.
LEAD = 32
_NO_ID = np.iinfo(np.int64).min


def _runs(keep_largest: bool):
    """Mark each sorted row with its run of equal texts within the partition."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, fresh, before = [], [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            text = batch.column("text")
            new = np.ones(len(text), bool)
            new[0] = before is None or text[0].as_py() != before
            if len(text) > 1:
                new[1:] = pc.not_equal(text.slice(1), text.slice(0, len(text) - 1)).to_numpy(zero_copy_only=False)
            before = text[-1].as_py()
            fresh.append(new)
            ids.append(batch.column("doc_id"))
            digests.append(batch.column("text_sha256"))
        if not ids:
            return
        doc_id = pa.chunked_array(ids)
        value = pc.fill_null(doc_id, _NO_ID).to_numpy()
        starts = np.flatnonzero(np.concatenate(fresh))
        sizes = np.diff(np.append(starts, len(value)))
        run = np.repeat(np.arange(len(starts)), sizes)
        # The last row of each run in order of id is the one to keep; rows without an id come first.
        rank = value if keep_largest else np.where(value == _NO_ID, value, -value)
        best = np.lexsort((np.arange(len(value)), rank, run))[starts + sizes - 1]
        chosen = np.zeros(len(value), bool)
        chosen[best] = True
        keep = value[best][run]
        yield from pa.table({
            "doc_id": doc_id, "text_sha256": pa.chunked_array(digests),
            "keep_id": pa.array(keep, mask=keep == _NO_ID), "group_size": sizes[run], "chosen": chosen,
            "range": np.full(len(value), TaskContext.get().partitionId(), np.int64),
            "at_end": (run == 0) | (run == len(starts) - 1),
        }).combine_chunks().to_batches()
    return runs


def exact_duplicates(docs: DataFrame, normalise: Callable[[Column], Column] = lambda text: text,
                     keep_largest: bool = False) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) per row of ``docs`` (doc_id, text).

    Texts are equal if ``normalise`` makes them so; null counts as empty.  Of
    each group one row stays, the one with the smallest (or largest) doc_id.
    Rows without an id stay only where the whole group has none, and of rows
    equal in both columns one stays.
    """
    text = normalise(F.coalesce("text", F.lit("")))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    order = [F.substring("text", 1, LEAD), F.col("text_sha256"), F.col("doc_id")]
    marked = stage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _runs(keep_largest), "doc_id bigint, text_sha256 string, keep_id bigint, group_size bigint, "
                                 "chosen boolean, range bigint, at_end boolean"), "sorted")
    # Ranges are cut between ids too, so the ends of several ranges may hold one text.
    rank = F.col("keep_id") if keep_largest else -F.col("keep_id")
    ends = (
        marked.filter("at_end and chosen").groupBy("text_sha256")
        .agg(F.sum("group_size").alias("all"), F.max(F.struct(rank.alias("rank"), "range", "keep_id")).alias("best"))
    )
    whole = marked.filter("not at_end").select("doc_id", "keep_id", "group_size", F.col("chosen").alias("kept"), "text_sha256")
    split = marked.filter("at_end").join(F.broadcast(ends), "text_sha256").select(
        "doc_id", "best.keep_id", F.col("all").alias("group_size"),
        (F.col("chosen") & (F.col("range") == F.col("best.range"))).alias("kept"), "text_sha256")
    return whole.unionByName(split)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and the newest of each group, which stays."""
    return exact_duplicates(read_table(spark, root, "documents"), keep_largest=True)
