"""Draw the documents that look most like a target text collection (importance resampling).

Each run of one to three words falls in one of a fixed number of buckets.  How
much likelier a bucket is in the target than in the corpus gives its gain, and
a document's weight is the sum of its gains.  Weights with random noise of a
Gumbel distribution, largest first, are a draw without replacement in
proportion to importance.

The order comes from parallel sorting by regular sampling: each task sorts a
run of scores, rows at regular places of all runs give the splitters, each range
between splitters is merged from its segments, and the numbers of rows in the
ranges before give every row its exact rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.ngrams import runs
from shipflow.llm.staging import only_rows, packed, stage
from shipflow.sources.tables import read_table

BUCKETS = 10_000
#: Shorter documents are not drawn.
LEAST_WORDS = 20
#: Rows of the sorted runs that the driver receives to choose splitters, at most, besides one for each run.
SAMPLES = 100_000


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often the runs of words of all ``texts`` (text, no nulls) fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in runs(batch.column(0)):
                total += np.bincount(found % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    found = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():  # one row for each bucket
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-odds that a bucket's words come from the target, rounded down."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weighed(gain: np.ndarray):
    """Replace the last column, a text, by its number of words, number of runs and weight."""
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            words, features, weight = (np.zeros(n, np.int64) for _ in range(3))
            for length, row, found in runs(batch.column("text")):
                if not len(row):
                    continue
                # Rows ascend, so each one's gains are next to each other.
                first = np.flatnonzero(np.diff(row, prepend=-1))
                counts = np.diff(np.append(first, len(row)))
                features[row[first]] += counts
                words[row[first]] += counts * (length == 1)
                weight[row[first]] += np.add.reduceat(gain[found % np.uint32(len(gain))], first)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(words), pa.array(features), pa.array(weight)],
                [*batch.schema.names[:-1], "n_words", "n_features", "weight"])
    return weighed


def importance(docs: DataFrame, target: DataFrame, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` (row_id, doc_id, text) with n_words, n_features, weight and score instead of the text.

    ``target`` has a column text.  Null texts have no words and weight 0.  The
    noise in ``score`` depends on the seed and the doc_id alone; rows without
    an id share theirs.
    """
    docs = docs.select("row_id", F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target.select(F.coalesce("text", F.lit("")).alias("text")), buckets))
    place = docs.schema["row_id"].dataType.simpleString()
    found = docs.mapInArrow(_weighed(gain), f"row_id {place}, doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return found.withColumn("score", F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(part))))


def _keys(score: np.ndarray, doc_id: pa.Array) -> np.ndarray:
    """Byte strings in the order of largest score, then smallest id, then no id."""
    least = np.uint64(1 << 63)
    # With its first bit turned a signed number sorts as an unsigned one.
    ids = doc_id.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False).view(np.uint64) ^ least
    return np.ascontiguousarray(np.stack([~(score.view(np.uint64) ^ least), ids], 1).astype(">u8")).view("S16")[:, 0]


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` (score, doc_id and others) with ``rank``, from 1 for the largest score.

    Equal scores go by smallest doc_id, rows without an id last; rows equal in
    both take neighbouring ranks.  No task sees more than one run or range.
    """
    spark, order = rows.sparkSession, [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_runs = stage(rows.sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "runs")
    step = max(1, sorted_runs.count() // SAMPLES)
    place = F.col("place").bitwiseAND((1 << 33) - 1)  # within the run
    samples = sorted_runs.filter(place % step == step // 2).select("score", "doc_id").toArrow().combine_chunks()
    keys = np.sort(_keys(samples["score"].to_numpy(), samples["doc_id"].combine_chunks()))
    splitters = keys[np.arange(1, ranges) * len(keys) // ranges] if len(keys) else keys

    names = rows.columns

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _keys(batch.column("score").to_numpy(), batch.column("doc_id"))
            segment = np.searchsorted(splitters, own, side="left").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], [*batch.schema.names, "segment"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    merged = stage(
        sorted_runs.select(*names).mapInArrow(dealt, f"{columns}, segment int")
        .repartitionById(ranges, F.col("segment")).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "ranked")
    sizes = dict(merged.groupBy("segment").count().collect())  # one row for each range
    before = np.cumsum([0, *[sizes.get(i, 0) for i in range(ranges - 1)]]).tolist()
    offset = F.get(F.array(*map(F.lit, before)).cast("array<bigint>"), F.col("segment"))
    return merged.select(*names, (offset + F.col("place") + 1).alias("rank"))


def scored(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = LEAST_WORDS, **options) -> DataFrame:
    """(row_id, doc_id, n_features, weight, score, rank) of every row of ``docs`` (row_id, doc_id, text).

    ``percent`` of the documents with at least ``least_words`` words are drawn
    and have a rank; the others have none.  Options as for ``importance``.
    """
    weighed = stage(importance(docs, target, **options), "importance")
    in_play = F.col("n_words") >= least_words
    drawn = weighed.filter(in_play).count() * percent // 100
    places = ranked(weighed.filter(in_play)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = weighed.filter(~in_play).withColumn("rank", F.lit(None).cast("bigint"))
    return places.unionByName(rest).drop("n_words")


def resample(docs: DataFrame, target: DataFrame, stored: bool = False, **options) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) drawn to resemble ``target`` (text).

    Options as for ``scored``; for ``stored`` see ``staging.packed``.
    """
    rows = packed(docs, "doc_id", "text", stored=stored)
    drawn = scored(rows.drop("row"), target, **options).filter("rank is not null")
    return only_rows(rows.select("row_id", "row"), drawn).select("row.*")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weight and noisy score of every document against the benchmark, and the rank of those drawn."""
    docs = packed(read_table(spark, root, "documents"), "doc_id", "text", stored=True).drop("row")
    return scored(docs, read_table(spark, root, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")
