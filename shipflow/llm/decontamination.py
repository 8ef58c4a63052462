"""Benchmark passages in documents, by a prefix-filtered join of word shingles.

A window is a run of item words that must not occur in training text.  To hold
a window, a document must hold every shingle of it, so it is enough to join on
one: the rarest in the corpus.  Candidates must leave room for the whole window
around that shingle, and are then compared with it word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.bloom import build
from shipflow.llm.staging import packed, stage, without_rows
from shipflow.llm.url_filters import lower_ascii
from shipflow.session import reliable_checkpoint
from shipflow.sources.tables import read_table

#: Words that are compared as one; shorter items are one shingle each.
SHINGLE_WORDS = 5
#: Largest filter that is sent to the executors; a fuller one lets more rows into the exact join.
MAX_FILTER_BYTES = 64 << 20


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters (A-Z lower-cased) and all non-ASCII characters."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """(item_id, window): every run of ``window_words`` item words; a shorter item is one window."""
    split = items.select("item_id", words(items["text"]).alias("words")).filter(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))))
    return (split.select("item_id", "words", starts.alias("start"))
            .select("item_id", F.slice("words", F.col("start"), window_words).alias("window")).distinct())


def _shingles(of: str, length: int) -> Column:
    """Structs (pos, shingle hash) of all runs of ``length`` words in the array column ``of``."""
    at = F.when(F.size(of) >= length, F.sequence(F.lit(1), F.size(of) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.struct(i.alias("pos"), F.xxhash64(F.slice(of, i, length)).alias("shingle")))


def _with_occurrences(docs: DataFrame, items: DataFrame, window_words: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` (row_id, text and others) written with n_words, not text; and its (row_id, start, end, window)."""
    windows = reliable_checkpoint(item_windows(items, window_words).select("window").distinct())
    parts = reliable_checkpoint(windows.select(
        "window", F.least(F.size("window"), F.lit(SHINGLE_WORDS)).alias("length")).select(
        "window", "length", F.explode(F.when(F.col("length") == SHINGLE_WORDS, _shingles("window", SHINGLE_WORDS))
                                      .otherwise(F.array(F.struct(F.lit(1).alias("pos"), F.xxhash64("window").alias("shingle")))))
        .alias("s")).select("window", "length", F.col("s.pos").alias("offset"), "s.shingle"))
    lengths = sorted(r[0] for r in parts.select("length").distinct().collect())  # at most SHINGLE_WORDS
    known = build(parts.select(F.col("shingle").alias("key")), parts.count(), 16, MAX_FILTER_BYTES)

    margin = window_words - SHINGLE_WORDS

    def in_reach(length: int) -> Column:
        """Shingles of this length that items may have, each with the words a window around it can take."""
        around = margin if length == SHINGLE_WORDS else 0
        return F.transform(
            F.filter(_shingles("words", length), lambda s: known.contains(s["shingle"])),
            lambda s: F.struct(
                s["pos"].alias("pos"), s["shingle"].alias("shingle"),
                F.greatest(s["pos"] - around, F.lit(1)).alias("from"),
                F.slice("words", F.greatest(s["pos"] - around, F.lit(1)), length + 2 * around).alias("near")))

    found = F.flatten(F.array(*[in_reach(n) for n in lengths])) if lengths else F.array().cast(
        "array<struct<pos: int, shingle: bigint, from: int, near: array<string>>>")
    scanned = docs.select("*", words(F.col("text")).alias("words"))
    scanned = stage(scanned.select(
        *[c for c in docs.columns if c != "text"], F.size("words").cast("bigint").alias("n_words"), found.alias("found")),
        "shingles")

    hits = scanned.select("row_id", "n_words", F.explode("found").alias("hit")).select("row_id", "n_words", "hit.*")
    counts = hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    # A window with a shingle that no document has cannot occur; the others are joined on their rarest.
    rarest = (
        parts.join(counts, "shingle", "left")
        .groupBy("window").agg(
            F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest"))
        .filter("rarest.n > 0").select("window", "rarest.offset", "rarest.shingle")
    )
    start = F.col("pos") - F.col("offset") + 1
    return scanned.drop("found"), (
        hits.join(rarest, "shingle")
        .select("row_id", "n_words", "window", "near", "from", start.alias("start"),
                (start + F.size("window") - 1).alias("end"))
        .filter((F.col("start") >= 1) & (F.col("end") <= F.col("n_words")))
        .filter(F.slice("near", F.col("start") - F.col("from") + 1, F.size("window")) == F.col("window"))
        .select("row_id", "start", "end", "window")
    )


def _covered(spans: Column) -> Column:
    """Number of positions in an array of structs (start, end), overlaps counted once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda seen, s: F.struct(
        F.greatest(seen["end"], s["end"]).alias("end"),
        (seen["n"] + F.greatest(s["end"] - F.greatest(seen["end"], s["start"] - 1), F.lit(0))).alias("n")), lambda x: x["n"])


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 10, stored: bool = False) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) per row of ``docs`` (doc_id, text).

    ``n_hit`` counts the words inside any occurrence of an item's window, and
    ``item_ids`` are the ids, as text and in order, of items with one.  Null and
    empty texts have no words; items without an id count only in ``n_hit``.
    ``stored`` as for ``packed``.
    """
    rows, occurrences = _with_occurrences(packed(docs, "doc_id", "text", stored=stored).drop("row"), items, window_words)
    occurrences = reliable_checkpoint(occurrences)
    hit = occurrences.groupBy("row_id").agg(_covered(F.collect_set(F.struct("start", "end"))).alias("n_hit"))
    owners = (
        occurrences.select("row_id", "window").distinct().join(item_windows(items, window_words), "window")
        .groupBy("row_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    return (
        rows.join(hit, "row_id", "left").join(owners, "row_id", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window_words: int = 10, stored: bool = False) -> DataFrame:
    """``docs`` without the documents in which any window of an item occurs; ``stored`` as for ``packed``."""
    rows = packed(docs, "text", stored=stored)
    _, occurrences = _with_occurrences(rows.drop("row"), items, window_words)
    return without_rows(rows, occurrences).select("row.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), stored=True)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
