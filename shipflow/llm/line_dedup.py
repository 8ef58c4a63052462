"""Remove lines that many documents repeat.

A first pass notes hashed lines in two Bloom filters: lines seen once, and lines
seen again.  Only lines in the second filter can be repeats, so only their
digests and places are shuffled, counted exactly and looked up.  Texts stay where
they are, unless more lines are dropped than fit in every executor: then those
with suspects are shuffled too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.staging import BROADCAST_ROWS, packed, stage
from shipflow.sources.tables import read_table

#: Size of each filter per document, up to a largest size; a fuller filter only makes more suspects.
FILTER_BYTES_PER_DOCUMENT = 16
MAX_FILTER_BYTES = 64 << 20
SEGMENT = 1 << 16
PROBES = 4
#: Dropped lines for each row that may be sent to every executor.
LINES_PER_ROW = 8
#: Keys over which the rows of one repeated line are spread.
SALTS = 32


def line_digests(text: str | None) -> list[bytes]:
    """128-bit digest of every line's key; empty for a line without a key.

    Lines end at line feeds, and a null or empty text is one empty line.  The
    key is the line without ASCII white space at both ends, A-Z lower-cased.
    """
    return [xxhash.xxh3_128_digest(key.lower()) if (key := line.strip()) else b""
            for line in (text or "").encode().split(b"\n")]


def _hashes(digests: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _bits(bitmap: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and masks of the bits that stand for the hashes, one row for each."""
    steps = np.arange(PROBES, dtype=np.uint64)
    at = (hashes[:, :1] + steps * (hashes[:, 1:] | np.uint64(1))) % np.uint64(8 * len(bitmap))
    return (at >> np.uint64(3)).astype(np.int64), np.left_shift(1, at & np.uint64(7), dtype=np.uint64).astype(np.uint8)


def contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at, mask = _bits(bitmap, hashes)
    return ((bitmap[at] & mask) == mask).all(axis=1)


def insert(bitmap: np.ndarray, hashes: np.ndarray) -> None:
    at, mask = _bits(bitmap, hashes)
    np.bitwise_or.at(bitmap, at.ravel(), mask.ravel())


def _seen(n_bytes: int):
    """Both filters over one partition's documents, as compressed segments."""
    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(n_bytes, np.uint8), np.zeros(n_bytes, np.uint8)
        for batch in batches:
            own = [_hashes(set(line_digests(t.as_py()))) for t in batch.column(0)]
            if own:
                hashes, n = np.unique(np.concatenate(own), axis=0, return_counts=True)
                insert(again, hashes[(n > 1) | contains(once, hashes)])
                insert(once, hashes)
        for i in range(0, n_bytes, SEGMENT):
            if once[i:i + SEGMENT].any():
                yield _segment(i // SEGMENT, once[i:i + SEGMENT], again[i:i + SEGMENT])
    return seen


def _segment(number: int, once: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    small = [pa.array([pa.compress(x.tobytes(), codec="zstd", asbytes=True)]) for x in (once, again)]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *small], ["segment", "once", "again"])


def _merged(n_bytes: int):
    """Segments of all partitions, sorted by number, as one pair for each number."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, once, again = -1, None, None
        for batch in batches:
            for row in batch.to_pylist():
                size = min(SEGMENT, n_bytes - row["segment"] * SEGMENT)
                a, b = (np.frombuffer(pa.decompress(row[c], size, codec="zstd"), np.uint8) for c in ("once", "again"))
                if row["segment"] != number:
                    if once is not None:
                        yield _segment(number, once, again)
                    number, once, again = row["segment"], a, b
                else:
                    # A line that two partitions have seen once is seen again.
                    again = again | b | (once & a)
                    once = once | a
        if once is not None:
            yield _segment(number, once, again)
    return merged


def seen_again(docs: DataFrame) -> np.ndarray:
    """Bloom filter of all lines that at least two documents have."""
    n_bytes = max(1024, min(MAX_FILTER_BYTES, docs.count() * FILTER_BYTES_PER_DOCUMENT))
    kind = "segment int, once binary, again binary"
    parts = (docs.select("text").mapInArrow(_seen(n_bytes), kind)
             .repartition("segment").sortWithinPartitions("segment").mapInArrow(_merged(n_bytes), kind))
    bitmap = np.zeros(n_bytes, np.uint8)
    for row in parts.select("segment", "again").toLocalIterator():
        at = row["segment"] * SEGMENT
        size = min(SEGMENT, n_bytes - at)
        bitmap[at:at + size] = np.frombuffer(pa.decompress(bytes(row["again"]), size, codec="zstd"), np.uint8)
    return bitmap


def dedup_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = False, stored: bool = False) -> DataFrame:
    """(row, n_lines, n_dropped, text) per row of ``docs``, whose columns are in ``row``.

    Lines whose key at least ``min_documents`` (2 or more) rows share are
    dropped from all of them, or from all but the row with the smallest doc_id.
    White-space lines have no key and stay.  The other lines are joined by line
    feeds; a document may end up empty.  A null text counts as an empty line.  ``stored`` as for
    ``packed``.
    """
    repeats = docs.sparkSession.sparkContext.broadcast(seen_again(docs))

    @F.pandas_udf("array<struct<line: int, key: binary>>")
    def suspects(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            digests = line_digests(text)
            at = [i for i, d in enumerate(digests) if d]
            hit = contains(repeats.value, _hashes(digests))
            found.append([{"line": i, "key": digests[i]} for i, h in zip(at, hit, strict=True) if h])
        return pd.Series(found)

    @F.pandas_udf("string")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        def left(text: str, gone: np.ndarray | None) -> str:
            if gone is None:
                return text
            gone = set(gone.tolist())
            return "\n".join([line for i, line in enumerate(text.split("\n")) if i not in gone])
        return pd.Series([left(t or "", d) for t, d in zip(texts, dropped, strict=True)], dtype=object)

    rows = packed(docs, "doc_id", "text", stored=stored)
    marked = stage(rows.select("row_id", "doc_id", suspects("text").alias("suspects")), "lines")
    lines = marked.select("row_id", "doc_id", F.explode("suspects").alias("s")).select("row_id", "doc_id", "s.*")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    common = (
        lines.groupBy("key", "row_id").agg(F.min(place).alias("place"))
        .groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
        .filter(F.col("n") >= min_documents).select("key", F.col("first.row_id").alias("first_row"))
    )
    # One line may be in most documents: its rows are dealt out over several keys.
    salted = common.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dropped = lines.withColumn("salt", F.pmod(F.xxhash64("row_id"), F.lit(SALTS)).cast("int")).join(salted, ["key", "salt"])
    if keep_first:
        dropped = dropped.filter(F.col("row_id") != F.col("first_row"))
    dropped = stage(dropped.groupBy("row_id").agg(F.collect_set("line").alias("dropped")), "dropped-lines")
    n_rows, n_lines = dropped.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("dropped")), F.lit(0))).first()
    text, packs = F.col("row.text"), rows.select("row_id", "row")
    if max(n_rows, n_lines / LINES_PER_ROW) <= BROADCAST_ROWS:
        joined = packs.join(F.broadcast(dropped), "row_id", "left")
    else:
        clean = F.size(suspects(text)) == 0
        joined = packs.filter(~clean).join(dropped, "row_id", "left").unionByName(
            packs.filter(clean).withColumn("dropped", F.lit(None).cast("array<int>")))
    return joined.select(
        "row", F.size(F.split(F.coalesce(text, F.lit("")), "\n")).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        without(text, F.col("dropped")).alias("text"))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    kept = dedup_lines(read_table(spark, root, "documents").select("doc_id", "text"), stored=True)
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
