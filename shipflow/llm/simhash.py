"""Near-duplicate documents by 64-bit SimHash fingerprints a few bits apart.

Fingerprints within ``max_bits`` of each other agree on at least one of
``max_bits + 1`` equal blocks of bits.  Each distinct fingerprint is therefore
dealt out once per block, and fingerprints that share a block meet in one task.
There they form binary tries, which are joined with themselves: pairs of nodes
are walked down together, differing bits add up, and a pair is dropped as soon
as they exceed the budget.  Blocks shared by very many fingerprints are dealt
out as pairs of fragments, so no task holds a whole popular block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.staging import packed, stage, stage_rows, without_rows
from shipflow.operators.graph_algorithms import star_forest
from shipflow.sources.tables import read_table

SEED = 42
#: Distinct fingerprints of one block that a task joins; larger blocks are split.
FRAGMENT = 50_000
#: Node pairs, or links, that a task holds at a time.
FRONTIER = 500_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    bit is set if it is set in over half the shingles' XXH64 values.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
    octets = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(octets), 1 << 16):
        counts += np.unpackbits(octets[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(octets)).view(">i8")[0])


def fingerprints(text, shingle_words: int):
    """Column of SimHash fingerprints (bigint) of a text column."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return of(text)


def close_pairs(keys: np.ndarray, starts: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of keys of one group at most ``max_bits`` apart.

    ``keys`` holds distinct sorted uint64 values per group; group g is
    ``keys[starts[g]:starts[g + 1]]``.  A trie node is a range of a group's keys
    that agree in all higher bits.
    """
    lo, hi = starts[:-1].astype(np.int64), starts[1:].astype(np.int64)
    work = [(63, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while work:
        bit, pairs = work.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            work += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        a0, a1, b0, b1, bits = pairs
        same = a0 == b0
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        leaf = single & ~same
        if leaf.any():
            a, b = a0[leaf], b0[leaf]
            near = np.bitwise_count(keys[a] ^ keys[b]) <= max_bits
            yield a[near], b[near]
        pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        a0, a1, b0, b1, bits = pairs
        same = a0 == b0
        # Within a node the keys whose next bit is 0 come first.
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        below = np.concatenate([
            np.stack([a0, am, b0, bm, bits]), np.stack([am, a1, bm, b1, bits]),
            np.stack([a0, am, bm, b1, bits + 1]), np.stack([am, a1, b0, bm, bits + 1])[:, ~same]], axis=1)
        keep = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        work.append((bit - 1, below[:, keep]))


def as_stars(n: int, links: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The same connections among n items with one link for each item but the first of its piece."""
    a, b = (np.concatenate(x) for x in zip(*links, strict=True))
    label = np.arange(n)
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while (label[label] != label).any():
            label = label[label]
    child = np.flatnonzero(label != np.arange(n))
    return child, label[child]


def _join_tries(max_bits: int):
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        part, shift, turned = (table[c].to_numpy() for c in ("part", "shift", "turned"))
        keys = turned.view(np.uint64) ^ np.uint64(1 << 63)
        starts = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]])
        links, waiting = [], 0
        for a, b in close_pairs(keys, starts, max_bits):
            links.append((a, b))
            waiting += len(a)
            if waiting > FRONTIER:
                links = [as_stars(len(keys), links)]
                waiting = 0
        if not links:
            return
        child, parent = as_stars(len(keys), links)
        s = shift.astype(np.uint64)
        whole = np.where(s == 0, keys, (keys >> s) | (keys << (np.uint64(64) - s) % np.uint64(64))).view(np.int64)
        a, b = whole[child], whole[parent]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["child", "parent"])
    return joined


def links_between(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(child, parent): links that connect all fingerprints ``fp`` at most ``max_bits`` apart.

    ``distinct`` has each fingerprint once.  The result connects the same
    fingerprints as all close pairs would, with fewer links.
    """
    blocks = max_bits + 1
    width = 64 // blocks
    shifts = F.explode(F.array(*[F.lit(i * width) for i in range(blocks)])).alias("shift")
    turned = distinct.select("fp", shifts).select(
        "shift", F.expr("shiftleft(fp, shift) | if(shift = 0, 0L, shiftrightunsigned(fp, 64 - shift))").alias("turned"))
    dealt = turned.withColumn("block", F.expr(f"shiftrightunsigned(turned, {64 - width})"))
    popular = (dealt.groupBy("shift", "block").agg(F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") > FRAGMENT)
               .select("shift", "block", F.ceil(F.col("n") / FRAGMENT).cast("int").alias("pieces")))
    mine = F.pmod(F.xxhash64("turned"), F.col("pieces")).cast("int")
    spread = (
        dealt.join(popular, ["shift", "block"], "left")
        .withColumn("pieces", F.coalesce("pieces", F.lit(1)))
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select(F.xxhash64("shift", "block", F.least("mine", "other"), F.greatest("mine", "other")).alias("part"),
                "shift", F.expr("turned ^ shiftleft(1L, 63)").alias("turned"))  # sorts as unsigned
    )
    return (
        spread.repartition("part").sortWithinPartitions("part", "turned")
        .mapInArrow(_join_tries(max_bits), "child bigint, parent bigint")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(row_id, doc_id, fp, component_id) per row of ``docs`` (doc_id, text), which is written once.

    Fingerprints link at ``max_bits`` or fewer differing bits, and
    ``component_id`` is the smallest doc_id that links reach.  Null and empty
    texts have fingerprint 0 and link like any other; equal rows stay apart.
    """
    marked = stage_rows(docs.select("doc_id", fingerprints(docs["text"], shingle_words).alias("fp")), "simhash")
    return marked.join(components(marked, max_bits), "fp").select("row_id", "doc_id", "fp", "component_id")


def components(marked: DataFrame, max_bits: int) -> DataFrame:
    """(fp, component_id, centre) per distinct fingerprint of ``marked`` (doc_id, fp).

    ``centre`` is one fingerprint of the component.  It tells components apart
    where ids are null or stand for several texts.
    """
    distinct = stage(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    stars = star_forest(links_between(distinct.select("fp"), max_bits))
    labelled = (distinct.join(stars, distinct["fp"] == stars["child"], "left")
                .select("fp", "first_id", F.coalesce("parent", "fp").alias("centre")))
    smallest = labelled.groupBy("centre").agg(F.min("first_id").alias("component_id"))
    return labelled.join(smallest, "centre").select("fp", "component_id", "centre")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, stored: bool = False) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest doc_id, once.

    ``stored`` as for ``packed``.
    """
    rows = packed(docs, "doc_id", "text", stored=stored)
    marked = stage(rows.select("row_id", "doc_id", fingerprints(rows["text"], shingle_words).alias("fp")), "simhash")
    grouped = marked.join(components(marked, max_bits), "fp")
    # Null ids come last; among rows with the smallest id the first by place stays.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    firsts = grouped.groupBy("centre").agg(F.min(order).alias("first")).select(F.col("first.row_id").alias("row_id"))
    return without_rows(rows, marked.join(firsts, "row_id", "left_anti")).select("row.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
