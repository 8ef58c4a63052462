"""Byte transfers against all ways to move blocks, and balanced shards."""

import itertools
import zlib

from corpus_samples import ODD_TEXTS, documents, words
from pyspark.sql import functions as F

from shipflow.llm import sharding
from shipflow.llm.sharding import rebalance, rewrite_affected, transfers


def test_transfers_move_only_what_is_too_much():
    for held in itertools.product([0, 3, 7, 10], repeat=4):
        goal = [sum(held) // 4 + (i < sum(held) % 4) for i in range(4)]
        sent = transfers(list(held), goal)
        after = [h + sum(v for (_, j), v in sent.items() if j == i) - sum(v for (j, _), v in sent.items() if j == i)
                 for i, h in enumerate(held)]
        assert after == goal
        assert sum(sent.values()) == sum(max(0, h - g) for h, g in zip(held, goal))


def sized(docs):
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("bigint").alias("size"))


def test_shards_are_even_even_with_many_copies(spark, scratch):
    texts = [words(i, 20 + i % 50) for i in range(600)] + [words(0, 40)] * 300 + ODD_TEXTS
    docs = sized(documents(spark, texts))
    placed = rebalance(docs, F.col("block") % 4, 4, blocks=256).cache()
    sizes = [r.b for r in placed.groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 0.01 * sum(sizes)
    for r in placed.groupBy("shard").agg(F.collect_list("slot").alias("slots")).collect():
        assert sorted(r.slots) == list(range(len(r.slots)))
    changed = rewrite_affected(placed, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == placed.filter(F.col("shard").isin(changed)).count()


def test_no_documents(spark):
    assert rebalance(sized(documents(spark, ["a"]).limit(0)), F.col("block") % 4, 4).collect() == []


def test_texts_move_to_the_shard_files(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(sharding, "rewrite_affected", lambda docs, path: written.append((path, rewrite_affected(docs, path))) or written[-1][1])
    docs = documents(spark, [words(i, 20 + i % 50) for i in range(300)] + ODD_TEXTS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in sharding.sharded_documents(spark, scratch, 4).collect()}
    (path, changed), = written
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert changed and found.keys() == texts.keys()
    assert {r.doc_id: (r.shard, r.text) for r in spark.read.parquet(path).collect()} == {
        i: (r.shard, texts[i]) for i, r in found.items() if r.shard in changed}
    assert all(r.text_crc32 == zlib.crc32((texts[i] or "").encode()) for i, r in found.items())
