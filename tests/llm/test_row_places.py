"""Operators on documents that come from files but are not their rows one by one."""

import pytest
from corpus_samples import documents, words
from pyspark.sql import functions as F

from shipflow.llm import line_dedup, mixing
from shipflow.llm.decontamination import contamination, drop_contaminated
from shipflow.llm.simhash import drop_near_duplicates


@pytest.fixture()
def exploded(spark, scratch):
    """Each stored row gives two documents: its own text, and a text that all rows share."""
    shared = "shared line\n" + words(99, 60)
    documents(spark, [f"{words(i, 40)}\nown line {i}" for i in range(12)]).write.parquet(f"{scratch}/docs")
    stored = spark.read.parquet(f"{scratch}/docs")
    twice = stored.withColumn("text", F.explode(F.array("text", F.lit(shared))))
    return twice.withColumn("doc_id", F.when(F.col("text") == shared, F.col("doc_id") + 100).otherwise(F.col("doc_id")))


def test_one_near_duplicate_stays(exploded):
    assert sorted(r.doc_id for r in drop_near_duplicates(exploded).collect()) == [*range(1, 13), 101]


@pytest.mark.parametrize("sent", [500_000, 0])
def test_repeated_lines_go(exploded, monkeypatch, sent):
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", sent)
    got = {r.row.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.dedup_lines(exploded, min_documents=2).collect()}
    assert got == {i: (2, 0, f"{words(i - 1, 40)}\nown line {i - 1}") for i in range(1, 13)} | {
        i: (2, 2, "") for i in range(101, 113)}


def test_benchmark_passages(spark, exploded):
    items = spark.createDataFrame([(1, words(99, 60))], "item_id int, text string")
    hits = {r.doc_id: r.n_hit for r in contamination(exploded, items).collect()}
    assert hits == {i: 60 if i > 100 else 0 for i in [*range(1, 13), *range(101, 113)]}
    assert {r.doc_id for r in drop_contaminated(exploded, items).collect()} == set(range(1, 13))


def test_mix_takes_every_row(exploded):
    got = mixing.mix(exploded, weights=(1.0,), volume=2.0)
    assert sorted(r.doc_id for r in got.collect()) == sorted(2 * [*range(1, 13), *range(101, 113)])
