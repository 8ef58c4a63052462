"""Shares, copies and words of a mix."""

import numpy as np
from corpus_samples import ODD_TEXTS, documents, words
from pyspark.sql import functions as F

from shipflow.llm.mixing import copies, mix, shares, word_count
from shipflow.llm.staging import packed


def test_shares_are_capped_and_used_up():
    rng = np.random.default_rng(4)
    for _ in range(200):
        sizes, weights = rng.integers(0, 50, 6).astype(float), rng.integers(1, 4, 6).astype(float)
        got = shares(sizes, weights, 1.5 * sizes.sum(), 2.0)
        assert np.isclose(got.sum(), 1.5 * sizes.sum()) and (got <= 2 * sizes + 1e-9).all()
        free = got < 2 * sizes - 1e-9
        assert np.ptp(got[free] / weights[free]) < 1e-9 if free.any() else True


def test_sources_meet_their_targets(spark):
    """One source holds most documents; null is a source too."""
    texts = [words(i, 10 + i % 90) for i in range(900)] + ODD_TEXTS[:8]
    docs = documents(spark, texts, ["a", "a", "a", "a", None, "b", "B"])
    rows = packed(docs, "doc_id", "source", "text")
    sized = rows.select("row_id", "doc_id", "source", word_count(F.col("text")).alias("size"))
    got = copies(sized).collect()
    assert sorted(r.size for r in got) == sorted(len((t or "").encode().split()) for t in texts)
    for source in ("a", "b", "B", None):
        own = [r for r in got if r.source == source]
        assert all(0 <= r.copies <= 2 for r in own)
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 2 * max(r.size for r in own)
    assert sorted(map(repr, got)) == sorted(map(repr, copies(sized).collect()))
    mixed = mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)


def test_no_documents(spark):
    assert mix(documents(spark, ["a"]).limit(0)).collect() == []
