"""Fingerprints bit by bit, and groups against all pairs."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from corpus_samples import ODD_TEXTS, documents, words

from shipflow.llm import simhash


def test_fingerprint_by_definition():
    for text in [*ODD_TEXTS, "One two THREE four", "a b"]:
        own = (text or "").encode().lower().split()
        shingles = [b" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) % (1 << 64) == want


@pytest.mark.parametrize("fragment", [50_000, 20])
def test_groups_against_all_pairs(spark, monkeypatch, fragment):
    """Clusters of close fingerprints; small fragments split the popular blocks."""
    monkeypatch.setattr(simhash, "FRAGMENT", fragment)
    rng = random.Random(2)
    fps = {rng.getrandbits(64) for _ in range(150)} | {0}
    for centre in [*sorted(fps)[:6]]:
        for _ in range(40):
            centre ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            fps.add(centre)
    fps = np.array(sorted(fps), np.uint64)
    group = np.arange(len(fps))
    near = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 3
    while ((least := np.where(near, group[None, :], len(fps)).min(axis=1)) != group).any():
        group = least
    marked = spark.createDataFrame([(i, int(f.astype(np.int64))) for i, f in enumerate(fps)], "doc_id bigint, fp bigint")
    got = {r.fp: r.component_id for r in simhash.components(marked, 3).collect()}
    assert [got[int(f.astype(np.int64))] for f in fps] == group.tolist()


def test_one_document_of_each_group_stays(spark):
    long = words(1, 400)
    docs = documents(spark, [long, long + " end", words(2, 400), words(3, 50), words(3, 50), *ODD_TEXTS])
    docs = docs.unionAll(docs.filter("doc_id = 4"))
    kept = simhash.drop_near_duplicates(docs)
    groups = simhash.near_duplicates(docs).collect()
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({r.component_id: 1 for r in groups})
    assert simhash.drop_near_duplicates(docs.limit(0)).collect() == []


def test_different_texts_stay_whatever_their_ids(spark):
    """Null ids, and one id for several texts."""
    texts = [words(i, 100) for i in range(6)]
    docs = spark.createDataFrame([*zip([None, None, None, 7, 7, 8], texts, strict=True), (None, texts[0])], "doc_id bigint, text string")
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) == sorted(texts)
