"""Hashes, weights and ranks against plain Python, on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpus_samples import ODD_TEXTS, documents, words
from hypothesis import given, settings
from hypothesis import strategies as st

from shipflow.llm import ngrams, resampling
from shipflow.llm.staging import packed


def features(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(found[i:i + n]).encode()) for n in (1, 2, 3) for i in range(len(found) - n + 1)], len(found)


@pytest.mark.parametrize("step", [3, 1 << 20])
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("aB9 -.ü漢\n"), max_size=30), max_size=6), long=st.integers(0, 300))
def test_hashes_of_runs(step, texts, long):
    texts = [*texts, "x" * long + " y " + "é" * long]
    ngrams.STEP, before = step, ngrams.STEP
    try:
        got = [[] for _ in texts]
        for _, rows, hashes in ngrams.runs(pa.array(["skipped", *texts]).slice(1)):
            for row, crc in zip(rows.tolist(), hashes.tolist(), strict=True):
                got[row].append(crc)
    finally:
        ngrams.STEP = before
    assert [sorted(g) for g in got] == [sorted(features(t)[0]) for t in texts]


def expected(docs, target, percent, buckets=10_000):
    s, t = (Counter(c % buckets for x in texts for c in features(x)[0]) for texts in ([x for _, x in docs], target))
    S, T = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        found, n = features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[c % buckets] for c in found)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n))
    order = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = {r[0]: i + 1 for i, r in enumerate(order[:len(order) * percent // 100])}
    return {r[:4] + (drawn.get(r[0]),) for r in rows}


def test_scores_and_ranks(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [words(rng.randrange(40), rng.randrange(5, 60)) for _ in range(300)]
    target = [words(3, 400), None, "word"]
    docs = documents(spark, texts).repartition(7)
    rows = resampling.scored(packed(docs, "doc_id", "text").drop("row"), documents(spark, target), percent=40).drop("row_id")
    want = expected(list(enumerate(texts, 1)), target, 40)
    assert {tuple(r) for r in rows.select("doc_id", "n_features", "weight", "score", "rank").collect()} == want
    drawn = resampling.resample(docs, documents(spark, target), percent=40)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {w[0] for w in want if w[4]}


def test_ranks_with_ties_and_without_ids(spark):
    rng = random.Random(6)
    rows = [(rng.choice([-(1 << 60), -5, 0, 3, 1 << 60]), rng.choice([None, -9, *range(50), (1 << 63) - 1])) for _ in range(2000)]
    got = resampling.ranked(spark.createDataFrame(rows, "score bigint, doc_id bigint").repartition(5)).collect()
    ordered = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or 0))
    assert [tuple(r)[:2] for r in sorted(got, key=lambda r: r["rank"])] == ordered
    assert sorted(r["rank"] for r in got) == list(range(1, 2001))


def test_nothing_to_draw(spark):
    docs = documents(spark, ["a b c"])
    assert resampling.resample(docs.limit(0), docs).collect() == resampling.resample(docs, docs.limit(0)).collect() == []


def test_draws_resemble_the_target(spark):
    """Texts from the target's vocabulary are drawn first, but not all of them."""
    near, far = words(1, 60).split(), words(2, 60).split()
    rng = random.Random(7)
    texts = [" ".join(rng.choices(near if i % 10 == 0 else far, k=40)) for i in range(400)]
    drawn = resampling.resample(documents(spark, texts), documents(spark, [" ".join(rng.choices(near, k=500))]), percent=10)
    share = np.mean([(r.doc_id - 1) % 10 == 0 for r in drawn.collect()])
    assert share > 0.9
