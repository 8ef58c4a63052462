"""Toxic passages: exact segments, and accuracy on documents not learnt from."""

import itertools
import random

import pytest
from corpus_samples import ODD_TEXTS, documents, words
from pyspark.sql import functions as F

from shipflow.llm.toxicity import ToxicityModel, drop_toxic, maximal_segments, toxic_passages, toxicity, train


def recursive_segments(scores, offset=0):
    """The definition: the best segment, then the same left and right of it."""
    best = max(((sum(scores[a:b]), a - b, -a, a, b) for a, b in itertools.combinations(range(len(scores) + 1), 2)), default=(0,))
    if best[0] <= 0:
        return []
    total, _, _, a, b = best
    return [*recursive_segments(scores[:a], offset), (a + offset, b + offset, total), *recursive_segments(scores[b:], offset + b)]


def test_segments_match_their_definition():
    rng = random.Random(3)
    for _ in range(300):
        # Distinct powers leave no ties between segments.
        scores = [-1.0 if rng.random() < 0.6 else rng.random() * 4 for _ in range(rng.randint(0, 12))]
        got = maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0], -1.0)
        assert [(a, b, pytest.approx(s)) for a, b, s in recursive_segments(scores)] == got


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented insults stand in for real ones."""
    rng, insults = random.Random(5), ["blargface", "snorkwit", "gloobhead"]
    texts, toxic = [], []
    for i in range(900):
        own = words(i, rng.randint(20, 120)).split()
        toxic.append(int(i % 6 == 0))
        if toxic[-1]:
            for _ in range(3):
                own.insert(rng.randint(0, len(own)), rng.choice(insults))
        texts.append(" ".join(own))
    docs = documents(spark, texts + ODD_TEXTS)
    return docs, spark.createDataFrame([(i + 1, t) for i, t in enumerate(toxic)] + [(901, 0), (None, 1), (1, None)], "doc_id bigint, toxic int")


def test_held_out_documents(spark, labelled):
    docs, labels = labelled
    model = train(docs, labels)
    scored = docs.select("doc_id", "text", toxicity(docs["text"], model).alias("p")).join(labels.dropna(), "doc_id")
    held_out = scored.filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).collect()
    assert len(held_out) > 100
    assert sum((r.p >= 0.5) != r.toxic for r in held_out) <= 2
    assert {r.doc_id for r in toxic_passages(docs, model).collect()} >= {r.doc_id for r in held_out if r.toxic}
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.filter("doc_id > 900").count() == len(ODD_TEXTS)


def test_without_labels_nothing_is_toxic(spark, labelled):
    docs, labels = labelled
    model = train(docs, labels.limit(0))
    assert model == ToxicityModel() and model.score("blargface") == 0
    assert train(docs.limit(0), labels) == ToxicityModel()


def test_near_copies_count_as_one_text(spark):
    """A made-up insult in many near copies of one text and in some unrelated ones."""
    copied = [*words(1, 30).split(), "blargface", *words(2, 30).split()]
    copies = [" ".join([*copied[:i % 60], words(i, 1), *copied[i % 60:]]) for i in range(100)]
    unrelated = [f"{words(i, 15)} blargface {words(i + 1, 15)}" for i in range(100, 130)]
    docs = documents(spark, copies + unrelated + [words(i, 30) for i in range(1000, 1600)])
    model = train(docs, spark.createDataFrame([(i + 1, int(i < 130)) for i in range(730)], "doc_id bigint, toxic int"))
    assert set(model.weights) & set(copied) == {"blargface"}


def test_weaker_words_count_besides_a_very_frequent_one(spark):
    """Made-up insults: one in nearly all toxic texts, one in some of them and in a few clean ones."""
    texts = [words(i, 10) + " blargface" * (i < 140) + " snorkwit" * (90 <= i < 195) for i in range(3000)]
    labels = spark.createDataFrame([(i + 1, int(i < 150)) for i in range(3000)], "doc_id bigint, toxic int")
    model = train(documents(spark, texts), labels)
    assert set(model.weights) == {"blargface", "snorkwit"}
    assert 0 < model.weights["snorkwit"] * 2 < model.weights["blargface"]
