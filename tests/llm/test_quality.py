"""Quality scores: right gradients, and accuracy on documents not learnt from."""

import numpy as np
from corpus_samples import ODD_TEXTS, documents, words
from pyspark.sql import functions as F

from shipflow.llm.quality import FEATURES, AttentionModel, fit, passages, quality, train


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    sizes, labels = [1, 4, 2], np.array([1.0, 0.0, 1.0])
    x, starts = rng.standard_normal((7, FEATURES)), np.array([0, 1, 5])
    shapes = {"encode": (FEATURES, 5), "bias": 5, "content": (5, 3), "gate": (5, 3), "attend": 3, "score": 5, "level": 1}
    model = AttentionModel(0, 1, {k: rng.standard_normal(s) * 0.3 for k, s in shapes.items()})

    def loss():
        p = model.forward(x, starts)["p"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    assert sum(sizes) == len(x)
    for name, gradient in model.gradients(x, starts, labels).items():
        weight, at = model.weights[name], (0,) * np.ndim(model.weights[name])
        weight[at] += 1e-5
        up = loss()
        weight[at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - gradient[at]) < 1e-6
        weight[at] += 1e-5


def test_held_out_documents(spark):
    """Junk has one shouted passage among ordinary ones."""
    good = [words(i, 60 + i % 200) for i in range(400)]
    junk = [words(i, 64 * (i % 3)) + " " + words(i + 9, 64).upper().replace(" ", "!! ") + "!!" for i in range(400, 500)]
    docs = documents(spark, good + junk + ODD_TEXTS)
    labels = spark.createDataFrame([(i + 1, int(i < 400)) for i in range(500)] + [(None, 1)], "doc_id bigint, quality int")
    model = train(docs, labels)
    scored = docs.select("doc_id", quality(docs["text"], model).alias("p")).collect()
    assert len(scored) == 510 and all(0 <= r.p <= 1 for r in scored)
    held_out = {r.doc_id for r in docs.filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).collect()}
    wrong = [r for r in scored if r.doc_id in held_out and r.doc_id <= 500 and (r.p >= 0.3) != (r.doc_id <= 400)]
    assert len(wrong) <= 2


def test_one_passage_of_a_long_text_decides(spark):
    """Bad documents have one shouted passage among a hundred, anywhere in the text."""
    texts = []
    for i in range(240):
        parts = [words(1000 * i + j, 64) for j in range(60 + i % 60)]
        if i % 3 == 0:
            parts[i * 7 % len(parts)] = words(i, 64).upper().replace(" ", "!! ")
        texts.append(" ".join(parts))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i + 1, int(i % 3 != 0)) for i in range(240)], "doc_id bigint, quality int")
    model = train(docs, labels)
    held_out = docs.filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    scored = held_out.select("doc_id", quality(F.col("text"), model).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == ((r.doc_id - 1) % 3 != 0) for r in scored]) > 0.9
    assert train(docs, labels, max_passages=900).weights is not None
    assert train(docs, labels, max_passages=10).weights is None


def test_without_both_labels_all_documents_score_alike():
    assert fit([], np.array([])).score("text") == fit([passages("a")], np.array([1.0])).score(None) == 0.5
