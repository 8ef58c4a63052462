"""Benchmark passages against a scan of every window."""

import re

from corpus_samples import ODD_TEXTS, documents, words

from shipflow.llm.decontamination import contamination, drop_contaminated

PASSAGE = words(1, 30)
ITEMS = [(1, PASSAGE), (1, PASSAGE), (2, "Short item, here"), (3, None), (4, "..."), (None, "without an id"), (5, "the " * 12), (6, words(2, 7))]


def brute_force(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, ids = split(text), set(), set()
    for item_id, item in items:
        w = split(item)
        for window in {tuple(w[i:i + 10]) for i in range(max(1, len(w) - 9)) if w}:
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    ids |= {str(item_id)} - {"None"}
    return len(own), len(hit), sorted(ids)


def test_against_all_windows(spark):
    w = PASSAGE.split()
    texts = ODD_TEXTS[:8] + [PASSAGE, "a " + " ".join(w[3:13]).upper() + " b", " ".join(w[3:12]), " ".join(w[:5] + ["x"] + w[5:]),
             "short ITEM here short item here", "the " * 30, "the " * 9, words(2, 7), words(2, 6), "without an id", " ".join(w[-10:]), PASSAGE]
    docs, items = documents(spark, texts), spark.createDataFrame(ITEMS, "item_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(docs, items).collect()}
    assert got == {i + 1: brute_force(t, ITEMS) for i, t in enumerate(texts)}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, (_, n, _) in sorted(got.items()) if not n]


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert contamination(docs.limit(0), items).collect() == []
    assert [r.n_hit for r in contamination(docs, items.limit(0)).collect()] == [0]
