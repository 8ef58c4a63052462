"""Groups of equal texts against a dictionary."""

import hashlib
from collections import defaultdict

import pytest
from corpus_samples import ODD_TEXTS, documents, words
from pyspark.sql import functions as F

from shipflow.llm.exact_dedup import exact_duplicates


@pytest.mark.parametrize("keep_largest", [False, True])
def test_against_dictionary(spark, keep_largest):
    """A text with very many copies spreads over several ranges."""
    texts = [words(i % 40, 30) for i in range(100)] + [words(7, 30)] * 400 + ODD_TEXTS + [words(7, 30) + " "]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i + 1)
    pick = max if keep_largest else min
    want = sorted((i, pick(ids), len(ids), i == pick(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_duplicates(documents(spark, texts), keep_largest=keep_largest).collect())) == want


def test_repeated_rows_normalised_texts_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "A"), (1, "A"), (None, "a"), (None, "b"), (None, "B")], "doc_id bigint, text string")
    got = exact_duplicates(docs, normalise=F.lower).collect()
    kept = [(r.doc_id, r.keep_id, r.group_size) for r in got if r.kept]
    assert len(got) == 5 and sorted(kept, key=str) == [(1, 1, 3), (None, None, 2)]


def test_no_documents(spark):
    assert exact_duplicates(documents(spark, ["a"]).limit(0)).collect() == []
