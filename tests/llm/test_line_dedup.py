"""Common lines against plain counts."""

from collections import Counter

import pytest
from corpus_samples import ODD_TEXTS, documents

from shipflow.llm.line_dedup import dedup_lines

TEXTS = [*ODD_TEXTS[:9], "menu\nfirst\n", " MENU \nsecond", "\tmenu\r\nmenu\nthird", "second\nfourth", "Ünu", "ünu", "menu"]


@pytest.mark.parametrize("keep_first", [False, True])
def test_against_counts(spark, keep_first):
    lines = [(t or "").encode().split(b"\n") for t in TEXTS]
    keys = [[x.strip().lower() for x in own] for own in lines]
    counts = Counter(k for own in keys for k in set(own) if k)
    first = {k: i for i in reversed(range(len(keys))) for k in keys[i]}
    want = {}
    for i, own in enumerate(lines):
        left = [x for x, k in zip(own, keys[i]) if counts[k] < 2 or keep_first and first[k] == i]
        want[i + 1] = (len(own), len(own) - len(left), b"\n".join(left).decode())
    got = dedup_lines(documents(spark, TEXTS), min_documents=2, keep_first=keep_first).collect()
    assert {r.row.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == want


def test_no_documents(spark):
    assert dedup_lines(documents(spark, ["a"]).limit(0)).collect() == []
