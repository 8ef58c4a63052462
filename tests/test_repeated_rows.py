"""Exactly repeated log rows are found by their hash, and only those are compared in full."""

import pytest

from log_samples import make_log
from shipflow.operators import quality
from test_plans import plan


def sample(spark):
    return make_log(spark, [
        {"transc_id": "a"}, {"transc_id": "a"}, {"transc_id": "a", "item_info": None}, {"transc_id": "b", "src_id": None, "trg_id": "x"},
        {"transc_id": "b", "src_id": "x", "trg_id": None}, {"transc_id": "c"}])


@pytest.mark.parametrize("sent", [quality.SENT_HASHES, 0])
def test_repeats(spark, monkeypatch, sent):
    monkeypatch.setattr(quality, "SENT_HASHES", sent)
    log = sample(spark)
    assert quality.distinct_log_rows(log).count() == 5
    assert [(r.transc_id, r.copies) for r in quality.repeated_log_rows(log).collect()] == [("a", 2)]
    found = {tuple(r) for r in quality.repeated_transactions(log).collect()}
    assert found == {("a", 3, 2), ("b", 2, 2)}


@pytest.mark.parametrize("job", [quality.distinct_log_rows, quality.repeated_log_rows, quality.repeated_transactions])
def test_other_rows_are_not_moved(spark, job):
    assert "LeftSemi" in plan(job(sample(spark)))
