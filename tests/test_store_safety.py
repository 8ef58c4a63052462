"""Stores and iterative jobs fail clearly instead of losing rows."""

import pytest
from log_samples import data_dir, make_log

from shipflow.operators import graph_algorithms, industry, timeseries
from shipflow.sources.tables import shipment_log
from test_plans import plan


def test_ranks_that_do_not_settle_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(graph_algorithms, "MAX_ROUNDS", 1)
    log = make_log(spark, [{"src_id": a, "trg_id": b} for a, b in ("ab", "bc", "ca", "ad")])
    with pytest.raises(RuntimeError, match="still change"):
        graph_algorithms.party_rank(log)


def test_sample_does_not_depend_on_file_splits(spark):
    drawn = []
    for size in ("128m", "256k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = timeseries.trial_sample(shipment_log(spark, data_dir("sf0.01")), fraction=0.05).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        drawn.append(sorted(map(repr, rows)))
    assert drawn[0] == drawn[1] and drawn[0]


def test_a_party_keeps_the_fine_industry_its_own_rows_name(spark):
    rows = [{"src_id": "a", "src_industry_lv1": "FOOD", "src_industry_lv3": "", "trg_id": "b", "trg_industry_lv1": "FOOD",
             "trg_industry_lv3": "Fish"},
            {"src_id": "a", "src_industry_lv1": "FOOD", "src_industry_lv3": "Bread", "trg_id": "b", "trg_industry_lv1": "FOOD",
             "trg_industry_lv3": "Fish"},
            {"src_id": "c", "src_industry_lv1": "FOOD", "src_industry_lv3": "", "trg_id": "b", "trg_industry_lv1": "FOOD",
             "trg_industry_lv3": "Fish"}]
    got = {r.id: r for r in industry.infer_blank_industry(make_log(spark, rows)).collect()}
    assert set(got) == {"a", "c"}
    assert got["a"].industry_lv3 == "Bread" and got["a"].score is None
    assert got["c"].industry_lv3 in ("Bread", "Fish") and got["c"].score is not None


def test_industries_come_from_one_pass_over_the_parties(spark):
    # The result is made of written tables alone; the log is not read for it again.
    assert "src_coop_month" not in plan(industry.infer_blank_industry(make_log(spark, [{"src_id": "a", "src_industry_lv3": ""}])))
