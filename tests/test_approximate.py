"""Sketch-based and sampled results stay within their stated error."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from log_samples import data_dir, make_log
from shipflow.operators import industry, timeseries
from shipflow.sources.tables import shipment_log


@pytest.fixture(scope="module")
def log(spark):
    return shipment_log(spark, data_dir("sf0.01"))


def test_distinct_receivers_within_bounds(log):
    exact = defaultdict(set)
    rows = Counter()
    for r in log.select("src_area_city", "trg_id").collect():
        city = r.src_area_city or ""
        exact[city].add(r.trg_id or "")
        rows[city] += 1
    got = timeseries.approx_distinct_receivers_by_city(log).collect()
    assert {r.src_area_city for r in got} == set(exact)
    for r in got:
        n = len(exact[r.src_area_city])
        assert r.shipments == rows[r.src_area_city]
        assert 1 <= r.receivers <= r.shipments
        assert abs(r.receivers - n) <= (1 if n < 20 else 0.05 * n)


def test_distinct_receivers_wide_city(spark):
    # Made-up rows: one city reaching 5000 receivers.
    rows = [{"src_area_city": "Hub", "trg_id": f"r{i}"} for i in range(5000)]
    got = timeseries.approx_distinct_receivers_by_city(make_log(spark, rows)).first()
    assert abs(got.receivers - 5000) <= 250


def test_transit_quantile_ranks(log):
    used = timeseries.transit_hours(log).select(
        F.coalesce("src_area_city", F.lit("")).alias("c"), "hours").collect()
    by_city = defaultdict(list)
    for r in used:
        by_city[r.c].append(r.hours)
    for r in timeseries.approx_transit_quantiles(log).collect():
        hours = sorted(by_city[r.src_area_city])
        n = len(hours)
        assert r.shipments == n
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            ranks = [i + 1 for i, h in enumerate(hours) if h == v]
            assert ranks, "quantile must be one of the values"
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_trial_sample_bounds_and_repeatability(log):
    n = log.count()
    a = timeseries.trial_sample(log)
    m = a.count()
    assert abs(m - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, timeseries.trial_sample(log).collect()), key=repr)
    full = Counter(map(tuple, log.collect()))
    assert all(full[k] >= c for k, c in Counter(map(tuple, a.collect())).items())


def held_out(log, seed):
    nodes = industry.graph_nodes(log)
    known = nodes.filter(F.col("industry_lv3") != "")
    held = known.sample(False, 0.3, seed=seed)
    train_set = known.join(held.select("id"), "id", "left_anti")
    # Blank parties usually lack the middle industry too, so it is hidden as well.
    hidden = held.select("id", "industry_lv1", F.lit("").alias("industry_lv2"))
    feats = industry.partner_features(log, nodes)
    priors, cf, cm = industry.train(train_set, feats)
    guesses = {r.id: r.industry_lv3 for r in industry.predict(hidden, feats, priors, cf, cm).collect()}
    truth = {r.id: (r.industry_lv1, r.industry_lv3) for r in held.collect()}
    counts = Counter()
    for r in train_set.select("industry_lv1", "industry_lv3").collect():
        counts[(r.industry_lv1, r.industry_lv3)] += 1
    majority = {}
    for (lv1, lv3), c in sorted(counts.items()):
        if lv1 not in majority or c > majority[lv1][1]:
            majority[lv1] = (lv3, c)
    model = sum(guesses.get(i) == lv3 for i, (_, lv3) in truth.items())
    base = sum(majority.get(lv1, (None,))[0] == lv3 for lv1, lv3 in truth.values())
    return model, base, len(truth), guesses, truth
