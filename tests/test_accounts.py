"""Accounts that continue others, found in a small made-up log."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from log_samples import make_log
from shipflow.operators import accounts


def shipment(src, trg, day, city_of):
    kind = lambda side, i: {f"{side}_id": f"{i}", f"{side}_main_business": ["express", "freight"][int(i.split("-")[0]) % 2],
                            f"{side}_oversea": "0", f"{side}_industry_lv1": f"I{int(i.split('-')[0]) % 5}",
                            f"{side}_area_city": city_of(i)}
    at = datetime(2017, 7, 1) + timedelta(days=day)
    return {**kind("src", src), **kind("trg", trg), "ship_timestamp": at.strftime("%Y-%m-%d %H:%M:%S")}


def moved_accounts(changed):
    """Sixty parties in a ring; each id in ``changed`` is followed by '-new' from day 90 on."""
    name = lambda i, day: f"{i}-new" if i in changed and day >= 90 else str(i)
    city = lambda i: f"C{int(i.split('-')[0]) % 7}"
    return [shipment(name(i, day), name((i + step) % 60, day), day, city)
            for i in range(60) for step in (1, 9) for day in range(i % 10, 180, 10)]


def test_changed_accounts_are_found(spark):
    changed = {3, 14, 15, 26, 35, 48}
    found = accounts.same_party_accounts(make_log(spark, moved_accounts(changed))).collect()
    assert {(r.old_id, r.new_id) for r in found} == {(str(i), f"{i}-new") for i in changed}
    assert all(0.5 <= r.probability <= 1 for r in found)


def test_crowded_traits_find_the_same_pairs(spark, monkeypatch):
    log = make_log(spark, moved_accounts({3, 14, 15}))
    pairs = {(r.old_id, r.new_id) for r in accounts.account_pairs(log).collect()}
    monkeypatch.setattr(accounts, "CROWD", 1)
    assert {(r.old_id, r.new_id) for r in accounts.account_pairs(log).collect()} >= {(str(i), f"{i}-new") for i in (3, 14, 15)}
    assert pairs >= {(str(i), f"{i}-new") for i in (3, 14, 15)}


def test_nothing_to_match(spark):
    log = make_log(spark, moved_accounts(set()))
    assert accounts.same_party_accounts(log).collect() == []
    assert accounts.same_party_accounts(log.limit(0)).collect() == []
    assert accounts.same_party_accounts(log.withColumn("ship_timestamp", F.lit(None).cast("string"))).collect() == []


def test_telling_agreements_weigh_more():
    """Made-up pairs: the first trait tells the same party apart, the second is chance."""
    rng = np.random.default_rng(0)
    same = rng.random(4000) < 0.3
    levels = np.stack([np.where(same, rng.random(4000) < 0.95, rng.random(4000) < 0.05), rng.random(4000) < 0.5,
                       np.where(same, rng.random(4000) < 0.9, rng.random(4000) < 0.1)], axis=1).astype(int)
    patterns, counts = np.unique(levels, axis=0, return_counts=True)
    base, weights = accounts.learn_weights(patterns, counts.astype(float))
    assert abs(1 / (1 + np.exp(-base)) - 0.3) < 0.05
    assert weights[0, 1] > 2 and weights[2, 1] > 1.5 and abs(weights[1, 1]) < 0.3


def test_match_quality(spark):
    pairs = lambda *p: spark.createDataFrame(list(p), "old_id string, new_id string")
    row = accounts.match_quality(pairs(("a", "b"), ("c", "d")), pairs(("a", "b"), ("e", "f"), ("g", "h"))).first()
    assert (row.known, row.returned, row.true_share) == (3, 2, 0.5) and abs(row.found_share - 1 / 3) < 1e-9
