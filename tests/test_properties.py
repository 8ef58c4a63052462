"""Properties over random small logs (Hypothesis)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from log_samples import make_log
from shipflow.operators import counts, links, parties

ids = st.sampled_from(["", "a", "A", " a", "b", "c", "d", "日"])
cities = st.one_of(st.none(), st.sampled_from(["", "X", "x", " X", "Y"]))
rows = st.lists(st.tuples(ids, ids, cities, cities, st.sampled_from(["1", "2", "10"])),
                min_size=1, max_size=25)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def build(spark, sample):
    return make_log(spark, [{"src_id": s, "trg_id": t, "src_area_city": sc, "trg_area_city": tc,
                             "src_coop_month": m, "trg_coop_month": m} for s, t, sc, tc, m in sample])


@SETTINGS
@given(sample=rows)
def test_graph_properties(spark, sample):
    log = build(spark, sample).repartition(3)
    n = len(sample)
    link_rows = links.graph_links(log).collect()
    assert sum(r["count"] for r in link_rows) == n
    nodes = parties.graph_nodes(log).collect()
    node_ids = [r.id for r in nodes]
    assert len(node_ids) == len(set(node_ids))
    assert set(node_ids) == {s for s, *_ in sample} | {t for _, t, *_ in sample}
    heads = {r.id for r in links.head_ids(log).collect()}
    downs = {r.id for r in links.down_ids(log).collect()}
    assert not heads & downs
    assert heads == {s for s, *_ in sample} - {t for _, t, *_ in sample}
    candidates = {(s, "x", "x", "x", "x", "x", "x", "x", sc or "", m) for s, _, sc, _, m in sample}
    candidates |= {(t, "x", "x", "x", "x", "x", "x", "x", tc or "", m) for _, t, _, tc, m in sample}
    assert all(tuple(r) in candidates for r in nodes)


@SETTINGS
@given(sample=rows)
def test_counts_sum_to_rows_and_ignore_order(spark, sample):
    log = build(spark, sample)
    shuffled = build(spark, list(reversed(sample))).repartition(4)
    profile = counts.traffic_profile(log).collect()
    per_dim = Counter()
    for r in profile:
        per_dim[r.dimension] += r["count"]
    assert set(per_dim.values()) == {len(sample)}
    assert sorted(map(tuple, profile)) == sorted(map(tuple, counts.traffic_profile(shuffled).collect()))
    assert sorted(map(tuple, parties.graph_nodes(log).collect())) == \
        sorted(map(tuple, parties.graph_nodes(shuffled).collect()))


sheet_rows = st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3"]),
                                st.one_of(st.none(), st.sampled_from(["", "k", "K", " k", "a,b"])),
                                st.integers(min_value=0, max_value=10_000)),
                      min_size=1, max_size=40)


@SETTINGS
@given(sample=sheet_rows)
def test_checksum_close_to_one(spark, sample):
    from shipflow.operators import sheets
    df = spark.createDataFrame([(s, k, str(c)) for s, k, c in sample],
                               "sheet string, key string, count string").repartition(3)
    n = Counter(s for s, _, _ in sample)
    total = Counter()
    for s, _, c in sample:
        total[s] += c
    for r in sheets.share_checksum(df).collect():
        if total[r.sheet] == 0:
            assert r.pct_sum is None
        else:
            assert abs(r.pct_sum - 1.0) <= n[r.sheet] * 0.00005 + 1e-12
    positions = sorted((r.sheet, r.position) for r in sheets.shares_sorted(df).collect())
    assert positions == sorted((s, i) for s in n for i in range(1, n[s] + 1))
