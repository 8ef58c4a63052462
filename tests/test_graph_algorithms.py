"""Components, hop depth and PageRank against plain-Python brute force."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from log_samples import data_dir, make_log
from shipflow.operators import graph_algorithms as ga
from shipflow.sources.tables import shipment_log


def edges_of(log):
    return [((r.src_id or ""), (r.trg_id or "")) for r in log.select("src_id", "trg_id").collect()]


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


def brute_depth(edges):
    nodes = {x for e in edges for x in e}
    targets = {b for _, b in edges}
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    depth = {h: 0 for h in nodes - targets}
    queue = deque(depth)
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in depth:
                depth[v] = depth[u] + 1
                queue.append(v)
    return depth


def exact_rank(edges, d=0.85):
    nodes = sorted({x for e in edges for x in e})
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in edges:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for u in range(n):
        m[:, u] = w[u] / out[u] if out[u] > 0 else 1.0 / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return dict(zip(nodes, r))


# Made-up parties: a chain, a branch, a cycle, a self-loop-only party, '' as an id.
SMALL = [("h1", "a"), ("a", "b"), ("b", "c"), ("h2", "c"), ("c", "a"), ("s", "s"),
         ("x", "y"), ("y", "x"), ("h3", ""), ("", "z"), ("z", "z"), ("a", "b")]


@pytest.fixture(scope="module")
def small(spark):
    return make_log(spark, [{"src_id": a, "trg_id": b} for a, b in SMALL])


@pytest.fixture(scope="module")
def real(spark):
    return shipment_log(spark, data_dir("sf0.001"))


def check_components(log):
    want = brute_components(edges_of(log))
    got = {r.id: (r.component, r.component_size) for r in ga.connected_components(log).collect()}
    assert got == want


def check_depth(log):
    want = brute_depth(edges_of(log))
    got = {r.id: r.depth for r in ga.hop_depth_from_heads(log).collect()}
    assert got == want


def check_rank(log):
    want = exact_rank(edges_of(log))
    got = {r.id: r.rank for r in ga.party_rank(log).collect()}
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-7, abs=1e-12)


def test_components_small(small):
    check_components(small)


def test_components_real(real):
    check_components(real)


def test_components_long_chain(spark):
    chain = [{"src_id": f"n{i:04d}", "trg_id": f"n{i + 1:04d}"} for i in range(300)]
    chain += [{"src_id": "m2", "trg_id": "m1"}]
    check_components(make_log(spark, chain))


def test_depth_small(small):
    check_depth(small)


def test_depth_deep_chain_with_branches(spark):
    # Made-up chain of 30 hops with a shortcut and a side branch.
    rows = [{"src_id": f"n{i:03d}", "trg_id": f"n{i + 1:03d}"} for i in range(30)]
    rows += [{"src_id": "n003", "trg_id": "n020"}, {"src_id": "n010", "trg_id": "side"},
             {"src_id": "n029", "trg_id": "n005"}]
    check_depth(make_log(spark, rows))


def test_depth_real(real):
    check_depth(real)


def test_rank_small(small):
    check_rank(small)


def test_rank_real(real):
    check_rank(real)


def test_recursive_reference_sql_matches_brute_force(spark, scratch):
    import duckdb
    rows = [{"src_id": a, "trg_id": b} for a, b in SMALL]
    make_log(spark, rows).write.parquet(scratch + "/shipment_log.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW shipment_log AS SELECT * FROM read_parquet('{scratch}/shipment_log.parquet')")
    depth = dict(con.execute(ga.HOP_DEPTH_FROM_HEADS_SQL).fetchall())
    assert depth == brute_depth(SMALL)
    comps = {r[0]: (r[1], r[2]) for r in con.execute(ga.CONNECTED_COMPONENTS_SQL).fetchall()}
    assert comps == brute_components(SMALL)
