"""Cycles, cores, triangles, reach, recalls, communities and baskets against plain Python."""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import combinations

import pytest

from log_samples import data_dir, make_log
from shipflow.operators import baskets, communities, spreading
from shipflow.plans import jobs
from shipflow.session import written
from shipflow.sources.tables import read_table
from test_plans import plan


def rows_of(spark, folder, table):
    return read_table(spark, data_dir(folder), table).collect()


def links_of(rows):
    return {(r.src_id or "", r.trg_id or "") for r in rows}


def partners_of(links):
    near = defaultdict(set)
    for a, b in links:
        near[a] |= {b} - {a}
        near[b] |= {a} - {b}
    return near


def reached(start, following):
    seen, todo = set(), [start]
    while todo:
        for b in following[todo.pop()] - seen:
            seen.add(b)
            todo.append(b)
    return seen


def cycles(links):
    following = defaultdict(set)
    for a, b in links:
        following[a].add(b)
    to = {a: reached(a, following) for a in {x for link in links for x in link}}
    groups = {a: {b for b in to[a] if a in to[b]} | {a} for a in to}
    return {(a, min(g), len(g)) for a, g in groups.items() if len(g) > 1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cycles_of_couriers(spark, folder):
    got = {tuple(r) for r in jobs.trade_cycles(spark, data_dir(folder)).collect()}
    assert got == cycles(links_of(rows_of(spark, folder, "courier_log"))) and got


def test_small_cycles(spark):
    pairs = ["ab", "bc", "ca", "cd", "de", "ed", "ff", "gh", "hi", "xa", "ey", "zc", "bz"]
    log = make_log(spark, [{"src_id": a, "trg_id": b} for a, b in pairs] * 2)
    assert {tuple(r) for r in spreading.trade_cycles(log).collect()} == cycles({tuple(p) for p in pairs})
    assert spreading.trade_cycles(log.filter("src_id = 'g'")).collect() == []


def test_long_cycles_take_few_writes(spark, monkeypatch):
    writes, written = [], spreading.written
    monkeypatch.setattr(spreading, "written", lambda df, name: writes.append(name) or written(df, name))
    ring = [(f"{i:02}", f"{(i + 1) % 16:02}") for i in range(16)]
    log = make_log(spark, [{"src_id": a, "trg_id": b} for a, b in ring])
    assert {tuple(r) for r in spreading.trade_cycles(log).collect()} == {(a, "00", 16) for a, _ in ring}
    assert len(writes) <= 12


def trace(rows, goods, before):
    """Earliest arrivals by always going on from the earliest party not yet done."""
    def at(text):
        try:
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC) if re.fullmatch(r"[-0-9]{10} [:0-9]{8}", text or "") else None
        except ValueError:
            return None

    sent, direct, queue = defaultdict(list), set(), []
    for r in rows:
        s, d = at(r.ship_timestamp), at(r.deliver_timestamp)
        if s is None or d is None or d < s:
            continue
        sent[r.src_id or ""].append((s, d, r.transc_id, r.trg_id or ""))
        if r.ship_timestamp < before and goods in (r.item_info or "").lower():
            direct.add(r.trg_id or "")
            queue.append((d, r.transc_id, r.trg_id or ""))
    heapq.heapify(queue)
    found = {}
    while queue:
        arrived, via, party = heapq.heappop(queue)
        if party not in found:
            found[party] = (arrived, via, party in direct)
            for s, d, other_via, other in sent[party]:
                if s > arrived:
                    heapq.heappush(queue, (d, other_via, other))
    return {(p, *f) for p, f in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recalled_goods(spark, folder):
    got = jobs.recall_trace(spark, data_dir(folder)).selectExpr("id", "unix_timestamp(reached_at)", "via_transc_id", "direct")
    want = {(p, int(t.timestamp()), v, d) for p, t, v, d in trace(rows_of(spark, folder, "courier_log"), "brake pads", "2017-08-01")}
    assert {tuple(r) for r in got.collect()} == want and any(not w[3] for w in want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cores_and_triangles(spark, folder):
    near = partners_of(links_of(rows_of(spark, folder, "shipment_log")))
    core, left, k = {}, {a: set(b) for a, b in near.items()}, 0
    while left:
        low = [a for a in left if len(left[a]) <= k]
        for a in low:
            core[a] = k
            for b in left.pop(a):
                left.get(b, set()).discard(a)
        k += not low
    assert {tuple(r) for r in jobs.network_core(spark, data_dir(folder)).collect()} == {(a, len(near[a]), core[a]) for a in near}
    got = {r.id: (r.partners, r.triangles, r.closed_share) for r in jobs.closed_triangles(spark, data_dir(folder)).collect()}
    for a, own in near.items():
        closed, pairs = sum(len(near[b] & own) for b in own) // 2, len(own) * (len(own) - 1) // 2
        assert got.pop(a) == (len(own), closed, pytest.approx(closed / pairs) if pairs else None)
    assert not got


def test_reach(spark):
    following = defaultdict(set)
    links = links_of(rows_of(spark, "sf0.01", "shipment_log"))
    for a, b in links:
        following[a].add(b)
    got = jobs.downstream_reach(spark, data_dir("sf0.01")).collect()
    assert {r.id for r in got} == {x for link in links for x in link}
    off = []
    for r in got:
        near = {r.id}
        for n in (1, 2, 3):
            near = near | {b for a in near for b in following[a]}
            off.append(max(0, abs(r[f"within_{n}"] - len(near)) - 1) / len(near))
    assert max(off) <= 0.25 and sum(o > 0.1 for o in off) <= len(off) // 100


def quality(weights, community):
    m2 = sum(weights.values())
    inside = sum(w for (a, b), w in weights.items() if community[a] == community[b])
    ends = Counter()
    for (a, _), w in weights.items():
        ends[community[a]] += w
    return inside / m2 - sum((e / m2) ** 2 for e in ends.values())


def test_communities(spark):
    """No party fits better in another community, and circles joined by single shipments are told apart."""
    circles = [[f"{c}{i}" for i in range(6)] for c in "abcdefgh"]
    pairs = [p for circle in circles for p in combinations(circle, 2)]
    pairs += [(circles[i][0], circles[(i + 1) % 8][1]) for i in range(8)] + [("alone", "alone"), ("", "p")]
    log = make_log(spark, [{"src_id": a, "trg_id": b, "transc_id": str(i)} for i, (a, b) in enumerate(pairs)] * 2)
    got = {r.id: r.community for r in communities.trading_communities(log).collect()}
    assert got == {p: circle[0] for circle in circles for p in circle} | {"alone": "alone", "": "", "p": ""}

    found = {r.id: r.community for r in jobs.trading_communities(spark, data_dir("sf0.001")).collect()}
    log = read_table(spark, data_dir("sf0.001"), "courier_log")
    weights = {(r.a, r.b): r.w for r in communities.trade_weights(log).collect() if r.w}
    best = quality(weights, found)
    report = communities.modularity(log, spark.createDataFrame(list(found.items()), "id string, community string")).first()
    assert report.q == pytest.approx(best) and report.communities == len(set(found.values()))
    for party, own in list(found.items()):
        for other in {found[b] for a, b in weights if a == party} - {own}:
            assert quality(weights, found | {party: other}) <= best + 1e-9


def test_goods(spark):
    got = defaultdict(set)
    for r in rows_of(spark, "sf0.001", "shipment_log"):
        kind = re.sub(r"(?s) x[0-9].*", "", (r.item_info or "").lower()).strip(" ")
        if kind:
            got[r.trg_id or ""].add(kind)
    found = jobs.goods_bought_together(spark, data_dir("sf0.001")).collect()
    assert found and len({r.kinds for r in found}) == len(found)
    for r in found[:300]:
        n = sum(set(r.kinds.split(" + ")) <= kinds for kinds in got.values())
        assert (r.size, r.receivers, r.share) == (r.kinds.count(" + ") + 1, n, pytest.approx(n / len(got)))
    single = Counter(k for kinds in got.values() for k in kinds)
    pairs = Counter(p for kinds in got.values() for p in combinations(sorted(k for k in kinds if 10 * single[k] >= len(got)), 2))
    assert {" + ".join(p) for p, n in pairs.items() if 10 * n >= len(got)} == {r.kinds for r in found if r.size == 2}


def test_sets_that_exactly_one_in_ten_got(spark):
    items = [{"trg_id": str(i), "item_info": item} for i in range(30) for item in ((" Tea x3, bag", "TEA x4", "cups") if i < 3 else ("jam", "", None))]
    assert [tuple(r) for r in baskets.goods_bought_together(make_log(spark, items)).collect()] == [("cups + tea", 2, 3, 0.1)]
    assert baskets.goods_bought_together(make_log(spark, [])).collect() == []


def test_communities_broadcast_no_parties(spark):
    nodes = spark.createDataFrame([("a", 1, "a"), ("b", 1, "b")], "id string, k bigint, community string")
    links = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "a string, b string, w bigint")
    assert "Broadcast" not in plan(communities._moved(written(nodes, "nodes"), written(links, "links"), 2, 1))
