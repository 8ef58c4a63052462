"""Graphs from any table: columns by name or position, same rule as the log."""

from __future__ import annotations

from log_samples import make_log
from shipflow.operators import links, parties


def test_orders_as_a_graph_by_position_and_name(spark):
    # Made-up orders: (buyer, seller, buyer city, seller city, amount).
    orders = spark.createDataFrame(
        [(1, 2, "P", "Q", 5.0), (1, 2, "P", "Q", 1.0), (2, 3, "Q", "R", 2.0), (3, 3, "R", "R", 1.0)],
        "buyer long, seller long, bcity string, scity string, amount double")
    by_pos = parties.graph_from_columns(orders, 0, 1, src_attrs=[], trg_attrs=[])
    by_name = parties.graph_from_columns(orders, "buyer", "seller")
    for nodes, ls in (by_pos, by_name):
        assert sorted(tuple(r) for r in ls.collect()) == [("1", "2", 2), ("2", "3", 1), ("3", "3", 1)]
        assert sorted(r.id for r in nodes.collect()) == ["1", "2", "3"]
    log = parties.as_party_log(orders, "buyer", "seller")
    assert log.filter("src_area_city != ''").count() == 0
    assert sorted(r.id for r in links.head_ids(log).collect()) == ["1"]


def test_projections(spark):
    log = make_log(spark, [{"src_id": "A", "trg_id": None, "src_area_city": "S"}])
    assert parties.project_senders(log).first().area_city == "S"
    assert parties.project_receivers(log).first().id == ""
    assert tuple(links.project_endpoints(log).first()) == ("A", "")
