"""Jobs over the courier log and the trade tables, on known answers and totals."""

import datetime
import statistics

import pytest
from log_samples import data_dir, make_log

from shipflow.operators import delivery_model, supply_chains
from shipflow.plans import jobs, writers
from shipflow.sources.tables import read_table


def test_estimates_beat_the_median_and_are_always_positive(spark):
    root = data_dir("sf0.01")
    estimates = {r.transc_id: r.est_hours for r in jobs.estimate_delivery_times(spark, root).collect()}
    rows = delivery_model.shipments(read_table(spark, root, "courier_log")).collect()
    start = datetime.datetime(2017, 12, 1, tzinfo=datetime.timezone.utc).timestamp()
    middle = statistics.median(r.hours for r in rows if r.hours is not None and r.arrived < start)
    later = {r.transc_id: r.hours for r in rows if r.sent is not None and r.sent >= start}
    assert estimates.keys() == later.keys() and min(estimates.values()) > 0
    known = {k: h for k, h in later.items() if h is not None}
    assert sum(abs(estimates[k] - h) for k, h in known.items()) < 0.6 * sum(abs(middle - h) for h in known.values())


def test_trade_graph_counts_every_order_line(spark):
    root = data_dir("sf0.001")
    graph = jobs.trade_graph(spark, root)
    lines = read_table(spark, root, "lineitem").join(read_table(spark, root, "orders").withColumnRenamed("o_orderkey", "l_orderkey"), "l_orderkey")
    assert sum(r["count"] for r in graph.collect()) == lines.count()
    assert graph.filter("src_id not like 'S%' or trg_id not like 'C%' or src_name = ''").isEmpty()


def test_component_spread_and_places_share_ties(spark):
    ring = [("a", "b"), ("b", "c"), ("c", "a"), ("x", "x")]
    log = make_log(spark, [{"src_id": s, "trg_id": t, "src_area_city": "north" if s < "c" else "south", "trg_area_city": "far"} for s, t in ring])
    assert sorted(map(tuple, supply_chains.component_city_spread(log).collect())) == [("a", 3, 2), ("x", 1, 1)]
    places = {r.id: (r.area_city, r.place) for r in supply_chains.party_rank_by_city(log, places=1).collect()}
    assert places == {"a": ("north", 1), "b": ("north", 1), "c": ("south", 1), "x": ("south", 1)}


def test_star_keeps_rows_with_unreadable_times(spark, scratch):
    rows = [{"ship_timestamp": t, "transc_id": str(i)} for i, t in enumerate(["2017-07-01 10:00:00", "2017/08/02 11:30", "soon", None])]
    stored = writers.write_shipment_star(make_log(spark, rows + rows[:1]), scratch + "/star")
    assert sorted((r.transc_id, r.ship_month) for r in stored.collect()) == [("0", "2017-07"), ("1", "2017-08"), ("2", None), ("3", None)]
    assert spark.read.parquet(scratch + "/star/unread_times").count() == 2


@pytest.mark.parametrize("open_months", [writers.OPEN_MONTHS, 2])
def test_star_with_more_months_than_a_task_keeps_open(spark, scratch, monkeypatch, open_months):
    monkeypatch.setattr(writers, "OPEN_MONTHS", open_months)
    times = [f"2017-{1 + i % 5:02d}-01 10:00:00" for i in range(20)] + [None]
    log = make_log(spark, [{"ship_timestamp": t, "transc_id": str(i)} for i, t in enumerate(times)])
    stored = writers.write_shipment_star(log, scratch + "/star")
    assert sorted((int(r.transc_id), r.ship_month) for r in stored.collect()) == [(i, t and t[:7]) for i, t in enumerate(times)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_text_log_files(spark, scratch):
    """Windows line ends, a header, short lines and a file in a folder whose name has a space."""
    import pathlib

    from shipflow.schema import LOG_FIELDS
    line = "\t".join(str(i) for i in range(24))
    folder = pathlib.Path(scratch) / "in" / "day 1+2"
    folder.mkdir(parents=True)
    (folder / "a.tsv").write_bytes(("\t".join(LOG_FIELDS) + "\r\n" + line + "\r\n" + line + "\r\n\n").encode())
    (folder.parent / "b.tsv").write_bytes((line + "\textra\n" + line).encode())
    landed = writers.land_log_files(spark, str(folder.parent), scratch + "/out").collect()
    assert sorted((r.file_name, r.src_id, r.item_info) for r in landed) == [("b.tsv", "0", "23")] + [("day 1+2/a.tsv", "0", "23")] * 2
    bad = spark.read.parquet(scratch + "/out/quarantine").collect()
    assert sorted((r.file_name, r.reason) for r in bad) == [("b.tsv", "width"), ("day 1+2/a.tsv", "blank"), ("day 1+2/a.tsv", "header")]
