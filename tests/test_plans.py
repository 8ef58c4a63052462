"""Physical plans: no Python evaluation, one scan where one suffices, pruned reads."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from log_samples import data_dir, make_log
from shipflow.operators import counts, links, parties, quality, road_load, sheets, timeseries
from shipflow.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "MapInArrow")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


BATCH_JOBS = [
    "count_src_area_city", "traffic_shares", "city_flow_shares", "link_shares", "share_of_total",
    "share_checksum", "count_sheet_profile", "graph_nodes", "graph_links", "union_parties",
    "head_ids", "head_nodes", "heads_city_dist", "head_down_city_summary", "relay_parties",
    "reciprocal_links", "party_traffic_features", "top_senders", "top_links",
    "party_attribute_conflicts", "repeated_log_rows", "repeated_transactions",
    "empty_field_profile", "timestamp_anomalies", "daily_city_shipments", "transit_time_by_route",
    "approx_transit_quantiles", "monthly_new_senders", "approx_distinct_receivers_by_city",
    "landed_rows", "quarantine_log_lines", "landing_file_report", "landing_lag_profile",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in text]


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M))


def executed_plan(df) -> str:
    df.collect()
    return plan(df)


def test_traffic_profile_scans_once(spark):
    log = spark.read.parquet(data_dir("sf0.001") + "/shipment_log.parquet")
    assert scans(plan(counts.traffic_profile(log))) == 1
    # The totals reuse the profile's shuffle once the adaptive plan runs.
    final_tree = executed_plan(counts.traffic_shares(log)).split("== Initial Plan ==")[0]
    assert final_tree.count("Scan parquet") == 1 and "ReusedExchange" in final_tree


def test_party_roles_scan_once(spark):
    log = spark.read.parquet(data_dir("sf0.001") + "/shipment_log.parquet")
    assert scans(plan(parties.party_roles(log))) == 1
    assert scans(plan(parties.graph_nodes(log))) == 1
    assert scans(plan(links.head_ids(log))) == 1


def test_nodes_come_from_distinct_versions(spark):
    rows = [{"src_id": "a", "trg_id": None, "src_area_city": "north", "trg_area_city": None},
            {"src_id": "b", "trg_id": "a", "src_area_city": "south", "trg_area_city": "east"},
            {"src_id": "b", "trg_id": "a", "src_area_city": None, "trg_area_city": "north"}]
    nodes = parties.graph_nodes(make_log(spark, rows + rows[:1]))
    # Repeated candidates are taken together by a hash aggregate before the smallest is looked for, which needs a sort.
    assert "partial_min(role#" in plan(nodes)
    assert sorted((r.id, r.area_city) for r in nodes.collect()) == [("", ""), ("a", "north"), ("b", "")]


def test_stacked_roles_are_aggregated_apart(spark):
    log = spark.read.parquet(data_dir("sf0.001") + "/shipment_log.parquet")
    assert "Generate" not in plan(parties.union_parties(log))


def test_road_load_sums_each_second_once(spark):
    log = spark.read.parquet(data_dir("sf0.001") + "/shipment_log.parquet")
    # The sums are used twice: for the load at the start of each day, and within it.
    assert len(re.findall(r"hashpartitioning\(area_city#\d+, at#\d+L?,", plan(road_load.road_load_by_city(log)))) == 2


def test_reads_only_needed_columns(spark):
    log = spark.read.parquet(data_dir("sf0.001") + "/shipment_log.parquet")
    text = plan(counts.count_by(log, "src_area_city"))
    schema = [l for l in text.splitlines() if "ReadSchema" in l][0]
    assert schema.strip().endswith("struct<src_area_city:string>")
    text = plan(links.graph_links(log))
    schema = [l for l in text.splitlines() if "ReadSchema" in l][0]
    assert "src_area_city" not in schema and "trg_id" in schema


def test_caller_filters_reach_the_scan(spark):
    log = spark.read.parquet(data_dir("sf0.001") + "/shipment_log.parquet")
    text = plan(counts.count_by(log.filter(F.col("src_oversea") == "1"), "src_area_city"))
    assert "PushedFilters: [IsNotNull(src_oversea), EqualTo(src_oversea,1)]" in text


def test_aggregates_combine_before_the_shuffle(spark):
    log = spark.read.parquet(data_dir("sf0.001") + "/shipment_log.parquet")
    for df in (counts.count_by(log, "src_area_city"), links.graph_links(log),
               timeseries.daily_city_shipments(log), quality.repeated_log_rows(log)):
        text = plan(df)
        assert "partial_count" in text


def test_top_k_does_not_sort_everything(spark):
    log = spark.read.parquet(data_dir("sf0.001") + "/shipment_log.parquet")
    assert "TakeOrderedAndProject" in plan(links.top_links(log))


def test_sheet_totals_are_not_a_window(spark):
    sheet_table = spark.read.parquet(data_dir("sf0.001") + "/count_sheets.parquet")
    assert "Window" not in plan(sheets.share_of_total(sheet_table))
