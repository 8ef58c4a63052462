"""Every job that has reference SQL gives the same rows as DuckDB.

Runs over the generated tables and over the small 'odd' copy, which has more
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from log_samples import data_dir
from reference import assert_same, duck
from shipflow.operators import (
    counts, graph_algorithms, history, landing, links, parties, quality, road_load, sheets, supply_chains,
    timeseries,
)
from shipflow.plans import jobs

CASES = {
    "count_src_area_city": counts.count_by_sql("src_area_city"),
    "count_src_industry_lv1": counts.count_by_sql("src_industry_lv1"),
    "count_src_industry_lv3": counts.count_by_sql("src_industry_lv3"),
    "count_trg_area_city": counts.count_by_sql("trg_area_city"),
    "count_trg_industry_lv1": counts.count_by_sql("trg_industry_lv1"),
    "count_trg_industry_lv3": counts.count_by_sql("trg_industry_lv3"),
    "log_to_counts": counts.TRAFFIC_PROFILE_SQL,
    "traffic_shares": counts.TRAFFIC_SHARES_SQL,
    "sender_city_shares": counts.SENDER_CITY_SHARES_SQL,
    "city_flows": counts.pair_counts_sql("src_area_city", "trg_area_city"),
    "city_flow_shares": counts.pair_shares_sql("src_area_city", "trg_area_city"),
    "industry_flows": counts.pair_counts_sql("src_industry_lv1", "trg_industry_lv1"),
    "link_shares": counts.pair_shares_sql("src_id", "trg_id"),
    "total_count": sheets.TOTAL_COUNT_SQL,
    "share_of_total": sheets.SHARE_OF_TOTAL_SQL,
    "shares_sorted": sheets.SHARES_SORTED_SQL,
    "share_checksum": sheets.SHARE_CHECKSUM_SQL,
    "count_sheet_profile": sheets.COUNT_SHEET_PROFILE_SQL,
    "graph_nodes": parties.GRAPH_NODES_SQL,
    "graph_links": links.GRAPH_LINKS_SQL,
    "dedup_senders": parties.DEDUP_SENDERS_SQL,
    "dedup_receivers": parties.DEDUP_RECEIVERS_SQL,
    "union_parties": parties.UNION_PARTIES_SQL,
    "sender_ids": links.SENDER_IDS_SQL,
    "receiver_ids": links.RECEIVER_IDS_SQL,
    "head_ids": links.HEAD_IDS_SQL,
    "down_ids": links.DOWN_IDS_SQL,
    "head_nodes": parties.HEAD_NODES_SQL,
    "down_nodes": parties.DOWN_NODES_SQL,
    "heads_city_dist": links.HEADS_CITY_DIST_SQL,
    "downs_city_dist": links.DOWNS_CITY_DIST_SQL,
    "log_to_graph": links.ROLE_CITY_COUNTS_SQL,
    "head_down_city_summary": links.HEAD_DOWN_CITY_SUMMARY_SQL,
    "relay_parties": links.RELAY_PARTIES_SQL,
    "reciprocal_links": links.RECIPROCAL_LINKS_SQL,
    "self_loop_parties": links.SELF_LOOP_PARTIES_SQL,
    "party_traffic_features": links.PARTY_TRAFFIC_FEATURES_SQL,
    "top_senders": links.TOP_SENDERS_SQL,
    "top_links": links.TOP_LINKS_SQL,
    "party_attribute_conflicts": parties.PARTY_ATTRIBUTE_CONFLICTS_SQL,
    "connected_components": graph_algorithms.CONNECTED_COMPONENTS_SQL,
    "hop_depth_from_heads": graph_algorithms.HOP_DEPTH_FROM_HEADS_SQL,
    "distinct_log_rows": quality.DISTINCT_LOG_ROWS_SQL,
    "repeated_log_rows": quality.REPEATED_LOG_ROWS_SQL,
    "repeated_transactions": quality.REPEATED_TRANSACTIONS_SQL,
    "empty_field_profile": quality.EMPTY_FIELD_PROFILE_SQL,
    "timestamp_anomalies": quality.TIMESTAMP_ANOMALIES_SQL,
    "daily_city_shipments": timeseries.DAILY_CITY_SHIPMENTS_SQL,
    "transit_time_by_route": timeseries.TRANSIT_TIME_BY_ROUTE_SQL,
    "monthly_new_senders": timeseries.MONTHLY_NEW_SENDERS_SQL,
    "delivery_bands_by_route": timeseries.DELIVERY_BANDS_BY_ROUTE_SQL,
    "dormant_senders": timeseries.DORMANT_SENDERS_SQL,
    "land_log_lines": landing.LAND_LOG_LINES_SQL,
    "landed_rows": landing.LAND_LOG_LINES_SQL,
    "quarantine_log_lines": landing.QUARANTINE_LOG_LINES_SQL,
    "landing_file_report": landing.LANDING_FILE_REPORT_SQL,
    "landing_lag_profile": landing.LANDING_LAG_PROFILE_SQL,
    "head_down_industry_dist": supply_chains.END_INDUSTRY_SQL,
    "industry_chains": supply_chains.INDUSTRY_CHAINS_SQL,
    "shipment_addresses": history.SHIPMENT_ADDRESSES_SQL,
    "road_load_by_city": road_load.ROAD_LOAD_BY_CITY_SQL,
    "party_city_history": history.PARTY_CITY_HISTORY_SQL,
    "sender_retention": history.SENDER_RETENTION_SQL,
}

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    root = data_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    root, con = folder
    assert_same(getattr(jobs, name)(spark, root), con, CASES[name])
