"""The seven-row golden log: every graph and count operator on known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from log_samples import make_log
from shipflow.operators import counts, links, parties, sheets

# Invented shipments; unnamed fields are 'x' and the last row's item_info is ''.
GOLDEN = [
    ("t1", "A", "SZ", "MFG", "phones", "B", "GZ", "RETAIL", "grocery"),
    ("t1", "A", "SZ", "MFG", "phones", "B", "GZ", "RETAIL", "grocery"),
    ("t2", "A", "SZ", "MFG", "phones", "C", "SH", "RETAIL", "apparel"),
    ("t3", "B", "GZ", "RETAIL", "grocery", "C", "SH", "RETAIL", "apparel"),
    ("t4", "D", "SZ", "MFG", "chips", "B", "DG", "RETAIL", "grocery"),
    ("t5", "E", "BJ", "SERVICE", "repair", "E", "BJ", "SERVICE", "repair"),
    ("t6", "A", "SZ", "MFG", "phones", "F", "", "RETAIL", "apparel"),
]
NAMES = ["transc_id", "src_id", "src_area_city", "src_industry_lv1", "src_industry_lv3",
         "trg_id", "trg_area_city", "trg_industry_lv1", "trg_industry_lv3"]


@pytest.fixture(scope="module")
def log(spark):
    rows = [dict(zip(NAMES, r)) for r in GOLDEN]
    rows[-1]["item_info"] = ""
    return make_log(spark, rows)


def pairs(df, a, b):
    return sorted((r[a], r[b]) for r in df.collect())


def test_graph_nodes_prefers_sender_rows(log):
    assert pairs(parties.graph_nodes(log), "id", "area_city") == [
        ("A", "SZ"), ("B", "GZ"), ("C", "SH"), ("D", "SZ"), ("E", "BJ"), ("F", "")]


def test_dedup_receivers_takes_smallest_receiver_row(log):
    assert pairs(parties.dedup_receivers(log), "id", "area_city") == [
        ("B", "DG"), ("C", "SH"), ("E", "BJ"), ("F", "")]


def test_links(log):
    got = sorted(tuple(r) for r in links.graph_links(log).collect())
    assert got == [("A", "B", 2), ("A", "C", 1), ("A", "F", 1), ("B", "C", 1), ("D", "B", 1), ("E", "E", 1)]


def test_heads_and_downs(log):
    assert sorted(r.id for r in links.head_ids(log).collect()) == ["A", "D"]
    assert sorted(r.id for r in links.down_ids(log).collect()) == ["C", "F"]
    assert pairs(links.heads_city_dist(log), "area_city", "count") == [("SZ", 2)]
    assert pairs(links.downs_city_dist(log), "area_city", "count") == [("", 1), ("SH", 1)]


@pytest.mark.parametrize("column, expected", [
    ("src_area_city", [("BJ", 1), ("GZ", 1), ("SZ", 5)]),
    ("src_industry_lv1", [("MFG", 5), ("RETAIL", 1), ("SERVICE", 1)]),
    ("src_industry_lv3", [("chips", 1), ("grocery", 1), ("phones", 4), ("repair", 1)]),
    ("trg_area_city", [("", 1), ("BJ", 1), ("DG", 1), ("GZ", 2), ("SH", 2)]),
    ("trg_industry_lv1", [("RETAIL", 6), ("SERVICE", 1)]),
    ("trg_industry_lv3", [("apparel", 3), ("grocery", 3), ("repair", 1)]),
])
def test_frequency_tables(log, column, expected):
    assert pairs(counts.count_by(log, column), column, "count") == expected


def test_sender_city_shares_sorted_and_checksum(log, spark):
    counted = counts.count_by(log, "src_area_city")
    sheet = counted.select(F.lit("s").alias("sheet"), F.col("src_area_city").alias("key"),
                           F.col("count").cast("string").alias("count"))
    ranked = sorted(sheets.shares_sorted(sheet).collect(), key=lambda r: r.position)
    assert [(r.key, r.pct, r.position) for r in ranked] == [
        ("SZ", "0.7143", 1), ("BJ", "0.1429", 2), ("GZ", "0.1429", 3)]
    assert sheets.share_checksum(sheet).first().pct_sum == pytest.approx(1.0001, abs=1e-12)


def test_roles_by_city(log):
    summary = {r.area_city: (r.nodes, r.heads, r.downs, r.relays)
               for r in links.head_down_city_summary(log).collect()}
    assert summary == {"SZ": (2, 2, 0, 0), "GZ": (1, 0, 0, 1), "SH": (1, 0, 1, 0),
                       "BJ": (1, 0, 0, 1), "": (1, 0, 1, 0)}


def test_traffic_features_and_reciprocity(log):
    feats = {r.id: tuple(r)[1:] for r in links.party_traffic_features(log).collect()}
    assert feats["A"] == (4, 0, 3, 0, 0)
    assert feats["B"] == (1, 3, 1, 2, 0)
    assert feats["E"] == (1, 1, 1, 1, 1)
    assert links.reciprocal_links(log).count() == 0
    assert sorted(tuple(r) for r in links.self_loop_parties(log).collect()) == [("E", 1)]
