"""Headerless CSV outputs keep text exactly and refuse to overwrite."""

from __future__ import annotations

import os

import pytest

from log_samples import make_log
from shipflow.plans import writers
from shipflow.sources.csv_files import read_count_file, read_csv, write_csv

KEYS = ["Mizan", " Mizan", "mizan ", "a,b", 'say "hi"', "", "日本", "x\\y"]


def test_round_trip_keeps_keys(spark, scratch):
    df = spark.createDataFrame([(k, str(i)) for i, k in enumerate(KEYS)] + [(None, "9")],
                               "area_city string, count string")
    out = os.path.join(scratch, "counts")
    write_csv(df, out)
    back = read_count_file(spark, out, "area_city")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_existing_output_is_an_error(spark, scratch):
    df = spark.createDataFrame([("a", "1")], "k string, count string")
    out = os.path.join(scratch, "once")
    write_csv(df, out)
    with pytest.raises(Exception):
        write_csv(df, out)
    write_csv(df, out, mode="overwrite")


def test_count_file_to_sorted_shares(spark, scratch):
    src = os.path.join(scratch, "src_area_city")
    df = spark.createDataFrame([("a,b", "3.0"), (" c ", "1"), ("d", "4")], "k string, count string")
    write_csv(df, src)
    out = os.path.join(scratch, "pct")
    checksum = writers.counts_file_to_shares(spark, src, "area_city", out)
    assert checksum == pytest.approx(1.0)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as fh:
                lines += fh.read().splitlines()
    assert lines == ["d,0.5000", '"a,b",0.3750', " c ,0.1250"]
    back = read_csv(spark, out, "area_city string, pct string").collect()
    assert [tuple(r) for r in back] == [("d", "0.5000"), ("a,b", "0.3750"), (" c ", "0.1250")]


def test_graph_and_count_outputs(spark, scratch):
    # Made-up rows: A ships to B twice and B to C once.
    log = make_log(spark, [
        {"src_id": "A", "trg_id": "B", "src_area_city": "P, Q"},
        {"src_id": "A", "trg_id": "B", "src_area_city": "P, Q"},
        {"src_id": "B", "trg_id": "C", "trg_area_city": " R"},
    ])
    paths = writers.GraphPaths.under(os.path.join(scratch, "graph"))
    roles = writers.write_graph(log, paths)
    assert sorted(tuple(r) for r in roles.collect()) == [("down", " R", 1), ("head", "P, Q", 1)]
    links = read_csv(spark, paths.links, "src_id string, trg_id string, count long").collect()
    assert sorted(tuple(r) for r in links) == [("A", "B", 2), ("B", "C", 1)]
    nodes = read_csv(spark, paths.nodes, ", ".join(f"c{i} string" for i in range(10)))
    assert nodes.count() == 3
    writers.write_traffic_counts(log, os.path.join(scratch, "counts"))
    city = read_csv(spark, os.path.join(scratch, "counts", "trg_area_city"), "v string, count long")
    assert sorted(tuple(r) for r in city.collect()) == [(" R", 1), ("x", 2)]
    assert sorted(os.listdir(os.path.join(scratch, "counts"))) == sorted(
        ["src_area_city", "src_industry_lv1", "src_industry_lv3",
         "trg_area_city", "trg_industry_lv1", "trg_industry_lv3"])


def test_sheet_shares_written_in_order(spark, scratch):
    df = spark.createDataFrame(
        [("s/1", "b", "1"), ("s/1", "a", "1"), ("s/1", "c", "2"), ("t", "z", "0")],
        "sheet string, key string, count string")
    checksum = writers.write_sheet_shares(df, scratch + "/out")
    sums = {r.sheet: r.pct_sum for r in checksum.collect()}
    assert sums == {"s/1": 1.0, "t": None}
    back = read_csv(spark, scratch + "/out/pct", "sheet string, key string, pct string").collect()
    assert [tuple(r) for r in back] == [("s/1", "c", "0.5000"), ("s/1", "a", "0.2500"),
                                        ("s/1", "b", "0.2500"), ("t", "z", None)]


def test_graph_outputs_refuse_to_overwrite(spark, scratch):
    # Made-up rows: A ships to B once.
    log = make_log(spark, [{"src_id": "A", "trg_id": "B"}])
    paths = writers.GraphPaths.under(os.path.join(scratch, "graph"))
    writers.write_graph(log, paths)
    with pytest.raises(Exception):
        writers.write_graph(log, paths)
    roles = writers.write_graph(log, paths, mode="overwrite")
    assert sorted(tuple(r) for r in roles.collect()) == [("down", "x", 1), ("head", "x", 1)]
