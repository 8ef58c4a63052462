"""Comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["shipment_log", "log_lines", "count_sheets", "courier_log"]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def bag(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same(df, con, sql):
    got, want = bag(df.collect()), bag(con.execute(sql).fetchall())
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)}; only in Spark: {sorted(gs - ws, key=repr)[:3]}; "
            f"only in SQL: {sorted(ws - gs, key=repr)[:3]}")
