"""Landing raw lines: classes, exact fields, quarantine and strict mode."""

from __future__ import annotations

import datetime
import os

import pytest

from shipflow.schema import LOG_FIELDS
from shipflow.operators.landing import landing_file_report, landing_lag_profile

T0 = datetime.datetime(2017, 9, 15, 3, 0, 0)


def line(fields):
    return "\t".join(fields)


def good(i, ship="2017-09-14 10:00:00", item=""):
    # Made-up shipment fields for the test.
    f = [f"v{i}_{k}" for k in range(24)]
    f[LOG_FIELDS.index("ship_timestamp")] = ship
    f[23] = item
    return f


@pytest.fixture()
def lines(spark):
    rows = [
        ("f1", 1, line(LOG_FIELDS), T0),                          # header
        ("f1", 2, line(good(1)), T0),                             # valid, last field empty
        ("f1", 3, line(good(2, item=' "quoted", spaced  ')) + "\r", T0),  # CRLF, odd text kept
        ("f1", 4, "", T0),                                        # blank
        ("f1", 5, "\r", T0),                                      # blank after CR
        ("f2", 1, line(good(3)[:23]), T0),                        # 23 fields
        ("f2", 2, line(good(4) + ["extra"]), T0),                 # 25 fields
        ("f2", 3, line(good(5, ship="2017/09/14 10:00")), T0),    # valid, odd time
        ("f2", 3, line(good(5, ship="2017/09/14 10:00")), T0),    # landed twice
    ]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, landed_at timestamp")


def test_file_report(lines):
    got = {r.file_name: tuple(r)[1:7] for r in landing_file_report(lines).collect()}
    assert got == {"f1": (5, 2, 2, 1, 0, 2), "f2": (4, 2, 0, 0, 2, 0)}


def test_lag_profile(lines):
    got = sorted(((r.lag_days if r.lag_days is not None else -99), r.lines)
                 for r in landing_lag_profile(lines).collect())
    assert got == [(-99, 2), (1, 2)]
