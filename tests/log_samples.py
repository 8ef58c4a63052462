"""Test data folders and small shipment logs."""

from __future__ import annotations

import os

from shipflow.schema import LOG_FIELDS


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_log(spark, rows):
    """A shipment log DataFrame from dicts; missing fields are 'x'."""
    full = [tuple(r.get(f, "x") for f in LOG_FIELDS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{f} string" for f in LOG_FIELDS))
