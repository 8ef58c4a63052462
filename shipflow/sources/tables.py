"""Parquet tables kept one per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipflow.schema import LOG_FIELDS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shipment_log(spark: SparkSession, root: str) -> DataFrame:
    """The 24-field shipment log table, columns in log order."""
    return read_table(spark, root, "shipment_log").select(*LOG_FIELDS)
