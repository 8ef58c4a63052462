"""Headerless comma-separated text that keeps values exactly.

Values with commas, quotes or outer spaces survive a write and a read: quotes
are doubled inside quoted values, white space is never trimmed, '' is written
as "" and NULL as nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Write ``df`` as headerless CSV; an existing target fails unless ``mode`` says otherwise."""
    writer = df.write.mode(mode).options(**_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


# The parser hands an unquoted empty field over as this marker, which the
# reader then turns into NULL; a quoted empty field "" stays ''.
_NULL_MARKER = "\u0000null\u0000"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by ``write_csv`` with the given schema."""
    return (
        # Quoted values may hold line breaks.
        spark.read.options(**_OPTIONS).option("multiLine", "true").option("lineSep", "\n").option("nullValue", _NULL_MARKER)
        .option("mode", "FAILFAST").schema(schema).csv(path)
    )


def read_count_file(spark: SparkSession, path: str, key: str = "area_city") -> DataFrame:
    """A two-column count file (key, count) as strings; the key column is named ``key``."""
    schema = T.StructType([
        T.StructField(key, T.StringType(), True),
        T.StructField("count", T.StringType(), True),
    ])
    return read_csv(spark, path, schema)
