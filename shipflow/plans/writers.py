"""Jobs with several outputs, written as files.

Outputs are headerless comma-separated text that keeps values exactly, or
Parquet for tables meant to be read back by Spark.  Output paths are
arguments; an existing output is an error unless ``mode`` says otherwise.
Intermediate results shared by several outputs are written once to the
session's shared checkpoint folder rather than recomputed per output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.functions.shares import share_text, to_number
from shipflow.functions.text import blank_if_null
from shipflow.functions.timestamps import text_instant
from shipflow.operators.counts import traffic_profile
from shipflow.operators.links import city_distribution, graph_links
from shipflow.operators.parties import graph_nodes, party_roles
from shipflow.operators.quality import distinct_log_rows
from shipflow.operators.sheets import share_of_total, share_order
from shipflow.schema import PARTY_FIELDS, TRAFFIC_DIMENSIONS
from shipflow.session import reliable_checkpoint, setting, written
from shipflow.sources.csv_files import read_count_file, write_csv
from shipflow.sources.log_text import land_lines, log_file_lines, quarantine_lines


@dataclass
class GraphPaths:
    """Where ``write_graph`` puts its four outputs."""
    nodes: str
    links: str
    heads_city_dist: str
    downs_city_dist: str

    @classmethod
    def under(cls, root: str) -> "GraphPaths":
        root = root.rstrip("/")
        return cls(f"{root}/nodes", f"{root}/links",
                   f"{root}/heads_city_dist", f"{root}/downs_city_dist")


def write_graph(log: DataFrame, paths: GraphPaths, mode: str = "errorifexists") -> DataFrame:
    """Write nodes, links and the head and down city distributions of the log.

    Returns (role, area_city, count) for heads and downs.  The per-party table
    is computed once (one scan, one shuffle) and feeds nodes and both
    distributions.
    """
    roles = reliable_checkpoint(party_roles(log))
    write_csv(roles.select(*PARTY_FIELDS), paths.nodes, mode)
    write_csv(graph_links(log), paths.links, mode)
    heads = city_distribution(roles.filter(~F.col("receives")))
    downs = city_distribution(roles.filter(~F.col("sends")))
    write_csv(heads, paths.heads_city_dist, mode)
    write_csv(downs, paths.downs_city_dist, mode)
    return (
        heads.withColumn("role", F.lit("head"))
        .unionByName(downs.withColumn("role", F.lit("down")))
        .select("role", "area_city", "count")
    )


def write_traffic_counts(log: DataFrame, out_dir: str, dimensions=TRAFFIC_DIMENSIONS,
                         mode: str = "errorifexists") -> DataFrame:
    """Write one (value, count) output per dimension, named after its column.

    All six tables come from one scan and one aggregate; the aggregate (one
    row per distinct value, not per shipment) is written once and each output
    reads its slice.
    """
    profile = reliable_checkpoint(traffic_profile(log, dimensions))
    for d in dimensions:
        write_csv(profile.filter(F.col("dimension") == d).select("value", "count"),
                  f"{out_dir.rstrip('/')}/{d}", mode)
    return profile


def write_sheet_shares(sheets: DataFrame, out_dir: str, mode: str = "errorifexists",
                       key: str = "key") -> DataFrame:
    """Write every sheet's shares ordered by pct descending then key, and the checksums.

    ``<out_dir>/pct`` holds (sheet, key, pct) rows sorted by sheet, then pct
    descending, then key: each sheet's rows are contiguous and in order, and
    file names follow that order.  The sort is range-partitioned, so a large
    sheet may span several files and many small sheets share one, instead of
    one folder per sheet.  ``<out_dir>/checksum`` holds (sheet, pct_sum).
    ``key`` names the input's key column.  Returns the checksums.
    """
    shares = reliable_checkpoint(share_of_total(sheets, key).select("sheet", "key", "pct"))
    write_csv(shares.orderBy(F.col("sheet"), *share_order()), f"{out_dir.rstrip('/')}/pct", mode)
    checksum = shares.groupBy("sheet").agg(
        F.sum(F.col("pct").cast("decimal(10,4)")).cast("double").alias("pct_sum"))
    write_csv(checksum, f"{out_dir.rstrip('/')}/checksum", mode)
    return checksum


def counts_file_to_shares(spark: SparkSession, counts_path: str, key: str, out_path: str,
                          mode: str = "errorifexists") -> float | None:
    """Turn one count file (key, count) into its sorted share file; return the checksum.

    The file is read with the CSV reader, so quoted keys keep commas and line
    breaks.  Its total is one number, which every row takes without a join.
    """
    counts = read_count_file(spark, counts_path, key).select(
        blank_if_null(key).alias(key), to_number("count").alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    shares = reliable_checkpoint(counts.select(key, share_text("count", total).alias("pct")))
    ordered = shares.orderBy(*share_order(key))
    write_csv(ordered, out_path, mode)
    return shares.agg(F.sum(F.col("pct").cast("decimal(10,4)")).cast("double")).first()[0]


def write_landing(lines: DataFrame, landed_path: str, quarantine_path: str,
                  mode: str = "errorifexists", sep: str = "\t") -> DataFrame:
    """Land raw lines: valid ones as a 24-field Parquet table, the rest to quarantine.

    A bad line never fails the job.  Returns the landed table as read back.
    """
    land_lines(lines, sep=sep).write.mode(mode).parquet(landed_path)
    quarantine_lines(lines, sep=sep).write.mode(mode).parquet(quarantine_path)
    return lines.sparkSession.read.parquet(landed_path)


def write_distinct_log(log: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the log with one copy of each exactly repeated row; return it as read back."""
    distinct_log_rows(log).write.mode(mode).parquet(path)
    return log.sparkSession.read.parquet(path)


#: Months that a task writes side by side; it sorts its rows by month, all in memory, only if it meets more.
OPEN_MONTHS = 24
STAR_SCHEMA = ("transc_id string, src_id string, trg_id string, shipped_at timestamp, delivered_at timestamp, "
               "item_info string, ship_month string")


def write_shipment_star(log: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write typed tables under ``out_dir``: ``shipments`` by month, ``parties``, and ``unread_times``.

    Of exactly repeated rows one stays.  Times that cannot be read are NULL in
    ``shipments``; rows whose ship time is among them are also listed as stored
    in ``unread_times``.  Returns the shipments as read back.
    """
    spark, out = log.sparkSession, out_dir.rstrip("/")
    rows = written(distinct_log_rows(log), "distinct-log")
    shipped = text_instant("ship_timestamp")
    shipments = rows.select(
        "transc_id", "src_id", "trg_id", F.timestamp_seconds(shipped).alias("shipped_at"),
        F.timestamp_seconds(text_instant("deliver_timestamp")).alias("delivered_at"), "item_info",
        F.date_format(F.date_from_unix_date(F.floor(shipped / 86400).cast("int")), "yyyy-MM").alias("ship_month"))
    # One month's rows go to as few files as their size allows.
    by_month = shipments.hint("rebalance", F.col("ship_month")).write.mode(mode).partitionBy("ship_month")
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_MONTHS):
        by_month.parquet(f"{out}/shipments")
    graph_nodes(rows).write.mode(mode).parquet(f"{out}/parties")
    rows.filter(shipped.isNull()).write.mode(mode).parquet(f"{out}/unread_times")
    return spark.read.schema(STAR_SCHEMA).parquet(f"{out}/shipments")


def write_column_graph(nodes: DataFrame, links: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write the nodes and links of any graph as Parquet under ``out_dir``."""
    nodes.write.mode(mode).parquet(f"{out_dir.rstrip('/')}/nodes")
    links.write.mode(mode).parquet(f"{out_dir.rstrip('/')}/links")


def land_log_files(spark: SparkSession, folder: str, out_dir: str, sep: str = "\t") -> DataFrame:
    """Land the text log files below ``folder`` as ``out_dir``/landed and ``out_dir``/quarantine.

    Returns the landed rows as read back: the file's name, then the 24 fields.
    """
    out = out_dir.rstrip("/")
    return write_landing(log_file_lines(spark.read, folder), f"{out}/landed", f"{out}/quarantine", sep=sep)
