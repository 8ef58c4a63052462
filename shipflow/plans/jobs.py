"""Jobs over the tables of one data folder, each a function of (spark, root).

``root`` is a folder holding ``shipment_log.parquet``, ``courier_log.parquet``,
``log_lines.parquet``, ``count_sheets.parquet`` and the trade tables.  Each job reads what it needs and returns a
lazy DataFrame; jobs with file outputs write them under a fresh folder in the
session's shared checkpoint folder and return their main table.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.functions.timestamps import wallclock_seconds
from shipflow.operators import (
    baskets, communities, counts, delivery_model, forecasts, graph_algorithms, history, industry, landing, links,
    neighbourhoods, parties, pseudonyms, quality, road_load, sheets, spreading, supply_chains, timeseries,
)
from shipflow.plans import writers
from shipflow.schema import ATTRIBUTES, LOG_FIELDS
from shipflow.session import fresh_dir, shared_dir, written
from shipflow.sources.csv_files import read_csv
from shipflow.sources.log_text import land_lines, quarantine_lines
from shipflow.sources.tables import read_table, shipment_log


def _log(spark, root):
    return shipment_log(spark, root)


def _courier_log(spark, root):
    return read_table(spark, root, "courier_log").select(*LOG_FIELDS)


def _lines(spark, root):
    return read_table(spark, root, "log_lines")


def _sheets(spark, root):
    return read_table(spark, root, "count_sheets")


# Frequency tables of the log.
def count_src_area_city(spark: SparkSession, root: str) -> DataFrame:
    """Shipments per sender city."""
    return counts.count_by(_log(spark, root), "src_area_city")


def count_src_industry_lv1(spark: SparkSession, root: str) -> DataFrame:
    """Shipments per sender coarse industry."""
    return counts.count_by(_log(spark, root), "src_industry_lv1")


def count_src_industry_lv3(spark: SparkSession, root: str) -> DataFrame:
    """Shipments per sender fine industry."""
    return counts.count_by(_log(spark, root), "src_industry_lv3")


def count_trg_area_city(spark: SparkSession, root: str) -> DataFrame:
    """Shipments per receiver city."""
    return counts.count_by(_log(spark, root), "trg_area_city")


def count_trg_industry_lv1(spark: SparkSession, root: str) -> DataFrame:
    """Shipments per receiver coarse industry."""
    return counts.count_by(_log(spark, root), "trg_industry_lv1")


def count_trg_industry_lv3(spark: SparkSession, root: str) -> DataFrame:
    """Shipments per receiver fine industry."""
    return counts.count_by(_log(spark, root), "trg_industry_lv3")


def log_to_counts(spark: SparkSession, root: str) -> DataFrame:
    """All six frequency tables from one scan; also written as six CSV outputs."""
    return writers.write_traffic_counts(_log(spark, root), fresh_dir(spark, "log_to_counts"))


def sender_city_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of all shipments leaving each sender city, through the count-file hand-off.

    The log's sender-city counts are written as a headerless count file, read
    back with the CSV reader and turned into a sorted share file; the share
    file is returned as read back: (area_city, pct).
    """
    out = fresh_dir(spark, "sender_city_shares")
    writers.write_traffic_counts(_log(spark, root), f"{out}/counts", dimensions=["src_area_city"])
    writers.counts_file_to_shares(spark, f"{out}/counts/src_area_city", "area_city", f"{out}/pct")
    return read_csv(spark, f"{out}/pct", "area_city string, pct string")


def traffic_shares(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of all shipments for every value of the six dimensions."""
    return counts.traffic_shares(_log(spark, root))


def city_flows(spark: SparkSession, root: str) -> DataFrame:
    """Shipments from each sender city to each receiver city."""
    return counts.city_flows(_log(spark, root))


def city_flow_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each sender city's shipments per receiver city."""
    return counts.city_flow_shares(_log(spark, root))


def industry_flows(spark: SparkSession, root: str) -> DataFrame:
    """Shipments between sender and receiver coarse industries."""
    return counts.industry_flows(_log(spark, root))


def link_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each sender's shipments per receiver."""
    return counts.link_shares(_log(spark, root))


# Count sheets.
def total_count(spark: SparkSession, root: str) -> DataFrame:
    """Total of each count sheet."""
    return sheets.total_count(_sheets(spark, root))


def share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each count-sheet row's share of its sheet total."""
    return sheets.share_of_total(_sheets(spark, root))


def shares_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Count-sheet shares with their place in each sheet."""
    return sheets.shares_sorted(_sheets(spark, root))


def share_checksum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of each sheet's rounded shares."""
    return sheets.share_checksum(_sheets(spark, root))


def count_sheet_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, keys, empty keys, zero counts and total per sheet."""
    return sheets.count_sheet_profile(_sheets(spark, root))


def counts_to_shares(spark: SparkSession, root: str) -> DataFrame:
    """Sorted shares of every sheet, written per sheet with checksums; returns the shares."""
    sheet_table = _sheets(spark, root)
    out = fresh_dir(spark, "counts_to_shares")
    writers.write_sheet_shares(sheet_table, out)
    return read_csv(spark, f"{out}/pct", "sheet string, key string, pct string")


# The party graph.
def graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    """One attribute row per party, chosen by the node rule."""
    return parties.graph_nodes(_log(spark, root))


def graph_links(spark: SparkSession, root: str) -> DataFrame:
    """Directed links weighted by rows."""
    return links.graph_links(_log(spark, root))


def dedup_senders(spark: SparkSession, root: str) -> DataFrame:
    """One attribute row per sender from its sender rows."""
    return parties.dedup_senders(_log(spark, root))


def dedup_receivers(spark: SparkSession, root: str) -> DataFrame:
    """One attribute row per receiver from its receiver rows."""
    return parties.dedup_receivers(_log(spark, root))


def union_parties(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated sender and receiver rows, stacked by role."""
    return parties.union_parties(_log(spark, root))


def sender_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids that send."""
    return links.sender_ids(_log(spark, root))


def receiver_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids that receive."""
    return links.receiver_ids(_log(spark, root))


def head_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids that send and never receive."""
    return links.head_ids(_log(spark, root))


def down_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids that receive and never send."""
    return links.down_ids(_log(spark, root))


def head_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Full rows of heads."""
    return parties.head_nodes(_log(spark, root))


def down_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Full rows of downs."""
    return parties.down_nodes(_log(spark, root))


def heads_city_dist(spark: SparkSession, root: str) -> DataFrame:
    """Heads per city."""
    return links.heads_city_dist(_log(spark, root))


def downs_city_dist(spark: SparkSession, root: str) -> DataFrame:
    """Downs per city."""
    return links.downs_city_dist(_log(spark, root))


def log_to_graph(spark: SparkSession, root: str) -> DataFrame:
    """Write nodes, links and city distributions; return heads and downs per city."""
    paths = writers.GraphPaths.under(fresh_dir(spark, "log_to_graph"))
    return writers.write_graph(_log(spark, root), paths)


def head_down_city_summary(spark: SparkSession, root: str) -> DataFrame:
    """Parties, heads, downs and relays per city."""
    return links.head_down_city_summary(_log(spark, root))


def relay_parties(spark: SparkSession, root: str) -> DataFrame:
    """Parties that send and receive, with volumes."""
    return links.relay_parties(_log(spark, root))


def reciprocal_links(spark: SparkSession, root: str) -> DataFrame:
    """Pairs shipping both ways."""
    return links.reciprocal_links(_log(spark, root))


def self_loop_parties(spark: SparkSession, root: str) -> DataFrame:
    """Parties shipping to themselves."""
    return links.self_loop_parties(_log(spark, root))


def party_traffic_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-party volumes, partners and self-loops."""
    return links.party_traffic_features(_log(spark, root))


def top_senders(spark: SparkSession, root: str) -> DataFrame:
    """The 100 busiest senders."""
    return links.top_senders(_log(spark, root))


def top_links(spark: SparkSession, root: str) -> DataFrame:
    """The 100 heaviest links."""
    return links.top_links(_log(spark, root))


def party_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Parties with several attribute versions."""
    return parties.party_attribute_conflicts(_log(spark, root))


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Weakly connected components of the party graph."""
    return graph_algorithms.connected_components(_log(spark, root))


def hop_depth_from_heads(spark: SparkSession, root: str) -> DataFrame:
    """Fewest hops from any head."""
    return graph_algorithms.hop_depth_from_heads(_log(spark, root))


def party_rank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank of parties."""
    return graph_algorithms.party_rank(_log(spark, root))


def infer_blank_industry(spark: SparkSession, root: str) -> DataFrame:
    """Fine industry filled in for parties whose rows leave it empty."""
    return industry.infer_blank_industry(_log(spark, root))


# Quality and time.
def distinct_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """The log with one copy of each repeated row, written as a table."""
    return writers.write_distinct_log(_log(spark, root), fresh_dir(spark, "distinct_log_rows"))


def repeated_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows occurring more than once."""
    return quality.repeated_log_rows(_log(spark, root))


def repeated_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids on several rows."""
    return quality.repeated_transactions(_log(spark, root))


def empty_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL, empty and padded values per column."""
    return quality.empty_field_profile(_log(spark, root))


def timestamp_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable times and deliveries before shipment."""
    return quality.timestamp_anomalies(_log(spark, root))


def daily_city_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipments per ship date and sender city."""
    return timeseries.daily_city_shipments(_log(spark, root))


def transit_time_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Transit hours per route."""
    return timeseries.transit_time_by_route(_log(spark, root))


def approx_transit_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of transit hours per sender city."""
    return timeseries.approx_transit_quantiles(_log(spark, root))


def delivery_bands_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Share of each route's shipments delivered within 24, 48 and 72 hours."""
    return timeseries.delivery_bands_by_route(_log(spark, root))


def dormant_senders(spark: SparkSession, root: str) -> DataFrame:
    """Senders idle for more than 30 days at the end of the log."""
    return timeseries.dormant_senders(_log(spark, root))


def monthly_new_senders(spark: SparkSession, root: str) -> DataFrame:
    """Senders by month of first shipment."""
    return timeseries.monthly_new_senders(_log(spark, root))


def approx_distinct_receivers_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct receivers per sender city."""
    return timeseries.approx_distinct_receivers_by_city(_log(spark, root))


def trial_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of log rows."""
    return timeseries.trial_sample(_log(spark, root))


# Landed log lines.
def land_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines landed as a table, the rest quarantined; returns the landed rows."""
    out = fresh_dir(spark, "land_log_lines")
    return writers.write_landing(_lines(spark, root), f"{out}/landed", f"{out}/quarantine")


def landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines as 24-field rows, without writing them."""
    return land_lines(_lines(spark, root))


def quarantine_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that cannot be landed, with reason."""
    return quarantine_lines(_lines(spark, root))


def landing_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Line classes per landed file."""
    return landing.landing_file_report(_lines(spark, root))


def landing_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines per days between ship date and landing."""
    return landing.landing_lag_profile(_lines(spark, root))


# Supply chains and trading circles.
def head_down_industry_dist(spark: SparkSession, root: str) -> DataFrame:
    """Heads and downs per industry, at all three levels."""
    return supply_chains.end_distribution(_log(spark, root), ["industry_lv1", "industry_lv2", "industry_lv3"])


def industry_chains(spark: SparkSession, root: str) -> DataFrame:
    """Head-relay-down chains of parties per triple of coarse industries."""
    return supply_chains.industry_chains(_log(spark, root))


def party_rank_by_city(spark: SparkSession, root: str) -> DataFrame:
    """The top ten places of each city by PageRank."""
    return supply_chains.party_rank_by_city(_log(spark, root))


def component_city_spread(spark: SparkSession, root: str) -> DataFrame:
    """Parties and distinct cities of each separate trading circle of the couriers."""
    return supply_chains.component_city_spread(_courier_log(spark, root))


def trade_graph(spark: SparkSession, root: str) -> DataFrame:
    """Trade from suppliers to customers as a graph: order lines per pair, with both ends' names and nations."""
    table = lambda name: read_table(spark, root, name)
    key = lambda letter, column: F.concat(F.lit(letter), F.coalesce(F.col(column).cast("string"), F.lit("")))
    lines = (
        table("lineitem").select("l_orderkey", "l_suppkey")
        .join(table("orders").select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"))
        .join(table("supplier").select("s_suppkey", "s_name", "s_nationkey"), F.col("l_suppkey") == F.col("s_suppkey"), "left")
        .join(table("customer").select("c_custkey", "c_name", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"), "left")
        .select(key("S", "l_suppkey").alias("supplier"), key("C", "o_custkey").alias("customer"),
                "s_name", "s_nationkey", "c_name", "c_nationkey")
    )
    nodes, pairs = parties.graph_from_columns(
        lines, "supplier", "customer", ["s_name", "s_nationkey"], ["c_name", "c_nationkey"])
    out = fresh_dir(spark, "trade_graph")
    # The two attributes given are the first two of a party.
    nodes = nodes.select("id", *[F.col(a).alias(b) for a, b in zip(ATTRIBUTES, ("name", "nationkey"), strict=False)])
    writers.write_column_graph(nodes, pairs, out)
    nodes, pairs = spark.read.parquet(f"{out}/nodes"), spark.read.parquet(f"{out}/links")
    end = lambda side: nodes.select(*[F.col(c).alias(f"{side}_{c}") for c in nodes.columns])
    return pairs.join(end("src"), "src_id").join(end("trg"), "trg_id").select(
        "src_id", "src_name", "src_nationkey", "trg_id", "trg_name", "trg_nationkey", "count")


# Couriers over time.
def party_city_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated stays of every courier client in a city."""
    return history.party_city_history(_courier_log(spark, root))


def sender_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many new courier clients send again in later months."""
    return history.sender_retention(_courier_log(spark, root))


def estimate_delivery_times(spark: SparkSession, root: str, since: str = "2017-12-01 00:00:00") -> DataFrame:
    """Estimated transit hours of shipments sent from ``since`` on, learnt from earlier deliveries.

    The model is stored, with its error on shipments whose delivery is known.
    """
    out = fresh_dir(spark, "estimate_delivery_times")
    shared_dir(spark)
    rows = delivery_model.shipments(_courier_log(spark, root)).checkpoint()
    start = wallclock_seconds(F.lit(since))
    model = delivery_model.learn(rows.filter(F.col("arrived") < start))
    model.write(f"{out}/model")
    estimated = delivery_model.estimate(
        rows.filter(F.col("sent") >= start), delivery_model.DeliveryModel.read(spark, f"{out}/model"))
    delivery_model.mean_absolute_error(estimated).write.parquet(f"{out}/error")
    return estimated.select("transc_id", "est_hours")


def forecast_city_volume(spark: SparkSession, root: str, first: date = date(2017, 12, 1),
                         last: date = date(2017, 12, 31)) -> DataFrame:
    """Expected shipments per sender city and day, learnt from the days before ``first``.

    The model is stored, with its error beside that of repeating the last week.
    """
    out = fresh_dir(spark, "forecast_city_volume")
    volumes = written(forecasts.daily_volumes(_log(spark, root)), "daily-volumes")
    forecasts.learn_volumes(volumes, first).write.parquet(f"{out}/model")
    expected = forecasts.forecast(spark.read.parquet(f"{out}/model"), first, last)
    forecasts.forecast_error(expected, volumes, first).write.json(f"{out}/error")
    return expected


def shareable_log(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """The log for outsiders; which id has which pseudonym is written to another folder, for the owner only.

    The same ``secret`` gives the same pseudonyms again.  Without one they are
    new in every run and can't be repeated.
    """
    log, keys = _log(spark, root), pseudonyms.secret_keys(spark, secret or os.urandom(32))
    pseudonyms.party_pseudonyms(log, keys).write.parquet(fresh_dir(spark, "owner-only-pseudonyms"))
    return written(pseudonyms.shareable_log(log, keys), "shareable-log")


def shipment_star(spark: SparkSession, root: str) -> DataFrame:
    """The log as typed warehouse tables; returns the shipments."""
    stored = writers.write_shipment_star(_log(spark, root), fresh_dir(spark, "shipment_star"))
    return stored.select("transc_id", "src_id", "trg_id", "shipped_at", "delivered_at", "ship_month", "item_info")


def shipment_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Where the sender of each courier shipment was when it left, and the receiver when it arrived."""
    return history.shipment_addresses(_courier_log(spark, root))


# How goods and parties hang together.
def recall_trace(spark: SparkSession, root: str, goods: str = "brake pads", sent_before: str = "2017-08-01") -> DataFrame:
    """Courier clients that recalled goods can have reached, when at the earliest, and by which shipment."""
    return spreading.recall_trace(_courier_log(spark, root), goods, sent_before)


def trade_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Groups of courier clients whose goods can come back to them."""
    return spreading.trade_cycles(_courier_log(spark, root))


def trading_communities(spark: SparkSession, root: str) -> DataFrame:
    """Groups of courier clients that trade mostly among themselves; their number and modularity are written too."""
    log = _courier_log(spark, root)
    found = written(communities.trading_communities(log), "communities")
    communities.modularity(log, found).write.json(fresh_dir(spark, "communities-report"))
    return found


def network_core(spark: SparkSession, root: str) -> DataFrame:
    """How deeply each party is embedded in the shipment network."""
    return neighbourhoods.network_core(_log(spark, root))


def closed_triangles(spark: SparkSession, root: str) -> DataFrame:
    """How many of each party's partners also trade with each other."""
    return neighbourhoods.closed_triangles(_log(spark, root))


def downstream_reach(spark: SparkSession, root: str) -> DataFrame:
    """About how many parties the goods of each party can reach within one, two and three shipments."""
    return neighbourhoods.downstream_reach(_log(spark, root))


def goods_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of kinds of goods that at least a tenth of all receivers got."""
    return baskets.goods_bought_together(_log(spark, root))


def road_load_by_city(spark: SparkSession, root: str) -> DataFrame:
    """The most parcels on the road to each city at the same moment of each day."""
    return road_load.road_load_by_city(_log(spark, root))
