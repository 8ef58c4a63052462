"""Links of the party graph and the id sets and rankings derived from them.

A link is an ordered pair (src_id, trg_id) weighted by the number of log rows
that carry it; repeated rows and self-loops count.  Ids are exact text and
NULL counts as ''.  Role questions (head, down, relay) are answered by one
aggregate over both ends of every row instead of set differences and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions.text import blank_if_null
from shipflow.operators.parties import party_roles
from shipflow.schema import RECEIVER_ROLE, SENDER_ROLE


def project_endpoints(log: DataFrame) -> DataFrame:
    """(src_id, trg_id) of every row, repeats kept, NULL as ''."""
    return log.select(blank_if_null("src_id").alias("src_id"), blank_if_null("trg_id").alias("trg_id"))


def graph_links(log: DataFrame) -> DataFrame:
    """(src_id, trg_id, count): rows per ordered pair."""
    return project_endpoints(log).groupBy("src_id", "trg_id").agg(F.count(F.lit(1)).alias("count"))


def sender_ids(log: DataFrame) -> DataFrame:
    """Distinct ids that send at least once."""
    return log.select(blank_if_null("src_id").alias("id")).distinct()


def receiver_ids(log: DataFrame) -> DataFrame:
    """Distinct ids that receive at least once."""
    return log.select(blank_if_null("trg_id").alias("id")).distinct()


def id_roles(log: DataFrame) -> DataFrame:
    """Per id seen at either end: ``min_role`` and ``max_role`` (0 sender, 1 receiver)."""
    ends = log.select(F.inline(F.array(
        F.struct(blank_if_null("src_id").alias("id"), F.lit(SENDER_ROLE).alias("role")),
        F.struct(blank_if_null("trg_id").alias("id"), F.lit(RECEIVER_ROLE).alias("role")),
    )))
    return ends.groupBy("id").agg(F.min("role").alias("min_role"), F.max("role").alias("max_role"))


def head_ids(log: DataFrame) -> DataFrame:
    """Ids that send but never receive; a self-loop makes a party receive."""
    return id_roles(log).filter(F.col("max_role") == SENDER_ROLE).select("id")


def down_ids(log: DataFrame) -> DataFrame:
    """Ids that receive but never send."""
    return id_roles(log).filter(F.col("min_role") == RECEIVER_ROLE).select("id")


def city_distribution(parties: DataFrame, city: str = "area_city") -> DataFrame:
    """Number of parties per value of ``city`` (parties, not shipments)."""
    return parties.groupBy(city).agg(F.count(F.lit(1)).alias("count"))


def heads_city_dist(log: DataFrame) -> DataFrame:
    """Head parties per city of their chosen sender row."""
    heads = party_roles(log).filter(~F.col("receives"))
    return city_distribution(heads)


def downs_city_dist(log: DataFrame) -> DataFrame:
    """Down parties per city of their chosen receiver row."""
    downs = party_roles(log).filter(~F.col("sends"))
    return city_distribution(downs)


def role_city_counts(roles: DataFrame) -> DataFrame:
    """(role, area_city, count) for heads and downs, from ``party_roles`` output."""
    role = (
        F.when(~F.col("receives"), F.lit("head"))
        .when(~F.col("sends"), F.lit("down"))
    )
    return (
        roles.select(role.alias("role"), "area_city")
        .filter(F.col("role").isNotNull())
        .groupBy("role", "area_city").agg(F.count(F.lit(1)).alias("count"))
    )


def head_down_city_summary(log: DataFrame) -> DataFrame:
    """Per city: parties located there and how many are heads, downs or relays."""
    roles = party_roles(log)
    head = (~F.col("receives")).cast("long")
    down = (~F.col("sends")).cast("long")
    return (
        roles.groupBy("area_city")
        .agg(
            F.count(F.lit(1)).alias("nodes"),
            F.sum(head).alias("heads"),
            F.sum(down).alias("downs"),
            F.sum(1 - head - down).alias("relays"),
        )
    )


def relay_parties(log: DataFrame) -> DataFrame:
    """Parties that both send and receive, with their in and out volumes."""
    return (
        party_roles(log).filter(F.col("sends") & F.col("receives"))
        .select("id", "shipments_in", "shipments_out")
    )


def self_loop_parties(log: DataFrame) -> DataFrame:
    """Parties that ship to themselves, with the number of such rows."""
    src, trg = blank_if_null("src_id"), blank_if_null("trg_id")
    return (
        log.filter(src == trg).groupBy(src.alias("id"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def reciprocal_links(log: DataFrame) -> DataFrame:
    """Unordered pairs a < b with rows both ways, and the volume each way.

    One aggregate keyed by the ordered-as-text pair, so each pair's two
    directions meet without a self-join.
    """
    src, trg = blank_if_null("src_id"), blank_if_null("trg_id")
    return (
        log.filter(src != trg)
        .groupBy(F.least(src, trg).alias("id_a"), F.greatest(src, trg).alias("id_b"))
        .agg(
            F.sum((src < trg).cast("long")).alias("count_ab"),
            F.sum((src > trg).cast("long")).alias("count_ba"),
        )
        .filter((F.col("count_ab") > 0) & (F.col("count_ba") > 0))
    )


def party_traffic_features(log: DataFrame) -> DataFrame:
    """Per party: shipments out and in, distinct receivers and senders, self-loop rows.

    Links are counted first (one row per ordered pair), then each link is seen
    from both ends, so distinct partners are counted without a distinct
    aggregate over the raw rows.
    """
    links = graph_links(log)
    self_loop = F.col("src_id") == F.col("trg_id")
    ends = links.select(F.inline(F.array(
        F.struct(F.col("src_id").alias("id"), F.lit(SENDER_ROLE).alias("role"),
                 F.col("count").alias("n"), self_loop.alias("self_loop")),
        F.struct(F.col("trg_id").alias("id"), F.lit(RECEIVER_ROLE).alias("role"),
                 F.col("count").alias("n"), F.lit(False).alias("self_loop")),
    )))
    out = F.col("role") == SENDER_ROLE
    zero = F.lit(0).cast("long")
    return ends.groupBy("id").agg(
        F.sum(F.when(out, F.col("n")).otherwise(zero)).alias("shipments_out"),
        F.sum(F.when(~out, F.col("n")).otherwise(zero)).alias("shipments_in"),
        F.sum(out.cast("long")).alias("receivers"),
        F.sum((~out).cast("long")).alias("senders"),
        F.sum(F.when(F.col("self_loop"), F.col("n")).otherwise(zero)).alias("self_loops"),
    )


def ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank``.

    ``limit`` after ``orderBy`` plans as a per-partition top-k and a merge of
    at most k rows per partition; only those k rows reach the final window.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_senders(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest senders: rank, src_id, shipments."""
    counts = log.groupBy(blank_if_null("src_id").alias("src_id")).agg(
        F.count(F.lit(1)).alias("shipments"))
    order = [F.col("shipments").desc(), F.col("src_id").asc()]
    return ranked(counts, order, k).select("rank", "src_id", "shipments")


def top_links(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` heaviest links: rank, src_id, trg_id, count."""
    order = [F.col("count").desc(), F.col("src_id").asc(), F.col("trg_id").asc()]
    return ranked(graph_links(log), order, k).select("rank", "src_id", "trg_id", "count")


_SRC = "coalesce(src_id, '')"
_TRG = "coalesce(trg_id, '')"

# Reference SQL: rows per ordered id pair.
GRAPH_LINKS_SQL = f"SELECT {_SRC} AS src_id, {_TRG} AS trg_id, count(*)::BIGINT AS count FROM shipment_log GROUP BY ALL"
# Reference SQL: distinct sender ids.
SENDER_IDS_SQL = f"SELECT DISTINCT {_SRC} AS id FROM shipment_log"
# Reference SQL: distinct receiver ids.
RECEIVER_IDS_SQL = f"SELECT DISTINCT {_TRG} AS id FROM shipment_log"
# Reference SQL: senders that never receive.
HEAD_IDS_SQL = f"{SENDER_IDS_SQL} EXCEPT {RECEIVER_IDS_SQL}"
# Reference SQL: receivers that never send.
DOWN_IDS_SQL = f"{RECEIVER_IDS_SQL} EXCEPT {SENDER_IDS_SQL}"
# Reference SQL: self-loop rows per party.
SELF_LOOP_PARTIES_SQL = f"SELECT {_SRC} AS id, count(*)::BIGINT AS count FROM shipment_log WHERE {_SRC} = {_TRG} GROUP BY 1"
# Reference SQL: pairs linked both ways.
RECIPROCAL_LINKS_SQL = f"""
WITH l AS ({GRAPH_LINKS_SQL})
SELECT a.src_id AS id_a, a.trg_id AS id_b, a.count AS count_ab, b.count AS count_ba
FROM l a JOIN l b ON a.src_id = b.trg_id AND a.trg_id = b.src_id
WHERE a.src_id < a.trg_id
"""
# Reference SQL: per-party traffic features.
PARTY_TRAFFIC_FEATURES_SQL = f"""
WITH l AS ({GRAPH_LINKS_SQL}),
ids AS (SELECT src_id AS id FROM l UNION SELECT trg_id FROM l),
o AS (SELECT src_id AS id, sum(count) AS shipments_out, count(*) AS receivers,
             sum(CASE WHEN src_id = trg_id THEN count ELSE 0 END) AS self_loops
      FROM l GROUP BY 1),
i AS (SELECT trg_id AS id, sum(count) AS shipments_in, count(*) AS senders FROM l GROUP BY 1)
SELECT ids.id,
       coalesce(o.shipments_out, 0)::BIGINT AS shipments_out,
       coalesce(i.shipments_in, 0)::BIGINT AS shipments_in,
       coalesce(o.receivers, 0)::BIGINT AS receivers,
       coalesce(i.senders, 0)::BIGINT AS senders,
       coalesce(o.self_loops, 0)::BIGINT AS self_loops
FROM ids LEFT JOIN o ON ids.id = o.id LEFT JOIN i ON ids.id = i.id
"""
# Reference SQL: parties that send and receive, with volumes.
RELAY_PARTIES_SQL = f"""
WITH f AS ({PARTY_TRAFFIC_FEATURES_SQL})
SELECT id, shipments_in, shipments_out FROM f WHERE shipments_in > 0 AND shipments_out > 0
"""
# Reference SQL: the 100 busiest senders.
TOP_SENDERS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, {_SRC})::INTEGER AS rank,
       {_SRC} AS src_id, count(*)::BIGINT AS shipments
FROM shipment_log GROUP BY 2 ORDER BY 1 LIMIT 100
"""
# Reference SQL: the 100 heaviest links.
TOP_LINKS_SQL = f"""
WITH l AS ({GRAPH_LINKS_SQL})
SELECT row_number() OVER (ORDER BY count DESC, src_id, trg_id)::INTEGER AS rank, src_id, trg_id, count
FROM l ORDER BY 1 LIMIT 100
"""

_NODE_FLAGS_SQL = """
c AS (SELECT 0 AS role, coalesce(src_id, '') AS id FROM shipment_log
      UNION ALL SELECT 1, coalesce(trg_id, '') FROM shipment_log),
f AS (SELECT id, min(role) AS min_role, max(role) AS max_role FROM c GROUP BY id)
"""


def _nodes_with_flags_sql() -> str:
    from shipflow.operators.parties import GRAPH_NODES_SQL
    return f"WITH {_NODE_FLAGS_SQL}, n AS ({GRAPH_NODES_SQL}) SELECT n.*, f.min_role, f.max_role FROM n JOIN f USING (id)"


# Reference SQL: head parties per city of their chosen row.
HEADS_CITY_DIST_SQL = f"SELECT area_city, count(*)::BIGINT AS count FROM ({_nodes_with_flags_sql()}) WHERE max_role = 0 GROUP BY 1"
# Reference SQL: down parties per city of their chosen row.
DOWNS_CITY_DIST_SQL = f"SELECT area_city, count(*)::BIGINT AS count FROM ({_nodes_with_flags_sql()}) WHERE min_role = 1 GROUP BY 1"
# Reference SQL: heads and downs per city, by role.
ROLE_CITY_COUNTS_SQL = f"""
SELECT CASE WHEN max_role = 0 THEN 'head' ELSE 'down' END AS role, area_city, count(*)::BIGINT AS count
FROM ({_nodes_with_flags_sql()}) WHERE max_role = 0 OR min_role = 1 GROUP BY 1, 2
"""
# Reference SQL: parties, heads, downs and relays per city.
HEAD_DOWN_CITY_SUMMARY_SQL = f"""
SELECT area_city, count(*)::BIGINT AS nodes,
       sum(CASE WHEN max_role = 0 THEN 1 ELSE 0 END)::BIGINT AS heads,
       sum(CASE WHEN min_role = 1 THEN 1 ELSE 0 END)::BIGINT AS downs,
       sum(CASE WHEN min_role = 0 AND max_role = 1 THEN 1 ELSE 0 END)::BIGINT AS relays
FROM ({_nodes_with_flags_sql()}) GROUP BY 1
"""
