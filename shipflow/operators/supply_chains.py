"""Supply chains and trading circles: parties combined with the links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.operators.graph_algorithms import connected_components, party_rank
from shipflow.operators.links import graph_links
from shipflow.operators.parties import graph_nodes, party_roles

#: Ranks that differ by less than this factor share a place.
SAME_RANK = 1.000001


def end_distribution(log: DataFrame, fields: list[str]) -> DataFrame:
    """(role, field, value, count): head and down parties per value of each party field."""
    role = F.when(~F.col("receives"), "head").when(~F.col("sends"), "down")
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    return (party_roles(log).select(role.alias("role"), *fields).filter(F.col("role").isNotNull())
            .select("role", values).groupBy("role", "field", "value").agg(F.count(F.lit(1)).alias("count")))


def industry_chains(log: DataFrame) -> DataFrame:
    """Chains of a head, a relay and a down per triple of coarse industries, and the relays in them.

    Chains are counted, not listed: each relay contributes its heads of one
    industry times its downs of another.
    """
    role = F.when(~F.col("receives"), "head").when(~F.col("sends"), "down").otherwise("relay")
    parties = party_roles(log).select("id", role.alias("role"), F.col("industry_lv1").alias("industry"))
    ends = lambda side: parties.select(*[F.col(c).alias(f"{side}_{c}") for c in parties.columns])
    links = graph_links(log).join(ends("src"), "src_id").join(ends("trg"), "trg_id")
    heads = (links.filter("src_role = 'head' and trg_role = 'relay'")
             .groupBy(F.col("trg_id").alias("id"), F.col("trg_industry").alias("relay_industry"),
                      F.col("src_industry").alias("head_industry")).agg(F.count(F.lit(1)).alias("heads")))
    downs = (links.filter("src_role = 'relay' and trg_role = 'down'")
             .groupBy(F.col("src_id").alias("id"), F.col("trg_industry").alias("down_industry"))
             .agg(F.count(F.lit(1)).alias("downs")))
    return (heads.join(downs, "id").groupBy("head_industry", "relay_industry", "down_industry")
            .agg(F.sum(F.col("heads") * F.col("downs")).alias("chains"), F.count(F.lit(1)).alias("relays")))


def component_city_spread(log: DataFrame) -> DataFrame:
    """(component, parties, cities): size of each connected component and its distinct cities."""
    placed = connected_components(log).join(graph_nodes(log).select("id", "area_city"), "id")
    per_city = placed.groupBy("component", "area_city").agg(F.count(F.lit(1)).alias("n"))
    return per_city.groupBy("component").agg(F.sum("n").alias("parties"), F.count(F.lit(1)).alias("cities"))


def party_rank_by_city(log: DataFrame, places: int = 10) -> DataFrame:
    """(area_city, place, id, rank): the parties in the first places of each city by PageRank.

    Equal ranks share a place.  Whoever is above a party in one of these places
    is among the city's first ``places`` rows, so only those are compared.
    """
    ranked = party_rank(log).join(graph_nodes(log).select("id", "area_city"), "id")
    row = F.row_number().over(Window.partitionBy("area_city").orderBy(F.desc("rank")))
    top = (ranked.withColumn("n", row).filter(F.col("n") <= places)
           .groupBy("area_city").agg(F.collect_list("rank").alias("top")))
    above = F.size(F.filter("top", lambda r: r > F.col("rank") * SAME_RANK))
    return (ranked.join(top, "area_city").withColumn("place", (above + 1).cast("bigint"))
            .filter(F.col("place") <= places).select("area_city", "place", "id", "rank"))


_PARTIES_SQL = """
c AS (SELECT 0 AS role, {src} FROM {log} UNION ALL SELECT 1, {trg} FROM {log}),
best AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY role, main_business, oversea, industry_lv1, industry_lv2,
         industry_lv3, area_code, area_desc, area_city, coop_month) AS n, min(role) OVER (PARTITION BY id) AS lo,
         max(role) OVER (PARTITION BY id) AS hi FROM c),
p AS (SELECT *, CASE WHEN hi = 0 THEN 'head' WHEN lo = 1 THEN 'down' ELSE 'relay' END AS kind FROM best WHERE n = 1)"""


def _parties_sql(log: str) -> str:
    from shipflow.schema import PARTY_FIELDS
    side = lambda s: ", ".join(f"coalesce({s}_{f}, '') AS {f}" for f in PARTY_FIELDS)
    return _PARTIES_SQL.format(src=side("src"), trg=side("trg"), log=log)


# Reference SQL: heads and downs per industry, at three levels.
END_INDUSTRY_SQL = f"""
WITH {_parties_sql('shipment_log')}
SELECT kind AS role, field, value, count(*)::BIGINT AS count FROM (
  SELECT kind, unnest(['industry_lv1', 'industry_lv2', 'industry_lv3']) AS field,
         unnest([industry_lv1, industry_lv2, industry_lv3]) AS value FROM p WHERE kind <> 'relay') GROUP BY ALL
"""
# Reference SQL: every chain listed, then counted.
INDUSTRY_CHAINS_SQL = f"""
WITH {_parties_sql('shipment_log')},
e AS (SELECT DISTINCT coalesce(src_id, '') AS s, coalesce(trg_id, '') AS t FROM shipment_log)
SELECT h.industry_lv1 AS head_industry, r.industry_lv1 AS relay_industry, d.industry_lv1 AS down_industry,
       count(*)::BIGINT AS chains, count(DISTINCT r.id)::BIGINT AS relays
FROM e a JOIN e b ON a.t = b.s JOIN p h ON h.id = a.s AND h.kind = 'head'
JOIN p r ON r.id = a.t AND r.kind = 'relay' JOIN p d ON d.id = b.t AND d.kind = 'down' GROUP BY 1, 2, 3
"""
