"""Iterative algorithms over the party graph, as repeated DataFrame joins.

* ``connected_components``: weakly connected components labelled by their
  smallest id, by alternating the large-star and small-star rounds of Kiveris
  et al., "Connected Components in MapReduce and Beyond" (SoCC 2014), which
  need O(log^2 n) rounds rather than one per unit of graph diameter.
* ``hop_depth_from_heads``: breadth-first levels from every head at once.
* ``party_rank``: weighted PageRank by power iteration.

Each round's result is written to the session's shared checkpoint folder, so
lineage stays short and a lost executor costs one round, not the whole run.
The rounds are driven from the Spark driver, which only ever receives a
count or one number per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.text import blank_if_null
from shipflow.operators.links import graph_links, id_roles
from shipflow.schema import SENDER_ROLE
from shipflow.session import bucketed, reliable_checkpoint

MAX_ROUNDS = 200


def _undirected_edges(log: DataFrame) -> DataFrame:
    """Distinct undirected edges as (child, parent) with parent < child; self-loops dropped."""
    src, trg = blank_if_null("src_id"), blank_if_null("trg_id")
    return (
        log.select(F.greatest(src, trg).alias("child"), F.least(src, trg).alias("parent"))
        .filter(F.col("child") != F.col("parent"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest id in u's closed neighbourhood.

    That smallest id is u's smallest parent, or u itself where u has none, so
    only ids with a parent are looked up and edges at a root stay as they are.
    """
    up = edges.groupBy(F.col("child").alias("u")).agg(F.min("parent").alias("m"))
    return (
        edges.join(up, edges["parent"] == up["u"], "left")
        .select("child", F.coalesce("m", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and each of its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("child").agg(F.min("parent").alias("m"))
    joined = edges.join(smallest, "child")
    moved = joined.select(F.col("parent").alias("child"), F.col("m").alias("parent"))
    own = smallest.select("child", F.col("m").alias("parent"))
    return moved.unionByName(own).filter(F.col("child") != F.col("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every child has one parent and no parent is itself a child."""
    ends = edges.select(F.col("child").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select("parent", F.lit(0), F.lit(1)))
    uses = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return uses.filter((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty()


def star_forest(edges: DataFrame) -> DataFrame:
    """Distinct edges (child, parent), parent < child, as stars around each component's smallest id.

    Ids may be of any orderable type.  Both star rounds keep connectivity and
    every edge points from a larger id to a smaller one, so once the edges form
    stars each star is one component centred on its smallest id.
    """
    edges = reliable_checkpoint(edges)
    for _ in range(MAX_ROUNDS):
        if _is_star_forest(edges):
            return edges
        edges = reliable_checkpoint(_small_star(_large_star(edges)))
    raise RuntimeError("connected components did not converge")


def connected_components(log: DataFrame) -> DataFrame:
    """(id, component, component_size): weakly connected components, direction ignored.

    ``component`` is the smallest id (code point order) of the component.
    """
    edges = star_forest(_undirected_edges(log))
    nodes = id_roles(log).select("id")
    labelled = (
        nodes.join(edges, nodes["id"] == edges["child"], "left")
        .select("id", F.coalesce(F.col("parent"), F.col("id")).alias("component"))
    )
    labelled = reliable_checkpoint(labelled)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("id", "component", "component_size")


def hop_depth_from_heads(log: DataFrame, compact_every: int = 8) -> DataFrame:
    """(id, depth): fewest links from any head, for every node a head reaches.

    Heads have depth 0.  Each level is the set of links leaving the previous
    level, minus every node already reached; the search stops when a level is
    empty.  Reached nodes are kept as one written table plus at most
    ``compact_every`` recent levels, folded into it as they accumulate, so a
    deep graph does not make every level scan all earlier ones separately.
    """
    links = reliable_checkpoint(
        graph_links(log).filter(F.col("src_id") != F.col("trg_id")).select("src_id", "trg_id"))
    heads = id_roles(log).filter(F.col("max_role") == SENDER_ROLE).select("id")
    level = reliable_checkpoint(heads.withColumn("depth", F.lit(0)))
    reached, pending = level, []
    depth = 0
    while not level.isEmpty():
        depth += 1
        seen = reached
        for lv in pending:
            seen = seen.unionByName(lv)
        step = (
            level.join(links, level["id"] == links["src_id"])
            .select(F.col("trg_id").alias("id")).distinct()
            .join(seen.select("id"), "id", "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        level = reliable_checkpoint(step)
        pending.append(level)
        if len(pending) >= compact_every:
            folded = reached
            for lv in pending:
                folded = folded.unionByName(lv)
            reached, pending = reliable_checkpoint(folded), []
    result = reached
    for lv in pending:
        result = result.unionByName(lv)
    return result.select("id", F.col("depth").cast("int").alias("depth"))


def party_rank(log: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
               rounds_per_check: int = 5) -> DataFrame:
    """(id, rank): weighted PageRank over rows from sender to receiver.

    A link's weight is its row count (self-loops included).  Parties that never
    send spread their rank evenly over all N parties.  The ranks solve
    r = (1-d)/N + d * (sum of r(u) w(u,v)/W(u) + dangling/N) and sum to 1.

    Because rank leaving non-sending parties is spread exactly like the
    teleport term, r is proportional to the solution x of
    x = (1-d)/N + d * sum of x(u) w(u,v)/W(u), which needs no global sum per
    round: each round is one join and one aggregate.  The result is divided
    by the sum of x once at the end.  Iteration stops when the L1 change over
    one round falls below ``tolerance``; the error in x is then below
    tolerance * d / (1 - d).
    """
    links = graph_links(log)
    out_weight = links.groupBy("src_id").agg(F.sum("count").alias("w_out"))
    moves = links.join(out_weight, "src_id").select("src_id", "trg_id", (F.col("count") / F.col("w_out")).alias("p"))
    nodes = reliable_checkpoint(id_roles(log).select("id"))
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    with bucketed(moves, "src_id", "moves") as kept:
        x = _settled(nodes, kept, n, damping, tolerance, rounds_per_check)
    total = x.agg(F.sum("rank")).first()[0]
    return x.select("id", (F.col("rank") / F.lit(total)).alias("rank"))


def _settled(nodes: DataFrame, moves: DataFrame, n: int, damping: float, tolerance: float, rounds_per_check: int) -> DataFrame:
    """(id, rank) before the division by their sum, once a round changes them by less than ``tolerance``."""
    base = (1.0 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        flow = (
            moves.join(x.select(F.col("id").alias("src_id"), "rank"), "src_id")
            .groupBy(F.col("trg_id").alias("id"))
            .agg(F.sum(F.col("p") * F.col("rank")).alias("inflow"))
        )
        return nodes.join(flow, "id", "left").select(
            "id", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"))

    x = reliable_checkpoint(nodes.withColumn("rank", F.lit(1.0 / n)))
    for _ in range(MAX_ROUNDS):
        nxt = x
        for _ in range(rounds_per_check - 1):
            nxt = step(nxt)
        before_last = reliable_checkpoint(nxt) if rounds_per_check > 1 else x
        x = reliable_checkpoint(step(before_last))
        change = (
            x.alias("a").join(before_last.alias("b"), "id")
            .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0]
        )
        if change is None or change < tolerance:
            return x
    raise RuntimeError(f"ranks still change by {change} after {MAX_ROUNDS * rounds_per_check} steps")


_DISTINCT_EDGES_SQL = """e AS (SELECT DISTINCT coalesce(src_id, '') AS s, coalesce(trg_id, '') AS t FROM shipment_log
            WHERE coalesce(src_id, '') <> coalesce(trg_id, ''))"""

# Reference SQL (DuckDB recursive CTE): breadth-first levels from all heads.
HOP_DEPTH_FROM_HEADS_SQL = f"""
WITH RECURSIVE {_DISTINCT_EDGES_SQL},
heads AS (SELECT coalesce(src_id, '') AS id FROM shipment_log
          EXCEPT SELECT coalesce(trg_id, '') FROM shipment_log),
bfs(id, depth) USING KEY (id) AS (
  SELECT id, 0 FROM heads
  UNION
  SELECT e.t, min(b.depth) + 1 FROM bfs b JOIN e ON e.s = b.id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.id = e.t)
  GROUP BY e.t
)
SELECT id, depth::INTEGER AS depth FROM bfs
"""

# Reference SQL (DuckDB recursive CTE): smallest-id label propagation over undirected links.
CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {_DISTINCT_EDGES_SQL},
u AS (SELECT s AS a, t AS b FROM e UNION SELECT t, s FROM e),
nodes AS (SELECT coalesce(src_id, '') AS id FROM shipment_log
          UNION SELECT coalesce(trg_id, '') FROM shipment_log),
cc(id, comp) USING KEY (id) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT u.b, min(c.comp) FROM cc c JOIN u ON u.a = c.id
  GROUP BY u.b
  HAVING min(c.comp) < (SELECT r.comp FROM recurring.cc r WHERE r.id = u.b)
)
SELECT id, comp AS component, (count(*) OVER (PARTITION BY comp))::BIGINT AS component_size FROM cc
"""
