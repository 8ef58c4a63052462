"""Groups of parties that trade mostly among themselves, by modularity.

Every party starts as a community of its own.  Parties move to the neighbouring
community where they add most to the modularity; a random half may move at a
time, so that two parties never swap places.  When no move helps, communities
become the parties of a smaller network and the same goes on there.

Tables with a row per party are never broadcast: a run has many rounds, and every
broadcast would pass through Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.text import blank_if_null
from shipflow.session import written

#: Rounds without enough moves after which a level is left, and what share of parties is enough.
QUIET_ROUNDS, FEW = 2, 0.001


def trade_weights(log: DataFrame) -> DataFrame:
    """(a, b, w): shipments between two parties, both ways round, and (a, a, 0) for each party."""
    src, trg = blank_if_null("src_id"), blank_if_null("trg_id")
    weight = (src != trg).cast("int")
    ends = F.array(*[F.struct(a.alias("a"), b.alias("b"), w.alias("w")) for a, b, w in (
        (src, trg, weight), (trg, src, weight), (src, src, F.lit(0)), (trg, trg, F.lit(0)))])
    rows = log.select("transc_id", ends.alias("ends")).dropDuplicates(["transc_id"])
    return rows.select(F.inline("ends")).groupBy("a", "b").agg(F.sum("w").alias("w"))


def _moved(nodes: DataFrame, links: DataFrame, total: int, turn: int) -> DataFrame:
    """``nodes`` (id, k, community) after half of them could move; ``wants`` if another community is better."""
    near = links.join(nodes.select(F.col("id").alias("b"), "community").hint("merge"), "b").groupBy("a", "community").agg(F.sum("w").alias("w"))
    sizes = nodes.groupBy("community").agg(F.sum("k").alias("size"))
    own = nodes.select(F.col("id").alias("a"), "k", F.col("community").alias("own"))
    others = F.col("size") - F.when(F.col("own") == F.col("community"), F.col("k")).otherwise(0)
    gain = F.lit(float(total)) * F.col("w") - F.col("k").cast("double") * others
    choice = F.struct(gain.alias("gain"), (F.col("own") == F.col("community")).alias("stays"), F.col("community").alias("to"))
    best = near.join(sizes.hint("merge"), "community").join(own.hint("merge"), "a").groupBy("a", "k", "own").agg(F.max(choice).alias("best"))
    moves = ~F.col("best.stays") & (F.pmod(F.xxhash64("a", F.lit(turn)), F.lit(2)) == 0)
    return best.select(F.col("a").alias("id"), "k", F.when(moves, F.col("best.to")).otherwise(F.col("own")).alias("community"),
                       (~F.col("best.stays")).alias("wants"))


def trading_communities(log: DataFrame) -> DataFrame:
    """(id, community): the community of each party, named by its smallest id."""
    links = written(trade_weights(log), "trade-weights")
    members = written(links.select("a").distinct().select(F.col("a").alias("id"), F.col("a").alias("community")), "members")
    nodes = written(links.groupBy("a").agg(F.sum("w").alias("k")).select(F.col("a").alias("id"), "k", F.col("a").alias("community")), "nodes")
    total, turn = nodes.agg(F.sum("k")).first()[0] or 0, 0
    while True:
        n, quiet = nodes.count(), 0
        while quiet < QUIET_ROUNDS:
            turn += 1
            nodes = written(_moved(nodes.select("id", "k", "community"), links, total, turn), "nodes")
            wanting = nodes.filter("wants").count()
            quiet = quiet + 1 if wanting <= n * FEW else 0
            if not wanting:
                break
        level = nodes.select(F.col("id").alias("community"), F.col("community").alias("to"))
        if level.filter("community <> to").isEmpty():
            smallest = members.groupBy("community").agg(F.min("id").alias("smallest"))
            return members.join(smallest.hint("merge"), "community").select("id", F.col("smallest").alias("community"))
        members = written(members.join(level.hint("merge"), "community").select("id", F.col("to").alias("community")), "members")
        end = lambda c: level.select(F.col("community").alias(c), F.col("to").alias(f"to_{c}")).hint("merge")
        links = written(links.join(end("a"), "a").join(end("b"), "b").groupBy(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                        .agg(F.sum(F.when(F.col("to_a") == F.col("to_b"), 0).otherwise(F.col("w"))).alias("w")), "trade-weights")
        nodes = written(nodes.groupBy("community").agg(F.sum("k").alias("k")).select(F.col("community").alias("id"), "k", "community"), "nodes")


def modularity(log: DataFrame, communities: DataFrame) -> DataFrame:
    """(communities, q): number and modularity of ``communities`` (id, community) in one row."""
    links = trade_weights(log)
    of = lambda side: communities.select(F.col("id").alias(side), F.col("community").alias(f"c_{side}")).hint("merge")
    inside = F.sum(F.when(F.col("c_a") == F.col("c_b"), F.col("w")).otherwise(0))
    per = links.join(of("a"), "a").join(of("b"), "b").groupBy("c_a").agg(inside.alias("inside"), F.sum("w").alias("all"))
    m2 = F.sum("all")
    return per.agg(F.count(F.lit(1)).alias("communities"),
                   (F.try_divide(F.sum("inside"), m2) - F.try_divide(F.sum(F.col("all").cast("double") * F.col("all")), m2.cast("double") * m2)).alias("q"))
