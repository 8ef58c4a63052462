"""Rebalance shards by moving as few bytes as possible.

Documents lie in small blocks, and blocks in shards.  From the bytes each shard
holds and the bytes it should hold, a minimum-cost flow tells how much each
shard gives to each other one; staying costs nothing.  Whole blocks are then
picked to make up these amounts, and only shards that give or get a block are
written again.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shipflow.llm.staging import stage_rows
from shipflow.session import fresh_dir
from shipflow.sources.tables import read_table

#: Blocks by content; equal texts share one unless they are too many for it.
BLOCKS = 4096


def transfers(held: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send between shards, {(from, to): bytes}, so that each holds its capacity.

    Successive shortest paths on the graph old shard -> new shard, where a byte
    costs 0 to stay and 1 to move.  The capacities must sum up to what is held.
    """
    n, flow = len(held), defaultdict(int)
    left, room = list(held), list(capacities)
    cost = lambda i, j: int(i != j)
    while any(left):
        # Cheapest way from any shard with bytes left to each new shard, through bytes already placed.
        far = {("old", i): 0 for i in range(n) if left[i]}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        for _ in range(2 * n):
            for i in range(n):
                for j in range(n):
                    a, b = ("old", i), ("new", j)
                    if a in far and far[a] + cost(i, j) < far.get(b, 4 * n):
                        far[b], came[b] = far[a] + cost(i, j), a
                    if b in far and flow[i, j] and far[b] - cost(i, j) < far.get(a, 4 * n):
                        far[a], came[a] = far[b] - cost(i, j), b
        end = min((("new", j) for j in range(n) if room[j]), key=lambda x: far[x])
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        steps = [(a, b) for b, a in zip(path, path[1:], strict=False)]
        back = [flow[b[1], a[1]] for a, b in steps if a[0] == "new"]
        amount = min([left[path[-1][1]], room[end[1]], *back])
        for a, b in steps:
            if a[0] == "old":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        left[path[-1][1]] -= amount
        room[end[1]] -= amount
    return {k: v for k, v in flow.items() if v and k[0] != k[1]}


def pick_blocks(blocks: pd.DataFrame, sent: dict[tuple[int, int], int]) -> pd.Series:
    """New shard of each block (shard, size): the largest blocks that fit the amounts sent go."""
    shard = blocks["shard"].copy()
    for source in {i for i, _ in sent}:
        due = {j: amount for (i, j), amount in sent.items() if i == source}
        for at, size in blocks.loc[blocks["shard"] == source, "size"].sort_values(ascending=False, kind="stable").items():
            to = max(due, key=due.get)
            if 0 < size <= due[to]:
                due[to] -= size
                shard[at] = to
    return shard


def rebalance(docs: DataFrame, old_shard: Column, n_shards: int, blocks: int = BLOCKS) -> DataFrame:
    """``docs`` (doc_id, text_hash, size and others) with old_shard, shard and slot.

    ``old_shard`` gives a row's present shard from its column ``block``, the
    hash of its text.  New shards hold nearly the same number of bytes.  Slots
    number the rows of a shard without gaps.  A block with far more than its
    share of bytes or rows is split by id, so that very common texts spread.
    The driver plans with one row per block, at most a few times ``blocks``.
    """
    docs = stage_rows(docs.withColumn("block", F.pmod("text_hash", F.lit(blocks)).cast("int")), "blocks")
    total = docs.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    often = F.ceil(F.greatest(F.sum("size") * blocks / max(total[0], 1), F.count(F.lit(1)) * blocks / max(total[1], 1)) / 4)
    pieces = docs.groupBy("block").agg(often.alias("pieces"))
    docs = docs.join(F.broadcast(pieces), "block").withColumn(
        "piece", F.pmod(F.xxhash64(F.coalesce("doc_id", "row_id")), "pieces").cast("int")).withColumn("old_shard", old_shard)

    plan = docs.groupBy("block", "piece", F.col("old_shard").alias("shard")).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).toPandas().sort_values(["block", "piece"], ignore_index=True)
    held = plan.groupby("shard")["size"].sum().reindex(range(n_shards), fill_value=0).astype(int).tolist()
    capacities = [sum(held) // n_shards + (i < sum(held) % n_shards) for i in range(n_shards)]
    plan["shard"] = pick_blocks(plan, transfers(held, capacities))
    plan["before"] = plan.groupby("shard")["rows"].cumsum() - plan["rows"]
    table = docs.sparkSession.createDataFrame(
        plan[["block", "piece", "shard", "before"]], "block int, piece int, shard int, before bigint")
    place = F.row_number().over(Window.partitionBy("block", "piece").orderBy("doc_id", "row_id"))
    return docs.join(F.broadcast(table), ["block", "piece"]).withColumn("slot", F.col("before") + place - 1).drop(
        "before", "pieces")


def rewrite_affected(docs: DataFrame, path: str) -> list[int]:
    """Write the shards that gave or got rows as ``path/shard=<n>``; return their numbers.

    ``docs`` comes from ``rebalance``.  Files of all other shards stay valid.
    """
    moved = docs.filter("shard <> old_shard")
    changed = sorted(r[0] for r in moved.select("shard").union(moved.select("old_shard")).distinct().collect())
    docs.filter(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(path)
    return changed


def shard_texts(placed: DataFrame, path: str) -> DataFrame:
    """(row_id, doc_id, shard, text) as the shards hold them after the move.

    ``placed`` comes from ``rebalance`` and has a column ``text``.  Affected
    shards are written to ``path`` and read from there, all others stay where
    they are.  Without slots, which need an order, no text is shuffled.
    """
    rows = placed.select("row_id", "doc_id", "text", "old_shard", "shard")
    changed = rewrite_affected(rows, path)
    written = placed.sparkSession.read.schema(rows.schema).parquet(path)
    columns = ["row_id", "doc_id", "shard", "text"]
    return written.select(columns).unionAll(rows.filter(~F.col("shard").isin(changed)).select(columns))


def sharded_documents(spark: SparkSession, root: str, n_shards: int = 8) -> DataFrame:
    """Move documents to shards of nearly equal bytes; shard, place and checksum of each."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("bigint").alias("size")
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.xxhash64(text).alias("text_hash"), size)
    placed = rebalance(docs, F.col("block") % n_shards, n_shards)
    held = shard_texts(placed, fresh_dir(spark, "shards")).select(
        "row_id", "doc_id", size, F.crc32(text.cast("binary")).alias("text_crc32"), "shard")
    return held.join(placed.select("row_id", "slot"), "row_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
