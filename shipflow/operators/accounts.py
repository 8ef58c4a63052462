"""Parties that go on under a new id: record linkage between accounts that end and accounts that begin.

Two accounts are compared when one was last seen before the other was first
seen and both had the same partner, or partners of the same kind while being of
the same kind themselves.  How much each agreement tells is learnt from the
compared pairs alone (Fellegi and Sunter's model, fitted by expectation
maximisation), so no known pairs are needed.  The ids' own text is never used.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions.text import blank_if_null
from shipflow.functions.timestamps import wallclock_seconds
from shipflow.session import written

#: What a party is; all but the city hardly ever change.
KIND = ("main_business", "oversea", "industry_lv1", "industry_lv2", "industry_lv3", "area_city")
#: What two accounts are compared by; each has levels 0 (differs), 1 and sometimes 2 (agrees more).
AGREEMENTS = ("business", "industry", "city", "partners", "gap")
LEVELS = 3
#: Accounts with a trait in common from which on they must also agree in kind and follow each other closely.
CROWD = 200
PERIOD_SECONDS = 30 * 86400


def _appearances(log: DataFrame) -> DataFrame:
    """(id, at, kind, partner, way, partner_kind): both parties of every row with a readable ship time."""
    def end(own: str, other: str):
        kind = lambda side: F.struct(*[blank_if_null(f"{side}_{name}").alias(name) for name in KIND])
        return F.struct(blank_if_null(f"{own}_id").alias("id"), "at", kind(own).alias("kind"),
                        blank_if_null(f"{other}_id").alias("partner"), F.lit(own).alias("way"), kind(other).alias("partner_kind"))
    timed = log.withColumn("at", wallclock_seconds("ship_timestamp")).filter("at is not null")
    return timed.select(F.inline(F.array(end("src", "trg"), end("trg", "src"))))


def account_pairs(log: DataFrame) -> DataFrame:
    """(old_id, new_id, and a level per agreement): accounts of which one may continue the other."""
    seen = _appearances(log)
    accounts = written(seen.groupBy("id").agg(
        F.min(F.struct("at", "kind")).alias("first"), F.max(F.struct("at", "kind")).alias("last")), "accounts")
    traits = written(seen.select("id", F.inline(F.array(
        F.struct(F.lit(1).alias("shared"), F.xxhash64("way", "partner").alias("trait")),
        F.struct(F.lit(0).alias("shared"), F.xxhash64("way", "partner_kind", "kind").alias("trait")),
    ))).distinct(), "account-traits")
    crowded = traits.groupBy("trait").count().filter(F.col("count") > CROWD).select("trait", F.lit(True).alias("crowded"))
    traits = traits.join(crowded, "trait", "left").join(accounts, "id")

    def side(name: str, end: str, periods) -> DataFrame:
        finer = F.transform(periods, lambda p: F.xxhash64("trait", f"{end}.kind", p))
        keys = F.when(F.col("crowded"), finer).otherwise(F.array("trait"))
        return (traits.withColumn("keys", keys).select("id", end, "shared", F.explode("keys").alias("trait"))
                .withColumnRenamed("id", name))

    period = lambda end: F.floor(F.col(f"{end}.at") / PERIOD_SECONDS)
    old = side("old_id", "last", F.array(period("last")))
    new = side("new_id", "first", F.array(period("first"), period("first") - 1)).drop("shared")
    pairs = (old.join(new, "trait").filter("last.at < first.at").groupBy("old_id", "new_id")
             .agg(F.sum("shared").alias("partners"), F.first("last").alias("last"), F.first("first").alias("first")))
    same = lambda *names: F.forall(F.array(*[F.col(f"last.kind.{n}") == F.col(f"first.kind.{n}") for n in names]), lambda x: x).cast("int")
    days = (F.col("first.at") - F.col("last.at")) / 86400
    return pairs.select(
        "old_id", "new_id", same("main_business", "oversea").alias("business"),
        same("industry_lv1", "industry_lv2", "industry_lv3").alias("industry"), same("area_city").alias("city"),
        F.least("partners", F.lit(2)).cast("int").alias("partners"),
        F.when(days < 15, 2).when(days < 45, 1).otherwise(0).alias("gap"))


def learn_weights(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Log odds that a pair is one party, before any agreement and per (agreement, level).

    ``patterns`` has one row of levels per distinct outcome of a comparison.
    One made-up pair of each sort, in which the same party mostly agrees and
    others mostly do not, keeps rare levels from certainty.
    """
    prior = np.array([[0.1, 0.4, 0.5], [0.7, 0.2, 0.1]])
    part, shares = 0.5, np.repeat(prior[:, None, :], patterns.shape[1], axis=1)
    columns = np.arange(patterns.shape[1])
    for _ in range(rounds):
        same, other = (np.log(shares[k][columns, patterns]).sum(axis=1) for k in (0, 1))
        belief = 1 / (1 + np.exp(np.clip(other - same + np.log((1 - part) / part), -500, 500)))
        for k, weight in enumerate((belief * counts, (1 - belief) * counts)):
            for c in columns:
                found = np.bincount(patterns[:, c], weight, LEVELS) + prior[k]
                shares[k, c] = found / found.sum()
        part = (float(belief @ counts) + 1) / (counts.sum() + 2)
    return float(np.log(part / (1 - part))), np.log(shares[0] / shares[1])


def same_party_accounts(log: DataFrame) -> DataFrame:
    """(old_id, new_id, probability): accounts judged to be one party, the earlier one first.

    An account continues at most one other, so a pair is less sure the more
    rivals either of its accounts has.  Pairs below one half are left out.
    """
    pairs = written(account_pairs(log), "account-pairs")
    # At most 72 outcomes, however many pairs there are.
    outcomes = pairs.groupBy(*AGREEMENTS).count().toPandas()
    base, weights = learn_weights(outcomes[list(AGREEMENTS)].to_numpy(np.int64), outcomes["count"].to_numpy(float))
    total = F.lit(base)
    for name, levels in zip(AGREEMENTS, weights.tolist(), strict=True):
        total += F.get(F.array(*map(F.lit, levels)), F.col(name))
    odds = pairs.select("old_id", "new_id", F.exp(total).alias("odds"))
    rivals = F.greatest(*[F.sum("odds").over(Window.partitionBy(side)) for side in ("old_id", "new_id")])
    return (odds.select("old_id", "new_id", (F.col("odds") / (1 + rivals)).alias("probability"))
            .filter("probability >= 0.5"))


def match_quality(found: DataFrame, known: DataFrame) -> DataFrame:
    """(known, returned, found_share, true_share) of pairs ``found`` against pairs ``known`` (both: old_id, new_id)."""
    both = found.select("old_id", "new_id", F.lit(1).alias("f")).join(
        known.select("old_id", "new_id", F.lit(1).alias("k")), ["old_id", "new_id"], "full")
    hits = F.count(F.when(F.col("f") == F.col("k"), 1))
    return both.agg(F.count("k").alias("known"), F.count("f").alias("returned"),
                    F.try_divide(hits, F.count("k")).alias("found_share"), F.try_divide(hits, F.count("f")).alias("true_share"))
