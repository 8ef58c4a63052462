"""Filling in blank fine industries from shipping partners and traffic.

Some parties carry '' as ``industry_lv3`` (often with '' as ``industry_lv2``
too).  Where another row of the party names its fine industry, that one holds.
For all others, a multinomial naive Bayes model, trained on the parties whose fine
industry is known, predicts it from the fine industries of their partners
(which way the goods flow, weighted by shipments).  Candidates are the fine
industries seen under the party's own middle industry when that is known,
else under its coarse industry.  Each party's evidence is scaled to a fixed
``strength`` (in pseudo-observations), so a busy party's many shipments do
not drown its prior.  Training and scoring are joins and aggregates over
(party, feature) and (class, feature) tables; nothing is collected.

Score of class c for party p, with scaled feature weights w(p, f), W(p) their
sum, n(f, c) the class's feature weights and D(c) = sum_f n(f, c) + alpha |F|:

    log P(c | level) + W(p) log(alpha / D(c)) + sum_f w(p, f) log(1 + n(f, c) / alpha)

which equals the Laplace-smoothed naive Bayes log score without enumerating
features a class never saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.operators.links import graph_links
from shipflow.operators.parties import party_candidates
from shipflow.schema import ATTRIBUTES
from shipflow.session import written


def partner_features(log: DataFrame, nodes: DataFrame) -> DataFrame:
    """(id, feature, w): partner fine industries by direction, weighted by shipments."""
    lv3 = nodes.select("id", "industry_lv3")
    links = written(graph_links(log), "party-links")
    out_side = (
        links.join(lv3.withColumnRenamed("id", "trg_id"), "trg_id")
        .select(F.col("src_id").alias("id"),
                F.concat(F.lit("to:"), F.col("industry_lv3")).alias("feature"),
                F.col("industry_lv3").alias("_partner"), F.col("count").alias("w"))
    )
    in_side = (
        links.join(lv3.withColumnRenamed("id", "src_id"), "src_id")
        .select(F.col("trg_id").alias("id"),
                F.concat(F.lit("from:"), F.col("industry_lv3")).alias("feature"),
                F.col("industry_lv3").alias("_partner"), F.col("count").alias("w"))
    )
    return (
        out_side.unionByName(in_side).filter(F.col("_partner") != "")
        .groupBy("id", "feature").agg(F.sum("w").cast("double").alias("w"))
    )


def train(labelled: DataFrame, features: DataFrame, alpha: float = 1.0):
    """Class priors (per coarse and per middle industry) and per-class feature statistics.

    ``labelled`` has id, industry_lv1, industry_lv2, industry_lv3.
    """
    def prior(levels):
        return (
            labelled.groupBy(*levels, "industry_lv3").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("log_prior", F.log(F.col("n") / F.sum("n").over(Window.partitionBy(*levels))))
            .select(*levels, "industry_lv3", "log_prior")
        )

    priors = {
        "lv1": prior(["industry_lv1"]),
        "lv2": prior(["industry_lv1", "industry_lv2"]).filter(F.col("industry_lv2") != ""),
    }
    class_features = (
        features.join(labelled.select("id", "industry_lv3"), "id")
        .groupBy("industry_lv3", "feature").agg(F.sum("w").alias("n_fc"))
    )
    n_features = features.select("feature").distinct().agg(F.count(F.lit(1))).scalar()
    class_mass = (
        class_features.groupBy("industry_lv3").agg(F.sum("n_fc").alias("n_c"))
        .select("industry_lv3",
                F.log(F.lit(alpha) / (F.col("n_c") + F.lit(alpha) * n_features)).alias("log_unseen"))
    )
    return priors, class_features, class_mass


def _scaled(features: DataFrame, strength: float) -> DataFrame:
    total = Window.partitionBy("id")
    return features.withColumn("w", F.col("w") / F.sum("w").over(total) * F.lit(strength))


def predict(parties: DataFrame, features: DataFrame, priors, class_features: DataFrame,
            class_mass: DataFrame, alpha: float = 1.0, strength: float = 1.0) -> DataFrame:
    """(id, industry_lv3, score): the best class for each of ``parties``.

    ``parties`` has id, industry_lv1 and industry_lv2 ('' when unknown).
    """
    mine = _scaled(features.join(parties.select("id"), "id"), strength)
    by_lv2 = parties.filter(F.col("industry_lv2") != "").join(
        priors["lv2"], ["industry_lv1", "industry_lv2"])
    with_lv2 = by_lv2.select("id").distinct()
    by_lv1 = parties.join(with_lv2, "id", "left_anti").join(priors["lv1"], "industry_lv1")
    candidates = (
        by_lv2.select("id", "industry_lv3", "log_prior")
        .unionByName(by_lv1.select("id", "industry_lv3", "log_prior"))
        .join(class_mass, "industry_lv3", "left")
        .join(mine.groupBy("id").agg(F.sum("w").alias("w_total")), "id", "left")
        .select("id", "industry_lv3",
                (F.col("log_prior")
                 + F.coalesce(F.col("w_total"), F.lit(0.0)) * F.coalesce(F.col("log_unseen"), F.lit(0.0))
                 ).alias("base"))
    )
    evidence = (
        mine.join(class_features, "feature")
        .groupBy("id", "industry_lv3")
        .agg(F.sum(F.col("w") * F.log1p(F.col("n_fc") / F.lit(alpha))).alias("gain"))
    )
    scored = (
        candidates.join(evidence, ["id", "industry_lv3"], "left")
        .select("id", "industry_lv3", (F.col("base") + F.coalesce(F.col("gain"), F.lit(0.0))).alias("score"))
    )
    best = scored.groupBy("id").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("industry_lv3"))).alias("b"))
    return best.select("id", F.col("b.industry_lv3").alias("industry_lv3"), (-F.col("b.neg")).alias("score"))


def infer_blank_industry(log: DataFrame, alpha: float = 1.0, strength: float = 1.0) -> DataFrame:
    """Parties whose chosen row has '' as fine industry, with the one to fill in.

    Columns: id, industry_lv1, industry_lv3, score.  A fine industry that any
    row of the party names is taken as it is, with a NULL score; of several, the
    node rule picks one.  Otherwise it is predicted, with the winning log score,
    and NULL when no party of the same coarse industry has a known one.
    """
    # Both rows of a party come from one aggregate, so the log is brought together once.
    row = F.struct("role", *ATTRIBUTES)
    seen = party_candidates(log).groupBy("id", *ATTRIBUTES).agg(F.min("role").alias("role"))
    best = written(seen.groupBy("id").agg(
        F.min(row).alias("chosen"), F.min(F.when(F.col("industry_lv3") != "", row)).alias("named")), "party-rows")
    chosen = best.select("id", *[F.col(f"chosen.{a}") for a in ATTRIBUTES])
    # Parties with their best row that names a fine industry, or else their chosen row.
    nodes = written(best.select("id", F.coalesce("named", "chosen").alias("row")).select("id", *[F.col(f"row.{a}") for a in ATTRIBUTES]),
                    "party-industries")
    features = partner_features(log, nodes)
    labelled = nodes.filter(F.col("industry_lv3") != "")
    blank = nodes.filter(F.col("industry_lv3") == "").select("id", "industry_lv1", "industry_lv2")
    priors, class_features, class_mass = train(labelled, features, alpha)
    guesses = predict(blank, features, priors, class_features, class_mass, alpha, strength)
    predicted = blank.join(guesses, "id", "left").select("id", "industry_lv1", "industry_lv3", "score")
    own = (
        chosen.filter(F.col("industry_lv3") == "").select("id", "industry_lv1")
        .join(labelled.select("id", "industry_lv3"), "id")
        .select("id", "industry_lv1", "industry_lv3", F.lit(None).cast("double").alias("score"))
    )
    return own.unionByName(predicted)


def fill_blank_industry(log: DataFrame, inferred: DataFrame) -> DataFrame:
    """The log with '' or NULL fine industries replaced by the inferred ones of that party."""
    guess = inferred.select("id", F.col("industry_lv3").alias("_guess"))
    out = log
    for side in ("src", "trg"):
        g = guess.withColumnRenamed("id", f"_{side}_id").withColumnRenamed("_guess", f"_{side}_guess")
        out = out.join(g, F.coalesce(F.col(f"{side}_id"), F.lit("")) == F.col(f"_{side}_id"), "left")
        lv3 = F.col(f"{side}_industry_lv3")
        out = out.withColumn(
            f"{side}_industry_lv3",
            F.when(F.coalesce(lv3, F.lit("")) == "", F.coalesce(F.col(f"_{side}_guess"), lv3)).otherwise(lv3),
        ).drop(f"_{side}_id", f"_{side}_guess")
    return out.select(*log.columns)
