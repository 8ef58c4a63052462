"""Toxic passages as maximum-scoring segments of token log-odds.

Each word has a score: its log-odds between toxic and clean labelled documents
under a Dirichlet prior that gives both the same word distribution.  Words that
do not stand out cost a little.  One scan over a text then finds every maximal
segment of positive total score.  How surprising such a segment is in a clean
text of that length follows an extreme-value distribution, fitted on labelled
documents that took no part in the word scores; a document's score adds up the
surprise of all its segments.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.labelled import fold, labelled_sample
from shipflow.llm.simhash import as_stars
from shipflow.llm.staging import stage
from shipflow.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")
#: Letters that stand for a word the labelled documents may not hold in this form.
STEM = 4
#: Fold of the labelled documents that calibrates instead of scoring words.
CALIBRATION = 4
#: Odd factors that each give another order of the same hashes, and how many of them near copies are looked up by.
MIXERS = np.random.default_rng(0).integers(1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BAND = 4


@dataclass
class ToxicityModel:
    """Word scores and calibration; without labelled documents of both kinds all scores are 0."""

    weights: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    neutral: float = -1.0
    scale: float = 1.0
    rate: float = 1.0
    cut: float = math.inf

    def segments(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and (first word, end, score) of every maximal positive segment."""
        words = WORD.findall((text or "").lower())
        whole, stem = self.weights.get, self.stems.get
        hits = [(i, s) for i, w in enumerate(words) if (s := whole(w) or stem(w[:STEM]))]
        return len(words), maximal_segments(hits, self.neutral)

    def evidence(self, n_words: int, scores: Iterable[float]) -> float:
        """Summed surprise, in nats, of segments in a clean text of ``n_words`` words."""
        expected = math.log(max(self.rate * n_words, 1e-9))
        return sum(max(0.0, self.scale * s - expected) for s in scores)

    def score(self, text: str | None) -> float:
        """0 to 1; 0.5 or more means toxic."""
        if math.isinf(self.cut):
            return 0.0
        n, found = self.segments(text)
        return _squash(self.evidence(n, (s for _, _, s in found)) - self.cut)


def _squash(x: float) -> float:
    return 1.0 / (1.0 + math.exp(-min(max(x, -500.0), 500.0)))


def maximal_segments(hits: list[tuple[int, float]], neutral: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, score), in linear time.

    ``hits`` are (position, positive score) in order; every position between
    them scores ``neutral``, which is negative.  A kept segment holds the totals
    left of it and up to its end.  A new one absorbs earlier ones while it ends
    higher than they do and they begin lower than it does.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    total, seen = 0.0, 0
    for at, score in hits:
        left = total + neutral * (at - seen)
        total, seen = left + score, at + 1
        first = at
        while True:
            # The nearest earlier segment that begins lower; links skip those that don't.
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= left:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= total:
                break
            first, left = kept[j][0], kept[j][2]
            del kept[j:]
        kept.append((first, at + 1, left, total, j))
    return [(a, b, right - left) for a, b, left, right, _ in kept]


def sketch(text: str) -> np.ndarray:
    """MinHash values of a text's word pairs; two texts agree in about the share of pairs they have in common."""
    words = ["", *WORD.findall(text.lower()), ""]
    pairs = {f"{a} {b}" for a, b in zip(words, words[1:], strict=False)}
    hashes = np.array([xxhash.xxh64_intdigest(p) for p in pairs], np.uint64)
    return np.array([(hashes * m >> np.uint64(32)).min() for m in MIXERS], np.uint32)


def near_copies(sketches: np.ndarray) -> np.ndarray:
    """For each sketch, the number of the first one of its group of near copies."""
    links = []
    for at in range(0, len(MIXERS), BAND):
        _, first, same = np.unique(sketches[:, at:at + BAND], axis=0, return_index=True, return_inverse=True)
        other = first[same.reshape(-1)]
        near = np.flatnonzero((sketches == sketches[other]).mean(axis=1) >= 0.5)
        links.append((near, other[near]))
    group = np.arange(len(sketches))
    child, parent = as_stars(len(sketches), links)
    group[child] = parent
    return group


def _copy_groups(sample: DataFrame) -> pd.DataFrame:
    """(digest, label, origin) of every text to learn from; near copies have the same origin."""
    def sketched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["digest", "label"]].assign(sketch=[sketch(t).tobytes() for t in frame["text"]])
    seen = (sample.select("text", "label", F.xxhash64("text").alias("digest"))
            .mapInPandas(sketched, "digest bigint, label int, sketch binary").toPandas().sort_values("digest", ignore_index=True))
    sketches = np.frombuffer(b"".join(seen["sketch"]), np.uint32).reshape(-1, len(MIXERS))
    return seen[["digest", "label"]].assign(origin=seen["digest"].to_numpy()[near_copies(sketches)])


def _word_counts(sample: DataFrame, origins: dict[int, int]) -> DataFrame:
    """Words and stems, and how many texts of each kind hold them; near copies count as one text."""
    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, toxic, origin = [], [], []
            for text, label, digest in zip(frame["text"], frame["label"], frame["digest"], strict=True):
                own = set(WORD.findall(text.lower()))
                own |= {"~" + w[:STEM] for w in own if len(w) >= STEM}
                found += own
                toxic += [int(label)] * len(own)
                origin += [origins.get(digest, digest)] * len(own)
            yield pd.DataFrame({"word": found, "toxic": toxic, "origin": origin})
    return (
        sample.select("text", "label", F.xxhash64("text").alias("digest"))
        .mapInPandas(words, "word string, toxic int, origin bigint").distinct()
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, prior: float = 2.0,
          significance: float = 3.0, passage_words: int = 20) -> ToxicityModel:
    """Learn word scores from up to ``max_docs`` labelled documents.

    ``prior`` is the weight of the Dirichlet prior per word, ``significance``
    the z-score from which a word would count if it were the only one tested, and
    ``passage_words`` the number of other words that cancel one typical toxic
    word.  A word that counts is also over e times likelier in toxic texts, as
    longer texts alone make many common words a little likelier.
    """
    sample = labelled_sample(docs, labels, "toxic", max_docs)
    learnt = sample.filter(F.col("fold") != CALIBRATION)
    groups = _copy_groups(learnt)
    kinds = groups.drop_duplicates(["label", "origin"])["label"]
    toxic, clean = int((kinds == 1).sum()), int((kinds == 0).sum())
    if not toxic or not clean:
        return ToxicityModel()
    part = toxic / (toxic + clean)
    copies = groups[groups["digest"] != groups["origin"]]
    counts = stage(_word_counts(learnt, dict(zip(copies["digest"], copies["origin"], strict=True))), "words")
    # Among so many words some stand out by chance; all together may do so as rarely as one alone.
    normal = NormalDist()
    least = -normal.inv_cdf(normal.cdf(-significance) / max(counts.count(), 1))
    a, b = F.col("toxic") + prior * part, F.col("clean") + prior * (1 - part)
    score = F.log(a) - F.log(b) - math.log(toxic / clean)
    found = F.col("toxic") + F.col("clean")
    surplus = (F.coalesce(F.col("toxic") * F.log(F.col("toxic") / (found * part)), F.lit(0.0))
               + F.coalesce(F.col("clean") * F.log(F.col("clean") / (found * (1 - part))), F.lit(0.0)))
    standing_out = (counts.select("word", "toxic", score.alias("score"), F.sqrt(F.greatest(2 * surplus, F.lit(0.0))).alias("z"))
                    .filter((F.col("z") >= least) & (F.col("score") > 1)).toPandas())
    if standing_out.empty:
        return ToxicityModel()
    scores = dict(zip(standing_out["word"], standing_out["score"], strict=True))
    model = ToxicityModel({w: s for w, s in scores.items() if w[0] != "~"},
                          {w[1:]: s for w, s in scores.items() if w[0] == "~"})
    model.neutral = -float(np.average(standing_out["score"], weights=standing_out["toxic"])) / passage_words

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [model.segments(t) for t in frame["text"]]
            yield pd.DataFrame({"label": frame["label"], "n": [n for n, _ in found],
                                "scores": [[s for _, _, s in x] for _, x in found]})

    seen = (sample.filter(F.col("fold") == CALIBRATION).select("text", "label")
            .mapInPandas(measure, "label int, n bigint, scores array<double>").toPandas())
    return _calibrate(model, seen, passage_words)


def _calibrate(model: ToxicityModel, seen: pd.DataFrame, passage_words: int) -> ToxicityModel:
    """Fit the extreme-value distribution on clean documents, then the cut between both kinds."""
    clean = seen[seen["label"] == 0]
    best = np.array([max(s, default=0.0) for s in clean["scores"]])
    words = clean["n"].to_numpy(float)
    if len(clean) and (best > 0).any():
        # Exponential tail of the clean maxima, then the rate per word that explains their number.
        model.scale = min(1.0, 1.0 / float(best[best > 0].mean()))
    if words.sum():
        model.rate = float(len(clean) / np.sum(words * np.exp(-model.scale * best)))
    evidence = np.array([model.evidence(n, s) for n, s in zip(seen["n"], seen["scores"], strict=True)])
    is_toxic = seen["label"].to_numpy() == 1
    order = np.argsort(-evidence, kind="stable")
    ranked, hits = evidence[order], np.cumsum(is_toxic[order])
    last = np.append(ranked[1:] < ranked[:-1], True) & (ranked > 0) if len(ranked) else np.array([], bool)
    if not last.any() or not hits[-1]:
        model.cut = -model.scale * model.neutral * passage_words / 2
        return model
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])
    at = int(np.argmax(np.where(last, f1, -1)))
    below = ranked[at + 1] if at + 1 < len(ranked) else 0.0
    model.cut = float(ranked[at] + below) / 2
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Toxicity score (double, 0 to 1) of a text column; null and empty texts score like clean ones."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")
    return of(text)


def toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, first_word, end_word, score): every maximal toxic segment of every text."""
    @F.pandas_udf("array<struct<first_word: bigint, end_word: bigint, score: double>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"first_word": a, "end_word": b, "score": s} for a, b, s in model.segments(t)[1]]
                          for t in texts])
    return docs.select("doc_id", F.explode(of(docs["text"])).alias("p")).select("doc_id", "p.*")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without toxic documents; ``labels`` (doc_id, toxic) marks some of them."""
    return docs.filter(toxicity(docs["text"], train(docs, labels)) < 0.5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = train(docs, read_table(spark, root, "labels"))
    scored = docs.select("doc_id", (fold(docs["doc_id"]) == 0).alias("held_out"),
                         toxicity(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
