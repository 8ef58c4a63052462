"""Document quality by attention over passages.

A document is a bag of passages with one label for the whole bag.  Each passage
is encoded from its characters and words, gated attention learns which passages
speak for the label, and the document's score comes from their weighted sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipflow.llm.labelled import fold, labelled_sample
from shipflow.sources.tables import read_table

PASSAGE_WORDS = 64
#: Shares of the 128 ASCII characters and of other bytes; distinct words; word length.
FEATURES = 131


def passages(text: str | None) -> np.ndarray:
    """One feature row for every passage of a text; an empty text is one row of zeros."""
    words = (text or "").encode().split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES), np.float32)
    for row, at in zip(rows, range(0, len(words), PASSAGE_WORDS), strict=False):
        own = words[at:at + PASSAGE_WORDS]
        joined = b"".join(own)
        counts = np.bincount(np.frombuffer(joined, np.uint8), minlength=256)
        row[:128] = counts[:128]
        row[128] = counts[128:].sum()
        row[:129] = np.sqrt(row[:129] / len(joined))
        row[129] = len(set(own)) / len(own)
        row[130] = min(len(joined) / len(own), 50) / 10
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the score; none: all score 0.5."""

    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: dict[str, np.ndarray] | None = None

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores ``p`` of bags of passages, each beginning at one of ``starts``, and all steps to them."""
        w = self.weights
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        h = np.tanh(x @ w["encode"] + w["bias"])
        t, s = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
        e = (t * s) @ w["attend"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts, axis=0)
        return {"bag": bag, "h": h, "t": t, "s": s, "a": a, "z": z, "p": _sigmoid(z @ w["score"] + w["level"])}

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, f = self.weights, self.forward(x, starts)
        bag, h, t, s, a = f["bag"], f["h"], f["t"], f["s"], f["a"]
        out = (f["p"] - labels) / len(labels)
        dz = (out[:, None] * w["score"])[bag]
        da = (h * dz).sum(axis=1)
        de = a * (da - np.add.reduceat(a * da, starts)[bag])
        gated = de[:, None] * w["attend"]
        dt, ds = gated * s * (1 - t * t), gated * t * s * (1 - s)
        dh = (a[:, None] * dz + dt @ w["content"].T + ds @ w["gate"].T) * (1 - h * h)
        return {"encode": x.T @ dh, "bias": dh.sum(axis=0), "content": h.T @ dt, "gate": h.T @ ds,
                "attend": (t * s).T @ de, "score": f["z"].T @ out, "level": out.sum(keepdims=True)}

    def score(self, text: str | None) -> float:
        """0 to 1; higher means that label 1 is likelier."""
        if self.weights is None:
            return 0.5
        x = (passages(text) - self.mean) / self.scale
        return float(self.forward(x, np.zeros(1, np.int64))["p"][0])


def fit(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 32, attention: int = 16, epochs: int = 30,
        rate: float = 0.005, decay: float = 1e-4, seed: int = 0) -> AttentionModel:
    """Train on bags of passage features by Adam; bags of one kind only give an untrained model."""
    if len(set(labels.tolist())) < 2:
        return AttentionModel()
    rng = np.random.default_rng(seed)
    x = np.concatenate(bags)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 0.01
    bags = [(b - mean) / scale for b in bags]
    start = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {"encode": start(FEATURES, hidden), "bias": np.zeros(hidden, np.float32),
               "content": start(hidden, attention), "gate": start(hidden, attention), "attend": start(attention),
               "score": start(hidden), "level": np.zeros(1, np.float32)}
    model = AttentionModel(mean, scale, weights)
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    step = 0
    for _ in range(epochs):
        for own in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 64)):
            batch = [bags[i] for i in own]
            starts = np.cumsum([0] + [len(b) for b in batch[:-1]])
            step += 1
            for k, g in model.gradients(np.concatenate(batch), starts, labels[own]).items():
                g = g + decay * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                weights[k] -= (rate * (first[k] / (1 - 0.9 ** step))
                               / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 6000, max_passages: int = 150_000, seed: int = 0) -> AttentionModel:
    """Learn from up to ``max_docs`` labelled documents (doc_id, quality), with all their passages.

    So that what reaches the driver is bounded (half a kilobyte a passage),
    documents are drawn in the order of a hash for as long as all passages
    together are at most ``max_passages``; one that would take a tenth of them
    by itself is not learnt from.
    """
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"digest": frame["digest"], "label": frame["label"],
                                "bag": [passages(t).tobytes() for t in frame["text"]]})

    sample = labelled_sample(docs, labels, "quality", max_docs)
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sized = sample.select("text", "label", F.xxhash64("text").alias("digest"),
                          F.greatest(F.lit(1), F.ceil(words / PASSAGE_WORDS)).alias("size")).filter(F.col("size") * 10 <= max_passages)
    # At most max_docs numbers are lined up.
    so_far = F.sum("size").over(Window.orderBy("digest").rowsBetween(Window.unboundedPreceding, 0))
    drawn = sized.select("digest", "size").withColumn("so_far", so_far).filter(F.col("so_far") <= max_passages).select("digest")
    seen = (sized.select("text", "label", "digest").join(F.broadcast(drawn), "digest", "left_semi")
            .select("digest", "label", "text")
            .mapInPandas(encode, "digest bigint, label int, bag binary").toPandas().sort_values("digest"))
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in seen["bag"]]
    return fit(bags, seen["label"].to_numpy(np.float32), seed=seed)


def quality(text: Column, model: AttentionModel) -> Column:
    """Quality score (double, 0 to 1) of a text column; null counts as empty."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")
    return of(text)


def document_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = train(docs, read_table(spark, root, "labels"))
    scored = docs.select("doc_id", (fold(docs["doc_id"]) == 0).alias("held_out"),
                         quality(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
