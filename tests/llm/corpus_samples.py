"""Small document tables, odd rows included.  All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_id string, score string, size string"


def words(seed: int, n: int) -> str:
    """``n`` invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 7))) for _ in range(n))


ODD_TEXTS = [None, "", "   ", "\n\n", "Word", "word", "wörd ÄÖ 漢字", "a\tb\r\nc\x0bd", "x " * 5000, "-- !! --"]


def documents(spark, texts, sources=None):
    """Documents numbered from 1, with columns named like those that operators add."""
    rows = [(i + 1, t, "en", (sources or ["s"])[i % len(sources or ["s"])], None, "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
