"""Bloom filters built and tested with Spark expressions, and exact cascades of them."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BloomFilter:
    """Bits of a set of keys; ``seed`` makes filters over the same keys err on different ones."""

    words: np.ndarray
    probes: int
    seed: int

    def contains(self, key: Column) -> Column:
        """True for every key of the set, and by chance for a few others; null for null."""
        bits, table = 64 * len(self.words), F.lit(self.words)
        tests = []
        for at in _positions(key, self.probes, bits, self.seed):
            word, bit = F.get(table, F.shiftrightunsigned(at, 6).cast("int")), at.bitwiseAND(63).cast("int")
            tests.append(F.call_function("shiftrightunsigned", word, bit).bitwiseAND(1) == 1)
        return reduce(Column.__and__, tests)


def _positions(key: Column, probes: int, bits: int, seed: int) -> list[Column]:
    """Bit positions of a key: steps of one half of its hash from the other half."""
    h = F.xxhash64(F.lit(seed), key)
    first, step = h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32).bitwiseOR(1)
    return [F.pmod(first + step * i, F.lit(bits).cast("bigint")) for i in range(probes)]


def build(keys: DataFrame, n_keys: int, bits_per_key: float, max_bytes: int, seed: int = 0) -> BloomFilter:
    """Filter over column ``key``; only its bits, at most ``max_bytes``, reach the driver.

    Where ``max_bytes`` is too little for the bits asked for, the filter is
    fuller and lets more other keys through.
    """
    n_words = max(16, min(max_bytes // 8, math.ceil(n_keys * bits_per_key / 64)))
    bits = 64 * n_words
    probes = min(12, max(1, round(math.log(2) * bits / max(n_keys, 1))))
    at = F.explode(F.array(*_positions(F.col("key"), probes, bits, seed)))
    found = (
        keys.select(at.alias("at"))
        .groupBy(F.shiftrightunsigned("at", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits"))
        .toPandas()
    )
    words = np.zeros(n_words, np.int64)
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return BloomFilter(words, probes, seed)


@dataclass(frozen=True)
class Cascade:
    """Exact membership for every key of the universe it was built over."""

    levels: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """A key that fails at an odd level is not listed, one that fails at an even level is."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels), 0, -1):
            answer = F.when(self.levels[level - 1].contains(key), answer).otherwise(F.lit(level % 2 == 0))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame, n_universe: int, max_bytes: int) -> Cascade:
    """Cascade telling the distinct keys ``listed`` from all others of ``universe`` (both: column ``key``).

    Level 1 holds the listed keys.  Each further level holds the keys that the
    level before takes wrongly, until there are none.  Level 1 has enough bits
    to take in about as many other keys as there are listed ones, so later
    levels stay as small whatever the universe's size.
    """
    n = listed.count()
    per_key = max(8.0, 1.44 * math.log2(max(2.0, n_universe / max(n, 1))))
    levels = [build(listed, n, per_key, max_bytes)]
    taken = universe.filter(levels[0].contains(F.col("key"))).distinct()
    inside, outside = listed, taken.join(listed, "key", "left_anti")
    while True:
        inside, outside = outside.checkpoint(), inside
        n = inside.count()
        if not n:
            return Cascade(levels)
        levels.append(build(inside, n, 8, max_bytes, seed=len(levels)))
        outside = outside.filter(levels[-1].contains(F.col("key")))
