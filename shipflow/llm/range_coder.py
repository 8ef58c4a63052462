"""Adaptive context-mixing range coder for token ids that codes many blocks side by side.

Three orders predict each id.  The last two ids and the last id each point to
the id that followed them before in the block (orders 2 and 1); order 0 gives
every id its frequency in the whole group of blocks.  The more often in a row a
pointed-to id was right, the more of the interval its order gets.  Every block begins with the same untrained
model, so it can be decoded alone, given the group's frequencies.

Blocks are columns of numpy arrays and advance in step.
"""

from __future__ import annotations

import zlib

import numpy as np

U = np.uint64
#: Largest id.
MAX_ID = (1 << 21) - 1
#: Ids with an interval of their own; rarer ones share intervals, eight for each doubling of their rank.
SINGLE, PER_OCTAVE = 1024, 8
#: Whole of the order-0 frequencies, and of the odds that a higher order is right, as powers of two.
WHOLE, ODDS = 16, 12
SLOTS = 256
_DIGIT = U(1 << 32)
#: Blocks that advance together.
LANES = 2048


def frequencies(ids: np.ndarray) -> bytes:
    """Frequencies of a group's ids, rounded to quarters of powers of two, as compressed bytes."""
    counts = np.bincount(ids)
    levels = np.zeros(len(counts), np.uint8)
    used = counts > 0
    levels[used] = 1 + np.round(4 * np.log2(counts[used])).astype(np.uint8)
    return zlib.compress(levels.tobytes(), 6)


class Frequencies:
    """The intervals of order 0 that follow from stored frequencies."""

    def __init__(self, stored: bytes):
        levels = np.frombuffer(zlib.decompress(stored), np.uint8)
        order = np.argsort(-levels.astype(np.int16), kind="stable")
        n = int(np.count_nonzero(levels))
        #: Ids by rank, most frequent first, and ranks by id.
        self.ids = order[:n].astype(np.int32) if n else np.zeros(1, np.int32)
        self.ranks = np.zeros(max(len(levels), 1), np.int64)
        self.ranks[order[:n]] = np.arange(n)
        firsts, bits, width = list(range(min(n, SINGLE))), [0] * min(n, SINGLE), SINGLE // PER_OCTAVE
        while len(firsts) and firsts[-1] + (1 << bits[-1]) < n:
            for _ in range(PER_OCTAVE):
                firsts.append(firsts[-1] + (1 << bits[-1]))
                bits.append(width.bit_length() - 1)
            width *= 2
        self.first, self.bits = np.array(firsts or [0], np.int64), np.array(bits or [0], U)
        # Exact powers of a table, so that every machine gets the same intervals.
        weights = np.array([1 << 20, 1248125, 1482910, 1763487])[np.arange(256) % 4] << (np.arange(256) // 4 % 40)
        by_rank = np.zeros(int(self.first[-1]) + (1 << int(self.bits[-1])), np.int64)
        by_rank[:n] = weights[levels[order[:n]].astype(np.int64) - 1] >> 16
        sums = np.add.reduceat(by_rank, self.first)
        # Wide intervals get enough for each of their ids to have a part of the narrowest span.
        least = np.maximum(1, (1 << self.bits.astype(np.int64)) >> 7)
        spare = (1 << WHOLE) - int(least.sum())
        shares = least + (sums * (spare / max(1, int(sums.sum())))).astype(np.int64)
        shares[0] += (1 << WHOLE) - shares.sum()
        self.share = shares.astype(U)
        self.start = (np.cumsum(shares) - shares).astype(U)
        # One number holds all that a step needs, so that it is one lookup: share, start, width as a power of two, and
        # the place in it (by id, for coding) or the first rank (by symbol, for decoding).
        known = self.share | (self.start << U(17)) | (self.bits << U(33))
        symbol = np.searchsorted(self.first, self.ranks, side="right") - 1
        self.by_id = known[symbol] | ((self.ranks - self.first[symbol]).astype(U) << U(38))
        self.by_symbol = known | (self.first.astype(U) << U(38))
        self.symbol = np.repeat(np.arange(len(shares), dtype=np.uint16), shares)


def _odds() -> tuple[np.ndarray, np.ndarray]:
    """Odds that orders 2 and 1 are right, in parts of 1 << ODDS, by how often in a row they were.

    The index is eight times the trust in order 2, plus that in order 1, which
    is only asked where order 2 is wrong.
    """
    right = (np.arange(8) + 0.05) / (np.arange(8) + 1.5)
    order2, order1 = np.repeat(right, 8), np.tile(right, 8) / 2
    return (order2 * (1 << ODDS)).astype(U), (order1 * (1 - order2) * (1 << ODDS)).astype(U)


ODDS2, ODDS1 = _odds()
#: Where the part of the order that was right begins, and its width, by 64 times that order plus the index of the odds.
#: Order 0 begins after the others and has no fixed width.
BEGINS, WIDTHS = np.concatenate([ODDS2 + ODDS1, ODDS2, 0 * ODDS2]), np.concatenate([0 * ODDS2, ODDS1, ODDS2])


def _unpacked(known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Share, start, width as a power of two, and place or first rank."""
    return known & U(0x1FFFF), (known >> U(17)) & U(0xFFFF), (known >> U(33)) & U(31), known >> U(38)


def _followed(ids: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each id of a block (a row) is the one that last followed its context, and how often in a row that held before."""
    order = np.argsort(context, axis=1, kind="stable")
    order += np.arange(len(ids))[:, None] * ids.shape[1]
    own, ids = context.ravel()[order], ids.ravel()[order]
    same = own[:, 1:] == own[:, :-1]
    right, trust = np.zeros(ids.shape, bool), np.zeros(ids.shape, np.uint8)
    right[:, 1:] = same & (ids[:, 1:] == ids[:, :-1])
    run = right[:, :-1].astype(np.uint8)
    for back in (1, 2, 4):
        # Runs of up to 2, 4 and 8 right answers, from those half as long.
        longer = run.copy()
        longer[:, back:] += run[:, :-back] * (run[:, back:] == back)
        run = longer
    trust[:, 1:] = np.minimum(run, 7) * same
    found = np.empty(ids.shape, np.uint8)
    found.ravel()[order] = trust | (right << np.uint8(3))
    return found >= 8, found & 7


def _predicted(ids: np.ndarray) -> np.ndarray:
    """Index into BEGINS and WIDTHS for each id of the blocks (rows): what ``_Model`` finds step by step."""
    low = np.zeros((ids.shape[0], ids.shape[1] + 2), np.uint8)
    low[:, 2:] = ids & (SLOTS - 1)
    last, before = low[:, 1:-1], low[:, :-2]
    is2, trust2 = _followed(ids, last * np.uint8(5) + before * np.uint8(37))
    is1, trust1 = _followed(ids, last)
    return np.where(is2, np.uint8(128), is1 * np.uint8(64)) + trust2 * np.uint8(8) + trust1


class _Model:
    """What orders 2 and 1 (rows) point to in each of n blocks, and how often in a row they were right."""

    def __init__(self, n: int):
        # Blocks lie next to each other within a slot, so that those of frequent ids stay in the processor's cache.
        self.base, self.n = np.arange(n) + np.array([[0], [n * SLOTS]]), n
        self.seen = np.zeros(n * 2 * SLOTS, np.int32)
        self.last, self.context = np.zeros(n, np.int32), np.zeros((2, n), np.int32)

    def keep(self, n: int) -> None:
        """Go on with the first n blocks only."""
        self.base, self.last, self.context = self.base[:, :n], self.last[:n], self.context[:, :n]

    def look(self, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Point to the next ids; returns the widths of ``span`` that orders 2 and 1 get."""
        self.at = self.base + (self.context & (SLOTS - 1)) * self.n
        entry = self.seen[self.at]
        self.trust, self.guess = entry & 7, (entry >> 3) - 1
        state = self.trust[0] * 8 + self.trust[1]
        part = span >> U(ODDS)
        return part * ODDS2[state], part * ODDS1[state]

    def learn(self, ids: np.ndarray, is2: np.ndarray) -> None:
        """``is2`` says where the id was what order 2 points to; what pointed to another id is replaced."""
        right = self.guess == ids
        right[0] = is2
        self.seen[self.at] = ((ids + 1) << 3) + np.minimum(self.trust + 1, 7) * right
        self.context[0], self.context[1] = ids * 5 + self.last * 37, ids
        self.last = ids


def _in_step(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of blocks, longest first, and how many are longer than each step."""
    order = np.argsort(-sizes, kind="stable")
    steps = int(sizes[order[0]]) if len(sizes) else 0
    return order, np.searchsorted(-sizes[order], -np.arange(steps), side="left")


def _shifted(start: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Narrow intervals, for their next digit: where they start, and their width cut at the digit's end.

    Digits therefore never change later.
    """
    across = (start ^ (start + width - U(1))) >= _DIGIT
    return start, np.where(across, (~start + U(1)) & (_DIGIT - U(1)), width)


def encode(blocks: list[np.ndarray], order0: Frequencies) -> list[bytes]:
    """Code each block of ids by itself; ``order0`` must know all of them."""
    out: list[bytes] = []
    for i in range(0, len(blocks), LANES):
        out += _encode(blocks[i:i + LANES], order0)
    return out


def _encode(blocks: list[np.ndarray], order0: Frequencies) -> list[bytes]:
    sizes = np.array([len(b) for b in blocks])
    order, active = _in_step(sizes)
    steps, n = len(active), len(blocks)
    ids = np.zeros((n, steps), np.int32)
    for row, i in zip(ids, order, strict=True):
        row[:len(blocks[i])] = blocks[i]
    states = np.concatenate([_predicted(ids[i:i + 64]) for i in range(0, n, 64)]).T.copy()
    ids = np.ascontiguousarray(ids.T)
    digits, used = np.zeros((n, steps + 2), np.uint32), np.zeros(n, np.int64)
    lows, spans = np.zeros(n, U), np.full(n, ~U(0))
    for step in range(steps):
        n = int(active[step])
        low, span, state = lows[:n], spans[:n], states[step, :n].astype(np.int64)
        # Where a higher order is right, order 0 adds nothing.
        share, first, bits, place = _unpacked(order0.by_id[ids[step, :n]] * (state < 64))
        part = span >> U(ODDS)
        start, width = part * BEGINS[state], part * WIDTHS[state]
        part = (span - start) >> U(WHOLE)
        own = (part * share) >> bits
        start += part * first + own * place + low
        width += own
        full = np.flatnonzero(width < _DIGIT)
        a, w = _shifted(start[full], width[full])
        digits[full, used[full]] = a >> U(32)
        used[full] += 1
        start[full], width[full] = a << U(32), w << U(32)
        low[:], span[:] = start, width
    n = len(blocks)
    rows = np.arange(n)
    digits[rows, used], digits[rows, used + 1] = lows >> U(32), lows & (_DIGIT - U(1))
    out = [b""] * n
    for row, i in enumerate(order):
        out[i] = digits[row, :used[row] + 2].astype("<u4").tobytes() if sizes[i] else b""
    return out


def decode(coded: list[bytes], sizes: list[int], order0: Frequencies) -> list[np.ndarray]:
    """The ids (uint32) of blocks coded by ``encode``, of the given numbers of ids."""
    out: list[np.ndarray] = []
    for i in range(0, len(coded), LANES):
        out += _decode(coded[i:i + LANES], np.array(sizes[i:i + LANES], np.int64), order0)
    return out


def _decode(coded: list[bytes], sizes: np.ndarray, order0: Frequencies) -> list[np.ndarray]:
    order, active = _in_step(sizes)
    steps, n = len(active), len(coded)
    digits = np.zeros((n, max([8, *map(len, coded)]) // 4 + 1), np.uint32)
    for row, i in zip(digits, order, strict=True):
        own = np.frombuffer(coded[i], "<u4")
        row[:len(own)] = own
    ids = np.zeros((steps, n), np.uint32)
    following = np.arange(n) * digits.shape[1] + 2
    low, span = np.zeros(n, U), np.full(n, ~U(0))
    code = (digits[:, 0].astype(U) << U(32)) | digits[:, 1]
    digits = digits.ravel()
    model = _Model(n)
    for step in range(steps):
        if active[step] < n:
            n = int(active[step])
            model.keep(n)
            low, span, code, following = low[:n], span[:n], code[:n], following[:n]
        wide2, wide1 = model.look(span)
        ahead = code - low
        higher = wide2 + wide1
        in2, in0 = ahead < wide2, ahead >= higher
        part = (span - higher) >> U(WHOLE)
        # Where a higher order is right, order 0 gives anything here.
        symbol = order0.symbol.take(((ahead - higher) // part).astype(np.int64), mode="clip")
        share, first, bits, rank = _unpacked(order0.by_symbol[symbol])
        width = (part * share) >> bits
        start = higher + part * first
        shared = np.flatnonzero((bits > 0) & in0)
        place = (ahead[shared] - start[shared]) // width[shared]
        rank[shared] += place
        start[shared] += width[shared] * place
        # Damaged data may point anywhere; its checksum tells.
        x = order0.ids.take(rank.astype(np.int64), mode="clip")
        hits = np.flatnonzero(~in0)
        by2, wide = in2[hits], wide2[hits]
        x[hits] = np.where(by2, model.guess[0, hits], model.guess[1, hits]) & MAX_ID
        start[hits], width[hits] = np.where(by2, U(0), wide), np.where(by2, wide, wide1[hits])
        start += low
        ids[step, :n] = x
        model.learn(x, in2)
        full = np.flatnonzero(width < _DIGIT)
        a, w = _shifted(start[full], width[full])
        start[full], width[full] = a << U(32), w << U(32)
        code[full] = (code[full] << U(32)) | digits.take(following[full], mode="clip")
        following[full] += 1
        low, span = start, width
    ids = np.ascontiguousarray(ids.T)
    out = [np.zeros(0, np.uint32)] * len(coded)
    for row, i in enumerate(order):
        out[i] = ids[row, :sizes[i]]
    return out
