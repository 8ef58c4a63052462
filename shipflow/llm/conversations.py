"""Cheapest repair of conversations whose turns are missing, repeated, cut off or mislabelled.

A repaired conversation has an optional system turn and then pairs of a user
and an assistant turn.  Turns may be kept, given another role, deleted or
inserted.  Each turn is one of few symbols, and what matters of all turns after
a place is what an ending costs from each of four states.  Up to a constant,
there are few such cost vectors, so a table holds how every block of four
symbols turns one vector into another (the method of the Four Russians).  A
conversation is looked up block by block from its end, and each block is then
expanded from its own end to trace the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Costs of edits; a turn that is cut off and stays adds one more.
DELETE, RELABEL, INSERT, CUT_OFF = 3, 2, 2, 1
#: What may come next: anything; after a system turn; after a user turn; after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after an inserted or relabelled turn in each state, and after a kept turn by initial.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "": {}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Symbols: initials of whole turns, of turns cut off, a turn that must go, and none (before a short first block).
INITIALS = ("s", "u", "a", "")
GONE, NONE = 8, 9
BLOCK, BASE = 4, 10
#: Characters of text that a task gathers before it passes rows on.
BATCH_BYTES = 8 << 20
WHITE = " \t\n\x0b\x0c\r"


def _closed(costs: list[int]) -> tuple[int, ...]:
    """Costs from each state when turns may be inserted first."""
    costs = list(costs)
    for _ in NEXT:
        costs = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


#: Costs at the end of a conversation, which may follow an assistant turn or nothing.
AT_END = _closed([0, 99, 99, 0])


def _edits(symbol: int, state: int, after: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """(edit, next state, cost to the end) for every way to treat a turn."""
    found = [("D", state, DELETE + after[state])]
    if symbol != GONE:
        extra = CUT_OFF * (symbol >= len(INITIALS))
        kept = KEPT[INITIALS[symbol % len(INITIALS)]].get(state)
        if kept is not None:
            found.append(("K", kept, extra + after[kept]))
        found.append(("R", NEXT[state], extra + RELABEL + after[NEXT[state]]))
    return found


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from before a turn, given those from after it."""
    if symbol == NONE:
        return after
    return _closed([min(cost for _, _, cost in _edits(symbol, state, after)) for state in range(4)])


class Tables:
    """Transitions between cost vectors, less their least cost, for every block of symbols."""

    def __init__(self):
        self.vectors, numbers, steps = [AT_END], {AT_END: 0}, []
        for vector in self.vectors:  # grows while it is read
            row = []
            for symbol in range(BASE):
                costs = _before(symbol, vector)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in numbers:
                    numbers[costs] = len(self.vectors)
                    self.vectors.append(costs)
                row.append((numbers[costs], least))
            steps.append(row)
        one = np.array(steps)
        #: By vector and block: the vector before the block, and what to add to it.
        self.vector, self.add = np.arange(len(one))[:, None], np.zeros((len(one), 1), int)
        for _ in range(BLOCK):  # the last symbol of a block is looked up first
            last_vector, last_add = one[:, :, 0], one[:, :, 1]
            self.add = (last_add[:, None, :] + self.add[last_vector].transpose(0, 2, 1)).reshape(len(one), -1)
            self.vector = self.vector[last_vector].transpose(0, 2, 1).reshape(len(one), -1)
        self.vector, self.add = self.vector.tolist(), self.add.tolist()

    @lru_cache(maxsize=1 << 16)
    def traced(self, block: int, after: int, state: int) -> tuple[str, int]:
        """The first of the cheapest edits of a block in code point order, and the state after it."""
        symbols = [block // BASE ** i % BASE for i in reversed(range(BLOCK))]
        costs = [self.vectors[after]]
        for symbol in reversed(symbols):
            costs.append(_before(symbol, costs[-1]))
        edits = []
        for symbol, before, then in zip(symbols, costs[:0:-1], costs[-2::-1], strict=True):
            while symbol != NONE:
                ways = [*_edits(symbol, state, then), ("I", NEXT[state], INSERT + before[NEXT[state]])]
                edit, state, _ = min(w for w in ways if w[2] == before[state])
                edits.append(edit)
                if edit != "I":
                    break
        return "".join(edits), state


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


def cheapest(symbols: bytes) -> tuple[int, str]:
    """Cost and edits (K, R, D and I) of the cheapest repair; of several, the least in code point order."""
    table = tables()
    padded = bytes([NONE]) * (-len(symbols) % BLOCK) + symbols
    digits = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK) @ (BASE ** np.arange(BLOCK - 1, -1, -1))
    blocks = digits.tolist()
    vector, cost, after = 0, 0, []
    for block in reversed(blocks):
        after.append(vector)
        cost += table.add[vector][block]
        vector = table.vector[vector][block]
    cost += table.vectors[vector][START]
    state, edits = START, []
    for block in blocks:
        part, state = table.traced(block, after.pop(), state)
        edits.append(part)
    while state not in (START, ASSISTANT):
        edits.append("I")
        state = NEXT[state]
    return cost, "".join(edits)


def _in_order(turns: DataFrame) -> DataFrame:
    """Per conversation a row without text for each turn, in order, and then the turns with their texts.

    A worker thus knows the edits of a conversation before its texts pass by,
    and never holds more than one of them.
    """
    turns = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    written = F.rtrim("text", F.lit(WHITE))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    faults = (
        turns.select("conv_id", "turn", "role", "digest", (written == "").alias("blank"),
                     F.right(written, F.lit(1)).isin(".", "!", "?").alias("ended"))
        .withColumn("seen", seen)
        .select("conv_id", F.lit(False).alias("texts"), "turn", "role", "digest", "seen",
                F.when(F.col("blank"), "blank").when(F.col("seen") > 1, "duplicate").when(~F.col("ended"), "truncated")
                .otherwise("").alias("fault"), F.lit(None).cast("string").alias("text"))
    )
    texts = turns.select("conv_id", F.lit(True).alias("texts"), "turn", "role", "digest", F.lit(0).alias("seen"),
                         F.lit("").alias("fault"), "text")
    return (faults.unionByName(texts).repartition("conv_id")
            .sortWithinPartitions("conv_id", "texts", "turn", "role", "digest", "seen")
            .select("conv_id", "texts", "turn", "role", "fault", "text"))


def _judged(turns: Iterator[tuple]) -> dict:
    """Faults, cost and edits of one conversation from its rows without text."""
    found = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal"], 0)
    symbols, before, first, last, different = bytearray(), None, None, None, 0
    for conv_id, _, turn, role, fault, _ in turns:
        initial = role[:1]
        if before is not None and before + initial not in ("su", "ua", "au"):
            found["illegal"] += 1
        if fault:
            found[fault] += 1
        if turn is not None and turn != last:
            first, last, different = turn if first is None else first, turn, different + 1
        kind = INITIALS.index(initial if initial in INITIALS else "")
        symbols.append(GONE if fault in ("blank", "duplicate") else kind + len(INITIALS) * (fault == "truncated"))
        before = initial
    if different:
        found["gaps"] = last - first + 1 - different
    found["cost"], found["audit"] = cheapest(bytes(symbols))
    return {"conv_id": conv_id} | found


def _rewritten(turns: Iterator[tuple], edits: str) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of the turns that a repaired conversation has."""
    state = START
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)[3::2]
        if edit == "D":
            continue
        state = KEPT[role[:1]][state] if edit == "K" else NEXT[state]
        yield edit, role if edit == "K" else ROLES[state], text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str, str]]]]:
    """What is wrong with each conversation, and its repaired turns."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
    for texts, turns in groupby(rows, key=itemgetter(1)):
        if texts:
            yield judged, _rewritten(turns, judged["audit"])
        else:
            judged = _judged(turns)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row.get("text", "")) + len(row.get("audit", ""))
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _schema(turns: DataFrame, columns: str) -> StructType:
    return StructType([StructField("conv_id", turns.schema["conv_id"].dataType), *StructType.fromDDL(columns)])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns`` (conv_id, turn, role, text): (conv_id, place, edit, role, text).

    ``place`` counts from 1.  ``edit`` says whether a turn was kept (K), given
    another role (R) or inserted without text (I).  See ``repairs`` for the rules.
    """
    schema = _schema(turns, "place bigint, edit string, role string, text string")
    arrow = to_arrow_schema(schema)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(({"conv_id": judged["conv_id"], "place": i + 1, "edit": edit, "role": role, "text": text}
                         for judged, kept in _conversations(batches) for i, (edit, role, text) in enumerate(kept)), arrow)

    return _in_order(turns).mapInArrow(repaired, schema)


def repairs(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    Turns count in order of turn (null first), role and a digest of the text; a
    null role or text counts as one space, and rows without a conv_id as one
    conversation.  A turn is ``blank`` without any but white space, else a
    ``duplicate`` if its role and text came before, else ``truncated`` if it
    does not end in . ! or ?; blank and duplicate turns must go.  ``gaps`` are
    missing turn numbers, ``illegal`` pairs of neighbours whose roles do not
    follow each other.  ``audit`` has the edits in order, ``cost`` what they
    cost, and ``repaired_sha256`` is over the repaired ``role:text`` lines.
    """
    schema = _schema(turns, "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                            "cost bigint, audit string, repaired_sha256 string")
    arrow = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for judged, kept in _conversations(batches):
            digest = hashlib.sha256()
            for i, (_, role, text) in enumerate(kept):
                digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            yield judged | {"repaired_sha256": digest.hexdigest()}

    return _in_order(turns).mapInArrow(lambda batches: _batches(rows(batches), arrow), schema)
