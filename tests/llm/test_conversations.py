"""Repairs against all possible edits.  All turns are made up for the tests."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shipflow.llm.conversations import GONE, INITIALS, cheapest, repaired_turns, repairs


def ways(symbols):
    """Every edit of the turns, with up to five insertions in a row, that gives a well-formed conversation."""
    found = [(0, "", "")]
    for symbol in [*symbols, None]:
        inserted = list(found)
        for _ in range(5):
            found = [(c + 2, e + "I", r + x) for c, e, r in found for x in "ua" if re.fullmatch("s?(ua)*u?", r + x)]
            inserted += found
        if symbol is None:
            return [(c, e, r) for c, e, r in inserted if re.fullmatch("(s?(ua)+)?", r)]
        found = [(c + 3, e + "D", r) for c, e, r in inserted]
        if symbol != GONE:
            extra, initial = symbol // 4, INITIALS[symbol % 4] or "x"
            found += [(c + extra, e + "K", r + initial) for c, e, r in inserted]
            found += [(c + extra + 2, e + "R", r + x) for c, e, r in inserted for x in "ua"]
        found = [f for f in found if re.fullmatch("s?(ua)*u?", f[2])]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, GONE), max_size=3))
def test_no_other_edits_are_cheaper(symbols):
    cost, edits, _ = min(ways(symbols), key=lambda w: w[:2])
    assert cheapest(bytes(symbols)) == (cost, edits)


def step_by_step(symbols):
    """Cheapest edits of a long conversation, from the first turn to the last."""
    def insert(best):
        for _ in range(4):
            for state, to in (("", "u"), ("s", "u"), ("u", "a"), ("a", "u")):
                if state in best:
                    c, e = best[state]
                    best[to] = min(best.get(to, (999999, "")), (c + 2, e + "I"))
        return best
    best = insert({"": (0, "")})
    for symbol in symbols:
        new = {}
        for state, (c, e) in best.items():
            options = [(state, 3, "D")]
            if symbol != GONE:
                extra, initial, to = symbol // 4, INITIALS[symbol % 4], "a" if state == "u" else "u"
                options.append((to, 2 + extra, "R"))
                if initial and (initial == to or (initial == "s" and state == "")):
                    options.append((initial, extra, "K"))
            for to, cost, edit in options:
                new[to] = min(new.get(to, (999999, "")), (c + cost, e + edit))
        best = insert(new)
    return min(best[s] for s in ("", "a") if s in best)


def test_long_conversations():
    rng = random.Random(3)
    for n in (0, 7, 60, 401):
        symbols = bytes(rng.randrange(9) for _ in range(n))
        assert cheapest(symbols)[0] == step_by_step(symbols)[0]


ROWS = [  # conv_id, turn, role, text
    (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
    (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "user", "And then"), (2, 4, "assistant", "Done! \n"),
    (3, None, "user", "a."), (3, None, None, None), (3, 5, "assistant", " \t"), (3, 9, "tool", "x?"),
    (4, 1, "assistant", "漢字"), (5, None, None, None), (None, 1, "user", "q."), (None, 2, "assistant", "b."),
]


def test_faults_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "conv_id int, turn bigint, role string, text string, gaps int, digest string")
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert {r[0]: tuple(r[1:]) for r in repairs(turns.repartition(4)).collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Why?", "assistant:So.")),
        2: (2, 0, 1, 1, 2, 6, "KDDK", digest("user:Hi.", "assistant:Done! \n")),
        3: (3, 2, 0, 0, 2, 8, "DKDR", digest("user:a.", "assistant:x?")),
        4: (0, 0, 0, 1, 0, 3, "D", digest("")),
        5: (0, 1, 0, 0, 0, 3, "D", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:q.", "assistant:b.")),
    }
    assert sorted(tuple(r) for r in repaired_turns(turns).filter("conv_id = 3").collect()) == [
        (3, 1, "K", "user", "a."), (3, 2, "R", "assistant", "x?")]
    assert repairs(turns.limit(0)).collect() == repaired_turns(turns.limit(0)).collect() == []
