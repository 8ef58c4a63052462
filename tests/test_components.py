"""Connected components against union-find over many small graphs."""

import random

from log_samples import make_log

from shipflow.operators.graph_algorithms import connected_components


def components(pairs):
    parent = {x: x for p in pairs for x in p}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def check(spark, pairs):
    want = components(pairs)
    sizes = {c: list(want.values()).count(c) for c in want.values()}
    got = connected_components(make_log(spark, [{"src_id": a, "trg_id": b} for a, b in pairs])).collect()
    assert sorted((r.id, r.component, r.component_size) for r in got) == sorted((x, c, sizes[c]) for x, c in want.items())


def test_party_with_two_smaller_neighbours(spark):
    check(spark, [("5", "4"), ("4", "3"), ("3", "2"), ("5", "1")])


def test_many_small_graphs_at_once(spark):
    """Ids of different graphs share no prefix, so one run covers four hundred graphs."""
    rng, pairs = random.Random(1), []
    for graph in range(400):
        n = rng.randint(2, 9)
        pairs += [(f"{graph:03}-{rng.randint(1, n)}", f"{graph:03}-{rng.randint(1, n)}") for _ in range(rng.randint(1, n + 2))]
    check(spark, pairs)
