"""Parties (graph nodes): one whole, deterministic attribute row per id.

Each log row offers two candidate party rows: its ten ``src_`` fields (sender
role) and its ten ``trg_`` fields (receiver role).  NULL fields count as ''.
The node rule picks, per id, the candidate with the smallest
``(role, main_business, ..., coop_month)`` tuple, sender role first and
strings compared in code point order, so fields of different rows are never
mixed and the result does not depend on row order.

Both roles come out of one scan (``inline`` over a two-element array).  The
candidates are first collapsed to distinct versions (id, role, attributes) by
a hash aggregate with map-side combining, which absorbs repeats and very busy
parties before any shuffle; the struct ``min`` per id (a sort-based aggregate)
then runs only over those few versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.functions.text import blank_if_null
from shipflow.schema import (
    ATTRIBUTES, PARTY_FIELDS, RECEIVER_ROLE, SENDER_ROLE, SRC_FIELDS, TRG_FIELDS,
)


def _role_struct(prefix: str, role: int) -> Column:
    return F.struct(
        F.lit(role).alias("role"),
        *[blank_if_null(f"{prefix}_{f}").alias(f) for f in PARTY_FIELDS],
    )


def party_candidates(log: DataFrame) -> DataFrame:
    """(role, id, nine attributes) twice per log row: role 0 sender, 1 receiver."""
    return log.select(F.inline(F.array(
        _role_struct("src", SENDER_ROLE), _role_struct("trg", RECEIVER_ROLE))))


def versions(cands: DataFrame, keys=("id", "role"), *more: Column) -> DataFrame:
    """Distinct candidate versions with their number of rows ``n`` and ``more`` aggregates."""
    return cands.groupBy(*keys, *ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"), *more)


def choose(vers: DataFrame, keys, with_role: bool) -> DataFrame:
    """The smallest whole attribute row per key; with ``with_role``, sender rows come first."""
    fields = (["role"] if with_role else []) + ATTRIBUTES
    return (
        vers.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("best"))
        .select(*keys, *[F.col(f"best.{a}").alias(a) for a in ATTRIBUTES])
    )


def role_parties(log: DataFrame, prefix: str) -> DataFrame:
    """One row per id of one role (``'src'`` or ``'trg'``), smallest attribute tuple wins."""
    cands = log.select(*[blank_if_null(f"{prefix}_{f}").alias(f) for f in PARTY_FIELDS])
    return choose(versions(cands, keys=("id",)), ["id"], with_role=False)


def dedup_senders(log: DataFrame) -> DataFrame:
    """One whole attribute row per sender, from its sender rows only."""
    return role_parties(log, "src")


def dedup_receivers(log: DataFrame) -> DataFrame:
    """One whole attribute row per receiver, from its receiver rows only."""
    return role_parties(log, "trg")


def union_parties(log: DataFrame) -> DataFrame:
    """Deduplicated sender rows and receiver rows stacked, tagged by role.

    A party with both roles appears twice.  Each role has its own scan of its
    ten columns, so a task never holds the versions of both.
    """
    role = lambda name: F.lit(name).alias("role")
    return dedup_senders(log).select(role("sender"), "*").unionByName(dedup_receivers(log).select(role("receiver"), "*"))


def party_roles(log: DataFrame) -> DataFrame:
    """Per id: the chosen attributes, role flags and shipment counts each way.

    Columns: the ten party fields, ``sends``, ``receives`` (booleans),
    ``shipments_out``, ``shipments_in``.  A head sends and never receives, a
    down receives and never sends; every other node (including parties seen
    only in self-loops) is a relay.
    """
    vers = versions(party_candidates(log))
    sender = F.col("role") == SENDER_ROLE
    zero = F.lit(0).cast("long")
    return (
        vers.groupBy("id")
        .agg(
            F.min(F.struct("role", *ATTRIBUTES)).alias("best"),
            F.sum(F.when(sender, F.col("n")).otherwise(zero)).alias("shipments_out"),
            F.sum(F.when(~sender, F.col("n")).otherwise(zero)).alias("shipments_in"),
        )
        .select(
            "id", *[F.col(f"best.{a}").alias(a) for a in ATTRIBUTES],
            (F.col("shipments_out") > 0).alias("sends"),
            (F.col("shipments_in") > 0).alias("receives"),
            "shipments_out", "shipments_in",
        )
    )


def graph_nodes(log: DataFrame) -> DataFrame:
    """One row per party seen in either role, attributes chosen by the node rule.

    The role is an aggregate of each version, not a key.  With only keys in use,
    Spark would see no need for the versions and sort all candidates instead.
    """
    smallest_role = F.min("role").alias("role")
    return choose(versions(party_candidates(log), ("id",), smallest_role), ["id"], with_role=True)


def head_nodes(log: DataFrame) -> DataFrame:
    """Full rows of parties that send but never receive.

    A head has only sender candidates, so the node rule picks its smallest
    sender row.
    """
    return party_roles(log).filter(~F.col("receives")).select(*PARTY_FIELDS)


def down_nodes(log: DataFrame) -> DataFrame:
    """Full rows of parties that receive but never send (smallest receiver row)."""
    return party_roles(log).filter(~F.col("sends")).select(*PARTY_FIELDS)


def party_attribute_conflicts(log: DataFrame) -> DataFrame:
    """Ids whose candidate rows (both roles) show two or more attribute versions.

    ``versions`` counts distinct nine-attribute tuples, ``candidates`` the
    candidate rows (a self-loop row gives two).
    """
    per_version = versions(party_candidates(log), keys=("id",))
    return (
        per_version.groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("candidates"))
        .filter(F.col("versions") >= 2)
    )


def _sql_party(prefix: str, role: int) -> str:
    cols = ", ".join(f"coalesce({prefix}_{f}, '') AS {f}" for f in PARTY_FIELDS)
    return f"SELECT {role} AS role, {cols} FROM shipment_log"


PARTY_CANDIDATES_SQL = f"{_sql_party('src', 0)} UNION ALL {_sql_party('trg', 1)}"
_ATTR_LIST = ", ".join(ATTRIBUTES)
_ATTR_STRUCT = ", ".join(f"{a} := {a}" for a in ATTRIBUTES)
_BEST_COLS = ", ".join(f"best.{a} AS {a}" for a in ATTRIBUTES)

# Reference SQL (DuckDB) for the node rule: smallest (role, attributes) per id.
GRAPH_NODES_SQL = f"""
WITH c AS ({PARTY_CANDIDATES_SQL}),
r AS (SELECT id, min(struct_pack(role := role, {_ATTR_STRUCT})) AS best FROM c GROUP BY id)
SELECT id, {_BEST_COLS} FROM r
"""


def _role_sql(role: int) -> str:
    return f"""
WITH c AS ({PARTY_CANDIDATES_SQL}),
r AS (SELECT id, min(struct_pack({_ATTR_STRUCT})) AS best FROM c WHERE role = {role} GROUP BY id)
SELECT id, {_BEST_COLS} FROM r
"""


# Reference SQL: one smallest sender row per sender id.
DEDUP_SENDERS_SQL = _role_sql(0)
# Reference SQL: one smallest receiver row per receiver id.
DEDUP_RECEIVERS_SQL = _role_sql(1)

# Reference SQL: deduplicated sender and receiver rows, stacked by role.
UNION_PARTIES_SQL = f"""
SELECT 'sender' AS role, * FROM ({_role_sql(0)})
UNION ALL
SELECT 'receiver' AS role, * FROM ({_role_sql(1)})
"""

_ROLE_FLAGS_SQL = f"""
c AS ({PARTY_CANDIDATES_SQL}),
f AS (SELECT id, min(role) AS min_role, max(role) AS max_role,
             min(struct_pack(role := role, {_ATTR_STRUCT})) AS best
      FROM c GROUP BY id)
"""

# Reference SQL: full rows of parties never seen as receiver.
HEAD_NODES_SQL = f"WITH {_ROLE_FLAGS_SQL} SELECT id, {_BEST_COLS} FROM f WHERE max_role = 0"
# Reference SQL: full rows of parties never seen as sender.
DOWN_NODES_SQL = f"WITH {_ROLE_FLAGS_SQL} SELECT id, {_BEST_COLS} FROM f WHERE min_role = 1"

# Reference SQL: ids with two or more attribute versions across both roles.
PARTY_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH c AS ({PARTY_CANDIDATES_SQL}),
v AS (SELECT id, {_ATTR_LIST}, count(*) AS n FROM c GROUP BY ALL)
SELECT id, count(*)::BIGINT AS versions, sum(n)::BIGINT AS candidates
FROM v GROUP BY id HAVING count(*) >= 2
"""


def project_senders(log: DataFrame) -> DataFrame:
    """The ten sender fields of every row, prefix dropped, NULL as ''."""
    return log.select(*[blank_if_null(s).alias(f) for s, f in zip(SRC_FIELDS, PARTY_FIELDS)])


def project_receivers(log: DataFrame) -> DataFrame:
    """The ten receiver fields of every row, prefix dropped, NULL as ''."""
    return log.select(*[blank_if_null(t).alias(f) for t, f in zip(TRG_FIELDS, PARTY_FIELDS)])


def _column_name(df: DataFrame, ref) -> str:
    return df.columns[ref] if isinstance(ref, int) else ref


def as_party_log(df: DataFrame, src_id, trg_id, src_attrs=(), trg_attrs=()) -> DataFrame:
    """Any table as a log of sender and receiver fields, columns given by name or position.

    ``src_attrs`` / ``trg_attrs`` map onto the nine attributes in order; the
    attributes not given are ''.  The result has the 20 ``src_``/``trg_``
    columns and feeds every party and link operator.
    """
    def side(prefix, id_ref, attr_refs):
        if len(attr_refs) > len(ATTRIBUTES):
            raise ValueError(f"at most {len(ATTRIBUTES)} attribute columns per side")
        cols = [F.col(_column_name(df, id_ref)).cast("string").alias(f"{prefix}_id")]
        for i, a in enumerate(ATTRIBUTES):
            if i < len(attr_refs):
                cols.append(F.col(_column_name(df, attr_refs[i])).cast("string").alias(f"{prefix}_{a}"))
            else:
                cols.append(F.lit("").alias(f"{prefix}_{a}"))
        return cols
    return df.select(*side("src", src_id, list(src_attrs)), *side("trg", trg_id, list(trg_attrs)))


def graph_from_columns(df: DataFrame, src_id, trg_id, src_attrs=(), trg_attrs=()):
    """(nodes, links) of the graph of any table whose rows link two id columns."""
    from shipflow.operators.links import graph_links
    log = as_party_log(df, src_id, trg_id, src_attrs, trg_attrs)
    return graph_nodes(log), graph_links(log)
