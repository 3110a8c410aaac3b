"""Iterative graph algorithms whose number of iterations is logarithmic in the graph's depth."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from loadbay.operators.joins import join_lookup
from loadbay.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for the endpoints of the edges (``a``, ``b``).

    Uses randomized contraction: each iteration merges every node into its lowest-hash neighbour,
    which roughly halves even a long chain (Bögeholz, Brand and Todor, "In-database connected
    component analysis").
    """
    contractions = []
    edges, edge_count = _materialize_edges(edges)
    while edge_count or not contractions:
        leaders = materialize(_select_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            renamed = leaders.withColumnRenamed("node", endpoint)
            edges = (
                join_lookup(edges, renamed, [endpoint])
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges, edge_count = _materialize_edges(edges)

    labels = contractions.pop()
    for leaders in reversed(contractions):
        joined = join_lookup(
            leaders, labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = materialize(
            joined.select("node", coalesce("final", "leader").alias("leader"))
        )
    return labels.withColumnRenamed("leader", "component")


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    distinct_edges = edges.where(col("a") != col("b")).select(*endpoints).distinct()
    materialized, metrics = materialize_with_metrics(distinct_edges, edges="count(*)")
    return materialized, metrics["edges"]


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(endpoint: str):
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("leader")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_by_hash("a"), rank_by_hash("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def find_roots(nodes: DataFrame, payload: str) -> DataFrame:
    """Resolve each ``node`` of a forest to its root by following ``parent``.

    Adds ``hops`` and ``root``, the root's ``payload`` value. Uses pointer jumping: each iteration
    doubles the distance covered and rewrites only the unresolved nodes.
    """
    is_root = col("parent").isNull()
    pending = nodes.withColumns(
        {"root": when(is_root, col(payload)), "hops": (~is_root).cast("int")}
    )
    resolved_parts = []
    while True:
        pending, metrics = materialize_with_metrics(pending, under_way="count(parent)")
        resolved_parts.append(pending.where(is_root))
        resolved = reduce(DataFrame.unionByName, resolved_parts)
        if not metrics["under_way"]:
            return resolved.drop("parent")
        pending = pending.where(~is_root)
        parent_lookup = resolved.unionByName(pending).selectExpr(
            "node AS parent",
            "parent AS next_parent",
            "root AS next_root",
            "hops AS next_hops",
        )
        updates = {
            "parent": col("next_parent"),
            "root": col("next_root"),
            "hops": col("hops") + coalesce("next_hops", lit(0)),
        }
        pending = (
            join_lookup(pending, parent_lookup, ["parent"], "left")
            .withColumns(updates)
            .drop("next_parent", "next_root", "next_hops")
        )
