"""Balanced sharding that keeps most assignments stable when rows or shards are added.

Keys and each shard's virtual nodes are hashed onto one ring. A row maps to the next node clockwise
and overflows to subsequent nodes while their shards are full (Mirrokni, Thorup and Zadimoghaddam,
"Consistent hashing with bounded loads"). All rows between two nodes share a probe sequence, so
overflow is computed from per-range row counts, whose number does not grow with the corpus.
"""

import json
import math
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    expr,
    from_json,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loadbay.scratch import materialize
from loadbay.storage import Location

# Bounded because the ring is broadcast and a row count per node is collected to the driver.
MAX_NODES = 2**20

_OUTPUT_COLUMNS = ("shard", "slot", "home_shard")
_RING_BITS = 63
# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_POSITION_BITS = 33


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    key: Column | str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Assign each row to one of ``n_shards`` shards, each at most ``slack`` over its even share.

    Without slack, shard row counts differ by at most one. More slack leaves more rows in their
    ``home_shard``, which depends only on ``key`` and the number of shards; adding a shard changes
    a row's home shard only to the new one. With ``key="text"``, duplicates are co-located as far
    as shard capacity allows.

    Returns each input row with ``shard``, ``slot`` (its zero-based, contiguous index in the shard,
    in hash order) and ``home_shard``; existing columns with these names are overwritten. Rows are
    shuffled and materialized once, so pass only the columns you need. The result does not depend
    on input order or partitioning.

    Null is a valid key. Ties between equal keys are broken by a hash of the whole row, and each
    duplicate row gets its own slot; hot keys and duplicate rows are both spread across tasks.
    Null, empty and very long texts pass through unchanged. Empty input gives an empty result.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_NODES
        or slack < 0
    ):
        raise ValueError(
            f"the ring needs 1 to {MAX_NODES} nodes, and a slack of 0 or more"
        )
    ring = materialize(
        _build_hash_ring(docs.sparkSession, n_shards, virtual_nodes, seed)
    )
    node_shards = [
        shard for _, shard in sorted(ring.select("node", "shard").dropna().collect())
    ]
    sorted_docs = _sort_by_ring_position(docs, key, ring, len(node_shards), seed)

    range_stats = sorted_docs.groupBy("node", "part").agg(F.min("place"), F.count("*"))
    ranges = sorted(range_stats.drop("part").collect())
    total_capacity = math.ceil(sum(n_rows for _, _, n_rows in ranges) * (1 + slack))
    capacities = [
        total_capacity // n_shards + (shard < total_capacity % n_shards)
        for shard in range(n_shards)
    ]
    assignments = _build_assignment_table(
        docs.sparkSession,
        _assign_ranges_to_shards(ranges, node_shards, capacities),
        node_shards,
    )

    row_id = col("place")
    joined = sorted_docs.join(broadcast(assignments), ["node", "part"])
    return joined.where((row_id >= col("first")) & (row_id < col("end"))).select(
        "row.*",
        col("shard").cast("int"),
        (col("first_slot") + row_id - col("first")).alias("slot"),
        col("home_shard").cast("int"),
    )


def write_shards(sharded: DataFrame, folder: Location | str) -> None:
    """Write the result of ``assign_shards`` to a new folder as Parquet, partitioned by shard.

    No additional shuffle is needed, and each file holds consecutive slots in order.
    """
    sorted_docs = sharded.sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(Location.of(folder).uri)


def _hash_to_ring(*values: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*values), 64 - _RING_BITS)


def _build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int, seed: int
) -> DataFrame:
    """Build the ring's nodes, numbered clockwise, each owning positions (``after``, ``point``].

    A final sentinel node with a null shard covers the positions past the last point and wraps
    around to the first node.
    """
    nodes = spark.range(n_shards * virtual_nodes + 1, numPartitions=1).select(
        nullif(expr(f"id div {virtual_nodes}"), lit(n_shards)).alias("shard"),
        (col("id") % virtual_nodes).alias("replica"),
    )
    point = when(isnotnull("shard"), _hash_to_ring(lit(seed), "shard", "replica"))
    ring_window = Window.orderBy("point", asc_nulls_last("shard"))
    return nodes.select(
        "shard", point.otherwise(2**_RING_BITS - 1).alias("point")
    ).select(
        "*",
        (row_number().over(ring_window) - 1).cast("long").alias("node"),
        lag("point", 1, -1).over(ring_window).alias("after"),
    )


def _sort_by_ring_position(
    docs: DataFrame, key: Column | str, ring: DataFrame, n_nodes: int, seed: int
) -> DataFrame:
    """Materialize the rows in ring order with their ``node`` and a row id (``place``).

    Row ids are contiguous within each partition (``part``).
    """

    def to_cell(position: Column | str) -> Column:
        return shiftright(position, _RING_BITS - n_nodes.bit_length())

    # Bin the range join: cells are about as wide as ring arcs, so an equi-join on the cell leaves
    # only one or two candidate nodes per row.
    arcs = ring.withColumn(
        "cell", explode(sequence(to_cell("after"), to_cell("point")))
    )
    conflicting_cols = [
        name for name in docs.columns if name.lower() in _OUTPUT_COLUMNS
    ]
    row = struct("*").dropFields(*conflicting_cols) if conflicting_cols else struct("*")
    hashed = docs.select(
        row.alias("row"), _hash_to_ring(lit(seed), key).alias("position")
    ).select(
        "*",
        to_cell("position").alias("cell"),
        xxhash64(col("row").cast("string")).alias("tie"),
        spark_partition_id().alias("origin"),
    )
    sorted_docs = (
        hashed.join(broadcast(arcs), "cell")
        .where("position > after AND position <= point")
        .repartitionByRange("position", "tie", "origin")
        .sortWithinPartitions("position", "tie")
        .select("row", "node", monotonically_increasing_id().alias("place"))
    )
    return materialize(sorted_docs).withColumn(
        "part", shiftright("place", _POSITION_BITS)
    )


def _assign_ranges_to_shards(
    ranges: list[tuple[int, int, int]], node_shards: list[int], capacities: list[int]
) -> list[tuple[int, int, int, int]]:
    """Split (node, first row id, row count) ranges to fit capacity and append each one's shard.

    Every range tries its own node before any probes the next, so overflow never displaces a row
    from its home shard.
    """
    remaining_capacity = list(capacities)
    pending = ranges
    assignments = []
    for probe_offset in count():
        if not pending:
            break
        current, pending = pending, []
        for node, start, n_rows in current:
            shard = node_shards[(node + probe_offset) % len(node_shards)]
            if n_assigned := min(n_rows, remaining_capacity[shard]):
                remaining_capacity[shard] -= n_assigned
                assignments.append((node, start, n_assigned, shard))
            if n_assigned < n_rows:
                pending.append((node, start + n_assigned, n_rows - n_assigned))
    return sorted(assignments)


def _build_assignment_table(
    spark: SparkSession,
    assignments: list[tuple[int, int, int, int]],
    node_shards: list[int],
) -> DataFrame:
    """Build a lookup table of the assigned ranges and their starting slots.

    It has at most one row per node, partition and shard.
    """
    next_slot = dict.fromkeys(node_shards, 0)
    entries = []
    for node, start, n_rows, shard in assignments:
        row_range = node, start >> _POSITION_BITS, start, start + n_rows
        entries.append(
            [*row_range, shard, next_slot[shard], node_shards[node % len(node_shards)]]
        )
        next_slot[shard] += n_rows
    columns = "node", "part", "first", "end", "shard", "first_slot", "home_shard"
    values = explode(from_json(lit(json.dumps(entries)), "array<array<long>>"))
    exploded = spark.range(1, numPartitions=1).select(values.alias("values"))
    return exploded.select(
        *(col("values")[i].alias(name) for i, name in enumerate(columns))
    )
