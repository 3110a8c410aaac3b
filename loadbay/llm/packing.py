"""Bucket and batch documents by length to minimize padding."""

import os
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from loadbay.llm.documents import KEY_COLUMNS, explode_copies, row_key_columns
from loadbay.llm.tokens import Encoder, to_list_array
from loadbay.operators.joins import join_lookup_with_counts
from loadbay.operators.rows import get_shuffle_partitions
from loadbay.operators.sequences import SLICE_COLUMN, with_sliced_window_columns
from loadbay.scratch import materialize

_SLICES_PER_PARTITION = 8
_SEQUENCE_COLUMNS = ["doc_id", "copy", "token_start", "n_tokens"]
_PLACEMENT_COLUMNS = ["bucket", "padded_length", "batch_id", "slot"]


def pack_documents(
    docs: DataFrame,
    ranks_path: str | os.PathLike | None = None,
    *,
    max_length: int = 4_096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and batch each full ``text``; return ``pack_into_buckets`` rows plus ``token_ids``.

    Each text is tokenized once. Its tokens are materialized and shuffled once, using two bytes per
    token if the vocabulary allows. Pass the result to ``build_padded_batches`` to get the batches.

    A null or empty text produces one row with no tokens, bucket or batch, and empty input gives
    empty output. Ids may be null or duplicated. Duplicate rows are numbered and assigned to batches
    independently. All other input columns are ignored, regardless of name.
    """
    _validate_limits(max_length, n_buckets, token_budget)
    encoder = Encoder(ranks_path)
    key = [*KEY_COLUMNS, "token_start"]
    id_type = encoder.id_type

    @arrow_udf("array<binary>")
    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        def split_and_serialize(ids: np.ndarray) -> list[bytes]:
            starts = range(0, len(ids) or 1, max_length)
            return [ids[start : start + max_length].tobytes() for start in starts]

        encoded = (encoder.encode(text.as_py() or "") for text in texts)
        return pa.array(map(split_and_serialize, encoded), pa.list_(pa.binary()))

    @arrow_udf("array<int>")
    def deserialize_ids(serialized: pa.Array) -> pa.Array:
        return to_list_array(
            [np.frombuffer(ids.as_buffer(), id_type) for ids in serialized], np.int32
        )

    indexed_chunk = posexplode(tokenize_and_split("text")).alias("at", "packed")
    chunks = docs.select(*row_key_columns("text"), "doc_id", indexed_chunk)
    tokenized = materialize(
        chunks.withColumn(
            "token_start", col("at").cast("long") * max_length
        ).withColumn("n_tokens", expr(f"length(packed) div {id_type.itemsize}"))
    )
    first_values = (
        first(name).alias(name) for name in ("doc_id", "n_tokens", "packed")
    )
    deduplicated = tokenized.groupBy(*key).agg(
        *first_values, F.count("*").alias("copies")
    )
    sequences = explode_copies(materialize(deduplicated.drop("packed")), "copies").drop(
        "copies"
    )
    plan = materialize(
        _plan_batches(sequences, max_length, n_buckets, token_budget, seed)
    )
    with_tokens = join_lookup_with_counts(
        plan, deduplicated.select(*key, "packed", "copies"), key, "copies"
    )
    return with_tokens.select(
        *_SEQUENCE_COLUMNS,
        *_PLACEMENT_COLUMNS,
        deserialize_ids("packed").alias("token_ids"),
    )


def build_padded_batches(sequences: DataFrame, pad_id: int) -> DataFrame:
    """Group ``pack_documents`` output into one row per training batch, within the token budget.

    Returns ``batch_id``, ``padded_length``, and each slot's padded ``input_ids``, unpadded
    ``lengths`` and ``doc_ids``. Rows without tokens are excluded.
    """
    slot = struct("slot", "doc_id", "n_tokens", "token_ids")
    batches = sequences.where("batch_id IS NOT NULL").groupBy(
        "batch_id", "padded_length"
    )

    def pad(ids: Column) -> Column:
        n_padding = (col("padded_length") - F.size(ids)).cast("int")
        return concat(ids, array_repeat(lit(pad_id), n_padding))

    return batches.agg(sort_array(collect_list(slot)).alias("slots")).select(
        "batch_id",
        "padded_length",
        transform("slots.token_ids", pad).alias("input_ids"),
        col("slots.n_tokens").alias("lengths"),
        col("slots.doc_id").alias("doc_ids"),
    )


def pack_into_buckets(
    docs: DataFrame,
    tokens: Column,
    *,
    max_length: int = 4_096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Plan padded batches from the document lengths in ``tokens``, such as ``token_count``.

    A document longer than ``max_length`` is split into several sequences; no tokens are dropped.
    Each sequence is padded to the next corpus-wide boundary from ``find_optimal_boundaries``.
    Within a bucket, sequences are shuffled by ``seed`` and grouped into batches of at most
    ``token_budget`` padded tokens. Only the last batch of a bucket can be partial.

    Returns one row per sequence: ``doc_id``, ``copy``, ``token_start``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` (consecutive from 0) and ``slot``. Other input columns are
    dropped. Rows with the same id and length are numbered by ``copy`` and packed independently; ids
    may be null. A document with null or zero length produces one row with no bucket or batch, and
    empty input gives empty output.
    """
    _validate_limits(max_length, n_buckets, token_budget)
    return _plan_batches(
        _split_into_sequences(docs, tokens, max_length),
        max_length,
        n_buckets,
        token_budget,
        seed,
    )


def _validate_limits(max_length: int, n_buckets: int, token_budget: int) -> None:
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )


def _plan_batches(
    sequences: DataFrame, max_length: int, n_buckets: int, token_budget: int, seed: int
) -> DataFrame:
    non_empty = sequences.where("n_tokens > 0")
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, n_buckets) or [max_length]

    capacities = [token_budget // boundary for boundary in boundaries]
    bucket_sizes = [0] * len(boundaries)
    for length, count in histogram.items():
        bucket_sizes[bisect_left(boundaries, length)] += count
    batch_counts = [
        -(-size // capacity) for size, capacity in zip(bucket_sizes, capacities)
    ]
    batch_offsets = [sum(batch_counts[:bucket]) for bucket in range(len(batch_counts))]

    def lookup_by_bucket(values: list[int]) -> Column:
        return lit(values)[col("bucket")].cast("long")

    bucket = F.size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    ranked = _rank_within_buckets(non_empty.withColumn("bucket", bucket), seed)
    position = col("place") - 1
    capacity = lookup_by_bucket(capacities)
    plan = ranked.select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        (
            lookup_by_bucket(batch_offsets) + call_function("div", position, capacity)
        ).alias("batch_id"),
        (position % capacity).alias("slot"),
    )
    return plan.unionByName(sequences.where("n_tokens = 0"), allowMissingColumns=True)


def find_optimal_boundaries(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` bucket boundaries that minimize padding for a length histogram.

    Uses dynamic programming: ``cost[k, j]`` is the minimum number of padded tokens for the ``j``
    shortest lengths in ``k`` buckets. The histogram has at most one entry per possible length,
    regardless of corpus size.
    """
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    best_start = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        best_start[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)

    boundaries, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = best_start[bucket, end]
    return boundaries[::-1]


def _split_into_sequences(
    docs: DataFrame, tokens: Column, max_length: int
) -> DataFrame:
    lengths = docs.select(
        "doc_id", greatest(tokens.cast("long"), lit(0)).alias("length")
    )
    copy_counts = materialize(lengths.groupBy("doc_id", "length").count())
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(max_length))
    n_tokens = least(col("length") - col("token_start"), lit(max_length))
    return (
        explode_copies(copy_counts, "count")
        .withColumn("token_start", explode(starts))
        .select("doc_id", "copy", "token_start", n_tokens.alias("n_tokens"))
    )


def _rank_within_buckets(sequences: DataFrame, seed: int) -> DataFrame:
    """Add ``place``, a 1-based random rank. Hash ranges spread each bucket across all tasks."""
    shuffle_hash = shiftrightunsigned(xxhash64(lit(seed), *sequences.columns), 1)
    slice_bits = (
        _SLICES_PER_PARTITION * get_shuffle_partitions(sequences)
    ).bit_length()
    sliced = sequences.withColumns(
        {"draw": shuffle_hash, SLICE_COLUMN: shiftright(shuffle_hash, 63 - slice_bits)}
    )
    sort_columns = ["draw", *sequences.columns]
    return with_sliced_window_columns(
        sliced, ["bucket"], sort_columns, running_sum={"place": "1"}
    )
