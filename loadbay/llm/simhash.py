"""Near-duplicate detection with SimHash, using Golay-code bucket keys to find every close pair."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from loadbay.llm import golay
from loadbay.llm.documents import (
    KEY_COLUMNS,
    attach,
    row_key_columns,
    unique_column_name,
)
from loadbay.llm.shingles import iter_utf8_bytes, shingle_hashes
from loadbay.operators.graphs import connected_components
from loadbay.operators.joins import has_hot_key, join_lookup_with_counts
from loadbay.operators.rows import get_shuffle_partitions
from loadbay.scratch import materialize, materialize_with_metrics

_SHINGLES_PER_CHUNK = 2**15
_ROWS_PER_CHUNK = 2**17


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of the text, or 0 if it has no words.

    A bit is set if it is set in more than half of the text's ``shingle_hashes``.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _bitwise_majority(shingle_hashes(text, shingle_words))
            for text in iter_utf8_bytes(texts)
        )
        return pa.array(np.fromiter(fingerprints, np.int64))

    return compute_fingerprints(text)


def _bitwise_majority(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 1_024,
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance ``max_distance``.

    Returns each input row with ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` in its connected component. No matching pair is missed. Null and empty texts have
    fingerprint 0 and are matched like any other. Null ids are ignored, so a component with only
    null ids has a null ``component_id``. Duplicate rows get the same result. Existing output
    columns are overwritten, and empty input gives an empty result.
    """
    members = _assign_components(docs, shingle_words, max_distance, block_size)
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    components = members.select(*KEY_COLUMNS, hex_fingerprint, "component_id")
    return attach(docs, row_key_columns("text"), components, _counts_if_skewed(members))


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 1_024,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` group.

    Ties between equal or null ids are broken by a hash of the text, and duplicate rows are reduced
    to one. All columns pass through, and empty input gives an empty result.
    """
    members = _assign_components(docs, shingle_words, max_distance, block_size)
    keep_col = unique_column_name(docs, "_stays")
    duplicates = members.where("NOT is_first OR rows > 1").withColumnRenamed(
        "is_first", keep_col
    )
    flagged = attach(
        docs,
        row_key_columns("text"),
        duplicates.select(*KEY_COLUMNS, keep_col),
        _counts_if_skewed(members),
    )
    deduplicated = flagged.where(col(keep_col)).dropDuplicates(["doc_id", "text"])
    return flagged.where(isnull(keep_col)).union(deduplicated).drop(keep_col)


def _counts_if_skewed(members: DataFrame) -> DataFrame | None:
    counts = members.select(*KEY_COLUMNS, col("rows").alias("count"))
    return counts if has_hot_key(counts) else None


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns one materialized row per ``KEY_COLUMNS`` value, with ``fingerprint``, ``component_id``,
    ``is_first`` and ``rows``.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {golay.MAX_DISTANCE}")
    sort_key = struct(
        isnull("doc_id").alias("has_no_id"), "doc_id", KEY_COLUMNS[1]
    ).alias("rank")
    fingerprinted = docs.select(
        *row_key_columns("text"),
        "doc_id",
        simhash("text", shingle_words).alias("fingerprint"),
    )
    members = materialize(
        fingerprinted.groupBy(*fingerprinted.columns).agg(count("*").alias("rows"))
    )
    # Deduplicate fingerprints so that any number of exact duplicates enters the search only once.
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )

    edges = find_near_duplicate_edges(
        fingerprints.select("fingerprint"), max_distance, block_size
    )
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labeled = fingerprints.select("fingerprint", "first").join(labels, "fingerprint")
    component_stats = labeled.groupBy("component").agg(
        F.min("first").alias("best"), count("*").alias("size")
    )
    representatives = join_lookup_with_counts(
        labels, materialize(component_stats), ["component"], "size"
    ).drop("component")
    component_lookup = fingerprints.join(representatives, "fingerprint", "left").select(
        "fingerprint", coalesce("best", "first").alias("first"), "copies"
    )
    assigned = join_lookup_with_counts(
        members, materialize(component_lookup), ["fingerprint"], "copies"
    )
    return materialize(
        assigned.select(
            *KEY_COLUMNS,
            "fingerprint",
            col("first.doc_id").alias("component_id"),
            (col("first") == sort_key).alias("is_first"),
            "rows",
        )
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all near-duplicate pairs.

    The distinct fingerprints are bucketed by Golay key, and candidate pairs are verified within
    each bucket. To limit skew, a bucket larger than ``block_size`` is split into blocks and each
    pair of blocks is compared in its own cell, so no task has to process a hot bucket whole. Each
    cell emits a spanning forest rather than all of its pairs.
    """
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    keyed = repartitioned.mapInArrow(
        _generate_bucket_keys, "key long, fingerprint long"
    )
    hot_buckets, metrics = materialize_with_metrics(
        keyed.groupBy("key").count().where(col("count") > block_size),
        buckets="count(*)",
    )
    cells = keyed.withColumn("cell", lit(0).cast("long"))
    if metrics["buckets"]:
        bucket_sizes = hot_buckets.withColumn("blocks", ceil(col("count") / block_size))
        n_blocks = coalesce("blocks", lit(1))
        block = pmod(xxhash64("fingerprint"), n_blocks)
        other_block = col("other")
        cells = (
            join_lookup_with_counts(keyed, bucket_sizes, ["key"], "count", "left")
            .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
            .withColumn(
                "cell",
                least(block, other_block) * n_blocks + greatest(block, other_block),
            )
        )
    sorted_cells = (
        cells.select("key", "cell", "fingerprint")
        .repartition(get_shuffle_partitions(cells), "key", "cell")
        .sortWithinPartitions("key", "cell")
    )
    return sorted_cells.mapInArrow(
        partial(_find_edges_in_cells, max_distance), "a long, b long"
    )


def _generate_bucket_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, fingerprints in golay.generate_fuzzy_keys(
            batch["fingerprint"].to_numpy()
        ):
            yield pa.record_batch({"key": keys, "fingerprint": fingerprints})


def _find_edges_in_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Process sorted rows in chunks, buffering the last cell as the next batch may continue it."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= _ROWS_PER_CHUNK:
            last_cell_start = np.argmax((buffer[:2] == buffer[:2, -1:]).all(axis=0))
            yield _find_spanning_edges(*buffer[:, :last_cell_start], max_distance)
            buffer = buffer[:, last_cell_start:]
    yield _find_spanning_edges(*buffer, max_distance)


def _find_spanning_edges(
    keys: np.ndarray, cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return spanning forest edges by comparing the rows of each cell at offsets 1, 2, ..."""
    has_next = np.append((keys[1:] == keys[:-1]) & (cells[1:] == cells[:-1]), False)
    left = np.flatnonzero(has_next)
    values, nodes = np.unique(
        fingerprints[np.append(left, left + 1)], return_inverse=True
    )
    row_to_node = np.empty(len(keys), np.int64)
    row_to_node[np.append(left, left + 1)] = nodes

    root, offset = np.arange(len(values)), 1
    while len(left):
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        is_new_edge = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        is_new_edge[is_new_edge] = (
            root[row_to_node[left[is_new_edge]]]
            != root[row_to_node[left[is_new_edge] + offset]]
        )
        if is_new_edge.any():
            matched = left[is_new_edge][
                golay.is_first_matching_table(
                    keys[left[is_new_edge]], diff_bits[is_new_edge]
                )
            ]
            root = _union_components(
                root, row_to_node[matched], row_to_node[matched + offset]
            )
        left = left[has_next[left + offset]]
        offset = offset + 1
    has_parent = root != np.arange(len(values))
    return pa.record_batch({"a": values[has_parent], "b": values[root[has_parent]]})


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge each pair's components by vectorized union-find, keeping the smaller root."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
