"""Mine hard negatives: rows with a different label that score nearly as high as a positive.

Every anchor is scored exactly against every row. Each task holds one block of rows in memory and
streams the anchors from storage, so neither side is broadcast or replicated by a shuffle. Each
block emits only its local top-k candidate pairs. These are encoded as binary keys and ordered with
a secondary sort, and a single pass over the sorted keys assigns negatives to positives.
"""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    row_number,
    transform,
)

from loadbay.operators.rows import get_shuffle_partitions
from loadbay.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_folder,
    write_parquet,
)
from loadbay.storage import Location

# Takes an anchor and a block's scores, ids and same-label mask; returns indices into the block.
CandidateSelector = Callable[[dict, np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_PAIR_SCHEMA = "anchor_id long, score long, id long"
_TRIPLET_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, "
    "positive_score long, negative_score long"
)
_BLOCK_BYTES = 2**25
_SCORES_AT_ONCE = 2**22
_ANCHORS_AT_ONCE = 2**10
# Sort key: anchor id, descending score, is_negative, row id. Unsigned so that keys sort bytewise.
_KEY, _ZERO = ">QQ?Q", 2**63


@dataclass(frozen=True)
class MiningRule:
    """The number of positives per anchor, negatives per positive, and the negatives' score range.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score,
    inclusive. The upper bound excludes rows so similar that they are probably mislabelled.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("there must be a positive and a negative")
        if not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError("the percentages must rise, from 0 to 100 at most")

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return a negative's min and max score. The range is empty if ``positive_score`` < 0."""
        min_score = -(-self.min_percent * positive_score // 100)
        return min_score, self.max_percent * positive_score // 100


def mine_hard_negatives(
    embeddings_df: DataFrame,
    is_anchor: Column,
    rule: MiningRule = MiningRule(),
    *,
    scale: int = 256,
) -> DataFrame:
    """Build contrastive training triplets from rows of ``vec_id``, ``embedding`` and ``label``.

    Components are quantized to ``floor(scale * x)``, so scores are exact integer inner products.
    Rows are ranked by descending score, then ascending id. An anchor's positives are the top-ranked
    other rows with the same label. Each positive's negatives are the top-ranked rows with a
    different label within its ``rule.window``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``. Other input columns are ignored, regardless of their names.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Short or
    empty vectors are zero-padded. Rows are deduplicated by id, keeping the minimum by label, then
    vector. Anchors without a positive or a negative produce no rows, and empty input gives an empty
    result. Raises ``ValueError`` if the vectors are so large that a score could overflow a long.
    """
    vectors_df, metrics = materialize_with_metrics(
        _quantize_embeddings(embeddings_df, is_anchor, scale),
        width="nvl(max(size(vector)), 0)",
        top_score="nvl(max(aggregate(vector, 0D, (total, x) -> total + pow(x, 2))), 0D)",
    )
    if metrics["top_score"] >= 2**62:
        raise ValueError("the vectors are too large for exact scores; lower the scale")
    # Doubles multiply much faster, and are exact as long as every sum fits in the mantissa.
    number_type = np.float64 if metrics["top_score"] < 2**52 else np.int64
    score_pairs = partial(_score_pairs, vectors_df, metrics["width"], number_type)

    anchors_df = vectors_df.where("is_anchor")
    rank = row_number().over(
        Window.partitionBy("anchor_id").orderBy(desc("score"), "id")
    )
    candidates_df = score_pairs(
        anchors_df, partial(_select_positives, rule)
    ).withColumn("place", rank)
    positives_df = materialize(
        candidates_df.where(col("place") <= rule.positives).drop("place")
    )
    by_anchor = positives_df.groupBy(col("anchor_id").alias("id"))
    anchor_scores_df = anchors_df.join(
        by_anchor.agg(collect_set("score").alias("positive_scores")), "id"
    )
    negatives_df = score_pairs(anchor_scores_df, partial(_select_negatives, rule))

    pairs_df = positives_df.select("*", lit(False)).union(
        negatives_df.select("*", lit(True))
    )
    keyed_rdd = pairs_df.rdd.map(_encode_sort_key)
    sorted_rdd = keyed_rdd.repartitionAndSortWithinPartitions(
        get_shuffle_partitions(pairs_df), _hash_anchor
    )
    triplets_rdd = sorted_rdd.keys().mapPartitions(partial(_generate_triplets, rule))
    return embeddings_df.sparkSession.createDataFrame(
        triplets_rdd, _TRIPLET_SCHEMA, verifySchema=False
    )


def _quantize_embeddings(
    embeddings_df: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    row = F.struct(
        "label",
        transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
            "vector"
        ),
        is_anchor.alias("is_anchor"),
    )
    valid_df = embeddings_df.where(isnotnull("vec_id") & isnotnull("label") & is_finite)
    deduped_df = valid_df.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.min(row).alias("row")
    )
    return deduped_df.select("id", "row.*").withColumn(
        "label", col("label").cast("string")
    )


def _score_pairs(
    rows: DataFrame,
    width: int,
    number_type: type,
    anchors: DataFrame,
    choose: CandidateSelector,
) -> DataFrame:
    """Score every anchor against each block of rows and return the pairs that ``choose`` selects."""
    anchors_dir = new_scratch_folder(rows.sparkSession)
    write_parquet(anchors.hint("rebalance"), anchors_dir)

    def to_matrix(vectors: pa.Array) -> np.ndarray:
        padded = np.zeros((len(vectors), width), number_type)
        has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
        padded[has_value] = vectors.flatten().to_numpy()
        return padded

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_sorted_blocks(batches):
            ids, vectors = block["id"].to_numpy(), to_matrix(block["vector"])
            labels = block["label"].dictionary_encode()
            for anchor_batch in _read_parquet_batches(
                anchors_dir, min(_SCORES_AT_ONCE // len(ids) + 1, _ANCHORS_AT_ONCE)
            ):
                scores = (to_matrix(anchor_batch["vector"]) @ vectors.T).astype(
                    np.int64
                )
                label_codes = (
                    pc.index_in(anchor_batch["label"], labels.dictionary)
                    .fill_null(-1)
                    .to_numpy()
                )
                is_same_label = label_codes[:, None] == labels.indices.to_numpy()
                anchor_records = anchor_batch.drop_columns("vector").to_pylist()
                selected = [
                    choose(anchor, scores[i], ids, is_same_label[i])
                    for i, anchor in enumerate(anchor_records)
                ]
                anchor_indices = np.repeat(
                    np.arange(len(anchor_batch)), list(map(len, selected))
                )
                row_indices = np.concatenate(selected)
                columns = (
                    anchor_batch["id"].take(anchor_indices),
                    scores[anchor_indices, row_indices],
                    ids[row_indices],
                )
                yield pa.record_batch(list(columns), names=["anchor_id", "score", "id"])

    return rows.select("id", "label", "vector").mapInArrow(
        score_partition, _PAIR_SCHEMA
    )


def _iter_sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield blocks of bounded size, each sorted by id so that ties can be broken by position."""
    for first_batch in filter(len, batches):
        buffered = [first_batch]
        buffered_bytes = first_batch.nbytes
        while (
            buffered_bytes < _BLOCK_BYTES and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            buffered_bytes += batch.nbytes
        yield from pa.Table.from_batches(buffered).sort_by(
            "id"
        ).combine_chunks().to_batches()


def _read_parquet_batches(
    folder: Location, batch_size: int
) -> Iterator[pa.RecordBatch]:
    for name in sorted(entry.base_name for entry in folder.entries()):
        if name.endswith(".parquet"):
            with (folder / name).open() as file:
                yield from pq.ParquetFile(file).iter_batches(
                    batch_size, use_threads=False
                )


def _select_positives(
    rule: MiningRule,
    anchor: dict,
    scores: np.ndarray,
    ids: np.ndarray,
    is_alike: np.ndarray,
) -> np.ndarray:
    return _select_top_k(scores, is_alike & (ids != anchor["id"]), rule.positives)


def _select_negatives(
    rule: MiningRule,
    anchor: dict,
    scores: np.ndarray,
    ids: np.ndarray,
    is_alike: np.ndarray,
) -> np.ndarray:
    selected = [
        _select_top_k(
            scores,
            ~is_alike & (scores >= min_score) & (scores <= max_score),
            rule.negatives,
        )
        for min_score, max_score in map(rule.window, anchor["positive_scores"])
    ]
    return np.unique(np.concatenate(selected))


def _select_top_k(
    scores: np.ndarray, is_eligible: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the ``count`` highest-scoring eligible rows in a block.

    Pruning per block is safe because a row outside its block's top k cannot be in the global top k.
    """
    indices = np.flatnonzero(is_eligible)
    if len(indices) <= count:
        return indices
    eligible_scores = scores[indices]
    cutoff = np.partition(eligible_scores, -count)[-count]
    return np.concatenate(
        [indices[eligible_scores > cutoff], indices[eligible_scores == cutoff]]
    )[:count]


def _encode_sort_key(pair: tuple[int, int, int, bool]) -> tuple[bytes, None]:
    """Encode a pair as a binary key for the secondary sort.

    Positives sort first on equal scores, so a score window is active before its first negative.
    """
    anchor_id, score, row_id, is_negative = pair
    return (
        struct.pack(
            _KEY, anchor_id + _ZERO, _ZERO - score, is_negative, row_id + _ZERO
        ),
        None,
    )


def _hash_anchor(key: bytes) -> int:
    return zlib.crc32(key[:8])


@dataclass
class _ActiveScoreWindow:
    positive_id: int
    positive_score: int
    least: int
    greatest: int
    taken: int = 0


def _generate_triplets(rule: MiningRule, keys: Iterable[bytes]) -> Iterator[tuple]:
    """Yield triplets from the sorted keys, keeping only the current anchor's windows in memory."""
    for unsigned_anchor_id, pairs in groupby(
        map(struct.Struct(_KEY).unpack, keys), itemgetter(0)
    ):
        windows: list[_ActiveScoreWindow] = []
        for _, inverted_score, is_negative, unsigned_id in pairs:
            score = _ZERO - inverted_score
            row_id = unsigned_id - _ZERO
            if not is_negative:
                windows.append(_ActiveScoreWindow(row_id, score, *rule.window(score)))
                continue
            for window in windows:
                if (
                    window.taken < rule.negatives
                    and window.least <= score <= window.greatest
                ):
                    window.taken += 1
                    scores = window.positive_score, score
                    yield unsigned_anchor_id - _ZERO, window.positive_id, window.taken, row_id, *scores
