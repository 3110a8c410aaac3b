"""Bottom-k document sketches: the k smallest shingle hashes, a uniform sample of the shingle set.

A sketch is a sorted array of non-negative longs. A sketch with fewer than k entries holds the full
set, so estimates for short texts are exact; otherwise the standard error is at most 1 / sqrt(k).
See Broder, "On the resemblance and containment of documents".
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from loadbay.llm.documents import bind_once
from loadbay.llm.shingles import iter_utf8_bytes, shingle_hashes

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds, merges and compares sketches. Sketches are compatible only if their settings match.

    A null or empty text yields an empty sketch, a text with fewer than ``shingle_words`` words is
    one shingle, and duplicate shingles count once. Two empty sketches have a similarity of 1, and
    an empty sketch is fully contained in any other. A null sketch yields a null estimate.
    """

    k: int = 128
    shingle_words: int = 5

    def sketch(self, text: Column | str) -> Column:
        return self.sketches(text)[0]

    def sketches(self, *texts: Column | str) -> Column:
        """Return an array with one sketch per text. Texts repeated in the next row are cached."""
        k = self.k
        shingle_words = self.shingle_words
        texts_per_row = len(texts)

        @arrow_udf("array<array<long>>")
        def compute_sketches(batch: pa.Array) -> pa.Array:
            cached_sketch = lru_cache(2 * texts_per_row)(
                lambda text: _smallest_k_distinct(
                    shingle_hashes(text, shingle_words), k
                )
            )
            flat_sketches = pa.array(
                list(map(cached_sketch, iter_utf8_bytes(batch.flatten()))),
                pa.list_(pa.int64()),
            )
            return pa.ListArray.from_arrays(
                range(0, len(flat_sketches) + 1, texts_per_row), flat_sketches
            )

        return compute_sketches(array(*texts))

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add the ``sketch`` of each row's ``text`` and its estimated ``n_shingles``.

        Existing columns with these names are overwritten. Rows are processed independently, and
        empty input yields empty output.
        """
        sketched = docs.withColumn("sketch", self.sketch("text"))
        return sketched.withColumn("n_shingles", self.distinct_shingles(col("sketch")))

    def merge(self, a: Column, b: Column) -> Column:
        """Return the sketch of the union of two shingle sets.

        Merging chunks of a text that overlap by ``shingle_words - 1`` words yields the sketch of
        the full text.
        """
        return F.slice(sort_array(array_union(a, b)), 1, self.k)

    def merge_by(self, df: DataFrame, *keys: str) -> DataFrame:
        """Merge rows into one ``sketch`` per group, such as a book's pages or a site's documents.

        Each task keeps only the k smallest hashes per group before shuffling by the grouping keys.
        """
        hashes = df.select(*keys, explode_outer("sketch").alias("sketch")).distinct()
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(asc_nulls_last("sketch"))
        )
        ranked = hashes.select(
            struct(*keys).alias("keys"), "sketch", rank.alias("place")
        )
        grouped = ranked.where(col("place") <= self.k).groupBy("keys")
        return grouped.agg(sort_array(collect_list("sketch")).alias("sketch")).select(
            "keys.*", "sketch"
        )

    def resemblance(self, a: Column, b: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from the sketch of their union."""

        def estimate_jaccard(union: Column) -> Column:
            return _size_ratio(array_intersect(union, array_intersect(a, b)), union)

        return bind_once(self.merge(a, b), estimate_jaccard)

    def containment(self, a: Column, b: Column) -> Column:
        """Estimate the fraction of the shingles in ``a`` that also occur in ``b``.

        Only hashes within the range retained by ``b`` can be compared, so the estimate is coarse if
        ``b`` is much larger, and null if ``a`` has no hash in that range.
        """
        hash_threshold = coalesce(get(b, self.k - 1), lit(_MAX_HASH))
        n_comparable = size(F.filter(a, lambda value: value <= hash_threshold))
        estimate = try_divide(size(array_intersect(a, b)), n_comparable)
        return when((size(a) == 0) & b.isNotNull(), 1.0).otherwise(estimate)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Return the sketch size or, if full, an unbiased cardinality estimate from its max hash."""
        normalized_kth_hash = get(sketch, self.k - 1) / float(_MAX_HASH)
        return coalesce(try_divide(lit(self.k - 1), normalized_kth_hash), size(sketch))

    def as_text(self, sketch: Column) -> Column:
        """Serialize a sketch as a settings prefix followed by 16 hex digits per hash.

        Two strings are equal if and only if their sketches are equal.
        """
        hex_hashes = transform(sketch, lambda value: lpad(F.hex(value), 16, "0"))
        settings_prefix = lit(f"k{self.k}w{self.shingle_words}:")
        return concat(settings_prefix, lower(array_join(hex_hashes, "")))


def _smallest_k_distinct(hashes: np.ndarray, k: int) -> np.ndarray:
    sorted_hashes = np.sort((hashes >> 1).view(np.int64))
    return sorted_hashes[np.flatnonzero(np.diff(sorted_hashes, prepend=-1))[:k]]


def _size_ratio(subset: Column, superset: Column) -> Column:
    return when(size(superset) == 0, 1.0).otherwise(size(subset) / size(superset))
