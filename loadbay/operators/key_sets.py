"""Semi and anti joins against a key set that avoid shuffling non-matching rows.

A key set too large to broadcast is summarized in a bounded-size Bloom filter. Most rows fail the
filter and are never shuffled. The remaining candidates are joined to the keys, so results are exact.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from loadbay.operators.joins import (
    can_broadcast,
    hint_hash_join_if_small,
    join_lookup,
    join_salted,
)
from loadbay.operators.rows import column
from loadbay.scratch import materialize, materialize_with_metrics

# The false positive rate is about 3%. It rises with the key count once _MAX_WORDS is reached.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_MAX_WORDS = 2**20


@dataclass(frozen=True)
class _Filter:
    """Bloom filter over materialized ``keys``: ``size`` words as (``_word``, ``_bits``) rows."""

    keys: DataFrame
    words: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame) -> "_Filter":
        keys, metrics = materialize_with_metrics(keys, keys="count(*)")
        num_words = min(metrics["keys"] // _KEYS_PER_WORD + 1, _MAX_WORDS)
        word, mask = _bloom_word_and_mask(keys.columns, num_words)
        words = keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
        return cls(hint_hash_join_if_small(keys), materialize(words), num_words)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        word, mask = _bloom_word_and_mask(self.keys.columns, self.size)
        joined = df.withColumn("_word", word).join(
            broadcast(self.words), "_word", "left"
        )
        might_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
        for name in self.keys.columns:
            might_match &= column(name).isNotNull()
        return tuple(
            joined.where(condition).drop("_word", "_bits")
            for condition in (might_match, ~might_match)
        )


class KeySet:
    """A set of distinct keys, matched to rows by column name. Null keys never match."""

    def __init__(self, keys: DataFrame):
        self._keys, self._on = keys, keys.columns

    def places_in(self, df: DataFrame, place: str) -> DataFrame:
        """Return the ``place`` column values of rows that match a key, possibly with duplicates."""
        if not self._is_worth_filtering(df):
            return join_lookup(df, self._keys, self._on, "semi").select(place)
        candidates, _ = self._filter.split(df.select(*map(column, self._on), place))
        return (
            candidates.distinct()
            .join(self._filter.keys, self._on, "semi")
            .select(place)
        )

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Return the rows that match none of the keys (an anti join)."""
        if not self._is_worth_filtering(df):
            return join_lookup(df, self._keys, self._on, "anti")
        candidates, unmatched = self._filter.split(df)
        counts = candidates.groupBy(*self._on).count()
        return unmatched.unionByName(
            join_salted(candidates, self._filter.keys, self._on, "anti", counts)
        )

    @cached_property
    def _filter(self) -> _Filter:
        return _Filter.of(self._keys)

    def _is_worth_filtering(self, df: DataFrame) -> bool:
        """Return whether the Bloom filter is safe to use and neither side can be broadcast.

        Equal values are only guaranteed equal hashes if they have the same type and no collation.
        """
        dtypes = dict(df.dtypes)
        hash_compatible = all(
            dtypes.get(name) == dtype and "collate" not in dtype
            for name, dtype in self._keys.dtypes
        )
        return (
            hash_compatible and not can_broadcast(self._keys) and not can_broadcast(df)
        )


def _bloom_word_and_mask(key_cols: list[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index (from the high hash bits) and bit mask (from the low hash bits)."""
    key_hash = xxhash64(*map(column, key_cols))
    mask = lit(0)
    for bit in range(_BITS_PER_KEY):
        position = shiftright(key_hash, 6 * bit).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words, mask
