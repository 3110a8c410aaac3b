"""Many-to-one joins that tolerate skewed join keys."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from loadbay.operators.rows import column, get_shuffle_partitions
from loadbay.scratch import materialize_with_metrics

_ROWS_PER_SALT = 1_000
# On-disk size. A task's hash table is several times larger and cannot spill to disk.
_MAX_HASH_JOIN_BYTES_PER_TASK = 16 * 2**20
# For longer IN lists, Parquet pushdown checks only the list's min and max against each page.
_VALUES_PER_LIST, _MAX_LISTS = 10, 20


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key; ``how`` is inner, left, semi or anti.

    The lookup is broadcast if it is within the session's broadcast threshold. If both sides exceed
    it, the keys of ``df`` are counted eagerly and the hot keys are salted. AQE skew handling is not
    enough here, because it skips any join whose lookup side is an aggregate.
    """
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), on, how)
    if can_broadcast(df):
        return df.join(lookup, on, how)
    return join_salted(df, lookup, on, how, df.groupBy(*on).count())


def join_lookup_with_counts(
    df: DataFrame, lookup: DataFrame, on: list[str], count_col: str, how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, for a materialized lookup with per-key row counts in ``count_col``.

    This avoids an extra scan of ``df``. The count column is dropped from the result.
    """
    if can_broadcast(lookup):
        return df.join(broadcast(lookup.drop(count_col)), on, how)
    counts = lookup.select(*on, col(count_col).alias("count"))
    return join_salted(df, lookup.drop(count_col), on, how, counts)


def build_pushdown_filter(keys: DataFrame, key_col: str) -> Column:
    """Build a pushdown predicate that matches every value of a string or numeric key column.

    Uses IN lists for a few distinct values and a min/max range otherwise. The predicate can match
    other values too, so a join must still follow.
    """
    key = column(key_col)
    max_values = _VALUES_PER_LIST * _MAX_LISTS
    values = sorted(
        value for (value,) in keys.select(key).dropna().distinct().take(max_values + 1)
    )
    if len(values) > max_values:
        return key.between(*keys.agg(F.min(key), F.max(key)).first())
    chunks = (
        values[start : start + _VALUES_PER_LIST]
        for start in range(0, len(values), _VALUES_PER_LIST)
    )
    return reduce(operator.or_, map(key.isin, chunks), lit(False))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold.

    For a materialized table, the estimate is its actual size.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def hint_hash_join_if_small(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if a materialized table of distinct keys is small enough per task.

    This avoids sorting the other side. Larger tables use a sort-merge join, which can spill.
    """
    fits_in_memory = _estimate_size_bytes(
        lookup
    ) <= _MAX_HASH_JOIN_BYTES_PER_TASK * get_shuffle_partitions(lookup)
    return lookup.hint("shuffle_hash" if fits_in_memory else "merge")


def has_hot_key(counts: DataFrame) -> bool:
    """Return whether any key's ``count`` is large enough for ``join_salted`` to salt it."""
    return (counts.agg(F.max("count")).first()[0] or 0) > _ROWS_PER_SALT


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def join_salted(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str, counts: DataFrame
) -> DataFrame:
    """Perform a shuffle join, salting the keys of ``df`` with the highest ``count``."""
    hot_keys, metrics = materialize_with_metrics(
        _find_hot_keys(counts, on), keys="count(*)"
    )
    if not metrics["keys"]:
        return df.join(lookup, on, how)
    num_salts = coalesce("_salts", lit(1))
    # The row hash spreads a key concentrated in one partition, and the partition id spreads exact
    # duplicates evenly. Both are deterministic across task retries.
    hashable_cols = [column(name) for name, dtype in df.dtypes if "map<" not in dtype]
    salt = pmod(F.hash(*hashable_cols).cast("long") + spark_partition_id(), num_salts)
    salted_df = (
        _with_salt_counts(df, hot_keys, on).withColumn("_salt", salt).drop("_salts")
    )
    replicated_lookup = _with_salt_counts(lookup, hot_keys, on).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup.drop("_salts"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(counts: DataFrame, on: list[str]) -> DataFrame:
    """Return the most frequent keys, at most one per shuffle partition, with their salt counts.

    Any other key has fewer rows than an average partition and needs no salting.
    """
    num_partitions = get_shuffle_partitions(counts)
    num_salts_sql = (
        f"int(least(ceil(count / {_ROWS_PER_SALT}), {num_partitions})) AS _salts"
    )
    top_keys = (
        counts.where(f"count > {_ROWS_PER_SALT}")
        .orderBy(desc("count"))
        .limit(num_partitions)
    )
    return top_keys.select(struct(*on).alias("_hot_key"), expr(num_salts_sql))


def _with_salt_counts(df: DataFrame, hot_keys: DataFrame, on: list[str]) -> DataFrame:
    """Add ``_salts``. Keys are compared as structs (null-safe), so a hot null key is salted too."""
    keyed_df = df.withColumn("_hot_key", struct(*on))
    return keyed_df.join(broadcast(hot_keys), "_hot_key", "left").drop("_hot_key")
