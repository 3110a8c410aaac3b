"""Shared helpers for document operators: word splitting, row keys, and joining results back.

Results are computed on narrow tables of hashes and counts. Document text is shuffled only once,
when the results are joined back. Results grow with the corpus, so they are never broadcast.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from loadbay.operators.joins import has_hot_key, hint_hash_join_if_small, join_salted
from loadbay.operators.rows import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_COLUMNS = ["_id", "_content"]

_COPIES_PER_TASK = 100_000


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    If referenced directly in a lambda, it would be re-evaluated for every array element.
    """
    return transform(array(value), func)[0]


def null_safe_group_key(col_name: str) -> Column:
    """Hash a column such as source or site into a key under which nulls form a regular group."""
    return xxhash64(col(col_name).cast("string"))


def row_key_columns(*content_cols: str) -> list[Column]:
    """Build the ``KEY_COLUMNS``: hashes of the id and of the columns that a result depends on.

    The keys are never null and distinguish rows with duplicate or null ids. Exact duplicate rows
    share a key, and therefore a result.
    """
    delimited = [part for name in content_cols for part in (col(name), lit(0))]
    return [
        xxhash64("doc_id").alias(KEY_COLUMNS[0]),
        xxhash64(*delimited).alias(KEY_COLUMNS[1]),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, using ``explode`` so that filters do not recompute them."""
    temp_name = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_name, explode(array(struct_col)))
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)


def explode_copies(counts_df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row of a materialized table ``count_col`` times, with a 1-based ``copy`` index.

    Large counts are split across tasks.
    """
    small_df = counts_df.where(col(count_col) <= _COPIES_PER_TASK).withColumn(
        "copy", lit(1).cast("long")
    )
    chunk_start = explode(sequence(lit(1), count_col, lit(_COPIES_PER_TASK)))
    large_df = counts_df.where(col(count_col) > _COPIES_PER_TASK).withColumn(
        "copy", chunk_start
    )
    chunks_df = small_df.union(
        large_df.repartition(get_shuffle_partitions(counts_df), "copy")
    )
    chunk_end = least(col("copy") + _COPIES_PER_TASK - 1, count_col)
    return chunks_df.withColumn("copy", explode(sequence("copy", chunk_end)))


def count_copies(docs_df: DataFrame, key_cols: list[Column]) -> DataFrame | None:
    """Count the rows per key, for the salted join in ``attach``.

    Returns None without reading any text if no ``doc_id`` is a hot key.
    """
    if not has_hot_key(docs_df.groupBy("doc_id").count()):
        return None
    return docs_df.select(*key_cols).groupBy(*KEY_COLUMNS).count()


def attach(
    docs_df: DataFrame,
    key_cols: list[Column],
    results_df: DataFrame,
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Left join the documents to a materialized table that is unique on ``KEY_COLUMNS``.

    If ``counts_df`` gives the ``count`` of each key, the join is salted to spread heavily
    duplicated rows across tasks.
    """
    join_keys = [unique_column_name(docs_df, name) for name in KEY_COLUMNS]
    result_cols = [name for name in results_df.columns if name not in KEY_COLUMNS]
    keyed_df = docs_df.withColumns(dict(zip(join_keys, key_cols))).drop(*result_cols)
    if counts_df is None:
        lookup_df = hint_hash_join_if_small(results_df).withColumnsRenamed(
            dict(zip(KEY_COLUMNS, join_keys))
        )
        return keyed_df.join(lookup_df, join_keys, "left").drop(*join_keys)
    nested_df = keyed_df.select(*join_keys, struct("*")).toDF(*KEY_COLUMNS, "_row")
    return (
        join_salted(nested_df, results_df, KEY_COLUMNS, "left", counts_df)
        .select("_row.*", *result_cols)
        .drop(*join_keys)
    )
