"""Helpers for hashing document lines and removing selected lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    max_by,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from loadbay.llm.documents import (
    KEY_COLUMNS,
    attach,
    count_copies,
    null_safe_group_key,
    bind_once,
    row_key_columns,
    unique_column_name,
    with_struct_fields,
)
from loadbay.operators.joins import join_lookup_with_counts
from loadbay.scratch import materialize

_IRREGULAR_WHITESPACE = r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]"


def explode_hashed_lines(docs: DataFrame, site: str) -> DataFrame:
    """Explode documents into a materialized DataFrame with one row per non-blank line.

    The columns are ``KEY_COLUMNS``, ``site``, ``position``, ``line`` and ``n_words``, where
    ``site`` and ``line`` are hashes. Text is split on line feeds and normalized before hashing:
    it is lowercased, every number is replaced with 0, and whitespace is trimmed and collapsed.
    """
    normalized = regexp_replace(lower("text"), "[0-9]+", "0")
    lines = split(regexp_replace(normalized, _IRREGULAR_WHITESPACE, " "), "\n")
    keyed = docs.select(
        *row_key_columns(site, "text"),
        null_safe_group_key(site).alias("site"),
        lines.alias("lines"),
    )
    line_structs = transform(
        transform("lines", lambda line: trim(line)), _build_line_struct
    )
    return materialize(
        keyed.select(*KEY_COLUMNS, "site", inline(line_structs)).where("n_words > 0")
    )


def _build_line_struct(line: Column, position: Column) -> Column:
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return struct(
        position.alias("position"),
        xxhash64(line).alias("line"),
        when(line == "", 0).otherwise(n_spaces + 1).alias("n_words"),
    )


def drop_duplicate_documents(lines: DataFrame, frequent_lines: DataFrame) -> DataFrame:
    """Filter the output of ``explode_hashed_lines`` to one document per group of duplicates.

    ``frequent_lines`` is the subset of ``lines`` whose line is frequent. Documents with most of
    their words in such lines are treated as exact or near duplicates of each other if they have
    the same longest frequent line.
    """
    totals = lines.groupBy(*KEY_COLUMNS).agg(
        F.sum("n_words").alias("words"), count("*").alias("rows")
    )
    longest_line = max_by("line", struct("n_words", "line")).alias("longest")
    shared_totals = frequent_lines.groupBy(*KEY_COLUMNS).agg(
        F.sum("n_words").alias("shared_words"), longest_line
    )
    duplicates = materialize(
        shared_totals.join(totals, KEY_COLUMNS).where("2 * shared_words > words")
    )
    canonical_keys = (
        duplicates.groupBy("longest")
        .agg(F.min(struct(*KEY_COLUMNS)).alias("first"))
        .select("first.*")
    )
    docs_to_drop = materialize(
        duplicates.join(canonical_keys, KEY_COLUMNS, "anti").select(
            *KEY_COLUMNS, "rows"
        )
    )
    return join_lookup_with_counts(lines, docs_to_drop, KEY_COLUMNS, "rows", "anti")


def remove_lines(
    docs: DataFrame,
    site: str,
    lines_to_remove: DataFrame,
    metrics: Column | None = None,
) -> DataFrame:
    """Remove the given ``explode_hashed_lines`` rows from ``text``, leaving other lines unchanged.

    Adds the fields of the ``metrics`` struct, evaluated before removal, followed by
    ``n_removed_lines`` and ``n_removed_words``.
    """
    positions_column = unique_column_name(docs, "_positions")
    removed_lines = collect_set(struct("position", "n_words")).alias("found")
    removals = (
        lines_to_remove.groupBy(*KEY_COLUMNS)
        .agg(removed_lines)
        .select(
            *KEY_COLUMNS,
            col("found.position").alias(positions_column),
            size("found").cast("long").alias("n_removed_lines"),
            expr(
                "aggregate(found.n_words, 0L, (total, n) -> total + n) AS n_removed_words"
            ),
        )
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(lines) - 1), positions_column
        )
        return array_join(
            transform(remaining_positions, lambda position: get(lines, position)), "\n"
        )

    cleaned_text = when(
        isnotnull(positions_column),
        bind_once(split("text", "\n"), join_remaining_lines),
    )
    counts = {
        name: coalesce(name, lit(0)) for name in ("n_removed_lines", "n_removed_words")
    }
    key = row_key_columns(site, "text")
    with_metrics = docs if metrics is None else with_struct_fields(docs, metrics)
    joined = attach(with_metrics, key, materialize(removals), count_copies(docs, key))
    return joined.withColumns({"text": coalesce(cleaned_text, "text"), **counts}).drop(
        positions_column
    )
