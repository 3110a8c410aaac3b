"""Repair rejected records that have an unambiguous fix.

Rules never impute values: placeholders such as ``n/a``, two-digit years and records with missing
fields stay rejected. A repaired record must pass the standard validation before it is loaded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_position,
    array_union,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    forall,
    format_string,
    get,
    greatest,
    isnull,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, NumericType

from loadbay.functions import csv_fields, dates
from loadbay.functions.text import is_full_match, normalize_text
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import Feed, validate_data_records, get_well_formed_rows
from loadbay.operators.rows import evaluate_once, is_string_field, quoted
from loadbay.plans.loading.salvage import RECORD_KEY
from loadbay.scratch import materialize
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.landing import Landing

# A single day-first-only date among many ambiguous dates is more likely to be a typo.
_MAX_DATES_PER_EVIDENCE = 10

# Each rule is (repair name, applicable column type, regex pattern, replacement).
_NUMERIC_REPAIR_RULES = (
    ("outer_spaces", NumericType, r"\A +| +\z", ""),
    ("currency_sign", FractionalType, r"\A(-?)[$€£] ?| ?[$€£]\z", "$1"),
    (
        "thousands_separator",
        FractionalType,
        r"(?<=[0-9]),(?=[0-9]{3}(?:,[0-9]{3})*\.)",
        "",
    ),
    ("decimal_comma", FractionalType, r"\A(-?[0-9]+),([0-9]{1,2})\z", "$1.$2"),
    ("letter_o_for_zero", NumericType, r"(?<=[0-9])O(?=[0-9O.]*\z)", "0"),
    ("zero_fraction", IntegralType, r"\A(-?[0-9]+)\.0+\z", "$1"),
)


def load_repaired_records(
    landing: Landing, feed: Feed, warehouse: Warehouse, target: str, log_table: str
) -> None:
    """Append repairable rejected records to ``target``, and log all rejected ones to ``log_table``.

    The log has the original ``reason`` and ``record_text``, and the ``outcome``: ``repaired``
    (with ``repairs`` and ``repaired_text``), ``repeated_header`` or ``left``.
    """
    with warehouse.transaction() as transaction:
        invalid_df = validate_data_records(landing.records(), feed).where(
            "fault IS NOT NULL"
        )
        rejected_df = materialize(
            invalid_df.selectExpr(*RECORD_KEY, "fault AS reason", "record_text")
        )
        headers = landing.unmatched_records().where(feed.is_header())
        repaired_df = repair_records(
            rejected_df, headers, _get_accepted_dates(landing, rejected_df, feed), feed
        )
        repaired_df = repaired_df.withColumnRenamed("record_text", "original")
        revalidated_df = validate_data_records(
            repaired_df.withColumnRenamed("repaired_text", "record_text"), feed
        )
        is_valid = isnull("fault") & col("readable")
        outcome = when(col("is_header"), "repeated_header").when(is_valid, "repaired")
        revalidated_df = materialize(
            revalidated_df.withColumn("outcome", outcome.otherwise("left"))
        )

        is_repaired = col("outcome") == "repaired"
        transaction.append(
            target,
            revalidated_df.where(is_repaired).select(
                *RECORD_KEY, *map(quoted, feed.columns)
            ),
        )
        log_entries = revalidated_df.select(
            *RECORD_KEY,
            "reason",
            "outcome",
            when(is_repaired, array_join("repairs", ",")).alias("repairs"),
            col("original").alias("record_text"),
            when(is_repaired, col("record_text")).alias("repaired_text"),
        )
        transaction.append(log_table, log_entries)


def _get_accepted_dates(
    landing: Landing, rejected_df: DataFrame, feed: Feed
) -> DataFrame | None:
    """Return (``file_name``, ``date``) for accepted records in files that have rejected records."""
    if not feed.date_column:
        return None
    files = landing.csv_files().join(
        rejected_df.select("file_name").distinct(), "file_name", "semi"
    )
    rows = get_well_formed_rows(landing.records(files), feed.without_dates())
    raw_dates = rows.select("file_name", col(quoted(feed.date_column)).alias("date"))
    return raw_dates.where(dates.parse_us_date(col("date")).isNotNull())


def repair_records(
    rejected_df: DataFrame,
    headers: DataFrame,
    accepted_dates: DataFrame | None,
    feed: Feed,
) -> DataFrame:
    """Add ``repaired_text``, the ``repairs`` applied, and the ``readable`` and ``is_header`` flags."""
    layouts = _split_leniently(headers, feed).select(
        "file_name", _standardize_header_names(col("cells")).alias("header")
    )
    rows = _split_leniently(
        join_lookup(rejected_df, layouts, ["file_name"], "left"), feed
    )
    rows = _align_cells_to_columns(rows, feed)
    for repair_name, data_type, pattern, replacement in _NUMERIC_REPAIR_RULES:
        indexes = [
            i
            for i, field in enumerate(feed.schema)
            if isinstance(field.dataType, data_type)
        ]
        rows = _transform_cells(
            rows, repair_name, indexes, _make_regex_replacer(pattern, replacement)
        )
    non_string_indexes = [
        i for i, field in enumerate(feed.schema) if not is_string_field(field)
    ]
    rows = _transform_cells(
        rows, "blank_to_null", non_string_indexes, _make_regex_nullifier(" *")
    )
    if feed.date_column:
        rows = _repair_dates(rows, accepted_dates, feed.columns.index(feed.date_column))
    text = array_join(transform("cells", csv_fields.format_field), ",")
    # An empty string does not count as a record, so it would be dropped from the log.
    text = coalesce(nullif(text, lit("")), lit(csv_fields.NULL_MARKER))
    output_columns = [*rejected_df.columns, "repairs", "readable", "is_header"]
    return evaluate_once(rows, "repaired_text", text).select(
        *output_columns, "repaired_text"
    )


def _split_leniently(records: DataFrame, feed: Feed) -> DataFrame:
    """Split each record into ``cells`` on its most frequent delimiter, tolerating bad quoting."""
    raw_text = col("record_text")
    text = regexp_replace(raw_text, rf"\A{csv_fields.BYTE_ORDER_MARK}", "")
    unquoted_text = csv_fields.strip_quoted_text(raw_text)
    candidates = [
        struct(
            csv_fields.count_char(unquoted_text, delimiter),
            lit(-rank),
            lit(delimiter).alias("mark"),
        )
        for rank, delimiter in enumerate(csv_fields.DELIMITERS.values())
    ]
    delimiter = col("delimiter")
    quoted_pattern = csv_fields.QUOTED_FIELD
    pattern = rf"[%1$s]({quoted_pattern}(?=[%1$s]|\z)|{csv_fields.UNCLOSED_FIELD}\z|[^%1$s]*+)"
    tokens = regexp_extract_all(
        concat(delimiter, text), format_string(pattern, delimiter)
    )

    def has_broken_quoting(token: Column) -> Column:
        return token.startswith('"') & ~is_full_match(token, quoted_pattern)

    def decode_token(token: Column) -> Column:
        closed_token = when(
            is_full_match(token, csv_fields.UNCLOSED_FIELD), concat(token, lit('"'))
        )
        is_literal = has_broken_quoting(token) & closed_token.isNull()
        value = csv_fields.decode_field(coalesce(closed_token, token), feed.null_marker)
        return when(is_literal, token).otherwise(value)

    repairs = array(
        when(raw_text.startswith(csv_fields.BYTE_ORDER_MARK), "byte_order_mark"),
        when(delimiter != ",", "delimiter"),
        when(exists("tokens", has_broken_quoting), "quotes"),
    )
    return (
        records.withColumn("delimiter", greatest(*candidates)["mark"])
        .withColumn("tokens", tokens)
        .withColumns(
            {
                "cells": transform("tokens", decode_token),
                "repairs": array_compact(repairs),
            }
        )
    )


def _standardize_header_names(cells: Column) -> Column:
    return transform(cells, lambda cell: coalesce(normalize_text(cell), lit("")))


def _align_cells_to_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    """Fix extra delimiters, then reorder cells to the feed schema, by name if there is a header.

    A record is ``readable`` if its cell count then matches its header, and the header is a superset
    or a subset of the feed's columns. Otherwise a column may have been renamed.
    """
    column_names = lit([name.lower() for name in feed.columns])
    header = coalesce("header", column_names)
    cells = col("cells")
    rows = rows.withColumns(
        {
            "is_header": (_standardize_header_names(cells) == header)
            | (_standardize_header_names(cells) == column_names),
            "width": size(header),
            "offsets": transform(
                column_names,
                lambda name: (array_position(header, name) - 1).cast("int"),
            ),
            "familiar": (size(array_except(column_names, header)) == 0)
            | (size(array_except(header, column_names)) == 0),
        }
    )
    width = col("width")
    has_extra_cells = size(cells) > width
    extra_cells = F.slice(cells, width + 1, size(cells))

    for index, field in enumerate(feed.schema):
        if isinstance(field.dataType, FractionalType):
            offset = get("offsets", index)
            number = concat(get(cells, offset), lit(","), get(cells, offset + 1))
            is_split_number = has_extra_cells & is_full_match(
                number, r"-?[$€£]?[0-9]{1,3},[0-9]{3}\.[0-9]+"
            )
            merged_cells = concat(
                F.slice(cells, 1, offset),
                array(number),
                F.slice(cells, offset + 3, size(cells)),
            )
            rows = _apply(
                rows, "thousands_separator", when(is_split_number, merged_cells)
            )

    has_trailing_delimiter = has_extra_cells & forall(extra_cells, isnull)
    rows = _apply(
        rows,
        "trailing_delimiter",
        when(has_trailing_delimiter, F.slice(cells, 1, width)),
    )
    is_split_text = has_extra_cells & (
        get("offsets", len(feed.columns) - 1) == width - 1
    )
    is_split_text &= forall(extra_cells, lambda cell: cell.startswith(" "))
    merged_text = array_join(F.slice(cells, width, size(cells)), ",")
    rejoined_cells = array_append(F.slice(cells, 1, width - 1), merged_text)
    rows = _apply(
        rows,
        "comma_in_text",
        when(is_split_text & (col("delimiter") == ","), rejoined_cells),
    )

    rows = rows.withColumn("readable", col("familiar") & (size(cells) == width))
    return _apply(
        rows, "column_order", transform("offsets", lambda offset: get(cells, offset))
    )


def _repair_dates(
    rows: DataFrame, accepted_dates: DataFrame, date_index: int
) -> DataFrame:
    """Repair dates. Swap day and month only if all of a file's dates, accepted or not, allow it."""

    def expand_iso_date(text: Column) -> Column:
        return coalesce(dates.format_timestamp_text(dates.parse_iso_date(text)), text)

    # Unlike an empty number, an empty date is a valid value.
    rows = _transform_cells(
        rows, "blank_to_null", [date_index], _make_regex_nullifier(" +")
    )
    rows = materialize(
        _transform_cells(rows, "date_without_time", [date_index], expand_iso_date)
    )
    rejected_dates = rows.where("readable").select(
        "file_name", get("cells", date_index).alias("date")
    )
    us_date = dates.parse_us_date(col("date"))
    day_first_date = dates.parse_day_first_date(col("date"))
    day_first_only_count = count_if(day_first_date.isNotNull() & us_date.isNull())
    meets_threshold = (day_first_only_count > 0) & (
        day_first_only_count * _MAX_DATES_PER_EVIDENCE >= count(day_first_date)
    )
    is_day_first = meets_threshold & ~bool_or(
        us_date.isNotNull() & day_first_date.isNull()
    )
    dates_by_file = rejected_dates.unionByName(accepted_dates).groupBy("file_name")
    day_first_files = materialize(
        dates_by_file.agg(is_day_first.alias("is_day_first")).where("is_day_first")
    )
    rows = join_lookup(rows, day_first_files, ["file_name"], "left")

    def swap_day_and_month(text: Column) -> Column:
        parsed_date = when(col("is_day_first"), dates.parse_day_first_date(text))
        return coalesce(dates.format_us_date(parsed_date), text)

    return _transform_cells(rows, "day_first_date", [date_index], swap_day_and_month)


def _make_regex_replacer(pattern: str, replacement: str):
    return lambda text: regexp_replace(text, pattern, replacement)


def _make_regex_nullifier(pattern: str):
    return lambda text: when(~is_full_match(text, pattern), text)


def _transform_cells(
    rows: DataFrame, repair_name: str, indexes: list[int], transform_fn
) -> DataFrame:
    new_cells = transform(
        "cells",
        lambda cell, index: when(index.isin(indexes), transform_fn(cell)).otherwise(
            cell
        ),
    )
    return _apply(rows, repair_name, new_cells)


def _apply(rows: DataFrame, repair_name: str, new_cells: Column) -> DataFrame:
    """Replace ``cells`` with ``new_cells`` where not null, and record the repair if they differ."""
    updated_repairs = when(
        col("edited") != col("cells"), array_union("repairs", lit([repair_name]))
    )
    updates = {
        "repairs": coalesce(updated_repairs, "repairs"),
        "cells": coalesce("edited", "cells"),
    }
    return rows.withColumn("edited", new_cells).withColumns(updates).drop("edited")
