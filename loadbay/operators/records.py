"""Parse raw CSV records into typed, validated rows.

Records are rows of (``file_name``, ``record_no``, ``record_text``). Each is validated independently
in generated JVM code, without a shuffle, so a bad record never affects other records and file sizes
do not matter.
"""

from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import StructType

from loadbay.functions import dates
from loadbay.functions.csv_fields import (
    FIELD,
    NULL_MARKER,
    RECORD,
    decode_field,
    matches_utf8_pattern,
    parse_header_names,
    build_record_pattern,
    split_record,
    try_cast_exact,
)
from loadbay.functions.keys import has_any_prefix
from loadbay.functions.text import is_non_empty, is_full_match
from loadbay.operators.rows import column, evaluate_once, is_string_field, quoted

BROKEN_QUOTING = "broken_quoting"
WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"
BAD_DATE = "bad_date"
FAULTS = (BROKEN_QUOTING, WRONG_WIDTH, BAD_VALUE, BAD_DATE)

_RESERVED_COLUMNS = {"file_name", "record_no", "record_text", "fault", "row_day"}


@dataclass(frozen=True)
class Feed:
    """Schema and CSV format options for the files of one feed.

    ``header`` is either a flag for all files or the path prefixes of the files that have a header.
    ``date_column`` optionally names a string column whose dates are validated and normalized.
    """

    schema: StructType
    date_column: str | None = None
    header: bool | tuple[str, ...] = False
    null_marker: str | None = NULL_MARKER

    def __post_init__(self) -> None:
        reserved = _RESERVED_COLUMNS & {name.lower() for name in self.columns}
        if reserved:
            raise ValueError(f"reserved column names: {', '.join(sorted(reserved))}")
        string_cols = [field.name for field in self.schema if is_string_field(field)]
        if self.date_column is not None and self.date_column not in string_cols:
            raise ValueError(
                f"the date column {self.date_column} is not one of the text columns"
            )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def without_dates(self) -> "Feed":
        """Return a copy of this feed with date validation and normalization disabled."""
        return replace(self, date_column=None)

    def has_header(self) -> Column:
        if isinstance(self.header, bool):
            return lit(self.header)
        return has_any_prefix(col("file_name"), self.header)

    def is_header(self) -> Column:
        return (col("record_no") == 1) & self.has_header()


def filter_data_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Drop headers and empty records."""
    return records.where(~feed.is_header() & (col("record_text") != ""))


def parse_file_headers(records: DataFrame, feed: Feed) -> DataFrame:
    """Return (``file_name``, ``names``) per file header; ``names`` is null if parsing fails."""
    headers = records.where(feed.is_header())
    parsed = evaluate_once(headers, "names", parse_header_names(col("record_text")))
    return parsed.select("file_name", "names")


def with_split_fields(records: DataFrame) -> DataFrame:
    """Add ``_fields``, the record's raw (still quoted) fields, or null if it cannot be split."""
    return evaluate_once(records, "_fields", split_record(col("record_text")))


def explode_column_values(records: DataFrame, feed: Feed) -> DataFrame:
    """Return (``file_name``, ``width``, ``position``, ``value``) per field of each data record."""
    split_df = with_split_fields(filter_data_records(records, feed)).withColumn(
        "width", size("_fields")
    )
    fields = split_df.select(
        "file_name", "width", posexplode("_fields").alias("offset", "field")
    )
    return fields.select(
        "file_name",
        "width",
        (col("offset") + 1).alias("position"),
        decode_field(col("field"), feed.null_marker).alias("value"),
    )


def explode_header_columns(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the header's ``column_name`` for each (``file_name``, ``width``, ``position``).

    These keys match the output of ``explode_column_values``. Single-field headers are skipped,
    since they indicate a comment line or a different delimiter.
    """
    headers = parse_file_headers(records, feed).withColumn("width", size("names"))
    return (
        headers.where(col("width") >= 2)
        .select(
            "file_name", "width", posexplode("names").alias("position", "column_name")
        )
        .withColumn("position", col("position") + 1)
    )


def validate_data_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse the data records into the feed's columns, mapped by position, and validate them.

    ``fault`` is the first of ``FAULTS`` that applies, or null. For valid records, the columns hold
    typed values with the date normalized, and ``row_day`` holds the parsed date.
    """
    return validate_records(filter_data_records(records, feed), feed)


def validate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Like ``validate_data_records``, but treat every row as a data record."""
    fields, text_cols, typed_cols, fault, normalized_cols = (
        _build_validation_expressions(feed)
    )
    df = evaluate_once(records, "_fields", fields)
    df = evaluate_once(
        df.select("*", *text_cols).select("*", *typed_cols), "fault", fault
    )
    return df.select(
        *map(quoted, records.columns), *normalized_cols, "row_day", "fault"
    )


def is_well_formed() -> Column:
    """Return a predicate for records that match the schema, even if their date is invalid."""
    return expr(f"fault IS NULL OR fault = '{BAD_DATE}'")


def get_well_formed_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Run ``validate_data_records`` and drop the malformed records."""
    return validate_data_records(records, feed).where(is_well_formed())


def with_error_column(invalid_records: DataFrame, feed: Feed) -> DataFrame:
    """Add ``column_name``: the first column with a bad value or date, or null for other errors."""
    return (
        with_split_fields(invalid_records)
        .withColumn("column_name", _first_invalid_column(feed))
        .drop("_fields")
    )


@cache
def _build_validation_expressions(
    feed: Feed,
) -> tuple[Column, list, list, Column, list]:
    """Build the parsing and validation expressions, cached per feed to save hundreds of JVM calls.

    A single regex accepts nearly all valid records. Only the records it rejects are checked again
    to classify the error.
    """
    record = col("record_text")
    fields = split_record(record, build_record_pattern(feed.schema, feed.null_marker))
    text_cols = []
    typed_cols = []
    normalized_cols = []
    out_of_range = lit(False)
    parsed_date = lit(None).cast("date")
    for index, field in enumerate(feed.schema):
        text_cols.append(
            decode_field(get("_fields", index), feed.null_marker).alias(
                f"_text_{index}"
            )
        )
        text = col(f"_text_{index}")
        value = column(field.name)
        typed_cols.append(text.try_cast(field.dataType).alias(field.name))
        if not is_string_field(field):
            out_of_range |= text.isNotNull() & value.isNull()
        if field.name == feed.date_column:
            parsed_date = dates.parse_date(text)
            reformatted = when(
                value.contains("/"), dates.format_timestamp_text(col("row_day"))
            )
            value = coalesce(reformatted, value).alias(field.name)
        normalized_cols.append(value)

    parse_error = (
        when(~matches_utf8_pattern(record, RECORD), BROKEN_QUOTING)
        .when(
            ~is_full_match(record, ",".join([FIELD] * len(feed.columns))), WRONG_WIDTH
        )
        .otherwise(BAD_VALUE)
    )
    fault = when(isnull("_fields"), parse_error).when(out_of_range, BAD_VALUE)
    if feed.date_column:
        fault = fault.when(
            is_non_empty(column(feed.date_column)) & isnull("row_day"), BAD_DATE
        )
    return (
        fields,
        text_cols,
        [*typed_cols, parsed_date.alias("row_day")],
        fault,
        normalized_cols,
    )


@cache
def _first_invalid_column(feed: Feed) -> Column:
    fault = col("fault")
    invalid_col = when(fault == BAD_DATE, feed.date_column).when(
        fault != BAD_VALUE, None
    )
    for index, field in enumerate(feed.schema):
        if not is_string_field(field):
            text = decode_field(get("_fields", index), feed.null_marker)
            cast_failed = (
                text.isNotNull() & try_cast_exact(text, field.dataType).isNull()
            )
            invalid_col = invalid_col.when(cast_failed, field.name)
    return invalid_col.cast("string")
