"""Spark expressions for parsing, validating and formatting the CSV dialect of delivered files.

A field is either quoted, with embedded quotes doubled, or unquoted. An unquoted empty field and an
unquoted ``\\N`` are null, ``""`` is the empty string, and nothing is trimmed. Spark's CSV parser is
too permissive for validation: it accepts malformed quoting, rounds excess decimal places and reads
``"\\N"`` as null.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loadbay.functions.text import is_full_match, normalize_text

NULL_MARKER = "\\N"
BYTE_ORDER_MARK = "\ufeff"
# Delimiters that senders are known to use, with the most common first.
DELIMITERS = {"comma": ",", "semicolon": ";", "bar": "|", "tab": "\t"}

# Possessive quantifiers prevent backtracking and stack overflows on long fields.
UNCLOSED_FIELD = '"[^"]*+(?:""[^"]*+)*+'
QUOTED_FIELD = f'{UNCLOSED_FIELD}"'
FIELD = rf'(?:(?!")[^,\r\n]*+|{QUOTED_FIELD})'
RECORD = f"{FIELD}(?:,{FIELD})*+"

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}(?:[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?)?"
)
_VALUE_PATTERNS = {
    IntegralType: "-?[0-9]++",
    FractionalType: r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN|-?Infinity",
    BooleanType: "(?i:true|false|t|f|1|0)",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _TIMESTAMP_PATTERN,
    TimestampType: f"{_TIMESTAMP_PATTERN}(?:Z|[-+][0-9]{{2}}:[0-9]{{2}})?",
}


def split_record(
    text: Column, pattern: str | None = None, separator: str = ","
) -> Column:
    """Split a record into raw (still quoted) fields; null unless valid UTF-8 matching ``pattern``.

    The default pattern matches any well-formed record delimited by ``separator``.
    """
    escaped_separator = re.escape(separator)
    field_pattern, record_pattern = (
        regex.replace(",", escaped_separator) for regex in (FIELD, RECORD)
    )
    prefixed_text = concat(lit(separator), text)
    quote_aware_fields = regexp_extract_all(
        prefixed_text, lit(f"{escaped_separator}({field_pattern})")
    )
    fields = when(text.contains('"'), quote_aware_fields).otherwise(
        split(text, escaped_separator)
    )
    return when(matches_utf8_pattern(text, pattern or record_pattern), fields)


def matches_utf8_pattern(text: Column, pattern: str) -> Column:
    """Check that the text is valid UTF-8 and fully matches the pattern."""
    return is_full_match(text, pattern) & is_valid_utf8(text)


def build_record_pattern(
    schema: StructType, null_marker: str | None = NULL_MARKER
) -> str:
    """Build a regex for records in which every field is null or formatted as its column's type."""
    null_pattern = f"{re.escape(null_marker)}|" if null_marker else ""

    def build_field_pattern(data_type: DataType) -> str:
        if isinstance(data_type, StringType):
            return FIELD
        value_pattern = _get_value_pattern(data_type)
        return f'(?:{value_pattern}|"(?:{value_pattern})"|{null_pattern})'

    return ",".join(build_field_pattern(field.dataType) for field in schema)


def decode_field(field: Column, null_marker: str | None = NULL_MARKER) -> Column:
    """Decode a raw field from ``split_record`` into its string value or null."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_null = field.isin("", null_marker or "")
    return when(field.startswith('"'), unquoted).when(~is_null, field)


def try_cast_exact(value: Column, data_type: DataType) -> Column:
    """Cast the value to ``data_type``; null if it does not fit without rounding or trimming."""
    if isinstance(data_type, StringType):
        return value
    return when(
        is_full_match(value, _get_value_pattern(data_type)), value.try_cast(data_type)
    )


def _get_value_pattern(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        integer_digits = max(data_type.precision - data_type.scale, 1)
        fraction_pattern = (
            rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return f"-?[0-9]{{1,{integer_digits}}}{fraction_pattern}"
    for type_class, pattern in _VALUE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return pattern
    raise TypeError(f"CSV files cannot hold {data_type.simpleString()} values")


def parse_header_names(text: Column, separator: str = ",") -> Column:
    """Parse a header record into normalized column names; null if its quoting is malformed."""
    fields = split_record(
        regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", ""), separator=separator
    )
    return transform(
        fields, lambda field: coalesce(normalize_text(decode_field(field)), lit(""))
    )


def strip_quoted_text(text: Column) -> Column:
    """Remove quoted sections from a record. An unclosed quote extends to the end of the record."""
    return regexp_replace(text, '"[^"]*+"?', "")


def count_char(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def format_field(text: Column) -> Column:
    """Encode a value as a CSV field, quoting it if ambiguous. The inverse of ``decode_field``."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    needs_quotes = text.isin("", NULL_MARKER) | text.rlike(r'[",\r\n]')
    return when(needs_quotes, quoted).otherwise(coalesce(text, lit("")))


def format_header(column_names: list[str]) -> str:
    """Format column names as a header record, without a line terminator."""

    def quote_if_needed(name: str) -> str:
        return (
            '"' + name.replace('"', '""') + '"' if set(name) & set('",\r\n') else name
        )

    return ",".join(map(quote_if_needed, column_names))
