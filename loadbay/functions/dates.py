"""Parsing and formatting of dates stored as strings.

A *US date* is month/day/year, optionally followed by a space and arbitrary text. A *normalized
date* is ``YYYY-MM-DD HH:MM:SS``. Any other non-null, non-empty string is an *invalid date*. No
function here converts through a zoned timestamp, so the session time zone has no effect.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    replace,
    substring,
    substring_index,
    when,
)

from loadbay.functions.text import is_non_empty, is_full_match

_YEAR = "(?!0000)[0-9]{4}"
_US_DATE = rf"\A(?:0?[1-9]|1[0-2])/(?:0?[1-9]|[12][0-9]|3[01])/{_YEAR}(?: |\z)"
_ISO_DATE = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_us_date(text: Column) -> Column:
    """Parse a US date, or return null. Out-of-range days never roll over into the next month."""
    month_and_day = substring_index(text, "/", 2)
    year = substring(text, length(month_and_day) + 2, 4)
    year_month_day = concat_ws("-", year, replace(month_and_day, lit("/"), lit("-")))
    return when(text.rlike(_US_DATE), year_month_day.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a day/month/year date, with the same rules as ``parse_us_date``."""
    return parse_us_date(regexp_replace(text, r"\A([0-9]+)/([0-9]+)/", "$2/$1/"))


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, or return null."""
    return when(is_full_match(text, _ISO_DATE), text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Parse a US date or a normalized date, or return null."""
    iso_date = when(
        is_full_match(text, f"{_ISO_DATE} {_TIME}"), text.substr(1, 10).try_cast("date")
    )
    return coalesce(parse_us_date(text), iso_date)


def is_invalid_date(text: Column) -> Column:
    return is_non_empty(text) & parse_date(text).isNull()


def format_timestamp_text(date: Column) -> Column:
    """Format a date as ``YYYY-MM-DD 00:00:00``."""
    return concat(date.cast("string"), lit(" 00:00:00"))


def format_us_date(date: Column) -> Column:
    iso = date.cast("string")
    return concat(
        iso.substr(-5, 2), lit("/"), iso.substr(-2, 2), lit("/"), iso.substr(1, 4)
    )


def format_month(date: Column) -> Column:
    return substring_index(date.cast("string"), "-", 2)


def normalize_date(text: Column) -> Column:
    """Convert a US date to a normalized date, leaving other values unchanged. Idempotent."""
    return coalesce(format_timestamp_text(parse_us_date(text)), text)
