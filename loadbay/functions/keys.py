"""Column expressions for object keys, which usually have the form ``zone/day/sender/name``."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import get, length, lit, size, split, substring_index, when

CSV_SUFFIX = ".csv"
MAX_LEDGER_NAME_LENGTH = 255


def is_csv(key: Column) -> Column:
    """Check for the exact ``.csv`` suffix; ``.CSV`` and ``.csv.gz`` do not match."""
    return key.endswith(CSV_SUFFIX)


def has_any_prefix(key: Column, prefixes: Iterable[str]) -> Column:
    """Match prefixes as plain strings, not directories: ``data`` also matches ``data2/a.csv``."""
    return reduce(operator.or_, map(key.startswith, prefixes), lit(False))


def is_valid_ledger_name(key: Column) -> Column:
    return key.isNotNull() & (length(key) <= MAX_LEDGER_NAME_LENGTH)


def extract_zone(key: Column) -> Column:
    return substring_index(key, "/", 1)


def extract_sender(key: Column) -> Column:
    """Return the third path segment, or null if the key has fewer than three slashes."""
    parts = split(key, "/", 4)
    return when(size(parts) == 4, get(parts, 2))
