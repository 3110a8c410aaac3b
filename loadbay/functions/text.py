"""String helpers that, unlike Spark's built-ins, leave non-ASCII characters unchanged."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def is_non_empty(text: Column) -> Column:
    """Check that the text is neither null nor empty. Spaces count as content."""
    return text.isNotNull() & (text != "")


def normalize_text(text: Column) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the entire text matches. Avoids ``$``, which would accept a trailing newline."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")
