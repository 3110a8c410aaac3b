"""Format-preserving pseudonymization of personal identifiers.

Pseudonyms come from a keyed permutation, so equal values stay linkable across documents, distinct
values never collide, and neither a lookup table nor a shuffle is needed.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, size, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loadbay.llm.documents import unique_column_name
from loadbay.llm.feistel import step_symbols
from loadbay.llm.identifiers import (
    IDENTIFIER_FORMATS,
    IDENTIFIER_KINDS,
    IdentifierFormat,
    CipherFn,
)

# (start offset, end offset, identifier kind, replacement text)
Replacement = tuple[int, int, str, str]

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_MIN_KEY_BYTES = 16
# Every identifier contains a digit or an at sign, or is a long run of hex digits.
_IDENTIFIER_PREFILTER = r"""[0-9@]|["'][A-Fa-f]{32}"""


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Iterable[str] = IDENTIFIER_KINDS
) -> DataFrame:
    """Replace each valid identifier in ``text`` with a pseudonym of the same format.

    Supported kinds are card numbers (Luhn check), IBANs (mod 97), US social security numbers, phone
    numbers, IPv4 addresses, dates from 1900 to 2099, e-mail addresses and quoted hex secrets.
    Matches that fail validation are left unchanged. Anyone with ``key`` can ``restore`` the text.

    Returns each input row with ``n_identifiers`` and ``identifiers``: the ``kind``, ``start`` and
    ``end`` of each pseudonym, in code points of the new text. A null text stays null and has no
    identifiers. Rows are processed independently, so null ids and duplicate rows need no special
    handling, and empty input gives an empty result. Existing output columns are overwritten.
    """
    return _rewrite_identifiers(docs, key, list(kinds), steps=1)


def restore(
    docs: DataFrame, key: bytes, kinds: Iterable[str] = IDENTIFIER_KINDS
) -> DataFrame:
    """Reverse ``pseudonymize``, except that dates keep two-digit months and days.

    If the ``identifiers`` column is present, exactly those spans are restored. Otherwise the text
    is rescanned, which can give wrong results when a pseudonym and its adjacent text happen to
    pass validation together.
    """
    spans_dtype = DataType.fromDDL(_SPANS_SCHEMA).simpleString()
    known_spans = (
        col("identifiers") if ("identifiers", spans_dtype) in docs.dtypes else None
    )
    return _rewrite_identifiers(docs, key, list(kinds), steps=-1, places=known_spans)


def _rewrite_identifiers(
    docs: DataFrame,
    key: bytes,
    kinds: list[str],
    steps: int,
    places: Column | None = None,
) -> DataFrame:
    if (
        len(key) < _MIN_KEY_BYTES
        or not kinds
        or not set(kinds) <= set(IDENTIFIER_KINDS)
    ):
        raise ValueError(
            f"a key of at least {_MIN_KEY_BYTES} bytes and known kinds are needed"
        )
    formats = [fmt for fmt in IDENTIFIER_FORMATS if fmt.kind in kinds]
    ciphers = {kind: partial(step_symbols, key, kind, steps=steps) for kind in kinds}
    result_type = DataType.fromDDL(f"struct<text: string, spans: {_SPANS_SCHEMA}>")
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def rewrite(texts: pa.Array, known_spans: pa.Array) -> pa.Array:
        results = []
        for text, spans in zip(
            (text.as_py() or "" for text in texts), known_spans.to_pylist()
        ):
            find = (
                _find_replacements
                if spans is None
                else partial(_get_span_replacements, spans)
            )
            results.append(
                _apply_replacements(
                    text, sorted(find(text, formats, ciphers)) if text else []
                )
            )
        return pa.array(results, arrow_type)

    # Limit serialization: texts that fail the prefilter never leave the JVM, and the UDF returns
    # null instead of sending an unchanged text back.
    temp_col = unique_column_name(docs, "_rewritten")
    candidate_text = when(col("text").rlike(_IDENTIFIER_PREFILTER), col("text"))
    spans = col(temp_col)["spans"]
    output_columns = {
        "text": coalesce(col(temp_col)["text"], "text"),
        "n_identifiers": size(spans).cast("long"),
        "identifiers": spans,
    }
    rewritten = rewrite(candidate_text, lit(places).cast(_SPANS_SCHEMA))
    return (
        docs.withColumn(temp_col, rewritten).withColumns(output_columns).drop(temp_col)
    )


def _find_replacements(
    text: str, forms: list[IdentifierFormat], steppers: dict[str, CipherFn]
) -> Iterator[Replacement]:
    """Yield replacements per format, masking matches so they cannot hide adjacent identifiers."""
    for fmt in forms:
        while matches := list(_iter_valid_matches(text, fmt, steppers[fmt.kind])):
            yield from matches
            masks = [
                (start, end, kind, "\0" * (end - start))
                for start, end, kind, _ in matches
            ]
            text = _apply_replacements(text, masks)["text"]


def _iter_valid_matches(
    text: str, fmt: IdentifierFormat, cipher: CipherFn
) -> Iterator[Replacement]:
    """Yield a replacement for each match that passes validation.

    If the format can overrun, an invalid match is retried with shorter prefixes. When no candidate
    is valid, the search resumes one character after the start of the match.
    """
    position = 0
    while match := fmt.pattern.search(text, position):
        position = match.start() + 1
        candidates = [match[0]]
        if fmt.may_overrun:
            prefixes = [
                match[0][: sep.start()] for sep in re.finditer("[ -]", match[0])
            ]
            candidates += filter(fmt.pattern.fullmatch, reversed(prefixes))
        for candidate in candidates:
            if (pseudonym := fmt.permute(candidate, cipher)) is not None:
                position = match.start() + len(candidate)
                yield match.start(), position, fmt.kind, pseudonym
                break


def _get_span_replacements(
    spans: list[dict],
    text: str,
    forms: list[IdentifierFormat],
    steppers: dict[str, CipherFn],
) -> Iterator[Replacement]:
    permutations = {fmt.kind: fmt.permute for fmt in forms}
    for kind, start, end in (
        span.values() for span in spans if span["kind"] in permutations
    ):
        if (original := permutations[kind](text[start:end], steppers[kind])) is None:
            raise ValueError("a text has changed since its identifiers were replaced")
        yield start, end, kind, original


def _apply_replacements(text: str, replacements: list[Replacement]) -> dict:
    segments = []
    spans = []
    read_pos = 0
    write_pos = 0
    for start, end, kind, new_value in replacements:
        new_start = write_pos + start - read_pos
        segments += text[read_pos:start], new_value
        read_pos = end
        write_pos = new_start + len(new_value)
        spans.append({"kind": kind, "start": new_start, "end": write_pos})
    return {
        "text": "".join([*segments, text[read_pos:]]) if spans else None,
        "spans": spans,
    }
