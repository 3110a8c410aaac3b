"""Document quality rules based on text metrics and per-host boilerplate detection."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loadbay.llm.documents import (
    KEY_COLUMNS,
    WORD_PATTERN,
    bind_once,
    null_to_empty,
    words,
)
from loadbay.llm.lines import (
    explode_hashed_lines,
    remove_lines,
    drop_duplicate_documents,
)
from loadbay.operators.joins import join_lookup_with_counts, join_lookup
from loadbay.scratch import materialize

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than ``max_line_documents`` of a host's documents,
    or in more than ``max_line_percent`` of them and at least ``min_line_documents``.

    A document needs ``min_words`` before and after boilerplate is removed. At most
    ``max_repeat_percent`` of its words may be in repeated passages, and at most
    ``max_removed_percent`` in boilerplate.
    """

    max_line_documents: int = 10
    max_line_percent: int = 50
    min_line_documents: int = 4
    min_words: int = 20
    max_repeat_percent: int = 30
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    host: str = "source",
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove per-host boilerplate lines from ``text`` and flag the documents that pass ``rules``.

    Returns each input row with the fields of ``compute_text_metrics`` for the original text,
    ``n_removed_lines``, ``n_removed_words``, ``base_failed`` (too short or repetitive),
    ``depleted`` (too little text left after removal) and ``kept`` (neither flag is set).

    Null and empty texts have no words and fail. Null hosts are grouped as one host. A line counts
    once per document, however often it occurs there. Documents are identified by text rather than
    id, since ids may be duplicated or null. Exact duplicates therefore count as one document and
    do not turn each other's lines into boilerplate; they are left for deduplication to resolve.
    With ``copies_count_once``, the same applies to the near duplicates that
    ``drop_duplicate_documents`` detects. Existing output columns are overwritten, and empty input
    gives an empty result.
    """
    lines = explode_hashed_lines(docs, host)
    boilerplate = join_lookup_with_counts(
        lines, find_boilerplate_lines(lines, rules), ["site", "line"], "places"
    )
    if copies_count_once:
        boilerplate = materialize(boilerplate)
        recounted = find_boilerplate_lines(
            drop_duplicate_documents(lines, boilerplate), rules
        )
        boilerplate = join_lookup(boilerplate, recounted, ["site", "line"], "semi")
    cleaned = remove_lines(docs, host, boilerplate, compute_text_metrics("text"))

    n_words = col("n_words")
    n_removed = col("n_removed_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    exceeds_removal_limit = 100 * n_removed > rules.max_removed_percent * n_words
    depleted = (n_removed > 0) & (
        exceeds_removal_limit | (n_words - n_removed < rules.min_words)
    )
    return cleaned.withColumns(
        {
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def find_boilerplate_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the (``site``, ``line``) pairs that exceed a per-host boilerplate threshold.

    The result is materialized and includes each line's occurrence count as ``places``.
    """
    _, content_key = KEY_COLUMNS
    n_docs = count_distinct(content_key)
    host_stats = lines.groupBy("site").agg(
        n_docs.alias("host_documents"), F.count("*").alias("rows")
    )
    candidates = (
        lines.groupBy("site", "line")
        .agg(n_docs.alias("documents"), F.count("*").alias("places"))
        .where(
            col("documents")
            >= min(rules.min_line_documents, rules.max_line_documents + 1)
        )
    )
    exceeds_count = col("documents") > rules.max_line_documents
    exceeds_percent = 100 * col("documents") > rules.max_line_percent * col(
        "host_documents"
    )
    joined = join_lookup_with_counts(
        candidates, materialize(host_stats), ["site"], "rows"
    )
    return materialize(
        joined.where(exceeds_count | exceeds_percent).select("site", "line", "places")
    )


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all 0 if the text is null.

    - ``n_words``: words.
    - ``word_chars``: code points in those words.
    - ``n_symbols``: characters typical of markup.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words inside any eight-word window that occurs more than once.
    """
    non_null_text = null_to_empty(text)
    lines = F.filter(split(non_null_text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(non_null_text, lit(_SYMBOL)),
            "n_dup_lines": bind_once(lines, _count_duplicates),
            "n_repeat_words": bind_once(
                _window_hashes(tokens), _count_words_in_repeated_windows
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind_once(words(non_null_text), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, size(values))


def _window_hashes(tokens: Column) -> Column:
    """Hash each full sliding window by doubling the width: 2-grams, 4-grams, then 8-grams."""

    def hash_pairs(width: int):
        return lambda grams: zip_with(
            grams, _drop_first(grams, width), lambda a, b: xxhash64(a, b)
        )

    hashes = bind_once(bind_once(hash_pairs(1)(tokens), hash_pairs(2)), hash_pairs(4))
    return F.slice(hashes, 1, greatest(size(tokens) - _WINDOW_WORDS + 1, lit(0)))


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicate windows adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            neighbours = (
                get(sorted_windows, i - 1)["hash"],
                get(sorted_windows, i + 1)["hash"],
            )
            return window["hash"].isin(*neighbours)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = zip_with(
            starts,
            _drop_first(starts, 1),
            lambda a, b: least(b - a, lit(_WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    windows = transform(
        hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )
    n_covered = bind_once(
        bind_once(sort_array(windows), find_repeated_starts), count_covered_words
    )
    return when(_count_duplicates(hashes) > 0, n_covered).otherwise(0)
