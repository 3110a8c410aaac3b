"""Remove boilerplate lines that appear on many sites, such as licence and cookie notices."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
)

from loadbay.llm.lines import (
    explode_hashed_lines,
    remove_lines,
    drop_duplicate_documents,
)
from loadbay.operators.joins import join_lookup_with_counts, join_lookup
from loadbay.scratch import materialize

_STANDARD_ERRORS = 6


def remove_cross_site_lines(
    docs: DataFrame,
    *,
    site: str = "source",
    min_sites: int = 5,
    precision: int = 12,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove from ``text`` every line that occurs on at least ``min_sites`` distinct sites.

    Returns each input row with ``n_removed_lines`` and ``n_removed_words``. Lines are normalized
    as in ``explode_hashed_lines``, and all occurrences are removed. Blank lines are kept, a null
    text stays null, and a text with all its lines removed becomes empty. Null sites count as one
    site; ids may be null or duplicated. Lines repeated only within one site are kept, however
    frequent. Existing output columns are overwritten, and empty input gives empty output.

    With ``copies_count_once``, an article duplicated across sites counts toward only one of them
    (see ``drop_duplicate_documents``). Its lines are then kept, so that document deduplication can
    retain one copy.
    """
    lines = explode_hashed_lines(docs, site)
    cross_site_lines = find_cross_site_lines(lines, min_sites, precision)
    lines_to_remove = join_lookup_with_counts(
        lines, cross_site_lines, ["line"], "occurrences"
    )
    if copies_count_once:
        lines_to_remove = materialize(lines_to_remove)
        recounted = find_cross_site_lines(
            drop_duplicate_documents(lines, lines_to_remove), min_sites, precision
        )
        lines_to_remove = join_lookup(lines_to_remove, recounted, ["line"], "semi")
    return remove_lines(docs, site, lines_to_remove)


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    """Materialize (``line``, ``occurrences``) for lines found on at least ``min_sites`` sites.

    Each task builds a HyperLogLog sketch of at most 2 ** ``precision`` registers per line, and the
    aggregation merges them, so a line found on every site does not skew the shuffle. Only lines
    whose estimate is within six standard errors of the threshold are counted exactly.
    """
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision))
    line_stats = lines.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", precision)).alias("estimate"),
        count("*").alias("occurrences"),
    )
    is_candidate = (col("estimate") >= min_sites - margin) & (
        col("occurrences") >= min_sites
    )
    candidates = materialize(line_stats.where(is_candidate))

    is_above_margin = col("estimate") >= min_sites + margin
    borderline = candidates.where(~is_above_margin).drop("estimate")
    confirmed = (
        join_lookup_with_counts(lines, borderline, ["line"], "occurrences")
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"), count("*").alias("occurrences"))
        .where(col("sites") >= min_sites)
    )
    above_margin = candidates.where(is_above_margin).drop("estimate")
    return materialize(above_margin.unionByName(confirmed.drop("sites")))
