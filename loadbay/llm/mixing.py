"""Mix data sources to target weights, favouring higher-quality documents within each source.

Each source is repeated for as many full epochs as its target allows. The remainder is filled by
weighted sampling without replacement (Efraimidis and Spirakis, "Weighted random sampling with a
reservoir"): each document gets an exponential key divided by its quality, and the documents with
the smallest keys are selected first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loadbay.llm.documents import (
    KEY_COLUMNS,
    attach,
    null_safe_group_key,
    explode_copies,
    null_to_empty,
    row_key_columns,
    word_count,
)
from loadbay.operators.joins import join_lookup_with_counts
from loadbay.operators.rows import get_shuffle_partitions
from loadbay.operators.sequences import (
    SLICE_COLUMN,
    add_row_numbers,
    with_sliced_window_columns,
)
from loadbay.scratch import materialize, materialize_with_metrics

_LEAST_QUALITY, _BEST_QUALITY = 1e-12, 1e12
_DECISION_COLUMNS = ["size", "source_size", "target", "repeats"]


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    source: str = "source",
    size: Column | None = None,
    quality: Column | None = None,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's repeat count in a mix of ``budget`` tokens (default: corpus size).

    ``weights`` has the columns ``source`` and ``weight``. The budget is allocated by weight, with
    each source capped at ``max_epochs`` epochs and any shortfall redistributed to the others.
    ``size`` defaults to the word count and ``quality`` to ``prose_score``.

    Returns each input row with ``size``, ``source_size``, ``target``, ``repeats`` and ``taken``
    (size times repeats). Documents are never truncated, so a source can miss its target by up to
    half a document. The result is deterministic for given rows and seed, regardless of row order
    or partitioning.

    Null is treated as a regular source. Sources without a positive weight and documents with a
    null or zero size get no repeats. Documents with null or non-positive quality are sampled last.
    Ties between sampling keys are broken by hash, and each copy of a duplicate row gets its own
    key. Existing output columns are overwritten, and empty input gives empty output.
    """
    key = row_key_columns(source, "text")
    size = word_count("text") if size is None else size
    quality = nanvl(prose_score("text") if quality is None else quality, lit(0.0))
    scored = docs.select(
        *key,
        null_safe_group_key(source).alias("source"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        least(greatest(quality, lit(_LEAST_QUALITY)), lit(_BEST_QUALITY)).alias(
            "quality"
        ),
    )
    doc_stats, metrics = materialize_with_metrics(
        scored.groupBy(*KEY_COLUMNS, "source").agg(
            F.max("size").alias("size"),
            F.max("quality").alias("quality"),
            count("*").alias("rows"),
        ),
        repeated="count_if(rows > 1)",
    )
    doc_stats = doc_stats.withColumn("tokens", col("size") * col("rows"))
    targets = compute_source_targets(doc_stats, weights, budget, max_epochs)
    copies = explode_copies(doc_stats, "rows")
    ranked = join_lookup_with_counts(
        _with_cumulative_tokens(copies, seed), targets, ["source"], "documents"
    )

    epochs = floor(try_divide("target", "source_size"))
    remainder = col("target") - epochs * col("source_size")
    is_sampled = col("reach") - col("size") / 2 < remainder
    repeats = when(col("size") > 0, epochs + is_sampled.cast("long")).otherwise(0)
    decisions = materialize(
        ranked.withColumn("repeats", repeats).select(
            *KEY_COLUMNS, "copy", *_DECISION_COLUMNS
        )
    )
    if metrics["repeated"]:
        mixed = _attach_to_copies(docs, key, decisions, doc_stats.where("rows > 1"))
    else:
        mixed = attach(docs, key, decisions.drop("copy"))
    return mixed.withColumn("taken", col("size") * col("repeats"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Explode each row of ``mix_sources`` into ``repeats`` rows, numbered by ``epoch``."""
    selected = mixed.where("repeats > 0")
    return selected.withColumn("epoch", explode(sequence(lit(1), "repeats")))


def prose_score(text: Column | str) -> Column:
    """Return the squared fraction of letters and whitespace: near 1 for prose, low for symbols."""
    n_other_chars = length(regexp_replace(null_to_empty(text), r"[\p{L}\p{M}\s]+", ""))
    return F.pow(1 - try_divide(n_other_chars, length(text)), 2)


def compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Return one row (``source``, ``source_size``, ``documents``, ``target``) per source."""
    totals = doc_stats.groupBy("source").agg(
        F.sum("tokens").alias("source_size"), F.sum("rows").alias("documents")
    )
    by_source = weights.groupBy(null_safe_group_key("source").alias("source"))
    source_weights = by_source.agg(F.max("weight").alias("weight"))
    weighted = totals.join(source_weights, "source", "left").withColumn(
        "weight", greatest(nanvl("weight", lit(0.0)), lit(0.0))
    )
    sources, metrics = materialize_with_metrics(
        weighted, tokens="nvl(sum(source_size), 0)"
    )
    cap = col("source_size") * max_epochs
    rate = _solve_tokens_per_weight(
        sources, cap, metrics["tokens"] if budget is None else budget
    )
    return sources.withColumn("target", least(cap, rate * col("weight"))).drop("weight")


def _solve_tokens_per_weight(sources: DataFrame, cap: Column, budget: int) -> float:
    """Find the rate by water-filling: redistribute excess budget until no new source is capped."""
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= rate * col("weight")
        n_capped, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return rate
        rate = (budget - (capped_tokens or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _with_cumulative_tokens(doc_stats: DataFrame, seed: int) -> DataFrame:
    """Add ``reach``, the inclusive running token total per source in sampling key order.

    The log of an exponential key has a density of at most 1/e at any scale, so equal-width ranges
    of it split even the largest source into slices smaller than one partition's share of rows.
    """
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), *KEY_COLUMNS, "copy"), 12) + 0.5
    ) / 2.0**52
    with_sampling_key = doc_stats.withColumn("draw", -log(uniform) / col("quality"))
    sliced = with_sampling_key.withColumn(
        SLICE_COLUMN, floor(log("draw") * get_shuffle_partitions(doc_stats))
    )
    return with_sliced_window_columns(
        sliced,
        ["source"],
        ["draw", *KEY_COLUMNS, "copy"],
        running_sum={"reach": "size"},
    )


def _attach_to_copies(
    docs: DataFrame, key: list[Column], decisions: DataFrame, duplicate_stats: DataFrame
) -> DataFrame:
    """Like ``attach``, but per ``copy``. Only duplicate rows are numbered, in balanced slices."""
    counts = materialize(duplicate_stats.select(*KEY_COLUMNS, "rows"))
    rows = docs.select(*key, struct("*").alias("row"))
    unique_rows, duplicate_rows = (
        join_lookup_with_counts(rows, counts, KEY_COLUMNS, "rows", how)
        for how in ("anti", "semi")
    )
    # Rows with the same key may still differ in columns that do not affect the decision.
    sort_columns = {
        "tie": xxhash64(col("row").cast("string")),
        "origin": spark_partition_id(),
    }
    numbered = add_row_numbers(
        duplicate_rows.withColumns(sort_columns),
        KEY_COLUMNS,
        list(sort_columns),
        "copy",
    )
    row = col("row").dropFields(*_DECISION_COLUMNS)
    joined = numbered.join(decisions, [*KEY_COLUMNS, "copy"]).withColumn("row", row)
    first_copy_decisions = decisions.where("copy = 1").drop("copy")
    return attach(unique_rows.select("row.*"), key, first_copy_decisions).union(
        joined.select("row.*", *_DECISION_COLUMNS)
    )
