"""Detect well-formed files that are outliers relative to their sender's other files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    hypot,
    inline,
    isnotnull,
    isnull,
    lit,
    log10,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from loadbay.functions.keys import has_any_prefix, extract_sender, extract_zone
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import BAD_DATE, Feed, validate_data_records
from loadbay.operators.rows import column
from loadbay.scratch import materialize
from loadbay.sources.landing import Landing

OUTLIER_SCORE_THRESHOLD = 4.0

_MIN_BASELINE_FILES = 8
_SIZE_TOLERANCE = 0.2
# Senders differ, so scale the tolerance by this factor when using a zone or bucket baseline.
_FALLBACK_TOLERANCE = 1.5
_IQR_PER_STDDEV = 1.349


def detect_outlier_files(
    landing: Landing,
    feed: Feed,
    numeric_columns: list[str],
    undated: tuple[str, ...] = (),
) -> DataFrame:
    """Score every loadable file, including empty ones, against its sender's baseline.

    The baseline falls back to the zone if the sender has too few files, then to the whole bucket.
    Files under the ``undated`` prefixes are loaded without date validation.
    """
    metrics = materialize(compute_file_metrics(landing, feed, numeric_columns, undated))
    return score_files(metrics, compute_baseline_profiles(metrics))


def compute_file_metrics(
    landing: Landing,
    feed: Feed,
    numeric_columns: list[str],
    undated: tuple[str, ...] = (),
) -> DataFrame:
    """Return one row per valid file and metric. Empty files only get a record count.

    The metrics are the record count, each column's null rate, and the mean and maximum magnitude
    of each of ``numeric_columns``. Counts and magnitudes are compared on a log scale.
    ``leeway`` is the minimum expected variation, which is larger for files with few records.
    """
    record_count = count("*")

    def build_metric(
        name: str, value: Column, logarithmic: bool, min_tolerance: float, noise: float
    ) -> Column:
        return _build_metric_struct(
            name,
            value,
            logarithmic,
            hypot(lit(min_tolerance), noise / sqrt(record_count)),
        )

    metrics = [
        build_metric("records", log10(record_count + 1), True, _SIZE_TOLERANCE, 0)
    ]
    for name in feed.columns:
        null_rate = 1 - count(column(name)) / record_count
        metrics.append(
            build_metric(f"null share of {name}", null_rate, False, 0.05, 0.5)
        )
    for name in numeric_columns:
        magnitude = log10(F.abs(column(name).cast("double")) + 1)
        metrics.append(build_metric(f"typical {name}", avg(magnitude), True, 0.05, 0.5))
        metrics.append(
            build_metric(f"highest {name}", F.max(magnitude), True, 0.1, 0.7)
        )

    name, fault = col("file_name"), col("fault")
    is_exempt = (
        (fault == BAD_DATE) & has_any_prefix(name, undated) if undated else lit(False)
    )
    fault_count = count_if(fault.isNotNull() & ~is_exempt)
    file_metrics = (
        validate_data_records(landing.unmatched_records(), feed)
        .groupBy("file_name")
        .agg(fault_count.alias("faults"), array(*metrics).alias("measures"))
    )
    empty_file_metrics = array(
        _build_metric_struct("records", lit(0), True, lit(_SIZE_TOLERANCE))
    )
    valid_files = (
        landing.csv_files()
        .join(file_metrics, "file_name", "left")
        .where("nvl(faults, 0) = 0")
        .withColumn("measures", coalesce("measures", empty_file_metrics))
    )
    origin = struct(
        extract_zone(name).alias("zone"), extract_sender(name).alias("sender")
    ).alias("origin")
    return valid_files.select(name, origin, inline("measures")).where(
        isnotnull("level")
    )


def _build_metric_struct(
    name: str, value: Column, logarithmic: bool, tolerance: Column
) -> Column:
    fields = lit(name), value.cast("double"), lit(logarithmic), tolerance
    return struct(
        *map(Column.alias, fields, ("measure", "level", "logarithmic", "leeway"))
    )


def compute_baseline_profiles(metrics: DataFrame) -> DataFrame:
    """Compute the median and an outlier-robust, IQR-based spread for each sender and metric."""
    quartiles = percentile_approx("level", [0.25, 0.5, 0.75])
    profile = struct(
        quartiles[1].alias("usual_level"),
        ((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV).alias("spread"),
    )
    profile_or_null = when(count("*") >= _MIN_BASELINE_FILES, profile)
    with_zone = metrics.withColumn("zone", col("origin.zone"))
    sender_profiles = with_zone.groupBy("origin", "zone", "measure").agg(
        profile_or_null.alias("of_sender")
    )
    zone_profiles = with_zone.groupBy("zone", "measure").agg(
        profile_or_null.alias("of_zone")
    )
    bucket_profiles = with_zone.groupBy("measure").agg(profile.alias("of_bucket"))
    # Safe to broadcast: one row per metric, so the size is bounded by the feed's column count.
    profiles = sender_profiles.join(zone_profiles, ["zone", "measure"]).join(
        broadcast(bucket_profiles), "measure"
    )
    baseline = coalesce("of_sender", "of_zone", "of_bucket")
    tolerance = (
        when(isnull("of_sender"), _FALLBACK_TOLERANCE).otherwise(1).alias("tolerance")
    )
    return materialize(
        profiles.select("origin", "measure", tolerance, inline(array(baseline)))
    )


def score_files(metrics: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score each file by the metric that deviates most from its baseline."""

    def to_original_scale(column_name: str) -> Column:
        value = when(col("logarithmic"), F.pow(10, column_name) - 1).otherwise(
            col(column_name)
        )
        return F.round(value, 3)

    expected_deviation = hypot("spread", "leeway") * col("tolerance")
    score = F.abs(col("level") - col("usual_level")) / expected_deviation
    scored_metric = struct(
        F.round(score, 2).alias("score"),
        "measure",
        to_original_scale("level").alias("observed"),
        to_original_scale("usual_level").alias("usual"),
    )
    max_scores = (
        join_lookup(metrics, profiles, ["origin", "measure"], "left")
        .groupBy("file_name", "origin")
        .agg(F.max(when(score.isNotNull(), scored_metric)).alias("worst"))
    )
    is_outlier = col("worst.score") >= OUTLIER_SCORE_THRESHOLD
    return max_scores.select(
        "file_name", "origin.*", is_outlier.alias("unusual"), "worst.*"
    )
