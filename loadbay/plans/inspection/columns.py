"""Infer each column's data type and role (the feed column it maps to) from its values.

Values are pre-aggregated by file, width and position before being joined to the headers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    floor,
    get,
    length,
    lit,
    log,
    log2,
    nvl,
    regexp_replace,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DecimalType, LongType

from loadbay.functions.csv_fields import try_cast_exact
from loadbay.functions.dates import parse_date
from loadbay.functions.text import is_non_empty, is_full_match
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import (
    Feed,
    explode_column_values,
    explode_header_columns,
)
from loadbay.sources.landing import Landing

_POSITION_KEY = ["file_name", "width", "position"]
_TYPE_AGREEMENT_PERCENT = 90
# Smoothing term: the probability assigned to a value shape never observed for a role.
_UNSEEN_SHAPE_PROBABILITY = 1e-4
_MAX_CODE_LENGTH = 24


def infer_types(landing: Landing, feed: Feed) -> DataFrame:
    """For each header column name, count the values that parse as each type and infer its type."""
    value = col("value")
    metrics = {
        "filled": count_if(is_non_empty(value)),
        "blanks": count_if(~is_non_empty(value)),
        "integers": F.count(try_cast_exact(value, LongType())),
        "decimals": F.count(try_cast_exact(value, DecimalType(10, 2))),
        "dates": F.count(parse_date(value)),
    }
    position_stats = (
        explode_column_values(landing.unmatched_records(), feed)
        .groupBy(*_POSITION_KEY)
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            F.max(length(value)).alias("max_length"),
        )
    )
    column_stats = (
        position_stats.join(_get_header_positions(landing, feed), _POSITION_KEY)
        .groupBy("column_name")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            coalesce(F.max("max_length"), lit(0)).alias("max_length"),
        )
    )
    inferred_type = when(col("filled") == 0, "string")
    for count_column, type_name in (
        ("integers", "bigint"),
        ("decimals", "decimal"),
        ("dates", "date"),
    ):
        meets_threshold = (
            col(count_column) * 100 >= col("filled") * _TYPE_AGREEMENT_PERCENT
        )
        inferred_type = inferred_type.when(meets_threshold, type_name)
    return column_stats.withColumn("inferred_type", inferred_type.otherwise("string"))


def train_role_model(landing: Landing, feed: Feed) -> DataFrame:
    """Train a naive Bayes model on the columns whose header name matches a feed column.

    The model has one row per value ``shape``, holding its log-likelihood for each feed column (null
    for columns with no training data). Log-likelihoods are scaled by 1000 and rounded to integers,
    so their sums are deterministic regardless of aggregation order.
    """
    roles = [name.lower() for name in feed.columns]
    labeled_positions = _get_header_positions(landing, feed).where(
        col("column_name").isin(roles)
    )
    counts = (
        _count_value_shapes(landing, feed)
        .join(labeled_positions, _POSITION_KEY)
        .groupBy("shape")
        .pivot("column_name", roles)
        .sum("count")
        .toDF("shape", *(f"role_{index}" for index in range(len(roles))))
    )
    count_columns = counts.columns[1:]
    totals = counts.agg(array(*map(F.sum, count_columns))).scalar()
    log_likelihoods = zip_with(
        array(*count_columns),
        "totals",
        lambda count, total: F.round(
            1000 * log(nvl(count, lit(0)) / total + _UNSEEN_SHAPE_PROBABILITY)
        ),
    )
    return counts.withColumn("totals", totals).select(
        "shape", log_likelihoods.cast("array<bigint>").alias("likelihoods")
    )


def predict_roles(landing: Landing, feed: Feed, model: DataFrame) -> DataFrame:
    """Predict the most likely feed column for each file and header position from its values."""
    default_likelihoods = model.agg(
        F.max(transform("likelihoods", lambda x: x * 0))
    ).scalar()
    shape_likelihoods = join_lookup(
        _count_value_shapes(landing, feed), model, ["shape"], "left"
    ).withColumn("likelihoods", coalesce("likelihoods", default_likelihoods))
    scores = [
        F.sum(col("count") * get("likelihoods", i)) for i in range(len(feed.columns))
    ]
    position_scores = shape_likelihoods.groupBy(*_POSITION_KEY).agg(
        F.sum("count").alias("filled"), array(*scores).alias("scores")
    )
    best_index = array_position("scores", array_max("scores")).cast("int")
    return (
        _get_header_positions(landing, feed)
        .join(position_scores, _POSITION_KEY, "left")
        .select(
            "file_name",
            "position",
            coalesce("filled", lit(0)).alias("filled"),
            get(lit(feed.columns), best_index - 1).alias("predicted_column"),
        )
    )


def classify_value_shape(value: Column) -> Column:
    """Map a value to a coarse shape, used as the feature for role prediction.

    Integers of up to seven digits are bucketed by magnitude, which separates line numbers,
    quantities and IDs. Codes, dates and words are reduced to their pattern of letters, digits and
    punctuation. Long strings are classified as ``prose``.
    """
    magnitude = floor(2 * log2(F.abs(value.try_cast("double")) + 1))
    integer_shape = concat(
        when(value.startswith("-"), "below ").otherwise("about "), magnitude
    )
    pattern = value
    for regex, replacement in ((r"\p{L}+", "a"), ("[0-9]+", "9"), ("[^a9 ./:-]+", "?")):
        pattern = regexp_replace(pattern, regex, replacement)
    return (
        when(is_full_match(value, "-?[0-9]{1,7}"), integer_shape)
        .when(length(value) > _MAX_CODE_LENGTH, "prose")
        .otherwise(pattern)
    )


def _count_value_shapes(landing: Landing, feed: Feed) -> DataFrame:
    values = explode_column_values(landing.unmatched_records(), feed).where(
        is_non_empty(col("value"))
    )
    return values.groupBy(
        *_POSITION_KEY, classify_value_shape(col("value")).alias("shape")
    ).count()


def _get_header_positions(landing: Landing, feed: Feed) -> DataFrame:
    positions = explode_header_columns(landing.unmatched_records(), feed)
    return positions.join(landing.csv_files(), "file_name", "semi")
