"""Exact and approximate column profiling for a loaded table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
)

from loadbay.operators.rows import column, is_string_field, unpivot_as_text

# 2^14 registers give a standard error of 0.8%; low cardinalities are counted almost exactly.
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 10_000
_MAX_TRACKED_VALUES = 4_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact null, empty-string and distinct counts, min, max and max length per column."""

    def build_column_stats(field) -> Column:
        value = column(field.name)
        is_string = is_string_field(field)
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("nulls"),
            (count_if(value == "") if is_string else lit(0).cast("bigint")).alias(
                "empties"
            ),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
            (F.max(length(value)) if is_string else lit(None).cast("int")).alias(
                "max_length"
            ),
        )

    stats_array_df = df.agg(array(*map(build_column_stats, df.schema)).alias("figures"))
    stats_df = stats_array_df.select(inline("figures"))
    distinct_counts_df = (
        unpivot_as_text(df, df.columns)
        .groupBy("column_name")
        .agg(count_distinct("value_text").alias("distinct_values"))
    )
    return (
        stats_df.join(distinct_counts_df, "column_name", "left")
        .fillna(0, ["distinct_values"])
        .select(*stats_df.columns[:4], "distinct_values", *stats_df.columns[4:])
    )


def estimate_distinct_counts(
    df: DataFrame, group_col: str, count_cols: dict[str, str]
) -> DataFrame:
    """Return exact row counts and approximate distinct counts per group, plus an ``all`` total.

    ``count_cols`` maps output column names to integer or string input columns. The total merges
    the per-group HyperLogLog sketches, which avoids a second scan.
    """
    sketches_df = df.groupBy(group_col).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(input_col, _HLL_PRECISION).alias(name)
            for name, input_col in count_cols.items()
        ),
    )
    exploded_df = sketches_df.withColumn(
        group_col, explode(array(group_col, lit("all")))
    )
    return exploded_df.groupBy(group_col).agg(
        F.sum("row_count").alias("row_count"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in count_cols),
    )


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    count_alias: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """Return the non-null count and approximate quantiles per group, without interpolation."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        df.where(column(value_col).isNotNull())
        .groupBy(group_col)
        .agg(
            count("*").alias(count_alias),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: list[str], min_support: float = 0.01
) -> DataFrame:
    """Return each column's values, including null, with a frequency of at least ``min_support``.

    A single pass builds a fixed-size frequent-items sketch per column, with a count error of at
    most about 0.1% of the rows. Values slightly below ``min_support`` may also be returned.
    """
    threshold = 0.75 * min_support
    k = int(1 / threshold) + 1
    max_tracked = max(_MAX_TRACKED_VALUES, 30 * k)
    top_k_exprs = (
        call_function(
            "approx_top_k", column(name).cast("string"), lit(k), lit(max_tracked)
        )
        for name in columns
    )
    top_k_df = df.agg(
        count("*").alias("row_count"),
        map_from_arrays(lit(columns), array(*top_k_exprs)).alias("tops"),
    )
    return (
        top_k_df.select("row_count", explode("tops").alias("column_name", "top"))
        .select("row_count", "column_name", inline("top"))
        .where(col("count") >= threshold * col("row_count"))
        .selectExpr("column_name", "item AS value_text", "count AS estimated_rows")
    )
