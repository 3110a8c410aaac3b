"""Compute key ranges of roughly equal size for a parallel extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    size,
    when,
)

from loadbay.operators.rows import column

# The KLL sketch has a rank error of about 0.03% at this size. It preserves 64-bit keys exactly,
# whereas percentile_approx loses precision by converting them to doubles.
_SKETCH_SIZE = 8192


def compute_balanced_ranges(df: DataFrame, key_column: str, slices: int) -> DataFrame:
    """Split an integer key at its approximate quantiles and count the rows in each slice exactly.

    ``lower_bound`` is inclusive, ``upper_bound`` is exclusive, and null means unbounded. Rows with
    a null key are counted in the first slice. The result is empty if there are no non-null keys.
    """
    keys = df.select(column(key_column).cast("bigint").alias("key"))
    ranks = lit([i / slices for i in range(1, slices)]).cast("array<double>")
    key_stats = keys.agg(
        count("key").alias("keys"),
        kll_sketch_agg_bigint("key", _SKETCH_SIZE).alias("sketch"),
    )
    quantiles = when(col("keys") > 0, kll_sketch_get_quantile_bigint("sketch", ranks))
    split_points = key_stats.select(quantiles).first()[0]

    bounds = lit([None, *(split_points or []), None]).cast("array<bigint>")
    slice_no = size(F.filter(bounds, lambda bound: bound <= col("key"))) + 1
    counts = keys.groupBy(slice_no.alias("slice_no")).count()
    slice_ids = df.sparkSession.range(
        0 if split_points is None else slices, numPartitions=1
    )
    return (
        slice_ids.select((col("id") + 1).cast("int").alias("slice_no"))
        .join(counts, "slice_no", "left")
        .select(
            "slice_no",
            element_at(bounds, col("slice_no")).alias("lower_bound"),
            element_at(bounds, col("slice_no") + 1).alias("upper_bound"),
            coalesce("count", lit(0)).alias("row_count"),
        )
    )
