"""Window functions over groups that are too large for one task.

Rows have a slice number in ``SLICE_COLUMN`` that is non-decreasing in their sort order. Each window
is partitioned by group and slice. A second window, over one summary row per slice, computes the
carry-over from the other slices.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, spark_partition_id

from loadbay.scratch import materialize

SLICE_COLUMN = "_slice"
_RECORDS_PER_SLICE = 65_536


def slice_by_range(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition rows by ``order_by`` into evenly sized slices.

    The range boundaries are sampled, so the result is materialized to keep them stable across
    later passes.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def slice_by_position(df: DataFrame, position: Column) -> DataFrame:
    """Assign slices from a dense position, such as a record number, without an extra scan."""
    return df.withColumn(SLICE_COLUMN, floor(position / _RECORDS_PER_SLICE))


def with_sliced_window_columns(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[str],
    *,
    running_sum: Mapping[str, str] | None = None,
    total: Mapping[str, str] | None = None,
    last_before: Mapping[str, str] | None = None,
    first_after: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns ordered by ``order_by`` within each ``partition_by`` group.

    Group keys must not be null. Each mapping maps output column names to SQL expressions:

    - ``running_sum``: the cumulative sum up to and including the current row.
    - ``total``: the sum over the whole group, treating null as 0.
    - ``last_before``: the last non-null value before the current row.
    - ``first_after``: the first non-null value after the current row.
    """
    keys = [*partition_by, SLICE_COLUMN]
    slice_aggs, carry_exprs, output_exprs = [], {}, []

    for name, expr in (running_sum or {}).items():
        slice_aggs.append(f"sum({expr}) AS {name}")
        carry_exprs[f"_{name}"] = (
            f"sum({name}) {_over_clause(partition_by, [SLICE_COLUMN], 'ASC', '1 PRECEDING')}"
        )
        local_expr = f"sum({expr}) {_over_clause(keys, order_by, 'ASC', 'CURRENT ROW')}"
        output_exprs.append(f"{local_expr} + nvl(_{name}, 0) AS {name}")

    for name, expr in (total or {}).items():
        slice_aggs.append(f"sum(nvl({expr}, 0)) AS {name}")
        carry_exprs[f"_{name}"] = (
            f"nullif(sum({name}) OVER ({_partition_by_clause(partition_by)}) - {name}, 0)"
        )
        output_exprs.append(
            f"sum(nvl({expr}, 0)) OVER ({_partition_by_clause(keys)}) + nvl(_{name}, 0) AS {name}"
        )

    for exprs, direction, agg_func in (last_before, "ASC", "max"), (
        first_after,
        "DESC",
        "min",
    ):
        for name, expr in (exprs or {}).items():
            sort_key = f"if(({expr}) IS NULL, NULL, struct({', '.join(order_by)}))"
            slice_aggs.append(f"{agg_func}_by({expr}, {sort_key}) AS {name}")
            cross_slice_window = _over_clause(
                partition_by, [SLICE_COLUMN], direction, "1 PRECEDING"
            )
            carry_exprs[f"_{name}"] = f"last({name}, true) {cross_slice_window}"
            local_expr = f"last({expr}, true) {_over_clause(keys, order_by, direction, '1 PRECEDING')}"
            output_exprs.append(f"coalesce({local_expr}, _{name}) AS {name}")

    carry_df = (
        df.groupBy(*keys)
        .agg(*map(F.expr, slice_aggs))
        .selectExpr(
            *keys, *(f"{carry} AS {name}" for name, carry in carry_exprs.items())
        )
        .dropna("all", subset=list(carry_exprs))
    )
    return (
        df.join(carry_df, keys, "left")
        .selectExpr("*", *output_exprs)
        .drop(*carry_exprs)
    )


def _partition_by_clause(partition_by: list[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""


def _over_clause(
    partition_by: list[str], order_by: list[str], direction: str, frame_end: str
) -> str:
    partition_clause = _partition_by_clause(partition_by)
    ordering = ", ".join(f"{name} {direction}" for name in order_by)
    return f"OVER ({partition_clause} ORDER BY {ordering} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def add_row_numbers(
    df: DataFrame, partition_by: list[str], order_by: list[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group, or globally if ``partition_by`` is empty."""
    sliced_df = slice_by_range(df, *partition_by, *order_by)
    return with_sliced_window_columns(
        sliced_df, partition_by, order_by, running_sum={output_col: "1"}
    ).drop(SLICE_COLUMN)


def assign_session_numbers(
    spans: DataFrame, partition_by: list[str], gap: timedelta
) -> DataFrame:
    """Sessionize spans (``started_at``, ``ended_at``) by adding ``session_no``.

    Inactivity longer than ``gap`` starts a new session. Callers first aggregate their events into
    one span per time bucket of length ``gap``, so a group's size is bounded by the number of
    buckets rather than the number of events.
    """
    window = Window.partitionBy(*partition_by).orderBy("started_at", "ended_at")
    frame_start = Window.unboundedPreceding
    session_expiry = F.max("ended_at").over(window.rowsBetween(frame_start, -1)) + lit(
        gap
    )
    is_new_session = coalesce(col("started_at") > session_expiry, lit(True)).cast("int")
    return spans.withColumn("session_no", is_new_session).withColumn(
        "session_no", F.sum("session_no").over(window)
    )
