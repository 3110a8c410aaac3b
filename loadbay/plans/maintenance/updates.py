"""Update a table's values and partitioning. A failed job leaves the previous version readable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, lit

from loadbay.functions.dates import format_month, normalize_date, parse_date
from loadbay.functions.text import is_non_empty
from loadbay.operators.rows import column, filter_non_blank, normalize_dates, set_where
from loadbay.sales import (
    MONEY_TYPE,
    ORDER_COLUMNS,
    ORDER_DATE_COLUMN,
    ORDER_LINE_KEY,
    line_amount,
)
from loadbay.sinks.database import replace_values
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.database import Database, read_query

MONTH_COLUMN = "order_month"


def update_where(
    warehouse: Warehouse, table: str, column_name: str, value: Column, condition: Column
) -> None:
    """Update one column where ``condition`` is true, rewriting only the files that change."""
    needs_update = condition & ~value.eqNullSafe(column(column_name))
    with warehouse.transaction() as transaction:
        transaction.rewrite(
            table,
            change=lambda df: set_where(df, column_name, value, condition),
            affected=lambda df: df.where(needs_update),
        )


def backfill_dates(warehouse: Warehouse, table: str, column_name: str) -> None:
    """Normalize US-format dates across a table. A rerun scans one column and rewrites nothing."""
    update_where(
        warehouse,
        table,
        column_name,
        normalize_date(column(column_name)),
        is_non_empty(column(column_name)),
    )


def backfill_database_dates(
    spark: SparkSession, database: Database, table: str, column_name: str
) -> None:
    """Like ``backfill_dates``, but for a JDBC table. Only distinct dates are transferred."""
    dates = read_query(spark, database, f"SELECT DISTINCT {column_name} FROM {table}")
    db_column_name = dates.columns[0]
    date_mapping = dates.toDF("old_value").withColumn(
        "new_value", normalize_date(col("old_value"))
    )
    replace_values(
        database, table, db_column_name, date_mapping.where("new_value != old_value")
    )


def with_typed_dates(orders: DataFrame) -> DataFrame:
    """Return the rows with a non-blank date, adding its parsed day and month (null if invalid)."""
    dated_orders = filter_non_blank(orders, ORDER_DATE_COLUMN)
    return dated_orders.withColumn(
        "order_day", parse_date(col(ORDER_DATE_COLUMN))
    ).select(
        *ORDER_LINE_KEY,
        ORDER_DATE_COLUMN,
        "order_day",
        format_month(col("order_day")).alias(MONTH_COLUMN),
        line_amount().cast(MONEY_TYPE).alias("amount"),
    )


def partition_by_month(warehouse: Warehouse, table: str) -> None:
    """Partition the orders by month, with a separate partition for missing or invalid dates."""
    with warehouse.transaction() as transaction:
        transaction.partition_by_month(table, MONTH_COLUMN, ORDER_DATE_COLUMN)


def refresh_months(
    warehouse: Warehouse, table: str, sales: DataFrame, months: Sequence[str]
) -> None:
    """Overwrite only the given month partitions (``YYYY-MM``) with the source rows."""
    order_date = col("order_date")
    month_starts = [lit(f"{month}-01").cast("date") for month in sorted(months)]
    if not month_starts:
        return
    # The date range is redundant, but unlike the month filter it can be pushed down to the source.
    in_months = order_date.between(month_starts[0], last_day(month_starts[-1])) & col(
        MONTH_COLUMN
    ).isin(*months)
    refreshed = normalize_dates(
        sales.withColumn(MONTH_COLUMN, format_month(order_date)).where(in_months),
        ORDER_DATE_COLUMN,
    )
    with warehouse.transaction() as transaction:
        transaction.replace_partitions(
            table, set(months), refreshed.select(*ORDER_COLUMNS, MONTH_COLUMN)
        )
