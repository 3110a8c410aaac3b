"""Run maintenance jobs on a directory of tables. Each modifies a copy in a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.functions.dates import is_invalid_date
from loadbay.functions.text import is_non_empty, normalize_text
from loadbay.plans.maintenance import duplicates, lineage, merges, rebuilding, updates
from loadbay.sales import (
    EXPORT,
    LOADED_ZONES,
    ORDER_DATE_COLUMN,
    ORDER_LINE_KEY,
    ORDERS_FEED,
    build_sales_rows,
)
from loadbay.sources.dataset import Dataset

_REFRESHED_MONTHS = ("2024-03", "2024-04", "2024-09")


def update_rows_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse orders with their statuses trimmed and lowercased."""
    warehouse = Dataset(spark, data_dir).warehouse(orders="warehouse_orders")
    status = col("order_status")
    new_value = normalize_text(status)
    condition = is_non_empty(status)
    updates.update_where(warehouse, "orders", "order_status", new_value, condition)
    return warehouse.read("orders")


def backfill_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the date backfill twice and return the orders with invalid dates flagged."""
    warehouse = Dataset(spark, data_dir).warehouse(orders="warehouse_orders")
    for _ in range(2):
        updates.backfill_dates(warehouse, "orders", ORDER_DATE_COLUMN)
    return warehouse.read("orders").withColumn(
        "bad_date", is_invalid_date(col(ORDER_DATE_COLUMN))
    )


def convert_to_typed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save dated orders with a typed date column, partitioned by month for fast range scans."""
    dataset = Dataset(spark, data_dir)
    typed_orders = updates.with_typed_dates(dataset.table("warehouse_orders"))
    return dataset.warehouse().save(
        "dated_orders", typed_orders, partition_by=updates.MONTH_COLUMN
    )


def refresh_order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the warehouse orders by month and reload three months from the source."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(orders="warehouse_orders")
    updates.partition_by_month(warehouse, "orders")
    sales = build_sales_rows(
        dataset.table("source_orders"), dataset.table("source_order_lines")
    )
    updates.refresh_months(warehouse, "orders", sales, _REFRESHED_MONTHS)
    return warehouse.read("orders")


def deduplicate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated warehouse orders with the original number of copies of each row."""
    warehouse = Dataset(spark, data_dir).warehouse(orders="warehouse_orders")
    duplicates.deduplicate(warehouse, "orders", ORDERS_FEED)
    return warehouse.read("orders")


def undo_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse orders without the rows added by repeated loads of the same file."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(orders="warehouse_orders", ledger="file_metadata")
    duplicates.undo_repeated_loads(
        dataset.landing(), ORDERS_FEED, warehouse, "orders", "ledger", "undone"
    )
    return warehouse.read("orders")


def attribute_rows_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse orders with each row's source file, where a recorded load matches."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(orders="warehouse_orders", ledger="file_metadata")
    lineage.backfill_file_names(
        dataset.landing(), ORDERS_FEED, warehouse, "orders", "ledger"
    )
    return warehouse.read("orders")


def rebuild_warehouse_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost orders table from all recorded loads that can still be replayed."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(ledger="file_metadata")
    tables = ("orders", "ledger", "unreplayed")
    rebuilding.rebuild_from_ledger(
        dataset.landing(), ORDERS_FEED, warehouse, *tables, [EXPORT]
    )
    return warehouse.read("orders")


def upsert_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse orders after upserting the latest version of each landed order line."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(orders="warehouse_orders")
    landing = dataset.landing().under(*LOADED_ZONES)
    merges.upsert_files(
        landing, ORDERS_FEED, warehouse, "orders", "set_aside", ORDER_LINE_KEY
    )
    return warehouse.read("orders")


def merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the source orders with the change log applied."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(orders="source_orders")
    merges.merge_changes(
        warehouse, "orders", dataset.table("order_changes"), ["order_number"]
    )
    return warehouse.read("orders")


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return an SCD Type 2 history table of order statuses."""
    dataset = Dataset(spark, data_dir)
    history = merges.build_status_history(
        dataset.table("source_orders"), dataset.table("order_changes")
    )
    return dataset.warehouse().save("status_history", history)
