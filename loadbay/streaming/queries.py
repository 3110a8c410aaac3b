"""Run the streaming jobs over all available data in a dataset, writing to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.sales import EXPORT, LOADED_ZONES, ORDER_COLUMNS, ORDERS_FEED
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.dataset import Dataset, rename_key_to_file_name
from loadbay.streaming import changes, files, notifications
from loadbay.streaming.revisions import get_current_rows


def stream_load_landing_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each valid export file on arrival, atomically and exactly once, and return the rows."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir, warehouse)
    arrivals = rename_key_to_file_name(dataset.stream("landing_objects"))
    files.load_arrivals(
        arrivals.where(col("file_name").startswith(EXPORT)),
        lambda objects: dataset.landing().of_keys(objects),
        ORDERS_FEED,
        warehouse,
        "orders",
        "ledger",
    ).awaitTermination()
    return warehouse.read("orders").select("file_name", *ORDER_COLUMNS)


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return running counts of invalid records per sender, to detect a broken feed early."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir, warehouse)
    files.monitor_rejects(
        dataset.record_stream(), ORDERS_FEED, warehouse, "rejects"
    ).awaitTermination()
    return warehouse.read("rejects")


def stream_daily_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return daily sales totals from incoming records, deduplicating resent rows."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir, warehouse)
    files.maintain_daily_sales(
        dataset.record_stream(), warehouse, "daily_sales"
    ).awaitTermination()
    return warehouse.read("daily_sales")


def stream_bucket_state(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the bucket listing built from notifications, so loaders can avoid list requests."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir, warehouse)
    events = dataset.stream("bucket_events")
    notifications.maintain_listing(events, warehouse, "listing").awaitTermination()
    return notifications.read_current_listing(warehouse, "listing")


def stream_hourly_arrivals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the upload count and total bytes per zone and hour."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir, warehouse)
    events = dataset.stream("bucket_events")
    notifications.count_hourly_arrivals(
        events, warehouse, "arrivals"
    ).awaitTermination()
    return warehouse.read("arrivals")


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return upload sessions per sender, so that a load can start once a session goes idle."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir, warehouse)
    events = dataset.stream("bucket_events")
    notifications.sessionize_uploads(events, warehouse, "sessions").awaitTermination()
    return get_current_rows(warehouse.read("sessions"))


def stream_arrival_to_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each upload's load latency, marking it overdue if not loaded within 24 hours."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir, warehouse)
    events = dataset.stream("bucket_events")
    ledger = dataset.stream("file_metadata")
    query = notifications.match_uploads_to_loads(
        events, ledger, LOADED_ZONES, warehouse, "waits"
    )
    query.awaitTermination()
    return get_current_rows(warehouse.read("waits"))


def stream_order_status_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the order count and amount per status, updated from the CDC log."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir, warehouse)
    orders = dataset.table("source_orders")
    order_lines = dataset.table("source_order_lines")
    change_log = dataset.stream("order_changes")
    changes.maintain_order_status_totals(
        change_log, orders, order_lines, warehouse, "statuses"
    ).awaitTermination()
    return warehouse.read("statuses")


def _open_dataset_and_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> tuple[Dataset, Warehouse]:
    """Open the dataset and warehouse. Reusing a warehouse resumes a stream from its checkpoint."""
    dataset = Dataset(spark, data_dir)
    return dataset, warehouse or dataset.warehouse()
