"""Entry points for the audit queries, which read their input tables from a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from loadbay.plans.auditing import ledger_reports, reconciliation
from loadbay.sales import LOADED_ZONES, build_sales_rows
from loadbay.sources.dataset import Dataset


def landing_load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as pending, loaded, changed since its last load, or deleted."""
    dataset = Dataset(spark, data_dir)
    objects = dataset.landing().objects()
    return ledger_reports.get_load_state(
        objects, dataset.table("file_metadata"), LOADED_ZONES
    )


def ledger_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volumes and reloads per loader run, splitting runs at gaps of over 30 minutes."""
    dataset = Dataset(spark, data_dir)
    ledger = dataset.table("file_metadata")
    objects = dataset.landing().objects()
    return ledger_reports.reconstruct_loader_runs(
        ledger, objects, pause=timedelta(minutes=30)
    )


def daily_load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily file arrivals, completed loads and the end-of-day backlog."""
    dataset = Dataset(spark, data_dir)
    files = dataset.landing().under(*LOADED_ZONES).csv_files()
    return ledger_reports.compute_daily_backlog(files, dataset.table("file_metadata"))


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files loaded more than once by reruns, with the duplicated row count and amount."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.find_repeated_loads(
        dataset.landing(), dataset.table("file_metadata")
    )


def verify_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the warehouse contains the rows of each file recorded in the ledger."""
    dataset = Dataset(spark, data_dir)
    ledger = dataset.table("file_metadata")
    warehouse_rows = dataset.table("warehouse_orders")
    return reconciliation.verify_loads(dataset.landing(), ledger, warehouse_rows)


def find_unrecorded_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that appear pending but already have some or all of their rows in the warehouse."""
    dataset = Dataset(spark, data_dir)
    ledger = dataset.table("file_metadata")
    warehouse_rows = dataset.table("warehouse_orders")
    return reconciliation.find_unrecorded_stored_files(
        dataset.landing().under(*LOADED_ZONES), ledger, warehouse_rows
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order, customer and product keys in the warehouse that are missing from the source."""
    dataset = Dataset(spark, data_dir)
    parent_tables = {
        "order_number": dataset.table("source_orders"),
        "customer_id": dataset.table("source_customers"),
        "product_code": dataset.table("source_products"),
    }
    return reconciliation.find_dangling_references(
        dataset.table("warehouse_orders"), parent_tables
    )


def reconcile_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that differ between the source and the warehouse."""
    dataset = Dataset(spark, data_dir)
    sales = build_sales_rows(
        dataset.table("source_orders"), dataset.table("source_order_lines")
    )
    return reconciliation.reconcile_lines(sales, dataset.table("warehouse_orders"))


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily totals across source, bucket and warehouse to locate data loss or duplicates."""
    dataset = Dataset(spark, data_dir)
    sales = build_sales_rows(
        dataset.table("source_orders"), dataset.table("source_order_lines")
    )
    landing = dataset.landing().under(*LOADED_ZONES)
    return reconciliation.reconcile_totals_by_day(
        sales, landing, dataset.table("warehouse_orders")
    )
