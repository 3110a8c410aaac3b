"""Queries that run the loaders on a directory of tables. Each loads into a scratch warehouse."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import StringType

from loadbay.concurrency import run_concurrently
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import Feed, get_well_formed_rows
from loadbay.plans.loading import diagnosis, partners, repair, salvage
from loadbay.plans.loading.loader import (
    KEY_TOO_LONG,
    RESUME_POLICY,
    LoadPolicy,
    load_files,
    load_files_into_catalog,
)
from loadbay.sales import (
    DATA,
    EXPORT,
    ZONES_WITH_HEADERS,
    INBOX,
    ORDER_COLUMNS,
    ORDER_LINE_KEY,
    ORDERS_FEED,
    RAW_ORDERS_FEED,
    PARTNER_COLUMN_ALIASES,
    build_sales_rows,
)
from loadbay.scratch import materialize, new_scratch_folder
from loadbay.sources.bucket import Bucket
from loadbay.sources.dataset import Dataset

_NIGHTS = (datetime(2025, 2, 1, 2), datetime(2025, 2, 2, 2))


def scan_files_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all well-formed records as typed rows with their source file and record number."""
    rows = get_well_formed_rows(
        Dataset(spark, data_dir).landing().records(), ORDERS_FEED.without_dates()
    )
    return rows.select("file_name", "record_no", *ORDER_COLUMNS)


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zones with and without headers, and return each object's load status."""
    dataset = Dataset(spark, data_dir)

    def load_zone(prefix: str, feed: Feed) -> DataFrame:
        landing = dataset.landing().under(prefix)
        report = load_files(landing, feed, dataset.warehouse(), "orders", "ledger")
        return report.select(
            lit(prefix).alias("prefix"), "file_name", "status", "rows_loaded"
        )

    tasks = partial(load_zone, DATA, RAW_ORDERS_FEED), partial(
        load_zone, EXPORT, ORDERS_FEED
    )
    raw_report, export_report = run_concurrently(spark, *tasks)
    return raw_report.unionByName(export_report)


def explain_load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both zones, and report each bad file's failure reason and the valid files it blocks."""
    dataset = Dataset(spark, data_dir)

    def diagnose_zone(prefix: str, feed: Feed) -> DataFrame:
        landing = dataset.landing().under(prefix)
        _, failures = diagnosis.load_and_diagnose(
            landing, feed, dataset.warehouse(), "orders", "ledger"
        )
        return failures.select(lit(prefix).alias("prefix"), "*").drop("run_at")

    tasks = partial(diagnose_zone, DATA, RAW_ORDERS_FEED), partial(
        diagnose_zone, EXPORT, ORDERS_FEED
    )
    raw_failures, export_failures = run_concurrently(spark, *tasks)
    return raw_failures.unionByName(export_failures).replace(
        KEY_TOO_LONG, "name_too_long", "reason"
    )


def ledger_after_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after two more nightly loads of the headerless zone."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(ledger="file_metadata")
    landing = dataset.landing().under(DATA)
    for run_time in _NIGHTS:
        load_files(
            landing, RAW_ORDERS_FEED, warehouse, "orders", "ledger", clock=run_time
        )
    return warehouse.read("ledger")


def resume_load_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export load twice, skipping files already in the ledger, and return the new rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(orders="warehouse_orders", ledger="file_metadata")
    with warehouse.transaction() as transaction:
        transaction.add_column("orders", "file_name", StringType())
    for _ in range(2):
        load_files(
            dataset.landing().under(EXPORT),
            ORDERS_FEED,
            warehouse,
            "orders",
            "ledger",
            RESUME_POLICY,
        )
    new_rows = warehouse.read("orders").where(isnotnull("file_name"))
    return new_rows.select("file_name", *ORDER_COLUMNS)


def load_with_error_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the valid rows of files with at most 5% bad records; reject other files."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    policy = LoadPolicy(stop_at_failure=False, max_bad_percent=5)
    load_files(dataset.landing(), ORDERS_FEED, warehouse, "orders", "ledger", policy)
    return warehouse.read("orders").select("file_name", *ORDER_COLUMNS)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid records and return the quarantine table of rejected ones."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    salvage.load_with_quarantine(
        dataset.landing(), ORDERS_FEED, warehouse, "orders", "quarantine"
    )
    return warehouse.read("quarantine")


def load_by_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return rows mapped by header name, allowing reordered, added or dropped columns."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    landing = dataset.landing().under(*ZONES_WITH_HEADERS)
    salvage.load_by_header_names(
        landing, ORDERS_FEED, warehouse, "orders", "left_out", ORDER_LINE_KEY
    )
    return warehouse.read("orders")


def load_partner_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return partner rows, handling varying delimiters, column names and date orders."""
    dataset = Dataset(spark, data_dir)
    landing = dataset.landing().under(INBOX)
    warehouse = dataset.warehouse()
    tables = ("orders", "ledger")
    partners.load_partner_files(
        landing, ORDERS_FEED, warehouse, *tables, ORDER_LINE_KEY, PARTNER_COLUMN_ALIASES
    )
    return warehouse.read("orders")


def repair_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and load rejected records that have an unambiguous fix, and return the repair log."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    repair.load_repaired_records(
        dataset.landing(), ORDERS_FEED, warehouse, "orders", "repairs"
    )
    return warehouse.read("repairs")
