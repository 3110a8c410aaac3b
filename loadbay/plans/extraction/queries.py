"""Entry points for the extraction jobs, which read a data directory and export to a scratch folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadbay.plans.extraction.incremental import IncrementalExtract
from loadbay.plans.extraction.ranges import compute_balanced_ranges
from loadbay.plans.extraction.recipients import enrich_sales
from loadbay.plans.extraction.syncing import SalesSync
from loadbay.sales import build_sales_rows
from loadbay.scratch import new_scratch_folder
from loadbay.sources.dataset import Dataset

_CUTOFFS = (datetime(2024, 7, 1), datetime(2024, 10, 1), datetime(2025, 1, 1))
_SYNC_CUTOFFS = (
    datetime(2025, 1, 11),
    datetime(2025, 1, 21),
    datetime(2025, 1, 21),
    None,
)


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export changed orders in three incremental runs, simulating a retry of the second."""
    orders = Dataset(spark, data_dir).table("source_orders")
    extract = IncrementalExtract(
        orders, "updated_at", new_scratch_folder(spark) / "orders"
    )
    first_cutoff, second_cutoff, third_cutoff = _CUTOFFS
    extract.run(first_cutoff)
    extract.export(second_cutoff)
    extract.run(second_cutoff)
    extract.run(third_cutoff)
    return extract.exported().select("order_number", "run_no", *orders.columns[1:])


def sync_changes_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a month of changes in three runs, repeating the second, and return the sales rows."""
    dataset = Dataset(spark, data_dir)
    lines = dataset.table("source_order_lines")
    sync = SalesSync(dataset.warehouse(), "orders", "ledger", new_scratch_folder(spark))
    sync.start(build_sales_rows(dataset.table("source_orders"), lines))
    for cutoff in _SYNC_CUTOFFS:
        sync.run(dataset.table("order_changes"), lines, cutoff)
    return sync.warehouse.read("orders")


def balanced_extract_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the order numbers into 16 ranges with roughly equal order line counts."""
    lines = Dataset(spark, data_dir).table("source_order_lines")
    return compute_balanced_ranges(lines, "order_number", slices=16)
