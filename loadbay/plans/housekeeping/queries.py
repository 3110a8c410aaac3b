"""Entry points for the housekeeping jobs, which read the bucket tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadbay.plans.housekeeping import forecast, inventory
from loadbay.sales import EXPORT, ORDERS_FEED
from loadbay.scratch import new_scratch_folder
from loadbay.sources.dataset import Dataset
from loadbay.sources.inventories import apply_events_to_listing

_PREFIXES = ("data/", "data", "export/", "inbox/", "missing/")


def list_prefix_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List objects under several prefixes, including an overlapping one and one with no matches."""
    objects = Dataset(spark, data_dir).landing().under(*_PREFIXES).objects()
    return inventory.list_prefixes(objects, _PREFIXES)


def list_from_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bucket's current objects by applying event notifications to its inventory."""
    dataset = Dataset(spark, data_dir)
    return apply_events_to_listing(
        dataset.landing().objects(), dataset.table("bucket_events")
    )


def folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects, bytes and small CSV files per folder, to size loads and guide cleanup."""
    return inventory.compute_folder_usage(Dataset(spark, data_dir).landing().objects())


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a sender delivered no files."""
    return inventory.find_missing_deliveries(
        Dataset(spark, data_dir).landing().csv_files()
    )


def trace_copy_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each object written to the bucket back through its copies to the original upload."""
    return inventory.resolve_copy_origins(
        Dataset(spark, data_dir).table("bucket_events")
    )


def forecast_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily arrivals per zone for December 1-28, 2024, training on January to November."""
    return forecast.forecast_arrivals(
        Dataset(spark, data_dir).landing().objects(),
        zones=("data", "export", "inbox"),
        first_day=date(2024, 1, 1),
        last_training_day=date(2024, 11, 30),
        last_day=date(2024, 12, 28),
    )
