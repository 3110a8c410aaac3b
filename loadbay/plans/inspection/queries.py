"""Entry points that run the inspections on the bucket tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.plans.inspection import columns, copies, outliers, sampling, validation
from loadbay.sales import (
    DATA,
    EXPORT,
    ZONES_WITH_HEADERS,
    INBOX,
    ORDER_LINE_KEY,
    ORDERS_FEED,
)
from loadbay.sources.dataset import Dataset


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each CSV file's faults by type and report whether a strict load would accept it."""
    return validation.validate_files(Dataset(spark, data_dir).landing(), ORDERS_FEED)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare headers with the orders schema to find drift that a positional load would miss."""
    return validation.header_drift(
        Dataset(spark, data_dir).landing().under(*ZONES_WITH_HEADERS), ORDERS_FEED
    )


def detect_file_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each CSV file's actual delimiter and field count."""
    return validation.detect_delimiters(Dataset(spark, data_dir).landing())


def detect_day_first_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect files with day-first dates, which a load would reject or silently misparse."""
    return validation.detect_day_first(Dataset(spark, data_dir).landing(), ORDERS_FEED)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type and width for each column name found in the headers."""
    return columns.infer_types(
        Dataset(spark, data_dir).landing().under(*ZONES_WITH_HEADERS), ORDERS_FEED
    )


def learn_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on internal exports and map external files' columns to the orders schema."""
    dataset = Dataset(spark, data_dir)
    trained_model = columns.train_role_model(
        dataset.landing().under(EXPORT), ORDERS_FEED
    )
    saved_model = dataset.warehouse().save("column_roles", trained_model)
    return columns.predict_roles(
        dataset.landing().under(INBOX), ORDERS_FEED, saved_model
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 2% sample of each CSV file's data records, rounded up to at least one."""
    return sampling.sample_files(
        Dataset(spark, data_dir).landing(), ORDERS_FEED, one_in=50, seed=42
    )


def identical_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files redelivered under another name, which the ledger cannot detect."""
    return copies.identical_files(Dataset(spark, data_dir).landing(), ORDERS_FEED)


def approx_overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate files, such as a file and its corrected version."""
    return copies.overlapping_files(Dataset(spark, data_dir).landing(), ORDERS_FEED)


def group_linked_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share order lines and so must be reloaded or withdrawn together."""
    return copies.cluster_files_by_shared_key(
        Dataset(spark, data_dir).landing(), ORDERS_FEED, ORDER_LINE_KEY
    )


def flag_unusual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each well-formed file's largest deviation from its sender's baseline."""
    landing = Dataset(spark, data_dir).landing()
    return outliers.detect_outlier_files(
        landing, ORDERS_FEED, ["quantity", "price_each"], undated=(DATA,)
    )
