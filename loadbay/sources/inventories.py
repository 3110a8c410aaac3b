"""Build a bucket listing from the object store's inventory report, without any list requests.

Object store listings are paginated sequentially, so a flat prefix can only be listed by a single
task. The daily inventory report is a table that executors can read in parallel, and bucket
notifications cover the changes made since it was generated.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros, when

from loadbay.functions.times import utc_timestamp_literal
from loadbay.operators.joins import join_lookup
from loadbay.operators.rows import column, latest_per_key
from loadbay.scratch import materialize

INVENTORY = "inventory"
NOTIFICATION = "notification"
WRITE_EVENTS = ("put", "copy")


@dataclass(frozen=True)
class InventoryColumns:
    """Column names of an inventory report. The last two exist only in versioned reports."""

    key: str = "key"
    size: str = "size"
    modified: str = "last_modified_date"
    is_latest: str = "is_latest"
    is_deleted: str = "is_delete_marker"


def read_inventory(
    report: DataFrame, column_names: InventoryColumns = InventoryColumns()
) -> DataFrame:
    """Return the report's current objects as (``file_name``, ``size_bytes``, ``last_modified``).

    Noncurrent versions, delete markers and rows with a null key are filtered out. A null flag does
    not exclude a row. Timestamps are normalized to UTC, regardless of the session time zone.
    """
    for flag_column, excluded_value in (column_names.is_latest, False), (
        column_names.is_deleted,
        True,
    ):
        if flag_column in report.columns:
            report = report.where(~column(flag_column).eqNullSafe(excluded_value))
    modified_at = column(column_names.modified)
    if report.select(modified_at).dtypes[0][1] == "timestamp":
        since_epoch = lit(timedelta(microseconds=1)) * unix_micros(modified_at)
        modified_at = utc_timestamp_literal(datetime(1970, 1, 1)) + since_epoch
    return report.where(column(column_names.key).isNotNull()).select(
        column(column_names.key).alias("file_name"),
        column(column_names.size).cast("bigint").alias("size_bytes"),
        modified_at.cast("timestamp_ntz").alias("last_modified"),
    )


def apply_events_to_listing(listing: DataFrame, events: DataFrame) -> DataFrame:
    """Update a listing from notifications, which may be late, duplicated or out of order.

    The latest event per key, by ``event_time`` and then ``event_id``, upserts or deletes that key's
    row unless the row is newer. Events may therefore predate the report, and a lost event cannot
    cause an older one to overwrite the report's data. ``known_from`` records each row's source.

    Events are first deduplicated to one row per key. As long as the result fits the broadcast
    limit, only listing rows with a matching key are shuffled.
    """
    object_events = events.where(
        col("event_type").isin(*WRITE_EVENTS, "delete")
    ).selectExpr(
        "object_key AS file_name",
        "size_bytes",
        "event_time AS last_modified",
        "event_id",
        "event_type = 'delete' AS is_deleted",
        "true AS is_event",
    )
    join_keys = ["file_name"]
    columns = ["file_name", "size_bytes", "last_modified"]
    latest_events = latest_per_key(
        object_events, join_keys, ["last_modified", "event_id"]
    )
    changes = materialize(latest_events.drop("event_id"))
    baseline = listing.selectExpr(*columns, "false AS is_deleted", "false AS is_event")
    candidates = join_lookup(
        baseline, changes.select(join_keys), join_keys, "semi"
    ).unionByName(changes)
    resolved = latest_per_key(
        candidates, join_keys, ["last_modified", "is_event"]
    ).where("NOT is_deleted")
    objects = join_lookup(
        baseline, changes.select(join_keys), join_keys, "anti"
    ).unionByName(resolved)
    row_source = when(col("is_event"), NOTIFICATION).otherwise(INVENTORY)
    return objects.select(*columns, row_source.alias("known_from"))
