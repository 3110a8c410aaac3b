"""Upserts, change data capture (CDC) merges and row history for warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, forall, isnotnull, isnull, when
from pyspark.sql.types import StringType

from loadbay.concurrency import run_concurrently
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import Feed, validate_data_records
from loadbay.operators.rows import column, latest_per_key, quoted
from loadbay.operators.sequences import slice_by_range, with_sliced_window_columns
from loadbay.scratch import materialize
from loadbay.sinks.warehouse import Transaction, Warehouse
from loadbay.sources.landing import Landing

_CHANGE_TYPES = ("insert", "update", "delete")


def upsert_files(
    landing: Landing,
    feed: Feed,
    warehouse: Warehouse,
    target_table: str,
    rejects_table: str,
    key_columns: list[str],
) -> None:
    """Upsert the latest record for each incoming key, replacing all existing rows with that key.

    The latest record comes from the most recently modified file; ties go to the greater file name,
    then the greater record number. ``rejects_table`` is overwritten with the records that are
    invalid or have a null key. Records are parsed before the join with the file listing, so only
    typed rows are shuffled.
    """
    has_key = forall(
        array(*(column(name).isNotNull() for name in key_columns)), lambda x: x
    )
    reason = coalesce("fault", when(~has_key, "null_key"))
    file_mtimes = landing.csv_files().select("file_name", "last_modified")
    validated = validate_data_records(landing.unmatched_records(), feed).select(
        "file_name",
        "record_no",
        *map(quoted, feed.columns),
        reason.alias("reason"),
        when(reason.isNotNull(), col("record_text")).alias("record_text"),
    )
    with warehouse.transaction() as transaction:
        validated = materialize(validated)
        valid = validated.where(isnull("reason")).drop("reason", "record_text")
        timestamped = join_lookup(valid, file_mtimes, ["file_name"])
        latest = latest_per_key(
            timestamped, key_columns, ["last_modified", "file_name", "record_no"]
        )
        latest = materialize(latest.drop("last_modified", "record_no"))
        transaction.create(target_table, feed.schema)
        transaction.add_column(target_table, "file_name", StringType())
        record_statuses = validated.select(
            "file_name", "record_no", "reason", "record_text"
        )
        rejected = join_lookup(
            record_statuses.dropna(subset="reason"), file_mtimes, ["file_name"], "semi"
        )
        run_concurrently(
            warehouse.spark,
            partial(
                transaction.replace_keys,
                target_table,
                latest.select(*key_columns),
                latest,
            ),
            partial(transaction.replace, rejects_table, rejected),
        )


def merge_rows(
    warehouse: Warehouse, table: str, updates: DataFrame, key_columns: list[str]
) -> None:
    """Upsert materialized ``updates``, replacing all existing rows with a matching key."""
    warehouse.commit(
        Transaction.replace_keys,
        table,
        updates.select(*key_columns).distinct(),
        updates,
    )


def filter_supported_changes(changes: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes of a change log, with an ``is_deleted`` flag."""
    change_type = col("change_type")
    return changes.where(change_type.isin(*_CHANGE_TYPES)).withColumn(
        "is_deleted", change_type == "delete"
    )


def merge_changes(
    warehouse: Warehouse, table: str, changes: DataFrame, key_columns: list[str]
) -> None:
    """Merge a change log, applying the change with the highest ``change_id`` for each key.

    The table's ``updated_at`` is set from the change's ``changed_at``.
    """
    with warehouse.transaction() as transaction:
        latest_changes = materialize(
            latest_per_key(
                filter_supported_changes(changes), key_columns, ["change_id"]
            )
        )
        upserts = latest_changes.where("NOT is_deleted").withColumnRenamed(
            "changed_at", "updated_at"
        )
        transaction.replace_keys(table, latest_changes.select(*key_columns), upserts)


def build_status_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order statuses from a snapshot and its change log.

    Changes are ordered by ``change_id``, not by timestamp. Range slicing also splits orders with
    very many changes, so no single task has to sort a whole skewed key.
    """
    snapshot = orders.selectExpr(
        "order_number",
        "CAST(NULL AS BIGINT) AS change_id",
        "updated_at AS valid_from",
        "order_status",
        "false AS is_deleted",
    )
    change_events = filter_supported_changes(changes).selectExpr(
        "order_number",
        "change_id",
        "changed_at AS valid_from",
        "if(is_deleted, NULL, order_status) AS order_status",
        "is_deleted",
    )
    states = snapshot.unionByName(change_events.distinct()).withColumn(
        "in_log", isnotnull("change_id")
    )
    partition_by = ["order_number"]
    order_by = ["in_log", "change_id"]
    state_expr = "struct(order_status, is_deleted)"
    with_previous = with_sliced_window_columns(
        slice_by_range(states, *partition_by, *order_by),
        partition_by,
        order_by,
        last_before={"previous": state_expr},
    )
    versions = with_sliced_window_columns(
        with_previous.where(f"{state_expr} IS DISTINCT FROM previous"),
        partition_by,
        order_by,
        running_sum={"version_no": "1"},
        first_after={"next": "struct(valid_from)"},
    )
    return versions.select(
        "order_number",
        col("version_no").cast("int"),
        "order_status",
        "is_deleted",
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        isnull("next").alias("is_current"),
    )
