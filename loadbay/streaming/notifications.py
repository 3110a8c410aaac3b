"""Streaming jobs over bucket notifications, which may be late, out of order or duplicated."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.keys import is_csv, has_any_prefix, extract_sender, extract_zone
from loadbay.functions.times import utc_timestamp_literal, floor_time, seconds_between
from loadbay.operators.joins import join_lookup, build_pushdown_filter
from loadbay.operators.sequences import (
    assign_session_numbers,
    slice_by_range,
    with_sliced_window_columns,
)
from loadbay.scratch import materialize
from loadbay.sinks.warehouse import Transaction, Warehouse
from loadbay.sources.inventories import WRITE_EVENTS
from loadbay.streaming.delivery import (
    start_transactional_stream,
    deduplicate_stream,
    add_to_totals,
)
from loadbay.streaming.revisions import (
    create_revision_table,
    net_counts,
    write_revisions,
    get_current_rows,
)

LATENESS_THRESHOLD = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)
LOAD_DEADLINE = timedelta(hours=24)


def maintain_listing(
    events: DataFrame, warehouse: Warehouse, table: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest event per key. Use ``read_current_listing`` to get existing objects.

    Each batch appends one row per key without reading the table. Deleted keys are kept as
    tombstones so that an older, late-arriving write cannot restore them.
    """
    object_events = events.where(
        col("event_type").isin(*WRITE_EVENTS, "delete")
    ).select(
        "object_key",
        col("event_time").alias("last_modified"),
        "event_id",
        (col("event_type") == "delete").alias("is_deleted"),
        "size_bytes",
    )
    warehouse.create(table, f"{object_events.schema.toDDL()}, writes bigint")

    def append_events(transaction: Transaction, batch: DataFrame) -> None:
        write_count = (~col("is_deleted")).cast("bigint")
        transaction.append(
            table, _get_latest_events(batch.withColumn("writes", write_count))
        )

    return start_transactional_stream(
        deduplicate_stream(object_events),
        warehouse,
        table,
        append_events,
        "update",
        every,
        _get_latest_events,
    )


def read_current_listing(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the objects that currently exist, from the table written by ``maintain_listing``."""
    existing_objects = _get_latest_events(warehouse.read(table)).where("NOT is_deleted")
    return existing_objects.select(
        "object_key", "size_bytes", "last_modified", "writes"
    )


def _get_latest_events(events: DataFrame) -> DataFrame:
    latest_event = F.max(
        struct("last_modified", "event_id", "is_deleted", "size_bytes")
    )
    per_key = events.groupBy("object_key").agg(
        latest_event.alias("latest"), F.sum("writes").alias("writes")
    )
    return per_key.select("object_key", "latest.*", "writes")


def count_hourly_arrivals(
    events: DataFrame, warehouse: Warehouse, table: str, every: str | None = None
) -> StreamingQuery:
    """Maintain totals of uploads, bytes and late notifications per zone and upload hour."""
    event_time = col("event_time")
    uploads = _filter_uploads(events).select(
        "event_id",
        extract_zone(col("object_key")).alias("zone"),
        floor_time(event_time, timedelta(hours=1)).alias("hour_start"),
        coalesce("size_bytes", lit(0)).alias("total_bytes"),
        (col("received_at") > event_time + lit(LATENESS_THRESHOLD))
        .cast("int")
        .alias("late_uploads"),
    )
    warehouse.create(
        table,
        "zone string, hour_start timestamp_ntz, uploads bigint, total_bytes bigint, "
        "late_uploads bigint",
    )

    def update_totals(transaction: Transaction, batch: DataFrame) -> None:
        deltas = batch.drop("event_id").withColumn("uploads", lit(1))
        transaction.replace(
            table, add_to_totals(transaction, table, ["zone", "hour_start"], deltas)
        )

    return start_transactional_stream(
        deduplicate_stream(uploads), warehouse, table, update_totals, "update", every
    )


def sessionize_uploads(
    events: DataFrame, warehouse: Warehouse, table: str, every: str | None = None
) -> StreamingQuery:
    """Maintain CSV upload sessions per sender. A late upload may merge two sessions into one.

    Each batch is pre-aggregated to one interval per sender and half hour, then merged with those
    senders' nearby sessions. Only changed sessions are written; read the table with
    ``get_current_rows``.
    """
    object_key = col("object_key")
    session_keys = ["zone", "sender"]
    uploads = (
        _filter_uploads(events)
        .where(is_csv(object_key) & extract_sender(object_key).isNotNull())
        .select(
            "event_id",
            extract_zone(object_key).alias("zone"),
            extract_sender(object_key).alias("sender"),
            col("event_time").alias("started_at"),
            coalesce("size_bytes", lit(0)).alias("total_bytes"),
        )
    )
    create_revision_table(
        warehouse,
        table,
        "zone string, sender string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "uploads bigint, total_bytes bigint",
        "sender",
        "ended_at",
    )

    def aggregate_intervals(intervals: DataFrame, group_column: str) -> DataFrame:
        aggregated = intervals.groupBy(*session_keys, group_column).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("uploads").alias("uploads"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        return aggregated.drop(group_column)

    def merge_sessions(transaction: Transaction, batch: DataFrame) -> None:
        started_at = col("started_at")
        interval_columns = {
            "ended_at": started_at,
            "uploads": lit(1),
            "period": floor_time(started_at, SESSION_GAP),
        }
        intervals = materialize(
            aggregate_intervals(batch.withColumns(interval_columns), "period"),
            warehouse.spark,
        )
        min_start, max_end = intervals.agg(F.min(started_at), F.max("ended_at")).first()
        if min_start is None:
            return
        candidates = transaction.read(table).where(
            build_pushdown_filter(intervals, "sender")
            & (col("ended_at") >= utc_timestamp_literal(min_start) - lit(SESSION_GAP))
            & (started_at <= utc_timestamp_literal(max_end) + lit(SESSION_GAP))
        )
        stored_revisions = candidates.join(
            intervals.select(*session_keys).distinct(), session_keys, "semi"
        )
        sessionized = assign_session_numbers(
            intervals.unionByName(get_current_rows(stored_revisions)),
            session_keys,
            SESSION_GAP,
        )
        write_revisions(
            transaction,
            table,
            stored_revisions,
            aggregate_intervals(sessionized, "session_no"),
        )

    return start_transactional_stream(
        deduplicate_stream(uploads),
        warehouse,
        table,
        merge_sessions,
        "update",
        every,
        net_counts,
    )


def match_uploads_to_loads(
    events: DataFrame,
    ledger: DataFrame,
    prefixes: Sequence[str],
    warehouse: Warehouse,
    table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Match each CSV upload under the prefixes to its first ledger entry within the next 24 hours.

    A stream-stream outer join would require a watermark and would pair every upload of a key with
    every load of it. Instead, both streams are appended to one stored timeline per key. For the
    keys in a batch, a window lookup finds the next load after each upload. Only changed matches are
    written; read the table with ``get_current_rows``.
    """
    object_key = col("object_key")
    uploads = _filter_uploads(events).selectExpr(
        "object_key", "event_time AS time", "false AS is_load", "event_id AS id"
    )
    loads = ledger.where(isnotnull("load_timestamp")).selectExpr(
        "file_name AS object_key", "load_timestamp AS time", "true AS is_load", "id"
    )
    timeline_events = uploads.unionByName(loads).where(
        is_csv(object_key) & has_any_prefix(object_key, prefixes)
    )
    timeline_table = f"{table}_timeline"
    order_by = ["time", "is_load", "id"]
    warehouse.create(timeline_table, timeline_events.schema, "object_key")
    create_revision_table(
        warehouse,
        table,
        "event_id bigint, object_key string, ledger_id bigint, wait_seconds bigint, "
        "overdue boolean",
        "object_key",
    )

    def update_matches(transaction: Transaction, batch: DataFrame) -> None:
        batch_keys = (
            transaction.append(timeline_table, batch.distinct())
            .select(object_key)
            .distinct()
        )
        pushdown_filter = build_pushdown_filter(batch_keys, "object_key")

        def read_affected_rows(table_name: str) -> DataFrame:
            return join_lookup(
                transaction.read(table_name).where(pushdown_filter),
                batch_keys,
                ["object_key"],
                "semi",
            )

        affected_events = read_affected_rows(timeline_table).distinct()
        with_next_load = with_sliced_window_columns(
            slice_by_range(affected_events, "object_key", *order_by),
            ["object_key"],
            order_by,
            first_after={"load": "if(is_load, struct(time, id), NULL)"},
        )
        is_within_deadline = col("load.time") <= col("time") + lit(LOAD_DEADLINE)
        matched_load = when(is_within_deadline, col("load"))
        matches = with_next_load.where("NOT is_load").select(
            col("id").alias("event_id"),
            object_key,
            matched_load["id"].alias("ledger_id"),
            seconds_between(col("time"), matched_load["time"]).alias("wait_seconds"),
            matched_load.isNull().alias("overdue"),
        )
        write_revisions(transaction, table, read_affected_rows(table), matches)

    return start_transactional_stream(
        timeline_events, warehouse, table, update_matches, every=every, fold=net_counts
    )


def _filter_uploads(events: DataFrame) -> DataFrame:
    return events.where(col("event_type").isin(*WRITE_EVENTS))
