"""Streaming jobs over the source database's change data capture (CDC) log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from loadbay.operators.joins import build_pushdown_filter
from loadbay.operators.rows import latest_per_key
from loadbay.plans.maintenance.merges import filter_supported_changes
from loadbay.sales import MONEY_TYPE, total_amount
from loadbay.scratch import materialize
from loadbay.sinks.warehouse import Transaction, Warehouse
from loadbay.streaming.delivery import start_transactional_stream, add_to_totals

_STATE_COLUMNS = ["change_id", "order_status", "is_deleted"]


def maintain_order_status_totals(
    changes: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    warehouse: Warehouse,
    table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the order count and amount per status, starting from a snapshot of the source.

    Each micro-batch moves only the orders it contains from their old status to their new one. The
    snapshot is written once, on the first start, and later states go to an append-only table, so
    neither is rewritten. Both are clustered by order number, so a small batch reads only the pages
    that contain its orders.
    """
    snapshot_table = f"{table}_snapshot"
    history_table = f"{table}_changed"
    change_log = filter_supported_changes(changes).select(
        "order_number", *_STATE_COLUMNS
    )
    with warehouse.transaction() as transaction:
        if not transaction.exists(table):
            order_amounts = _with_order_values(orders, order_lines)
            for table_name, df in (snapshot_table, order_amounts), (
                history_table,
                change_log,
            ):
                transaction.create(table_name, df.schema)
                transaction.cluster(table_name, "order_number")
            snapshot = transaction.append(snapshot_table, order_amounts)
            totals = (
                snapshot.where("NOT is_deleted")
                .groupBy("order_status")
                .agg(
                    count("*").alias("order_count"),
                    F.sum("amount").cast(MONEY_TYPE).alias("amount"),
                )
            )
            transaction.append(table, totals)

    def apply_changes(transaction: Transaction, batch: DataFrame) -> None:
        latest_states = materialize(_get_latest_states(batch), warehouse.spark)
        pushdown_filter = build_pushdown_filter(latest_states, "order_number")
        history = (
            transaction.read(history_table)
            .where(pushdown_filter)
            .join(latest_states, "order_number", "semi")
        )
        previous_states = _get_latest_states(history).select(
            "order_number", struct(*_STATE_COLUMNS).alias("earlier")
        )
        initial_states = (
            transaction.read(snapshot_table)
            .where(pushdown_filter)
            .select("order_number", "amount", struct(*_STATE_COLUMNS).alias("initial"))
        )
        transitions = materialize(
            latest_states.join(previous_states, "order_number", "left")
            .where("earlier IS NULL OR change_id > earlier.change_id")
            .join(initial_states, "order_number", "left")
        )
        decrements = _compute_status_deltas(
            transitions, coalesce("earlier", "initial"), -1
        )
        increments = _compute_status_deltas(transitions, struct(*_STATE_COLUMNS), 1)
        totals = add_to_totals(
            transaction, table, ["order_status"], decrements.union(increments)
        )
        transaction.replace(table, totals.where("order_count > 0"))
        transaction.append(history_table, transitions)

    return start_transactional_stream(
        change_log, warehouse, table, apply_changes, every=every
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    return latest_per_key(states, ["order_number"], ["change_id"])


def _with_order_values(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return each order's initial state and total amount.

    Orphaned lines are kept as a deleted order, because a later insert may create that order.
    """
    amounts = order_lines.groupBy("order_number").agg(total_amount().alias("amount"))
    existing_orders = orders.select(
        "order_number", "order_status", lit(False).alias("is_deleted")
    )
    return existing_orders.join(amounts, "order_number", "full").select(
        "order_number",
        lit(None).cast("bigint").alias("change_id"),
        "order_status",
        coalesce("is_deleted", lit(True)).alias("is_deleted"),
        coalesce("amount", lit(0)).alias("amount"),
    )


def _compute_status_deltas(
    transitions: DataFrame, state: Column, sign: int
) -> DataFrame:
    amount = coalesce("amount", lit(0))
    return transitions.where(~state["is_deleted"]).select(
        state["order_status"].alias("order_status"),
        lit(sign).alias("order_count"),
        (amount if sign > 0 else -amount).alias("amount"),
    )
