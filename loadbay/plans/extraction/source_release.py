"""Export orders, order lines and customers as a single, referentially consistent release."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from loadbay.concurrency import run_concurrently
from loadbay.operators.joins import join_lookup
from loadbay.sales import MONEY_TYPE, total_amount
from loadbay.scratch import materialize
from loadbay.sinks.releases import Release

_EXPORTS = ("orders", "lines", "customers")


def build_consistent_exports(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, cutoff: date
) -> dict[str, DataFrame]:
    """Select orders with a null date or a date before ``cutoff``, plus their lines and customers.

    The orders are materialized once, so all three exports are based on the same snapshot of them
    even if the source changes during the export.
    """
    orders = materialize(
        orders.where(isnull("order_date") | (col("order_date") < cutoff))
    )
    lines = join_lookup(lines, orders.select("order_number"), ["order_number"], "semi")
    customers = customers.join(
        orders.select("customer_id").distinct(), "customer_id", "semi"
    )
    return dict(zip(_EXPORTS, (orders, lines, customers)))


def summarize_orders(release: Release) -> DataFrame:
    """Read a release's files and return each order with its customer name and line totals."""
    read_tasks = (partial(release.read, export) for export in _EXPORTS)
    orders, lines, customers = run_concurrently(release.spark, *read_tasks)
    totals = lines.groupBy("order_number").agg(
        count("*").alias("line_count"), total_amount().alias("amount")
    )
    customer_names = customers.select("customer_id", "customer_name")
    enriched_orders = join_lookup(orders, customer_names, ["customer_id"], "left")
    return enriched_orders.join(totals, "order_number", "left").select(
        lit(release.number).alias("release_no"),
        "order_number",
        "order_date",
        "remarks",
        "customer_name",
        coalesce("line_count", lit(0)).alias("line_count"),
        coalesce("amount", lit(0)).cast(MONEY_TYPE).alias("amount"),
    )
