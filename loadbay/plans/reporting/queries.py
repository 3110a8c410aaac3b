"""Reporting queries over the warehouse orders table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from loadbay.functions.dates import format_month, parse_date
from loadbay.plans.reporting import profiles, star, summary
from loadbay.sales import ORDER_DATE_COLUMN
from loadbay.sources.dataset import Dataset


def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month and product line, ignoring duplicate rows from reloads."""
    dataset = Dataset(spark, data_dir)
    totals_df = summary.aggregate_monthly_sales(
        dataset.table("warehouse_orders"), dataset.table("source_products")
    )
    return dataset.warehouse().save("monthly_sales", totals_df)


def build_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales star schema in two batches, replay the second, and return the joined facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    orders_df = dataset.table("warehouse_orders")
    dimension_sources = {
        star.CUSTOMER_DIMENSION: dataset.table("source_customers"),
        star.PRODUCT_DIMENSION: dataset.table("source_products"),
    }
    is_first_batch = (parse_date(col(ORDER_DATE_COLUMN)) < date(2024, 4, 1)).eqNullSafe(
        True
    )
    for batch_filter in is_first_batch, ~is_first_batch, ~is_first_batch:
        star.load_star_schema(
            warehouse, orders_df.where(batch_filter), dimension_sources
        )
    return star.read_star_schema(warehouse, *dimension_sources)


def profile_warehouse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, empty-string and distinct counts, min, max and max length for every column."""
    return profiles.profile_columns(Dataset(spark, data_dir).table("warehouse_orders"))


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per month and overall, as a cheap post-load check."""
    month = coalesce(format_month(parse_date(col(ORDER_DATE_COLUMN))), lit("none"))
    orders_df = (
        Dataset(spark, data_dir)
        .table("warehouse_orders")
        .withColumn("order_month", month)
    )
    count_cols = {"order_count": "order_number", "customer_count": "customer_id"}
    return profiles.estimate_distinct_counts(orders_df, "order_month", count_cols)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per product, as bounds for detecting prices in the wrong unit."""
    orders_df = Dataset(spark, data_dir).table("warehouse_orders")
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    return profiles.estimate_quantiles(
        orders_df, "product_code", "price_each", "prices", quantiles
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in at least 1% of rows that would cause skew in a candidate partition key."""
    key_columns = [
        "order_number",
        "orderdate",
        "customer_id",
        "product_code",
        "order_status",
    ]
    return profiles.find_frequent_values(
        Dataset(spark, data_dir).table("warehouse_orders"), key_columns
    )
