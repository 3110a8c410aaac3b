"""Monthly sales aggregation over the loaded orders table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from loadbay.functions.dates import format_month, parse_date
from loadbay.operators.joins import join_lookup
from loadbay.operators.rows import normalize_dates
from loadbay.sales import (
    MONEY_TYPE,
    ORDER_COLUMNS,
    ORDER_DATE_COLUMN,
    line_amount,
    total_units,
)


def aggregate_monthly_sales(orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Deduplicate order rows and total them by month and product line, by month, and overall."""
    deduplicated_df = normalize_dates(
        orders_df.select(*ORDER_COLUMNS), ORDER_DATE_COLUMN
    ).distinct()
    sales_df = deduplicated_df.select(
        format_month(parse_date(col(ORDER_DATE_COLUMN))).alias("order_month"),
        "product_code",
        "order_number",
        "quantity",
        line_amount().alias("amount"),
    )
    product_lines_df = products_df.select("product_code", "product_line")
    enriched_df = join_lookup(sales_df, product_lines_df, ["product_code"], "left")
    grouping_id = F.grouping_id()
    grain = (
        when(grouping_id == 0, "month_line")
        .when(grouping_id == 1, "month")
        .otherwise("total")
    )
    totals_df = enriched_df.rollup("order_month", "product_line").agg(
        grain.alias("grain"),
        count("*").alias("row_count"),
        count_distinct("order_number").alias("order_count"),
        total_units().alias("units"),
        F.sum("amount").cast(MONEY_TYPE).alias("amount"),
    )
    return totals_df.where("row_count > 0").select(
        "grain", *totals_df.drop("grain").columns
    )
