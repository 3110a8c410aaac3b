"""Build the sales export for external recipients, each of whom receives one country's rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from loadbay.functions.text import is_non_empty
from loadbay.operators.joins import join_lookup
from loadbay.sales import MONEY_TYPE, line_amount


def enrich_sales(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join order lines to their orders, adding customer and product line details where available.

    Lines with no matching order are dropped. A null or empty country becomes ``unknown``, so that
    every row has an output partition.
    """
    orders = orders.select("order_number", "customer_id", "order_date")
    customers = customers.select("customer_id", "customer_name", "country")
    products = products.select("product_code", "product_line")
    enriched = join_lookup(lines, products, ["product_code"], "left")
    enriched = join_lookup(enriched, orders, ["order_number"])
    enriched = join_lookup(enriched, customers, ["customer_id"], "left")
    country = col("country")
    return enriched.select(
        "order_number",
        "line_number",
        when(is_non_empty(country), country).otherwise("unknown").alias("country"),
        "order_date",
        "customer_name",
        "product_line",
        line_amount().cast(MONEY_TYPE).alias("amount"),
    )
