"""Sales domain definitions for the bundled jobs: the order schema and the bucket layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructType

from loadbay.functions.dates import format_us_date
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import Feed

ORDER_SCHEMA = (
    StructType()
    .add("order_number", LongType())
    .add("line_number", IntegerType())
    .add("orderdate", StringType())
    .add("customer_id", LongType())
    .add("product_code", StringType())
    .add("quantity", IntegerType())
    .add("price_each", DecimalType(10, 2))
    .add("order_status", StringType())
    .add("remarks", StringType())
)
ORDER_COLUMNS = ORDER_SCHEMA.fieldNames()
ORDER_LINE_KEY = ["order_number", "line_number"]
ORDER_DATE_COLUMN = "orderdate"

# Bucket zones (key prefixes): point-of-sale data, internal exports, and inbound partner files.
DATA, EXPORT, INBOX = "data/", "export/", "inbox/"
LOADED_ZONES = (DATA, EXPORT)
ZONES_WITH_HEADERS = (EXPORT, INBOX)

ORDERS_FEED = Feed(ORDER_SCHEMA, ORDER_DATE_COLUMN, header=ZONES_WITH_HEADERS)
RAW_ORDERS_FEED = Feed(ORDER_SCHEMA, header=False)

# Maps partner column names to the canonical order columns.
PARTNER_COLUMN_ALIASES = {
    "order no": "order_number",
    "pos": "line_number",
    "placed": "orderdate",
    "account": "customer_id",
    "article": "product_code",
    "qty": "quantity",
    "unit price": "price_each",
    "state": "order_status",
    "memo": "remarks",
}

MONEY_TYPE = DecimalType(38, 2)


def line_amount() -> Column:
    """Return quantity times price as an exact decimal, or 0 if either is null."""
    return coalesce(col("quantity") * col("price_each"), lit(0))


def total_amount() -> Column:
    return F.sum(line_amount()).cast(MONEY_TYPE)


def total_units() -> Column:
    return F.sum(coalesce("quantity", lit(0)))


def build_sales_rows(orders_df: DataFrame, order_lines_df: DataFrame) -> DataFrame:
    """Inner-join lines to orders, returning ``ORDER_COLUMNS`` plus the typed ``order_date``."""
    joined_df = join_lookup(order_lines_df, orders_df, ["order_number"])
    formatted_df = joined_df.withColumn(
        ORDER_DATE_COLUMN, format_us_date(col("order_date"))
    )
    return formatted_df.select(*ORDER_COLUMNS, "order_date")
