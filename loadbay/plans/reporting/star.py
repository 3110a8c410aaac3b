"""Sales star schema: a fact table and dimensions with stable surrogate keys."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.concurrency import run_concurrently
from loadbay.functions.dates import parse_date
from loadbay.operators.joins import join_lookup
from loadbay.operators.rows import normalize_dates
from loadbay.operators.sequences import add_row_numbers
from loadbay.sales import MONEY_TYPE, ORDER_COLUMNS, ORDER_DATE_COLUMN, ORDER_LINE_KEY, line_amount
from loadbay.scratch import materialize_with_metrics
from loadbay.sinks.warehouse import Snapshot, Transaction, Warehouse

FACT_TABLE = "sales_facts"

_UNKNOWN_KEY = 0


@dataclass(frozen=True)
class Dimension:
    """A dimension table mapping natural key ``member`` to surrogate ``key`` and ``attributes``."""

    table: str
    key: str
    member: str
    attributes: tuple[str, ...]


CUSTOMER_DIMENSION = Dimension("customer_dimension", "customer_key", "customer_id", ("country",))
PRODUCT_DIMENSION = Dimension("product_dimension", "product_key", "product_code", ("product_line",))


def load_star_schema(
    warehouse: Warehouse, orders_df: DataFrame, dimension_sources: Mapping[Dimension, DataFrame]
) -> None:
    """Insert new, deduplicated facts and their new dimension members in one transaction.

    Each fact stores a hash of its order row, with the date normalized, so overlapping or repeated
    loads are idempotent. New members get the next surrogate keys in natural key order. Their
    attributes come from the dimension's source, or are null if it has no match. A null natural key
    maps to surrogate key 0.
    """

    def load(transaction: Transaction) -> None:
        facts = _deduplicate_facts(orders_df, [dimension.member for dimension in dimension_sources])
        if transaction.exists(FACT_TABLE):
            facts = facts.join(transaction.read(FACT_TABLE), "row_digest", "anti")
        facts, metrics = materialize_with_metrics(facts, facts="count(*)")
        if transaction.exists(FACT_TABLE) and not metrics["facts"]:
            return
        tasks = (partial(_insert_dimension_members, transaction, facts, *entry) for entry in dimension_sources.items())
        run_concurrently(transaction.spark, *tasks)
        for dimension in dimension_sources:
            key_lookup_df = transaction.read(dimension.table).select(dimension.member, dimension.key)
            facts = join_lookup(facts, key_lookup_df, [dimension.member], "left").drop(dimension.member)
            facts = facts.fillna(_UNKNOWN_KEY, dimension.key)
        transaction.append(FACT_TABLE, facts)

    warehouse.commit(load)


def read_star_schema(warehouse: Warehouse, *dimensions: Dimension) -> DataFrame:
    """Return the facts joined to their dimensions, all read from one warehouse snapshot."""
    snapshot = Snapshot(warehouse)
    facts, dimension_cols = snapshot.read(FACT_TABLE), []
    for dimension in dimensions:
        facts = join_lookup(facts, snapshot.read(dimension.table), [dimension.key])
        dimension_cols += dimension.key, dimension.member, *dimension.attributes
    return facts.select(*ORDER_LINE_KEY, "order_day", *dimension_cols, "quantity", "amount")


def _deduplicate_facts(orders_df: DataFrame, natural_keys: list[str]) -> DataFrame:
    """Build distinct fact rows, shuffling a row hash instead of the long string columns."""
    row_hash = F.unhex(F.sha2(F.to_json(F.struct(*ORDER_COLUMNS)), 256))
    facts = normalize_dates(orders_df, ORDER_DATE_COLUMN).select(
        row_hash.alias("row_digest"),
        *ORDER_LINE_KEY,
        parse_date(F.col(ORDER_DATE_COLUMN)).alias("order_day"),
        *natural_keys,
        "quantity",
        line_amount().cast(MONEY_TYPE).alias("amount"),
    )
    return facts.distinct()


def _insert_dimension_members(
    transaction: Transaction, facts: DataFrame, dimension: Dimension, source: DataFrame
) -> None:
    table, surrogate_key, natural_key = dimension.table, dimension.key, dimension.member
    attributes_df = source.select(natural_key, *dimension.attributes)
    if not transaction.exists(table):
        unknown_member_df = transaction.spark.range(_UNKNOWN_KEY, _UNKNOWN_KEY + 1, numPartitions=1).toDF(surrogate_key)
        transaction.append(table, unknown_member_df.unionByName(attributes_df.limit(0), allowMissingColumns=True))
    existing_df = transaction.read(table)
    new_members_df = facts.select(natural_key).dropna().distinct().join(existing_df, natural_key, "anti")
    numbered_df = add_row_numbers(new_members_df, [], [natural_key], surrogate_key)
    keyed_df = numbered_df.withColumn(surrogate_key, F.col(surrogate_key) + existing_df.agg(F.max(surrogate_key)).scalar())
    transaction.append(table, keyed_df.join(attributes_df, natural_key, "left"))
