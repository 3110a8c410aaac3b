"""Streaming jobs over incoming files and their records."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    sha2,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.keys import is_csv, has_any_prefix, extract_sender, extract_zone
from loadbay.operators.records import (
    BAD_DATE,
    Feed,
    validate_data_records,
    is_well_formed,
    get_well_formed_rows,
)
from loadbay.operators.rows import latest_per_key
from loadbay.plans.loading.loader import LoadPolicy, create_target, load_within
from loadbay.sales import LOADED_ZONES, ORDER_COLUMNS, ORDERS_FEED, line_amount
from loadbay.scratch import materialize
from loadbay.sinks.ledger import LEDGER_SCHEMA
from loadbay.sinks.warehouse import Transaction, Warehouse
from loadbay.sources.landing import Landing
from loadbay.streaming.delivery import (
    start_transactional_stream,
    deduplicate_stream,
    add_to_totals,
)

ALERT_THRESHOLD_PERCENT = 5

_LOAD_ONCE_POLICY = LoadPolicy(stop_at_failure=False, skip_loaded=True)


def load_arrivals(
    arrivals: DataFrame,
    landing_factory: Callable[[DataFrame], Landing],
    feed: Feed,
    warehouse: Warehouse,
    target_table: str,
    ledger_table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Load each file in a stream of listing rows atomically and exactly once.

    ``landing_factory`` maps a batch of listing rows to the landing area that holds their content,
    as ``Bucket.of_keys`` does. Failed files do not stop the stream and are recorded in the loader's
    report table.
    """
    with warehouse.transaction() as transaction:
        transaction.create(ledger_table, LEDGER_SCHEMA)
        transaction.cluster(ledger_table, "file_name")
        create_target(transaction, target_table, feed)

    def load_batch(transaction: Transaction, batch: DataFrame) -> None:
        latest_files = latest_per_key(batch, ["file_name"], ["last_modified"])
        objects = materialize(latest_files, warehouse.spark)
        load_within(
            transaction,
            landing_factory(objects),
            feed,
            target_table,
            ledger_table,
            _LOAD_ONCE_POLICY,
        )

    return start_transactional_stream(
        arrivals, warehouse, target_table, load_batch, every=every
    )


def monitor_rejects(
    records: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain invalid record counts per zone and sender, flagging high reject rates."""
    file_name = col("file_name")
    counts = (
        validate_data_records(records.where(is_csv(file_name)), feed)
        .groupBy(
            extract_zone(file_name).alias("zone"),
            extract_sender(file_name).alias("sender"),
        )
        .agg(
            count("*").alias("data_records"),
            count_if(~is_well_formed()).alias("unsound"),
            count_if(col("fault") == BAD_DATE).alias("bad_dates"),
            (count("fault") * 100 > count("*") * ALERT_THRESHOLD_PERCENT).alias(
                "alert"
            ),
        )
    )
    warehouse.create(table, counts.schema)

    def overwrite_counts(transaction: Transaction, batch: DataFrame) -> None:
        transaction.replace(table, batch)

    return start_transactional_stream(
        counts, warehouse, table, overwrite_counts, "complete", every
    )


def maintain_daily_sales(
    records: DataFrame, warehouse: Warehouse, table: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily sales totals, deduplicating rows and counting late ones on their order day."""
    file_name = col("file_name")
    rows = get_well_formed_rows(
        records.where(is_csv(file_name) & has_any_prefix(file_name, LOADED_ZONES)),
        ORDERS_FEED,
    )
    # Deduplication state retains every row, so hash the only column that can be long.
    sales = rows.withColumn("remarks", unhex(sha2("remarks", 256)))
    sales = sales.select(*ORDER_COLUMNS, "row_day").where(isnotnull("row_day"))
    schema = "order_day date, row_count bigint, units bigint, amount decimal(38,2)"
    warehouse.create(table, schema)

    def update_totals(transaction: Transaction, batch: DataFrame) -> None:
        deltas = batch.select(
            col("row_day").alias("order_day"),
            lit(1).alias("row_count"),
            coalesce("quantity", lit(0)).alias("units"),
            line_amount().alias("amount"),
        )
        transaction.replace(
            table, add_to_totals(transaction, table, ["order_day"], deltas)
        )

    return start_transactional_stream(
        deduplicate_stream(sales), warehouse, table, update_totals, "update", every
    )
