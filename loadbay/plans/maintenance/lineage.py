"""Backfill source file lineage for rows that are already loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from loadbay.operators.joins import join_lookup
from loadbay.operators.records import Feed, get_well_formed_rows
from loadbay.operators.rows import normalize_dates, quoted, repeat_rows
from loadbay.operators.sequences import slice_by_position, with_sliced_window_columns
from loadbay.scratch import materialize
from loadbay.sinks.ledger import summarize_loads_per_file
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.landing import Landing

_MAX_LEDGER_ID = 2**63 - 1


def backfill_file_names(
    landing: Landing,
    feed: Feed,
    warehouse: Warehouse,
    target_table: str,
    ledger_table: str,
) -> None:
    """Add ``file_name`` to a table that was loaded without it, so that files can be reloaded.

    Each load of a file is matched to one stored copy of each of its rows. If there are fewer copies
    than expected, files loaded earlier take priority; unmatched copies get null. Dates are
    normalized. This is a no-op if the table already has the column.
    """
    with warehouse.transaction() as transaction:
        existing = transaction.read(target_table)
        if "file_name" in existing.columns:
            return
        # Wrap the columns in a struct to make the join key null-safe.
        row_key = struct(*map(quoted, feed.columns)).alias("row")
        stored_counts = (
            normalize_dates(existing, feed.date_column)
            .select(row_key)
            .groupBy("row")
            .count()
        )
        stored_counts = materialize(stored_counts.withColumnRenamed("count", "stored"))

        loads = summarize_loads_per_file(transaction.read(ledger_table)).select(
            "file_name", "first_id", "loads"
        )
        files = landing.csv_files().join(loads, "file_name", "semi")
        expected_counts = (
            get_well_formed_rows(
                join_lookup(landing.records(files), loads, ["file_name"]), feed
            )
            .select(row_key, "file_name", "first_id", "loads")
            .groupBy("row", "file_name", "first_id")
            .agg(F.sum("loads").alias("claimed"))
        )
        allocations = _allocate_copies(
            stored_counts, materialize(expected_counts)
        ).select("row.*", "file_name", "copies")
        transaction.replace(
            target_table, repeat_rows(materialize(allocations), "copies")
        )


def _allocate_copies(stored_counts: DataFrame, expected_counts: DataFrame) -> DataFrame:
    """Allocate stored ``copies`` to files in load order; any remainder gets a null file name."""
    fallback = stored_counts.select(
        "*", col("stored").alias("claimed"), lit(_MAX_LEDGER_ID).alias("first_id")
    )
    candidates = join_lookup(expected_counts, stored_counts, ["row"]).unionByName(
        fallback, allowMissingColumns=True
    )
    cumulative = with_sliced_window_columns(
        slice_by_position(candidates, col("first_id")),
        ["row"],
        ["first_id"],
        running_sum={"claimed_so_far": "claimed"},
    )
    return cumulative.withColumn(
        "copies", expr("least(claimed, stored - claimed_so_far + claimed)")
    )
