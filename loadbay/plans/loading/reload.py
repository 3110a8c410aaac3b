"""Reload files that were overwritten under the same key after they were loaded."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loadbay.concurrency import run_concurrently
from loadbay.functions.keys import is_valid_ledger_name
from loadbay.operators.records import Feed, get_well_formed_rows
from loadbay.operators.rows import quoted
from loadbay.scratch import materialize_with_metrics
from loadbay.sinks.ledger import summarize_loads_per_file, record_loads
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.landing import Landing


def find_stale_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files modified after their last recorded load time."""
    last_loads = summarize_loads_per_file(ledger).select("file_name", "last_loaded")
    return (
        files.join(last_loads, "file_name")
        .where("last_modified > last_loaded")
        .drop("last_loaded")
    )


def reload_stale_files(
    landing: Landing,
    feed: Feed,
    warehouse: Warehouse,
    target: str,
    ledger: str,
    clock: datetime | None = None,
) -> None:
    """Replace each stale file's rows with its current well-formed records and record the new load.

    The target must store each row's source file in ``file_name``. If it has a ``reloaded`` column,
    that is set to true for the new rows. Only data files with rows from a stale file are rewritten.
    """
    with warehouse.transaction() as transaction:
        stale_files, metrics = materialize_with_metrics(
            find_stale_files(landing.csv_files(), transaction.read(ledger)),
            files="count(*)",
        )
        if not metrics["files"]:
            return
        rows = get_well_formed_rows(landing.records(stale_files), feed).select(
            "file_name", *map(quoted, feed.columns), lit(True).alias("reloaded")
        )
        files_to_record = stale_files.where(is_valid_ledger_name(col("file_name")))
        run_concurrently(
            warehouse.spark,
            lambda: transaction.replace_keys(
                target, stale_files.select("file_name"), rows
            ),
            lambda: record_loads(transaction, ledger, files_to_record, clock),
        )
