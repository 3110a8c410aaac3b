"""Rebuild a lost table by replaying its ledger against the bucket."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from loadbay.concurrency import run_concurrently
from loadbay.functions.dates import is_invalid_date, normalize_date
from loadbay.functions.keys import has_any_prefix
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import BAD_DATE, Feed, validate_data_records
from loadbay.operators.rows import column, quoted, set_where
from loadbay.scratch import materialize
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.landing import Landing

FILE_MISSING = "file_missing"
FILE_CHANGED = "file_changed"


def rebuild_from_ledger(
    landing: Landing,
    feed: Feed,
    warehouse: Warehouse,
    target_table: str,
    ledger_table: str,
    skipped_table: str,
    normalize_prefixes: Sequence[str] = ("",),
) -> None:
    """Overwrite ``target_table`` with the rows of every recorded load, tagged with ``ledger_id``.

    Each file is read once, regardless of how often it was loaded. Dates are validated and
    normalized only for files under ``normalize_prefixes``. A load is skipped if its file is
    missing, was modified after the load, or contains an invalid record; ``skipped_table`` is
    overwritten with those loads and their ``reason`` and ``record_no``. Neither output table is
    read, and both become visible only when complete.
    """
    with warehouse.transaction() as transaction:
        files = landing.csv_files()
        skip_reason = when(isnull("last_modified"), FILE_MISSING).when(
            col("last_modified") > col("load_timestamp"), FILE_CHANGED
        )
        loads = join_lookup(
            transaction.read(ledger_table), files, ["file_name"], "left"
        ).select(
            col("id").alias("ledger_id"), "file_name", skip_reason.alias("obstacle")
        )
        files_to_read = materialize(
            files.join(loads.where("obstacle IS NULL"), "file_name", "semi")
        )
        parsed = materialize(
            _parse_records(landing.records(files_to_read), feed, normalize_prefixes)
        )
        first_error = F.min(struct("record_no", "fault")).alias("first")
        file_errors = (
            parsed.where("fault IS NOT NULL").groupBy("file_name").agg(first_error)
        )
        load_statuses = materialize(
            join_lookup(loads, file_errors, ["file_name"], "left").selectExpr(
                "ledger_id",
                "file_name",
                "nvl(obstacle, first.fault) AS reason",
                "first.record_no",
            )
        )
        replayable_loads = load_statuses.where("reason IS NULL").select(
            "ledger_id", "file_name"
        )
        lineage_columns = "ledger_id", "file_name", "record_no"
        columns = *lineage_columns, *map(quoted, feed.columns)
        rebuilt = join_lookup(parsed, replayable_loads, ["file_name"]).select(*columns)
        run_concurrently(
            warehouse.spark,
            partial(transaction.replace, target_table, rebuilt),
            partial(
                transaction.replace,
                skipped_table,
                load_statuses.where("reason IS NOT NULL"),
            ),
        )
        transaction.mark_derived(target_table, *lineage_columns)


def _parse_records(
    records: DataFrame, feed: Feed, normalize_prefixes: Sequence[str]
) -> DataFrame:
    parsed = validate_data_records(records, feed.without_dates()).drop("record_text")
    if feed.date_column is None:
        return parsed
    date = column(feed.date_column)
    should_normalize = has_any_prefix(col("file_name"), normalize_prefixes)
    error = coalesce("fault", when(should_normalize & is_invalid_date(date), BAD_DATE))
    validated = parsed.withColumn("fault", error)
    return set_where(
        validated, feed.date_column, normalize_date(date), should_normalize
    )
