"""Diagnose why a load failed and which other files will fail once the first is fixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from loadbay.functions.keys import is_valid_ledger_name
from loadbay.functions.times import utc_timestamp_literal, utc_now
from loadbay.operators.records import Feed, validate_data_records
from loadbay.operators.sequences import slice_by_range, with_sliced_window_columns
from loadbay.plans.loading import loader
from loadbay.plans.loading.loader import LoadPolicy
from loadbay.plans.loading.salvage import build_quarantine_rows
from loadbay.scratch import materialize, materialize_with_metrics
from loadbay.sinks.ledger import create_ledger
from loadbay.sinks.warehouse import Transaction, Warehouse
from loadbay.sources.landing import Landing


def fault_table_name(ledger: str) -> str:
    return f"{ledger}_faults"


def load_and_diagnose(
    landing: Landing,
    feed: Feed,
    warehouse: Warehouse,
    target: str,
    ledger: str,
    policy: LoadPolicy = loader.STRICT_POLICY,
) -> tuple[DataFrame, DataFrame]:
    """Load as ``load_files`` does, then run ``diagnose_faults`` on failed and unattempted files.

    Returns the report and the faults. Faults are appended to ``fault_table_name(ledger)`` with the
    report's ``run_at``. Unlike a regular load, this also reads the files after the first invalid one.
    """
    create_ledger(warehouse, ledger)
    run_at = utc_now()

    def load(transaction: Transaction) -> tuple[DataFrame, DataFrame]:
        report = loader.load_within(
            transaction, landing, feed, target, ledger, policy, run_at
        )
        not_loaded = report.where(
            col("status").isin(loader.FAILED, loader.NOT_ATTEMPTED)
        )
        files = landing.csv_files().join(not_loaded, "file_name", "semi")
        faults = diagnose_faults(landing, files, feed).withColumn(
            "run_at", utc_timestamp_literal(run_at)
        )
        return report, transaction.append(fault_table_name(ledger), faults)

    return warehouse.commit(load)


def diagnose_faults(landing: Landing, files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per invalid file in ``files``, describing its first invalid record.

    The columns are ``file_name``, ``reason``, ``record_no``, the offending ``column_name``,
    ``record_text``, ``stopped_run`` (true for the first invalid file in key order) and
    ``blocked_files`` (the number of valid files between it and the next invalid one). A file whose
    key is too long is not read, so its record details are null.
    """
    file_name = col("file_name")
    files, metrics = materialize_with_metrics(files, files="count(*)")
    validated = validate_data_records(
        landing.records(files.where(is_valid_ledger_name(file_name))), feed
    )
    first_fault = F.min(struct("record_no", "fault", "record_text")).alias("first")
    file_faults = (
        validated.dropna(subset="fault")
        .groupBy(file_name)
        .agg(first_fault)
        .select(file_name, "first.*")
    )
    reason = lit(loader.KEY_TOO_LONG).alias("reason")
    long_key_files = files.where(~is_valid_ledger_name(file_name)).select(
        file_name, reason
    )
    invalid_files = build_quarantine_rows(file_faults, feed).unionByName(
        long_key_files, allowMissingColumns=True
    )

    order_by = ["file_name"]
    sliced = slice_by_range(files.select(file_name), *order_by)
    numbered = with_sliced_window_columns(
        sliced, [], order_by, running_sum={"place": "1"}
    )
    numbered_faults = materialize(numbered.join(invalid_files, order_by))
    with_lag_lead = with_sliced_window_columns(
        numbered_faults,
        [],
        order_by,
        last_before={"previous": "place"},
        first_after={"next": "place"},
    )
    return with_lag_lead.selectExpr(
        "file_name",
        "reason",
        "record_no",
        "column_name",
        "record_text",
        "previous IS NULL AS stopped_run",
        f"nvl(next - 1, {metrics['files']}) - place AS blocked_files",
    )
