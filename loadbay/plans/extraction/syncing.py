"""Sync the warehouse's sales rows with the source using change data capture (CDC) on orders."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from loadbay.functions.dates import format_timestamp_text
from loadbay.functions.times import utc_timestamp_literal
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import Feed
from loadbay.operators.rows import latest_per_key, normalize_dates
from loadbay.plans.loading.loader import load_export_parts
from loadbay.plans.maintenance.merges import filter_supported_changes
from loadbay.sales import ORDER_COLUMNS, ORDER_DATE_COLUMN, ORDER_SCHEMA
from loadbay.scratch import materialize_with_metrics
from loadbay.sinks.exports import publish_folder
from loadbay.sinks.ledger import LEDGER_SCHEMA
from loadbay.sinks.warehouse import Transaction, Warehouse
from loadbay.sources.bucket import Bucket
from loadbay.storage import Location

# Each order is sent as one version record with its ``change_id``, plus one record per order line
# with a null ``change_id``. A deleted order has only the version record, which acts as a tombstone.
CHANGE_FEED = Feed(
    StructType([*ORDER_SCHEMA]).add("change_id", "long"), header=True, null_marker=None
)

_ORDER_KEY = ["order_number"]
_VERSION_SCHEMA = StructType().add("order_number", "long").add("change_id", "long")


@dataclass(frozen=True)
class SalesSync:
    """Stages changed orders as CSV under ``prefix`` in ``bucket`` and merges them into ``target``.

    The change log watermark is stored with the target, so a run's rows, ledger entries and
    watermark are committed atomically. ``<target>_versions`` tracks each order's latest change,
    including deletes, so that stale, late-arriving changes are skipped.
    """

    warehouse: Warehouse
    target: str
    ledger: str
    bucket: Location
    prefix: str = "changes/"

    def start(self, sales: DataFrame) -> None:
        """Load the initial snapshot of sales rows as run 0, unless already initialized."""
        with self.warehouse.transaction() as transaction:
            if self._mark not in transaction.marks:
                snapshot = normalize_dates(sales, ORDER_DATE_COLUMN).select(
                    *ORDER_COLUMNS
                )
                transaction.replace(self.target, snapshot.withColumn("run_no", lit(0)))
                transaction.mark_derived(self.target, "run_no")
                transaction.create(self.ledger, LEDGER_SCHEMA)
                transaction.create(self._versions, _VERSION_SCHEMA)
                transaction.marks[self._mark] = {"run_no": 0}

    def run(
        self, changes: DataFrame, lines: DataFrame, cutoff: datetime | None = None
    ) -> None:
        """Publish, load and apply the changes made before ``cutoff``, or all changes if it is None.

        A run resumes from the saved watermark and also picks up late-arriving changes logged since
        the previous run. It is a no-op if the cutoff has not advanced and no changes are pending,
        so reruns are idempotent.
        """
        self.warehouse.commit(
            self._run, filter_supported_changes(changes), lines, cutoff
        )

    @property
    def _mark(self) -> str:
        return f"sync:{self.target}"

    @property
    def _versions(self) -> str:
        return f"{self.target}_versions"

    def _run(
        self,
        transaction: Transaction,
        changes: DataFrame,
        lines: DataFrame,
        cutoff: datetime | None,
    ) -> None:
        watermark = transaction.marks[self._mark]
        changed_at = col("changed_at")
        change_id = col("change_id")
        max_change_id, max_changed_at = changes.agg(
            F.max(change_id), F.max(changed_at).cast("string")
        ).first()
        if max_change_id is None:
            return
        end_time = (
            cutoff - timedelta(microseconds=1)
            if cutoff
            else datetime.fromisoformat(max_changed_at)
        )
        if watermark["run_no"]:
            last_end_time = datetime.fromisoformat(watermark["through"])
            changes = changes.where(
                (changed_at > utc_timestamp_literal(last_end_time))
                | (change_id > watermark["log_end"])
            )
            end_time = max(end_time, last_end_time)
        pending = changes.where(
            (changed_at <= utc_timestamp_literal(end_time))
            & (change_id <= max_change_id)
        )
        latest_changes, metrics = materialize_with_metrics(
            latest_per_key(pending, _ORDER_KEY, ["change_id"]), orders="count(*)"
        )
        run_no = watermark["run_no"] + 1
        if metrics["orders"]:
            run_folder = f"{self.prefix}run-{run_no:06}"
            publish_folder(
                _build_change_records(latest_changes, lines), self.bucket / run_folder
            )
            self._apply(transaction, f"{run_folder}/", run_no)
        elif end_time.isoformat() == watermark.get("through"):
            return
        new_watermark = {
            "run_no": run_no,
            "through": end_time.isoformat(),
            "log_end": max_change_id,
        }
        transaction.marks[self._mark] = new_watermark

    def _apply(self, transaction: Transaction, prefix: str, run_no: int) -> None:
        """Load the published files into a temporary staging table and merge it into the target."""
        staging_table = f"{self.target}_delivery"
        files = Bucket.open(transaction.spark, self.bucket, prefix, accept_crlf=False)
        load_export_parts(transaction, files, CHANGE_FEED, staging_table, self.ledger)
        records = transaction.read(staging_table)
        transaction.drop(staging_table)

        incoming_versions = records.select(_VERSION_SCHEMA.names).dropna()
        existing_versions = transaction.read(self._versions).join(
            incoming_versions, _ORDER_KEY, "semi"
        )
        applied_versions = existing_versions.groupBy(*_ORDER_KEY).agg(
            F.max("change_id").alias("applied")
        )
        newer_versions = incoming_versions.join(
            applied_versions, _ORDER_KEY, "left"
        ).where("applied IS NULL OR change_id > applied")
        changed_keys = transaction.append(self._versions, newer_versions).select(
            *_ORDER_KEY
        )
        new_rows = join_lookup(
            records.where("change_id IS NULL"), changed_keys, _ORDER_KEY, "semi"
        )
        transaction.replace_keys(
            self.target, changed_keys, new_rows.withColumn("run_no", lit(run_no))
        )


def _build_change_records(latest_changes: DataFrame, lines: DataFrame) -> DataFrame:
    upserts = latest_changes.where("NOT is_deleted")
    formatted_orders = upserts.withColumn(
        ORDER_DATE_COLUMN, format_timestamp_text(col("order_date"))
    )
    line_records = join_lookup(lines, formatted_orders, _ORDER_KEY).select(
        *ORDER_COLUMNS
    )
    return line_records.unionByName(
        latest_changes.select(_VERSION_SCHEMA.names), allowMissingColumns=True
    )
