"""CSV file loader: each file's rows and its ledger entry are committed atomically.

Files are parsed in batches, each in one parallel pass into a staging table, and all batches are
committed together. Validation runs on the staged rows, so a file cannot change between validation
and load. A run that stops at a failed file never reads the later batches.
"""

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when
from pyspark.sql.types import StructType

from loadbay.concurrency import run_concurrently
from loadbay.functions.keys import is_valid_ledger_name, is_csv
from loadbay.functions.times import utc_timestamp_literal, utc_now
from loadbay.operators.joins import join_lookup, build_pushdown_filter
from loadbay.operators.records import FAULTS, Feed
from loadbay.operators.rows import quoted
from loadbay.plans.loading.waves import FileBatch, plan_file_batches
from loadbay.scratch import materialize, materialize_with_metrics, store
from loadbay.settings import require_settings
from loadbay.sinks.database import append_to_tables
from loadbay.sinks.ledger import (
    create_database_ledger,
    create_ledger,
    get_max_ledger_id,
    build_ledger_entries,
    record_loads,
    filter_unrecorded_files,
)
from loadbay.sinks.tables import Catalog, RecordedTable
from loadbay.sinks.warehouse import (
    ConcurrentWriteError,
    StagedWrite,
    Transaction,
    Warehouse,
)
from loadbay.sources.bucket import Bucket
from loadbay.sources.database import Database
from loadbay.sources.landing import ValidatedRows, Landing, Materializer
from loadbay.storage import Location

LOADED = "loaded"
FAILED = "failed"
NOT_ATTEMPTED = "not_attempted"
SKIPPED = "skipped"
KEY_TOO_LONG = "key_too_long"


@dataclass(frozen=True)
class LoadPolicy:
    """File selection and error handling options for a load run.

    A file fails if its key is too long for the ledger or if more than ``max_bad_percent`` of its
    data records are invalid; invalid records in other files are dropped. ``stop_at_failure`` defers
    all files after the first failure, in key order, to a later run. ``skip_loaded`` skips files
    already in the ledger; it is off by default because a file can be overwritten with new content.
    ``first_wave_bytes`` is how much a fail-fast run reads before it first checks for a failure.
    """

    stop_at_failure: bool = True
    max_bad_percent: float = 0
    skip_loaded: bool = False
    first_wave_bytes: int | None = None


STRICT_POLICY = LoadPolicy()
RESUME_POLICY = LoadPolicy(skip_loaded=True)


@dataclass(frozen=True)
class _ValidatedBatch:
    """The validated rows of a batch of files, and the validation result for each object.

    The run stops at the file ``stop`` if it is set; otherwise it continues past any ``failed`` files.
    """

    parts: list[ValidatedRows]
    verdicts: DataFrame
    stop: str | None
    failed: DataFrame | None
    loads_any_file: bool
    loads_every_record: bool

    def accepted(self, part: ValidatedRows, rows: DataFrame) -> DataFrame:
        """Return the part's staged rows that should be loaded."""
        valid_df = rows.where(self._is_sound())
        excluded_files = self._barred_files(part)
        return (
            valid_df
            if excluded_files is None
            else join_lookup(valid_df, excluded_files, ["file_name"], "anti")
        )

    def rejected(self, part: ValidatedRows, rows: DataFrame) -> DataFrame:
        invalid_df = rows.where(~self._is_sound())
        excluded_files = self._barred_files(part)
        if excluded_files is None:
            return invalid_df
        return invalid_df.unionByName(
            join_lookup(rows, excluded_files, ["file_name"], "semi")
        )

    def _is_sound(self) -> Column:
        is_before_stop = (
            lit(True) if self.stop is None else col("file_name") < self.stop
        )
        return isnull("fault") & is_before_stop

    def _barred_files(self, part: ValidatedRows) -> DataFrame | None:
        excluded_dfs = [
            files for files in (self.failed, part.misread) if files is not None
        ]
        return reduce(DataFrame.union, excluded_dfs) if excluded_dfs else None


def load_prefix(
    spark: SparkSession,
    bucket: Location | str,
    prefix: str,
    feed: Feed,
    warehouse: Location | str | Database | Catalog,
    target: str,
    ledger: str,
    policy: LoadPolicy = STRICT_POLICY,
    accept_crlf: bool = True,
) -> DataFrame:
    """Load the CSV files under a bucket prefix; see ``load_files``."""
    require_settings(
        bucket=bucket, prefix=prefix, warehouse=warehouse, target=target, ledger=ledger
    )
    landing = Bucket.open(spark, bucket, prefix, accept_crlf=accept_crlf)
    if isinstance(warehouse, Database):
        return load_files_into_database(
            landing, feed, warehouse, target, ledger, policy
        )
    if isinstance(warehouse, Catalog):
        return load_files_into_catalog(landing, feed, warehouse, target, ledger, policy)
    return load_files(
        landing, feed, Warehouse(spark, warehouse), target, ledger, policy
    )


def load_files(
    landing: Landing,
    feed: Feed,
    warehouse: Warehouse,
    target: str,
    ledger: str,
    policy: LoadPolicy = STRICT_POLICY,
    clock: datetime | None = None,
) -> DataFrame:
    """Append the CSV files to ``target``, record them in ``ledger`` and return a per-object report.

    The report has ``file_name``, ``status``, ``data_records``, ``bad_records``, ``rows_loaded``,
    ``run_at``, and each file's first ``fault`` with its ``first_bad_record``. It is also appended to
    the table ``report_table_name(ledger)``. For a file that was not attempted, it only includes what
    can be derived from the key. A missing target is created with the feed's columns and
    ``file_name``. Bad data never raises an error. If another writer commits first, the run rebases
    onto that commit where possible and is retried otherwise.
    """
    create_ledger(warehouse, ledger)
    load = partial(load_within, is_alone=True)
    return warehouse.commit(load, landing, feed, target, ledger, policy, clock)


def load_within(
    transaction: Transaction,
    landing: Landing,
    feed: Feed,
    target: str,
    ledger: str,
    policy: LoadPolicy = STRICT_POLICY,
    clock: datetime | None = None,
    tags: Mapping[str, Column] | None = None,
    is_alone: bool = False,
) -> DataFrame:
    """Load files like ``load_files``, inside an existing transaction. The ledger must exist.

    ``tags`` supplies values for target columns that are not in the files. Set ``is_alone`` only if
    the transaction has not read or written anything yet; it allows rebasing onto newer commits.
    """
    clock = clock or utc_now()
    create_target(transaction, target, feed)

    def stage_rows(df: DataFrame) -> StagedWrite:
        extra_columns = [name for name in df.columns if name not in feed.columns]
        return transaction.stage(
            target, df.withColumns(dict(tags or {})), *extra_columns
        )

    def add_staged_batch(batch: _ValidatedBatch) -> None:
        for part in batch.parts:
            if batch.loads_every_record and not part.has_lines_aside:
                transaction.adopt(part.stored)
            else:
                row_filters = partial(batch.accepted, part), partial(
                    batch.rejected, part
                )
                transaction.adopt_part(part.stored, *row_filters)

    batches, report = _validate_batches(
        landing, transaction.read(ledger), feed, policy, stage_rows, clock
    )
    if is_alone:
        transaction.catch_up(target, having_read=[ledger] if policy.skip_loaded else [])
    transaction.create(report_table_name(ledger), report.schema)
    for field in report.schema:
        transaction.add_column(report_table_name(ledger), field.name, field.dataType)
    tasks = [partial(transaction.append, report_table_name(ledger), report)]
    if batches:
        tasks.append(
            partial(
                record_loads, transaction, ledger, filter_loaded_files(report), clock
            )
        )
    return run_concurrently(
        transaction.spark,
        *tasks,
        *(partial(add_staged_batch, batch) for batch in batches),
    )[0]


def load_export_parts(
    transaction: Transaction,
    landing: Landing,
    feed: Feed,
    target: str,
    ledger: str,
    tags: Mapping[str, Column] | None = None,
) -> int:
    """Load an export's part files with ``load_within`` and return the row count. Raise if one fails."""
    report = load_within(transaction, landing, feed, target, ledger, tags=tags)
    if failed := report.where(col("status") == FAILED).first():
        raise ValueError(
            f"{failed.file_name}: {failed.fault}, record {failed.first_bad_record}"
        )
    return report.selectExpr("nvl(sum(rows_loaded), 0)").first()[0]


def load_files_into_database(
    landing: Landing,
    feed: Feed,
    database: Database,
    target: str,
    ledger: str,
    policy: LoadPolicy = STRICT_POLICY,
    clock: datetime | None = None,
) -> DataFrame:
    """Load files like ``load_files``, into a JDBC database. The target table must exist."""
    require_settings(url=database.url, target=target, ledger=ledger)
    spark = landing.objects().sparkSession
    clock = clock or utc_now()
    _validate_target_columns(
        feed, target, database.read(spark, target).columns, same=str.lower
    )
    create_database_ledger(spark, database, ledger)
    entries = materialize(database.read(spark, ledger).select("id", "file_name"))
    batches, report = _validate_batches(landing, entries, feed, policy, store, clock)
    if batches:
        new_entries = build_ledger_entries(
            filter_loaded_files(report), get_max_ledger_id(entries), clock
        )
        append_to_tables(
            database, {target: _union_accepted_rows(batches, feed), ledger: new_entries}
        )
    return report


def load_files_into_catalog(
    landing: Landing,
    feed: Feed,
    catalog: Catalog,
    target: str,
    ledger: str,
    policy: LoadPolicy = STRICT_POLICY,
    clock: datetime | None = None,
) -> DataFrame:
    """Load files like ``load_files``, into Spark catalog tables, adding one partition per run.

    Missing tables are created. An existing target must be partitioned by ``load_no`` only;
    ``file_name`` is optional. A value that does not fit the target schema fails the run without
    adding any rows. A resuming run is retried if a concurrent writer records one of its files.
    """
    require_settings(database=catalog.database, target=target, ledger=ledger)
    spark = landing.objects().sparkSession
    clock = clock or utc_now()
    tables = RecordedTable(catalog.table(spark, target), catalog.table(spark, ledger))
    tables.create(_build_target_schema(feed))
    columns = catalog.read(spark, target).columns
    _validate_target_columns(feed, target, columns, same=str.lower)
    columns_to_drop = {"file_name"}.difference(map(str.lower, columns))
    while True:
        latest_load = tables.catch_up()
        batches, report = _validate_batches(
            landing, tables.ledger.read(), feed, policy, store, clock
        )
        with suppress(ConcurrentWriteError):
            if batches:
                rows, files = _union_accepted_rows(batches, feed).drop(
                    *columns_to_drop
                ), filter_loaded_files(report)
                tables.append(
                    rows,
                    files,
                    clock,
                    new_since=latest_load if policy.skip_loaded else None,
                )
            return report


def create_target(transaction: Transaction, target: str, feed: Feed) -> None:
    """Create the target table if it is missing, and check that it has all the feed's columns."""
    transaction.create(target, _build_target_schema(feed))
    _validate_target_columns(feed, target, transaction.schema(target).fieldNames())


def report_table_name(ledger: str) -> str:
    return f"{ledger}_reports"


def filter_loaded_files(report: DataFrame) -> DataFrame:
    return report.where(col("status") == LOADED)


def _build_target_schema(feed: Feed) -> StructType:
    return StructType([*feed.schema]).add("file_name", "string")


def _union_accepted_rows(batches: list[_ValidatedBatch], feed: Feed) -> DataFrame:
    accepted_dfs = (
        batch.accepted(part, part.stored.rows)
        for batch in batches
        for part in batch.parts
    )
    columns = "file_name", *map(quoted, feed.columns)
    return reduce(DataFrame.union, (df.select(*columns) for df in accepted_dfs))


def _validate_target_columns(
    feed: Feed, target: str, columns: list[str], same=str
) -> None:
    missing_columns = [
        name for name in feed.columns if same(name) not in map(same, columns)
    ]
    if missing_columns:
        raise ValueError(
            f"the table {target} lacks the columns {', '.join(missing_columns)}"
        )


def _validate_batches(
    landing: Landing,
    ledger: DataFrame,
    feed: Feed,
    policy: LoadPolicy,
    materializer: Materializer,
    clock: datetime,
) -> tuple[list[_ValidatedBatch], DataFrame]:
    """Validate batches until one stops the run. Return those with files to load, and the report."""
    file_name = col("file_name")
    objects = landing.objects()
    results = []
    if policy.skip_loaded:
        entries = ledger.where(build_pushdown_filter(objects, "file_name"))
        objects = materialize(filter_unrecorded_files(objects, entries))
    files = objects.where(is_csv(file_name))
    for batch in (
        plan_file_batches(files, policy.first_wave_bytes)
        if policy.stop_at_failure
        else [FileBatch()]
    ):
        parts = landing.where(batch.holds(file_name)).check(
            files.where(batch.holds(file_name)), feed, materializer
        )
        results.append(
            _apply_load_policy(objects.where(batch.holds(file_name)), parts, policy)
        )
        if results[-1].stop is not None:
            break

    file_results = reduce(DataFrame.union, (result.verdicts for result in results))
    unread_objects = objects.where(batch.precedes(file_name)).select(file_name)
    file_results = file_results.unionByName(unread_objects, allowMissingColumns=True)
    batches_to_load = [result for result in results if result.loads_any_file]
    return batches_to_load, _build_load_report(file_results, results[-1].stop, clock)


def _apply_load_policy(
    objects: DataFrame, parts: list[ValidatedRows], policy: LoadPolicy
) -> _ValidatedBatch:
    file_name = col("file_name")
    empty_df = objects.limit(0).selectExpr(
        "file_name", "'' AS fault", "0L AS record_no"
    )
    record_dfs = (part.records().select(*empty_df.columns) for part in parts)
    # One ``min`` per fault type keeps this a hash aggregation; ``min_by`` on a string would not.
    fault_cases = (
        f"WHEN min(if(fault = '{fault}', record_no, NULL)) THEN '{fault}'"
        for fault in FAULTS
    )
    per_file = reduce(DataFrame.union, record_dfs, empty_df).groupBy("file_name")
    counts = per_file.agg(
        expr("count(*) AS data_records"),
        expr("count(fault) AS bad_records"),
        expr(f"CASE min(record_no) {' '.join(fault_cases)} END AS fault"),
        expr("min(record_no) AS first_bad_record"),
    )
    exceeds_error_limit = expr(
        f"bad_records * 100 > data_records * {policy.max_bad_percent}"
    )
    file_results, metrics = materialize_with_metrics(
        objects.select("file_name")
        .join(counts, "file_name", "left")
        .fillna(0, ["data_records", "bad_records"])
        .withColumn(
            "fails",
            when(
                is_csv(file_name),
                ~is_valid_ledger_name(file_name) | exceeds_error_limit,
            ),
        ),
        first_failure="min(if(fails, file_name, NULL))",
        first_success="min(if(NOT fails, file_name, NULL))",
        faulty_files="count_if(bad_records > 0)",
    )
    first_failure = metrics["first_failure"]
    first_success = metrics["first_success"]
    stop_file = first_failure if policy.stop_at_failure else None
    return _ValidatedBatch(
        parts,
        file_results,
        stop_file,
        failed=(
            None
            if first_failure == stop_file
            else file_results.where("fails").select("file_name")
        ),
        loads_any_file=first_success is not None
        and (stop_file is None or first_success < stop_file),
        loads_every_record=first_failure is None and not metrics["faulty_files"],
    )


def _build_load_report(
    file_results: DataFrame, stop_file: str | None, clock: datetime
) -> DataFrame:
    """Build the report, omitting results for files after ``stop_file`` so batching cannot affect it."""
    file_name = col("file_name")
    derived_columns = {
        "is_csv": is_csv(file_name),
        "fits": is_valid_ledger_name(file_name),
        "unreached": is_csv(file_name)
        & FileBatch(through=stop_file).precedes(file_name),
        "run_at": utc_timestamp_literal(clock),
    }
    return file_results.withColumns(derived_columns).selectExpr(
        "file_name",
        f"""CASE WHEN NOT is_csv THEN '{SKIPPED}' WHEN unreached THEN '{NOT_ATTEMPTED}'
                 WHEN fails THEN '{FAILED}' ELSE '{LOADED}' END AS status""",
        "if(unreached, NULL, nvl(data_records, 0)) AS data_records",
        "if(unreached, NULL, nvl(bad_records, 0)) AS bad_records",
        "if(NOT is_csv OR unreached OR fails, 0, data_records - bad_records) AS rows_loaded",
        "run_at",
        f"if(is_csv AND NOT fits, '{KEY_TOO_LONG}', if(unreached, NULL, fault)) AS fault",
        "if(unreached, NULL, first_bad_record) AS first_bad_record",
    )
