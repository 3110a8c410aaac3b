"""The command line: ``python -m loadbay COMMAND``.

Each setting can also be given in an environment variable, such as LOADBAY_SOURCE_URL for
--source-url. Passwords are taken only from there: LOADBAY_SOURCE_PASSWORD and
LOADBAY_WAREHOUSE_PASSWORD. The exit status is 0 on success, 1 if a file failed to load or an
erasure left something to do by hand, and 2 if settings are missing.
"""

import argparse
import os
import sys
from argparse import Namespace
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from loadbay.catalog import QUERIES
from loadbay.functions.csv_fields import NULL_MARKER
from loadbay.operators.records import Feed
from loadbay.plans.extraction.extract import EXTRACTED, extract, extract_and_load
from loadbay.plans.inspection import columns, copies, validation
from loadbay.plans.loading import diagnosis, evolution, loader, partners, unblocking
from loadbay.plans.maintenance import erasure, rebuilding, reclaiming, updates
from loadbay.scratch import scratch_scope
from loadbay.session import session_builder
from loadbay.settings import MissingSettings, require_settings
from loadbay.sinks.releases import Release
from loadbay.sinks.tables import Catalog
from loadbay.sinks.warehouse import Snapshot, Warehouse
from loadbay.sources.bucket import Bucket
from loadbay.sources.database import Database, Split
from loadbay.sources.inventories import apply_events_to_listing, read_inventory
from loadbay.storage import Location

_OPTION_HELP = {
    "source_url": "JDBC URL of the source database",
    "source_user": "user name in the source database",
    "source_class": "class that connects to the source, if its jar is given with --jars",
    "query": "SQL whose result is extracted",
    "split_by": "columns, joined by commas, on which to read in parallel",
    "slices": "number of parallel connections (default 8)",
    "sample_from": "table in which to sample the split columns, to spare running the query",
    "destination": "file ending in .csv, or else a folder",
    "bucket": "folder or URI that keys are relative to",
    "key": "where in the bucket the extract goes",
    "prefix": "text that the keys start with",
    "inventory": "Parquet inventory report of the bucket, to use instead of listing it",
    "notifications": "Parquet table of the bucket's events, which bring the inventory up to date",
    "warehouse": "folder or URI of a Parquet warehouse, a JDBC URL, or catalog:DATABASE",
    "warehouse_user": "user name in a JDBC warehouse",
    "warehouse_class": "class that connects to a JDBC warehouse, if its jar is given with --jars",
    "target": "table in the warehouse",
    "ledger": "table that records the loaded files",
    "schema": "the files' columns, as in 'id bigint, day string' (default: the target's)",
    "date_column": "text column whose US dates are checked and normalized",
    "max_bad_percent": "share of faulty records that a file may have (default 0)",
    "export": f"which export of the release is loaded (default {EXTRACTED})",
    "required_columns": "columns, joined by commas, that a header must name",
    "other_names": "other names of columns, as in 'qty=quantity,placed=orderdate'",
    "view": "name in Spark's catalog, optionally with its database (default: the target's)",
    "keep_versions": "number of newest versions whose files are needed (default 1)",
    "keep_days": "for how long the files of a replaced version are needed (default 7)",
    "owners": "Parquet table of the values to erase, in one column named like the target's",
    "data": "folder of the sales tables",
    "output": "new folder for the result as Parquet (default: print the first rows)",
}
_FLAG_HELP = {
    "header": "the first record of each file is a header",
    "resume": "pass over files that the ledger names",
    "keep_going": "go on after a failing file",
    "explain": "also read the files behind a failing one, and print the first faulty record",
    "versioned": "publish a release, which replaces the previous one in a single step",
    "no_null_marker": "a bare \\N is text, as in folders written by extract",
}
_SOURCE_OPTIONS = ("source_user", "source_class", "split_by", "slices", "sample_from")
_WAREHOUSE_OPTIONS = ("warehouse_user", "warehouse_class")
_FEED_OPTIONS = ("date_column", "header", "no_null_marker")
_LISTING_OPTIONS = ("inventory", "notifications")
_JDBC, _CATALOG = "jdbc:", "catalog:"

_INSPECTIONS = {
    "faults": validation.validate_files,
    "headers": validation.header_drift,
    "delimiters": lambda landing, feed: validation.detect_delimiters(landing),
    "date-order": validation.detect_day_first,
    "types": columns.infer_types,
    "identical": copies.identical_files,
    "overlapping": copies.overlapping_files,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    settings = _build_parser().parse_args(arguments)
    try:
        require_settings(
            **{
                f"--{_to_kebab_case(name)}": getattr(settings, name)
                for name in settings.required
            }
        )
        with scratch_scope():
            return settings.run(session_builder().getOrCreate(), settings) or 0
    except MissingSettings as missing:
        print(missing, file=sys.stderr)
        return 2


def _extract(spark: SparkSession, settings: Namespace) -> None:
    """Publish the result of a database query as CSV with a header."""
    source = _source(settings)
    split = _build_split(settings)
    extract(
        spark, source, settings.query, settings.destination, split, settings.versioned
    )


def _load(spark: SparkSession, settings: Namespace) -> int:
    """Load the CSV files under a prefix, each whole or not at all, and record them."""
    warehouse = (
        _open_parquet_warehouse(spark, settings)
        if settings.explain
        else _warehouse(spark, settings)
    )
    feed = _build_feed(settings, _get_target_schema(spark, warehouse, settings))
    job = (
        _open_bucket(spark, settings),
        feed,
        warehouse,
        *_tables(settings),
        _build_load_policy(settings),
    )
    if isinstance(warehouse, Database):
        return _print_load_summary(loader.load_files_into_database(*job))
    if isinstance(warehouse, Catalog):
        return _print_load_summary(loader.load_files_into_catalog(*job))
    if not settings.explain:
        return _print_load_summary(loader.load_files(*job))
    report, faults = diagnosis.load_and_diagnose(*job)
    status = _print_load_summary(report)
    if stop := faults.where("stopped_run").first():
        if stop.record_no:
            print(
                f"{stop.column_name or 'the record'} is at fault in: {stop.record_text}"
            )
        print(f"{stop.blocked_files} good files wait behind it")
        print(
            f"{faults.count()} bad files are listed in {diagnosis.fault_table_name(settings.ledger)}"
        )
    return status


def _load_release(spark: SparkSession, settings: Namespace) -> None:
    """Load an export of the current release, adapting the target to its columns."""
    release = Release.current(spark, settings.destination)
    export = settings.export or EXTRACTED
    warehouse = _open_parquet_warehouse(spark, settings)
    date_column = settings.date_column or None
    evolution.load_release(release, export, warehouse, *_tables(settings), date_column)


def _load_partners(spark: SparkSession, settings: Namespace) -> None:
    """Load new files that have their own separators, column names and date order."""
    warehouse = _open_parquet_warehouse(spark, settings)
    feed = _build_feed(settings, _get_target_schema(spark, warehouse, settings))
    names = dict(
        pair.split("=") for pair in (settings.other_names or "").split(",") if pair
    )
    landing = _open_bucket(spark, settings)
    required = settings.required_columns.split(",")
    partners.load_partner_files(
        landing, feed, warehouse, *_tables(settings), required, names
    )


def _unblock(spark: SparkSession, settings: Namespace) -> int:
    """Load new files, and move each failing one to the folder failed/ of the bucket."""
    warehouse = _open_parquet_warehouse(spark, settings)
    bucket = _open_bucket(spark, settings)
    feed = _build_feed(settings, _get_target_schema(spark, warehouse, settings))
    policy = _build_load_policy(settings)
    report = unblocking.load_and_unblock(
        bucket, feed, warehouse, *_tables(settings), policy
    )
    return 0 if report is None else _print_load_summary(report)


def _rebuild(spark: SparkSession, settings: Namespace) -> None:
    """Replace a table by the rows of all the loads that its ledger records."""
    warehouse = _open_parquet_warehouse(spark, settings)
    unreplayed = f"{settings.ledger}_unreplayed"
    feed = _build_feed(settings, StructType.fromDDL(settings.schema))
    bucket = _open_bucket(spark, settings)
    rebuilding.rebuild_from_ledger(
        bucket, feed, warehouse, *_tables(settings), unreplayed
    )
    print(
        f"{warehouse.read(unreplayed).count()} loads could not be replayed; see {unreplayed}"
    )


def _transfer(spark: SparkSession, settings: Namespace) -> int:
    """Extract a query's result to the bucket and load it into the warehouse."""
    warehouse = _warehouse(spark, settings)
    schema = _get_target_schema(spark, warehouse, settings)
    report = extract_and_load(
        spark,
        _source(settings),
        settings.query,
        settings.bucket,
        settings.key,
        Feed(schema, settings.date_column),
        warehouse.location if isinstance(warehouse, Warehouse) else warehouse,
        settings.target,
        settings.ledger,
        _build_split(settings),
    )
    return _print_load_summary(report)


def _backfill(spark: SparkSession, settings: Namespace) -> None:
    """Normalize the US dates that are already in a table."""
    warehouse = _warehouse(spark, settings)
    if isinstance(warehouse, Database):
        updates.backfill_database_dates(
            spark, warehouse, settings.target, settings.date_column
        )
    else:
        updates.backfill_dates(
            _open_parquet_warehouse(spark, settings),
            settings.target,
            settings.date_column,
        )


def _compact(spark: SparkSession, settings: Namespace) -> None:
    """Merge the small loads of a table in a Parquet warehouse."""
    _open_parquet_warehouse(spark, settings).compact(settings.target)


def _reclaim(spark: SparkSession, settings: Namespace) -> None:
    """Total a table's files by whether they are needed, and list those that can be deleted."""
    age = timedelta(days=float(settings.keep_days or 7))
    retention = reclaiming.Retention(int(settings.keep_versions or 1), age)
    warehouse = _open_parquet_warehouse(spark, settings)
    files = reclaiming.reclaim_storage(warehouse, settings.target, retention)
    for row in sorted(reclaiming.summarize_storage(files).collect()):
        print(f"{row.state}: {row.files} files, {row.bytes} bytes")
    _write_or_show(files.where(files.state == reclaiming.UNNEEDED), settings.output)


def _erase(spark: SparkSession, settings: Namespace) -> int:
    """Erase some people's rows from a table and from the files under a prefix."""
    warehouse = _open_parquet_warehouse(spark, settings)
    owners = spark.read.parquet(settings.owners)
    feed = _build_feed(settings, _get_target_schema(spark, warehouse, settings))
    done = erasure.erase_records(
        owners, _open_bucket(spark, settings), feed, warehouse, settings.target
    )
    removed, unreadable = done.report.selectExpr(
        "sum(removed)", "sum(unreadable)"
    ).first()
    old_files = done.old_files.count()
    print(f"removed {removed} rows and records; {unreadable} records cannot be read")
    print(
        f"{old_files} outdated files of the table may hold erased rows and must be deleted"
    )
    _write_or_show(done.old_files, settings.output)
    return int(bool(unreadable or old_files))


def _serve(spark: SparkSession, settings: Namespace) -> None:
    """Give a table a lasting view in Spark's catalog, which every later commit renews."""
    _warn_if_in_memory_catalog(spark)
    _open_parquet_warehouse(spark, settings).serve(settings.target, settings.view)


def _sql(spark: SparkSession, settings: Namespace) -> None:
    """Run a query in Spark SQL on the tables of a Parquet warehouse."""
    _open_parquet_warehouse(spark, settings).expose()
    _write_or_show(spark.sql(settings.query), settings.output)


def _inspect(spark: SparkSession, settings: Namespace) -> None:
    """Report on the CSV files under a prefix without loading them."""
    if settings.report == "date-order":
        require_settings(**{"--date-column": settings.date_column})
    feed = _build_feed(settings, StructType.fromDDL(settings.schema))
    landing = _open_bucket(spark, settings)
    _write_or_show(_INSPECTIONS[settings.report](landing, feed), settings.output)


def _query(spark: SparkSession, settings: Namespace) -> None:
    """Run one of the bundled queries on a folder of the sales tables."""
    _write_or_show(QUERIES[settings.name](spark, settings.data), settings.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("loadbay", description=__doc__.split("\n\n", 1)[1])
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run, required: Sequence[str], optional: Sequence[str]
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            _to_kebab_case(run.__name__.lstrip("_")), help=run.__doc__
        )
        unused = {**dict.fromkeys(_OPTION_HELP), **dict.fromkeys(_FLAG_HELP, False)}
        added.set_defaults(run=run, required=required, **unused)
        for name in (*required, *optional):
            option = f"--{_to_kebab_case(name)}"
            given = _get_env_setting(name)
            if name in _FLAG_HELP:
                is_set = (given or "").lower() in ("1", "true", "yes")
                added.add_argument(
                    option, action="store_true", default=is_set, help=_FLAG_HELP[name]
                )
            else:
                added.add_argument(option, default=given, help=_OPTION_HELP[name])
        return added

    tables = ("warehouse", "target", "ledger")
    files_and_tables = ("bucket", "prefix", *tables)
    loading = ("schema", *_FEED_OPTIONS, "keep_going", "max_bad_percent")
    command(
        _extract,
        ("source_url", "query", "destination"),
        (*_SOURCE_OPTIONS, "versioned"),
    )
    command(
        _load,
        files_and_tables,
        (*loading, "resume", "explain", *_LISTING_OPTIONS, *_WAREHOUSE_OPTIONS),
    )
    command(_load_release, ("destination", *tables), ("export", "date_column"))
    command(
        _load_partners,
        (*files_and_tables, "required_columns"),
        ("schema", "date_column", "other_names"),
    ).set_defaults(header=True)
    command(_unblock, files_and_tables, loading)
    command(_rebuild, ("bucket", *tables, "schema"), _FEED_OPTIONS)
    command(
        _transfer,
        ("source_url", "query", "bucket", "key", *tables),
        ("schema", "date_column", *_SOURCE_OPTIONS, *_WAREHOUSE_OPTIONS),
    )
    command(_backfill, ("warehouse", "target", "date_column"), _WAREHOUSE_OPTIONS)
    command(_compact, ("warehouse", "target"), ())
    command(_reclaim, ("warehouse", "target"), ("keep_versions", "keep_days", "output"))
    command(
        _erase,
        ("owners", "bucket", "prefix", "warehouse", "target"),
        ("schema", "header", "no_null_marker", "output"),
    )
    command(_serve, ("warehouse", "target"), ("view",))
    command(_sql, ("warehouse", "query"), ("output",))
    inspect = command(
        _inspect,
        ("bucket", "prefix", "schema"),
        (*_FEED_OPTIONS, *_LISTING_OPTIONS, "output"),
    )
    inspect.add_argument("report", choices=_INSPECTIONS)
    query = command(_query, ("data",), ("output",))
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_env_setting(name: str) -> str | None:
    return os.environ.get(f"LOADBAY_{name.upper()}")


def _build_database(url: str, settings: Namespace, role: str) -> Database:
    given = {
        "user": getattr(settings, f"{role}_user"),
        "password": _get_env_setting(f"{role}_password"),
        "driver": getattr(settings, f"{role}_class"),
    }
    return Database(url, {name: value for name, value in given.items() if value})


def _open_bucket(spark: SparkSession, settings: Namespace) -> Bucket:
    """A mistyped bucket must not pass for an empty one."""
    root = Location.of(settings.bucket)
    if not root.exists():
        raise FileNotFoundError(f"there is no bucket at {root.uri}")
    if not (settings.inventory or settings.notifications):
        return Bucket.open(spark, root, settings.prefix or "")
    require_settings(**{"--inventory": settings.inventory})
    listing = read_inventory(spark.read.parquet(settings.inventory))
    if settings.notifications:
        listing = apply_events_to_listing(
            listing, spark.read.parquet(settings.notifications)
        )
    return Bucket.of_inventory(root, listing, settings.prefix or "")


def _warehouse(
    spark: SparkSession, settings: Namespace
) -> Warehouse | Database | Catalog:
    if settings.warehouse.startswith(_JDBC):
        return _build_database(settings.warehouse, settings, "warehouse")
    if settings.warehouse.startswith(_CATALOG):
        _warn_if_in_memory_catalog(spark)
        return Catalog(settings.warehouse.removeprefix(_CATALOG))
    return _open_parquet_warehouse(spark, settings)


def _open_parquet_warehouse(spark: SparkSession, settings: Namespace) -> Warehouse:
    """Another kind of warehouse must not pass for the name of a folder."""
    if settings.warehouse.startswith((_JDBC, _CATALOG)):
        wish = "--explain" if settings.explain else "this command"
        raise ValueError(f"{wish} needs a Parquet warehouse")
    return Warehouse(spark, settings.warehouse)


def _warn_if_in_memory_catalog(spark: SparkSession) -> None:
    setting = "spark.sql.catalogImplementation"
    if spark.conf.get(setting) == "in-memory":
        print(
            f"the catalog ends with this application unless {setting} is hive",
            file=sys.stderr,
        )


def _tables(settings: Namespace) -> tuple[str, str]:
    return settings.target, settings.ledger


def _build_load_policy(settings: Namespace) -> loader.LoadPolicy:
    return loader.LoadPolicy(
        stop_at_failure=not settings.keep_going,
        max_bad_percent=float(settings.max_bad_percent or 0),
        skip_loaded=settings.resume,
    )


def _source(settings: Namespace) -> Database:
    return _build_database(settings.source_url, settings, "source")


def _build_split(settings: Namespace) -> Split | None:
    if not settings.split_by:
        return None
    return Split(
        settings.split_by.split(","), int(settings.slices or 8), settings.sample_from
    )


def _build_feed(settings: Namespace, schema: StructType) -> Feed:
    null_marker = None if settings.no_null_marker else NULL_MARKER
    spelled = {name.lower(): name for name in schema.names}
    date_column = spelled.get(
        (settings.date_column or "").lower(), settings.date_column or None
    )
    return Feed(schema, date_column, settings.header, null_marker)


def _get_target_schema(
    spark: SparkSession, warehouse: Warehouse | Database | Catalog, settings: Namespace
) -> StructType:
    if settings.schema:
        return StructType.fromDDL(settings.schema)
    if (
        isinstance(warehouse, Catalog)
        and not warehouse.table(spark, settings.target).exists()
    ):
        raise MissingSettings(["--schema"])
    if isinstance(warehouse, Database | Catalog):
        stored = warehouse.read(spark, settings.target).schema
    elif (snapshot := Snapshot(warehouse)).exists(settings.target):
        stored = snapshot.delivered_schema(settings.target)
    else:
        raise MissingSettings(["--schema"])
    fields = (field for field in stored if field.name.lower() != "file_name")
    return StructType([StructField(field.name, field.dataType) for field in fields])


def _print_load_summary(report: DataFrame) -> int:
    """Print a line per status and why the first file failed; the report table has the rest."""
    totals = report.groupBy("status").agg(
        {"*": "count", "rows_loaded": "sum", "file_name": "min"}
    )
    statuses = totals.orderBy("status").collect()
    for row in statuses:
        counts = f"{row['count(1)']} files, {row['sum(rows_loaded)']} rows"
        print(f"{row.status}: {counts}, first {row['min(file_name)']}")
    failed = report.where(report.status == loader.FAILED).orderBy("file_name").first()
    if failed:
        place = (
            f", first in record {failed.first_bad_record}" if failed.bad_records else ""
        )
        print(f"{failed.file_name}: {failed.fault}{place}")
    return int(failed is not None)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
