"""Vacuum the files that merges, compactions and failed writes leave in a table's directory.

Unreferenced files are found by joining the table's file listing to the manifests of the retained
versions. The library only deletes files it wrote in the same run, so a job or stream that
repeatedly rewrites a table should reclaim storage before it exits. Unreferenced files from other
runs are reported for the storage administrator to delete.
"""

from bisect import bisect_right
from collections.abc import Collection, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    every,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from loadbay.functions.times import utc_timestamp_literal
from loadbay.operators.joins import join_lookup
from loadbay.operators.rows import get_shuffle_partitions, create_small_table
from loadbay.operators.tasks import get_default_parallelism, map_partitions
from loadbay.scratch import materialize
from loadbay.sinks.warehouse import (
    Snapshot,
    Warehouse,
    get_manifest_location,
    read_manifest,
)
from loadbay.sources.listing import list_files
from loadbay.storage import Location

NEEDED = "needed"
IN_PROGRESS = "in_progress"
UNNEEDED = "unneeded"
FREED = "freed"


@dataclass(frozen=True)
class Retention:
    """How much version history a warehouse retains for active readers.

    The latest ``versions`` are retained, as is every version that was current within ``age``.
    Another run's uncommitted write counts as in progress until it is idle for ``write_timeout``.
    """

    versions: int = 1
    age: timedelta = timedelta(days=7)
    write_timeout: timedelta = timedelta(days=1)

    def __post_init__(self) -> None:
        if self.versions < 1:
            raise ValueError("the current version must be retained")


def classify_storage_files(
    warehouse: Warehouse, table: str, retention: Retention
) -> DataFrame:
    """Classify each file in the table's directory as ``NEEDED``, ``IN_PROGRESS`` or ``UNNEEDED``.

    Returns ``file_name``, ``size_bytes``, ``write`` (the write directory), ``is_own`` (whether this
    run wrote it) and ``state``.
    """
    spark, now = warehouse.spark, datetime.now(UTC)
    Snapshot(warehouse).schema(table)
    # Order matters: list files, then open transactions, then the latest version, so that a
    # concurrent write in the listing is seen as either open or committed.
    files = list_files(spark, warehouse.location / table, "_write=")
    open_transactions = warehouse.open_transactions()
    newest = Snapshot(warehouse).version
    get_version_at_age = partial(_get_version_at_age, warehouse.location, newest, now)
    versions_in_use = (transaction.version for transaction in open_transactions)
    oldest = min(
        newest - retention.versions + 1,
        get_version_at_age(retention.age),
        *versions_in_use,
    )

    files = files.withColumn("write", substring_index("file_name", "/", 1))
    retained_entries = _read_manifest_entries(warehouse, table, oldest, newest)
    file_entries = files.select(
        "file_name", explode(_get_covering_entries("file_name")).alias("entry")
    )
    referenced = (
        join_lookup(file_entries, retained_entries, ["entry"], "semi")
        .select("file_name")
        .distinct()
    )
    open_writes = {
        directory.name
        for transaction in open_transactions
        for directory in transaction.writes
    }
    writes = _get_write_statuses(files, set(warehouse.own_writes(table)), open_writes)
    recent_entries = _read_manifest_entries(
        warehouse, table, get_version_at_age(retention.write_timeout), newest
    )
    committed_writes = recent_entries.groupBy(
        substring_index("entry", "/", 1).alias("write")
    ).count()
    writes = materialize(writes.join(committed_writes, "write", "left"))
    is_recent = col("last_written") > utc_timestamp_literal(
        now - retention.write_timeout
    )
    may_be_open = coalesce("is_open", is_recent & isnull("count"))
    unreferenced_state = when(may_be_open, IN_PROGRESS).otherwise(UNNEEDED)
    flagged = files.join(
        referenced.withColumn("state", lit(NEEDED)), "file_name", "left"
    )
    return materialize(
        join_lookup(flagged, writes, ["write"]).select(
            "file_name",
            "size_bytes",
            "write",
            isnotnull("is_open").alias("is_own"),
            coalesce("state", unreferenced_state).alias("state"),
        )
    )


def reclaim_storage(
    warehouse: Warehouse, table: str, retention: Retention = Retention()
) -> DataFrame:
    """Delete the unreferenced files that this run wrote for the table, without changing its rows.

    Returns (``uri``, ``size_bytes``, ``state``) for every file present before the cleanup. Deleted
    files are marked ``FREED``; unreferenced files from other runs stay ``UNNEEDED``. Attached files
    are stored elsewhere and never deleted. An interrupted cleanup is safe, and a rerun finishes it.
    """
    table_dir = warehouse.location / table
    files = classify_storage_files(warehouse, table, retention)
    warehouse.renew_views()
    is_deletable = col("is_own") & (col("state") == UNNEEDED)
    _delete_paths(table_dir, files.where(is_deletable).select("file_name"))
    empty_writes = (
        files.groupBy("write")
        .agg(every(is_deletable).alias("is_empty"))
        .where("is_empty")
    )
    _delete_paths(table_dir, empty_writes.select("write"))
    return files.select(
        concat(lit(f"{table_dir.uri}/"), "file_name").alias("uri"),
        "size_bytes",
        when(is_deletable, FREED).otherwise(col("state")).alias("state"),
    )


def summarize_storage(files: DataFrame) -> DataFrame:
    """Return the file count and total bytes for each ``state``."""
    aggs = count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    return files.groupBy("state").agg(*aggs)


def _get_version_at_age(
    location: Location, newest: int, now: datetime, age: timedelta
) -> int:
    """Return the version current at ``now - age``. A zero age skips all timestamp checks."""

    def get_commit_time(version: int) -> datetime:
        return get_manifest_location(
            location, version
        ).info().mtime or datetime.min.replace(tzinfo=UTC)

    return (
        bisect_right(range(1, newest + 1), now - age, key=get_commit_time)
        if age
        else newest
    )


def _read_manifest_entries(
    warehouse: Warehouse, table: str, oldest: int, newest: int
) -> DataFrame:
    """Return each distinct ``entry`` (directory or file) that these versions list for the table."""
    location = warehouse.location
    oldest = max(oldest, 1)

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for version in (row["id"] for row in rows):
            if version == newest or get_manifest_location(location, version).exists():
                table_metadata = read_manifest(location, version)["tables"].get(
                    table, {}
                )
                yield from (
                    {"entry": entry} for entry in table_metadata.get("folders", ())
                )

    num_partitions = min(
        newest + 1 - oldest, warehouse.spark.sparkContext.defaultParallelism
    )
    versions = warehouse.spark.range(oldest, newest + 1, numPartitions=num_partitions)
    return materialize(
        map_partitions(versions, read_partition, "entry string").distinct()
    )


def _get_covering_entries(path_column: str) -> Column:
    """Return a file's path and parent directories. Hadoop ``.crc`` files map to their data file."""
    path = regexp_replace(path_column, r"/\.([^/]+)\.crc\z", "/$1")
    return array_distinct(
        array(*(substring_index(path, "/", depth) for depth in (1, 2)), path)
    )


def _get_write_statuses(
    files: DataFrame, own_writes: Collection[str], open_writes: Collection[str]
) -> DataFrame:
    """Return (``write``, ``last_written``, ``is_open``); ``is_open`` is null for other runs."""
    status_rows = ((write, write in open_writes) for write in own_writes)
    own_statuses = create_small_table(
        files.sparkSession, "write string, is_open boolean", status_rows
    )
    write_times = files.groupBy("write").agg(
        F.max("last_modified").alias("last_written")
    )
    return write_times.join(own_statuses, "write", "left")


def _delete_paths(table_dir: Location, paths: DataFrame) -> None:
    """Delete files or empty directories written by this run, in parallel on the executors."""

    def delete_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for location in (table_dir / row["name"] for row in rows):
            fs = location.filesystem
            with suppress(FileNotFoundError):
                (fs.delete_file if location.info().is_file else fs.delete_dir)(
                    location.path
                )
            yield {"name": location.name}

    repartitioned = paths.toDF("name").repartition(
        max(get_default_parallelism(paths), get_shuffle_partitions(paths)), "name"
    )
    map_partitions(repartitioned, delete_partition, "name string").count()
