"""Parquet tables with atomic multi-table transactions.

Each write goes to its own folder, and a versioned manifest lists the folders that make up each
table. Publishing the next manifest is the only step visible to readers, so a load's rows and its
ledger entries appear atomically, and a failed job leaves every table unchanged. Transactions never
delete published data. Concurrency is optimistic: of two concurrent writers, the later commit fails.
"""

from __future__ import annotations

import json
import logging
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from threading import Lock
from typing import TypeVar
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StructField, StructType

from loadbay.concurrency import run_concurrently
from loadbay.functions.dates import format_month, parse_date
from loadbay.operators.key_sets import KeySet
from loadbay.operators.rows import column, quoted
from loadbay.scratch import MaterializedTable, scratch_scope, write_parquet
from loadbay.sinks.commits import (
    create_exclusively,
    get_commit_protocol,
    read_committed_text,
    replace_atomically,
)
from loadbay.sinks.views import create_or_replace_view, qualify_name, build_view_query
from loadbay.storage import Location, WorkFolders

Result = TypeVar("Result")
Transform = Callable[[DataFrame], DataFrame]

SMALL_WRITE_BYTES = 128 * 2**20

_TABLE_NAME_PATTERN = re.compile("[A-Za-z][A-Za-z0-9_]*")
_WRITE = "_write"
_FILE = "_stored_in"
_HIDDEN = "_staged_"
_VIEW_MARKER_PREFIX = "view:"
_MAX_COMMIT_ATTEMPTS = 5
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_024}

# Per-process state: open transactions, and write folder names keyed by table URI.
_open_transactions: set[Transaction] = set()
_own_writes: defaultdict[str, set[str]] = defaultdict(set)
_view_refresh_lock = Lock()


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first, so none of this transaction's changes were published."""


@dataclass(frozen=True)
class StagedWrite(MaterializedTable):
    """Rows written for a table but not yet added to it. ``read`` loads a subset of their files."""

    table: str
    read: Callable[..., DataFrame]


class Warehouse:
    """The tables under one root folder. Each write method runs as its own transaction."""

    def __init__(self, spark: SparkSession, location: Location | str):
        self.spark = spark
        self.location = Location.of(location)
        self._views: set[str] = set()
        self._served: dict[str, str] = {}

    def read(self, table: str) -> DataFrame:
        """Read the table's latest snapshot. Later commits do not affect the returned DataFrame."""
        return Snapshot(self).read(table)

    def expose(self, *tables: str) -> None:
        """Register the tables (all by default) as temp views of the same names for ``spark.sql``.

        This instance's transactions refresh the views. Call again to see other writers' commits.
        """
        snapshot = Snapshot(self)
        for table in tables or snapshot.tables():
            snapshot.read(table).createOrReplaceTempView(table)
            self._views.add(table)

    def serve(self, table: str, name: str | None = None) -> None:
        """Register the table for all sessions as the catalog view ``name`` (default: table name).

        The name is stored in the manifest, so every writer refreshes the view after committing. If
        one fails in between, readers see the previous version until the next transaction ends.
        """
        name = qualify_name(self.spark, name or table)
        with _view_refresh_lock:
            self._define_view(Snapshot(self), name, table)
        self.commit(
            lambda transaction: transaction.marks.update(
                {_VIEW_MARKER_PREFIX + name: table}
            )
        )

    def renew_views(self) -> None:
        """Refresh the catalog views to the latest version, repeating if a new commit arrives."""
        with _view_refresh_lock:
            version = None
            while (snapshot := Snapshot(self)).version != version:
                version = snapshot.version
                for name, table in snapshot.served().items():
                    if self._served.get(name) != build_view_query(snapshot, table):
                        self._define_view(snapshot, name, table)

    def _define_view(self, snapshot: Snapshot, name: str, table: str) -> None:
        query = build_view_query(snapshot, table)
        create_or_replace_view(self.spark, name, (self.location / table).uri, query)
        self._served[name] = query

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits and rolls back on error."""
        # Fail fast if the storage backend does not support safe commits.
        get_commit_protocol(self.spark, self.location)
        with scratch_scope(), WorkFolders() as staging_folders:
            transaction = Transaction(self, staging_folders)
            _open_transactions.add(transaction)
            try:
                yield transaction
                transaction.publish()
            finally:
                _open_transactions.discard(transaction)
        if self._views:
            self.expose(*self._views)
        try:
            if transaction.served():
                self.renew_views()
        except (PySparkException, Py4JJavaError, LookupError, ValueError):
            # Raising would make the caller retry changes that are already committed.
            logging.getLogger(__name__).exception(
                "committed, but could not renew the views"
            )

    def commit(self, job: Callable[..., Result], *args: object) -> Result:
        """Run ``job(transaction, *args)`` in a transaction, retrying on write conflicts."""
        for _ in range(_MAX_COMMIT_ATTEMPTS - 1):
            with suppress(ConcurrentWriteError), self.transaction() as transaction:
                return job(transaction, *args)
        with self.transaction() as transaction:
            return job(transaction, *args)

    def own_writes(self, table: str) -> set[str]:
        """Return the names of the folders this process wrote for the table, committed or not."""
        return _own_writes[(self.location / table).uri]

    def open_transactions(self) -> list[Transaction]:
        """Return this process's open transactions on this warehouse."""
        return [
            txn for txn in list(_open_transactions) if txn.location == self.location
        ]

    def create(self, table: str, schema: StructType | str, *cluster_by: str) -> None:
        """Create an empty table if it does not exist. For clustering, see ``Transaction.cluster``."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

        def create_table(transaction: Transaction) -> None:
            transaction.create(table, schema)
            if cluster_by:
                transaction.cluster(table, *cluster_by)

        self.commit(create_table)

    def save(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite a table and return its stored contents."""
        with self.transaction() as transaction:
            transaction.replace(table, df, partition_by)
        return self.read(table)

    def attach(
        self, table: str, parquet_path: Location | str, schema: StructType
    ) -> None:
        """Create a table over existing Parquet files, which are never copied or modified."""
        with self.transaction() as transaction:
            transaction.attach(table, Location.of(parquet_path), schema)

    def compact(self, table: str, threshold_bytes: int = SMALL_WRITE_BYTES) -> None:
        """Compact the small writes produced by frequent loads."""
        with self.transaction() as transaction:
            transaction.compact(table, threshold_bytes)


class Snapshot:
    """All tables at one version. ``marks`` holds small metadata values committed with them."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.location = warehouse.location
        # Version hint at or shortly before the latest version, to avoid listing all manifests.
        self._bookmark = self.location / "_manifests/bookmark"
        self.version = int(self._bookmark.read_text()) if self._bookmark.exists() else 0
        while get_manifest_location(self.location, self.version + 1).exists():
            self.version += 1
        manifest = read_manifest(self.location, self.version) if self.version else {}
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.marks: dict = manifest.get("marks", {})

    def tables(self) -> list[str]:
        return list(self._tables)

    def exists(self, table: str) -> bool:
        return table in self._tables

    def schema(self, table: str) -> StructType:
        if not self.exists(table):
            raise LookupError(f"there is no table {table} in {self.location.uri}")
        return StructType.fromJson(self._tables[table]["schema"])

    def delivered_schema(self, table: str) -> StructType:
        """Return the source file schema, excluding columns derived by loads and other jobs."""
        schema = self.schema(table)
        derived_columns = {"file_name", *self._tables[table].get("derived", ())}
        return StructType(
            [field for field in schema if field.name not in derived_columns]
        )

    def partition_column(self, table: str) -> str | None:
        return self._tables[table]["partition_by"]

    def served(self) -> dict[str, str]:
        """Map each view name registered with ``Warehouse.serve`` to its table."""
        view_keys = (key for key in self.marks if key.startswith(_VIEW_MARKER_PREFIX))
        return {
            key.removeprefix(_VIEW_MARKER_PREFIX): self.marks[key] for key in view_keys
        }

    def layouts(self, table: str) -> list[tuple[list[str], list[str]]]:
        """Group the table's URIs by schema version and return (column names, URIs) pairs."""
        entry = self._tables[table]
        groups = defaultdict(list)
        current_schema = {"columns": self.schema(table).names, "writes": []}
        schemas = [*entry.get("earlier_forms", []), current_schema]
        index_by_write = {
            write_id: i
            for i, schema in enumerate(schemas)
            for write_id in schema["writes"]
        }
        for folder in entry["folders"]:
            group_key = index_by_write.get(
                _get_write_id(folder), -1
            ), folder.startswith(_WRITE)
            groups[group_key].append(self._uri(table, folder))
        return [(schemas[i]["columns"], uris) for (i, _), uris in groups.items()]

    def folders(self, table: str) -> list[str]:
        """Return the table's URIs: whole folders, or the remaining files of partly rewritten ones.

        Anything else under the table's folder belongs to earlier versions.
        """
        return [self._uri(table, folder) for folder in self._tables[table]["folders"]]

    def read(self, table: str) -> DataFrame:
        column_names = self.schema(table).fieldNames()
        return self._scan(table, self.folders(table)).select(*map(quoted, column_names))

    def _scan(self, table: str, uris: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema(table))
        if uris and self._tables[table]["partition_by"]:
            reader = reader.option("basePath", (self.location / table).uri)
        return reader.parquet(*uris)

    def _uri(self, table: str, folder: str) -> str:
        return (
            (self.location / table / folder).uri
            if folder.startswith(_WRITE)
            else folder
        )


class Transaction(Snapshot):
    """A writable snapshot that sees its own uncommitted changes."""

    def __init__(self, warehouse: Warehouse, staging_folders: WorkFolders):
        super().__init__(warehouse)
        self._warehouse = warehouse
        self._unpublished = staging_folders
        self.writes: list[Location] = []
        self._original = self._content()

    def catch_up(self, table: str, having_read: Collection[str] = ()) -> None:
        """Rebase onto the latest version so that concurrent commits do not waste staged writes.

        Only for a transaction that has so far just created ``table`` and staged rows for it. If the
        table's definition or a table in ``having_read`` has changed, the rebase is skipped and the
        commit will fail with a conflict.
        """
        latest = Snapshot(self._warehouse)
        base_tables = json.loads(self._original)["tables"]
        empty_entry = {**self._tables[table], "folders": []}
        same_definition = {
            **latest._tables.get(table, empty_entry),
            "folders": [],
        } == empty_entry
        if same_definition and all(
            latest._tables.get(name) == base_tables.get(name) for name in having_read
        ):
            self.version, self._tables, self.marks = (
                latest.version,
                latest._tables,
                latest.marks,
            )
            self._original = self._content()
            self._tables.setdefault(table, empty_entry)

    def changed_tables(self) -> list[str]:
        base_tables = json.loads(self._original)["tables"]
        return [
            table
            for table, entry in self._tables.items()
            if entry != base_tables.get(table)
        ]

    def create(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if not _TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(f"{table!r} is not a valid table name")
        entry = {
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "folders": [],
        }
        self._tables.setdefault(table, entry)

    def drop(self, table: str) -> None:
        """Drop a table from the manifest. Its files are retained for earlier versions."""
        del self._tables[table]

    def cluster(self, table: str, *key_columns: str) -> None:
        """Sort an unpartitioned table's new files by ``key_columns`` and write small pages.

        Parquet's page index then lets a filter on a few keys read only a page or two per file.
        """
        self._tables[table]["cluster_by"] = list(key_columns)

    def mark_derived(self, table: str, *column_names: str) -> None:
        """Mark columns as derived by jobs, so that loaders do not expect them in source files."""
        entry = self._tables[table]
        entry["derived"] = sorted({*entry.get("derived", ()), *column_names})

    def attach(self, table: str, parquet_path: Location, schema: StructType) -> None:
        if self.exists(table):
            raise ValueError(f"the table {table} already exists")
        self.create(table, schema)
        self._tables[table]["folders"].append(parquet_path.uri)

    def stage(self, table: str, df: DataFrame, *extra_columns: str) -> StagedWrite:
        """Stage rows in the table's schema, plus ``extra_columns`` hidden from its readers."""
        partition_by = self._tables[table]["partition_by"]
        if date_column := self._tables[table].get("month_of"):
            df = df.withColumn(
                partition_by, format_month(parse_date(column(date_column)))
            )
        if partition_by and partition_by not in df.columns:
            raise ValueError(
                f"rows for {table} must have its partition column {partition_by}"
            )
        input_types = {field.name: field.dataType for field in df.schema}

        def conform_column(field: StructField) -> Column | str:
            if input_types.get(field.name) == field.dataType:
                return quoted(field.name)
            value = column(field.name) if field.name in input_types else lit(None)
            return value.cast(field.dataType).alias(field.name)

        schema = self.schema(table)
        # Prefix extra columns so they stay hidden if the table later gains a column of that name.
        hidden_names = {
            f"{_HIDDEN}{name}": name
            for name in extra_columns
            if name not in schema.names
        }
        hidden_columns = (
            column(name).alias(stored_name)
            for stored_name, name in hidden_names.items()
        )
        df = df.select(*map(conform_column, schema), *hidden_columns)
        folder = self._unpublished.new(self.location / table, f"{_WRITE}=")
        self.writes.append(folder)
        _own_writes[folder.parent.uri].add(folder.name)
        if partition_by:
            write_parquet(df.hint("rebalance", partition_by), folder, partition_by)
        elif cluster_by := self._tables[table].get("cluster_by"):
            write_parquet(
                df.sortWithinPartitions(*cluster_by), folder, **_SMALL_PAGE_OPTIONS
            )
        else:
            write_parquet(df, folder)

        def read_staged(*uris: str) -> DataFrame:
            reader = self.spark.read.schema(df.schema).option("basePath", folder.uri)
            return reader.parquet(*uris).withColumnsRenamed(hidden_names)

        return StagedWrite(folder, read_staged(folder.uri), table, read_staged)

    def adopt(self, staged: StagedWrite) -> None:
        """Add a staged write to its table without rewriting the data."""
        entry = self._tables[staged.table]
        write_id = staged.folder.name
        if entry["partition_by"]:
            partitions = (
                child.base_name
                for child in staged.folder.entries()
                if not child.is_file
            )
            entry["folders"] += [f"{write_id}/{partition}" for partition in partitions]
        else:
            entry["folders"].append(write_id)

    def adopt_part(
        self,
        staged: StagedWrite,
        filter_accepted: Transform,
        filter_rejected: Transform,
    ) -> None:
        """Add staged files with no rejected rows as is, and rewrite the others' accepted rows."""
        dirty_files = _find_matching_files(staged.rows, filter_rejected)
        prefix_len = len(_strip_scheme(staged.folder.uri))
        clean_files = [
            file[prefix_len:]
            for file in _list_input_files(staged.rows)
            if file not in dirty_files
        ]
        self._tables[staged.table]["folders"] += [
            staged.folder.name + file for file in clean_files
        ]
        if dirty_files:
            dirty_df = staged.read(
                *(staged.folder.uri + file[prefix_len:] for file in sorted(dirty_files))
            )
            self.append(staged.table, filter_accepted(dirty_df))

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows by column name, creating the table if needed, and return them as stored.

        Table columns missing from ``df`` are set to null; columns not in the table are dropped.
        """
        self.create(table, df.schema)
        staged = self.stage(table, df)
        self.adopt(staged)
        return staged.rows

    def append_all(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.append, *item) for item in dfs_by_table.items())
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table's data and schema, keeping its partitioning unless overridden."""
        previous_entry = self._tables.pop(table, {})
        self.create(
            table, df.schema, partition_by or previous_entry.get("partition_by")
        )
        if not partition_by and "month_of" in previous_entry:
            self._tables[table]["month_of"] = previous_entry["month_of"]
        self.mark_derived(table, *previous_entry.get("derived", ()))
        return self.append(table, df)

    def partition_by_month(
        self, table: str, month_column: str, date_column: str
    ) -> None:
        """Partition by the month of a string date. Later writes also derive ``month_column``."""
        df = self.read(table).withColumn(month_column, lit(None).cast("string"))
        previous_entry = self._tables.pop(table)
        self.create(table, df.schema, month_column)
        self._tables[table]["month_of"] = date_column
        self.mark_derived(table, month_column, *previous_entry.get("derived", ()))
        self.append(table, df)

    def add_column(self, table: str, name: str, data_type: DataType) -> None:
        """Add a column if it does not exist. Existing rows read as null and are not rewritten."""
        if name not in self.schema(table).fieldNames():
            self.alter(table, self.schema(table).add(name, data_type))

    def alter(self, table: str, schema: StructType) -> None:
        """Evolve the schema with new columns or wider types. Existing files must stay readable."""
        entry = self._tables[table]
        schema_history = entry.setdefault("earlier_forms", [])
        write_ids = set(map(_get_write_id, entry["folders"])).difference(
            *(s["writes"] for s in schema_history)
        )
        schema_history.append(
            {"columns": self.schema(table).names, "writes": sorted(write_ids)}
        )
        entry["schema"] = schema.jsonValue()

    def replace_partitions(
        self, table: str, partition_values: Collection[str], df: DataFrame
    ) -> None:
        """Drop the given partitions, even those with no rows in ``df``, then append ``df``."""
        if not self._tables[table]["partition_by"]:
            raise ValueError(f"the table {table} is not partitioned")
        self._take_out(
            table, lambda folder: self._partition(table, folder) in partition_values
        )
        self.append(table, df)

    def rewrite(self, table: str, change: Transform, affected: Transform) -> None:
        """Apply ``change`` only to the files that contain a row selected by ``affected``."""
        affected_uris = self._take_affected(table, affected)
        if affected_uris:
            self.append(table, change(self._scan(table, affected_uris)))

    def replace_keys(self, table: str, keys_df: DataFrame, df: DataFrame) -> None:
        """Upsert by key: delete the rows matching the distinct keys in ``keys_df``, append ``df``.

        New rows are written separately, so replacing them again does not rewrite the older rows.
        """
        self.create(table, df.schema)
        key_set = KeySet(keys_df)
        affected_uris = self._take_affected(
            table, partial(key_set.places_in, place=_FILE)
        )
        retained_dfs = (
            [key_set.remove_from(self._scan(table, affected_uris))]
            if affected_uris
            else []
        )
        run_concurrently(
            self.spark,
            *(partial(self.append, table, part_df) for part_df in (*retained_dfs, df)),
        )

    def compact(
        self,
        table: str,
        threshold_bytes: int = SMALL_WRITE_BYTES,
        fold: Transform | None = None,
    ) -> None:
        """Compact writes smaller than ``threshold_bytes`` in each partition that has several.

        ``fold`` can reduce the rows being compacted. It does not see rows from larger writes.
        """
        small_writes = defaultdict(list)
        for folder in self._tables[table]["folders"]:
            if (
                folder.startswith(_WRITE)
                and (self.location / table / folder).size() < threshold_bytes
            ):
                small_writes[self._partition(table, folder)].append(folder)
        to_compact = {
            folder
            for group in small_writes.values()
            if len(group) > 1
            for folder in group
        }
        if to_compact:
            df = self._scan(
                table, [self._uri(table, folder) for folder in sorted(to_compact)]
            )
            self._take_out(table, lambda folder: folder in to_compact)
            df = fold(df) if fold else df
            cluster_by = self._tables[table].get("cluster_by")
            self.append(
                table,
                (
                    df.repartitionByRange(*cluster_by)
                    if cluster_by
                    else df.hint("rebalance")
                ),
            )

    def _partition(self, table: str, folder: str) -> str | None:
        if self._tables[table]["partition_by"]:
            return unquote(folder.split("/")[1].partition("=")[2])
        return None

    def _take_affected(self, table: str, affected: Transform) -> list[str]:
        """Remove affected files from the table and return their URIs. Only paths are collected."""
        uris = self.folders(table)
        if not uris:
            return []
        scan_df = self._scan(table, uris)
        matched_files = _find_matching_files(scan_df, affected)
        all_files = _list_input_files(scan_df)
        entry = self._tables[table]
        retained_paths = []
        removed_uris = []
        for folder, uri in zip(entry["folders"], uris):
            path = _strip_scheme(uri)
            # "0" is the next character after "/". An entry with no children is itself a file.
            folder_files = all_files[
                bisect_left(all_files, f"{path}/") : bisect_left(all_files, f"{path}0")
            ] or [path]
            if matched_files.isdisjoint(folder_files):
                retained_paths.append(folder)
                continue
            retained_paths += [
                folder + file[len(path) :]
                for file in folder_files
                if file not in matched_files
            ]
            removed_uris += [
                uri + file[len(path) :]
                for file in folder_files
                if file in matched_files
            ]
        entry["folders"] = retained_paths
        return removed_uris

    def _take_out(self, table: str, should_remove: Callable[[str], bool]) -> None:
        entry = self._tables[table]
        entry["folders"] = [
            folder for folder in entry["folders"] if not should_remove(folder)
        ]

    def publish(self) -> None:
        """Commit by writing the next manifest. Does nothing if there are no changes."""
        if self._content() == self._original:
            return
        manifest = get_manifest_location(self.location, self.version + 1)
        conflict_error = ConcurrentWriteError(
            f"{self.location.uri} has changed since version {self.version}"
        )
        if manifest.exists():
            raise conflict_error
        replace_atomically(self.spark, self._bookmark, str(self.version))
        folders = (name for entry in self._tables.values() for name in entry["folders"])
        referenced_writes = set(map(_get_write_id, folders))
        try:
            create_exclusively(self.spark, manifest, self._content())
        except FileExistsError:
            referenced_writes.clear()
            raise conflict_error from None
        finally:
            # After any other error the manifest may still have been written, so keep its folders.
            for folder in self.writes:
                if folder.name in referenced_writes:
                    self._unpublished.keep(folder)

    def _content(self) -> str:
        return json.dumps({"tables": self._tables, "marks": self.marks})


def get_manifest_location(warehouse: Location, version: int) -> Location:
    return warehouse / f"_manifests/{version:012}.json"


def read_manifest(warehouse: Location, version: int) -> dict:
    return json.loads(read_committed_text(get_manifest_location(warehouse, version)))


def _get_write_id(entry: str) -> str:
    """Return the ID of the write a manifest entry belongs to. All attached files share one ID."""
    return entry.partition("/")[0]


def _list_input_files(scan_df: DataFrame) -> list[str]:
    return sorted(_strip_scheme(unquote(uri)) for uri in scan_df.inputFiles())


def _find_matching_files(scan_df: DataFrame, row_filter: Transform) -> set[str]:
    """Return the scanned files that contain at least one row selected by ``row_filter``."""
    matched_df = row_filter(
        scan_df.withColumn(_FILE, col("_metadata.file_path"))
    ).select(_FILE)
    return {_strip_scheme(unquote(uri)) for (uri,) in matched_df.distinct().collect()}


def _strip_scheme(uri: str) -> str:
    """Strip the URI scheme and leading slashes, since Spark emits either one slash or three."""
    return uri.partition(":")[2].lstrip("/")
