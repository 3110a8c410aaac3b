"""The landing area that jobs read: a listing of objects and the records inside them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, when

from loadbay.functions.keys import is_csv, has_any_prefix
from loadbay.operators.joins import can_broadcast, join_lookup
from loadbay.operators.records import Feed, validate_data_records
from loadbay.operators.rows import quoted
from loadbay.scratch import MaterializedTable, materialize

Materializer = Callable[[DataFrame], MaterializedTable]


@dataclass(frozen=True)
class ValidatedRows:
    """Materialized rows with ``file_name``, the feed's columns, ``fault`` and ``record_no``.

    ``record_no`` is set only for invalid rows. With ``has_lines_aside``, invalid rows do not count
    as records, and neither do any rows of the ``misread`` files. The corresponding records are
    then held in a separate ``ValidatedRows``.
    """

    stored: MaterializedTable
    has_lines_aside: bool = False
    misread: DataFrame | None = None

    @classmethod
    def of(
        cls, records: DataFrame, feed: Feed, materializer: Materializer
    ) -> ValidatedRows:
        # Record numbers are only needed for invalid records, and nulls cost nothing to store.
        record_no = when(isnotnull("fault"), col("record_no")).alias("record_no")
        validated = validate_data_records(records, feed)
        return cls(
            materializer(
                validated.select(
                    "file_name", *map(quoted, feed.columns), "fault", record_no
                )
            )
        )

    def records(self) -> DataFrame:
        """Return the materialized rows that are data records."""
        rows = (
            self.stored.rows.where("fault IS NULL")
            if self.has_lines_aside
            else self.stored.rows
        )
        if self.misread is None:
            return rows
        return join_lookup(rows, self.misread, ["file_name"], "anti")


class Landing(ABC):
    """A landing area backed by files (``Bucket``) or by two tables (``LandingTables``)."""

    @abstractmethod
    def objects(self) -> DataFrame:
        """List objects as (``file_name``, ``size_bytes``, ``last_modified``).

        ``file_name`` is the full object key.
        """

    @abstractmethod
    def where(self, condition: Column) -> Self:
        """Filter the landing area by a condition on ``file_name``."""

    @abstractmethod
    def records(self, files: DataFrame | None = None) -> DataFrame:
        """Read records as (``file_name``, ``record_no``, ``record_text``).

        ``files`` is a subset of ``csv_files`` and defaults to all of them.
        """

    def check(
        self, files: DataFrame, feed: Feed, materializer: Materializer
    ) -> list[ValidatedRows]:
        """Parse, validate and materialize the data records of a subset of ``csv_files``."""
        return [ValidatedRows.of(self.records(files), feed, materializer)]

    def under(self, *prefixes: str) -> Self:
        """Filter the landing area to keys that start with any of the prefixes."""
        return self.where(has_any_prefix(col("file_name"), prefixes))

    def csv_files(self) -> DataFrame:
        return self.objects().where(is_csv(col("file_name")))

    def unmatched_records(self) -> DataFrame:
        """Return all records, possibly including orphans whose key is not in the listing.

        Intended for jobs that aggregate per file and join the listing afterwards, which is much
        cheaper than joining it to every record.
        """
        return self.records()


@dataclass(frozen=True)
class LandingTables(Landing):
    """A bucket stored as an inventory table and a table of raw records."""

    listing: DataFrame
    content: DataFrame

    def objects(self) -> DataFrame:
        return self.listing

    def where(self, condition: Column) -> LandingTables:
        return LandingTables(
            self.listing.where(condition), self.content.where(condition)
        )

    def of_keys(self, files: DataFrame) -> LandingTables:
        """Restrict the landing area to ``files``. Scans skip data outside their key range."""
        min_key, max_key = files.agg(F.min("file_name"), F.max("file_name")).first()
        return LandingTables(
            files, self.content.where(col("file_name").between(min_key, max_key))
        )

    def records(self, files: DataFrame | None = None) -> DataFrame:
        """Read records, avoiding a shuffle of them if the included or excluded keys fit a broadcast."""
        included_keys = (self.csv_files() if files is None else files).select(
            "file_name"
        )
        records = self.unmatched_records()
        if not can_broadcast(included_keys):
            all_keys = records.select("file_name").distinct()
            excluded_keys = materialize(
                all_keys.join(included_keys, "file_name", "anti")
            )
            if can_broadcast(excluded_keys):
                return records.join(broadcast(excluded_keys), "file_name", "anti")
        return join_lookup(records, included_keys, ["file_name"], "semi")

    def unmatched_records(self) -> DataFrame:
        return self.content.where(is_csv(col("file_name")))
