"""Split CSV files into numbered records; ``loadbay.operators.records`` parses the typed fields.

Spark's CSV source can split a file or handle quoted line breaks, but not both. Small files are
therefore read whole and split with one regex. Large files are read in parallel as text lines, and
lines inside an open quote are merged. Both paths run in the JVM and produce the same records. A
load needs record numbers only for invalid records, so ``check`` parses large files as it reads them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    decode,
    encode,
    expr,
    is_valid_utf8,
    isnotnull,
    length,
    lit,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    url_decode,
    when,
)

from loadbay.functions.csv_fields import BYTE_ORDER_MARK, RECORD
from loadbay.functions.keys import has_any_prefix
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import Feed
from loadbay.operators.sequences import add_row_numbers
from loadbay.operators.speculation import settle, type_lines
from loadbay.operators.stitching import stitch_records
from loadbay.operators.tasks import get_default_parallelism
from loadbay.scratch import materialize, materialize_sequentially
from loadbay.session import session_with
from loadbay.sources.landing import ValidatedRows, Landing, Materializer
from loadbay.sources.listing import list_files, look_up_files
from loadbay.sources.unscannable import fetch_contents, fetch_lines, look_at_ends
from loadbay.storage import Location

SPLIT_BYTES = 32 * 2**20
FILES_PER_SCAN = 100_000
FETCH_THRESHOLD = 10_000

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# Maximum input size of a line-parsing task, as a multiple of ``split_bytes``.
_SPLITS_PER_BLOCK = 4
# Characters that Hadoop treats as scheme or glob syntax, and file names that Spark ignores.
_SPECIAL_CHARS_PATTERN = r"[:*?\[\]{}\\]"
_UNSCANNABLE_PATTERN = rf"{_SPECIAL_CHARS_PATTERN}|(?:\A|/)[_./]|\._COPYING_\z"
# Target size of a fetch task, in bytes or in number of small files.
_BYTES_PER_TASK = 256 * 2**20
_FILES_PER_TASK = 2_000


@dataclass(frozen=True)
class _FileGroup:
    """Listed files grouped by size class and by whether Spark's file sources can read them."""

    files: DataFrame
    is_large: bool
    is_scannable: bool
    count: int
    bytes: int
    largest: int

    def is_crowd(self, limit: int | None) -> bool:
        """Return whether this is a group of more than ``limit`` small files."""
        return not self.is_large and limit is not None and self.count > limit


@dataclass(frozen=True)
class Bucket(Landing):
    """A point-in-time listing of the files under ``root``.

    ``listing`` may come from an inventory instead of ``Bucket.open``. If ``accept_crlf`` is False,
    a carriage return before the line feed is part of the record, which makes it malformed.
    Files larger than ``split_bytes`` are split across tasks. Spark holds a scan's paths on the
    driver, so more than ``files_per_scan`` files are read in several sequential scans.
    A scan also sends the driver about 1 KB per file, so with more than ``fetch_above`` small files,
    tasks open them directly from the listing. Set it to None to always scan them.
    """

    root: Location
    listing: DataFrame
    accept_crlf: bool = True
    split_bytes: int = SPLIT_BYTES
    files_per_scan: int = FILES_PER_SCAN
    fetch_above: int | None = FETCH_THRESHOLD

    @classmethod
    def open(
        cls, spark: SparkSession, root: Location | str, *prefixes: str, **options
    ) -> Bucket:
        """Eagerly list the keys under the prefixes. Later changes to the folder are not visible."""
        return cls(Location.of(root), list_files(spark, root, *prefixes), **options)

    @classmethod
    def of_keys(cls, root: Location | str, files: DataFrame, **options) -> Bucket:
        """Look up the given files' current metadata, which may differ from their notifications."""
        return cls(Location.of(root), look_up_files(root, files), **options)

    @classmethod
    def of_inventory(
        cls, root: Location | str, inventory_df: DataFrame, *prefixes: str, **options
    ) -> Bucket:
        """Like ``open``, but without listing folders. Files not in ``inventory_df`` are ignored."""
        keys_df = inventory_df.where(
            has_any_prefix(col("file_name"), prefixes or ("",))
        ).select("file_name")
        # Materialize the keys, or the lookups could reuse their shuffle and coalesce into one task.
        return cls.of_keys(root, materialize(keys_df.distinct()), **options)

    def objects(self) -> DataFrame:
        return self.listing

    def where(self, condition: Column) -> Bucket:
        return replace(self, listing=self.listing.where(condition))

    def records(self, files: DataFrame | None = None) -> DataFrame:
        """Return numbered records. Large files are read eagerly; small ones lazily, if few."""
        files = (self.csv_files() if files is None else files).select(
            "file_name", "size_bytes"
        )
        groups = self._kinds(files)
        if (num_scans := self._scans_needed(groups)) > 1:
            return materialize_sequentially(
                map(self.records, _split_into_balanced_scans(files, num_scans))
            )
        if not groups:
            return self._cut(fetch_contents(self.root, files, 1))
        # Materialize fetched records, or Spark estimates their size from the listing and broadcasts.
        record_dfs = (
            (
                materialize(self._read(group))
                if group.is_crowd(self.fetch_above)
                else self._read(group)
            )
            for group in groups
        )
        return reduce(DataFrame.unionByName, record_dfs)

    def check(
        self, files: DataFrame, feed: Feed, materializer: Materializer
    ) -> list[ValidatedRows]:
        """Validate the files. Large files are read once, keeping raw text only for unparsed lines."""
        files = files.select("file_name", "size_bytes")
        groups = self._kinds(files)
        if (num_scans := self._scans_needed(groups)) > 1:
            return [
                result
                for batch_df in _split_into_balanced_scans(files, num_scans)
                for result in self.check(batch_df, feed, materializer)
            ]
        results, record_dfs = [], []
        for group in groups:
            if group.is_large and group.is_scannable:
                results, pending_dfs = self._check_in_one_pass(
                    group, feed, materializer
                )
                record_dfs += pending_dfs
            else:
                record_dfs.append(self._read(group))
        if record_dfs:
            results.append(
                ValidatedRows.of(
                    reduce(DataFrame.unionByName, record_dfs), feed, materializer
                )
            )
        return results

    def _kinds(self, files: DataFrame) -> list[_FileGroup]:
        size = col("size_bytes")
        is_large = size > self.split_bytes
        is_scannable = (size > 0) & ~col("file_name").rlike(_UNSCANNABLE_PATTERN)
        is_scannable &= lit(not re.search(_SPECIAL_CHARS_PATTERN, self.root.path))
        stats_df = files.groupBy(is_large, is_scannable).agg(
            F.count("*"), F.sum(size), F.max(size)
        )
        groups = [
            _FileGroup(
                files.where((is_large == row[0]) & (is_scannable == row[1])), *row
            )
            for row in stats_df.collect()
        ]
        if any(group.bytes is None for group in groups):
            raise ValueError("the listing must give the size of every file")
        return groups

    def _scans_needed(self, groups: list[_FileGroup]) -> int:
        num_paths = sum(
            group.count for group in groups if not group.is_crowd(self.fetch_above)
        )
        return math.ceil(num_paths / self.files_per_scan)

    def _read(self, group: _FileGroup) -> DataFrame:
        files = group.files
        num_tasks = max(
            get_default_parallelism(files),
            group.bytes // _BYTES_PER_TASK + group.count // _FILES_PER_TASK + 1,
        )
        if group.is_large and group.is_scannable:
            return stitch_records(self._numbered(self._scan_lines(files), files))
        if group.is_large:
            lines_df = fetch_lines(self.root, files, self.split_bytes, num_tasks)
            return stitch_records(self._numbered(lines_df, files))
        if not group.is_scannable or group.is_crowd(self.fetch_above):
            return self._cut(
                fetch_contents(self.root, files, min(num_tasks, group.count))
            )
        records_df = self._cut(self._scan_contents(files))
        if group.largest * get_default_parallelism(files) > 2 * group.bytes:
            # A small load skewed to one file: repartition to spread parsing, the costliest step.
            return records_df.repartition(get_default_parallelism(files), "record_no")
        return records_df

    def _check_in_one_pass(
        self, group: _FileGroup, feed: Feed, materializer: Materializer
    ) -> tuple[list[ValidatedRows], list[DataFrame]]:
        """Return the parsed lines of large files, and the records that still need validation."""
        spark = group.files.sparkSession
        results = []
        record_dfs = []
        file_ends = look_at_ends(self.root, group.files).toArrow()
        # A task cannot identify the last line, where a trailing carriage return is part of the text.
        has_trailing_cr = pc.and_(file_ends["ends_in_return"], self.accept_crlf)
        trailing_cr_files = file_ends.filter(has_trailing_cr)
        regular_files = file_ends.filter(pc.invert(has_trailing_cr))
        fallback_dfs = (
            [spark.createDataFrame(trailing_cr_files)] if len(trailing_cr_files) else []
        )
        if len(regular_files):
            bytes_per_task = math.ceil(
                group.bytes / get_default_parallelism(group.files)
            )
            block_bytes = min(bytes_per_task, _SPLITS_PER_BLOCK * self.split_bytes)
            materialized = materializer(
                type_lines(self._scan_blocks(spark, regular_files, block_bytes), feed)
            )
            # Check again to fail if a file's size changed while it was being read.
            look_at_ends(self.root, group.files).count()
            pending = settle(materialized.rows, feed)
            results.append(
                ValidatedRows(
                    materialized, pending.records is not None, pending.misread
                )
            )
            record_dfs += [] if pending.records is None else [pending.records]
            fallback_dfs += [] if pending.misread is None else [pending.misread]
        record_dfs += [
            self.records(group.files.join(names_df, "file_name", "semi"))
            for names_df in fallback_dfs
        ]
        return results, record_dfs

    def _scan(
        self,
        spark: SparkSession,
        files: pa.Table,
        file_format: str,
        conf: dict | None = None,
    ) -> DataFrame:
        """Scan the files in a separate session. The result must not be the left side of a join."""
        paths = [
            f"{self.root.uri}/{name}" for name in set(files["file_name"].to_pylist())
        ]
        # By default Spark would launch one task per path just to look up its size.
        conf = {
            _LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism,
            **(conf or {}),
        }
        reader = session_with(spark, conf).read
        return reader.load(paths, file_format, recursiveFileLookup=True, lineSep="\n")

    def _scan_blocks(
        self, spark: SparkSession, file_ends: pa.Table, block_bytes: int
    ) -> DataFrame:
        """Read lines for ``type_lines``, one block per task so row index equals block position."""
        conf = {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.openCostInBytes": block_bytes,
            "spark.sql.files.maxPartitionNum": 2**31 - 1,
        }
        scan_df = self._scan(spark, file_ends, "text", conf)
        lines_df = scan_df.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS _block",
            f"monotonically_increasing_id() % {2**33} AS _position",
            "value AS line",
        )
        # A lookup table covering both URI forms is cheaper than decoding the path on every line.
        paths = [
            path
            for uri in scan_df.inputFiles()
            for path in {uri, _normalize_file_uri(uri)}
        ]
        key_start = len(_normalize_file_uri(self.root.uri)) + 1
        keys = [unquote(_normalize_file_uri(path))[key_start:] for path in paths]
        path_lookup = pa.table({"path": paths, "file_name": keys}).join(
            file_ends, "file_name"
        )
        had_bom = expr("has_mark AND _block = 0 AND _position = 0")
        joined_df = broadcast(spark.createDataFrame(path_lookup)).join(
            lines_df, "path", "right"
        )
        return joined_df.select(
            _fail_if_modified(isnotnull("has_mark"), col("file_name")).alias(
                "file_name"
            ),
            "_block",
            "_position",
            *self._text_and_end(lit(True), had_bom),
        )

    def _key(self, path: Column) -> Column:
        key_start = len(_normalize_file_uri(self.root.uri)) + 2
        return substr(regexp_replace(path, "^file:/+", "file:/"), lit(key_start))

    def _scan_contents(self, files: DataFrame) -> DataFrame:
        spark, files = files.sparkSession, files.toArrow()
        scan_df = self._scan(spark, files, "binaryFile")
        keyed_df = scan_df.withColumn("file_name", self._key(col("path")))
        joined_df = broadcast(spark.createDataFrame(files)).join(
            keyed_df, "file_name", "right"
        )
        content = _fail_if_modified(
            length("content") == col("size_bytes"), col("content")
        )
        return joined_df.select("file_name", content.alias("content"))

    def _cut(self, files: DataFrame) -> DataFrame:
        """Split contents into records: an unquoted line, a valid record or one malformed line."""
        line_end = r"\r?\n" if self.accept_crlf else r"\n"
        pattern = lit(rf'(?!\z)([^"\r\n]*+|{RECORD}|[^\n]*?)(?:{line_end}|\z)')
        text = col("content").cast("string")
        # Regex matching would replace invalid UTF-8. Latin-1 preserves every byte for validation.
        bytewise_records = transform(
            regexp_extract_all(decode("content", "ISO-8859-1"), pattern),
            lambda record: encode(record, "ISO-8859-1").cast("string"),
        )
        record_array = when(
            is_valid_utf8(text), regexp_extract_all(text, pattern)
        ).otherwise(bytewise_records)
        records_df = files.select(
            "file_name", posexplode(record_array).alias("record_no", "record_text")
        )
        return records_df.withColumn("record_no", col("record_no").cast("long") + 1)

    def _scan_lines(self, files: DataFrame) -> DataFrame:
        return self._scan(files.sparkSession, files.toArrow(), "text").selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_size AS size",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
            "value AS line",
        )

    def _numbered(self, lines_df: DataFrame, files: DataFrame) -> DataFrame:
        """Materialize the lines and number them within each file using per-block statistics.

        The text source drops the byte order mark (BOM) and hides whether the last line ends in a
        newline. File size minus line bytes reveals both: +3 for a BOM, -1 for a missing newline.
        """
        lines_df = materialize(lines_df, files.sparkSession)
        block_stats_df = lines_df.groupBy("path", "size", "block").agg(
            F.min("position").alias("start"),
            F.count("*").alias("lines"),
            F.sum(octet_length("line") + 1).alias("bytes"),
        )
        key = self._key(url_decode(F.replace("path", lit("+"), lit("%2B"))))
        file_window = Window.partitionBy("file_name")
        lines_before = F.sum("lines").over(file_window.orderBy("block")) - col("lines")
        size_diff = col("size_bytes") - F.sum("bytes").over(file_window)
        is_complete = (col("size") == col("size_bytes")) & size_diff.isin(-1, 0, 2, 3)
        joined_df = block_stats_df.withColumn("file_name", key).join(
            files.distinct(), "file_name", "full"
        )
        offsets_df = joined_df.select(
            "path",
            "block",
            "file_name",
            (lines_before - col("start") + 1).alias("offset"),
            F.sum("lines").over(file_window).alias("n_lines"),
            _fail_if_modified(is_complete, size_diff).alias("unexplained"),
        )

        line_no = col("position") + col("offset")
        is_terminated = (line_no < col("n_lines")) | col("unexplained").isin(0, 3)
        had_bom = (line_no == 1) & (col("unexplained") > 0)
        return join_lookup(lines_df, materialize(offsets_df), ["path", "block"]).select(
            "file_name",
            line_no.alias("line_no"),
            "n_lines",
            *self._text_and_end(is_terminated, had_bom),
        )

    def _text_and_end(
        self, is_terminated: Column, had_bom: Column
    ) -> tuple[Column, Column]:
        """Return each line's original ``text``, including any BOM, and its ``line_end``."""
        line = col("line")
        has_crlf = lit(self.accept_crlf) & is_terminated & line.endswith("\r")
        without_cr = (
            line.cast("binary").substr(lit(1), octet_length(line) - 1).cast("string")
        )
        text = when(has_crlf, without_cr).otherwise(line)
        return (
            when(had_bom, concat(lit(BYTE_ORDER_MARK), text))
            .otherwise(text)
            .alias("text"),
            when(has_crlf, "\r\n").otherwise("\n").alias("line_end"),
        )


def _split_into_balanced_scans(files: DataFrame, num_scans: int) -> Iterator[DataFrame]:
    """Assign files to scans round-robin in size order, balancing both file count and bytes."""
    ranked_df = add_row_numbers(files, [], ["size_bytes", "file_name"], "scan")
    assigned_df = ranked_df.withColumn("scan", col("scan") % num_scans)
    materialized_df = materialize(
        assigned_df.repartition("scan").sortWithinPartitions("scan")
    )
    return (
        materialized_df.where(col("scan") == scan_id).drop("scan")
        for scan_id in range(num_scans)
    )


def _normalize_file_uri(uri: str) -> str:
    """Normalize ``file:`` URIs to a single slash, since Spark emits either one or three."""
    return re.sub("^file:/+", "file:/", uri)


def _fail_if_modified(is_unchanged: Column, value: Column) -> Column:
    error = raise_error(concat("file_name", lit(" has changed since it was listed")))
    return when(is_unchanged, value).otherwise(error)
