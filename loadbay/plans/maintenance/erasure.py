"""Erase data subjects' records from a table and from the source files that could reload them."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnotnull, lit, when

from loadbay.functions.csv_fields import decode_field, try_cast_exact
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import Feed, filter_data_records, with_split_fields
from loadbay.plans.maintenance.reclaiming import (
    FREED,
    NEEDED,
    Retention,
    reclaim_storage,
)
from loadbay.scratch import materialize, scratch_scope
from loadbay.sinks.files import replace_files
from loadbay.sinks.warehouse import Transaction, Warehouse
from loadbay.sources.bucket import Bucket
from loadbay.sources.listing import look_up_files


@dataclass(frozen=True)
class ErasureResult:
    """The outcome of an erasure, including items that need manual follow-up.

    ``report`` has one row per file and one for the table, with columns ``place``, ``removed``,
    ``remaining``, ``unreadable`` and ``content_bytes``. ``unreadable`` lists the records whose
    subject ID cannot be parsed. ``old_files`` lists stale table files that may still contain erased
    rows, because this run did not write them or is still writing them.
    """

    report: DataFrame
    unreadable: DataFrame
    old_files: DataFrame


def erase_records(
    subject_ids: DataFrame, bucket: Bucket, feed: Feed, warehouse: Warehouse, table: str
) -> ErasureResult:
    """Delete the table rows and file records that match the single column of ``subject_ids``.

    Source files are rewritten first so that no load can restore the deleted rows. Each affected
    file is overwritten in full under the same key, with its remaining records in order and
    terminated by line feeds. An interrupted job can safely be rerun. Scratch data and earlier table
    versions written by this run are deleted immediately, so their readers will fail. Files attached
    to the table are not modified.
    """
    report_table = f"{table}_erasure"
    unreadable_table = f"{table}_unreadable"
    with scratch_scope():
        subject_ids = materialize(subject_ids.dropna().distinct())
        file_report, unreadable = _erase_from_files(subject_ids, bucket, feed)

        def erase_and_report(transaction: Transaction) -> None:
            table_report = _erase_from_table(transaction, subject_ids, table)
            transaction.replace(
                report_table,
                file_report.unionByName(table_report, allowMissingColumns=True),
            )
            transaction.replace(unreadable_table, unreadable)

        warehouse.commit(erase_and_report)
    file_states = reclaim_storage(warehouse, table, Retention(age=timedelta()))
    old_files = file_states.where(~col("state").isin(NEEDED, FREED))
    return ErasureResult(
        warehouse.read(report_table), warehouse.read(unreadable_table), old_files
    )


def _erase_from_table(
    transaction: Transaction, subject_ids: DataFrame, table: str
) -> DataFrame:
    count_before = transaction.read(table).count()
    transaction.rewrite(
        table,
        change=lambda df: join_lookup(df, subject_ids, subject_ids.columns, "anti"),
        affected=lambda df: join_lookup(df, subject_ids, subject_ids.columns, "semi"),
    )
    return transaction.read(table).select(
        lit(table).alias("place"),
        (count_before - count("*")).alias("removed"),
        count("*").alias("remaining"),
        lit(0).alias("unreadable"),
    )


def _erase_from_files(
    subject_ids: DataFrame, bucket: Bucket, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Erase matching records and return the per-file report and the keys of unreadable records."""
    counts_before = _count_records_per_file(bucket.records(), subject_ids, feed)
    removed_counts = counts_before.groupBy("file_name").agg(
        F.sum("erased").alias("removed")
    )
    matched_files = removed_counts.where("removed > 0")
    affected_files = materialize(
        bucket.csv_files().join(matched_files, "file_name", "semi")
    )
    retained = _with_erasure_flags(
        bucket.records(affected_files), subject_ids, feed
    ).where("is_erased IS NULL")
    lines = retained.selectExpr(
        "file_name", "record_no AS position", "record_text AS line"
    )
    replace_files(affected_files, lines, bucket.root)

    refreshed_bucket = replace(
        bucket, listing=look_up_files(bucket.root, bucket.csv_files())
    )
    rewritten = refreshed_bucket.records(
        refreshed_bucket.csv_files().join(affected_files, "file_name", "semi")
    )
    counts_after = counts_before.join(affected_files, "file_name", "anti").union(
        _count_records_per_file(rewritten, subject_ids, feed)
    )
    totals = counts_after.groupBy("file_name").agg(
        F.sum("records").alias("remaining"), count("record_no").alias("unreadable")
    )
    file_stats = (
        refreshed_bucket.objects()
        .join(removed_counts, "file_name", "left")
        .join(totals, "file_name", "left")
    )
    report = file_stats.fillna(0).selectExpr(
        "file_name AS place",
        "removed",
        "remaining",
        "unreadable",
        "size_bytes AS content_bytes",
    )
    return report, counts_after.where("record_no IS NOT NULL").select(
        "file_name", "record_no"
    )


def _count_records_per_file(
    records: DataFrame, subject_ids: DataFrame, feed: Feed
) -> DataFrame:
    """Count data records per file, with a separate row and ``record_no`` per unreadable record."""
    flagged = _with_erasure_flags(filter_data_records(records, feed), subject_ids, feed)
    unreadable_record_no = when(~col("is_readable"), col("record_no")).alias(
        "record_no"
    )
    aggs = count("is_erased").alias("erased"), count("*").alias("records")
    return materialize(flagged.groupBy("file_name", unreadable_record_no).agg(*aggs))


def _with_erasure_flags(
    records: DataFrame, subject_ids: DataFrame, feed: Feed
) -> DataFrame:
    """Add ``is_readable`` and ``is_erased`` (true or null). Only the ID field must be valid."""
    (id_column,) = subject_ids.columns
    field = get("_fields", feed.columns.index(id_column))
    text = decode_field(field, feed.null_marker)
    subject_id = when(
        ~feed.is_header(), try_cast_exact(text, feed.schema[id_column].dataType)
    )
    is_readable = field.isNotNull() & (text.isNull() | isnotnull("owner"))
    parsed = (
        with_split_fields(records)
        .withColumn("owner", subject_id)
        .withColumn("is_readable", is_readable)
    )
    erasure_lookup = subject_ids.toDF("owner").withColumn("is_erased", lit(True))
    return join_lookup(parsed.drop("_fields"), erasure_lookup, ["owner"], "left")
