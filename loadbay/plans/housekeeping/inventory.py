"""Bucket inventory reports, built from the object listing and event notifications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    left,
    length,
    lit,
    posexplode,
    sequence,
    split_part,
    struct,
    substring_index,
    when,
)

from loadbay.functions.csv_fields import count_char
from loadbay.functions.dates import parse_iso_date
from loadbay.functions.keys import (
    is_valid_ledger_name,
    is_csv,
    extract_sender,
    extract_zone,
)
from loadbay.operators.graphs import find_roots
from loadbay.operators.sequences import (
    add_row_numbers,
    slice_by_range,
    with_sliced_window_columns,
)
from loadbay.sources.inventories import WRITE_EVENTS

SMALL_FILE_BYTES = 4096


def list_prefixes(objects: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """List the objects under each prefix, numbered in key order, with load eligibility flags."""
    file_name = col("file_name")
    matching_prefixes = F.filter(
        lit(list(prefixes)), lambda prefix: file_name.startswith(prefix)
    )
    listing = objects.select(
        explode(matching_prefixes).alias("prefix"), file_name, "size_bytes"
    )
    return add_row_numbers(listing, ["prefix"], ["file_name"], "position").select(
        "prefix",
        file_name,
        "size_bytes",
        is_csv(file_name).alias("is_csv"),
        is_valid_ledger_name(file_name).alias("fits_ledger"),
        "position",
    )


def compute_folder_usage(objects: DataFrame) -> DataFrame:
    """Roll up usage totals for every folder at every depth; an empty name is the bucket root.

    Objects are pre-aggregated by parent folder, so only folder rows are exploded across ancestors.
    """
    file_name = col("file_name")
    folder = col("folder")
    metrics = {
        "objects": count("*"),
        "total_bytes": F.sum("size_bytes"),
        "csv_files": count_if(is_csv(file_name)),
        "small_csv_files": count_if(
            is_csv(file_name) & (col("size_bytes") < SMALL_FILE_BYTES)
        ),
    }
    parent_folder = left(
        file_name, length(file_name) - length(substring_index(file_name, "/", -1))
    )
    folder_totals = objects.groupBy(parent_folder.alias("folder")).agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.max("last_modified").alias("newest"),
    )
    ancestor = expr(
        "if(depth = 0, '', concat(substring_index(folder, '/', depth), '/'))"
    )
    return (
        folder_totals.withColumn(
            "depth", explode(sequence(lit(0), count_char(folder, "/")))
        )
        .groupBy(ancestor.alias("folder"), "depth")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.max("newest").alias("newest"),
        )
    )


def find_missing_deliveries(files: DataFrame) -> DataFrame:
    """Find the gaps between delivery dates for each zone and sender.

    The date is parsed from the object key. Dates are deduplicated first, so each window partition
    holds at most one row per calendar day.
    """
    file_name = col("file_name")
    day = parse_iso_date(split_part(file_name, lit("/"), lit(2)))
    deliveries = files.select(
        extract_zone(file_name).alias("zone"),
        extract_sender(file_name).alias("sender"),
        day.alias("day"),
    )
    previous_day = lag("day").over(Window.partitionBy("zone", "sender").orderBy("day"))
    gaps = deliveries.dropna().distinct().withColumn("previous", previous_day)
    return gaps.where(datediff("day", "previous") > 1).select(
        "zone",
        "sender",
        date_add("previous", 1).alias("first_missing"),
        date_sub("day", 1).alias("last_missing"),
        (datediff("day", "previous") - 1).alias("missing_days"),
    )


def resolve_copy_origins(events: DataFrame) -> DataFrame:
    """Trace the lineage of each write through any number of copies to the original upload.

    A copy's parent is the latest preceding write to its source key. ``complete`` is false if the
    lineage ends at a copy with no recorded write to its source.
    """
    writes = events.where(col("event_type").isin(*WRITE_EVENTS)).select(
        "event_id",
        "event_time",
        "object_key",
        (col("event_type") == "put").alias("is_upload"),
        when(col("event_type") == "copy", col("source_key")).alias("source_key"),
    )
    # Treat a copy as a read of its source key followed by a write to its destination key.
    exploded_keys = posexplode(array("source_key", "object_key")).alias(
        "is_write", "key"
    )
    timeline = writes.distinct().select("*", exploded_keys).where(isnotnull("key"))
    order_by = ["event_time", "event_id", "is_write"]
    is_write = col("is_write") == 1
    with_last_write = with_sliced_window_columns(
        slice_by_range(timeline, "key", *order_by),
        ["key"],
        order_by,
        last_before={"last_write": "if(is_write = 1, event_id, NULL)"},
    )
    nodes = with_last_write.where(~is_write | isnull("source_key")).select(
        col("event_id").alias("node"),
        when(~is_write, col("last_write")).alias("parent"),
        struct("event_id", "object_key", "is_upload").alias("write"),
    )
    return find_roots(nodes, "write").select(
        "write.event_id",
        "write.object_key",
        col("root.event_id").alias("origin_event_id"),
        col("root.object_key").alias("origin_key"),
        "hops",
        col("root.is_upload").alias("complete"),
    )
