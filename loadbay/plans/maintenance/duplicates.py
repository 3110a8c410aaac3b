"""Remove duplicate rows caused by repeated loads into an append-only table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, struct, xxhash64

from loadbay.functions.dates import normalize_date
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import Feed, get_well_formed_rows
from loadbay.operators.rows import column, normalize_dates, quoted, repeat_rows
from loadbay.operators.sequences import slice_by_range, with_sliced_window_columns
from loadbay.scratch import materialize, materialize_with_metrics
from loadbay.sinks.ledger import LEDGER_SCHEMA
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.landing import Landing

_HELD = "greatest(copies, 0)"
_OWED = "greatest(-copies, 0)"


def deduplicate(warehouse: Warehouse, table: str, feed: Feed) -> None:
    """Deduplicate the table on the feed's columns, after normalizing dates.

    ``copies`` holds the number of original rows in each group and accumulates across runs. Extra
    columns, such as ``file_name``, all come from the row where they are greatest as a struct.
    """
    with warehouse.transaction() as transaction:
        df = normalize_dates(transaction.read(table), feed.date_column)
        extra_columns = _get_extra_columns(df, feed)
        extra_aggs = (
            [F.max(struct(*extra_columns)).alias("_others")] if extra_columns else []
        )
        deduplicated = df.groupBy(*map(quoted, feed.columns)).agg(
            F.sum(_copy_count(df)).alias("copies"), *extra_aggs
        )
        extra_fields = [f"_others.{name}" for name in extra_columns]
        transaction.replace(
            table,
            deduplicated.select(*map(quoted, feed.columns), *extra_fields, "copies"),
        )
        transaction.mark_derived(table, "copies")


def undo_repeated_loads(
    landing: Landing,
    feed: Feed,
    warehouse: Warehouse,
    target_table: str,
    ledger_table: str,
    undone_table: str,
) -> None:
    """Remove one copy of a file's rows from ``target_table`` for each load after its first.

    Unlike ``deduplicate``, this preserves duplicates present in the source files. Reverted ledger
    entries are appended to ``undone_table`` and skipped on later runs. Dates are normalized and
    extra columns are preserved. Rows with a matching ``file_name`` are removed first; in a
    deduplicated table, ``copies`` is decremented.
    """
    feed_columns = [quoted(name) for name in feed.columns]
    with warehouse.transaction() as transaction:
        transaction.create(undone_table, LEDGER_SCHEMA)
        loads = transaction.read(ledger_table)
        first_loads = loads.groupBy("file_name").agg(F.min("id").alias("first_id"))
        first_loads = first_loads.join(landing.csv_files(), "file_name", "semi")
        repeated_loads = join_lookup(loads, first_loads, ["file_name"]).where(
            "id > first_id"
        )
        repeated_loads, metrics = materialize_with_metrics(
            repeated_loads.join(transaction.read(undone_table), "id", "anti"),
            loads="count(*)",
        )
        if not metrics["loads"]:
            date_column = feed.date_column
            transaction.rewrite(
                target_table,
                change=lambda df: normalize_dates(df, date_column),
                affected=lambda df: df.where(
                    normalize_date(column(date_column)) != column(date_column)
                ),
            )
            return

        file_deltas = repeated_loads.groupBy("file_name").agg(
            (-count("*")).alias("copies")
        )
        records = landing.records(
            landing.csv_files().join(file_deltas, "file_name", "semi")
        )
        retractions = get_well_formed_rows(
            join_lookup(records, file_deltas, ["file_name"]), feed
        )
        existing = normalize_dates(transaction.read(target_table), feed.date_column)
        extra_columns = _get_extra_columns(existing, feed)
        lineage_columns = ["file_name"] if "file_name" in existing.columns else []
        net_copies, has_negatives = _materialize_net_copies(
            existing.select(
                *feed_columns, *extra_columns, _copy_count(existing).alias("copies")
            )
            .unionByName(
                retractions.select(*feed_columns, *lineage_columns, "copies"),
                allowMissingColumns=True,
            )
            .groupBy(*feed_columns, *extra_columns)
            .agg(F.sum("copies").alias("copies"))
        )
        if has_negatives and lineage_columns:
            net_copies, has_negatives = _materialize_net_copies(
                _offset_negative_copies(
                    net_copies, [*feed_columns, *lineage_columns], extra_columns
                )
            )
        if has_negatives and extra_columns:
            net_copies = materialize(
                _offset_negative_copies(net_copies, feed_columns, extra_columns)
            )
        if "copies" in existing.columns:
            transaction.replace(target_table, net_copies.where("copies > 0"))
        else:
            transaction.replace(target_table, repeat_rows(net_copies, "copies"))
        transaction.append(undone_table, repeated_loads)


def _get_extra_columns(df: DataFrame, feed: Feed) -> list[str]:
    return [
        quoted(name) for name in df.columns if name not in (*feed.columns, "copies")
    ]


def _copy_count(df: DataFrame) -> Column:
    return coalesce("copies", lit(1)) if "copies" in df.columns else lit(1)


def _materialize_net_copies(net_copies: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize the rows with nonzero ``copies`` and report whether any count is negative."""
    nonzero, metrics = materialize_with_metrics(
        net_copies.where("copies != 0"), owes="any(copies < 0)"
    )
    return nonzero, bool(metrics["owes"])


def _offset_negative_copies(
    net_copies: DataFrame, group_by: list[str], order_by: list[str]
) -> DataFrame:
    """Offset negative ``copies`` against positive ones within each group, in the given order.

    Only groups with a negative count are sorted. The sort is split into range slices to handle
    skew, since the same row may appear in every file.
    """
    hashed = net_copies.withColumn("_hash", xxhash64(*group_by))
    negative_hashes = materialize(hashed.where("copies < 0").select("_hash").distinct())
    unaffected, affected = (
        join_lookup(hashed, negative_hashes, ["_hash"], how) for how in ("anti", "semi")
    )
    cumulative = with_sliced_window_columns(
        slice_by_range(
            affected.withColumn("_group", struct(*group_by)), "_group", *order_by
        ),
        ["_group"],
        order_by,
        running_sum={"_held_so_far": _HELD, "_owed_so_far": _OWED},
        total={"_held": _HELD, "_owed": _OWED},
    )
    remaining_positive = expr(f"least({_HELD}, greatest(_held_so_far - _owed, 0))")
    remaining_negative = expr(f"least({_OWED}, greatest(_owed_so_far - _held, 0))")
    adjusted = cumulative.withColumn("copies", remaining_positive - remaining_negative)
    columns = list(map(quoted, net_copies.columns))
    return unaffected.select(columns).union(adjusted.select(columns))
