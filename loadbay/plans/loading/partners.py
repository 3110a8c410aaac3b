"""Load partner files, each with its own delimiter, column names and date order."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from loadbay.concurrency import run_concurrently
from loadbay.functions import dates
from loadbay.functions.csv_fields import (
    DELIMITERS,
    decode_field,
    parse_header_names,
    split_record,
    try_cast_exact,
)
from loadbay.functions.keys import is_valid_ledger_name, extract_sender
from loadbay.functions.text import normalize_text
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import (
    BAD_DATE,
    BAD_VALUE,
    BROKEN_QUOTING,
    WRONG_WIDTH,
    Feed,
    filter_data_records,
)
from loadbay.operators.rows import column, evaluate_once, is_string_field, quoted
from loadbay.plans.loading.loader import KEY_TOO_LONG
from loadbay.plans.loading.salvage import RECORD_KEY
from loadbay.scratch import materialize, materialize_with_metrics
from loadbay.sinks.ledger import create_ledger, record_loads, filter_unrecorded_files
from loadbay.sinks.warehouse import Transaction, Warehouse
from loadbay.sources.landing import Landing

NO_HEADER = "no_header"
MISSING_COLUMNS = "missing_columns"


def load_partner_files(
    landing: Landing,
    feed: Feed,
    warehouse: Warehouse,
    target: str,
    ledger: str,
    required_columns: Sequence[str],
    column_aliases: Mapping[str, str] | None = None,
) -> None:
    """Load the CSV files not yet in the ledger, inferring each file's layout from its header.

    ``column_aliases`` maps partner column names to feed columns. A file's delimiter is the first of
    ``DELIMITERS`` that yields a header with all ``required_columns``; if none does, the file is
    skipped. A sender's dates are parsed day-first if more are valid that way than month-first.

    One transaction writes the rows, the ledger entries, and the inferred formats in
    ``<target>_layouts`` and ``<target>_date_orders``. Skipped files and invalid records go to
    ``<target>_left_out`` with their ``reason`` and ``records`` count. Nothing is committed unless
    the record counts reconcile. Every run retries the skipped files and replaces their entries.
    """
    if unknown_columns := {*required_columns, *(column_aliases or {}).values()} - set(
        feed.columns
    ):
        raise ValueError(
            f"the feed lacks the columns {', '.join(sorted(unknown_columns))}"
        )
    create_ledger(warehouse, ledger)

    def load(transaction: Transaction) -> None:
        files = materialize(
            filter_unrecorded_files(landing.csv_files(), transaction.read(ledger))
        )
        records = landing.records(files)
        layouts = materialize(
            _infer_file_layouts(
                files, records, feed, required_columns, column_aliases or {}
            )
        )
        records_with_layout = join_lookup(
            filter_data_records(records, feed), layouts, ["file_name"], "left"
        )
        rows, metrics = materialize_with_metrics(
            _parse_with_layout(records_with_layout, feed), records="count(*)"
        )
        if feed.date_column:
            date_orders = transaction.append(
                f"{target}_date_orders", _infer_date_orders(rows, feed)
            )
            rows = _with_normalized_dates(rows, date_orders, feed)

        valid_df = rows.where("reason IS NULL").select(
            *RECORD_KEY, *map(quoted, feed.columns)
        )
        file_names = files.select("file_name")
        rejected_table = f"{target}_left_out"
        loaded_df, *_ = run_concurrently(
            transaction.spark,
            partial(transaction.append, target, valid_df),
            partial(transaction.replace_keys, f"{target}_layouts", file_names, layouts),
            partial(
                transaction.replace_keys,
                rejected_table,
                file_names,
                _build_rejected_rows(rows, layouts),
            ),
            partial(
                record_loads, transaction, ledger, layouts.where("skipped IS NULL")
            ),
        )
        transaction.mark_derived(target, "record_no")
        rejected_df = join_lookup(
            transaction.read(rejected_table), file_names, ["file_name"], "semi"
        )
        written_count = (
            loaded_df.count()
            + rejected_df.selectExpr("nvl(sum(records), 0)").first()[0]
        )
        if written_count != metrics["records"]:
            raise RuntimeError(
                f"read {metrics['records']} records but accounted for {written_count}"
            )

    warehouse.commit(load)


def _infer_file_layouts(
    files: DataFrame,
    records: DataFrame,
    feed: Feed,
    required_columns: Sequence[str],
    column_aliases: Mapping[str, str],
) -> DataFrame:
    """Return each file's ``separator`` and its header ``fields`` mapped to feed columns, or the
    reason it is ``skipped``.
    """
    column_mapping = {**dict(zip(feed.columns, feed.columns)), **column_aliases}
    normalized_names = array(*(normalize_text(lit(name)) for name in column_mapping))

    def resolve_column(name: Column) -> Column:
        return get(
            lit(list(column_mapping.values())),
            array_position(normalized_names, name).cast("int") - 1,
        )

    def build_layout(separator_name: str, separator: str) -> Column:
        fields = transform(
            parse_header_names(col("record_text"), separator), resolve_column
        )
        return struct(lit(separator_name).alias("separator"), fields.alias("fields"))

    def has_required_columns(layout: Column) -> Column:
        return size(array_except(lit(list(required_columns)), layout["fields"])) == 0

    layout = get(
        F.filter(
            array(*map(build_layout, DELIMITERS, DELIMITERS.values())),
            has_required_columns,
        ),
        0,
    )
    headers = records.where(feed.is_header()).select(
        *RECORD_KEY, layout.alias("layout")
    )
    skip_reason = (
        when(~is_valid_ledger_name(col("file_name")), KEY_TOO_LONG)
        .when(isnull("record_no"), NO_HEADER)
        .when(isnull("layout"), MISSING_COLUMNS)
    )
    files_with_layout = files.join(headers, "file_name", "left")
    return files_with_layout.select(
        "file_name", "layout.*", skip_reason.alias("skipped")
    )


def _parse_with_layout(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse records into typed columns using their file's layout, with any rejection ``reason``."""
    split_expr = when(isnotnull("skipped"), None)
    for separator_name, separator in DELIMITERS.items():
        fields = split_record(col("record_text"), separator=separator)
        split_expr = split_expr.when(col("separator") == separator_name, fields)

    decoded_fields = []
    typed_columns = []
    has_cast_error = lit(False)
    for index, field in enumerate(feed.schema):
        raw_field = get("_fields", array_position("fields", field.name).cast("int") - 1)
        decoded_fields.append(decode_field(raw_field, feed.null_marker))
        text = get("_texts", index)
        typed_columns.append(try_cast_exact(text, field.dataType).alias(field.name))
        if not is_string_field(field):
            has_cast_error |= text.isNotNull() & column(field.name).isNull()
    malformed_reason = (
        when(isnotnull("skipped"), col("skipped"))
        .when(isnull("_fields"), BROKEN_QUOTING)
        .when(size("_fields") != size("fields"), WRONG_WIDTH)
    )
    raw_field = evaluate_once(records, "_fields", split_expr).select(
        *RECORD_KEY,
        malformed_reason.alias("_malformed"),
        array(*decoded_fields).alias("_texts"),
    )
    reason = coalesce("_malformed", when(has_cast_error, BAD_VALUE)).alias("reason")
    return raw_field.select("*", *typed_columns).select(
        *RECORD_KEY, *map(quoted, feed.columns), reason
    )


def _infer_date_orders(rows: DataFrame, feed: Feed) -> DataFrame:
    """Count each ``sender``'s valid month-first and day-first dates, and derive ``is_day_first``."""
    date = column(feed.date_column)
    sender = extract_sender(col("file_name")).alias("sender")
    counts = (
        rows.where("reason IS NULL")
        .groupBy(sender)
        .agg(
            count(dates.parse_us_date(date)).alias("month_first"),
            count(dates.parse_day_first_date(date)).alias("day_first"),
        )
    )
    return counts.withColumn("is_day_first", col("day_first") > col("month_first"))


def _with_normalized_dates(
    rows: DataFrame, date_orders: DataFrame, feed: Feed
) -> DataFrame:
    # Wrap the sender in an array to make the join key null-safe.
    lookup = date_orders.select(
        array("sender").alias("_sender"), col("is_day_first").alias("_swap")
    )
    keyed_df = rows.withColumn("_sender", array(extract_sender(col("file_name"))))
    date = column(feed.date_column)
    day_first_date = when(col("_swap"), dates.parse_day_first_date(date))
    normalized_date = coalesce(
        dates.format_timestamp_text(day_first_date), dates.normalize_date(date)
    )
    reason = coalesce("reason", when(dates.is_invalid_date(date), BAD_DATE))
    joined_df = join_lookup(keyed_df, lookup, ["_sender"], "left")
    return evaluate_once(joined_df, feed.date_column, normalized_date).withColumn(
        "reason", reason
    )


def _build_rejected_rows(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one row per invalid record and per skipped file (null ``record_no``), even if empty."""
    is_file_level = col("reason").isin(KEY_TOO_LONG, NO_HEADER, MISSING_COLUMNS)
    record_no = when(~is_file_level, col("record_no")).alias("record_no")
    invalid_df = rows.dropna(subset="reason")
    rejected_df = invalid_df.select("file_name", record_no, "reason", lit(1).alias("n"))
    skipped_df = layouts.dropna(subset="skipped").select(
        "file_name", lit(None), "skipped", lit(0)
    )
    return (
        rejected_df.union(skipped_df)
        .groupBy(*RECORD_KEY, "reason")
        .agg(F.sum("n").alias("records"))
    )
