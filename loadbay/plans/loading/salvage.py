"""Fault-tolerant loaders for external feeds that load valid records and report rejected ones."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from loadbay.functions.csv_fields import split_record
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import (
    BROKEN_QUOTING,
    WRONG_WIDTH,
    Feed,
    validate_data_records,
    filter_data_records,
    parse_file_headers,
    is_well_formed,
    with_error_column,
)
from loadbay.operators.rows import evaluate_once, quoted
from loadbay.scratch import materialize, materialize_with_metrics
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.landing import Landing

RECORD_KEY = ["file_name", "record_no"]


def load_with_quarantine(
    landing: Landing,
    feed: Feed,
    warehouse: Warehouse,
    target_table: str,
    quarantine_table: str,
) -> None:
    """Append valid records to ``target_table`` and invalid ones to ``quarantine_table``.

    Quarantined records include the rejection reason. Nothing is committed unless the two row
    counts add up to the number of records read.
    """
    validated = validate_data_records(landing.records(), feed)
    is_invalid = col("fault").isNotNull()
    with warehouse.transaction() as transaction:
        validated, metrics = materialize_with_metrics(
            validated.withColumn("record_text", when(is_invalid, col("record_text"))),
            records="count(*)",
        )
        outputs = {
            target_table: validated.where(~is_invalid).select(
                *RECORD_KEY, *map(quoted, feed.columns)
            ),
            quarantine_table: build_quarantine_rows(validated, feed),
        }
        observations = {table: Observation() for table in outputs}
        transaction.append_all(
            {
                table: df.observe(observations[table], F.count("*"))
                for table, df in outputs.items()
            }
        )
        written_count = sum(
            count for obs in observations.values() for count in obs.get.values()
        )
        if written_count != metrics["records"]:
            raise RuntimeError(
                f"read {metrics['records']} records but stored {written_count}"
            )


def build_quarantine_rows(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return invalid records with their key, rejection reason and failing column, if any."""
    invalid = with_error_column(validated.where("fault IS NOT NULL"), feed)
    return invalid.selectExpr(
        *RECORD_KEY, "fault AS reason", "column_name", "record_text"
    )


def load_by_header_names(
    landing: Landing,
    feed: Feed,
    warehouse: Warehouse,
    target_table: str,
    rejects_table: str,
    required_columns: list[str],
) -> None:
    """Load files by mapping fields to columns by header name instead of by position.

    Each column takes the first field with a matching name, or null if there is none. Files whose
    header is missing, unparseable or lacks any of ``required_columns`` are reported in
    ``rejects_table``, as are records with the wrong field count or a value that does not match the
    schema. Invalid dates are loaded unchanged.
    """
    with warehouse.transaction() as transaction:
        layouts = materialize(parse_header_layouts(landing, feed, required_columns))
        valid_layouts = layouts.where(isnull("reason")).select(
            "file_name", "width", "offsets"
        )
        records = join_lookup(landing.unmatched_records(), valid_layouts, ["file_name"])
        validated = validate_data_records(
            _reorder_fields(filter_data_records(records, feed), feed), feed
        )
        columns = [*RECORD_KEY, *map(quoted, feed.columns)]
        error = coalesce("layout_fault", "fault").alias("fault")
        validated = materialize(validated.select(*columns, error))

        bad_records = validated.where(~is_well_formed()).selectExpr(
            *RECORD_KEY, "fault AS reason"
        )
        bad_files = layouts.where(isnotnull("reason")).select("file_name", "reason")
        transaction.append_all(
            {
                target_table: validated.where(is_well_formed()).select(*columns),
                rejects_table: bad_records.unionByName(
                    bad_files, allowMissingColumns=True
                ),
            }
        )


def _reorder_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Reorder each record's fields to match the feed schema, or set its ``layout_fault``."""
    text = col("record_text")
    fields = col("_fields")
    positions = list(range(len(feed.columns)))
    is_ordered = (col("offsets") == lit(positions)) & (col("width") == len(positions))
    mapped_fields = [
        coalesce(get(fields, get("offsets", i)), lit("")) for i in positions
    ]
    error = (
        when(is_ordered, None)
        .when(fields.isNull(), BROKEN_QUOTING)
        .when(size(fields) != col("width"), WRONG_WIDTH)
    )
    parsed = evaluate_once(records, "_fields", when(~is_ordered, split_record(text)))
    new_text = when(is_ordered, text).otherwise(concat_ws(",", *mapped_fields))
    reordered = evaluate_once(
        parsed.withColumn("layout_fault", error), "record_text", new_text
    )
    return reordered.select(*RECORD_KEY, "record_text", "layout_fault")


def parse_header_layouts(
    landing: Landing, feed: Feed, required_columns: list[str]
) -> DataFrame:
    """Return ``width``, column ``offsets`` and any rejection ``reason`` per file with a header."""
    headers = parse_file_headers(landing.unmatched_records(), feed).withColumn(
        "found", lit(True)
    )
    files = (
        landing.csv_files().where(feed.has_header()).join(headers, "file_name", "left")
    )
    missing_columns = array_except(
        lit([name.lower() for name in required_columns]), "names"
    )
    reason = (
        when(isnull("found"), "no_header")
        .when(isnull("names"), "unreadable_header")
        .when(size(missing_columns) > 0, "missing_columns")
    )
    offsets = [array_position("names", name.lower()) - 1 for name in feed.columns]
    return files.select(
        "file_name",
        size("names").alias("width"),
        array(*offsets).cast("array<int>").alias("offsets"),
        reason.alias("reason"),
    )
