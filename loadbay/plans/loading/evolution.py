"""Load exports with schema evolution, without rewriting existing data."""

from dataclasses import dataclass, replace

from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loadbay.operators.records import Feed
from loadbay.operators.rows import create_small_table
from loadbay.plans.loading.loader import load_export_parts
from loadbay.sinks.ledger import LEDGER_SCHEMA, filter_unrecorded_files
from loadbay.sinks.releases import Release
from loadbay.sinks.warehouse import Transaction, Warehouse

ADDED = "added"
WIDENED = "widened"
NOT_SENT = "not_sent"

_RUN_NO = "run_no"
_SCHEMA_LOG_DDL = (
    "run_no int, column_name string, change string, old_type string, new_type string"
)
# Type promotions supported when reading Parquet, each ordered from narrowest to widest.
_TYPE_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), IntegerType(), DoubleType()),
    (FloatType(), DoubleType()),
    (DateType(), TimestampNTZType()),
)
_MAX_DECIMAL_PRECISION = 38


class IncompatibleColumnError(ValueError):
    """Raised when an export's column is incompatible with the target schema."""


@dataclass(frozen=True)
class SchemaChange:
    column_name: str
    change: str
    old_type: DataType | None
    new_type: DataType

    def as_text(self) -> tuple[str | None, ...]:
        type_names = (
            data_type and data_type.simpleString()
            for data_type in (self.old_type, self.new_type)
        )
        return self.column_name, self.change, *type_names


def schema_log_table_name(target: str) -> str:
    return f"{target}_schema_log"


def load_release(
    release: Release,
    export: str,
    warehouse: Warehouse,
    target: str,
    ledger: str,
    date_column: str | None = None,
) -> None:
    """Load an entire export by column name, evolving the target schema as needed.

    New columns are added, types are widened, and columns missing from the export are retained.
    The target's ``run_no`` increments with each load. The schema changes, their entries in
    ``schema_log_table_name(target)``, the rows and the ledger entries are committed in one
    transaction. Loading an export already recorded in the ledger is a no-op.
    """
    bucket = release.bucket(export)
    source_feed = release.feed(export, date_column)
    if _RUN_NO in map(str.lower, source_feed.columns):
        raise IncompatibleColumnError(f"the column name {_RUN_NO} is reserved")

    def load(transaction: Transaction) -> None:
        transaction.create(ledger, LEDGER_SCHEMA)
        if filter_unrecorded_files(
            bucket.csv_files(), transaction.read(ledger)
        ).isEmpty():
            return
        transaction.create(target, StructType().add("file_name", StringType()))
        transaction.add_column(target, _RUN_NO, IntegerType())
        transaction.mark_derived(target, _RUN_NO)
        run_counter_key = f"runs:{target}"
        run_no = transaction.marks[run_counter_key] = (
            transaction.marks.get(run_counter_key, 0) + 1
        )

        feed = _match_column_case(transaction.schema(target), source_feed)
        changes = diff_schemas(transaction.delivered_schema(target), feed.schema)
        _apply_schema_changes(transaction, target, changes, run_no)
        row_count = load_export_parts(
            transaction, bucket, feed, target, ledger, {_RUN_NO: lit(run_no)}
        )
        release.check_count(export, row_count)

    warehouse.commit(load)


def diff_schemas(
    target_schema: StructType, source_schema: StructType
) -> list[SchemaChange]:
    """List the source's added, widened and missing columns. Narrower source types need no change."""
    changes = []
    for name, source_type in ((field.name, field.dataType) for field in source_schema):
        if name not in target_schema.names:
            changes.append(SchemaChange(name, ADDED, None, source_type))
        elif (
            wider_type := find_wider_type(
                old_type := target_schema[name].dataType, source_type
            )
        ) is None:
            mismatch = (
                f"{old_type.simpleString()} but is sent as {source_type.simpleString()}"
            )
            raise IncompatibleColumnError(f"the column {name} is stored as {mismatch}")
        elif wider_type != old_type:
            changes.append(SchemaChange(name, WIDENED, old_type, wider_type))
    missing_fields = (
        field for field in target_schema if field.name not in source_schema.names
    )
    return changes + [
        SchemaChange(f.name, NOT_SENT, f.dataType, f.dataType) for f in missing_fields
    ]


def find_wider_type(left: DataType, right: DataType) -> DataType | None:
    """Return a lossless common type that requires no file rewrites, or None if there is none."""
    if left == right:
        return left
    for chain in _TYPE_WIDENING_CHAINS:
        if left in chain and right in chain:
            return max(left, right, key=chain.index)
    if isinstance(left, DecimalType) and isinstance(right, DecimalType):
        scale = max(left.scale, right.scale)
        precision = scale + max(
            left.precision - left.scale, right.precision - right.scale
        )
        return (
            DecimalType(precision, scale)
            if precision <= _MAX_DECIMAL_PRECISION
            else None
        )
    return None


def _match_column_case(target_schema: StructType, feed: Feed) -> Feed:
    """Apply the target's casing to the feed's column names, since Spark is case-insensitive."""
    canonical_names = {
        name.lower(): name for name in [*feed.columns, *target_schema.names]
    }
    fields = [
        StructField(canonical_names[field.name.lower()], field.dataType)
        for field in feed.schema
    ]
    date_column = feed.date_column and canonical_names[feed.date_column.lower()]
    return replace(feed, schema=StructType(fields), date_column=date_column)


def _apply_schema_changes(
    transaction: Transaction, target: str, changes: list[SchemaChange], run_no: int
) -> None:
    current_types = {field.name: field.dataType for field in transaction.schema(target)}
    evolved_types = current_types | {
        change.column_name: change.new_type for change in changes
    }
    if evolved_types != current_types:
        fields = [
            StructField(name, data_type) for name, data_type in evolved_types.items()
        ]
        transaction.alter(target, StructType(fields))
    if log_entries := [(run_no, *change.as_text()) for change in changes]:
        transaction.append(
            schema_log_table_name(target),
            create_small_table(transaction.spark, _SCHEMA_LOG_DDL, log_entries),
        )
