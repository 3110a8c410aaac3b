"""The load ledger: an audit table with one row per file load."""

from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, when
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from loadbay.functions.keys import MAX_LEDGER_NAME_LENGTH, is_valid_ledger_name
from loadbay.functions.times import utc_timestamp_literal, utc_now
from loadbay.operators.joins import can_broadcast
from loadbay.operators.sequences import add_row_numbers
from loadbay.sinks.warehouse import Transaction, Warehouse
from loadbay.sources.database import Database

LEDGER_SCHEMA = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("file_name", StringType(), nullable=False)
    .add("load_timestamp", TimestampNTZType())
)


def create_ledger(warehouse: Warehouse, ledger: str) -> None:
    """Create the ledger if missing, in a separate commit so that it exists even if a load fails."""
    warehouse.create(ledger, LEDGER_SCHEMA)


def create_database_ledger(
    spark: SparkSession, database: Database, ledger: str
) -> None:
    """Create the ledger in a database if missing, with a primary key and a default timestamp."""
    try:
        database.read(spark, ledger)
    except (Py4JJavaError, PySparkException):
        # Databases report a missing table in different ways. Any other error will recur below.
        id_col, name_col, timestamp_col = (
            database.quote(spark, field) for field in LEDGER_SCHEMA.names
        )
        with database.transaction(spark) as statement:
            statement.executeUpdate(
                f"CREATE TABLE {ledger} ({id_col} BIGINT NOT NULL PRIMARY KEY,"
                f" {name_col} VARCHAR({MAX_LEDGER_NAME_LENGTH}) NOT NULL,"
                f" {timestamp_col} TIMESTAMP DEFAULT CURRENT_TIMESTAMP)"
            )


def get_max_ledger_id(ledger: DataFrame, watermark: int = 0) -> int:
    """Return the max id, or 0 if empty. Skip ids below ``watermark`` if the ledger reached it."""
    recent_df = ledger.where(col("id") >= watermark) if watermark else ledger
    return recent_df.agg(F.max("id")).first()[0] or (
        get_max_ledger_id(ledger) if watermark else 0
    )


def build_ledger_entries(
    files: DataFrame, last_id: int, clock: datetime | None = None
) -> DataFrame:
    """Build ledger rows for ``files``, with sequential ids after ``last_id`` in file name order.

    All rows share one timestamp: ``clock`` or the current time. A null or overlong file name fails
    the job. Input within the broadcast threshold is numbered in a single task; larger input is
    numbered across partitions.
    """
    file_name = col("file_name")
    invalid_name_error = expr(
        "raise_error(format_string('the ledger cannot hold the name %s', file_name))"
    )
    names_df = files.select(
        when(is_valid_ledger_name(file_name), file_name)
        .otherwise(invalid_name_error)
        .alias("file_name")
    )
    if can_broadcast(names_df):
        numbered_df = names_df.withColumn(
            "id", row_number().over(Window.orderBy(file_name)).cast("long")
        )
    else:
        numbered_df = add_row_numbers(names_df, [], ["file_name"], "id")
    return numbered_df.select(
        (col("id") + last_id).alias("id"),
        "file_name",
        utc_timestamp_literal(clock or utc_now()).alias("load_timestamp"),
    )


def record_loads(
    transaction: Transaction,
    ledger: str,
    files: DataFrame,
    clock: datetime | None = None,
) -> None:
    """Append a ledger entry for each of ``files``, committed atomically with the loaded rows."""
    watermark_key = f"reached:{ledger}"
    last_id = get_max_ledger_id(
        transaction.read(ledger), transaction.marks.get(watermark_key, 0)
    )
    transaction.marks[watermark_key] = last_id
    transaction.append(ledger, build_ledger_entries(files, last_id, clock))


def summarize_loads_per_file(ledger: DataFrame) -> DataFrame:
    """Return each file's load count and min/max id and timestamp, ignoring null timestamps."""
    return ledger.groupBy("file_name").agg(
        count("*").alias("loads"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("load_timestamp").alias("first_loaded"),
        F.max("load_timestamp").alias("last_loaded"),
    )


def filter_recorded_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    return files.join(ledger.select("file_name").distinct(), "file_name", "semi")


def filter_unrecorded_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    return files.join(ledger.select("file_name").distinct(), "file_name", "anti")
