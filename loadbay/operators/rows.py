"""Small row-level operators shared by the jobs."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.functions.dates import normalize_date
from loadbay.functions.text import is_non_empty

_COPIES_PER_TASK = 100_000


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return col(quoted(name))


def create_small_table(
    spark: SparkSession, ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame via Arrow. Unlike one built from a list, it needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def filter_non_blank(df: DataFrame, name: str) -> DataFrame:
    return df.where(is_non_empty(column(name)))


def set_where(df: DataFrame, name: str, value: Column, condition: Column) -> DataFrame:
    """Set a column like SQL ``UPDATE``: rows where ``condition`` is false or null are unchanged."""
    return df.withColumn(name, when(condition, value).otherwise(column(name)))


def normalize_dates(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, normalize_date(column(name)))


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters cannot inline.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse each record several times. It never pushes a filter below a generator it depends on.
    """
    return df.withColumn(name, explode(array(value)))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in ``count_col``, distributing large counts across tasks."""
    count = col(count_col)
    chunk_starts = sequence(lit(0), count - 1, lit(_COPIES_PER_TASK))
    low_count_df = df.where(count.between(1, _COPIES_PER_TASK))
    high_count_df = (
        df.where(count > _COPIES_PER_TASK)
        .withColumn("_start", explode(chunk_starts))
        .repartition(get_shuffle_partitions(df), "_start")
        .withColumn(count_col, least(count - col("_start"), lit(_COPIES_PER_TASK)))
        .drop("_start")
    )
    repeated_df = low_count_df.unionByName(high_count_df).withColumn(
        count_col, explode(sequence(lit(1), count))
    )
    return repeated_df.drop(count_col)


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the latest row per key, as ordered by ``order_by``.

    Uses an aggregate, so hot keys are reduced map-side.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def unpivot_as_text(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Unpivot ``value_cols`` into (``column_name``, ``value_text``) rows, keeping other columns."""
    id_cols = [quoted(name) for name in df.columns if name not in value_cols]
    string_df = df.withColumns(
        {name: column(name).cast("string") for name in value_cols}
    )
    return string_df.unpivot(
        id_cols, list(map(quoted, value_cols)), "column_name", "value_text"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)
