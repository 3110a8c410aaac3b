"""Reconcile rows across the source, the bucket and the warehouse.

Warehouse data is always reduced to one row per key before a join, so heavily duplicated rows do
not cause join skew or fan-out.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from loadbay.functions.dates import parse_date
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import get_well_formed_rows
from loadbay.operators.rows import normalize_dates, unpivot_as_text
from loadbay.sales import (
    MONEY_TYPE,
    ORDER_COLUMNS,
    ORDER_DATE_COLUMN,
    ORDER_LINE_KEY,
    ORDERS_FEED,
    line_amount,
    total_amount,
)
from loadbay.sinks.ledger import (
    summarize_loads_per_file,
    filter_recorded_files,
    filter_unrecorded_files,
)
from loadbay.sources.landing import Landing


def find_repeated_loads(landing: Landing, ledger: DataFrame) -> DataFrame:
    """Find files loaded more than once, with the row count and amount added by the extra loads."""
    reloaded = summarize_loads_per_file(ledger).where("loads > 1")
    files = landing.csv_files().join(reloaded, "file_name", "semi")
    file_totals = (
        get_well_formed_rows(landing.records(files), ORDERS_FEED.without_dates())
        .groupBy("file_name")
        .agg(
            count("*").alias("rows"),
            F.sum(line_amount()).cast("decimal(27,2)").alias("amount"),
        )
    )
    extra_loads = (col("loads") - 1).cast("decimal(10,0)")
    return reloaded.join(file_totals, "file_name", "left").select(
        *reloaded.columns,
        (extra_loads * coalesce("rows", lit(0))).cast("bigint").alias("surplus_rows"),
        (extra_loads * coalesce("amount", lit(0)))
        .cast(MONEY_TYPE)
        .alias("surplus_amount"),
    )


def verify_loads(
    landing: Landing, ledger: DataFrame, warehouse_rows: DataFrame
) -> DataFrame:
    """For each CSV file in the ledger, count its well-formed records found in the warehouse."""
    return _count_records_in_warehouse(
        landing, filter_recorded_files(landing.csv_files(), ledger), warehouse_rows
    )


def find_unrecorded_stored_files(
    landing: Landing, ledger: DataFrame, warehouse_rows: DataFrame
) -> DataFrame:
    """Find CSV files that have rows in the warehouse but no ledger entry.

    Either the load failed before writing its ledger entry, or the file duplicates another file. In
    both cases a resumed load would pick up the file and duplicate those rows.
    """
    files = filter_unrecorded_files(landing.csv_files(), ledger)
    return _count_records_in_warehouse(landing, files, warehouse_rows).where(
        "found_records > 0"
    )


def _count_records_in_warehouse(
    landing: Landing, files: DataFrame, warehouse_rows: DataFrame
) -> DataFrame:
    # Wrap the columns in a struct to make the join null-safe.
    join_key = struct(*ORDER_COLUMNS).alias("row")
    file_rows = (
        get_well_formed_rows(landing.records(files), ORDERS_FEED)
        .groupBy("file_name", *ORDER_COLUMNS)
        .agg(count("*").alias("records"), F.min("record_no").alias("first_record"))
        .select("file_name", join_key, "records", "first_record")
    )
    loaded_rows = (
        normalize_dates(warehouse_rows, ORDER_DATE_COLUMN)
        .select(*ORDER_COLUMNS)
        .distinct()
    )
    loaded_rows = loaded_rows.select(join_key, lit(True).alias("found"))
    joined = join_lookup(file_rows, loaded_rows, ["row"], "left")
    counts = joined.groupBy("file_name").agg(
        F.sum("records").alias("sound_records"),
        F.sum(when(col("found"), col("records"))).alias("found_records"),
        F.min(when(isnull("found"), col("first_record"))).alias("first_missing_record"),
    )
    valid_count = col("sound_records")
    found_count = col("found_records")
    status = (
        when(found_count == valid_count, "complete")
        .when(found_count == 0, "absent")
        .otherwise("partial")
    )
    return (
        files.join(counts, "file_name", "left")
        .fillna(0, ["sound_records", "found_records"])
        .select(
            "file_name",
            valid_count,
            found_count,
            status.alias("verdict"),
            "first_missing_record",
        )
    )


def find_dangling_references(
    warehouse_rows: DataFrame, parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign key values with no match in the parent table's column of the same name."""
    key_columns = list(parent_tables)
    values = unpivot_as_text(
        warehouse_rows.select(*key_columns, line_amount().alias("amount")), key_columns
    )
    references = (
        values.where(isnotnull("value_text"))
        .groupBy("column_name", "value_text")
        .agg(
            count("*").alias("row_count"),
            F.sum("amount").cast(MONEY_TYPE).alias("amount"),
        )
    )
    parent_keys = (
        unpivot_as_text(parent.select(name), [name])
        for name, parent in parent_tables.items()
    )
    missing = references.join(
        reduce(DataFrame.union, parent_keys), ["column_name", "value_text"], "anti"
    )
    return missing.withColumnRenamed("value_text", "missing_value")


def reconcile_lines(sales: DataFrame, warehouse_rows: DataFrame) -> DataFrame:
    """Return order lines that are ``missing``, ``surplus``, ``different`` or ``repeated``.

    All warehouse versions of a line match the source if and only if the minimum and maximum of
    every column both equal the source value.
    """
    value_columns = [name for name in ORDER_COLUMNS if name not in ORDER_LINE_KEY]
    warehouse_rows = warehouse_rows.dropna(subset=ORDER_LINE_KEY).withColumn(
        ORDER_DATE_COLUMN, parse_date(col(ORDER_DATE_COLUMN))
    )
    sales = sales.withColumn(ORDER_DATE_COLUMN, col("order_date"))

    # Wrap values in a struct for null-safe min, max and comparison: null sorts first and equals null.
    line_stats = warehouse_rows.groupBy(*ORDER_LINE_KEY).agg(
        count("*").alias("warehouse_rows"),
        *(F.min(struct(name)).alias(f"least_{name}") for name in value_columns),
        *(F.max(struct(name)).alias(f"greatest_{name}") for name in value_columns),
    )

    def differs_from_source(name: str) -> Column:
        source_value = struct(name)
        return (col(f"least_{name}") != source_value) | (
            col(f"greatest_{name}") != source_value
        )

    differing_columns = concat_ws(
        ",", *(when(differs_from_source(name), name) for name in value_columns)
    )
    row_count = col("warehouse_rows")
    finding = col("finding")
    finding_expr = (
        when(row_count.isNull(), "missing")
        .when(isnull("in_source"), "surplus")
        .when(col("differing") != "", "different")
        .when(row_count > 1, "repeated")
    )
    return (
        sales.withColumn("in_source", lit(True))
        .join(line_stats, ORDER_LINE_KEY, "full")
        .withColumn("differing", differing_columns)
        .withColumn("finding", finding_expr)
        .where(finding.isNotNull())
        .select(
            *ORDER_LINE_KEY,
            finding,
            coalesce(row_count, lit(0)).alias("warehouse_rows"),
            when(finding == "different", col("differing")).alias("differing_columns"),
        )
    )


def reconcile_totals_by_day(
    sales: DataFrame, landing: Landing, warehouse_rows: DataFrame
) -> DataFrame:
    """Compute row counts and amounts per order day at each stage, and flag whether all three match."""
    stages = {
        "source": (sales, col("order_date")),
        "landing": (
            get_well_formed_rows(landing.records(), ORDERS_FEED),
            col("row_day"),
        ),
        "warehouse": (warehouse_rows, parse_date(col(ORDER_DATE_COLUMN))),
    }
    stage_totals = (
        df.groupBy(day.alias("order_day")).agg(
            count("*").alias(f"{stage}_rows"), total_amount().alias(f"{stage}_amount")
        )
        for stage, (df, day) in stages.items()
    )
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), stage_totals
    )
    metrics = (
        coalesce(F.max(name), lit(0)).alias(name) for name in unioned.columns[1:]
    )
    is_balanced = expr(
        "source_rows = landing_rows AND source_rows = warehouse_rows "
        "AND source_amount = landing_amount AND source_amount = warehouse_amount"
    )
    return (
        unioned.groupBy("order_day").agg(*metrics).withColumn("balanced", is_balanced)
    )
