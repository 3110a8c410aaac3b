"""Pre-load validation reports for landing files.

Each report aggregates the records to one row per file before joining the file listing, so no
records are shuffled and very large files are spread across tasks without causing skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from loadbay.functions.csv_fields import DELIMITERS, count_char, strip_quoted_text
from loadbay.functions.dates import parse_day_first_date, parse_us_date
from loadbay.functions.keys import is_valid_ledger_name
from loadbay.operators.records import (
    FAULTS,
    Feed,
    validate_data_records,
    parse_file_headers,
    get_well_formed_rows,
)
from loadbay.operators.rows import column
from loadbay.sources.landing import Landing


def validate_files(landing: Landing, feed: Feed) -> DataFrame:
    """Report each CSV file's fault counts by type, first invalid record and whether it is loadable."""
    fault = col("fault")
    counts = (
        validate_data_records(landing.unmatched_records(), feed)
        .groupBy("file_name")
        .agg(
            count("*").alias("data_records"),
            *(count_if(fault == fault_type).alias(fault_type) for fault_type in FAULTS),
            F.min(when(fault.isNotNull(), col("record_no"))).alias("first_bad_record"),
        )
    )
    is_loadable = isnull("first_bad_record") & is_valid_ledger_name(col("file_name"))
    report = _join_to_csv_files(landing, counts).fillna(0, ["data_records", *FAULTS])
    return report.withColumn("loadable", is_loadable)


def header_drift(landing: Landing, feed: Feed) -> DataFrame:
    """Compare the header with the feed's columns for each CSV file that should have one."""
    headers = parse_file_headers(landing.unmatched_records(), feed).withColumn(
        "found", lit(True)
    )
    expected = lit([name.lower() for name in feed.columns])
    actual = col("names")
    missing = array_except(expected, actual)
    extra_fields = size(actual) - size(array_intersect(expected, actual))
    header_status = (
        when(isnull("found"), "no_header")
        .when(actual.isNull(), "unreadable")
        .when(actual == expected, "match")
        .when(array_sort(actual) == array_sort(expected), "reordered")
        .otherwise("different")
    )
    return (
        _join_to_csv_files(landing, headers)
        .where(feed.has_header())
        .select(
            "file_name",
            header_status.alias("verdict"),
            array_join(missing, ",").alias("missing"),
            when(actual.isNotNull(), extra_fields).alias("extra_fields"),
        )
    )


def detect_delimiters(landing: Landing) -> DataFrame:
    """Detect the most frequent delimiter and field count among each CSV file's records.

    Ties are broken by the higher field count, then by the more conventional delimiter.
    """
    records = landing.unmatched_records().where(col("record_text") != "")
    unquoted = records.select(
        "file_name", strip_quoted_text(col("record_text")).alias("text")
    )
    field_counts = [
        (count_char(col("text"), delimiter) + 1).alias(name)
        for name, delimiter in DELIMITERS.items()
    ]
    votes = (
        unquoted.groupBy("file_name", *field_counts)
        .count()
        .select(
            "file_name", "count", posexplode(array(*DELIMITERS)).alias("rank", "width")
        )
        .groupBy("file_name", "rank", "width")
        .agg(F.sum("count").alias("votes"))
    )
    sort_key = struct("votes", "width", (-col("rank")).alias("preference"))
    best_matches = votes.groupBy("file_name").agg(
        F.sum(when(col("rank") == 0, col("votes"))).alias("records"),
        F.max(when(col("width") >= 2, sort_key)).alias("best"),
    )
    return _join_to_csv_files(landing, best_matches).select(
        "file_name",
        coalesce("records", lit(0)).alias("records"),
        get(lit(list(DELIMITERS)), -col("best.preference")).alias("delimiter"),
        col("best.width").alias("field_count"),
        coalesce("best.votes", lit(0)).alias("agreeing_records"),
    )


def detect_day_first(landing: Landing, feed: Feed) -> DataFrame:
    """Detect month-first or day-first date order for each CSV file with well-formed records."""
    date = column(feed.date_column)
    parse_results = get_well_formed_rows(
        landing.unmatched_records(), feed.without_dates()
    ).select(
        "file_name",
        parse_us_date(date).isNotNull().alias("as_month_first"),
        parse_day_first_date(date).isNotNull().alias("as_day_first"),
    )
    month_first = col("as_month_first")
    day_first = col("as_day_first")
    counts = parse_results.groupBy("file_name").agg(
        count_if(month_first & ~day_first).alias("month_first_only"),
        count_if(day_first & ~month_first).alias("day_first_only"),
        count_if(month_first & day_first).alias("ambiguous"),
        count_if(~month_first & ~day_first).alias("other"),
    )
    date_order = _classify_date_order(
        col("month_first_only") > 0, col("day_first_only") > 0
    )
    return counts.join(landing.csv_files(), "file_name", "semi").withColumn(
        "verdict", date_order
    )


def _classify_date_order(has_month_first: Column, has_day_first: Column) -> Column:
    return (
        when(has_month_first & has_day_first, "mixed")
        .when(has_month_first, "month_first")
        .when(has_day_first, "day_first")
        .otherwise("undecided")
    )


def _join_to_csv_files(landing: Landing, file_stats: DataFrame) -> DataFrame:
    return landing.csv_files().select("file_name").join(file_stats, "file_name", "left")
