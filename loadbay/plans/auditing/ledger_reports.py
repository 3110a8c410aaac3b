"""Reports on file load state and loader run history, based on the load ledger."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from loadbay.functions.keys import is_csv, has_any_prefix
from loadbay.functions.times import floor_time
from loadbay.operators.joins import join_lookup
from loadbay.operators.sequences import assign_session_numbers
from loadbay.sinks.ledger import summarize_loads_per_file


def get_load_state(
    objects: DataFrame, ledger: DataFrame, prefixes: Sequence[str]
) -> DataFrame:
    """Return the load ``state`` of each file in the ledger and each CSV file under the prefixes.

    The state is ``gone`` (no longer in the bucket), ``pending``, ``changed`` (modified since its
    last load) or ``loaded``.
    """
    file_name = col("file_name")
    state = (
        when(isnull("size_bytes"), "gone")
        .when(isnull("loads"), "pending")
        .when(col("last_modified") > col("last_loaded"), "changed")
        .otherwise("loaded")
    )
    return (
        objects.join(summarize_loads_per_file(ledger), "file_name", "full")
        .where(
            isnotnull("loads")
            | (is_csv(file_name) & has_any_prefix(file_name, prefixes))
        )
        .select(
            file_name,
            state.alias("state"),
            coalesce("loads", lit(0)).alias("loads"),
            "last_loaded",
            "size_bytes",
        )
    )


def reconstruct_loader_runs(
    ledger: DataFrame, objects: DataFrame, pause: timedelta
) -> DataFrame:
    """Sessionize load timestamps into runs, starting a new run after a gap longer than ``pause``.

    Loads are pre-aggregated to one time span per ``pause``-length period, which avoids sorting the
    full ledger.
    """
    load_time = col("load_timestamp")
    loads = ledger.where(load_time.isNotNull()).withColumn(
        "period", floor_time(load_time, pause)
    )
    spans = loads.groupBy("period").agg(
        F.min(load_time).alias("started_at"), F.max(load_time).alias("ended_at")
    )
    periods = assign_session_numbers(spans, [], pause).withColumnRenamed(
        "session_no", "run_no"
    )

    per_period = loads.groupBy("period", "file_name").count()
    per_run = (
        join_lookup(per_period, periods, ["period"])
        .groupBy("run_no", "file_name")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("count").alias("loads"),
        )
    )
    is_first_run = col("run_no") == F.min("run_no").over(
        Window.partitionBy("file_name")
    )
    return (
        per_run.join(objects.select("file_name", "size_bytes"), "file_name", "left")
        .withColumn("reloads", col("loads") - is_first_run.cast("int"))
        .groupBy("run_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("loads").alias("loads"),
            count("*").alias("files"),
            F.sum("reloads").alias("reloads"),
            F.sum(col("loads") * coalesce("size_bytes", lit(0))).alias("total_bytes"),
        )
    )


def compute_daily_backlog(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute file arrivals, completed loads and the remaining backlog for each calendar day.

    A file leaves the backlog at its first load since it was last modified. Running totals are
    computed on daily aggregates, so the unpartitioned window holds one row per day.
    """
    loads = join_lookup(
        ledger, files.select("file_name", "last_modified"), ["file_name"]
    )
    first_loads = (
        loads.where("load_timestamp >= last_modified")
        .groupBy("file_name")
        .agg(F.min("load_timestamp").alias("done_at"))
    )
    events = files.join(first_loads, "file_name", "left").select(
        "size_bytes",
        posexplode(array("last_modified", "done_at")).alias("is_done", "time"),
    )
    backlog_delta = 1 - 2 * col("is_done")
    daily_activity = (
        events.where(isnotnull("time"))
        .groupBy(col("time").cast("date").alias("day"))
        .agg(
            count_if(col("is_done") == 0).alias("arrived"),
            count_if(col("is_done") == 1).alias("loaded"),
            F.sum(backlog_delta * col("size_bytes")).alias("byte_change"),
        )
    )
    day_window = Window.orderBy("day")
    day = col("day")
    running_totals = daily_activity.withColumns(
        {
            "backlog_files": F.sum(col("arrived") - col("loaded")).over(day_window),
            "backlog_bytes": F.sum("byte_change").over(day_window),
            "until": coalesce(date_sub(lead(day).over(day_window), 1), day),
        }
    )
    has_activity = col("calendar_day") == day
    return running_totals.withColumn(
        "calendar_day", explode(sequence(day, "until"))
    ).select(
        "calendar_day",
        when(has_activity, col("arrived")).otherwise(0).alias("arrived"),
        when(has_activity, col("loaded")).otherwise(0).alias("loaded"),
        "backlog_files",
        "backlog_bytes",
    )
