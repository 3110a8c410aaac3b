"""Forecast daily object arrivals to size upcoming load runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    dayofweek,
    explode,
    greatest,
    isnotnull,
    lit,
    regr_avgx,
    regr_slope,
    when,
)

from loadbay.functions.keys import has_any_prefix, extract_zone

# Pseudo-count added to both the observed and expected totals of each weekday. It smooths the
# seasonal factor toward 1 when there is little data.
_PRIOR_OBJECTS = 5


def forecast_arrivals(
    objects: DataFrame,
    zones: Sequence[str],
    first_day: date,
    last_training_day: date,
    last_day: date,
) -> DataFrame:
    """Return ``predicted`` and ``actual`` object counts per zone and day after the training period.

    The model is a linear trend with multiplicative day-of-week seasonality. It is fitted to daily
    counts, so each window partition holds at most one row per calendar day.
    """
    file_name = col("file_name")
    day = col("calendar_day")
    counts = (
        objects.where(has_any_prefix(file_name, [f"{zone}/" for zone in zones]))
        .withColumn("calendar_day", col("last_modified").cast("date"))
        .groupBy(extract_zone(file_name).alias("zone"), day)
        .count()
    )
    calendar = objects.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).select(
        explode(lit(list(zones))).alias("zone"),
        col("id").alias("day_no"),
        date_add(lit(first_day), col("id").cast("int")).alias("calendar_day"),
    )
    actual = coalesce("count", lit(0))
    daily_series = calendar.join(counts, ["zone", "calendar_day"], "left").withColumns(
        {"actual": actual, "seen": when(day <= last_training_day, actual)}
    )

    zone_window = Window.partitionBy("zone")
    weekday_window = Window.partitionBy("zone", dayofweek(day))
    slope = coalesce(regr_slope("seen", "day_no").over(zone_window), lit(0))
    centered_day = col("day_no") - regr_avgx("seen", "day_no").over(zone_window)
    trend = avg("seen").over(zone_window) + slope * centered_day
    daily_series = daily_series.withColumn("trend", greatest(trend, lit(0)))
    observed = coalesce(F.sum("seen").over(weekday_window), lit(0))
    expected = F.sum(when(isnotnull("seen"), col("trend")).otherwise(0)).over(
        weekday_window
    )
    predicted = col("trend") * (observed + _PRIOR_OBJECTS) / (expected + _PRIOR_OBJECTS)
    forecast = daily_series.select(
        "zone", day, "actual", F.round(predicted, 4).alias("predicted")
    )
    return forecast.where(day > last_training_day)
