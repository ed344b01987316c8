"""How late and withdrawn readings change totals that are already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.aggregates import STATION_HOUR_KEYS
from farebox.operators.records import CLEANED_COLUMNS


def first_arrivals(valid: DataFrame) -> DataFrame:
    """Each distinct reading with the first ``arrival_date`` that brought it;
    later copies change nothing."""
    return valid.groupBy(*CLEANED_COLUMNS).agg(F.min("arrival_date").alias("arrival_date"))


def late_corrections(arrivals: DataFrame) -> DataFrame:
    """Station-hour totals before and after each day that changed them late.

    ``arrivals`` comes from :func:`first_arrivals`.  An hour is published on the
    first day that brings any reading of it; readings of later days are late.
    Readings are summed per key and day before they meet a window, so a key has
    one row per arrival day there."""
    daily = arrivals.groupBy("arrival_date", *STATION_HOUR_KEYS).agg(
        F.sum(F.col("ridership").cast("bigint")).alias("added"), F.count(F.lit(1)).alias("late_readings")
    )
    published = daily.groupBy("timestamp").agg(F.min("arrival_date").alias("published"))
    earlier = Window.partitionBy(*STATION_HOUR_KEYS).orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, -1)
    history = daily.withColumn("total_before", F.coalesce(F.sum("added").over(earlier), F.lit(0)))
    late = history.join(published, "timestamp").where(F.col("arrival_date") > F.col("published"))
    after = (F.col("total_before") + F.col("added")).alias("total_after")
    return late.select("arrival_date", *STATION_HOUR_KEYS, "total_before", after, "late_readings")
