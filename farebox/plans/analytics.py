"""Reports over the cleaned readings of a data directory.

Each function takes ``(spark, data_dir)``, cleans the landing table of that
directory and summarizes the distinct readings; those that need districts
or names join the station dimension on exact id text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import dimension, rollups
from farebox.plans import aggregation, cleaning
from farebox.sources import landing


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_ridership(spark, data_dir)


def station_hourly_by_fare_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.by_fare_class(_cleaned(spark, data_dir))


def station_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_station_totals(_cleaned(spark, data_dir))


def system_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.system_hourly(_cleaned(spark, data_dir))


def station_hourly_payment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.payment_pivot(_cleaned(spark, data_dir))


def station_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.first_last_seen(_cleaned(spark, data_dir))


def peak_hour_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.peak_hour_of_day(_cleaned(spark, data_dir))


def network_peak_hour_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.network_peak_by_day(rollups.system_hourly(_cleaned(spark, data_dir)))


def station_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.rank_by_month(_cleaned(spark, data_dir))


def payment_share_by_station_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.payment_share(_cleaned(spark, data_dir))


def fare_class_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.fare_class_monthly(_cleaned(spark, data_dir))


def top_stations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.top_by_day(rollups.daily_station_totals(_cleaned(spark, data_dir)))


def rolling_7day_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.rolling_week(rollups.daily_station_totals(_cleaned(spark, data_dir)))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.day_over_day(rollups.daily_station_totals(_cleaned(spark, data_dir)))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.weekday_hour(rollups.hourly_station_totals(_cleaned(spark, data_dir)))


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.anomalies(rollups.hourly_station_totals(_cleaned(spark, data_dir)))


def hourly_series_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.gap_filled(_cleaned(spark, data_dir))


def missing_hours_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.missing_hours(_cleaned(spark, data_dir))


def approx_distinct_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.distinct_stations_per_day(_cleaned(spark, data_dir))


def approx_station_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.hourly_quantiles(rollups.hourly_station_totals(_cleaned(spark, data_dir)))


def categorical_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.categorical_profile(_cleaned(spark, data_dir))


def station_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.station_variants(_cleaned(spark, data_dir))


def year_over_year_station_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.year_over_year(cleaning.cleaned_readings(spark, data_dir, None))


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_stations(spark, data_dir)


def station_hourly_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals with the station's name, district and coordinates."""
    totals = aggregation.station_hourly_totals(spark, data_dir)
    attrs = dimension.station_attributes(_stations(spark, data_dir))
    return dimension.join_dimension(totals, attrs, "station_complex_id").select(
        "timestamp",
        "station_complex_id",
        "payment_method",
        "total_ridership",
        "station_complex",
        "borough",
        "latitude",
        "longitude",
    )


def _with_borough(spark: SparkSession, facts: DataFrame, data_dir: str) -> DataFrame:
    boroughs = _stations(spark, data_dir).select("station_complex_id", "borough")
    return dimension.join_dimension(facts, boroughs, "station_complex_id")


def borough_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridership per hour and district; unmatched or district-less stations
    form one NULL district per hour.

    The readings are first reduced to one row per station and hour, so the
    join to the dimension is small however Spark runs it."""
    boroughs = _stations(spark, data_dir).select("station_complex_id", "borough")
    cleaned = _cleaned(spark, data_dir)
    hourly = rollups.hourly_station_totals(cleaned)
    joined = hourly.join(boroughs, "station_complex_id", "left")
    return joined.groupBy("timestamp", "borough").agg(F.sum("total_ridership").alias("total_ridership"))


def orphan_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned station ids with no exactly equal id in the dimension."""
    per = _cleaned(spark, data_dir).groupBy("station_complex_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("ridership").cast("bigint")).alias("total_ridership"),
        F.min("timestamp").alias("first_hour"),
        F.max("timestamp").alias("last_hour"),
    )
    ids = _stations(spark, data_dir).select("station_complex_id")
    return dimension.join_dimension(per, ids, "station_complex_id", how="left_anti")


def rollup_borough_station_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals at four levels: (district, station, payment), (district,
    station), district, and the grand total."""
    per = _cleaned(spark, data_dir).groupBy("station_complex_id", "payment_method").agg(
        F.sum(F.col("ridership").cast("bigint")).alias("t")
    )
    joined = _with_borough(spark, per, data_dir)
    rolled = joined.rollup("borough", "station_complex_id", "payment_method").agg(
        F.sum("t").alias("total_ridership"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return rolled.select(
        level.cast("int").alias("level"), "borough", "station_complex_id", "payment_method", "total_ridership"
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped by the shape of their average weekday hourly profile."""
    from farebox.operators import models

    return models.profile_clusters(rollups.hourly_station_totals(_cleaned(spark, data_dir)))


def station_ridership_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ridership forecast for the week after the data ends."""
    from farebox.operators import models

    return models.seasonal_forecast(rollups.hourly_station_totals(_cleaned(spark, data_dir)))


def ridership_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's normal hourly level on all but the last four weeks
    and score the hours of those weeks."""
    from farebox.operators import models

    hourly = rollups.hourly_station_totals(_cleaned(spark, data_dir))
    history, recent = models.split_by_time(hourly)
    return models.score_hours(models.fit_anomaly_model(history), recent)


def unreported_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of the dimension with no cleaned reading under exactly their
    id: silent or renamed stations, the reverse of ``orphan_station_ids``."""
    reported = _cleaned(spark, data_dir).select("station_complex_id").distinct()
    stations = _stations(spark, data_dir).select("station_complex_id", "station_complex", "borough")
    return stations.join(reported, "station_complex_id", "left_anti")


def weekly_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network ridership per week (starting Monday) by payment medium, with
    the tap share, to follow the shift from cards to tap payments."""
    return rollups.weekly_payment_mix(_cleaned(spark, data_dir))


def reconcile_stored_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned line texts found on only one side: in the stored part files of
    earlier cleaning runs, or in a fresh cleaning of the landing table.
    ``stored_copies`` counts the stored rows carrying the text."""
    fresh = aggregation.format_cleaned_lines(spark, data_dir).distinct().select("line", F.lit(1).alias("fresh"))
    stored = landing.read_stored_cleaned(spark, data_dir).groupBy("line").agg(F.count(F.lit(1)).alias("stored_copies"))
    both = stored.join(fresh, "line", "full_outer")
    side = F.when(F.col("fresh").isNull(), "STORED_ONLY").otherwise("FRESH_ONLY")
    return both.where(F.col("fresh").isNull() | F.col("stored_copies").isNull()).select(
        "line", side.alias("side"), F.coalesce("stored_copies", F.lit(0)).cast("bigint").alias("stored_copies")
    )
