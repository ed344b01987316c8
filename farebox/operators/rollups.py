"""Summaries of cleaned readings: by hour, day, month, station, district and
category.

Every function takes the cleaned table (``timestamp, station_complex_id,
payment_method, fare_class_category, ridership``) or one of the totals built
here, and returns a DataFrame.  Distinct counts are written as two grouping
levels so that both levels aggregate partially before their shuffle; windows
only ever run over already aggregated rows whose group size is bounded by
the calendar (hours or days of a station) or by the station count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import time


def _riders() -> F.Column:
    return F.col("ridership").cast("bigint")


def _total(col: str = "ridership") -> F.Column:
    return F.sum(F.col(col).cast("bigint"))


def hourly_station_totals(cleaned: DataFrame) -> DataFrame:
    """One row per (station, hour): ridership over payment methods and fare
    classes."""
    return cleaned.groupBy("station_complex_id", "timestamp").agg(_total().alias("total_ridership"))


def by_fare_class(cleaned: DataFrame) -> DataFrame:
    keys = ("timestamp", "station_complex_id", "payment_method", "fare_class_category")
    return cleaned.groupBy(*keys).agg(_total().alias("total_ridership"))


def daily_station_totals(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(time.service_date("timestamp").alias("service_date"), "station_complex_id").agg(
        _total().alias("total_ridership"), F.count(F.lit(1)).alias("readings")
    )


def system_hourly(cleaned: DataFrame) -> DataFrame:
    per_station = hourly_station_totals(cleaned)
    return per_station.groupBy("timestamp").agg(
        F.sum("total_ridership").alias("total_ridership"), F.count(F.lit(1)).alias("stations")
    )


def payment_pivot(cleaned: DataFrame) -> DataFrame:
    """tap, card and every other payment text side by side per station-hour."""
    p = F.col("payment_method")
    tap = F.coalesce(F.sum(F.when(p == "tap", _riders())), F.lit(0)).alias("tap")
    card = F.coalesce(F.sum(F.when(p == "card", _riders())), F.lit(0)).alias("card")
    other = F.coalesce(F.sum(F.when((p != "tap") & (p != "card"), _riders())), F.lit(0)).alias("other")
    return cleaned.groupBy("timestamp", "station_complex_id").agg(tap, card, other, _total().alias("total"))


def first_last_seen(cleaned: DataFrame) -> DataFrame:
    hourly = hourly_station_totals(cleaned)
    return hourly.groupBy("station_complex_id").agg(
        F.min("timestamp").alias("first_hour"),
        F.max("timestamp").alias("last_hour"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("total_ridership").alias("total_ridership"),
    )


def peak_hour_of_day(cleaned: DataFrame) -> DataFrame:
    """Each station's hour of day with the largest sum; the smallest hour wins
    a tie."""
    per = cleaned.groupBy("station_complex_id", F.hour("timestamp").alias("hod")).agg(_total().alias("t"))
    out = per.groupBy("station_complex_id").agg(_peak_key("t", "hod").alias("k"), F.sum("t").alias("station_total"))
    return out.select(
        "station_complex_id",
        (23 - F.col("k") % 24).cast("int").alias("peak_hour"),
        F.expr("k div 24").alias("peak_total"),
        "station_total",
    )


def _peak_key(total: str, hour: str) -> F.Column:
    """max of ``total * 24 + (23 - hour)``: the largest total, and on a tie
    the smallest hour, in one 64-bit key that a hash aggregate can hold.
    Totals are positive and far below 2^63 / 24."""
    return F.max(F.col(total) * 24 + (23 - F.col(hour)))


def network_peak_by_day(system: DataFrame) -> DataFrame:
    """Per date the hour with the largest network total, earliest on a tie."""
    hourly = system.select("total_ridership", time.service_date("timestamp").alias("service_date"), F.hour("timestamp").alias("hod"))
    per = hourly.groupBy("service_date").agg(
        _peak_key("total_ridership", "hod").alias("k"), F.sum("total_ridership").alias("day_total")
    )
    hour = (23 - F.col("k") % 24).cast("int")
    peak = F.col("service_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, F.lit(0), F.lit(0))
    return per.select("service_date", peak.alias("peak_hour"), F.expr("k div 24").alias("peak_total"), "day_total")


def month_station_totals(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(time.month_start("timestamp").alias("month"), "station_complex_id").agg(
        _total().alias("total_ridership")
    )


def rank_by_month(cleaned: DataFrame) -> DataFrame:
    """Ties share a rank: 1 plus the stations with a strictly larger total."""
    monthly = month_station_totals(cleaned)
    w = Window.partitionBy("month").orderBy(F.col("total_ridership").desc())
    return monthly.withColumn("rank", F.rank().over(w).cast("int"))


def payment_share(cleaned: DataFrame) -> DataFrame:
    per = cleaned.groupBy(time.month_start("timestamp").alias("month"), "station_complex_id", "payment_method").agg(
        _total().alias("total_ridership")
    )
    w = Window.partitionBy("month", "station_complex_id")
    return per.withColumn("share", F.col("total_ridership") / F.sum("total_ridership").over(w))


def fare_class_monthly(cleaned: DataFrame) -> DataFrame:
    keys = (time.month_start("timestamp").alias("month"), "payment_method", "fare_class_category")
    per_station = cleaned.groupBy(*keys, "station_complex_id").agg(
        _total().alias("t"), F.count(F.lit(1)).alias("n")
    )
    return per_station.groupBy("month", "payment_method", "fare_class_category").agg(
        F.sum("t").alias("total_ridership"), F.sum("n").alias("readings"), F.count(F.lit(1)).alias("stations")
    )


def top_by_day(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest stations per date; ties go to the smaller station id
    by bytes.  Spark applies the rank limit inside each task before the
    shuffle."""
    w = Window.partitionBy("service_date").orderBy(F.col("total_ridership").desc(), F.col("station_complex_id"))
    ranked = daily.select("service_date", "station_complex_id", "total_ridership", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "service_date", F.col("rank").cast("int"), "station_complex_id", "total_ridership"
    )


def rolling_week(daily: DataFrame) -> DataFrame:
    """Trailing seven calendar days per station, missing days counting 0."""
    day_no = F.unix_date("service_date")
    w = Window.partitionBy("station_complex_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "service_date",
        "station_complex_id",
        "total_ridership",
        F.sum("total_ridership").over(w).alias("rolling_7day"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_reporting"),
    )


def day_over_day(daily: DataFrame) -> DataFrame:
    """Change against the same station's previous calendar day, NULL when it
    has no row that day."""
    day_no = F.unix_date("service_date")
    w = Window.partitionBy("station_complex_id").orderBy(day_no).rangeBetween(-1, -1)
    prev = F.sum("total_ridership").over(w)
    out = daily.select("service_date", "station_complex_id", "total_ridership", prev.alias("previous_total"))
    return out.withColumn("change", F.col("total_ridership") - F.col("previous_total"))


def weekday_hour(hourly: DataFrame) -> DataFrame:
    """Average hourly total per station, weekday (1 Monday to 7 Sunday) and
    hour of day, over observed hours only."""
    return hourly.groupBy(
        "station_complex_id",
        (F.weekday("timestamp") + 1).alias("weekday"),
        F.hour("timestamp").alias("hour_of_day"),
    ).agg(F.count(F.lit(1)).alias("hours"), F.avg("total_ridership").alias("mean_ridership"))


def anomalies(hourly: DataFrame, threshold: float = 3.0, min_hours: int = 3) -> DataFrame:
    """Station-hours at least ``threshold`` sample deviations away from the
    mean of their (station, weekday, hour of day) group."""
    keyed = hourly.select(
        "station_complex_id",
        "timestamp",
        "total_ridership",
        (F.weekday("timestamp") + 1).alias("weekday"),
        F.hour("timestamp").alias("hod"),
    )
    stats = (
        keyed.groupBy("station_complex_id", "weekday", "hod")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("total_ridership").alias("mean_ridership"),
            F.stddev_samp("total_ridership").alias("stddev_ridership"),
        )
        .where((F.col("n") >= min_hours) & (F.col("stddev_ridership") != 0))
    )
    joined = keyed.join(stats, ["station_complex_id", "weekday", "hod"])
    z = (F.col("total_ridership") - F.col("mean_ridership")) / F.col("stddev_ridership")
    return joined.select(
        "station_complex_id", "timestamp", "total_ridership", "mean_ridership", "stddev_ridership", z.alias("z")
    ).where(F.abs(F.col("z")) >= threshold)


def fill_silent_hours(hourly: DataFrame) -> DataFrame:
    """Every wall-clock hour between a station's first and last total, with
    0 and ``observed`` false where it reported nothing.

    Each observed hour emits itself and the silent hours up to the station's
    next observed hour, so no hour grid is joined back: the only shuffle is
    of the observed totals, and a station's window holds its observed hours
    (bounded by the calendar)."""
    w = Window.partitionBy("station_complex_id").orderBy("timestamp")
    one = F.expr("INTERVAL 1 HOUR")
    upto = F.coalesce(F.lead("timestamp").over(w) - one, F.col("timestamp"))
    spans = hourly.select("station_complex_id", "timestamp", "total_ridership", upto.alias("_upto"))
    hours = spans.select(
        "station_complex_id",
        F.col("timestamp").alias("_seen"),
        "total_ridership",
        F.explode(F.sequence("timestamp", "_upto", one)).alias("timestamp"),
    )
    seen = F.col("timestamp") == F.col("_seen")
    return hours.select(
        "station_complex_id",
        "timestamp",
        F.when(seen, F.col("total_ridership")).otherwise(F.lit(0).cast("bigint")).alias("total_ridership"),
        seen.alias("observed"),
    )


def gap_filled(cleaned: DataFrame) -> DataFrame:
    """The complete hourly series of every station (see
    :func:`fill_silent_hours`), daylight-saving dates included since hours
    are wall-clock steps with no zone."""
    return fill_silent_hours(hourly_station_totals(cleaned))


def missing_hours(cleaned: DataFrame) -> DataFrame:
    """Span, observed and silent hours per station and its longest silence."""
    hourly = hourly_station_totals(cleaned).select("station_complex_id", "timestamp")
    sec = time.ntz_epoch_seconds("timestamp")
    w = Window.partitionBy("station_complex_id").orderBy("timestamp")
    gaps = hourly.select(
        "station_complex_id",
        "timestamp",
        ((F.lead(sec).over(w) - sec) / 3600 - 1).cast("bigint").alias("gap"),
    )
    per = gaps.groupBy("station_complex_id").agg(
        F.min("timestamp").alias("a"),
        F.max("timestamp").alias("b"),
        F.count(F.lit(1)).alias("observed_hours"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_hours"),
    )
    span = (F.floor((time.ntz_epoch_seconds("b") - time.ntz_epoch_seconds("a")) / 3600) + 1).cast("bigint")
    return per.select(
        "station_complex_id",
        span.alias("span_hours"),
        "observed_hours",
        (span - F.col("observed_hours")).alias("missing_hours"),
        F.col("longest_gap_hours").cast("bigint").alias("longest_gap_hours"),
    )


def distinct_stations_per_day(cleaned: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of reporting stations per date.

    DataSketches HLL sketches are exact while a group is small (list and set
    modes) and have a relative standard error of about 1.04 / 2^(k/2) beyond,
    0.8 % for k = 14; the sketches merge across tasks, so each task ships one
    small sketch per date."""
    sketch = F.hll_sketch_agg("station_complex_id", lg_config_k)
    return cleaned.groupBy(time.service_date("timestamp").alias("service_date")).agg(
        F.hll_sketch_estimate(sketch).alias("stations_estimate")
    )


def hourly_quantiles(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each station's hourly totals;
    the rank error is at most 1/accuracy of the station's hour count."""
    q = F.percentile_approx("total_ridership", [0.5, 0.9], accuracy)
    per = hourly.groupBy("station_complex_id").agg(F.count(F.lit(1)).alias("hours"), q.alias("q"))
    return per.select(
        "station_complex_id", "hours", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def categorical_profile(cleaned: DataFrame) -> DataFrame:
    """Readings, ridership and stations per exact payment method text and per
    exact fare class text."""
    pairs = cleaned.select(
        "station_complex_id",
        "ridership",
        F.inline(
            F.array(
                F.struct(F.lit("payment_method").alias("column_name"), F.col("payment_method").alias("value")),
                F.struct(F.lit("fare_class_category").alias("column_name"), F.col("fare_class_category").alias("value")),
            )
        ),
    )
    per_station = pairs.groupBy("column_name", "value", "station_complex_id").agg(
        F.count(F.lit(1)).alias("n"), _total().alias("t")
    )
    return per_station.groupBy("column_name", "value").agg(
        F.sum("n").alias("readings"), F.sum("t").alias("total_ridership"), F.count(F.lit(1)).alias("stations")
    )


def station_variants(cleaned: DataFrame) -> DataFrame:
    """Numeric station ids written in more than one way.  A number has at most
    18 spellings of up to 18 digits, so each collected list is bounded."""
    numeric = cleaned.where(F.col("station_complex_id").rlike(r"\A[0-9]{1,18}\z"))
    per = numeric.groupBy(F.col("station_complex_id").cast("bigint").alias("numeric_id"), "station_complex_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = per.groupBy("numeric_id").agg(
        F.array_sort(F.collect_list("station_complex_id")).alias("variants"), F.sum("n").alias("readings")
    )
    return out.where(F.size("variants") >= 2)


def year_over_year(cleaned_all_years: DataFrame, this_year: int = 2024, last_year: int = 2023) -> DataFrame:
    y = F.year("timestamp")
    rows = cleaned_all_years.where(y.isin(last_year, this_year))
    per = rows.groupBy("station_complex_id", F.month("timestamp").alias("month_of_year")).agg(
        F.coalesce(F.sum(F.when(y == last_year, _riders())), F.lit(0)).alias(f"total_{last_year}"),
        F.coalesce(F.sum(F.when(y == this_year, _riders())), F.lit(0)).alias(f"total_{this_year}"),
    )
    last = F.col(f"total_{last_year}")
    return per.withColumn("ratio", F.when(last != 0, F.col(f"total_{this_year}") / last))


def weekly_payment_mix(cleaned: DataFrame) -> DataFrame:
    """Per week (Monday date): tap, card and other ridership, the total and
    the tap share of the total."""
    day = time.service_date("timestamp")
    week = F.date_sub(day, F.weekday(day)).alias("week_start")
    p = F.col("payment_method")
    per = cleaned.groupBy(week).agg(
        F.coalesce(F.sum(F.when(p == "tap", _riders())), F.lit(0)).alias("tap"),
        F.coalesce(F.sum(F.when(p == "card", _riders())), F.lit(0)).alias("card"),
        F.coalesce(F.sum(F.when((p != "tap") & (p != "card"), _riders())), F.lit(0)).alias("other"),
        _total().alias("total"),
    )
    return per.withColumn("tap_share", F.col("tap") / F.col("total"))
