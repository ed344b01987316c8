"""Report operators on small cleaned tables built here, with odd rows:
ties, case variants, leading zeros, silent days and unmatched stations.
All readings are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators import dimension, rollups

SCHEMA = "timestamp timestamp_ntz, station_complex_id string, payment_method string, fare_class_category string, ridership int"


def ts(day, hour=0, month=1):
    return dt.datetime(2024, month, day, hour)


@pytest.fixture()
def cleaned(spark):
    rows = [
        (ts(1, 8), "1", "tap", "Full", 10),
        (ts(1, 8), "1", "TAP", "Full", 5),
        (ts(1, 9), "1", "card", "Senior", 7),
        (ts(1, 8), "10", "tap", "Full", 17),
        (ts(1, 8), "9", "tap", "Full", 17),
        (ts(1, 8), "007", "tap", "Full", 3),
        (ts(2, 8), "7", "tap", "Full", 4),
        (ts(4, 23), "1", "tap", "Full", 1),
        (ts(5, 0), "1", "card ", "Full", 2),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def collect(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_top_by_day_breaks_ties_by_station_bytes(cleaned):
    daily = rollups.daily_station_totals(cleaned)
    got = collect(rollups.top_by_day(daily, k=2).where(F.col("service_date") == dt.date(2024, 1, 1)), "rank", "station_complex_id", "total_ridership")
    # 1 has 22; 10 and 9 tie on 17 and "10" sorts before "9" by bytes.
    assert got == [(1, "1", 22), (2, "10", 17)]


def test_rank_by_month_shares_ties(cleaned):
    got = {r.station_complex_id: r.rank for r in rollups.rank_by_month(cleaned).collect()}
    assert got["1"] == 1 and got["10"] == got["9"] == 2 and got["7"] == 4 and got["007"] == 5


def test_day_over_day_and_rolling_week_follow_the_calendar(cleaned):
    daily = rollups.daily_station_totals(cleaned)
    dod = {(r.service_date.day, r.station_complex_id): (r.previous_total, r.change) for r in rollups.day_over_day(daily).collect()}
    assert dod[(1, "1")] == (None, None)
    assert dod[(5, "1")] == (1, 1)
    assert dod[(4, "1")] == (None, None)
    roll = {(r.service_date.day, r.station_complex_id): (r.rolling_7day, r.days_reporting) for r in rollups.rolling_week(daily).collect()}
    assert roll[(5, "1")] == (22 + 1 + 2, 3)


def test_payment_pivot_keeps_case_variants_apart(cleaned):
    got = {(r.timestamp.day, r.timestamp.hour, r.station_complex_id): (r.tap, r.card, r.other, r.total) for r in rollups.payment_pivot(cleaned).collect()}
    assert got[(1, 8, "1")] == (10, 0, 5, 15)
    assert got[(5, 0, "1")] == (0, 0, 2, 2)


def test_silent_hours_are_filled_between_readings(cleaned):
    filled = rollups.gap_filled(cleaned).where(F.col("station_complex_id") == "1").orderBy("timestamp").collect()
    assert filled[0].timestamp == ts(1, 8) and filled[-1].timestamp == ts(5, 0)
    assert len(filled) == 4 * 24 - 8 + 1
    assert sum(r.total_ridership for r in filled) == 10 + 5 + 7 + 1 + 2
    assert sum(r.observed for r in filled) == 4
    missing = {r.station_complex_id: r for r in rollups.missing_hours(cleaned).collect()}
    assert missing["1"].span_hours == len(filled)
    assert missing["1"].missing_hours == len(filled) - 4
    assert missing["1"].longest_gap_hours == (ts(4, 23) - ts(1, 9)).total_seconds() / 3600 - 1
    assert missing["7"].longest_gap_hours == 0


def test_station_variants_group_leading_zeros(cleaned):
    got = collect(rollups.station_variants(cleaned), "numeric_id", "variants", "readings")
    assert got == [(7, ["007", "7"], 2)]


def test_peak_hour_prefers_the_earlier_hour_on_ties(spark):
    rows = [(ts(1, 9), "1", "tap", "Full", 5), (ts(2, 7), "1", "tap", "Full", 5), (ts(3, 12), "1", "tap", "Full", 1)]
    got = rollups.peak_hour_of_day(spark.createDataFrame(rows, SCHEMA)).first()
    assert (got.peak_hour, got.peak_total, got.station_total) == (7, 5, 11)


def test_rollup_levels_with_unmatched_stations(spark, cleaned):
    stations = spark.createDataFrame([("1", "A", "North"), ("10", "B", None)], "station_complex_id string, station_complex string, borough string")
    per = cleaned.groupBy("station_complex_id", "payment_method").agg(F.sum("ridership").cast("bigint").alias("t"))
    joined = dimension.join_dimension(per, stations.select("station_complex_id", "borough"), "station_complex_id")
    rolled = joined.rollup("borough", "station_complex_id", "payment_method").agg(F.sum("t").alias("total"), F.grouping_id().alias("gid"))
    grand = rolled.where(F.col("gid") == 7).first().total
    assert grand == sum(r.ridership for r in cleaned.collect())
    null_borough = rolled.where((F.col("gid") == 3) & F.col("borough").isNull()).first().total
    assert null_borough == 17 + 17 + 3 + 4


def test_dimension_join_is_left_to_spark(spark):
    """Without a size that Spark may broadcast, the join is a shuffle join."""
    facts, dim = spark.range(5).toDF("k"), spark.range(3).toDF("k")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        joined = dimension.join_dimension(facts, dim, "k")
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 5
    finally:
        spark.conf.set(name, before)


def test_a_planted_outlier_is_an_anomaly(spark):
    """Twenty Mondays at 8:00 with 100 or 102 riders and one with 500."""
    mondays = [dt.datetime(2024, 1, 1, 8) + dt.timedelta(weeks=i) for i in range(21)]
    rows = [(t, "1", 500 if i == 13 else 100 + 2 * (i % 2)) for i, t in enumerate(mondays)]
    rows += [(t + dt.timedelta(hours=1), "1", 500) for t in mondays]  # always high, so nothing odd
    rows += [(t, "2", 9 * i) for i, t in enumerate(mondays[:2])]  # too few hours to judge
    got = rollups.anomalies(spark.createDataFrame(rows, "timestamp timestamp_ntz, station_complex_id string, total_ridership bigint")).collect()
    assert [(r.station_complex_id, r.timestamp, r.total_ridership) for r in got] == [("1", mondays[13], 500)]
    assert 4 < got[0].z < 5
