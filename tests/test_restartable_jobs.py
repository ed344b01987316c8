"""Restartable batch jobs end with the same result as one full run, whatever
the stop points.  The landing rows are made up for the test and include
headers, blank lines, re-delivered rows and readings repeated across files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.plans import aggregation, cleaning, incremental, publish
from farebox.session import work_dir

HEADER = "transit_timestamp,transit_mode,station_complex_id,station_complex,borough,payment_method,fare_class_category,ridership,transfers,latitude,longitude,Georeference"


def reading(ts, station, pay, fare, n, extra="0"):
    return f'{ts},subway,{station},"Stop {station} (A,C)",North,{pay},{fare},{n},{extra},40.7,-73.9,P'


FILES = {
    "f1.csv": (dt.datetime(2024, 2, 1, 6), [HEADER, reading("01/05/2024 03:00:00 PM", 1, "tap", "Full", 5), reading("01/05/2024 03:10:00 PM", 1, "tap", "Full", 5, "2"), "", reading("01/05/2024 04:00:00 PM", 2, "card", "Full", 7)]),
    "f2.csv": (dt.datetime(2024, 2, 2, 6), [HEADER, reading("01/05/2024 03:00:00 PM", 1, "tap", "Full", 5), reading("01/06/2024 03:00:00 PM", 1, "tap", "Senior", 0), reading("02/30/2024 01:00:00 AM", 3, "TAP", "Full", 4)]),
    "f3.csv": (dt.datetime(2024, 2, 2, 6), [HEADER, reading("01/05/2023 03:00:00 PM", 1, "tap", "Full", 9), reading("03/01/2024 01:00:00 AM", 3, "TAP", "Full", 6), HEADER]),
}


@pytest.fixture()
def landing_rows(spark):
    rows, next_id = [], 1
    for name, (received, lines) in FILES.items():
        for no, line in enumerate(lines, 1):
            rows.append((next_id, name, no, received, line))
            next_id += 1
    rows.append(rows[2])  # an exact re-delivery of one row
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no bigint, received_at timestamp, line string")


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


CLEANED = ["timestamp", "station_complex_id", "payment_method", "fare_class_category", "ridership"]


@pytest.mark.parametrize("first_batches", [0, 1, 2])
def test_incremental_cleaning_equals_full_run(spark, landing_rows, first_batches):
    state = work_dir(spark, "test-clean")
    if first_batches:
        incremental.clean_incrementally(spark, landing_rows, state, max_batches=first_batches)
    incremental.clean_incrementally(spark, landing_rows, state)
    assert incremental.clean_incrementally(spark, landing_rows, state) == 0
    full = cleaning.clean(landing_rows.select("line"))
    assert rows_of(incremental.cleaned_table(spark, state), CLEANED) == rows_of(full.cleaned, CLEANED)
    assert [tuple(r) for r in incremental.counters_table(spark, state).collect()] == [tuple(r) for r in full.report.collect()]


def test_incremental_aggregation_equals_full_run(spark):
    rows = [
        (1, "part-00001", "2024-01-05 15:00:00,7,tap,Full,5"),
        (2, "part-00000", "2024-01-05 15:00:00,7,tap,Full,5"),
        (3, "part-00002", "2024-01-05 15:00:00,7,tap,Senior,-2"),
        (4, "part-00002", "2024-01-05 15:00:00,7,tap,Full"),
        (5, "part-00000", "2024-01-05 15:00:00,7,,Full,4"),
        (6, "part-00001", "x|y,8,card,Full,3"),
    ]
    stored = spark.createDataFrame(rows, "line_id bigint, part_file string, line string")
    state = work_dir(spark, "test-agg")
    incremental.aggregate_incrementally(spark, stored, state, max_batches=1)
    incremental.aggregate_incrementally(spark, stored, state)
    keys = ["timestamp", "station_complex_id", "payment_method", "total_ridership"]
    full = aggregation.aggregate_lines(aggregation.parse_cleaned_lines(stored))
    assert rows_of(incremental.aggregated_totals(spark, state), keys) == rows_of(full, keys)


def test_upsert_by_arrival_day_equals_full_totals_and_reruns_change_nothing(spark, landing_rows):
    state = work_dir(spark, "test-upsert")
    incremental.upsert_station_hourly_by_day(spark, landing_rows, state, max_batches=1)
    keys = ["timestamp", "station_complex_id", "payment_method", "total_ridership"]
    before = rows_of(incremental.current_totals(spark, state), keys)
    incremental.upsert_station_hourly_by_day(spark, landing_rows, state, max_batches=1, rerun_last=True)
    assert rows_of(incremental.current_totals(spark, state), keys) == before
    incremental.upsert_station_hourly_by_day(spark, landing_rows, state)
    full = aggregation.station_hourly(cleaning.clean(landing_rows.select("line")).cleaned)
    assert rows_of(incremental.current_totals(spark, state), keys) == rows_of(full, keys)


def test_upsert_takes_several_days_per_scan(spark, landing_rows):
    state = work_dir(spark, "test-upsert-days")
    assert incremental.upsert_station_hourly_by_day(spark, landing_rows, state, days_per_batch=5) == 1
    assert incremental.upsert_station_hourly_by_day(spark, landing_rows, state, days_per_batch=5) == 0
    keys = ["timestamp", "station_complex_id", "payment_method", "total_ridership"]
    full = aggregation.station_hourly(cleaning.clean(landing_rows.select("line")).cleaned)
    assert rows_of(incremental.current_totals(spark, state), keys) == rows_of(full, keys)


def test_publish_replaces_the_table_as_a_whole(spark, landing_rows):
    totals = aggregation.station_hourly(cleaning.clean(landing_rows.select("line")).cleaned)
    location = work_dir(spark, "test-publish")
    first = publish.publish_table(spark, totals, location, name="published_totals")
    second = publish.publish_table(spark, totals.where(F.col("station_complex_id") == "1"), location, name="published_totals")
    assert first != second
    got = spark.table("published_totals")
    assert rows_of(got.drop("service_date"), ["timestamp", "station_complex_id", "payment_method", "total_ridership"]) == rows_of(
        totals.where(F.col("station_complex_id") == "1"), ["timestamp", "station_complex_id", "payment_method", "total_ridership"]
    )
    assert got.count() and all(r.service_date == r.timestamp.date() for r in got.collect())
