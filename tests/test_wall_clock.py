"""Time differences, forecasts and publishing on small hand-made readings."""

from datetime import datetime

import pytest

from farebox.operators import rollups
from farebox.plans import publish

READING = "timestamp timestamp_ntz, station_complex_id string, payment_method string, fare_class_category string, ridership int"


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_missing_hours_across_a_clock_change(spark, zone):
    rows = [(datetime(2024, 3, 10, h), "1", "omny", "full", 1) for h in (2, 3)]
    got = rollups.missing_hours(spark.createDataFrame(rows, READING)).first()
    assert (got.span_hours, got.missing_hours, got.longest_gap_hours) == (2, 0, 0)


def test_publish_without_rows(spark, tmp_path):
    totals = spark.createDataFrame([], "timestamp timestamp_ntz, station_complex_id string, payment_method string, total_ridership bigint")
    publish.publish_table(spark, totals, str(tmp_path), "no_totals")
    table = spark.table("no_totals")
    assert table.count() == 0
    assert tuple(table.columns) == publish.PUBLISHED_COLUMNS
