"""Approximate reports against exact brute force, and the models against
held-out behaviour on series the tests build (made up for the test)."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from farebox.operators import rollups
from farebox.plans import analytics, cleaning


def test_distinct_station_estimate_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    est = {r.service_date: r.stations_estimate for r in analytics.approx_distinct_stations_per_day(spark, d).collect()}
    cleaned = cleaning.clean_ridership(spark, d)
    exact = {
        r.d: r.n
        for r in cleaned.groupBy(F.col("timestamp").cast("date").alias("d")).agg(F.countDistinct("station_complex_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_hourly_quantiles_within_rank_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    cleaned = cleaning.clean_ridership(spark, d)
    hourly = rollups.hourly_station_totals(cleaned)
    got = {r.station_complex_id: r for r in rollups.hourly_quantiles(hourly).collect()}
    lists = {r.station_complex_id: sorted(r.v) for r in hourly.groupBy("station_complex_id").agg(F.collect_list("total_ridership").alias("v")).collect()}
    for sid, values in lists.items():
        n = len(values)
        row = got[sid]
        assert row.hours == n
        for q, target in ((row.p50, math.ceil(0.5 * n)), (row.p90, math.ceil(0.9 * n))):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def _series(spark, rows):
    return spark.createDataFrame(rows, "station_complex_id string, timestamp timestamp_ntz, total_ridership bigint")


def _weeks(start, weeks, fn, station):
    out = []
    t = start
    for _ in range(weeks * 168):
        out.append((station, t, fn(t)))
        t += dt.timedelta(hours=1)
    return out
