"""Streaming jobs over small landing files written here (made up for the
test), with a stop and a restart from the same checkpoint in between."""

import datetime as dt

from farebox.plans import aggregation, cleaning
from farebox.session import work_dir
from farebox.streaming import landing_stream as ls

HEADER = "transit_timestamp,transit_mode,station_complex_id,station_complex,borough,payment_method,fare_class_category,ridership,transfers,latitude,longitude,Georeference"


def reading(ts, station, pay, n, extra="0"):
    return f'{ts},subway,{station},"Stop {station} (A,C)",North,{pay},Full,{n},{extra},40.7,-73.9,P'


DROPS = [
    [HEADER, reading("01/05/2024 03:00:00 PM", 1, "tap", 5), reading("01/05/2024 03:20:00 PM", 1, "tap", 5, "1"), ""],
    [HEADER, reading("01/05/2024 03:00:00 PM", 1, "tap", 5), reading("01/05/2024 03:00:00 PM", 2, "card", 0), reading("02/30/2024 01:00:00 AM", 3, "tap", 4)],
    [reading("01/05/2023 03:00:00 PM", 1, "tap", 9), reading("01/05/2024 04:00:00 PM", 1, "TAP", 2)],
]


def land(spark, landing_dir, i, lines, first_day=dt.datetime(2024, 4, 1)):
    received = first_day + dt.timedelta(days=i)
    rows = [(i * 100 + n, f"f{i}.csv", n + 1, received, line) for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, ls.LANDING_SCHEMA).coalesce(1)
    df.write.mode("errorifexists").parquet(f"{landing_dir}/drop={i:04d}")


def all_lines(spark):
    return spark.createDataFrame([(line,) for drop in DROPS for line in drop], "line string")


def run_twice(spark, start, name):
    base = work_dir(spark, name)
    landing_dir, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    for batch in ((0, 1), (2,)):
        for i in batch:
            land(spark, landing_dir, i, DROPS[i])
        started = start(ls.read_landing_stream(spark, landing_dir), out, ckpt)
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()
    return out


def test_streamed_cleaning_and_counters_equal_the_batch_job(spark):
    out = run_twice(spark, lambda s, o, c: ls.start_cleaning_and_counters(s, f"{o}/cleaned", f"{o}/counters", c), "test-stream-clean")
    batch = cleaning.clean(all_lines(spark))
    cols = ls.READING
    assert sorted(spark.read.parquet(f"{out}/cleaned").select(*cols).collect()) == sorted(batch.cleaned.select(*cols).collect())
    got = [tuple(r) for r in ls.read_quality_counters(spark, f"{out}/counters").collect()]
    assert got == [tuple(r) for r in batch.report.collect()]


def run_at_once(spark, start, name):
    """Land all files before the stream starts; also how many micro-batches had rows."""
    base = work_dir(spark, name)
    for i, lines in enumerate(DROPS):
        land(spark, f"{base}/landing", i, lines)
    query = start(ls.read_landing_stream(spark, f"{base}/landing"), f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return f"{base}/out", sum(p.numInputRows > 0 for p in query.recentProgress)


def test_small_files_are_cleaned_in_one_micro_batch(spark):
    out, batches = run_at_once(spark, ls.start_cleaning, "test-stream-clean-once")
    assert batches == 1
    assert sorted(spark.read.parquet(out).select(*ls.READING).collect()) == sorted(cleaning.clean(all_lines(spark)).cleaned.select(*ls.READING).collect())


def test_small_files_are_counted_in_one_micro_batch(spark):
    out, batches = run_at_once(spark, ls.start_quality_counters, "test-stream-counters-once")
    assert batches == 1
    assert ls.read_quality_counters(spark, out).collect() == cleaning.clean(all_lines(spark)).report.collect()


def test_small_files_are_totalled_in_one_micro_batch(spark):
    out, batches = run_at_once(spark, ls.start_station_hourly, "test-stream-totals-once")
    assert batches == 1
    want = aggregation.station_hourly(cleaning.clean(all_lines(spark)).cleaned)
    assert sorted(ls.read_station_hourly(spark, out).select(*want.columns).collect()) == sorted(want.collect())


def state_partitions(spark, start, name):
    """Partitions of each stateful step in a session that shuffles into 50."""
    base, setting = work_dir(spark, name), "spark.sql.shuffle.partitions"
    land(spark, f"{base}/landing", 0, DROPS[0])
    before = spark.conf.get(setting)
    spark.conf.set(setting, "50")
    try:
        query = start(ls.read_landing_stream(spark, f"{base}/landing"), f"{base}/out", f"{base}/checkpoint")
        assert spark.conf.get(setting) == "50"
        query.awaitTermination()
    finally:
        spark.conf.set(setting, before)
    return [s.numShufflePartitions for s in query.lastProgress.stateOperators]


def test_counters_keep_few_state_partitions(spark):
    assert state_partitions(spark, ls.start_quality_counters, "test-stream-counters-state") == [2 * spark.sparkContext.defaultParallelism]


def test_totals_keep_few_state_partitions(spark):
    assert state_partitions(spark, ls.start_station_hourly, "test-stream-totals-state") == [2 * spark.sparkContext.defaultParallelism] * 2


def test_files_of_one_micro_batch_close_no_windows_for_each_other(spark):
    out, batches = run_at_once(spark, ls.start_hourly_windows, "test-stream-windows-once")
    assert batches == 1
    totals = {(r.timestamp.hour, r.station_complex_id, r.payment_method): r.total_ridership for r in ls.read_hourly_windows(spark, out).collect()}
    assert totals == {(15, "1", "tap"): 5, (16, "1", "TAP"): 2}


def test_streamed_totals_are_updated_by_key(spark):
    out = run_twice(spark, ls.start_station_hourly, "test-stream-totals")
    want = aggregation.station_hourly(cleaning.clean(all_lines(spark)).cleaned)
    cols = ["timestamp", "station_complex_id", "payment_method", "total_ridership"]
    assert sorted(ls.read_station_hourly(spark, out).select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_windows_are_emitted_after_the_lateness_allowance(spark):
    out = run_twice(spark, lambda s, o, c: ls.start_hourly_windows(s, o, c, lateness="10 minutes"), "test-stream-windows")
    emitted = ls.read_hourly_windows(spark, out)
    totals = {(r.timestamp, r.station_complex_id, r.payment_method): r.total_ridership for r in emitted.collect()}
    # The second file carries a time that rolls over to March 1, which moves
    # the watermark past January: the 15:00 windows are emitted, the 16:00
    # reading of the third file arrives too late and is dropped, and the
    # March window is still open when the stream stops.
    assert totals == {(dt.datetime(2024, 1, 5, 15), "1", "tap"): 5}


def test_the_next_year_closes_the_windows_of_the_last_days(spark):
    """Readings of January close the windows of December.  A year later than
    the delivery closes nothing, so the second December reading still counts."""
    base = work_dir(spark, "test-stream-year-end")
    drops = [
        [reading("12/31/2024 10:00:00 PM", 1, "tap", 5), reading("01/05/2099 03:00:00 PM", 1, "tap", 7)],
        [reading("12/31/2024 11:00:00 PM", 1, "tap", 6)],
        [reading("01/05/2025 03:00:00 PM", 1, "tap", 8)],
    ]
    for i, lines in enumerate(drops):
        land(spark, f"{base}/landing", i, lines, dt.datetime(2025, 1, 6))
        ls.start_hourly_windows(ls.read_landing_stream(spark, f"{base}/landing"), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    got = {r.timestamp: r.total_ridership for r in ls.read_hourly_windows(spark, f"{base}/out").collect()}
    assert got == {dt.datetime(2024, 12, 31, 22): 5, dt.datetime(2024, 12, 31, 23): 6}


def test_readings_dated_after_their_delivery_are_in_no_window(spark):
    base = work_dir(spark, "test-stream-future")
    drops = [[reading("01/05/2024 03:00:00 PM", 1, "tap", 5), reading("01/09/2024 03:00:00 PM", 1, "tap", 7)], [reading("02/05/2024 03:00:00 PM", 1, "tap", 8)]]
    for i, lines in enumerate(drops):
        land(spark, f"{base}/landing", i, lines, dt.datetime(2024, 1, 6) + dt.timedelta(days=60 * i))
        ls.start_hourly_windows(ls.read_landing_stream(spark, f"{base}/landing"), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    got = {r.timestamp: r.total_ridership for r in ls.read_hourly_windows(spark, f"{base}/out").collect()}
    assert got == {dt.datetime(2024, 1, 5, 15): 5}
