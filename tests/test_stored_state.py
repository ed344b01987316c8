"""Tables that are kept between runs: batches, snapshots and daily summaries.
All readings are made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from farebox.operators import rollups
from farebox.plans import compaction, summaries, withdrawal
from farebox.session import work_dir
from farebox.sources.sinks import OutputExistsError

START = dt.datetime(2024, 1, 1)
READING = "timestamp timestamp_ntz, station_complex_id string, payment_method string, fare_class_category string, ridership int"


def readings(n, seed=1, days=200):
    rng = random.Random(seed)
    return list({(START + dt.timedelta(hours=rng.randrange(24 * days)), str(rng.randrange(40)), rng.choice(["tap", "card", "x"]), "f", rng.randrange(1, 500)) for _ in range(n)})


@pytest.fixture(scope="module")
def valid(spark):
    rng = random.Random(2)
    first = [(*r, dt.date(2024, 3, 28) + dt.timedelta(days=rng.choice([0, 1, 3, 4, 9, 40, 41, 70, 72]))) for r in readings(600)]
    copies = [(*r[:5], r[5] + dt.timedelta(days=rng.randrange(60))) for r in first[:200]]
    return spark.createDataFrame(first + copies, f"{READING}, arrival_date date").cache()


@pytest.mark.parametrize("stops", [(), (1,), (4, 6), (9, 1, 1)])
def test_batches_hold_each_reading_once_whatever_the_stops(spark, valid, stops):
    root = work_dir(spark, "test-batches")
    for most in stops:
        compaction.take_daily_batches(compaction.open_table(spark, root), valid, most)
    compaction.take_daily_batches(compaction.open_table(spark, root), valid)
    table = compaction.open_table(spark, root)
    got = [tuple(r) for r in table.read().drop("batch").collect()]
    assert len(got) == len(set(got)) == valid.drop("arrival_date").distinct().count()
    spans = sorted((r.first_day.isoformat(), r.last_day.isoformat(), r.daily_batches) for r in compaction.describe_batches(table).collect())
    assert spans == [("2024-03-28", "2024-03-31", 3), ("2024-04-01", "2024-04-06", 2), ("2024-05-07", "2024-05-08", 2), ("2024-06-06", "2024-06-06", 1), ("2024-06-08", "2024-06-08", 1)]
    assert compaction.take_daily_batches(table, valid) == 0


def test_a_reader_keeps_its_state_while_months_are_merged(spark, valid):
    root = work_dir(spark, "test-reader")
    compaction.take_daily_batches(compaction.open_table(spark, root), valid, most=9)
    early = compaction.open_table(spark, root)
    opened, other = early.read(), compaction.open_table(spark, root)
    before = opened.count()
    assert compaction.merge_closed_months(compaction.open_table(spark, root)) == 3
    assert opened.count() == before
    with pytest.raises(OutputExistsError):
        other.commit({})  # another writer was first


def test_summaries_answer_periods_and_renew_changed_days_only(spark):
    state = work_dir(spark, "test-summaries")
    rows = readings(20_000)
    pivot = rollups.payment_pivot(spark.createDataFrame(rows, READING))
    assert summaries.update_summaries(spark, pivot, state) == 200
    assert summaries.update_summaries(spark, pivot, state) == 0
    more = [(START + dt.timedelta(days=5, hours=3), "new", "card", "f", 7), (START + dt.timedelta(days=230), "new", "tap", "f", 7)]
    pivot = rollups.payment_pivot(spark.createDataFrame(rows + more, READING)).cache()
    assert summaries.update_summaries(spark, pivot, state) == 2

    exact = {}
    for r in pivot.collect():
        exact.setdefault(START.replace(month=(r.timestamp.month - 1) // 3 * 3 + 1).date(), []).append(r)
    got = {r.period: r for r in summaries.answer_periods(spark, state, F.trunc("service_date", "quarter")).collect()}
    assert got.keys() == exact.keys()
    for quarter, hours in exact.items():
        r = got[quarter]
        tap, card = ({(h.station_complex_id, h.timestamp.hour) for h in hours if h[c] > 0} for c in ("tap", "card"))
        assert r.days == len({h.timestamp.date() for h in hours})
        for value, slots in ((r.tap_slots, tap), (r.card_slots, card), (r.both_slots, tap & card)):
            assert abs(value - len(slots)) <= 0.05 * len(tap | card)
        totals = sorted(h.total for h in hours)
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            ranks = [i + 1 for i, t in enumerate(totals) if t == value]
            assert min(abs(k - math.ceil(q * len(totals))) for k in ranks) <= 0.02 * len(totals) + 1


def test_withdrawing_a_file_corrects_both_tables_once(spark):
    rng = random.Random(3)
    rows = [(*r, rng.choice(["a", "b", "c"])) for r in readings(500, seed=4)]
    rows += [(*r[:5], "b") for r in rows[:80]]
    lines = spark.createDataFrame(rows, f"{READING}, source_file string")
    tables = withdrawal.open_tables(spark, work_dir(spark, "test-withdrawal"))
    withdrawal.store_tables(lines.drop("source_file").distinct(), *tables)
    changed = withdrawal.withdraw_file(lines, "a", *tables).collect()
    left = {r[:5] for r in rows if r[5] != "a"}
    assert {tuple(r) for r in tables[0].read().drop("batch").collect()} == left
    sums = {}
    for r in left:
        sums[r[:3]] = sums.get(r[:3], 0) + r[4]
    assert {tuple(r)[:3]: r.total_ridership for r in tables[1].read().collect()} == sums
    assert sum(r.withdrawn_readings for r in changed) == len({r[:5] for r in rows} - left) > 0
    assert all(r.total_before > r.total_after == sums.get(tuple(r)[:3], 0) for r in changed)
    live = [t.live for t in tables]
    assert withdrawal.withdraw_file(lines, "a", *tables).count() == 0
    assert [t.live for t in tables] == live
