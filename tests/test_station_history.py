"""Station reports on small tables made up for the tests."""

import datetime as dt
import math
import random

from farebox.operators import station_history

CLEANED = "timestamp timestamp_ntz, station_complex_id string, payment_method string, fare_class_category string, ridership int"
START = dt.datetime(2024, 1, 1)


def test_near_pairs_equal_all_pairs(spark):
    rng = random.Random(2)
    places = [(40.7 + rng.uniform(0, 0.02), -73.9 + rng.uniform(0, 0.02)) for _ in range(300)]
    places += [(0.0, 180.0), (0.0, -179.9995), (90.0, 10.0), (90.0, -120.0), (-89.9999, 0.0), (-89.9999, 180.0), (40.7, -73.9), (40.7, -73.9)]
    rows = [(f"{i:03}", la, lo) for i, (la, lo) in enumerate(places)] + [("x", None, 1.0), ("y", 91.0, 1.0), ("z", float("nan"), 1.0)]

    def metres(a, b):
        p = [(math.cos(math.radians(la)) * math.cos(math.radians(lo)), math.cos(math.radians(la)) * math.sin(math.radians(lo)), math.sin(math.radians(la))) for la, lo in (a, b)]
        return 2 * 6371008.8 * math.asin(min(1.0, math.dist(*p) / 2))

    expected = {(f"{i:03}", f"{j:03}"): metres(places[i], places[j]) for j in range(len(places)) for i in range(j)}
    expected = {k: v for k, v in expected.items() if v <= 200}
    got = station_history.near_pairs(spark.createDataFrame(rows, "station_complex_id string, latitude double, longitude double")).collect()
    assert len(got) == len(expected) > 100
    assert all(abs(r.distance_m - expected[r.station_a, r.station_b]) < 1e-3 for r in got)


def test_gaps_of_the_dimension_take_the_most_frequent_value(spark):
    stations = spark.createDataFrame(
        [("1", "One", None, "A", 1.0, None), ("2", None, "East", None, 2.0, 3.0), ("3", None, None, None, 5.0, None)],
        "station_complex_id string, station_complex string, borough string, daytime_routes string, latitude double, longitude double",
    )
    lines = [
        ("1", "Uno", "b", "4", "5.0"), ("1", "Uno", "a", "4.00", "5"), ("1", "Uno", "none", "3.5", "9"), ("1", "", "", "3", "x"), ("1", "", "", "3", ""),
        ("9", "Nine", "", "-1.5", "+2"), ("9", "Neun", " ", "", ""), ("3", "null", "None", "1e1", "2"),
    ]
    lines = spark.createDataFrame(lines, "station_complex_id string, station_complex string, borough string, latitude string, longitude string")
    got = {r[0]: tuple(r)[1:] for r in station_history.complete_dimension(stations, lines).collect()}
    assert got == {
        "1": ("One", "a", "A", 4.0, 5.0, False),
        "2": (None, "East", None, 2.0, 3.0, False),
        "3": (None, None, None, 5.0, None, False),
        "9": ("Neun", None, None, None, None, True),
    }


def test_outages_equal_an_hour_by_hour_count(spark):
    rng = random.Random(4)
    seen = {s: {rng.randrange(lo, hi) for _ in range(n)} for s, lo, hi, n in (("a", 0, 90, 40), ("b", 10, 60, 9), ("c", 70, 71, 1), ("d", 20, 100, 3))}
    rows = [(START + dt.timedelta(hours=h), s, p, "f", 1) for s, hours in seen.items() for h in hours for p in ("tap", "card")]
    expected, before = [], set()
    for h in range(min(map(min, seen.values())), max(map(max, seen.values())) + 1):
        due = {s for s, hours in seen.items() if min(hours) <= h <= max(hours)}
        silent = {s for s in due if h not in seen[s]}
        expected.append((START + dt.timedelta(hours=h), len(due), len(silent), len(silent - before), len(before - silent)))
        before = silent
    assert sorted(tuple(r) for r in station_history.joint_outages(spark.createDataFrame(rows, CLEANED)).collect()) == expected
    assert station_history.joint_outages(spark.createDataFrame([], CLEANED)).count() == 0


def test_lasting_shifts_are_found_and_weekly_rhythm_is_not(spark):
    def riders(station, day):
        rhythm = 50 + 40 * (day % 7 < 5)
        return {"steady": rhythm, "up": rhythm + 100 * (day >= 100), "down": rhythm + 30 * (day < 75) + 20 * (day < 200), "blip": rhythm + 500 * (day == 90), "new": rhythm + 100 * (day >= 20)}[station]

    days = {s: range(300) for s in ("steady", "up", "down", "blip")} | {"new": range(60)}
    rows = [(START + dt.timedelta(days=d, hours=d % 24), s, "tap", "f", riders(s, d)) for s, span in days.items() for d in span]
    got = {(r.station_complex_id, (r.shift_date - START.date()).days) for r in station_history.level_shifts(spark.createDataFrame(rows, CLEANED)).collect()}
    assert got == {("up", 100), ("down", 75), ("down", 200)}


def test_the_lines_of_stations_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "station_complex_id string, station_complex string, borough string, latitude string, longitude string"
    lines = spark.createDataFrame([("1", "Low Street", "North", "40.5", "-73.5"), ("1", "Low Street", "null", "", ""), ("2", "", "South", "1", "2")], schema).mapInArrow(counted, schema)
    stations = spark.createDataFrame([("1", None, None, "A", None, -73.0)], "station_complex_id string, station_complex string, borough string, daytime_routes string, latitude double, longitude double")
    got = station_history.complete_dimension(stations, lines).orderBy("station_complex_id").collect()
    assert [tuple(r) for r in got] == [("1", "Low Street", "North", "A", 40.5, -73.5, False), ("2", None, "South", None, 1.0, 2.0, True)]
    assert read.value == 3
