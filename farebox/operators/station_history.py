"""What the readings tell about the stations themselves: their names and places,
shared locations, joint silence and lasting changes of level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import text
from farebox.operators.rollups import daily_station_totals

EARTH_RADIUS = 6_371_008.8
DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def most_frequent(counted: DataFrame, key: str, value: list[str]) -> DataFrame:
    """Per key the value with the largest sum of ``n``, the smallest on a tie;
    rows with a NULL value don't count."""
    present = counted.where(" and ".join(f"`{v}` is not null" for v in value))
    sums = present.groupBy(key, *value).agg(F.sum("n").alias("n"))
    best = Window.partitionBy(key).orderBy(F.desc("n"), *value)
    return sums.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").select(key, *value)


def complete_dimension(stations: DataFrame, lines: DataFrame) -> DataFrame:
    """Every station of the dimension or of the lines, gaps filled from the lines.

    ``lines`` has the texts ``station_complex_id``, ``station_complex``,
    ``borough``, ``latitude`` and ``longitude``, one row per line.  A coordinate
    is only replaced together with the other one.  The counts of what they say, a few
    rows per station, are stored, so the lines are read once."""
    named = [F.when(~text.is_missing(c), F.col(c)).alias(c) for c in ("station_complex", "borough")]
    both = F.col("latitude").rlike(DECIMAL) & F.col("longitude").rlike(DECIMAL)
    placed = [F.when(both, F.col(c).try_cast("double")).alias(c) for c in ("latitude", "longitude")]
    counted = lines.select("station_complex_id", *named, *placed).groupBy("station_complex_id", "station_complex", "borough", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)

    seen = counted.select("station_complex_id").distinct()
    for value in (["station_complex"], ["borough"], ["latitude", "longitude"]):
        seen = seen.join(most_frequent(counted, "station_complex_id", value), "station_complex_id", "left")
    seen = seen.select("station_complex_id", *[F.col(c).alias(f"_{c}") for c in seen.columns[1:]])

    all_ = stations.withColumn("added", F.lit(False)).join(seen, "station_complex_id", "full")
    replaced = (F.col("latitude").isNull() | F.col("longitude").isNull()) & F.col("_latitude").isNotNull()
    return all_.select(
        "station_complex_id",
        *[F.coalesce(c, f"_{c}").alias(c) for c in ("station_complex", "borough")],
        "daytime_routes",
        *[F.when(replaced, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ("latitude", "longitude")],
        F.coalesce("added", F.lit(True)).alias("added"),
    )


def great_circle(a: str, b: str) -> Column:
    """Metres between the places of two table aliases."""
    half = {c: F.radians(F.col(f"{b}.{c}") - F.col(f"{a}.{c}")) / 2 for c in ("latitude", "longitude")}
    narrowing = F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude"))
    h = F.pow(F.sin(half["latitude"]), 2) + narrowing * F.pow(F.sin(half["longitude"]), 2)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def near_pairs(stations: DataFrame, metres: float = 200.0) -> DataFrame:
    """Pairs of different stations at most ``metres`` apart.

    Places are points in space, cut into cubes a little wider than the distance.
    Near points lie in the same cube or in one that touches it, so an equality
    join on cubes finds them all, across the date line and at the poles too."""
    known = stations.where("latitude between -90 and 90 and longitude between -180 and 180").select("station_complex_id", "latitude", "longitude")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    edge = metres * 1.001 + 0.001
    cube = [F.floor(EARTH_RADIUS * v / edge) for v in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    a = known.select("*", *[c.alias(n) for c, n in zip(cube, "xyz", strict=True)])
    b = a
    for n in "xyz":
        b = b.withColumn(n, F.explode(F.array(*[F.col(n) + step for step in (-1, 0, 1)])))
    pairs = a.alias("a").join(b.alias("b"), [F.col(f"a.{n}") == F.col(f"b.{n}") for n in "xyz"]).where("a.station_complex_id < b.station_complex_id")
    pairs = pairs.select(F.col("a.station_complex_id").alias("station_a"), F.col("b.station_complex_id").alias("station_b"), great_circle("a", "b").alias("distance_m"))
    return pairs.where(F.col("distance_m") <= metres)


def with_shared_hours(pairs: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Add the number of hours at which both stations of a pair report."""
    hours = cleaned.select("station_complex_id", "timestamp").distinct()
    a, b = hours.toDF("station_a", "timestamp"), hours.toDF("station_b", "timestamp")
    shared = pairs.select("station_a", "station_b").join(a, "station_a").join(b, ["station_b", "timestamp"])
    counts = shared.groupBy("station_a", "station_b").agg(F.count(F.lit(1)).alias("shared_hours"))
    return pairs.join(counts, ["station_a", "station_b"], "left").fillna(0, ["shared_hours"])


def joint_outages(cleaned: DataFrame) -> DataFrame:
    """How many stations are expected and how many are silent, hour by hour.

    Each silent stretch adds one at its first hour and takes it away where the
    station reports again, so only its two ends are rows.  The changes are summed
    per hour, then per day; running sums over the days of the calendar and within
    each day give the state of every hour."""
    hour = F.make_dt_interval(F.lit(0), F.lit(1))
    following = Window.partitionBy("station_complex_id").orderBy("timestamp")
    seen = cleaned.select("station_complex_id", "timestamp").distinct()
    seen = seen.select("timestamp", F.lag("timestamp").over(following).alias("last"), F.lead("timestamp").over(following).alias("next"))
    after = F.col("timestamp") + hour

    def change(at: Column, expected: int, fell: int, resumed: int) -> Column:
        return F.struct(at.alias("timestamp"), *[F.lit(v).alias(n) for v, n in ((expected, "expected"), (fell, "fell"), (resumed, "resumed"))])

    changes = F.array_compact(
        F.array(
            F.when(F.col("last").isNull(), change(F.col("timestamp"), 1, 0, 0)),
            F.when(F.col("next").isNull(), change(after, -1, 0, 0)),
            F.when(F.col("next") > after, change(after, 0, 1, 0)),
            F.when(F.col("next") > after, change(F.col("next"), 0, 0, 1)),
        )
    )
    names = ("expected", "fell", "resumed")
    sums = [F.sum(n).alias(n) for n in names]
    changed = seen.select(F.inline(changes)).groupBy("timestamp").agg(*sums)
    span = cleaned.agg(F.min("timestamp").alias("a"), F.max("timestamp").alias("b")).where("a is not null")
    hours = span.select(F.explode(F.sequence("a", "b", hour)).alias("timestamp"))
    hourly = hours.join(changed, "timestamp", "left").fillna(0, list(names)).withColumn("day", F.col("timestamp").cast("date"))

    net = {"expected_stations": F.col("expected"), "silent_stations": F.col("fell") - F.col("resumed")}
    days = hourly.groupBy("day").agg(*[F.sum(c).alias(n) for n, c in net.items()])
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day of the calendar
    before = days.select("day", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in net])
    today = Window.partitionBy("day").orderBy("timestamp")
    state = hourly.join(before, "day").select("timestamp", *[(F.col(f"_{n}") + F.sum(c).over(today)).alias(n) for n, c in net.items()], "fell", "resumed")
    return state.select("timestamp", *net, F.col("fell").alias("fell_silent"), "resumed")


def level_shifts(cleaned: DataFrame, weeks: int = 6) -> DataFrame:
    """Dates on which a station's daily ridership moved to another level.

    Every one of the ``weeks`` after such a date has a higher total than each of
    those before it, or every one a lower total.  Of dates that are closer together than
    the compared span, the one with the largest change counts, the first on a tie.  Days without a
    reading count 0; whole weeks are compared, so a weekly rhythm is no shift."""
    series = Window.partitionBy("station_complex_id").orderBy("service_date")
    daily = daily_station_totals(cleaned).withColumn("_next", F.lead("service_date").over(series))
    # Each observed day stands for the silent ones behind it as well.
    stretch = F.sequence("service_date", F.coalesce(F.date_sub("_next", 1), "service_date"))
    days = daily.select("station_complex_id", F.col("service_date").alias("_first"), "total_ridership", F.explode(stretch).alias("service_date"))
    total = F.when(F.col("service_date") == F.col("_first"), F.col("total_ridership")).otherwise(0)
    week = days.select("station_complex_id", "service_date", F.sum(total).over(series.rowsBetween(0, 6)).alias("week"), F.count(F.lit(1)).over(series.rowsBetween(0, 7 * weeks - 1)).alias("ahead"))
    before = [F.lag("week", 7 * k).over(series).alias(f"b{k}") for k in range(1, weeks + 1)]
    after = [F.lead("week", 7 * k).over(series).alias(f"a{k}") for k in range(weeks)]
    spans = week.select("station_complex_id", "service_date", "ahead", *before, *after).where(F.col(f"b{weeks}").isNotNull() & (F.col("ahead") == 7 * weeks))
    b, a = [f"b{k}" for k in range(1, weeks + 1)], [f"a{k}" for k in range(weeks)]
    moved = (F.least(*a) > F.greatest(*b)) | (F.greatest(*a) < F.least(*b))
    sums = [sum((F.col(c) for c in cols[1:]), F.col(cols[0])).alias(n) for cols, n in ((b, "total_before"), (a, "total_after"))]
    found = spans.where(moved).select("station_complex_id", F.col("service_date").alias("shift_date"), *sums)

    day = F.unix_date("shift_date")
    size = F.struct(F.abs(F.col("total_after") - F.col("total_before")), -day)
    near = Window.partitionBy("station_complex_id").orderBy(day).rangeBetween(1 - 7 * weeks, 7 * weeks - 1)
    return found.withColumn("_largest", F.max(size).over(near) == size).where("_largest").drop("_largest")
