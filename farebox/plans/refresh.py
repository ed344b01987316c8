"""Jobs that renew stored tables as a whole and keep what they could not use.

* ``refresh``: every year of the export in one run, with a balance sheet.
* ``replay_rejects``: rejected lines once more, after repairing their formats.
* ``migrate_cleaned_lines``: text output of earlier runs to a typed table.

Each job writes below one output folder, refuses folders that exist already, and
stops at the first failing stage; what is written by then stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import text, time
from farebox.operators import aggregates, records, revisions
from farebox.operators.records import CLEANED_COLUMNS, VALID_RECORDS
from farebox.plans import cleaning
from farebox.session import work_dir
from farebox.sources import landing, sinks


def refresh(spark: SparkSession, lines: DataFrame, output_base: str) -> DataFrame:
    """Clean and aggregate ``lines`` of every year and return the balance sheet.

    Writes ``cleaned`` and ``station_hourly``, both laid out by year,
    ``rejected`` (each line with its reason) and ``quality_counters`` (lines per
    year and outcome).  The sheet is read from these tables: per calendar year of
    the parsed time, how many lines came, how many were rejected or valid, and
    how many readings, hourly totals and riders they left.  Lines without a
    usable time have no year."""
    base = output_base.rstrip("/")
    cleaned_path, totals_path, rejected_path, counters_path = (f"{base}/{n}" for n in ("cleaned", "station_hourly", "rejected", "quality_counters"))
    sinks.require_absent(spark, cleaned_path, totals_path, rejected_path, counters_path)

    is_valid = F.col("outcome") == VALID_RECORDS
    classified = records.classify_lines(records.drop_headers(lines), year=None, keep=["line"])
    # Valid lines aren't needed as text again.
    line = F.when(~is_valid, F.col("line")).alias("line")
    stored = sinks.stage(classified.select(F.year("parsed").alias("year"), "outcome", *CLEANED_COLUMNS, line))
    try:
        stored.where(~is_valid).select("year", F.col("outcome").alias("reason"), "line").write.parquet(rejected_path)
        stored.groupBy("year", "outcome").agg(F.count(F.lit(1)).alias("lines")).write.parquet(counters_path)
        cleaned = records.deduplicate(records.project_cleaned(stored))
        cleaning.write_cleaned_by_year(cleaned.withColumn("year", F.year("timestamp")), cleaned_path)
    finally:
        sinks.release(stored)
    readings = spark.read.schema(READING_OF_YEAR).parquet(cleaned_path)
    totals = aggregates.sum_by_station_hour(readings, ("year", *aggregates.STATION_HOUR_KEYS))
    totals.hint("rebalance", "year").write.partitionBy("year").parquet(totals_path)
    return balance_sheet(spark.read.parquet(counters_path), readings, spark.read.schema(TOTAL_OF_YEAR).parquet(totals_path))


READING_OF_YEAR = "timestamp timestamp_ntz, station_complex_id string, payment_method string, fare_class_category string, ridership int, year int"
TOTAL_OF_YEAR = "timestamp timestamp_ntz, station_complex_id string, payment_method string, total_ridership bigint, year int"


def balance_sheet(counters: DataFrame, readings: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per year of the counters, with what the other tables hold of it."""
    valid = F.sum(F.when(F.col("outcome") == VALID_RECORDS, F.col("lines")).otherwise(0))
    lines = counters.groupBy("year").agg(F.sum("lines").alias("lines"), (F.sum("lines") - valid).alias("rejected_lines"), valid.alias("valid_lines"))
    kept = readings.groupBy("year").agg(F.count(F.lit(1)).alias("cleaned_readings"), F.sum(F.col("ridership").cast("bigint")).alias("total_ridership"))
    hours = totals.groupBy("year").agg(F.count(F.lit(1)).alias("hourly_totals"))
    sheet = lines.join(kept, "year", "left").join(hours, "year", "left").fillna(0, ["cleaned_readings", "hourly_totals", "total_ridership"])
    return sheet.select("year", "lines", "rejected_lines", "valid_lines", "cleaned_readings", "hourly_totals", "total_ridership")


def refresh_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance sheet of a full run over the landing table."""
    return refresh(spark, landing.read_landing(spark, data_dir).select("line"), work_dir(spark, "refresh"))


# A full date and a 24-hour time, year first or month first.
_CLOCK = "((?:[01][0-9]|2[0-3])):([0-5][0-9]):([0-5][0-9])"
YEAR_FIRST = rf"\A([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}}) {_CLOCK}\z"
MONTH_FIRST = rf"\A([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}) {_CLOCK}\z"
# A whole number with thousands separators, or with a decimal point and zeros.
LONG_INTEGER = r"\A[+-]?(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.0+)?\z"


def repaired_time(c: Column) -> Column:
    """A 24-hour time in the export's own 12-hour format; other text, and dates
    that don't exist, as they are."""
    iso = F.regexp_replace(c, MONTH_FIRST, "$3-$1-$2 $4:$5:$6")
    real = iso.rlike(YEAR_FIRST) & iso.try_cast("timestamp_ntz").isNotNull()
    hour = F.substring(iso, 12, 2).try_cast("int")
    day = F.regexp_replace(F.substring(iso, 1, 10), "(.+)-(.+)-(.+)", "$2/$3/$1")
    clock = F.concat(((hour + 11) % 12 + 1).cast("string"), F.substring(iso, 14, 6), F.when(hour < 12, " AM").otherwise(" PM"))
    return F.when(real, F.concat_ws(" ", day, clock)).otherwise(c)


def repaired_integer(c: Column) -> Column:
    """A whole number without thousands separators and decimal zeros; other text
    as it is."""
    return F.when(c.rlike(LONG_INTEGER), F.regexp_replace(c, r",|\.0+\z", "")).otherwise(c)


def reread_lines(lines: DataFrame, year: int | None = 2024) -> DataFrame:
    """Classify landing rows after repairing their time and ridership.

    ``repaired`` tells whether a repair changed the line.  Strict cleaning refuses
    all of these formats, so it rejects exactly the repaired lines and those that
    fail here."""
    keep = ["line_id", "source_file", "line_no", "line"]
    texts = records.required_texts(records.drop_headers(lines), keep=keep)
    fixed = texts.withColumn("_time", repaired_time(F.col("time_text"))).withColumn("_ridership", repaired_integer(F.col("ridership_text")))
    changed = F.coalesce((F.col("_time") != F.col("time_text")) | (F.col("_ridership") != F.col("ridership_text")), F.lit(False))
    fixed = fixed.withColumn("repaired", changed).withColumns({"time_text": F.col("_time"), "ridership_text": F.col("_ridership")})
    return records.classify_texts(records.barrier(fixed.drop("_time", "_ridership")), year=year, keep=[*keep, "repaired"])


def replay_rejects(spark: SparkSession, lines: DataFrame, output_base: str, year: int | None = 2024) -> DataFrame:
    """Read rejected lines once more with repaired formats.

    Writes ``recovered``, the readings that only repaired lines give, with the
    number of lines behind each, and ``rejected``, the lines that fail again,
    with their reason.  Lines with too few fields are beyond repair and in
    neither.  Returns the recovered readings."""
    base = output_base.rstrip("/")
    recovered_path, rejected_path = f"{base}/recovered", f"{base}/rejected"
    sinks.require_absent(spark, recovered_path, rejected_path)
    reread = reread_lines(lines, year)
    is_valid = F.col("outcome") == VALID_RECORDS
    # Copies of a landing row share its id and count once.
    sources = reread.where(is_valid).select(*CLEANED_COLUMNS, "line_id", "repaired").distinct()
    found = sources.groupBy(*CLEANED_COLUMNS).agg(F.count(F.lit(1)).alias("source_lines"), F.min("repaired").alias("new"))
    found.where("new").drop("new").write.parquet(recovered_path)
    failed = reread.where(~is_valid & (F.col("n_fields") >= records.DEFAULT_LAYOUT.min_fields))
    failed.select("line_id", "source_file", "line_no", F.col("outcome").alias("reason"), "line").write.parquet(rejected_path)
    return spark.read.parquet(recovered_path)


def replay_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that the landing table gives only after repair."""
    return replay_rejects(spark, landing.read_landing(spark, data_dir), work_dir(spark, "replay"))


STORED_HOUR = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):00:00\z"


def parse_stored_readings(stored: DataFrame) -> DataFrame:
    """Typed readings from unquoted comma-joined lines.

    Time, station and payment method are the first three fields and ridership is
    the last, so all between is the fare class with its commas.  Lines that hold
    no valid reading have a NULL ``ridership``."""
    split = records.barrier(stored.select("line_id", "part_file", "line", text.split_plain("line").alias("_f")))
    f, n = F.col("_f"), F.size("_f")
    parts = records.barrier(
        split.select(
            "line_id",
            "part_file",
            "line",
            F.get(f, 0).alias("_time"),
            F.get(f, 1).alias("station_complex_id"),
            F.get(f, 2).alias("payment_method"),
            F.when(n >= 5, F.array_join(F.slice(f, 4, F.greatest(n - 4, F.lit(0))), ",")).alias("fare_class_category"),
            text.parse_int32(F.get(f, n - 1)).alias("_ridership"),
        )
    )
    hour = F.when(F.col("_time").rlike(STORED_HOUR), F.col("_time").try_cast("timestamp_ntz"))
    present = [~text.is_missing(c) for c in ("station_complex_id", "payment_method", "fare_class_category")]
    good = hour.isNotNull() & present[0] & present[1] & present[2] & (F.col("_ridership") > 0)
    return parts.select("line_id", "part_file", "line", hour.alias("timestamp"), "station_complex_id", "payment_method", "fare_class_category", F.when(good, F.col("_ridership")).alias("ridership"))


def migrate_cleaned_lines(spark: SparkSession, stored: DataFrame, output_base: str) -> DataFrame:
    """Write stored cleaned lines as one typed table without repeats.

    Writes ``cleaned`` and, for lines without a valid reading, ``rejected`` with
    the line as it was.  Returns the typed table."""
    base = output_base.rstrip("/")
    cleaned_path, rejected_path = f"{base}/cleaned", f"{base}/rejected"
    sinks.require_absent(spark, cleaned_path, rejected_path)
    parsed = parse_stored_readings(stored)
    records.deduplicate(parsed.where(F.col("ridership").isNotNull()).select(*CLEANED_COLUMNS)).write.parquet(cleaned_path)
    parsed.where(F.col("ridership").isNull()).select("line_id", "part_file", "line").write.parquet(rejected_path)
    return spark.read.parquet(cleaned_path)


def migrate_stored_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cleaned lines of earlier runs as distinct typed readings."""
    return migrate_cleaned_lines(spark, landing.read_stored_cleaned(spark, data_dir), work_dir(spark, "migrate"))


def late_reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, the station-hour totals that late readings changed."""
    valid = cleaning.classified_landing(spark, data_dir, keep=["received_at"]).where(F.col("outcome") == VALID_RECORDS)
    dated = valid.select(*CLEANED_COLUMNS, time.utc_date("received_at").alias("arrival_date"))
    return revisions.late_corrections(revisions.first_arrivals(dated))
