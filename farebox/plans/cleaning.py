"""The cleaning stage: raw export lines to distinct valid readings of one year
plus the data quality report, and the per-line views it is built from.

``clean`` is the DataFrame-level job; ``run_cleaning_job`` writes its two
results.  The remaining functions take ``(spark, data_dir)`` and read the
landing table of that directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import text, time
from farebox.operators import aggregates, records
from farebox.operators.records import VALID_RECORDS, drop_headers
from farebox.sources import landing, sinks


@dataclass
class CleaningResult:
    """The three views of one cleaning run.

    ``classified`` has one row per non-header input line with its outcome;
    ``cleaned`` the distinct valid readings; ``report`` the eight counters,
    taken before de-duplication."""

    classified: DataFrame
    cleaned: DataFrame
    report: DataFrame


def clean(lines: DataFrame, year: int | None = 2024, col: str = "line") -> CleaningResult:
    """Clean raw lines (column ``col``), keeping readings of ``year``
    (every year when ``None``)."""
    classified = records.classify_lines(drop_headers(lines, col), year=year, col=col)
    cleaned = records.deduplicate(records.project_cleaned(classified))
    return CleaningResult(classified, cleaned, aggregates.quality_report(classified))


def run_cleaning_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    report_path: str,
    year: int = 2024,
    input_format: str = "text",
    output_format: str = "text",
    quarantine_path: str | None = None,
) -> list[tuple[str, int]]:
    """Read raw export lines, write the cleaned table and its quality report.

    ``input_format`` is ``text`` for raw export files or ``parquet`` for a
    landing table with a ``line`` column.  With ``quarantine_path`` every
    rejected line is also written there as Parquet with its ``reason``, so
    rejects can be inspected and replayed.  Every output refuses an existing
    path.  The classified lines are parsed once and reused by all outputs.
    Returns the report as ``(counter, records)`` pairs (eight rows).
    """
    outputs = [output_path, report_path] + ([quarantine_path] if quarantine_path else [])
    sinks.require_absent(spark, *outputs)
    lines = landing.read_lines(spark, input_path) if input_format == "text" else spark.read.parquet(input_path)
    classified = records.classify_lines(drop_headers(lines), year=year, keep=["line"] if quarantine_path else ())
    # The outputs need only the outcome, the five cleaned columns and, for
    # the quarantine, the raw line.
    kept = ["outcome", *records.CLEANED_COLUMNS] + (["line"] if quarantine_path else [])
    if quarantine_path:  # valid lines aren't needed as text again
        classified = classified.withColumn("line", F.when(F.col("outcome") != VALID_RECORDS, F.col("line")))
    stored = sinks.stage(classified.select(*kept))
    try:
        cleaned = records.deduplicate(records.project_cleaned(stored))
        sinks.write_cleaned(cleaned, output_path, fmt=output_format)
        report = aggregates.quality_report(stored)
        report.write.mode("errorifexists").parquet(report_path)
        if quarantine_path:
            rejected = stored.where(F.col("outcome") != VALID_RECORDS).select(F.col("outcome").alias("reason"), "line")
            rejected.write.mode("errorifexists").parquet(quarantine_path)
    finally:
        sinks.release(stored)
    return [(r["counter"], r["records"]) for r in spark.read.parquet(report_path).collect()]


def classified_landing(spark: SparkSession, data_dir: str, year: int | None = 2024, keep=()) -> DataFrame:
    """Every non-header landing row with its outcome, repeated rows included."""
    lines = drop_headers(landing.read_landing(spark, data_dir))
    return records.classify_lines(lines, year=year, keep=keep)


def cleaned_readings(spark: SparkSession, data_dir: str, year: int | None = 2024) -> DataFrame:
    """The distinct valid readings of ``year`` from the landing table."""
    return clean(landing.read_landing(spark, data_dir).select("line"), year=year).cleaned


def _once_per_id(df: DataFrame) -> DataFrame:
    # Rows sharing a line_id are exact copies, so their derived values are
    # equal too and a distinct over the view's columns keeps one row per id
    # (as a hash aggregate, with partial de-duplication before the shuffle).
    # Views de-duplicate after the narrow parse, so the shuffle carries the
    # id and a few values, not the raw line.
    return df.distinct()


def clean_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid 2024 readings, floored to the hour."""
    return cleaned_readings(spark, data_dir, 2024)


def clean_ridership_for_year(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """The cleaning job with the kept year as a parameter."""
    return cleaned_readings(spark, data_dir, year)


def clean_ridership_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid readings of every year, with their calendar ``year``."""
    return cleaned_readings(spark, data_dir, None).withColumn("year", F.year("timestamp"))


def write_cleaned_by_year(cleaned_all_years: DataFrame, path: str) -> None:
    """Write the all-years cleaned table as Parquet laid out by ``year``, so
    a reader of one year scans only that year's folder.  Refuses an
    existing path."""
    # A rebalanced year is one file when small and many when large.
    by_year = cleaned_all_years.hint("rebalance", "year")
    by_year.write.mode("errorifexists").partitionBy("year").parquet(path)


def run_all_years_job(spark: SparkSession, input_path: str, output_path: str, input_format: str = "text") -> None:
    """Read raw export lines and write the valid readings of every year, laid
    out by year; refuses an existing output path."""
    sinks.require_absent(spark, output_path)
    lines = landing.read_lines(spark, input_path) if input_format == "text" else spark.read.parquet(input_path)
    write_cleaned_by_year(clean(lines.select("line"), year=None).cleaned.withColumn("year", F.year("timestamp")), output_path)


def ridership_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight counters of the cleaning job over the landing table."""
    return clean(landing.read_landing(spark, data_dir).select("line")).report


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows that are not header lines, repeats included."""
    return drop_headers(landing.read_landing(spark, data_dir)).select("line_id", "source_file", "line_no", "line")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional fields of each distinct non-header line."""
    rows = drop_headers(landing.read_landing(spark, data_dir))
    df = records.barrier(rows.select("line_id", text.split_fields("line").alias("fields")))
    return _once_per_id(df.select("line_id", F.size("fields").alias("n_fields"), "fields"))


def normalize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized fields of each distinct line with enough fields."""
    rows = drop_headers(landing.read_landing(spark, data_dir))
    df = records.barrier(rows.select("line_id", text.split_fields("line").alias("fields")))
    df = df.where(F.size("fields") >= records.DEFAULT_LAYOUT.min_fields)
    return _once_per_id(records.normalize_fields(df).select("line_id", "fields"))


def _classified_rows(spark: SparkSession, data_dir: str, year: int | None = 2024) -> DataFrame:
    return classified_landing(spark, data_dir, year=year, keep=["line_id"])


def flag_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which required fields of each line count as missing."""
    df = _classified_rows(spark, data_dir)
    return _once_per_id(
        df.where(F.col("n_fields") >= records.DEFAULT_LAYOUT.min_fields).select(
            "line_id", "station_missing", "payment_missing", "fare_class_missing", "ridership_missing"
        )
    )


def parse_transit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient parse of each line's transit time and its hour."""
    df = _classified_rows(spark, data_dir)
    return _once_per_id(
        df.where(F.col("n_fields") >= records.DEFAULT_LAYOUT.min_fields).select(
            "line_id", F.col("time_text").alias("transit_timestamp"), "parsed", F.col("timestamp").alias("hour")
        )
    )


def parse_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict 32-bit parse of each line's ridership text."""
    df = _classified_rows(spark, data_dir)
    return _once_per_id(
        df.where(F.col("n_fields") >= records.DEFAULT_LAYOUT.min_fields).select("line_id", "ridership_text", "ridership")
    )


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single outcome of each distinct non-header line."""
    return _once_per_id(_classified_rows(spark, data_dir).select("line_id", "outcome"))


def timestamp_rollover_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose time text has out-of-range parts that lenient parsing rolled
    over, with the outcome the line got."""
    df = _classified_rows(spark, data_dir).where(F.col("parsed").isNotNull())
    parts = F.col("time_parts")
    month, day, year = (F.get(parts, i).try_cast("int") for i in range(3))
    hour, minute, second = (F.get(parts, i).try_cast("int") for i in range(3, 6))
    in_range_month = month.between(1, 12)
    first_of_month = F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    month_days = F.dayofmonth(F.last_day(first_of_month))
    rolled = (
        ~in_range_month
        | ~day.between(1, 31)
        | (in_range_month & (day > month_days))
        | ~hour.between(1, 12)
        | (minute > 59)
        | (second > 59)
    )
    return _once_per_id(df.where(rolled).select("line_id", F.col("time_text").alias("transit_timestamp"), "parsed", "outcome"))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected landing row (repeats included) with its reason."""
    df = classified_landing(spark, data_dir, keep=["line_id", "source_file", "line_no", "line"])
    return df.where(F.col("outcome") != VALID_RECORDS).select(
        "line_id", "source_file", "line_no", F.col("outcome").alias("reason"), "line"
    )


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings produced by more than one valid landing row."""
    valid = records.project_cleaned(classified_landing(spark, data_dir))
    counted = valid.groupBy(*records.CLEANED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def quality_report_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counters per source file; files with only headers read 0."""
    rows = landing.read_landing(spark, data_dir).select("source_file", "line")
    # One pass over every row: header lines keep their file but get no
    # outcome, so header-only files still get a row of zeros.
    classified = records.classify_lines(rows, keep=["source_file", "line"])
    is_header = F.col("line").startswith(records.HEADER_PREFIX)
    o = F.when(~is_header, F.col("outcome"))
    return classified.groupBy("source_file").agg(
        F.count(o).alias("total_records"),
        *[F.count_if(o == name).alias(name.lower()) for name in records.OUTCOMES],
    )


def quality_trend_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per outcome and UTC arrival day, with their share of the day."""
    df = classified_landing(spark, data_dir, keep=["received_at"])
    per = df.groupBy(time.utc_date("received_at").alias("arrival_date"), "outcome").agg(
        F.count(F.lit(1)).alias("lines")
    )
    day = Window.partitionBy("arrival_date")
    return per.withColumn("share", F.col("lines") / F.sum("lines").over(day))


def arrival_lag_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from the end of each valid reading's transit hour to its file's
    arrival, per file, with the rows that came more than a week after the
    file's freshest reading."""
    df = classified_landing(spark, data_dir, keep=["source_file", "received_at"]).where(
        F.col("outcome") == VALID_RECORDS
    )
    # A file's rows share one arrival instant, so its lags only differ by the
    # transit hour: count rows per (file, hour) first and work on those.
    per_hour = df.groupBy("source_file", "timestamp").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("rows")
    )
    hour_end = time.ntz_epoch_seconds("timestamp") + 3600
    lag = (time.instant_epoch_micros("received_at") - hour_end * 1_000_000) / 3.6e9
    per_hour = per_hour.withColumn("lag", lag)
    flagged = per_hour.withColumn("min_lag", F.min("lag").over(Window.partitionBy("source_file")))
    return flagged.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.sum("rows").alias("valid_rows"),
        F.min("lag").alias("min_lag_hours"),
        F.max("lag").alias("max_lag_hours"),
        F.coalesce(F.sum(F.when(F.col("lag") - F.col("min_lag") > 168, F.col("rows"))), F.lit(0)).alias("late_rows"),
    )


def cleaned_reading_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw lines produced each cleaned reading: one row per reading
    and line id (with its file), so a reading can be traced to its raw lines
    and a bad delivery withdrawn.  Rows rather than lists, so a reading
    carried by very many lines is never gathered into one group."""
    valid = classified_landing(spark, data_dir, keep=["line_id", "source_file"]).where(
        F.col("outcome") == VALID_RECORDS
    )
    # A line id fixes its file, so distinct rows are distinct (reading, id) pairs.
    return valid.select(*records.CLEANED_COLUMNS, "line_id", "source_file").distinct()
