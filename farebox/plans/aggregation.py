"""The aggregation stage: cleaned readings to ridership per hour, station and
payment method, from typed rows or from stored comma-joined part files, plus
the text formats and byte orders of both outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import text
from farebox.operators import aggregates, ordering, records
from farebox.plans import cleaning
from farebox.sources import landing, sinks
from farebox.session import work_dir

SHORT_LINE = "SHORT_LINE"
BAD_RIDERSHIP = "BAD_RIDERSHIP"
EMPTY_PAYMENT = "EMPTY_PAYMENT"


def parse_cleaned_lines(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """Split stored cleaned lines at every comma, the way the aggregation
    stage reads them: ``timestamp``, ``station_complex_id`` and
    ``payment_method`` are fields 0 to 2 as text, ``ridership`` is field 4
    as a strict 32-bit integer (NULL when it is not one), and ``reason``
    names the first rule that makes the stage drop the line, if any."""
    fields = text.split_plain("line")
    split = records.barrier(lines.select(*keep, "line", fields.alias("_f")))
    f = F.col("_f")
    n = F.size(f)
    ridership = text.parse_int32(F.get(f, 4))
    parsed = split.select(
        *keep,
        "line",
        F.get(f, 0).alias("timestamp"),
        F.get(f, 1).alias("station_complex_id"),
        F.get(f, 2).alias("payment_method"),
        F.when(n >= 5, ridership).alias("ridership"),
        n.alias("n_fields"),
    )
    reason = (
        F.when(F.col("n_fields") < 5, SHORT_LINE)
        .when(F.col("ridership").isNull(), BAD_RIDERSHIP)
        .when(F.col("payment_method") == "", EMPTY_PAYMENT)
    )
    return parsed.withColumn("reason", reason)


def aggregate_lines(parsed: DataFrame) -> DataFrame:
    """Totals per text key over parsed cleaned lines that the stage keeps."""
    kept = parsed.where(F.col("reason").isNull())
    return aggregates.sum_by_station_hour(kept)


def read_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cleaned lines the aggregation stage can use (zero and negative
    ridership included; empty payment methods are dropped only later, per
    group)."""
    parsed = parse_cleaned_lines(landing.read_stored_cleaned(spark, data_dir))
    return drop_unusable_rows(parsed).select("line_id", "timestamp", "station_complex_id", "payment_method", "ridership")


def aggregation_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cleaned lines the aggregation stage drops, with the reason."""
    parsed = parse_cleaned_lines(landing.read_stored_cleaned(spark, data_dir))
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "reason", "line")


def aggregate_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per hour, station and payment text from stored cleaned lines."""
    return aggregate_lines(parse_cleaned_lines(landing.read_stored_cleaned(spark, data_dir)))


def read_cleaned(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Cleaned part files (text, a directory or glob) read the way the second
    stage reads them: ``timestamp, station_complex_id, payment_method`` as
    text and ``ridership`` as an integer, unusable lines dropped."""
    parsed = parse_cleaned_lines(landing.read_lines(spark, paths), keep=())
    return drop_unusable_rows(parsed).select("timestamp", "station_complex_id", "payment_method", "ridership")


def run_aggregation_job(spark: SparkSession, input_path: str, output_path: str, output_format: str = "text") -> None:
    """Read cleaned part files (a directory or glob of text files) and write
    the totals; refuses an existing output path."""
    sinks.require_absent(spark, output_path)
    totals = aggregate_ridership(read_cleaned(spark, input_path))
    sinks.write_station_hourly(totals, output_path, fmt=output_format)


def station_hourly(cleaned: DataFrame) -> DataFrame:
    """Totals per hour, station and payment method from typed cleaned rows."""
    return aggregates.sum_by_station_hour(cleaned)


def station_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to cleaned readings to totals, handing typed rows over."""
    return station_hourly(cleaning.clean_ridership(spark, data_dir))


def run_two_stage_job(
    spark: SparkSession,
    input_path: str,
    output_base: str,
    year: int = 2024,
    input_format: str = "text",
    handoff: str = "parquet",
    quarantine: bool = False,
) -> dict:
    """Clean, then aggregate, keeping both results under ``output_base``.

    Writes ``cleaned/``, ``quality_report/`` and ``station_hourly/``, and with
    ``quarantine`` the rejected lines to ``rejected/``.  With
    ``handoff='text'`` the cleaned table is written as comma-joined part
    files and the second stage reads those back as text, the classic
    hand-off; with ``parquet`` the types survive the hand-off.  A failing stage
    stops the job; nothing already written is rolled back.  Every output
    path must be new."""
    base = output_base.rstrip("/")
    cleaned_path, report_path, totals_path = f"{base}/cleaned", f"{base}/quality_report", f"{base}/station_hourly"
    rejected_path = f"{base}/rejected" if quarantine else None
    sinks.require_absent(spark, cleaned_path, report_path, totals_path)
    report = cleaning.run_cleaning_job(
        spark,
        input_path,
        cleaned_path,
        report_path,
        year=year,
        input_format=input_format,
        output_format="text" if handoff == "text" else "parquet",
        quarantine_path=rejected_path,
    )
    if handoff == "text":
        run_aggregation_job(spark, f"{cleaned_path}/part-*", totals_path, output_format="text")
    else:
        totals = station_hourly(spark.read.parquet(cleaned_path))
        sinks.write_station_hourly(totals, totals_path, fmt="parquet")
    return {"cleaned": cleaned_path, "report": report_path, "station_hourly": totals_path, "counters": dict(report)}


def station_hourly_text_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two stages chained through unquoted text part files.

    Cleaned rows are written as comma-joined lines to a fresh folder under
    the shared checkpoint folder, read back and aggregated as text keys; a
    value holding a comma shifts or drops that line, as any unquoted
    text hand-off does."""
    base = work_dir(spark, "text-handoff")
    cleaned_path = f"{base}/cleaned"
    sinks.write_cleaned(cleaning.clean_ridership(spark, data_dir), cleaned_path, fmt="text")
    totals = aggregate_ridership(read_cleaned(spark, f"{cleaned_path}/part-*"))
    sinks.write_station_hourly(totals, f"{base}/station_hourly", fmt="text")
    return totals


def format_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table as comma-joined text lines."""
    return sinks.format_cleaned(cleaning.clean_ridership(spark, data_dir))


def format_station_hourly_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station-hour totals as comma-joined text lines."""
    return sinks.format_station_hourly(station_hourly_totals(spark, data_dir))


def order_cleaned_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines with their place in the byte order of the whole line."""
    lines = format_cleaned_lines(spark, data_dir)
    return ordering.order_output(lines, ["line"], ",")


def order_station_hourly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals lines in the byte order of ``timestamp|station|payment``."""
    totals = station_hourly_totals(spark, data_dir)
    key = F.concat_ws("|", F.col("timestamp").cast("string"), "station_complex_id", "payment_method")
    lines = totals.select(text.join_fields(*sinks.STATION_HOURLY_COLUMNS).alias("line"), key.alias("_key"))
    ordered = ordering.with_global_position(lines, ordering.byte_order("_key", "line"))
    return ordered.select("position", "line")


def drop_unusable_rows(parsed: DataFrame) -> DataFrame:
    """Stored cleaned lines the second stage can use: at least 5 fields and a
    strict 32-bit integer in field 4 (zero and negative kept)."""
    return parsed.where((F.col("n_fields") >= 5) & F.col("ridership").isNotNull())


def drop_empty_payment(parsed: DataFrame) -> DataFrame:
    """Drop rows whose payment method is the empty string; an empty time or
    station stays a valid key."""
    return parsed.where(F.col("payment_method") != "")


def aggregate_ridership(cleaned: DataFrame) -> DataFrame:
    """The second stage on typed cleaned rows or on parsed stored lines:
    drop empty payment methods, then total per hour, station and payment."""
    return aggregates.sum_by_station_hour(drop_empty_payment(cleaned))
