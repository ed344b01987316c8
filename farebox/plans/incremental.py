"""Restartable jobs that take their input in batches and end with the same
result as one full run.

* ``clean_incrementally``: landing files in arrival order; readings already
  stored by an earlier batch are not added again, and the quality counters
  accumulate batch by batch.
* ``aggregate_incrementally``: stored cleaned part files in byte order of
  their names; each batch's kept lines add to the totals of their keys.
* ``upsert_station_hourly_by_day``: landing rows by UTC arrival day, merged
  into the station-hour totals by key.

Every batch commits its output and the list of inputs it consumed together
(see :class:`BatchLog`), so a restart skips exactly the finished inputs.
Spark's driver only ever holds the names of the next batch's inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import time
from farebox.operators import aggregates, records
from farebox.plans import aggregation
from farebox.plans.batch_log import BatchLog
from farebox.session import work_dir
from farebox.sources import landing, sinks

READING = list(records.CLEANED_COLUMNS)
KEY = list(aggregates.STATION_HOUR_KEYS)
READING_SCHEMA = (
    "timestamp timestamp_ntz, station_complex_id string, payment_method string, "
    "fare_class_category string, ridership int, service_month date"
)
TOTALS_SCHEMA = "timestamp timestamp_ntz, station_complex_id string, payment_method string, total_ridership bigint"
TEXT_TOTALS_SCHEMA = "timestamp string, station_complex_id string, payment_method string, total_ridership bigint"
#: Files taken per batch by the full runs: each batch scans its input once, and
#: the names of one batch pass through Spark's driver.
INPUTS_PER_BATCH = 1000


def _next_inputs(candidates: DataFrame, done: DataFrame | None, key: str, order: list, n: int) -> list:
    pending = candidates if done is None else candidates.join(done, key, "left_anti")
    return [r[key] for r in pending.orderBy(*order).limit(n).collect()]


def _months(df: DataFrame) -> list:
    # One value per calendar month touched by the batch: bounded by the calendar.
    return [r.service_month for r in df.select("service_month").distinct().collect()]


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("service_month", time.month_start("timestamp"))


def _by_month(df: DataFrame) -> DataFrame:
    # Few files per touched month and batch instead of one per month and task.
    return df.hint("rebalance", "service_month")


def _unseen(readings: DataFrame, log: BatchLog, table: str) -> DataFrame:
    """Readings not stored by an earlier batch.  Earlier readings are read
    only for the calendar months this batch touches (partition pruning)."""
    dated = _with_month(readings)
    stored = log.read(table)
    if stored is None:
        return dated
    months = _months(dated)
    if not months:
        return dated
    earlier = stored.where(F.col("service_month").isin(months)).select(*READING, "service_month")
    return dated.join(earlier, READING + ["service_month"], "left_anti")


def clean_incrementally(
    spark: SparkSession,
    lines: DataFrame,
    state_dir: str,
    year: int = 2024,
    files_per_batch: int = 1,
    max_batches: int | None = None,
) -> int:
    """Clean ``lines`` (landing rows) file by file in order of arrival, ties
    by file name.  Returns the number of batches committed by this call."""
    log = BatchLog(spark, state_dir)
    # One row per landing file, computed once for all batches of this call.
    files = sinks.stage(lines.groupBy("source_file").agg(F.min("received_at").alias("received_at")))
    made = 0
    while max_batches is None or made < max_batches:
        done = log.read("files")
        names = _next_inputs(files, done, "source_file", ["received_at", "source_file"], files_per_batch)
        if not names:
            break
        batch = lines.where(F.col("source_file").isin(names))
        # One batch is a bounded set of files; parse it once for all outputs.
        classified = sinks.stage(records.classify_lines(records.drop_headers(batch.select("line")), year=year))
        try:
            cleaned = records.deduplicate(records.project_cleaned(classified))
            log.commit(
                {
                    "cleaned": (_by_month(_unseen(cleaned, log, "cleaned")), ["service_month"]),
                    "counters": (aggregates.quality_report(classified), []),
                    "files": (spark.createDataFrame([(n,) for n in names], "source_file string"), []),
                }
            )
        finally:
            sinks.release(classified)
        made += 1
    sinks.release(files)
    return made


def cleaned_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The cleaned readings stored by every committed batch."""
    return BatchLog(spark, state_dir).read("cleaned", READING_SCHEMA).select(*READING)


def counters_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The quality counters accumulated over every committed batch."""
    stored = BatchLog(spark, state_dir).read("counters")
    order = {name: i for i, name in enumerate(records.COUNTERS)}
    totals = stored.groupBy("counter").agg(F.sum("records").cast("bigint").alias("records"))
    rank = F.element_at(F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))]), F.col("counter"))
    return totals.orderBy(rank).select("counter", "records")


def clean_ridership_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landing table in batches of whole files, stopping after half
    the files and restarting, and return the final cleaned table."""
    state = work_dir(spark, "clean-incremental")
    lines = landing.read_landing(spark, data_dir)
    half = max(1, lines.select("source_file").distinct().count() // 2)
    size = min(half, INPUTS_PER_BATCH)
    clean_incrementally(spark, lines, state, files_per_batch=size, max_batches=half // size)
    clean_incrementally(spark, lines, state, files_per_batch=size)
    return cleaned_table(spark, state)


def aggregate_incrementally(
    spark: SparkSession, stored: DataFrame, state_dir: str, parts_per_batch: int = 1, max_batches: int | None = None
) -> int:
    """Aggregate stored cleaned lines (``line_id, part_file, line``) part file
    by part file in byte order of the names."""
    log = BatchLog(spark, state_dir)
    parts = sinks.stage(stored.select("part_file").distinct())
    made = 0
    while max_batches is None or made < max_batches:
        done = log.read("parts")
        names = _next_inputs(parts, done, "part_file", [F.col("part_file").cast("binary")], parts_per_batch)
        if not names:
            break
        batch = stored.where(F.col("part_file").isin(names))
        partial = aggregation.aggregate_lines(aggregation.parse_cleaned_lines(batch))
        log.commit(
            {
                "totals": (partial, []),
                "parts": (spark.createDataFrame([(n,) for n in names], "part_file string"), []),
            }
        )
        made += 1
    sinks.release(parts)
    return made


def aggregated_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Totals per key summed over every committed batch."""
    stored = BatchLog(spark, state_dir).read("totals", TEXT_TOTALS_SCHEMA)
    return stored.groupBy(*KEY).agg(F.sum("total_ridership").alias("total_ridership"))


def aggregate_cleaned_lines_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored part files in batches, stopping half way and
    restarting, and return the final totals."""
    state = work_dir(spark, "aggregate-incremental")
    stored = landing.read_stored_cleaned(spark, data_dir)
    half = max(1, stored.select("part_file").distinct().count() // 2)
    size = min(half, INPUTS_PER_BATCH)
    aggregate_incrementally(spark, stored, state, parts_per_batch=size, max_batches=half // size)
    aggregate_incrementally(spark, stored, state, parts_per_batch=size)
    return aggregated_totals(spark, state)


def upsert_station_hourly_by_day(
    spark: SparkSession,
    lines: DataFrame,
    state_dir: str,
    year: int = 2024,
    max_batches: int | None = None,
    rerun_last: bool = False,
    days_per_batch: int = 1,
) -> int:
    """Merge the readings of UTC arrival days into the station-hour totals.

    Each batch scans ``lines`` once for up to ``days_per_batch`` days: one for
    daily runs, more to catch up.  The distinct cleaned readings not seen before
    are kept; every key they touch gets its total recomputed over all readings
    seen so far (earlier ones read only for the touched calendar months); the
    batch stores those key rows.  The current table holds, per key, the row
    of the latest batch that touched it.  With ``rerun_last`` the last
    finished day is processed once more, which changes no total."""
    log = BatchLog(spark, state_dir)
    dated = lines.withColumn("arrival_date", time.utc_date("received_at"))
    days = sinks.stage(dated.select("arrival_date").distinct())
    made = 0
    while max_batches is None or made < max_batches:
        done = log.read("days")
        if rerun_last and done is not None:
            chosen = [done.agg(F.max("arrival_date")).first()[0]]
            rerun_last = False
        else:
            chosen = _next_inputs(days, done, "arrival_date", ["arrival_date"], days_per_batch)
        if not chosen:
            break
        batch = dated.where(F.col("arrival_date").isin(chosen))
        classified = records.classify_lines(records.drop_headers(batch.select("line")), year=year)
        readings = sinks.stage(records.deduplicate(records.project_cleaned(classified)))
        new = _unseen(readings, log, "readings")
        touched = _with_month(readings).select(*KEY, "service_month").distinct()
        seen = log.read("readings")
        pool = new.select(*READING, "service_month")
        if seen is not None:
            months = _months(touched)
            if months:
                pool = pool.unionByName(seen.where(F.col("service_month").isin(months)).select(*READING, "service_month"))
        per_key = pool.join(touched, KEY + ["service_month"], "left_semi")
        totals = aggregates.sum_by_station_hour(per_key)
        log.commit(
            {
                "readings": (_by_month(new), ["service_month"]),
                "totals": (totals, []),
                "days": (spark.createDataFrame([(d,) for d in chosen], "arrival_date date"), []),
            }
        )
        sinks.release(readings)
        made += 1
    sinks.release(days)
    return made


def current_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The merged table: per key, the total of the latest batch touching it."""
    log = BatchLog(spark, state_dir)
    stored = log.read("totals", TOTALS_SCHEMA)
    latest = stored.groupBy(*KEY).agg(F.max_by("total_ridership", "batch").alias("total_ridership"))
    return latest


def upsert_station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge half of the arrival days of the landing table, rerun the last of
    them, merge the others, and return the final totals table."""
    state = work_dir(spark, "upsert-station-hourly")
    lines = landing.read_landing(spark, data_dir)
    half = max(1, lines.select(time.utc_date("received_at")).distinct().count() // 2)
    size = min(half, INPUTS_PER_BATCH)
    upsert_station_hourly_by_day(spark, lines, state, max_batches=half // size, days_per_batch=size)
    upsert_station_hourly_by_day(spark, lines, state, max_batches=1, rerun_last=True)
    upsert_station_hourly_by_day(spark, lines, state, days_per_batch=size)
    return current_totals(spark, state)
