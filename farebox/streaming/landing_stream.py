"""Structured Streaming jobs over landing export files.

Landing files are Parquet files with the landing table's columns
(``line_id, source_file, line_no, received_at, line``), picked up in order of
modification time.  Every job keeps a checkpoint, so a restart resumes after
the last committed micro-batch without loss or repeats.

* :func:`start_cleaning` keeps the cleaned table current: each distinct
  reading is emitted once across all micro-batches (streaming
  de-duplication keeps every reading seen in its state store), appended to
  a Parquet file sink whose own log makes the output exactly-once.
* :func:`start_quality_counters` keeps the running counters in aggregation
  state and writes a snapshot per micro-batch.
* :func:`start_station_hourly` keeps the station-hour totals current: the
  update stream carries the new total of every key a micro-batch touched,
  stored per micro-batch and merged by key on read (latest batch wins).
* :func:`start_hourly_windows` emits each hour window once, after a lateness
  allowance on the transit hour; readings later than that are dropped.

State grows with the number of distinct readings; on a cluster run these
jobs with the RocksDB state store provider.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farebox.functions import time
from farebox.operators import aggregates, records

LANDING_SCHEMA = "line_id bigint, source_file string, line_no bigint, received_at timestamp, line string"
READING = list(records.CLEANED_COLUMNS)
KEY = list(aggregates.STATION_HOUR_KEYS)


def read_landing_stream(spark: SparkSession, landing_dir: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Landing rows as a stream, in micro-batches of whole files of about the
    given size.  Every micro-batch commits all partitions of the state, so many small
    files share one.  Files are taken from ``landing_dir`` and every folder below it."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _start(stream: DataFrame, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a query whose state has two partitions per core, or fewer if the session
    shuffles into fewer.  Every micro-batch loads and commits each partition, so many
    small ones take longer than the rows.  A restart keeps the number in the checkpoint."""
    spark, name = stream.sparkSession, "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:  # the query takes a copy of the settings as it starts
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(name, before)


def _classified(stream: DataFrame, year: int) -> DataFrame:
    return records.classify_lines(records.drop_headers(stream.select("line")), year=year)


def _valid_readings(stream: DataFrame, year: int) -> DataFrame:
    return records.project_cleaned(_classified(stream, year))


def start_cleaning(stream: DataFrame, output_dir: str, checkpoint_dir: str, year: int = 2024, available_now: bool = True) -> StreamingQuery:
    readings = _valid_readings(stream, year).dropDuplicates(READING)
    writer = (
        readings.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _start(stream, writer, available_now)


def start_cleaning_and_counters(stream: DataFrame, output_dir: str, counters_dir: str, checkpoint_dir: str, year: int = 2024, available_now: bool = True) -> list[StreamingQuery]:
    """Keep the cleaned table and the running quality counters current from
    one landing stream: two queries, each with its own checkpoint folder."""
    base = checkpoint_dir.rstrip("/")
    return [
        start_cleaning(stream, output_dir, f"{base}/cleaned", year, available_now),
        start_quality_counters(stream, counters_dir, f"{base}/counters", year, available_now),
    ]


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch writes the same rows again under a new
        # attempt folder; readers take one attempt per batch.
        batch.write.mode("errorifexists").parquet(f"{path}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def _one_attempt_per_batch(snaps: DataFrame) -> DataFrame:
    """Keep the rows of one attempt (the largest name) for every batch."""
    chosen = snaps.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return snaps.join(chosen, ["batch", "attempt"], "left_semi")


def start_quality_counters(stream: DataFrame, output_dir: str, checkpoint_dir: str, year: int = 2024, available_now: bool = True) -> StreamingQuery:
    counts = _classified(stream, year).groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_snapshot_writer(output_dir))
    )
    return _start(stream, writer, available_now)


def read_quality_counters(spark: SparkSession, output_dir: str) -> DataFrame:
    """The eight counters of the latest snapshot, zeros included."""
    snaps = spark.read.parquet(output_dir)
    latest_batch = snaps.agg(F.max("batch")).first()[0]
    latest = _one_attempt_per_batch(snaps.where(F.col("batch") == latest_batch))
    names = spark.createDataFrame([(i, c) for i, c in enumerate(records.COUNTERS)], "ord int, counter string")
    per = latest.select(F.col("outcome").alias("counter"), "records")
    total = latest.agg(F.lit(records.TOTAL_RECORDS).alias("counter"), F.sum("records").alias("records"))
    joined = F.broadcast(names).join(per.unionByName(total), "counter", "left")
    return joined.orderBy("ord").select("counter", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


def start_station_hourly(stream: DataFrame, output_dir: str, checkpoint_dir: str, year: int = 2024, available_now: bool = True) -> StreamingQuery:
    readings = _valid_readings(stream, year).dropDuplicates(READING)
    totals = aggregates.sum_by_station_hour(readings)
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_snapshot_writer(output_dir))
    )
    return _start(stream, writer, available_now)


def read_station_hourly(spark: SparkSession, output_dir: str) -> DataFrame:
    """The sink merged by key: per key, the total of the latest micro-batch."""
    updates = _one_attempt_per_batch(spark.read.parquet(output_dir))
    return updates.groupBy(*KEY).agg(F.max_by("total_ridership", F.col("batch").cast("bigint")).alias("total_ridership"))


def start_hourly_windows(
    stream: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 days",
    year: int = 2024,
    available_now: bool = True,
) -> StreamingQuery:
    """Totals per hour window, station and payment method, emitted once the
    watermark (latest transit hour seen minus ``lateness``) passes the window.
    The watermark moves between micro-batches: a reading is too late for a window
    that an earlier micro-batch has closed, never because of files beside its own.

    A reading dated after its own delivery, or without a delivery time, is in no
    window.  The batch totals and ``start_station_hourly`` count it."""
    valid = records.classify_lines(records.drop_headers(stream.select("line", "received_at")), year=None, keep=["received_at"]).where(F.col("outcome") == records.VALID_RECORDS)
    # The watermark needs an instant: the transit hour read as UTC.
    timed = valid.select(*READING, "received_at", F.timestamp_seconds(time.ntz_epoch_seconds("timestamp")).alias("event_time"))
    # An hour after its own delivery is a typing error and must not close windows.
    timed = timed.where(F.col("event_time") <= F.col("received_at")).drop("received_at").withWatermark("event_time", lateness)
    # Readings of the next year move the watermark too, so the year is chosen after it, and by its own column.
    first, after = (F.timestamp_seconds(F.unix_date(F.lit(f"{y:04d}-01-01").cast("date")).cast("bigint") * 86400) for y in (year, year + 1))
    in_year = timed.where((F.col("event_time") >= first) & (F.col("event_time") < after))
    deduped = in_year.dropDuplicatesWithinWatermark(READING)
    windows = deduped.groupBy(F.window("event_time", "1 hour"), "station_complex_id", "payment_method").agg(
        F.sum(F.col("ridership").cast("bigint")).alias("total_ridership")
    )
    out = windows.select(
        F.col("window.start").alias("window_start"), "station_complex_id", "payment_method", "total_ridership"
    )
    writer = (
        out.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _start(stream, writer, available_now)


def read_hourly_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Emitted windows with the hour back as a wall-clock ``timestamp_ntz``."""
    df = spark.read.parquet(output_dir)
    hour = F.unix_seconds("window_start")
    wall = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), hour.cast("decimal(18,6)"))
    return df.select(wall.alias("timestamp"), "station_complex_id", "payment_method", "total_ridership")
