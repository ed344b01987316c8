"""The cleaned table as daily batches that turn into monthly ones.

Every UTC arrival day commits its new readings as a batch of its own.  As soon as
a later month has a batch, the days of each earlier month are replaced by one
batch that holds exactly their readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import time
from farebox.operators import revisions
from farebox.operators.records import CLEANED_COLUMNS, VALID_RECORDS
from farebox.plans import cleaning
from farebox.plans.snapshots import SnapshotTable
from farebox.session import work_dir

READING_SCHEMA = "timestamp timestamp_ntz, station_complex_id string, payment_method string, fare_class_category string, ridership int"


def open_table(spark: SparkSession, root: str) -> SnapshotTable:
    """The cleaned table below ``root``; each batch notes its ``days``."""
    return SnapshotTable(spark, root, READING_SCHEMA)


def merge_closed_months(table: SnapshotTable, most: int | None = None) -> int:
    """Replace the batches of each month before the last one by a single batch,
    one commit a month, and return the number of commits.

    A month that has one batch already is left as it is."""
    by_month: dict[str, list[str]] = {}
    for name, note in table.live.items():
        by_month.setdefault(note["days"][0][:7], []).append(name)
    closed = [m for m in sorted(by_month)[:-1] if len(by_month[m]) > 1][:most]
    if closed:
        # All months are rewritten in one job; each is replaced by a commit of its own.
        wanted = {name: m for m in closed for name in by_month[m]}
        month = F.substring("batch", 1, 7)
        rows = table.read().where(F.col("batch").isin(list(wanted))).withColumn("month", month).drop("batch")
        merged = table.write(rows, "month")
        for m in closed:
            days = sorted(d for name in by_month[m] for d in table.live[name]["days"])
            kept = {name: note for name, note in table.live.items() if wanted.get(name) != m}
            table.commit({**kept, merged[m]: {"days": days}})
    return len(closed)


def take_daily_batches(table: SnapshotTable, valid: DataFrame, most: int | None = None) -> int:
    """Commit the readings that the table lacks, a batch for each day that first
    brought some, oldest first, and merge the months that this closes.

    ``valid`` has the readings of all valid lines with their ``arrival_date``.
    All days are written in one job, so the input is read once however many there
    are.  Stops after ``most`` commits.  Returns the number of commits."""
    first = revisions.first_arrivals(valid)
    new = first.join(table.read().select(*CLEANED_COLUMNS), list(CLEANED_COLUMNS), "left_anti")
    days = table.write(new, "arrival_date")
    made = 0
    for day in sorted(days):
        if most is not None and made >= most:
            return made
        table.commit({**table.live, days[day]: {"days": [day]}})
        made += 1
    return made + merge_closed_months(table, None if most is None else most - made)


def describe_batches(table: SnapshotTable) -> DataFrame:
    """One row per live batch: its days, readings and riders."""
    notes = [(name, note["days"][0], note["days"][-1], len(note["days"])) for name, note in table.live.items()]
    known = table.spark.createDataFrame(notes, "batch string, first_day string, last_day string, daily_batches bigint")
    held = table.read().groupBy("batch").agg(F.count(F.lit(1)).alias("readings"), F.sum(F.col("ridership").cast("bigint")).alias("total_ridership"))
    return known.join(held, "batch").select(F.to_date("first_day").alias("first_day"), F.to_date("last_day").alias("last_day"), "daily_batches", "readings", "total_ridership")


def compact_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the landing table's valid readings day by day, with a stop on the
    way, and list the batches that are live at the end."""
    root = work_dir(spark, "daily-batches")
    landed = cleaning.classified_landing(spark, data_dir, keep=["received_at"]).where(F.col("outcome") == VALID_RECORDS)
    valid = landed.select(*CLEANED_COLUMNS, time.utc_date("received_at").alias("arrival_date"))
    take_daily_batches(open_table(spark, root), valid, most=3)
    take_daily_batches(open_table(spark, root), valid)
    return describe_batches(open_table(spark, root))
