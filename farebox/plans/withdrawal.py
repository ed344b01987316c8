"""Take a bad export file back out of the stored tables.

The cleaned readings and the station-hour totals are stored by month.  A reading
goes when no other file delivered it; the months that lose readings are replaced
in one commit per table, and all others stay as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import aggregates
from farebox.operators.aggregates import STATION_HOUR_KEYS
from farebox.operators.records import CLEANED_COLUMNS, VALID_RECORDS
from farebox.plans import cleaning
from farebox.plans.compaction import READING_SCHEMA
from farebox.plans.snapshots import SnapshotTable
from farebox.session import work_dir

TOTAL_SCHEMA = "timestamp timestamp_ntz, station_complex_id string, payment_method string, total_ridership bigint"


def open_tables(spark: SparkSession, root: str) -> tuple[SnapshotTable, SnapshotTable]:
    """The stored readings and the stored totals below ``root``."""
    return SnapshotTable(spark, f"{root}/cleaned", READING_SCHEMA), SnapshotTable(spark, f"{root}/station_hourly", TOTAL_SCHEMA)


def _replace_months(table: SnapshotTable, rows: DataFrame, months: list[str]) -> None:
    """Store ``rows`` as the new content of these months."""
    written = table.write(rows.withColumn("month", F.date_format("timestamp", "yyyy-MM")), "month")
    kept = {name: note for name, note in table.live.items() if note["month"] not in months}
    table.commit({**kept, **{name: {"month": month} for month, name in written.items()}})


def store_tables(readings: DataFrame, cleaned: SnapshotTable, totals: SnapshotTable) -> None:
    """Fill both tables from distinct cleaned readings, whatever they held."""
    _replace_months(cleaned, readings, [note["month"] for note in cleaned.live.values()])
    _replace_months(totals, aggregates.sum_by_station_hour(cleaned.read()), [note["month"] for note in totals.live.values()])


def withdraw_file(valid: DataFrame, source_file: str, cleaned: SnapshotTable, totals: SnapshotTable) -> DataFrame:
    """Correct both tables for the loss of one file and return the changed keys.

    ``valid`` has the readings of all valid lines with their ``source_file``.  The
    result has each key's number of withdrawn readings and its total before and
    after.  A key without readings left goes from the totals.  Withdrawing a file
    again finds nothing to change."""
    columns = list(CLEANED_COLUMNS)
    own = valid.where(F.col("source_file") == source_file).select(*columns).distinct()
    others = valid.where(F.col("source_file") != source_file).select(*columns)
    before = cleaned.read().drop("batch")
    gone = own.join(others, columns, "left_anti").join(before, columns, "left_semi").checkpoint(eager=True)

    months = [r[0] for r in gone.select(F.date_format("timestamp", "yyyy-MM")).distinct().collect()]
    lost = gone.groupBy(*STATION_HOUR_KEYS).agg(F.count(F.lit(1)).alias("withdrawn_readings"), F.sum(F.col("ridership").cast("bigint")).alias("_lost"))
    old = totals.read().drop("batch")
    after = F.col("total_ridership") - F.coalesce("_lost", F.lit(0))
    changed = old.join(lost, list(STATION_HOUR_KEYS)).select(*STATION_HOUR_KEYS, "withdrawn_readings", F.col("total_ridership").alias("total_before"), after.alias("total_after"))
    if months:
        touched = F.date_format("timestamp", "yyyy-MM").isin(months)
        left = old.where(touched).join(lost, list(STATION_HOUR_KEYS), "left").select(*STATION_HOUR_KEYS, after.alias("total_ridership"))
        _replace_months(cleaned, before.where(touched).join(gone, columns, "left_anti"), months)
        _replace_months(totals, left.where("total_ridership > 0"), months)  # readings count at least one rider each
    return changed


def withdraw_export_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw the file that arrived last and list the totals that this changes."""
    landed = cleaning.classified_landing(spark, data_dir, keep=["source_file", "received_at"])
    newest = landed.groupBy("source_file").agg(F.max("received_at").alias("received_at")).orderBy(F.desc("received_at"), F.desc("source_file")).first()
    valid = landed.where(F.col("outcome") == VALID_RECORDS).select(*CLEANED_COLUMNS, "source_file")
    cleaned, totals = open_tables(spark, work_dir(spark, "withdrawal"))
    store_tables(valid.select(*CLEANED_COLUMNS).distinct(), cleaned, totals)
    return withdraw_file(valid, newest.source_file if newest else "", cleaned, totals)
