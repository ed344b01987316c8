"""Writers for the cleaned table, the station-hour totals and text lines.

Text output is the classic part-file layout: comma-joined values, no
header, no quoting.  Parquet keeps the types.  Every writer refuses an
existing output path, so a rerun never mixes old and new results.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.text import join_fields
from farebox.operators.records import CLEANED_COLUMNS

STATION_HOURLY_COLUMNS = ("timestamp", "station_complex_id", "payment_method", "total_ridership")


class OutputExistsError(FileExistsError):
    """Raised when a job is pointed at an output path that already exists."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop filesystem."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail before any work when an output path already exists."""
    taken = [p for p in paths if path_exists(spark, p)]
    if taken:
        raise OutputExistsError(f"output path already exists: {', '.join(taken)}")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents when missing."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether any file below ``path`` is a data file (not ``_`` or ``.``)."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files of ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def create_text(spark: SparkSession, path: str, value: str) -> None:
    """Create a small file in one step, or fail when it exists.  The text is
    written beside it first, so nobody reads half of it."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise OutputExistsError(f"output path already exists: {path}")
    fs.mkdirs(p.getParent())
    part = _fs(spark, f"{path}.{uuid.uuid4().hex}.part")[1]
    out = fs.create(part, False)
    out.write(bytearray(value.encode()))
    out.close()
    if not fs.rename(part, p):
        raise OutputExistsError(f"output path already exists: {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def stage(df: DataFrame) -> DataFrame:
    """Keep a DataFrame for several consumers; lost blocks are recomputed."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def release(df: DataFrame) -> None:
    df.unpersist()


def format_cleaned(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows as text lines ``timestamp,station,payment,fare,ridership``."""
    return cleaned.select(join_fields(*CLEANED_COLUMNS).alias("line"))


def format_station_hourly(totals: DataFrame) -> DataFrame:
    """Totals as text lines ``timestamp,station,payment,total``."""
    return totals.select(join_fields(*STATION_HOURLY_COLUMNS).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame as text part files, refusing an existing path."""
    lines.write.mode("errorifexists").text(path)


def write_cleaned(cleaned: DataFrame, path: str, fmt: str = "text", ordered: bool = False) -> None:
    """Write the cleaned table as text lines or Parquet.  With ``ordered``
    each part file is sorted by the bytes of its text line."""
    if fmt == "text":
        out = format_cleaned(cleaned)
        if ordered:
            out = out.sortWithinPartitions(F.col("line").cast("binary"))
        write_lines(out, path)
    else:
        cleaned.write.mode("errorifexists").format(fmt).save(path)


def write_station_hourly(totals: DataFrame, path: str, fmt: str = "text", ordered: bool = False) -> None:
    """Write station-hour totals as text lines or Parquet.  With ``ordered``
    each part file is sorted by the bytes of ``timestamp|station|payment``."""
    if fmt == "text":
        key = F.concat_ws("|", F.col("timestamp").cast("string"), "station_complex_id", "payment_method")
        out = totals.select(join_fields(*STATION_HOURLY_COLUMNS).alias("line"), key.alias("_key"))
        if ordered:
            out = out.sortWithinPartitions(F.col("_key").cast("binary"), F.col("line").cast("binary"))
        write_lines(out.select("line"), path)
    else:
        totals.write.mode("errorifexists").format(fmt).save(path)
