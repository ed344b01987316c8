"""Readers for landed ridership exports and the project's tables.

Raw exports are read as text, one row per line, never through the CSV
reader: the cleaning rules need the lines exactly as they landed (blank lines,
stray quotes and padding included).  The landing table holds the same lines
with their file, position and arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_TABLE = "ridership_lines"
CLEANED_LINES_TABLE = "cleaned_lines"
STATIONS_TABLE = "station_complexes"


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table inside a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table: ``line_id, source_file, line_no, received_at, line``."""
    return read_table(spark, data_dir, LANDING_TABLE)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station dimension, one row per ``station_complex_id``."""
    return read_table(spark, data_dir, STATIONS_TABLE)


def read_stored_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored five-field cleaned lines: ``line_id, part_file, line``."""
    return read_table(spark, data_dir, CLEANED_LINES_TABLE)


def read_lines(spark: SparkSession, paths: str | list[str], with_file: bool = False) -> DataFrame:
    """One row per text line of a file, directory or glob on any Hadoop
    filesystem, as column ``line``.  Blank lines are rows.  With
    ``with_file`` the source path is added as ``source_file``."""
    df = spark.read.text(paths).withColumnRenamed("value", "line")
    if with_file:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df
