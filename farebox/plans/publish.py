"""Publish the station-hour totals as a catalog table for SQL engines.

Every run writes a new version of the table, partitioned by
``service_date``, registers it as its own external table, and then points a
catalog view at it with ``CREATE OR REPLACE VIEW``.  The view swap is a single
catalog operation, so a reader of the published name sees either the old or
the new version, never a mix of partitions.  Older versions stay in place
until a retention job removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.functions import time
from farebox.plans import aggregation
from farebox.session import work_dir

PUBLISHED_COLUMNS = ("timestamp", "station_complex_id", "payment_method", "total_ridership", "service_date")


def publish_table(spark: SparkSession, totals: DataFrame, location: str, name: str = "station_hourly") -> str:
    """Write ``totals`` as a new version under ``location`` and make ``name``
    show it.  Returns the versioned table name."""
    version = f"{name}_v{uuid.uuid4().hex[:12]}"
    path = f"{location.rstrip('/')}/{version}"
    rows = totals.withColumn("service_date", time.service_date("timestamp")).select(*PUBLISHED_COLUMNS)
    rows.hint("rebalance", "service_date").write.mode("errorifexists").partitionBy("service_date").parquet(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE `{version}` ({columns}) USING parquet PARTITIONED BY (service_date) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE `{version}` RECOVER PARTITIONS")
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM `{version}`")
    return version


def publish_station_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the totals twice (the second run replaces the first) and read
    the published name back through the catalog."""
    location = work_dir(spark, "published")
    totals = aggregation.station_hourly_totals(spark, data_dir)
    publish_table(spark, totals, location)
    publish_table(spark, totals, location)
    return spark.table("station_hourly")
