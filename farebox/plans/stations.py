"""Reports on stations over a data directory: a complete dimension, shared
places, joint outages and level shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import records, station_history
from farebox.plans import cleaning
from farebox.sources import landing

#: Positions of the descriptive fields in a raw export line.
DESCRIPTION = {"station_complex": 3, "borough": 4, "latitude": 9, "longitude": 10}


def complete_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station dimension with every station that has valid readings, and
    with missing names, districts and coordinates filled from their lines."""
    lines = records.drop_headers(landing.read_landing(spark, data_dir))
    keep = ["line_id", *DESCRIPTION]
    described = records.classify_texts(records.required_texts(lines, keep=["line_id"], also=DESCRIPTION), year=None, keep=keep)
    valid = described.where(F.col("outcome") == records.VALID_RECORDS).select(*keep, "station_complex_id").distinct()
    return station_history.complete_dimension(landing.read_stations(spark, data_dir), valid)


def colocated_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of station ids within 200 metres, with the hours both report in."""
    pairs = station_history.near_pairs(complete_station_dimension(spark, data_dir))
    return station_history.with_shared_hours(pairs, cleaning.clean_ridership(spark, data_dir))


def joint_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and silent stations for every hour of the network's span."""
    return station_history.joint_outages(cleaning.clean_ridership(spark, data_dir))


def station_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a station's ridership moved to another level for good."""
    return station_history.level_shifts(cleaning.clean_ridership(spark, data_dir))
