"""Joins of ridership facts to the station dimension.

Spark picks the join by the size in bytes of the dimension: a small one goes to
every task, a large one is shuffled, and adaptive execution splits skewed
station keys.  Facts are aggregated to one row per station and key before they
meet the dimension, so the join sees few rows either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(facts: DataFrame, dim: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Join facts to a dimension on exact equality of ``on``.

    Left joins keep every fact row exactly once (the dimension key is
    unique); unmatched rows get NULL dimension columns."""
    return facts.join(dim, on=on, how=how)


def station_attributes(stations: DataFrame) -> DataFrame:
    """The station columns copied onto facts, unchanged."""
    return stations.select("station_complex_id", "station_complex", "borough", "latitude", "longitude")
