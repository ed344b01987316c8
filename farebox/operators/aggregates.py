"""Aggregations over classified lines and cleaned readings.

All of them are plain ``groupBy``/``agg`` plans: Spark computes partial
aggregates inside each map task and shuffles only those, so a key that holds
a large share of the rows costs one partial row per task on the wire.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.records import COUNTERS, OUTCOMES, TOTAL_RECORDS

STATION_HOUR_KEYS = ("timestamp", "station_complex_id", "payment_method")


def sum_by_station_hour(cleaned: DataFrame, keys: Sequence[str] = STATION_HOUR_KEYS) -> DataFrame:
    """Total ridership per observed key, summed across fare classes as a
    64-bit integer.  No subtotals and no rows for unobserved keys."""
    return cleaned.groupBy(*keys).agg(F.sum(F.col("ridership").cast("bigint")).alias("total_ridership"))


def outcome_counts(classified: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group of ``by`` with ``total_records`` and one count
    column per outcome (lower-case counter names), zeros included."""
    o = F.col("outcome")
    return classified.groupBy(*by).agg(
        F.count(F.lit(1)).alias(TOTAL_RECORDS.lower()),
        *[F.count_if(o == name).alias(name.lower()) for name in OUTCOMES],
    )


def quality_report(classified: DataFrame) -> DataFrame:
    """The eight data quality counters as rows ``(counter, records)``.

    A single global aggregate with one partial row per task, turned into
    rows; counters that nothing matched read 0, and empty input gives eight
    zeros."""
    wide = outcome_counts(classified)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("counter"), F.col(name.lower()).cast("bigint").alias("records"))
                    for name in COUNTERS
                ]
            )
        )
    )
