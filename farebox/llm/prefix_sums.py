"""Running totals over tables of any size, without a task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_totals(df: DataFrame, size: str, order: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Add ``before`` (sum of ``size`` over the earlier rows of the group),
    ``rank`` (number of earlier rows), ``group_size`` and ``group_rows``.

    Rows are dealt to partitions by ranges of ``group`` and ``order``, so a
    group of any size spreads over many of them.  Each partition is summed on
    its own, and the totals of partitions, a few numbers each, give the
    offsets.  ``order`` must be unique within a group for repeatable results.
    The dealt rows are checkpointed: the bounds of the ranges are sampled, and
    totals and rows must come from the same ranges.  The input is checkpointed
    too, because the sampling reads it once more."""
    placed = df.checkpoint(eager=True).repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy("_part", *group).orderBy(*order)
    rows = placed.withColumn("_sum", F.sum(size).over(local.rowsBetween(Window.unboundedPreceding, 0))).withColumn("_row", F.row_number().over(local))

    parts = placed.groupBy("_part", *group).agg(F.sum(size).alias("_s"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("_part").alias("_p"),
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s0"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
        F.sum("_s").over(whole).alias("group_size"),
        F.sum("_n").over(whole).alias("group_rows"),
    )
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return rows.join(offsets, same).select(*df.columns, (F.col("_s0") + F.col("_sum") - F.col(size)).alias("before"), (F.col("_n0") + F.col("_row") - 1).alias("rank"), "group_size", "group_rows")
