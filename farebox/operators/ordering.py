"""Global ordering with positions, computed without a single-task window.

The rows are range-partitioned and sorted within partitions; each row's rank
inside its partition comes from ``monotonically_increasing_id`` (which numbers
rows consecutively within a partition), and partition offsets come from a
small aggregate with one row per partition.  No task sees more than its own
range of keys.

The numbered rows are checkpointed to the shared checkpoint folder before
they are counted: range bounds come from sampling, so a recomputation could
place rows differently, and both the counts and the rows must come from the
same placement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def byte_order(*cols: str | Column) -> list[Column]:
    """Sort expressions comparing values by their UTF-8 bytes, unsigned."""
    return [(F.col(c) if isinstance(c, str) else c).cast("binary") for c in cols]


def with_global_position(df: DataFrame, order: Sequence[Column], partitions: int | None = None, out: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    Equal sort keys take consecutive positions in some order.  ``partitions``
    defaults to the session's shuffle partition count."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(f"_k{i}") for i in range(len(order))]
    keyed = df.select("*", *[o.alias(f"_k{i}") for i, o in enumerate(order)])
    ranged = keyed.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    numbered = ranged.select("*", F.spark_partition_id().alias("_pid"), mid.alias("_mid"))
    numbered = numbered.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    numbered = numbered.checkpoint(eager=True)
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a bounded table, broadcast to every task.
    offsets = sizes.select(
        "_pid",
        (F.sum("_rows").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    joined = numbered.join(F.broadcast(offsets), "_pid")
    pos = (F.col("_offset") + F.col("_local") + 1).alias(out)
    return joined.select(pos, *[c for c in df.columns])


def order_output(df: DataFrame, cols: Sequence[str], sep: str, partitions: int | None = None) -> DataFrame:
    """Rows with their position in the byte order of their ``sep``-joined
    columns (the line for ``,``, the grouping key for ``|``); ties keep
    consecutive positions."""
    key = F.concat_ws(sep, *[F.col(c).cast("string") for c in cols])
    return with_global_position(df, [key.cast("binary")], partitions=partitions)
