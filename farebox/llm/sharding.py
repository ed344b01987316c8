"""Balanced shards by size, cut from one global order.

Every document gets its place in a global order and the sum of the sizes before
it.  Cutting that sum at equal targets gives contiguous shards whose sizes
differ by no more than a document.  Equal texts are neighbours in the order, so
copies stay in one shard unless a cut falls among them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.prefix_sums import with_running_totals

ROW_BYTES = 8


def balanced_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``size`` (UTF-8 bytes of the text plus 8
    for the id), ``text_crc32`` (null for a null text), ``law`` (``bytes``: the
    shards' sizes are near equal), ``shard`` from 0 and ``slot``, the position
    within the shard, without gaps.  ``grown_shard`` is null: with another
    number of shards all cuts move.

    Ids must be unique for the slots to be the same in every run.  Texts
    themselves are never shuffled.  Other columns are ignored."""
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("doc"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("copy_key"),
    )
    summed = with_running_totals(rows, "size", ["copy_key", "doc"])
    middle = F.col("before") * 2 + F.col("size")
    placed = summed.withColumn("shard", F.floor(middle * shards / (F.col("group_size") * 2)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    # One row per shard, whatever the input.
    return placed.join(F.broadcast(first), "shard").select(
        F.col("doc").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("rank") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` in 24 shards of near equal size."""
    return balanced_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
