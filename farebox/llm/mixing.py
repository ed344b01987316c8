"""Mix sources to target weights by exact token budgets.

Documents get random keys from a hash, so a prefix of a source in key order is
a random sample of it.  Running token counts in that order show where a source
reaches its budget: whole epochs first, then the documents up to the cut."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.prefix_sums import with_running_totals

WEIGHTS = (5, 2, 1)


def n_words(text: str) -> Column:
    """Words of a text column, runs of anything but space and U+0009 to U+000D."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table ``(source, source_size)`` of one row a source.

    Sources in code point order, null last, take the weights in turn and divide
    ``share`` times all sizes.  No target exceeds ``most`` times its source;
    what is cut off goes to the others by weight, again and again.  That ends
    at one common amount per weight for all sources below their limit.  Sorted
    by limit per weight, the limited sources come first, so running sums find
    the amount without a loop.  The windows here see one row per source."""
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    rows = sizes.withColumn("_w", weight).withColumn("_limit", F.col("source_size") * most)
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").isNull(), "source")
    rows = rows.withColumn("_total", F.sum("source_size").over(everything) * share)
    rows = rows.withColumn("_left", F.col("_total") - F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    rows = rows.withColumn("_open", F.sum("_w").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("_full", F.col("_left") * F.col("_w") >= F.col("_limit") * F.col("_open"))
    amount = (F.col("_total") - F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0.0)).over(everything)) / F.sum(F.when(~F.col("_full"), F.col("_w"))).over(everything)
    target = F.when(F.col("_full"), F.col("_limit")).otherwise(F.least("_limit", amount * F.col("_w")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: its id, ``source``, ``size`` in words,
    ``source_size``, its source's ``target`` and ``taken``, the words that the
    mix takes of it, repeats counted.

    The words taken of a source sum up to its target, rounded to whole words.
    The document at the cut gives only the words that are still missing.
    ``taken`` never exceeds ``most`` times ``size`` when ``most`` is whole.  A null text has no words.  Equal
    seeds give equal mixes when ids are unique.  Other columns are ignored."""
    rows = docs.select(F.col(id_col).alias("doc"), F.col(source_col).alias("source"), n_words(text_col).alias("size"))
    rows = rows.withColumn("key", F.xxhash64("doc", F.lit(seed)))
    summed = with_running_totals(rows, "size", ["key", "doc"], ["source"])
    sizes = summed.groupBy("source").agg(F.max("group_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).select(F.col("source").alias("_source"), "source_size", "target")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return summed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(F.col("doc").alias(id_col), "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a weighted mix takes of each of ``documents``."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
