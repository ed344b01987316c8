"""From raw documents to balanced shards of training text.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before has kept and returns documents again; the last one adds their places in
the shards.  Every step works on the documents as a stored table, so a restart
or a lost executor never repeats earlier steps.

Documents without words go in the first step.  Rows that repeat an id and its text
are judged alike, so each step keeps all of them or none; the mix then repeats or
leaves out whole documents.  Without labels of trusted documents the first step
rejects only texts without words.  An empty table passes through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import decontamination, jaccard_join, mixing, quality_model, sharding
from farebox.llm.graph import without
from farebox.session import work_dir


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds unlikely."""
    judged = quality_model.judge_quality(docs, quality_model.trusted_ids(spark, sf_dir))
    return without(docs, judged.where("not kept").select("doc_id"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its
    5-word windows."""
    groups = jaccard_join.jaccard_groups(docs, size=5, percent=80)
    return without(docs, groups.where("doc_id <> component_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark."""
    found = decontamination.find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, found.select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents to the target of their source: some sources repeat
    documents, others leave some out.  The document at a cut is taken whole if
    the mix wants at least half of it."""
    taken = mixing.mix_sources(docs).select("doc_id", F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int").alias("_copies"))
    copies = docs.join(taken.where("_copies > 0"), "doc_id")
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its ``shard`` and its ``slot`` there, beside its own
    columns.

    The mix repeats documents, so rows are numbered first.  The number joins the places
    back to the texts; it is stored, as a repeated task could deal rows another way."""
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    places = sharding.balanced_shards(rows, id_col="_row").select("_row", "size", "shard", "slot")
    return rows.join(places, "_row").drop("_row")


STAGES = [
    ("quality_model", keep_fluent),
    ("similar_documents", keep_one_of_similar),
    ("benchmark_items", drop_contaminated),
    ("source_mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.  The tables between them are stored
    in a new folder below ``spark.checkpoint.dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
