"""A commit log of batches for restartable jobs.

Each table of a job lives in one folder tree, partitioned by ``batch``: a
batch writes its rows to ``<table>/batch=<sequence>-<attempt>/`` with plain
Spark writes and is then committed by creating ``_commits/<sequence>-<attempt>``,
a single atomic directory creation.  Readers select the committed ``batch``
values only (partition pruning), so rows of a run that stopped before its
commit are never read, and a restart retries the batch under a new attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources import sinks


class BatchLog:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")

    def committed(self) -> list[str]:
        """Committed batch ids, oldest first."""
        names = sinks.list_dirs(self.spark, f"{self.root}/_commits")
        return sorted(n for n in names if n.split("-", 1)[0].isdigit())

    def _next_id(self) -> str:
        done = self.committed()
        seq = int(done[-1].split("-", 1)[0]) + 1 if done else 0
        return f"{seq:08d}-{uuid.uuid4().hex[:12]}"

    def read(self, table: str, schema: str | None = None) -> DataFrame | None:
        """Rows of ``table`` from every committed batch, with column
        ``batch``.  Before any batch wrote a row, the result is an empty
        frame of ``schema`` when one is given, else None."""
        done = self.committed()
        path = f"{self.root}/{table}"
        files = done and sinks.path_exists(self.spark, path) and sinks.has_data_files(self.spark, path)
        if not files:
            return None if schema is None else self.spark.createDataFrame([], f"{schema}, batch string")
        return self.spark.read.parquet(path).where(F.col("batch").isin(done))

    def commit(self, tables: dict[str, tuple[DataFrame, list[str]]]) -> str:
        """Write each ``name -> (frame, partition columns)`` and commit them
        together as the next batch.  Returns the batch id."""
        batch = self._next_id()
        for name, (frame, partition_by) in tables.items():
            w = frame.write.mode("errorifexists")
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.parquet(f"{self.root}/{name}/batch={batch}")
        sinks.make_dirs(self.spark, f"{self.root}/_commits/{batch}")
        return batch
