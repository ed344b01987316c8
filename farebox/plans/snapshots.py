"""A stored table whose readers always see one whole state.

Rows lie in batches, one folder each, that never change once written.  A snapshot
is a small file with the names of the batches that are live; the one with the
highest number counts.  Writing that file is the commit, so any number of batches
replace others at once, a job that stops before its commit leaves the state as it
was, and a reader goes on with the batches that it has opened."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources import sinks


class SnapshotTable:
    """A table of the columns ``schema`` below ``root``.  One job may write at a
    time; the second of two that commit at once fails."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        numbers = sorted(int(n) for n in sinks.list_files(spark, f"{self.root}/_snapshots") if n.isdigit())
        self._number = numbers[-1] if numbers else -1
        #: Live batches by name, each with what the writer noted about it.
        self.live: dict[str, dict] = json.loads(sinks.read_text(spark, self._snapshot())) if numbers else {}

    def _snapshot(self) -> str:
        return f"{self.root}/_snapshots/{self._number:010d}"

    def read(self) -> DataFrame:
        """The rows of the live batches with their ``batch``."""
        if not self.live:
            return self.spark.createDataFrame([], f"{self.schema}, batch string")
        return self.spark.read.schema(f"{self.schema}, batch string").parquet(f"{self.root}/data").where(F.col("batch").isin(list(self.live)))

    def write(self, rows: DataFrame, name: str) -> dict[str, str]:
        """Write rows as one batch per value of column ``name``, in one job, and
        return the batches by value.  They aren't live yet."""
        attempt = uuid.uuid4().hex[:12]
        named = rows.withColumn("batch", F.concat_ws("-", F.col(name).cast("string"), F.lit(attempt))).drop(name)
        named.hint("rebalance", "batch").write.mode("append").partitionBy("batch").parquet(f"{self.root}/data")
        written = [n.removeprefix("batch=") for n in sinks.list_dirs(self.spark, f"{self.root}/data") if n.endswith(attempt)]
        return {n.removesuffix(f"-{attempt}"): n for n in written}

    def commit(self, live: dict[str, dict]) -> None:
        """Make exactly these batches live."""
        self._number += 1
        sinks.create_text(self.spark, self._snapshot(), json.dumps(live))
        self.live = live
