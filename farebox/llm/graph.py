"""Connected groups of a distributed edge list, and fixed-size id filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def connected_groups(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)`` of 64-bit ids,
    where ``root`` is the smallest id reachable from the node.

    Each pass hooks the neighbours of a node to the smallest of them, first
    the larger neighbours, then the smaller ones, until every group is a star
    around its root.  All steps are joins and sums over the edges, and each
    pass is checkpointed, so a lost executor costs at most one pass."""
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint(eager=True)
    before = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        now = small.distinct().checkpoint(eager=True)
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(now.select("v", "v").distinct())


def pairs_apart(buckets: DataFrame, features: DataFrame, roots: DataFrame, kind: str, close: Callable[[np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Candidate pairs ``(a, b)`` from buckets whose members aren't all
    connected yet.

    ``buckets`` is ``(bucket, id)``, ``features`` is ``(id, feature)`` with
    packed numbers of the numpy type ``kind``, and ``roots`` is the result of
    ``connected_groups`` so far.  ``close`` gets the features of one bucket, a
    row each, with the roots, and yields index pairs of different groups."""
    grouped = buckets.join(roots, F.col("id") == F.col("node"), "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
    open_ = grouped.groupBy("bucket").agg(F.min("root").alias("r0"), F.max("root").alias("r1")).where("r0 <> r1").select("bucket")
    rows = grouped.join(open_, "bucket").join(features.toDF("id", "feature"), "id").select("bucket", "id", "root", "feature")

    def of(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, roots = table.column("id").to_numpy(), table.column("root").to_numpy()
        values = np.frombuffer(b"".join(table.column("feature").to_pylist()), dtype=kind).reshape(len(ids), -1)
        cuts = np.flatnonzero(np.diff(table.column("bucket").to_numpy())) + 1
        for s, e in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            for x, y in close(values[s:e], roots[s:e]):
                a, b = ids[s:e][x], ids[s:e][y]
                yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            at = batch.column(0).to_numpy()
            last = int(np.searchsorted(at, at[-1]))  # the last bucket may go on in the next batch
            if last or held and held[-1].column(0)[-1].as_py() != at[0]:
                yield from of(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield from of(pa.Table.from_batches(held))

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(pairs, "a long, b long").distinct()


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id isn't among ``ids``, a table of one column that
    both have.  Only rows that may go are shuffled; the others stay where they are."""
    name = ids.columns[0]
    ids = ids.distinct().checkpoint(eager=True)
    suspect = IdFilter(ids).may_hold(name)
    return docs.where(~suspect).union(docs.where(suspect).join(ids, name, "left_anti").select(docs.columns))


class IdFilter:
    """A bitmap that lets through every id it was built from and few others.  It
    has eight slots or more for each id, up to 32 MB in all; with more than 33
    million ids it only filters less."""

    def __init__(self, ids: DataFrame, hashes: bool = False):
        """``ids`` has one 64-bit column and is read twice.  With ``hashes`` its values
        are hashes already, and ``passes_hashes`` tests such values."""
        bits = min(max(22, (8 * ids.count()).bit_length()), 28)
        name = F.col(ids.columns[0])
        slot = F.shiftrightunsigned(name if hashes else F.xxhash64(name), 64 - bits)
        words = (
            ids.select(F.shiftright(slot, 6).alias("w"), (slot % 64).cast("int").alias("b"))
            .groupBy("w")
            .agg(F.expr("bit_or(shiftleft(1L, b))").alias("bits"))
        )
        self._bits = bits
        table = np.zeros(1 << (bits - 6), dtype="<i8")
        found = words.toArrow()
        table[found.column("w").to_numpy()] = found.column("bits").to_numpy()
        self._shared = ids.sparkSession.sparkContext.broadcast(table.view(np.uint8))

    def column(self, name: str):
        """The slot of each id, to be passed to ``passes``."""
        return F.shiftrightunsigned(F.xxhash64(F.col(name)), 64 - self._bits)

    def may_hold(self, name: str) -> Column:
        """Whether the ids of a column pass.  Only their slots go to Python, no other column."""

        @F.arrow_udf("boolean")
        def found(slots: pa.Array) -> pa.Array:
            return pa.array(self.passes(slots.to_numpy()))

        return found(self.column(name))

    def passes(self, slots: np.ndarray) -> np.ndarray:
        return (self._shared.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)

    def passes_hashes(self, hashes: np.ndarray) -> np.ndarray:
        return self.passes(hashes >> np.uint64(64 - self._bits))
