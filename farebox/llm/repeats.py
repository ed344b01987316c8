"""Remove long strings that occur more than once in a corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts
anywhere else, in the same document or in another.  Suffix arrays find these
strings, and anchors bring the ones that can be equal together:

1. Of all ``GRAM``-byte grams in a string, the one with the smallest hash is its
   anchor.  Equal strings have equal anchors at the same offset.  All strings
   of a document that share an anchor form a segment of at most twice their
   length, so a document gives about one segment per half ``length``.
2. Segments whose anchor occurs once are done.  Segments that equal another
   one as a whole are repeated throughout, and one copy stands for all.
3. Texts of the remaining segments are sharded by anchor.  Each shard gets a
   suffix array by induced sorting, and permuted common prefixes show which
   positions start a repeated string.

An anchor with more texts than a shard holds is split: there each string is
compared on its own, by its hash, so that no task needs all of them.

Strings are judged on the input, not on what is left."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import words as W
from farebox.llm.graph import IdFilter
from farebox.llm.suffix_array import common_prefixes, suffix_array

GRAM = 24
#: A suffix array takes about 75 times the memory of its text while it is built.
SHARD_BYTES = 1_000_000
_SEGMENT = "id long, first int, last int, anchor long, segment long"


def segments(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last start of the strings of each segment, anchor hash and
    segment hash."""
    starts = len(text) - length + 1
    if starts < 1:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    sums = W.prefix_hashes(text)
    at = np.arange(len(text) - GRAM + 1)
    grams = W.span_hashes(sums, at, at + GRAM)
    first, last, anchor = W.anchored(grams, length - GRAM + 1)
    # The offset of the anchor is part of the segment's identity, as equal bytes put it at the same place.
    return first, last, grams[anchor], W.span_hashes(sums, first, last + length)


def _segment_rows(docs: DataFrame, length: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            found = [segments(text, length) for text in W.byte_arrays(batch.column(1))]
            if found:
                first, last, anchor, segment = (np.concatenate(x) for x in zip(*found, strict=True))
                owner = np.repeat(ids, [len(x[0]) for x in found])
                yield pa.record_batch([pa.array(owner), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(segment.view(np.int64))], ["id", "first", "last", "anchor", "segment"])

    return docs.where(F.octet_length("text") >= length).mapInArrow(rows, _SEGMENT)


def _with_parts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(id, text, parts)``: documents with their wanted segments."""
    parts = wanted.groupBy("id").agg(F.collect_list(F.struct("id", "first", "last", "anchor", "alone")).alias("parts"))
    return docs.where(IdFilter(wanted.select("id")).may_hold("id")).join(parts, "id").select("id", "text", "parts")


def _cut_texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted segments."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(W.byte_arrays(batch.column(1))):
                parts = batch.column(2)[i].values
                ids, first, last, anchor, alone = (parts.field(k) for k in range(5))
                cuts = [text[a : b + length].tobytes() for a, b in zip(first.to_pylist(), last.to_pylist(), strict=True)]
                yield pa.record_batch([anchor, ids, first, alone, pa.array(cuts, pa.binary())], ["anchor", "id", "first", "alone", "bytes"])

    return _with_parts(docs, wanted).mapInArrow(cut, "anchor long, id long, first int, alone boolean, bytes binary")


def _repeats_by_hash(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Ranges ``[start, end)`` of the repeated strings in the wanted segments, from
    a row for each string."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(W.byte_arrays(batch.column(1))):
                parts = batch.column(2)[i].values
                ids, first, last, _, alone = (parts.field(k).to_numpy(zero_copy_only=False) for k in range(5))
                size = last.astype(np.int64) - first + 1
                start = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
                strings = W.span_hashes(W.prefix_hashes(text), start, start + length)
                yield pa.record_batch([pa.array(np.repeat(ids, size)), pa.array(start.astype(np.int32)), pa.array(np.repeat(alone, size)), pa.array(strings.view(np.int64))], ["id", "start", "alone", "string"])

    strings = _with_parts(docs, wanted).mapInArrow(rows, "id long, start int, alone boolean, string long").checkpoint(eager=True)
    repeated = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return strings.where("alone").join(repeated, "string", "left_semi").select("id", "start", (F.col("start") + length).alias("end"))


def repeated_starts(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, the positions where a string of ``length`` bytes starts
    that also starts elsewhere in the parts."""
    text = np.frombuffer(b"\x01".join(parts) + b"\x01\x00", dtype=np.uint8)
    order = suffix_array(text)
    before, common = common_prefixes(text, order, length, end=1)
    hit = np.zeros(len(text), dtype=bool)
    long = common >= length
    hit[long] = True
    hit[before[long]] = True
    starts = np.cumsum([0] + [len(p) + 1 for p in parts])
    return [np.flatnonzero(hit[a : b - 1]) for a, b in zip(starts[:-1], starts[1:], strict=True)]


def _repeats_in_shards(cuts: DataFrame, length: int) -> DataFrame:
    """Ranges ``[start, end)`` covered by repeated strings, from one suffix
    array for about every megabyte of whole anchor groups."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(held: list[tuple]) -> pa.RecordBatch:
            # Bytes 0 and 1 mark ends.  They are moved out of the way where a text has them.
            clean = [h[4] if b"\x00" not in h[4] and b"\x01" not in h[4] else h[4].translate(_SHIFT) for h in held]
            out: tuple[list, list, list] = ([], [], [])
            for (_, doc, first, alone, _), starts in zip(held, repeated_starts(clean, length), strict=True):
                if alone and len(starts):
                    gaps = np.flatnonzero(np.diff(starts) > 1)
                    for a, b in zip(starts[np.append(0, gaps + 1)], starts[np.append(gaps, len(starts) - 1)], strict=True):
                        for column, value in zip(out, (doc, first + int(a), first + int(b) + length), strict=True):
                            column.append(value)
            return pa.record_batch([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.int32())], ["id", "start", "end"])

        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= SHARD_BYTES and row[0] != held[-1][0]:
                    yield solved(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield solved(held)

    return cuts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(rows, "id long, start int, end int")


#: Bytes that never occur in UTF-8 stand for the two that mark ends.
_SHIFT = bytes([0xFE, 0xFF, *range(2, 256)])


def covered(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], b))
        else:
            out.append((a, b))
    return out


def repeated_ranges(docs: DataFrame, length: int = 400, texts_per_anchor: int = 1000) -> DataFrame:
    """``(id, start, end)``: byte ranges of repeated strings, which may
    overlap, for documents ``(id, text)``.  An anchor with more than
    ``texts_per_anchor`` different texts is split."""
    rows = _segment_rows(docs, length).checkpoint(eager=True)
    # Copies are merged before anchors are compared, so a passage with very many copies stays one row.
    kinds = rows.groupBy("anchor", "segment").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "first", "last")).alias("one")).checkpoint(eager=True)
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")

    whole = rows.join(kinds.where("copies > 1").select("anchor", "segment"), ["anchor", "segment"]).select("id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    wanted = kinds.join(mixed, "anchor").select("one.*", "anchor", (F.col("copies") == 1).alias("alone"), (F.col("kinds") > texts_per_anchor).alias("split")).checkpoint(eager=True)
    ranges = whole.union(_repeats_in_shards(_cut_texts(docs, wanted.where("not split"), length), length))
    split = wanted.where("split")
    return ranges if split.isEmpty() else ranges.union(_repeats_by_hash(docs, split, length))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", texts_per_anchor: int = 1000) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the remaining bytes.

    A null text counts as empty.  Runs may end inside a character, so ``kept``
    is binary.  Ids must be unique integers.  Other columns are ignored."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = repeated_ranges(docs, length, texts_per_anchor).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")).checkpoint(eager=True)
    touched = IdFilter(ranges.select("id")).may_hold("id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            out: list[tuple] = []
            for text, ranges in zip(W.byte_arrays(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                runs = covered([(r["start"], r["end"]) for r in ranges or ()])
                edges = [0, *(x for r in runs for x in r), len(text)]
                kept = b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((len(text), len(text) - len(kept), len(runs), kept))
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Only documents that may have ranges are shuffled and cut; the others stay where they are.
    none = F.lit(0).cast("long")
    clean = docs.where(~touched).select("id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    rows = docs.where(touched).join(ranges, "id", "left").select("id", "text", "ranges")
    return rows.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").union(clean).withColumnRenamed("id", id_col)


def drop_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each of ``documents`` without its repeated strings of
    400 bytes, as text and as a digest of the remaining bytes.  ``n_bytes`` is the
    size before.  In the text a character that was cut in two is U+FFFD."""
    out = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
