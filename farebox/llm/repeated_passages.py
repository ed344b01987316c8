"""Remove passages that an earlier document of the corpus has already.

A word goes when it lies in a window of ``length`` words that also starts in a
document with a smaller id.  Full-text indexes find these windows, and anchors
see to it that each text only meets the indexes that can hold it:

1. Of all runs of ``ANCHOR`` words in a window, the one with the smallest hash is
   its anchor.  Equal windows have equal anchors at the same place.  Windows of a
   document that share an anchor form a segment.
2. Anchors of one document only are done.  Copies of a segment become one text
   with the smallest of their ids.
3. The texts are dealt to shards by anchor.  Each shard indexes its texts, reads
   them backward against the index, and reports for every window the earliest
   document that has it.  A copy loses the windows that an earlier one has.

An anchor with more texts than a shard holds is split: there the whole window is
the anchor, so that each has one text.  Windows are judged on the input, not on
what is left."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm import words as W
from farebox.llm.graph import IdFilter
from farebox.llm.repeats import covered
from farebox.llm.word_index import WordIndex

ANCHOR = 20
SHARD_BYTES = 1_500_000
_RUN = "anchor long, segment long, start int, end int, earliest long"


def window_segments(text: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """First and last window of each segment of a text, counted in words, with
    the hashes of its anchor and of all its words."""
    hashes = W.word_hashes(text)
    windows = len(hashes) - length + 1
    if windows < 1:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    sums = W.running_hashes(hashes)
    at = np.arange(len(hashes) - anchor + 1)
    runs = W.span_hashes(sums, at, at + anchor)
    first, last, place = W.anchored(runs, length - anchor + 1)
    return first, last, runs[place], W.span_hashes(sums, first, last + length)


def _segment_rows(docs: DataFrame, length: int) -> DataFrame:
    """``(id, first, anchor, segment)`` with a row for each text and an entry for
    each segment."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [window_segments(text, length, min(ANCHOR, length)) for text in W.byte_arrays(batch.column(1))]
            if found:
                first, _, anchor, segment = (np.concatenate(x) for x in zip(*found, strict=True))
                ends = pa.array(np.cumsum([0] + [len(x[0]) for x in found]), pa.int32())
                parts = (pa.ListArray.from_arrays(ends, pa.array(x)) for x in (first.astype(np.int32), anchor.view(np.int64), segment.view(np.int64)))
                yield pa.record_batch([batch.column(0), *parts], ["id", "first", "anchor", "segment"])

    # A window has a byte for each word and each gap at least.
    return docs.where(F.octet_length("text") >= 2 * length - 1).mapInArrow(rows, "id long, first array<int>, anchor array<long>, segment array<long>")


def _places(segments: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(id, first, anchor, segment)``: a row for each place of a wanted segment,
    and for few others."""
    keep = IdFilter(wanted.select("segment"), hashes=True)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = pa.array(np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()))
            flat = [owner, *(batch.column(i).flatten() for i in (1, 2, 3))]
            passes = pa.array(keep.passes_hashes(flat[3].to_numpy().view(np.uint64)))
            yield pa.record_batch(flat, ["id", "first", "anchor", "segment"]).filter(passes)

    return segments.mapInArrow(rows, "id long, first int, anchor long, segment long")


def _cut_texts(docs: DataFrame, wanted: DataFrame, length: int, windows: bool = False) -> DataFrame:
    """The bytes of the wanted segments, or the hashes of their windows."""
    kind = "windows array<long>" if windows else "bytes binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(W.byte_arrays(batch.column(1))):
                parts = batch.column(2)[i].values
                first, last, _, segment = window_segments(text, length, min(ANCHOR, length))
                order = np.argsort(segment)
                at = order[np.searchsorted(segment, parts.field("segment").to_numpy().view(np.uint64), sorter=order)]
                first, last = first[at], last[at]
                if windows:
                    sums = W.running_hashes(W.word_hashes(text))
                    places = (np.arange(a, b + 1) for a, b in zip(first.tolist(), last.tolist(), strict=True))
                    cuts = pa.array([W.span_hashes(sums, p, p + length).view(np.int64) for p in places], pa.list_(pa.int64()))
                else:
                    starts, ends = W.word_spans(text)
                    cuts = pa.array([text[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[last + length - 1].tolist(), strict=True)], pa.binary())
                columns = [parts.field("anchor"), parts.field("segment"), parts.field("id"), parts.field("alone"), pa.array(last - first + length), cuts]
                yield pa.record_batch(columns, ["anchor", "segment", "id", "alone", "words", kind.split()[0]])

    parts = wanted.groupBy("id").agg(F.collect_list(F.struct("anchor", "segment", "id", "alone")).alias("parts"))
    texts = docs.where(IdFilter(wanted.select("id")).may_hold("id"))
    return texts.join(parts, "id").select("id", "text", "parts").mapInArrow(cut, f"anchor long, segment long, id long, alone boolean, words long, {kind}")


def earliest_owners(texts: list[bytes], sizes: np.ndarray, owners: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The smallest owner of every window of ``length`` words in the texts, as
    runs ``(text, first window, last window, owner)``.  ``sizes`` are the
    numbers of words."""
    _, numbers = np.unique(W.word_hashes(np.frombuffer(b" ".join(texts), dtype=np.uint8)), return_inverse=True)
    whose = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(numbers)) + whose
    text = np.zeros(len(numbers) + len(sizes), dtype=np.int64)
    text[place] = numbers + 1
    ends = np.cumsum(sizes + 1) - 1
    index = WordIndex(text, length)
    run = index.matches(text, ends, sizes)
    least = np.minimum.reduceat(np.repeat(owners, sizes + 1)[index.order], index.starts)
    at = np.flatnonzero(run >= 0)
    part = np.searchsorted(ends, at)
    window, owner = at - (ends - sizes)[part], least[run[at]]
    new = np.append(True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1]))
    starts = np.flatnonzero(new)
    return part[starts], window[starts], window[np.append(starts[1:], len(at)) - 1], owner[starts]


def _search_shards(cuts: DataFrame, length: int) -> DataFrame:
    """Index and search every few megabytes of whole anchor groups."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            anchor, segment, owners, alone, sizes = (table.column(i).to_numpy() for i in range(5))
            part, start, end, earliest = earliest_owners(table.column(5).to_pylist(), sizes, owners, length)
            told = ~alone[part] | (earliest < owners[part])
            columns = (anchor[part], segment[part], start.astype(np.int32), end.astype(np.int32), earliest)
            return pa.record_batch([pa.array(c[told]) for c in columns], ["anchor", "segment", "start", "end", "earliest"])

        held: list[pa.RecordBatch] = []
        size, last = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(anchors)) + 1).tolist(), len(anchors)]
            sizes = np.append(0, np.cumsum(batch.column(6).to_numpy()))
            begin = 0
            for s, e in zip(cuts[:-1], cuts[1:], strict=True):
                if size + sizes[s] - sizes[begin] >= SHARD_BYTES and anchors[s] != (anchors[s - 1] if s else last):
                    yield solved([*held, batch.slice(begin, s - begin)])
                    held, size, begin = [], 0, s
            held.append(batch.slice(begin))
            size, last = size + sizes[-1] - sizes[begin], anchors[-1]
        if held:
            yield solved(held)

    cuts = cuts.select("anchor", "segment", "id", "alone", "words", "bytes", F.octet_length("bytes").cast("long").alias("size"))
    return cuts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(rows, _RUN)


def _search_windows(cuts: DataFrame) -> DataFrame:
    """The earliest document of each window, for anchors that are split."""
    windows = cuts.select("anchor", "segment", "id", F.posexplode("windows").alias("start", "window"))
    first = windows.groupBy("window").agg(F.min("id").alias("earliest"))
    return windows.join(first, "window").select("anchor", "segment", "start", F.col("start").alias("end"), "earliest")


def earlier_windows(docs: DataFrame, length: int = 50, texts_per_anchor: int = 2000) -> DataFrame:
    """``(id, start, end)``: ranges of words, which may overlap, that documents
    ``(id, text)`` share with earlier ones.  An anchor with more than
    ``texts_per_anchor`` different texts is split."""
    segments = _segment_rows(docs, length).checkpoint(eager=True)
    rows = segments.select("id", F.inline(F.arrays_zip("anchor", "segment")))
    # Copies are merged before anchors are compared, so a passage with very many copies is one row.
    kinds = rows.groupBy("anchor", "segment").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("id"), F.max("id").alias("latest"))
    same = Window.partitionBy("anchor")
    kinds = kinds.withColumns({"texts": F.count(F.lit(1)).over(same), "a": F.min("id").over(same), "b": F.max("latest").over(same)}).where("a < b")
    wanted = kinds.select("id", "anchor", "segment", (F.col("copies") == 1).alias("alone"), (F.col("texts") > texts_per_anchor).alias("split")).checkpoint(eager=True)

    runs = _search_shards(_cut_texts(docs, wanted.where("not split"), length), length)
    split = wanted.where("split")
    if not split.isEmpty():
        runs = runs.union(_search_windows(_cut_texts(docs, split, length, windows=True)))
    return _places(segments, wanted).join(runs, ["anchor", "segment"]).where("earliest < id").select("id", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end") + length).alias("end"))


def remove_passages(docs: DataFrame, length: int = 50, texts_per_anchor: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by one space.

    Words are runs of characters other than white space of ASCII, compared as
    they are.  A null text has none.  Of equal documents the one with the
    smallest id stays whole.  Repeats within one document stay.  Ids must be
    unique integers.  Other columns are ignored."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = earlier_windows(docs, length, texts_per_anchor).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")).checkpoint(eager=True)
    touched = IdFilter(ranges.select("id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            counts, removed, kept = [], [], []
            for text, ranges in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = text.split()
                runs = covered([(r["start"], r["end"]) for r in ranges or ()])
                edges = [0, *(x for r in runs for x in r), len(words)]
                left = [w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]]
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(~touched.passes(batch.column(3).to_numpy())))
            yield from cut(iter([batch.select([0, 1, 2])]))

    # Only documents that may have ranges are shuffled; the others are judged where they are.
    schema = "id long, n_words long, n_removed long, kept string"
    clean = docs.select("id", "text", F.lit(None).cast("array<struct<start: int, end: int>>").alias("ranges"), touched.column("id").alias("slot"))
    rows = docs.where(touched.may_hold("id")).join(ranges, "id", "left").select("id", "text", "ranges")
    return rows.mapInArrow(cut, schema).union(clean.mapInArrow(untouched, schema)).withColumnRenamed("id", id_col)


def drop_earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each of ``documents`` without its passages of 50 words that
    a document with a smaller id has too, with a digest of it."""
    out = remove_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.col("kept").alias("text"))
