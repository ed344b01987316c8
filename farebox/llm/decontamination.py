"""Find benchmark questions in documents, also with other numbers or names.

Texts become templates: numbers, units and names turn into typed placeholders,
and other words lose case and punctuation.  Windows of template words are hash
joined.  Matches on one alignment of an item and a document form a run, and its
slots must be consistent: wherever the item repeats a value, the document has
to repeat one too.  A re-parameterised question passes this test; a text that
merely has numbers in the same places mostly doesn't."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import words as W
from farebox.llm.graph import IdFilter

#: Words for units of measure and money, in the singular and the plural.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers "
    "mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes ml l litre litres liter liters gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees volt volts watt watts joule joules newton newtons"
).split()

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_CORE = _DIGIT | _UPPER | _UPPER[np.arange(256) ^ 32] | (np.arange(256) >= 0x80)
_POINT = np.zeros(256, dtype=bool)
_POINT[list(b".,")] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".!?:\n")] = True

NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), dtype=np.uint8)
    return np.sort(W.word_hashes(data))


def template(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Template words and plain words of a text, as hashes.

    A name is a capitalised word inside a sentence; words in capitals only are
    no names.  A unit is a known unit after a number."""
    core = _CORE[text]
    digit = _DIGIT[text]
    core[1:-1] |= _POINT[text[1:-1]] & digit[:-2] & digit[2:]
    edges = np.zeros(len(text) + 2, dtype=np.int8)
    edges[1:-1] = core
    edges = np.diff(edges)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
    plain = W.span_hashes(W.prefix_hashes(W.lower(text)), starts, ends)
    digits = np.concatenate([[0], np.cumsum(core & ~digit & ~_POINT[text])])
    out = plain.copy()
    number = (digits[ends] == digits[starts]) & digit[starts]
    stops = np.concatenate([[0], np.cumsum(_STOP[text])])
    inside = np.zeros(len(starts), dtype=bool)
    inside[1:] = stops[starts[1:]] == stops[ends[:-1]]
    second = text[np.minimum(starts + 1, len(text) - 1)]
    name = _UPPER[text[starts]] & _UPPER[second ^ 32] & inside & ~number
    out[name] = NAME
    out[number] = NUMBER
    after = np.flatnonzero(number[:-1]) + 1
    if len(after):
        units = _unit_hashes()
        out[after[np.isin(plain[after], units)]] = UNIT
    return out, plain


def windows(words: np.ndarray, plain: np.ndarray, width: int, literal: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the windows of ``width`` words: of the plain
    words if ``literal``, or else those of template words with at most half
    placeholders."""
    if not 0 < width <= len(words):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    hashes = W.window_hashes(plain if literal else words, width)
    at = np.arange(len(hashes))
    if literal:
        return W.mix(~hashes), at
    slots = np.concatenate([[0], np.cumsum(words <= NAME)])
    at = at[2 * (slots[at + width] - slots[at]) <= width]
    return hashes[at], at


def _rows(owner: int, words: np.ndarray, plain: np.ndarray, width: int, literal: bool, hashes: np.ndarray, at: np.ndarray, total: int) -> pa.RecordBatch:
    values = [plain[p : p + width][words[p : p + width] <= NAME].view(np.int64) if not literal else [] for p in at]
    n = len(at)
    columns = [pa.array([owner] * n, pa.int64()), pa.array(hashes.view(np.int64)), pa.array(at.astype(np.int32)), pa.array(values, pa.list_(pa.int64()))]
    return pa.record_batch([*columns, pa.array([total] * n, pa.int32()), pa.array([width] * n, pa.int32()), pa.array([literal] * n, pa.bool_())], ["id", "hash", "at", "slots", "windows", "width", "literal"])


_ROWS = "id long, hash long, at int, slots array<long>, windows int, width int, literal boolean"


def _item_rows(items: DataFrame, size: int, least: int) -> DataFrame:
    """``(id, hash, at, slots, windows, width, literal)`` for the windows of
    each item, with the values in their slots; ``windows`` is their number.

    An item with few template windows also has them in its plain words: one of
    numbers and names only has no others, and a first word in capitals looks
    like a name when the item is quoted inside a sentence."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, text in zip(batch.column(0).to_pylist(), W.byte_arrays(batch.column(1)), strict=True):
                words, plain = template(text)
                width = min(size, len(words))
                hashes, at = windows(words, plain, width, False)
                same, place = windows(words, plain, width, True)
                if len(at):
                    same, place = same[at], at
                yield _rows(owner, words, plain, width, False, hashes, at, len(place))
                if len(at) <= least:
                    yield _rows(owner, words, plain, width, True, same, place, len(place))

    return items.mapInArrow(rows, _ROWS)


def _document_rows(docs: DataFrame, kinds: list[tuple[int, bool]], keep: IdFilter) -> DataFrame:
    """The same for documents: windows of all widths that items have, as far
    as an item may have them too."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(W.byte_arrays(batch.column(1))):
                if text is None:
                    continue
                words, plain = template(text)
                for width, literal in kinds:
                    hashes, at = windows(words, plain, width, literal)
                    good = keep.passes_hashes(hashes)
                    if good.any():
                        yield _rows(batch.column(0)[i].as_py(), words, plain, width, literal, hashes[good], at[good], 0)

    return docs.mapInArrow(rows, _ROWS)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, size: int = 8, least: int = 4, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: the document's id,
    the item's id, ``matched`` (template windows on the best alignment),
    ``item_windows`` and ``same_values`` (false when slots were refilled).

    A match needs ``least`` windows of ``size`` words on one alignment, or all
    that the item has, with consistent slots.  An item with less than ``size``
    words is one window and matches wherever a document has it.  Null texts and
    ids match nothing.  Repeated rows change nothing.  Other columns are
    ignored."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where("id is not null and text is not null").distinct()
    known = _item_rows(items, size, least).checkpoint(eager=True)
    kinds = [tuple(r) for r in known.select("width", "literal").distinct().collect()]  # two for each width at most
    found = _document_rows(docs, kinds, IdFilter(known.select("hash"), hashes=True)).select("id", "hash", "at", "slots")
    known = known.select(F.col("id").alias("item"), "hash", F.col("at").alias("item_at"), F.col("windows").alias("item_windows"), F.col("slots").alias("item_slots"))

    shift = (F.col("at") - F.col("item_at")).alias("shift")
    run = ["id", "item", "item_windows", "shift"]
    hits = found.join(known, "hash").select("id", "item", "item_windows", shift, "item_at", F.arrays_zip("item_slots", "slots").alias("pairs"))
    pairs = F.array_distinct(F.flatten(F.collect_set("pairs")))
    runs = hits.groupBy(*run).agg(F.count_distinct("item_at").alias("matched"), pairs.alias("pairs"))
    runs = runs.where((F.col("matched") >= F.least(F.lit(least), "item_windows")) & (F.size(F.array_distinct("pairs.item_slots")) == F.size("pairs")))
    same = F.forall("pairs", lambda p: p["item_slots"] == p["slots"])
    best = runs.select("id", "item", F.struct("matched", "item_windows", same.alias("same_values")).alias("best")).groupBy("id", "item").agg(F.max("best").alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in ``documents``."""
    return find_benchmark_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
