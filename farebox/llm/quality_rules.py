"""Text quality rules as a cascade that stops at the first rejection.

Rules differ in cost and in how much they reject.  Both are measured on a
sample, and the rules then run in the order of rejections per second, each on
the documents that all earlier rules kept.  A document is kept when no rule
rejects it, so the order changes the time but not the result."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import words as W

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_UPPER = np.zeros(256, dtype=bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_LETTER = _UPPER | _UPPER[np.arange(256) ^ 32] | (np.arange(256) >= 0x80)


class Text:
    """A text with the measures that rules look at, each computed when first
    used.  A null text is empty."""

    def __init__(self, data: np.ndarray | None):
        self.data = data if data is not None else np.zeros(0, dtype=np.uint8)

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        return W.word_spans(self.data)

    @cached_property
    def sums(self) -> np.ndarray:
        return W.prefix_hashes(self.data)

    @cached_property
    def words(self) -> np.ndarray:
        return W.span_hashes(self.sums, *self.spans)

    @cached_property
    def n_words(self) -> int:
        return len(self.spans[0])

    @cached_property
    def word_chars(self) -> int:
        return int(np.count_nonzero(_STARTS_CHARACTER[self.data] & ~W.SPACE[self.data]))

    @cached_property
    def n_symbols(self) -> int:
        return int(np.count_nonzero(_SYMBOL[self.data]))

    @cached_property
    def lines(self) -> np.ndarray:
        """Hashes of the lines that have a word."""
        breaks = np.flatnonzero(self.data == 10)
        starts, ends = np.append(0, breaks + 1), np.append(breaks, len(self.data))
        full = np.searchsorted(self.spans[0], starts) < np.searchsorted(self.spans[0], ends)
        return W.span_hashes(self.sums, starts[full], ends[full])

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(W.distinct(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in 3-word windows that occur more than once."""
        if self.n_words < 4:
            return 0
        windows = W.window_hashes(self.words, 3)
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        if not same.any():
            return 0
        hit = np.zeros(self.n_words, dtype=bool)
        found = np.concatenate([order[1:][same], order[:-1][same]])
        for k in range(3):
            hit[found + k] = True
        return int(np.count_nonzero(hit))


def base_failed(text: Text) -> bool:
    """Too short, or mostly repetition."""
    return text.n_words < 50 or 100 * text.n_repeat_words > 50 * text.n_words


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


def _many_symbols(text: Text) -> bool:
    return 10 * text.n_symbols > 3 * text.n_words


def _many_repeated_lines(text: Text) -> bool:
    return 10 * text.n_dup_lines > 5 * len(text.lines)


def _odd_word_length(text: Text) -> bool:
    return not 2 * text.n_words <= text.word_chars <= 20 * text.n_words


def _mostly_capitals(text: Text) -> bool:
    return 2 * np.count_nonzero(_UPPER[text.data]) > np.count_nonzero(_LETTER[text.data])


def _few_letters(text: Text) -> bool:
    """Less than half of the words have a letter."""
    letters = np.concatenate([[0], np.cumsum(_LETTER[text.data])])
    starts, ends = text.spans
    return 2 * np.count_nonzero(letters[ends] > letters[starts]) < text.n_words


def _one_word_dominates(text: Text) -> bool:
    """A single word makes up three tenths of a text."""
    if not text.n_words:
        return False
    ordered = np.sort(text.words)
    edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
    return 10 * int(np.diff(edges).max()) > 3 * text.n_words


RULES = (
    Rule("many_symbols", _many_symbols),
    Rule("many_repeated_lines", _many_repeated_lines),
    Rule("odd_word_length", _odd_word_length),
    Rule("mostly_capitals", _mostly_capitals),
    Rule("few_letters", _few_letters),
    Rule("one_word_dominates", _one_word_dominates),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = 1000) -> list[Rule]:
    """The rules by rejections per second on ``sample`` documents ``(id,
    text)``, the best first."""
    chosen = docs.select("id").orderBy(F.xxhash64("id"), "id").limit(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in W.byte_arrays(batch.column(0)):
                seconds, rejected = [], []
                for rule in rules:
                    text = Text(data)  # anew, so that each rule pays for what it measures
                    began = time.perf_counter()
                    rejected.append(bool(rule.rejects(text)))
                    seconds.append(time.perf_counter() - began)
                yield pa.record_batch([pa.array([r.name for r in rules]), pa.array(seconds), pa.array(rejected)], ["rule", "seconds", "rejected"])

    # The sample's ids are few by definition, so they can go to every task.
    rows = docs.join(F.broadcast(chosen), "id", "left_semi").select("text").mapInArrow(measure, "rule string, seconds double, rejected boolean")
    rate = {r["rule"]: r["rate"] for r in rows.groupBy("rule").agg((F.count_if("rejected") / (F.sum("seconds") + 1e-9)).alias("rate")).collect()}
    return sorted(rules, key=lambda r: (-rate.get(r.name, 0.0), r.name))


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = 1000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines equal to
    an earlier one), ``n_repeat_words`` (words in repeated 3-word windows),
    ``base_failed`` (under 50 words, or over half of them repeated), ``kept``
    and ``rejected_by``, the rule that ended the cascade, if any.

    ``rejected_by`` may differ between runs when several rules reject a
    document; ``kept`` doesn't.  A null text has no words and fails the base
    rule.  Other columns are ignored."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = order_rules(docs, rules, sample)
    kind = docs.schema["id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data in W.byte_arrays(batch.column(1)):
                text = Text(data)
                failed = base_failed(text)
                by = "base" if failed else next((r.name for r in ordered if r.rejects(text)), None)
                out.append((text.n_words, text.word_chars, text.n_symbols, text.n_dup_lines, text.n_repeat_words, failed, by is None, by))
            types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
            columns = list(zip(*out, strict=True)) or [()] * len(types)
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["id", *_COLUMNS])

    schema = f"id {kind}, " + ", ".join(f"{c} {'string' if c == 'rejected_by' else 'boolean' if c in ('base_failed', 'kept') else 'long'}" for c in _COLUMNS)
    return docs.mapInArrow(rows, schema).withColumnRenamed("id", id_col)


_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for each of ``documents``."""
    return apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
