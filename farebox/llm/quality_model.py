"""Quality by perplexity under an n-gram model of trusted text.

The model predicts the letters of a word, its end included, from up to four
letters before.  It uses interpolated modified Kneser-Ney smoothing: counts of
all trusted text for the longest n-grams, and numbers of different
continuations for the shorter ones.  Counts, context totals and shorter n-grams
are joined on the cluster, sharded by n-gram.

A document is judged against others of its language: it is rejected when its
perplexity lies far above the quantiles of trusted documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import words as W
from farebox.llm.graph import IdFilter
from farebox.llm.word_scores import WordScores, by_length, hash_points

ORDER = 5
START, END = "\x02", "\x03"


def _gram_counts(texts: DataFrame) -> DataFrame:
    """``(gram, n)`` for all letters of the words and their ends.  Each
    different word of a batch is taken apart once."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[bytes] = Counter()
            for text in W.byte_arrays(batch.column(0)):
                if text is not None:
                    words.update(text.tobytes().split())
            grams: Counter[str] = Counter()
            for word, n in words.items():
                padded = START * (ORDER - 1) + word.decode("utf-8", "replace") + END
                for i in range(len(padded) - ORDER + 1):
                    grams[padded[i : i + ORDER]] += n
            yield pa.record_batch([pa.array(list(grams), pa.string()), pa.array(list(grams.values()), pa.int64())], ["gram", "n"])

    return texts.select("text").mapInArrow(rows, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _smoothed(counts: DataFrame, shorter: DataFrame | None, letters: int) -> tuple[DataFrame, DataFrame]:
    """Probabilities ``(gram, p)`` of one order and the weights ``(context,
    rest)`` that its contexts leave to the order below."""
    n1, n2, n3, n4 = counts.agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).first()
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    # Small corpora lack some of these counts; the usual values stand in.
    d1, d2, d3 = (min(max(d, 0.1), k - 0.1) for k, d in ((1, 1 - 2 * y * n2 / n1 if n1 else 0.5), (2, 2 - 3 * y * n3 / n2 if n2 else 1.0), (3, 3 - 4 * y * n4 / n3 if n3 else 1.5)))
    discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
    rows = counts.select("gram", "n", discount.alias("d"), F.expr("left(gram, length(gram) - 1)").alias("context"), F.expr("substring(gram, 2)").alias("tail"))
    contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("d") / F.sum("n")).alias("rest"))
    rows = rows.join(contexts, "context")
    if shorter is None:
        below = F.lit(1 / letters)
    else:
        rows, below = rows.join(shorter.select(F.col("gram").alias("tail"), F.col("p").alias("below")), "tail"), F.col("below")
    return rows.select("gram", ((F.col("n") - F.col("d")) / F.col("total") + F.col("rest") * below).alias("p")), contexts.select("context", "rest")


def train(texts: DataFrame) -> DataFrame:
    """The model learned from the ``text`` column: ``(entry, is_context,
    value)``, with the log probability of each n-gram seen and the log weight
    of each context."""
    counts = {ORDER: _gram_counts(texts).checkpoint(eager=True)}
    for order in range(ORDER - 1, 0, -1):
        counts[order] = counts[order + 1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    letters = counts[1].count() + 1
    tables, shorter = [], None
    for order in range(1, ORDER + 1):
        shorter, contexts = _smoothed(counts[order], shorter, letters)
        shorter = shorter.checkpoint(eager=True)
        tables += [shorter.select(F.col("gram").alias("entry"), F.lit(False).alias("is_context"), F.log("p").cast("float").alias("value")), contexts.select("context", F.lit(True), F.log("rest").cast("float"))]
    return reduce(DataFrame.union, tables).checkpoint(eager=True)


class NgramTable:
    """A part of the model in memory: n-grams whose last context letter has
    the given remainder, so that a letter needs one part only."""

    def __init__(self, entries: pa.Table, parts: int, part: int):
        self.parts, self.part = parts, part
        names, is_context, values = (entries.column(i).to_numpy() for i in range(3))
        lengths = np.fromiter(map(len, names), dtype=np.int64, count=len(names))
        self.tables = {}
        for context in (False, True):
            for n in range(ORDER + 1):
                rows = np.flatnonzero((is_context == context) & (lengths == n))
                if n and len(rows):
                    keys = hash_points(np.frombuffer("".join(names[rows]).encode("utf-32-le"), dtype=np.uint32).reshape(-1, n))
                    order = np.argsort(keys)
                    self.tables[context, n] = keys[order], values[rows[order]]
                elif len(rows):
                    self.rest = float(values[rows[0]])  # the empty context
        self.unseen = self.rest + float(np.log(1 / (len(self.tables[False, 1][0]) + 1)))

    def _find(self, context: bool, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which rows are in the table, and their values."""
        if (context, points.shape[1]) not in self.tables:
            return np.zeros(len(points), dtype=bool), np.zeros(len(points), dtype=np.float32)
        keys, values = self.tables[context, points.shape[1]]
        wanted = hash_points(points)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return keys[at] == wanted, values[at]

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """For each word the log probability of its letters and end, and their
        number, as far as this part knows them."""
        out = np.zeros((len(words), 2))
        for rows, points in by_length(words):
            n = len(rows)
            padded = np.hstack([np.full((n, ORDER - 1), ord(START), np.uint32), points, np.full((n, 1), ord(END), np.uint32)])
            for i in range(points.shape[1] + 1):
                left = np.flatnonzero(padded[:, i + ORDER - 2] % self.parts == self.part)
                out[rows[left], 1] += 1
                for start in range(i, i + ORDER):
                    gram = padded[left, start : i + ORDER]
                    known, value = self._find(False, gram)
                    out[rows[left[known]], 0] += value[known]
                    left, gram = left[~known], gram[~known]
                    if not len(left):
                        break
                    if start < i + ORDER - 1:
                        known, value = self._find(True, gram[:, :-1])
                        out[rows[left[known]], 0] += value[known]
                out[rows[left], 0] += self.unseen
        return out


def perplexities(docs: DataFrame, model: DataFrame, part_rows: int = 4_000_000) -> DataFrame:
    """``(id, perplexity)`` by letter for documents ``(id, text)``; null for a
    text without words.

    Tasks hold one part of the model at a time, of about ``part_rows`` entries.
    Each part adds the letters that it knows, and the sums are joined by
    document."""
    parts = max(1, -(-model.count() // part_rows))
    last = F.when(F.col("is_context"), F.expr("right(entry, 1)")).otherwise(F.expr("left(right(entry, 2), 1)"))
    everywhere = F.length("entry") <= F.when(F.col("is_context"), 0).otherwise(1)
    sums = []
    for part in range(parts):
        entries = model.where(everywhere | (F.ascii(last) % parts == part)).toArrow()
        if not entries.num_rows:
            return docs.select("id", F.lit(None).cast("double").alias("perplexity"))
        shared = docs.sparkSession.sparkContext.broadcast(NgramTable(entries, parts, part))

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            scores = WordScores(shared.value.log_probabilities, 2)
            for batch in batches:
                found = scores.sums(batch.column(1))
                yield pa.record_batch([batch.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])], ["id", "log_p", "letters"])

        sums.append(docs.select("id", "text").mapInArrow(rows, f"id {docs.schema['id'].dataType.simpleString()}, log_p double, letters double"))
    total = reduce(DataFrame.union, sums).groupBy("id").agg(F.sum("log_p").alias("log_p"), F.sum("letters").alias("letters"))
    return total.select("id", F.when(F.col("letters") > 0, F.exp(-F.col("log_p") / F.col("letters"))).alias("perplexity"))


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids.  A filter leaves out most others before the
    texts are shuffled."""
    keep = IdFilter(ids.select(F.col("id").cast(docs.schema["id"].dataType)))
    return docs.select("id", "text").where(keep.may_hold("id")).join(ids, "id", "left_semi")


def judge_quality(docs: DataFrame, trusted: DataFrame, fence: float = 10.0, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: its id, ``perplexity``, ``threshold`` and
    ``kept``.

    ``trusted`` has the ids of the documents to learn from in its first column.
    The threshold of a language is its 95 % quantile of trusted perplexities
    plus ``fence`` times the distance from the median to that quantile.  A
    language without trusted documents, or null, takes the threshold of all.
    Texts without words, null ones too, are rejected; without any trusted text
    all others are kept.  Other columns are ignored."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    trusted = trusted.select(F.col(trusted.columns[0]).alias("id")).distinct()
    scored = perplexities(docs, train(_with_ids(docs, trusted)))
    rows = docs.select("id", "lang").join(scored.checkpoint(eager=True), "id")
    good = rows.join(trusted, "id", "left_semi").where("perplexity is not null")
    middle, high = (F.percentile_approx("perplexity", q, 10_000) for q in (0.5, 0.95))
    limit = (high + fence * (high - middle)).alias("limit")
    limits = good.where("lang is not null").groupBy("lang").agg(limit)
    overall = good.agg(limit.alias("overall"))
    # One row per language, and one of all.
    judged = rows.join(F.broadcast(limits), "lang", "left").join(F.broadcast(overall), how="cross").withColumn("threshold", F.coalesce("limit", "overall"))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return judged.select(F.col("id").alias(id_col), "perplexity", "threshold", kept.alias("kept"))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict for each of ``documents``."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), trusted_ids(spark, data_dir))
