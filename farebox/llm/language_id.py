"""Language identification by unigram probabilities of vocabulary pieces.

Every language has a probability for each piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability is the sum over all
of them, which a forward pass computes.  Training finds the piece probabilities
by expectation maximisation over the same sums, and a text belongs to the
language under which its words are most probable."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.word_scores import WordScores, by_length, hash_points, hash_runs

UNKNOWN = 1e-8


def read_pieces(path: str) -> list[str]:
    """The pieces of letters in a rank file (base64 bytes and a number on each
    line), in lower case and without the blank before a word."""
    pieces = set()
    with open(path, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0]).decode("utf-8", "replace").strip().lower()
            if piece.isalpha():
                pieces.add(piece)
    return sorted(pieces)


def letters(word: str) -> str:
    """The letters of a word in lower case."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def side_by_side(words: list[str], letters_at_once: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Indices, code points and lengths of words with letters, in blocks of
    similar length.  Zeros fill up the shorter ones: what follows a prefix
    doesn't change its sum."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    kinds = np.where(sizes <= 32, sizes, 32 + np.ceil(4 * np.log2(np.maximum(sizes, 32) / 32)).astype(np.int64))
    for same in np.split(order, np.flatnonzero(np.diff(kinds[order])) + 1) if len(order) else ():
        rows = max(1, letters_at_once // int(sizes[same[-1]]))
        for at in range(0, len(same), rows):
            part = same[at : at + rows]
            width = int(sizes[part[-1]])
            text = "".join(words[i].ljust(width, "\0") for i in part.tolist())
            yield part, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(-1, width), sizes[part]


class PieceModel:
    """Piece probabilities ``(pieces, languages)`` and sums over segmentations."""

    def __init__(self, pieces: list[str], probabilities: np.ndarray):
        self.sizes = sorted({1, *map(len, pieces)})
        keys = np.empty(len(pieces), dtype=np.uint64)
        for part, points in by_length(pieces):
            keys[part] = hash_points(points)
        order = np.argsort(keys)
        self.keys, self.order = keys[order], order
        # The last row stands for letters that aren't in the vocabulary.
        self.values = np.vstack([probabilities[order], np.full((1, probabilities.shape[1]), UNKNOWN)])

    def _pieces(self, points: np.ndarray) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
        """For each end position: piece length, words that have a piece there
        and its row in ``values``.  All pieces of one length are looked up at
        once."""
        length = points.shape[1]
        found: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in range(length)]
        for n in self.sizes:
            if n > length:
                break
            keys = hash_runs(points, n).T
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys
            if n == 1:
                at = np.where(known, at, len(self.keys))
                known[:] = True
            start, rows = np.nonzero(known)
            at = at[start, rows]
            starts, cuts = np.unique(start, return_index=True)
            for first, a, b in zip(starts.tolist(), cuts.tolist(), np.append(cuts, len(start))[1:].tolist(), strict=True):
                found[first + n - 1].append((n, rows[a:b], at[a:b]))
        return found

    def _forward(self, points: np.ndarray, found: list) -> tuple[np.ndarray, np.ndarray]:
        """Scaled sums for every prefix, and the logarithm of the scale after
        each letter."""
        n, length = points.shape
        sums = np.zeros((length + 1, n, self.values.shape[1]))
        sums[0] = 1.0
        scale = np.zeros((length + 1, n))
        for end, here in enumerate(found, 1):
            for size, rows, at in here:
                # Sums of earlier prefixes are brought to the scale of the last one.
                shift = np.exp(scale[end - size, rows] - scale[end - 1, rows])
                sums[end, rows] += sums[end - size, rows] * self.values[at] * shift[:, None]
            top = sums[end].max(axis=1)
            sums[end] /= top[:, None]
            scale[end] = scale[end - 1] + np.log(top)
        return sums, scale

    def log_probabilities(self, words: Sequence[str]) -> np.ndarray:
        """Log probability of each word in each language, then its number of
        letters."""
        words = [letters(w) for w in words]
        out = np.zeros((len(words), self.values.shape[1] + 1))
        for part, points, sizes in side_by_side(words):
            sums, scale = self._forward(points, self._pieces(points))
            each = np.arange(len(part))
            out[part, :-1] = np.log(np.maximum(sums[sizes, each], 1e-300)) + scale[sizes, each][:, None]
            out[part, -1] = sizes
        return out

    def expected_pieces(self, words: Sequence[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece occurs in the words, in expectation over their
        segmentations, by row of ``values`` and language."""
        out = np.zeros_like(self.values)
        for part, points in by_length(list(words)):
            found = self._pieces(points)
            sums, scale = self._forward(points, found)
            length = points.shape[1]
            back = np.zeros_like(sums)
            back[length] = counts[part] / np.maximum(sums[length], 1e-300)
            for end in range(length, 0, -1):
                for size, rows, at in found[end - 1]:
                    shift = np.exp(scale[end - size, rows] - scale[end, rows])[:, None]
                    flow = back[end, rows] * self.values[at] * shift
                    back[end - size, rows] += flow
                    np.add.at(out, at, flow * sums[end - size, rows])
        return out


def train(labelled: DataFrame, pieces: list[str], documents: int = 4000, rounds: int = 3) -> tuple[list[str], PieceModel]:
    """Languages and model learned from ``(id, text, lang)``.

    The counts come from at most ``documents`` rows, chosen by a hash of the
    id.  The expected pieces of all words are summed on the cluster; only sums
    by piece reach the driver."""
    spark = labelled.sparkSession
    chosen = labelled.select("id").orderBy(F.xxhash64("id"), "id").limit(documents)
    # The chosen ids are few by definition, so they can go to every task.
    texts = labelled.join(F.broadcast(chosen), "id", "left_semi")
    words = texts.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counted = words.groupBy("lang", "word").count().checkpoint(eager=True)
    languages = sorted(r[0] for r in counted.select("lang").distinct().collect())
    model = PieceModel(pieces, np.full((len(pieces), max(1, len(languages))), 1 / len(pieces)))
    index = {lang: i for i, lang in enumerate(languages)}
    for _ in range(rounds if languages else 0):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                langs = np.array([index[x] for x in batch.column(0).to_pylist()], dtype=np.int64)
                counts = np.zeros((len(langs), len(languages)))
                counts[np.arange(len(langs)), langs] = batch.column(2).to_numpy()
                sums = shared.value.expected_pieces(batch.column(1).to_pylist(), counts)
                piece, lang = np.nonzero(sums)
                yield pa.record_batch([pa.array(piece), pa.array(lang), pa.array(sums[piece, lang])], ["piece", "lang", "n"])

        rows = counted.mapInArrow(expect, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow()
        sums = np.full((len(pieces) + 1, len(languages)), 0.01)
        sums[rows.column(0).to_numpy(), rows.column(1).to_numpy()] += rows.column(2).to_numpy()
        model.values[:-1] = (sums / sums.sum(axis=0))[:-1]
    return languages, model


def predict(docs: DataFrame, languages: list[str], model: PieceModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability when all languages are
    equally likely beforehand, to ``(id, text, ...)``.  Texts without letters
    are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c != "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(shared.value.log_probabilities, len(languages) + 1)
        for batch in batches:
            sums = scores.sums(batch.column(batch.schema.get_field_index("text")))
            logs, known = sums[:, :-1], sums[:, -1] > 0
            best = logs.argmax(axis=1)
            share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            names = pa.array([languages[b] if k else "und" for b, k in zip(best, known, strict=True)], pa.string())
            yield pa.record_batch([*(batch.column(batch.schema.get_field_index(c)) for c in rest), names, pa.array(np.where(known, share, 0.0))], [*rest, "lang_pred", "score"])

    if not languages:
        return docs.select(*rest, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.select(*rest).schema)
    return docs.mapInArrow(rows, f"{schema}, lang_pred string, score double")


def identify_languages(docs: DataFrame, held_out: Column, vocabulary: str | None = None, documents: int = 4000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: its id, ``held_out``, ``lang_pred`` and ``score``.

    The model learns from the texts and languages of rows that aren't held out
    and have both.  Repeated rows count each time and get equal results.  ``vocabulary`` is a rank file and defaults to the
    multilingual one in the folder ``TOKENIZER_DIR``.  Other columns are
    ignored, and so are the languages of the documents that are scored."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), held_out.alias("held_out"))
    labelled = rows.where("not held_out and lang is not null and text is not null")
    languages, model = train(labelled.select("id", "text", "lang"), read_pieces(path), documents)
    return predict(rows.select("id", "held_out", "text"), languages, model).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each of ``documents``; a quarter of them, by
    a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify_languages(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
