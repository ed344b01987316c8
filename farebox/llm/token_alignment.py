"""How two tokenizers cut the same texts, and which of their tokens belong together.

Both tokenizers encode a text behind one space, so the bytes of their tokens can
be laid side by side.  For a batch of documents the tokens are two tables sorted
by first byte; offsets run on from one document to the next, so an offset stands
for its document too.  ``merge_asof`` gives each token start the token of the
other side that covers it.  Both directions together are all overlaps, and where
both sides start at the same byte a new group begins.

Overlaps, or links, are stored once, packed by batch.  Each batch fetches the
corpus-wide counts of its own different pairs, so no task holds the whole table."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the byte-level vocabulary cuts a text before it merges bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED_WORDS = 200_000
_PACKED = "zstd"

DOCUMENT = "doc_id: bigint, n_a: int, n_b: int, n_groups: int, n_links: int, groups: string"


class ByteTokenizer:
    """Byte-level byte-pair encoding from a vocabulary in JSON."""

    def __init__(self, vocabulary: str):
        # Printable bytes stand for themselves, the others for characters from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        spec = json.loads(vocabulary)
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self._encoding = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of a space and the text; no part of it is special."""
        return self._encoding.encode_ordinary(" " + text)


class PieceTokenizer:
    """Pieces of a SentencePiece model, which adds the space by itself.

    No piece of such a vocabulary has a space behind another character, so each
    word with the spaces before it can be encoded alone, and common ones once."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        self._seen: dict[str, list[int]] = {" ": [self._model.piece_to_id("▁")]}

    def encode(self, text: str) -> list[int]:
        if not self._by_word:
            return self._model.encode(text)
        out: list[int] = []
        seen = self._seen
        for word in re.findall(" +[^ ]*", " " + text):
            ids = seen.get(word)
            if ids is None:
                ids = self._model.encode(word[1:])
                if len(word) < 40 and len(seen) < _CACHED_WORDS:
                    seen[word] = ids
            out += ids
        return out


def overlaps(a_starts: np.ndarray, b_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Index pairs of tokens that share a byte, in order of their first shared
    byte, and for each token of both sides whether a group begins with it.  Both
    sides cover the same bytes without gaps."""
    a = pd.DataFrame({"at": a_starts, "a": np.arange(len(a_starts)), "a_at": a_starts})
    b = pd.DataFrame({"at": b_starts, "b": np.arange(len(b_starts)), "b_at": b_starts})
    under_a = pd.merge_asof(a, b, on="at")
    under_b = pd.merge_asof(b, a, on="at")
    a_new, b_new = (under_a["b_at"] == under_a["at"]).to_numpy(), (under_b["a_at"] == under_b["at"]).to_numpy()
    links = pd.concat([under_a[["at", "a", "b"]], under_b.loc[~b_new, ["at", "a", "b"]]]).sort_values("at", kind="stable")
    return links["a"].to_numpy(), links["b"].to_numpy(), a_new, b_new


class _Aligner:
    """Aligns slices of documents; one per task."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a, self.b = ByteTokenizer(vocabulary), PieceTokenizer(model)
        self._sizes = [np.array([len(t) for t in side.tokens]) for side in (self.a, self.b)]
        names = [str(i) for i in range(max(len(self.a.tokens), len(self.b.tokens)))]
        self._names = np.array([[n + end for n in names] for end in (",", "|", ";", "")], dtype=object)

    def _encoded(self, text: str | None) -> tuple[list[int], list[int]]:
        """The tokens of both sides, or none where one of them changes the text."""
        if text:
            a, b = self.a.encode(text), self.b.encode(text)
            whole = b" " + text.encode()
            if b"".join([self.a.tokens[i] for i in a]) == whole and b"".join([self.b.tokens[i] for i in b]) == whole:
                return a, b
        return [], []

    def align(self, ids: list[int], texts: list[str | None]) -> tuple[list[dict], np.ndarray]:
        """A record per document, and the links of all of them as pair codes."""
        sides = list(zip(*map(self._encoded, texts), strict=True))
        n_a, n_b = (np.array([len(t) for t in side]) for side in sides)
        a, b = (np.fromiter((i for t in side for i in t), dtype=np.int64) for side in sides)
        if not len(a):
            return [dict(doc_id=i, n_a=0, n_b=0, n_groups=0, n_links=0, groups="") for i in ids], a
        starts = [np.cumsum(size[side]) - size[side] for size, side in zip(self._sizes, (a, b), strict=True)]
        link_a, link_b, a_new, b_new = overlaps(*starts)

        a_doc, b_doc = np.repeat(np.arange(len(ids)), n_a), np.repeat(np.arange(len(ids)), n_b)
        n_groups = np.bincount(a_doc[a_new], minlength=len(ids))
        n_links = np.bincount(a_doc[link_a], minlength=len(ids))
        # Tokens by group, first those of one side, then of the other, each with the sign behind it.
        part = np.concatenate([2 * np.cumsum(a_new), 2 * np.cumsum(b_new) + 1])
        order = np.argsort(part, kind="stable")
        part, doc = part[order], np.concatenate([a_doc, b_doc])[order]
        sign = np.full(len(part), 3)
        sign[:-1] = np.where(doc[1:] != doc[:-1], 3, np.where(part[1:] == part[:-1], 0, np.where(part[:-1] % 2 == 0, 1, 2)))
        names = self._names[sign, np.concatenate([a, b])[order]].tolist()
        ends = np.cumsum(n_a + n_b)
        rows = [
            dict(doc_id=i, n_a=x, n_b=y, n_groups=g, n_links=k, groups="".join(names[e - x - y : e]))
            for i, x, y, g, k, e in zip(ids, n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist(), ends.tolist(), strict=True)
        ]
        return rows, a[link_a] << 32 | b[link_b]


def align_tokens(docs: DataFrame, vocabulary: str | None = None, model: str | None = None, slice_bytes: int = 2_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align both tokenizers' tokens in every text.

    Returns one row per slice of documents: its number ``slice``, ``docs`` with a
    record per document (``DOCUMENT``) and the packed ``links`` of them all,
    for ``count_links``.  ``groups`` lists the token ids of both sides
    from one common boundary to the next, as ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty or not given back byte by byte by both tokenizers
    has no tokens.  Repeated rows count each time.  ``vocabulary`` (byte-level
    BPE in JSON) and ``model`` (SentencePiece) default to files in the folder
    ``TOKENIZER_DIR``; they are read once and sent to the tasks.  Other columns
    are ignored."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary_text = f.read()
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model_bytes = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary_text, model_bytes))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(*shared.value)
        number = TaskContext.get().partitionId() << 32
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), *((n, pa.int32()) for n in ("n_a", "n_b", "n_groups", "n_links")), ("groups", pa.string())]))
        for batch in batches:
            sizes = np.cumsum(batch.column(2).to_numpy())
            at = 0
            while at < batch.num_rows:
                # At least one document, and no more than fit.
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + slice_bytes, side="right")))
                part = batch.slice(at, end - at)
                records, links = aligner.align(part.column(0).to_pylist(), part.column(1).to_pylist())
                packed = pa.compress(links.tobytes(), codec=_PACKED, asbytes=True)
                yield pa.record_batch([pa.array([number]), pa.array([records], kind), pa.array([packed], pa.binary())], ["slice", "docs", "links"])
                number += 1
                at = end

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"))
    return texts.mapInArrow(rows, f"slice long, docs array<struct<{DOCUMENT}>>, links binary")


def _links(numbers: pa.Array, packed: pa.Array) -> np.ndarray:
    """The pair codes of one slice, whose documents have these numbers of links."""
    size = 8 * int(numbers.to_numpy().sum())
    return np.frombuffer(pa.decompress(packed.as_py(), size, codec=_PACKED, asbytes=True), dtype=np.int64)


def count_links(aligned: DataFrame) -> DataFrame:
    """One row per document of ``align_tokens``'s stored result: the fields of its
    record, ``n_best`` and ``count_sum``.

    A pair of ids counts as often as the whole corpus links it.  ``count_sum``
    adds these counts over a document's links; ``n_best`` counts the links whose
    pair is the most frequent one of its second id, ties included."""
    record = aligned.schema["docs"].dataType.elementType

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, numbers, packed in zip(*batch.columns, strict=True):
                pairs, times = np.unique(_links(numbers.values, packed), return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(pairs), number.as_py())), pa.array(pairs), pa.array(times)], ["slice", "pair", "times"])

    def score(slices: pa.Table, weights: pa.Table) -> pa.Table:
        order = np.argsort(weights.column("pair").to_numpy())
        pairs, uses, best = (weights.column(c).to_numpy()[order] for c in ("pair", "uses", "best"))
        docs = slices.column("docs")[0].values
        ends = np.cumsum(docs.field("n_links").to_numpy())
        at = np.searchsorted(pairs, _links(docs.field("n_links"), slices.column("links")[0]))
        sums = [np.diff(np.concatenate([[0], np.cumsum(values[at])])[ends], prepend=0) for values in (best.astype(np.int64), uses)]
        columns = {f.name: docs.field(f.name) for f in docs.type}
        return pa.table({**columns, "n_best": pa.array(sums[0], pa.int64()), "count_sum": pa.array(sums[1], pa.int64())})

    pairs = aligned.select("slice", "docs.n_links", "links").mapInArrow(distinct, "slice long, pair long, times long").checkpoint(eager=True)
    uses = pairs.groupBy("pair", F.expr("pair & 4294967295").alias("b")).agg(F.sum("times").alias("uses"))
    top = uses.groupBy("b").agg(F.max("uses").alias("top"))
    uses = uses.join(top, "b").select("pair", "uses", (F.col("uses") == F.col("top")).alias("best"))
    weights = pairs.select("slice", "pair").join(uses, "pair")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in record)
    return aligned.groupBy("slice").cogroup(weights.groupBy("slice")).applyInArrow(score, f"{schema}, n_best long, count_sum long")


def compare_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary lie to
    each other in each of ``documents``, with a digest of the groups."""
    aligned = align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
    digest = "transform(docs, d -> struct(d.doc_id, cast(d.n_a as long) n_a, cast(d.n_b as long) n_b, cast(d.n_groups as long) n_groups, cast(d.n_links as long) n_links, if(d.groups = '', '', sha2(d.groups, 256)) groups_sha256))"
    docs = count_links(aligned.select("slice", F.expr(digest).alias("docs"), "links").checkpoint(eager=True))
    return docs.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
