"""Token alignment against a byte-by-byte version, on texts made up for the tests."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import token_alignment

SCHEMA = "doc_id long, text string, slice string, links long, docs string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["the", "Straße", "中文字符", "naïve", "don't", "<|endoftext|>", "<s>", "x1234", "🙂", "é", "...", " ", "ﬁ", "\x00", "​", "Wörter", "I'll"]
    out = [None, "", " ", "  ", "\n", " a", "a ", "a  ", "a▁b", "▁", "same text", "same text", "中" * 300, " " * 100 + "x"]
    out += ["".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "", "\t", "\r\n", "    "]) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    return [*out, " ".join(rng.choices(words, k=30_000))]


@pytest.fixture(scope="module")
def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def owners(tokens):
        return [k for k, t in enumerate(tokens) for _ in t]

    found = []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(b_side.id_to_piece, b), strict=True)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append(([], [], [], ""))
            continue
        x, y = owners(a_bytes), owners(b_bytes)
        links = sorted(set(zip(x, y, strict=True)))
        groups, start = [], (0, 0)
        for k in range(len(x)):
            if k + 1 == len(x) or x[k + 1] != x[k] and y[k + 1] != y[k]:
                end = (x[k] + 1, y[k] + 1)
                groups.append(",".join(map(str, a[start[0] : end[0]])) + "|" + ",".join(map(str, b[start[1] : end[1]])))
                start = end
        found.append((a, b, [(a[i], b[j]) for i, j in links], ";".join(groups)))
    uses = Counter(pair for *_, links, _ in found for pair in links)
    top = Counter()
    for (_, b), n in uses.items():
        top[b] = max(top[b], n)
    return {
        i: (len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), groups, sum(uses[p] == top[p[1]] for p in links), sum(uses[p] for p in links))
        for i, (a, b, links, groups) in enumerate(found)
    }


@pytest.mark.parametrize("slice_bytes", [2_000_000, 3_000])
def test_equals_byte_by_byte_alignment(spark, texts, expected, slice_bytes):
    docs = spark.createDataFrame([(i, t, "s", 1, "d") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = token_alignment.count_links(token_alignment.align_tokens(docs, slice_bytes=slice_bytes).checkpoint())
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected


def test_no_documents(spark):
    aligned = token_alignment.align_tokens(spark.createDataFrame([], SCHEMA))
    assert token_alignment.count_links(aligned).count() == 0


def test_given_files_and_documents_without_text(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    aligned = token_alignment.align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert sorted(r.doc_id for r in token_alignment.count_links(aligned).collect()) == [0, 1, 2]
