"""The text operators against brute force, on small rows made up for the tests."""

import base64
import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farebox.llm import decontamination, html_text, jaccard_join, language_id, mixing, quality_model, quality_rules, repeats, sharding
from farebox.llm.suffix_array import suffix_array
from farebox.llm.word_scores import WordScores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, id string, bucket string"


def texts():
    """Texts with copies, near copies, shared passages, nulls and a long one."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    out = [None, "", " \n\t", "one", "Two words", "Two words"]
    passage = " ".join(rng.choices(words, k=120))
    for _ in range(25):
        own = rng.choices(words, k=rng.randint(5, 200))
        out.append(" ".join(own))
        for _ in range(rng.randint(0, 4)):
            near = list(own)
            for _ in range(rng.randint(0, 3)):
                near[rng.randrange(len(near))] = rng.choice(words)
            out.append(" ".join(near))
        if rng.random() < 0.4:
            out.append(" ".join(own[:30]) + " " + passage + "\n" + passage)
    return [*out, " ".join(rng.choices(words, k=20_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", ("x", "y", None)[i % 3], "s", "i", "b") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_jaccard_groups(docs, nothing, size, percent):
    sets = {}
    for i, t in enumerate(texts()):
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root[a], root[b]))
                root = {i: x if r == y else r for i, r in root.items()}
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.jaccard_groups(docs, size=size, percent=percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert jaccard_join.jaccard_groups(nothing).count() == 0


def test_long_texts_that_share_little_are_not_compared():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64)) for n in [*range(2000, 4000, 50), 100_000]]
    sets += [np.unique(np.concatenate([s[: len(s) * 9 // 10], rng.integers(0, 1 << 64, len(s) // 20, dtype=np.uint64)])) for s in sets[-2:]]
    described = [jaccard_join.point(s).tobytes() + jaccard_join.parities(s).tobytes() for s in sets]
    found = jaccard_join.possible_members(np.zeros(len(sets), dtype=np.int64), described, 80)
    assert np.flatnonzero(found).tolist() == [39, 40, 41, 42]


def test_shards_are_balanced_and_gapless(docs, nothing):
    got = sharding.balanced_shards(docs, shards=4).collect()
    assert {r.doc_id: r.size for r in got} == {i: len((t or "").encode()) + 8 for i, t in enumerate(texts())}
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.balanced_shards(nothing).count() == 0
    # Cuts fall between documents, so a shard misses its share by one document at most.
    even = docs.where("length(text) < 2000")
    rows = sharding.balanced_shards(even, shards=4).collect()
    sizes = [sum(r.size for r in rows if r.shard == k) for k in range(4)]
    assert all(abs(x - sum(sizes) / 4) <= max(r.size for r in rows) for x in sizes)


def test_mix_meets_targets(docs, nothing):
    got = mixing.mix_sources(docs).collect()
    for source in ("x", "y", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert mixing.mix_sources(nothing).count() == 0


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(1)
    for _ in range(300):
        text = bytes(rng.choices(range(1, rng.choice([2, 3, 6])), k=rng.randint(0, 40))) + b"\x00"
        got = suffix_array(np.frombuffer(text, dtype=np.uint8)).tolist()
        assert got == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_strings_are_removed(docs, nothing):
    length = 100
    data = {i: (t or "").encode() for i, t in enumerate(texts())}
    seen = Counter(b[k : k + length] for b in data.values() for k in range(len(b) - length + 1))
    for r in repeats.remove_repeats(docs, length=length).collect():
        b = data[r.doc_id]
        gone = {k + j for k in range(len(b) - length + 1) if seen[b[k : k + length]] > 1 for j in range(length)}
        kept = bytes(x for k, x in enumerate(b) if k not in gone)
        assert hashlib.sha256(r.kept).digest() == hashlib.sha256(kept).digest()
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(b), len(gone), sum(k - 1 not in gone for k in gone))
    assert repeats.remove_repeats(nothing).count() == 0


def test_texts_around_a_common_passage_are_not_held_together(spark, monkeypatch):
    rng = random.Random(3)
    passage, edge = ("".join(rng.choices("abcdefgh", k=k)) for k in (390, 20))
    data = {i: "".join(rng.choices("stuvwxyz", k=30)) + passage + "".join(rng.choices("stuvwxyz", k=30)) for i in range(1100)}
    data |= {i: f"{i} {edge}{passage} {i}" for i in (7, 700)}
    solve, held = repeats._repeats_in_shards, []

    def counted(cuts, length):
        held.extend(r["count"] for r in cuts.groupBy("anchor").count().collect())
        return solve(cuts, length)

    monkeypatch.setattr(repeats, "_repeats_in_shards", counted)
    found = repeats.remove_repeats(spark.createDataFrame(list(data.items()), "doc_id long, text string")).collect()
    seen = Counter(x for t in data.values() for x in {t[k : k + 400] for k in range(len(t) - 399)})
    gone = {i: {k + j for k in range(len(t) - 399) if seen[t[k : k + 400]] > 1 for j in range(400)} for i, t in data.items()}
    assert {r.doc_id: r.n_removed for r in found} == {i: len(g) for i, g in gone.items()}
    assert len(gone[7]) == len(gone[700]) > 400
    assert max(held, default=0) <= 1000


def test_quality_measures(docs, nothing):
    for r in quality_rules.apply_rules(docs).collect():
        t = texts()[r.doc_id] or ""
        w = WORD.findall(t)
        lines = [x for x in t.split("\n") if WORD.search(x)]
        grams = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if grams[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
    assert quality_rules.apply_rules(nothing).count() == 0


def test_decontamination_sees_through_new_values(spark, nothing):
    item = "A train leaves Oslo at 7 and meets another train from Bergen after 3 hours while 7 people wait for Anna there"
    other = item.replace("7", "9").replace("Oslo", "Rome").replace("3", "5")
    mixed = other.replace("while 9", "while 8")  # the repeated value no longer repeats
    docs = spark.createDataFrame([(1, f"Before. {item} After."), (2, other), (3, mixed), (4, "Something else entirely"), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (9, item), (None, "x"), (8, None)], "item_id long, text string")
    got = {r.doc_id: r.same_values for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert got == {1: True, 2: False}
    assert decontamination.find_benchmark_items(nothing, items).count() == 0


def test_short_and_arithmetic_items_are_found(spark):
    items = [(1, "Why is the sky blue?"), (2, "12 + 7 - 3 * 5 + 9 - 4 + 6 * 2 + 8 - 1"), (3, "What is 7 times 8?"), (4, "Which of these old rivers is the longest?")]
    around = "Some words stand before it and he asked \"{}\" and then other words follow after it"
    docs = [*((i, around.format(text)) for i, text in items), (5, around.format("What is 3 times 4?")), (6, around.format("12 + 7 - 3 * 5 + 9 - 4 + 6 * 2 + 8 - 2")), (7, "Why is the sea blue?")]
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert {(i, i) for i, _ in items} <= got and not {d for d, _ in got} & {7}


def test_piece_model_sums_all_segmentations():
    odds = {"a": 0.1, "b": 0.2, "ab": 0.3, "ba": 0.2, "aba": 0.2}
    model = language_id.PieceModel(list(odds), np.array([[p] for p in odds.values()]))

    def total(word):
        return sum(odds.get(word[:k], 0) * total(word[k:]) for k in range(1, len(word) + 1)) if word else 1

    for word in ("a", "abab", "babbaabab"):
        assert model.log_probabilities([word])[0, 0] == pytest.approx(np.log(total(word)))
    assert np.isfinite(model.log_probabilities(["ab" * 5000])).all()


def test_words_scored_together_score_as_alone():
    rng = random.Random(2)
    odds = {"a": 0.1, "b": 0.2, "ab": 0.3, "ba": 0.2, "aba": 0.2}
    model = language_id.PieceModel(list(odds), np.array([[p, p / 2] for p in odds.values()]))
    words = ["", "7", *("".join(rng.choices("abc", k=k)) for k in (1, 5, 31, 32, 33, 34, 40, 63, 64, 65, 500, 510, 3000))]
    assert model.log_probabilities(words) == pytest.approx(np.vstack([model.log_probabilities([w]) for w in words]))


def test_scoring_holds_a_few_megabytes_of_words():
    texts = pa.array([f"word{i % 900} of a text " * 50 for i in range(12_000)])
    scores = WordScores(lambda words: np.ones((len(words), 1)), 1)
    tracemalloc.start()
    sums = scores.sums(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (sums == 200).all()
    assert peak < 50_000_000


def test_long_pieces_count(tmp_path):
    ranks = tmp_path / "ranks"
    ranks.write_bytes(b"".join(base64.b64encode(x) + b" %d\n" % i for i, x in enumerate((b"a", b" international", b"7"))))
    pieces = language_id.read_pieces(str(ranks))
    assert pieces == ["a", "international"]
    model = language_id.PieceModel(pieces, np.array([[0.5], [0.25]]))
    assert model.log_probabilities(["ainternational"])[0, 0] == pytest.approx(np.log(0.125))


def test_held_out_languages(spark, sf01, nothing):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    truth = {r[0]: r[1] for r in docs.select("doc_id", "lang").collect()}
    got = [r for r in language_id.document_languages(spark, sf01).collect() if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in got]) > 0.97
    assert language_id.identify_languages(nothing, F.lit(False)).count() == 0


def test_quality_model_rejects_what_it_has_not_seen(spark, nothing):
    good = [(i, f"the cat number {'abcdefgh'[i % 8]} sat on the mat and the dog ran", "en") for i in range(40)]
    docs = spark.createDataFrame([*good, (50, "XQ!! ZZ&& QX## 9$$", "en"), (51, None, None), (52, "the dog sat", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in quality_model.judge_quality(docs, docs.where("doc_id < 30").select("doc_id")).collect()}
    assert all(got[i] for i in range(40)) and got[52]
    assert not got[50] and not got[51]
    model = quality_model.train(docs.where("doc_id < 30"))
    whole, parts = ({r[0]: r[1] for r in quality_model.perplexities(docs.withColumnRenamed("doc_id", "id"), model, n).collect()} for n in (10**6, 50))
    assert whole[50] == pytest.approx(parts[50], rel=1e-4)
    assert quality_model.judge_quality(nothing, nothing.select("doc_id")).count() == 0


def test_main_text(spark):
    page = """<html><head><title>T</title></head><body><nav><p>menu</p></nav><div class="cookie-notice">ok?</div>
    <article><h1>A &amp; B</h1><p>First <b>bold</b>\n text<br>goes on<p>Second<script>var x = "</p>";</script>
    <div class="comments"><p>reader</p></div><aside>more</aside></article><footer>end</footer>"""
    plain = "<body><div class=menu>a b</div><div class=box><p>Long enough text of the page</p></div></body>"
    pages = spark.createDataFrame([(1, "http://a.example/x", page), (2, "http://b.example/", plain), (3, None, None), (4, "", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert got == {1: "A & B\nFirst bold text goes on\nSecond", 2: "Long enough text of the page", 3: "", 4: ""}
