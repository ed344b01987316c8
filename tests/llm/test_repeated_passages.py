"""Passage removal against brute force, on texts made up for the tests."""

import random

import numpy as np
import pytest

from farebox.llm.graph import IdFilter
from farebox.llm.repeated_passages import earlier_windows, remove_passages
from farebox.llm.word_index import WordIndex

SCHEMA = "doc_id long, text string, id string, anchor string, ranges int"


def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=n)) for n in (49, 50, 51, 60, 130)]
    out = [None, "", " \n", "one", " ".join(["a"] * 49), " ".join(["a"] * 50), "\t".join(["a"] * 70), " ".join(["a"] * 52)]
    for _ in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(rng.randint(1, 3))]
        for _ in range(rng.randint(0, 2)):
            parts.insert(rng.randrange(len(parts) + 1), rng.choice(passages))
        out.append(rng.choice([" ", "\n", " \r\n "]).join(parts))
    out += rng.choices(out, k=15)
    return [*out, " ".join(rng.choices(words, k=20_000)) + " " + passages[4]]


def plain(rows, length):
    earliest = {}
    split = {i: (t or "").encode().split() for i, t in rows}
    for i in sorted(split):
        for k in range(len(split[i]) - length + 1):
            earliest.setdefault(tuple(split[i][k : k + length]), i)
    out = {}
    for i, w in split.items():
        gone = {j for k in range(len(w) - length + 1) if earliest[tuple(w[k : k + length])] < i for j in range(k, k + length)}
        out[i] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    return out


@pytest.mark.parametrize(("length", "texts_per_anchor"), [(50, 5000), (50, 1), (5, 3), (1, 5000)])
def test_equals_brute_force(spark, texts_per_anchor, length):
    rows = [(3 * (i * 7 % 101) - 40, t) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([(*r, "i", "a", 1) for r in rows], SCHEMA).repartition(4)
    got = remove_passages(docs, length, texts_per_anchor).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain(rows, length)
    assert len(got) == len(rows)


def test_no_documents(spark):
    assert remove_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_segments_are_shuffled_once_to_merge_and_once_by_anchor(spark, monkeypatch, capsys):
    docs = spark.createDataFrame(list(enumerate(t or "" for t in texts())), "id long, text string")
    checkpoint = type(docs).checkpoint

    def shown(frame, *args, **kwargs):
        frame.explain()
        return checkpoint(frame, *args, **kwargs)

    monkeypatch.setattr(type(docs), "checkpoint", shown)
    earlier_windows(docs)
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_texts_pass_one_python_step_between_shuffles(spark, capsys):
    docs = spark.createDataFrame(list(enumerate(t or "" for t in texts())), "doc_id long, text string").hint("merge")
    remove_passages(docs).explain()
    above = []  # depth and number of Python steps since the last shuffle, from the root down
    for line in capsys.readouterr().out.splitlines():
        depth = len(line) - len(line.lstrip(" :+-*("))
        above = [x for x in above if x[0] < depth]
        steps = above[-1][1] if above else 0
        steps = 0 if "Exchange" in line else steps + ("MapInArrow" in line or "ArrowEvalPython" in line)
        assert steps <= 1, line
        above.append((depth, steps))


def test_filter_grows_with_the_ids(spark):
    keep = IdFilter(spark.range(2_000_000))
    assert spark.range(1000).where(keep.may_hold("id")).count() == 1000
    assert spark.range(-10_000, 0).where(keep.may_hold("id")).count() < 2000


@pytest.mark.parametrize(("length", "letters"), [(1, 5), (2, 2), (5, 3), (7, 1), (50, 4)])
def test_index_finds_every_occurrence(length, letters):
    rng = np.random.default_rng(length)
    parts = [rng.integers(1, letters + 1, rng.integers(0, length + 30)) for _ in range(12)]
    parts += parts[:2]
    text = np.concatenate([np.append(p, 0) for p in parts])
    sizes = np.array([len(p) for p in parts])
    index = WordIndex(text, length)
    runs = index.matches(text, np.cumsum(sizes + 1) - 1, sizes)
    windows = {k: tuple(text[k : k + length].tolist()) for k in range(len(text) - length + 1) if 0 not in text[k : k + length]}
    assert np.flatnonzero(runs >= 0).tolist() == list(windows)
    bounds = [*index.starts.tolist(), len(text)]
    for k, words in windows.items():
        found = index.order[bounds[runs[k]] : bounds[runs[k] + 1]]
        assert sorted(found.tolist()) == [j for j, w in windows.items() if w == words]
