"""Source comparison against a term-by-term version, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from farebox.llm.source_divergence import compare_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, term string, share long"


def plain(rows, least_docs, top_terms):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in {k[0] for k in uses}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(counts, kept=kept):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (size + len(kept)) for t in kept}

        own = {s: shares(c) for (g, s), c in uses.items() if g == lang}
        whole = shares(sum((c for (g, _), c in uses.items() if g == lang), Counter()))
        for s, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if uses[lang, s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abCdé", k=rng.randint(1, 4))) for _ in range(200)]
    out = [(None, None, None, "x", 1), ("", "en", "empty", "x", 1), ("1 2 3", "xx", "a", None, None), ("1 2 3", "xx", "b", None, None)]
    for i in range(160):
        text = rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights=range(1, 201), k=rng.randint(0, 60)))
        out.append((text, rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "Z", "é", None, "f"]), "x", i))
    out += [("Same words again", "en", "a", "x", 1)] * 5
    return [*out, (" ".join(rng.choices(words, k=30_000)), "en", "a", "x", 1), ("solo solo solo", "one", "only", "x", 1)]


@pytest.mark.parametrize(("least_docs", "top_terms"), [(3, 200), (1, 7)])
def test_equals_term_by_term_comparison(spark, rows, least_docs, top_terms):
    got = compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(4), least_docs, top_terms)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, least_docs, top_terms)


def test_no_documents(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0
