"""How far the vocabularies of a corpus's sources lie apart, per language.

Each source of a language, and the language as a whole, gives every kept term a
share of its occurrences (add-one smoothed, in billionths).  Two shares are
compared by ``floor((p - q)^2 / q)``, in whole numbers throughout.

Comparing all pairs of sources term by term would repeat the same work for the
many terms with equal counts.  A frequent-pattern tree shares it:

1. A term's row lists the sources that have it, largest source first, each with
   its share.  Equal rows become one row with a multiplicity.
2. Sorted rows are a prefix tree: a row adds nodes only behind the part that it
   shares with the row before.
3. A pair's value starts from the sources' shares of an absent term.  Terms that
   one source has correct it once per share, and terms that both have correct it
   once per node and ancestor, times the node's multiplicity."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Letters of ASCII, in lower case, and all bytes of other characters make up terms.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_HELD_TERMS = 500_000
_WHOLE = "decimal(38,0)"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed up
    to a fixed number of terms at a time."""
    seen: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def summed() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in seen.items():
            n = len(uses)
            yield pa.record_batch(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(uses.keys(), pa.binary()).cast(pa.string()), pa.array(uses.values(), pa.int64()), pa.array([docs[t] for t in uses], pa.int64())],
                ["lang", "source", "term", "uses", "docs"],
            )
        seen.clear()

    held = 0
    for batch in batches:
        for text, lang, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            terms = text.translate(_TERM_BYTES).split()
            uses, docs = seen[lang, source]
            held -= len(uses)
            uses.update(terms)
            docs.update(set(terms))
            held += len(uses)
            if held > _HELD_TERMS:
                yield from summed()
                held = 0
    yield from summed()


def _share(uses: str, size: str) -> str:
    """Add-one smoothed share in billionths; decimals hold any corpus size."""
    return f"cast(1 + cast(1000000000 as decimal(10,0)) * cast({uses} + 1 as decimal(20,0)) div ({size} + kept_terms) as bigint)"


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def shared_corrections(sources: np.ndarray, shares: np.ndarray, absent: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Corrections of source pairs from sorted rows of terms.

    The first three arguments hold one row per path, filled up with -1: source
    numbers, their shares, and the shares that an absent term would have.
    ``times`` counts the terms of each path.  Returns pairs ``(a, b)`` with the
    correction of ``a`` against ``b`` and of ``b`` against ``a``."""
    same = np.zeros(sources.shape, dtype=bool)
    same[1:] = (sources[1:] == sources[:-1]) & (shares[1:] == shares[:-1]) & (sources[1:] >= 0)
    same = np.logical_and.accumulate(same, axis=1)

    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    out: list[list[np.ndarray]] = [[], [], [], []]
    for depth in range(1, sources.shape[1]):
        starts = np.flatnonzero(~same[:, depth])
        terms = np.add.reduceat(times, starts)
        is_node = sources[starts, depth] >= 0
        at, terms = starts[is_node], terms[is_node, None]
        a, pa_, za = sources[at, :depth], shares[at, :depth], absent[at, :depth]
        b, pb, zb = (x[at, depth, None] for x in (sources, shares, absent))
        ab = terms * (distance(pa_, pb) - distance(pa_, zb) - distance(za, pb) + distance(za, zb))
        ba = terms * (distance(pb, pa_) - distance(pb, za) - distance(zb, pa_) + distance(zb, za))
        for column, values in zip(out, (a, np.broadcast_to(b, a.shape), ab, ba), strict=True):
            column.append(values.ravel())
    if not out[0]:
        return (np.zeros(0, dtype=np.int64),) * 4
    sums = pd.DataFrame(dict(zip(("a", "b", "ab", "ba"), map(np.concatenate, out), strict=True))).groupby(["a", "b"], as_index=False).sum()
    return tuple(sums[c].to_numpy() for c in sums)


def _tree_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, a, b, value)`` from sorted paths."""
    for batch in batches:
        if not batch.num_rows:
            continue
        langs = batch.column(0).to_numpy(zero_copy_only=False)
        lengths = batch.column(1).value_lengths().to_numpy()
        items = batch.column(1).flatten()
        filled = np.arange(lengths.max()) < lengths[:, None]
        columns = []
        for name in ("number", "share", "absent"):
            values = np.full(filled.shape, -1, dtype=np.int64)
            values[filled] = items.field(name).to_numpy()
            columns.append(values)
        times = batch.column(2).to_numpy()
        cuts = np.flatnonzero(langs[1:] != langs[:-1]) + 1
        for s, e in zip([0, *cuts], [*cuts, len(langs)], strict=True):
            a, b, ab, ba = shared_corrections(*(c[s:e] for c in columns), times[s:e])
            yield pa.record_batch(
                [pa.array([langs[s]] * (2 * len(a)), pa.string()), pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a])), pa.array(np.concatenate([ab, ba]))],
                ["lang", "a", "b", "value"],
            )


def compare_sources(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for documents with columns
    ``text``, ``lang`` and ``source``.

    Part ``pair`` has the distance of each source to each other source of its
    language, all of them.  Part ``term`` has the terms that a source uses more
    than its language does, the ``top_terms`` most distinctive ones.  Terms in
    fewer than ``least_docs`` documents of a language don't count.

    Nulls in the three columns count as empty text, and an empty language or
    source is a value like any other.  Repeated documents count each time.  A
    source without terms still has its pairs.  No documents give no rows.  Other
    columns are ignored."""
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    parts = docs.select(F.col("text").cast("binary"), "lang", "source").mapInArrow(_count_terms, "lang string, source string, term string, uses long, docs long")
    # Dealt by term, so that both sums need only this one shuffle.
    by_source = parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("lang_uses"), F.collect_list(F.struct("source", "uses")).alias("counts"))
    terms = terms.where(F.col("docs") >= least_docs).select("lang", "term", "lang_uses", "counts").checkpoint(eager=True)
    counts = terms.select("lang", "term", "lang_uses", F.inline("counts"))

    # A few numbers per source.
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept_terms"), F.sum("lang_uses").alias("lang_size"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("uses").alias("size"))
    sources = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.fillna(0, ["size", "kept_terms", "lang_size"])
    largest_first = Window.partitionBy("lang").orderBy(F.desc("size"), "source")
    absent = F.expr(f"if(kept_terms = 0, 1, {_share('0', 'size')})")
    sources = sources.select("*", F.row_number().over(largest_first).cast("long").alias("number"), absent.alias("absent")).checkpoint(eager=True)

    shares = counts.join(sources, ["lang", "source"]).withColumn("share", F.expr(_share("uses", "size")))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = shares.withColumn("whole", F.expr(_share("lang_uses", "lang_size"))).where("share > whole")
    own = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_distance("share", "whole")).alias("value"))
    own = own.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)

    path = F.sort_array(F.collect_list(F.struct("number", "share", "absent")))
    paths = shares.groupBy("lang", "term").agg(path.alias("path")).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("times")).checkpoint(eager=True)
    both = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").mapInArrow(_tree_corrections, "lang string, a long, b long, value long")

    a = sources.select("lang", F.col("number").alias("a"), F.col("absent").alias("a0"), "kept_terms")
    b = sources.select("lang", F.col("number").alias("b"), F.col("absent").alias("b0"))
    pairs = a.join(b, "lang").where("a <> b")
    neither = pairs.select("lang", "a", "b", F.expr(f"kept_terms * cast({_distance('a0', 'b0')} as {_WHOLE})").alias("value"))
    levels = shares.groupBy("lang", F.col("number").alias("a"), "share").agg(F.count(F.lit(1)).alias("times"))
    one = levels.join(pairs, ["lang", "a"])
    forth = one.select("lang", "a", "b", F.expr(f"times * cast({_distance('share', 'b0')} - {_distance('a0', 'b0')} as {_WHOLE})").alias("value"))
    back = one.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), F.expr(f"times * cast({_distance('b0', 'share')} - {_distance('b0', 'a0')} as {_WHOLE})").alias("value"))
    summed = [x.groupBy("lang", "a", "b").agg(F.sum(F.col("value").cast(_WHOLE)).alias("value")) for x in (both, forth, back)]
    values = neither.select("lang", "a", "b", F.col("value").cast(_WHOLE).alias("value"))
    for part in summed:
        values = values.unionByName(part)
    values = values.groupBy("lang", "a", "b").agg(F.sum("value").cast("long").alias("value"))
    names = sources.select("lang", "number", "source")
    against = values.join(names.toDF("lang", "a", "source"), ["lang", "a"]).join(names.toDF("lang", "b", "item"), ["lang", "b"])
    against = against.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(ranked))
    return against.unionByName(own)


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between all sources of ``documents``, and each source's most
    distinctive terms."""
    return compare_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
