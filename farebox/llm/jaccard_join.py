"""Groups of documents whose sets of word windows are similar.

Two documents link when the Jaccard similarity of their window sets reaches a
threshold, tested exactly.  Candidates come from an index of count vectors:

1. Window hashes fall into groups.  A linked pair differs in a limited number
   of groups, so among the first few groups of each document, in an order that
   all documents share, at least one has the same content in both.  Those
   groups route documents to buckets; windows that a sample shows to be common
   come last in the order, so that shared passages don't make large buckets.
2. A document is also a point: the number of its windows in each of 64 groups.
   The sum of coordinate minima bounds the overlap of two documents from
   above.  Inside a bucket, an R-tree of packed boxes applies the bound to
   whole boxes first, then to single points.  Each document also has one bit per
   window or more, set where an odd number of windows falls.  Every window that only one of
   two documents has changes one bit, so too many different bits rule out a link.
3. Surviving pairs are verified on the complete window sets.

Near copies share many buckets, so buckets with the same smallest member are
compared as one, and each text travels there once.  A comparison returns only links
that join documents it has not joined before: never more links than documents.
Copies with equal sets are one class and take part once."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import words as W
from farebox.llm.graph import IdFilter, connected_groups

POINT_GROUPS = 64
LEAF = 64
BLOCK_WINDOWS = 1_000_000
#: Most parity bits of a document.  With far more windows than that they rule out less.
MOST_BITS = 1 << 16


def window_set(text: np.ndarray | None, size: int) -> np.ndarray:
    """Ascending hashes of the different word windows of a text, A-Z taken as
    lower case.  Fewer words than ``size`` make one window."""
    if text is None:
        return np.zeros(0, dtype=np.uint64)
    return W.distinct(W.window_hashes(W.word_hashes(W.LOWER[text]), size))


def point(windows: np.ndarray) -> np.ndarray:
    """Number of windows in each group."""
    return np.bincount((windows & np.uint64(POINT_GROUPS - 1)).astype(np.int64), minlength=POINT_GROUPS).astype(np.uint32)


def parities(windows: np.ndarray) -> np.ndarray:
    """Packed bits that tell where an odd number of windows falls, at least one
    bit per window up to ``MOST_BITS``."""
    bits = min(MOST_BITS, max(64, 1 << len(windows).bit_length()))
    odd = np.bincount((windows & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view("<u8")


def _group_load(percent: int) -> float:
    """Windows per group at which a set keeps more than twice as many filled
    groups as a linked set can change."""
    most = 2.05 * (100 - percent) / percent
    load = 8.0
    while load > 0.5 and (1 - np.exp(-load)) / load < most:
        load -= 0.05
    return load


def bucket_keys(windows: np.ndarray, percent: int, load: float, common: np.ndarray) -> np.ndarray:
    """Keys of which two linked, different sets share at least one.

    With ``n`` windows, a linked set differs in at most ``n * (100 - percent) /
    percent`` of them, hence in as many groups.  Of two lists in a common order
    that differ in at most ``d`` entries each, the first ``d + 1`` share one.
    The number of groups depends on the size class; a set close above a class
    border also uses the class below.  Sets with few filled groups, and their
    possible partners, use single windows as groups as well."""
    n = len(windows)
    changed = n * (100 - percent) // percent
    if not changed:
        return windows[:0]
    rare = np.ones(n, dtype=bool)
    if len(common):
        at = np.minimum(np.searchsorted(common, windows), len(common) - 1)
        rare = common[at] != windows
    mixed = W.mix(windows)
    high = windows >> np.uint64(32)

    def first(keys: np.ndarray, rare: np.ndarray) -> np.ndarray:
        order = (keys >> np.uint64(1)) | (np.uint64(1 << 63) * ~rare)
        return order if len(order) <= changed + 1 else np.partition(order, changed)[: changed + 1]

    top = 1 << n.bit_length()
    found, few = [], False
    for limit in (top, top // 2) if n * percent < top // 2 * 100 else (top,):
        groups = np.uint64(max(1, int(limit / load)))
        starts = np.flatnonzero(np.diff((high * groups) >> np.uint64(32), prepend=np.uint64(1 << 63)))
        found.append(first(W.mix(np.add.reduceat(mixed, starts)), np.logical_or.reduceat(rare, starts)))
        few |= len(starts) <= 2 * changed
    if few:
        found.append(first(mixed, rare))
    return W.distinct(np.concatenate(found))


def _common_windows(docs: DataFrame, size: int, sample: int, least: int = 4) -> np.ndarray:
    """Windows found in several of ``sample`` documents.  They only decide in
    which order keys are tried, so any sample gives the same links."""
    chosen = docs.select("id").orderBy(F.xxhash64("id"), "id").limit(sample)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in W.byte_arrays(batch.column(0)):
                yield pa.record_batch([pa.array(window_set(text, size).view(np.int64))], ["w"])

    # The sample's ids are few by definition, so they can go to every task.
    texts = docs.join(F.broadcast(chosen), "id", "left_semi").select("text").distinct()
    rows = texts.mapInArrow(windows, "w long").groupBy("w").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("w").toArrow()
    return np.sort(rows.column(0).to_numpy().view(np.uint64))


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """``(id, n_windows, class_key, point)``: set size, digest of the set, and
    packed group counts with the parities behind them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, points = [], [], []
            for text in W.byte_arrays(batch.column(1)):
                windows = window_set(text, size)
                sizes.append(len(windows))
                digests.append(hashlib.blake2b(windows.tobytes(), digest_size=16).digest() if len(windows) else None)
                points.append(point(windows).tobytes() + parities(windows).tobytes())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(points, pa.binary())], ["id", "n_windows", "class_key", "point"])

    return docs.select("id", "text").mapInArrow(rows, "id long, n_windows long, class_key binary, point binary")


def _shared_buckets(docs: DataFrame, first: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """``(bucket, leader, id)`` for buckets with several members; the leader
    has the smallest id.

    ``first`` has the ids that stand for a class.  The filter on them leaves
    out most other copies before the shuffle, and the join the rest.  Members
    are read in order, so a bucket of any size passes without being held."""
    load = _group_load(percent)
    shared = docs.sparkSession.sparkContext.broadcast(common)
    keep = IdFilter(first)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(keep.passes(batch.column(2).to_numpy())))
            found = [bucket_keys(window_set(text, size), percent, load, shared.value) for text in W.byte_arrays(batch.column(1))]
            if found:
                ids = np.repeat(batch.column(0).to_numpy(), [len(k) for k in found])
                yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64)), pa.array(ids)], ["bucket", "id"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((0, 2), dtype=np.int64)  # bucket and leader of the last row, if any
        single = False
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, ids = (np.concatenate([last[:, i], batch.column(i).to_numpy()]) for i in (0, 1))
            new = np.concatenate([[True], bucket[1:] != bucket[:-1]])
            starts = np.flatnonzero(new)
            leaders = ids[starts][np.cumsum(new) - 1]
            alone = new & np.append(new[1:], False)  # whether the last row is alone shows in the next batch
            rows = np.flatnonzero(~alone)
            if len(last) and not single:
                rows = rows[rows > 0]  # given out before
            single = bool(new[-1])
            if single:
                rows = rows[rows < len(bucket) - 1]
            last = np.array([[bucket[-1], leaders[-1]]])
            yield pa.record_batch([pa.array(bucket[rows]), pa.array(leaders[rows]), pa.array(ids[rows])], ["bucket", "leader", "id"])

    rows = docs.select("id", "text", keep.column("id").alias("slot")).mapInArrow(keys, "bucket long, id long")
    rows = rows.repartition("bucket").sortWithinPartitions("bucket", "id").mapInArrow(runs, "bucket long, leader long, id long")
    return rows.join(first.toDF("id"), "id", "left_semi").select("bucket", "leader", "id")


def _packed_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, packed)``: compressed texts of the documents with these ids, which
    take less room than their window sets.  The filter may let a few more
    through; joins on the id leave them out."""
    keep = IdFilter(ids)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(keep.passes(batch.column(2).to_numpy())))
            texts = [t.tobytes() if t is not None else b"" for t in W.byte_arrays(batch.column(1))]
            packed = [len(t).to_bytes(8, "little") + pa.compress(t, "zstd", asbytes=True) for t in texts]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], ["id", "packed"])

    return docs.select("id", "text", keep.column("id").alias("slot")).mapInArrow(rows, "id long, packed binary")


def _unpacked(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True), dtype=np.uint8)


def close_pairs(points: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs whose bound on the overlap allows a link, found through boxes
    of up to ``LEAF`` points packed by size."""
    sizes = points.sum(axis=1, dtype=np.int64)
    order = np.lexsort((points[:, 0], sizes))
    points, sizes = points[order], sizes[order]
    starts = np.arange(0, len(points), LEAF)
    high = np.maximum.reduceat(points, starts)
    least = sizes[starts]
    share = percent / (100 + percent) - 1e-9
    for i, s in enumerate(starts):
        bound = np.minimum(high[i], high[i:]).sum(axis=1, dtype=np.int64)
        for j in i + np.flatnonzero(bound >= share * (least[i] + least[i:])):
            own, other = slice(s, s + LEAF), slice(starts[j], starts[j] + LEAF)
            overlap = np.minimum(points[own, None], points[None, other]).sum(axis=2, dtype=np.int64)
            good = overlap >= share * (sizes[own, None] + sizes[None, other])
            x, y = np.nonzero(np.triu(good, 1) if i == j else good)
            if len(x):
                yield order[x + s], order[y + starts[j]]


def may_link(bits: list[np.ndarray], sizes: np.ndarray, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether the parities of the sets ``x`` and ``y`` allow them to link.  The
    longer parities of a pair are folded to the length of the shorter ones."""
    length = np.array([len(b) for b in bits])
    shorter = np.minimum(length[x], length[y])
    changed = np.zeros(len(x), dtype=np.int64)
    for n in np.unique(shorter):
        rows = np.flatnonzero(shorter == n)
        sets, at = np.unique(np.concatenate([x[rows], y[rows]]), return_inverse=True)
        folded = np.array([np.bitwise_xor.reduce(bits[i].reshape(-1, n), axis=0) for i in sets])
        changed[rows] = np.bitwise_count(folded[at[: len(rows)]] ^ folded[at[len(rows) :]]).sum(axis=1, dtype=np.int64)
    return (100 + percent) * changed <= (100 - percent) * (sizes[x] + sizes[y])


def possible_members(sides: np.ndarray, described: list[bytes], percent: int) -> np.ndarray:
    """Which of the described sets may link with another one, of the other side if
    there are two."""
    found = np.zeros(len(sides), dtype=bool)
    split = sides.min() != sides.max()
    points = np.frombuffer(b"".join(d[: 4 * POINT_GROUPS] for d in described), dtype=np.uint32).reshape(-1, POINT_GROUPS)
    bits = [np.frombuffer(d, dtype="<u8", offset=4 * POINT_GROUPS) for d in described]
    sizes = points.sum(axis=1, dtype=np.int64)
    for x, y in close_pairs(points, percent):
        open_ = ((sides[x] != sides[y]) | (not split)) & ~(found[x] & found[y])
        x, y = x[open_], y[open_]
        if len(x):
            good = may_link(bits, sizes, x, y, percent)
            found[x[good]] = found[y[good]] = True
    return found


def joining_links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the window sets that connect all of them that link, directly
    or through others.  With two ``sides``, only sets of different sides are compared."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    inside = np.zeros(1 + max(int(c.max()) for c in codes), dtype=bool)
    group = np.arange(len(sets))
    split = sides.min() != sides.max()
    links = []
    for x, y in close_pairs(np.array([point(s) for s in sets]), percent):
        for a in np.unique(x):
            others = y[x == a]
            others = others[(group[others] != group[a]) & ((sides[others] != sides[a]) | (not split))]
            if not len(others):
                continue
            inside[codes[a]] = True
            starts = np.cumsum(sizes[others]) - sizes[others]
            same = np.add.reduceat(inside[np.concatenate([codes[b] for b in others])], starts, dtype=np.int64)
            inside[codes[a]] = False
            for b in others[100 * same >= percent * (sizes[a] + sizes[others] - same)]:
                if group[a] != group[b]:
                    group[group == group[b]] = group[a]
                    links.append((int(a), int(b)))
    return links


def _verified_links(buckets: DataFrame, described: DataFrame, docs: DataFrame, percent: int, size: int) -> DataFrame:
    """Links ``(a, b)`` that connect all linked documents of any bucket.

    Buckets with the same leader are one family.  A family with more than
    ``BLOCK_WINDOWS`` windows is cut into blocks, and every two blocks meet under a key of
    their own, so a task holds two blocks at most."""
    members = buckets.select("leader", "id").distinct().join(described.select("id", "n_windows"), "id").checkpoint(eager=True)
    blocks = members.groupBy("leader").agg(F.ceil(F.sum("n_windows") / BLOCK_WINDOWS).alias("blocks"))
    side = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = members.join(blocks, "leader").select("leader", "id", side.alias("side"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    keyed = placed.select(F.xxhash64("leader", F.least("side", "other"), F.greatest("side", "other")).alias("key"), "id", "side")

    def possible(ids: tuple, sides: tuple, points: tuple) -> tuple[list, ...]:
        """Members that may link with another one."""
        side = np.array(sides)
        found = possible_members(side, list(points), percent)
        return [i for i, f in zip(ids, found, strict=True) if f], side[found].tolist()

    def linked(ids: tuple, sides: tuple, packed: tuple) -> tuple[list, ...]:
        links = joining_links([window_set(_unpacked(t), size) for t in packed], np.array(sides), percent)
        return [ids[a] for a, _ in links], [ids[b] for _, b in links]

    # Only texts that may link travel; their points are much smaller.
    pointed = keyed.join(described.select("id", "point"), "id").select("key", "id", "side", "point")
    near = _by_key(pointed, possible, "key long, id long, side long").checkpoint(eager=True)
    texts = near.join(_packed_texts(docs, near.select("id")), "id").select("key", "id", "side", "packed")
    return _by_key(texts, linked, "key long, a long, b long").select("a", "b")


def _by_key(rows: DataFrame, solve: Callable[[tuple, tuple, tuple], tuple[list, ...]], schema: str) -> DataFrame:
    """Apply ``solve`` to the other three columns of all rows with one ``key``, if
    there are several, and return its columns behind the key."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(key: int, held: list[tuple]) -> Iterator[pa.RecordBatch]:
            if len(held) > 1:
                columns = solve(*zip(*held, strict=True))
                if columns[0]:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in ([key] * len(columns[0]), *columns)], names)

        now, held = 0, []
        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != now:
                    yield from solved(now, held)
                    now, held = key, []
                held.append(row)
        yield from solved(now, held)

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, schema)


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3, percent: int = 90, sample: int = 1000) -> DataFrame:
    """One row per document: ``(id_col, n_shingles, component_id)``.

    ``n_shingles`` counts the different windows of ``size`` words, and
    ``component_id`` is the smallest id that links connect the document with,
    its own included.  Documents link when ``100 * intersection >= percent *
    union``.  A null text, or one without words, has no windows and links with
    nothing.  Ids must be integers; rows that repeat an id and its text are
    returned as often as given.  Other columns are ignored.  ``sample`` bounds
    the documents that are looked at for common windows."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = _describe(docs, size).checkpoint(eager=True)
    known = described.where("class_key is not null").groupBy("class_key").agg(F.min("id").alias("first"))
    first = known.select("first").checkpoint(eager=True)
    buckets = _shared_buckets(docs, first, size, percent, _common_windows(docs, size, sample)).checkpoint(eager=True)

    roots = connected_groups(_verified_links(buckets, described, docs, percent, size))

    groups = known.join(roots, F.col("first") == F.col("node"), "left").select("class_key", F.coalesce("root", "first").alias("component_id"))
    return described.join(groups, "class_key", "left").select(F.col("id").alias(id_col), F.col("n_windows").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share nine tenths of their 3-word windows."""
    return jaccard_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
