"""Main text of web pages, by wrappers inferred for each host.

Pages of a host come from the same templates.  A wrapper is an expression
without alternatives that matches all of them: tags and text slots in order,
where parts may be optional or repeated.  It grows by aligning one token stream
after another with what is known so far; a mismatch becomes an optional part,
and neighbours of one kind become a repeated one.  The wrapper tells which
elements hold articles on that host.  A slot with the same text on all pages of
the host belongs to the template, and the other slots are the article."""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|textarea|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<svg\b[^>]*/>|<(template|select|svg)\b.*?</\2\s*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>|<[a-z/][^>]*\Z|[^<]+|<",
    re.S | re.I,
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements that hold others; only their own end tag or that of one around them closes them.
CONTAINERS = frozenset("body div section article main nav header footer aside form ul ol dl table figure blockquote details dialog fieldset menu button label head title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that start a new block of text.
BLOCKS = CONTAINERS | HEADINGS | frozenset("p li dt dd tr td th caption figcaption pre hr address summary legend option".split())
#: Elements whose start ends an open one of these kinds in the same list or table.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
#: Elements that never hold article text.
ASIDE = frozenset("nav footer aside form menu button dialog head title".split())
#: Words in a class, id or role that mark such elements.
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "side footer masthead comment comments respond reply replies disqus cookie cookies consent notice notices alert popup modal newsletter subscribe signup "
    "login share sharing social related recommended widget toolbar pagination pager skip search complementary contentinfo".split()
)
#: Words that mark the element around an article.
MAIN_WORDS = frozenset("article content main post entry story".split())
#: Words that may stand beside those above without changing what a name means.
PLAIN_WORDS = frozenset("header site page web block box bar area list item items wrapper wrap container inner outer section slot unit top bottom left right links buttons posts form body text primary secondary global".split())


@lru_cache(maxsize=10_000)
def element(tag: str, attributes: str) -> str:
    """The tag, followed by what its class, id and role say: ``aside``,
    ``head`` or ``main``.  A name counts only if all of its words are known, so
    that ``social-share`` marks an aside and ``social-history`` doesn't."""
    names = [set(re.findall(r"[a-z]+", name)) for found in _NAMES.findall(attributes) for name in "".join(found).lower().split()]
    names = [name for name in names if name and name <= ASIDE_WORDS | MAIN_WORDS | PLAIN_WORDS]
    if any(name & ASIDE_WORDS for name in names):
        return f"{tag}.aside"
    if any("header" in name for name in names):
        return f"{tag}.head"
    return f"{tag}.main" if any(name & MAIN_WORDS for name in names) else tag


@lru_cache(maxsize=10_000)
def is_aside(name: str, inside: bool) -> bool:
    """Whether an element holds no article text.  A header inside an article
    belongs to it."""
    tag, _, role = name.partition(".")
    return tag in ASIDE or role == "aside" or (not inside and (tag == "header" or role == "head"))


def enter(around: list[str], name: str) -> None:
    """Open an element, and close those that can't hold it."""
    tag = name.partition(".")[0]
    if around and around[-1].partition(".")[0] == "p":
        around.pop()
    for i in range(len(around) - 1, -1, -1) if tag in ENDS else ():
        other = around[i].partition(".")[0]
        if other in ENDS[tag]:
            del around[i:]
        if other in ENDS[tag] or other in ("ul", "ol", "dl", "table"):
            break
    if tag != "hr":
        around.append(name)


def leave(around: list[str], tag: str) -> None:
    """Close the last open element of this kind with everything inside it."""
    for i in range(len(around) - 1, -1, -1):
        other = around[i].partition(".")[0]
        if other == tag:
            del around[i:]
        if other == tag or (other in CONTAINERS and tag not in CONTAINERS):
            return


def walk(page: str) -> Iterator[tuple[str, list[str], str]]:
    """``(token, elements around it, text)`` in page order.  The token is ``#``
    for a block of text, an element where one starts, and ``/`` with the tag
    where one ends.  Scripts, styles and inline tags give no tokens.  The list
    of elements changes as the walk goes on."""
    around: list[str] = []
    block: list[str] = []
    for match in _TOKEN.finditer(page):
        tag = match[4]
        if tag is None:
            if match[0][0] != "<" or match[0] == "<":
                block.append(match[0])
            continue
        tag = tag.lower()
        if tag == "br":
            block.append(" ")
        if tag not in BLOCKS:
            continue
        if text := " ".join(html.unescape("".join(block)).split()):
            yield "#", around, text
        block.clear()
        if match[3]:
            yield f"/{tag}", around, ""
            leave(around, tag)
        else:
            name = element(tag, match[5])
            yield name, around, ""
            enter(around, name)
    if text := " ".join(html.unescape("".join(block)).split()):
        yield "#", around, text


def slot(around: list[str], text: str) -> int:
    """A 64-bit key of a text and the element that it stands in."""
    return int.from_bytes(blake2b(f"{around[-1] if around else ''}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def fold(wrapper: list[tuple[str, bool]]) -> list[tuple[str, bool]]:
    """The wrapper ``(token, optional)`` with successive repeats of up to three
    tokens as one part."""
    for width in (1, 2, 3):
        out: list[tuple[str, bool]] = []
        for part in wrapper:
            out.append(part)
            if len(out) >= 2 * width and all(out[-i][0] == out[-i - width][0] for i in range(1, width + 1)):
                del out[-width:]
        wrapper = out
    return wrapper


def align(wrapper: list[tuple[str, bool]], other: list[tuple[str, bool]]) -> list[tuple[str, bool]]:
    """A wrapper that matches all that either of two wrappers matches."""
    if not wrapper or wrapper == other:
        return other
    out: list[tuple[str, bool]] = []
    for what, a, b, c, d in SequenceMatcher(None, [t for t, _ in wrapper], [t for t, _ in other], autojunk=False).get_opcodes():
        if what == "equal":
            out += [(t, x or y) for (t, x), (_, y) in zip(wrapper[a:b], other[c:d], strict=True)]
        else:
            out += [(t, True) for t, _ in wrapper[a:b] + other[c:d]]
    return fold(out)


def main_elements(wrapper: list[tuple[str, bool]]) -> list[str]:
    """Elements of the wrapper that hold articles, the best first: ``article``,
    ``main``, then those named like one; of equals, those on every page first."""
    found: dict[str, tuple[int, bool]] = {}
    around: list[str] = []
    for token, optional in wrapper:
        tag, _, role = token.partition(".")
        if token[0] == "/":
            leave(around, token[1:])
        elif token != "#":
            enter(around, token)
            if (tag in ("article", "main") or role == "main") and tag in CONTAINERS and not any(is_aside(e, False) for e in around):
                found[token] = min(found.get(token, (3, True)), (("article", "main").index(tag) if tag in ("article", "main") else 2, optional))
    return sorted(found, key=lambda e: (found[e], e))


def extract(page: str, elements: list[str], template: frozenset[int]) -> str:
    """Text of the first of ``elements`` that the page has, one line a block; of
    the whole page if it has none of them.

    Slots of the template are left out, but for headings.  Where they make up
    half of the text or more, the host's pages are copies of one article, and
    they stay."""
    texts: dict[str, list[tuple[str, bool]]] = {e: [] for e in ["", *elements]}
    seen = {""}
    for token, around, text in walk(page):
        if token != "#":
            seen.add(token)
            continue
        fixed = bool(template) and slot(around, text) in template and around[-1:] != [] and around[-1].partition(".")[0] not in HEADINGS
        for name, lines in texts.items():
            at = around.index(name) if name in around else -1
            if (at >= 0 or not name) and not any(is_aside(e, at >= 0) for e in around[at + 1 :]):
                lines.append((text, fixed))
    lines = texts[next((e for e in elements if e in seen), "")]
    if 2 * sum(len(t) for t, fixed in lines if fixed) >= sum(len(t) for t, _ in lines):
        return "\n".join(t for t, _ in lines)
    return "\n".join(t for t, fixed in lines if not fixed)


def _host_wrappers(pages: DataFrame, least_pages: int) -> DataFrame:
    """``(host, elements, template)``: where each host keeps its articles, and
    the slots that are equal on all of its pages, if it has enough of them.

    Pages are reduced to their different token streams, and those of a host are
    aligned in parts before the parts are, so no task gets a large host whole."""

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[tuple[str, str | None, int | None]] = Counter()
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                stream, slots = [], set()
                for token, around, text in walk(page):
                    stream.append((token, False))
                    if text and not any(is_aside(e, True) for e in around):
                        slots.add(slot(around, text))
                found[host, "\n".join(t for t, _ in fold(stream)), None] += 1
                found.update((host, None, s) for s in slots)
            columns = list(zip(*found, strict=True)) or [()] * 3
            yield pa.record_batch([*(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)), pa.array(found.values(), pa.int64())], ["host", "stream", "slot", "n"])

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for (host, part), own in groupby(rows, key=lambda r: r[:2]):
            wrapper: list[tuple[str, bool]] = []
            for _, _, stream in own:
                wrapper = align(wrapper, [(t.removesuffix("?"), t[-1:] == "?") for t in stream.split("\n") if t])
            yield pa.record_batch([pa.array([host]), pa.array([part], pa.int64()), pa.array(["\n".join(t + "?" * optional for t, optional in wrapper)])], ["host", "part", "stream"])

    counted = pages.select("host", "html").mapInArrow(reduced, "host string, stream string, slot long, n long")
    counted = counted.groupBy("host", "stream", "slot").agg(F.sum("n").alias("n")).checkpoint(eager=True)
    streams = counted.where("stream is not null")
    wrappers = streams.select("host", F.pmod(F.xxhash64("stream"), F.lit(64)).alias("part"), "stream")
    for keys in (["host", "part"], ["host"]):
        wrappers = wrappers.repartition(*keys).sortWithinPartitions("host", "part", "stream").mapInArrow(infer, "host string, part long, stream string")
        wrappers = wrappers.withColumn("part", F.lit(0).cast("long")) if keys == ["host", "part"] else wrappers

    elements = wrappers.mapInArrow(_best_elements, "host string, elements string")
    size = streams.groupBy("host").agg(F.sum("n").alias("pages")).where(F.col("pages") >= least_pages)
    template = counted.where(F.col("slot").isNotNull() & (F.col("n") >= least_pages)).join(size, "host").where("n = pages").groupBy("host").agg(F.collect_list("slot").alias("template"))
    return elements.join(template, "host", "left")


def _best_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers = ([(t.removesuffix("?"), t[-1:] == "?") for t in stream.split("\n") if t] for stream in batch.column(2).to_pylist())
        yield pa.record_batch([batch.column(0), pa.array([json.dumps(main_elements(w)) for w in wrappers], pa.string())], ["host", "elements"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_pages: int = 5, most_hosts_sent: int = 100_000) -> DataFrame:
    """One row per page: its id, its url, ``text`` and ``n_chars``.

    ``text`` is the article, one line for each block, with character references
    decoded and white space in a block turned into single spaces.  A null or
    empty page gives an empty text, and repeated rows give equal ones.  Pages
    without a url form a host of their own.  Other columns are ignored.

    Text that stands in the same place on all pages of a host is left out if it
    has at least ``least_pages``.  What is known of the hosts goes to every task
    while there are at most ``most_hosts_sent``; otherwise pages are joined with
    it by host, where Spark splits large ones."""
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[^:/?#]*:?//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"), host.alias("host"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True)
            texts = [extract(page, json.loads(elements), frozenset(template or ())) for page, elements, template in known]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    wrappers = _host_wrappers(pages, least_pages).checkpoint(eager=True)
    size = wrappers.agg(F.count(F.lit(1)), F.sum(F.greatest(F.size("template"), F.lit(0)))).first()
    wrappers = F.broadcast(wrappers) if size[0] + (size[1] or 0) <= most_hosts_sent else wrappers
    joined = pages.join(wrappers, "host").select("id", "url", "html", "elements", "template")
    return joined.mapInArrow(rows, f"id {kinds['id']}, url {kinds['url']}, text string, n_chars long").withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each of ``pages``."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
