"""Main text of web pages, with each site's template removed.

Every element is hashed with all it holds.  One that recurs on a host in several different
articles belongs to the site's template, and its text is deleted from every page.  Copies of
an article count as one, so they stay whole.  Menus, adverts, forms and reader comments that
differ from page to page are known by their tags, roles and class names.  Where a page marks
its article, only that is read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import bitmaps
from paceline.sources.storage import materialize
from paceline.sources.tables import read_table

#: Different articles of a host in which a template's subtree recurs at least.
LEAST_ARTICLES = 5
#: How many times as large a share of its own host's pages a template's text stands on, compared with other hosts that hold it.
OWN_HOST = 4

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dd dt td th".split())
_BLOCKS = _PARAGRAPHS | frozenset("address article aside body details div dl fieldset figure footer form header hr html li main nav ol section summary table tbody thead tfoot tr ul".split())
_ARTICLES = frozenset(("article", "main"))
#: Elements that never hold an article's text.
_ASIDE = frozenset("head script style noscript template iframe object svg nav aside footer form button select textarea dialog menu".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
#: Class names and ids that mark such elements, unless these hold most of the article.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav navbar navigation"
    " newsletter notice popup promo related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

#: Words that such names are often compounded with, as in ``site-footer`` or ``comment-list``.
_LAYOUT_WORDS = frozenset(
    "site page main top bottom left right primary secondary global sticky inline post article block box area section panel slot unit bar list item items links posts"
    " wrap wrapper container form signup button buttons icons media network text label notice message".split()
)


def _names_aside(name: str) -> bool:
    """True for a class name or id that is a word for page furniture, or is made of such words and layout words only."""
    parts = [p for p in re.split(r"[^a-z0-9]+", name) if p and not p.isdigit()]
    return not _ASIDE_NAMES.isdisjoint(parts) and all(p in _ASIDE_NAMES or p in _LAYOUT_WORDS for p in parts)


class _Element:
    __slots__ = ("tag", "parts", "aside", "never", "article", "inline", "begin", "number", "mark")

    def __init__(self, tag: str, aside: bool, never: bool, article: bool, inline: bool = False, begin: int = 0, number: int = 0):
        self.tag, self.aside, self.never, self.article, self.inline, self.begin, self.number = tag, aside, never, article, inline, begin, number
        self.parts: list[bytes] = []
        self.mark: int | None = None


class _Page(HTMLParser):
    """Text blocks of one page with the elements around them.  Names of elements with a number in ``wrappers`` are ignored."""

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.open = [_Element("", False, False, False)]
        self.text: list[str] = []
        self.blocks: list[tuple[str, list[_Element]]] = []
        self.has_article = False
        self.elements = 0
        #: Characters in paragraphs so far, and between which of them articles and elements known by name lie.
        self.written = 0
        self.spans: dict[str, list[tuple[int, int, bool]]] = {"article": [], "main": []}
        self.named: dict[int, tuple[int, int]] = {}

    def flush(self) -> None:
        block = " ".join("".join(self.text).split())
        self.text = []
        if block:
            self.blocks.append((block, self.open[1:]))

    def shut(self, depth: int) -> None:
        """Close all elements from ``depth`` on; each one's hash covers its tag and all it holds."""
        while len(self.open) > depth:
            element = self.open.pop()
            digest = hashlib.blake2b(b"\0".join((element.tag.encode(), *element.parts)), digest_size=8).digest()
            parent = self.open[-1]
            parent.parts.append(digest)
            if element.tag in _ARTICLES and not element.never:
                self.spans[element.tag].append((element.begin, self.written, element.aside))
            if element.number in self.named:
                self.named[element.number] = (element.begin, self.written)
            if element.tag not in ("html", "body") and not element.inline:
                element.mark = int.from_bytes(digest, "little", signed=True)

    def around_article(self) -> frozenset[int]:
        """Numbers of elements known by name that hold most of the article, or of all paragraphs if none is marked.

        Reader comments can be marked as articles too, so one outside such elements comes first.
        """
        spans = self.spans["article"] or self.spans["main"] or [(0, self.written, False)]
        begin, end, _ = max(spans, key=lambda span: (not span[2] and span[1] > span[0], span[1] - span[0]))
        return frozenset(n for n, (lo, hi) in self.named.items() if 2 * (min(hi, end) - max(lo, begin)) > end - begin)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.flush()
        if tag in _VOID:
            if tag == "br":
                self.text.append(" ")
            return
        if tag in _ARTICLES or tag == "body":
            # An article cannot lie in a menu: one that is open was never closed.
            self.shut(next((i for i, e in enumerate(self.open) if e.tag in ("head", "nav", "form", "p")), len(self.open)))
        elif tag in _BLOCKS:
            last = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag in _BLOCKS), 0)
            if self.open[last].tag == "p" or (tag == "li" and self.open[last].tag == "li"):
                self.shut(last)
        parent = self.open[-1]
        given = {k: v or "" for k, v in attrs}
        names = f"{given.get('class', '')} {given.get('id', '')}".lower().split() if given else ()
        never = tag in _ASIDE or (tag == "header" and not parent.article) or "hidden" in given or given.get("role") in _ASIDE_ROLES
        self.elements += 1
        aside = never
        if tag not in ("html", "body") and any(map(_names_aside, names)) and self.elements not in self.wrappers:
            aside = True
            self.named[self.elements] = (0, 0)
        self.has_article |= tag in _ARTICLES and not (parent.aside or aside)
        inline = parent.inline or parent.tag in _PARAGRAPHS
        self.open.append(_Element(tag, parent.aside or aside, parent.never or never, parent.article or tag in _ARTICLES, inline, self.written, self.elements))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.flush()
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), 0)
        if at:
            self.shut(at)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].aside:
            self.text.append(data)
        if not data.isspace():
            if not self.open[-1].never and (self.open[-1].inline or self.open[-1].tag in _PARAGRAPHS):
                self.written += len(data)
            self.open[-1].parts.append(data.encode("utf-8", "replace"))


def read_page(html: str) -> list[tuple[str, list[int]]]:
    """Blocks of the article, each with the hashes of elements around it."""
    wrappers: frozenset[int] = frozenset()
    while True:
        page = _Page(wrappers)
        page.feed(html)
        page.close()
        page.flush()
        page.shut(1)
        found = page.around_article()
        if not found:
            break
        wrappers |= found
    return [
        (text, [e.mark for e in around if e.mark is not None])
        for text, around in page.blocks
        if not page.has_article or (around and around[-1].article)
    ]


def _articles(blocks: list[dict], counts: dict[int, int], own: set[int]) -> dict[int, float]:
    """For each element of a page with a block of ``own``, the share that the page has in one article.

    A page whose text, apart from the element, stands on ``n`` pages is an ``n``-th of an
    article.  ``n`` is the median over the characters of that text.
    """
    shares = {}
    pages = sorted((counts.get(b["block"], 1), b["size"], frozenset(b["marks"])) for b in blocks)
    for mark in {m for b in blocks if b["block"] in own for m in b["marks"]}:
        rest = [(n, size) for n, size, marks in pages if mark not in marks] or [(n, size) for n, size, _ in pages]
        left = sum(size for _, size in rest) / 2
        for n, size in rest:
            left -= size
            if left <= 0:
                break
        shares[mark] = 1 / n
    return shares


def _templates(rows: DataFrame) -> DataFrame:
    """``host``, ``page`` and ``template``, the hashes of the page's elements that belong to its host's template."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("block", pa.int64()), ("size", pa.int64()), ("marks", pa.list_(pa.int64()))]))
        key = lambda text: int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
        for batch in batches:
            found = [[{"block": key(text), "size": len(text), "marks": marks} for text, marks in read_page(x)] for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind)], ["host", "page", "blocks"])

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (blocks, counts) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                found = _articles(blocks, {c["block"]: c["pages"] for c in counts}, {c["block"] for c in counts if c["own"]})
                same = pa.array([i] * len(found), pa.int64())
                columns = [batch.column(0).take(same), batch.column(1).take(same), pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["host", "page", "mark", "share"])

    blocks = "blocks array<struct<block: long, size: long, marks: array<long>>>"
    pages = materialize(rows.select("host", "page", "html").mapInArrow(elements, f"host string, page long, {blocks}").dropDuplicates(["host", "page"]))
    held = pages.select("host", "page", F.explode(F.array_distinct("blocks.block")).alias("block"))
    sizes = pages.groupBy("host").agg(F.count("*").alias("size"))
    common = materialize(held.groupBy("host", "block").agg(F.count("*").alias("pages")).join(sizes, "host"))
    # Text that other hosts hold about as often was copied there, like a quotation; it is no template of this host.
    spread = common.groupBy("block").agg(F.sum("pages").alias("all"), F.sum("size").alias("sizes"), F.max("pages").alias("most")).where(f"most >= {LEAST_ARTICLES}")
    own = F.col("pages") * (F.col("sizes") - F.col("size")) >= OWN_HOST * (F.col("all") - F.col("pages")) * F.col("size")
    own = common.where(f"pages >= {LEAST_ARTICLES}").join(spread, "block").where(own).select("host", "block", F.lit(True).alias("own"))
    common = common.where("pages > 1").join(own, ["host", "block"], "left").withColumn("own", F.coalesce("own", F.lit(False)))
    counts = held.join(common, ["host", "block"]).groupBy("host", "page").agg(F.collect_list(F.struct("block", "pages", "own")).alias("counts"))
    marks = materialize(pages.join(counts, ["host", "page"]).select("host", "page", "blocks", "counts").mapInArrow(shares, "host string, page long, mark long, share double"))
    # Shares are fractions, whose sum may fall short by a rounding error.
    template = marks.groupBy("host", "mark").agg(F.sum("share").alias("articles")).where(F.col("articles") > LEAST_ARTICLES - 1e-6)
    return marks.join(template, ["host", "mark"]).groupBy("host", "page").agg(F.collect_list("mark").alias("template"))


def main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Replace ``html`` by ``text``: the blocks of the main text in page order, joined by blank lines.

    White space within a block becomes single spaces and character references are decoded.
    A null or empty page has empty text.  Pages without a URL form one host.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), host.alias("host"), F.coalesce(html, F.lit("")).alias("html")).withColumn("page", F.xxhash64("html"))

    templates = materialize(_templates(rows))
    # Most pages hold no template element, and their texts need not be shuffled.
    shared = pages.sparkSession.sparkContext.broadcast(bitmaps.build(templates, "page"))

    def chosen(batches: Iterator[pa.RecordBatch], joined: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(bitmaps.maybe(shared.value, batch.column(3).to_numpy()) == joined))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("marks", pa.list_(pa.int64()))]))
        for batch in batches:
            found = [[{"text": text.encode("utf-8", "replace").decode(), "marks": marks} for text, marks in read_page(x)] for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(found, kind)], ["row", "host", "page", "blocks"])

    row = rows.schema["row"].dataType.simpleString()
    parsed = lambda joined: rows.mapInArrow(
        lambda batches: blocks(chosen(batches, joined)), f"row {row}, host string, page long, blocks array<struct<text: string, marks: array<long>>>"
    )
    columns = [F.col("row")[c].alias(c) for c in kept]
    text = lambda kept_blocks: F.array_join(F.transform(kept_blocks, lambda b: b["text"]), "\n\n").alias("text")
    own = F.filter("blocks", lambda b: ~F.arrays_overlap(b["marks"], F.coalesce("template", F.array().cast("array<long>"))))
    cleaned = parsed(True).join(templates, ["host", "page"], "left").select(*columns, text(own))
    return parsed(False).select(*columns, text(F.col("blocks"))).unionByName(cleaned)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length in characters, ``n_chars``, of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
