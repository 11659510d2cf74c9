"""Extracting the article of every web page, with the other pages of its host as witnesses.

A page is a stream of blocks, the texts between block-level tags.  Put one
behind another, the streams of a host have long stretches that return on page
after page: menus, notices and other furniture.  Sorting all suffixes of these
streams would bring equal stretches together; as only their first ``LONG``
words decide, suffixes are grouped by just these, which also spreads a large
host over all tasks.  What a stretch covers on pages of different titles is
furniture, and the unique runs between are kept.

Markup is the second witness.  Blocks in elements that hold no article are
never kept.  An article that a page marks as such is kept as it stands, because
quotes and copies return on other pages too; where a page marks none, the
returning stretches decide.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.session import ship_package
from harvestcast.sources.tables import materialize, read_table

LONG = 12
"""Words that a stretch needs before its return on another page says something."""
SALTS = 16

OPEN, ARTICLE, SIDE, HIDDEN = range(4)
"""Where a block stands: anywhere, in a marked article, in furniture, or not shown at all."""

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "script", "style", "svg", "input", "button", "select",
}
HIDDEN_TAGS = {"head", "title", "script", "style", "template", "noscript", "svg", "iframe", "object", "canvas", "audio", "video", "select", "textarea", "button"}
SIDE_TAGS = {"nav", "aside", "footer", "form", "dialog", "menu"}
SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "alert", "menu", "menubar"}
SIDE_NAMES = re.compile(
    r"(?:ads?|advert|advertisement|adsense|banner|sponsor|sponsored|promo|promotion|sidebar|aside|nav|navbar|navigation|menu|breadcrumbs?"
    r"|masthead|footer|cookies?|consent|gdpr|notice|alert|newsletter|subscribe|signup|popup|modal|overlay|comments?|discussion|replies"
    r"|related|recommended|share|sharing|social|pagination|pager)(?:[-_].*)?",
    re.IGNORECASE,
)
"""Class names and ids of furniture, alone or with a suffix such as ``-left``."""
COMMENT = re.compile(r"(?:comments?|reply|replies)(?:[-_].*)?", re.IGNORECASE)


TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>|(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/>"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
RAW_TAGS = {tag: re.compile(f"</{tag}(?=[\\s/>])|\\Z", re.IGNORECASE) for tag in ("script", "style", "title", "textarea", "iframe")}
"""Elements whose content is text up to their own end tag."""


class Page:
    """The shown blocks of a page in order (``texts``), where each of them stands (``stands``), and the page's title."""

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.stands: list[int] = []
        self.title = ""
        self._words: list[str] = []
        self._open: list[tuple[str, int]] = [("", OPEN)]
        self._count: dict[str, int] = {}
        at = 0
        while tag := TAG.search(html, at):
            self._text(html[at : tag.start()])
            at = tag.end()
            name = (tag[2] or "").lower()
            if tag[1]:
                self._end(name)
            elif name in RAW_TAGS:
                stop = RAW_TAGS[name].search(html, at).start()
                if name == "title" and not self.title:
                    self.title = unescape(html[at:stop])
                at = stop
            elif name:
                self._start(name, tag[3])
        self._text(html[at:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text and self._open[-1][1] != HIDDEN:
            self._words.append(text)

    def _end_block(self) -> None:
        if self._words:
            text = "".join(self._words)
            if text := " ".join((unescape(text) if "&" in text else text).split()):
                self.texts.append(text)
                self.stands.append(self._open[-1][1])
            self._words = []

    def _close(self, depth: int) -> None:
        for tag, _ in self._open[depth:]:
            self._count[tag] -= 1
        del self._open[depth:]

    def _stands(self, tag: str, attributes: str) -> int:
        """Where the blocks of a new element stand."""
        above = self._open[-1][1]
        if above in (SIDE, HIDDEN):
            return above
        given = {name.lower(): unescape(a or b or c) for name, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
        names = f"{given.get('class', '')} {given.get('id', '')}".split()
        if tag in HIDDEN_TAGS or "hidden" in given:
            return HIDDEN
        if tag in ("html", "body", "main", "article"):
            if any(map(COMMENT.fullmatch, names)):
                return SIDE
            return ARTICLE if tag == "article" else above
        if tag in SIDE_TAGS or (tag == "header" and above != ARTICLE) or given.get("role", "").lower() in SIDE_ROLES or any(map(SIDE_NAMES.fullmatch, names)):
            return SIDE
        return ARTICLE if given.get("itemprop", "").lower() == "articlebody" else above

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._words.append(" ")
        if tag not in INLINE:
            self._end_block()
            if self._count.get("p") or self._count.get(tag):
                self._end_before(tag)
        if tag not in VOID:
            stands = self._stands(tag, attributes)
            if stands != self._open[-1][1]:
                self._end_block()
            self._open.append((tag, stands))
            self._count[tag] = self._count.get(tag, 0) + 1

    def _end_before(self, tag: str) -> None:
        """Close a paragraph or list item that the page left open before a block that it can't hold."""
        for depth in range(len(self._open) - 1, 0, -1):
            name = self._open[depth][0]
            if name == "p" or name == tag == "li":
                return self._close(depth)
            if name not in INLINE:
                return None
        return None

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if self._count.get(tag):
            depth = len(self._open) - 1
            while self._open[depth][0] != tag:
                depth -= 1
            if self._open[-1][1] != self._open[depth - 1][1]:
                self._end_block()
            self._close(depth)


def stretches(sizes: list[int], long: int = LONG) -> set[tuple[int, int]]:
    """First and last block of the shortest stretches with ``long`` words that end or begin at each block."""
    found, first, words = set(), 0, 0
    for last, size in enumerate(sizes):
        words += size
        while words - sizes[first] >= long:
            words, first = words - sizes[first], first + 1
        if words >= long:
            found.add((first, last))
    last, words = len(sizes) - 1, 0
    for first in range(len(sizes) - 1, -1, -1):
        words += sizes[first]
        while words - sizes[last] >= long:
            words, last = words - sizes[last], last - 1
        if words >= long:
            found.add((first, last))
    return found


def code(text: str) -> int:
    """A 64-bit hash as Spark stores it."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _batch(rows: list[tuple], names: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, names.values(), strict=True)], [*names])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every page's stretches, each with a hash of its host and its blocks."""
    names = {"stretch": pa.int64(), "title": pa.int64(), "version": pa.int64(), "first": pa.int32(), "last": pa.int32(), "marked": pa.bool_()}
    for batch in batches:
        rows = []
        for version, host, html in zip(*batch.columns, strict=True):
            page = Page(html.as_py())
            title, texts, marked = code(page.title), page.texts, ARTICLE in page.stands
            for first, last in stretches([text.count(" ") + 1 for text in texts]):
                run = code("\n".join([host.as_py(), *texts[first : last + 1]]))
                rows.append((run, title, version.as_py(), first, last, marked))
        yield _batch(rows, names)


def site_furniture(pages: DataFrame) -> DataFrame:
    """Blocks of the pages without a marked article (``version`` names each) that their host shows under other titles too.

    A menu can stand on all pages of a large host, so the rows of a stretch
    are first combined where they are, and then joined under ``SALTS`` keys.
    """
    found = materialize(
        pages.where("host != ''").select("version", "host", "html").mapInArrow(
            _stretches, "stretch long, title long, version long, first int, last int, marked boolean"
        ),
        "page-stretches",
    )
    returning = (
        found.groupBy("stretch").agg(F.min("title").alias("a"), F.max("title").alias("b"))
        .where("a != b")
        .select("stretch", F.explode(F.array(*map(F.lit, range(SALTS)))).alias("salt"))
    )
    return (
        found.where("not marked").withColumn("salt", F.pmod("version", F.lit(SALTS)).cast("int"))
        .join(returning, ["stretch", "salt"])
        .groupBy(F.col("version").alias("of_version"))
        .agg(F.collect_set(F.struct("first", "last")).alias("covered"))
    )


def article(page: Page, covered: list[dict]) -> str:
    """The blocks to keep, one per line."""
    gone = {i for c in covered for i in range(c["first"], c["last"] + 1)}
    wanted = ARTICLE if ARTICLE in page.stands else OPEN
    return "\n".join(text for i, (text, at) in enumerate(zip(page.texts, page.stands, strict=True)) if at == wanted and i not in gone)


def _articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [article(Page(html.as_py()), covered.as_py() or []) for html, covered in zip(batch.column("html"), batch.column("covered"), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """The article text of every row of ``pages``: ``page_id``, ``url`` and ``text``, one line per block.

    Reads ``page_id``, ``url`` and ``html``.  A null page, and one without an
    article, has an empty text.  Pages without a host in their ``url`` are
    judged by their markup alone.  Repeated rows, and pages with the same
    title, are no witnesses against each other.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), html.alias("html"), F.xxhash64(host, html).alias("version"))
    covered = materialize(site_furniture(rows), "site-furniture")
    kind = pages.schema["page_id"].dataType.simpleString()
    return (
        rows.join(covered, F.col("version") == F.col("of_version"), "left").select("page_id", "url", "html", "covered")
        .mapInArrow(_articles, f"page_id {kind}, url string, text string")
    )


def page_articles(spark: SparkSession, base: str) -> DataFrame:
    """The article text of all web pages, and its length."""
    return extract_articles(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
