"""Main text of web pages, with site templates removed.

A page's markup says much about what is not article text.  What it does not
say, the site does: element subtrees are hashed and counted over the pages of
each host, and those that recur on many of its pages are template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.staging import staged
from shopstream.session import ship_package
from shopstream.sources.tables import read_table

#: A subtree is template if so many pages of its host with different texts
#: hold it, and at least this share of them.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.1

#: The share for subtrees in articles, whose true passages recur as well.
ARTICLE_TEMPLATE_SHARE = 0.5

ARTICLE_TAGS = frozenset({"article", "main"})

#: Elements that never hold article text.
SKIPPED_TAGS = frozenset({
    "head", "script", "style", "noscript", "template", "nav", "menu", "footer", "aside", "form", "button",
    "select", "textarea", "iframe", "object", "svg", "canvas", "dialog", "audio", "video"})

#: Names that mark an element as no article text; see :func:`_is_named_apart`.
SKIPPED_NAMES = frozenset({
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "popup", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe"})

#: Words that make a longer name of one of the above, as in `comments-area` or `share-buttons`.
NAME_PARTS = frozenset({
    "area", "bar", "block", "box", "button", "buttons", "container", "content", "form", "icons", "inner", "item",
    "items", "label", "link", "links", "list", "message", "outer", "panel", "post", "posts", "reader", "readers",
    "section", "signup", "slot", "text", "thread", "title", "unit", "user", "widget", "wrap", "wrapper"})

#: Elements whose text stands in lines of its own.
BLOCK_TAGS = frozenset({
    "address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"})

#: Elements without content.
VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"})

#: Start tags that end an open element of these kinds, up to the nearest container.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset({"ul", "ol", "dl", "table", "select", "html"})

_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")

PARSED = ("page_id bigint, url string, host string, body bigint, subtrees array<bigint>,"
          " blocks array<struct<text: string, within: array<bigint>>>")


#: Elements whose ids are often made from their headings.
TITLED_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6", "section"})


def _is_named_apart(tag: str, attrs: list[tuple[str, str | None]], article: bool) -> bool:
    """Whether an element's class, role or id says that it holds no article text.

    In an article a name must say nothing else: names such as `share-prices` may
    come from its text.  Elsewhere one word in a name is enough.  The ids of
    headings and sections never count.
    """
    kinds = ("class", "role") if tag in TITLED_TAGS else ("class", "role", "id")
    for name in " ".join(value for kind, value in attrs if value and kind in kinds).split():
        words = {word.lower() for word in _NAME.findall(name)}
        if not words.isdisjoint(SKIPPED_NAMES) and (not article or words <= SKIPPED_NAMES | NAME_PARTS):
            return True
    return False


#: Elements in articles that are never judged by themselves: many articles share a heading.
UNJUDGED_TAGS = ARTICLE_TAGS | TITLED_TAGS - {"section"}


class _Element:
    __slots__ = ("tag", "skipped", "article", "content", "hash")

    def __init__(self, tag: str, skipped: bool, article: bool):
        self.tag, self.skipped, self.article = tag, skipped, article
        self.content: list[str] = []
        self.hash = 0


class PageParser(HTMLParser):
    """Text blocks of a page, each with the elements around it, and all subtree hashes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element("html", False, False)
        self.open = [self.root]
        self.subtrees: list[_Element] = []
        self.blocks: list[tuple[str, list[_Element]]] = []
        self.parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_block()
            self._end_open({"p"}, CONTAINERS | ARTICLE_TAGS | {"td", "th", "div", "section"})
        elif tag == "br":
            self.parts.append(" ")
        if tag in ENDED_BY:
            self._end_open(ENDED_BY[tag], CONTAINERS)
        if tag in VOID_TAGS or tag == "html":
            return
        above = self.open[-1]
        article = above.article or tag in ARTICLE_TAGS
        skipped = (above.skipped or tag in SKIPPED_TAGS or tag == "header" and not article
                   or tag not in ("body", "main") and _is_named_apart(tag, attrs, article))
        self.open.append(_Element(tag, skipped, article))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_block()
        self._end_open({tag}, ())

    def handle_data(self, data):
        element = self.open[-1]
        element.content.append(data)
        if not element.skipped:
            self.parts.append(data)

    def close(self):
        super().close()
        self._end_block()
        while len(self.open) > 1:
            self._end_last()

    def _end_open(self, tags, within) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` holds it back."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                while len(self.open) > at:
                    self._end_last()
                return
            if self.open[at].tag in within:
                return

    def _end_last(self) -> None:
        import xxhash
        done = self.open.pop()
        if done.skipped != self.open[-1].skipped:
            self._end_block()
        digest = xxhash.xxh64_intdigest(f"{done.tag} {' '.join(''.join(done.content).split())}") - (1 << 63)
        done.hash = digest & ~1 | done.article  # odd in articles, where subtrees are counted apart
        self.open[-1].content.append(f"<{done.hash}>")
        if not done.article and done.tag not in ("body", "head"):
            self.subtrees.append(done)

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((text, self.open[1:]))


def parse_page(html: str | None) -> tuple[list[tuple[str, list[int]]], list[int]]:
    """Text blocks with the subtree hashes around each, and the page's subtree hashes.

    If a page has an article, only its text counts.
    """
    parser = PageParser()
    parser.feed(_CUT_TAG.sub("", html or ""))
    parser.close()
    inside = [(text, [element.hash for element in around if element.article and element.tag not in UNJUDGED_TAGS])
              for text, around in parser.blocks if any(element.article for element in around)]
    blocks = inside or [(text, [element.hash for element in around if element.tag != "body"])
                        for text, around in parser.blocks]
    return blocks, sorted({element.hash for element in parser.subtrees}.union(*(within for _, within in inside)))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Every page's blocks, subtree hashes, host and a hash of its text."""
    ship_package(pages.sparkSession)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        kind = pa.list_(pa.struct([("text", pa.string()), ("within", pa.list_(pa.int64()))]))
        for batch in batches:
            found = [parse_page(html.as_py()) for html in batch["html"]]
            bodies = [xxhash.xxh64_intdigest("\n".join(text for text, _ in blocks)) - (1 << 63)
                      for blocks, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], batch["host"], pa.array(bodies, pa.int64()),
                 pa.array([subtrees for _, subtrees in found], pa.list_(pa.int64())),
                 pa.array([[{"text": text, "within": within} for text, within in blocks]
                           for blocks, _ in found], kind)],
                ["page_id", "url", "host", "body", "subtrees", "blocks"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return (pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), host.alias("host"),
                         F.col("html").cast("string")).mapInArrow(parsed, PARSED))


def site_templates(parsed: DataFrame) -> DataFrame:
    """``host`` and ``templates``, the hashes of subtrees that recur over its pages.

    Copies of a page count once.  A host has at most as many templates as its
    pages have subtrees on average, divided by ``TEMPLATE_SHARE``.
    """
    share = F.when(F.col("subtree").bitwiseAND(F.lit(1)) == 1, ARTICLE_TEMPLATE_SHARE).otherwise(TEMPLATE_SHARE)
    texts = parsed.groupBy("host").agg(F.count_distinct("body").alias("texts"))
    seen = (parsed.select("host", "body", F.explode("subtrees").alias("subtree")).distinct()
            .groupBy("host", "subtree").agg(F.count("*").alias("seen")).where(F.col("seen") >= TEMPLATE_PAGES))
    return (seen.join(texts, "host").where(F.col("seen") >= share * F.col("texts"))
            .groupBy("host").agg(F.collect_list("subtree").alias("templates")))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``, which also needs ``html``.

    Blocks of text stand in page order, one to a line, white space in them as
    single spaces.  Null and empty pages, and pages without article text, have
    empty text.  Repeated rows are answered each.  A url without a host counts
    as one host.
    """
    parsed = staged(parse_pages(pages), "parsed-pages")
    open_pages = F.exists("blocks", lambda block: F.size(block["within"]) > 0)
    none = F.array().cast("array<bigint>")
    # Written first, so that its size is known and a small table spares the pages a shuffle.
    templates = staged(site_templates(parsed), "site-templates")
    judged = (parsed.where(open_pages).join(templates, "host", "left")
              .withColumn("templates", F.coalesce("templates", none)))
    plain = parsed.where(~open_pages).withColumn("templates", none)
    kept = F.filter("blocks", lambda block: ~F.arrays_overlap(block["within"], F.col("templates")))
    return judged.select(*plain.columns).unionByName(plain).select(
        "page_id", "url", F.array_join(F.transform(kept, lambda block: block["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of the table ``pages`` and its length in code points."""
    return main_text(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
