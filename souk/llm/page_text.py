"""Main text of web pages, by wrappers inferred from pages of the same host.

Every page is read once into the blocks of text around its article, each with its
place: the tags and names that lead to it. Pages of a host whose article stands in
the same place share a template. Aligned by place, their blocks form the template's
wrapper, an expression without unions: blocks in order, optional if some pages lack
them, repeated if pages hold several, each a slot for text that changes from page
to page or a text that is always the same. Slots hold the article; a text that stands
in the same place on nearly every page is a notice and no part of it.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.batches import map_batches

# A text is part of a template if it stands on this share of its pages with different articles, and on so many of them.
ALWAYS, LEAST_PAGES = 0.9, 4
# A marked article has at least this share of the page's text; otherwise, and without a mark, the article is the
# innermost block with nearly all of it.
MARKED_SHARE, MAIN_SHARE = 0.3, 0.9
# Templates whose wrappers are sent to every task; more of them are joined by a shuffle.
MOST_BROADCAST = 100_000

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?/][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements that hold blocks and are closed properly on nearly every page.
_HOLDERS = {
    "html", "head", "body", "div", "section", "article", "main", "header", "footer", "nav", "aside", "form", "figure",
    "ul", "ol", "dl", "table", "blockquote", "details", "dialog", "menu", "select", "button", "title", "svg", "iframe",
}
# Items of lists and tables, which the next item ends, and elements that any block ends.
_ITEMS = {"li", "dt", "dd", "td", "th", "option"}
_LINES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "address", "caption", "figcaption", "legend", "summary"}
# Elements within a line; they don't part words.
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Elements, and words in their class, id or role, that are never part of an article.
_NEVER = {"head", "title", "nav", "footer", "aside", "form", "menu", "select", "button", "dialog", "svg", "iframe"}
_NEVER_NAMED = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies",
    "respond", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
    "widget", "widgets",
}
# A name that starts so tells what an element has around or inside it, not what it is.
_ABOUT = {"has", "have", "no", "not", "with", "without", "is", "hide", "show"}
_MARKED = {"article", "main"}


@dataclass
class Node:
    """An element of a page; ``place`` stands for the way to it, the same on all pages built alike."""

    parent: int
    tag: str
    key: str
    place: int
    named: bool  # by its name it is no part of an article
    size: int = 0  # characters of text within, clutter left out
    marked: bool = False  # holds an article or is one
    clutter: bool = False


@dataclass
class Page:
    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "", "", 0, False)])
    # Lines of text in order, each in pieces with the element that they stand in.
    lines: list[list[tuple[int, str]]] = field(default_factory=lambda: [[]])


def _key(tag: str, attributes: str) -> str:
    """Tag and names of an element, without digits, so that numbered elements are alike."""
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower()
    return " ".join([tag, *sorted(set(re.sub(r"\d+", "", names).split()))])


def _named_clutter(key: str) -> bool:
    words = [re.split(r"[-_]+", name) for name in key.split()[1:]]
    return any(parts[0] not in _ABOUT and not _NEVER_NAMED.isdisjoint(parts) for parts in words)


def read_page(page: str) -> Page:
    """Elements and lines of a page. Ends that match no open element are left out, missing ones are supplied."""
    out = Page()
    stack: list[tuple[str, int]] = [("", 0)]  # open elements with their nodes; unnamed inline ones have their parent's
    opened: dict[str, int] = {}

    def close() -> None:
        opened[stack.pop()[0]] -= 1

    def line() -> None:
        if out.lines[-1]:
            out.lines.append([])

    last = 0
    for found in _TOKEN.finditer(page):
        if found.start() > last:
            out.lines[-1].append((stack[-1][1], html.unescape(page[last : found.start()])))
        last = found.end()
        end, tag = found.group(2), (found.group(3) or "").lower()
        known = tag in _HOLDERS or tag in _ITEMS or tag in _LINES
        if not tag or not known and tag not in _INLINE:
            if tag:  # a break of some kind
                out.lines[-1].append((stack[-1][1], " "))
            continue
        if known:
            line()
        if end:
            if opened.get(tag):
                at = len(stack) - 1
                while stack[at][0] != tag and (tag in _HOLDERS or stack[at][0] not in _HOLDERS):
                    at -= 1
                while stack[at][0] == tag and len(stack) > at + 1:
                    close()
                if stack[at][0] == tag:  # no inline element or item ends the block around it
                    close()
            continue
        if known:
            while stack[-1][0] in _LINES or stack[-1][0] in _INLINE:
                close()
            if tag in _ITEMS and stack[-1][0] in _ITEMS:
                close()
            if tag == "body":
                while opened.get("head"):
                    close()
        key = _key(tag, found.group(4))
        if not found.group(4).endswith("/"):
            node = stack[-1][1]
            if known or key != tag:
                named = tag not in ("html", "body", *_MARKED) and _named_clutter(key)
                out.nodes.append(Node(node, tag, key, xxhash.xxh3_64_intdigest(key, seed=out.nodes[node].place), named))
                node = len(out.nodes) - 1
            stack.append((tag, node))
            opened[tag] = opened.get(tag, 0) + 1
    if last < len(page):
        out.lines[-1].append((stack[-1][1], html.unescape(page[last:])))
    return out


def main_place(page: Page) -> int:
    """Place of the article: a marked one, or else the innermost block with nearly all text. Marks clutter on the way."""
    nodes = page.nodes
    for node in reversed(nodes[1:]):
        nodes[node.parent].marked |= node.marked or node.tag in _MARKED
    inside = [False] * len(nodes)
    for k, node in enumerate(nodes[1:], 1):
        inside[k] = inside[node.parent] or node.tag in _MARKED
        # What holds the article isn't clutter, whatever its name.
        own = node.tag in _NEVER or (node.tag == "header" and not inside[k]) or node.named
        node.clutter = nodes[node.parent].clutter or (own and not node.marked)
    for line in page.lines:
        for k, text in line:
            if not nodes[k].clutter:
                nodes[k].size += len(text.strip())
    for node in reversed(nodes[1:]):
        nodes[node.parent].size += node.size
    for tag in ("article", "main"):
        marked = [n for n in nodes if n.tag == tag and n.size > MARKED_SHARE * nodes[0].size]
        if marked:
            return max(marked, key=lambda n: n.size).place
    main = 0
    for k, node in enumerate(nodes):
        if node.parent == main and node.tag in _HOLDERS and node.size >= MAIN_SHARE * max(nodes[0].size, 1):
            main = k
    return nodes[main].place


def article_lines(page: str) -> tuple[int, list[tuple[int, str, str]]]:
    """Place of a page's article, and place, name and text of each of its lines, without what is clutter by itself."""
    read = read_page(page)
    main = main_place(read)
    inside = []
    for node in read.nodes:
        inside.append(node.place == main or (node.parent >= 0 and inside[node.parent]))
    out = []
    for line in read.lines:
        kept = [(k, text) for k, text in line if inside[k] and not read.nodes[k].clutter]
        text = " ".join("".join(text for _, text in kept).split())
        if text:
            node = read.nodes[kept[0][0]]
            out.append((node.place, node.key, text))
    return main, out


def host_of(url: str = "url"):
    """Host of an address in lower case; empty for NULL or anything else."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))


def read_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, host, template`` and ``lines`` (place, name, text) of every page; none for a NULL or empty page."""
    rows = pages.select("page_id", "url", "html", host_of().alias("host"))
    lines = pa.list_(pa.struct([("place", pa.int64()), ("name", pa.string()), ("text", pa.string())]))

    def run(batch: pa.RecordBatch) -> dict:
        found = [article_lines(page or "") for page in batch["html"].to_pylist()]
        # Places are unsigned; Spark's numbers aren't.
        shown = [[{"place": place - 2**63, "name": name, "text": text} for place, name, text in some] for _, some in found]
        template = pa.array([main - 2**63 for main, _ in found], pa.int64())
        return {"page_id": batch["page_id"], "url": batch["url"], "host": batch["host"], "template": template, "lines": pa.array(shown, lines)}

    schema = "url string, host string, template long, lines array<struct<place: long, name: string, text: string>>"
    return map_batches(rows, run, f"page_id {dict(pages.dtypes)['page_id']}, {schema}")


def wrappers(read: DataFrame) -> DataFrame:
    """The wrapper of each template, from all its pages: ``host, template, pages, expression, always``.

    The expression shows what at least half of the pages have, ``?`` for optional,
    ``+`` for repeated and ``#text`` for a slot. ``always`` holds the texts, by place, that are the
    same on nearly all pages. Pages with the same article count once. Counts
    are summed up before they are brought together, so a host may hold any share of
    the pages; a wrapper is never longer than its pages.
    """
    template = ["host", "template"]
    same = F.xxhash64(F.transform("lines", lambda line: line["text"]))
    rows = read.select(*template, same.alias("page"), F.posexplode("lines").alias("position", "line"))
    rows = rows.select(*template, "page", "position", "line.place", "line.name", F.xxhash64("line.place", "line.text").alias("text"))
    total = rows.select(*template, "page").distinct().groupBy(*template).agg(F.count(F.lit(1)).alias("pages"))
    once = rows.groupBy(*template, "page", "place", "name", "text").agg(F.count(F.lit(1)).alias("times"), F.min("position").alias("position"))

    texts = once.groupBy(*template, "place", "text").agg(F.count(F.lit(1)).alias("n")).join(total, template)
    texts = texts.where((F.col("n") >= LEAST_PAGES) & (F.col("n") >= ALWAYS * F.col("pages")))
    texts = texts.groupBy(*template).agg(F.collect_set("text").alias("always"), F.collect_set("place").alias("fixed"))

    places = once.groupBy(*template, "page", "place", "name").agg(F.sum("times").alias("times"), F.min("position").alias("position"))
    places = places.groupBy(*template, "place", "name").agg(
        F.count(F.lit(1)).alias("n"), F.max("times").alias("times"), F.avg("position").alias("position")
    )
    places = places.join(total, template).where(2 * F.col("n") >= F.col("pages")).join(texts.select(*template, "fixed"), template, "left")
    slot = (F.col("times") > 1) | ~F.coalesce(F.array_contains("fixed", F.col("place")), F.lit(False))
    shown = F.concat(
        F.lit("<"), "name", F.lit(">"), F.when(slot, "(#text)").otherwise(""),
        F.when(F.col("times") > 1, "+").otherwise(""), F.when(F.col("n") < F.col("pages"), "?").otherwise(""),
    )
    places = places.groupBy(*template, "pages").agg(F.sort_array(F.collect_list(F.struct("position", "place", shown.alias("shown")))).alias("all"))
    expression = F.array_join(F.transform("all", lambda one: one["shown"]), " ")
    known = places.join(texts.drop("fixed"), template, "left")
    return known.select(*template, "pages", expression.alias("expression"), F.coalesce("always", F.array().cast("array<long>")).alias("always"))


def page_texts(read: DataFrame, known: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page that `read_pages` has read, by the wrappers ``known``.

    Text that belongs to the template is left out, unless it is more than half of
    the page's: then the pages are copies of one article. A page without text has
    an empty one.
    """
    fixed = known.where(F.size("always") > 0).select("host", "template", "always")
    if fixed.count() <= MOST_BROADCAST:
        fixed = F.broadcast(fixed)
    lines = F.col("lines")
    slots = F.filter(lines, lambda line: ~F.array_contains("always", F.xxhash64(line["place"], line["text"])))

    def text(lines) -> F.Column:
        return F.array_join(F.transform(lines, lambda line: line["text"]), " ")

    rows = read.join(fixed, ["host", "template"], "left").select("page_id", "url", text(lines).alias("all"), text(slots).alias("slots"))
    own = F.when(2 * F.length("slots") >= F.length("all"), F.col("slots")).otherwise(F.col("all"))
    return rows.select("page_id", "url", own.alias("text"))
