"""Main text of web pages, found by deducing each site's page template.

Pages of one host come from a template, filled with different content. Tokens of
the template (elements by their path, and fixed texts) occur together: across
the pages of the host they have the same *occurrence vector*, the number of
occurrences on each page. Tokens with equal vectors form an equivalence class;
classes that most pages share make up the template, nested as their elements
are. Content lies in the slots between them.

An occurrence vector has an entry for each page of a host, which is too long to
hold for a large site. It is replaced by a fingerprint, the exclusive or of a
hash for each page and count, which Spark aggregates in parts like any sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import map_batches

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that have no content and no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
UNREAD = frozenset("""head title script style noscript template iframe object svg canvas button select textarea input form nav aside
    footer dialog menu""".split())
#: Elements that hold the article.
MAIN = frozenset(["article", "main"])
#: Words in a class, id or role that mark menus, adverts, notices, comments and the like.
CHROME = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies
    disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Page headers; inside an article they hold its title.
HEADER = frozenset(["header"])

_NAME = re.compile(r"[a-z0-9]+")
#: A comment, a tag with its attributes, or a declaration.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z!?][^>]*(?:>|\Z)""", re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements whose content is no markup, with the end that closes them.
_RAW = {tag: re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE) for tag in ("script", "style", "title", "textarea")}
_ENDED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}


@dataclass
class Element:
    """An open element: its tag, its path of blocks, and what lies around it."""

    tag: str
    path: str = ""
    in_main: bool = False
    unread: bool = False
    #: Whether the name of an element around it marks it as no part of the article.
    marked: bool = False
    in_link: bool = False


class Page:
    """Blocks of text of a page with the elements that they lie in."""

    def __init__(self, html: str):
        self.stack = [Element("")]
        #: Path, whether in the article, whether in an element that isn't read, text, and characters in links.
        self.blocks: list[tuple[str, bool, bool, str, int]] = []
        self.paths: dict[str, int] = {}
        self.pieces: list[str] = []
        self.link_chars = 0
        at = 0
        while markup := _MARKUP.search(html, at):
            self._text(html[at : markup.start()])
            at = markup.end()
            end, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if end:
                self._end(tag)
            elif tag in _RAW:
                close = _RAW[tag].search(html, at)
                at = close.end() if close else len(html)
            else:
                self._start(tag, attributes)
        self._text(html[at:])
        self._end_block()

    def _text(self, data: str) -> None:
        if data:
            self.pieces.append(unescape(data) if "&" in data else data)
            if self.stack[-1].in_link:
                self.link_chars += len(data)

    def _end_block(self) -> None:
        if self.pieces:
            text, inner = " ".join("".join(self.pieces).split()), self.stack[-1]
            if text:
                self.blocks.append((inner.path, inner.in_main, inner.unread or inner.marked, text, self.link_chars))
            self.pieces, self.link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.pieces.append(" ")
        is_block = tag in BLOCKS
        if is_block:
            self._end_block()
            self._close_implied(_ENDED_BY.get(tag, {"p"}))
        if tag in VOID:
            return
        around, named = self.stack[-1], ""
        # A heading's id is made from its words, so it says nothing about the part of the page.
        if "=" in attributes and not (tag in HEADINGS and "class" not in attributes.lower()):
            named = " ".join("".join(m) for m in _NAMED.findall(attributes))
        words = set(_NAME.findall(named.lower())) if named else frozenset()
        unread = around.unread or tag in UNREAD or (tag in HEADER and not around.in_main)
        if tag in MAIN:
            # Layout wrappers have names such as "with-sidebar"; articles within an article are its comments or teasers.
            within = any(e.tag == "article" for e in self.stack)
            marked = around.marked and within
            # Some servers wrap the whole page in one form.
            unread = around.unread and (within or any(e.tag != "form" and e.tag in UNREAD | HEADER for e in self.stack))
        else:
            marked = around.marked or (bool(words & HEADER) and not around.in_main) or (bool(words & CHROME) and tag not in ("html", "body"))
        path = f"{around.path}/{tag}.{named}" if is_block and named else f"{around.path}/{tag}" if is_block else around.path
        self.stack.append(Element(tag, path, around.in_main or tag in MAIN, unread, marked, around.in_link or tag == "a"))
        if is_block:
            self.paths[path] = self.paths.get(path, 0) + 1

    def _close_implied(self, ended: set[str]) -> None:
        """End the paragraph or list item that a new block ends without an end tag."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in ended:
                del self.stack[i:]
            elif self.stack[i].tag in BLOCKS:
                return

    def _end(self, tag: str) -> None:
        is_block = tag in BLOCKS
        if is_block:
            self._end_block()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
            if self.stack[i].tag in BLOCKS and not is_block:
                return


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of each page: its elements by path, and its texts outside the article by path and text."""
    for batch in batches:
        for host, page, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            parsed = Page(html or "")
            tokens = {(path, None): [n, 0, 0] for path, n in parsed.paths.items()}
            for path, in_main, _, text, link_chars in parsed.blocks:
                element = tokens.setdefault((path, None), [1, 0, 0])
                element[1] += len(text)
                element[2] += link_chars
                if not in_main:
                    tokens.setdefault((path, text), [0, 0, 0])[0] += 1
            if tokens:
                n, chars, links = (pa.array([t[i] for t in tokens.values()], pa.int64()) for i in range(3))
                yield pa.record_batch({"host": pa.array([host] * len(tokens), pa.string()), "page": pa.array([page] * len(tokens), pa.int64()), "path": [p for p, _ in tokens],
                                       "text": pa.array([t for _, t in tokens], pa.string()), "n": n, "chars": chars, "links": links})


def site_templates(pages: DataFrame, support: float) -> DataFrame:
    """The template of every host: ``elements`` that frame slots, slots of ``links``, and ``fixed`` texts.

    ``pages`` has ``host``, ``page`` (a number that is equal for equal html)
    and ``html``. A class belongs to the template if at least two pages and the
    share ``support`` of the host's pages have it. Hosts without one are absent.
    """
    tokens = map_batches(pages, _tokens, "host string, page long, path string, text string, n long, chars long, links long")
    # Equal pages are one page: a copied article is no part of the template.
    once = tokens.groupBy("host", "path", "text", "page").agg(*[F.max(c).alias(c) for c in ("n", "chars", "links")])
    vectors = once.groupBy("host", "path", "text").agg(
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count(F.lit(1)).alias("pages"), F.sum("n").alias("n"),
        F.sum("chars").alias("chars"), F.sum("links").alias("links"))
    sizes = pages.groupBy("host").agg(F.count_distinct("page").alias("host_pages"))
    common = vectors.join(sizes, "host").where((F.col("pages") >= 2) & (F.col("pages") >= support * F.col("host_pages")))
    token = F.struct("path", "text", (2 * F.col("links") > F.col("chars")).alias("linked"))
    classes = common.groupBy("host", "vector", "pages", "n").agg(F.collect_list(token).alias("tokens"))
    # A class of one token says nothing about what belongs together.
    valid = classes.where(F.size("tokens") > 1).select("host", F.explode("tokens").alias("t"))
    element, fixed = F.col("t.text").isNull(), F.col("t.text").isNotNull()
    return valid.groupBy("host").agg(
        F.collect_set(F.when(element, F.col("t.path"))).alias("elements"),
        F.collect_set(F.when(element & F.col("t.linked"), F.col("t.path"))).alias("links"),
        F.collect_set(F.when(fixed, F.concat_ws("\n", "t.path", "t.text"))).alias("fixed"))


def main_text(html: str, elements: set[str], links: set[str], fixed: set[str]) -> str:
    """Text of the slots that hold the article, given the site's template."""
    blocks = Page(html).blocks
    slots = []
    for path, in_main, unread, text, _ in blocks:
        slot = path
        while slot and slot not in elements:
            slot = slot.rpartition("/")[0]
        template = not in_main and (slot in links or f"{path}\n{text}" in fixed)
        if not unread and not template:
            slots.append((in_main, text))
    if any(in_main for in_main, _ in slots):
        slots = [s for s in slots if s[0]]
    return "\n\n".join(text for _, text in slots)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)
        texts = [main_text(html or "", set(elements or ()), set(links or ()), set(fixed or ())) for html, elements, links, fixed in rows]
        yield pa.record_batch({"key": batch.column(0), "text": pa.array(texts, pa.string())})


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 support: float = 0.5) -> DataFrame:
    """``id_col``, ``url_col`` and ``text``, the page's article as blocks with an empty line between them.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    left out by what the site's template shows and by their element names; an
    article's own text always stays, even if other pages repeat it. Null html
    gives an empty text. Pages without a host, and hosts with a single page, have
    no template and go by names alone. Repeated rows give repeated results.
    Other columns are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.struct(id_col, url_col).alias("key"), host.alias("host"), F.xxhash64(html_col).alias("page"), F.col(html_col).alias("html"))
    templates = site_templates(rows.where("host <> ''").select("host", "page", "html"), support)
    framed = rows.join(templates, "host", "left").select("key", "html", "elements", "links", "fixed")
    out = map_batches(framed, _extract, f"key {rows.schema['key'].dataType.simpleString()}, text string")
    return out.select(F.col(f"key.{id_col}"), F.col(f"key.{url_col}"), "text")
