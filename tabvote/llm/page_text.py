"""Main text of web pages by a site style tree.

The DOMs of a host's pages are merged: elements with the same path of tags and
classes are one node.  A node matters when its text, and to a small part the markup
in that text, differ from page to page (entropy near 1), and does not when the host
repeats them, as it does menus, headers and footers.  The text an element holds itself
is a leaf of its own, so repeated text goes without what lies below or beside it, and a
branch goes only when all its leaves do.  Some side matter changes from page to page,
and a host may have few pages; so elements whose tag or class names them as menus,
headers, footers, sidebars, notices, adverts, forms or comments go in any case.  Pages
of a host with the same text count once, so copies of one article do not make it look
repeated.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.sources.tables import checked_broadcast, read_table

MIN_PAGES = 8            # different pages a node must occur on before its entropy says anything
MIN_IMPORTANCE = 0.3     # share of the entropy that all-different content would have

CONTENT_SHARE = 0.9      # of a node's importance that comes from its text, the rest from its markup

# A quote opens a value only after an equals sign.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"
                    r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)", re.S)
_NAME = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math"}
_NOT_TEXT = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "object", "canvas"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
           "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary",
           "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | _NOT_TEXT
_CLOSES_P = _BLOCKS - {"body", "html"}
# Elements that the next of their kind closes, up to the element that holds them.
_SIBLINGS = {tag: (kinds, holders) for kinds, holders in [
    ({"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dl"}), ({"tr"}, {"table", "thead", "tbody", "tfoot"}),
    ({"td", "th"}, {"tr", "table"}), ({"option"}, {"select"})] for tag in kinds}
# Words in a class, id or role that mark an element as not part of the text.
_SIDE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|advertising|banner|breadcrumb|breadcrumbs|comment|comments|consent|cookie|"
    r"cookies|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notices|pagination|popup|promo|"
    r"promoted|related|replies|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)


class Block(NamedTuple):
    """A block of text, its node in the style tree, the tags in it, and if a name marks it as side matter."""

    path: str
    text: str
    markup: str
    side: bool


def page_blocks(source: str | None, by_name: bool = True) -> list[Block]:
    """Blocks of a page in order; without ``by_name`` none is marked as side matter.

    White space in a block becomes one space.  Tags left open are closed by the next
    item of their list or table, or by the end of the element around them, and a page
    may end anywhere.
    """
    source = source or ""
    found: list[Block] = []
    open_tags: list[tuple[str, str, bool]] = []   # tag, path, side matter
    pieces, aside, tags = [], [], []              # text and side text of the block so far, and the tags in it
    at, path, side = 0, "", False

    def finish() -> None:
        for parts, marked in ((pieces, False), (aside, True)):
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append(Block(path, text, " ".join(tags), marked))
            parts.clear()
        tags.clear()

    def pop(to: int) -> None:
        nonlocal path, side
        if any(x[0] in _BLOCKS for x in open_tags[to:]):
            finish()
        del open_tags[to:]
        _, path, side = open_tags[-1] if open_tags else ("", "", False)

    def place(kinds: set[str], holders: set[str] = frozenset()) -> int | None:
        """The innermost open element of these kinds, unless a holder is open inside it."""
        for k in range(len(open_tags) - 1, -1, -1):
            if open_tags[k][0] in kinds:
                return k
            if open_tags[k][0] in holders:
                return None
        return None

    while match := _TOKEN.search(source, at):
        if match.start() > at:
            (aside if side else pieces).append(source[at:match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            if (opened := place({tag})) is not None:
                pop(opened)
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*(?:>|\Z)", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in _SIBLINGS and (opened := place(*_SIBLINGS[tag])) is not None:
            pop(opened)
        if tag in _BLOCKS:
            finish()
            if tag in _CLOSES_P and (opened := place({"p"})) is not None:
                pop(opened)
        elif tag == "br":
            (aside if side else pieces).append(" ")
        if tag in _VOID or match[3].rstrip().endswith("/") and tag not in _BLOCKS:
            continue
        names = " ".join(b or c or d for _, b, c, d in _NAME.findall(match[3]))
        if tag in _BLOCKS:
            path = f"{path}>{tag}" + (f".{'.'.join(sorted(names.split()))}" if names else "")
        elif not side:
            tags.append(tag)
        side = side or by_name and (tag in _NOT_TEXT or bool(names and tag not in ("html", "body", "article", "main") and _SIDE.search(names)))
        open_tags.append((tag, path, side))
    (aside if side else pieces).append(source[at:])
    finish()
    return found


def _digest(texts: list[str]) -> int:
    """Signed 64-bit hash of a list of texts without line feeds."""
    return int.from_bytes(xxhash.xxh64_digest("\n".join(texts).encode("utf-8", "replace")), "big", signed=True)


def _tree_rows(batches: Iterator[pa.RecordBatch], by_name: bool) -> Iterator[pa.RecordBatch]:
    """(host, page, path, kind, look) of each node of each page: hashes of its text and of its markup."""
    kinds = {"host": pa.string(), "page": pa.int64(), "path": pa.string(), "kind": pa.int32(), "look": pa.int64()}
    for batch in batches:
        rows = []
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            blocks, nodes = page_blocks(source, by_name), {}
            for block in blocks:
                nodes.setdefault(block.path, []).append(block)
            page = _digest([b.text for b in blocks if not b.side])
            for path, own in nodes.items():
                rows += [(host, page, path, 0, _digest([b.text for b in own])), (host, page, path, 1, _digest([b.markup for b in own]))]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], list(kinds))


def unimportant_nodes(pages: DataFrame, by_name: bool = True) -> DataFrame:
    """(host, paths): nodes of each host's style tree whose importance is low.

    Importance is the entropy of a node's text over the different pages that have it,
    divided by the logarithm of their number, and the same for its markup, weighed by
    ``CONTENT_SHARE``.  ``pages`` has host and html.
    """
    looks = (pages.mapInArrow(lambda b: _tree_rows(b, by_name), "host string, page long, path string, kind int, look long")
             .groupBy("host", "path", "kind", "look").agg(F.count_distinct("page").alias("n")))
    entropy = (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")) / F.log(F.sum("n"))
    share = F.when(F.col("kind") == 0, CONTENT_SHARE).otherwise(1 - CONTENT_SHARE)
    nodes = looks.groupBy("host", "path", "kind").agg(F.sum("n").alias("pages"), F.when(F.sum("n") > 1, entropy).otherwise(1.0).alias("entropy"))
    return (nodes.groupBy("host", "path").agg(F.min("pages").alias("pages"), F.sum(F.col("entropy") * share).alias("importance"))
            .where((F.col("pages") >= MIN_PAGES) & (F.col("importance") < MIN_IMPORTANCE))
            .groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("paths")))


def _extract(batches: Iterator[pa.RecordBatch], by_name: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for source, paths in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            low = frozenset(paths or ())
            texts.append("\n".join(b.text for b in page_blocks(source, by_name) if not b.side and b.path not in low))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html", by_name: bool = True) -> DataFrame:
    """(key, url, text) for every page, blocks joined by line feeds.

    Without ``by_name`` the tree alone decides what goes.  A null or empty page has an
    empty text.  Repeated rows give a row each; other columns are ignored.  Pages without a host in their url
    share one tree.
    """
    sited = pages.select(F.col(key).alias("id"), F.col(url).cast("string").alias("url"), F.col(source).cast("string").alias("html"),
                         F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))).alias("host"))
    low = checked_broadcast(unimportant_nodes(sited.select("host", "html"), by_name).checkpoint())
    kind = dict(pages.dtypes)[key]
    return (sited.join(low, "host", "left").select("id", "url", "html", "paths")
            .mapInArrow(lambda b: _extract(b, by_name), f"id {kind}, url string, text string").withColumnsRenamed({"id": key, "url": url}))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
