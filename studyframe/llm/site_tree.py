"""Main text of web pages by a site style tree.

The element trees of all pages of a host are merged: containers at the same place (the same chain of
tags and classes) are one node of the host's tree. Names with digits often number the page, so an
element that has some is also a node without them, and what is inside it belongs to that one. Over the
pages that have a node, the entropy of its layouts (all tags inside it) and of its contents (the text
inside it) says how much it carries. A branch that looks and reads the same on page after page is
furniture. So is one whose text is new on each page but whose layout hardly changes, such as a menu, an
advert or a footer, if a branch beside it has the layouts that vary, as articles do. Branches with the
page's title (h1) are not judged by their layout.

Branches of low importance are removed from each page. Tags and class names that tell a menu, advert,
form and the like are a second hint, which also serves sites with too few pages to compare. A class name
never removes an article or main element, nor what is around one.

Entropies come from counts per host, node and value, so a host with a third of all pages is counted in
many tasks.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe.sources.tables import new_output_dir, write_parquet

#: A node must occur on so many pages before it can be removed.
LEAST_PAGES = 8
#: Nodes with less than this part of the greatest possible entropy, in layout and in content, are removed.
LEAST_IMPORTANCE = 0.2
#: Nodes go, too, if their layouts vary less than this part of those of a branch beside them that has most of the variety.
LEAST_VARIETY = 0.5

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
                  r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
                  r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<rest2>[^>]*)(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_IS_MAIN = re.compile(r"\b(?:id|role)\s*=\s*[\"']?main(?![\w-])", re.I)
_NUMBERED = re.compile(r"\S*\d\S*")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID = set("area base col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
              "time tt u var".split())
_TEXT = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote figcaption caption address".split())
#: Elements that an opening tag of the same row ends when they are still open.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
         "option": {"option"}}
_RAW = set("script style noscript template textarea title iframe svg math object xmp".split())
_NEVER = set("head nav footer aside form button select menu dialog canvas audio video".split())
_LANDMARKS = {"article", "main"}
#: Parts of class and id names of what is not the page's own text.
_FURNITURE = set("ad ads advert advertisement banner promo sponsor sponsored cookie cookies consent notice notices alert sidebar "
                 "menu nav navbar navigation breadcrumb breadcrumbs masthead footer comment comments disqus share sharing social "
                 "related newsletter subscribe popup modal login signup pagination pager toolbar".split())


class _Open:
    """An element that is still open: its tag, its node in the host's tree, and what was found inside.

    ``named`` has the numbers of nodes and blocks before an element that is named like furniture: what
    follows them goes when it closes, unless it ``holds`` an article or main element. ``titled`` says that
    it has the page's title, or that it is, has or lies in an article or main element.
    """

    __slots__ = ("tag", "node", "numbered", "hidden", "landmark", "named", "holds", "titled", "layout", "content")

    def __init__(self, tag: str, node: int, hidden: bool, landmark: bool, named: tuple[int, int] | None = None, holds: bool = False):
        self.tag, self.node, self.hidden, self.landmark, self.named, self.holds = tag, node, hidden, landmark, named, holds
        self.titled = landmark or holds or tag == "h1"
        self.numbered = self.layout = self.content = 0


def _names(rest: str) -> str:
    return " ".join(a or b or c for a, b, c in _NAMES.findall(rest)) if "=" in rest else ""


def parse(page: str, hints: bool = True) -> tuple[list[tuple[int, int, int, int, bool]], list[tuple[str, tuple[int, ...], bool]]]:
    """The nodes of a page (place, place of the node around it, layout, content, titled) and its visible blocks of text.

    A block has its text, the nodes around it and whether it lies in an article or main element. Without
    ``hints``, tags and names hide nothing and no element counts as article or main.
    """
    nodes, blocks, text, at = [], [], [], 0
    stack = [_Open("", 0, False, False)]

    def flush() -> None:
        joined = "".join(text)
        text.clear()
        if (value := " ".join((html.unescape(joined) if "&" in joined else joined).split())) and not stack[-1].hidden:
            stack[-1].content = zlib.crc32(value.encode("utf-8", "replace"), stack[-1].content)
            around = dict.fromkeys(e.node for e in stack) | dict.fromkeys(e.numbered for e in stack if e.numbered)
            blocks.append((value, tuple(around), stack[-1].landmark))

    def close() -> None:
        flush()
        gone = stack.pop()
        around = stack[-1]
        around.holds |= gone.holds
        around.titled |= gone.titled
        if gone.named and not gone.holds:
            del nodes[gone.named[0]:], blocks[gone.named[1]:]
            gone.content = 0
        around.content = zlib.crc32(gone.content.to_bytes(4, "little"), around.content)
        around.layout = zlib.crc32(gone.layout.to_bytes(4, "little"), around.layout)
        if gone.node != around.node:
            nodes.append((gone.node, around.node, gone.layout, gone.content, gone.titled))
            if gone.numbered:
                nodes.append((gone.numbered, around.node, gone.layout, gone.content, gone.titled))

    while found := _TAG.search(page, at):
        if found.start() > at:
            text.append(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or found["tag2"] or "").lower()
        if not tag:
            continue
        rest = found["rest"] or found["rest2"] or ""
        if found["end"] or found["end2"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    while len(stack) > k:
                        close()
                    break
                if tag in _INLINE and stack[k].tag not in _INLINE:
                    break
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag in _VOID:
            if tag == "hr":
                flush()
            continue
        names = _names(rest)
        if tag in _INLINE and not names:
            continue
        if tag not in _INLINE:
            flush()
            ends = _ENDS.get(tag, ())
            while len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag in _INLINE or stack[-1].tag in ends):
                close()
        around = stack[-1]
        around.layout = zlib.crc32(tag.encode("utf-8", "replace"), around.layout)
        landmark = hints and (tag in _LANDMARKS or "main" in names.split())
        hidden = around.hidden or tag == "head" or hints and (tag in _NEVER or tag == "header" and not around.landmark)
        named = hints and tag not in ("body", "html") and any(part.lower() in _FURNITURE for part in _NAME_PARTS.findall(names))
        holds = hints and not hidden and (tag in _LANDMARKS or named and bool(_IS_MAIN.search(rest)))
        plain = tag in _TEXT or tag in _INLINE
        steady = " ".join(_NUMBERED.sub("", names).split())
        node = around.node if plain else zlib.crc32(f"{tag} {steady}".encode("utf-8", "replace"), around.node)
        if named and tag in _INLINE:
            flush()
        stack.append(_Open(tag, node, hidden, around.landmark or landmark, (len(nodes), len(blocks)) if named else None, holds))
        if not plain and _NUMBERED.search(names):
            stack[-1].numbered = zlib.crc32(f"{tag} {names}".encode("utf-8", "replace"), around.node)
    if at < len(page):
        text.append(page[at:])
    while len(stack) > 1:
        close()
    flush()
    return nodes, blocks


def shown_text(page: str, hints: bool = True) -> tuple[list[int], list[tuple[str, tuple[int, ...]]]]:
    """The nodes of a page and its visible text, in pieces with the nodes around each; with ``hints``, only that of its
    article or main element, if it has one."""
    nodes, blocks = parse(page, hints)
    if any(landmark for _, _, landmark in blocks):
        blocks = [b for b in blocks if b[2]]
    return sorted({n[0] for n in nodes}), [("\n\n".join(value for value, _, _ in same), around)
                                           for around, same in groupby(blocks, key=lambda b: b[1])]


def page_nodes(pages: DataFrame, hints: bool = True) -> DataFrame:
    """The nodes of each of ``pages`` (``host``, ``page``, ``html``) as ``host``, ``page`` and the list ``nodes``."""

    @F.arrow_udf("array<struct<node: long, around: long, layout: long, content: long, titled: boolean>>")
    def tree(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([*((k, pa.int64()) for k in ("node", "around", "layout", "content")), ("titled", pa.bool_())])
        for texts in batches:
            rows = []
            for text in texts:
                merged: dict[int, dict] = {}
                for node, around, layout, content, titled in parse(text.as_py() or "", hints)[0]:
                    at = merged.setdefault(node, {"node": node, "around": around, "layout": 0, "content": 0, "titled": False})
                    at["layout"] = (at["layout"] * 31 + layout) % 2**61
                    at["content"] = (at["content"] * 31 + content) % 2**61
                    at["titled"] |= titled
                rows.append(list(merged.values()))
            yield pa.array(rows, pa.list_(kind))

    return pages.select("host", "page", tree("html").alias("nodes"))


def low_importance(trees: DataFrame) -> DataFrame:
    """The nodes to remove from each host's pages, as ``host`` and ``node``, from the pages' nodes.

    The importance of a node is the greater of its layouts' and its contents' entropy, as a part of the
    entropy of the whole pages it occurs on; copies of one page therefore don't make its text furniture.
    The variety of a node is its layouts' entropy as such a part. It is compared with that of the most
    varied branch beside it, if that one is on as many pages.
    """
    seen = trees.select("host", "page", F.explode("nodes").alias("n")).select("host", "page", "n.*")
    kinds = ("layout", "content", "page")
    values = seen.select("host", "node", "around", "titled", F.explode(F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in kinds))).alias("v")).select("*", "v.*").drop("v")
    counts = values.groupBy("host", "node", "kind", "value").agg(
        F.count("*").alias("n"), F.min("around").alias("around"), F.max("titled").alias("titled"))
    entropy = {kind: F.sum(F.when(F.col("kind") == kind, F.col("n") * F.log("n"))) for kind in kinds}
    nodes = counts.groupBy("host", "node").agg(
        F.min("around").alias("around"), F.max("titled").alias("titled"),
        F.sum(F.when(F.col("kind") == "page", F.col("n"))).alias("pages"),
        *(total.alias(kind) for kind, total in entropy.items()))
    # n log n minus its sum over the values is n times the entropy
    whole = F.col("pages") * F.log("pages")
    most = whole - F.col("page")
    judged = nodes.where((F.col("pages") >= LEAST_PAGES) & (most > 0)).select(
        "host", "node", "around", "titled", "pages", ((whole - F.least("layout", "content")) / most).alias("importance"),
        ((whole - F.col("layout")) / most).alias("variety"))
    beside = judged.groupBy("host", "around").agg(F.max(F.struct(
        (F.col("pages") * F.col("variety")).alias("weight"), F.col("pages").alias("pages"), F.col("variety").alias("variety"))).alias("best"))
    alike = (~F.col("titled") & (F.col("best.variety") >= LEAST_VARIETY) & (F.col("best.pages") >= F.col("pages"))
             & (F.col("variety") < LEAST_VARIETY * F.col("best.variety")))
    return judged.join(beside, ["host", "around"]).where((F.col("importance") < LEAST_IMPORTANCE) | alike).select("host", "node")


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", text: str = "text", hints: bool = True) -> DataFrame:
    """``pages`` with the main text of each page in column ``text``, which replaces one of that name.

    White space inside a block is one space; blocks are joined by an empty line. A null or empty page has
    an empty text. Pages without a host in their address are one site. Repeated rows have equal results.
    Without ``hints``, the style tree decides alone, whatever tags and class names say.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]*)", 1)), F.lit(""))
    trees = write_parquet(page_nodes(pages.select(host.alias("host"), F.xxhash64(page).alias("page"), F.col(page).alias("html")), hints),
                          new_output_dir(pages.sparkSession, "trees"))
    # Pages with the same nodes lose the same ones, so they share one row and texts need not be shuffled to meet it.
    kinds = trees.select("host", F.array_sort("nodes.node").alias("nodes")).select("host", F.xxhash64("nodes").alias("kind"), "nodes")
    removed = write_parquet(kinds.dropDuplicates(["host", "kind"]).select("host", "kind", F.explode("nodes").alias("node"))
                            .join(low_importance(trees), ["host", "node"]).groupBy("host", "kind").agg(F.collect_set("node").alias("removed")),
                            new_output_dir(pages.sparkSession, "furniture"))

    @F.arrow_udf("struct<nodes: array<long>, pieces: array<struct<text: string, around: array<long>>>>")
    def shown(texts: pa.Array) -> pa.Array:
        found = [shown_text(t.as_py() or "", hints) for t in texts]
        piece = pa.struct([("text", pa.string()), ("around", pa.list_(pa.int64()))])
        return pa.array([{"nodes": nodes, "pieces": [{"text": t, "around": around} for t, around in pieces]} for nodes, pieces in found],
                        pa.struct([("nodes", pa.list_(pa.int64())), ("pieces", pa.list_(piece))]))

    removed = removed.withColumnsRenamed({"host": "__site", "kind": "__like", "removed": "__removed"})
    left = F.filter("__shown.pieces", lambda p: F.col("__removed").isNull() | ~F.arrays_overlap(p["around"], "__removed"))
    return (pages.withColumns({"__host": host, "__shown": shown(page)}).withColumn("__kind", F.xxhash64("__shown.nodes"))
            .join(removed, (F.col("__host") == F.col("__site")) & (F.col("__kind") == F.col("__like")), "left")
            .withColumn(text, F.array_join(F.transform(left, lambda p: p["text"]), "\n\n"))
            .drop("__host", "__shown", "__kind", "__site", "__like", "__removed"))
