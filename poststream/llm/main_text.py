"""Main text of web pages by wrapper induction.

Pages of one host come from one template.  Several pages of each host are
aligned by simple tree matching: of all ways to pair elements of two pages that keep
their order and nesting, the one with most pairs, where equal elements count more.
Elements whose content is the same on every page where they have a partner are the
host's wrapper, the slots that vary are content.  Each page is then aligned with its
host's wrapper, and the main text is all text outside it, without what tags or names
mark as menus, adverts and the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from tempfile import SpooledTemporaryFile
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from poststream.llm.arrow import free_name
from poststream.llm.components import settle
from poststream.llm.words import blocks
from poststream.operators.common import bounded_broadcast

# Elements that never hold main text, and those that hold it only if they enclose the whole page, as a form may.
HIDDEN_TAGS = {"button", "head", "iframe", "noscript", "script", "select", "style", "svg", "template", "title"}
NOISE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
# A class, id or role that marks such an element: made of these words alone, as in "cookie-notice" but not "has-sidebar".
_NOISE_WORD = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav|navbar|navigation|newsletter|notice"
    r"|popup|promo[a-z]*|related|share|sharing|sidebar|social|sponsor[a-z]*)"
)
NOISE_NAME = re.compile(rf"{_NOISE_WORD}(?:[-_]+(?:{_NOISE_WORD}|[0-9]+))*")
HEAD_TAGS = {"base", "head", "link", "meta", "noscript", "script", "style", "template", "title"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "dfn", "em", "font", "i", "img", "ins", "del", "kbd", "label", "mark", "q", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
LANDMARKS = {"article"}
# Pages of a host that are aligned, and how many different ones must agree on a part of its wrapper.
SAMPLES, AGREEING = 16, 3
# Choices of an alignment beyond this size wait on disk; it bounds memory only.
CHOICE_BYTES = 64 << 20
# Wrappers of at most this size together are broadcast.
BROADCAST_BYTES = 32 << 20

OUTLINE = pa.list_(pa.list_(pa.int64()))


@dataclass(eq=False)
class Node:
    """An element; ``parts`` holds its texts and child elements in order."""

    tag: str
    name: str = ""
    parts: list[str | Node] = field(default_factory=list)

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


class _Tree(HTMLParser):
    """Builds the tree of a page without its hidden elements; unclosed elements end with their block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self._open, self._hidden = [self.root], [False]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self._open[-1].tag == "head" and tag not in HEAD_TAGS):
            self._close("head", set())
        if tag in ("html", "body"):
            return
        if tag not in INLINE_TAGS:
            self._close("p", {"td", "li", "div", "article", "section", "blockquote"})
        if tag == "li":
            self._close("li", {"ul", "ol"})
        name = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        hidden = self._hidden[-1] or tag in HIDDEN_TAGS
        node = Node(tag, name)
        if not hidden:
            self._open[-1].parts.append(node)
        if tag not in VOID_TAGS:
            self._open.append(node)
            self._hidden.append(hidden)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, set())

    def handle_data(self, data: str) -> None:
        if not self._hidden[-1]:
            self._open[-1].parts.append(data)

    def _close(self, tag: str, border: set[str]) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag == tag:
                del self._open[at:], self._hidden[at:]
                return
            if self._open[at].tag in border:
                return


def parse(html: str) -> Node:
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _drop_noise(tree.root)
    return tree.root


def _named_noise(node: Node) -> bool:
    return any(map(NOISE_NAME.fullmatch, node.name.split()))


def elements(root: Node) -> list[Node]:
    """An element and all below it in page order; pages may be nested too deep for recursion."""
    found, left = [], [root]
    while left:
        found.append(left.pop())
        left += reversed(found[-1].children())
    return found


def _drop_noise(root: Node) -> None:
    """Remove menus, adverts and the like, but nothing that encloses the article.

    The article is the longest element of that tag.  Without one, what holds most of
    the text outside links stays.
    """
    nodes = elements(root)
    parent = {id(child): node for node in nodes for child in node.children()}
    sizes: dict[int, int] = {}
    for node in reversed(nodes):
        size = sum(len(p.strip()) if isinstance(p, str) else sizes[id(p)] for p in node.parts)
        sizes[id(node)] = 0 if node.tag == "a" else size
    articles = [n for n in nodes if n.tag in LANDMARKS and not _named_noise(n)]
    if articles:
        around, node = set(), max(articles, key=lambda n: sizes[id(n)])
        while node:
            around.add(id(node))
            node = parent.get(id(node))
    else:
        around = {i for i, size in sizes.items() if 2 * size > sizes[id(root)]}
    inside = set()  # elements of articles, whose headers belong to the text
    for node in nodes:
        if node.tag in LANDMARKS or id(parent.get(id(node))) in inside:
            inside.add(id(node))
        node.parts = [
            p for p in node.parts
            if isinstance(p, str)
            or id(p) in around
            or not (p.tag in NOISE_TAGS or (p.tag == "header" and id(node) not in inside) or _named_noise(p))
        ]


def text_blocks(node: Node) -> list[str]:
    """Texts of the blocks below ``node`` in page order, white space as single spaces."""
    out, run = [], []

    def end() -> None:
        if text := " ".join("".join(run).split()):
            out.append(text)
        run.clear()

    left: list[str | Node | None] = [node]  # None marks the end of a block
    while left:
        part = left.pop()
        if isinstance(part, str):
            run.append(part)
        elif part is None:
            end()
        elif part.tag in INLINE_TAGS:
            run.append(" " if part.tag == "br" else "")
            left += reversed(part.parts)
        else:
            end()
            left.append(None)
            left += reversed(part.parts)
    end()
    return out


class Outline(NamedTuple):
    """The blocks of a page in page order, each with its parent's number, a hash of its tag and name,
    one of its whole content, the length of its own text and the number of blocks it holds, itself included."""

    parent: list[int]
    kind: list[int]
    content: list[int]
    size: list[int]
    count: list[int]

    def children(self) -> list[list[int]]:
        below: list[list[int]] = [[] for _ in self.parent]
        for i, parent in enumerate(self.parent[1:], 1):
            below[parent].append(i)
        return below


def outline(page: Node) -> tuple[Outline, list[Node]]:
    """The outline of a page and the element of each of its blocks; inline elements belong to the block around them."""
    nodes, block, parent = elements(page), {id(page): 0}, [-1]
    found = [page]
    for node in nodes:
        for child in node.children():
            block[id(child)] = block[id(node)]
        if node is not page and node.tag not in INLINE_TAGS:
            parent.append(block[id(node)])
            block[id(node)] = len(found)
            found.append(node)
            for child in node.children():
                block[id(child)] = block[id(node)]
    kind = [crc32(f"{n.tag} {n.name}".encode(errors="replace")) for n in found]
    size, count, content = [0] * len(found), [1] * len(found), dict.fromkeys(map(id, nodes), 0)
    for node in reversed(nodes):
        inline = node.tag in INLINE_TAGS and node is not page
        total = 0 if inline else kind[block[id(node)]]
        for part in node.parts:
            if isinstance(part, str):
                words = "".join(part.split())
                size[block[id(node)]] += len(words)
                total = crc32(words.encode(errors="replace"), total)
            else:
                total = crc32(content[id(part)].to_bytes(4), total)
        content[id(node)] = total
    for i in range(len(found) - 1, 0, -1):
        count[parent[i]] += count[i]
    return Outline(parent, kind, [content[id(n)] for n in found], size, count), found


class _Cells:
    """Every block of an outline but the first in one row of cells, by depth and page order, with an empty cell before each list of children.

    Blocks of one depth thus lie together, and one pass over their cells extends the alignments of all their lists.
    """

    def __init__(self, page: Outline, unit: int):
        parent, size = np.array(page.parent), len(page.parent)
        depth = [0] * size
        for i, above in enumerate(page.parent[1:], 1):
            depth[i] = depth[above] + 1
        order = np.argsort(depth, kind="stable")
        rank = np.empty(size, np.int64)
        rank[order] = np.arange(size)
        members = np.bincount(parent[1:], minlength=size)[order]
        ends = np.arange(size) + np.cumsum(members)
        self.last = ends[rank]  # by block: the last cell of its children
        self.head = self.last - members[rank]  # and the empty one before them
        self.block = np.zeros(2 * size - 1, np.int64)
        cells = rank[1:] + rank[parent[1:]]
        self.block[cells] = np.arange(1, size)
        self.kind, self.content = np.full((2, 2 * size - 1), -2)
        self.kind[cells], self.content[cells] = page.kind[1:], page.content[1:]
        self.count = np.array(page.count)[self.block]
        self.children = self.last[self.block]
        # Lists begin above all that earlier ones can reach, so a running maximum never passes from one to the next.
        self.floor = np.repeat(np.arange(size) * unit, members + 1)
        self.inner = self.floor[self.children] - 2
        # The cells of depth d are those from borders[d] to borders[d + 1].
        first = np.searchsorted(np.array(depth)[order], np.arange(depth[order[-1]] + 1))
        self.borders = [0, *self.head[order[first]].tolist(), 2 * size - 1]


def match(a: Outline, b: Outline) -> list[tuple[int, int]]:
    """Pairs of the best alignment of two outlines (simple tree matching).

    A pair counts two, equal contents one more.  Every pair of blocks of one depth is considered: time
    grows with the product of the outlines' sizes, memory with their sum.
    """
    if a.content[0] == b.content[0]:
        return list(zip(range(a.count[0]), range(b.count[0])))
    below, cells = a.children(), _Cells(b, 3 * len(a.kind) + 3)
    borders, known = cells.borders, set(b.content)
    depth, order, left = [0] * len(a.kind), [], [0]
    while left:
        x = left.pop()
        order.append(x)
        if depth[x] + 3 < len(borders):  # else no block of the other lies as deep
            for child in below[x]:
                depth[child] = depth[x] + 1
            left += below[x]
    # Per cell, the weight of the best alignment of its list up to there with the blocks of ``a`` read so far below one parent.
    best, place = cells.floor.copy(), {}
    with SpooledTemporaryFile(CHOICE_BYTES) as choices:
        for x in reversed(order[1:]):  # children before their parents
            start, end, after = borders[depth[x] : depth[x] + 3]
            here = slice(start, end)
            gain = 2 * (cells.kind[here] == a.kind[x])
            if below[x]:
                gain = (gain > 0) * (best[cells.children[here]] - cells.inner[here])
                best[end:after] = cells.floor[end:after]
            if a.content[x] in known:
                equal = np.flatnonzero(cells.content[here] == a.content[x])
                gain[equal] = 2 * np.minimum(a.count[x], cells.count[here][equal]) + 1
            old, new = best[here], best[here].copy()
            np.maximum(old[1:], old[:-1] + gain[1:], out=new[1:])
            np.maximum.accumulate(new, out=new)
            # Cells where x improves the alignment, and those of them that are its partner.
            choice = np.zeros((2, end - start), bool)
            np.greater(new, old, out=choice[0])
            np.logical_and(choice[0, 1:], new[1:] > new[:-1], out=choice[1, 1:])
            best[here] = new
            place[x] = choices.tell()
            choices.write(np.packbits(choice, axis=1).tobytes())
        found, left = [], [(0, 0)]
        while left:
            i, j = left.pop()
            if a.content[i] == b.content[j]:
                found += zip(range(i, i + a.count[i]), range(j, j + b.count[j]))
                continue
            found.append((i, j))
            head, at = int(cells.head[j]), int(cells.last[j])
            for x in reversed(below[i]):
                if at == head:
                    break
                start, end = borders[depth[x] : depth[x] + 2]
                width, byte, bit = (end - start + 7) // 8, (at - start) // 8, 7 - (at - start) % 8
                choices.seek(place[x])
                row = choices.read(2 * width)
                if row[byte] >> bit & 1:
                    partners = int.from_bytes(row[width + (head - start) // 8 : width + byte + 1]) >> bit
                    at -= (partners & -partners).bit_length() - 1
                    left.append((x, int(cells.block[at])))
                    at -= 1
    return found


def induce(pages: list[Outline]) -> Outline | None:
    """The wrapper of a host from several of its pages: the constant elements and what leads to them.

    Pages that share most of their text are copies of each other and count once.
    """
    different: list[Outline] = []
    for page in pages:
        own = dict(zip(page.content, page.size, strict=True))
        if all(2 * sum(own.get(c, 0) for c in set(other.content)) <= max(sum(page.size), sum(other.size)) for other in different):
            different.append(page)
    if len(different) < AGREEING:
        return None
    base = max(different, key=lambda page: len(page.kind))
    met, same = [1] * len(base.kind), [1] * len(base.kind)
    for page in different:
        if page is not base:
            for i, j in match(base, page):
                met[i] += 1
                same[i] += base.content[i] == page.content[j]
    constant = [AGREEING <= m == s for m, s in zip(met, same, strict=True)]
    needed = set()
    for i in range(len(constant) - 1, -1, -1):
        if constant[i] or i in needed:
            needed.add(base.parent[i])
            needed.add(i)
    # Below a constant element nothing more need be known.
    kept: dict[int, int] = {}
    for i, parent in enumerate(base.parent):
        if i in needed and (i == 0 or (parent in kept and not constant[parent])):
            kept[i] = len(kept)
    if len(kept) < 2:
        return None
    content = [base.content[i] if constant[i] else -1 for i in kept]
    return Outline([kept.get(base.parent[i], -1) for i in kept], [base.kind[i] for i in kept], content, [0] * len(kept), [1] * len(kept))


def main_text(page: Node, wrapper: Outline | None = None) -> str:
    """Text of a page outside its host's wrapper; a page that has no other text keeps it all."""
    everything = text_blocks(page)
    if not wrapper:
        return "\n".join(everything)
    own, nodes = outline(page)
    constant = {id(nodes[j]) for i, j in match(wrapper, own) if wrapper.content[i] == own.content[j]}
    for node in elements(page):
        node.parts = [p for p in node.parts if id(p) not in constant]
    return "\n".join(text_blocks(page) or everything)


def _wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each ``_host``, from pages drawn by the hash of their content."""
    pages = pages.where("_page != ''").withColumn("_key", F.xxhash64("_page"))
    order = Window.partitionBy("_host").orderBy("_key")
    drawn = pages.select("_host", "_key").distinct().withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= SAMPLES).drop("_n")
    samples = pages.join(bounded_broadcast(settle(drawn, "drawn-pages")), ["_host", "_key"], "left_semi")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "_page"):
                found = [list(outline(parse(page))[0]) for page in part.column("_page").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("_host"), part.column("_key"), pa.array(found, OUTLINE)], ["_host", "_key", "_outline"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers = [induce([Outline(*page["_outline"]) for page in host.as_py()]) for host in batch.column("_all")]
            found = pa.array([w and list(w) for w in wrappers], OUTLINE)
            yield pa.RecordBatch.from_arrays([batch.column("_host"), found], ["_host", "_wrapper"])

    once = samples.mapInArrow(read, "_host string, _key long, _outline array<array<long>>").groupBy("_host", "_key").agg(F.first("_outline").alias("_outline"))
    together = once.groupBy("_host").agg(F.array_sort(F.collect_list(F.struct("_key", "_outline"))).alias("_all"))
    return together.mapInArrow(merge, "_host string, _wrapper array<array<long>>")


def extract_main_text(df: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``main_text`` to every page.

    Wrappers of known small size go to every executor, so pages stay where they
    are; more of them are joined by host.  Null pages are empty and have empty
    text; pages without URL share a host.  A column named ``main_text`` is replaced.
    """
    df = df.drop(*(c for c in df.columns if c.lower() == "main_text"))
    host_name, page_name, wrapper_name = (free_name(df, c) for c in ("_host", "_page", "_wrapper"))
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    page = F.coalesce(F.col(html), F.lit(""))
    wrappers = settle(_wrappers(df.select(host.alias("_host"), page.alias("_page"))).where("_wrapper IS NOT NULL"), "wrappers")
    wrappers = wrappers.toDF(host_name, wrapper_name)
    numbers = 5 * F.size(F.col(wrapper_name)[0])
    if (wrappers.agg(F.sum(8 * numbers + F.octet_length(host_name))).first()[0] or 0) <= BROADCAST_BYTES:
        wrappers = F.broadcast(wrappers)
    paired = df.withColumns({host_name: host, page_name: page}).join(wrappers, host_name, "left").drop(host_name)

    columns = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, page_name):
                own, wrapper = part.column(page_name).to_pylist(), part.column(wrapper_name).to_pylist()
                texts = [main_text(parse(p), w and Outline(*w)) for p, w in zip(own, wrapper, strict=True)]
                kept = part.select(columns)
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(texts, pa.string())], [*columns, "main_text"])

    return paired.mapInArrow(run, StructType([*df.schema.fields, StructField("main_text", StringType())]))
