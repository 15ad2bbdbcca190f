"""Visible text of web pages, laid out as a browser would show it.

A page becomes a tree first. As in browsers, some tags are implied: a new list item
ends the one before, a block ends an open paragraph, content ends the head. The
tree is then rendered: hidden elements are left out, white space collapses except
in preformatted text, blocks start new lines, list items get markers, and the cells
of a table stand in aligned columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from curbside.llm.style_sheets import Styles, on_screen
from curbside.llm.texts import blocks, documents, extended

_tags = lambda names: frozenset(names.split())
VOID = _tags("area base br col embed hr img input link meta param source track wbr")
RAW = _tags("script style textarea title xmp iframe noembed noframes")
HEAD = _tags("base link meta noscript script style template title")
HIDDEN = _tags(
    "head script style template title noscript iframe noembed noframes datalist object audio video canvas rp "
    "defs symbol clippath mask marker pattern metadata desc")
# In a drawing, only text elements and HTML show text.
_WRITTEN = _tags("text foreignobject b big code em i s small span strike strong sub sup u")
# Blocks with an empty line around them, and blocks that just start a new line.
SPACED = _tags("p h1 h2 h3 h4 h5 h6 ul ol menu dl table pre blockquote figure fieldset hr")
BLOCKS = SPACED | _tags(
    "address article aside body caption center dd details dialog dir div dt figcaption footer form header hgroup html "
    "legend li listing main nav optgroup option search section summary tbody td tfoot th thead tr xmp")
CELLS = _tags("td th")
_TABLE_PARTS = _tags("caption colgroup tbody td tfoot th thead tr")
# What a start tag ends, and the elements beyond which it doesn't reach.
ENDS = {
    "li": (_tags("li"), _tags("ul ol menu dir table td th")),
    "dt": (_tags("dt dd"), _tags("dl table td th")),
    "td": (CELLS, _tags("table")),
    "tr": (_tags("tr td th caption colgroup"), _tags("table")),
    "tbody": (_TABLE_PARTS, _tags("table")),
    "option": (_tags("option"), _tags("select datalist")),
    "optgroup": (_tags("option optgroup"), _tags("select")),
}
ENDS |= {"dd": ENDS["dt"], "th": ENDS["td"], "thead": ENDS["tbody"], "tfoot": ENDS["tbody"]}
_PARAGRAPH = (_tags("p"), _tags("table td th caption button object template"))

# A tag ends at the first > outside quotes or, if its quotes don't close, at the first one.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*)>", re.S)
_OPEN_COMMENT = re.compile(r"<!--.*()()()", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_WIDEST = 60


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes, self.children = tag, attributes, []


def _attributes(source: str) -> dict[str, str]:
    if not source or source.isspace():
        return {}
    return {name.lower(): unescape(value.strip("\"'")) for name, value in reversed(_ATTRIBUTE.findall(source))}


def parse(html: str) -> Node:
    """The element tree of a page; text stands in it as strings."""
    root = Node("html", {})
    open_, at = [root], 0
    # Where the open elements of each tag stand in ``open_``, and all open blocks and cells.
    places: dict[str | frozenset, list[int]] = {BLOCKS: [], CELLS: []}

    def enter(node: Node) -> None:
        places.setdefault(node.tag, []).append(len(open_))
        for kind in (BLOCKS, CELLS):
            if node.tag in kind:
                places[kind].append(len(open_))
        open_.append(node)

    def leave(place: int) -> None:
        """End all elements from this place on."""
        for node in open_[place:]:
            places[node.tag].pop()
            for kind in (BLOCKS, CELLS):
                if node.tag in kind:
                    places[kind].pop()
        del open_[place:]

    def end(tags: frozenset, beyond: frozenset) -> None:
        found = [places[t] for t in tags if places.get(t)]
        if found:
            floor = max((places[t][-1] for t in beyond if places.get(t)), default=0)
            above = [p[i] for p in found if (i := bisect_right(p, floor)) < len(p)]
            if above:
                leave(min(above))

    def text(value: str) -> None:
        if value:
            if open_[-1].tag == "head" and not value.isspace():
                leave(len(open_) - 1)
            open_[-1].children.append(unescape(value) if "&" in value else value)

    last = html.rfind(">")
    # Behind the last > there is no tag, but a comment may begin.
    while token := _TOKEN.search(html, at) if at <= last else _OPEN_COMMENT.search(html, at):
        text(html[at : token.start()])
        at = token.end()
        closing, tag, rest = token[1], (token[2] or "").lower(), token[3]
        if not tag or tag == "html":
            continue
        if closing:
            if places.get(tag):
                place = places[tag][-1]
                # The end of an inline element doesn't end blocks in it, nor that of a block a table's cell.
                kept = places[BLOCKS] if tag not in BLOCKS else places[CELLS] if tag not in _TABLE_PARTS | {"table"} else []
                if not kept or kept[-1] <= place:
                    leave(place)
            elif tag == "br":
                open_[-1].children.append(Node("br", {}))
            continue
        if open_[-1].tag == "head" and tag not in HEAD:
            leave(len(open_) - 1)
        if tag in ENDS:
            end(*ENDS[tag])
        elif tag in BLOCKS:
            end(*_PARAGRAPH)
        node = Node(tag, _attributes(rest))
        open_[-1].children.append(node)
        if rest.endswith("/") and tag not in VOID and (tag == "svg" or places.get("svg")):
            continue
        if tag in RAW:
            stop = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(html, at)
            body = html[at : stop.start() if stop else len(html)]
            node.children.append(unescape(body) if tag in ("title", "textarea") else body)
            at = stop.end() if stop else len(html)
        elif tag not in VOID:
            enter(node)
    text(html[at:])
    return root


class Flow:
    """Lines of text under each other, with the empty lines that blocks ask for."""

    def __init__(self):
        self.lines, self.pieces, self.gap, self.kept = [], [], 0, 0

    def put(self, lines: list[str]) -> None:
        if lines:
            if self.lines:
                self.lines += [""] * self.gap
            self.gap = 0
            self.lines += lines

    def end_line(self, gap: int = 0) -> None:
        text, self.pieces = "".join(self.pieces), []
        if self.kept:
            self.put([line.rstrip() for line in text.strip("\n").split("\n")] if text.strip() else [])
        elif text := _SPACE.sub(" ", text).strip(" "):
            self.put([text])
        self.gap = max(self.gap, gap)


def _styles(root: Node) -> Styles:
    """The page's own style sheets, as far as they are meant for a screen."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.tag == "style" and on_screen(node.attributes.get("media", "")):
            found.append("".join(node.children))
        elif node.tag == "head" or node.tag not in HIDDEN:
            todo += [c for c in reversed(node.children) if isinstance(c, Node)]
    return Styles(found)


def _number(value: str | None, default: int, most: int = 1000) -> int:
    return min(int(value), most) if value and re.fullmatch(r"\d{1,9}", value.strip()) else default


def _aligned(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Cells (lines, columns and rows taken) in columns as wide as their text, up to ``_WIDEST``."""
    placed, widths, taken = [], {}, {}
    for cells in rows:
        column, row = 0, []
        held, taken = taken, {c: n - 1 for c, n in taken.items() if n > 1}
        for lines, across, down in cells:
            while column in held:
                column += 1
            row.append((column, lines))
            if across == 1:
                widths[column] = max(widths.get(column, 0), min(max(map(len, lines), default=0), _WIDEST))
            if down > 1:
                taken.update({c: down - 1 for c in range(column, column + across)})
            column += across
        placed.append(row)
    starts, at = {}, 0
    for column in range(max((c for row in placed for c, _ in row), default=-1) + 1):
        starts[column] = at
        at += widths.get(column, 0) + 2 if widths.get(column) else 0
    out = []
    for row in placed:
        for n in range(max((len(lines) for _, lines in row), default=0)):
            line = ""
            for column, lines in row:
                if n < len(lines) and lines[n]:
                    line = (line + "  " if line else "").ljust(starts[column]) + lines[n]
            out.append(line)
    return out


def render(root: Node) -> str:
    """The visible text of a tree."""
    styles = _styles(root)
    flows, tables, lists = [Flow()], [], []
    # Each with its parents, whether it is visible, and whether text at this place of a drawing shows.
    todo: list[tuple[Node | str, bool, tuple, bool, bool]] = [(root, False, (), True, True)]
    while todo:
        node, done, parents, visible, written = todo.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if visible and written:
                flow.pieces.append(node)
            continue
        tag = node.tag
        if not done:
            if tag in HIDDEN:
                continue
            line = (node, parents)
            a = node.attributes
            if a or styles.rules:
                displayed, own = styles.of(line, "hidden" in a or tag == "dialog" and "open" not in a)
                if not displayed:
                    continue
                visible = visible if own is None else own
            elif tag == "dialog":
                continue
            if tag == "svg":
                written = False
            elif not written and (tag in _WRITTEN or tag in BLOCKS):
                written = True
            if tag == "text":
                flow.pieces.append(" ")
            if tag == "br":
                if flow.kept:
                    flow.pieces.append("\n")
                else:
                    flow.end_line()
                continue
            if tag in BLOCKS:
                flow.end_line(int(tag in SPACED and not (lists and tag in ("ul", "ol", "menu"))))
            if tag in ("ul", "ol", "menu"):
                lists.append([tag, _number(node.attributes.get("start"), 1, 10**9)])
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag == "pre":
                flow.kept += 1
            if tag in ("li", "blockquote", "dd") or tag in CELLS and tables:
                flows.append(Flow())
            todo.append((node, True, parents, visible, written))
            todo += [(child, False, line, visible, written) for child in reversed(node.children)]
            continue
        if tag == "text":
            flow.pieces.append(" ")
        if tag in BLOCKS:
            flow.end_line(int(tag in SPACED and not (len(lists) > 1 and tag in ("ul", "ol", "menu"))))
        if tag in ("ul", "ol", "menu"):
            lists.pop()
        elif tag == "pre":
            flow.kept -= 1
        elif tag == "table":
            flow.put(_aligned(tables.pop()))
            flow.gap = 1
        elif tag in CELLS and tables:
            if not tables[-1]:
                tables[-1].append([])
            a = node.attributes
            across, down = _number(a.get("colspan"), 1), _number(a.get("rowspan"), 1, 65534)
            tables[-1][-1].append((flows.pop().lines, max(1, across), max(1, down)))
        elif tag in ("li", "blockquote", "dd"):
            mark = "  "
            if tag == "li":
                mark = "- "
                if lists and lists[-1][0] == "ol":
                    lists[-1][1] = _number(node.attributes.get("value"), lists[-1][1], 10**9)
                    mark = f"{lists[-1][1]}. "
                    lists[-1][1] += 1
            first, indent, lines = mark, " " * len(mark), flows.pop().lines
            flows[-1].put([(indent if n else first) + line if line else "" for n, line in enumerate(lines)])
            flows[-1].gap = max(flows[-1].gap, int(tag == "blockquote"))
    flows[0].end_line()
    return "\n".join(flows[0].lines).replace("\xa0", " ")


def visible_text(html: str) -> str:
    return render(parse(html))


def extract_text(
    pages: DataFrame, page_id: str = "page_id", html: str = "html", carry: Sequence[str] = ()
) -> DataFrame:
    """The visible text of every page.

    Returns one row per input row: ``doc_id`` (the page's id), ``carried`` (a struct of the
    columns in ``carry``) and ``visible``. A null or empty page has an empty text. Broken
    markup is read as far as it goes and never loses text. Equal rows give equal
    texts, and an empty table an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = [visible_text(page or "") for page in block.column("text").to_pylist()]
            yield pa.record_batch([block.column("doc_id"), block.column("carried"), pa.array(found, pa.string())],
                                  names=["doc_id", "carried", "visible"])

    source = documents(pages, page_id, html, carry)
    return source.mapInArrow(run, extended(source, "visible string", drop=["text"]))


def page_texts(spark, root: str) -> DataFrame:
    """Address and visible text of every page of ``root``."""
    found = extract_text(spark.read.parquet(f"{root}/pages.parquet"), carry=["url"])
    return found.selectExpr("doc_id as page_id", "carried.url as url", "visible as text")
