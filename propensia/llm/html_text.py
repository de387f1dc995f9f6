"""HTML extraction: all visible text of a page, laid out as a reader would see it.

A tree builder fills in the end tags that HTML lets authors leave out. The
renderer then walks the tree: blocks start new lines, headings and paragraphs are
set off by a blank line, list items get markers, and table cells are aligned in a
grid that follows ``colspan`` and ``rowspan``. Text placed directly in a table or
row stands before the table, as browsers show it.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: A quote opens a string only straight after "="; elsewhere it is part of a name or value.
_ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"?|'([^']*+)'?|([^\s\"'>][^\s>]*+)?))?")
_TOKEN = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]++|{_ATTRIBUTE.pattern})*+)>?", re.DOTALL
)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)", re.IGNORECASE)
_LISTS = frozenset({"ul", "ol", "menu", "dir", "dl"})

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
RAW_TEXT = frozenset("script style textarea title xmp iframe noembed noframes".split())
INVISIBLE = frozenset(
    "head script style template noscript iframe noembed noframes object audio video canvas svg math datalist select title".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr".split())
BLOCKS = SPACED | frozenset(
    "html body address article aside center dd details dialog dir div dt fieldset figcaption footer form header hgroup"
    " legend li main menu nav optgroup option search section summary caption thead tbody tfoot tr td th".split()
)
#: Start tag: open elements that it ends, and elements beyond which it does not look.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
_ENDS_PARAGRAPH = (BLOCKS - {"html", "body", "td", "th", "tr", "thead", "tbody", "tfoot", "caption", "option", "optgroup"}) | {"hr"}
_DEEPEST = 60
_KEEPS_PARAGRAPH = frozenset({"td", "th", "table", "li", "div", "button", "body", "article", "section"})


class Element:
    """A node of the page tree; children are elements and strings.

    ``hidden`` elements are not laid out at all. Text directly in an element that
    isn't ``seen`` is left out, but elements inside it may be seen again.
    """

    __slots__ = ("children", "closed", "hidden", "kept", "seen", "span", "start", "tag")

    def __init__(self, tag: str, attributes: str = "", parent: Element | None = None):
        self.tag, self.children = tag, []
        self.hidden, self.start, self.span = tag in INVISIBLE or tag == "input", 1, (1, 1)
        self.closed = tag == "details"
        self.seen = parent is None or parent.seen
        self.kept = tag == "pre" or parent is not None and parent.kept
        found = {}
        if attributes and attributes != "/":
            found = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(attributes)}
            style = {name.lower(): value.lower() for name, value in _STYLE.findall(found.get("style", ""))}
            self.hidden |= style.get("display", "none" if "hidden" in found else "") == "none"
            if style.get("visibility") in ("visible", "hidden", "collapse"):
                self.seen = style["visibility"] == "visible"
            self.closed &= "open" not in found
            if tag == "ol" and re.fullmatch(r"-?\d{1,9}", found.get("start", "")):
                self.start = int(found["start"])
            if tag in ("td", "th"):
                self.span = _span(found.get("colspan"), 1000), _span(found.get("rowspan"), 65534)
        self.hidden |= tag == "dialog" and "open" not in found

    def contents(self) -> list[Element | str]:
        """Children that can show; a closed ``details`` shows its first summary only."""
        if not self.closed:
            return self.children
        return [c for c in self.children if isinstance(c, Element) and c.tag == "summary"][:1]


def _span(value: str | None, most: int) -> int:
    """Columns or rows that a cell covers; ``rowspan=0`` covers all that are left."""
    number = re.match(r"\s*(\d{1,6})", value or "")
    if not number:
        return 1
    return min(int(number[1]), most) or (most if most > 1000 else 1)


def build_tree(html: str) -> Element:
    """Tree of a page, with implied end tags; unknown end tags are ignored."""
    root = Element("html")
    stack = [root]

    def close(tags: set | frozenset, limits: set | frozenset) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                del stack[depth:]
                return
            if stack[depth].tag in limits:
                return

    at = 0
    while at < len(html):
        token = _TOKEN.search(html, at)
        text = html[at : token.start() if token else len(html)]
        if text:
            text = unescape(text)
            if stack[-1].tag == "head" and _SPACE.sub("", text):
                stack.pop()
            if stack[-1].tag == "pre" and not stack[-1].children:
                text = re.sub(r"\A\r?\n", "", text)
            if stack[-1].seen:
                stack[-1].children.append(text)
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            close({tag}, {"table"} if tag not in ("table", "html", "body") else set())
            continue
        if tag == "html":
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            stack.pop()
        if tag in _ENDS_PARAGRAPH:
            close({"p"}, _KEEPS_PARAGRAPH)
        if tag in IMPLIED_END:
            close(*IMPLIED_END[tag])
        element = Element(tag, token[3], stack[-1])
        stack[-1].children.append(element)
        if tag in RAW_TEXT:
            end = re.compile(rf"</{re.escape(tag)}\s*[^>]*>?", re.IGNORECASE).search(html, at)
            if element.seen:
                element.children.append(unescape(html[at : end.start() if end else len(html)]))
            at = end.end() if end else len(html)
        elif tag not in VOID:
            stack.append(element)
    return root


def text_width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class Layout:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = False
        self.blank = False

    def write(self, text: str) -> None:
        """Inline text: runs of white space become one space, none at the edges of a line."""
        words = _SPACE.sub(" ", text)
        if not words:
            return
        if words == " ":
            self.space = True
            return
        if self.line and (self.space or words[0] == " "):
            self.line.append(" ")
        self.line.append(words.strip(" "))
        self.space = words[-1] == " "

    def write_kept(self, text: str) -> None:
        """Preformatted text: white space and line breaks stay."""
        for k, part in enumerate(re.split(r"\r?\n", text)):
            if k:
                self.end_line(keep_empty=True)
            if part:
                self.line.append(part)

    def end_line(self, keep_empty: bool = False) -> None:
        if self.line or keep_empty:
            if self.blank and self.lines:
                self.lines.append("")
            self.blank = False
            self.lines.append("".join(self.line))
        self.line, self.space = [], False

    def put(self, lines: list[str], first: str = "", rest: str = "") -> None:
        """Finished lines, with a marker before the first and an indent before the others."""
        self.end_line()
        for k, line in enumerate(lines):
            self.line = [(rest if k else first) + line if line or not k else ""]
            self.end_line(keep_empty=True)

    def finished(self) -> list[str]:
        self.end_line()
        return self.lines


def _grid(rows: list[list[Element]]) -> list[list[tuple[int, int, Element]]]:
    """Cells of one table section with their first column and the column after their last."""
    grid, taken = [], {}
    for number, row in enumerate(rows):
        placed, column = [], 0
        for cell in row:
            while taken.get(column, 0) > number:
                column += 1
            wide, high = cell.span
            placed.append((column, column + wide, cell))
            if high > 1:
                taken |= dict.fromkeys(range(column, column + wide), number + high)
            column += wide
        grid.append(placed)
    return grid


def _table(table: Element, depth: int) -> list[str]:
    """Lines of a table: what stands outside its cells, then its rows with aligned columns."""
    sections: list[list[list[Element]]] = [[]]
    outside = Element("div", parent=table)
    captions: list[str] = []
    waiting = list(reversed(table.children))
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            if node.strip():
                outside.children.append(node)
        elif node.hidden:
            continue
        elif node.tag in ("thead", "tbody", "tfoot"):
            sections.append([])
            waiting += reversed(node.children)
        elif node.tag == "tr":
            cells = [c for c in node.children if isinstance(c, Element) and c.tag in ("td", "th")]
            sections[-1].append([c for c in cells if not c.hidden])
            waiting += reversed([c for c in node.children if isinstance(c, str) or c.tag not in ("td", "th")])
        elif node.tag in ("td", "th"):
            sections[-1].append([node])
        elif node.tag == "caption":
            captions += _lines(node, depth)
        else:
            outside.children.append(node)
    placed = [row for rows in sections for row in _grid(rows)]
    # only columns in which a cell starts take room
    starts = sorted({first for row in placed for first, _, _ in row})
    laid = [
        [(bisect_left(starts, first), bisect_left(starts, end), _lines(cell, depth)) for first, end, cell in row]
        for row in placed
    ]
    widths = [0] * len(starts)
    for first, end, cell in sorted((c for row in laid for c in row[:-1]), key=lambda c: c[1] - c[0]):
        room = sum(widths[first : end - 1]) + 2 * (end - 1 - first)
        widths[end - 1] = max([widths[end - 1], *(text_width(line) - room for line in cell)])
    left = [0]
    for width in widths:
        left.append(left[-1] + width + 2)
    out = _lines(outside, depth) + captions
    for row in laid:
        for k in range(max((len(cell) for _, _, cell in row), default=0)):
            parts, at = [], 0
            for first, _, cell in row:
                if k < len(cell) and cell[k]:
                    parts.append(" " * (left[first] - at) + cell[k])
                    at = left[first] + text_width(cell[k])
            out.append("".join(parts))
    return out


def _set_off(node: Element, parent: Element) -> bool:
    """Whether blank lines surround an element; lists inside list items have none."""
    return node.tag in SPACED and not (parent.tag == "li" and node.tag in ("ul", "ol"))


def _lines(element: Element, depth: int = 0) -> list[str]:
    """Laid-out lines of an element.

    Lists and tables nested more than ``_DEEPEST`` levels are laid out as plain
    blocks; other elements may nest to any depth.
    """
    out = Layout()
    stack: list[tuple[Element, Iterator, list[int]]] = [(element, iter(element.contents()), [element.start])]
    while stack:
        parent, children, number = stack[-1]
        node = next(children, None)
        if node is None:
            stack.pop()
            if stack and parent.tag in BLOCKS:
                out.end_line()
                out.blank |= _set_off(parent, stack[-1][0])
        elif isinstance(node, str):
            if not parent.kept:
                out.write(node)
            elif parent.tag not in _LISTS or node.strip():
                out.write_kept(node)
        elif node.hidden:
            continue
        elif node.tag == "br":
            out.end_line(keep_empty=True)
        elif node.tag in ("li", "table", "pre") and depth < _DEEPEST:
            out.end_line()
            out.blank |= _set_off(node, parent)
            if node.tag == "li":
                marker = f"{number[0]}. " if parent.tag == "ol" else "- "
                number[0] += 1
                if lines := _lines(node, depth + 1):
                    out.put(lines, marker, " " * len(marker))
            else:
                out.put(_table(node, depth + 1) if node.tag == "table" else _preformatted(node, depth + 1))
            out.blank |= _set_off(node, parent)
        else:
            if node.tag in BLOCKS:
                out.end_line()
                out.blank |= _set_off(node, parent)
            stack.append((node, iter(node.contents()), [node.start]))
    return out.finished()


def _preformatted(element: Element, depth: int) -> list[str]:
    """Lines of a ``pre``, without white space at their ends and empty lines after the last."""
    lines = [line.rstrip() for line in _lines(element, depth)]
    while lines and not lines[-1]:
        lines.pop()
    return lines


def visible_text(html: str) -> str:
    """The visible text of a page; empty if there is none."""
    return "\n".join(_lines(build_tree(html))).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, text) for each row of ``pages``; a null or empty page has an empty text."""

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [visible_text(html.as_py() or "") for html in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select("page_id", "html").mapInArrow(render, f"page_id {dict(pages.dtypes)['page_id']}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
