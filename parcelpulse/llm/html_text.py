"""The visible text of web pages, laid out as a browser would.

The markup is read into a tree, with the tags that HTML lets authors leave out implied
(`<p>`, `<li>`, table rows and cells close each other). Elements that a reader doesn't see
are left out. Blocks start on lines of their own, paragraphs and headings stand apart by an
empty line, list items get bullets or numbers, and the columns of a table are aligned.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

# Tag names and their roles, as HTML defines them.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
HIDDEN = frozenset("head script style template noscript iframe object canvas audio video datalist title noembed noframes".split())
#: Parts of drawings and formulas that are not shown.
UNDRAWN = frozenset("defs desc metadata symbol clippath mask annotation annotation-xml".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
BLOCK = APART | frozenset("html body div section article header footer nav aside main address form fieldset legend li dt dd tr caption hr details summary figcaption option center".split())
#: An opening tag closes the nearest open one of these, unless one of the second set lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}
TABLE_PARTS = frozenset("table thead tbody tfoot tr td th".split())
#: End tags of inline elements don't reach past these.
WALLS = frozenset("td th table".split())
#: A cell longer than this doesn't widen its column, and no cell is moved further right than that.
WIDEST_CELL, FURTHEST = 60, 240

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    tag: str
    seen: bool = True
    start: int = 1
    children: list[Element | str] = field(default_factory=list)
    # Columns and rows that a table cell takes up.
    span: tuple[int, int] = (1, 1)
    # A table's text, once it is laid out.
    text: str = ""


def _attributes(source: str) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(source)} if source.strip() else {}


def _visible(tag: str, attributes: dict[str, str]) -> bool:
    if tag in HIDDEN or "hidden" in attributes:
        return False
    return not (tag == "input" or _UNSEEN.search(attributes.get("style", "")))


class Tree:
    """Builds the element tree; knows which elements are open."""

    def __init__(self):
        self.root = Element("html")
        self.open = [self.root]
        self.counts: Counter[str] = Counter()
        self.tables: list[Element] = []

    def add(self, child: Element | str) -> None:
        self.open[-1].children.append(child)

    def enter(self, element: Element) -> None:
        self.open.append(element)
        self.counts[element.tag] += 1

    def leave(self, tags: set[str], walls: set[str] | frozenset[str]) -> str:
        """Close the nearest open element of `tags`, with all inside it, unless a wall comes first; name it."""
        if any(self.counts[tag] for tag in tags):
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.open[depth].tag
                if name in tags:
                    self.counts.subtract(e.tag for e in self.open[depth:])
                    del self.open[depth:]
                    return name
                if name in walls:
                    break
        return ""

    def start(self, tag: str) -> None:
        """Close what an opening tag implies to be over."""
        if tag in BLOCK:
            self.leave({"p"}, WALLS)
        if tag in ("tr", "tbody", "tfoot"):
            self.leave({"td", "th"}, {"table"})
        if tag in ("tbody", "tfoot"):
            self.leave({"tr"}, {"table"})
        if tag in CLOSES:
            self.leave(*CLOSES[tag])


def _span(value: str | None, most: int) -> int:
    return min(max(int(value), 1), most) if value and re.fullmatch("[0-9]{1,9}", value) else 1


def parse(source: str) -> Tree:
    """The element tree of a page and its tables, outer before inner ones. Any text is a page: unknown, unclosed and stray tags are accepted."""
    tree, at = Tree(), 0
    while at < len(source):
        mark = _MARKUP.search(source, at)
        if text := source[at : mark.start() if mark else len(source)]:
            tree.add(html.unescape(text))
        if not mark:
            break
        at, tag = mark.end(), (mark[2] or "").lower()
        if mark[1]:
            tree.leave({tag}, frozenset() if tag in BLOCK or tag in TABLE_PARTS else WALLS)
        elif tag:
            tree.start(tag)
            attributes = _attributes(mark[3])
            start = attributes.get("start", "1")
            drawn = tree.counts["svg"] or tree.counts["math"]
            element = Element(tag, _visible(tag, attributes) and not (drawn and tag in UNDRAWN), int(start) if re.fullmatch("[0-9]{1,9}", start) else 1)
            if tag in ("td", "th"):
                element.span = _span(attributes.get("colspan"), 1000), _span(attributes.get("rowspan"), 65534)
            if tag == "table":
                tree.tables.append(element)
            tree.add(element)
            if (drawn or tag in ("svg", "math")) and mark[3].endswith("/"):
                continue
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
                element.children.append(html.unescape(source[at : end.start() if end else len(source)]))
                at = end.end() if end else len(source)
            elif tag not in VOID:
                tree.enter(element)
    return tree


class Layout:
    """Collects text; knows how many line feeds, which indent and which bullet are due before more of it."""

    def __init__(self):
        self.parts: list[str] = []
        self.due = 0
        self.space = False
        self.indent = self.bullet = ""

    def feed(self, lines: int) -> None:
        self.due, self.space = max(self.due, lines if self.parts else 0), False

    def write(self, text: str) -> None:
        if self.due or not self.parts:
            self.parts.append("\n" * self.due + self.indent[: len(self.indent) - len(self.bullet)] + self.bullet)
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text.replace("\n", "\n" + self.indent))
        self.due, self.space, self.bullet = 0, False, ""

    def flow(self, text: str) -> None:
        """Text in which runs of white space count as one space."""
        self.space |= text[0] in " \t\n\r\f"
        if words := _SPACE.sub(" ", text).strip(" "):
            self.write(words)
            self.space = text[-1] in " \t\n\r\f"

    def enter_item(self, bullet: str) -> None:
        self.indent += " " * len(bullet)
        self.bullet = bullet

    def leave_item(self, bullet: str) -> None:
        self.indent, self.bullet = self.indent[: len(self.indent) - len(bullet)], ""


def render(nodes: list[Element | str]) -> str:
    """The text of all visible elements. Trees may be of any depth; tables in them are laid out already."""
    out = Layout()
    # What is left to do, last first: nodes with their bullet, and calls that end an element.
    waiting: list = [(node, False, "") for node in reversed(nodes)]
    while waiting:
        item = waiting.pop()
        if callable(item):
            item()
            continue
        node, kept, bullet = item
        if isinstance(node, str):
            (out.write if kept else out.flow)(node)
        elif node.tag == "br":
            out.due, out.space = out.due + bool(out.parts), False
        elif node.seen:
            if lines := 2 if node.tag in APART else 1 if node.tag in BLOCK or node.tag == "text" else 0:
                out.feed(lines)
                waiting.append(lambda lines=lines: out.feed(lines))
            if node.tag == "table":
                if node.text:
                    out.write(node.text)
                    node.text = ""
                continue
            if bullet:
                out.enter_item(bullet)
                waiting.append(lambda bullet=bullet: out.leave_item(bullet))
            bullets, number = {}, node.start
            if node.tag in ("ul", "ol"):
                for i, child in enumerate(node.children):
                    if isinstance(child, Element) and child.tag == "li" and child.seen:
                        bullets[i] = f"{number}. " if node.tag == "ol" else "- "
                        number += 1
            kept = kept or node.tag == "pre"
            waiting.extend((child, kept, bullets.get(i, "")) for i, child in reversed(list(enumerate(node.children))))
    return "".join(out.parts)


def table(node: Element) -> str:
    """The rows of a table.

    Cells of one line stand under each other, parted by two spaces or more. In a row that has
    a cell of several lines, as in tables that lay out a page, the cells follow one another.
    """
    rows, loose, waiting = [], [], [node]
    taken: dict[int, int] = {}
    while waiting:
        part = waiting.pop()
        if isinstance(part, Element) and part.seen and part.tag == "tr":
            # Browsers move text between cells before the table.
            loose.extend(c for c in part.children if isinstance(c, str))
            cells, column, below = [], 0, {c: n - 1 for c, n in taken.items() if n > 1}
            for cell in part.children:
                if isinstance(cell, Element) and cell.seen:
                    while column in taken:
                        column += 1
                    wide, tall = cell.span
                    cells.append((column, wide, render(cell.children)))
                    if tall > 1:
                        below |= dict.fromkeys(range(column, column + wide), tall - 1)
                    column += wide
            rows.append(cells)
            taken = below
        elif isinstance(part, Element) and part.seen and (part is node or part.tag in ("thead", "tbody", "tfoot")):
            waiting.extend(reversed(part.children))
        else:
            loose.append(part)
    above = render(loose)
    flat = [not any("\n" in text for _, _, text in cells) for cells in rows]
    widths: Counter[int] = Counter()
    for cells, in_line in zip(rows, flat):
        for column, wide, text in cells if in_line else []:
            if wide == 1 and len(text) <= WIDEST_CELL:
                widths[column] = max(widths[column], len(text))
    columns = max((c[0] for cells in rows for c in cells), default=-1) + 1
    for cells, in_line in zip(rows, flat):
        for column, wide, text in cells if in_line else []:
            if wide > 1 and len(text) <= WIDEST_CELL:
                last = min(column + wide, columns) - 1
                room = sum(widths[c] + 2 for c in range(column, last + 1) if widths[c]) - 2
                widths[last] += max(len(text) - room, 0) if room > 0 else len(text)
    starts, at = {}, 0
    for column in range(columns):
        starts[column] = min(at, FURTHEST)
        at += widths[column] + 2 if widths[column] else 0
    lines = [above]
    for cells, in_line in zip(rows, flat):
        line = ""
        for column, _, text in cells:
            if text and in_line:
                line = (line and line + "  ").ljust(starts[column]) + text
            elif text:
                lines.append(text)
        lines.append(line)
    return "\n".join(filter(None, lines))


def page_text(source: str | None) -> str | None:
    """The visible text of one page; NULL for NULL, empty if nothing is visible."""
    if source is None:
        return None
    tree = parse(source)
    for inner in reversed(tree.tables):
        inner.text = table(inner)
    return render([tree.root])


def extract_text(pages: DataFrame, html_column: str = "html", to: str = "text") -> DataFrame:
    """`pages` with the visible text of each page in the column `to`, in place of its markup.

    All rows and other columns stay; a column that already has the name `to` is replaced.
    """
    columns = [c for c in pages.columns if c not in (html_column, to)]
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("page"), F.col(f"`{html_column}`").alias("html"))
    schema = T.StructType([rows.schema["page"], T.StructField("text", T.StringType())])

    def extract(batches):
        for batch in batches:
            texts = pa.array((page_text(source.as_py()) for source in batch.column("html")), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page"), texts], schema.names)

    return rows.mapInArrow(extract, schema).select("page.*", F.col("text").alias(to))
