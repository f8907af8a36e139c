"""The visible text of web pages, laid out as a browser would show it.

The parser builds a tree and supplies the end tags that pages leave out.  The
renderer walks it: hidden elements are skipped, blocks stand on lines of their
own, list items get their marks, and the cells of a table are aligned.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from martlake.llm.batches import slices
from martlake.session import ship_package

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("""head title script style template noscript noframes iframe object svg canvas audio video datalist select
    textarea rp""".split())
#: Any other start tag ends an open head, as text does.
IN_HEAD = set("base link meta noframes noscript script style template title".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCKS = PARAGRAPHS | set("""html body div section article aside header footer nav main address form fieldset legend
    figcaption details summary li dt dd tr caption option center""".split())
CELLS = {"td", "th"}
ROWS = {"tr"}
ROW_GROUPS = {"thead", "tbody", "tfoot"}
#: A start tag ends these open elements, unless one of the second set stands in between.
ENDS = (dict.fromkeys(BLOCKS - {"html", "body"} - CELLS, ({"p"}, {"td", "th", "li", "table", "button"}))
        | {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "option": ({"option"}, {"select"}), "tr": (CELLS | ROWS, {"table"}), "body": ({"head"}, set())}
        | dict.fromkeys(CELLS, (CELLS, {"table"})) | dict.fromkeys(ROW_GROUPS, (CELLS | ROWS | ROW_GROUPS, {"table"})))
#: An end tag does not reach beyond these.
WALLS = {"td", "th", "table"}
#: What a style says about being shown.
SHOWS = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)", re.IGNORECASE)
STYLE_NOISE = re.compile(r"/\*.*?\*/|@[^{};]*(?:;|\{(?:[^{}]|\{[^{}]*\})*\})", re.DOTALL)
STYLE_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
SELECTOR = re.compile(r"([a-z][a-z0-9]*)?((?:[.#][\w-]+)*)", re.IGNORECASE)
BLANKS = re.compile(r"[ \t\n\r\f]+")
WIDEST_COLUMN = 60
WIDEST_SPAN = 100
TALLEST_SPAN = 65_534


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict) -> None:
        self.tag, self.attributes, self.children = tag, attributes, []


class TreeBuilder(HTMLParser):
    """Builds the tree; ``places`` finds open elements by tag, so that depth costs nothing."""

    def __init__(self) -> None:
        super().__init__()
        self.root = Node("", {})
        self.open = [self.root]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.styles: list[str] = []

    def close(self) -> None:
        if self.rawdata.startswith("<!--"):  # a comment without an end takes all that follows
            self.rawdata = ""
        super().close()

    def end_from(self, place: int) -> None:
        """End the open element at ``place`` with all in it."""
        for node in self.open[place:]:
            self.places[node.tag].pop()
        del self.open[place:]

    def innermost(self, tags: set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def close_to(self, tags: set[str], walls: set[str]) -> None:
        """End the outermost open element of ``tags`` inside the nearest wall, with all in it."""
        wall, outermost = self.innermost(walls), []
        for tag in tags:
            inside = bisect_right(self.places[tag], wall)
            outermost += self.places[tag][inside:inside + 1]
        if outermost:
            self.end_from(min(outermost))

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.end_from(len(self.open) - 1)
        if tag in ENDS:
            self.close_to(*ENDS[tag])
        if tag in CELLS and self.open[-1].tag in ROW_GROUPS | {"table"}:
            self.handle_starttag("tr", [])
        node = Node(tag, dict(attributes))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        place = self.innermost({tag})
        if place and (tag in CELLS | ROWS | ROW_GROUPS | {"table"} or place >= self.innermost(WALLS)):
            self.end_from(place)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and BLANKS.sub("", data):
            self.end_from(len(self.open) - 1)
        if self.open[-1].tag == "style":
            self.styles.append(data)
        self.open[-1].children.append(data)


class Styles:
    """What the rules of a page's own style sheets say about being shown.

    Rules for a tag, classes and an id are read; those for elements inside
    others, for states or for some media only are not.
    """

    def __init__(self, sheets: list[str]) -> None:
        self.rules: dict[str, list[tuple]] = defaultdict(list)
        for order, (selectors, body) in enumerate(STYLE_RULE.findall(STYLE_NOISE.sub("", "\n".join(sheets)))):
            if shows := SHOWS.findall(body):
                for selector in selectors.split(","):
                    if (m := SELECTOR.fullmatch(selector.strip())) and m[0]:
                        parts = {(m[1] or "").lower(), *re.findall(r"[.#][\w-]+", m[2])} - {""}
                        weight = (m[2].count("#"), m[2].count("."), bool(m[1]), order)
                        self.rules[min(parts)].append((weight, parts, shows))

    def of(self, node: Node) -> dict[str, str]:
        """``display`` and ``visibility`` of an element, where something sets them."""
        own = node.attributes.get("style")
        if not own and not self.rules:
            return {}
        names = {node.tag, *("." + c for c in (node.attributes.get("class") or "").split()),
                 "#" + (node.attributes.get("id") or "")}
        found = sorted((weight, shows) for name in names & self.rules.keys() for weight, parts, shows in self.rules[name]
                       if parts <= names)
        return {k.lower(): v.lower() for shows in (*(s for _, s in found), SHOWS.findall(own or "")) for k, v in shows}


class Lines:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.now: list[str] = []
        self.gap = False
        self.margins: list[str] = []
        self.mark = ""

    def write(self, text: str, kept: bool) -> None:
        if kept:
            first, *more = text.expandtabs().split("\n")
            self.now.append(first)
            for line in more:
                self.end(blank=True)
                self.now.append(line)
            return
        text = BLANKS.sub(" ", text)
        if not self.now or self.now[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.now.append(text)

    def end(self, blank: bool = False, gap: bool = False) -> None:
        """End the line; ``blank`` keeps an empty one, and after a ``gap`` the next one stands apart."""
        text = "".join(self.now).rstrip()
        self.now = []
        if text or blank:
            if self.gap and self.done:
                self.done.append("")
            margin = "".join(self.margins)
            if self.mark:
                margin = margin[:len(margin) - len(self.mark)] + self.mark
            self.done.append((margin + text).rstrip())
            self.gap, self.mark = False, ""
        self.gap |= gap

    def block(self, lines: list[str]) -> None:
        for line in lines:
            self.now = [line]
            self.end(blank=True)


def hidden(node: Node, parent: Node, style: dict[str, str]) -> bool:
    a = node.attributes
    return (node.tag in HIDDEN or style.get("display", "none" if "hidden" in a else "") == "none"
            or node.tag == "dialog" and "open" not in a
            or parent.tag == "details" and "open" not in parent.attributes and node.tag != "summary")


def span(node: Node, name: str, most: int) -> int:
    value = node.attributes.get(name) or "1"
    return max(1, min(int(value), most)) if re.fullmatch(r"[0-9]{1,9}", value) else 1


def grid(rows: list[list[tuple[list[str], int, int]]]) -> list[list[list[str]]]:
    """Put each cell, given with the columns and rows it spans, where it stands; what it covers stays empty."""
    out, covered = [], {}  # column: rows that a cell above still covers
    for cells in rows:
        row: list[list[str]] = []
        for text, across, down in (*cells, (None, 0, 0)):
            while covered.get(len(row)):
                covered[len(row)] -= 1
                row.append([])
            for i in range(across):
                covered[len(row)] = down - 1
                row.append([] if i else text)
        out.append(row)
    return out


def aligned(rows: list[list[list[str]]]) -> list[str]:
    """Lay out cells, each a list of lines, in columns; only columns up to WIDEST_COLUMN are filled up."""
    widths: dict[int, int] = {}
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths.get(i, 0), *map(len, cell), 0)
    out = []
    for row in rows:
        for line in range(max(map(len, row), default=0)):
            texts = [cell[line] if line < len(cell) else "" for cell in row]
            out.append("  ".join(t.ljust(widths[i]) if widths[i] <= WIDEST_COLUMN else t
                                 for i, t in enumerate(texts)).rstrip())
    return out


def render(root: Node, styles: Styles) -> str:
    """The text of a tree.  Open elements are kept on a list, so that depth does not matter."""
    page = Lines()
    outputs, tables, counters, kept = [page], [], [], 0
    todo: list[tuple] = [(root, root, True, True)]
    while todo:
        node, parent, entering, seen = todo.pop()
        out = outputs[-1]
        if isinstance(node, str):
            closed = parent.tag == "details" and "open" not in parent.attributes
            if seen and not closed and (parent.tag not in ROWS | ROW_GROUPS | {"table"} or node.strip()):
                out.write(node, kept > 0)
            continue
        tag = node.tag
        if entering:
            style = styles.of(node)
            if hidden(node, parent, style):
                continue
            seen = style.get("visibility", "visible" if seen else "hidden") not in ("hidden", "collapse")
            if tag == "br":
                out.end(blank=True)
                continue
            if tag in BLOCKS:
                out.end(gap=tag in PARAGRAPHS and not (tag in ("ul", "ol") and counters))
            if tag == "pre":
                kept += 1
            elif tag in ("ul", "ol"):
                start = node.attributes.get("start") or "1"
                counters.append(int(start) if tag == "ol" and re.fullmatch(r"-?\d{1,9}", start) else 1 if tag == "ol" else None)
            elif tag == "li":
                number = counters[-1] if counters else None
                out.mark = "- " if number is None else f"{number}. "
                out.margins.append(" " * len(out.mark))
                if number is not None:
                    counters[-1] += 1
            elif tag in ("dd", "blockquote"):
                out.margins.append("  ")
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in CELLS and tables and tables[-1]:
                outputs.append(Lines())
            todo.append((node, parent, False, seen))
            todo.extend((child, node, True, seen) for child in reversed(node.children))
            continue
        if tag in CELLS and tables and tables[-1]:
            out.end()
            outputs.pop()
            tables[-1][-1].append((out.done, span(node, "colspan", WIDEST_SPAN), span(node, "rowspan", TALLEST_SPAN)))
            continue
        if tag in BLOCKS:
            out.end()
        if tag == "table":
            out.block(aligned(grid(tables.pop())))
        elif tag == "pre":
            kept -= 1
        elif tag in ("ul", "ol"):
            counters.pop()
        elif tag in ("li", "dd", "blockquote"):
            out.margins.pop()
            out.mark = ""
        if tag in BLOCKS:
            out.end(gap=tag in PARAGRAPHS and not (tag in ("ul", "ol") and counters))
    page.end()
    return "\n".join(page.done).strip("\n")


def page_text(html: str) -> str:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.root, Styles(builder.styles))


def with_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the visible text, in each row of ``pages(html, ...)``.

    Paragraphs, headings, lists and tables stand apart by an empty line; items
    begin with ``-`` or their number; cells of a column begin at the same place,
    unless a column before them is wider than 60 characters or a cell spans more
    than 100 columns.  Titles, scripts, comments, form values and what is hidden,
    also by simple rules of the page's own styles, do not show.  A null page gives null; broken markup gives the text that it holds.
    A column already called ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    pages = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [html if html is None else page_text(html) for html in part.column("html").to_pylist()]
            at = part.schema.get_field_index("html")
            yield part.set_column(at, "text", pa.array(texts, pa.string()))

    return pages.mapInArrow(run, T.StructType(
        [T.StructField("text", T.StringType()) if f.name == "html" else f for f in pages.schema]))
