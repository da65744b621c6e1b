"""Visible text of web pages, laid out as a reader sees it.

A page is parsed into a tree (end tags that HTML lets authors omit are
implied), invisible parts are skipped, and the rest is written line by line:
paragraphs and headings stand apart by an empty line, list items carry a
bullet or number and indent, table cells line up in columns, also where a cell
spans several.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content a browser does not show as text.
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas svg datalist".split())
#: Start tags that leave an open head open; any other one begins the body.
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: Blocks set off by an empty line, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCK = SPACED | frozenset(
    "html body div section article aside header footer nav main address form fieldset details summary "
    "dialog li dt dd tr caption figcaption thead tbody tfoot legend option optgroup".split())
#: A start tag closes these open elements, looked for up to the given container.
CLOSES = {
    "li": (("li",), ("ul", "ol")),
    "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
    "thead": (("thead", "tbody", "tfoot", "tr"), ("table",)),
    "tbody": (("thead", "tbody", "tfoot", "tr"), ("table",)),
    "tfoot": (("thead", "tbody", "tfoot", "tr"), ("table",)),
    "option": (("option",), ("select", "datalist")), "optgroup": (("option", "optgroup"), ("select",)),
}
#: A paragraph ends at the next block, unless one of these encloses that block.
PARAGRAPH_SCOPE = ("table", "td", "th", "caption", "button", "object")
#: Indentation stops growing at this depth, so deeply nested lists stay readable.
DEEPEST_INDENT = 12
#: The most columns and rows that HTML lets a cell span.
WIDEST, TALLEST = 1000, 65534
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f\v]+")


def _invisible(tag: str, attrs: dict) -> bool:
    return (tag in UNSEEN or "hidden" in attrs or bool(_NO_DISPLAY.search(attrs.get("style") or ""))
            or (tag == "dialog" and "open" not in attrs))


def _visibility(attrs: dict) -> bool | None:
    """What an element's style says about its own text and, unless they say otherwise, that of its children."""
    found = _VISIBILITY.findall(attrs.get("style") or "")
    return found[-1].lower() == "visible" if found else None


def _number(text: str | None, default: int) -> int:
    return int(text) if re.fullmatch(r"-?[0-9]{1,9}", text or "") else default


class _Node:
    __slots__ = ("tag", "hidden", "visible", "start", "span", "children")

    def __init__(self, tag: str, hidden: bool = False, visible: bool | None = None, start: int = 1,
                 span: tuple[int, int] = (1, 1)):
        self.tag, self.hidden, self.visible, self.start, self.span = tag, hidden, visible, start, span
        self.children: list = []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root")
        self.open = [self.root]
        self.count: Counter[str] = Counter()  # open elements by name

    def _end(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        self.count.subtract(node.tag for node in self.open[place:])
        del self.open[place:]

    def _close(self, tags: tuple, scope: tuple) -> None:
        """End the outermost open element of ``tags`` inside the nearest ``scope``."""
        if not any(self.count[tag] for tag in tags):
            return
        found = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in scope:
                break
            if self.open[i].tag in tags:
                found = i
        if found:
            self._end(found)

    def _end_head(self) -> None:
        while self.open[-1].tag == "head":
            self._end(-1)

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCK:
            self._close(("p",), PARAGRAPH_SCOPE)
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in ("td", "th") and self.open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self._add(_Node("tr"))
        attrs = dict(attrs)
        span = (1, 1)
        if tag in ("td", "th"):
            span = (min(max(1, _number(attrs.get("colspan"), 1)), WIDEST),
                    min(max(0, _number(attrs.get("rowspan"), 1)) or TALLEST, TALLEST))
        self._add(_Node(tag, _invisible(tag, attrs), _visibility(attrs), _number(attrs.get("start"), 1), span))
        if tag in VOID:
            self._end(-1)

    def handle_startendtag(self, tag, attrs):
        """Only drawings and formulas, and elements inside them, end at ``/>``."""
        self.handle_starttag(tag, attrs)
        if tag not in VOID and (self.count["svg"] or self.count["math"]):
            self._end(-1)

    def _add(self, node: _Node) -> None:
        self.open[-1].children.append(node)
        self.open.append(node)
        self.count[node.tag] += 1

    def handle_endtag(self, tag):
        if tag == "br":
            self._end_head()
            self.open[-1].children.append(_Node("br"))
        if not self.count[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._end(i)
                return
            if self.open[i].tag in ("table", "td", "th") and tag not in ("table", "tr", "thead", "tbody", "tfoot",
                                                                        "body", "html"):
                return

    def handle_data(self, data):
        if data.strip(" \t\n\r\f"):
            self._end_head()
        self.open[-1].children.append(data)


class _Page:
    """Lines of text under construction."""

    def __init__(self):
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.gap = False
        self.indent: list[str] = []
        self.marker = ""

    def text(self, data: str, verbatim: bool) -> None:
        if verbatim:
            *whole, last = data.split("\n")
            for line in whole:
                self.inline.append(line)
                self.end_line(keep_empty=True, verbatim=True)
            self.inline.append(last)
        else:
            self.inline.append(_SPACE.sub(" ", data))

    def end_line(self, spaced: bool = False, keep_empty: bool = False, verbatim: bool = False) -> None:
        line = "".join(self.inline)
        line = line.rstrip() if verbatim else re.sub(" {2,}", " ", line).strip(" ")
        self.inline = []
        if line or (keep_empty and self.lines):
            self.put(line)
        self.gap |= spaced

    def put(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        outer = self.indent[:-1] if self.marker else self.indent
        self.lines.append("".join(outer[:DEEPEST_INDENT]) + self.marker + line if line else "")
        self.marker = ""


def _put_table(page: _Page, rows: list[list[tuple[str, int, int]]]) -> None:
    """Write rows of cells, each with its text and the columns and rows that it spans."""
    placed: list[list[tuple[int, str, int]]] = []
    taken: dict[int, int] = {}  # columns that a cell further up still fills, and for how many rows
    for row in rows:
        filled = set(taken)
        taken = {column: left - 1 for column, left in taken.items() if left > 1}
        cells, column = [], 0
        for text, wide, tall in row:
            while column in filled:
                column += 1
            cells.append((column, text, wide))
            if tall > 1:
                taken |= dict.fromkeys(range(column, column + wide), tall - 1)
            column += wide
        placed.append(cells)
    widths = [0] * max((column + wide for row in placed for column, _, wide in row), default=0)
    for column, text, wide in sorted((cell for row in placed for cell in row), key=lambda cell: cell[2]):
        room = sum(widths[column:column + wide]) + 2 * (wide - 1)
        widths[column + wide - 1] += max(0, len(text) - room)
    begins = [0]
    for width in widths:
        begins.append(begins[-1] + width + 2 * (width > 0))
    for row in placed:
        line = ""
        for column, text, _ in row:
            line = line.ljust(begins[column]) + text if text else line
        if line:
            page.put(line)


def render(html: str | None) -> str | None:
    """The visible text of one page; NULL stays NULL, a page without any is empty.

    The time grows with the page's length, also for deeply nested elements.  Lists
    nested more than ``DEEPEST_INDENT`` deep are not indented further.
    """
    if html is None:
        return None
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    pages, tables, numbers, verbatim, shown = [_Page()], [], [], 0, [True]
    work: list = [(builder.root, False)]
    while work:
        node, leaving = work.pop()
        page = pages[-1]
        if isinstance(node, str):
            if shown[-1]:
                page.text(node, verbatim > 0)
            continue
        tag = node.tag
        if not leaving:
            if node.hidden:
                continue
            if tag in ("td", "th") and tables:
                pages.append(_Page())
            elif tag == "br":
                if shown[-1]:
                    page.end_line(keep_empty=True)
                continue
            elif tag in BLOCK:
                page.end_line(tag in SPACED and not (tag in ("ul", "ol") and numbers))
            if tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("ul", "ol"):
                numbers.append(node.start if tag == "ol" else None)
            elif tag == "li":
                number = numbers[-1] if numbers else None
                page.marker = "- " if number is None else f"{number}. "
                if number is not None:
                    numbers[-1] += 1
                page.indent.append(" " * len(page.marker))
            elif tag == "pre":
                verbatim += 1
            shown.append(shown[-1] if node.visible is None else node.visible)
            work.append((node, True))
            work.extend((child, False) for child in reversed(node.children))
            continue
        shown.pop()
        if tag in ("td", "th") and tables:
            page.end_line()
            pages.pop()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append((" ".join(x.strip() for x in page.lines if x), *node.span))
            continue
        if tag == "table":
            page.end_line()
            _put_table(page, tables.pop())
        if tag in BLOCK:
            page.end_line(tag in SPACED and not (tag in ("ul", "ol") and len(numbers) > 1), verbatim=verbatim > 0)
        if tag in ("ul", "ol"):
            numbers.pop()
        elif tag == "li":
            page.indent.pop()
            page.marker = ""
        elif tag == "pre":
            verbatim -= 1
    pages[0].end_line()
    return "\n".join(pages[0].lines).strip("\n")


def visible_text(html: Column) -> Column:
    """Column of visible text for a column of HTML; see :func:`render`."""
    return _visible_text(html)


@F.arrow_udf(T.StringType())
def _visible_text(html: pa.Array) -> pa.Array:
    return pa.array((render(x.as_py()) for x in html), pa.string())
