"""Visible text of web pages, laid out as a browser would.

A page's tags build a tree of open elements, closing what HTML lets authors
leave open.  Hidden elements are skipped, blocks stand on lines of their own,
paragraphs are set apart, lists keep their markers and depth, and the cells of a
table line up in columns.  Tables are laid out from the innermost outwards, so
any depth of nesting is read alike.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from epispark.llm.rows import column, other_columns
from epispark.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title svg math iframe object canvas audio video select datalist".split())
RAW = frozenset("script style textarea title iframe".split())
# Their white space is shown as it is, without a line end right after the tag.
AS_IS = frozenset("pre textarea".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary
table tbody tfoot thead tr td th caption ul""".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
# Opening one of these closes the listed elements, up to the nearest boundary.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "tbody": ("tr", "td", "th", "thead", "tbody"),
          "thead": ("tr", "td", "th", "tbody"), "tfoot": ("tr", "td", "th", "tbody", "thead")}
# What a table is made of; text and other elements directly inside these stand before the table.
TABLE_PARTS = frozenset("table tbody thead tfoot tr".split())
# Opening one of these in a table closes all up to the nearest of the listed elements.
TABLE_PLACES = {"td": ("tr", "tbody", "thead", "tfoot"), "th": ("tr", "tbody", "thead", "tfoot"), "tr": ("tbody", "thead", "tfoot"),
                "tbody": (), "thead": (), "tfoot": (), "caption": (), "colgroup": (), "col": ()}
# Anything else ends the head of a page.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
BOUNDARY = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "option": ("select",)}

# A wider cell ends its line, and the rest of its row goes on below, still in its columns.
WIDEST_CELL = 40

_NAME = re.compile(r"/?([A-Za-z][^\s/>]*)")
_HIDDEN = re.compile(r"(?<![\w-])display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.I)
_INTEGER = re.compile(r"\s*([+-]?[0-9]{1,9})")
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WHITE = re.compile(r"[ \t\n\r\f]+")


def tokens(html: str) -> Iterator[tuple[str, str, dict]]:
    """Text pieces, start tags with attributes, and end tags, in one pass over the page."""
    at, size = 0, len(html)
    while at < size:
        tag = html.find("<", at)
        if tag < 0:
            tag = size
        if tag > at:
            yield "text", html[at:tag], {}
        if tag == size:
            return
        if html.startswith("<!--", tag):
            end = html.find("-->", tag + 4)
            at = end + 3 if end >= 0 else size
            continue
        name = _NAME.match(html, tag + 1)
        if not name:
            if html[tag + 1:tag + 2] in ("!", "?", "/"):
                end = html.find(">", tag)
                at = end + 1 if end >= 0 else size
            else:
                yield "text", "<", {}
                at = tag + 1
            continue
        end, quote = name.end(), ""
        while end < size and (quote or html[end] != ">"):
            c = html[end]
            if quote:
                end = html.find(quote, end)
                if end < 0:
                    end = size
                    break
                quote = ""
            elif c in "\"'" and html[end - 1] in "= \t\n":
                quote = c
            end += 1
        lower = name[1].lower()
        if html[tag + 1] == "/":
            yield "end", lower, {}
        else:
            found = _ATTRIBUTE.findall(html, name.end(), end)
            yield "start", lower, {k.lower(): unescape(a or b or c) for k, a, b, c in found}
        at = end + 1
        if html[tag + 1] == "/":
            continue
        if lower in AS_IS and html.startswith("\n", at):
            at += 1
        if lower in RAW:
            close = re.compile(f"</{lower}", re.I).search(html, at)
            inside, at = at, close.start() if close else size
            if lower == "textarea" and at > inside:
                yield "text", html[inside:at], {}


class Element:
    """``hidden`` takes away all below an element; ``visible`` is inherited, and an element inside may set it anew."""

    __slots__ = ("name", "attributes", "children", "hidden", "visible", "text")

    def __init__(self, name: str, attributes: dict, visible: bool = True):
        self.name, self.attributes, self.children, self.text = name, attributes, [], ""
        style = attributes.get("style", "")
        stated = _VISIBILITY.findall(style)
        self.visible = stated[-1].lower() == "visible" if stated else visible
        self.hidden = (name in UNSEEN or "hidden" in attributes or bool(_HIDDEN.search(style))
                       or (name == "input") or (name == "dialog" and "open" not in attributes)
                       or (name in TABLE_PARTS and bool(stated) and stated[-1].lower() == "collapse"))

    def number(self, attribute: str) -> int | None:
        found = _INTEGER.match(self.attributes.get(attribute, ""))
        return int(found[1]) if found else None


def parse(html: str) -> Element:
    """The tree of a page; unclosed elements end where HTML implies it, stray end tags are ignored.

    Rows that HTML implies are added, and what cannot stand in a table moves before it.
    """
    root = Element("html", {})
    stack = [root]
    open_names: dict[str, int] = {}

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            open_names[stack.pop().name] -= 1

    def nearest(names: tuple) -> int:
        return next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name in names), 0)

    def push(element: Element) -> None:
        stack.append(element)
        open_names[element.name] = open_names.get(element.name, 0) + 1

    def add(node: Element | str) -> None:
        if stack[-1].name in TABLE_PARTS and open_names.get("table"):
            # An open table is the last child of the element around it.
            stack[nearest(("table",)) - 1].children.insert(-1, node)
        else:
            stack[-1].children.append(node)

    for kind, value, attributes in tokens(html):
        if kind == "text":
            text = unescape(value)
            if not _WHITE.fullmatch(text):
                if stack[-1].name == "head":
                    close_to(len(stack) - 1)
                if stack[-1].visible:
                    add(text)
            elif stack[-1].name not in TABLE_PARTS:
                stack[-1].children.append(text)
        elif kind == "start":
            if stack[-1].name == "head" and value not in HEAD_PARTS:
                close_to(len(stack) - 1)
            if value in ("html", "body"):
                if value == "body" and open_names.get("head"):
                    close_to(max(i for i, e in enumerate(stack) if e.name == "head"))
                continue
            if value in BLOCKS and open_names.get("p") and value not in ("td", "th", "tr", "tbody", "thead", "tfoot", "caption"):
                close_to(max(i for i, e in enumerate(stack) if e.name == "p"))
            if value == "table" and stack[at := nearest(("table", "td", "th", "caption", "template"))].name == "table":
                close_to(at)
            if value == "form" and stack[-1].name in TABLE_PARTS:
                continue
            if value in TABLE_PLACES and stack[nearest(("table", "template"))].name == "table":
                close_to(nearest(("table", *TABLE_PLACES[value])) + 1)
                if value in ("col", "colgroup"):
                    continue
                if value in ("td", "th") and stack[-1].name != "tr":
                    row = Element("tr", {}, stack[-1].visible)
                    stack[-1].children.append(row)
                    push(row)
                element = Element(value, attributes, stack[-1].visible)
                stack[-1].children.append(element)
                push(element)
                continue
            if any(open_names.get(x) for x in CLOSES.get(value, ())):
                stop = BOUNDARY.get(value, ("table",))
                first = len(stack)
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].name in stop:
                        break
                    if stack[i].name in CLOSES[value]:
                        first = i
                close_to(first)
            element = Element(value, attributes, stack[-1].visible)
            add(element)
            if value not in VOID:
                push(element)
        elif open_names.get(value):
            close_to(max(i for i, e in enumerate(stack) if e.name == value))
    return root


def _width(text: str) -> int:
    return sum(2 if unicodedata.east_asian_width(c) in "WF" else not unicodedata.combining(c) for c in text)


class Layout:
    """Lines of text under construction; ``gap`` is the number of line ends due before the next text.

    The first text after a list marker stands beside it, whatever blocks open in between.
    """

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap, self.space, self.marked = 0, False, False

    def line(self, ends: int = 1) -> None:
        if not self.marked:
            self.gap, self.space = max(self.gap, ends), False

    def start_item(self, marker: str) -> None:
        self.end_item()
        if marker:
            self.write(marker, True)
            self.marked = True

    def end_item(self) -> None:
        self.marked = False
        self.line()

    def write(self, text: str, as_is: bool = False) -> None:
        if not as_is:
            packed = _WHITE.sub(" ", text)
            if packed in ("", " "):
                self.space = not self.marked and (self.space or packed == " ")
                return
            lead, text = packed[0] == " ", packed.strip(" ")
            space = (self.space or lead) and not self.gap and not self.marked
            self.space = packed[-1] == " "
        else:
            space = self.space and not self.gap
            self.space = False
        if self.parts:
            self.parts.append("\n" * self.gap or " " * space)
        self.gap, self.marked = 0, False
        self.parts.append(text)

    def text(self) -> str:
        return "".join(self.parts)


def _rows(table: Element) -> Iterator[list[Element]]:
    for child in table.children:
        if isinstance(child, Element) and not child.hidden:
            if child.name == "tr":
                yield [c for c in child.children if isinstance(c, Element) and c.name in ("td", "th") and not c.hidden]
            elif child.name in ("tbody", "thead", "tfoot"):
                yield from _rows(child)


def _grid(table: Element) -> str:
    """Cells in columns as wide as their widest cell of up to ``WIDEST_CELL``; a cell of several lines is joined into one."""
    grid = [[" ".join(render(cell).split()) for cell in row] for row in _rows(table)]
    widths: list[int] = []
    for row in grid:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            width = _width(cell)
            if width <= WIDEST_CELL:
                widths[i] = max(widths[i], width)
    lines = []
    for row in grid:
        line, end, start = [], 0, 0
        for cell, width in zip(row, widths):
            if cell:
                if end > max(start - 2, 0):
                    lines.append("".join(line))
                    line, end = [], 0
                line.append(" " * (start - end) + cell)
                end = start + _width(cell)
            start += width + 2
        lines.append("".join(line))
    return "\n".join(lines)


def lay_out_tables(root: Element) -> None:
    """Set the text of every table, inner ones first."""
    tables, todo = [], [root]
    while todo:
        element = todo.pop()
        if element.name == "table":
            tables.append(element)
        todo += [c for c in element.children if isinstance(c, Element) and not c.hidden]
    for table in reversed(tables):
        captions = [render(c) for c in table.children if isinstance(c, Element) and c.name == "caption" and not c.hidden]
        table.text = "\n".join(filter(None, [*captions, _grid(table)]))


def _markers(items: Element) -> Iterator[str]:
    """The markers of a list's items, in order; numbers follow ``start``, ``reversed`` and an item's own ``value``."""
    own = [c for c in items.children if isinstance(c, Element) and c.name == "li" and not c.hidden]
    step = -1 if "reversed" in items.attributes else 1
    start = items.number("start")
    number = start if start is not None else len(own) if step < 0 else 1
    for item in own:
        value = item.number("value")
        number = number if value is None else value
        yield f"{number}. " if items.name == "ol" else "- "
        number += step


def render(root: Element) -> str:
    """Visible text below an element, whatever its depth; tables inside it have been laid out."""
    out = Layout()
    todo: list = [(child, 0, False) for child in reversed(root.children)]
    while todo:
        node, depth, as_is = todo.pop()
        if callable(node):
            node()
        elif isinstance(node, str):
            out.write(node, as_is) if node else None
        elif node.hidden:
            continue
        elif node.name == "br":
            out.line(out.gap + 1 if out.gap else 1)
        elif node.name == "img":
            out.write(node.attributes.get("alt", "") if node.visible else "")
        elif node.name == "table":
            out.line(2)
            if node.text:
                out.write(node.text, True)
            out.line(2)
        else:
            ends = (2 if node.name in SPACED and not (depth and node.name in ("ul", "ol")) else 1) if node.name in BLOCKS else 0
            inside = depth + (node.name in ("ul", "ol", "menu"))
            if ends:
                out.line(ends)
                todo.append((lambda e=ends: out.line(e), 0, False))
            markers = _markers(node)
            children: list = []
            for child in node.children:
                if isinstance(child, Element) and child.name == "li" and not child.hidden:
                    marker = "  " * (inside - 1 if inside else 0) + next(markers)
                    children.append((lambda m=marker if child.visible else "": out.start_item(m), 0, False))
                    children += [(c, inside, as_is) for c in child.children]
                    children.append((out.end_item, 0, False))
                else:
                    children.append((child, inside, as_is or node.name in AS_IS))
            todo += reversed(children)
    return out.text()


def visible_text(html: str | None) -> str:
    if not html:
        return ""
    root = parse(html)
    lay_out_tables(root)
    return render(root)


def extract_text(pages: DataFrame, html: str = "html", result: str = "text") -> DataFrame:
    """Add the visible text of every page.

    Null and empty pages have an empty text; text outside any tag counts; broken
    markup is read as far as it goes.  Very long pages are read whole.  Rows stay
    as they are, repeated ones included; an input column named like the result is
    replaced.
    """
    ship_package(pages.sparkSession)
    kept = other_columns(pages, [result])

    def extract(html_column: pd.Series) -> pd.Series:
        return html_column.map(visible_text, na_action=None)

    return pages.select(*[column(c) for c in kept], pandas_udf(extract, "string")(column(html)).alias(result))
