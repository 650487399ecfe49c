"""Text of web pages as a reader sees it.

A tree builder adds the end tags that HTML lets authors leave out, visibility rules
drop what a browser doesn't show, and a renderer lays out the rest: blank lines
around paragraphs and headings, marks before list items, and table cells in columns.
As in browsers, a tag or comment that never ends hides the rest of the page.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN = {"head", "script", "style", "template", "noscript", "title", "iframe", "object", "canvas", "svg", "audio",
          "video", "datalist", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Blocks with a blank line before and after, and blocks that only start a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
PLAIN = {"div", "li", "dt", "dd", "tr", "section", "article", "header", "footer", "nav", "main", "aside", "form",
         "address", "figcaption", "fieldset", "details", "summary", "caption", "body", "html", "center", "textarea"}
# The parts of a table that can hold a tag; what else is open in them ends before it.
TABLE_PARTS = {"table", "thead", "tbody", "tfoot"}
HOLDERS = dict.fromkeys(["thead", "tbody", "tfoot", "caption", "colgroup"], {"table"}) | {
    "td": TABLE_PARTS | {"tr"}, "th": TABLE_PARTS | {"tr"}, "tr": TABLE_PARTS, "col": {"table", "colgroup"}}
# Tags in these elements belong to no table around them.
APART = {"template", "noscript", "iframe", "title", "textarea", "svg"}
# A start tag ends an open element of its row, unless one of the elements after it lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
} | {tag: ({"p"}, {"td", "th", "table", "button"}) for tag in (SPACED | PLAIN) - {
    "li", "dt", "dd", "tr", "caption", "body", "html", "textarea"}}
# What these elements can hold; any other tag or text in them ends them.
LIMITED = {"head": {"base", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"},
           "colgroup": {"col", "template"}}
# A style's declarations that decide whether an element is seen.
SEEN_STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)")
STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
# Cells are filled up to the widest of their column that has at most this many characters.
WIDEST_COLUMN = 40
# Cells that start behind this column take one column and one row.
SPANNED_COLUMNS = 100
# Elements below this depth join their parent, as in browsers, and tables below this one their cell.
DEEPEST, DEEPEST_TABLE = 512, 32

# These patterns never go back over what they have read, so time grows in proportion to a page's length.
ATTRIBUTE = r"""[ \t\n\f/]*+([^ \t\n\f/>][^ \t\n\f/>=]*+)""" \
            r"""(?:[ \t\n\f]*+=[ \t\n\f]*+(?:"([^"]*+)(?:"|\Z)|'([^']*+)(?:'|\Z)|([^ \t\n\f>]*+)))?+"""
ATTRIBUTES = re.compile(ATTRIBUTE)
MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"  # a comment
    r"|(?P<slash>/?)(?P<tag>[a-zA-Z][^ \t\n\f/>]*+)(?P<attributes>(?:" + ATTRIBUTE + r")*+[ \t\n\f/]*+)(?P<close>>|\Z)"
    r"|(?:[!?]|/(?=[^a-zA-Z]))[^>]*+(?:>|\Z))", re.DOTALL)  # a declaration or a broken end tag
# Only their own end tag ends these elements; other markup in them is text.
RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[ \t\n\f/>])", re.IGNORECASE) for tag in (
    "script", "style", "title", "textarea", "iframe", "noembed", "noframes")}


class Element:
    """An element: ``hidden`` with all that it holds, or ``unseen`` itself, though elements in it may be seen."""

    __slots__ = ("tag", "own", "hidden", "unseen", "children")

    def __init__(self, tag: str, own: dict[str, str], hidden: bool = False, unseen: bool = False):
        self.tag, self.own, self.hidden, self.unseen = tag, own, hidden, unseen
        self.children: list[Element | str] = []

    def number(self, name: str, default: int = 1) -> int:
        """An attribute that is a whole number."""
        value = self.own.get(name, "").strip()
        return int(value) if re.fullmatch(r"-?[0-9]{1,9}", value) else default


class TreeBuilder:
    """Builds the tree of visible elements; ``open`` is the path to the current one."""

    def __init__(self):
        self.open = [Element("html", {})]

    def build(self, page: str) -> Element:
        page, at = page.replace("\r\n", "\n").replace("\r", "\n"), 0
        while at < len(page):
            found = MARKUP.search(page, at)
            if text := page[at:found.start() if found else len(page)]:
                self.text(unescape(text))
            if not found:
                break
            at = found.end()
            if not found["tag"] or not found["close"]:
                continue
            tag, attributes = found["tag"].lower(), found["attributes"]
            if found["slash"]:
                self.end(tag)
                continue
            own: dict[str, str] = {}
            for name, *values in ATTRIBUTES.findall(attributes):
                own.setdefault(name.lower(), unescape("".join(values)))
            self.start(tag, own)
            if attributes.endswith("/") and any(element.tag in ("svg", "math") for element in self.open):
                self.end(tag)
                continue
            if tag in ("pre", "textarea") and page.startswith("\n", at):
                at += 1
            if tag in RAW_ENDS:
                end = RAW_ENDS[tag].search(page, at)
                text, at = page[at:end.start() if end else len(page)], end.start() if end else len(page)
                if tag == "textarea":
                    self.text(unescape(text))
        return self.open[0]

    def end_limited(self, tag: str = "") -> None:
        """End the current element if it can't hold the tag, or text if none is given."""
        if tag not in LIMITED.get(self.open[-1].tag, {tag}):
            self.open.pop()

    def enter_table_part(self, tag: str) -> bool:
        """End what is open in the part of a table that holds the tag; false outside of tables."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in HOLDERS[tag]:
                del self.open[i + 1:]
                if tag in ("td", "th") and self.open[i].tag != "tr":
                    self.start("tr", {})
                return True
            if self.open[i].tag in APART:
                return True
        return False

    def start(self, tag: str, own: dict[str, str]) -> None:
        self.end_limited(tag)
        ended, limits = IMPLIED_ENDS.get(tag, ((), ()))
        if tag in HOLDERS and self.enter_table_part(tag):
            ended = ()
        for i in range(len(self.open) - 1, 0, -1) if ended else ():
            if self.open[i].tag in limits:
                break
            if self.open[i].tag in ended:
                del self.open[i:]
                break
        parent = self.open[-1]
        style = dict(SEEN_STYLE.findall(STYLE_COMMENT.sub("", own["style"]).lower())) if "style" in own else {}
        hidden = tag in HIDDEN or style.get("display", "none" if "hidden" in own else "") == "none"
        unseen = {"visible": False, "hidden": True, "collapse": True}.get(style.get("visibility", ""), parent.unseen)
        if tag == "table" and sum(element.tag == "table" for element in self.open) >= DEEPEST_TABLE:
            tag = "div"
        element = Element(tag, own, hidden or parent.hidden, unseen)
        if not parent.hidden and not (tag in VOID and unseen):
            parent.children.append(element)
        if tag not in VOID and (len(self.open) < DEEPEST or element.hidden != parent.hidden):
            self.open.append(element)

    def end(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag == "table":
                return

    def text(self, data: str) -> None:
        if not data.isspace():
            self.end_limited()
        if not self.open[-1].hidden and not self.open[-1].unseen:
            self.open[-1].children.append(data)


class Lines:
    """Text under construction: finished lines and the current one."""

    def __init__(self):
        self.done: list[str] = []
        self.current: list[str] = []
        self.as_is = False
        self.mark = ""

    def text(self, data: str, as_is: bool) -> None:
        self.as_is = as_is
        if as_is:
            *whole, data = data.split("\n")
            for line in whole:
                self.current.append(line)
                self.end(empty=True, repeated=True)
            self.current.append(data)
        else:
            self.current.append(re.sub(r"[ \t\n\r\f]+", " ", data))

    def end(self, blank: bool = False, empty: bool = False, repeated: bool = False) -> None:
        """End the line, also an ``empty`` one, ``repeated`` or not, and leave a ``blank`` one after it."""
        line = "".join(self.current)
        line = line.rstrip() if self.as_is else re.sub(" {2,}", " ", line).strip()
        if line or empty and (repeated or not self.done or self.done[-1].strip()):
            self.done.append(self.mark + line)
            self.mark = " " * len(self.mark)
        self.current = []
        if blank and self.done and self.done[-1]:
            self.done.append("")


def _table_parts(table: Element) -> tuple[list[list[Element]], list[Element]]:
    """Rows of visible cells, and blocks of what authors put between rows and cells by mistake."""
    rows, others, waiting = [], [], [table]
    while waiting:
        element = waiting.pop()
        if element.hidden:
            continue
        tags = ("td", "th") if element.tag == "tr" else ("tr", "thead", "tbody", "tfoot", "caption", "colgroup", "col")
        parts, other = [], Element("div", {})
        for child in element.children:
            (parts if isinstance(child, Element) and child.tag in tags else other.children).append(child)
        if any(isinstance(child, Element) or not child.isspace() for child in other.children):
            others.append(other)
        if element.tag == "tr":
            rows.append([cell for cell in parts if not cell.hidden])
        else:
            waiting += [part for part in reversed(parts) if part.tag not in ("caption", "colgroup", "col")]
    return rows, others


def _placed_cells(rows: list[list[Element]]) -> list[list[tuple[int, int, list[str]]]]:
    """Per row, each cell's first column, the column after its last one, and its lines."""
    placed, free_from = [], {}  # the row from which a column is free of cells that began further up
    for r, row in enumerate(rows):
        column, cells = 0, []
        for cell in row:
            while free_from.get(column, 0) > r:
                column += 1
            wide = column < SPANNED_COLUMNS
            end = min(column + max(1, cell.number("colspan")), SPANNED_COLUMNS) if wide else column + 1
            height = cell.number("rowspan")
            if wide and height != 1:
                free_from |= dict.fromkeys(range(column, end), r + height if height > 0 else len(rows))
            cells.append((column, end, render(cell)))
            column = end
        placed.append(cells)
    return placed


def _table_lines(cells: list[list[Element]]) -> list[str]:
    """Cells side by side, each column as wide as its widest cell up to a limit."""
    rows = _placed_cells(cells)
    # Columns in which no cell begins take no room.
    columns = sorted({first for row in rows for first, _, _ in row})
    rows = [[(bisect_left(columns, first), bisect_left(columns, end), text) for first, end, text in row] for row in rows]
    widths = [0] * len(columns)
    for first, end, text in sorted((cell for row in rows for cell in row), key=lambda cell: cell[1] - cell[0]):
        widest = max((len(line) for line in text if len(line) <= WIDEST_COLUMN), default=0)
        widths[end - 1] += max(0, widest - sum(widths[first:end]) - 2 * (end - first - 1))
    lines = []
    for row in rows:
        for k in range(max((len(text) for _, _, text in row), default=0)):
            parts, column = [], 0
            for first, end, text in row:
                parts += [" " * width for width in widths[column:first]]
                parts.append((text[k] if k < len(text) else "").ljust(sum(widths[first:end]) + 2 * (end - first - 1)))
                column = end
            lines.append("  ".join(parts).rstrip())
    return lines


def _shown_options(select: Element) -> list[Element]:
    """The chosen option of a menu, the first if none is, or all those of a list."""
    options, waiting = [], [select]
    while waiting:
        element = waiting.pop()
        if element.tag == "option":
            options.append(element)
        else:
            waiting += [child for child in reversed(element.children) if isinstance(child, Element) and not child.hidden]
    if "multiple" in select.own or select.number("size") > 1:
        for option in options:
            option.tag = "div"
        return options
    return [option for option in options if "selected" in option.own][-1:] or options[:1]


def render(root: Element) -> list[str]:
    """Lines of an element's visible text.  Elements are followed with a stack, however deep they lie."""
    lines = Lines()
    # An entry is an element or a text to write, or a call to make once an element is done.
    waiting: list = [(child, False) for child in reversed(root.children)]
    while waiting:
        item, as_is = waiting.pop()
        if callable(item):
            item()
            continue
        if isinstance(item, str):
            lines.text(item, as_is)
            continue
        if item.hidden:
            continue
        tag = item.tag
        if tag == "br":
            lines.end(empty=True, repeated=as_is)
            continue
        if tag == "select":
            waiting += [(option, as_is) for option in reversed(_shown_options(item))]
            continue
        block, spaced = tag in PLAIN or tag in SPACED, tag in SPACED and not lines.mark
        if block:
            lines.end(blank=spaced)
            waiting.append((lambda spaced=spaced: lines.end(blank=spaced), False))
        if tag == "table":
            for child in item.children:
                if isinstance(child, Element) and child.tag == "caption" and not child.hidden:
                    lines.done += render(child)
            rows, others = _table_parts(item)
            lines.done += _table_lines(rows)
            waiting += [(other, as_is) for other in reversed(others)]
            continue
        if tag in ("ul", "ol"):
            number = item.number("start")
            for child in item.children:
                if isinstance(child, Element) and child.tag == "li" and not child.hidden:
                    child.tag = f"li {number}." if tag == "ol" else "li -"
                    number += 1
        if tag.startswith("li "):
            lines.end()
            before, lines.mark = lines.mark, f"{' ' * len(lines.mark)}{tag[3:]} "

            def leave(before: str = before) -> None:
                lines.end()
                lines.mark = before

            waiting.append((leave, False))
        waiting += [(child, as_is or tag in ("pre", "textarea")) for child in reversed(item.children)]
    lines.end()
    return lines.done


def page_text(html: str) -> str:
    return "\n".join(render(TreeBuilder().build(html))).strip("\n")


def extract_text(html: Column) -> Column:
    """The visible text of an HTML column; NULL stays NULL and an empty page gives an empty text."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([page_text(page.as_py()) if page.is_valid else None for page in pages], pa.string())

    return extract(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row; further columns are ignored."""
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
