"""The visible text of web pages, laid out as a browser would: blocks, lists and tables keep their shape.

A builder keeps the stack of open elements and supplies the end tags that authors leave out. Elements
that no browser shows are skipped with all they hold. What remains is written as lines: blocks start new
ones, paragraphs, headings, lists and tables stand apart by an empty line, list items are indented behind
a bullet or number, and the cells of a table are aligned in columns. Of a choice list, the chosen option
shows; of a drawing, its labels. The work grows with the page's length, however deep its elements are nested.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|([^<]++|<)""", re.DOTALL)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head script style template noscript title iframe object audio video canvas datalist annotation annotation-xml".split())
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
FOREIGN = {"svg", "math"}  # in these, a start tag can close itself
RAW = {"script", "style", "textarea", "title", "iframe"}
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCK = APART | set("address article aside body caption center dd details dialog div dt fieldset figcaption footer form header html legend li main menu nav search section summary td th tr".split())
#: Start tags that end an open element of these names, unless one of the second names lies between.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **{name: ({"tbody", "thead", "tfoot", "caption"}, {"table"}) for name in ("tbody", "thead", "tfoot")},
    "body": ({"head"}, set()),
}
ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>][^\s>]*+)))?+""")
DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.IGNORECASE)
SPACE = re.compile(r"[ \t\n\r\f]+")
TABLE_PARTS = {"tbody", "thead", "tfoot"}
BARRIERS = {"td", "th", "table"}  # end tags don't reach beyond these, but for those of tables and pages
CROSSING = {"table", "tr", "body", "html"} | TABLE_PARTS
WIDEST = 60
DEEPEST = 60  # columns that nested lists and quotes indent a line by
MOST_TABLES = 20  # inside each other that keep their columns; the cells of deeper ones are plain blocks
#: Spaces per letter of a table, and spaces besides, beyond which its cells stand two spaces apart instead of in columns.
PADDING, SPARE = 100, 10_000


def _attributes(source: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), "".join(values))
    return found


def _number(text: str, most: int) -> int | None:
    digits = re.match(r"\s*(\d{1,9})", text)
    return min(int(digits[1]), most) if digits else None


class _Lines:
    """Text written so far in one column: a page, or a table cell."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.words: list[str] = []
        self.gap = 0
        self.indents: list[int] = []
        self.indent = 0
        self.bullet = ""

    def write(self, text: str) -> None:
        if text == " " and not self.words:
            return
        self.words.append(text)

    def end(self, gap: int = 0) -> None:
        """Ends the line; at least `gap` empty lines go before the next one."""
        line = SPACE.sub(" ", "".join(self.words)).strip(" \t\n\r\f")
        self.words = []
        if line:
            self.add([line])
        self.gap = max(self.gap, gap)

    def keep(self) -> None:
        """Ends the line with its spaces as they are."""
        line = "".join(self.words).rstrip()
        self.words = []
        if line:
            self.add([line])

    def shift(self, columns: int) -> None:
        self.indents.append(columns)
        self.indent += columns

    def shift_back(self) -> None:
        if self.indents:
            self.indent -= self.indents.pop()

    def add(self, lines: list[str]) -> None:
        if self.done:
            self.done += [""] * self.gap
        indent = " " * min(self.indent, DEEPEST)
        first = indent[: len(indent) - len(self.bullet)] + self.bullet
        self.done += [(indent if k else first) + line if line else "" for k, line in enumerate(lines)]
        self.gap, self.bullet = 0, ""


class _Table:
    def __init__(self) -> None:
        self.rows: list[list[tuple[int, list[str]]]] = []
        self.next = 0
        self.taken: dict[int, tuple[int, int]] = {}  # by column: where a cell that reaches further down ends, and at which row

    def start_row(self) -> None:
        self.rows.append([])
        self.next = 0

    def start_part(self) -> None:
        """Cells don't reach into the next part of a table."""
        self.taken = {}

    def start_cell(self, attributes: dict[str, str]) -> list[str]:
        """Places a cell beside those of its row and below none that reaches down; returns its lines, to be filled."""
        if not self.rows:
            self.start_row()
        row = len(self.rows)
        while self.next in self.taken and self.taken[self.next][1] >= row:
            self.next = self.taken[self.next][0]
        column = self.next
        self.next += _number(attributes.get("colspan", ""), 1000) or 1
        down = _number(attributes.get("rowspan", ""), 65534)
        if down != 1 and down is not None:
            self.taken[column] = (self.next, row + (down or 65534) - 1)
        cell: list[str] = []
        self.rows[-1].append((column, cell))
        return cell

    def lines(self) -> list[str]:
        """Cells side by side; a column is as wide as its widest line, but very wide cells are not padded."""
        widths: dict[int, int] = {}
        for row in self.rows:
            for column, cell in row:
                widths[column] = max(widths.get(column, 0), *(len(line) for line in cell if len(line) <= WIDEST), 0)
        places, at = {}, 0
        for column in sorted(widths):
            places[column] = at
            at += widths[column] + 2
        letters = sum(len(line) for row in self.rows for _, cell in row for line in cell)
        padding = sum(max((places[column] for column, cell in row if len(cell) > k), default=0) for row in self.rows for k in range(max((len(c) for _, c in row), default=0)))
        if padding > PADDING * letters + SPARE:
            places = dict.fromkeys(places, 0)
        return [line for row in self.rows for line in self._side_by_side(row, places) if line]

    @staticmethod
    def _side_by_side(row: list[tuple[int, list[str]]], places: dict[int, int]) -> Iterator[str]:
        parts: defaultdict[int, list[str]] = defaultdict(list)
        ends: defaultdict[int, int] = defaultdict(int)
        for column, cell in row:
            for k, text in enumerate(cell):
                if text:
                    gap = max(places[column] - ends[k], 2 if ends[k] else 0)
                    parts[k].append(" " * gap + text)
                    ends[k] += gap + len(text)
        return ("".join(parts[k]).rstrip() for k in sorted(parts))


class _Choice:
    """Options of a choice list, each with whether it is chosen and whether it can be."""

    def __init__(self, several: bool) -> None:
        self.several = several
        self.options: list[tuple[bool, bool, list[str]]] = []

    def shown(self) -> list[str]:
        if self.several:
            options = self.options
        else:
            chosen = [o for o in self.options if o[0]][-1:]
            options = chosen or [o for o in self.options if o[1]][:1]
        return ["".join(words) for _, _, words in options]


class _Open(NamedTuple):
    """An open element and what held outside of it."""

    name: str
    visible: bool
    drawing: bool


class _Page:
    """What has been read of a page: its open elements, and the text to show."""

    def __init__(self) -> None:
        self.stack: list[_Open] = []
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.flows = [_Lines()]
        self.tables: list[_Table | None] = []
        self.lists: list[int] = []
        self.choice: _Choice | None = None
        self.unseen = 0  # depth from which nothing shows
        self.pre = 0
        self.visible = True
        self.drawing = False  # in a drawing, outside of its labels

    def innermost(self, names: Iterable[str]) -> int:
        """Depth of the last open element with one of these names, or -1."""
        return max((self.depths[n][-1] for n in names if self.depths.get(n)), default=-1)

    def in_head(self) -> bool:
        return bool(self.stack) and self.stack[-1].name == "head"

    def close(self, depth: int) -> None:
        """Ends all elements from this depth on."""
        while len(self.stack) > depth:
            name, visible, drawing = self.stack.pop()
            self.depths[name].pop()
            if self.unseen:
                self.unseen = self.unseen if len(self.stack) >= self.unseen else 0
            elif self.choice:
                self._close_choice(name)
            else:
                self._close_seen(name)
            self.visible, self.drawing = visible, drawing

    def _close_choice(self, name: str) -> None:
        if name != "select":
            return
        choice, self.choice = self.choice, None
        for text in choice.shown() if self.visible and not self.drawing else ():
            if choice.several:
                self.flows[-1].end()
            self.flows[-1].write(text)
        if choice.several:
            self.flows[-1].end()

    def _close_seen(self, name: str) -> None:
        flow = self.flows[-1]
        if self.pre:
            flow.keep()
        if name in ("td", "th") and self.tables and self.tables[-1]:
            flow.end()
            self.flows.pop()
            return
        if name in BLOCK:
            flow.end(int(name in APART))
        if name == "pre":
            self.pre -= 1
        elif name == "text":
            flow.write(" ")
        elif name in ("ul", "ol", "menu") and self.lists:
            self.lists.pop()
            flow.gap = int(not self.lists)
        elif name == "li" and flow.indents:
            flow.shift_back()
            flow.bullet, flow.gap = "", 0
        elif name in ("dd", "blockquote"):
            flow.shift_back()
        elif name == "table" and self.tables:
            table = self.tables.pop()
            lines = table.lines() if table else []
            if lines:
                flow.gap = max(flow.gap, 1)
                flow.add(lines)
                flow.gap = 1

    def open(self, name: str, source: str) -> None:
        known = _attributes(source) if source else {}
        outside = _Open(name, self.visible, self.drawing)
        style = known.get("style", "")
        if not self.unseen and not self.choice and (name in UNSEEN or "hidden" in known or DISPLAY_NONE.search(style)):
            if name not in VOID:
                self._push(outside)
                self.unseen = len(self.stack)
            return
        if name in VOID and (self.unseen or self.choice):
            return
        if not self.unseen and not self.choice:
            self._begin(name)
            if name in VOID:
                return
        self._push(outside)
        if self.unseen:
            return
        if style and (found := VISIBILITY.findall(style)):
            self.visible = found[-1].lower() not in ("hidden", "collapse")
        if self.choice:
            if name == "option":
                self.choice.options.append(("selected" in known, "disabled" not in known, []))
        else:
            self._enter(name, known)

    def _push(self, element: _Open) -> None:
        self.depths[element.name].append(len(self.stack))
        self.stack.append(element)

    def _begin(self, name: str) -> None:
        """Starts a new line where the element does."""
        if name == "br":
            self.flows[-1].end()
        elif name in BLOCK:
            self.flows[-1].end(int(name in APART and not (name in ("ul", "ol", "menu") and self.lists)))

    def _enter(self, name: str, known: dict[str, str]) -> None:
        flow, table = self.flows[-1], self.tables[-1] if self.tables else None
        if name == "pre":
            self.pre += 1
        elif name == "svg":
            self.drawing = True
        elif name in ("text", "foreignobject"):
            self.drawing = False
        elif name == "select":
            self.choice = _Choice("multiple" in known or (_number(known.get("size", ""), 100) or 1) > 1)
        elif name in ("ul", "ol", "menu"):
            self.lists.append(1 if name == "ol" else 0)
        elif name == "li":
            flow.bullet = f"{self.lists[-1]}. " if self.lists and self.lists[-1] else "- "
            if self.lists and self.lists[-1]:
                self.lists[-1] += 1
            flow.shift(len(flow.bullet))
        elif name in ("dd", "blockquote"):
            flow.shift(4)
        elif name == "table":
            self.tables.append(_Table() if len(self.tables) < MOST_TABLES else None)
        elif table and name in TABLE_PARTS:
            table.start_part()
        elif table and name == "tr":
            table.start_row()
        elif table and name in ("td", "th"):
            self.flows.append(_Lines())
            self.flows[-1].done = table.start_cell(known)

    def write(self, text: str, as_is: bool) -> None:
        if self.unseen:
            return
        if self.choice:
            if self.depths.get("option") and self.choice.options:
                self.choice.options[-1][2].append(text)
        elif not self.visible or self.drawing:
            return
        elif as_is and "\n" in text:
            *whole, last = text.split("\n")
            for line in whole:
                self.flows[-1].words.append(line)
                self.flows[-1].keep()
            self.flows[-1].words.append(last)
        else:
            self.flows[-1].write(text)

    def write_field(self, text: str) -> None:
        """What stands in a text field, on lines of its own if it has several."""
        shown = "\n" in text and not self.unseen and not self.choice
        if shown:
            self.flows[-1].end()
        self.write(text, True)
        if shown:
            self.flows[-1].keep()

    def end_tag(self, name: str) -> None:
        depth = self.innermost([name])
        if depth >= 0 and (name in CROSSING or self.innermost(BARRIERS) <= depth):
            self.close(depth)

    def start_tag(self, name: str, source: str) -> None:
        if self.in_head() and name not in IN_HEAD:
            self.close(len(self.stack) - 1)
        ended, within = IMPLIED.get(name, ({"p"}, {"button", "td", "th", "table"}) if name in BLOCK else ((), ()))
        depth = self.innermost(ended)
        if depth >= 0 and depth > self.innermost(within - ended if within else ()):
            self.close(depth)
        self.open(name, source)

    def closes_itself(self, name: str, source: str) -> bool:
        if not source.endswith("/"):
            return False
        foreign = name in FOREIGN or self.innermost(FOREIGN) > self.innermost(["foreignobject"])
        return foreign and ATTRIBUTE.sub("", source).endswith("/")


def visible_text(source: str | None) -> str:
    """What a reader of the page sees, as plain text; empty for null and for pages without any."""
    page, at, source = _Page(), 0, source or ""
    while at < len(source) and (token := TOKEN.search(source, at)):
        at = token.end()
        end, name, attributes, text = token.groups()
        if text is not None:
            if page.in_head() and not text.isspace():
                page.close(len(page.stack) - 1)
            page.write(html.unescape(text), page.pre > 0)
            continue
        if name is None:
            continue
        name = name.lower()
        if end:
            page.end_tag(name)
            continue
        if page.closes_itself(name, attributes):
            continue
        page.start_tag(name, attributes)
        if name in RAW:
            stop = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(source, at)
            start, at = at, stop.start() if stop else len(source)
            if name == "textarea":
                page.write_field(html.unescape(source[start:at]))
    page.close(0)
    page.flows[0].end()
    return "\n".join(page.flows[0].done)


def _texts(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in pages:
        yield pa.array([visible_text(page.as_py()) for page in batch], pa.string())


def page_text(page: Column) -> Column:
    """`visible_text` of a column of pages."""
    return F.arrow_udf(_texts, "string")(page)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The pages with `text`, their visible text, in place of the markup. Other columns stay as they are."""
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text")]
    return pages.select(*kept, page_text(F.col(html_col)).alias("text"))
