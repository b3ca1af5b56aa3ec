"""Visible text of web pages, laid out as a browser would show it.

Tags build a tree: a start tag closes the elements that it implies the end of (a
new item ends the last one, a block ends a paragraph), and an end tag closes what
was left open inside. An element lays out its own text when it ends and hands the
lines to its parent, so nesting may be of any depth. Elements that are never
shown, or are hidden by attribute or style, hand on nothing; in invisible ones, parts may be
visible again. A head whose end is left
out ends at the first tag or text that cannot stand in it.

Blocks start on lines of their own; paragraphs, headings, lists and tables have an
empty line around them. List items are marked and indented. Cells of a table are
aligned in columns; a cell outside a row opens one, and rows without a table are laid
out where they stand. White space runs become one space except in preformatted text.

Null pages have null text, empty ones empty text. Repeated rows are handled each.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentpulse.llm.words import small_batches

# A tag ends at the first > outside a quoted value; one that never ends is text, with all that follows.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)?+)*+)(>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>"'][^\s>]*+))?+)?+""")
DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)", re.IGNORECASE)
NUMBER = re.compile(r"\s*(\d{1,9})")
SPACE = re.compile(r"[ \t\n\r\f]+")

NEVER_SHOWN = frozenset("head title script style template noscript iframe object svg canvas audio video datalist".split())
IN_HEAD = frozenset("meta link title style script base noscript noframes template".split())
RAW = frozenset("script style title textarea iframe noscript".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = SPACED | frozenset("html body div section article aside header footer nav main form fieldset address li dt dd "
                            "caption thead tbody tfoot tr td th figcaption details summary hr".split())
# A start tag ends the open elements on the left, unless one on the right lies between.
ENDS = {
    "li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "tr": ("tr caption colgroup", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
    "thead": ("thead tbody tfoot caption colgroup", "table"), "tbody": ("thead tbody tfoot caption colgroup", "table"),
    "tfoot": ("thead tbody tfoot caption colgroup", "table"), "body": ("head", ""),
}
ENDS = {tag: (frozenset(ended.split()), frozenset(walls.split())) for tag, (ended, walls) in ENDS.items()}
ROW_GROUPS = frozenset("thead tbody tfoot".split())
# These hold rows and cells until they end; other elements lay them out before what follows.
TABLE_PARTS = ROW_GROUPS | {"table", "tr"}
PARAGRAPH_WALLS = frozenset("td th table li button".split())
# Elements nested deeper than this stand beside the last one, as in browsers.
DEEPEST = 512
# Stands for a line break within a line that is being written; pages cannot hold this character.
BREAK = "\0"
# Cells are padded up to this width; longer ones stand out of their column.
WIDEST_COLUMN = 40
WIDEST_SPAN = 99


class Element:
    """An open element: finished lines, and the line that is being written."""

    def __init__(self, tag: str, shown: bool, visible: bool, kept_space: bool):
        # What is not shown hides all inside it; inside what is only invisible, elements may be visible again.
        self.tag, self.shown, self.visible, self.kept_space = tag, shown, visible, kept_space
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False
        self.rows: list[list[list[str]]] = []
        self.cells: list[list[str]] = []
        self.number: int | None = None
        self.span = 1

    def end_line(self) -> None:
        text = "".join(self.line)
        self.line = []
        if self.kept_space:
            text = text.replace(BREAK, "\n").rstrip("\n")
            self.add(text.split("\n") if text else [], False)
        else:
            parts = (SPACE.sub(" ", part).strip(" ") for part in text.split(BREAK))
            self.add([part for part in parts if part], False)

    def add(self, lines: list[str], spaced: bool) -> None:
        """Lines of a block, with an empty line before them if either side asks for one."""
        if not lines:
            return
        if self.tag not in TABLE_PARTS:
            self.end_rows()
        if self.lines and (spaced or self.gap):
            self.lines.append("")
        self.gap = spaced
        if self.lines:
            self.lines.extend(lines)
        else:
            self.lines = lines

    def end_rows(self) -> None:
        """Lay out the rows and cells that have been handed on so far."""
        rows = self.rows + [self.cells] * bool(self.cells)
        self.rows, self.cells = [], []
        if rows:
            self.add(aligned(rows), False)

    def add_rows(self, rows: list[list[list[str]]]) -> None:
        if self.tag not in TABLE_PARTS:
            self.end_line()
        if self.cells:
            self.rows.append(self.cells)
            self.cells = []
        self.rows += rows


def aligned(rows: list[list[list[str]]]) -> list[str]:
    """Table rows as lines whose cells start in the same columns."""
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for k, cell in enumerate(row):
            widths[k] = max([widths[k], *(len(line) for line in cell if len(line) <= WIDEST_COLUMN)])
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            parts = [(cell[k] if k < len(cell) else "").ljust(width) for cell, width in zip(row, widths)]
            lines.append("  ".join(parts).rstrip())
    return lines


def attributes_of(text: str) -> dict[str, str]:
    """Attributes by name; of a repeated one the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def number_in(text: str, default: int) -> int:
    found = NUMBER.match(text)
    return int(found[1]) if found else default


class Page:
    def __init__(self) -> None:
        self.open = [Element("", True, True, False)]
        self.tags: Counter[str] = Counter()

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and SPACE.sub("", html.unescape(text).replace(BREAK, "")):
            self.close()
        if self.open[-1].shown and self.open[-1].visible:
            self.open[-1].line.append((html.unescape(text) if "&" in text else text).replace(BREAK, ""))

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close()
        ended, walls = ENDS.get(tag, (frozenset(), frozenset()))
        if tag in BLOCKS:
            self.close_nearest(frozenset({"p"}), PARAGRAPH_WALLS)
        if ended:
            self.close_nearest(ended, walls)
        if tag in ("td", "th") and next((e.tag for e in reversed(self.open) if e.tag in TABLE_PARTS), "tr") != "tr":
            self.start("tr", "")
        parent = self.open[-1]
        if tag == "br":
            parent.line.append(BREAK)
        elif tag == "hr":
            parent.end_line()
            parent.add(["---"] if parent.shown and parent.visible else [], True)
        if tag in EMPTY:
            return
        own = attributes_of(attributes) if attributes.strip() else {}
        style = {name.lower(): value.lower() for name, value in DECLARATION.findall(own.get("style", ""))}
        hidden = tag in NEVER_SHOWN or "hidden" in own or style.get("display") == "none"
        visible = {"visible": True, "hidden": False, "collapse": False}.get(style.get("visibility", ""), parent.visible)
        element = Element(tag, parent.shown and not hidden, visible, parent.kept_space or tag in ("pre", "textarea"))
        if tag == "ol":
            element.number = number_in(own.get("start", ""), 1)
        elif tag in ("td", "th"):
            element.span = min(max(1, number_in(own.get("colspan", ""), 1)), WIDEST_SPAN)
        if len(self.open) >= DEEPEST:
            self.close()
        self.tags[tag] += 1
        self.open.append(element)

    def close_nearest(self, tags: frozenset[str], walls: frozenset[str]) -> None:
        """Close the innermost element of these tags, with all inside it, if no wall lies between."""
        if not any(self.tags[tag] for tag in tags):
            return
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in tags:
                while len(self.open) > place:
                    self.close()
                return
            if self.open[place].tag in walls:
                return

    def end(self, tag: str) -> None:
        self.close_nearest(frozenset({tag}), frozenset({"table"}) if tag != "table" else frozenset())

    def close(self) -> None:
        element = self.open.pop()
        self.tags[element.tag] -= 1
        parent, tag = self.open[-1], element.tag
        if not element.shown:
            return
        if tag not in BLOCKS and not (element.lines or element.rows or element.cells):
            parent.line.extend(element.line)
            return
        element.end_line()
        if tag == "tr":
            if element.lines:
                element.cells.append(element.lines)
            parent.add_rows([element.cells])
            return
        if tag in ROW_GROUPS:
            parent.add_rows(element.rows)
            parent.add(element.lines, False)
            return
        element.end_rows()
        if tag in ("td", "th"):
            if parent.tag not in TABLE_PARTS:
                parent.end_line()
            parent.cells += [element.lines] + [[]] * (element.span - 1)
            return
        lines = element.lines
        if tag == "li" and lines:
            mark = "- "
            if parent.number is not None:
                mark = f"{parent.number}. "
                parent.number += 1
            lines = [mark + lines[0], *(" " * len(mark) + line if line else "" for line in lines[1:])]
        elif tag in ("dd", "blockquote"):
            lines = ["  " + line if line else "" for line in lines]
        parent.end_line()
        parent.add(lines, tag in SPACED and not (tag in ("ul", "ol") and parent.tag == "li"))


def visible_text(page: str) -> str:
    """The text that a reader of the page sees."""
    built, at, size = Page(), 0, len(page)
    lower = None
    while at < size:
        found = TAG.search(page, at)
        if not found:
            built.text(page[at:])
            break
        if found.start() > at:
            built.text(page[at:found.start()])
        at = found.end()
        if found[2] and not found[4]:
            built.text(page[found.start():])
            break
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            built.end(tag)
            continue
        built.start(tag, found[3])
        if tag in RAW:
            lower = lower if lower is not None else page.lower() if len(page.lower()) == size else page
            to = lower.find(f"</{tag}", at)
            to = size if to < 0 else to
            built.text(page[at:to])
            at = to
    while len(built.open) > 1:
        built.close()
    built.open[0].end_line()
    built.open[0].end_rows()
    return "\n".join(built.open[0].lines)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page."""
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            texts = [None if page is None else visible_text(page) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(render, "page_id bigint, url string, text string")
