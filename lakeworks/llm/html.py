"""Visible text of HTML pages, laid out as blocks, lists and aligned tables."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from lakeworks.sources.tables import read_table

#: Comments and declarations, or tags.  What is left open at the end of the page reaches to its end,
#: so that a page is read in one pass.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)
    ((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))*+)(?:>|\Z)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s/=>"'][^\s/=>]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?|["'=]""")
_DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are never shown; those of the first kind hold no tags.
RAW = {"script", "style", "textarea", "title", "noframes", "iframe"}
_END = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I) for tag in RAW}
UNSEEN = {"script", "style", "title", "noframes", "iframe", "head", "template", "object", "svg", "datalist"}
#: Blocks, and those that stand apart by a blank line.
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary table ul""".split())
APART = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: An opening tag closes these open elements, unless one of the last kind lies between.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "td", "th"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}), "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
} | {tag: ({"p"}, {"table", "td", "th", "button", "object"}) for tag in BLOCKS - {"li", "dt", "dd", "body", "html"}}
IMPLIED["tbody"] = IMPLIED["tfoot"] = IMPLIED["thead"]


#: Levels up to which nested lists are indented, and up to which tables stand inside cells of others.
DEEPEST = 16
#: Longest cell that moves the columns after it; a longer one only moves the rest of its own line.
WIDEST = 200
#: Most columns and rows that HTML lets one cell cover.
MOST_COLUMNS, MOST_ROWS = 1_000, 65_534


def _attributes(text: str) -> dict[str, str]:
    """Names in lower case with their values; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        if name:
            found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _hides(attributes: dict[str, str]) -> bool:
    """Whether an element is hidden by an attribute named hidden or by its own style."""
    style = {k.lower(): v.lower() for k, v in _DECLARATION.findall(attributes.get("style", ""))}
    return "hidden" in attributes or style.get("display") == "none" or style.get("visibility") == "hidden"


def _covers(attributes: dict[str, str], name: str, most: int) -> int:
    """How many columns or rows a cell covers; 1 where that is not a whole number."""
    value = attributes.get(name, "").strip()
    return min(int(value[:9]), most) if value.isascii() and value.isdigit() else 1


class _Text:
    """Text under way: white space is collapsed and breaks are kept until more text follows."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.blank = 0, False

    def end_line(self, breaks: int = 1) -> None:
        self.breaks, self.blank = max(self.breaks, breaks), False

    def add(self, text: str, exact: bool = False) -> None:
        if not exact:
            text = _SPACES.sub(" ", text)
            if text[:1] == " ":
                self.blank, text = True, text[1:]
            if not text:
                return
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and self.blank:
            self.parts.append(" ")
        self.breaks, self.blank = 0, not exact and text[-1] == " "
        self.parts.append(text[:-1] if self.blank else text)

    def done(self) -> str:
        return "".join(self.parts)


class _Table:
    """Cells at their columns; cells that cover several columns or rows move the ones after and below them."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[int, int, list[str]]]] = []  # first column, column after it, lines
        self.taken: dict[int, tuple[int, int]] = {}  # covered from above: first column -> column after, row after
        self.next = 0

    def start_row(self) -> None:
        self.rows.append([])
        self.next = 0
        if self.taken:
            self.taken = {k: v for k, v in self.taken.items() if v[1] >= len(self.rows)}

    def add(self, text: str, columns: int, rows: int) -> None:
        while self.next in self.taken:
            self.next = self.taken[self.next][0]
        first, self.next = self.next, self.next + max(columns, 1)
        self.rows[-1].append((first, self.next, text.split("\n")))
        if rows != 1:
            self.taken[first] = self.next, len(self.rows) - 1 + (rows or MOST_ROWS)

    def done(self) -> str:
        """The rows with the cells of a column aligned; each line of a cell gets its own line."""
        columns = sorted({first for row in self.rows for first, _, _ in row})
        place = {column: k for k, column in enumerate(columns)}
        # where each column begins: after all cells that end before it
        begins, ending = [0] * len(columns), [[] for _ in range(len(columns) + 1)]
        for row in self.rows:
            for first, after, lines in row:
                width = max((len(line) for line in lines if len(line) <= WIDEST), default=0)
                ending[bisect_left(columns, after)].append((place[first], width + 2))
        for k in range(1, len(columns)):
            begins[k] = max([begins[k - 1], *(begins[first] + width for first, width in ending[k])])
        out = []
        for row in self.rows:
            for k in range(max((len(lines) for _, _, lines in row), default=0)):
                line, length = [], 0
                for first, _, lines in row:
                    if k < len(lines) and lines[k]:
                        blanks = max(begins[place[first]] - length, 2 if length else 0)
                        line += " " * blanks, lines[k]
                        length += blanks + len(lines[k])
                out.append("".join(line).rstrip())
        return "\n".join(out)


def render(html: str) -> str:
    """The visible text of a page.

    Builds the path of open elements with the tags that HTML implies, leaves out
    hidden elements, and ends lines at blocks.  Of a closed ``details`` only the
    summary is seen, of a closed ``dialog`` nothing.  Lists get marks or numbers and
    are indented by depth; the cells of a table are padded to equal width.  Tables
    nested deeper than ``DEEPEST`` add their cells to the table around them.  Time
    grows with the length of the page, also where its tags are broken.
    """
    path: list[str] = []
    places: defaultdict[str, list[int]] = defaultdict(list)  # depths at which each kind of element is open
    hidden: list[int] = []  # depths at which hidden elements began
    folded: list[int] = []  # depths of closed details without a summary so far
    summaries: list[int] = []  # depths of summaries seen in closed details
    lists: list[list] = []  # kind and number of the last item
    tables: list[tuple[_Text, _Table]] = []  # text outside, cells
    cells: list[tuple[int, int]] = []  # columns and rows that open cells cover
    out, exact, at = _Text(), 0, 0

    def close(depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        nonlocal out, exact
        while len(path) > depth:
            tag = path.pop()
            places[tag].pop()
            seen = not hidden
            for held in (hidden, folded):
                while held and held[-1] >= len(path):
                    held.pop()
            if summaries and summaries[-1] == len(path):
                summaries.pop()
                hidden.append(len(path) - 1)
            if not seen:
                continue
            if tag in ("td", "th") and tables:
                tables[-1][1].add(out.done(), *cells.pop())
                out = _Text()
            elif tag == "table" and tables:
                outside, table = tables.pop()
                rest, out = out.done(), outside
                for text in (rest, table.done()):
                    if text:
                        out.end_line(2)
                        out.add(text, exact=True)
            elif tag in ("ul", "ol", "menu") and lists:
                lists.pop()
            exact -= tag == "pre"
            if tag in BLOCKS:
                out.end_line(2 if tag in APART and not lists else 1)

    def show(text: str) -> None:
        if text and not hidden and not (path and path[-1] in ("table", "tr", "tbody", "thead", "tfoot") and not text.strip()):
            out.add(unescape(text), exact > 0)

    def innermost(tags: Iterable[str]) -> int:
        """Depth of the innermost open element of some kinds, -1 if none is open."""
        return max((places[tag][-1] for tag in tags if places[tag]), default=-1)

    while found := _TAG.search(html, at):
        show(html[at : found.start()])
        at = found.end()
        if not found[2] or html[at - 1] != ">":  # a tag that the page's end cuts off is none
            continue
        tag = found[2].lower()
        if tag == "table" and not found[1] and len(tables) >= DEEPEST:
            continue
        if found[1]:
            depth = innermost([tag])
            if depth >= 0 and (tag in ("table", "tr", "tbody", "thead", "tfoot") or depth >= innermost(("table", "td", "th"))):
                close(depth)
            continue
        ends, bounds = IMPLIED.get(tag, ((), ()))
        inside = innermost(bounds) + 1
        if tag in ("tr", "thead", "tbody", "tfoot"):
            within = (bisect_left(places[end], inside) for end in ends)
            closing = min((places[end][k] for end, k in zip(ends, within) if k < len(places[end])), default=-1)
        else:
            closing = innermost(ends)
        if closing >= inside:
            close(closing)
        if tag == "br" and not hidden:
            out.end_line(out.breaks + 1)
        if tag in VOID:
            if tag == "hr" and not hidden:
                out.end_line()
            continue
        if tag in ("td", "th") and not hidden and tables and not tables[-1][1].rows:
            tables[-1][1].start_row()
        if tag == "summary" and folded and folded[-1] == len(path) - 1:
            summaries.append(len(path))
            folded.pop(), hidden.pop()
        places[tag].append(len(path))
        path.append(tag)
        attributes = _attributes(found[3]) if found[3] else {}
        if tag in UNSEEN or (attributes and _hides(attributes)) or (tag == "dialog" and "open" not in attributes):
            hidden.append(len(path) - 1)
        if not hidden:
            if tag in BLOCKS:
                out.end_line(2 if tag in APART and not lists else 1)
            if tag == "table":
                tables.append((out, _Table()))
                out = _Text()
            elif tag == "tr" and tables:
                tables[-1][1].start_row()
            elif tag in ("td", "th") and tables:
                rest = out.done()
                if rest:  # text between cells belongs before the table
                    tables[-1][0].end_line()
                    tables[-1][0].add(rest, exact=True)
                out = _Text()
                cells.append((_covers(attributes, "colspan", MOST_COLUMNS), _covers(attributes, "rowspan", MOST_ROWS)))
            elif tag in ("ul", "ol", "menu"):
                lists.append([tag, 0])
            elif tag == "li" and lists:
                lists[-1][1] += 1
                mark = f"{lists[-1][1]}." if lists[-1][0] == "ol" else "-"
                out.add("  " * (min(len(lists), DEEPEST) - 1) + mark, exact=True)
                out.blank = True
            elif tag == "details" and "open" not in attributes:
                folded.append(len(path) - 1)
                hidden.append(len(path) - 1)
            exact += tag == "pre"
        if tag in RAW:
            end = _END[tag].search(html, at)
            if tag == "textarea" and not hidden:
                show(html[at : end.start() if end else len(html)])
            at = end.start() if end else len(html)
    show(html[at:])
    close(0)
    return out.done()


def extract_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``text``, the visible text of ``html``; empty for a null page.

    ``keep`` may not hold a column named text.
    """
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*keep).schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = pa.array([render(html.as_py() or "") for html in part[len(keep)]], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], texts], names=[*keep, "text"])

    return pages.select(*keep, pages["html"].alias("_html")).mapInArrow(run, ", ".join([*fields, "text string"]))


def page_text(spark, root: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, root, "pages"), ["page_id", "url"])
