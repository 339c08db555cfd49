"""Visible text of web pages, laid out as a reader sees it.

Tags open and close elements of a tree, with the end tags that HTML leaves out.
An element is laid out when it closes: blocks stand on lines of their own,
list items get their marks, and table cells are aligned in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from habitat.llm.arrow import map_rows, slices

# A quote opens a value only after "="; elsewhere it is a plain character of the tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|</([a-zA-Z][^\s/>]*)[^>]*>"
    r"|<([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+"
    r"(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s\"'>][^\s>]*+))?+)*+)>|[^<]+|<", re.S)
ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>][^\s>]*+)))?+")
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style title textarea iframe noembed noframes xmp".split())  # hold no tags
UNSEEN = set("head script style title template noscript iframe object audio video canvas datalist".split())
UNDRAWN = set("defs symbol metadata desc annotation annotation-xml".split())  # within svg and math
# Within svg and math, "/>" closes an element, except in those that hold HTML again.
FOREIGN = {"svg", "math"}
HTML_AGAIN = set("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
# These never stand in svg or math, so they end one that was left open.
HTML_ONLY = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta "
    "nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
# Parts of a formula or drawing that stand apart from the text around them.
APART = set("text foreignobject mfrac mtd".split())
# A new part of a table belongs to the nearest of these, whatever else was left open there.
SECTIONS = ("thead", "tbody", "tfoot")
HOLDERS = {"td": ("tr",), "th": ("tr",), "tr": ("table", *SECTIONS)} | dict.fromkeys((*SECTIONS, "caption"), ("table",))
# Blocks, with the blank lines that browsers put around them.
BLOCKS = dict.fromkeys(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form header hgroup html "
    "legend li main nav search section summary option caption tr td th thead tbody tfoot".split(), 0) | dict.fromkeys(
    "blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), 1)
# An element on the left ends when one on the right opens, unless a border stands between.
IMPLIED_ENDS = {
    "p": {t for t in BLOCKS if t not in ("html", "body", "option")}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "option": {"option", "optgroup"}, "td": {"td", "th", "tr", "tbody", "thead", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "thead", "tfoot"}, "tr": {"tr", "tbody", "thead", "tfoot"},
    "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}, "tfoot": {"tbody"}, "head": {"body"},
    "caption": {"tr", "tbody", "thead"}, "select": {"select", "input", "textarea"},
}
BORDERS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}, "select": {"table"}} | dict.fromkeys(
    ("td", "th", "tr", "thead", "tbody", "tfoot", "caption"), {"table"}) | {
        "p": {"td", "th", "li", "button", "table", "foreignobject"}}


@dataclass
class Element:
    tag: str
    hidden: bool = False
    pre: bool = False
    foreign: bool = False  # holds svg or math elements
    start: int = 1
    span: int = 1
    # Running text as strings, finished blocks as (text, blank lines around).  Inline elements share their parent's.
    content: list = field(default_factory=list)
    rows: list = field(default_factory=list)  # of a table: cells, each with its span
    items: int = 0
    own: dict[str, str] = field(default_factory=dict)  # attributes
    mute: bool = False  # a drawing, which shows only the text of some elements in it
    options: list | None = None  # of the select around: text and attributes


def attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(text)}


def number(text: str | None, least: int, most: int) -> int:
    return min(max(int(text), least), most) if text and re.fullmatch(r"-?\d{1,9}", text.strip()) else 1


def lay_out(content: list, pre: bool) -> str:
    """Running text in lines, and blocks apart from it by their blank lines."""
    out: list[str] = []
    run: list[str] = []
    gap = 0

    def put(text: str, around: int) -> None:
        nonlocal gap
        if text.strip():
            if out:
                out.append("\n" * (1 + max(gap, around)))
            out.append(text)
            gap = around
        else:
            gap = max(gap, around)

    def end_run() -> None:
        text = "".join(run)
        run.clear()
        if not pre:
            text = "\n".join(" ".join(line.split()) for line in text.split("\0")).strip("\n")
        put(text.replace("\0", "\n"), 0)

    for part in content:
        if isinstance(part, str):
            run.append(part)
        else:
            if run:
                end_run()
            put(*part)
    if run:
        end_run()
    return "".join(out)


def align(rows: list[list[tuple[str, int]]]) -> str:
    """Cells in columns as wide as their widest text; a cell's lines stay under each other."""
    widths: list[int] = []
    grid = []
    for cells in rows:
        line, at = [], 0
        for text, span in cells:
            lines = text.split("\n")
            widths += [0] * (at + span - len(widths))
            if span == 1:
                widths[at] = max(widths[at], max(map(len, lines)))
            line.append((at, lines))
            at += span
        grid.append(line)
    starts = [0]
    for w in widths:
        starts.append(starts[-1] + w + 2 * (w > 0))
    out = []
    for line in grid:
        for k in range(max((len(lines) for _, lines in line), default=0)):
            text = ""
            for at, lines in line:
                if k < len(lines) and lines[k]:
                    text = text.ljust(starts[at]) + ("  " if len(text) > starts[at] else "") + lines[k]
            out.append(text.rstrip())
    return "\n".join(out)


def choose(select: Element, parent: Element) -> None:
    """Show all options of a list box, but only the chosen one of a drop-down list."""
    options = select.options or []
    if "multiple" in select.own or number(select.own.get("size"), 1, 2) > 1:
        parent.content += [(text, 0) for text, _ in options]
        return
    chosen = [text for text, own in options if "selected" in own][-1:]
    parent.content += [f" {text} " for text in chosen or [text for text, own in options if "disabled" not in own][:1]]


def close(element: Element, parent: Element) -> None:
    """Lay out a finished element and hand it to the one around it."""
    tag = element.tag
    if tag == "select" and not element.hidden:
        choose(element, parent)
    if tag in APART and not element.hidden and parent.foreign:
        parent.content.append(" ")
    if element.hidden or tag not in BLOCKS:
        return
    text = lay_out(element.content, element.pre)
    if tag == "option" and element.options is not None:
        element.options.append((element.own.get("label") or text, element.own))
        return
    if tag in ("td", "th") and parent.tag == "tr":
        parent.rows.append((text, element.span))
        return
    if tag == "tr" and element.rows:
        if parent.tag in ("table", *SECTIONS):
            parent.rows.append(element.rows)
            parent.content.append((text, 0))  # what stands beside the cells comes before the table
            return
        text = "\n".join(x for x in (text, align([element.rows])) if x)
    if tag in SECTIONS and parent.tag == "table":
        parent.rows += element.rows
        parent.content += element.content
        return
    if element.rows and tag != "tr":
        text = "\n".join(x for x in (text, align(element.rows)) if x)
    if tag == "li":
        mark = f"{parent.start + parent.items}. " if parent.tag == "ol" else "- "
        parent.items += 1
        text = mark + text.replace("\n", "\n" + " " * len(mark)) if text else ""
    elif tag in ("dd", "blockquote"):
        text = "  " + text.replace("\n", "\n  ") if text else ""
    # A list within an item stands close to it.
    near = tag in ("ul", "ol", "menu") and parent.tag == "li"
    parent.content.append((text, 0 if near else BLOCKS[tag]))


def visible_text(html: str) -> str:
    """The text that a page shows."""
    root = Element("")
    stack, at = [root], 0
    places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements in the stack, by tag

    def end(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            places[element.tag].pop()
            close(element, stack[-1])

    def innermost(tag: str, border: set[str]) -> int:
        depth = places[tag][-1] if places[tag] else 0
        return 0 if depth and any(places[b] and places[b][-1] > depth for b in border) else depth

    while at < len(html):
        m = TOKEN.match(html, at)
        at = m.end()
        top = stack[-1]
        if m[1]:
            if depth := innermost(m[1].lower(), {"table"} if m[1].lower() != "table" else set()):
                end(depth)
        elif m[2]:
            tag = m[2].lower()
            if top.foreign and tag in HTML_ONLY:
                while stack[-1].foreign:
                    end(len(stack) - 1)
            for name in [n for n, ends in IMPLIED_ENDS.items() if tag in ends]:
                if depth := innermost(name, BORDERS.get(name, set()) - {name}):
                    end(depth)
            if depth := max((innermost(t, {"table"} - {t}) for t in HOLDERS.get(tag, ())), default=0):
                end(depth + 1)
            top = stack[-1]
            if tag == "br" and not top.hidden:
                top.content.append("\0")
            foreign = top.foreign or tag in FOREIGN
            if tag in VOID and tag != "hr" and not foreign or foreign and m[3].endswith("/"):
                continue
            own = attributes(m[3]) if m[3] and not m[3].isspace() else {}
            hidden = top.hidden or tag in UNSEEN or top.foreign and tag in UNDRAWN or "hidden" in own or bool(INVISIBLE.search(own.get("style", "")))
            inline = tag not in BLOCKS and tag != "select" and not hidden
            if inline and top.foreign and (tag in APART or top.tag == "mfrac"):
                top.content.append(" ")
            element = Element(tag, hidden, top.pre or tag in ("pre", "textarea"), foreign and tag not in HTML_AGAIN,
                              number(own.get("start"), -10**8, 10**8), number(own.get("colspan"), 1, 100),
                              top.content if inline else [], own=own, options=[] if tag == "select" else top.options)
            element.mute = tag == "svg" or top.mute and tag not in ("text", "foreignobject")
            if tag == "hr":
                close(element, top)
                continue
            if tag in RAW and not foreign:
                ending = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                if not hidden:
                    element.content.append(unescape(html[at:ending.start() if ending else len(html)]))
                at = ending.end() if ending else len(html)
                continue
            places[tag].append(len(stack))
            stack.append(element)
        elif not top.hidden and not top.mute and not (m[0].startswith("<") and len(m[0]) > 1):
            top.content.append(unescape(m[0]).replace("\0", ""))
    end(1)
    return lay_out(root.content, False)


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """One row per page: key, its visible text and the text's characters.

    A null or empty page has an empty text.  Rows are independent of each other.
    """
    def work(batch: pa.RecordBatch):
        for part in slices(batch, 1):
            texts = [visible_text(h or "") for h in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                [key, "text", "n_chars"])

    kind = pages.schema[key].dataType.simpleString()
    return map_rows(pages.select(key, html), work, f"`{key}` {kind}, text string, n_chars long")
