"""Visible text of web pages with their layout: blocks, lists and aligned tables.

A stack of open elements takes the place of a finished tree. Elements that HTML closes by implication are closed when
the next tag demands it; hidden ones swallow their content. Lists, quotes, cells and tables are laid out when they
close, so a page of any depth needs no recursion.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from propgrid.llm.tables import text_slices

# A tag ends at the first > outside a quoted value; quotes that do not follow a = belong to names or unquoted values.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)"""
                 r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)*+)>""", re.S)
SPACE = re.compile(r"[ \t\n\r\f]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']\S*))?""")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
HIDDEN = {"head", "script", "style", "template", "noscript", "title", "iframe", "object", "audio", "video", "canvas",
          "datalist", "noembed", "noframes", "desc", "metadata", "defs", "symbol", "annotation", "annotation-xml"}
IN_HEAD = {"head", "html", "base", "link", "meta", "title", "style", "script", "noscript", "template", "noframes"}
DRAWN = ("svg", "math")  # drawings and formulas, in which a tag may close itself
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "hr"}
BLOCKS = PARAGRAPHS | {"address", "article", "aside", "body", "center", "dd", "details", "dialog", "div", "dt",
                       "fieldset", "figcaption", "footer", "form", "header", "html", "legend", "li", "main", "nav",
                       "option", "section", "summary", "caption", "tr", "text", "mtr"}
# Opening one of these closes open elements of the second set, up to one of the third.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "td", "th"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}), "body": ({"head"}, {"html"}),
}
FENCES = {"table", "td", "th", "caption", "html", "template", "button", "object", *DRAWN}
LINE, GAP, FORCED = 1, 2, 3


@dataclass
class Element:
    """An open element; ``parts`` is shared with the parent unless the element has a layout of its own."""

    tag: str
    parts: list
    shown: bool
    pre: bool
    own: bool = False
    rows: list = field(default_factory=list)
    number: int | None = None


def lay_out(parts: list) -> list[str]:
    """Lines from inline strings, breaks (LINE, GAP, FORCED) and finished blocks (lists of lines)."""
    lines: list[str] = []
    inline: list[str] = []
    gap = False

    def flush(forced: bool = False) -> None:
        nonlocal gap
        text = SPACE.sub(" ", "".join(inline)).strip(" ")
        inline.clear()
        if text or forced:
            if gap and lines and lines[-1] and text:
                lines.append("")
            lines.append(text)
            gap = False

    for part in parts:
        if isinstance(part, str):
            inline.append(part)
        elif isinstance(part, list):
            flush()
            if part:
                if gap and lines and lines[-1]:
                    lines.append("")
                lines.extend(part)
                gap = False
        else:
            flush(part == FORCED)
            gap = gap or part == GAP
    flush()
    while lines and not lines[-1]:
        lines.pop()
    return lines


def align(rows: list[list[list[str]]]) -> list[str]:
    """Table rows of cells of lines, each column as wide as its widest line."""
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            widths[i:] = widths[i:] or [0]
            widths[i] = max(widths[i], *map(len, cell), 0)
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            lines.append("  ".join((c[k] if k < len(c) else "").ljust(w) for c, w in zip(row, widths)).rstrip())
    return lines


class Page:
    """Builds the text of one page from its tags and text in order."""

    def __init__(self) -> None:
        self.open = [Element("", [], True, False, own=True)]
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands

    def _innermost(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of these tags, else 0. Takes the same time at any depth."""
        return max((places[-1] for tag in tags if (places := self.places.get(tag))), default=0)

    def _leave_head(self) -> None:
        """Close a head that its content ends: it holds no text and few elements."""
        while self.open[-1].tag == "head":
            self.close(len(self.open) - 1)

    def text(self, raw: str) -> None:
        if raw and not raw.isspace():
            self._leave_head()
        top = self.open[-1]
        if top.shown and raw:
            if top.pre:
                for i, line in enumerate(unescape(raw).split("\n")):
                    if i:
                        top.parts.append(FORCED)
                    top.parts.append(line.replace(" ", "\xa0"))
            elif top.tag not in ("table", "tr", "tbody", "thead", "tfoot", "ul", "ol") or not raw.isspace():
                top.parts.append(unescape(raw))

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self._leave_head()
        closes, fence = IMPLIED.get(tag, ({"p"} if tag in BLOCKS else set(), FENCES))
        # A tag in both sets closes.
        while (at := self._innermost(closes)) and at >= self._innermost(fence):
            self.close(at)
        parent = self.open[-1]
        if tag == "br" and parent.shown:
            parent.parts.append(FORCED)
        if tag in VOID:
            if tag == "hr" and parent.shown:
                parent.parts.append(GAP)
            return
        if attributes.endswith("/") and self._nearest(*DRAWN):
            return
        if tag == "mtd" and parent.shown:
            parent.parts.append(" ")
        own = tag in ("li", "dd", "blockquote", "td", "th", "table", "caption")
        element = Element(tag, [] if own else parent.parts, parent.shown and self._visible(tag, attributes),
                          parent.pre or tag == "pre", own)
        if tag == "ol":
            element.number = 0
        if element.shown and tag in BLOCKS and not own:
            parent.parts.append(GAP if tag in PARAGRAPHS else LINE)
        if tag == "tr" and (table := self._nearest("table")):
            table.rows.append([])
        self.places[tag].append(len(self.open))
        self.open.append(element)

    @staticmethod
    def _visible(tag: str, attributes: str) -> bool:
        if tag in HIDDEN:
            return False
        if not attributes.strip():
            return True
        found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}
        return not ("hidden" in found or HIDDEN_STYLE.search(found.get("style", ""))
                    or tag == "dialog" and "open" not in found)

    def _nearest(self, *tags: str) -> Element | None:
        at = self._innermost(tags)
        return self.open[at] if at else None

    def end(self, tag: str) -> None:
        at = self._innermost([tag])
        cell = 0 if tag in ("table", "tr", "tbody", "thead", "tfoot") else self._innermost(("td", "th", "table"))
        if at and at >= cell:
            return self.close(at)
        if tag in ("p", "br"):  # an end tag alone still breaks the line
            self.open[-1].parts.append(LINE)

    def close(self, at: int) -> None:
        """Close the element at this place of the stack and all inside it."""
        while len(self.open) > at:
            element = self.open.pop()
            self.places[element.tag].pop()
            parent, tag = self.open[-1], element.tag
            if not element.shown:
                continue
            if not element.own:
                if tag in BLOCKS:
                    parent.parts.append(GAP if tag in PARAGRAPHS else LINE)
                continue
            lines = lay_out(element.parts)
            if tag in ("td", "th") and (table := self._nearest("table")):
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append(lines or [""])
            elif tag == "table":
                parent.parts += [GAP, lines, LINE, align(element.rows), GAP]
            elif tag == "li":
                holder = self._nearest("ol", "ul", "menu")
                mark = "- "
                if holder is not None and holder.number is not None:
                    holder.number += 1
                    mark = f"{holder.number}. "
                pad = " " * len(mark)
                parent.parts += [LINE, [(pad if i else mark) + x if x else x for i, x in enumerate(lines)]]
            else:
                edge = "  " if tag in ("dd", "blockquote") else ""
                parent.parts += [GAP if tag == "blockquote" else LINE, [edge + x if x else x for x in lines],
                                 GAP if tag == "blockquote" else LINE]


def visible_text(html: str) -> str:
    """All visible text of a page, laid out in lines."""
    page, at = Page(), 0
    last = html.rfind(">")
    while (m := TAG.search(html, at, last + 1)):
        page.text(html[at:m.start()])
        at = m.end()
        if m[2]:
            tag = m[2].lower()
            if m[1]:
                page.end(tag)
            else:
                page.start(tag, m[3])
                if tag in RAW and page.open[-1].tag == tag:  # text up to the end tag, whatever it looks like
                    end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(html, at)
                    page.text(html[at:end.start() if end else len(html)])
                    page.end(tag)
                    at = end.end() if end else len(html)
    page.text(html[at:])
    page.close(1)
    return "\n".join(lay_out(page.open[0].parts)).replace("\xa0", " ")


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id and text of every page (page_id, html); null and empty pages give an empty text, repeated rows repeat."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, html in text_slices(batches, "html"):
            texts = [visible_text(h) for h in html.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select("page_id", "html").mapInArrow(run, "page_id long, text string")
