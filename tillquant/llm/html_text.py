"""Extract all visible text from web pages with browser-like layout: blocks, lists and aligned tables.

Navigation, advertisements and footers are visible and therefore kept. Boilerplate removal is out of scope.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillquant.llm.html_style import StyleSheet
from tillquant.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)
from tillquant.session import set_default_arrow_batch_size

# A wider cell overflows and shifts the rest of its own row instead of widening the column for all rows.
MAX_COLUMN_WIDTH = 60
CELL_SEPARATOR = " | "

_LIST_TAGS = frozenset({"dir", "menu", "ol", "ul"})
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_NON_TEXT_INPUT_TYPES = frozenset(
    "checkbox color file hidden image password radio range".split()
)
_MAX_CELL_SPAN = 100
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column by applying ``render_html`` to the ``html`` column of ``pages``.

    All rows and other columns are preserved, including nulls and duplicates. Null HTML yields null, and a page with no
    visible content yields an empty string. Pages are never truncated, regardless of length, nesting depth or malformed
    markup. An empty input yields no rows.
    """
    set_default_arrow_batch_size(pages.sparkSession)

    @arrow_udf("string")
    def render_html_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [render_html(page.as_py()) if page.is_valid else None for page in html],
            pa.string(),
        )

    return pages.withColumn("text", render_html_udf(make_valid_utf8("html")))


def render_html(html: str) -> str:
    """Render the visible content of a page as plain text.

    Block elements start new lines, with a blank line around paragraphs, headings, lists and tables. List items are
    prefixed with ``-`` or their number and indented by depth. Table cells are padded to the column width. Whitespace is
    collapsed unless preformatted. Buttons and inputs render their label or value, and a ``select`` all its options.
    """
    root, css = parse_html(html)
    builder = _TextBuilder(StyleSheet(css))
    builder.add(root, _Inherited())
    return "\n".join(builder.lines())


class _Inherited(NamedTuple):
    visible: bool = True
    white_space: str = "normal"
    in_list: bool = False

    def under(self, style: dict[str, str]) -> "_Inherited":
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), self.visible
        )
        return _Inherited(
            visible, style.get("white-space", self.white_space), self.in_list
        )


class _TableCell(NamedTuple):
    column: int
    columns: int
    lines: list[str]


class _TextBuilder:
    """Accumulates rendered lines. Line breaks are deferred until text follows, so empty blocks produce no output."""

    def __init__(self, stylesheet: StyleSheet):
        self._sheet = stylesheet
        self._lines: list[list[str]] = []
        self._breaks = 0
        self._space = False
        self._numbering: list[int] | None = None

    def lines(self) -> list[str]:
        text = "\n".join("".join(line).rstrip() for line in self._lines).strip("\n")
        return text.split("\n") if text else []

    def add(self, node: Element | str, inherited: _Inherited) -> None:
        if isinstance(node, str):
            if inherited.visible:
                self._text(node, inherited.white_space)
            return
        style = self._sheet.style_of(node)
        if style["display"] == "none":
            return
        inherited, tag = inherited.under(style), node.tag
        is_block = not style["display"].startswith(("inline", "contents"))
        is_sublist = tag in _LIST_TAGS and node.parent.tag in _LIST_TAGS
        needs_blank_line = tag in _BLANK_LINE_TAGS and not (
            tag in _LIST_TAGS and inherited.in_list
        )
        margin = is_block * (1 + needs_blank_line)

        self._breaks = max(self._breaks, margin)
        if tag == "br":
            self._breaks += 1
        elif tag == "table":
            self._table(node, inherited)
        elif tag == "li" and is_block:
            self._indented(
                self._inner_lines(node, inherited._replace(in_list=True)),
                self._marker(node),
            )
        elif (tag in _INDENTED_TAGS or is_sublist) and is_block:
            self._indented(self._inner_lines(node, inherited), "  ")
        elif tag in ("button", "input"):
            self._control(node, inherited)
        else:
            self._children(node, inherited)
        self._breaks = max(self._breaks, margin)

    def _children(self, element: Element, inherited: _Inherited) -> None:
        children = element.children
        outer_numbering = self._numbering
        if element.tag == "details" and "open" not in element.attributes:
            children = _child_elements(element, {"summary"})[:1]
        if element.tag in _LIST_TAGS:
            self._numbering = _numbering(element) if element.tag == "ol" else None
            inherited = inherited._replace(in_list=True)
        for child in children:
            self.add(child, inherited)
        self._numbering = outer_numbering

    def _control(self, control: Element, inherited: _Inherited) -> None:
        """Render a button's label or an input's value, padded with spaces because a control has its own box."""
        control_type = control.attributes.get("type", "").lower()
        self._space |= control_type != "hidden"
        if control.tag == "input" and control_type not in _NON_TEXT_INPUT_TYPES:
            self.add(
                control.attributes.get("value")
                or control.attributes.get("placeholder", ""),
                inherited,
            )
        self._children(control, inherited)
        self._space |= control_type != "hidden"

    def _inner_lines(self, element: Element, inherited: _Inherited) -> list[str]:
        builder = _TextBuilder(self._sheet)
        builder._children(element, inherited)
        return builder.lines()

    def _marker(self, item: Element) -> str:
        if self._numbering is None:
            return "- "
        number = _number(item, "value", self._numbering[0])
        self._numbering[0] = number + self._numbering[1]
        return f"{number}. "

    def _text(self, text: str, white_space: str) -> None:
        text = text.replace("\N{SOFT HYPHEN}", "")
        for line_index, line in enumerate(
            text.split("\n") if white_space.startswith("pre") else [text]
        ):
            self._breaks += line_index > 0
            if white_space in ("pre", "pre-wrap"):
                self._write(line)
            else:
                line = _WHITESPACE_PATTERN.sub(" ", line)
                self._space |= line.startswith(" ")
                self._write(line.strip(" "))
                self._space |= line.endswith(" ")

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._lines:
            self._lines += [[] for _ in range(max(self._breaks, 1))]
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text.replace("\xa0", " "))
        self._breaks, self._space = 0, False

    def _indented(self, lines: list[str], first_prefix: str) -> None:
        for line_index, line in enumerate(lines):
            self._breaks = max(self._breaks, 1) if line_index == 0 else self._breaks + 1
            self._write(
                line
                and (" " * len(first_prefix) if line_index else first_prefix) + line
            )

    def _table(self, table: Element, inherited: _Inherited) -> None:
        rows, rowspan_ends = [], {}
        for row_index, cells in enumerate(self._rows(table, inherited)):
            rows.append([])
            column = 0
            for cell, lines in cells:
                while rowspan_ends.get(column, 0) > row_index:
                    rows[-1].append(_TableCell(column, 1, []))
                    column += 1
                colspan, rowspan = (
                    min(max(_number(cell, name, 1), 1), _MAX_CELL_SPAN)
                    for name in ("colspan", "rowspan")
                )
                rowspan_ends.update(
                    dict.fromkeys(range(column, column + colspan), row_index + rowspan)
                )
                rows[-1].append(_TableCell(column, colspan, lines))
                column += colspan
        self._indented(list(_format_table_rows(rows)), "")

    def _rows(
        self, parent: Element, inherited: _Inherited
    ) -> Iterator[list[tuple[Element, list[str]]]]:
        """Yield each row's cells with their lines. Captions and other non-cell content are rendered above the table."""
        cells = []
        for child in sorted(
            parent.children,
            key=lambda node: isinstance(node, Element) and node.tag == "tfoot",
        ):
            if isinstance(child, str) or not (
                child.tag in CELL_TAGS
                or child.tag in ROW_GROUP_TAGS
                or child.tag == "tr"
            ):
                self.add(child, inherited)
            elif (style := self._sheet.style_of(child))["display"] != "none":
                if child.tag in CELL_TAGS:
                    cells.append(
                        (child, self._inner_lines(child, inherited.under(style)))
                    )
                else:
                    yield from self._rows(child, inherited.under(style))
        if cells or parent.tag == "tr":
            yield cells


def _format_table_rows(rows: list[list[_TableCell]]) -> Iterator[str]:
    """Yield the lines of a table, with columns sized to fit their cells."""
    cells = sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.columns
    )
    separator_width = len(CELL_SEPARATOR)
    widths = [separator_width] * max(
        (cell.column + cell.columns for cell in cells), default=0
    )
    for column, colspan, lines in cells:
        required_width = (
            min(max(map(_display_width, lines), default=0), MAX_COLUMN_WIDTH)
            + separator_width
        )
        widths[column + colspan - 1] += max(
            required_width - sum(widths[column : column + colspan]), 0
        )
    offsets = [0, *accumulate(widths)]

    for row in rows:
        for line_index in range(max((len(cell.lines) for cell in row), default=0)):
            while len(row[-1].lines) <= line_index:
                row = row[:-1]
            texts = (
                cell.lines[line_index] if line_index < len(cell.lines) else ""
                for cell in row
            )
            cell_widths = (
                offsets[cell.column + cell.columns]
                - offsets[cell.column]
                - separator_width
                for cell in row
            )
            yield CELL_SEPARATOR.join(
                text + " " * (width - _display_width(text))
                for text, width in zip(texts, cell_widths)
            )


def _display_width(text: str) -> int:
    """Return the width in terminal columns, counting two for a wide character and zero for a combining one."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _numbering(ordered_list: Element) -> list[int]:
    """Return the initial counter of an ordered list as ``[next item number, step]``."""
    if "reversed" in ordered_list.attributes:
        return [
            _number(ordered_list, "start", len(_child_elements(ordered_list, {"li"}))),
            -1,
        ]
    return [_number(ordered_list, "start", 1), 1]


def _child_elements(parent: Element, tags: set[str]) -> list[Element]:
    return [
        child
        for child in parent.children
        if isinstance(child, Element) and child.tag in tags
    ]


def _number(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
