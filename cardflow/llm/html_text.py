"""Extract the visible text of web pages, laid out as a browser would render it."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from cardflow.llm.columns import make_text_udf
from cardflow.llm.html_tree import CELLS, LISTS, PARAGRAPHS, Element, parse

_COLLAPSIBLE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_INDENTED = ("blockquote", "dd")
_COLUMN_GAP = 2

# Lookup tables for list markers: CSS list style to ordered list ``type``, and Roman numerals.
_LIST_TYPES = {
    "decimal": "1",
    "lower-alpha": "a",
    "upper-alpha": "A",
    "lower-roman": "i",
    "upper-roman": "I",
    "none": "none",
}
_NUMERALS = "M CM D CD C XC L XL X IX V IV I".split()
_NUMERAL_VALUES = (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1)

# Caps on column width and colspan. A wider cell overflows instead of padding all the other rows.
_MAX_COLUMN_WIDTH = 60
_MAX_COLUMN_SPAN = 50


def extract_visible_text(html: Column | str) -> Column:
    """Render each page as plain text, without a shuffle.

    Paragraphs, headings, lists and tables are separated by a blank line; other blocks start a new
    line. List items are marked and indented, table cells are aligned in columns, and whitespace is
    collapsed unless preformatted. Scripts, metadata, comments and content hidden by an attribute,
    inline style or embedded stylesheet are omitted. External stylesheets are not loaded.

    A null or empty page yields an empty string. Malformed markup is repaired, never rejected.
    """
    return make_text_udf(_render_all, "string")(html)


def render(page: str) -> str:
    """Render one HTML page as plain text."""
    return "\n".join(_lines(parse(page))).strip("\n")


def _render_all(pages: pa.Array) -> pa.Array:
    return pa.array(map(render, pages.to_pylist()), pa.string())


class _TextFlow:
    """Accumulates lines from inline text and rendered blocks, collapsing margins between blocks."""

    def __init__(self, in_item: bool):
        self.in_item = in_item
        self.number = None
        self.step = 1
        self.list_type = "1"
        self._lines = []
        self._line = []
        self._margin = False
        self._after_space = True

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self.end_line(even_if_empty=True)
        else:
            text = _COLLAPSIBLE.sub(" ", text)
            text = text.removeprefix(" ") if self._after_space else text
        if text:
            self._line.append(text)
            self._after_space = not preformatted and text.endswith(" ")

    def end_line(self, even_if_empty: bool = False) -> None:
        line = "".join(self._line).rstrip(" ")
        self._line, self._after_space = [], True
        if line or (even_if_empty and self._lines):
            self._append([line])

    def add_block(self, lines: list[str], margin: bool) -> None:
        self.end_line()
        self._margin |= margin
        if lines:
            self._append(lines)
            self._margin = margin

    def finish(self) -> list[str]:
        self.end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _append(self, lines: list[str]) -> None:
        if self._margin and self._lines and self._lines[-1]:
            self._lines.append("")
        self._lines += lines
        self._margin = False


def _lines(element: Element, in_item: bool = False) -> list[str]:
    """Render a block element's content as a list of lines."""
    flow = _TextFlow(in_item or element.tag == "li")
    if element.tag in LISTS:
        flow.list_type = _list_type(element, "1")
    if element.tag == "ol":
        is_reversed = "reversed" in element.attributes
        default_start = len(list(_children(element, ("li",)))) if is_reversed else 1
        flow.number, flow.step = _int_attribute(element, "start", default_start), (
            -1 if is_reversed else 1
        )
    _render_element(element, flow)
    return flow.finish()


def _render_element(element: Element, flow: _TextFlow) -> None:
    groups = []
    for child in element.children:
        if isinstance(child, str):
            flow.write(child, element.preformatted)
        elif child.tag == "br":
            flow.end_line(even_if_empty=True)
        elif child.tag in ("thead", "tbody", "tfoot") and _is_grid(child):
            groups.append(child)
        elif child.block or child.tag == "option":
            _render_block(child, flow)
        else:
            _render_element(child, flow)
    if groups:
        groups.sort(key=lambda group: ("thead", "tbody", "tfoot").index(group.tag))
        flow.add_block(
            _render_table([row for group in groups for row in _rows(group)]),
            margin=False,
        )


def _render_block(block: Element, flow: _TextFlow) -> None:
    lines, marker = _lines(block, flow.in_item), "  " * (block.tag in _INDENTED)
    if block.tag == "li":
        marker = _next_marker(block, flow)
    if marker and lines:
        lines = [
            marker + lines[0],
            *(line and " " * len(marker) + line for line in lines[1:]),
        ]
    is_nested_list = flow.in_item and block.tag in LISTS
    flow.add_block(lines, margin=block.tag in PARAGRAPHS and not is_nested_list)


def _next_marker(item: Element, flow: _TextFlow) -> str:
    list_type = _list_type(item, flow.list_type)
    marker = "- "
    if flow.number is not None:
        number = _int_attribute(item, "value", flow.number)
        marker, flow.number = (
            f"{_format_counter(number, list_type)}. ",
            number + flow.step,
        )
    return "" if list_type == "none" else marker


def _list_type(element: Element, default: str) -> str:
    css_type = _LIST_TYPES.get(element.attributes.get("style:list-style"))
    return css_type or element.attributes.get("type", default)


def _format_counter(number: int, list_type: str) -> str:
    """Format a counter as letters or Roman numerals per ``list_type``, falling back to decimal."""
    formatted = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter = divmod(number - 1, 26)
            formatted = chr(ord("A") + letter) + formatted
    elif list_type in ("i", "I") and 0 < number < 4000:
        for numeral, value in zip(_NUMERALS, _NUMERAL_VALUES, strict=True):
            count, number = divmod(number, value)
            formatted += numeral * count
    return (formatted.lower() if list_type.islower() else formatted) or str(number)


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]
    alignment: str


def _children(
    element: Element, tags: frozenset[str] | tuple[str, ...]
) -> Iterator[Element]:
    return (c for c in element.children if isinstance(c, Element) and c.tag in tags)


def _is_grid(group: Element) -> bool:
    """Return whether a row group contains only rows of cells (true unless very deeply nested)."""
    rows = list(_children(group, ("tr",)))
    has_only_cells = all(
        len(list(_children(row, CELLS))) == len(row.children) for row in rows
    )
    return has_only_cells and len(rows) == len(group.children)


def _rows(group: Element) -> Iterator[list[_Cell]]:
    """Assign columns to each row's cells, skipping columns occupied by an earlier rowspan."""
    rowspan_ends = {}
    for row_idx, row in enumerate(group.children):
        cells, column = [], 0
        for cell in row.children:
            while rowspan_ends.get(column, 0) > row_idx:
                column += 1
            end = column + min(
                max(_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN
            )
            end_row = row_idx + (
                _int_attribute(cell, "rowspan", 1) or len(group.children)
            )
            rowspan_ends.update(dict.fromkeys(range(column, end), end_row))
            alignment = cell.attributes.get("style:text-align") or cell.attributes.get(
                "align", ""
            )
            cells.append(_Cell(column, end, _lines(cell), alignment.lower()))
            column = end
        yield [cell for cell in cells if cell.lines]


def _render_table(rows: list[list[_Cell]]) -> list[str]:
    cells = [cell for row in rows for cell in row]
    widths = [0] * max((cell.end_column for cell in cells), default=0)
    for cell in sorted(cells, key=lambda cell: cell.end_column - cell.first_column):
        required_width = (
            min(max(map(_width, cell.lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        extra_width = required_width - sum(widths[cell.first_column : cell.end_column])
        widths[cell.end_column - 1] += max(extra_width, 0)
    offsets, lines = [0, *accumulate(widths)], []
    for row in filter(None, rows):
        height = max(len(cell.lines) for cell in row)
        parts, line_widths = [[] for _ in range(height)], [0] * height
        for cell in row:
            cell_width = (
                offsets[cell.end_column] - offsets[cell.first_column] - _COLUMN_GAP
            )
            for index, text in enumerate(cell.lines):
                unused_width = max(cell_width - _width(text), 0)
                indent = {"right": unused_width, "center": unused_width // 2}.get(
                    cell.alignment, 0
                )
                min_padding = _COLUMN_GAP if parts[index] else 0
                padding = max(
                    offsets[cell.first_column] + indent - line_widths[index],
                    min_padding,
                )
                parts[index].append(" " * padding + text)
                line_widths[index] += padding + _width(text)
        lines += ["".join(line).rstrip(" ") for line in parts]
    return lines


def _width(text: str) -> int:
    """Return the display width, counting wide characters as two and combining ones as zero."""
    if text.isascii():
        return len(text)
    num_wide = sum(
        unicodedata.east_asian_width(character) in "WF" for character in text
    )
    return num_wide + sum(not unicodedata.combining(character) for character in text)


def _int_attribute(element: Element, attribute: str, default: int) -> int:
    digits = re.match(r"\s*([+-]?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(digits[1]) if digits else default
