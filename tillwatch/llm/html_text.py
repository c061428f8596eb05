"""Extract the visible text from HTML pages, formatted as in a text-mode browser."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.batches import chunked_udf
from tillwatch.llm.corpus import sanitize_text
from tillwatch.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse,
)

WHITESPACE_PATTERN = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
COLUMN_GAP = 2

# Cap table padding so that one huge cell or row cannot inflate the others. Text is never truncated.
MAX_COLUMN_WIDTH = 80
MAX_ALIGNED_COLUMNS = 50


def with_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's visible text, including menus and footers.

    Blocks start on a new line; paragraphs, headings, lists and tables follow a blank line. List
    items get a bullet or number and a hanging indent, and table cells are aligned in columns. Other
    whitespace is collapsed, except in preformatted text. Scripts, the head, comments, and elements
    hidden by the ``hidden`` attribute or an inline style are omitted. So are classes and ids that
    embedded style sheets hide unconditionally; external style sheets are not fetched.

    Null or empty pages produce an empty string. Malformed markup is repaired and never raises, and
    pages of any length or depth are processed in full. Duplicate rows are preserved and get the
    same text. No shuffle is required.
    """

    def extract_text(html_batch: pa.Array) -> pa.Array:
        return pa.array([render(html) for html in html_batch.to_pylist()], pa.string())

    return pages.withColumn(
        "text", chunked_udf(extract_text, "string")(sanitize_text(html_column))
    )


def render(html: str) -> str:
    return "\n".join(_render_lines(parse(html).children))


def _render_lines(
    children: list[Element | str], style: dict | None = None, in_item: bool = False
) -> list:
    """Render ``children`` in a new text box and return its lines."""
    box = _TextBox(in_item)
    box.add_all(children, style or {})
    text = "\n".join(line.rstrip(" ") for line in "".join(box.parts).split("\n")).strip(
        "\n"
    )
    return text.split("\n") if text else []


class _TextBox:
    """Text buffer that collapses line breaks between blocks and defers them to the next write."""

    def __init__(self, in_item: bool):
        self.parts: list[str] = []
        self._in_item = in_item
        self._breaks_owed = 0
        self._item_number: int | None = None

    def add_all(self, children: list[Element | str], style: dict[str, str]) -> None:
        for child in children:
            if isinstance(child, Element):
                self._add_element(child)
            elif style.get("white-space", "").startswith("pre"):
                self._write(child)
            else:
                text = WHITESPACE_PATTERN.sub(" ", child)
                strip_leading_space = (
                    self._breaks_owed or not self.parts or self.parts[-1][-1] in " \n"
                )
                self._write(text.lstrip(" ") if strip_leading_space else text)

    def _add_element(self, element: Element) -> None:
        tag = element.tag
        n_breaks = self._breaks_around(element)
        self._breaks_owed = max(self._breaks_owed, n_breaks)
        if tag == "br":
            self._write("\n")
        elif tag == "table":
            self._write("\n".join(_render_table(element)))
        elif tag in ("li", "dd", "blockquote"):
            self._add_indented(element, self._marker(element) if tag == "li" else "  ")
        elif tag in LIST_TAGS:
            parent_item_number = self._item_number
            self._item_number = (
                _parse_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            self.add_all(element.children, element.style)
            self._item_number = parent_item_number
        else:
            self.add_all(element.children, element.style)
        self._breaks_owed = max(self._breaks_owed, n_breaks)

    def _breaks_around(self, element: Element) -> int:
        tag = element.tag
        display = element.style.get("display", "")
        if display.startswith("inline"):
            return 0
        if tag in PARAGRAPH_TAGS:
            return 1 if self._in_item and tag in LIST_TAGS else 2
        is_block = tag in BLOCK_TAGS or tag in TABLE_PART_TAGS or tag == "option"
        return int(is_block or display in ("block", "flex", "grid"))

    def _marker(self, item: Element) -> str:
        if self._item_number is None:
            return "* "
        self._item_number = _parse_int_attribute(item, "value", self._item_number) + 1
        return f"{self._item_number - 1}. "

    def _add_indented(self, element: Element, marker: str) -> None:
        lines = _render_lines(
            element.children, element.style, in_item=element.tag == "li"
        )
        if lines:
            indented_lines = [line and " " * len(marker) + line for line in lines[1:]]
            self._write("\n".join([marker + lines[0], *indented_lines]))

    def _write(self, text: str) -> None:
        if text:
            if self.parts and self._breaks_owed:
                tail = "".join(part[-2:] for part in self.parts[-2:])
                text = (
                    "\n" * (self._breaks_owed - len(tail) + len(tail.rstrip("\n")))
                    + text
                )
            self.parts.append(text)
            self._breaks_owed = 0


def _render_table(table: Element) -> Iterator[str]:
    """Yield the caption and any other non-cell content, then the rows with aligned columns."""
    non_cell_nodes: list[Element | str] = []
    rows = [
        list(_collect_elements(row, CELL_TAGS, non_cell_nodes))
        for row in _collect_elements(table, {"tr"}, non_cell_nodes)
    ]
    yield from _render_lines(non_cell_nodes, table.style)

    grid = list(_layout_cells(rows))
    widths = [0] * (MAX_ALIGNED_COLUMNS + 1)
    for column, colspan, lines in sorted(
        (cell for row in grid for cell in row), key=lambda c: c[1]
    ):
        required_width = (
            min(max(map(len, lines), default=0), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        widths[column + colspan - 1] += max(
            0, required_width - sum(widths[column : column + colspan])
        )
    column_offsets = [0, *accumulate(widths)]

    for row in grid:
        row_lines = [""] * max((len(lines) for _, _, lines in row), default=0)
        for column, _, lines in row:
            for line_index, line in enumerate(lines):
                used_width = len(row_lines[line_index])
                row_lines[line_index] += (
                    " "
                    * max(
                        column_offsets[column] - used_width,
                        COLUMN_GAP if used_width else 0,
                    )
                    + line
                )
        yield from row_lines


def _layout_cells(
    rows: list[list[Element]],
) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Yield each row's cells as ``(start column, colspan, lines)`` tuples."""
    next_free_row = [0] * (MAX_ALIGNED_COLUMNS + 1)
    for row_index, cells in enumerate(rows):
        row_layout, column = [], 0
        for cell in cells:
            while column < MAX_ALIGNED_COLUMNS and next_free_row[column] > row_index:
                column += 1
            colspan = max(
                1,
                min(
                    _parse_int_attribute(cell, "colspan", 1),
                    MAX_ALIGNED_COLUMNS - column,
                ),
            )
            next_free_row[column : column + colspan] = [
                row_index + _parse_int_attribute(cell, "rowspan", 1)
            ] * colspan
            row_layout.append(
                (column, colspan, _render_lines(cell.children, cell.style))
            )
            column = min(column + colspan, MAX_ALIGNED_COLUMNS)
        yield row_layout


def _collect_elements(
    parent: Element, tags: set[str], unmatched_nodes: list[Element | str]
) -> Iterator[Element]:
    """Yield the children of ``parent`` that match ``tags``, descending into wrapper elements.

    All other nodes are appended to ``unmatched_nodes``.
    """
    for child in parent.children:
        grandchildren = (
            child.children
            if isinstance(child, Element) and child.tag != "table"
            else []
        )
        if isinstance(child, Element) and child.tag in tags:
            yield child
        elif any(
            isinstance(node, Element) and node.tag in tags for node in grandchildren
        ):
            yield from _collect_elements(child, tags, unmatched_nodes)
        else:
            unmatched_nodes.append(child)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute) or "")
    return int(match[1]) if match else default
