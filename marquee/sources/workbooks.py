"""A folder of spreadsheet workbooks (.xlsx) read as one table, every cell as text.

``WorkbookSource`` is a data source for ``spark.read.format("xlsx")``: one partition per workbook, read by the
task itself from the store that the folder lies on.  A sheet is parsed row by row and handed on in batches, and
the strings that cells share stay compressed, so memory does not grow with the length of a sheet.

The first sheet is read; its first non-empty row is the header; every later non-empty row becomes one output row
with its sheet row number.  Shared strings, inline strings and sparse rows are handled; numbers and dates stay as
the text stored in the cell (dates as serial days).
"""

from __future__ import annotations

import posixpath
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

# Ship the decoder to executors by value, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_PLAIN, _ROW, _CELL, _INLINE, _VALUE = (_MAIN + name for name in ("t", "row", "c", "is", "v"))
_RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_RELATION = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
_LETTERS = re.compile("[A-Z]+")
CELLS_SCHEMA = "workbook string, rowNo int, cells map<string,string>"
#: Cells handed on at a time, and strings compressed together.
BATCH_CELLS, BLOCK_STRINGS = 100_000, 1_000


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path on it."""
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


@lru_cache(maxsize=1_000)
def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _elements(stream, tag: str) -> Iterator[ET.Element]:
    """The elements of a kind one after the other, each dropped once it has been used."""
    open_nodes = []
    for event, node in ET.iterparse(stream, ("start", "end")):
        if event == "start":
            open_nodes.append(node)
            continue
        open_nodes.pop()
        if node.tag == tag:
            yield node
            if open_nodes:
                open_nodes[-1].clear()


def _text(node: ET.Element) -> str:
    """The text of a string, whole or in runs of different fonts, without its reading aids."""
    if len(node) == 1 and node[0].tag == _PLAIN:
        return node[0].text or ""
    return "".join(t.text or "" for t in node.findall(_PLAIN) + node.findall(f"{_MAIN}r/{_PLAIN}"))


class SharedStrings:
    """The strings that the cells of a workbook refer to by number, compressed in blocks."""

    def __init__(self, strings: Iterator[str]):
        self.blocks, held = [], []
        for text in strings:
            held.append(text)
            if len(held) == BLOCK_STRINGS:
                self._add(held)
                held = []
        self._add(held)
        self._block = lru_cache(maxsize=64)(self._read)

    def _add(self, held: list[str]) -> None:
        self.blocks.append(zlib.compress("\0".join(held).encode("utf-8"), 1))  # XML holds no NUL characters

    def _read(self, number: int) -> list[str]:
        return zlib.decompress(self.blocks[number]).decode("utf-8").split("\0")

    def __getitem__(self, number: int) -> str:
        return self._block(number // BLOCK_STRINGS)[number % BLOCK_STRINGS]


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    sheet = ET.fromstring(book.read("xl/workbook.xml")).find(f"{_MAIN}sheets/{_MAIN}sheet")
    for relation in ET.fromstring(book.read("xl/_rels/workbook.xml.rels")).findall(_RELATION):
        if sheet is not None and relation.get("Id") == sheet.get(_RELATION_ID):
            target = relation.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _cell_text(cell: ET.Element, shared: SharedStrings | None) -> str | None:
    if cell.get("t") == "inlineStr":
        inline = cell.find(_INLINE)
        return None if inline is None else _text(inline)
    value = cell.findtext(_VALUE)
    return shared[int(value)] if value and cell.get("t") == "s" else value


def sheet_rows(file) -> Iterator[tuple[int, dict[int, str]]]:
    """(sheet row number, {column index: text}) of every non-empty row of a workbook file's first sheet."""
    with zipfile.ZipFile(file) as book:
        shared = None
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as strings:
                shared = SharedStrings(_text(item) for item in _elements(strings, f"{_MAIN}si"))
        with book.open(_first_sheet_path(book)) as sheet:
            number = 0
            for row in _elements(sheet, _ROW):
                number, cells, column = int(row.get("r") or number + 1), {}, -1
                for cell in row.findall(_CELL):
                    place = cell.get("r")  # a cell without a reference follows the one before it
                    column = _column_index(_LETTERS.match(place)[0]) if place else column + 1
                    if value := _cell_text(cell, shared):
                        cells[column] = value
                if cells:
                    yield number, cells


class WorkbookReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder, self.schema = folder, schema

    def partitions(self) -> list[InputPartition]:
        store, folder = open_store(self.folder)
        found = store.get_file_info(fs.FileSelector(folder))
        return [InputPartition(info.path) for info in found if info.is_file and info.path.endswith(".xlsx")
                and not info.base_name.startswith(("~", ".", "_"))] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        if partition.value is None:  # a folder without workbooks
            return
        arrow, workbook = to_arrow_schema(self.schema), posixpath.basename(partition.value)
        with open_store(self.folder)[0].open_input_file(partition.value) as file:
            header, rows, held = None, [], 0
            for number, cells in sheet_rows(file):
                if header is None:
                    header = cells
                    continue
                rows.append((number, {header[column]: text for column, text in cells.items() if column in header}))
                held += len(cells)
                if held >= BATCH_CELLS:
                    yield self._batch(workbook, rows, arrow)
                    rows, held = [], 0
            if rows:
                yield self._batch(workbook, rows, arrow)

    def _batch(self, workbook: str, rows: list[tuple[int, dict[str, str]]], schema: pa.Schema) -> pa.RecordBatch:
        def column(field: pa.Field) -> pa.Array:
            if field.name == "workbook":
                return pa.array([workbook] * len(rows), field.type)
            if field.name == "rowNo":
                return pa.array([number for number, _ in rows], field.type)
            if pa.types.is_map(field.type):
                return pa.array([list(cells.items()) for _, cells in rows], field.type)
            return pa.array([cells.get(field.name) for _, cells in rows], field.type)

        return pa.record_batch([column(field) for field in schema], schema=schema)


class WorkbookSource(DataSource):
    """``spark.read.format("xlsx").load(folder)``: file name, sheet row and cells by header of each row.

    With a schema of ``workbook string, rowNo int`` and text columns, these are the columns of the sheet and the
    others are not kept.
    """

    @classmethod
    def name(cls) -> str:
        return "xlsx"

    def schema(self) -> str:
        return CELLS_SCHEMA

    def reader(self, schema: StructType) -> WorkbookReader:
        return WorkbookReader(self.options["path"], schema)


def read_workbooks(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The rows of every workbook in a folder as a table of text columns (missing or empty cells are NULL)."""
    spark.dataSource.register(WorkbookSource)
    schema = StructType().add("workbook", "string").add("rowNo", "integer")
    for column in columns:
        schema = schema.add(column, "string")
    return spark.read.format("xlsx").schema(schema).load(folder)
