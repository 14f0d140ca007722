"""Decode XLSX files into string cells, the only ingestion step with no Spark built-in.

This module runs on executors. It imports nothing from the rest of the package, so it can be
serialized with each task.
"""

import io
import lzma
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from itertools import chain, islice
from xml.etree import ElementTree

import pyarrow as pa

ROWS_PER_BLOCK = 2000
_BLOCKS_PER_BATCH = 16

_CELLS_TYPE = pa.list_(pa.string())
BLOCK_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "habitat_source": pa.string(),
        "sheet_no": pa.int32(),
        "source_sheet": pa.string(),
        "header": _CELLS_TYPE,
        "rows": pa.list_(pa.struct({"row_no": pa.int32(), "cells": _CELLS_TYPE})),
        "problem": pa.string(),
    }
)

# Maximum worksheet dimensions. An out-of-range cell address indicates a corrupt file.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384

# Built-in number format IDs for dates and times (ECMA-376, part 1, 18.8.30).
_DATE_FORMATS = {14, 15, 16, 17, 22}
_TIME_FORMATS = {18, 19, 20, 21, 45, 46, 47}

# Exceptions that zipfile, its codecs and the XML parser raise on a corrupt file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode workbook files into blocks of sheet rows, keeping only a few blocks in memory."""
    for batch in batches:
        for index in range(batch.num_rows):
            [file] = batch.slice(index, 1).to_pylist()
            blocks = _read_blocks_or_error(file)
            while output_rows := [
                file | block for block in islice(blocks, _BLOCKS_PER_BATCH)
            ]:
                yield pa.RecordBatch.from_pylist(output_rows, BLOCK_SCHEMA)


def _read_blocks_or_error(file: dict) -> Iterator[dict]:
    """Yield blocks for the sheets in this split; on error, yield a block with `problem` set."""
    try:
        if file["habitat_source"] is None:
            raise ValueError("no habitat was stated, and its path names none or both")
        yield from _Workbook(file["file_bytes"]).blocks(file["share"], file["shares"])
    except _CORRUPT_FILE_ERRORS as error:
        yield {"sheet_no": 0, "rows": [], "problem": repr(error)}


class _Workbook:
    def __init__(self, content: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        self._book = self._xml("xl/workbook.xml")
        namespace = self._book.tag.removesuffix("workbook")
        self._tag = {
            name: namespace + name for name in ("row", "c", "v", "is", "r", "t")
        }
        relationships = [rel.attrib for rel in self._xml("xl/_rels/workbook.xml.rels")]
        self._parts = {
            key: posixpath.normpath(posixpath.join("/xl", rel["Target"])).lstrip("/")
            for rel in relationships
            for key in (rel["Id"], posixpath.basename(rel["Type"]))
        }
        self._strings = [
            self._rich_text(item) for item in self._optional_part("sharedStrings")
        ]
        self._styles = _parse_temporal_styles(self._optional_part("styles"))
        uses_1904_epoch = any(
            properties.get("date1904") in ("1", "true")
            for properties in self._book.iterfind("{*}workbookPr")
        )
        self._day_zero = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._zip.read(part))

    def _optional_part(self, kind: str) -> ElementTree.Element:
        return (
            self._xml(self._parts[kind])
            if kind in self._parts
            else ElementTree.Element(kind)
        )

    def blocks(self, split_index: int, num_splits: int) -> Iterator[dict]:
        if not (sheets := self._book.findall("{*}sheets/{*}sheet")):
            raise ValueError("it has no sheets")
        for sheet_no, sheet in islice(
            enumerate(sheets, 1), split_index, None, num_splits
        ):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            rows = self._rows(self._parts[attributes["id"]])
            lookahead = list(islice(rows, 1))
            header = (
                lookahead.pop()["cells"]
                if lookahead and lookahead[0]["row_no"] == 1
                else []
            )
            metadata = {
                "sheet_no": sheet_no,
                "source_sheet": attributes["name"],
                "header": header,
            }
            yield metadata | {
                "rows": list(islice(chain(lookahead, rows), ROWS_PER_BLOCK))
            }
            while block_rows := list(islice(rows, ROWS_PER_BLOCK)):
                yield metadata | {"rows": block_rows}

    def _rows(self, part: str) -> Iterator[dict]:
        row_no, row_tag = 0, self._tag["row"]
        for _, row in ElementTree.iterparse(self._zip.open(part)):
            if row.tag != row_tag:
                continue
            row_no, cells = int(row.get("r", row_no + 1)), []
            if not 0 < row_no <= _MAX_ROWS:
                raise ValueError(f"row {row_no} lies outside the sheet")
            for cell in row.findall(self._tag["c"]):
                if (num_missing := _column_index(cell.get("r", "")) - len(cells)) > 0:
                    cells += [None] * num_missing
                cells.append(self._cell_text(cell))
            if any(cells):
                yield {"row_no": row_no, "cells": cells}
            row.clear()

    def _rich_text(self, element: ElementTree.Element) -> str:
        runs = [element, *element.findall(self._tag["r"])]
        return "".join([run.findtext(self._tag["t"], "") for run in runs])

    def _cell_text(self, cell: ElementTree.Element) -> str | None:
        kind = cell.get("t", "n")
        value = cell.findtext(self._tag["v"])
        if kind == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(self._tag["is"])))
        if not value or kind == "e":
            return None
        if kind == "s":
            return self._strings[int(value)]
        if kind == "b":
            return str(value in ("1", "true"))
        style = self._styles.get(cell.get("s", "0")) if kind == "n" else None
        return _format_serial_date(value, style, self._day_zero) if style else value


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    if index > _MAX_COLUMNS:
        raise ValueError(f"cell {address} lies outside the sheet")
    return index - 1


def _parse_temporal_styles(styles: ElementTree.Element) -> dict[str, str]:
    """Map the index of each cell style with a temporal number format to "date" or "time"."""
    format_codes = {
        int(item.attrib["numFmtId"]): re.sub(
            r'"[^"]*"|\[[^]]*]|\\.', "", item.attrib["formatCode"]
        )
        for item in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    temporal_styles = {}
    for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf")):
        format_id = int(style.get("numFmtId", 0))
        format_chars = set(format_codes.get(format_id, "").lower())
        if format_id in _DATE_FORMATS or format_chars & {"y", "d"}:
            temporal_styles[str(index)] = "date"
        elif format_id in _TIME_FORMATS or format_chars & {"h", "s"}:
            temporal_styles[str(index)] = "time"
    return temporal_styles


def _format_serial_date(value: str, style: str, epoch: date) -> str:
    """Format an Excel serial date as yyyy-MM-dd or HH:mm:ss; return invalid values unchanged."""
    try:
        if style == "date":
            return (epoch + timedelta(days=math.floor(float(value)))).isoformat()
        seconds = round(float(value) * 86_400) % 86_400
    except (OverflowError, ValueError):
        return value
    return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
