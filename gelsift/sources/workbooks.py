"""Reading folders of .xlsx workbooks into one table.

A workbook is a zip archive of XML. Executors decode its first sheet row by row, so a workbook is
never held as cells; what is held is the compressed file and the list of its distinct texts. Column
types are only known after all workbooks were seen, so decoded rows are stored first, and one
aggregate over them decides the types.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from functools import cache
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsift.functions.headers import normalize_headers
from gelsift.session import stored

#: Text cells that stand for a missing value.
MISSING = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A", "<NA>"]
HEADER_ROW = 2
_ROWS = 1000
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELLS = "cells map<string, struct<number: double, text: string>>"
_PLAIN, _VALUE, _INLINE = f"{_MAIN}t", f"{_MAIN}v", f"{_MAIN}is"
#: Bytes of XML that are parsed in one go.
_PIECE = 1 << 18
#: How workbooks write characters that XML can't hold.
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def _text(element: ElementTree.Element) -> str:
    """Text of a string item, in one piece or in formatted runs, without phonetic hints."""
    if len(element) == 1 and element[0].tag == _PLAIN:
        text = element[0].text or ""
    else:
        runs = [*element.findall(_PLAIN), *element.findall(f"{_MAIN}r/{_PLAIN}")]
        text = "".join(run.text or "" for run in runs)
    return _ESCAPED.sub(lambda c: chr(int(c[1], 16)), text) if "_x" in text else text


def _elements(archive: zipfile.ZipFile, part: str, parent: str = "") -> Iterator[ElementTree.Element]:
    """Elements below ``parent``, or below the top element, of an archive part. Each piece is dropped before the next is read."""
    builder = ElementTree.TreeBuilder()
    parser, document = ElementTree.XMLParser(target=builder), builder.start("document", {})
    with archive.open(part) as stream:
        while piece := stream.read(_PIECE):
            parser.feed(piece)
            above = document.find(f"*/{_MAIN}{parent}" if parent else "*")
            if above is not None and len(above) > 1:  # the last one may go on
                yield from above[:-1]
                del above[:-1]
    above = document.find(f"*/{_MAIN}{parent}" if parent else "*")
    yield from above if above is not None else ()


def _first_sheet(archive: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet").get(_LINK)
    links = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(link.get("Target") for link in links if link.get("Id") == sheet)
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


@cache
def _column(letters: str) -> int:
    """Number of a column, from 1: 28 for ``AB``."""
    column = 0
    for letter in letters:
        column = 26 * column + ord(letter) - ord("A") + 1
    return column


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, float | str]]]:
    """Number and non-empty cells, by column from 1, of each row in a workbook's first sheet.

    Numbers are floats, dates too; all else is text.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = "xl/sharedStrings.xml"
        texts = [_text(item) for item in _elements(archive, shared) if item.tag == f"{_MAIN}si"] if shared in archive.namelist() else []
        number = 0
        for row in _elements(archive, _first_sheet(archive), "sheetData"):
            if row.tag != f"{_MAIN}row":
                continue
            number, column, cells = int(row.get("r", number + 1)), 0, {}
            for cell in row:
                if cell.tag != f"{_MAIN}c":
                    continue
                column = _column(cell.get("r", "").rstrip("0123456789")) or column + 1
                kind, value, inline = cell.get("t", "n"), None, None
                for item in cell:
                    if item.tag == _VALUE:
                        value = item.text
                    elif item.tag == _INLINE:
                        inline = item
                if inline is not None:
                    value = _text(inline)
                elif value:
                    value = float(value) if kind == "n" else texts[int(value)] if kind == "s" else value
                if value is not None and value != "":
                    cells[column] = value
            yield number, cells


def _batch(name: str, rows: list[tuple[int, list[tuple[str, float | str]]]]) -> pa.RecordBatch:
    """Numbers and named cells of a workbook's rows as source_file, sheet_row and cells."""
    ends = np.cumsum([0, *[len(cells) for _, cells in rows]])
    names, values = ([cell[i] for _, cells in rows for cell in cells] for i in range(2))
    numbers = pa.array([None if isinstance(v, str) else v for v in values], pa.float64())
    texts = pa.array([v if isinstance(v, str) else None for v in values], pa.string())
    both = pa.StructArray.from_arrays([numbers, texts], ["number", "text"])
    cells = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names, pa.string()), both)
    columns = [pa.array([name] * len(rows)), pa.array([number for number, _ in rows], pa.int64()), cells]
    return pa.record_batch(columns, ["source_file", "sheet_row", "cells"])


def scan_workbooks(spark: SparkSession, folder: str, header_row: int = HEADER_ROW) -> DataFrame:
    """All data rows of the .xlsx files in ``folder`` and the folders below it.

    Returns source_file (the path within ``folder``), sheet_row and the workbooks' columns, named by
    ``header_row`` and in its order. Rows above it are descriptions; rows without any filled cell
    are left out. A column is double if all its values are numbers, else string. Cells that hold a
    token of ``MISSING`` are null. Workbooks may lack columns that others have. Cells without a
    header are ignored.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    base = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/") + "/"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch[0], batch[1], strict=True):
                header: dict[int, str] = {}
                rows: list[tuple[int, list]] = []
                for number, cells in sheet_rows(content.as_py()):
                    if number == header_row:
                        header = dict(zip(cells, normalize_headers(cells.values()), strict=True))
                        rows.append((number, [(h, float(c)) for c, h in header.items()]))
                    elif number > header_row and cells:
                        rows.append((number, [(header[c], v) for c, v in cells.items() if c in header]))
                    if len(rows) == _ROWS:
                        yield _batch(name.as_py(), rows)
                        rows.clear()
                if rows:
                    yield _batch(name.as_py(), rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.xlsx").load(folder)
    names = files.select(F.expr(f"substring(path, {len(base) + 1})").alias("source_file"), "content")
    decoded = stored(names.mapInArrow(decode, f"source_file string, sheet_row long, {_CELLS}"), "workbook-rows")
    is_header, cell = F.col("sheet_row") == header_row, F.col("value")
    columns = (
        decoded.select(is_header.alias("header"), F.explode("cells"))
        .groupBy("key")
        .agg(
            F.min(F.when(F.col("header"), cell["number"])).alias("place"),
            F.bool_or(~F.col("header") & ~F.coalesce(cell["text"], F.lit("")).isin(MISSING)).alias("text"),
        )
        .orderBy("place", "key")
        .collect()  # one row for each column
    )

    def typed(name: str, text: bool):
        value = F.element_at("cells", F.lit(name))
        filled = F.when(~value["text"].isin(MISSING), value["text"])
        whole = F.regexp_replace(value["number"].cast("string"), r"\.0$", "")
        return (F.coalesce(filled, whole) if text else value["number"]).alias(name)

    rows = decoded.where(~is_header)
    return rows.select("source_file", "sheet_row", *[typed(c.key, c.text) for c in columns])
