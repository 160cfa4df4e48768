"""The workbook reader on a built file, and the skyline against brute force."""

from __future__ import annotations

import random
import tracemalloc
import zipfile

import numpy as np
from pyspark.sql import functions as F

from gelsift.operators.skyline import beaten, skyline
from gelsift.sources import workbooks
from gelsift.sources.workbooks import scan_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(path, rows, texts=()):
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="a" r:id="x"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="x" Target="/xl/one.xml"/></Relationships>')
        book.writestr("xl/one.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
        if texts:
            book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{"".join(f"<si>{t}</si>" for t in texts)}</sst>')


def test_workbooks_with_shared_texts_gaps_and_mixed_columns(spark, tmp_path):
    texts = ["<t>name</t>", "<t> size </t>", "<t>note</t>", "<r><t>a &lt;</t></r><r><t>b_x000D_</t></r>", "<t>n/a</t>"]
    head = '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c r="AA2" t="s"><v>2</v></c></row>'
    _workbook(
        tmp_path / "in/lab 1/x.xlsx",
        f'<row r="1"><c r="A1"><v>7</v></c></row>{head}'
        '<row r="4"><c r="A4" t="s"><v>3</v></c><c r="C4"><v>1.5</v></c><c r="D4"><v>9</v></c></row><row r="5"/>'
        '<row r="6"><c r="C6" t="s"><v>4</v></c><c r="AA6"><v>12</v></c></row>',
        texts,
    )
    inline = '<row><c/></row><row><c t="str"><v>name</v></c><c t="str"><v>note</v></c></row>'
    _workbook(tmp_path / "in/y.xlsx", inline + '<row><c><v>3</v></c><c t="inlineStr"><is><t>z</t></is></c></row>')
    got = scan_workbooks(spark, str(tmp_path / "in"))
    assert dict(got.dtypes) == {"source_file": "string", "sheet_row": "bigint", "name": "string", "size": "double", "note": "string"}
    rows = got.select("source_file", "sheet_row", "name", "size", "note").collect()
    assert sorted(map(tuple, rows)) == [
        ("lab 1/x.xlsx", 4, "a <b\r", 1.5, None), ("lab 1/x.xlsx", 6, None, None, "12"), ("y.xlsx", 3, "3", None, "z"),
    ]


def test_skyline_equals_brute_force(spark):
    rnd = random.Random(5)
    points = {str(i): tuple(float(rnd.randrange(9)) for _ in range(4)) for i in range(500)}
    rows = spark.createDataFrame([(k, *v) for k, v in points.items()], "key string, a double, b double, c double, values double")
    columns = [F.col(c) for c in ("a", "b", "c", "values")]
    best = {
        k for k, v in points.items() if not any(o != v and all(x >= y for x, y in zip(o, v, strict=True)) for o in points.values())
    }
    for block in (7, 2048):
        assert {r.key for r in skyline(rows, "key", columns, block).collect()} == best
    assert skyline(rows.limit(0), "key", columns).count() == 0


def test_comparing_many_rows_takes_little_memory():
    rng = np.random.default_rng(4)
    rows, others = rng.integers(0, 4, (300, 12)).astype(float), rng.integers(0, 4, (20_000, 12)).astype(float)
    expected = [bool(((others >= r).all(axis=1) & (others > r).any(axis=1)).any()) for r in rows]
    tracemalloc.start()
    found = beaten(rows, others)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == expected and 0 < sum(expected) < 300
    assert peak < 4e6


def test_rows_are_whole_where_pieces_of_a_sheet_end(tmp_path, monkeypatch):
    rows = [f'<row r="{n}"><c r="A{n}"><v>{n}.5</v></c><c r="AB{n}" t="inlineStr"><is><t>t{n}_x0041_</t></is></c></row>' for n in range(1, 40)]
    _workbook(tmp_path / "a.xlsx", "".join(rows))
    content = (tmp_path / "a.xlsx").read_bytes()
    for size in (1, 50, 1000):
        monkeypatch.setattr(workbooks, "_PIECE", size)
        assert list(workbooks.sheet_rows(content)) == [(n, {1: n + 0.5, 28: f"t{n}A"}) for n in range(1, 40)]
