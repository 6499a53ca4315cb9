"""Workbook decoding on workbooks assembled in the test with ``zipfile``.

The workbooks are made up for the test: shared and inline strings, a cached
formula value, numbers stored as text, a blank row, a notes sheet placed
first, a workbook without the sheet and a truncated one.
"""

from __future__ import annotations

import io
import zipfile

import pytest

from salescast.sources import workbooks

CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/'
      'content-types"/>')
ROOT_RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
             '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
             'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _cell(ref, value):
    if value is None:
        return ""
    kind, v = value
    if kind == "s":
        return f'<c r="{ref}" t="s"><v>{v}</v></c>'
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    if kind == "f":
        return f'<c r="{ref}"><f>A1*2</f><v>{v}</v></c>'
    return f'<c r="{ref}"><v>{v}</v></c>'


def _sheet(rows):
    body = "".join(f'<row r="{n}">' + "".join(_cell(f"{c}{n}", v) for c, v in zip("ABCDE", cells)) + "</row>"
                   for n, cells in rows)
    return f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'


def build_workbook(sheets: dict[str, list], shared: list[str]) -> bytes:
    names = list(sheets)
    book = (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
            + "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                      for i in range(len(names)))
            + f'<Relationship Id="rIdS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/></Relationships>')
    sst = f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("[Content_Types].xml", CT)
        zf.writestr("_rels/.rels", ROOT_RELS)
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", sst)
        for i, n in enumerate(names):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", _sheet(sheets[n]))
    return buf.getvalue()


SHARED = ["Année", "Mois", "t", " Ventes (kMAD) ", "Titre", "n/d"]
GLOBAL_ROWS = [
    (1, [("s", 4)]),
    (4, [("s", 0), ("s", 1), ("s", 2), ("s", 3)]),
    (5, [("n", 2021), ("n", 1), ("n", 1), ("n", 840.5)]),
    (6, [("inline", "2021"), ("n", 2), ("n", 2), ("inline", " 12.5 ")]),
    (7, [("n", 2021), ("n", 3), ("n", 3), ("f", 99.5)]),
    (8, [("n", 2021), ("n", 4), ("n", 4), ("s", 5)]),
    (9, [None, None, None, ("inline", "  ")]),
    (10, [("n", 2021), ("n", 5.5), ("n", 5), ("n", 1)]),
]


@pytest.fixture(scope="module")
def files(spark):
    good = build_workbook({"Notes": [(1, [("s", 4)])], "Ventes globales": GLOBAL_ROWS}, SHARED)
    no_sheet = build_workbook({"Autre": GLOBAL_ROWS}, SHARED)
    no_column = build_workbook({"Ventes globales": [(4, [("s", 0), ("s", 1), ("s", 2)])]}, SHARED)
    rows = [("good.xlsx", good), ("nosheet.xlsx", no_sheet), ("nocol.xlsx", no_column),
            ("broken.xlsx", good[: len(good) // 2])]
    return spark.createDataFrame(rows, "path string, content binary")


def test_rows(files):
    rows = {r.row_number: r for r in workbooks.typed_rows(workbooks.decode_sheets(files)).collect()}
    assert sorted(rows) == [5, 6, 7, 8, 10]
    assert (rows[5].year, rows[5].month, rows[5].t, rows[5].sales) == (2021, 1, 1, 840.5)
    assert (rows[6].year, rows[6].sales) == (2021, 12.5)
    assert rows[7].sales == 99.5
    assert rows[8].sales is None
    assert rows[10].month is None


def test_failures(files):
    got = {r.path: r.reason for r in workbooks.failures(workbooks.decode_sheets(files)).collect()}
    assert got == {"nosheet.xlsx": "missing_sheet", "nocol.xlsx": "missing_column", "broken.xlsx": "unreadable"}


def test_damaged_row_number_concerns_its_workbook_only(spark, files):
    rows = [*GLOBAL_ROWS, (99_999_999_999, [("n", 2021), ("n", 6), ("n", 6), ("n", 1)])]
    damaged = spark.createDataFrame([("damaged.xlsx", build_workbook({"Ventes globales": rows}, SHARED))], files.schema)
    decoded = workbooks.decode_sheets(files.union(damaged)).cache()
    assert {r.path: r.reason for r in workbooks.failures(decoded).collect()}["damaged.xlsx"] == "unreadable"
    assert workbooks.typed_rows(decoded).count() == workbooks.typed_rows(workbooks.decode_sheets(files)).count()
