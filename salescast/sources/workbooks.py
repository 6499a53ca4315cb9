"""Uploaded spreadsheet workbooks (Office Open XML, ``.xlsx``).

Workbooks arrive as a binary-file listing ``(path, content, ...)`` - the
shape of ``spark.read.format("binaryFile")``.  Each workbook is decoded on
the executors with the standard library's ``zipfile`` and XML parser inside
``mapInPandas``: the sheet is found by name through the workbook
relationships, header names are located on row 4, and every later row
becomes one record of the mapped columns.  Typing happens afterwards in
Spark, with the same number rules as CSV uploads.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.numbers import parse_decimal_text, parse_whole_number
from salescast.functions.text import normalize_code
from salescast.sources.shipping import ship_by_value

GLOBAL_SHEET = "Ventes globales"
FAMILY_SHEET = "Ventes par famille"
HEADER_ROW = 4
# Header texts of each sheet and the working columns they map to.
GLOBAL_COLUMNS = {"Année": "year", "Mois": "month", "t": "t", "Ventes (kMAD)": "sales"}
FAMILY_COLUMNS = {"Famille": "family", **GLOBAL_COLUMNS}
FIELDS = ("family", "year", "month", "t", "sales")
# Rows that a sheet of the file format can have.
MAX_ROWS = 1_048_576

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

DECODED_SCHEMA = ("path string, reason string, row_number int, "
                  + ", ".join(f"{f}_text string, {f}_num boolean" for f in FIELDS))


class WorkbookError(Exception):
    """A workbook that cannot be used, with a short reason code."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref.upper())
    n = 0
    for ch in letters.group(0) if letters else "":
        n = n * 26 + ord(ch) - 64
    return n


def _text_of(node) -> str:
    """Text of a string item: its own ``t`` or the ``t`` of each rich-text
    run, leaving out phonetic hints."""
    parts = [node.find(f"{_MAIN}t")] + [r.find(f"{_MAIN}t") for r in node.findall(f"{_MAIN}r")]
    return "".join(t.text or "" for t in parts if t is not None)


def _rels(zf: zipfile.ZipFile, part: str) -> dict[str, str]:
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", name + ".rels")
    if rels_path not in zf.namelist():
        return {}
    root = ElementTree.fromstring(zf.read(rels_path))
    out = {}
    for rel in root.iter(f"{_PKG}Relationship"):
        target = rel.get("Target", "")
        out[rel.get("Id")] = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join(folder, target))
    return out


def read_sheet(content: bytes, sheet: str) -> list[tuple[int, dict[int, tuple[str, bool]]]]:
    """Rows of the named sheet as ``(row_number, {column: (text, is_number)})``.

    Raises ``WorkbookError('unreadable')`` for anything that is not a
    readable workbook and ``WorkbookError('missing_sheet')`` when no sheet
    has exactly that name.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        names = set(zf.namelist())
        book = "xl/workbook.xml"
        for target in _rels(zf, "").values():
            if target.endswith("workbook.xml"):
                book = target
        root = ElementTree.fromstring(zf.read(book))
        rels = _rels(zf, book)
        shared: list[str] = []
        for target in rels.values():
            if target.endswith("sharedStrings.xml") and target in names:
                shared = [_text_of(si) for si in ElementTree.fromstring(zf.read(target)).iter(f"{_MAIN}si")]
        part = None
        for node in root.iter(f"{_MAIN}sheet"):
            if node.get("name") == sheet:
                part = rels.get(node.get(f"{_REL}id"))
                break
        if part is None:
            raise WorkbookError("missing_sheet")
        return _cells(ElementTree.fromstring(zf.read(part)), shared)
    except WorkbookError:
        raise
    except Exception as exc:  # corrupt zip, bad XML, missing part, damaged cell numbers
        raise WorkbookError("unreadable") from exc


def _cells(data: ElementTree.Element, shared: list[str]) -> list[tuple[int, dict[int, tuple[str, bool]]]]:
    rows = []
    next_row = 1
    for row in data.iter(f"{_MAIN}row"):
        number = int(row.get("r") or next_row)
        if not 1 <= number <= MAX_ROWS:
            raise ValueError(f"row number {number}")
        next_row = number + 1
        cells: dict[int, tuple[str, bool]] = {}
        next_col = 1
        for cell in row.iter(f"{_MAIN}c"):
            col = _column_index(cell.get("r")) if cell.get("r") else next_col
            next_col = col + 1
            kind = cell.get("t", "n")
            v = cell.find(f"{_MAIN}v")
            if kind == "inlineStr":
                node = cell.find(f"{_MAIN}is")
                value = _text_of(node) if node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)] if int(v.text) < len(shared) else None
            else:
                value = v.text
            if value is not None:
                cells[col] = (value, kind == "n")
        rows.append((number, cells))
    return rows


def decode_workbook(path: str, content: bytes, sheet: str, columns: dict[str, str]) -> list[dict]:
    """Records of one workbook; a single record with ``reason`` when it fails."""
    try:
        rows = read_sheet(content, sheet)
        header = next((cells for n, cells in rows if n == HEADER_ROW), {})
        found = {}
        for col, (text, _) in sorted(header.items()):
            name = text.strip()
            if name in columns and columns[name] not in found:
                found[columns[name]] = col
        if any(field not in found for field in columns.values()):
            raise WorkbookError("missing_column")
    except WorkbookError as err:
        return [{"path": path, "reason": err.reason}]
    out = []
    for number, cells in rows:
        if number <= HEADER_ROW or not any(text.strip() for text, _ in cells.values()):
            continue
        rec = {"path": path, "reason": None, "row_number": number}
        for field in FIELDS:
            text, num = cells.get(found.get(field, -1), (None, None))
            rec[f"{field}_text"], rec[f"{field}_num"] = text, num
        out.append(rec)
    return out


def _decoder(sheet: str, columns: dict[str, str]):
    def decode(batches):
        cols = ["path", "reason", "row_number"] + [f"{f}_{k}" for f in FIELDS for k in ("text", "num")]
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                out = pd.DataFrame.from_records(decode_workbook(path, bytes(content), sheet, columns), columns=cols)
                for c in cols:
                    dtype = "Int32" if c == "row_number" else "boolean" if c.endswith("_num") else "string"
                    out[c] = out[c].astype(dtype)
                yield out
    return decode


ship_by_value(sys.modules[__name__])


def decode_sheets(files: DataFrame, sheet: str = GLOBAL_SHEET,
                  columns: dict[str, str] | None = None) -> DataFrame:
    """Raw decoded rows (and failure records) of one sheet of every workbook.

    Decoding costs far more than moving the compressed files, so they are dealt
    to all tasks first, however few parts their table has.
    """
    cols = columns or (FAMILY_COLUMNS if sheet == FAMILY_SHEET else GLOBAL_COLUMNS)
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "content").repartition(tasks, "path").mapInPandas(_decoder(sheet, cols), DECODED_SCHEMA)


def _whole(field: str) -> Column:
    num = F.col(f"{field}_text").try_cast("double")
    from_number = F.when((num == F.floor(num)) & ~F.isnan(num), num.try_cast("int"))
    return F.when(F.col(f"{field}_num"), from_number).otherwise(parse_whole_number(f"{field}_text"))


def _number(field: str) -> Column:
    num = F.col(f"{field}_text").try_cast("double")
    return F.when(F.col(f"{field}_num"), num).otherwise(parse_decimal_text(f"{field}_text"))


def typed_rows(decoded: DataFrame, with_family: bool = False) -> DataFrame:
    """``path, row_number, [family,] year, month, t, sales`` of readable workbooks."""
    family = [normalize_code("family_text").alias("family")] if with_family else []
    return decoded.filter(F.col("reason").isNull()).select(
        "path", "row_number", *family, _whole("year").alias("year"), _whole("month").alias("month"),
        _whole("t").alias("t"), _number("sales").alias("sales"))


def failures(decoded: DataFrame) -> DataFrame:
    """``path, reason`` of workbooks that could not be used."""
    return decoded.filter(F.col("reason").isNotNull()).select("path", "reason")


def read_workbook_files(spark: SparkSession, path: str, skip: tuple[str, ...] = ()) -> DataFrame:
    """A folder or glob of ``.xlsx`` files as a binary-file listing.

    Files whose names end in one of ``skip`` are left out before they are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    for ending in skip:
        files = files.filter(~F.col("_metadata.file_name").endswith(ending))
    return files.select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
