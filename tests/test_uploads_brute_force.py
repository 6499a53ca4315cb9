"""CSV parsing and cleaning of the upload table against a plain-Python parse
with the standard ``csv`` module."""

from __future__ import annotations

import csv
import os
import re

import pytest

from salescast.plans import upload_queries
from tests.conftest import data_root

NAMES = {"Année": "year", "Mois": "month", "t": "t", "Ventes (kMAD)": "sales", "Famille": "family"}
WHOLE = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _strip(s: str) -> str:
    return re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", s)


def _whole(s):
    return int(_strip(s)) if s is not None and WHOLE.fullmatch(_strip(s)) else None


def _number(s):
    return float(_strip(s)) if s is not None and DECIMAL.fullmatch(_strip(s)) else None


def parse(rows):
    files: dict[str, dict[int, str]] = {}
    for r in rows:
        files.setdefault(r.file_name, {})[r.line_no] = r.line
    ingest, clean = {}, {}
    for name, lines in files.items():
        first = min(lines)
        header = next(csv.reader([lines[first].lstrip("\ufeff")]))
        pos = {}
        for i, h in enumerate(header):
            work = NAMES.get(_strip(h))
            if work and work not in pos:
                pos[work] = i
        complete = all(k in pos for k in ("year", "month", "t", "sales"))
        candidates = set()
        for no, line in lines.items():
            if no == first:
                continue
            fields = next(csv.reader([line]), [])
            if not fields or all(_strip(f) == "" for f in fields):
                continue

            def get(k):
                i = pos.get(k)
                return fields[i] if i is not None and i < len(fields) else None
            fam = get("family")
            rec = (_whole(get("year")), _whole(get("month")), _whole(get("t")), get("sales"),
                   _strip(fam) if fam is not None else None)
            ingest[(name, no)] = rec
            sales = _number(rec[3])
            if complete and None not in (rec[0], rec[1], rec[2], sales):
                candidates.add((rec[0], rec[1], rec[2], sales, rec[4]))
        periods = [c[2] for c in candidates]
        if complete and len(periods) == len(set(periods)):
            for c in candidates:
                clean[(name, c[2])] = c
    return ingest, clean


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_ingest_and_clean(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    ingest, clean = parse(spark.read.parquet(f"{data_dir}/upload_lines.parquet").collect())
    got = {(r.file_name, r.line_no): (r.year, r.month, r.t, r.sales_text, r.family)
           for r in upload_queries.csv_ingest(spark, data_dir).collect()}
    assert got == ingest
    got = {(r.file_name, r.t): (r.year, r.month, r.t, r.sales, r.family)
           for r in upload_queries.clean_sales(spark, data_dir).collect()}
    assert got == clean
