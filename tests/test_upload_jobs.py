"""The tables that the upload jobs write, against a NumPy recomputation."""

from __future__ import annotations

import tempfile
from collections import namedtuple

import numpy as np
import pytest

from salescast.plans import jobs
from tests.test_family_brute_force import brute_force
from tests.test_workbooks import build_workbook

Month = namedtuple("Month", "t year month sales")
MONTHS = ("Jan", "Fév", "Mar", "Avr", "Mai", "Jun", "Jul", "Aoû", "Sep", "Oct", "Nov", "Déc")


def made_up_series(seed: int) -> list[Month]:
    """Thirty months from April 2021 on, with a trend, a season and noise."""
    noise = np.random.default_rng(seed).normal(0, 40, 30)
    return [Month(t, 2021 + (t - 1) // 12, (t - 1) % 12 + 1, round(float(800 + 9 * t + 200 * np.sin(t / 2) + noise[t - 4]), 2))
            for t in range(4, 34)]


SERIES = {"north": made_up_series(1), "south": made_up_series(2)}


def expected(rows: list[Month]) -> dict[str, dict]:
    """Forecast, history, seasonality and accuracy of one series."""
    slope, intercept, _, scores, repaired, trends = brute_force(rows)
    ratio, months = repaired / trends["ols"], np.array([r.month for r in rows])
    means = {m: ratio[months == m].mean() for m in range(1, 13)}
    index = {m: mean * 12 / sum(means.values()) for m, mean in means.items()}
    ahead = {t: (slope * t + intercept, (t - 1) % 12 + 1) for t in range(rows[-1].t + 1, rows[-1].t + 13)}
    return {
        "forecast": {t: (month, trend, index[month], trend * index[month]) for t, (trend, month) in ahead.items()},
        "history": {r.t: (r.year, r.month, repaired[i], *(trends[m][i] for m in ("ols", "ma", "ses"))) for i, r in enumerate(rows)},
        "seasonality": {m: (means[m], index[m]) for m in means},
        "accuracy": scores,
    }


def sheet(series: dict[str, list[Month]], with_family: bool) -> list:
    names = [("inline", name) for name in ("Famille", "Année", "Mois", "t", "Ventes (kMAD)")]
    rows = [[("inline", family), ("n", r.year), ("n", r.month), ("n", r.t), ("n", r.sales)] for family, months in series.items() for r in months]
    return [(number, cells if with_family else cells[1:]) for number, cells in enumerate([names, *rows], start=4)]


@pytest.fixture(scope="module")
def data_dir(spark):
    folder = tempfile.mkdtemp(prefix="salescast-uploads-")
    lines = [(f"{name}.csv", number, line) for name, rows in SERIES.items() for number, line in enumerate(
        ["Année,Mois,t,Ventes (kMAD)", *(f"{r.year},{r.month},{r.t},{r.sales}" for r in rows)], start=1)]
    lines.append(("headless.csv", 1, "Année,Mois"))
    spark.createDataFrame(lines, "file_name string, line_no int, line string").write.parquet(f"{folder}/upload_lines.parquet")
    books = [(f"{name}.xlsx", build_workbook({"Ventes globales": sheet({name: rows}, False), "Ventes par famille": sheet(SERIES, True)}, []))
             for name, rows in SERIES.items()]
    books.append(("broken.xlsx", books[0][1][:100]))
    spark.createDataFrame(books, "path string, content binary").write.parquet(f"{folder}/workbook_files.parquet")
    return folder


def check(spark, run_dir: str, keys: list[str], series: dict[tuple, list[Month]], columns: tuple[str, ...], forecast_of) -> None:
    """Every written table holds exactly the expected rows and values."""
    wanted = {key: expected(rows) for key, rows in series.items()}
    tables = {"forecast": ("t", columns), "history": ("t", ("year", "month", "sales", "trend_ols", "trend_ma", "trend_ses")),
              "seasonality": ("month", ("mean_ratio", "seasonal_index")), "accuracy": ("method", ("mape", "n_scored"))}
    for table, (row_key, values) in tables.items():
        rows = spark.read.parquet(f"{run_dir}/{table}").collect()
        got = {(*(r[k] for k in keys), r[row_key]): tuple(r[c] for c in values) for r in rows}
        want = {(*key, k): forecast_of(k, *v) if table == "forecast" else v for key, parts in wanted.items() for k, v in parts[table].items()}
        assert len(rows) == len(got) and set(got) == set(want), table
        for key, found in got.items():
            for value, right in zip(found, want[key], strict=True):
                if right is None or right != right:
                    assert value is None, (table, key)
                elif isinstance(right, str):
                    assert value == right, (table, key)
                else:  # scores are written with two decimals
                    assert value == pytest.approx(right, rel=1e-9, abs=0.00501 if table == "accuracy" else 1e-9), (table, key)


def test_csv_uploads(spark, data_dir):
    def banded(t, month, trend, index, value):
        return f"{MONTHS[month - 1]} {2021 + (t - 1) // 12}", value * 0.9, value, value * 1.1

    run_dir = jobs.run_csv_upload_forecast(spark, data_dir, tempfile.mkdtemp(prefix="salescast-uploads-"))
    check(spark, run_dir, ["file_name"], {(f"{name}.csv",): rows for name, rows in SERIES.items()},
          ("month_label", "pessimistic", "forecast", "optimistic"), banded)
    assert [tuple(r) for r in spark.read.parquet(f"{run_dir}/rejected").collect()] == [("headless.csv", "missing_column")]


@pytest.mark.parametrize("family", [False, True])
def test_workbooks(spark, data_dir, family):
    run_dir = jobs.run_workbook_forecast(spark, data_dir, tempfile.mkdtemp(prefix="salescast-uploads-"), family)
    series = ({(f"{book}.xlsx", name.upper()): rows for book in SERIES for name, rows in SERIES.items()} if family
              else {(f"{name}.xlsx",): rows for name, rows in SERIES.items()})
    check(spark, run_dir, ["path", "family"] if family else ["path"], series,
          ("month", "trend", "seasonal_index", "forecast"), lambda t, *values: values)
    assert [tuple(r) for r in spark.read.parquet(f"{run_dir}/rejected").collect()] == [("broken.xlsx", "unreadable")]
