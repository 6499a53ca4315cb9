"""Rolling-origin forecasts equal a forecast of the feed cut by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salescast.plans import as_of
from salescast.plans.forecasting import forecast_series
from salescast.sources import invoice_feed
from salescast.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("folder,origin", [("sf0.001", 48), ("sf0.001", 53), ("sf0.001", 59), ("odd", 50)])
def test_origin_matches_cut_feed(spark, folder, origin):
    data_dir = f"{data_root()}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    lines = read_table(spark, data_dir, "invoice_lines")
    products = read_table(spark, data_dir, "products")
    got = {(r.family, r.t): r.forecast
           for r in as_of.as_of_forecasts(spark, data_dir).filter(F.col("origin") == origin).collect()}
    year, month = 2021 + origin // 12, origin % 12 + 1
    cutoff = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
    cut = lines.filter(F.col("loaded_ts") < F.lit(cutoff))
    series = invoice_feed.family_series(invoice_feed.kept_lines(cut), products).filter(F.col("t") <= origin)
    expected = {(r.family, r.t): r.forecast
                for r in forecast_series(series, ["family"], smoothing=None).forecast.collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12) if v is not None else got[k] is None
