"""Replayed requests equal a forecast of the feed cut at the moment of the request."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescast.plans import request_queries, request_replay
from salescast.session import work_dir
from salescast.sources import invoice_feed
from salescast.sources.tables import read_table
from tests.conftest import data_root


def _close(a, b):
    return a is b if a is None or b is None else a == pytest.approx(b, rel=1e-7, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_cut_feed(spark, folder):
    """Requests are also moved into years with many corrections, at instants of real loads."""
    data_dir = f"{data_root()}/{folder}"
    lines, products = read_table(spark, data_dir, "invoice_lines"), read_table(spark, data_dir, "products")
    valid = (request_queries.validate_requests(read_table(spark, data_dir, "scenario_requests"),
                                               request_queries.request_targets(spark, data_dir)).filter("valid"))
    loads = sorted(r[0] for r in lines.select("loaded_ts").distinct().collect())
    instants = [loads[0] - dt.timedelta(seconds=1), loads[len(loads) // 2], loads[-400], loads[-1]]
    moments = F.array(*[F.lit(i) for i in instants])
    ids = valid.select("request_id").orderBy("request_id").limit(24)
    moved = valid.join(ids, "request_id").withColumn(
        "requested_at", F.get(moments, F.pmod(F.hash("request_id"), F.lit(4))))
    path = work_dir(spark, "moved")
    moved.write.parquet(path)
    moved = spark.read.parquet(path)
    got = {(r.request_id, r.t): r for r in
           request_replay.replay_requests(moved, lines, products, work_dir(spark, "replay")).collect()}

    def answers(of, versions):
        kept = invoice_feed.kept_lines(versions, ("product_id", "outlet_id"))
        return {(r.request_id, r.t): r.forecast for r in request_queries.answer_requests(of, kept, products).collect()}

    now, then = answers(moved, lines), {}
    for instant in instants:
        then |= answers(moved.filter(F.col("requested_at") == F.lit(instant)),
                        lines.filter(F.col("loaded_ts") <= F.lit(instant)))
    assert set(got) == set(now) | set(then) and then
    for key, row in got.items():
        assert _close(row.forecast_now, now.get(key)) and _close(row.forecast_then, then.get(key)), key
