"""Result publishing: a run is visible only once committed."""

from __future__ import annotations

import pytest

from salescast.session import work_dir
from salescast.sources import sinks


def test_uncommitted_run_stays_invisible(spark):
    out = work_dir(spark, "publish")
    with pytest.raises(Exception):
        sinks.latest_run(spark, out)
    first = sinks.publish(spark, {"forecast": spark.createDataFrame([(1,)], "v int")}, out)
    assert sinks.latest_run(spark, out) == first
    # a run that stops after writing its tables but before committing
    run_id, run_dir = sinks.new_run_dir(out)
    sinks.write_table(spark.createDataFrame([(2,)], "v int"), f"{run_dir}/forecast")
    assert sinks.latest_run(spark, out) == first
    assert [r.v for r in sinks.read_result(spark, out, "forecast").collect()] == [1]
    sinks.commit_run(spark, out, run_id)
    assert [r.v for r in sinks.read_result(spark, out, "forecast").collect()] == [2]


def test_csv_tables_have_a_header(spark):
    out = work_dir(spark, "csv")
    sinks.write_table(spark.createDataFrame([(1, "a")], "n int, s string"), f"{out}/t", "csv")
    back = spark.read.option("header", True).csv(f"{out}/t")
    assert back.columns == ["n", "s"] and back.count() == 1
