"""Calendar months come from UTC whatever the session time zone."""

from __future__ import annotations

import pytest

from salescast.plans import feed_queries
from salescast.streaming import late_lines


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_results_do_not_depend_on_session_zone(spark, sf0001, zone):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    def run():
        feed = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
        return (rows(feed_queries.family_monthly_sales(spark, sf0001)),
                rows(feed_queries.late_lines(spark, sf0001)),
                rows(late_lines.late_counts(late_lines.late_arrivals(late_lines.arrivals(feed)))))

    before = run()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert before == after
