"""Approximate top links and distinct links stay within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkpulse.plans import jobs


def test_approx_top_links_bounds(spark, tables_dirs):
    for which in ("sf0.01", "odd"):
        d = tables_dirs[which]
        events = spark.read.parquet(f"{d}/click_events.parquet").where(F.col("short_code").isNotNull())
        n = events.count()
        exact = {r[0]: r[1] for r in events.groupBy("short_code").count().collect()}
        kth = sorted(exact.values(), reverse=True)[19]
        got = jobs.approx_top_links(spark, d).collect()
        assert len(got) == 20 and [r["rank"] for r in got] == list(range(1, 21))
        e = 0.001 * n
        for r in got:
            assert abs(r["clicks"] - exact[r["short_code"]]) <= e
            assert exact[r["short_code"]] >= kth - 2 * e
        returned = {r["short_code"] for r in got}
        assert all(c in returned for c, v in exact.items() if v > kth + 2 * e)


def test_approx_clicked_links_within_two_percent(spark, tables_dirs):
    for which in ("sf0.01", "odd"):
        d = tables_dirs[which]
        events = spark.read.parquet(f"{d}/click_events.parquet")
        exact = events.where(F.col("short_code").isNotNull()).select("short_code").distinct().count()
        est = jobs.approx_clicked_links(spark, d).collect()[0]["links"]
        assert abs(est - exact) <= 0.02 * exact
