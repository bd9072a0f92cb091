"""Chained streams and the hourly table: stops, repeats and late clicks."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from linkpulse import schemas
from linkpulse.functions.events import decode_messages, encode_events
from linkpulse.operators import rollup, summary
from linkpulse.operators.resolve import resolve_clicks
from linkpulse.plans import jobs
from linkpulse.sources.tables import read_table_stream
from linkpulse.streaming import click_path, hourly

from .compare import diff, duckdb_rows, rows_of, spark_rows


def _summary_of(clicks):
    return spark_rows(summary.click_summary(rollup.arrival_rollup(clicks)))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_click_path_equals_the_batch_summary(spark, tables_dirs, which):
    requests, urls = (spark.read.parquet(f"{tables_dirs[which]}/{t}.parquet") for t in ("redirect_requests", "urls"))
    got, want = spark_rows(jobs.stream_click_path(spark, tables_dirs[which])), _summary_of(resolve_clicks(requests, urls))
    assert got == want, diff(got, want)


def test_click_path_carries_on_after_stops(spark, tables_dirs, tmp_path):
    requests, urls = (spark.read.parquet(f"{tables_dirs['odd']}/{t}.parquet") for t in ("redirect_requests", "urls"))
    source, root = str(tmp_path / "requests"), str(tmp_path / "path")
    stops = iter([False, True, False, True])

    def stopping(messages, batch, tables):
        before, after = next(stops, False), next(stops, False)
        if before:
            raise RuntimeError("stopped before storing")
        click_path.store_batch(messages, batch, tables)
        if after:
            raise RuntimeError("stopped after storing")

    for k in range(3):
        requests.where(F.col("seq") % 3 == k).coalesce(1).write.mode("append").parquet(source)
        click_path.publish_clicks(read_table_stream(spark, source, schemas.REDIRECT_REQUESTS, 1), urls, root)
        try:
            click_path.consume_clicks(spark, root, 1, stopping)
        except Exception as stop:
            assert "stopped" in str(stop)
    click_path.consume_clicks(spark, root, 1)
    got, want = spark_rows(click_path.stored_summary(spark, root)), _summary_of(resolve_clicks(requests, urls))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_hours_match_reference_sql(spark, tables_dirs, which):
    messages = spark.read.parquet(f"{tables_dirs[which]}/click_messages.parquet")
    con = duckdb.connect()
    con.register("decoded_clicks", decode_messages(messages).where("reject_reason IS NULL").toPandas())
    got, want = spark_rows(jobs.stream_hourly_clicks(spark, tables_dirs[which])), duckdb_rows(con, hourly.HOURLY_CLICKS_SQL)
    assert got == want, diff(got, want)


def test_a_late_click_changes_its_own_hour_only(spark, tmp_path):
    def batch(*clicks):
        rows = [(i, code, "", t) for i, (code, t) in enumerate(clicks)]
        return encode_events(spark.createDataFrame(rows, schemas.CLICK_EVENTS))

    root = str(tmp_path / "hours")
    # Made-up clicks: on the hour, just before it, before 1970, and without a usable time.
    hourly.add_batch(batch(("a", 7200.0), ("a", 7199.9), ("a", 90_000.0), ("b", -0.5), ("b", None), ("b", float("inf")), ("b", 1e15)), 0, root, 4)
    before = hourly.RunTables(spark, root)._published()[1]
    for _ in range(2):  # the second time changes nothing
        hourly.add_batch(batch(("a", 7201.0)), 1, root, 4)
    after = hourly.RunTables(spark, root)._published()[1]
    assert len({k for k in before if before[k] != after[k]}) == 1
    got = hourly.RunTables(spark, root).read("hourly", hourly.HOURLY).select("short_code", F.unix_timestamp("hour"), "clicks")
    assert spark_rows(got) == rows_of([("a", 3600, 1), ("a", 7200, 2), ("a", 90_000, 1), ("b", -3600, 1)])
