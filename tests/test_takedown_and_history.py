"""Taking down a domain, and the history of the rollup: repeated, failed and growing runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkpulse.functions.events import with_decoded
from linkpulse.plans import link_history, takedown
from linkpulse.sources.runs import RunTables
from linkpulse.sources.tables import read_table

from .compare import diff, rows_of, spark_rows


@pytest.fixture
def tables(spark, tmp_path):
    return RunTables(spark, str(tmp_path / "tables"))


def test_hosts_of_a_domain(spark):
    cases = {"http://bad.example/": True, "https://a.BAD.example:80?x": True, "http://u@x:p@bad.example#f": True,
             "http://notbad.example/": False, "http://good.example/http://bad.example/": False,
             "http://bad.example.org/": False, "bad.example": False, "": False, None: False}
    rows = spark.createDataFrame([(u, w) for u, w in cases.items()], "url string, want boolean")
    assert rows.where(takedown.leads_to(F.col("url"), "Bad.example") != F.col("want")).collect() == []


def test_failed_takedown_ends_as_a_clean_one(spark, tables_dirs, tables, monkeypatch):
    sources = {name: read_table(spark, tables_dirs["odd"], name) for name in takedown.TABLES}
    takedown.import_tables(tables, sources)
    publish = RunTables.publish

    def fails(self, run, add=None, replace=None, drop=None):
        replace["url_analytics"] = replace["url_analytics"].withColumn("total_clicks", F.raise_error(F.lit("stopped")).cast("long"))
        return publish(self, run, add, replace, drop)

    monkeypatch.setattr(RunTables, "publish", fails)
    with pytest.raises(Exception, match="stopped"):
        takedown.take_down(tables, "first", "invalid")
    monkeypatch.undo()
    for name, rows in sources.items():
        assert takedown.stored(tables, name).count() == rows.count()
    figures = spark_rows(takedown.take_down(tables, "first", "invalid"))
    assert spark_rows(takedown.take_down(tables, "first", "invalid")) == figures
    for name, removed, kept in figures:
        rows = takedown.stored(tables, name)
        assert removed > 0 and rows.count() == kept and removed + kept == sources[name].count()
        assert rows.exceptAll(sources[name]).count() == 0
    assert all(removed == 0 for _, removed, _ in spark_rows(takedown.take_down(tables, "second", "invalid")))


def test_takedown_can_empty_tables(spark, tables):
    sources = {name: spark.createDataFrame([], takedown.schemas.TABLES[name]) for name in takedown.TABLES}
    sources["urls"] = spark.createDataFrame([(1, "http://bad.example/", "abc", 0, None)], takedown.schemas.URLS)
    sources["cache_entries"] = spark.createDataFrame(
        [("clicks:abc", "1", -1), ("url:x", "http://bad.example/y", 5), ("clicks:x", "http://bad.example/", -1)], takedown.schemas.CACHE_ENTRIES)
    takedown.import_tables(tables, sources)
    assert spark_rows(takedown.take_down(tables, "only", "bad.example")) == [
        ("cache_entries", 2, 1), ("click_events", 0, 0), ("url_analytics", 0, 0), ("urls", 1, 0)]
    assert takedown.stored(tables, "urls").count() == 0


def _expected(messages):
    """The history worked out message by message."""
    kept = with_decoded(messages).where("reject_reason IS NULL").select("short_code", "timestamp", F.to_date("broker_time")).collect()
    days = {}
    for code, time, day in kept:
        days.setdefault(code, {}).setdefault(day, []).append(time)
    for code, by_day in days.items():
        order, times, total = sorted(by_day), [], 0
        for day, following in zip(order, [*order[1:], None]):
            total += len(by_day[day])
            times += [t for t in by_day[day] if t is not None and t == t]
            yield code, day, following, total, min(times, default=None), max(times, default=None)


def test_history_carries_on(spark, tables_dirs, tables, tmp_path):
    messages = read_table(spark, tables_dirs["odd"], "click_messages")
    link_history.add_by_month(tables, messages)
    got, want = spark_rows(link_history.history(tables)), rows_of(_expected(messages))
    assert got == want, diff(got, want)
    link_history.add_by_month(tables, messages)
    assert spark_rows(link_history.history(tables)) == got

    daily = RunTables(spark, str(tmp_path / "daily"))
    for day in (1, 20, 21, 22):
        assert link_history.add_days(daily, messages, dt.date(2025, 4, day))
        assert not link_history.add_days(daily, messages, dt.date(2025, 4, day))
    by_then = rows_of(r for r in _expected(messages.where("broker_time < '2025-04-22'")))
    assert spark_rows(link_history.history(daily)) == by_then
    stood = link_history.as_of(tables, dt.date(2025, 4, 21))
    assert spark_rows(stood) == rows_of((c, n, a, b) for c, _, to, n, a, b in by_then if to is None)
