"""Each data check finds a fault planted on purpose."""

from __future__ import annotations

import datetime as dt

from linkpulse.operators import clicklog, reports, rollup, summary

URLS = "id long, original_url string, short_code string, clicks long, created_at timestamp"
EVENTS = "seq long, short_code string, original_url string, timestamp double"
NOW = dt.datetime(2025, 1, 1)


def test_registry_constraints_find_planted_faults(spark):
    # Made-up registry rows: a repeated id, a repeated code, a case variant and NULLs.
    urls = spark.createDataFrame([
        (1, "https://a.test/", "aaaaaa", 0, NOW), (1, "https://b.test/", "bbbbbb", 0, NOW),
        (2, "https://c.test/", "aaaaaa", 0, NOW), (3, "https://d.test/", "AAAAAA", 0, NOW),
        (None, "https://e.test/", "eeeeee", 0, NOW), (4, None, None, None, None),
    ], URLS)
    got = {r["check_name"]: r["failures"] for r in reports.registry_constraints(urls).collect()}
    assert got == {"id_not_null": 1, "short_code_not_null": 1, "original_url_not_null": 1,
                   "id_unique": 1, "short_code_unique": 1}


def test_summary_checks_find_planted_faults(spark):
    # Made-up clicks: a NULL code (twice, with two URLs) and a code seen with and without a URL.
    events = spark.createDataFrame([
        (1, None, "u", 1.0), (2, None, "v", 2.0), (3, "c", "u", 3.0), (4, "c", "", 4.0), (5, "d", "u", 5.0),
    ], EVENTS)
    built = summary.summarize(rollup.click_rollup(events))
    got = {r["check_name"]: r["failures"] for r in summary.summary_checks(built).collect()}
    assert got == {"short_code_not_null": 2, "short_code_unique": 1, "total_clicks_not_null": 0}
    stored = spark.createDataFrame([("x", "u", None, 1.0, 2.0), ("x", "u", 3, 1.0, 2.0)],
                                   "short_code string, original_url string, total_clicks long, first_click double, last_click double")
    got = {r["check_name"]: r["failures"] for r in summary.summary_checks(summary.summarize(stored)).collect()}
    assert got == {"short_code_not_null": 0, "short_code_unique": 1, "total_clicks_not_null": 1}


def test_click_log_quality_finds_planted_faults(spark):
    urls = spark.createDataFrame([(1, "u", "aaaaaa", 0, NOW)], URLS)
    # Made-up log: a replayed row, a late row, an unknown code and missing fields.
    events = spark.createDataFrame([
        (1, "aaaaaa", "u", 100.0), (2, "aaaaaa", "u", 200.0), (2, "aaaaaa", "u", 200.0),
        (3, "aaaaaa", "u", 150.0), (4, "zzzzzz", "u", 10.0), (5, None, None, None), (6, "aaaaaa", "", 300.0),
    ], EVENTS)
    got = {r["check_name"]: r["failures"] for r in clicklog.click_log_quality(events, urls).collect()}
    assert got == {"null_code": 1, "null_url": 1, "empty_url": 1, "null_time": 1, "unknown_code": 1,
                   "replayed": 1, "late": 1}
    late = clicklog.late_clicks(events).collect()
    assert [(r["seq"], r["lag_seconds"]) for r in late] == [(3, 50.0)]


def test_cache_state_ignores_other_keys(spark):
    # Made-up cache dump: both key kinds, a code containing ':', and keys of other forms.
    cache = spark.createDataFrame([
        ("clicks:aaaaaa", "7", -1), ("url:aaaaaa", "https://a.test/", 120), ("url:bb:cc", "https://b.test/", 5),
        ("CLICKS:aaaaaa", "9", -1), ("session:x", "1", 10), ("nocolon", "1", -1),
    ], "key string, value string, ttl_seconds long")
    got = {r["short_code"]: (r["cached_clicks"], r["cached_url"], r["url_ttl_seconds"])
           for r in reports.cache_state(cache).collect()}
    assert got == {"aaaaaa": (7, "https://a.test/", 120), "bb:cc": (0, "https://b.test/", 5)}
    urls = spark.createDataFrame([(1, "u", "aaaaaa", None, NOW), (2, "u", "bbbbbb", 4, NOW)], URLS)
    stats = {r["short_code"]: r["clicks"] for r in reports.link_stats(urls, cache).collect()}
    assert stats == {"aaaaaa": 7, "bbbbbb": 4}
    totals = {r["short_code"]: (r["listed_clicks"], r["cache_clicks"], r["stats_clicks"], r["total_clicks"])
              for r in reports.link_click_totals(urls, cache).collect()}
    assert totals == {"aaaaaa": (None, 7, 7, None), "bbbbbb": (4, 0, 4, 4)}


def test_a_heavily_replayed_row_is_one_row_for_the_window(spark):
    urls = spark.createDataFrame([(1, "u", "aaaaaa", 0, NOW)], URLS)
    # Made-up log: one late click stored 3,000 times after repeated restarts.
    rows = [(1, "aaaaaa", "u", 100.0)] + [(2, "aaaaaa", "u", 50.0)] * 3000 + [(3, "aaaaaa", "u", 150.0)]
    events = spark.createDataFrame(rows, EVENTS)
    late = clicklog.late_clicks(events).collect()
    assert [(r["seq"], r["lag_seconds"]) for r in late] == [(2, 50.0)]
    got = {r["check_name"]: r["failures"] for r in clicklog.click_log_quality(events, urls).collect()}
    assert got["late"] == 3000 and got["replayed"] == 2999
