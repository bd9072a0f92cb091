"""Small made-up tables with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from linkpulse.operators import clicklog, reports, resolve

NEW_YEAR = 1735689600.0  # 2025-01-01 00:00 UTC
A, B = "https://a.com/x", "https://u:p@B.com:8080/y"

LINKS = [(1, A, "aaaaaa", 3, datetime(2025, 1, 1)), (2, A, "AAAAAA", 5, datetime(2025, 1, 2)),
         (3, B, "bbbbbb", None, datetime(2025, 2, 1)), (4, "mailto:x", "cccccc", 0, None)]
# The first click is stored twice; the third arrives late; the fifth has no code, the sixth no time.
CLICKS = [(1, "aaaaaa", A, NEW_YEAR + 3600), (1, "aaaaaa", A, NEW_YEAR + 3600), (2, "aaaaaa", "", NEW_YEAR + 7 * 86400),
          (3, "aaaaaa", A, NEW_YEAR - 10), (4, "zzzzzz", None, 1.0), (5, None, "u", 2.0), (6, "bbbbbb", B, None),
          (7, "bbbbbb", B, NEW_YEAR)]
REQUESTS = [(1, "aaaaaa", 1.0), (2, "aaaaaa", 2.0), (3, "Aaaaaa", 3.0)]


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(LINKS, "id long, original_url string, short_code string, clicks long, created_at timestamp"),
            spark.createDataFrame(CLICKS, "seq long, short_code string, original_url string, timestamp double"),
            spark.createDataFrame(REQUESTS, "seq long, short_code string, timestamp double"))


def _check(df, expected):
    assert sorted(map(str, map(tuple, df.collect()))) == sorted(map(str, expected))


def test_registry_reports(tables):
    urls, clicks, requests = tables
    _check(reports.never_clicked_links(urls, clicks).select("id"), [(2,), (4,)])
    _check(reports.orphan_clicks(clicks, urls), [("zzzzzz", 1)])
    _check(reports.shared_urls(urls), [(A, 2, 1)])
    _check(reports.link_report(urls, clicks).select("id", "log_clicks", "first_click", "last_click", "hours_active"), [
        (1, 4, datetime(2024, 12, 31, 23, 59, 50), datetime(2025, 1, 8), Decimal("168.00")), (2, 0, None, None, None),
        (3, 2, datetime(2025, 1, 1), datetime(2025, 1, 1), Decimal("0.00")), (4, 0, None, None, None)])
    _check(reports.top_links(clicks).where("rank <= 2").select("rank", "short_code", "original_url", "total_clicks"),
           [(1, "aaaaaa", A, 3), (2, "bbbbbb", B, 2)])
    _check(reports.site_report(urls, clicks), [("a.com", 2, 1, 3), ("b.com", 1, 1, 2), (None, 1, 0, 0)])
    _check(reports.link_retention(urls, clicks), [(date(2025, 1, 1), 0, 2, 1, 2), (date(2025, 1, 1), 1, 2, 1, 1),
                                                  (date(2025, 2, 1), 0, 1, 1, 1)])
    _check(resolve.lookup_links(requests, urls).select("short_code", "id"), [("aaaaaa", 1)])
    _check(resolve.request_outcome_counts(requests, urls), [("aaaaaa", True, 2), ("Aaaaaa", False, 1)])


def test_click_log_faults(tables):
    urls, clicks, _ = tables
    _check(clicklog.replayed_log_rows(clicks), [(1, 2)])
    _check(clicklog.dedupe_replayed_log(clicks), CLICKS[1:])
    _check(clicklog.late_clicks(clicks), [(3, "aaaaaa", NEW_YEAR - 10, 7 * 86400 + 10.0)])
    _check(clicklog.url_variants_per_code(clicks), [("aaaaaa", 2, 4)])
    _check(clicklog.rollup_disagreement(clicks).select("short_code", "groups"), [("aaaaaa", 2), ("bbbbbb", 1)])
    _check(clicklog.negative_active_hours(clicks).select("short_code", "hours_active"), [("aaaaaa", Decimal("-1.00"))])
    _check(clicklog.click_log_quality(clicks, urls), [("null_code", 1), ("null_url", 1), ("empty_url", 1), ("null_time", 1),
                                                      ("unknown_code", 1), ("replayed", 1), ("late", 1)])


def test_a_time_that_is_no_number_makes_nothing_late(spark):
    clicks = spark.createDataFrame([(1, "a", "u", float("nan")), (2, "a", "u", 5.0), (3, "a", "u", 4.0)],
                                   "seq long, short_code string, original_url string, timestamp double")
    _check(clicklog.late_clicks(clicks), [(3, "a", 4.0, 1.0)])
