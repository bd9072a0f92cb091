"""Each query with reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from linkpulse.operators import clicklog, reports, resolve, rollup, suggestions, summary
from linkpulse.plans import jobs, refresh, takedown

from .compare import diff, duckdb_rows, spark_rows

TABLES = ["urls", "link_requests", "redirect_requests", "click_events", "click_messages",
          "url_analytics", "cache_entries"]

CASES = {
    "total_clicks": rollup.TOTAL_CLICKS_SQL,
    "click_rollup": rollup.CLICK_ROLLUP_SQL,
    "arrival_rollup": rollup.ARRIVAL_ROLLUP_SQL,
    "event_time_rollup": rollup.EVENT_TIME_ROLLUP_SQL,
    "rollup_upsert": rollup.ROLLUP_UPSERT_SQL,
    "incremental_refresh": refresh.INCREMENTAL_REFRESH_SQL,
    "click_summary": summary.CLICK_SUMMARY_SQL,
    "batch_refresh": summary.BATCH_REFRESH_SQL,
    "summary_checks": summary.SUMMARY_CHECKS_SQL,
    "duplicate_codes": summary.DUPLICATE_CODES_SQL,
    "resolve_clicks": resolve.RESOLVE_CLICKS_SQL,
    "unresolved_requests": resolve.UNRESOLVED_REQUESTS_SQL,
    "lookup_links": resolve.LOOKUP_LINKS_SQL,
    "request_outcome_counts": resolve.REQUEST_OUTCOME_COUNTS_SQL,
    "stream_resolve_clicks": resolve.RESOLVE_CLICKS_SQL,
    "stream_unresolved_requests": resolve.UNRESOLVED_REQUESTS_SQL,
    "list_links": reports.LIST_LINKS_SQL,
    "link_stats": reports.LINK_STATS_SQL,
    "link_click_totals": reports.LINK_CLICK_TOTALS_SQL,
    "cache_state": reports.CACHE_STATE_SQL,
    "click_count_reconciliation": reports.CLICK_COUNT_RECONCILIATION_SQL,
    "link_report": reports.LINK_REPORT_SQL,
    "never_clicked_links": reports.NEVER_CLICKED_LINKS_SQL,
    "orphan_clicks": reports.ORPHAN_CLICKS_SQL,
    "shared_urls": reports.SHARED_URLS_SQL,
    "registry_constraints": reports.REGISTRY_CONSTRAINTS_SQL,
    "top_links": reports.TOP_LINKS_SQL,
    "site_report": reports.SITE_REPORT_SQL,
    "link_retention": reports.LINK_RETENTION_SQL,
    "replayed_log_rows": clicklog.REPLAYED_LOG_ROWS_SQL,
    "dedupe_replayed_log": clicklog.DEDUPE_REPLAYED_LOG_SQL,
    "late_clicks": clicklog.LATE_CLICKS_SQL,
    "click_log_quality": clicklog.CLICK_LOG_QUALITY_SQL,
    "url_variants_per_code": clicklog.URL_VARIANTS_PER_CODE_SQL,
    "rollup_disagreement": clicklog.ROLLUP_DISAGREEMENT_SQL,
    "negative_active_hours": clicklog.NEGATIVE_ACTIVE_HOURS_SQL,
    "suggest_links": suggestions.SUGGEST_LINKS_SQL,
    "take_down_domain": takedown.TAKE_DOWN_SQL,
}


def _duckdb(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables_dirs, which, name):
    tables_dir = tables_dirs[which]
    got = spark_rows(getattr(jobs, name)(spark, tables_dir))
    want = duckdb_rows(_duckdb(tables_dir), CASES[name])
    assert got == want, diff(got, want)
