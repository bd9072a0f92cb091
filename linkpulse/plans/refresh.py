"""Full and incremental refresh of the click rollup and the click summary.

The full refresh rebuilds the per-(code, URL) rollup from the whole click
log, replaces the stored rollup, derives the summary from the stored rows
and replaces the summary table, then runs the summary's checks.  The rollup
is written once and everything after it reads the written table, so the
log is scanned once.  Rerunning gives identical tables.

The incremental refresh folds new click events into the stored per-code
rollup (as the stream consumer's insert-or-update does), writes the merged
rollup and rebuilds the summary from it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linkpulse import schemas
from linkpulse.operators.rollup import ROLLUP_COLUMNS, click_rollup, rollup_upsert
from linkpulse.operators.summary import click_summary, summary_checks, summarize
from linkpulse.sources.tables import replace_table

log = logging.getLogger(__name__)


class SummaryCheckError(RuntimeError):
    """Raised when a summary check fails and the caller asked to stop on failures."""


@dataclass
class RefreshResult:
    rollup: DataFrame
    summary: DataFrame
    checks: DataFrame


def _check(checks: DataFrame, fail_on_violation: bool) -> DataFrame:
    rows = checks.collect()
    for r in rows:
        log.info("summary check %s: %d failures", r["check_name"], r["failures"])
    failing = [r["check_name"] for r in rows if r["failures"]]
    if failing and fail_on_violation:
        raise SummaryCheckError(f"summary checks failed: {', '.join(failing)}")
    return checks.sparkSession.createDataFrame(rows, checks.schema)


def batch_refresh(events: DataFrame, rollup_path: str, summary_path: str,
                  fail_on_violation: bool = False) -> RefreshResult:
    """Rebuild rollup and summary from the whole log; return both and the check report.

    Every rollup group has at least one click, so the summary holds every group.
    """
    rollup = replace_table(click_rollup(events).select(*ROLLUP_COLUMNS), rollup_path)
    summary = replace_table(summarize(rollup), summary_path)
    checks = _check(summary_checks(summary), fail_on_violation)
    return RefreshResult(rollup, summary, checks)


def incremental_refresh(state: DataFrame, new_events: DataFrame, rollup_path: str,
                        summary_path: str) -> RefreshResult:
    """Fold new events into the stored rollup, write it, and rebuild the summary from it."""
    merged = replace_table(rollup_upsert(state, new_events).select(*ROLLUP_COLUMNS), rollup_path)
    summary = replace_table(click_summary(merged), summary_path)
    return RefreshResult(merged, summary, summary_checks(summary))


def empty_rollup(spark) -> DataFrame:
    return spark.createDataFrame([], schemas.URL_ANALYTICS)


# Reference SQL (DuckDB) for the incremental refresh: the merged rollup, then the summary.

def _incremental_refresh_sql() -> str:
    from linkpulse.operators.rollup import ROLLUP_UPSERT_SQL
    from linkpulse.operators.summary import CLICK_SUMMARY_SQL
    merged = CLICK_SUMMARY_SQL.replace("FROM url_analytics", "FROM merged")
    return f"WITH merged AS ({ROLLUP_UPSERT_SQL})\n{merged}"


INCREMENTAL_REFRESH_SQL = _incremental_refresh_sql()
