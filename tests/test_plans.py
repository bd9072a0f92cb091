"""Physical plans: the flagship stays in the JVM, scans are pruned, hot codes pre-aggregate."""

from __future__ import annotations

from linkpulse.operators import rollup
from linkpulse.plans import jobs
from linkpulse.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_stage(spark, tables_dirs, tmp_path):
    events = read_table(spark, tables_dirs["sf0.01"], "click_events")
    plan = _plan(rollup.click_rollup(events))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan


def test_scan_reads_only_needed_columns(spark, tables_dirs):
    events = read_table(spark, tables_dirs["sf0.01"], "click_events")
    plan = _plan(rollup.arrival_rollup(events))
    assert "ReadSchema: struct<seq:bigint,short_code:string,original_url:string,timestamp:double>" in plan
    plan = _plan(jobs.total_clicks(spark, tables_dirs["sf0.01"]))
    assert "ReadSchema: struct<>" in plan
    plan = _plan(jobs.orphan_clicks(spark, tables_dirs["sf0.01"]))
    assert "IsNotNull(short_code)" in plan


def test_late_clicks_window_is_blocked_only_for_hot_codes(spark, tables_dirs):
    from linkpulse.operators import clicklog
    events = read_table(spark, tables_dirs["sf0.01"], "click_events")
    assert "_blk" not in _plan(clicklog.late_clicks(events))
    plan = _plan(clicklog.late_clicks(events, hot_rows=50))
    assert "_blk" in plan


def test_hot_code_blocks_give_the_same_late_clicks(spark, tables_dirs):
    from linkpulse.operators import clicklog
    events = read_table(spark, tables_dirs["odd"], "click_events")
    plain = clicklog.late_clicks(events)
    # Every code with more than 50 rows is cut into seq ranges of 64.
    blocked = clicklog.late_clicks(events, block=64, hot_rows=50)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, blocked.collect()))
    quality = {r[0]: r[1] for r in clicklog.click_log_quality(events, read_table(spark, tables_dirs["odd"], "urls"), block=64).collect()}
    assert quality["late"] >= plain.count()
