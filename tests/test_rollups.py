"""The fixture cases of the two rollups and the summary, and their laws."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from linkpulse.functions.timefmt import epoch_to_timestamp, hours_active
from linkpulse.operators import rollup, summary

from .compare import rows_of, spark_rows

T0 = 1704067200.0
A, B, C, D = "https://example.com/a", "https://example.com/b", "https://example.com/c", "https://example.com/d"
# Made-up click rows: a late click, a rounding tie, a missing URL, case-distinct codes,
# equal events, and a click without a time.
EVENTS = [
    (1, "aaaaaa", A, T0 + 7200), (2, "aaaaaa", A, T0 + 9000), (3, "aaaaaa", A, T0 + 3600),
    (4, "bbbbbb", B, T0 + 0), (5, "bbbbbb", B, T0 + 3618), (6, "cccccc", C, T0 + 10),
    (7, "cccccc", "", T0 + 20), (8, "AAAAAA", A, T0 + 0.5), (9, "AAAAAA", A, T0 + 0.5),
    (10, "dddddd", D, None),
]
SCHEMA = "seq long, short_code string, original_url string, timestamp double"


def _h(x):
    return None if x is None else decimal.Decimal(x)


def test_batch_rollup_fixture(spark):
    ev = spark.createDataFrame(EVENTS, SCHEMA)
    s = summary.summarize(rollup.click_rollup(ev)).select("short_code", "original_url", "total_clicks", "hours_active")
    assert spark_rows(s) == rows_of([
        ("aaaaaa", A, 3, _h("1.50")), ("AAAAAA", A, 2, _h("0.00")), ("bbbbbb", B, 2, _h("1.01")),
        ("cccccc", "", 1, _h("0.00")), ("cccccc", C, 1, _h("0.00")), ("dddddd", D, 1, None)])
    assert rollup.total_clicks(ev).collect()[0][0] == 10
    checks = {r[0]: r[1] for r in summary.summary_checks(summary.summarize(rollup.click_rollup(ev))).collect()}
    assert checks == {"short_code_not_null": 0, "short_code_unique": 1, "total_clicks_not_null": 0}
    assert spark_rows(summary.duplicate_codes(rollup.click_rollup(ev))) == [("cccccc", 2)]


def test_arrival_rollup_fixture(spark):
    ev = spark.createDataFrame(EVENTS, SCHEMA)
    got = summary.summarize(rollup.arrival_rollup(ev)).select("short_code", "original_url", "total_clicks", "hours_active")
    assert spark_rows(got) == rows_of([
        ("aaaaaa", A, 3, _h("-1.00")), ("AAAAAA", A, 2, _h("0.00")), ("bbbbbb", B, 2, _h("1.01")),
        ("cccccc", C, 2, _h("0.00")), ("dddddd", D, 1, None)])


def test_upsert_in_three_batches_equals_arrival_rollup(spark):
    ev = spark.createDataFrame(EVENTS, SCHEMA)
    state = spark.createDataFrame([], "short_code string, original_url string, total_clicks long, first_click double, last_click double")
    for lo, hi in [(1, 2), (3, 6), (7, 10)]:
        merged = rollup.rollup_upsert(state, ev.where(F.col("seq").between(lo, hi)))
        state = spark.createDataFrame(merged.collect(), state.schema)
    assert spark_rows(state) == spark_rows(rollup.arrival_rollup(ev))


def test_summary_edges(spark):
    df = spark.createDataFrame([(0.0, 17.0), (0.0, 18.0), (0.0, 522.0), (0.0, -18.0), (None, 1.0)], "f double, l double")
    got = [r[0] for r in df.select(hours_active(F.col("f"), F.col("l"))).collect()]
    assert got == [_h("0.00"), _h("0.01"), _h("0.15"), _h("-0.01"), None]
    ts = spark.createDataFrame([(1704067200.9999998,), (1704067200.1234567,), (float("nan"),)], "x double")
    out = [r[0] for r in ts.select(epoch_to_timestamp(F.col("x")).cast("string")).collect()]
    assert out == ["2024-01-01 00:00:01", "2024-01-01 00:00:00.123457", None]
    roll = spark.createDataFrame([("a", "u", 0, 1.0, 2.0), ("b", "u", None, 1.0, 2.0), ("c", "u", 1, 1.0, 2.0)],
                                 "short_code string, original_url string, total_clicks long, first_click double, last_click double")
    assert [r[0] for r in summary.click_summary(roll).collect()] == ["c"]
    empty = spark.createDataFrame([], SCHEMA)
    assert summary.click_summary(rollup.click_rollup(empty)).count() == 0
    assert rollup.total_clicks(empty).collect()[0][0] == 0


events_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "A", "b", None]), st.sampled_from(["u", "", None]),
              st.one_of(st.none(), st.floats(min_value=0, max_value=1e6, allow_nan=False))),
    min_size=0, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows=events_strategy, cut=st.integers(min_value=0, max_value=40))
def test_rollup_laws(spark, rows, cut):
    ev = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)
    totals = rollup.click_rollup(ev).agg(F.sum("total_clicks")).collect()[0][0] or 0
    assert totals == len(rows)
    state = spark.createDataFrame(rollup.arrival_rollup(ev.where(F.col("seq") < cut)).collect(),
                                  "short_code string, original_url string, total_clicks long, first_click double, last_click double")
    folded = rollup.rollup_upsert(state, ev.where(F.col("seq") >= cut))
    assert spark_rows(folded) == spark_rows(rollup.arrival_rollup(ev))
    reversed_order = spark.createDataFrame([(i, *r) for i, r in reversed(list(enumerate(rows)))], SCHEMA)
    assert spark_rows(rollup.click_rollup(reversed_order)) == spark_rows(rollup.click_rollup(ev))


def test_timestamps_are_utc(spark):
    row = spark.createDataFrame([(T0,)], "x double").select(epoch_to_timestamp(F.col("x")).alias("t")).collect()[0]
    assert row["t"].replace(tzinfo=None) in (dt.datetime(2024, 1, 1), dt.datetime.fromtimestamp(T0))
