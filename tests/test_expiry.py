"""The cache-expiry rule: serving path, running counts and counters."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from linkpulse.operators import day_cuts, expiry, lifetimes
from linkpulse.plans import jobs

from . import brute_force as ref
from .compare import spark_rows

T0 = 1704067200.0


def _fixture(spark):
    # Made-up links and requests: three links created at T0.
    urls = spark.createDataFrame(
        [(1, "https://example.com/a", "aaaaaa", 0, pd.Timestamp(T0, unit="s").to_pydatetime()),
         (2, "https://example.com/b", "bbbbbb", 0, pd.Timestamp(T0, unit="s").to_pydatetime()),
         (3, "https://example.com/c", "cccccc", 0, pd.Timestamp(T0, unit="s").to_pydatetime())],
        "id long, original_url string, short_code string, clicks long, created_at timestamp")
    requests = spark.createDataFrame(
        [(1, "aaaaaa", T0 + 10), (2, "aaaaaa", T0 + 3000), (3, "aaaaaa", T0 + 3700),
         (4, "bbbbbb", T0 + 5000), (5, "aaaaaa", T0 + 7250), (6, "aaaaaa", T0 + 7400),
         (7, "zzzzzz", T0 + 10)],
        "seq long, short_code string, timestamp double")
    return urls, requests


def test_fixture_labels(spark):
    urls, requests = _fixture(spark)
    got = {r["seq"]: (r["source"], r["clicks"]) for r in expiry.click_feed(requests, urls).collect()}
    assert got == {1: ("cache", 1), 2: ("cache", 2), 3: ("database", 1), 4: ("database", 1),
                   5: ("cache", 3), 6: ("database", 2)}
    counters = {r["short_code"]: (r["cache_clicks"], r["database_clicks"], r["total_clicks"])
                for r in expiry.click_counters(requests, urls).collect()}
    assert counters == {"aaaaaa": (3, 2, 5), "bbbbbb": (0, 1, 1), "cccccc": (0, 0, 0)}


def test_click_exactly_at_expiry_is_database(spark):
    urls, _ = _fixture(spark)
    requests = spark.createDataFrame([(1, "aaaaaa", T0 + 3600.0)], "seq long, short_code string, timestamp double")
    assert expiry.click_source(requests, urls).collect()[0]["source"] == "database"


def _sequential_feed(tables_dir, order):
    urls = pd.read_parquet(f"{tables_dir}/urls.parquet")
    req = pd.read_parquet(f"{tables_dir}/redirect_requests.parquet")
    created = {c: (None if pd.isna(t) else t.timestamp()) for c, t in zip(urls.short_code, urls.created_at)}
    known = req[req.short_code.isin(set(urls.short_code))]
    labels = ref.label_sources(zip(known.seq, known.short_code, known.timestamp), created, order=order)
    url_of = dict(zip(urls.short_code, urls.original_url))
    return [(int(s), "click", c, url_of[c], labels[s][1], labels[s][0]) for s, c in zip(known.seq, known.short_code)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_feed_matches_sequential_rule(spark, tables_dirs, which):
    got = spark_rows(jobs.click_feed(spark, tables_dirs[which]))
    want = sorted(_sequential_feed(tables_dirs[which], "time"))
    from .compare import rows_of
    assert got == rows_of(want)


@pytest.mark.parametrize("which", ["sf0.01"])
def test_counters_add_up_to_resolved(spark, tables_dirs, which):
    counters = jobs.click_counters(spark, tables_dirs[which])
    total = counters.agg({"total_clicks": "sum"}).collect()[0][0]
    assert total == jobs.resolve_clicks(spark, tables_dirs[which]).count()
    assert counters.count() == spark.read.parquet(f"{tables_dirs[which]}/urls.parquet").count()


def test_hot_code_split_across_batches_keeps_state(spark):
    # Made-up: one code with many clicks, scanned in small Arrow batches.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        urls = spark.createDataFrame([(1, "u", "hot", 0, pd.Timestamp(T0, unit="s").to_pydatetime())],
                                     "id long, original_url string, short_code string, clicks long, created_at timestamp")
        reqs = spark.createDataFrame([(i, "hot", T0 + 900.0 * i) for i in range(200)],
                                     "seq long, short_code string, timestamp double")
        got = {r["seq"]: (r["source"], r["clicks"]) for r in expiry.click_feed(reqs, urls).collect()}
        want = ref.label_sources([(i, "hot", T0 + 900.0 * i) for i in range(200)], {"hot": T0})
        assert got == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_segment_jumps_match_click_by_click():
    from linkpulse.operators.expiry import label_segment
    rng = np.random.default_rng(7)
    for trial in range(200):
        n = int(rng.integers(0, 300))
        times = np.sort(rng.uniform(0, 40000, n).round(1))
        start = float(rng.choice([-np.inf, rng.uniform(-5000, 45000)]))
        want = ref.label_sources([(i, "c", float(t)) for i, t in enumerate(times)],
                                 {"c": None if start == -np.inf else start - 3600.0}, order="seq")
        is_db, counts, _, _, _ = label_segment(times, start, 3600.0, 0, 0)
        got = {i: ("database" if is_db[i] else "cache", int(counts[i])) for i in range(n)}
        assert got == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_hot_code_segments_match_sequential_rule(spark, tables_dirs, which):
    d = tables_dirs[which]
    urls = spark.read.parquet(f"{d}/urls.parquet")
    requests = spark.read.parquet(f"{d}/redirect_requests.parquet")
    # Every code with more than 3 requests takes the segmented path.
    labelled = expiry.label_sources(requests, urls, hot_rows=3)
    got = {r["seq"]: (r["source"], r["clicks"]) for r in labelled.collect()}
    upd = pd.read_parquet(f"{d}/urls.parquet")
    req = pd.read_parquet(f"{d}/redirect_requests.parquet")
    created = {c: (None if pd.isna(t) else t.timestamp()) for c, t in zip(upd.short_code, upd.created_at)}
    known = req[req.short_code.isin(set(upd.short_code))]
    want = ref.label_sources(zip(known.seq, known.short_code, known.timestamp), created, order="time")
    assert got == {int(k): v for k, v in want.items()}


def test_segments_with_quiet_hours_and_dense_bursts(spark):
    rng = np.random.default_rng(11)
    rows, seq = [], 0
    # Made-up traffic: bursts of clicks separated by quiet stretches of one to five hours.
    t = T0 - 5000.0
    for burst in range(40):
        for _ in range(int(rng.integers(1, 60))):
            t += float(rng.exponential(120.0))
            rows.append((seq, "hot", round(t, 3)))
            seq += 1
        t += float(rng.uniform(3000, 18000))
    urls = spark.createDataFrame([(1, "u", "hot", 0, pd.Timestamp(T0, unit="s").to_pydatetime())],
                                 "id long, original_url string, short_code string, clicks long, created_at timestamp")
    reqs = spark.createDataFrame(rows, "seq long, short_code string, timestamp double")
    got = {r["seq"]: (r["source"], r["clicks"]) for r in expiry.label_sources(reqs, urls, hot_rows=10).collect()}
    assert got == ref.label_sources(rows, {"hot": T0})


def test_extreme_times_are_labelled_alike_with_and_without_segments(spark):
    times = [float("-inf"), -1e300, 0.0, 1.0, 3599.0, 3600.5, 9e9, 9e12, 5e13, 1e300, float("inf"), float("inf"), float("nan"), None]
    reqs = spark.createDataFrame([(i, "aaaaaa", t) for i, t in enumerate(times)], "seq long, short_code string, timestamp double")
    urls = spark.createDataFrame([(1, "u", "aaaaaa", 0, None)],
                                 "id long, original_url string, short_code string, clicks long, created_at timestamp")
    whole = {r["seq"]: (r["source"], r["clicks"]) for r in expiry.label_sources(reqs, urls).collect()}
    cut = {r["seq"]: (r["source"], r["clicks"]) for r in expiry.label_sources(reqs, urls, hot_rows=3).collect()}
    assert whole == cut


def _campaign(tables_dir):
    urls = pd.read_parquet(f"{tables_dir}/urls.parquet")
    req = pd.read_parquet(f"{tables_dir}/campaign_requests.parquet")
    created = {c: (None if pd.isna(t) else t.timestamp()) for c, t in zip(urls.short_code, urls.created_at)}
    known = req[req.short_code.isin(set(urls.short_code))]
    return list(zip(known.seq, known.short_code, known.timestamp)), created


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_campaign_cut_by_day_matches_sequential_rule(spark, tables_dirs, which):
    clicks, created = _campaign(tables_dirs[which])
    want = ref.label_sources(clicks, created)
    requests, urls = (spark.read.parquet(f"{tables_dirs[which]}/{t}.parquet") for t in ("campaign_requests", "urls"))
    for hot_rows in (100, 10**9):
        got = {r["seq"]: r["source"] for r in expiry.click_source(requests, urls, hot_rows).collect()}
        assert got == {int(k): source for k, (source, _) in want.items()}


@pytest.mark.parametrize("hot_rows", [50, 10**9])
def test_lifetimes_match_sequential_rule(spark, tables_dirs, hot_rows):
    clicks, created = _campaign(tables_dirs["sf0.01"])
    requests, urls = (spark.read.parquet(f"{tables_dirs['sf0.01']}/{t}.parquet") for t in ("campaign_requests", "urls"))
    times = {seq: t for seq, _, t in clicks}
    for r in lifetimes.cache_lifetime_plan(requests, urls, hot_rows=hot_rows).collect():
        labels = ref.label_sources(clicks, created, ttl=r["ttl_seconds"])
        hours = Counter(times[seq] // 3600 for seq, (source, _) in labels.items() if source == "database")
        assert (r["cache_clicks"], r["database_clicks"], r["peak_database_clicks"]) == (
            len(labels) - sum(hours.values()), sum(hours.values()), max(hours.values()))


def test_lifetimes_without_requests(spark):
    urls, requests = _fixture(spark)
    got = lifetimes.cache_lifetime_plan(requests.limit(0), urls, (60,)).collect()
    assert [tuple(r) for r in got] == [(60, 0, 0, 0)]


def test_a_day_function_follows_every_entering_expiry():
    rng = np.random.default_rng(2)
    for trial in range(60):
        times = np.sort(rng.uniform(0, 86_400, int(rng.integers(1, 400))).round(0))
        registered = float(rng.uniform(-9_000, 99_000))
        f = day_cuts.DayFunction(0, 3600.0, registered)
        for part in np.array_split(times, 3):
            f.add(part)
            f.finish()
        for entering in (-np.inf, registered, *rng.uniform(0, 3600, 5)):
            want = expiry.label_segment(times, entering, 3600.0, 0, 0)[2]
            k = np.searchsorted(f.upto, entering)
            assert (f.leaving[k] if k < len(f.upto) else entering) == want
