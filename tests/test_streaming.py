"""Streams give the batch answer however they are cut into batches or restarted."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from linkpulse import schemas
from linkpulse.functions.events import decode_messages
from linkpulse.operators import rollup, summary
from linkpulse.sources.runs import RunTables
from linkpulse.sources.tables import read_table_stream
from linkpulse.streaming import feed, ingest, rollup as rollup_streams
from linkpulse.streaming.common import read_batches

from . import brute_force as ref
from .compare import diff, rows_of, spark_rows


def _split_files(spark, src: str, dest: str, parts: int, first: int = 0, last: int | None = None):
    """Write the table at ``src`` as ``parts`` files in seq order; keep files first..last."""
    pdf = pd.read_parquet(src).sort_values("seq").reset_index(drop=True)
    chunks = [pdf.iloc[i * len(pdf) // parts:(i + 1) * len(pdf) // parts] for i in range(parts)]
    for i, chunk in enumerate(chunks[first:last], start=first):
        chunk.to_parquet(f"{dest}/part-{i:03d}.parquet", index=False)


def _kept_decoded(spark, tables_dir):
    decoded = decode_messages(spark.read.parquet(f"{tables_dir}/click_messages.parquet"))
    return decoded.where(F.col("reject_reason").isNull()).drop("reject_reason")


def test_ingest_across_batches_and_restart(spark, tables_dirs, tmp_path):
    d = tables_dirs["odd"]
    src = tmp_path / "topic"
    src.mkdir()
    _split_files(spark, f"{d}/click_messages.parquet", str(src), 4, 0, 2)
    paths = ingest.IngestPaths(str(tmp_path / "out"))
    stream = lambda: read_table_stream(spark, str(src), schemas.CLICK_MESSAGES, max_files_per_trigger=1)
    ingest.ingest(stream(), paths)
    assert ingest.compact_rollup(spark, paths) == 1
    _split_files(spark, f"{d}/click_messages.parquet", str(src), 4, 2, 4)
    with pytest.raises(Exception, match="stopped after the raw rows"):
        ingest.ingest(stream(), paths, stop_after_raw_batch=3)
    ingest.ingest(stream(), paths)
    kept = _kept_decoded(spark, d)
    assert spark_rows(ingest.stored_clicks(spark, paths)) == spark_rows(kept)
    want = spark_rows(rollup.arrival_rollup(kept))
    assert spark_rows(ingest.stored_rollup(spark, paths)) == want
    rejects = decode_messages(spark.read.parquet(f"{d}/click_messages.parquet")).where(F.col("reject_reason").isNotNull())
    assert spark_rows(ingest.stored_rejects(spark, paths).select("seq", "reject_reason")) == \
        spark_rows(rejects.select("seq", "reject_reason"))
    batches = read_batches(spark, paths.commits, ingest.COMMIT_SCHEMA).select("batch_id").distinct().count()
    assert batches == 4


@pytest.mark.parametrize("order", ["arrival", "event_time"])
def test_rollup_stream_equals_batch(spark, tables_dirs, tmp_path, order):
    d = tables_dirs["odd"]
    src = tmp_path / "topic"
    src.mkdir()
    _split_files(spark, f"{d}/click_messages.parquet", str(src), 3, 0, 1)
    root = str(tmp_path / "rollup")
    stream = lambda: read_table_stream(spark, str(src), schemas.CLICK_MESSAGES, max_files_per_trigger=1)
    rollup_streams.run_rollup(stream(), root, order)
    _split_files(spark, f"{d}/click_messages.parquet", str(src), 3, 1, 3)
    rollup_streams.run_rollup(stream(), root, order)
    kept = _kept_decoded(spark, d)
    batch = rollup.arrival_rollup(kept) if order == "arrival" else rollup.event_time_rollup(kept)
    got = spark_rows(rollup_streams.current_rollup(spark, root))
    assert got == spark_rows(batch), diff(got, spark_rows(batch))
    if order == "arrival":
        got_summary = spark_rows(rollup_streams.current_summary(spark, root))
        assert got_summary == spark_rows(summary.click_summary(batch))


def _requests_stream(spark, src):
    return read_table_stream(spark, str(src), schemas.REDIRECT_REQUESTS, max_files_per_trigger=1)


def test_live_feed_and_counters_across_batches(spark, tables_dirs, tmp_path):
    d = tables_dirs["sf0.01"]
    src = tmp_path / "requests"
    src.mkdir()
    _split_files(spark, f"{d}/redirect_requests.parquet", str(src), 3)
    urls = spark.read.schema(schemas.URLS).parquet(f"{d}/urls.parquet")
    feed.keep_feed(_requests_stream(spark, src), urls, str(tmp_path))
    got = spark_rows(feed.stored_feed(spark, str(tmp_path)))

    upd = pd.read_parquet(f"{d}/urls.parquet")
    req = pd.read_parquet(f"{d}/redirect_requests.parquet")
    created = {c: (None if pd.isna(t) else t.timestamp()) for c, t in zip(upd.short_code, upd.created_at)}
    known = req[req.short_code.isin(set(upd.short_code))]
    labels = ref.label_sources(zip(known.seq, known.short_code, known.timestamp), created, order="seq")
    url_of = dict(zip(upd.short_code, upd.original_url))
    want = rows_of([(int(s), "click", c, url_of[c], labels[s][1], labels[s][0])
                    for s, c in zip(known.seq, known.short_code)])
    assert got == want, diff(got, want)

    per_code = {}
    for s, c in zip(known.seq, known.short_code):
        a, b = per_code.get(c, (0, 0))
        per_code[c] = (a + (labels[s][0] == "cache"), b + (labels[s][0] == "database"))
    assert spark_rows(feed.stored_counters(spark, str(tmp_path))) == rows_of([(c, a, b) for c, (a, b) in per_code.items()])


def test_stopped_feed_carries_on(spark, tmp_path, monkeypatch):
    urls = spark.createDataFrame([(1, "u", "hot", 0, None), (2, "v", "b", 0, None)], schemas.URLS)
    times = [5.0, None, 4000.0, 3604.9, 3605.0, float("nan"), 7999.0]
    src = tmp_path / "requests"
    src.mkdir()
    for k, time in enumerate(times):
        pd.DataFrame({"seq": [k, k + 100], "short_code": ["hot", "none"], "timestamp": pd.array([time] * 2, "Float64")}).to_parquet(f"{src}/{k}.parquet")
    publish = RunTables.publish

    def fails(self, run, add=None, replace=None):
        if run == "batch 3":
            add["feed"] = add["feed"].withColumn("clicks", F.raise_error(F.lit("stopped")).cast("long"))
        return publish(self, run, add, replace)

    monkeypatch.setattr(RunTables, "publish", fails)
    with pytest.raises(Exception, match="stopped"):
        feed.keep_feed(_requests_stream(spark, src), urls, str(tmp_path))
    monkeypatch.undo()
    feed.keep_feed(_requests_stream(spark, src), urls, str(tmp_path))
    got = feed.stored_feed(spark, str(tmp_path)).orderBy("seq").select("source", "clicks").collect()
    assert [tuple(r) for r in got] == [("database", 1), ("database", 2), ("database", 3), ("cache", 1), ("cache", 2),
                                       ("database", 4), ("database", 5)]
    assert spark_rows(feed.stored_counters(spark, str(tmp_path))) == [("hot", 2, 5)]


def test_resolve_and_unresolved_streams(spark, tables_dirs, tmp_path):
    from linkpulse.plans import jobs
    d = tables_dirs["odd"]
    resolved = jobs.stream_resolve_clicks(spark, d)
    unresolved = jobs.stream_unresolved_requests(spark, d)
    assert spark_rows(resolved) == spark_rows(jobs.resolve_clicks(spark, d))
    assert spark_rows(unresolved) == spark_rows(jobs.unresolved_requests(spark, d))
    assert resolved.count() + unresolved.count() == spark.read.parquet(f"{d}/redirect_requests.parquet").count()
