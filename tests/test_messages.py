"""Decoding and encoding click messages."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from linkpulse.functions.events import decode_messages, encode_events
from linkpulse.plans import jobs

from . import brute_force as ref
from .compare import diff, rows_of, spark_rows

# Made-up payloads covering every decoding rule.
PAYLOADS = [
    ('{"short_code":"a","original_url":"/a","timestamp":1704067207.179575}', ("a", "/a", 1704067207.179575, None)),
    ('{"short_code":"a","timestamp":1,"extra":true}', ("a", "", 1.0, None)),
    ('{"short_code":"a","original_url":null,"timestamp":1}', ("a", None, 1.0, None)),
    ('{"short_code":"a","original_url":"/a"}', ("a", "/a", None, None)),
    ('{"short_code":"a","timestamp":"12.5"}', ("a", "", 12.5, None)),
    ('{"short_code":"a","timestamp":"1.5e3"}', ("a", "", 1500.0, None)),
    ('{"short_code":"a","timestamp":"-INFINITY"}', ("a", "", -math.inf, None)),
    ('{"short_code":"a","timestamp":"abc"}', (None, None, None, "bad_timestamp")),
    ('{"short_code":"a","timestamp":""}', (None, None, None, "bad_timestamp")),
    ('{"timestamp":1}', (None, None, None, "missing_code")),
    ('{"short_code":null,"timestamp":1}', (None, None, None, "missing_code")),
    ("{'short_code':'a'}", (None, None, None, "malformed")),
    ("{bad", (None, None, None, "malformed")),
    ('{"short_code":"a","timestamp":NaN}', (None, None, None, "malformed")),
    ("[1]", (None, None, None, "malformed")),
    ("null", (None, None, None, "malformed")),
    ("42", (None, None, None, "malformed")),
    ("", (None, None, None, "malformed")),
    ('{"short_code":"a"} trailing', (None, None, None, "malformed")),
    ('{"short_code":"a"}{"short_code":"b"}', (None, None, None, "malformed")),
    ('{"short_code":"a"},{"short_code":"b"}', (None, None, None, "malformed")),
    ('{"short_code":"a"} }', (None, None, None, "malformed")),
    ('{"short_code":"a"}],[{}', (None, None, None, "malformed")),
    ('{"short_code":"a"}},{"v":{}', (None, None, None, "malformed")),
    ('{"short_code":"a","x":1,"x":2,"timestamp":1}', ("a", "", 1.0, None)),
    ('{"short_code":"a","short_code":"b","timestamp":1}', ("b", "", 1.0, None)),
    ('{"short_code":"a","timestamp":5e13}', ("a", "", 5e13, None)),
]


def test_fixture_payloads(spark):
    rows = [(i, bytearray(p.encode())) for i, (p, _) in enumerate(PAYLOADS)]
    rows.append((len(rows), bytearray(b'{"short_code":"\xff"}')))
    df = spark.createDataFrame(rows, "seq long, value binary")
    got = {r["seq"]: (r["short_code"], r["original_url"], r["timestamp"], r["reject_reason"])
           for r in decode_messages(df).collect()}
    for i, (_, want) in enumerate(PAYLOADS):
        assert rows_of([got[i]]) == rows_of([want]), PAYLOADS[i][0]
    assert got[len(PAYLOADS)][3] == "malformed"


def test_filters_do_not_repeat_the_parse(spark, tables_dirs):
    decoded = decode_messages(spark.read.parquet(f"{tables_dirs['sf0.01']}/click_messages.parquet"))

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson")

    assert 0 < parses(decoded) == parses(decoded.where("reject_reason IS NULL AND timestamp > 0"))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_decode_matches_python_rules(spark, tables_dirs, which):
    got = spark_rows(jobs.decode_events(spark, tables_dirs[which]))
    pdf = pd.read_parquet(f"{tables_dirs[which]}/click_messages.parquet", columns=["seq", "value"])
    want = rows_of([(s, *ref.decode(v)) for s, v in zip(pdf["seq"], pdf["value"])])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_rejected_events_are_the_rejects(spark, tables_dirs, which):
    rejected = jobs.rejected_events(spark, tables_dirs[which])
    decoded = jobs.decode_events(spark, tables_dirs[which]).where(F.col("reject_reason").isNotNull())
    assert spark_rows(rejected.select("seq", "reject_reason")) == spark_rows(decoded.select("seq", "reject_reason"))
    raw = spark.read.parquet(f"{tables_dirs[which]}/click_messages.parquet")
    joined = rejected.join(raw.select("seq", F.col("value").alias("raw")), "seq")
    assert joined.where(F.col("value") != F.col("raw")).count() == 0


def test_encode_round_trip(spark, tables_dirs):
    events = spark.read.parquet(f"{tables_dirs['odd']}/click_events.parquet")
    # Made-up rows: quotes, backslashes and non-ASCII text, NULLs, NaN and infinity.
    extra = spark.createDataFrame(
        [(10**9, "q\"\\é日", "https://x.test/ü?a=\"b\"", float("nan")),
         (10**9 + 1, None, None, None), (10**9 + 2, "z", "", float("inf"))],
        "seq long, short_code string, original_url string, timestamp double")
    events = events.unionByName(extra)
    encoded = encode_events(events)
    back = decode_messages(encoded).select("seq", "short_code", "original_url", "timestamp")
    # A row without a code decodes as a missing_code reject; every other row comes back whole.
    coded = events.where(F.col("short_code").isNotNull())
    assert spark_rows(back.where(F.col("short_code").isNotNull())) == spark_rows(coded)
    keys = encoded.select(F.expr("json_object_keys(cast(value as string))").alias("k")).distinct().collect()
    assert {tuple(sorted(r["k"])) for r in keys} == {("original_url", "short_code", "timestamp")}


def test_publish_decodes_to_resolved_clicks(spark, tables_dirs):
    published = jobs.publish_click_events(spark, tables_dirs["odd"])
    assert published.where(F.col("key").isNotNull()).count() == 0
    back = decode_messages(published.select("seq", "value")).select("seq", "short_code", "original_url", "timestamp")
    resolved = jobs.resolve_clicks(spark, tables_dirs["odd"])
    assert spark_rows(back) == spark_rows(resolved)
