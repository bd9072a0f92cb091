"""URL rules, code allocation, ids and bulk registration."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from linkpulse.functions.urls import with_normalized_url
from linkpulse.operators import registry
from linkpulse.plans import jobs
from linkpulse.plans.registration import register_into

from .compare import diff, rows_of, spark_rows
from .url_steps import parse_http_url

# Made-up URLs covering each validation and normalization rule.
CASES = [
    ("https://example.com/a?x=1#top", "https://example.com/a?x=1#top"),
    ("HTTP://Example.COM", "http://example.com/"),
    ("https://example.com:443/a/../B", "https://example.com/B"),
    ("https://example.com/a b", "https://example.com/a%20b"),
    ("https://bücher.example/", "https://xn--bcher-kva.example/"),
    ("  https://example.com/x\n", "https://example.com/x"),
    ("http://example.com:8080", "http://example.com:8080/"),
    ("https://example.com?q='x'", "https://example.com/?q=%27x%27"),
    ("http:///x", "http://x/"),
    ("http://[0:0:0:0:0:0:0:1]:8080/a", "http://[::1]:8080/a"),
    ("https://[2001:DB8:0:0:1:0:0:1]/", "https://[2001:db8::1:0:0:1]/"),
    ("http://[::ffff:192.168.0.1]/", "http://[::ffff:c0a8:1]/"),
    ("http://[1::2::3]/", None),
    ("http://0x7F.1/", "http://127.0.0.1/"),
    ("http://user:pa ss@example.com/", "http://user:pa%20ss@example.com/"),
    ("http://EXAMPLE.com:0080/%7Efoo", "http://example.com/%7Efoo"),
    ("https://example.com/a/./b/../../c", "https://example.com/c"),
    ("http://example.com/ä?ö#ü", "http://example.com/%C3%A4?%C3%B6#%C3%BC"),
    ("http://exa%41mple.com/", "http://exaample.com/"),
    ("HTTP://例子.测试/", "http://xn--fsqu00a.xn--0zwm56d/"),
    ("http://example.com/a%2e%2E/b", "http://example.com/a%2e%2E/b"),
    ("http://example.com\\a\\b", "http://example.com/a/b"),
    ("http://example.com/?a=1&b=<x>", "http://example.com/?a=1&b=%3Cx%3E"),
    ('http://example.com/#a"b', "http://example.com/#a%22b"),
    ("http://example.com:/x", "http://example.com/x"),
    ("http://:@example.com/", "http://example.com/"),
    ("https://example.com./", "https://example.com./"),
    ("http://0300.0250.0.1/", "http://192.168.0.1/"),
    ("http://example.com/`{}", "http://example.com/%60%7B%7D"),
    ("https://ex ample.com/", None),
    ("http://1.2.3.256/", None),
    ("ftp://example.com/", None),
    ("example.com", None),
    ("http://", None),
    ("https://", None),
    ("http://example.com:99999/", None),
    ("javascript://example.com/", None),
    ("not a url", None),
    ("   ", None),
    ("", None),
    (None, None),
    ("https://example.com/" + "a" * 2064, None),
    ("https://example.com/" + "a/" * 100_000, None),
    ("https://" + "a." * 100_000 + "com/", None),
    ("https://example.com/" + "a/" * 1_000, "https://example.com/" + "a/" * 1_000),
    ("http://example.com/x\u0085", "http://example.com/x%C2%85"),
    ("http://1_0.0.0.1/", None),
    ("http://+1.0.0.1/", None),
    ("http://xn--a/", None),
    ("http://XN--bcher-kva.example/", "http://xn--bcher-kva.example/"),
]


def test_random_urls(spark):
    """URLs put together at random, some of them invalid, with the reasons for rejection."""
    rng = random.Random(5)
    pieces = ["http", "HTTPS", ":", "://", "/", "\\", "@", "user", ":", "a.b", "ex.example", "%2e", "..", ".", "/../", "/./", "?", "#", "é", "😀", " ",
              "[::1]", "80", "443", ":80", ":443", ":70000", "'", '"', "^", "|", "{", "`", "<", "\t", "\n", "\x7f", "%41", "1.2", "0x1", "xn--", "_", "~", ";", "="]
    urls = {rng.choice(["http://", "https://", "", "http:"]) + "".join(rng.choices(pieces, k=rng.randint(0, 9))) for _ in range(20_000)}
    df = spark.createDataFrame([(u,) for u in sorted(urls)], "original_url string")
    for url, normalized, reason in with_normalized_url(df).select("original_url", "url_normalized", "url_reject_reason").collect():
        assert (normalized, reason) == parse_http_url(url), url


def test_url_cases(spark):
    df = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(CASES)], "seq long, original_url string")
    got = {r["seq"]: (r["accepted"], r["original_url"]) for r in registry.validate_urls(df).collect()}
    for i, (raw, want) in enumerate(CASES):
        assert got[i] == (want is not None, want), raw
    assert len("https://example.com/" + "a" * 2063) == 2083


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_fast_path_agrees_with_full_parser(spark, tables_dirs, which):
    got = spark_rows(jobs.validate_urls(spark, tables_dirs[which]).select("seq", "original_url"))
    pdf = pd.read_parquet(f"{tables_dirs[which]}/link_requests.parquet")
    want = rows_of([(s, parse_http_url(u)[0] if u is not None else None)
                    for s, u in zip(pdf.seq, pdf.original_url)])
    assert got == want, diff(got, want)


def _swap_ascii_case_of_head(url: str) -> str:
    head, sep, rest = url.strip().partition("://")
    host_end = min([i for i in (rest.find("/"), rest.find("?"), rest.find("#")) if i >= 0] or [len(rest)])
    swap = lambda x: "".join(c.swapcase() if c.isascii() else c for c in x)
    return swap(head) + sep + swap(rest[:host_end]) + rest[host_end:]


def test_normalize_laws(spark, tables_dirs):
    norm = [r for r in jobs.normalize_urls(spark, tables_dirs["sf0.01"]).collect() if r["normalized"]]
    probe = spark.createDataFrame([(i, r["normalized"], _swap_ascii_case_of_head(r["original_url"]))
                                   for i, r in enumerate(norm)], "i long, normalized string, recased string")
    again = registry.normalize_urls(probe.select(F.col("normalized").alias("original_url")))
    assert again.where(~F.col("original_url").eqNullSafe(F.col("normalized"))).count() == 0
    recased = registry.normalize_urls(probe.select(F.col("recased").alias("original_url")))
    want = {r["recased"]: r["normalized"] for r in probe.collect()}
    got = {r["original_url"]: r["normalized"] for r in recased.collect()}
    assert got == want


def test_codes_unique_under_forced_collisions(spark, tables_dirs):
    urls = spark.read.parquet(f"{tables_dirs['sf0.01']}/urls.parquet")
    # Made-up: 250 requests for two-character codes, with 300 two-character codes already taken.
    taken = spark.createDataFrame([(i, "u", code, 0, None) for i, code in enumerate(
        sorted({a + b for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmno"}))],
        "id long, original_url string, short_code string, clicks long, created_at timestamp")
    reqs = spark.range(250).select(F.col("id").alias("seq"))
    codes = registry.allocate_codes(reqs, taken, seed="s", length=2)
    rows = codes.collect()
    assert len(rows) == 250 and len({r["short_code"] for r in rows}) == 250
    assert all(len(r["short_code"]) == 2 for r in rows)
    assert not {r["short_code"] for r in rows} & {r["short_code"] for r in taken.collect()}
    again = registry.allocate_codes(reqs.repartition(3), taken, seed="s", length=2)
    assert spark_rows(again) == spark_rows(codes)
    assert urls.count() > 0


def test_allocation_fails_when_codes_run_out(spark):
    reqs = spark.range(70).select(F.col("id").alias("seq"))
    empty = spark.createDataFrame([], "id long, original_url string, short_code string, clicks long, created_at timestamp")
    with pytest.raises(registry.UnallocatedCodesError):
        registry.allocate_codes(reqs, empty, seed="s", length=1)


def test_ids_rise_with_seq(spark, tables_dirs):
    ids = jobs.assign_link_ids(spark, tables_dirs["sf0.01"]).orderBy("seq").collect()
    top = spark.read.parquet(f"{tables_dirs['sf0.01']}/urls.parquet").agg(F.max("id")).collect()[0][0]
    assert ids[0]["id"] > top
    assert all(a["id"] < b["id"] for a, b in zip(ids, ids[1:]))


def test_register_links(spark, tables_dirs, tmp_path):
    d = tables_dirs["odd"]
    new = jobs.register_links(spark, d)
    urls = pd.read_parquet(f"{d}/urls.parquet")
    reqs = pd.read_parquet(f"{d}/link_requests.parquet")
    accepted = {int(s): parse_http_url(u)[0] for s, u in zip(reqs.seq, reqs.original_url) if u is not None and parse_http_url(u)[0]}
    rows = new.collect()
    assert {r["seq"]: r["original_url"] for r in rows} == accepted
    codes = [r["short_code"] for r in rows]
    assert len(set(codes)) == len(codes) and not set(codes) & set(urls.short_code)
    assert all(len(c) == 6 and c.isalnum() and c.isascii() for c in codes)
    assert min(r["id"] for r in rows) > urls.id.max()
    assert all(r["clicks"] == 0 for r in rows)
    by_seq = dict(zip(reqs.seq, reqs.requested_at))
    assert all(pd.Timestamp(r["created_at"]).tz_localize("UTC") == by_seq[r["seq"]] for r in rows)


def test_register_twice_appends_new_links(spark, tables_dirs, tmp_path):
    d = tables_dirs["sf0.01"]
    reqs = spark.read.parquet(f"{d}/link_requests.parquet").limit(0).unionByName(
        spark.createDataFrame([(1, "https://example.com/a", pd.Timestamp("2025-01-01").to_pydatetime())] * 1 +
                              [(2, "https://example.com/a", pd.Timestamp("2025-01-02").to_pydatetime())],
                              "seq long, original_url string, requested_at timestamp"))
    root = str(tmp_path)
    first = register_into(spark, reqs, None, f"{root}/urls", f"{root}/rej", f"{root}/b1")
    second = register_into(spark, reqs, None, f"{root}/urls", f"{root}/rej", f"{root}/b2")
    stored = spark.read.parquet(f"{root}/urls")
    assert stored.count() == 4 and stored.select("short_code").distinct().count() == 4
    assert min(r["id"] for r in second.new_links.collect()) > max(r["id"] for r in first.new_links.collect())
