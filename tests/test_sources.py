"""Named views, single-code lookup and the preview."""

from __future__ import annotations

from linkpulse.operators import reports, resolve
from linkpulse.plans import jobs
from linkpulse.sources.messages import arrival_number
from linkpulse.sources.tables import read_table, register_views, stream_source_path

from .compare import spark_rows


def test_views_serve_sql(spark, tables_dirs):
    register_views(spark, tables_dirs["sf0.01"])
    n = spark.sql("SELECT count(*) FROM click_events").collect()[0][0]
    assert n == jobs.total_clicks(spark, tables_dirs["sf0.01"]).collect()[0][0]


def test_find_link_is_exact(spark, tables_dirs):
    urls = read_table(spark, tables_dirs["sf0.01"], "urls")
    code = urls.orderBy("id").first()["short_code"]
    assert [r["short_code"] for r in resolve.find_link(urls, code).collect()] == [code]
    assert resolve.find_link(urls, code.swapcase()).count() == 0 or code.swapcase() == code


def test_preview_prints_top_links(spark, tables_dirs, capsys):
    events = read_table(spark, tables_dirs["sf0.01"], "click_events")
    reports.preview(reports.top_links(events))
    out = capsys.readouterr().out
    assert out.count("\n") >= 20 and "..." not in out.split("\n")[3]
    assert len(spark_rows(reports.top_links(events))) == 20


def test_arrival_numbers_are_unique_and_rise_within_a_partition(spark):
    topic = spark.createDataFrame([(p, o) for p in (0, 1, 2) for o in (0, 1, 2, 10**9)], "partition int, offset long")
    rows = [tuple(r) for r in topic.select("partition", "offset", arrival_number(topic["partition"], topic["offset"])).collect()]
    assert len({n for _, _, n in rows}) == len(rows)
    for p in (0, 1, 2):
        numbers = [n for q, _, n in sorted(rows) if q == p]
        assert numbers == sorted(numbers)


def test_stream_over_a_file_named_by_uri(spark, tables_dirs):
    assert stream_source_path(spark, f"file:{tables_dirs['odd']}/urls.parquet").endswith("[t]")
