"""Tables that several runs carry on: repeated, failed and growing runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkpulse import schemas
from linkpulse.operators import rollup, state
from linkpulse.plans import registry_runs, topic_log
from linkpulse.sources.messages import arrival_number
from linkpulse.sources.runs import RunTables

from .compare import diff, spark_rows


@pytest.fixture
def tables(spark, tmp_path):
    return RunTables(spark, str(tmp_path / "tables"))


def test_runs_add_rows_and_replace_parts(spark, tables):
    def rows(values, columns="part string, n int"):
        return spark.createDataFrame(values, columns)

    assert tables.read("t", "n int").count() == 0
    assert tables.publish("one", add={"log": rows([(1,)], "n int")}, replace={"t": rows([("a", 1), ("a", 2), ("b", 3)])})
    assert not tables.publish("one", add={"log": rows([(9,)], "n int")})
    assert tables.publish("two", add={"log": rows([(2,)], "n int")}, replace={"t": rows([("a", 4)])})
    assert spark_rows(tables.read("log", "n int")) == [(1,), (2,)]
    assert spark_rows(tables.read("t", "n int")) == [(3,), (4,)]
    assert spark_rows(tables.read("t", "n int", ["b", "c"])) == [(3,)]


def test_a_failed_run_leaves_nothing_and_can_be_repeated(spark, tables):
    good = spark.createDataFrame([(1,)], "n int")
    bad = good.select(F.raise_error(F.lit("stopped")).cast("int").alias("n"))
    tables.publish("before", add={"a": good, "b": good})
    with pytest.raises(Exception, match="stopped"):
        tables.publish("next", add={"a": good, "b": bad})
    assert not tables.has_run("next") and tables.read("a", "n int").count() == 1
    assert tables.publish("next", add={"a": good, "b": good})
    assert tables.read("a", "n int").count() == tables.read("b", "n int").count() == 2


def _topic(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/click_messages.parquet")


def test_runs_over_a_growing_topic_equal_one_run(spark, tables_dirs, tables, tmp_path):
    topic = _topic(spark, tables_dirs["odd"])
    top = topic.agg(F.max("offset")).first()[0]
    for share in (0.2, 0.7):
        assert topic_log.carry_on(tables, topic.where(F.col("offset") < share * top))
    earlier = spark_rows(topic_log.stored_clicks(tables))
    assert topic_log.carry_on(tables, topic)
    assert not topic_log.carry_on(tables, topic)
    once = RunTables(spark, str(tmp_path / "once"))
    topic_log.carry_on(once, topic)
    for stored in (topic_log.stored_clicks, topic_log.stored_rejects, state.stored_rollup):
        got, want = spark_rows(stored(tables)), spark_rows(stored(once))
        assert got == want, diff(got, want)
    clicks = topic_log.stored_clicks(tables)
    assert set(earlier) <= set(spark_rows(clicks))
    assert clicks.count() + topic_log.stored_rejects(tables).count() == topic.count()
    assert clicks.select("arrival").distinct().count() == clicks.count()
    want = rollup.arrival_rollup(clicks.withColumn("seq", arrival_number(F.col("partition"), F.col("offset"))))
    assert spark_rows(state.stored_rollup(tables)) == spark_rows(want)


def test_few_clicks_replace_few_parts(spark, tables):
    clicks = spark.range(2000).selectExpr("id AS seq", "concat('code', id) AS short_code", "'u' AS original_url", "double(id) AS timestamp")
    tables.publish("all", replace={state.ROLLUP: state.updated_parts(tables, clicks)})
    changed = state.updated_parts(tables, clicks.limit(3))
    assert changed.select("part").distinct().count() <= 3
    tables.publish("few", replace={state.ROLLUP: changed})
    totals = state.stored_rollup(tables).groupBy("total_clicks").count()
    assert spark_rows(totals) == [(1, 1997), (2, 3)]


def test_months_register_once(spark, tables_dirs, tables, monkeypatch):
    requests = spark.read.schema(schemas.LINK_REQUESTS).parquet(f"{tables_dirs['odd']}/link_requests.parquet")
    urls = spark.read.schema(schemas.URLS).parquet(f"{tables_dirs['odd']}/urls.parquet")
    registry_runs.import_links(tables, urls)
    publish = RunTables.publish

    def fails_in_march(self, run, add=None, replace=None):
        if run.endswith("-03-01"):
            add["rejects"] = add["rejects"].withColumn("seq", F.raise_error(F.lit("stopped in March")).cast("long"))
        return publish(self, run, add, replace)

    monkeypatch.setattr(RunTables, "publish", fails_in_march)
    with pytest.raises(Exception, match="stopped in March"):
        registry_runs.register_by_month(tables, requests)
    monkeypatch.undo()
    halfway = registry_runs.registry(tables).collect()
    figures = registry_runs.register_by_month(tables, requests).orderBy("month").collect()
    links = registry_runs.registry(tables)
    assert registry_runs.register_by_month(tables, requests).orderBy("month").collect() == figures
    assert set(halfway) <= set(links.collect())
    assert sum(r["accepted"] + r["rejected"] for r in figures) == requests.count()
    before = urls.count()
    for r in figures:
        before += r["accepted"]
        assert r["registry_links"] == before
    assert links.count() == before == links.select("short_code").distinct().count() == links.select("id").distinct().count()
    assert tables.read("rejects", registry_runs.REJECTS).count() == sum(r["rejected"] for r in figures)
