"""Randomized laws: message round trips, and when the two rollups must agree."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from linkpulse.functions.events import decode_messages, encode_events
from linkpulse.operators import rollup

from .compare import spark_rows

SCHEMA = "seq long, short_code string, original_url string, timestamp double"

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
rows = st.lists(st.tuples(texts, st.one_of(st.none(), texts),
                          st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False))),
                max_size=25)


@settings(max_examples=20, deadline=None)
@given(data=rows)
def test_decode_undoes_encode(spark, data):
    events = spark.createDataFrame([(i, *r) for i, r in enumerate(data)], SCHEMA)
    back = decode_messages(encode_events(events))
    assert back.where(F.col("reject_reason").isNotNull()).count() == 0
    assert spark_rows(back.drop("reject_reason")) == spark_rows(events)


@settings(max_examples=15, deadline=None)
@given(gaps=st.lists(st.tuples(st.sampled_from(["a", "B", "c"]), st.floats(min_value=0, max_value=1e5)),
                     min_size=1, max_size=30))
def test_rollups_agree_on_ordered_clean_logs(spark, gaps):
    t = 1.7e9
    data = []
    for i, (code, gap) in enumerate(gaps):
        t += gap
        data.append((i, code, f"https://x.test/{code}", t))
    events = spark.createDataFrame(data, SCHEMA)
    batch = rollup.click_rollup(events).select(*rollup.ROLLUP_COLUMNS)
    assert spark_rows(rollup.arrival_rollup(events)) == spark_rows(batch)
    assert spark_rows(rollup.event_time_rollup(events)) == spark_rows(batch)
