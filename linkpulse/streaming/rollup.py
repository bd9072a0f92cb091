"""Continuous per-code click rollup over the click topic.

Decoded, accepted messages are aggregated per code in Spark's state store:
count, URL and time of the smallest-seq message and time of the largest-seq
one (arrival order), or, in event-time mode, the smallest and largest
non-NaN time.  No watermark is set, because late clicks always count and
state rows are never evicted.  Changed rows are emitted in update mode;
``foreachBatch`` writes them, and their summary form, into the batch's own
partition of a change log, whose newest row per code is the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse import schemas
from linkpulse.functions.events import with_decoded
from linkpulse.operators.rollup import ROLLUP_COLUMNS
from linkpulse.operators.summary import SUMMARY_COLUMNS, click_summary
from linkpulse.streaming.common import latest_per_key, read_batches, run_available, write_batch_partition

ARRIVAL = "arrival"
EVENT_TIME = "event_time"


def decoded_clicks(messages_stream: DataFrame) -> DataFrame:
    decoded = with_decoded(messages_stream.select("seq", "value"))
    return (decoded.where(F.col("reject_reason").isNull())
            .select("seq", "short_code", "original_url", "timestamp"))


def rollup_stream(messages_stream: DataFrame, order: str = ARRIVAL) -> DataFrame:
    clicks = decoded_clicks(messages_stream)
    if order == ARRIVAL:
        first = F.min_by("timestamp", "seq")
        last = F.max_by("timestamp", "seq")
    elif order == EVENT_TIME:
        t = F.when(~F.isnan("timestamp"), F.col("timestamp"))
        first, last = F.min(t), F.max(t)
    else:
        raise ValueError(f"order must be {ARRIVAL!r} or {EVENT_TIME!r}")
    return (clicks.groupBy("short_code")
            .agg(F.count(F.lit(1)).alias("total_clicks"),
                 F.min_by("original_url", "seq").alias("original_url"),
                 first.alias("first_click"), last.alias("last_click"))
            .select(*ROLLUP_COLUMNS))


class RollupChanges:
    def __init__(self, root: str):
        self.rollup = f"{root}/url_analytics_changes"
        self.summary = f"{root}/url_click_summary_changes"

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            write_batch_partition(changed, self.rollup, batch_id)
            write_batch_partition(click_summary(changed), self.summary, batch_id)
        finally:
            changed.unpersist()


def run_rollup(messages_stream: DataFrame, root: str, order: str = ARRIVAL) -> None:
    """Run the rollup over all available messages, resuming from ``root``'s checkpoint."""
    query = (rollup_stream(messages_stream, order).writeStream.outputMode("update")
             .foreachBatch(RollupChanges(root))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)


def current_rollup(spark: SparkSession, root: str) -> DataFrame:
    changes = read_batches(spark, RollupChanges(root).rollup, schemas.URL_ANALYTICS)
    return latest_per_key(changes, "short_code", ROLLUP_COLUMNS[1:]).select(*ROLLUP_COLUMNS)


def current_summary(spark: SparkSession, root: str) -> DataFrame:
    changes = read_batches(spark, RollupChanges(root).summary, schemas.URL_CLICK_SUMMARY)
    return latest_per_key(changes, "short_code", SUMMARY_COLUMNS[1:]).select(*SUMMARY_COLUMNS)
