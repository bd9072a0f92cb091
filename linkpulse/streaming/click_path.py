"""The whole click path as two streams with a topic folder between them.

The first stream resolves requests and appends click messages to the topic.  The
second reads the topic through the commit log that the first one keeps there, so
it never sees half a batch.  It publishes clicks, rejected messages, rollup and
summary of a batch together, under the batch's number: a batch that runs again
after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse import schemas
from linkpulse.functions.events import with_decoded
from linkpulse.operators import state
from linkpulse.operators.rollup import ROLLUP_COLUMNS
from linkpulse.operators.summary import SUMMARY_COLUMNS, click_summary
from linkpulse.sources.runs import RunTables
from linkpulse.streaming.common import run_available
from linkpulse.streaming.requests import append_to_folder, click_message_stream

MESSAGES = "seq long, key binary, value binary"
REJECTS = "seq long, value binary, reject_reason string"


def publish_clicks(requests_stream: DataFrame, urls: DataFrame, root: str) -> None:
    """Publish a click message for each available request that resolves; carries on after a stop."""
    append_to_folder(click_message_stream(requests_stream, urls), f"{root}/click_topic", f"{root}/_publishing")


def store_batch(messages: DataFrame, batch: int, root: str) -> None:
    """Publish what one batch of messages adds to the tables below ``root``."""
    tables = RunTables(messages.sparkSession, root)
    run = f"batch {batch}"
    if tables.has_run(run):
        return
    decoded = with_decoded(messages.select("seq", "value")).persist()
    clicks = decoded.where("reject_reason IS NULL").select(*schemas.CLICK_EVENTS.fieldNames())
    rollup = state.updated_parts(tables, clicks).persist()
    try:
        summary = click_summary(rollup.select(*ROLLUP_COLUMNS)).withColumn("part", state.code_part(F.col("short_code")))
        tables.publish(run, add={"clicks": clicks, "rejects": decoded.where("reject_reason IS NOT NULL").select("seq", "value", "reject_reason")},
                       replace={state.ROLLUP: rollup, "summary": summary})
    finally:
        rollup.unpersist()
        decoded.unpersist()


def consume_clicks(spark: SparkSession, root: str, max_files: int, store=store_batch) -> None:
    """Store all messages that the topic has so far; carries on after a stop."""
    topic = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", str(max_files)).parquet(f"{root}/click_topic")
    run_available(topic.writeStream.foreachBatch(lambda messages, batch: store(messages, batch, f"{root}/tables"))
                  .option("checkpointLocation", f"{root}/_consuming").trigger(availableNow=True).start())


def stored_summary(spark: SparkSession, root: str) -> DataFrame:
    return RunTables(spark, f"{root}/tables").read("summary", schemas.URL_CLICK_SUMMARY).select(*SUMMARY_COLUMNS)
