"""Publishing click events as JSON messages to the click topic or a message folder.

Messages are unkeyed (NULL key), as the service sends them.  A folder sink
writes Parquet files of (seq, key, value) through Spark's commit protocol,
and a Kafka sink uses Spark's Kafka writer; either way a failed write fails
the job for retry instead of dropping events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.events import encode_value
from linkpulse.operators.resolve import resolve_clicks


def click_messages(clicks: DataFrame) -> DataFrame:
    """(seq, key, value) messages for click rows."""
    return clicks.select(
        "seq", F.lit(None).cast("binary").alias("key"),
        encode_value(F.col("short_code"), F.col("original_url"), F.col("timestamp")).alias("value"))


def publish_click_events(requests: DataFrame, urls: DataFrame) -> DataFrame:
    """One message per resolved request."""
    return click_messages(resolve_clicks(requests, urls))


def write_message_folder(messages: DataFrame, path: str) -> None:
    messages.write.mode("append").parquet(path)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send messages with Spark's Kafka sink (needs the spark-sql-kafka package)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
