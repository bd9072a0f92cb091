"""Streams of redirect requests: resolution and the not-found split.

Requests are joined to the registry as a static table (a stream-static
join), so each micro-batch resolves against the registry as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.events import encode_value
from linkpulse.operators.resolve import resolve_clicks, unresolved_requests
from linkpulse.streaming.common import run_available


def resolved_stream(requests_stream: DataFrame, urls: DataFrame) -> DataFrame:
    return resolve_clicks(requests_stream, urls)


def unresolved_stream(requests_stream: DataFrame, urls: DataFrame) -> DataFrame:
    return unresolved_requests(requests_stream, urls)


def click_message_stream(requests_stream: DataFrame, urls: DataFrame) -> DataFrame:
    """(seq, key, value) JSON click messages for the resolved requests of a stream."""
    clicks = resolve_clicks(requests_stream, urls)
    return clicks.select("seq", F.lit(None).cast("binary").alias("key"),
                         encode_value(F.col("short_code"), F.col("original_url"),
                                      F.col("timestamp")).alias("value"))


def append_to_folder(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream to a Parquet folder (exactly once through the file sink's log)."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_available(query)
