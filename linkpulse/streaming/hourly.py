"""Clicks of each link per hour, kept up to date over the click topic.

The table is stored in parts by day, and by ranges of codes if a day is large.  A
batch rewrites only the parts that its clicks belong to, however old they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators.state import code_part
from linkpulse.sources.runs import RunTables
from linkpulse.streaming.common import run_available
from linkpulse.streaming.rollup import decoded_clicks

HOURLY = "short_code string, hour timestamp, clicks long"
HOUR = 3600
_YEAR_1, _YEAR_10000 = -62_135_596_800, 253_402_300_800  # epoch seconds


def hourly_clicks(clicks: DataFrame) -> DataFrame:
    """``short_code, hour, clicks``.  Clicks without a time between the years 1 and 9999 are left out."""
    t = F.col("timestamp")
    return (clicks.where((t >= _YEAR_1) & (t < _YEAR_10000))
            .groupBy("short_code", F.timestamp_seconds(F.floor(t / HOUR) * HOUR).alias("hour")).agg(F.count("*").alias("clicks")))


def add_batch(messages: DataFrame, batch: int, root: str, parts_per_day: int = 1) -> None:
    """Add the clicks of one batch of messages to the table below ``root``, once."""
    tables = RunTables(messages.sparkSession, root)
    day = F.date_format("hour", "yyyy-MM-dd")
    part = F.concat_ws("_", day, code_part(F.col("short_code"), parts_per_day))
    new = hourly_clicks(decoded_clicks(messages)).persist()
    try:
        touched = [r[0] for r in new.select(part).distinct().collect()]
        both = tables.read("hourly", HOURLY, touched).unionByName(new)
        merged = both.groupBy("short_code", "hour").agg(F.sum("clicks").alias("clicks"))
        tables.publish(f"batch {batch}", replace={"hourly": merged.withColumn("part", part)})
    finally:
        new.unpersist()


def keep_hourly_clicks(messages_stream: DataFrame, root: str, parts_per_day: int = 1) -> None:
    """Add all available messages; carries on after a stop."""
    run_available(messages_stream.writeStream
                  .foreachBatch(lambda messages, batch: add_batch(messages, batch, f"{root}/tables", parts_per_day))
                  .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())


def stored_hours(spark: SparkSession, root: str) -> DataFrame:
    return RunTables(spark, f"{root}/tables").read("hourly", HOURLY)


# Reference SQL (DuckDB) over messages decoded into ``click_events`` columns.
HOURLY_CLICKS_SQL = """
SELECT short_code, make_timestamp(CAST(floor(timestamp / 3600) AS BIGINT) * 3600000000) AS hour, count(*) AS clicks
FROM decoded_clicks
WHERE timestamp >= -62135596800 AND timestamp < 253402300800
GROUP BY ALL
"""
