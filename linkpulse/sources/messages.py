"""The click topic as a stream: Kafka, or a folder of Parquet message files.

Both give the click-topic columns (seq, partition, offset, value,
broker_time).  From Kafka, ``seq`` is built from offset and partition: it is
unique in the topic and rises within a partition, so a topic keyed by code
keeps each code's clicks in order.  The stream starts from the earliest retained offset, so a
new checkpoint replays the topic and an existing one resumes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse import schemas
from linkpulse.sources.tables import read_table_stream


PARTITION_BITS = 16  # room for 65,536 partitions and 2**47 offsets


def arrival_number(partition: Column, offset: Column) -> Column:
    """A number for each message, unique in its topic and rising within a partition."""
    return F.shiftleft(offset.cast("long"), PARTITION_BITS) + partition


def read_click_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The Kafka click topic from the earliest offset (needs the spark-sql-kafka package)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        arrival_number(F.col("partition"), F.col("offset")).alias("seq"), F.col("partition").cast("int").alias("partition"),
        "offset", "value", F.col("timestamp").alias("broker_time"))


def read_message_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or file) of click-topic Parquet files as a stream, oldest first."""
    return read_table_stream(spark, path, schemas.CLICK_MESSAGES, max_files_per_trigger)
