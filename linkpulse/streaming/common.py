"""Helpers shared by the streaming jobs: running to completion, and batch-partitioned tables.

Sinks written from ``foreachBatch`` put each micro-batch in its own
``batch_id=N`` partition and overwrite only that partition, so a batch that
is run again after a failure replaces its own output instead of adding a
second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ``batch_id`` partition of the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batch partitions of a table written by ``write_batch_partition``."""
    full = schema
    if "batch_id" not in schema.fieldNames():
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", path).parquet(f"{path}/batch_id=*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def latest_per_key(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The newest row per key from a log of changed rows (highest batch_id wins)."""
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id")).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])

