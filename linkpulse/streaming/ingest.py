"""Click ingestion from the click topic: raw log, rollup and quarantine in one commit.

Each micro-batch is decoded once.  Accepted messages become raw click rows;
rejected ones go to the reject table with their raw payload and reason; and
a partial rollup of the batch's accepted clicks (count, first and last
arrival with their ``seq``) is written beside the raw rows.  All three go to
the batch's own ``batch_id`` partition, and a commit marker is written last.
Readers take committed batches only, so a stop between the raw rows and the
rollup never shows half a batch, and a batch run again after a restart
replaces its own partitions.  The per-code rollup is the fold of the
committed partials, ordered by their ``seq`` bounds, so it does not depend
on how the stream was cut into batches; ``compact_rollup`` folds them into
a snapshot so that reads stay proportional to the number of codes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse import schemas
from linkpulse.functions.events import with_decoded
from linkpulse.operators.rollup import ROLLUP_COLUMNS
from linkpulse.streaming.common import read_batches, run_available, write_batch_partition

RAW_SCHEMA = schemas.CLICK_EVENTS
REJECT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reject_reason", T.StringType()),
])
PARTIAL_SCHEMA = T.StructType([
    T.StructField("short_code", T.StringType()),
    T.StructField("total_clicks", T.LongType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("original_url", T.StringType()),
    T.StructField("first_click", T.DoubleType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("last_click", T.DoubleType()),
])
COMMIT_SCHEMA = T.StructType([
    T.StructField("raw_rows", T.LongType()),
    T.StructField("rejected_rows", T.LongType()),
])


class InjectedStop(RuntimeError):
    """Stop raised on purpose between a batch's raw write and its rollup write."""


def decode_with_payload(messages: DataFrame) -> DataFrame:
    """Decoded click fields and reject_reason beside the message's position and payload."""
    return with_decoded(messages.select("seq", "partition", "offset", "value"))


def partial_rollup(kept: DataFrame) -> DataFrame:
    return (kept.groupBy("short_code").agg(
        F.count(F.lit(1)).alias("total_clicks"),
        F.min("seq").alias("first_seq"),
        F.min_by("original_url", "seq").alias("original_url"),
        F.min_by("timestamp", "seq").alias("first_click"),
        F.max("seq").alias("last_seq"),
        F.max_by("timestamp", "seq").alias("last_click")))


@dataclass
class IngestPaths:
    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/click_events"

    @property
    def partials(self) -> str:
        return f"{self.root}/rollup_partials"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejected_messages"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/rollup_snapshots"

    @property
    def commits(self) -> str:
        return f"{self.root}/_commits"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


class ClickIngest:
    """``foreachBatch`` writer of one ingestion run."""

    def __init__(self, paths: IngestPaths, stop_after_raw_batch: int | None = None):
        self.paths = paths
        self.stop_after_raw_batch = stop_after_raw_batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_with_payload(batch).persist()
        try:
            kept = decoded.where(F.col("reject_reason").isNull())
            write_batch_partition(kept.select(*RAW_SCHEMA.fieldNames()), self.paths.raw, batch_id)
            if self.stop_after_raw_batch is not None and batch_id == self.stop_after_raw_batch:
                raise InjectedStop(f"stopped after the raw rows of batch {batch_id}")
            write_batch_partition(partial_rollup(kept), self.paths.partials, batch_id)
            rejected = decoded.where(F.col("reject_reason").isNotNull())
            write_batch_partition(rejected.select(*REJECT_SCHEMA.fieldNames()), self.paths.rejects, batch_id)
            counts = decoded.agg(F.count_if(F.col("reject_reason").isNull()).alias("raw_rows"),
                                 F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"))
            write_batch_partition(counts, self.paths.commits, batch_id)
        finally:
            decoded.unpersist()


def start_ingest(messages_stream: DataFrame, paths: IngestPaths,
                 stop_after_raw_batch: int | None = None):
    """Start an ``availableNow`` ingestion of the message stream (columns as the click topic)."""
    writer = ClickIngest(paths, stop_after_raw_batch)
    return (messages_stream.writeStream.foreachBatch(writer)
            .option("checkpointLocation", paths.checkpoint)
            .trigger(availableNow=True).start())


def ingest(messages_stream: DataFrame, paths: IngestPaths, stop_after_raw_batch: int | None = None) -> None:
    run_available(start_ingest(messages_stream, paths, stop_after_raw_batch))


def committed(spark: SparkSession, paths: IngestPaths, table: str, schema) -> DataFrame:
    data = read_batches(spark, table, schema)
    marks = read_batches(spark, paths.commits, COMMIT_SCHEMA).select("batch_id").distinct()
    return data.join(marks, "batch_id", "left_semi")


def stored_clicks(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return committed(spark, paths, paths.raw, RAW_SCHEMA).select(*RAW_SCHEMA.fieldNames())


def stored_rejects(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return committed(spark, paths, paths.rejects, REJECT_SCHEMA).select(*REJECT_SCHEMA.fieldNames())


def _latest_snapshot(spark: SparkSession, paths: IngestPaths) -> tuple[int, DataFrame | None]:
    snapshots = read_batches(spark, paths.snapshots, PARTIAL_SCHEMA)
    top = snapshots.agg(F.max("batch_id")).collect()[0][0]
    if top is None:
        return -1, None
    return int(top), snapshots.where(F.col("batch_id") == top).drop("batch_id")


def _folded_partials(spark: SparkSession, paths: IngestPaths) -> tuple[int, DataFrame]:
    """Per-code partial rows covering every committed batch, and the last batch they cover."""
    upto, snapshot = _latest_snapshot(spark, paths)
    newer = committed(spark, paths, paths.partials, PARTIAL_SCHEMA).where(F.col("batch_id") > upto)
    last = newer.agg(F.max("batch_id")).collect()[0][0]
    rows = newer.drop("batch_id")
    if snapshot is not None:
        rows = snapshot.unionByName(rows)
    folded = rows.groupBy("short_code").agg(
        F.sum("total_clicks").cast("long").alias("total_clicks"),
        F.min("first_seq").alias("first_seq"),
        F.min_by("original_url", "first_seq").alias("original_url"),
        F.min_by("first_click", "first_seq").alias("first_click"),
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_click", "last_seq").alias("last_click"))
    return (upto if last is None else int(last)), folded.select(*PARTIAL_SCHEMA.fieldNames())


def compact_rollup(spark: SparkSession, paths: IngestPaths) -> int:
    """Fold the committed partial rollups into a snapshot; return the last batch it covers.

    Readers then fold only the newest snapshot and the batches after it, so
    reading the rollup costs the number of codes, not the number of batches.
    Earlier snapshots and partials stay in place.
    """
    upto, folded = _folded_partials(spark, paths)
    if upto >= 0:
        write_batch_partition(folded, paths.snapshots, upto)
    return upto


def stored_rollup(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The per-code arrival rollup over every committed batch."""
    _, folded = _folded_partials(spark, paths)
    return folded.select(*ROLLUP_COLUMNS)
