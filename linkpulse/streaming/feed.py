"""The live click feed: each click with its serving path and that path's running count.

A code's requests are taken in arrival order, each judged against the expiry
that it meets.  A batch is sorted by code and arrival and read as a stream that
keeps one code's expiry and two counters, so a code's share of a batch needn't
fit in memory.  Feed rows and code states of a batch are published together, so
a stopped feed carries on without a lost or doubled click.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators.expiry import CACHE, CACHE_SECONDS, DATABASE
from linkpulse.operators.resolve import with_registry_times
from linkpulse.operators.state import code_part
from linkpulse.sources.runs import RunTables
from linkpulse.streaming.common import run_available

PARTS = 8  # of the code states; raise it before the first batch so that a part holds a few million codes at most
FEED = "seq long, event string, short_code string, original_url string, clicks long, source string"
CODES = "short_code string, expiry double, cache_clicks long, database_clicks long"
_STATE = ["expiry", "cache_clicks", "database_clicks"]
_LABELLED = "seq long, short_code string, original_url string, source string, clicks long, expiry double, cache_clicks long, database_clicks long"


def _label(batches: Iterator[pd.DataFrame], ttl: float) -> Iterator[pd.DataFrame]:
    """Label requests sorted by code and arrival; each row brings the state in which its code enters."""
    code = None
    for rows in batches:
        labels = []
        for row_code, time, *entering in zip(*(rows[c].tolist() for c in ["short_code", "timestamp", *_STATE])):
            if row_code != code:
                code, (expiry, cached, stored) = row_code, entering
            if time < expiry:
                cached += 1
                labels.append((CACHE, cached, expiry, cached, stored))
            else:
                stored += 1
                expiry = expiry if math.isnan(time) else time + ttl
                labels.append((DATABASE, stored, expiry, cached, stored))
        if labels:
            yield pd.concat([rows[["seq", "short_code", "original_url"]],
                             pd.DataFrame(labels, columns=["source", "clicks", *_STATE], index=rows.index)], axis=1)


def add_batch(requests: DataFrame, batch: int, urls: DataFrame, root: str, ttl: float = CACHE_SECONDS) -> None:
    """Add the clicks of one batch of requests to the feed below ``root``, once."""
    tables = RunTables(requests.sparkSession, root)
    part = code_part(F.col("short_code"), PARTS)
    known = tables.read("codes", CODES, [r[0] for r in requests.select(part).distinct().collect()])
    opening = F.coalesce("expiry", F.col("created_epoch") + ttl, F.lit(-math.inf))
    clicks = (with_registry_times(requests.select("seq", "short_code", F.coalesce("timestamp", F.lit(math.nan)).alias("timestamp")), urls)
              .join(known, "short_code", "left")
              .select("seq", "short_code", "original_url", "timestamp", opening.alias("expiry"),
                      *(F.coalesce(c, F.lit(0)).alias(c) for c in _STATE[1:])))
    labelled = (clicks.repartition("short_code").sortWithinPartitions("short_code", "seq")
                .mapInPandas(lambda rows: _label(rows, ttl), _LABELLED).persist())
    try:
        last = F.max_by(F.struct(*_STATE), F.col("cache_clicks") + F.col("database_clicks"))
        new = labelled.groupBy("short_code").agg(last.alias("state")).select("short_code", "state.*")
        codes = known.join(new, "short_code", "left_anti").unionByName(new)
        feed = labelled.select("seq", F.lit("click").alias("event"), "short_code", "original_url", "clicks", "source")
        tables.publish(f"batch {batch}", add={"feed": feed}, replace={"codes": codes.withColumn("part", part)})
    finally:
        labelled.unpersist()


def keep_feed(requests_stream: DataFrame, urls: DataFrame, root: str, ttl: float = CACHE_SECONDS) -> None:
    """Add all available requests; carries on after a stop."""
    run_available(requests_stream.writeStream
                  .foreachBatch(lambda requests, batch: add_batch(requests, batch, urls, f"{root}/tables", ttl))
                  .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())


def stored_feed(spark: SparkSession, root: str) -> DataFrame:
    return RunTables(spark, f"{root}/tables").read("feed", FEED)


def stored_counters(spark: SparkSession, root: str) -> DataFrame:
    """Clicks of each clicked link by serving path."""
    return RunTables(spark, f"{root}/tables").read("codes", CODES).drop("expiry")
