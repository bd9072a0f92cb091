"""Serving path of each click under the cache's fixed one-hour expiry.

Registering a link caches it until ``created_at + 3600``.  A click before
the current expiry is served from the cache and does not extend it; any
other click goes to the database and caches the link again until its own
time + 3600.  Each period starts at the previous database click, so the
rule is a scan in time order per code, not a session or tumbling window.

The batch form hash-partitions the resolved clicks by code, sorts each
partition by (code, time, seq) and scans it with ``mapInPandas``.  The scan
keeps only the current code's expiry and two counters, carried across
Arrow batches, so memory stays constant however many clicks a code has.
Database clicks are at least an hour apart, so within a batch the scan
jumps between them by binary search and labels the clicks in between as
cache clicks with vectorized prefix sums; a hot code's one task costs a
few array operations per batch rather than a Python step per click.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.operators.clicklog import hot_keys
from linkpulse.operators.day_cuts import with_entering_expiry
from linkpulse.operators.resolve import with_registry_times
from linkpulse.session import checkpoint_dir

CACHE_SECONDS = 3600.0
# Codes with more resolved requests than this (2^20) are cut by day.
DEFAULT_HOT_ROWS = 1 << 20
CACHE = "cache"
DATABASE = "database"

LABELLED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("short_code", T.StringType()),
    T.StructField("original_url", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("clicks", T.LongType()),
])


# Segments shorter than this are labelled click by click; longer ones jump between database clicks.
_SHORT_SEGMENT = 16


def label_segment(times: np.ndarray, expiry: float, ttl: float,
                   cache_clicks: int, db_clicks: int):
    """Label one code's clicks (sorted by time, then seq) given the expiry they meet.

    Database clicks are at least ``ttl`` apart, so the scan jumps from one to
    the next with a binary search: the next database click is the first
    click at or after the current expiry.  Everything between is a cache
    click.  Running counts are prefix sums of the two labels.
    """
    n = len(times)
    is_db = np.zeros(n, dtype=bool)
    if n < _SHORT_SEGMENT:
        for i in range(n):
            t = times[i]
            if not (t < expiry):
                is_db[i] = True
                if t == t:
                    expiry = t + ttl
    else:
        i = int(np.searchsorted(times, expiry, side="left"))
        while i < n:
            is_db[i] = True
            t = times[i]
            if t != t:
                # NaN sorts last: every remaining click is a database click.
                is_db[i:] = True
                break
            expiry = t + ttl
            i = int(np.searchsorted(times, expiry, side="left"))
    db_run = np.cumsum(is_db) + db_clicks
    cache_run = np.cumsum(~is_db) + cache_clicks
    counts = np.where(is_db, db_run, cache_run)
    next_cache = int(cache_run[-1]) if n else cache_clicks
    next_db = int(db_run[-1]) if n else db_clicks
    return is_db, counts, expiry, next_cache, next_db


def _scan(batches, ttl: float):
    """Scan batches sorted by (code, segment, time, seq), carrying a segment's state across batch edges.

    Each segment starts from its ``_entry`` expiry with both counters at 0.
    """
    current = None
    expiry = -math.inf
    cache_clicks = db_clicks = 0
    for pdf in batches:
        if pdf.empty:
            continue
        codes = pdf["short_code"].to_numpy()
        segs = pdf["_seg"].to_numpy()
        times = pdf["timestamp"].to_numpy(dtype="float64", na_value=np.nan)
        entries = pdf["_entry"].to_numpy(dtype="float64", na_value=np.nan)
        change = np.r_[True, (codes[1:] != codes[:-1]) | (segs[1:] != segs[:-1])]
        starts = np.flatnonzero(change)
        ends = np.r_[starts[1:], len(codes)]
        is_db = np.zeros(len(codes), dtype=bool)
        counts = np.zeros(len(codes), dtype=np.int64)
        for a, b in zip(starts, ends):
            key = (codes[a], segs[a])
            if key != current:
                current = key
                e = entries[a]
                expiry = -math.inf if e != e else e
                cache_clicks = db_clicks = 0
            seg_db, seg_counts, expiry, cache_clicks, db_clicks = label_segment(
                times[a:b], expiry, ttl, cache_clicks, db_clicks)
            is_db[a:b] = seg_db
            counts[a:b] = seg_counts
        yield pd.DataFrame({
            "seq": pdf["seq"], "short_code": pdf["short_code"],
            "original_url": pdf["original_url"], "timestamp": pdf["timestamp"],
            "source": np.where(is_db, DATABASE, CACHE), "clicks": counts, "_seg": pdf["_seg"],
        })


SCANNED = T.StructType(LABELLED.fields + [T.StructField("_seg", T.LongType())])


def _scan_segments(clicks: DataFrame, ttl: float, num_partitions: int | None) -> DataFrame:
    parts = [num_partitions] if num_partitions else []
    ordered = (clicks.repartition(*parts, "short_code", "_seg")
               .sortWithinPartitions("short_code", "_seg", "timestamp", "seq"))
    return ordered.mapInPandas(lambda it: _scan(it, ttl), SCANNED)


def _with_segment_offsets(scanned: DataFrame) -> DataFrame:
    """Turn per-segment running counts into per-code running counts."""
    totals = scanned.groupBy("short_code", "_seg").agg(
        F.count_if(F.col("source") == CACHE).alias("_seg_cache"),
        F.count_if(F.col("source") == DATABASE).alias("_seg_db"))
    earlier = Window.partitionBy("short_code").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "short_code", "_seg",
        F.coalesce(F.sum("_seg_cache").over(earlier), F.lit(0)).alias("_off_cache"),
        F.coalesce(F.sum("_seg_db").over(earlier), F.lit(0)).alias("_off_db"))
    joined = scanned.join(offsets, ["short_code", "_seg"], "inner")
    clicks = F.col("clicks") + F.when(F.col("source") == CACHE, F.col("_off_cache")).otherwise(F.col("_off_db"))
    return joined.withColumn("clicks", clicks.cast("long")).select(*LABELLED.fieldNames())


def label_sources(requests: DataFrame, urls: DataFrame, num_partitions: int | None = None,
                  ttl: float = CACHE_SECONDS, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Resolved requests with ``source`` and that path's running click count ``clicks``.

    Codes with more than ``hot_rows`` requests (found by a partial-aggregated
    count of the requests) are cut by day, and their days are scanned in
    parallel; every other code is scanned whole by one task.  The hot set
    is checkpointed once and, when empty, the segmented branch is left out.
    """
    requested = requests.select("seq", "short_code", "timestamp")
    opening = F.coalesce(F.col("created_epoch") + F.lit(ttl), F.lit(-math.inf))
    checkpoint_dir(requests.sparkSession)
    hot = hot_keys(requested, "short_code", hot_rows).checkpoint()
    if hot.isEmpty():
        whole = with_registry_times(requested, urls).withColumns(
            {"_seg": F.lit(0).cast("long"), "_entry": opening})
        return _scan_segments(whole, ttl, num_partitions).select(*LABELLED.fieldNames())
    flagged = with_registry_times(requested.join(hot, "short_code", "left"), urls)
    cold = (flagged.where(F.col("_hot").isNull()).drop("_hot")
            .withColumns({"_seg": F.lit(0).cast("long"), "_entry": opening}))
    cold_out = _scan_segments(cold, ttl, num_partitions).select(*LABELLED.fieldNames())
    hot_clicks = with_entering_expiry(flagged.where(F.col("_hot")).drop("_hot"), [ttl]).select(
        "*", F.col("day").alias("_seg"), F.col("entering")[0].alias("_entry"))
    hot_out = _with_segment_offsets(_scan_segments(hot_clicks, ttl, num_partitions))
    return cold_out.unionByName(hot_out)


def click_source(requests: DataFrame, urls: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    return label_sources(requests, urls, hot_rows=hot_rows).select("seq", "short_code", "source")


def click_feed(requests: DataFrame, urls: DataFrame) -> DataFrame:
    """Feed messages: one per resolved request with its path and running count."""
    return label_sources(requests, urls).select(
        "seq", F.lit("click").alias("event"), "short_code", "original_url", "clicks", "source")


def click_counters(requests: DataFrame, urls: DataFrame) -> DataFrame:
    """Cache-path and database-path clicks per link, and their sum; 0 for links never requested."""
    per_code = (label_sources(requests, urls).groupBy("short_code")
                .agg(F.count_if(F.col("source") == CACHE).alias("cache_clicks"),
                     F.count_if(F.col("source") == DATABASE).alias("database_clicks")))
    joined = urls.select("short_code").join(per_code, "short_code", "left")
    cache = F.coalesce(F.col("cache_clicks"), F.lit(0)).cast("long")
    db = F.coalesce(F.col("database_clicks"), F.lit(0)).cast("long")
    return joined.select("short_code", cache.alias("cache_clicks"), db.alias("database_clicks"),
                         (cache + db).alias("total_clicks"))
