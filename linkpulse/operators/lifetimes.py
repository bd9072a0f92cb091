"""What other cache lifetimes would mean for the database.

All lifetimes are tried in one pass: the scan carries one expiry for each of them
through a code's clicks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.operators.clicklog import hot_keys
from linkpulse.operators.day_cuts import runs_of, with_entering_expiry
from linkpulse.operators.expiry import DEFAULT_HOT_ROWS, label_segment
from linkpulse.operators.resolve import with_registry_times
from linkpulse.session import checkpoint_dir

LIFETIMES = (300, 900, 3_600, 14_400, 86_400)  # seconds


def _served(batches: Iterator[pd.DataFrame], ttls: list[float]) -> Iterator[pd.DataFrame]:
    """Clicks per lifetime and path, those of the database also by hour, from clicks sorted by code, day and time."""
    key, expiries = None, []
    for pdf in batches:
        times = pdf["timestamp"].to_numpy(dtype="float64", na_value=np.nan)
        cache = np.zeros(len(ttls), dtype=np.int64)
        hours: list[list[np.ndarray]] = [[] for _ in ttls]
        for own, a, b in runs_of(pdf["short_code"], pdf["day"]):
            if own != key:
                key, expiries = own, list(pdf["entering"].iloc[a])
            for k, ttl in enumerate(ttls):
                database, _, expiries[k], _, _ = label_segment(times[a:b], expiries[k], ttl, 0, 0)
                cache[k] += b - a - np.count_nonzero(database)
                hours[k].append(np.floor(times[a:b][database] / 3600))
        for k, found in enumerate(hours):
            hour, n = np.unique(np.concatenate([np.zeros(0), *found]), return_counts=True)
            yield pd.DataFrame({"lifetime": k, "hour": [*hour, np.nan], "cache": [*np.zeros(len(n), np.int64), cache[k]], "database": [*n, 0]})


def cache_lifetime_plan(requests: DataFrame, urls: DataFrame, lifetimes: tuple[int, ...] = LIFETIMES,
                        hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Clicks from cache and database under each lifetime, and the most database clicks in one hour.

    The expiry rule is that of ``expiry.label_sources``.  Clicks without a time
    count, but in no hour.
    """
    ttls = [float(t) for t in lifetimes]
    checkpoint_dir(requests.sparkSession)
    hot = hot_keys(requests, "short_code", hot_rows).checkpoint()
    clicks = with_registry_times(requests.join(hot, "short_code", "left"), urls).select(
        "short_code", "timestamp", "created_epoch", "_hot")
    opening = F.array(*[F.coalesce(F.col("created_epoch") + ttl, F.lit(-math.inf)) for ttl in ttls])
    columns = ["short_code", "day", "timestamp", "entering"]
    whole = clicks.where("_hot IS NULL").withColumns({"day": F.lit(0).cast("long"), "entering": opening}).select(columns)
    if not hot.isEmpty():
        whole = whole.union(with_entering_expiry(clicks.where("_hot"), ttls).select(columns))
    ordered = whole.repartition("short_code", "day").sortWithinPartitions("short_code", "day", "timestamp")
    served = ordered.mapInPandas(lambda it: _served(it, ttls), "lifetime int, hour double, cache long, database long")
    per_hour = served.groupBy("lifetime", "hour").agg(F.sum("cache").alias("cache"), F.sum("database").alias("database"))
    totals = per_hour.groupBy("lifetime").agg(
        F.sum("cache").alias("cache_clicks"), F.sum("database").alias("database_clicks"),
        F.coalesce(F.max(F.when(~F.isnan("hour"), F.col("database"))), F.lit(0)).alias("peak_database_clicks"))
    rows = requests.sparkSession.createDataFrame([(k, int(t)) for k, t in enumerate(lifetimes)], "lifetime int, ttl_seconds long")
    nothing = dict.fromkeys(["cache_clicks", "database_clicks", "peak_database_clicks"], 0)
    return rows.join(totals, "lifetime", "left").fillna(nothing).drop("lifetime")
