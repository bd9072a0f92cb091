"""Per-link click rollups of the click log.

Two rollups exist side by side, because the batch job and the stream
consumer disagree:

* ``click_rollup`` groups by code and URL and takes the smallest and largest
  click time;
* ``arrival_rollup`` groups by code and follows arrival order (``seq``): URL
  and time of the first arrival, time of the last arrival, so a late click
  can make a link's span negative.

``event_time_rollup`` groups by code with event-time bounds, and
``rollup_upsert`` folds a batch of new clicks into stored per-code state as
the consumer's insert-or-update does.  All of them are hash or sort
aggregates with map-side partial aggregation, so a hot code is combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.session import checkpoint_dir

ROLLUP_COLUMNS = ["short_code", "original_url", "total_clicks", "first_click", "last_click"]


def total_clicks(events: DataFrame) -> DataFrame:
    """One row: the number of stored click rows."""
    return events.agg(F.count(F.lit(1)).alias("total"))


def click_rollup(events: DataFrame) -> DataFrame:
    """Per (short_code, original_url): click rows, earliest and latest time."""
    return (events.groupBy("short_code", "original_url")
            .agg(F.count(F.lit(1)).alias("total_clicks"),
                 F.min("timestamp").alias("first_click"),
                 F.max("timestamp").alias("last_click")))


def _by_code(events: DataFrame) -> DataFrame:
    """Per code: clicks, first-arrival URL, times of first and last arrival, earliest and latest time.

    Groups by code and URL first, so the aggregation over the log holds only
    numbers beside its keys and stays a hash aggregate; URLs are compared in
    the small second step.
    """
    t = F.when(~F.isnan("timestamp"), F.col("timestamp"))
    per_url = (events.where(F.col("short_code").isNotNull())
               .groupBy("short_code", "original_url")
               .agg(F.count(F.lit(1)).alias("n"), F.min(t).alias("low"), F.max(t).alias("high"),
                    F.min("seq").alias("first_seq"), F.min_by("timestamp", "seq").alias("first_time"),
                    F.max("seq").alias("last_seq"), F.max_by("timestamp", "seq").alias("last_time")))
    return (per_url.groupBy("short_code")
            .agg(F.sum("n").alias("total_clicks"), F.min_by("original_url", "first_seq").alias("original_url"),
                 F.min_by("first_time", "first_seq").alias("first_arrival"),
                 F.max_by("last_time", "last_seq").alias("last_arrival"),
                 F.min("low").alias("earliest"), F.max("high").alias("latest")))


def arrival_rollup(events: DataFrame) -> DataFrame:
    """Per code, in arrival order: clicks, first URL and time, last time."""
    return _by_code(events).select("short_code", "original_url", "total_clicks",
                                   F.col("first_arrival").alias("first_click"), F.col("last_arrival").alias("last_click"))


def event_time_rollup(events: DataFrame) -> DataFrame:
    """Per code: clicks, earliest and latest time (NaN ignored), first-arrival URL."""
    return _by_code(events).select("short_code", "original_url", "total_clicks",
                                   F.col("earliest").alias("first_click"), F.col("latest").alias("last_click"))


def rollup_upsert(state: DataFrame, new_events: DataFrame) -> DataFrame:
    """Fold new click events into stored per-code rollup rows.

    A stored code gains the number of its new clicks (a NULL total stays
    NULL) and takes the time of its last-arriving new click, even a NULL
    one; its URL and first click stay.  A new code enters as
    ``arrival_rollup`` gives it.  Rows with a NULL code are left alone.
    Folding the new events in any split by ``seq`` gives the same state.

    The stored state is usually far larger than a batch of new clicks, so
    it is never shuffled for the merge: touched rows come from an inner
    join with the batch's per-code delta, untouched rows from an anti-join
    against the delta's codes, and new codes from the delta minus the
    touched codes.  The delta is worked out once and stored.  Adaptive execution broadcasts the delta when its
    measured size allows and shuffles otherwise.
    """
    checkpoint_dir(state.sparkSession)
    delta = (arrival_rollup(new_events)
             .select(F.col("short_code"),
                     F.col("original_url").alias("_d_url"),
                     F.col("total_clicks").alias("_d_total"),
                     F.col("first_click").alias("_d_first"),
                     F.col("last_click").alias("_d_last"))
             .checkpoint())
    touched = state.join(delta, "short_code", "inner")
    updated = touched.select(
        "short_code", "original_url",
        (F.col("total_clicks") + F.col("_d_total")).alias("total_clicks"),
        "first_click", F.col("_d_last").alias("last_click"))
    untouched = state.join(delta.select("short_code"), "short_code", "left_anti").select(*ROLLUP_COLUMNS)
    added = (delta.join(touched.select("short_code").distinct(), "short_code", "left_anti")
             .select("short_code", F.col("_d_url").alias("original_url"),
                     F.col("_d_total").alias("total_clicks"), F.col("_d_first").alias("first_click"),
                     F.col("_d_last").alias("last_click")))
    return untouched.unionByName(updated).unionByName(added)


# Reference SQL (DuckDB) for the rollups, over tables registered under their own names.

TOTAL_CLICKS_SQL = """
SELECT count(*) AS total FROM click_events
"""

CLICK_ROLLUP_SQL = """
SELECT short_code, original_url, count(*) AS total_clicks,
       min(timestamp) AS first_click, max(timestamp) AS last_click
FROM click_events
GROUP BY short_code, original_url
"""

ARRIVAL_ROLLUP_SQL = """
SELECT short_code,
       first(original_url ORDER BY seq) AS original_url,
       count(*) AS total_clicks,
       first(timestamp ORDER BY seq) AS first_click,
       last(timestamp ORDER BY seq) AS last_click
FROM click_events
WHERE short_code IS NOT NULL
GROUP BY short_code
"""

EVENT_TIME_ROLLUP_SQL = """
SELECT short_code,
       first(original_url ORDER BY seq) AS original_url,
       count(*) AS total_clicks,
       min(timestamp) AS first_click,
       max(timestamp) AS last_click
FROM click_events
WHERE short_code IS NOT NULL
GROUP BY short_code
"""

ROLLUP_UPSERT_SQL = """
WITH delta AS (
  SELECT short_code, first(original_url ORDER BY seq) AS original_url, count(*) AS n,
         first(timestamp ORDER BY seq) AS first_click, last(timestamp ORDER BY seq) AS last_click
  FROM click_events WHERE short_code IS NOT NULL GROUP BY short_code)
SELECT s.short_code, s.original_url, s.total_clicks + d.n AS total_clicks,
       s.first_click, d.last_click
FROM url_analytics s JOIN delta d ON s.short_code = d.short_code
UNION ALL
SELECT s.short_code, s.original_url, s.total_clicks, s.first_click, s.last_click
FROM url_analytics s WHERE s.short_code IS NULL
   OR s.short_code NOT IN (SELECT short_code FROM delta)
UNION ALL
SELECT d.short_code, d.original_url, d.n, d.first_click, d.last_click
FROM delta d WHERE d.short_code NOT IN (SELECT short_code FROM url_analytics WHERE short_code IS NOT NULL)
"""
