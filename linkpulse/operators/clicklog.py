"""Faults of the raw click log: replayed copies, late clicks, missing fields.

Consumer restarts store stretches of the log twice; such copies share their
``seq`` and are equal in every column.  Two rows with different ``seq`` are
two clicks, even when everything else matches.

Late clicks need, for each row, the largest time among earlier arrivals of
the same code.  A plain running window would put a hot code's whole history
in one task, so hot codes (more than 2^20 rows, found by a partial-aggregated
count whose result is at most rows / 2^20 codes, small enough to broadcast)
are blocked: ``seq`` is cut into fixed ranges, the maximum of each (code,
range) is aggregated first, a running maximum over those block rows gives
each block its prefix, and the running window then runs within (code, range)
partitions of bounded size.  Every other code is a single block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.timefmt import epoch_to_timestamp, hours_active
from linkpulse.operators.rollup import arrival_rollup, click_rollup
from linkpulse.session import checkpoint_dir

# seq values per block of the blocked running maximum (2^20), and the row count above which a
# code is cut into such blocks (2^20 rows).
DEFAULT_BLOCK_SEQS = 1 << 20
DEFAULT_HOT_ROWS = 1 << 20


def replayed_log_rows(events: DataFrame) -> DataFrame:
    """Each seq stored more than once, with its number of copies."""
    return (events.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def dedupe_replayed_log(events: DataFrame) -> DataFrame:
    """The log with exactly one row per seq.

    Copies of a seq are equal in every column, so removing equal rows keeps
    one per seq; it plans as a hash aggregate that drops copies map-side.
    """
    return events.select("seq", "short_code", "original_url", "timestamp").distinct()


def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keys with more than ``min_rows`` rows, flagged ``_hot``.

    At most (rows / min_rows) keys qualify, so the result has a proven size
    bound and may be broadcast.
    """
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > min_rows).select(key, F.lit(True).alias("_hot")))


def prior_max(df: DataFrame, key: str, order: str, value: str, out: str,
              block: int = DEFAULT_BLOCK_SEQS, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows (by ``order``) of the same ``key``.

    Keys with more than ``hot_rows`` rows are cut into ``order`` ranges of
    ``block`` values (see the module notes); every other key takes a plain
    running window.  The hot set is checkpointed once; when it is empty the
    blocked branch is left out.  Rows that tie on ``order`` see each
    other in an arbitrary order, which is harmless for copies of one row.
    """
    plain = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    checkpoint_dir(df.sparkSession)
    hot = hot_keys(df, key, hot_rows).checkpoint()
    if hot.isEmpty():
        return df.withColumn(out, F.max(value).over(plain))
    flagged = df.join(hot, key, "left")
    cold = flagged.where(F.col("_hot").isNull()).drop("_hot")
    cold_out = cold.withColumn(out, F.max(value).over(plain))

    with_blk = (flagged.where(F.col("_hot")).drop("_hot")
                .withColumn("_blk", F.expr(f"`{order}` div {int(block)}")))
    block_max = with_blk.groupBy(key, "_blk").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = block_max.select(key, "_blk", F.max("_bmax").over(before).alias("_before_block"))
    within = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = with_blk.withColumn("_in_block", F.max(value).over(within))
    hot_out = (scanned.join(block_prefix, [key, "_blk"], "inner")
               .withColumn(out, F.greatest(F.col("_before_block"), F.col("_in_block")))
               .drop("_blk", "_before_block", "_in_block"))
    return cold_out.unionByName(hot_out)


def _late_rows(stored: DataFrame, block: int, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Late rows of ``stored``, which has one row per seq, with ``_prior``: the largest earlier time of the same code.

    Copies of a seq are equal, so callers combine them map-side first; a seq
    stored a billion times is then one row before any window sees it.  A NaN
    time is neither late nor makes others late.
    """
    timed = stored.where(F.col("short_code").isNotNull() & F.col("timestamp").isNotNull() & ~F.isnan("timestamp"))
    scanned = prior_max(timed, "short_code", "seq", "timestamp", "_prior", block, hot_rows)
    return scanned.where(F.col("_prior") > F.col("timestamp"))


def late_clicks(events: DataFrame, block: int = DEFAULT_BLOCK_SEQS,
                hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Clicks that arrived after a later-timed click of the same code, with how far back they lie."""
    late = _late_rows(events.select("seq", "short_code", "timestamp").distinct(), block, hot_rows)
    return late.select("seq", "short_code", "timestamp",
                       (F.col("_prior") - F.col("timestamp")).alias("lag_seconds"))


def click_log_quality(events: DataFrame, urls: DataFrame, block: int = DEFAULT_BLOCK_SEQS) -> DataFrame:
    """Rows per fault check: null_code, null_url, empty_url, null_time, unknown_code, replayed, late."""
    # One partial-aggregated pass per code gives the field checks (NULL codes are their own
    # group) and, beside the registry, the unknown codes.
    per_code = events.groupBy("short_code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("original_url").isNull()).alias("_null_url"),
        F.count_if(F.col("original_url") == "").alias("_empty_url"),
        F.count_if(F.col("timestamp").isNull()).alias("_null_time"))
    known = urls.select("short_code", F.lit(True).alias("_known")).distinct()
    no_code = F.col("short_code").isNull()
    fields = per_code.join(known, "short_code", "left").agg(
        F.sum(F.when(no_code, F.col("_n"))).alias("null_code"),
        F.sum("_null_url").alias("null_url"), F.sum("_empty_url").alias("empty_url"), F.sum("_null_time").alias("null_time"),
        F.sum(F.when(~no_code & F.col("_known").isNull(), F.col("_n"))).alias("unknown_code"))
    field_rows = fields.select(F.inline(F.array(*(
        F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failures")) for n in fields.columns))))
    # Rows with equal seq are equal, so this has one row per seq.
    stored = events.groupBy("seq", "short_code", "timestamp").agg(F.count(F.lit(1)).alias("copies"))
    replayed = stored.agg(F.sum(F.col("copies") - 1).alias("failures")).select(F.lit("replayed").alias("check_name"), "failures")
    # Every stored copy of a late click counts.
    late = _late_rows(stored, block).agg(F.sum("copies").alias("failures")).select(F.lit("late").alias("check_name"), "failures")
    return (field_rows.unionByName(replayed).unionByName(late)
            .select("check_name", F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures")))


def _code_url_groups(events: DataFrame) -> DataFrame:
    """Per code, in one two-level aggregation: URL values, clicks, event-time and arrival bounds.

    The first level groups by (code, URL) and keeps each group's earliest and
    latest time and its first and last arrival with their seq; the second
    folds those per code.  NULL and '' each count as one URL value.
    """
    per_url = (events.where(F.col("short_code").isNotNull())
               .groupBy("short_code", "original_url")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.min("timestamp").alias("_min_t"), F.max("timestamp").alias("_max_t"),
                    F.min("seq").alias("_first_seq"), F.min_by("timestamp", "seq").alias("_first_t"),
                    F.max("seq").alias("_last_seq"), F.max_by("timestamp", "seq").alias("_last_t")))
    return (per_url.groupBy("short_code")
            .agg(F.count(F.lit(1)).alias("groups"), F.sum("_n").alias("clicks"),
                 F.min("_min_t").alias("batch_first"), F.max("_max_t").alias("batch_last"),
                 F.min_by("_first_t", "_first_seq").alias("arrival_first"),
                 F.max_by("_last_t", "_last_seq").alias("arrival_last")))


def url_variants_per_code(events: DataFrame) -> DataFrame:
    """Codes stored with more than one URL value, with the number of values and clicks."""
    return (_code_url_groups(events).where(F.col("groups") > 1)
            .select("short_code", F.col("groups").alias("variants"), "clicks"))


def rollup_disagreement(events: DataFrame) -> DataFrame:
    """Codes where the batch rollup and the arrival-order rollup disagree."""
    groups = _code_url_groups(events)
    differs = ((F.col("groups") > 1)
               | ~F.col("batch_first").eqNullSafe(F.col("arrival_first"))
               | ~F.col("batch_last").eqNullSafe(F.col("arrival_last")))
    return groups.where(differs).select("short_code", "groups", "batch_first", "batch_last",
                                        "arrival_first", "arrival_last")


def negative_active_hours(events: DataFrame) -> DataFrame:
    """Codes whose arrival-order last click lies before their first click."""
    arrival = arrival_rollup(events).where(F.col("last_click") < F.col("first_click"))
    return arrival.select(
        "short_code",
        epoch_to_timestamp(F.col("first_click")).alias("first_click"),
        epoch_to_timestamp(F.col("last_click")).alias("last_click"),
        hours_active(F.col("first_click"), F.col("last_click")).alias("hours_active"))


# Reference SQL (DuckDB).

REPLAYED_LOG_ROWS_SQL = """
SELECT seq, count(*) AS copies FROM click_events GROUP BY seq HAVING count(*) > 1
"""

DEDUPE_REPLAYED_LOG_SQL = """
SELECT DISTINCT seq, short_code, original_url, timestamp FROM click_events
"""

LATE_CLICKS_SQL = """
WITH d AS (SELECT DISTINCT seq, short_code, timestamp FROM click_events
           WHERE short_code IS NOT NULL AND timestamp IS NOT NULL),
p AS (SELECT seq, short_code, timestamp,
             max(timestamp) OVER (PARTITION BY short_code ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM d)
SELECT seq, short_code, timestamp, prior - timestamp AS lag_seconds FROM p WHERE prior > timestamp
"""

CLICK_LOG_QUALITY_SQL = """
WITH d AS (SELECT DISTINCT seq, short_code, timestamp FROM click_events
           WHERE short_code IS NOT NULL AND timestamp IS NOT NULL),
p AS (SELECT seq, max(timestamp) OVER (PARTITION BY short_code ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > timestamp AS late
      FROM d)
SELECT 'null_code' AS check_name, count(*) FILTER (WHERE short_code IS NULL) AS failures FROM click_events
UNION ALL SELECT 'null_url', count(*) FILTER (WHERE original_url IS NULL) FROM click_events
UNION ALL SELECT 'empty_url', count(*) FILTER (WHERE original_url = '') FROM click_events
UNION ALL SELECT 'null_time', count(*) FILTER (WHERE timestamp IS NULL) FROM click_events
UNION ALL SELECT 'unknown_code', count(*) FROM click_events e WHERE e.short_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM urls u WHERE u.short_code = e.short_code)
UNION ALL SELECT 'replayed', count(*) - count(DISTINCT seq) FROM click_events
UNION ALL SELECT 'late', count(*) FROM click_events e JOIN p ON e.seq = p.seq WHERE p.late
"""

_GROUPS = """
  SELECT short_code, count(*) AS groups, sum(n) AS clicks, min(f) AS batch_first, max(l) AS batch_last
  FROM (SELECT short_code, original_url, count(*) AS n, min(timestamp) AS f, max(timestamp) AS l
        FROM click_events WHERE short_code IS NOT NULL GROUP BY short_code, original_url)
  GROUP BY short_code"""

URL_VARIANTS_PER_CODE_SQL = """
SELECT short_code, groups AS variants, CAST(clicks AS BIGINT) AS clicks FROM (""" + _GROUPS + """)
WHERE groups > 1
"""

ROLLUP_DISAGREEMENT_SQL = """
WITH g AS (""" + _GROUPS + """),
a AS (SELECT short_code, first(timestamp ORDER BY seq) AS arrival_first,
             last(timestamp ORDER BY seq) AS arrival_last
      FROM click_events WHERE short_code IS NOT NULL GROUP BY short_code)
SELECT g.short_code, g.groups, g.batch_first, g.batch_last, a.arrival_first, a.arrival_last
FROM g JOIN a ON g.short_code = a.short_code
WHERE g.groups > 1 OR g.batch_first IS DISTINCT FROM a.arrival_first
   OR g.batch_last IS DISTINCT FROM a.arrival_last
"""

NEGATIVE_ACTIVE_HOURS_SQL = """
WITH a AS (SELECT short_code, first(timestamp ORDER BY seq) AS f, last(timestamp ORDER BY seq) AS l
           FROM click_events WHERE short_code IS NOT NULL GROUP BY short_code)
SELECT short_code, make_timestamp(CAST(floor(f) AS BIGINT) * 1000000 + CAST(round((f - floor(f)) * 1e6) AS BIGINT)) AS first_click, make_timestamp(CAST(floor(l) AS BIGINT) * 1000000 + CAST(round((l - floor(l)) * 1e6) AS BIGINT)) AS last_click,
       CAST(CAST((l - f) / 3600.0 AS VARCHAR) AS DECIMAL(10,2)) AS hours_active
FROM a WHERE l < f
"""
