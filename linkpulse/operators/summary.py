"""The click summary and its declared data checks.

The summary keeps rollup rows with a positive total, shows click times as
timestamps and adds the active hours.  Its checks are: code not null, code
unique (one failure per repeated non-NULL code), and total not null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.timefmt import epoch_to_timestamp, hours_active

SUMMARY_COLUMNS = ["short_code", "original_url", "total_clicks", "first_click",
                   "last_click", "hours_active"]


def summarize(rollup: DataFrame) -> DataFrame:
    """Timestamps and active hours for every rollup row (no filter)."""
    return rollup.select(
        "short_code", "original_url", "total_clicks",
        epoch_to_timestamp(F.col("first_click")).alias("first_click"),
        epoch_to_timestamp(F.col("last_click")).alias("last_click"),
        hours_active(F.col("first_click"), F.col("last_click")).alias("hours_active"),
    )


def click_summary(rollup: DataFrame) -> DataFrame:
    """Active links only (total_clicks > 0), with timestamps and active hours."""
    return summarize(rollup.where(F.col("total_clicks") > 0))


def duplicate_codes(summary: DataFrame) -> DataFrame:
    """Each non-NULL code found in more than one summary row, with its row count."""
    return (summary.where(F.col("short_code").isNotNull())
            .groupBy("short_code").agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def summary_checks(summary: DataFrame) -> DataFrame:
    """Failures per declared check, from one aggregation by code.

    Rows: short_code_not_null, short_code_unique, total_clicks_not_null.
    """
    per_code = summary.groupBy("short_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("total_clicks").isNull()).alias("null_totals"))
    totals = per_code.agg(
        F.coalesce(F.sum(F.when(F.col("short_code").isNull(), F.col("rows"))), F.lit(0)).alias("null_code"),
        F.count_if(F.col("short_code").isNotNull() & (F.col("rows") > 1)).alias("dup_code"),
        F.coalesce(F.sum("null_totals"), F.lit(0)).alias("null_total"))
    return totals.select(F.explode(F.array(
        F.struct(F.lit("short_code_not_null").alias("check_name"), F.col("null_code").cast("long").alias("failures")),
        F.struct(F.lit("short_code_unique").alias("check_name"), F.col("dup_code").cast("long").alias("failures")),
        F.struct(F.lit("total_clicks_not_null").alias("check_name"), F.col("null_total").cast("long").alias("failures")),
    )).alias("c")).select("c.check_name", "c.failures")


# Reference SQL (DuckDB).  Times are rounded to the microsecond from the split
# whole and fractional seconds; hours go through the shortest decimal text.

CLICK_SUMMARY_SQL = """
SELECT short_code, original_url, total_clicks,
       make_timestamp(CAST(floor(first_click) AS BIGINT) * 1000000 + CAST(round((first_click - floor(first_click)) * 1e6) AS BIGINT)) AS first_click,
       make_timestamp(CAST(floor(last_click) AS BIGINT) * 1000000 + CAST(round((last_click - floor(last_click)) * 1e6) AS BIGINT)) AS last_click,
       CAST(CAST((last_click - first_click) / 3600.0 AS VARCHAR) AS DECIMAL(10,2)) AS hours_active
FROM url_analytics
WHERE total_clicks > 0
"""

BATCH_REFRESH_SQL = """
WITH r AS (
  SELECT short_code, original_url, count(*) AS total_clicks,
         min(timestamp) AS first_click, max(timestamp) AS last_click
  FROM click_events GROUP BY short_code, original_url)
SELECT short_code, original_url, total_clicks,
       make_timestamp(CAST(floor(first_click) AS BIGINT) * 1000000 + CAST(round((first_click - floor(first_click)) * 1e6) AS BIGINT)) AS first_click,
       make_timestamp(CAST(floor(last_click) AS BIGINT) * 1000000 + CAST(round((last_click - floor(last_click)) * 1e6) AS BIGINT)) AS last_click,
       CAST(CAST((last_click - first_click) / 3600.0 AS VARCHAR) AS DECIMAL(10,2)) AS hours_active
FROM r
"""

SUMMARY_CHECKS_SQL = """
WITH s AS (SELECT short_code, original_url, count(*) AS total_clicks
           FROM click_events GROUP BY short_code, original_url)
SELECT 'short_code_not_null' AS check_name, count(*) FILTER (WHERE short_code IS NULL) AS failures FROM s
UNION ALL
SELECT 'short_code_unique', count(*) FROM (
  SELECT short_code FROM s WHERE short_code IS NOT NULL GROUP BY short_code HAVING count(*) > 1)
UNION ALL
SELECT 'total_clicks_not_null', count(*) FILTER (WHERE total_clicks IS NULL) FROM s
"""

DUPLICATE_CODES_SQL = """
SELECT short_code, count(*) AS n_records
FROM (SELECT DISTINCT short_code, original_url FROM click_events) s
WHERE short_code IS NOT NULL
GROUP BY short_code HAVING count(*) > 1
"""
