"""Reports over the registry, the key-value cache dump and the click log.

Three click counts exist for a link: the registry's stored count (the
database path), the cache's counter (the cache path) and the click log.
The listing shows the first, the stats view overlays the second when it is
positive, and ``link_click_totals`` puts them side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.hosts import url_host
from linkpulse.functions.timefmt import epoch_to_timestamp, hours_active
from linkpulse.operators.rollup import click_rollup

LINK_COLUMNS = ["id", "original_url", "short_code", "clicks", "created_at"]


def list_links(urls: DataFrame) -> DataFrame:
    """Every link with its five fields and stored click count, unordered."""
    return urls.select(*LINK_COLUMNS)


def top_links(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most-clicked (code, URL) groups, ranked 1..k.

    Ties break on code, then URL, NULL first.  The sort is a
    ``TakeOrderedAndProject``: each partition keeps its own k best rows, so
    only k rows per partition reach the final merge.
    """
    order = [F.col("total_clicks").desc(), F.col("short_code").asc_nulls_first(),
             F.col("original_url").asc_nulls_first()]
    top = click_rollup(events).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "short_code", "original_url", "total_clicks", "first_click", "last_click")


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first n rows with cells untruncated, as the batch job's console preview."""
    df.show(n, truncate=False)


def cache_state(cache: DataFrame) -> DataFrame:
    """One row per code with a cache key: counter (0 if absent), cached URL and its TTL."""
    sep = F.instr(F.col("key"), ":")
    prefix = F.when(sep > 0, F.substring_index(F.col("key"), ":", 1))
    code = F.expr("substr(key, instr(key, ':') + 1)")
    keyed = (cache.select(prefix.alias("kind"), code.alias("short_code"), "value", "ttl_seconds")
             .where(F.col("kind").isin("clicks", "url")))
    return (keyed.groupBy("short_code").agg(
        F.coalesce(F.max(F.when(F.col("kind") == "clicks", F.col("value").try_cast("long"))), F.lit(0))
         .alias("cached_clicks"),
        F.max(F.when(F.col("kind") == "url", F.col("value"))).alias("cached_url"),
        F.max(F.when(F.col("kind") == "url", F.col("ttl_seconds"))).alias("url_ttl_seconds")))


def cache_counters(cache: DataFrame) -> DataFrame:
    """(short_code, cache_clicks) from the 'clicks:<code>' keys."""
    return (cache.where(F.col("key").startswith("clicks:"))
            .select(F.expr("substr(key, 8)").alias("short_code"),
                    F.coalesce(F.col("value").try_cast("long"), F.lit(0)).alias("cache_clicks")))


def _with_cache_clicks(urls: DataFrame, cache: DataFrame) -> DataFrame:
    return (urls.join(cache_counters(cache), "short_code", "left")
            .withColumn("cache_clicks", F.coalesce(F.col("cache_clicks"), F.lit(0)).cast("long")))


def link_stats(urls: DataFrame, cache: DataFrame) -> DataFrame:
    """Every link with the stats count: a positive cache counter, else the stored count."""
    joined = _with_cache_clicks(urls, cache)
    clicks = F.when(F.col("cache_clicks") > 0, F.col("cache_clicks")).otherwise(F.col("clicks"))
    return joined.select("id", "original_url", "short_code", clicks.alias("clicks"), "created_at")


def link_click_totals(urls: DataFrame, cache: DataFrame) -> DataFrame:
    """Listed, cache, stats and total (listed + cache) click counts per link."""
    joined = _with_cache_clicks(urls, cache)
    stats = F.when(F.col("cache_clicks") > 0, F.col("cache_clicks")).otherwise(F.col("clicks"))
    return joined.select("id", "short_code", F.col("clicks").alias("listed_clicks"), "cache_clicks",
                         stats.alias("stats_clicks"),
                         (F.col("clicks") + F.col("cache_clicks")).alias("total_clicks"))


def click_count_reconciliation(urls: DataFrame, cache: DataFrame, events: DataFrame,
                               rollup: DataFrame) -> DataFrame:
    """Registry, cache, log and stored-rollup click counts per link, and whether log and rollup agree."""
    log = (events.where(F.col("short_code").isNotNull())
           .groupBy("short_code").agg(F.count(F.lit(1)).alias("log_clicks")))
    stored = (rollup.where(F.col("short_code").isNotNull())
              .groupBy("short_code").agg(F.sum("total_clicks").alias("rollup_clicks")))
    joined = (_with_cache_clicks(urls.select("short_code", "clicks"), cache)
              .join(log, "short_code", "left").join(stored, "short_code", "left"))
    log_clicks = F.coalesce(F.col("log_clicks"), F.lit(0)).cast("long")
    rollup_clicks = F.coalesce(F.col("rollup_clicks"), F.lit(0)).cast("long")
    return joined.select("short_code", F.col("clicks").alias("listed_clicks"), "cache_clicks",
                         log_clicks.alias("log_clicks"), rollup_clicks.alias("rollup_clicks"),
                         (log_clicks == rollup_clicks).alias("agree"))


def link_report(urls: DataFrame, events: DataFrame) -> DataFrame:
    """Every link with its log clicks, first and last click and active hours."""
    per_code = (events.where(F.col("short_code").isNotNull())
                .groupBy("short_code")
                .agg(F.count(F.lit(1)).alias("log_clicks"),
                     F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")))
    joined = urls.select("id", "short_code", "original_url", "created_at").join(per_code, "short_code", "left")
    return joined.select(
        "id", "short_code", "original_url", "created_at",
        F.coalesce(F.col("log_clicks"), F.lit(0)).cast("long").alias("log_clicks"),
        epoch_to_timestamp(F.col("_first")).alias("first_click"),
        epoch_to_timestamp(F.col("_last")).alias("last_click"),
        hours_active(F.col("_first"), F.col("_last")).alias("hours_active"))


def never_clicked_links(urls: DataFrame, events: DataFrame) -> DataFrame:
    """Links whose code never appears in the click log."""
    clicked = events.where(F.col("short_code").isNotNull()).select("short_code").distinct()
    return (urls.join(clicked, "short_code", "left_anti")
            .select("id", "short_code", "original_url", "created_at"))


def orphan_clicks(events: DataFrame, urls: DataFrame) -> DataFrame:
    """Codes in the click log that no link has, with their click rows."""
    per_code = (events.where(F.col("short_code").isNotNull())
                .groupBy("short_code").agg(F.count(F.lit(1)).alias("clicks")))
    return per_code.join(urls.select("short_code"), "short_code", "left_anti")


def shared_urls(urls: DataFrame) -> DataFrame:
    """URLs registered under more than one code, with the number of links and the first id."""
    return (urls.groupBy("original_url")
            .agg(F.count(F.lit(1)).alias("links"), F.min("id").alias("first_id"))
            .where(F.col("links") > 1))


def registry_constraints(urls: DataFrame) -> DataFrame:
    """Violations per declared registry constraint (not null and unique)."""
    nulls = urls.agg(
        F.count_if(F.col("id").isNull()).alias("id_not_null"),
        F.count_if(F.col("short_code").isNull()).alias("short_code_not_null"),
        F.count_if(F.col("original_url").isNull()).alias("original_url_not_null"))
    dup_ids = (urls.where(F.col("id").isNotNull()).groupBy("id").count()
               .agg(F.count_if(F.col("count") > 1).alias("failures"))
               .select(F.lit("id_unique").alias("check_name"), "failures"))
    dup_codes = (urls.where(F.col("short_code").isNotNull()).groupBy("short_code").count()
                 .agg(F.count_if(F.col("count") > 1).alias("failures"))
                 .select(F.lit("short_code_unique").alias("check_name"), "failures"))
    names = ["id_not_null", "short_code_not_null", "original_url_not_null"]
    null_rows = nulls.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failures")) for n in names
    ])).alias("c")).select("c.check_name", "c.failures")
    return (null_rows.unionByName(dup_ids).unionByName(dup_codes)
            .select("check_name", F.col("failures").cast("long").alias("failures")))


# Reference SQL (DuckDB).

LIST_LINKS_SQL = """
SELECT id, original_url, short_code, clicks, created_at FROM urls
"""

_CACHE_COUNTERS = """
  SELECT substr(key, 8) AS short_code, coalesce(TRY_CAST(value AS BIGINT), 0) AS cache_clicks
  FROM cache_entries WHERE starts_with(key, 'clicks:')"""

LINK_STATS_SQL = """
WITH c AS (""" + _CACHE_COUNTERS + """)
SELECT u.id, u.original_url, u.short_code,
       CASE WHEN coalesce(c.cache_clicks, 0) > 0 THEN c.cache_clicks ELSE u.clicks END AS clicks,
       u.created_at
FROM urls u LEFT JOIN c ON u.short_code = c.short_code
"""

LINK_CLICK_TOTALS_SQL = """
WITH c AS (""" + _CACHE_COUNTERS + """)
SELECT u.id, u.short_code, u.clicks AS listed_clicks, coalesce(c.cache_clicks, 0) AS cache_clicks,
       CASE WHEN coalesce(c.cache_clicks, 0) > 0 THEN c.cache_clicks ELSE u.clicks END AS stats_clicks,
       u.clicks + coalesce(c.cache_clicks, 0) AS total_clicks
FROM urls u LEFT JOIN c ON u.short_code = c.short_code
"""

CACHE_STATE_SQL = """
WITH k AS (
  SELECT split_part(key, ':', 1) AS kind, substr(key, strpos(key, ':') + 1) AS short_code,
         value, ttl_seconds
  FROM cache_entries WHERE strpos(key, ':') > 0)
SELECT short_code,
       coalesce(max(CASE WHEN kind = 'clicks' THEN TRY_CAST(value AS BIGINT) END), 0) AS cached_clicks,
       max(CASE WHEN kind = 'url' THEN value END) AS cached_url,
       max(CASE WHEN kind = 'url' THEN ttl_seconds END) AS url_ttl_seconds
FROM k WHERE kind IN ('clicks', 'url')
GROUP BY short_code
"""

CLICK_COUNT_RECONCILIATION_SQL = """
WITH c AS (""" + _CACHE_COUNTERS + """),
l AS (SELECT short_code, count(*) AS n FROM click_events WHERE short_code IS NOT NULL GROUP BY short_code),
r AS (SELECT short_code, sum(total_clicks) AS n FROM url_analytics WHERE short_code IS NOT NULL GROUP BY short_code)
SELECT u.short_code, u.clicks AS listed_clicks, coalesce(c.cache_clicks, 0) AS cache_clicks,
       coalesce(l.n, 0) AS log_clicks, CAST(coalesce(r.n, 0) AS BIGINT) AS rollup_clicks,
       coalesce(l.n, 0) = coalesce(r.n, 0) AS agree
FROM urls u LEFT JOIN c ON u.short_code = c.short_code
LEFT JOIN l ON u.short_code = l.short_code LEFT JOIN r ON u.short_code = r.short_code
"""

LINK_REPORT_SQL = """
WITH l AS (SELECT short_code, count(*) AS n, min(timestamp) AS f, max(timestamp) AS t
           FROM click_events WHERE short_code IS NOT NULL GROUP BY short_code)
SELECT u.id, u.short_code, u.original_url, u.created_at, coalesce(l.n, 0) AS log_clicks,
       make_timestamp(CAST(floor(l.f) AS BIGINT) * 1000000 + CAST(round((l.f - floor(l.f)) * 1e6) AS BIGINT)) AS first_click,
       make_timestamp(CAST(floor(l.t) AS BIGINT) * 1000000 + CAST(round((l.t - floor(l.t)) * 1e6) AS BIGINT)) AS last_click,
       CAST(CAST((l.t - l.f) / 3600.0 AS VARCHAR) AS DECIMAL(10,2)) AS hours_active
FROM urls u LEFT JOIN l ON u.short_code = l.short_code
"""

NEVER_CLICKED_LINKS_SQL = """
SELECT id, short_code, original_url, created_at FROM urls u
WHERE NOT EXISTS (SELECT 1 FROM click_events e WHERE e.short_code = u.short_code)
"""

ORPHAN_CLICKS_SQL = """
SELECT short_code, count(*) AS clicks FROM click_events e
WHERE short_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM urls u WHERE u.short_code = e.short_code)
GROUP BY short_code
"""

SHARED_URLS_SQL = """
SELECT original_url, count(*) AS links, min(id) AS first_id
FROM urls GROUP BY original_url HAVING count(*) > 1
"""

REGISTRY_CONSTRAINTS_SQL = """
SELECT 'id_not_null' AS check_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM urls
UNION ALL SELECT 'short_code_not_null', count(*) FILTER (WHERE short_code IS NULL) FROM urls
UNION ALL SELECT 'original_url_not_null', count(*) FILTER (WHERE original_url IS NULL) FROM urls
UNION ALL SELECT 'id_unique', count(*) FROM (SELECT id FROM urls WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'short_code_unique', count(*) FROM (
  SELECT short_code FROM urls WHERE short_code IS NOT NULL GROUP BY short_code HAVING count(*) > 1)
"""

TOP_LINKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_clicks DESC, short_code ASC NULLS FIRST,
                                  original_url ASC NULLS FIRST) AS INTEGER) AS rank,
       short_code, original_url, total_clicks, first_click, last_click
FROM (SELECT short_code, original_url, count(*) AS total_clicks,
             min(timestamp) AS first_click, max(timestamp) AS last_click
      FROM click_events GROUP BY short_code, original_url)
ORDER BY total_clicks DESC, short_code ASC NULLS FIRST, original_url ASC NULLS FIRST
LIMIT 20
"""


def site_report(urls: DataFrame, events: DataFrame) -> DataFrame:
    """Per destination host: links, links with a click, and clicks.

    The host is the part between ``://`` and the path, without user info and
    port, ASCII letters in lower case.  Links without one share a NULL host.
    Stored copies of a click (equal ``seq``) count once.
    """
    clicks = (events.where(F.col("short_code").isNotNull()).select("seq", "short_code").distinct()
              .groupBy("short_code").agg(F.count(F.lit(1)).alias("n")))
    return (urls.select("short_code", F.nullif(url_host("original_url"), F.lit("")).alias("host")).join(clicks, "short_code", "left")
            .groupBy("host").agg(F.count(F.lit(1)).alias("links"), F.count("n").alias("clicked_links"),
                                 F.coalesce(F.sum("n"), F.lit(0)).alias("clicks")))


SITE_REPORT_SQL = r"""
WITH clicks AS (SELECT short_code, count(DISTINCT seq) AS n FROM click_events GROUP BY short_code),
hosts AS (SELECT short_code, nullif(translate(regexp_replace(regexp_replace(
    regexp_extract(original_url, '://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host FROM urls)
SELECT host, count(*) AS links, count(n) AS clicked_links, CAST(coalesce(sum(n), 0) AS BIGINT) AS clicks
FROM hosts LEFT JOIN clicks USING (short_code) GROUP BY host
"""

WEEK_MICROS = 7 * 86_400 * 1_000_000


def link_retention(urls: DataFrame, events: DataFrame) -> DataFrame:
    """Per month of registration and week of age: links in the month, links clicked, and clicks.

    Weeks are whole 7-day periods since registration; a click timed before it
    falls into week 0.  Clicks without a finite time are left out, and stored
    copies of a click count once.
    """
    born = urls.where(F.col("created_at").isNotNull()).select(
        "short_code", F.trunc("created_at", "month").alias("month"), F.unix_micros("created_at").alias("born"))
    clicks = (events.where(F.col("short_code").isNotNull() & (F.abs("timestamp") < float("inf")))
              .select("seq", "short_code", "timestamp").distinct())
    age = F.floor((F.col("timestamp") * 1e6 - F.col("born")) / WEEK_MICROS)
    per_link = (clicks.join(born, "short_code").withColumn("week", F.greatest(F.lit(0), age).try_cast("int"))
                .groupBy("month", "week", "short_code").agg(F.count(F.lit(1)).alias("n")))
    per_week = per_link.groupBy("month", "week").agg(F.count(F.lit(1)).alias("active_links"), F.sum("n").alias("clicks"))
    return (per_week.join(born.groupBy("month").agg(F.count(F.lit(1)).alias("links")), "month")
            .select("month", "week", "links", "active_links", "clicks"))


LINK_RETENTION_SQL = """
WITH clicks AS (SELECT DISTINCT seq, short_code, timestamp FROM click_events WHERE abs(timestamp) < 'infinity'::DOUBLE),
born AS (SELECT short_code, CAST(date_trunc('month', created_at) AS DATE) AS month, epoch_us(created_at) AS born
         FROM urls WHERE created_at IS NOT NULL),
aged AS (SELECT month, short_code, CAST(greatest(0, floor((timestamp * 1e6 - born) / 604800000000)) AS INT) AS week
         FROM clicks JOIN born USING (short_code)),
months AS (SELECT month, count(*) AS links FROM born GROUP BY month)
SELECT month, week, any_value(links) AS links, count(DISTINCT short_code) AS active_links, count(*) AS clicks
FROM aged JOIN months USING (month) GROUP BY month, week
"""
