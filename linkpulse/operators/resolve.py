"""Resolving redirect requests against the link registry.

A request resolves when its code equals a registry code exactly (codes are
case-sensitive and never trimmed).  Resolved requests are clicks; the rest
are answered not-found.  The registry is joined, never broadcast by force:
adaptive execution broadcasts it only when its measured size allows, and
splits the partition of a hot code when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_clicks(requests: DataFrame, urls: DataFrame) -> DataFrame:
    """Click events (seq, short_code, original_url, timestamp) of the resolved requests."""
    registry = urls.select("short_code", "original_url")
    return (requests.select("seq", "short_code", "timestamp")
            .join(registry, "short_code", "inner")
            .select("seq", "short_code", "original_url", "timestamp"))


def unresolved_requests(requests: DataFrame, urls: DataFrame) -> DataFrame:
    """Requests whose code matches no link: (seq, short_code, timestamp)."""
    return (requests.select("seq", "short_code", "timestamp")
            .join(urls.select("short_code"), "short_code", "left_anti")
            .select("seq", "short_code", "timestamp"))


def lookup_links(requests: DataFrame, urls: DataFrame) -> DataFrame:
    """Registry rows of every distinct requested code that exists.

    The requested codes are made distinct first, which collapses a hot code
    in the map-side partial aggregate before anything is joined.
    """
    codes = requests.select("short_code").distinct()
    return (codes.join(urls.select("short_code", "id", "original_url", "clicks", "created_at"),
                       "short_code", "inner")
            .select("short_code", "id", "original_url", "clicks", "created_at"))


def find_link(urls: DataFrame, short_code: str) -> DataFrame:
    """The link with exactly this code, or no row (codes are unique, so at most one)."""
    return urls.where(F.col("short_code") == F.lit(short_code)).limit(1)


def request_outcome_counts(requests: DataFrame, urls: DataFrame) -> DataFrame:
    """Requests per distinct code, and whether the code resolves."""
    counts = requests.groupBy("short_code").agg(F.count(F.lit(1)).alias("requests"))
    known = urls.select("short_code").distinct().withColumn("_known", F.lit(True))
    return (counts.join(known, "short_code", "left")
            .select("short_code", F.coalesce(F.col("_known"), F.lit(False)).alias("resolved"),
                    "requests"))


def with_registry_times(requests: DataFrame, urls: DataFrame) -> DataFrame:
    """Resolved requests (all their columns) with the registry URL and registration time in epoch seconds."""
    created = urls.select(
        "short_code", "original_url",
        (F.unix_micros(F.col("created_at")) / F.lit(1e6)).alias("created_epoch"))
    return requests.join(created, "short_code", "inner")


# Reference SQL (DuckDB).

RESOLVE_CLICKS_SQL = """
SELECT r.seq, r.short_code, u.original_url, r.timestamp
FROM redirect_requests r JOIN urls u ON r.short_code = u.short_code
"""

UNRESOLVED_REQUESTS_SQL = """
SELECT r.seq, r.short_code, r.timestamp
FROM redirect_requests r
WHERE NOT EXISTS (SELECT 1 FROM urls u WHERE u.short_code = r.short_code)
"""

LOOKUP_LINKS_SQL = """
SELECT u.short_code, u.id, u.original_url, u.clicks, u.created_at
FROM urls u WHERE u.short_code IN (SELECT short_code FROM redirect_requests)
"""

REQUEST_OUTCOME_COUNTS_SQL = """
SELECT r.short_code,
       r.short_code IN (SELECT short_code FROM urls WHERE short_code IS NOT NULL) AS resolved,
       count(*) AS requests
FROM redirect_requests r GROUP BY r.short_code
"""
