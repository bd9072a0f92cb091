"""Declared schemas of every table and stream the jobs read or write.

Times on clicks and requests are DOUBLE epoch seconds; the registry's
``created_at`` and the summary's click times are timestamps.  ``seq`` is the
arrival number, which carries the arrival order that a DataFrame lacks.
"""

from pyspark.sql import types as T

URLS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("original_url", T.StringType()),
    T.StructField("short_code", T.StringType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

LINK_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("original_url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

REDIRECT_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("short_code", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
])

CLICK_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("short_code", T.StringType()),
    T.StructField("original_url", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
])

CLICK_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("broker_time", T.TimestampType()),
])

URL_ANALYTICS = T.StructType([
    T.StructField("short_code", T.StringType()),
    T.StructField("original_url", T.StringType()),
    T.StructField("total_clicks", T.LongType()),
    T.StructField("first_click", T.DoubleType()),
    T.StructField("last_click", T.DoubleType()),
])

CACHE_ENTRIES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ttl_seconds", T.LongType()),
])

URL_CLICK_SUMMARY = T.StructType([
    T.StructField("short_code", T.StringType()),
    T.StructField("original_url", T.StringType()),
    T.StructField("total_clicks", T.LongType()),
    T.StructField("first_click", T.TimestampType()),
    T.StructField("last_click", T.TimestampType()),
    T.StructField("hours_active", T.DecimalType(10, 2)),
])

TABLES = {
    "urls": URLS,
    "link_requests": LINK_REQUESTS,
    "redirect_requests": REDIRECT_REQUESTS,
    "campaign_requests": REDIRECT_REQUESTS,
    "click_events": CLICK_EVENTS,
    "click_messages": CLICK_MESSAGES,
    "url_analytics": URL_ANALYTICS,
    "cache_entries": CACHE_ENTRIES,
}
