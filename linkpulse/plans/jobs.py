"""Ready-to-run jobs over a folder of tables.

Each job takes a session and ``tables_dir``, the folder holding the
``{name}.parquet`` tables (urls, link_requests, redirect_requests,
click_events, click_messages, url_analytics, cache_entries), and returns its
result as a DataFrame.  Jobs that store tables or stream state write them
into a fresh run folder under the session's work root (see
``linkpulse.session``) and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkpulse import schemas
from linkpulse.functions.events import decode_messages, encode_events as encode_rows
from linkpulse.operators import (clicklog, expiry, lifetimes, registry, reports, resolve, rollup, sketches,
                                 suggestions, summary)
from linkpulse.plans import link_history as past, publish, refresh, takedown
from linkpulse.plans import registry_runs as runs
from linkpulse.plans.registration import register_into
from linkpulse.session import new_run_dir
from linkpulse.sources.runs import RunTables
from linkpulse.sources.tables import read_table, read_table_stream, replace_table, table_path
from linkpulse.streaming import click_path, feed, hourly
from linkpulse.streaming import ingest as ingest_stream
from linkpulse.streaming import requests as request_streams
from linkpulse.streaming import rollup as rollup_streams


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- resolving requests -----------------------------------------------------------------

def resolve_clicks(spark, tables_dir):
    """Click events of the resolved redirect requests, also published as JSON messages."""
    clicks = resolve.resolve_clicks(_t(spark, tables_dir, "redirect_requests"), _t(spark, tables_dir, "urls"))
    run = new_run_dir(spark, "resolve_clicks")
    stored = replace_table(clicks, f"{run}/click_events")
    publish.write_message_folder(publish.click_messages(stored), f"{run}/click_topic")
    return stored


def unresolved_requests(spark, tables_dir):
    """Redirect requests whose code matches no link: answered not-found, no click."""
    return resolve.unresolved_requests(_t(spark, tables_dir, "redirect_requests"), _t(spark, tables_dir, "urls"))


def lookup_links(spark, tables_dir):
    """Registry rows of every distinct requested code that exists (bulk lookup)."""
    return resolve.lookup_links(_t(spark, tables_dir, "redirect_requests"), _t(spark, tables_dir, "urls"))


def request_outcome_counts(spark, tables_dir):
    """Requests per distinct requested code, and whether the code resolves."""
    return resolve.request_outcome_counts(_t(spark, tables_dir, "redirect_requests"), _t(spark, tables_dir, "urls"))


def publish_click_events(spark, tables_dir):
    """Messages for the resolved requests, written to a message folder and read back."""
    messages = publish.publish_click_events(_t(spark, tables_dir, "redirect_requests"), _t(spark, tables_dir, "urls"))
    run = new_run_dir(spark, "publish_click_events")
    publish.write_message_folder(messages, f"{run}/click_topic")
    return spark.read.parquet(f"{run}/click_topic").select("seq", "key", "value")


# --- serving path, feed and counters ----------------------------------------------------

def click_source(spark, tables_dir):
    """Serving path (cache or database) of each resolved request under the one-hour cache expiry."""
    return expiry.click_source(_t(spark, tables_dir, "redirect_requests"), _t(spark, tables_dir, "urls"))


def click_feed(spark, tables_dir):
    """Feed messages, appended to a feed table that subscribers read."""
    messages = expiry.click_feed(_t(spark, tables_dir, "redirect_requests"), _t(spark, tables_dir, "urls"))
    path = f"{new_run_dir(spark, 'click_feed')}/click_feed"
    messages.write.mode("append").parquet(path)
    return spark.read.schema(feed.FEED).parquet(path)


def click_counters(spark, tables_dir):
    """Cache-path, database-path and total clicks per link, from the redirect requests."""
    return expiry.click_counters(_t(spark, tables_dir, "redirect_requests"), _t(spark, tables_dir, "urls"))


#: In a campaign, codes with more requests than this are cut by day.
CAMPAIGN_HOT_ROWS = 10_000


def hot_code_expiry(spark, tables_dir):
    """Serving path of a campaign's requests, many of which ask for one code."""
    return expiry.click_source(_t(spark, tables_dir, "campaign_requests"), _t(spark, tables_dir, "urls"), CAMPAIGN_HOT_ROWS)


def cache_lifetime_plan(spark, tables_dir):
    """Clicks that would reach the database under other cache lifetimes."""
    return lifetimes.cache_lifetime_plan(_t(spark, tables_dir, "redirect_requests"), _t(spark, tables_dir, "urls"))


# --- registry, cache and reports --------------------------------------------------------

def list_links(spark, tables_dir):
    """Every link with its five fields and stored (database-path) click count."""
    return reports.list_links(_t(spark, tables_dir, "urls"))


def link_stats(spark, tables_dir):
    """Every link with the stats count: a positive cache counter, else the stored count."""
    return reports.link_stats(_t(spark, tables_dir, "urls"), _t(spark, tables_dir, "cache_entries"))


def cache_state(spark, tables_dir):
    """The key-value cache dump as one row per code: counter, cached URL and its TTL."""
    return reports.cache_state(_t(spark, tables_dir, "cache_entries"))


def link_click_totals(spark, tables_dir):
    """Listed, cache, stats and true total click counts per link, side by side."""
    return reports.link_click_totals(_t(spark, tables_dir, "urls"), _t(spark, tables_dir, "cache_entries"))


def click_count_reconciliation(spark, tables_dir):
    """Registry, cache, click-log and stored-rollup click counts per link, and whether log and rollup agree."""
    return reports.click_count_reconciliation(
        _t(spark, tables_dir, "urls"), _t(spark, tables_dir, "cache_entries"),
        _t(spark, tables_dir, "click_events"), _t(spark, tables_dir, "url_analytics"))


def link_report(spark, tables_dir):
    """Every link with its log clicks, first and last click and hours active, never-clicked links included."""
    return reports.link_report(_t(spark, tables_dir, "urls"), _t(spark, tables_dir, "click_events"))


def never_clicked_links(spark, tables_dir):
    """Links with no click in the click log."""
    return reports.never_clicked_links(_t(spark, tables_dir, "urls"), _t(spark, tables_dir, "click_events"))


def orphan_clicks(spark, tables_dir):
    """Click-log codes that no link has, with their click rows."""
    return reports.orphan_clicks(_t(spark, tables_dir, "click_events"), _t(spark, tables_dir, "urls"))


def shared_urls(spark, tables_dir):
    """URLs registered under more than one code."""
    return reports.shared_urls(_t(spark, tables_dir, "urls"))


def registry_constraints(spark, tables_dir):
    """Violations per declared registry constraint (not null, unique)."""
    return reports.registry_constraints(_t(spark, tables_dir, "urls"))


def top_links(spark, tables_dir):
    """The twenty most-clicked (code, URL) groups of the click log, ranked."""
    return reports.top_links(_t(spark, tables_dir, "click_events"))


# --- rollups and summary ----------------------------------------------------------------

def total_clicks(spark, tables_dir):
    """Number of stored click rows."""
    return rollup.total_clicks(_t(spark, tables_dir, "click_events"))


def click_rollup(spark, tables_dir):
    """The batch rollup, written as the url_analytics table of a run folder."""
    rows = rollup.click_rollup(_t(spark, tables_dir, "click_events")).select(*rollup.ROLLUP_COLUMNS)
    return replace_table(rows, f"{new_run_dir(spark, 'click_rollup')}/url_analytics")


def arrival_rollup(spark, tables_dir):
    """Per-code rollup in arrival order, as the stream consumer keeps it."""
    return rollup.arrival_rollup(_t(spark, tables_dir, "click_events"))


def event_time_rollup(spark, tables_dir):
    """Per-code rollup by event time, so late clicks cannot make a span negative."""
    return rollup.event_time_rollup(_t(spark, tables_dir, "click_events"))


def rollup_upsert(spark, tables_dir):
    """The stored rollup with the click log folded in, written as the new url_analytics."""
    merged = rollup.rollup_upsert(_t(spark, tables_dir, "url_analytics"), _t(spark, tables_dir, "click_events"))
    return replace_table(merged.select(*rollup.ROLLUP_COLUMNS),
                         f"{new_run_dir(spark, 'rollup_upsert')}/url_analytics")


def click_summary(spark, tables_dir):
    """The click summary from the stored rollup (active links), written as url_click_summary."""
    rows = summary.click_summary(_t(spark, tables_dir, "url_analytics"))
    return replace_table(rows, f"{new_run_dir(spark, 'click_summary')}/url_click_summary")


def batch_refresh(spark, tables_dir):
    """Full refresh: rollup from the whole click log, then the summary; the checks are logged and returned by the plan."""
    run = new_run_dir(spark, "batch_refresh")
    result = refresh.batch_refresh(_t(spark, tables_dir, "click_events"), f"{run}/url_analytics",
                                   f"{run}/url_click_summary")
    return result.summary


def incremental_refresh(spark, tables_dir):
    """Fold the click log into the stored rollup, then rebuild the summary from the merged rollup."""
    run = new_run_dir(spark, "incremental_refresh")
    result = refresh.incremental_refresh(_t(spark, tables_dir, "url_analytics"),
                                         _t(spark, tables_dir, "click_events"),
                                         f"{run}/url_analytics", f"{run}/url_click_summary")
    return result.summary


def summary_checks(spark, tables_dir):
    """Failures of the summary's three declared checks, over the summary built from the click log."""
    built = summary.summarize(rollup.click_rollup(_t(spark, tables_dir, "click_events")))
    return summary.summary_checks(built)


def duplicate_codes(spark, tables_dir):
    """Codes found in more than one summary row, with their row counts."""
    return summary.duplicate_codes(rollup.click_rollup(_t(spark, tables_dir, "click_events")))


# --- click log faults -------------------------------------------------------------------

def replayed_log_rows(spark, tables_dir):
    """Arrival numbers stored more than once after consumer restarts, with their copy counts."""
    return clicklog.replayed_log_rows(_t(spark, tables_dir, "click_events"))


def dedupe_replayed_log(spark, tables_dir):
    """The click log with replayed copies removed, written as a new table."""
    rows = clicklog.dedupe_replayed_log(_t(spark, tables_dir, "click_events"))
    return replace_table(rows, f"{new_run_dir(spark, 'dedupe_replayed_log')}/click_events_deduplicated")


def late_clicks(spark, tables_dir):
    """Clicks that arrived after a later-timed click of the same link, with their lag."""
    return clicklog.late_clicks(_t(spark, tables_dir, "click_events"))


def click_log_quality(spark, tables_dir):
    """Rows per click-log fault: missing fields, unknown codes, replays and late rows."""
    return clicklog.click_log_quality(_t(spark, tables_dir, "click_events"), _t(spark, tables_dir, "urls"))


def rollup_disagreement(spark, tables_dir):
    """Codes where the batch rollup and the arrival-order rollup disagree."""
    return clicklog.rollup_disagreement(_t(spark, tables_dir, "click_events"))


def negative_active_hours(spark, tables_dir):
    """Codes whose arrival-order rollup ends before it starts."""
    return clicklog.negative_active_hours(_t(spark, tables_dir, "click_events"))


def url_variants_per_code(spark, tables_dir):
    """Codes stored with more than one URL value."""
    return clicklog.url_variants_per_code(_t(spark, tables_dir, "click_events"))


def approx_top_links(spark, tables_dir):
    """Most-clicked codes estimated in one pass with a frequent-items sketch."""
    return sketches.approx_top_links(_t(spark, tables_dir, "click_events"))


def approx_clicked_links(spark, tables_dir):
    """Distinct clicked codes estimated with a HyperLogLog sketch."""
    return sketches.approx_clicked_links(_t(spark, tables_dir, "click_events"))


# --- click messages ---------------------------------------------------------------------

def decode_events(spark, tables_dir):
    """Every click message decoded into click fields, or a rejection reason."""
    return decode_messages(_t(spark, tables_dir, "click_messages"))


def rejected_events(spark, tables_dir):
    """Rejected messages with payload and reason, appended to a reject table."""
    decoded = ingest_stream.decode_with_payload(_t(spark, tables_dir, "click_messages"))
    rejects = decoded.where(decoded.reject_reason.isNotNull()).select(
        *ingest_stream.REJECT_SCHEMA.fieldNames())
    path = f"{new_run_dir(spark, 'rejected_events')}/rejected_messages"
    rejects.write.mode("append").parquet(path)
    return spark.read.schema(ingest_stream.REJECT_SCHEMA).parquet(path)


def encode_events(spark, tables_dir):
    """Stored click rows encoded as JSON click messages."""
    return encode_rows(_t(spark, tables_dir, "click_events"))


# --- registration -----------------------------------------------------------------------

def validate_urls(spark, tables_dir):
    """Judged requests; accepted and rejected rows are also written to separate tables."""
    judged = registry.validate_urls(_t(spark, tables_dir, "link_requests"))
    run = new_run_dir(spark, "validate_urls")
    stored = replace_table(judged, f"{run}/judged_link_requests")
    stored.where("accepted").write.mode("overwrite").parquet(f"{run}/accepted_link_requests")
    stored.where("NOT accepted").write.mode("overwrite").parquet(f"{run}/rejected_link_requests")
    return stored


def normalize_urls(spark, tables_dir):
    """The stored form of every distinct requested URL string, or NULL if it is not a web URL."""
    return registry.normalize_urls(_t(spark, tables_dir, "link_requests"))


def assign_link_ids(spark, tables_dir):
    """New registry ids for the link requests: unique, above every id, rising with seq."""
    return registry.assign_link_ids(_t(spark, tables_dir, "link_requests"), _t(spark, tables_dir, "urls"))


def allocate_codes(spark, tables_dir):
    """A unique six-character code for every link request, redrawn on clashes."""
    return registry.allocate_codes(_t(spark, tables_dir, "link_requests"), _t(spark, tables_dir, "urls"))


def register_links(spark, tables_dir):
    """Register the link requests into a registry whose snapshot is ``urls``; return the new links."""
    run = new_run_dir(spark, "register_links")
    result = register_into(spark, _t(spark, tables_dir, "link_requests"), _t(spark, tables_dir, "urls"),
                           f"{run}/urls_appended", f"{run}/rejected_link_requests",
                           f"{run}/registered_link_requests")
    return result.new_links.select("seq", "id", "original_url", "short_code", "clicks", "created_at")


def registry_runs(spark, tables_dir):
    """Register each month's requests in a run of its own; one run is repeated, which changes nothing."""
    tables = RunTables(spark, new_run_dir(spark, "registry_runs"))
    requests = _t(spark, tables_dir, "link_requests")
    runs.import_links(tables, _t(spark, tables_dir, "urls"))
    runs.register_by_month(tables, requests)
    return runs.register_by_month(tables, requests)


def site_report(spark, tables_dir):
    """Links and clicks of each destination site."""
    return reports.site_report(_t(spark, tables_dir, "urls"), _t(spark, tables_dir, "click_events"))


def link_retention(spark, tables_dir):
    """Links still clicked in each week of their age, by month of registration."""
    return reports.link_retention(_t(spark, tables_dir, "urls"), _t(spark, tables_dir, "click_events"))


# --- streams ----------------------------------------------------------------------------

MAX_FILES_PER_TRIGGER_CONF = "linkpulse.stream.maxFilesPerTrigger"


DEFAULT_MAX_FILES = 64


def _max_files(spark) -> int:
    """Files per micro-batch; bounds each batch, and so each stateful group, on a large backlog."""
    value = spark.conf.get(MAX_FILES_PER_TRIGGER_CONF, None)
    return int(value) if value else DEFAULT_MAX_FILES


def _messages_stream(spark, tables_dir):
    return read_table_stream(spark, table_path(tables_dir, "click_messages"), schemas.CLICK_MESSAGES,
                             _max_files(spark))


def _requests_stream(spark, tables_dir):
    return read_table_stream(spark, table_path(tables_dir, "redirect_requests"), schemas.REDIRECT_REQUESTS,
                             _max_files(spark))


def stream_ingest(spark, tables_dir):
    """Ingest the click topic: raw log, rollup and quarantine per committed batch; returns the raw log."""
    paths = ingest_stream.IngestPaths(new_run_dir(spark, "stream_ingest"))
    ingest_stream.ingest(_messages_stream(spark, tables_dir), paths)
    return ingest_stream.stored_clicks(spark, paths)


def stream_restart(spark, tables_dir):
    """Ingest, stop after the first batch's raw rows, restart from the checkpoint, finish."""
    paths = ingest_stream.IngestPaths(new_run_dir(spark, "stream_restart"))
    try:
        ingest_stream.ingest(_messages_stream(spark, tables_dir), paths, stop_after_raw_batch=0)
    except Exception as exc:
        if "stopped after the raw rows" not in str(exc):
            raise
    ingest_stream.ingest(_messages_stream(spark, tables_dir), paths)
    return ingest_stream.stored_clicks(spark, paths)


def stream_rejected_messages(spark, tables_dir):
    """Quarantined messages of a click-topic ingestion."""
    paths = ingest_stream.IngestPaths(new_run_dir(spark, "stream_rejected_messages"))
    ingest_stream.ingest(_messages_stream(spark, tables_dir), paths)
    return ingest_stream.stored_rejects(spark, paths)


def stream_rollup(spark, tables_dir):
    """The per-code arrival rollup kept continuously over the click topic."""
    root = new_run_dir(spark, "stream_rollup")
    rollup_streams.run_rollup(_messages_stream(spark, tables_dir), root, rollup_streams.ARRIVAL)
    return rollup_streams.current_rollup(spark, root)


def stream_late_events(spark, tables_dir):
    """The per-code rollup over the click topic in event-time mode."""
    root = new_run_dir(spark, "stream_late_events")
    rollup_streams.run_rollup(_messages_stream(spark, tables_dir), root, rollup_streams.EVENT_TIME)
    return rollup_streams.current_rollup(spark, root)


def stream_summary(spark, tables_dir):
    """The click summary kept continuously from the streamed rollup."""
    root = new_run_dir(spark, "stream_summary")
    rollup_streams.run_rollup(_messages_stream(spark, tables_dir), root, rollup_streams.ARRIVAL)
    return rollup_streams.current_summary(spark, root)


def stream_resolve_clicks(spark, tables_dir):
    """Resolve the request stream and publish JSON click messages; return them decoded."""
    run = new_run_dir(spark, "stream_resolve_clicks")
    messages = request_streams.click_message_stream(_requests_stream(spark, tables_dir), _t(spark, tables_dir, "urls"))
    request_streams.append_to_folder(messages, f"{run}/click_topic", f"{run}/_checkpoint")
    published = spark.read.schema("seq long, key binary, value binary").parquet(f"{run}/click_topic")
    return decode_messages(published).select("seq", "short_code", "original_url", "timestamp")


def stream_unresolved_requests(spark, tables_dir):
    """Not-found requests split out of a redirect request stream."""
    run = new_run_dir(spark, "stream_unresolved_requests")
    rows = request_streams.unresolved_stream(_requests_stream(spark, tables_dir), _t(spark, tables_dir, "urls"))
    request_streams.append_to_folder(rows, f"{run}/unresolved_requests", f"{run}/_checkpoint")
    return spark.read.schema(schemas.REDIRECT_REQUESTS).parquet(f"{run}/unresolved_requests")


def stream_live_feed(spark, tables_dir):
    """The live click feed over a redirect request stream, with per-code state."""
    run = new_run_dir(spark, "stream_live_feed")
    feed.keep_feed(_requests_stream(spark, tables_dir), _t(spark, tables_dir, "urls"), run)
    return feed.stored_feed(spark, run)


def stream_click_source(spark, tables_dir):
    """Serving path of each resolved request in a request stream."""
    return stream_live_feed(spark, tables_dir).select("seq", "short_code", "source")


def stream_click_counters(spark, tables_dir):
    """Per-link cache and database click counters kept over a request stream."""
    run = new_run_dir(spark, "stream_click_counters")
    feed.keep_feed(_requests_stream(spark, tables_dir), _t(spark, tables_dir, "urls"), run)
    return feed.stored_counters(spark, run)


def stream_click_path(spark, tables_dir):
    """Publish the clicks of a request stream, consume them, and return the click summary kept from them."""
    run = new_run_dir(spark, "stream_click_path")
    click_path.publish_clicks(_requests_stream(spark, tables_dir), _t(spark, tables_dir, "urls"), run)
    click_path.consume_clicks(spark, run, _max_files(spark))
    return click_path.stored_summary(spark, run)


def stream_hourly_clicks(spark, tables_dir):
    """Clicks per link and hour over the click topic."""
    run = new_run_dir(spark, "stream_hourly_clicks")
    hourly.keep_hourly_clicks(_messages_stream(spark, tables_dir), run)
    return hourly.stored_hours(spark, run)


# --- corrections and history ------------------------------------------------------------

def suggest_links(spark, tables_dir):
    """Links whose codes nearly match a requested code that doesn't exist."""
    return suggestions.suggest_links(_t(spark, tables_dir, "redirect_requests"), _t(spark, tables_dir, "urls"))


def take_down_domain(spark, tables_dir, domain="invalid"):
    """Remove all links to a domain and their traces; return removed and kept rows per table."""
    tables = RunTables(spark, new_run_dir(spark, "take_down_domain"))
    takedown.import_tables(tables, {name: _t(spark, tables_dir, name) for name in takedown.TABLES})
    return takedown.take_down(tables, f"take down {domain}", domain)


def link_history(spark, tables_dir):
    """Every state that each link's click rollup had, with the days from and to which it held."""
    tables = RunTables(spark, new_run_dir(spark, "link_history"))
    past.add_by_month(tables, _t(spark, tables_dir, "click_messages"))
    return past.history(tables)
