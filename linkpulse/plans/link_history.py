"""Every past state of each link's click rollup, so that a report can be repeated for any day.

Open states (one per code) are stored in parts by a hash of the code, closed
ones are only ever added.  A run closes the old state of a link and opens its new
one together.  It reads the messages of its own days and the parts with their codes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.events import with_decoded
from linkpulse.operators.state import code_part
from linkpulse.session import checkpoint_dir
from linkpulse.sources.runs import RunTables

PARTS = 8  # of the open states; raise it before the first run so that a part holds a few million codes at most
HISTORY = "short_code string, valid_from date, valid_to date, total_clicks long, first_click double, last_click double"


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def add_days(tables: RunTables, messages: DataFrame, until: dt.date) -> bool:
    """Add the messages that the broker stored before the UTC day ``until``, from where the last run ended.

    Those days must be over: a run doesn't come back to them.  One run for many
    days gives the same history as a run for each.  False if they are added already.
    """
    since = tables.read("reached", "until date").first()
    if since and until <= since[0]:
        return False
    stored_at = F.col("broker_time")
    new = messages.where((stored_at < _midnight(until)) & (stored_at >= _midnight(since[0]) if since else F.lit(True)))
    day = F.to_date(F.to_utc_timestamp("broker_time", F.current_timezone()))
    time = F.when(~F.isnan("timestamp"), F.col("timestamp"))
    checkpoint_dir(tables.spark)
    clicks = (with_decoded(new.select("value", day.alias("valid_from"))).where("reject_reason IS NULL")
              .groupBy("short_code", "valid_from")
              .agg(F.count(F.lit(1)).alias("total_clicks"), F.min(time).alias("first_click"), F.max(time).alias("last_click"))
              .withColumn("part", code_part(F.col("short_code"), PARTS)).checkpoint())
    touched = [r["part"] for r in clicks.select("part").distinct().collect()]
    opened = tables.read("open", HISTORY, touched).drop("valid_to").withColumn("part", code_part(F.col("short_code"), PARTS))
    # A code has one row for each day of the run here, and its open state comes before them.
    days = Window.partitionBy("part", "short_code").orderBy("valid_from")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = opened.unionByName(clicks).select(
        "part", "short_code", "valid_from", F.lead("valid_from").over(days).alias("valid_to"),
        F.sum("total_clicks").over(so_far).alias("total_clicks"),
        F.min("first_click").over(so_far).alias("first_click"), F.max("last_click").over(so_far).alias("last_click"))
    reached = tables.spark.createDataFrame([("all", until)], "part string, until date")
    return tables.publish(f"until {until}", add={"closed": states.where("valid_to IS NOT NULL").drop("part")},
                          replace={"open": states.where("valid_to IS NULL"), "reached": reached})


def add_by_month(tables: RunTables, messages: DataFrame) -> None:
    """Catch up with all of ``messages``, in one run for each month."""
    first, last = messages.agg(*(F.to_date(F.to_utc_timestamp(f("broker_time"), F.current_timezone())) for f in (F.min, F.max))).first()
    while first and first <= last:
        first = (first.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        add_days(tables, messages, min(first, last + dt.timedelta(days=1)))


def history(tables: RunTables) -> DataFrame:
    """One row per code and day on which it got clicks; the open state has no ``valid_to``."""
    return tables.read("closed", HISTORY).unionByName(tables.read("open", HISTORY))


def as_of(tables: RunTables, day: dt.date) -> DataFrame:
    """The rollup as it stood at the end of ``day``."""
    return history(tables).where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))).drop("valid_from", "valid_to")
