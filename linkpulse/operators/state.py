"""A per-code click rollup that runs keep up to date.

The rollup is stored in parts by a hash of the code.  Folding in new clicks reads
and replaces only the parts that hold their codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.operators.rollup import ROLLUP_COLUMNS
from linkpulse.sources.runs import RunTables

PARTS = 32  # of the stored rollup; raise it so that a part holds a few million codes at most
ROLLUP = "rollup"
ROLLUP_STATE = ("short_code string, total_clicks long, first_seq long, original_url string, first_click double, "
                "last_seq long, last_click double")


def code_part(code: Column, parts: int = PARTS) -> Column:
    return F.pmod(F.xxhash64(code), F.lit(parts)).cast("string")


def per_code(clicks: DataFrame) -> DataFrame:
    """Rollup state of clicks (``seq, short_code, original_url, timestamp``), in arrival order."""
    return clicks.groupBy("short_code").agg(
        F.count("*").alias("total_clicks"),
        F.min("seq").alias("first_seq"), F.min_by("original_url", "seq").alias("original_url"),
        F.min_by("timestamp", "seq").alias("first_click"),
        F.max("seq").alias("last_seq"), F.max_by("timestamp", "seq").alias("last_click"))


def fold(states: DataFrame) -> DataFrame:
    """One row per code from states of different clicks."""
    return states.groupBy("short_code").agg(
        F.sum("total_clicks").alias("total_clicks"),
        F.min("first_seq").alias("first_seq"), F.min_by("original_url", "first_seq").alias("original_url"),
        F.min_by("first_click", "first_seq").alias("first_click"),
        F.max("last_seq").alias("last_seq"), F.max_by("last_click", "last_seq").alias("last_click"))


def updated_parts(tables: RunTables, clicks: DataFrame, parts: int = PARTS) -> DataFrame:
    """The parts of the stored rollup that new ``clicks`` change, with these folded in.

    ``clicks`` is read twice, so it should be stored or cached.
    """
    delta = per_code(clicks)
    touched = [r[0] for r in clicks.select(code_part(F.col("short_code"), parts)).distinct().collect()]
    before = tables.read(ROLLUP, ROLLUP_STATE, touched)
    return fold(before.unionByName(delta)).withColumn("part", code_part(F.col("short_code"), parts))


def stored_rollup(tables: RunTables) -> DataFrame:
    return tables.read(ROLLUP, ROLLUP_STATE).select(*ROLLUP_COLUMNS)
