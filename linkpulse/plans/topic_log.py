"""A click log and rollup that repeated runs over a growing topic carry on.

Each run takes the messages beyond the positions that earlier runs reached in
each topic partition.  Clicks, rejected messages, rollup and new positions are
published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.events import with_decoded
from linkpulse.operators import state
from linkpulse.sources.messages import arrival_number
from linkpulse.sources.runs import RunTables

CLICKS = "partition int, offset long, arrival long, short_code string, original_url string, timestamp double"
REJECTS = "partition int, offset long, value binary, reject_reason string"
POSITIONS = "partition int, next_offset long"


def carry_on(tables: RunTables, topic: DataFrame) -> bool:
    """Store the new messages of ``topic`` (``partition, offset, value``); false if there are none.

    A click's arrival number follows from its topic position, so no later run
    changes it, and it doesn't matter where the runs cut the topic.
    """
    reached = tables.read("positions", POSITIONS)
    new = (topic.select("partition", "offset", "value").join(F.broadcast(reached), "partition", "left")  # a row per topic partition
           .where("next_offset IS NULL OR offset >= next_offset").drop("next_offset"))
    decoded = with_decoded(new.withColumn("arrival", arrival_number(F.col("partition"), F.col("offset")))).persist()
    try:
        ends = decoded.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
        positions = reached.unionByName(ends).groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
        ends = sorted(map(tuple, ends.collect()))
        if not ends:
            return False
        kept = decoded.where("reject_reason IS NULL")
        clicks = kept.select(F.col("arrival").alias("seq"), "short_code", "original_url", "timestamp")
        return tables.publish(
            "to " + " ".join(f"{partition}:{end}" for partition, end in ends),
            add={"clicks": kept.select("partition", "offset", "arrival", "short_code", "original_url", "timestamp"),
                 "rejects": decoded.where("reject_reason IS NOT NULL").select("partition", "offset", "value", "reject_reason")},
            replace={state.ROLLUP: state.updated_parts(tables, clicks), "positions": positions.withColumn("part", F.lit("all"))})
    finally:
        decoded.unpersist()


def stored_clicks(tables: RunTables) -> DataFrame:
    return tables.read("clicks", CLICKS)


def stored_rejects(tables: RunTables) -> DataFrame:
    return tables.read("rejects", REJECTS)
