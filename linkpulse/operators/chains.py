"""Following short links that lead to other short links.

Every link points at the next one.  In each round all links jump to where their
target points, so jumps double in length and a chain of a million links takes 20
rounds.  Nothing is followed link by link, and no task holds a whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.session import checkpoint_dir


def _first_jumps(links: DataFrame, base_url: str) -> DataFrame:
    """``id, target, hops, settled``: a link that leads nowhere further is its own, settled target."""
    called = F.when(F.col("original_url").startswith(base_url), F.col("original_url").substr(F.lit(len(base_url) + 1), F.length("original_url")))
    owners = links.groupBy("short_code").agg(F.min("id").alias("target"))
    jumps = links.select("id", called.alias("short_code")).join(owners, "short_code", "left")
    final = F.col("target").isNull()
    return jumps.select("id", F.coalesce("target", "id").alias("target"),
                        F.when(final, 0).otherwise(1).cast("long").alias("hops"), final.alias("settled"))


def resolve_chains(links: DataFrame, base_url: str) -> DataFrame:
    """Final URL, hops and loop membership of each link (``id, short_code, original_url``).

    A URL leads on if it is ``base_url`` plus a code of the registry, exactly.
    Links that never reach a final URL have NULL for it and for ``hops``;
    ``in_loop`` tells those that lead back to themselves from those that only
    lead into a loop.  Of links that share a code, the one with the smallest id
    is followed.

    Every jump of unsettled links has the same length.  Once a round leaves the
    number of their distinct targets as it was, jumping only permutes these
    targets, so they are the links that lie in loops.
    """
    checkpoint_dir(links.sparkSession)
    jumps = _first_jumps(links, base_url).checkpoint()
    reached, before = jumps.where("NOT settled").select("target").distinct().count(), None
    while reached and reached != before:
        next_jumps = jumps.select(F.col("id").alias("target"), F.col("target").alias("to"), F.col("hops").alias("more"), F.col("settled").alias("ends"))
        moved = (jumps.where("NOT settled").join(next_jumps, "target")
                 .select("id", F.col("to").alias("target"), (F.col("hops") + F.col("more")).alias("hops"), F.col("ends").alias("settled")))
        jumps = jumps.where("settled").unionByName(moved).checkpoint()
        before, reached = reached, jumps.where("NOT settled").select("target").distinct().count()
    looping = jumps.where("NOT settled").select(F.col("target").alias("id")).distinct().withColumn("in_loop", F.lit(True))
    ends = links.select(F.col("id").alias("target"), F.col("original_url").alias("end_url"))
    return (links.select("id", "short_code").join(jumps, "id").join(ends, "target").join(looping, "id", "left")
            .select("id", "short_code", F.when(F.col("settled"), F.col("end_url")).alias("final_url"),
                    F.when(F.col("settled"), F.col("hops")).alias("hops"), F.coalesce("in_loop", F.lit(False)).alias("in_loop")))
