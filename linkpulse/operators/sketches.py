"""One-pass approximate answers for very large click logs.

``approx_top_links`` uses Spark's frequent-items sketch (``approx_top_k``).
Codes are first split into disjoint hash groups; each group's sketch is
built by partial aggregation on the executors and merged in its own task,
and the global top k is the top k of the groups' top k (a code lives in one
group only).  With ``max_items`` counters a sketch's estimate is off by at
most 3.5 / max_items of the rows it saw, so 10,000 counters keep every
estimate within 0.001 of all rows.

``approx_clicked_links`` is a HyperLogLog sketch (``hll_sketch_agg``) with
2^16 buckets, whose relative standard error is about 0.4 %, so a 2 % error
is five deviations.  The sketch is one binary aggregation buffer, merged on
the executors before a single small final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_ITEMS = 10_000
DEFAULT_GROUPS = 64


def approx_top_links(events: DataFrame, k: int = 20, max_items: int = DEFAULT_MAX_ITEMS,
                     groups: int | None = None) -> DataFrame:
    """At most k codes with estimated clicks, ranked by estimate.

    ``groups`` defaults to the session's shuffle partitions, at least 64, so
    the sketch merges spread over as many tasks as the shuffle has.
    """
    if groups is None:
        configured = events.sparkSession.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_GROUPS))
        groups = max(DEFAULT_GROUPS, int(configured) if configured.isdigit() else DEFAULT_GROUPS)
    codes = events.where(F.col("short_code").isNotNull()).select("short_code")
    per_group = (codes.groupBy(F.pmod(F.xxhash64("short_code"), F.lit(groups)).alias("_g"))
                 .agg(F.expr(f"approx_top_k(short_code, {int(k)}, {int(max_items)})").alias("_top")))
    items = per_group.select(F.explode("_top").alias("t")).select(
        F.col("t.item").alias("short_code"), F.col("t.count").cast("long").alias("clicks"))
    order = [F.col("clicks").desc(), F.col("short_code").asc()]
    best = items.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "short_code", "clicks")


def approx_clicked_links(events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One row: the estimated number of distinct non-NULL codes."""
    sketch = F.hll_sketch_agg("short_code", lg_config_k)
    return events.agg(F.round(F.hll_sketch_estimate(sketch)).cast("long").alias("links"))
