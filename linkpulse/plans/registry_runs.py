"""Registering link requests in runs that share one lasting registry.

Every run publishes its links, its rejected requests and its figures together,
so a run repeated after a failure ends as one clean run would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse import schemas
from linkpulse.operators.registry import (DEFAULT_SEED, RegistryConstraintError, new_link_violations,
                                          register_links)
from linkpulse.sources.runs import RunTables

REJECTS = "seq long, original_url string, reject_reason string"
FIGURES = "run string, accepted long, rejected long, registry_links long"


def import_links(tables: RunTables, urls: DataFrame) -> bool:
    """Start the registry with the links of ``urls``."""
    return tables.publish("import", add={"links": urls.select(*schemas.URLS.fieldNames())})


def registry(tables: RunTables) -> DataFrame:
    return tables.read("links", schemas.URLS)


def register_run(tables: RunTables, run: str, requests: DataFrame, seed: str = DEFAULT_SEED) -> bool:
    """Register ``requests`` as the run ``run``; false if that run is published already."""
    if tables.has_run(run):
        return False
    known = registry(tables)
    new, rejected = register_links(requests, known, seed=seed)
    new = new.select(*schemas.URLS.fieldNames()).checkpoint()
    violations = new_link_violations(new, known).where("failures > 0").collect()
    if violations:
        raise RegistryConstraintError(", ".join(f"{r['check_name']}={r['failures']}" for r in violations))
    accepted, links = new.count(), known.count()
    figures = [(run, accepted, rejected.count(), links + accepted)]
    return tables.publish(run, add={"links": new, "rejects": rejected,
                                    "figures": tables.spark.createDataFrame(figures, FIGURES)})


def register_by_month(tables: RunTables, requests: DataFrame) -> DataFrame:
    """One run for each UTC month that has requests, in order; returns the figures of all months.

    Months that earlier calls have registered stay as they are.
    """
    month = F.date_format(F.to_utc_timestamp("requested_at", F.current_timezone()), "yyyy-MM-01")
    dated = requests.withColumn("month", month)
    for (first_day,) in dated.select("month").distinct().orderBy("month").collect():
        register_run(tables, first_day, dated.where(F.col("month") == first_day).drop("month"))
    return tables.read("figures", FIGURES).select(
        F.to_date("run").alias("month"), "accepted", "rejected", "registry_links")
