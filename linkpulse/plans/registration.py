"""Registering a batch of link requests into a registry table.

The registry is a Parquet table: a read-only snapshot plus the folder this
job appends to.  The job creates the append folder if it is absent,
quarantines rejected requests, allocates ids and codes against the whole
registry, checks the new rows against the registry's constraints and only
then appends them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse import schemas
from linkpulse.operators.registry import (
    DEFAULT_SEED,
    RegistryConstraintError,
    new_link_violations,
    register_links,
)


@dataclass
class Registration:
    new_links: DataFrame
    rejected: DataFrame


def ensure_registry(spark: SparkSession, path: str) -> None:
    """Create an empty registry table at ``path`` if none exists there."""
    if not _exists(spark, path):
        spark.createDataFrame([], schemas.URLS).write.mode("ignore").parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def register_into(spark: SparkSession, requests: DataFrame, snapshot: DataFrame | None,
                  registry_path: str, rejects_path: str, batch_path: str,
                  seed: str = DEFAULT_SEED) -> Registration:
    """Register ``requests`` and append the new links to the registry at ``registry_path``.

    ``snapshot`` is registry content kept elsewhere (read-only), or None.
    ``batch_path`` receives this batch's new links with their request seq.
    """
    ensure_registry(spark, registry_path)
    registry = spark.read.schema(schemas.URLS).parquet(registry_path)
    if snapshot is not None:
        registry = snapshot.select(*schemas.URLS.fieldNames()).unionByName(registry)
    new_links, rejected = register_links(requests, registry, seed=seed)
    new_links.write.mode("overwrite").parquet(batch_path)
    stored = spark.read.parquet(batch_path)
    violations = new_link_violations(stored, registry).where(F.col("failures") > 0).collect()
    if violations:
        detail = ", ".join(f"{r['check_name']}={r['failures']}" for r in violations)
        raise RegistryConstraintError(f"new links break registry constraints: {detail}")
    rejected.write.mode("append").parquet(rejects_path)
    stored.select(*schemas.URLS.fieldNames()).write.mode("append").parquet(registry_path)
    return Registration(stored, spark.read.parquet(rejects_path))

