"""Session settings and shared work folders.

Jobs that write tables or stream checkpoints put them under a work root in
the shared folder that the cluster names in ``spark.checkpoint.dir``.  Only
when that setting is absent (a local or test session) does the library pick
a folder of its own, under the session's warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_ROOT_CONF = "linkpulse.work.dir"


def build_session(app_name: str = "linkpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs assume.

    UTC session time, adaptive execution with partition coalescing and skew
    joins, and no web UI.  On a cluster, leave ``master`` unset and size
    ``shuffle_partitions`` to the data (about 128 MB per shuffle partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not sc.master.startswith("local") and warehouse.startswith(("/", "file:")):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder for the tables and stream state that jobs write."""
    explicit = spark.conf.get(WORK_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_dir(spark)}/linkpulse"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"
