"""Session settings and the shared work folder that jobs write to.

Stored tables, staging copies and stream checkpoints live under one root: the
folder the cluster names in ``spark.checkpoint.dir``.  Only where that is unset
(a local session, a test, a warehouse in a shared store) does tripkit pick a folder under the session's
warehouse directory and register it as the checkpoint directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Trip timestamps carry no zone; event times are read as UTC.

    Also bounds the task count of Spark's parallel partition listing to the
    cluster's parallelism: a day-partitioned table has one folder per day, and
    one listing task per folder costs more than the listing itself.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(max(1, spark.sparkContext.defaultParallelism)),
    )


_FALLBACK_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for this application's written tables and checkpoints."""
    root = spark.sparkContext.getConf().get(_ROOT_KEY, None) or spark.conf.get(_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app not in _FALLBACK_ROOTS:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError(f"set {_ROOT_KEY} to a folder that all executors share; {warehouse} is local to a machine")
        _FALLBACK_ROOTS[app] = warehouse.rstrip("/") + "/_tripkit_work"
        spark.sparkContext.setCheckpointDir(_FALLBACK_ROOTS[app] + "/rdd-checkpoints")
    return _FALLBACK_ROOTS[app]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def app_dir(spark: SparkSession) -> str:
    """A folder private to this Spark application (its in-session catalog lives here)."""
    return f"{work_root(spark)}/app-{spark.sparkContext.applicationId}"
