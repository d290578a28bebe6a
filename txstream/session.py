"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime settings the jobs depend on. All dates, months and hours are UTC, and
# adaptive execution lets Spark coalesce small shuffles, split skewed join
# partitions and pick broadcast joins from measured sizes.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A JSON object that repeats a name is read with its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need (UTC zone, adaptive execution)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that need to write intermediate tables, stream checkpoints or versioned
    targets put them below this folder, so that they survive the loss of an
    executor and are visible to every node.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
            "spark.checkpoint.dir", None
        )
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/txstream-{name}-{uuid.uuid4().hex[:12]}"
