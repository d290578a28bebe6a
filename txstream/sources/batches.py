"""Per-batch output folders that are written once per attempt and never overwritten.

A micro-batch may run again after a failure, possibly in a new process. Each
attempt writes a folder of its own, ``<root>/batch=<id>/attempt=<stamp>``; a
write becomes visible only when its job commits. Readers take one attempt per
batch (the latest), so a replay neither duplicates rows nor removes earlier
output.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txstream.sources.keyed_table import _fs


def write_batch_attempt(df: DataFrame, root: str, batch_id) -> str:
    """Write one attempt of batch ``batch_id`` below ``root``; returns its folder."""
    attempt = f"{int(time.time() * 1000):015d}{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/batch={int(batch_id)}/attempt={attempt}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_attempts(spark: SparkSession, root: str, after: int = -1) -> dict[int, str]:
    """The folder of the latest attempt of each batch below ``root`` with an id above ``after``."""
    fs, path = _fs(spark, root)
    chosen = {}
    for folder in [status.getPath() for status in fs.listStatus(path)] if fs.exists(path) else []:
        batch = int(folder.getName().removeprefix("batch="))
        if batch > after:
            # An attempt counts once its job has committed; names sort by time.
            attempts = [a.getPath() for a in fs.listStatus(folder) if fs.exists(_child(spark, a.getPath(), "_SUCCESS"))]
            if attempts:
                chosen[batch] = max(attempts, key=lambda attempt: attempt.getName()).toString()
    return chosen


def read_batches(spark: SparkSession, root: str, columns: list[str], schema: StructType) -> DataFrame:
    """All batches below ``root``, one attempt (the latest) per batch; no rows if nothing was written."""
    chosen = latest_attempts(spark, root)
    if not chosen:
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).parquet(*chosen.values()).select(*columns)


def _child(spark: SparkSession, folder, name: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name)
