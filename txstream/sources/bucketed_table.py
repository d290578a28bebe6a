"""The transactions table in hash buckets, of which a merge rewrites only those it touches.

    <root>/<version>/bucket=<n>/       the rows of bucket n as of that version

A merge reads the buckets that hold an id of the batch and writes them into a new
version folder. All other buckets keep their files. Spark's ``_SUCCESS`` file
marks a finished version, so readers never see a merge that failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txstream.operators.latest import latest_by_key, upsert_transactions
from txstream.schema import KEYED_TRANSACTION_SCHEMA, KEYED_TX_COLUMNS
from txstream.sources.keyed_table import _fs

DEFAULT_BUCKETS = 64


class BucketedTransactions:
    """Transactions below ``root``, in ``buckets`` buckets by a hash of the id."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("transaction_id"), F.lit(self.buckets)).cast("int")

    def _versions(self) -> list[int]:
        fs, finished = _fs(self.spark, f"{self.root}/*/_SUCCESS")
        return sorted(int(status.getPath().getParent().getName()) for status in fs.globStatus(finished) or [])

    def folders(self) -> dict[int, str]:
        """The folder that holds each bucket's current rows."""
        found = {}
        for version in self._versions():
            fs, folder = _fs(self.spark, f"{self.root}/{version}")
            for status in fs.listStatus(folder):
                name = status.getPath().getName()
                if name.startswith("bucket="):
                    found[int(name.removeprefix("bucket="))] = f"{self.root}/{version}/{name}"
        return found

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current table, or only some of its buckets."""
        paths = [path for bucket, path in self.folders().items() if buckets is None or bucket in buckets]
        if not paths:
            return self.spark.createDataFrame([], KEYED_TRANSACTION_SCHEMA)
        return self.spark.read.schema(KEYED_TRANSACTION_SCHEMA).parquet(*paths)

    def write(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of all rows of their buckets; large buckets are written by several tasks."""
        version = max(self._versions(), default=-1) + 1
        placed = rows.select(*KEYED_TX_COLUMNS, self._bucket().alias("bucket")).hint("rebalance", "bucket")
        placed.write.partitionBy("bucket").parquet(f"{self.root}/{version}")

    def merge(self, accepted: DataFrame) -> list[int]:
        """Merge accepted rows, the latest version of each id winning; returns the rewritten buckets."""
        newest = latest_by_key(accepted, "transaction_id", [*KEYED_TX_COLUMNS, "msg_offset", "topic_partition"]).checkpoint()
        # At most one number for each bucket.
        touched = sorted(row[0] for row in newest.select(self._bucket()).distinct().collect())
        if touched:
            self.write(upsert_transactions(self.read(touched), newest))
        return touched
