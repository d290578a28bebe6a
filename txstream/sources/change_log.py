"""A keyed table kept as a base version plus per-batch change folders (merge on read).

A large table such as the transactions table should not be rewritten for every
micro-batch. Here a batch writes only its own rows, to a new attempt folder
below ``changes/batch=<id>``; a replayed batch writes the same rows again, which
changes no key's newest row, so a replay is harmless. Reading reduces the base and all later changes in one
aggregation per key: the row with the highest (offset, partition) wins, in
whichever batch it came. :meth:`compact` folds the changes into a new base
version, with the arrival order of each row, and records the last folded batch so
that reads skip the folded folders; with no later batch, the base is the table and is
read as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from txstream.sources.batches import latest_attempts, write_batch_attempt
from txstream.sources.keyed_table import KeyedTable


# Arrival of the row that a base version holds; null for rows that no message brought.
_ARRIVAL = [StructField("msg_offset", LongType(), True), StructField("topic_partition", IntegerType(), True)]


class ChangeLogTable:
    """A keyed table under ``root``: ``base`` (a :class:`KeyedTable`) and ``changes``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = KeyedTable(spark, f"{self.root}/base")

    def create_if_absent(self, schema: StructType, key: list[str], seed: DataFrame | None = None) -> "ChangeLogTable":
        fresh = self.base.latest_commit() is None
        self.base.create_if_absent(StructType([*schema.fields, *_ARRIVAL]), key)
        if fresh and seed is not None:
            seed = seed.withColumns({f.name: F.lit(None).cast(f.dataType) for f in _ARRIVAL})
            self.base.commit(seed, "seed", "seed", {"folded_through": -1})
        return self

    @property
    def key(self) -> list[str]:
        return self.base.key

    def write_batch(self, rows: DataFrame, batch_id: int, keep: tuple[str, ...] = ()) -> str:
        """Record one batch's rows, which must carry ``msg_offset`` and ``topic_partition``; returns its folder.

        Columns named in ``keep`` are written too, for those who read the folder; the table leaves them out.
        """
        return write_batch_attempt(rows.select(*self.base.schema.names, *keep), f"{self.root}/changes", batch_id)

    def _pending(self) -> dict[int, str]:
        """The folders of the recorded batches that are not folded into the base yet, by batch id."""
        folded = int(self.base.state().get("folded_through", -1))
        return latest_attempts(self.spark, f"{self.root}/changes", after=folded)

    def _newest(self, pending: dict[int, str]) -> DataFrame:
        """For each key, the row of the base and the pending batches that arrived last, with its arrival."""
        schema = self.base.schema
        base = self.base.read().select(*schema.names)
        if not pending:
            return base
        values = [c for c in schema.names if c not in self.key]
        arrival = F.struct(F.coalesce("msg_offset", F.lit(-1)), F.coalesce("topic_partition", F.lit(-1)))
        rows = base.unionByName(self.spark.read.schema(schema).parquet(*pending.values()))
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), arrival).alias("_row"))
        return newest.select(*self.key, "_row.*").select(*schema.names)

    def read(self) -> DataFrame:
        """The current table: the newest row of each key."""
        return self._newest(self._pending()).drop(*(f.name for f in _ARRIVAL))

    def compact(self) -> None:
        """Fold every recorded batch into a new base version."""
        pending = self._pending()
        if pending:
            last = max(pending)
            self.base.commit(self._newest(pending), "compact", last, {"folded_through": last})
