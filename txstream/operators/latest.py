"""Latest version of each transaction, and merging versions into a stored table.

"Latest" is decided in one hash aggregation: ``max_by(row, order)`` per key, with
partial aggregation before the shuffle. No sort and no window is needed, and a
key with many versions is reduced on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txstream.functions.time import arrival_order
from txstream.schema import KEYED_TX_COLUMNS, NON_KEY_COLUMNS


def latest_by_key(rows: DataFrame, key: str, columns: list[str], order=None) -> DataFrame:
    """One row per ``key``: the row last in ``order`` (default arrival order)."""
    order = arrival_order() if order is None else order
    value = F.struct(*[F.col(c) for c in columns if c != key])
    picked = rows.groupBy(key).agg(F.max_by(value, order).alias("_last"))
    return picked.select(key, *[F.col("_last").getField(c).alias(c) for c in columns if c != key])


def latest_transactions(accepted: DataFrame) -> DataFrame:
    """The last accepted version of each transaction id, in arrival order."""
    return latest_by_key(accepted, "transaction_id", KEYED_TX_COLUMNS).select(*KEYED_TX_COLUMNS)


def upsert_transactions(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Merge accepted transaction rows into the stored table, latest version winning.

    An id with accepted rows takes all eleven other columns from its last row in
    arrival order, nulls included; ids only stored keep their row. Both inputs
    are unioned and reduced in a single aggregation, so the merge costs one
    shuffle. Merging a delta in two consecutive parts gives the same table as
    merging it once.
    """
    base = stored.select(
        *KEYED_TX_COLUMNS,
        F.struct(F.lit(0).alias("src"), F.lit(-1).cast("long").alias("o"), F.lit(-1).alias("p")).alias(
            "_rank"
        ),
    )
    delta = accepted.select(
        *KEYED_TX_COLUMNS,
        F.struct(
            F.lit(1).alias("src"), F.col("msg_offset").alias("o"), F.col("topic_partition").alias("p")
        ).alias("_rank"),
    )
    both = base.unionByName(delta)
    value = F.struct(*[F.col(c) for c in NON_KEY_COLUMNS])
    merged = both.groupBy("transaction_id").agg(F.max_by(value, F.col("_rank")).alias("_last"))
    return merged.select(
        "transaction_id", *[F.col("_last").getField(c).alias(c) for c in NON_KEY_COLUMNS]
    )
