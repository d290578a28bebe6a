"""What happened to each transaction: its versions over time, and sales that only a retry topic has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txstream.operators.latest import latest_transactions
from txstream.schema import NON_KEY_COLUMNS


def transaction_history(accepted: DataFrame) -> DataFrame:
    """One row per version of each transaction, with the time it was valid.

    ``accepted`` are decoded rows with ``msg_time``. In arrival order, a row opens a new version when any
    column but the id differs from the row before, so repeated deliveries add nothing. ``valid_from`` is the
    latest message time so far and never runs backwards; ``valid_to`` is null for the current version. All
    windows share one partitioning and order, so the history costs one shuffle and one sort.
    """
    by_id = Window.partitionBy("transaction_id").orderBy("msg_offset", "topic_partition")
    so_far = by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = F.struct(*NON_KEY_COLUMNS)
    opened = accepted.select(
        "transaction_id",
        "msg_offset",
        "topic_partition",
        columns.alias("_row"),
        F.lag(columns).over(by_id).alias("_before"),
        F.max("msg_time").over(so_far).alias("valid_from"),
    ).where(~F.col("_row").eqNullSafe(F.col("_before")))
    return opened.select(
        "transaction_id",
        F.row_number().over(by_id).cast("long").alias("version"),
        "valid_from",
        F.lead("valid_from").over(by_id).alias("valid_to"),
        "_row.*",
    )


def lost_sales(retried: DataFrame, arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """The latest ``retried`` version of each transaction that is neither among ``arrived`` nor ``stored``."""
    known = arrived.select("transaction_id").unionByName(stored.select("transaction_id"))
    return latest_transactions(retried).join(known, "transaction_id", "left_anti")
