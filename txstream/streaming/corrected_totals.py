"""Sales totals that follow corrections: each transaction counts once, in its current version.

The state holds the versions of each transaction and never expires. When a batch changes the current version, the
one that counted before is taken out of its totals and the new one is put in. Each batch writes only these changes;
the totals of days, months and categories are their sums. Amounts are added as decimals, so that taking out gives
back exactly what was put in, in whatever order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txstream.functions.time import utc_date
from txstream.operators.decode import accepted_rows, classify_messages
from txstream.sources.batches import read_batches, write_batch_attempt
from txstream.streaming.running_state import state_on_disk

AMOUNT = "decimal(38,10)"
# A stored row is older than every message of its transaction.
BEFORE_ALL = -1

_CHANGES = f"transaction_date date, category string, transactions long, amount {AMOUNT}, not_finite long"
_COLUMNS = ["transaction_date", "category", "transactions", "amount", "not_finite"]


def _versions(rows: DataFrame, offset: Column, partition: Column) -> DataFrame:
    version = F.struct(
        offset.cast("long").alias("msg_offset"),
        partition.cast("int").alias("topic_partition"),
        utc_date(F.col("transaction_date")).alias("transaction_date"),
        F.col("product_category").alias("category"),
        F.col("total_amount").alias("total"),
        # The same for all rows of a batch, also when it runs again.
        F.current_timestamp().alias("seen"),
    )
    return rows.select("transaction_id", version.alias("version"))


def _changes(changed: DataFrame) -> DataFrame:
    """What the newest batch takes out of the totals and puts in, from the versions of each transaction that it touched."""
    newest = F.array_max(F.transform("versions", lambda v: v["seen"]))
    counted = F.array_max(F.filter("versions", lambda v: v["seen"] < F.col("newest")))
    current = F.array_max("versions")
    moves = changed.withColumn("newest", newest).select(
        F.inline(F.array(F.struct(counted.alias("version"), F.lit(-1).alias("sign")), F.struct(current.alias("version"), F.lit(1).alias("sign"))))
    )
    amount = F.coalesce("version.total", F.lit(0.0))
    finite = ~F.isnan(amount) & (F.abs(amount) < 1e27)
    exact = F.when(finite, amount).otherwise(0.0).cast(AMOUNT) * F.col("sign")
    return (
        moves.where("version is not null")
        .groupBy(F.col("version.transaction_date"), F.col("version.category"))
        .agg(
            F.sum("sign").cast("long").alias("transactions"),
            F.sum(exact).cast(AMOUNT).alias("amount"),
            F.sum(F.when(~finite, F.col("sign")).otherwise(0)).cast("long").alias("not_finite"),
        )
        .where("transactions != 0 or amount != 0 or not_finite != 0")
    )


def keep_corrected_totals(messages: DataFrame, stored: DataFrame, root: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep totals below ``root`` over the streams ``messages`` and ``stored``, the transactions known before."""
    accepted = _versions(accepted_rows(classify_messages(messages)), F.col("msg_offset"), F.col("topic_partition"))
    versions = accepted.unionByName(_versions(stored, F.lit(BEFORE_ALL), F.lit(BEFORE_ALL)))
    state = versions.groupBy("transaction_id").agg(F.collect_list("version").alias("versions"))

    def write(changed: DataFrame, batch_id: int) -> None:
        write_batch_attempt(_changes(changed), f"{root}/changes", batch_id)

    with state_on_disk(messages.sparkSession):
        return state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write).trigger(**trigger).start()


def read_corrected_totals(spark: SparkSession, root: str, *keys: Column | str) -> DataFrame:
    """Transactions and their sales so far per ``keys``, expressions of ``transaction_date`` and ``category``.

    Transactions that lack a key count nowhere, and a key that its last transaction has left has no row. An amount
    that is no finite number makes its total one for as long as it counts.
    """
    changes = read_batches(spark, f"{root}/changes", _COLUMNS, spark.createDataFrame([], _CHANGES).schema)
    totals = changes.groupBy(*keys).agg(
        F.sum("transactions").alias("transactions"),
        F.when(F.sum("not_finite") > 0, F.lit(float("nan"))).otherwise(F.sum("amount").cast("double")).alias("total_sales"),
    )
    named = [F.col(f"`{name}`").isNotNull() for name in totals.columns[: len(keys)]]
    for condition in named:
        totals = totals.where(condition)
    return totals.where("transactions > 0")
