"""Running totals and late records that a stream keeps in its own state, right after every batch.

Arrival order is ascending offset, then partition, whatever order the batches bring the messages in. It is cut
into slices of offsets. The state holds the messages of each key and slice and never expires, so a batch that
brings an earlier message writes anew only the slices that it touches. What later slices owe to earlier ones is
one number for each key and slice; readers add it up.

A key that holds a third of all messages is spread over as many state entries as it has slices.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txstream.functions.time import utc_date
from txstream.operators.decode import accepted_rows, classify_messages
from txstream.operators.running import DEFAULT_SLICE_WIDTH
from txstream.sources.batches import read_batches, write_batch_attempt

_ORDER = ["msg_offset", "topic_partition"]
_GROUP = ["kind", "key", "slice"]
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_ROWS = (
    "kind string, key string, slice long, batch long, topic_partition int, msg_offset long, "
    "instant timestamp, first_instant timestamp, total double"
)
_SLICES = "kind string, key string, slice long, batch long, first_instant timestamp, total double"
_DAYS = "slice long, batch long, transaction_date date, messages long, late long, sales double, steps array<timestamp>, latest timestamp"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries that start inside keep their state on the executors' disks instead of their memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(name)
    spark.conf.set(name, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def _positions(messages: DataFrame, slice_width: int) -> DataFrame:
    rows = accepted_rows(classify_messages(messages))
    return rows.select(
        *_ORDER,
        F.col("transaction_date").alias("instant"),
        F.col("total_amount").alias("amount"),
        "product_category",
        F.floor(F.col("msg_offset") / F.lit(slice_width)).alias("slice"),
    )


def _messages_of(*keys: str):
    """The state of one key: its messages."""
    return lambda rows: rows.groupBy(*keys).agg(F.collect_list(F.struct(*_ORDER, "instant", "amount")).alias("rows"))


def _start(state: DataFrame, write, checkpoint: str, trigger: dict) -> StreamingQuery:
    with state_on_disk(state.sparkSession):
        return state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write).trigger(**trigger).start()


def keep_running_totals(
    messages: DataFrame, root: str, checkpoint: str, trigger: dict, slice_width: int = DEFAULT_SLICE_WIDTH
) -> StreamingQuery:
    """Keep running totals per category, instant and month number below ``root``; see ``read_running_totals``."""
    kinds = F.array(
        # A key is never null: the text of a category follows a sign, and a missing category has none.
        F.struct(F.lit("category").alias("kind"), F.coalesce(F.concat(F.lit("="), "product_category"), F.lit("")).alias("key")),
        F.struct(F.lit("instant").alias("kind"), F.unix_micros("instant").cast("string").alias("key")),
        F.struct(F.lit("month").alias("kind"), F.month("instant").cast("string").alias("key")),
    )
    keyed = _positions(messages, slice_width).select("*", F.inline(kinds))

    def write(changed: DataFrame, batch_id: int) -> None:
        upto = Window.partitionBy(*_GROUP).orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = changed.select(*_GROUP, F.inline("rows")).select(
            *_GROUP, F.lit(batch_id).cast("long").alias("batch"), "topic_partition", "msg_offset", "instant",
            F.first("instant").over(upto).alias("first_instant"), F.sum("amount").over(upto).alias("total"),
        )
        written = changed.sparkSession.read.schema(_ROWS).parquet(write_batch_attempt(rows, f"{root}/rows", batch_id))
        last = F.max_by(F.struct("first_instant", "total"), F.struct(*_ORDER))
        slices = written.groupBy(*_GROUP, "batch").agg(last.alias("last")).select(*_GROUP, "batch", "last.*")
        write_batch_attempt(slices, f"{root}/slices", batch_id)

    return _start(_messages_of(*_GROUP)(keyed), write, checkpoint, trigger)


def read_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per accepted message so far: the totals of its category, instant and month number up to it."""
    slices = read_batches(spark, f"{root}/slices", [*_GROUP, "batch", "first_instant", "total"], _schema(spark, _SLICES))
    newest = slices.groupBy(*_GROUP).agg(F.max_by(F.struct("batch", "first_instant", "total"), "batch").alias("now")).select(*_GROUP, "now.*")
    upto = Window.partitionBy("kind", "key").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = newest.select(
        *_GROUP, "batch", F.first("first_instant").over(upto).alias("first"), F.coalesce(F.sum("total").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("carry")
    )
    rows = read_batches(spark, f"{root}/rows", [*_GROUP, "batch", "topic_partition", "msg_offset", "instant", "total"], _schema(spark, _ROWS))
    # Rows of an earlier batch whose slice was written anew find no partner.
    rows = rows.join(carried, [*_GROUP, "batch"])

    def of(kind: str, value: Column) -> Column:
        return F.max(F.when(F.col("kind") == kind, value))

    total = F.col("carry") + F.col("total")
    return rows.groupBy("topic_partition", "msg_offset").agg(
        of("category", F.when(F.col("key") != "", F.expr("substring(key, 2)"))).alias("category"),
        of("category", utc_date(F.col("first"))).alias("category_first_date"),
        of("category", total).alias("category_total"),
        F.max("instant").alias("instant"),
        of("instant", total).alias("instant_total"),
        F.max(F.month("instant")).cast("int").alias("month"),
        of("month", F.year("first")).cast("int").alias("month_first_year"),
        of("month", total).alias("month_total"),
    )


def keep_late_records(
    messages: DataFrame, root: str, checkpoint: str, trigger: dict, slice_width: int = DEFAULT_SLICE_WIDTH
) -> StreamingQuery:
    """Keep daily totals and late messages below ``root``; see ``read_late_records``.

    For each slice and day, messages that are late within their slice are counted. The others are the steps of a
    staircase of growing dates; a later date in an earlier slice makes late those steps that lie below it.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        earlier = Window.partitionBy("slice").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, -1)
        late = F.coalesce(F.col("instant") < F.col("before"), F.lit(False))
        rows = changed.select("slice", F.inline("rows")).withColumn("before", F.max("instant").over(earlier))
        days = rows.groupBy("slice", F.lit(batch_id).cast("long").alias("batch"), utc_date(F.col("instant")).alias("transaction_date")).agg(
            F.count("*").alias("messages"),
            F.count_if(late).alias("late"),
            F.sum("amount").alias("sales"),
            F.collect_list(F.when(~late, F.col("instant"))).alias("steps"),
            F.max("instant").alias("latest"),
        )
        write_batch_attempt(days, f"{root}/days", batch_id)

    return _start(_messages_of("slice")(_positions(messages, slice_width)), write, checkpoint, trigger)


def read_late_records(spark: SparkSession, root: str) -> DataFrame:
    """Per sale day so far: messages, those that arrived after a later-dated message, and sales."""
    schema = _schema(spark, _DAYS)
    days = read_batches(spark, f"{root}/days", schema.names, schema)
    newest = days.groupBy("slice", "batch").agg(F.max("latest").alias("latest")).groupBy("slice").agg(F.max_by(F.struct("batch", "latest"), "batch").alias("now"))
    # One row per slice: a window without partitioning stays small.
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = newest.select("slice", "now.batch", F.max("now.latest").over(earlier).alias("before"))
    below = F.size(F.filter("steps", lambda step: step < F.col("before")))
    return days.join(before, ["slice", "batch"]).groupBy("transaction_date").agg(
        F.sum("messages").alias("messages"),
        F.sum(F.col("late") + F.when(F.col("before").isNull(), 0).otherwise(below)).alias("late_messages"),
        F.sum("sales").alias("total_sales"),
    )


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema
