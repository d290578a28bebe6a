"""Jobs over consumer-group positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txstream.operators import offsets
from txstream.operators.decode import decode_transactions
from txstream.plans.common import start
from txstream.schema import SALES_TOPIC
from txstream.session import new_run_dir
from txstream.sources.batches import read_batches, write_batch_attempt
from txstream.sources.offset_replay import replay_unread
from txstream.sources.tables import read_messages, read_table

DEFAULT_GROUP = "sales-analytics"
# Messages in one batch of a replay: some hundred GB of sales.
MAX_OFFSETS = 1_000_000_000


def consumer_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unread messages per consumer group and topic partition."""
    start(spark)
    return offsets.consumer_lag(read_messages(spark, tables_dir), read_table(spark, tables_dir, "consumer_offsets"))


def resume_from_committed_offsets(
    spark: SparkSession, tables_dir: str, group_id: str = DEFAULT_GROUP, output_root: str | None = None
) -> DataFrame:
    """Decode what the group has not read, write it, then commit the new positions.

    The end of each partition is fixed first: messages that arrive meanwhile are
    neither written nor committed. A failure before the commit makes the next run
    read the same messages again. Output and commits go below ``output_root``, by
    default a fresh folder in the shared checkpoint folder.
    """
    start(spark)
    root = output_root or new_run_dir(spark, "resume")
    messages = read_messages(spark, tables_dir).filter(F.col("topic_name") == SALES_TOPIC)
    unread = offsets.unread_messages(messages, read_table(spark, tables_dir, "consumer_offsets"), group_id)
    offsets.next_commits(unread, group_id).write.parquet(f"{root}/ends")
    ends = spark.read.parquet(f"{root}/ends")
    decode_transactions(offsets.before(unread, ends)).write.parquet(f"{root}/transactions")
    ends.write.parquet(f"{root}/commits")
    return spark.read.parquet(f"{root}/transactions")


def replay_unread_sales(
    spark: SparkSession,
    tables_dir: str,
    group_id: str = DEFAULT_GROUP,
    max_offsets: int = MAX_OFFSETS,
    output_root: str | None = None,
) -> DataFrame:
    """Decode what the group has not read in offset order and bounded batches; report each batch's progress.

    Returns a row per batch and topic partition: the offsets ``from_offset`` to ``until_offset`` (not
    included), and the accepted ``transactions`` among them, which are written below ``output_root``. Called
    again with the same folder, it goes on where it was stopped, and takes what has arrived since.
    """
    start(spark)
    root = output_root or new_run_dir(spark, "replay")
    messages = read_messages(spark, tables_dir).filter(F.col("topic_name") == SALES_TOPIC)

    schema = decode_transactions(messages).withColumn("batch", F.lit(0).cast("long")).schema

    def decode(batch: DataFrame, number: int) -> None:
        rows = decode_transactions(batch).withColumn("batch", F.lit(number).cast("long"))
        write_batch_attempt(rows, f"{root}/transactions", number)

    commits = read_table(spark, tables_dir, "consumer_offsets")
    progress = replay_unread(messages, commits, group_id, root, decode, max_offsets).drop("topic_name")
    written = read_batches(spark, f"{root}/transactions", schema.names, schema)
    counts = written.groupBy("batch", "topic_partition").agg(F.count(F.lit(1)).alias("transactions"))
    return progress.join(counts, ["batch", "topic_partition"], "left").fillna(0, ["transactions"])
