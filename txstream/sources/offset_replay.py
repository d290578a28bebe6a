"""Replay of a landed message log in offset order, in batches of a bounded size.

A file stream takes the log's files as they come. This replay goes by offsets instead, as a consumer of the
topic does: it starts at a consumer group's committed positions, reads every partition upwards, and commits
the new positions after each batch. Stopped at any point, it goes on after its last commit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txstream.operators import offsets
from txstream.sources.batches import read_batches, write_batch_attempt

PROGRESS_SCHEMA = "batch long, topic_name string, topic_partition int, from_offset long, until_offset long"


def read_progress(spark, root: str) -> DataFrame:
    """The offset ranges that the replay below ``root`` has finished, a row per batch and topic partition."""
    schema = spark.createDataFrame([], PROGRESS_SCHEMA).schema
    return read_batches(spark, f"{root}/progress", schema.names, schema)


def replay_unread(
    messages: DataFrame,
    commits: DataFrame,
    group_id: str,
    root: str,
    process: Callable[[DataFrame, int], None],
    max_offsets: int,
) -> DataFrame:
    """Hand all messages that ``group_id`` has not read to ``process``, about ``max_offsets`` at a time.

    Only offsets that hold a message count, so gaps in the log make no batches of their own.
    ``process(batch, number)`` gets numbers that count up from 0, also over restarts with the same ``root``.
    A batch whose commit is missing is handed out again under its number, perhaps with more messages: what
    ``process`` writes under a number must replace what stood there. The end of the log is fixed when the
    replay starts; later messages are left to the next one. Returns the finished ranges.
    """
    spark = messages.sparkSession
    finished = read_progress(spark, root)
    own = finished.select(F.lit(group_id).alias("group_id"), "topic_name", "topic_partition", F.col("until_offset").alias("committed_offset"))
    known = commits.select(own.columns).unionByName(own)
    last = finished.agg(F.max("batch")).first()[0]
    first = 0 if last is None else last + 1

    plan = offsets.cut_by_messages(offsets.backlog(messages, known, group_id), messages, max_offsets)
    path = write_batch_attempt(plan, f"{root}/plans", first)
    plan = spark.read.schema(plan.schema).parquet(path)
    batches = plan.agg(F.max("batch")).first()[0]
    for number in range(0 if batches is None else batches + 1):
        ranges = plan.filter(F.col("batch") == number)
        process(offsets.within(messages, ranges), first + number)
        done = ranges.withColumn("batch", F.lit(first + number).cast("long"))
        write_batch_attempt(done.coalesce(1), f"{root}/progress", first + number)
    return read_progress(spark, root)
