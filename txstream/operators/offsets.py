"""Consumer-group positions against the message log.

A commit names the next offset a group will read in a partition; messages at
or above it are unread, and a partition without a commit is unread from its
earliest offset. Commit tables are small (groups times partitions), so joins
against them are left to the planner, which broadcasts them after checking
their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POSITION = ["topic_name", "topic_partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """One commit per (group, topic, partition); repeated copies collapse."""
    return commits.groupBy("group_id", *_POSITION).agg(F.max("committed_offset").alias("committed_offset"))


def unread_messages(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Messages the group has not read yet."""
    mine = latest_commits(commits).filter(F.col("group_id") == F.lit(group_id)).drop("group_id")
    joined = messages.join(mine, _POSITION, "left")
    return joined.filter(
        F.col("committed_offset").isNull() | (F.col("msg_offset") >= F.col("committed_offset"))
    ).drop("committed_offset")


def next_commits(read: DataFrame, group_id: str) -> DataFrame:
    """Positions to commit after ``read`` messages were processed: last offset plus one."""
    return read.groupBy(*_POSITION).agg((F.max("msg_offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"), *_POSITION, "committed_offset", F.current_timestamp().alias("committed_at")
    )


def before(messages: DataFrame, ends: DataFrame) -> DataFrame:
    """Messages below the ``committed_offset`` that ``ends`` names for their partition."""
    limits = ends.select(*_POSITION, F.col("committed_offset").alias("_end"))
    return messages.join(limits, _POSITION).filter(F.col("msg_offset") < F.col("_end")).drop("_end")


def backlog(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Per partition of the log with unread offsets: ``from_offset`` and ``until_offset``, the second not included.

    Reads only the least and greatest offset of each partition, not the messages.
    """
    mine = latest_commits(commits).filter(F.col("group_id") == F.lit(group_id)).drop("group_id")
    ends = messages.groupBy(*_POSITION).agg(F.min("msg_offset").alias("_first"), F.max("msg_offset").alias("_last"))
    start = F.greatest("_first", "committed_offset")  # Of a missing commit, greatest takes no notice.
    return (
        ends.join(mine, _POSITION, "left")
        .select(*_POSITION, start.alias("from_offset"), (F.col("_last") + 1).alias("until_offset"))
        .filter("from_offset < until_offset")
    )


def cut_backlog(unread: DataFrame, max_offsets: int) -> DataFrame:
    """``unread`` ranges cut into batches of about ``max_offsets`` offsets, numbered by ``batch`` from 0.

    Every batch takes the same share of each partition, so that all partitions are read up at the same
    pace and end together. A batch exceeds ``max_offsets`` by one offset for each partition at most.
    Offsets have gaps, so a batch can hold fewer messages than offsets.
    """
    width = F.col("until_offset") - F.col("from_offset")
    batches = unread.agg(F.ceil(F.sum(width) / F.lit(max_offsets)).cast("long")).scalar()
    numbered = unread.withColumn("batches", batches).select("*", F.explode(F.expr("sequence(0, batches - 1)")).alias("batch"))

    def cut(batch: str) -> Column:
        # As decimals: the product of two longs can exceed a long.
        return F.expr(f"from_offset + cast(until_offset - from_offset as decimal(19, 0)) * ({batch}) div batches")

    return numbered.select(
        "batch", *_POSITION, cut("batch").alias("from_offset"), cut("batch + 1").alias("until_offset")
    ).filter("from_offset < until_offset")


def cut_by_messages(unread: DataFrame, messages: DataFrame, max_messages: int) -> DataFrame:
    """``unread`` ranges cut as :func:`cut_backlog` does, but into batches of about ``max_messages`` messages.

    Gaps between offsets, however wide, add no batches. The cuts are approximate quantiles of each partition's
    offsets, off by a hundredth of a batch at most. Messages are counted only where the offsets exceed one batch.
    """
    width = (F.col("until_offset") - F.col("from_offset")).cast("decimal(20, 0)")
    if (unread.agg(F.sum(width)).first()[0] or 0) <= max_messages:
        return cut_backlog(unread, max_messages)
    waiting = within(messages, unread)
    batches = -(-waiting.count() // max_messages)
    shares = [number / batches for number in range(1, batches + 1)]
    quantiles = F.percentile_approx("msg_offset", shares, max(10_000, 100 * batches))
    ends = waiting.groupBy(*_POSITION).agg(quantiles.alias("_ends"))
    inner = F.transform(F.slice("_ends", 1, batches - 1), lambda last: last + 1)
    cuts = unread.join(ends, _POSITION).withColumn("_cuts", F.concat(F.array("from_offset"), inner, F.array("until_offset")))
    numbered = cuts.withColumn("batch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(batches - 1).cast("long"))))
    return numbered.select(
        "batch",
        *_POSITION,
        F.expr("_cuts[cast(batch as int)]").alias("from_offset"),
        F.expr("_cuts[cast(batch as int) + 1]").alias("until_offset"),
    ).filter("from_offset < until_offset")


def within(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages in ``ranges``, which hold one row per topic partition at most.

    The widest bounds of all ranges go to the scan, so that files and row groups outside them are skipped.
    """
    low, high = ranges.agg(F.min("from_offset"), F.max("until_offset")).first()
    near = messages.filter((F.col("msg_offset") >= F.lit(low)) & (F.col("msg_offset") < F.lit(high)))
    inside = (F.col("msg_offset") >= F.col("_from")) & (F.col("msg_offset") < F.col("_until"))
    limits = ranges.select(*_POSITION, F.col("from_offset").alias("_from"), F.col("until_offset").alias("_until"))
    return near.join(F.broadcast(limits), _POSITION).filter(inside).drop("_from", "_until")


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition of the log: commit, log end and unread messages.

    The commits of a partition cut its offsets into ranges. Each message is
    counted once, in its range; a group's unread messages are the ranges from its
    commit on. So the log is read once and not multiplied by the groups.
    """
    commits = latest_commits(commits)
    cuts = commits.groupBy(*_POSITION).agg(F.array_sort(F.collect_set("committed_offset")).alias("_cuts"))
    # The last commit at or below the message; null before the first.
    range_start = F.array_max(F.filter("_cuts", lambda cut: cut <= F.col("msg_offset")))
    ranges = (
        messages.select(*_POSITION, "msg_offset")
        .join(cuts, _POSITION, "left")
        .groupBy(*_POSITION, range_start.alias("_from"))
        .agg(F.count(F.lit(1)).alias("_messages"), (F.max("msg_offset") + 1).alias("_end"))
    )
    groups = commits.select("group_id").distinct()
    partitions = ranges.select(*_POSITION).distinct().withColumn("group_id", F.explode(groups.agg(F.collect_set("group_id")).scalar()))
    wanted = partitions.join(commits, ["group_id", *_POSITION], "left")
    unread = F.col("committed_offset").isNull() | (F.col("_from") >= F.col("committed_offset"))
    return wanted.join(ranges, _POSITION).groupBy("group_id", *_POSITION).agg(
        F.max("committed_offset").alias("committed_offset"),
        F.max("_end").alias("log_end_offset"),
        F.coalesce(F.sum(F.when(unread, F.col("_messages"))), F.lit(0)).alias("lag_messages"),
    )
