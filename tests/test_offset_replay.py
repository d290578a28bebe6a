"""Replaying the landed log by offsets, in bounded batches that survive a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txstream.operators.offsets import backlog, cut_backlog, cut_by_messages
from txstream.plans.offsets import replay_unread_sales, resume_from_committed_offsets
from txstream.session import new_run_dir
from txstream.sources.offset_replay import read_progress, replay_unread

LOG = "topic_name string, topic_partition int, msg_offset long"
COMMITS = "group_id string, topic_name string, topic_partition int, committed_offset long"


# Made-up logs: partition 0 with gaps, 1 long, 2 read to its end, 3 without a commit.
def made_up_log(spark, until=40):
    rows = [("t", 0, o) for o in range(0, 20, 3)] + [("t", 1, o) for o in range(until)]
    return spark.createDataFrame(rows + [("t", 2, 5), ("t", 3, 100)], LOG)


def made_up_commits(spark):
    return spark.createDataFrame([("g", "t", 0, 4), ("g", "t", 1, 10), ("g", "t", 2, 6), ("other", "t", 3, 101)], COMMITS)


def test_batches_are_bounded_and_cover_the_backlog_once(spark):
    unread = backlog(made_up_log(spark), made_up_commits(spark), "g")
    assert {tuple(r)[1:] for r in unread.collect()} == {(0, 4, 19), (1, 10, 40), (3, 100, 101)}
    for limit in (1, 7, 10, 46, 1000):
        plan = [r.asDict() for r in cut_backlog(unread, limit).collect()]
        for number in {r["batch"] for r in plan}:
            taken = sum(r["until_offset"] - r["from_offset"] for r in plan if r["batch"] == number)
            assert taken <= limit + 3
        for partition, low, high in ((0, 4, 19), (1, 10, 40), (3, 100, 101)):
            ranges = sorted((r["batch"], r["from_offset"], r["until_offset"]) for r in plan if r["topic_partition"] == partition)
            ends = [low, *(until for _, _, until in ranges)]
            assert [start for _, start, _ in ranges] == ends[:-1] and ends[-1] == high


def test_gaps_between_offsets_make_no_batches(spark):
    # Made-up log: three blocks of ten messages, far apart.
    far = [("t", p, block * 10**15 + o) for p in (0, 1) for block in range(3) for o in range(10)]
    log = spark.createDataFrame(far, LOG)
    handed = {}

    def process(batch, number):
        handed[number] = [(r.topic_partition, r.msg_offset) for r in batch.collect()]

    replay_unread(log, made_up_commits(spark).limit(0), "g", new_run_dir(spark, "test-replay"), process, 20)
    assert sorted(handed) == [0, 1, 2]
    assert all(len(messages) <= 22 for messages in handed.values())
    assert sorted(m for messages in handed.values() for m in messages) == sorted(row[1:] for row in far)
    whole = cut_by_messages(backlog(log, made_up_commits(spark).limit(0), "g"), log, 60).collect()
    assert sorted(tuple(r) for r in whole) == [(0, "t", p, 0, 2 * 10**15 + 10) for p in (0, 1)]


def test_a_stopped_replay_goes_on_after_its_last_commit(spark):
    root, handed = new_run_dir(spark, "test-replay"), {}

    def process(batch, number):
        handed[number] = sorted((r.topic_partition, r.msg_offset) for r in batch.collect())
        if number == 2 and len(handed) == 3 and "stopped" not in handed:
            handed["stopped"] = True
            raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError, match="stopped for the test"):
        replay_unread(made_up_log(spark), made_up_commits(spark), "g", root, process, 12)
    assert read_progress(spark, root).agg(F.max("batch")).first()[0] == 1
    # More messages land before the restart.
    replay_unread(made_up_log(spark, until=60), made_up_commits(spark), "g", root, process, 12)
    del handed["stopped"]
    got = [message for number in sorted(handed) for message in handed[number]]
    expected = [(0, o) for o in range(6, 20, 3)] + [(1, o) for o in range(10, 60)] + [(3, 100)]
    assert sorted(got) == expected
    for partition in (0, 1):
        offsets = [o for p, o in got if p == partition]
        assert offsets == sorted(offsets)
    finished = replay_unread(made_up_log(spark, until=60), made_up_commits(spark), "g", root, process, 12)
    assert finished.agg(F.max("batch")).first()[0] == max(handed)


def test_nothing_unread_gives_no_batches(spark):
    empty = made_up_log(spark).limit(0)
    finished = replay_unread(empty, made_up_commits(spark), "g", new_run_dir(spark, "test-replay"), None, 5)
    assert finished.count() == 0


def test_bounded_batches_decode_what_one_read_decodes(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    root = new_run_dir(spark, "test-replay")
    progress = replay_unread_sales(spark, tables_dir, max_offsets=150, output_root=root).collect()
    assert len({r.batch for r in progress}) > 1
    assert sum(r.transactions for r in progress) == resume_from_committed_offsets(spark, tables_dir).count()
