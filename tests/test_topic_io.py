"""Publishing to a file-backed topic, and resuming a consumer group from its commits."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import duckdb_frame
from txstream.operators.documents import encode_messages
from txstream.plans.offsets import resume_from_committed_offsets
from txstream.plans.reference_sql import reference_sql
from txstream.schema import KEYED_TRANSACTION_SCHEMA
from txstream.session import new_run_dir
from txstream.sources.topic import publish_files


def test_published_versions_of_a_key_share_a_partition(spark):
    # Made-up rows: three versions of one id and a few others.
    rows = [(f"t{i % 4}", "c", None, "p", "n", "Audio", 1.0, 1, "b", "USD", "wallet", float(i)) for i in range(12)]
    path = new_run_dir(spark, "test-publish")
    publish_files(encode_messages(spark.createDataFrame(rows, KEYED_TRANSACTION_SCHEMA)), path, partitions=5)
    landed = spark.read.parquet(path)
    assert landed.count() == 12
    per_key = landed.groupBy("msg_key").agg(F.countDistinct("topic_partition").alias("n")).collect()
    assert all(r["n"] == 1 for r in per_key)


def test_resume_writes_output_then_commits_next_positions(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    root = new_run_dir(spark, "test-resume")
    out = resume_from_committed_offsets(spark, tables_dir, output_root=root)
    expected = duckdb_frame(tables_dir, reference_sql("resume_from_committed_offsets"))
    assert out.count() == len(expected)
    commits = {r["topic_partition"]: r["committed_offset"] for r in spark.read.parquet(f"{root}/commits").collect()}
    ends = duckdb_frame(
        tables_dir,
        "SELECT topic_partition, max(msg_offset) + 1 AS e FROM sale_messages "
        "WHERE topic_name = 'storefront.sales' GROUP BY ALL",
    )
    unread_partitions = set(commits)
    for p, e in zip(ends["topic_partition"], ends["e"]):
        if p in unread_partitions:
            assert commits[p] == e
