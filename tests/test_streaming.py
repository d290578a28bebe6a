"""Streaming jobs run to completion equal their reference queries (and the batch jobs)."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_frame
from tests.messages import body, message_frame
from txstream.operators import latest
from txstream.operators.decode import decode_rejects
from txstream.plans import streams
from txstream.plans.reference_sql import reference_sql
from txstream.session import new_run_dir
from txstream.sources.batches import read_batches
from txstream.sources.tables import read_messages
from txstream.sources.topic import append_log
from txstream.streaming import jobs

POSITION = ["topic_partition", "msg_offset"]


@pytest.mark.parametrize("first_share", [0.0, 0.3, 1.0])
def test_restart_at_any_point_gives_one_run(spark, data_root, first_share):
    tables_dir = f"{data_root}/sf0.001"
    expected = duckdb_frame(tables_dir, reference_sql("restart_from_checkpoint"))
    got = streams.restart_from_checkpoint(spark, tables_dir, first_share=first_share)
    assert_same_rows(got, expected, ["transaction_date"])


def test_fanout_job_reports_every_target(spark, data_root):
    out = streams.sales_fanout_job(spark, f"{data_root}/sf0.001", preview_rows=1)
    got = {r["target"]: r for r in out.collect()}
    assert set(got) == {"transactions", "sales_per_category", "sales_per_day", "sales_per_month", "transactions_index"}
    expected = duckdb_frame(f"{data_root}/sf0.001", reference_sql("transactions_upsert"))
    assert got["transactions"]["rows"] == len(expected)


def test_fanout_finds_the_latest_versions_once(spark, data_root, monkeypatch):
    found, latest_by_key, tables_dir = [], latest.latest_by_key, f"{data_root}/odd"
    monkeypatch.setattr(latest, "latest_by_key", lambda *args: found.append(args) or latest_by_key(*args))
    kept = set(spark.sparkContext._jsc.getPersistentRDDs())
    tables = streams._fan_out(spark, tables_dir)
    assert len(found) == 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= kept
    monkeypatch.undo()
    expected = duckdb_frame(tables_dir, reference_sql("stream_transactions_upsert"))
    assert_same_rows(tables["transactions"].read(), expected, ["transaction_id"])
    expected = duckdb_frame(tables_dir, reference_sql("stream_document_index"))
    assert_same_rows(tables["transactions_index"].read(), expected, ["doc_id"], ("source_json",))
    # Rejected messages keep their bodies.
    rejects = decode_rejects(read_messages(spark, tables_dir))
    quarantine = read_batches(spark, tables["transactions"].root.replace("/transactions", "/quarantine"), rejects.columns, rejects.schema)
    assert quarantine.count() == rejects.count() > 0 and quarantine.exceptAll(rejects).isEmpty()


def test_seen_deliveries_are_kept_on_disk_in_small_parts(spark, monkeypatch):
    root, started = new_run_dir(spark, "test-dedup"), []
    append_log(message_frame(spark, [body(), body(), body(transactionId="t2")], keys=[b"k", b"k", b"k"]), f"{root}/sale_messages.parquet")
    dedup = jobs.dedup_deliveries
    monkeypatch.setattr(jobs, "dedup_deliveries", lambda *args: started.append(dedup(*args)) or started[0])
    assert sorted(r.msg_offset for r in streams.stream_dedup_deliveries(spark, root).collect()) == [0, 2]
    state = started[0].lastProgress["stateOperators"][0]
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert state["numShufflePartitions"] == 4 * spark.sparkContext.defaultParallelism
