"""The live service against a recorded database and index: what it sends, and in which order."""

from __future__ import annotations

import json

import pytest

from tests.messages import golden_stream
from txstream.plans import merges, streams
from txstream.session import new_run_dir
from txstream.sources import search_index
from txstream.sources.jdbc import JdbcTarget
from txstream.sources.topic import append_log, read_log_stream
from txstream.streaming.live import LiveSettings, start_live

# Made-up addresses and credentials; nothing connects to them.
ENVIRONMENT = {
    "KAFKA_BROKERS": "broker:9092",
    "JDBC_URL": "jdbc:postgresql://database/sales",
    "DB_USERNAME": "writer",
    "DB_PASSWORD": "made-up",
    "SEARCH_URL": "http://search:9200",
}


def test_tables_are_created_first_and_every_target_is_fed(spark, monkeypatch):
    sent, staged, indexed = [], {}, {}
    monkeypatch.setattr(JdbcTarget, "execute", lambda self, spark, statements: sent.extend(statements))
    monkeypatch.setattr(JdbcTarget, "stage", lambda self, df, staging: staged.update({self.name: df.select(*self.schema.names).collect()}))

    def record(docs, url, index):
        indexed.update({r["doc_id"]: url for r in docs.collect()})
        return docs.limit(0)

    monkeypatch.setattr(search_index, "post_bulk", record)
    root = new_run_dir(spark, "live")
    append_log(golden_stream(spark), f"{root}/log")
    settings = LiveSettings.from_environment(ENVIRONMENT)
    start_live(read_log_stream(spark, f"{root}/log"), settings, root, {"availableNow": True}).awaitTermination()

    tables = ["transactions", "sales_per_category", "sales_per_day", "sales_per_month"]
    assert [s.split(" (")[0] for s in sent[:5]] == [f"CREATE TABLE IF NOT EXISTS {name}" for name in [*tables, "applied_batches"]]
    assert not any(s.startswith("CREATE") for s in sent[5:])
    assert {name for name in tables if any(s.startswith(f"INSERT INTO {name} ") for s in sent)} == set(tables)
    assert {r["transaction_id"]: r["total_amount"] for r in staged["transactions"]} == {
        "t1": 10.0, "t2": 320.0, "t3": 40.0, "t4": 80.0, "t5": 160.0, "t6": 640.0
    }
    assert {(r["year"], r["month"]): r["total_sales"] for r in staged["sales_per_month"]} == {
        (2023, 12): 10.0, (2024, 1): 460.0, (2024, 12): 160.0, (2023, 6): 640.0
    }
    assert indexed == dict.fromkeys(["t1", "t2", "t3", "t4", "t5", "t6"], "http://search:9200")


def test_closing_report_equals_the_single_streams(spark, data_root):
    tables_dir = f"{data_root}/odd"
    report = {r["target"]: (r["records"], r["total"]) for r in streams.live_sales_job(spark, tables_dir).collect()}
    amounts = {
        "transactions": (merges.transactions_upsert, "total_amount"),
        "sales_per_category": (merges.category_upsert, "total_sales"),
        "sales_per_day": (merges.day_additive_upsert, "total_sales"),
        "sales_per_month": (merges.month_upsert, "total_sales"),
        "document_index": (streams.stream_document_index, None),
    }
    assert set(report) == set(amounts)
    for name, (job, column) in amounts.items():
        rows = job(spark, tables_dir).collect()
        values = [r[column] if column else json.loads(r["source_json"]).get("totalAmount") for r in rows]
        total = sum(v for v in values if isinstance(v, (int, float)) and not isinstance(v, bool))
        assert report[name] == (len(rows), pytest.approx(total)), name
