"""Versions over time, lost sales, bucketed merges, index repairs and customer reports, on small made-up tables."""

from __future__ import annotations

import datetime
import json

import pytest

from tests.messages import T0, body, message_frame
from txstream.operators import documents, reports
from txstream.operators.decode import decode_transactions
from txstream.operators.history import lost_sales, transaction_history
from txstream.plans import documents as document_jobs
from txstream.plans import merges, streams, totals
from txstream.schema import KEYED_TRANSACTION_SCHEMA, RETRY_TOPIC
from txstream.session import new_run_dir
from txstream.sources.bucketed_table import BucketedTransactions
from txstream.sources.change_log import ChangeLogTable
from txstream.sources.tables import read_table


def _seconds(moment):
    return None if moment is None else int((moment.astimezone(datetime.timezone.utc) - T0).total_seconds())


def test_history_opens_a_version_only_on_change(spark):
    values = [
        body(totalAmount=1.0),
        body(totalAmount=1.0),  # delivered again
        body(totalAmount=2.0, productBrand=None),
        body(totalAmount=2.0, productBrand=None),
        body(totalAmount=1.0),  # back to the first values
        body(transactionId="t2"),
    ]
    rows = transaction_history(decode_transactions(message_frame(spark, values), keep_message_columns=True)).collect()
    found = {(r["transaction_id"], r["version"]): (_seconds(r["valid_from"]), _seconds(r["valid_to"]), r["total_amount"]) for r in rows}
    assert found == {("t1", 1): (0, 2, 1.0), ("t1", 2): (2, 4, 2.0), ("t1", 3): (4, None, 1.0), ("t2", 1): (5, None, 10.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_versions_are_the_latest_transactions(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    latest = totals.latest_transactions(spark, tables_dir)
    current = totals.transaction_history(spark, tables_dir).where("valid_to is null").select(*latest.columns)
    assert current.count() == latest.count()
    assert current.exceptAll(latest).isEmpty()


def test_only_sales_that_arrived_nowhere_are_lost(spark):
    ids = ["new", "arrived", "stored", "new"]
    retried = decode_transactions(
        message_frame(spark, [body(transactionId=i, totalAmount=float(n)) for n, i in enumerate(ids)], RETRY_TOPIC), RETRY_TOPIC
    )
    # The rejected message of "new" does not count as arrived.
    arrived = decode_transactions(message_frame(spark, [body(transactionId="arrived"), body(transactionId="new", totalAmount="n/a")]))
    stored = spark.createDataFrame([("stored",), ("NEW",)], "transaction_id string")
    assert [(r["transaction_id"], r["total_amount"]) for r in lost_sales(retried, arrived, stored).collect()] == [("new", 3.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_sales_are_new_to_the_table(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    recovered = merges.recover_retry_sales(spark, tables_dir)
    stored = read_table(spark, tables_dir, "stored_transactions")
    assert recovered.join(stored, "transaction_id", "left_semi").isEmpty()
    assert recovered.count() == recovered.select("transaction_id").distinct().count()


def test_a_merge_rewrites_only_the_buckets_it_touches(spark):
    stored = spark.createDataFrame(
        [(f"t{i}", "c", T0, "p", "n", "k", 1.0, 1, "b", "USD", "wallet", float(i)) for i in range(40)], KEYED_TRANSACTION_SCHEMA
    )
    table = BucketedTransactions(spark, new_run_dir(spark, "buckets"), buckets=8)
    table.write(stored)
    before = table.folders()
    batch = decode_transactions(message_frame(spark, [body(transactionId="t7", totalAmount=70.0), body(transactionId="t7", totalAmount=71.0)]))
    assert table.merge(batch.limit(0)) == []
    assert table.folders() == before
    touched = table.merge(batch)
    assert len(touched) == 1
    after = table.folders()
    assert {bucket for bucket in after if after[bucket] != before[bucket]} == set(touched)
    assert {r["transaction_id"]: r["total_amount"] for r in table.read().collect()} == {f"t{i}": 71.0 if i == 7 else float(i) for i in range(40)}


def test_index_repairs_compare_fields(spark):
    stored = spark.createDataFrame(
        [(i, "c", T0, "p", "n", "k", 1.0, 1, None, "USD", "wallet", 5.0) for i in ("same", "text", "extra", "missing", "new", "broken")],
        KEYED_TRANSACTION_SCHEMA,
    )
    wanted = {r["doc_id"]: json.loads(r["doc"]) for r in documents.encode_documents(stored).collect()}
    wanted["same"] = dict(reversed(wanted["same"].items())) | {"totalAmount": 5}
    wanted["text"]["transactionDate"] = "2024-06-01T00:00:00"
    wanted["extra"]["more"] = None
    del wanted["missing"]["productBrand"]
    texts = {i: json.dumps(doc, indent=1) for i, doc in wanted.items() if i != "new"} | {"gone": "{}", "broken": "[1"}
    docs = spark.createDataFrame([(i, 3, text) for i, text in texts.items()], "doc_id string, doc_version long, source_json string")
    repairs = documents.index_repairs(stored, docs)
    found = {r["doc_id"]: (r["action"], r["doc_version"], r["source_json"] is None) for r in repairs.collect()}
    changed = {i: ("index", 4, False) for i in ("text", "extra", "missing", "broken")}
    assert found == changed | {"new": ("index", 1, False), "gone": ("delete", None, True)}
    assert documents.index_repairs(stored, documents.apply_repairs(docs, repairs)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_index_needs_no_repair(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    repairs = document_jobs.repair_document_index(spark, tables_dir)
    repaired = documents.apply_repairs(read_table(spark, tables_dir, "index_docs"), repairs)
    stored = read_table(spark, tables_dir, "stored_transactions")
    assert repaired.count() == stored.count()
    assert documents.index_repairs(stored, repaired).isEmpty()


def test_cohorts_count_each_customer_once_a_month(spark):
    sales = [("a", "2024-01-31"), ("a", "2024-02-01"), ("a", "2024-02-09"), ("b", "2024-01-01"), ("c", "2024-12-31"), ("c", "2025-02-01"), (None, "2024-01-01"), ("d", None)]
    tx = spark.createDataFrame(sales, "customer_id string, day string").selectExpr("customer_id", "cast(day as timestamp) as transaction_date")
    rows = {(str(r[0]), r[1]): tuple(r[2:]) for r in reports.customer_cohort_retention(tx).collect()}
    assert rows == {
        ("2024-01-01", 0): (2, 2, 1.0),
        ("2024-01-01", 1): (2, 1, 0.5),
        ("2024-12-01", 0): (1, 1, 1.0),
        ("2024-12-01", 2): (1, 1, 1.0),
    }


def test_products_bought_together(spark):
    sales = [("a", "tea"), ("a", "tea"), ("a", "cup"), ("b", "tea"), ("b", "cup"), ("c", "tea"), ("d", "pot"), ("d", None), (None, "pot")]
    tx = spark.createDataFrame(sales, "customer_id string, product_name string")
    rows = {(r[0], r[1]): tuple(r[2:]) for r in reports.products_bought_together(tx, min_percent=50).collect()}
    assert rows == {("tea", "cup"): (2, pytest.approx(2 / 3), pytest.approx(4 / 3)), ("cup", "tea"): (2, 1.0, pytest.approx(4 / 3))}
    assert reports.products_bought_together(tx, min_percent=51).isEmpty()


def test_refresh_writes_only_documents_that_changed(spark, data_root):
    source = spark.createDataFrame(
        [("same", '{"transactionDate": 1704067199999, "a": 1}'), ("moved", '{"transactionDate": 1704067200000}'), ("new", "{}"), ("odd", "not json")],
        "doc_id string, source_json string",
    )
    copy = spark.createDataFrame(
        [("same", '{"a": 1.0, "transactionDate": "2023-12-31T23:59:59"}'), ("moved", '{"transactionDate": "2023-12-31T23:59:59"}'), ("odd", "not JSON"), ("gone", "{}")],
        source.schema,
    )
    found = {r.doc_id: r.change for r in documents.reindexed_changes(copy, source).collect()}
    assert found == {"moved": "changed", "new": "added", "odd": "changed"}
    # Over a whole run: the copy with the written documents is what a new copy would be.
    tables_dir = f"{data_root}/sf0.001"
    written = streams.refresh_reindexed_copy(spark, tables_dir)
    old, _ = documents.reindex_iso_date(spark.read.parquet(f"{tables_dir}/index_docs.parquet").select("doc_id", "source_json"))
    updated = old.join(written, "doc_id", "left_anti").unionByName(written.drop("change"))
    assert written.count() > 0
    assert documents.reindexed_changes(updated, streams.stream_document_index(spark, tables_dir)).count() == 0


def test_refresh_compares_once_and_writes_once(spark, data_root):
    texts = ['{"a": 1, "b": null}', '{"b": null, "a": 1.0}', '{"a": 1}', "1", "2", None, "[1", ""]
    pairs = [(f"{i}-{j}", held, now) for i, held in enumerate(texts) for j, now in enumerate(texts)]
    copy = spark.createDataFrame([(i, held) for i, held, _ in pairs], "doc_id string, source_json string")
    source = spark.createDataFrame([(i, now) for i, _, now in pairs] + [("0-2", texts[2]), (None, "{}")], copy.schema)
    changes = documents.reindexed_changes(copy, source)
    in_line = {f"{i}-{i}" for i in range(len(texts))} | {"0-1", "1-0"}
    expected = [(i, "changed") for i, _, _ in pairs if i not in in_line] + [("0-2", "changed"), (None, "added")]
    assert sorted(map(str, ((r.doc_id, r.change) for r in changes.collect()))) == sorted(map(str, expected))
    assert changes._jdf.queryExecution().optimizedPlan().toString().count("map_entries(") == 2

    written = streams.refresh_reindexed_copy(spark, f"{data_root}/sf0.001")
    roots = {path.partition("/changes/batch=0/")[0] for path in written.inputFiles()}
    assert len(roots) == 1
    copied = {r.doc_id: r.source_json for r in ChangeLogTable(spark, roots.pop()).read().collect()}
    assert written.count() > 0 and all(copied[r.doc_id] == r.source_json for r in written.collect())
