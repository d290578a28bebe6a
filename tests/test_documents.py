"""Documents, messages and reindexing: round trips and field-by-field checks."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from tests.compare import duckdb_frame
from txstream.functions.time import iso_utc_text, readable_text
from txstream.operators import documents
from txstream.operators.decode import decode_transactions
from txstream.plans.documents import tidy_category
from txstream.schema import INDEX_SCHEMA, KEYED_TRANSACTION_SCHEMA, MESSAGE_SCHEMA

UTC = datetime.timezone.utc


def _stored(spark):
    # Made-up stored rows, including nulls, an emoji and a quote.
    rows = [
        ("t1", "c1", datetime.datetime(2023, 12, 31, 23, 59, 59, 999000, tzinfo=UTC), "p1", "Item \U0001f600",
         "Audio", 10.0, 1, "B", "USD", "wallet", 10.0),
        ("t2", None, datetime.datetime(2024, 6, 8, 20, 17, 14, 158000, tzinfo=UTC), None, 'Say "hi"',
         " Kitchen ", None, None, None, None, None, None),
        ("t3", "c3", None, "p3", "x", "Toys", 1.5, 2, "B", "EUR", "debit_card", 3.0),
    ]
    return spark.createDataFrame(rows, KEYED_TRANSACTION_SCHEMA)


def test_documents_keep_every_field(spark):
    docs = {r["doc_id"]: json.loads(r["doc"]) for r in documents.encode_documents(_stored(spark)).collect()}
    assert docs["t1"]["transactionDate"] == 1704067199999
    assert len(docs["t2"]) == 12 and docs["t2"]["productBrand"] is None and docs["t2"]["productPrice"] == 0
    assert docs["t3"]["transactionDate"] is None
    assert docs["t1"]["productName"] == "Item \U0001f600"


def test_messages_decode_back_to_the_rows(spark):
    stored = _stored(spark)
    messages = documents.encode_messages(stored)
    body = json.loads(messages.filter("msg_key = encode('t2', 'UTF-8')").first()["msg_value"].decode())
    assert body["transactionDate"] == "2024-06-08T20:17:14.158000+0000"
    landed = messages.selectExpr(
        "'storefront.sales' AS topic_name", "0 AS topic_partition", "monotonically_increasing_id() AS msg_offset",
        "current_timestamp() AS msg_time", "msg_key", "msg_value",
    )
    landed = spark.createDataFrame(landed.rdd, MESSAGE_SCHEMA)
    back = {r["transaction_id"]: r for r in decode_transactions(landed).collect()}
    original = {r["transaction_id"]: r for r in stored.collect()}
    assert set(back) == {"t1", "t2"}  # t3 has no date
    for tid, row in back.items():
        for column in KEYED_TRANSACTION_SCHEMA.names:
            want = original[tid][column]
            if column in ("product_price", "total_amount") and want is None:
                want = 0.0
            if column == "product_quantity" and want is None:
                want = 0
            assert row[column] == want, (tid, column)


def _index(spark):
    # Made-up documents with every date spelling.
    docs = [
        ("a", '{"transactionDate":1704067199999,"productCategory":" Audio ","productPrice":42.0,"x":[1,2]}'),
        ("b", '{"transactionDate":"Sat Jun 08 20:17:14 UTC 2024","productCategory":"Audio"}'),
        ("c", '{"transactionDate":"2024-06-08T20:17:14"}'),
        ("d", '{"transactionDate":null}'),
        ("e", '{"productCategory":"Toys"}'),
        ("f", '{"transactionDate":1704067199999.5}'),
        ("g", '{"transactionDate":"soon"}'),
    ]
    return spark.createDataFrame(docs, INDEX_SCHEMA)


def test_reindex_rewrites_only_integer_dates(spark):
    for rewrite, formatter in ((documents.reindex_readable_date, readable_text), (documents.reindex_iso_date, iso_utc_text)):
        source = _index(spark)
        new_index, unconverted = rewrite(source)
        got = {r["doc_id"]: json.loads(r["source_json"]) for r in new_index.collect()}
        before = {r["doc_id"]: json.loads(r["source_json"]) for r in source.collect()}
        assert set(got) == set(before)
        expected_a = spark.range(1).select(formatter(F.timestamp_millis(F.lit(1704067199999)))).first()[0]
        assert got["a"]["transactionDate"] == expected_a
        assert {k: v for k, v in got["a"].items() if k != "transactionDate"} == {
            k: v for k, v in before["a"].items() if k != "transactionDate"
        }
        assert got["f"]["transactionDate"] == expected_a
        for k in "bcdeg":
            assert got[k] == before[k]
        assert {r["doc_id"] for r in unconverted.collect()} == set("bcdeg")
    assert expected_a in ("Sun Dec 31 23:59:59 UTC 2023", "2023-12-31T23:59:59")


def test_date_audit_classes(spark):
    got = {r["date_format"]: r["documents"] for r in documents.date_format_audit(_index(spark)).collect()}
    assert got == {
        "epoch_millis": 1, "readable_text": 1, "iso_text": 1, "null": 1, "missing": 1, "other_number": 1, "other_text": 1,
    }


def test_caller_rewrite_changes_only_its_field(spark):
    out = {r["doc_id"]: json.loads(r["source_json"]) for r in documents.reindex(_index(spark), tidy_category).collect()}
    assert out["a"]["productCategory"] == "audio" and out["a"]["x"] == [1, 2]
    assert out["e"]["productCategory"] == "toys"


def test_reconciliation_field_by_field(spark):
    stored = _stored(spark)
    docs = documents.encode_documents(stored).withColumnRenamed("doc", "source_json")
    changed = docs.filter("doc_id <> 't2'").unionByName(
        spark.createDataFrame([("t2", '{"transactionDate":"2024-06-08T20:17:14","customerId":null}'), ("z", "{}")], INDEX_SCHEMA)
    )
    got = {r["transaction_id"]: (r["status"], r["differing_fields"]) for r in documents.reconcile(stored, changed).collect()}
    assert got["z"] == ("index_only", [])
    assert got["t2"][0] == "differs"
    assert got["t2"][1] == sorted(["transaction_date", "transaction_id", "product_name", "product_category"])
    assert "t1" not in got and "t3" not in got
    only_table = {r["transaction_id"]: r["status"] for r in documents.reconcile(stored, changed.filter("doc_id = 'z'")).collect()}
    assert only_table["t1"] == "table_only"


def test_a_text_is_not_the_number_it_spells(spark):
    stored = _stored(spark).where("transaction_id = 't1'")
    doc = json.loads(documents.encode_documents(stored).first()["doc"])
    changed = doc | {"productPrice": str(doc["productPrice"]), "currency": 7, "paymentMethod": ["x"]}
    docs = spark.createDataFrame([("t1", json.dumps(changed))], INDEX_SCHEMA)
    assert [r["differing_fields"] for r in documents.reconcile(stored, docs).collect()] == [["currency", "payment_method", "product_price"]]


def test_encode_documents_matches_reference(spark, data_root):
    from tests.compare import assert_same_rows
    from txstream.plans.documents import encode_documents
    from txstream.plans.reference_sql import reference_sql

    tables_dir = f"{data_root}/sf0.01"
    expected = duckdb_frame(tables_dir, reference_sql("encode_documents"))
    assert_same_rows(encode_documents(spark, tables_dir), expected, ["doc_id"], ("doc",))


def test_documents_that_are_no_objects_are_copied(spark):
    from txstream.operators.documents import reindex

    docs = [("a", "[1,2]"), ("b", "7"), ("c", "no json"), ("d", None)]
    copied = reindex(spark.createDataFrame(docs, "doc_id string, source_json string"), lambda field, value: value)
    assert sorted(map(tuple, copied.collect())) == docs


def test_date_audit_of_other_values(spark):
    dates = ["true", "[1]", '{"a": 1}', "5.0", "5e3", "17", "99999999999999999999999"]
    docs = spark.createDataFrame([(str(i), f'{{"transactionDate": {date}}}') for i, date in enumerate(dates)], "doc_id string, source_json string")
    got = {r["date_format"]: r["documents"] for r in documents.date_format_audit(docs).collect()}
    assert got == {"other_value": 3, "other_number": 2, "epoch_millis": 2}


def test_split_documents_drop_keep_and_number_with_unique_ids(spark):
    # Made-up documents: a list of parts separated by commas stands for the split.
    rows = [("a", "x"), ("a/1", "y"), ("b", "p,q"), ("b/2", "r"), ("gone", ""), ("none", None), ("b/2/0", "s"), ("c/1", "t,u")]
    docs = spark.createDataFrame(rows, "doc_id string, source_json string")
    out = documents.split_documents(docs, lambda text: F.when(text != "", F.split(text, ",")))
    assert {tuple(r) for r in out.collect()} == {
        ("a", "x"), ("a/1/0", "y"), ("b/1", "p"), ("b/2", "q"), ("b/2/0", "r"), ("b/2/0/0", "s"), ("c/1/1", "t"), ("c/1/2", "u"),
    }


def test_sale_documents_are_cut_into_product_and_sale(spark):
    # Made-up documents: a sale, one without product fields, an empty object, and two that are no objects.
    rows = [
        ("1", '{"customerId":"c","productId":"p","productName":null,"totalAmount":2.5}'),
        ("2", '{"customerId":"c"}'),
        ("3", "{}"),
        ("4", "[1]"),
        ("5", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id string, source_json string")
    out = {r.doc_id: json.loads(r.source_json) for r in documents.split_documents(docs, documents.product_and_sale_parts).collect()}
    assert out == {
        "1/1": {"productId": "p", "productName": None},
        "1/2": {"customerId": "c", "productId": "p", "totalAmount": 2.5},
        "2": {"customerId": "c"},
    }
