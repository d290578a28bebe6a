"""The search index sink against a recorded transport (no index server is started), and the load with field types."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from txstream.schema import INDEX_SCHEMA
from txstream.operators.documents import all_pages, in_order, misfit_fields
from txstream.plans.documents import search_all_pages
from txstream.session import new_run_dir
from txstream.sources.search_index import bulk_lines, index_documents


def test_bulk_lines_name_index_and_id(spark):
    docs = spark.createDataFrame([("t1", '{"a":1}'), ("t2", '{"b":null}')], INDEX_SCHEMA)
    rows = {r["doc_id"]: r for r in bulk_lines(docs, "transactions").collect()}
    assert json.loads(rows["t1"]["action"]) == {"index": {"_index": "transactions", "_id": "t1"}}
    assert rows["t2"]["source"] == '{"b":null}'


class RecordedIndex:
    """Answers as a bulk interface would, and notes the ids of each request in a file of its own.

    Ids that start with "bad" are refused; "busy" ones and each task's first request fail once.
    """

    def __init__(self, folder: str):
        self.folder, self.calls = folder, 0

    def __call__(self, body: bytes) -> dict:
        lines = [json.loads(line) for line in body.decode().splitlines()]
        ids = [line["index"]["_id"] for line in lines[::2]]
        assert len(lines) == 2 * len(ids)
        with open(f"{self.folder}/{time.time_ns()}-{os.getpid()}", "w") as note:
            json.dump(ids, note)
        self.calls += 1
        if self.calls == 1:
            raise ConnectionError("made up for the test")
        busy = self.calls == 2
        status = [400 if i.startswith("bad") else 429 if busy and i.startswith("busy") else 201 for i in ids]
        return {"errors": max(status) > 201, "items": [{"index": {"status": s, "error": {"type": "mapper"} if s == 400 else None}} for s in status]}


def test_only_documents_that_failed_are_sent_again(spark, tmp_path):
    docs = spark.createDataFrame([("a", '{"x":\n1}'), ("bad1", "{}"), ("busy1", "{}"), ("b", "{}"), ("none", None)], INDEX_SCHEMA).coalesce(1)
    refused = index_documents(docs, RecordedIndex(str(tmp_path)), "sales", pause=0.0)
    path = new_run_dir(spark, "dead-letters")
    refused.write.parquet(path)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("bad1", "{}", '{"type": "mapper"}'), ("none", None, "no document")]
    requests = [json.loads(p.read_text()) for p in sorted(tmp_path.iterdir())]
    assert requests == [["a", "bad1", "busy1", "b"], ["a", "bad1", "busy1", "b"], ["busy1"]]


FITS = {"productPrice": 3, "productQuantity": 3.0, "transactionDate": "2024-02-29T00:00:00", "currency": None, "other": [1]}


@pytest.mark.parametrize(
    ("document", "expected"),
    [
        (json.dumps(FITS), []),
        (json.dumps(FITS | {"transactionDate": 1704067199999}), []),
        (json.dumps(FITS | {"transactionDate": "2024-02-30T00:00:00", "productQuantity": 2**31}), ["productQuantity", "transactionDate"]),
        (json.dumps(FITS | {"productQuantity": 1.5, "currency": 4, "totalAmount": "3.5"}), ["currency", "productQuantity", "totalAmount"]),
        (json.dumps(FITS | {"productBrand": {"a": 1}, "transactionDate": True, "productPrice": -1e300}), ["productBrand", "transactionDate"]),
        ("[1]", None),
        ("not json", None),
        ("null", None),
        ("{}", []),
    ],
)
def test_fields_that_do_not_fit(spark, document, expected):
    row = spark.createDataFrame([(document,)], "source_json string").select(misfit_fields(F.col("source_json"))).first()
    assert row[0] == expected


def test_every_document_has_a_place_on_a_page(spark, data_root):
    for tables_dir in (f"{data_root}/odd", f"{data_root}/sf0.001"):
        ids = sorted((r.doc_id.encode(), r.source_json) for r in spark.read.parquet(f"{tables_dir}/index_docs.parquet").collect())
        found = sorted((r.page, r.position, r.doc_id.encode(), r.source_json) for r in search_all_pages(spark, tables_dir, 7).collect())
        assert found == [(i // 7 + 1, i % 7 + 1, *row) for i, row in enumerate(ids)]


def test_an_empty_index_has_no_pages(spark):
    assert all_pages(in_order(spark.createDataFrame([], INDEX_SCHEMA))).count() == 0
