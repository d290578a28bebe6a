"""The filter audit against a plain version that applies the filters one by one, over several cuts into batches."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from txstream.llm.filter_audit import audit_filters, document_stream

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def fails(doc: tuple, least: dict) -> str:
    text = doc[1] or ""
    words = WORD.findall(text)
    checks = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": least[text] < doc[0],
    }
    return "".join(name for name, failed in checks.items() if failed)


def expected(docs: list[tuple], labels: dict) -> dict:
    least = {}
    for doc_id, text, _ in docs:
        least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    failed = {doc: fails(doc, least) for doc in docs}
    found, sums = {}, {}
    for part in {source or "" for _, _, source in docs}:
        members = [doc for doc in docs if (doc[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in failed[d]]
                left = [d for d in left if name not in failed[d]]
                found[part, order, step] = [
                    len(left),
                    len(out),
                    sum(name in failed[d] for d in members) - len(out),
                    sum(failed[d] == name for d in members),
                    sum(labels.get(d[0], (0, 0))[0] == 1 for d in out),
                    sum(labels.get(d[0], (0, 0))[1] == 1 for d in out),
                ]
                sums[part, name] = sums.get((part, name), 0) + len(out)
    return {key: (*row, sums[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def sample() -> tuple[list[tuple], dict]:
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefé", k=draw.randint(2, 6))) for _ in range(300)]
    texts = [None, "", " \n", "SHOUT " * 60, "a # b"]
    texts += [" ".join(draw.choices(vocabulary[: draw.choice([20, 300])], k=draw.randint(20, 90))) + draw.choice(["", " $", " TITLE" * 9]) for _ in range(60)]
    docs = [(i, draw.choice(texts), draw.choice(["a", "b", None])) for i in range(300)]
    draw.shuffle(docs)
    return docs, {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 300, 2)}


@pytest.mark.parametrize("files", [1, 5])
def test_report_equals_filters_applied_in_turn(spark, tmp_path, files):
    docs, labels = sample()
    path = f"{tmp_path}/documents.parquet"
    spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 as part", "2 as n").repartition(files).write.parquet(path)
    stream, n_docs = document_stream(spark, path, batches=files)
    report = audit_filters(stream, spark.createDataFrame([(i, *r) for i, r in labels.items()], "doc_id long, quality int, toxic int"), n_docs)
    assert {(r.part, r.filter_order, r.step): tuple(r[m] for m in MEASURES) for r in report.collect()} == expected(docs, labels)


def test_empty_tables(spark, tmp_path):
    path = f"{tmp_path}/documents.parquet"
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(document_stream(spark, path)[0], labels, 0).count() == 0
