"""Importance resampling against a plain version that builds every feature as text."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from txstream.llm.resampling import LONGEST_WORD, WordDictionary, feature_buckets, importance_sample, resampled_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = ["Hello World, héllo!", None, "", " \n ", "a", "a b a b", "x" * 70 + " y " + "Z" * 300 + " " + "q" * 65, "İ Ä\x00Ö\x7fé 9"]


def features(text: str | None) -> list[str]:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    return words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % 10_000


def expected(docs: list[tuple], target: list[str | None]) -> list[tuple]:
    source = Counter(bucket(f) for _, text in docs for f in features(text))
    wanted = Counter(bucket(f) for text in target for f in features(text))
    all_source, all_wanted = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for doc_id, text in docs:
        found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted))) for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        noise = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise)))))
    open_to_draw = sorted((-r[3], r[0]) for r in rows if (r[1] + 1) // 2 >= 20)
    ranks = {doc_id: i for i, (_, doc_id) in enumerate(open_to_draw[: 25 * len(open_to_draw) // 100], 1)}
    return sorted((*r, ranks.get(r[0])) for r in rows)


def sample_docs() -> tuple[list[tuple], list[str | None]]:
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    docs = [(i, " ".join(draw.choices(vocabulary[i % 7 * 40 :], k=draw.randint(5, 80)))) for i in range(300)]
    docs += [(1000 + i, text) for i, text in enumerate(ODD)] + [(2000 + i, docs[0][1]) for i in range(40)]
    return docs, [" ".join(draw.choices(vocabulary[:60], k=50)) for _ in range(5)] + [None, ""]


def test_buckets_are_those_of_the_features_as_text():
    found, rows, words = feature_buckets(pa.array(ODD))
    for i, text in enumerate(ODD):
        assert sorted(found[rows == i].tolist()) == sorted(map(bucket, features(text)))
        assert 2 * words[i] - 1 == len(features(text)) or words[i] == 0


def test_what_the_dictionary_knows_does_not_change_a_scan():
    draw = random.Random(1)
    text = (" " + " ".join("".join(draw.choices("abcdefgh", k=draw.choice([2, 5, LONGEST_WORD + 1]))) for _ in range(20_000)) + " ").encode()
    dictionary = WordDictionary(most=3000)
    first = dictionary.scan(text)
    assert 0 < len(dictionary.known) <= 3000
    assert (dictionary.scan(text) == first).all()
    assert first[:, 1].tolist() == [zlib.crc32(word) for word in text.split()]


def test_sample_equals_plain_version(spark):
    docs, target = sample_docs()
    found = importance_sample(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected(docs, target)


def test_drawn_documents_keep_their_columns(spark):
    docs, target = sample_docs()
    table = spark.createDataFrame([(*d, 1, "x", None) for d in docs] + [(None, "word " * 30, 1, "x", None)], "doc_id int, text string, score int, rank string, before long")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    kept = resampled_documents(table, wanted)
    assert kept.schema == table.schema
    assert 60 < kept.count() < 90


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sample(empty, empty).count() == 0
    short = spark.createDataFrame([(1, "few words"), (None, None), (None, None)], "doc_id long, text string")
    assert [(r.n_features, r.rank) for r in importance_sample(short, empty).orderBy("n_features").collect()] == [(0, None), (0, None), (3, None)]
    long = spark.createDataFrame([(i, "tie and " * 300_000) for i in (4, 4, 2, 2)], "doc_id long, text string")
    assert [r.rank for r in importance_sample(long, long).collect()].count(1) == 1
