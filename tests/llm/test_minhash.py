"""MinHash deduplication against a comparison of all pairs."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from txstream.llm.minhash import HASHES, matches_needed, minhash_components, minima, without_minhash_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(count)]


def edited(words: list[str], seed: int, edits: int) -> str:
    draw, words = random.Random(seed), list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"edit{draw.randrange(10**6)}"
    return " ".join(words)


def shingles(text: str | None) -> frozenset:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def expected(rows: list[tuple]) -> dict[int, tuple[int, int, bool]]:
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def sample_rows() -> list[tuple]:
    rows = [(1, None), (2, ""), (3, " \n "), (4, "Too short"), (5, "too\tSHORT"), (6, "one"), (7, "ONE")]
    for base in range(5):
        words = prose(base, 90 + 200 * (base % 3))
        # From equal texts to some below the threshold.
        rows += [(100 * base + 10 + i, edited(words, i, i % 9 * len(words) // 110)) for i in range(30)]
        rows.append((100 * base + 99, " ".join(words).upper()))
    return rows + [(9000, " ".join(prose(77, 30_000))), (9001, edited(prose(77, 30_000), 1, 300))]


def test_components_equal_comparison_of_all_pairs(spark):
    rows = sample_rows()
    found = minhash_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == expected(rows)


def test_a_middle_text_joins_copies_that_differ_from_each_other(spark):
    words = prose(50, 400)
    copies = [(i, edited(words, i, 9)) for i in range(1, 60)]
    rows = [*copies, (500, " ".join(words))]
    assert len({group for _, group, _ in expected(copies).values()}) > 1
    found = minhash_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {1}


def test_share_of_equal_minima_is_the_similarity():
    values = np.random.default_rng(3).integers(0, 2**63, size=1500, dtype=np.uint64)
    shares = [(minima(values[i : i + 1000]) == minima(values[i + 100 : i + 1100])).mean() for i in range(0, 400, 20)]
    assert abs(np.mean(shares) - 900 / 1100) < 0.03


def test_pairs_at_the_threshold_stay_in():
    similarity = 0.85 + 0.15 / 16
    for seen, needed in zip(range(64, HASHES + 1, 64), matches_needed(85), strict=True):
        lost = sum(math.comb(seen, m) * similarity**m * (1 - similarity) ** (seen - m) for m in range(needed))
        assert lost < 1e-5


def test_one_document_of_each_component_stays(spark):
    rows = [(i, text, 1, "x") for i, text in sample_rows()] + [(None, "has no id", 1, "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id int, text string, node int, component_id string")
    kept = without_minhash_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [i for i, r in sorted(expected(sample_rows()).items()) if r[2]]
    assert kept.where("doc_id is null").count() == 2


def test_empty_table(spark):
    assert minhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
