"""Near-duplicates, shared passages and benchmark leaks, each against a brute-force version."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from txstream.llm.components import connected_components
from txstream.llm.decontamination import SEED_WORDS, contaminated_documents, tiles, without_contaminated
from txstream.llm.frequency import COUNTER_BITS
from txstream.llm.near_duplicates import near_duplicate_components, without_near_duplicates
from txstream.llm.passages import _chunks, repeated_passages
from txstream.llm.words import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, n_shingles int"


def prose(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(count)]


def edited(words: list[str], seed: int, edits: int) -> str:
    draw, words = random.Random(seed), list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"edit{draw.randrange(10**6)}"
    return " ".join(words)


def shingles(text: str | None) -> frozenset:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected_components(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(text) for i, text, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_duplicate_rows() -> list[tuple]:
    rows = [(1, None, "a", 0), (2, "", "a", 0), (3, " \n ", "a", 0), (4, "Too short", "a", 0), (5, "too\tSHORT", None, 0)]
    for base in range(6):
        words = prose(base, 60 + 300 * (base % 3))
        rows += [(100 * base + 10 + i, edited(words, i, i % 7 * len(words) // 120), "b", 0) for i in range(12)]
        rows.append((100 * base + 99, " ".join(words).upper(), "b", 0))
    return rows + [(9000, " ".join(prose(77, 4000)), "c", 0), (9001, edited(prose(77, 4000), 1, 30), "c", 0)]


def test_components_equal_comparison_of_all_pairs(spark):
    rows = near_duplicate_rows()
    found = near_duplicate_components(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_components(rows)


def test_one_document_of_each_component_stays(spark):
    rows = near_duplicate_rows()
    docs = spark.createDataFrame([*rows, rows[-1], (None, "no id", "x", 1), (None, "no id", "x", 1)], DOCS)
    kept = without_near_duplicates(docs)
    assert kept.schema == docs.schema
    expected = sorted({group for _, group in expected_components(rows).values()})
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == expected
    assert kept.where("doc_id is null").count() == 1


def test_documents_may_have_any_other_columns(spark):
    rows = near_duplicate_rows()
    docs = spark.createDataFrame(rows, DOCS)
    named = docs.selectExpr("*", "1 as id", "2 as copy_id", "3 as repeated_id", "4 as count")
    kept = without_near_duplicates(named)
    assert kept.columns == named.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in without_near_duplicates(docs).collect())


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100), (None, 3), (200, 201)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {i: 0 for i in range(41)} | {200: 200, 201: 200}


def test_shared_passages_are_found_wherever_they_stand(spark):
    passages = [" ".join(prose(1000 + i, 55)) for i in range(30)]
    rows = []
    for i, passage in enumerate(passages):
        rows.append((2 * i, f"{' '.join(prose(2000 + i, 40 + i))} {passage}\n{' '.join(prose(3000 + i, 30))}"))
        rows.append((2 * i + 1, f"{passage} {' '.join(prose(4000 + i, 20))}"))
    rows += [(500 + i, " ".join(prose(5000 + i, 200))) for i in range(20)] + [(600, None), (601, "")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert {r.doc_id for r in found} == set(range(60))
    for r in found:
        # A neighbouring chunk of a word or two can be common by chance.
        start = texts[r.doc_id].index(passages[r.doc_id // 2])
        assert start - 20 <= r.start and r.end <= start + len(passages[r.doc_id // 2]) + 20
        assert r.first == (r.doc_id % 2 == 0)


def test_very_common_passages_hide_no_rare_ones(spark):
    common = " ".join(prose(1, 30))
    _, _, digests = _chunks(Words(pa.array([common])))
    draw, vocabulary = random.Random(2), prose(3, 5000)
    texts = [" ".join(draw.choices(vocabulary, k=30)) for _ in range(30_000)]
    words = Words(pa.array(texts))
    first, _, others = _chunks(words)
    # Rare passages with a chunk that is counted together with one of the common passage.
    shift = np.uint64(64 - COUNTER_BITS)
    beside = np.unique(np.searchsorted(words.rows, first[np.isin(others >> shift, digests >> shift)], side="right") - 1)
    assert len(beside) > 5
    rare = [(10**6 + 2 * int(i) + copy, texts[i]) for i in beside for copy in (0, 1)]
    schema = "doc_id long, text string"
    alone = repeated_passages(spark.createDataFrame(rare, schema)).collect()
    assert len(alone) == len(rare)
    found = repeated_passages(spark.createDataFrame(rare + [(i, common) for i in range(70_000)], schema)).collect()
    assert sorted(r for r in found if r.doc_id >= 10**6) == sorted(alone)
    assert [r.doc_id for r in found if r.doc_id < 10**6 and r.first] == [0]
    assert len(found) == len(rare) + 70_000


def test_tiles_never_overlap_and_take_the_longest_first():
    # Words 0-9 of the item stand at 20-29 of the text, words 5-14 at 0-9.
    item = np.random.default_rng(1).integers(1, 2**63, 15, dtype=np.uint64)
    text = np.arange(1, 31, dtype=np.uint64)
    text[20:30], text[0:10] = item[0:10], item[5:15]
    assert tiles(item, text) == [(0, 20, 10), (10, 5, 5)]


def plain_tiles(item, text):
    """Greedy tiling by trying every place and size."""
    used_item, used_text, found = set(), set(), []
    while True:
        best = (SEED_WORDS - 1, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                size = 0
                while (
                    a + size < len(item) and b + size < len(text) and item[a + size] == text[b + size]
                    and a + size not in used_item and b + size not in used_text
                ):
                    size += 1
                if size > best[0]:
                    best = (size, a, b)
        size, a, b = best
        if size < SEED_WORDS:
            return found
        found.append((a, b, size))
        used_item.update(range(a, a + size))
        used_text.update(range(b, b + size))


def test_tiles_equal_a_plain_search():
    draw = np.random.default_rng(5)
    values = draw.integers(1, 2**63, 3, dtype=np.uint64)
    for _ in range(60):
        item, text = (values[draw.integers(0, draw.integers(1, 4), draw.integers(0, 40))] for _ in range(2))
        assert tiles(item, text) == plain_tiles(item.tolist(), text.tolist())


def test_a_million_equal_words_are_compared_in_bounded_memory(spark):
    # Made-up texts: an item of 100 equal words, and a very long one of the same word.
    docs = spark.createDataFrame([(1, "la " * 1_000_000), (2, "la la la la la la")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "la " * 100)], "item_id long, text string")
    assert [tuple(r) for r in contaminated_documents(docs, benchmark).collect()] == [(1, 1, 1.0, 1, 100)]


def test_leaks_are_found_reordered_and_clean_texts_left_alone(spark):
    items = [(i, " ".join(prose(7000 + i, 40))) for i in range(5)] + [(8, None), (9, "four words are few")]
    turned = " ".join(items[1][1].split()[20:] + ["and"] + items[1][1].split()[:20])
    rows = [
        (1, f"before, {items[0][1].upper()}! after"),
        (2, turned),
        (3, " ".join(items[2][1].split()[:12])),
        (4, "four words are few"),
        (5, None),
        (6, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_tiles for r in contaminated_documents(docs, benchmark).collect()}
    assert found == {(1, 0): 1, (2, 1): 2}
    assert sorted(r.doc_id for r in without_contaminated(docs, benchmark).collect()) == [3, 4, 5, 6]


def test_item_ids_of_any_type(spark):
    text = " ".join(prose(7000, 40))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    for kind, item_id in (("int", 7), ("string", "seven")):
        benchmark = spark.createDataFrame([(item_id, text), (None, " ".join(prose(7001, 40)))], f"item_id {kind}, text string")
        assert [r.item_id for r in contaminated_documents(docs, benchmark).collect()] == [item_id]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicate_components(docs).count() == 0
    assert repeated_passages(docs).count() == 0
    assert contaminated_documents(docs, benchmark).count() == 0
