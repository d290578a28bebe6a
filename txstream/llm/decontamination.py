"""Documents that contain test items of a benchmark, found by greedy string tiling.

A test item and a document share a seed if they have the same run of five words. For each such pair, the
longest match of words is marked again and again, never overlapping one marked before, until none of five
words is left (matches come from a rolling hash, as Karp and Rabin do it). The marked tiles may stand in any
order, so a passage whose sentences were moved around is found like a plain copy. A document is contaminated
if the tiles cover enough of an item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from txstream.llm.words import Words, ngrams, text_slices

SEED_WORDS = 5
MIN_COVERAGE = 0.5
# Test items go to all tasks in blocks of about this many words (16 bytes each).
BLOCK_WORDS = 2_000_000

ROLLING_BASE = 0x9E3779B97F4A7C15
GAP = np.uint64(0)


class Items:
    """A block of test items, with an index of the items that hold each seed."""

    def __init__(self, items: pd.DataFrame):
        words = Words(pa.array(items["text"], pa.string()), fold_case=True, punctuation=False)
        self.ids = items["item_id"].tolist()
        self.hashes, self.rows = words.hashes, words.rows
        self.lengths = np.diff(words.rows)
        seeds, item = [], []
        for row, length in enumerate(self.lengths):
            if length >= SEED_WORDS:
                found = np.unique(ngrams(self.words(row), SEED_WORDS))
                seeds.append(found)
                item.append(np.full(len(found), row))
        seeds = np.concatenate([*seeds, np.empty(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.item = np.concatenate([*item, np.empty(0, np.int64)])[order].astype(np.int64)

    def words(self, row: int) -> np.ndarray:
        return self.hashes[self.rows[row] : self.rows[row + 1]]

    def shared(self, seeds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each item that shares one of a text's ``seeds``, with the places of all it shares.

        A seed counts once for an item, however often the item repeats it.
        """
        low, high = (np.searchsorted(self.seeds, seeds, side=side) for side in ("left", "right"))
        at = np.flatnonzero(high > low)
        counts = (high - low)[at]
        item = self.item[np.repeat(low[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        order = np.argsort(item, kind="stable")
        numbers, firsts = np.unique(item[order], return_index=True)
        places = np.repeat(at, counts)[order]
        return zip(numbers.tolist(), np.split(places, firsts[1:]), strict=False)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def _rolling(words: np.ndarray) -> Callable[[np.ndarray, int], np.ndarray]:
    """Karp and Rabin's hash of the ``size`` words from each of some places on, whatever the size."""
    powers = _powers(ROLLING_BASE, len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    # Moved to the same power, equal words have equal sums wherever they stand.
    inverse = _powers(pow(ROLLING_BASE, -1, 1 << 64), len(words))
    return lambda places, size: (sums[places + size] - sums[places]) * inverse[places]


def _free_words(marked: np.ndarray) -> np.ndarray:
    """How many words from each place on are not marked."""
    places = np.arange(len(marked))
    return np.minimum.accumulate(np.where(marked, places, len(marked))[::-1])[::-1] - places


def tiles(item: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiling of two texts, given as hashes of their words: ``(place in item, place in text, words)``.

    Longest first; of equally long matches, the first in the item, then the first in the text. Memory grows
    with the length of the texts, however often they repeat themselves.
    """
    in_item, in_text = _rolling(item), _rolling(text)
    marked_item, marked_text = np.zeros(len(item), dtype=bool), np.zeros(len(text), dtype=bool)
    found = []
    longest = min(len(item), len(text))
    while True:
        free_item, free_text = _free_words(marked_item), _free_words(marked_text)

        def match(size: int) -> tuple[int, int] | None:
            a, b = np.flatnonzero(free_item >= size), np.flatnonzero(free_text >= size)
            if not len(a) or not len(b):
                return None
            known, first = np.unique(in_item(a, size), return_index=True)
            hashes = in_text(b, size)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            same = np.flatnonzero(known[at] == hashes)
            if not len(same):
                return None
            place = first[at[same]]
            best = int(np.argmin(place))
            return int(a[place[best]]), int(b[same[best]])

        # Where a match of some size exists, so do all shorter ones.
        size, best = SEED_WORDS - 1, None
        while size < longest:
            middle = (size + longest + 1) // 2
            if (at := match(middle)) is None:
                longest = middle - 1
            else:
                size, best = middle, at
        if best is None:
            return found
        found.append((*best, size))
        marked_item[best[0] : best[0] + size] = True
        marked_text[best[1] : best[1] + size] = True


def _covered(places: np.ndarray) -> np.ndarray:
    """The places of all words in the seeds that start at ``places``."""
    return np.unique(places[:, None] + np.arange(SEED_WORDS))


def _matches(items: Items, part: pa.RecordBatch, min_coverage: float) -> Iterator[tuple[int, int, int, int]]:
    """Row, item, tiles and covered words of each contaminated text and item."""
    words = Words(part["text"], fold_case=True, punctuation=False)
    for row in range(part.num_rows):
        text = words.hashes[words.rows[row] : words.rows[row + 1]]
        if len(text) < SEED_WORDS:
            continue
        seeds = ngrams(text, SEED_WORDS)
        for number, places in items.shared(seeds):
            item, least = items.words(number), min_coverage * items.lengths[number]
            # Tiles lie within shared seeds, so these bound what tiles can cover.
            if len(_covered(np.flatnonzero(np.isin(ngrams(item, SEED_WORDS), seeds[places])))) < least:
                continue
            near = _covered(places)
            # Only words in shared seeds can match; a word that no text has stands for each gap between them.
            found = tiles(item, np.insert(text[near], np.flatnonzero(np.diff(near) > 1) + 1, GAP))
            covered = sum(size for _, _, size in found)
            if covered >= least:
                yield row, number, len(found), covered


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks that fit every task, whatever its size."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    count = 1 + size // BLOCK_WORDS
    for number in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number)
        yield Items(rows.toPandas())


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents (``doc_id``, ``text``) that contain items of ``benchmark`` (``item_id``, ``text``).

    One row per document and item: ``doc_id, item_id, coverage`` (share of the item's words under tiles),
    ``n_tiles, n_words`` (covered). Case and ASCII punctuation don't count. Null texts match nothing, nor do
    items of fewer than five words. Repeated rows give repeated results. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    item_type = benchmark.schema["item_id"].dataType
    id_type = to_arrow_type(item_type)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_type.simpleString()}, coverage double, n_tiles long, n_words long"

    def search(items: Items) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    found = list(_matches(items, part, min_coverage))
                    rows, numbers, counts, covered = (list(x) for x in zip(*found, strict=True)) if found else ([], [], [], [])
                    yield pa.RecordBatch.from_arrays(
                        [
                            part["doc_id"].take(pa.array(rows, pa.int64())),
                            pa.array([items.ids[n] for n in numbers], id_type),
                            pa.array([c / int(items.lengths[n]) for c, n in zip(covered, numbers, strict=True)], pa.float64()),
                            pa.array(counts, pa.int64()),
                            pa.array(covered, pa.int64()),
                        ],
                        names=["doc_id", "item_id", "coverage", "n_tiles", "n_words"],
                    )

        return run

    found = None
    for items in _blocks(benchmark):
        part = docs.mapInArrow(search(items), schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` without the documents that contain items of ``benchmark``; all columns stay."""

    def drop(items: Items) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    keep = np.ones(part.num_rows, dtype=bool)
                    for row, *_ in _matches(items, part, min_coverage):
                        keep[row] = False
                    yield part.filter(pa.array(keep))

        return run

    for items in _blocks(benchmark):
        docs = docs.mapInArrow(drop(items), docs.schema)
    return docs
