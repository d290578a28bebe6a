"""Importance resampling: draw the documents that look most like a target text collection.

Features of a text are its words and pairs of neighbouring words, hashed into a fixed number of buckets by
CRC-32. A bucket gains weight by how much more common it is in the target than in all documents. A document's
weight is the mean gain of its features; adding Gumbel noise and taking the highest sums draws without
replacement, each document in proportion to its weight.

The hashing runs on an Aho-Corasick dictionary of distinct words between delimiters, each with its CRC and its
length. One scan of a text emits these in order, and the CRC of a pair is composed from those of its two words, so
that no pair is ever built as text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txstream.llm.storage import stored
from txstream.llm.words import text_slices

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7

PIECE_BYTES = 1 << 20
# Bounds of the dictionary; other words are hashed where they stand.
DICTIONARY_WORDS = 20_000
LONGEST_WORD = 64

# Letters A-Z in lower case, digits and all bytes of non-ASCII characters stay; the rest delimits words.
_FOLD = np.full(256, ord(" "), dtype=np.uint8)
for _kept in (range(48, 58), range(97, 123), range(128, 256)):
    _FOLD[list(_kept)] = list(_kept)
_FOLD[65:91] = range(97, 123)


def _crc_step(state: np.ndarray) -> np.ndarray:
    """The CRC register after one zero byte."""
    for _ in range(8):
        state = np.where(state & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (state >> np.uint32(1))
    return state


def _crc_shifts() -> np.ndarray:
    """``[n, k, b]``: what byte ``b`` at place ``k`` of a CRC becomes after ``n`` more bytes."""
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(LONGEST_WORD):
        tables.append(_crc_step(tables[-1]))
    return np.array(tables)


_SHIFTS = _crc_shifts()
_SPACE = np.uint32(zlib.crc32(b" "))


def _shifted(crcs: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """CRCs as they enter the CRC of a text that goes on for ``lengths`` bytes."""
    parts = (_SHIFTS[lengths, k, (crcs >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4))
    return next(parts) ^ next(parts) ^ next(parts) ^ next(parts)


class WordDictionary:
    """An Aho-Corasick automaton of common words with their CRC and length, learned from the texts it scans.

    Words that it lacks are hashed where they stand, so what it knows changes the speed of a scan, not its
    result. It learns the most common quarter of the words that it missed, whenever these are four times as many as it
    knows, up to ``most`` words of at most ``LONGEST_WORD`` bytes.
    """

    def __init__(self, most: int = DICTIONARY_WORDS):
        self.most, self.known, self.missed = most, {}, Counter()
        self.automaton = None

    def _learn(self) -> None:
        common = [word for word, _ in self.missed.most_common(len(self.missed) // 4) if len(word) <= LONGEST_WORD]
        for word in common[: self.most - len(self.known)]:
            self.known[word] = zlib.crc32(word) | len(word) << 32
        self.missed.clear()
        self.automaton = ahocorasick.Automaton()
        for word, payload in self.known.items():
            self.automaton.add_word(f" {word.decode('latin-1')} ", payload)
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> np.ndarray:
        """End, CRC and length of every word of ``text``, in order. It starts and ends with a delimiter."""
        inside = np.frombuffer(text, dtype=np.uint8) != ord(" ")
        bounds = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = bounds[::2], bounds[1::2]
        words = np.column_stack([ends, np.zeros_like(ends), ends - starts])
        unknown = np.ones(len(ends), dtype=bool)
        if self.known:
            found = np.fromiter(chain.from_iterable(self.automaton.iter(text.decode("latin-1"))), dtype=np.int64).reshape(-1, 2)
            numbers = np.zeros(len(text), dtype=np.int32)
            numbers[ends] = np.arange(len(ends))
            at = numbers[found[:, 0]]
            words[at, 1], words[at, 2] = found[:, 1] & 0xFFFFFFFF, found[:, 1] >> 32
            unknown[at] = False
        others = [text[a:b] for a, b in zip(starts[unknown].tolist(), ends[unknown].tolist(), strict=True)]
        words[unknown, 1] = [zlib.crc32(word) for word in others]
        if len(self.known) < self.most:
            self.missed.update(others)
            if len(self.missed) >= 4 * max(len(self.known), 1000):
                self._learn()
        return words


# One for each Python worker: it stays warm from task to task.
_dictionary = WordDictionary()


def _pieces(text: bytes) -> Iterator[tuple[int, bytes]]:
    """``text`` cut at delimiters into pieces of about ``PIECE_BYTES``, with the place of each."""
    start = 0
    while start < len(text) - 1:
        end = text.find(b" ", min(start + PIECE_BYTES, len(text) - 1))
        yield start, text[start : end + 1]
        start = end


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of ``texts``, the text that it belongs to, and each text's number of words."""
    raw = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    # One delimiter before, between and after the texts.
    line = _FOLD[np.frombuffer(b" ".join([b"", *raw, b""]), dtype=np.uint8)].tobytes()
    words = [np.empty((0, 3), dtype=np.int64)]
    for start, piece in _pieces(line):
        words.append(_dictionary.scan(piece) + [start, 0, 0])
    ends, crcs, lengths = np.concatenate(words).T
    crcs = crcs.astype(np.uint32)
    in_text = np.diff(np.searchsorted(ends, np.cumsum([0] + [len(text) + 1 for text in raw]), side="right"))
    rows = np.repeat(np.arange(len(raw)), in_text)

    paired = np.flatnonzero(rows[1:] == rows[:-1])
    before, after = _shifted(crcs[paired], 1) ^ _SPACE, crcs[paired + 1]
    length = lengths[paired + 1]
    pairs = _shifted(before, np.minimum(length, LONGEST_WORD)) ^ after
    for i in np.flatnonzero(length > LONGEST_WORD):
        end = ends[paired[i] + 1]
        pairs[i] = zlib.crc32(line[end - length[i] : end], int(before[i]))
    return np.concatenate([crcs, pairs]).astype(np.int64) % buckets, np.concatenate([rows, rows[paired]]), in_text


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                counts += np.bincount(feature_buckets(part["text"], buckets)[0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    found = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in the target, rounded down.

    Every bucket counts as seen once more than it was, so that none is impossible.
    """
    size = len(source)
    all_source, all_target = float(source.sum()) + size, float(target.sum()) + size
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist(), strict=True)],
        dtype=np.int64,
    )


def _weighing(gains: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found, rows, words = feature_buckets(part["text"], len(gains))
                features = np.bincount(rows, minlength=part.num_rows)
                total = np.bincount(rows, weights=gains[found], minlength=part.num_rows).astype(np.int64)
                weight = total // np.maximum(features, 1)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words), pa.array(features), pa.array(weight)],
                    names=["doc_id", "n_words", "n_features", "weight"],
                )

    return run


def _gumbel(doc_id: Column, seed: int) -> Column:
    """Noise for one document: a thousandth is the unit, and it depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs`` (``doc_id``, ``text``).

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn: those with the
    highest scores, ties going to the smaller ``doc_id``. They are ranked from 1; the others' rank is null.
    ``target`` needs a column ``text``. A null text has no features and weight 0, as an empty one; a null
    ``doc_id`` sorts last. Rows that repeat an id are drawn one by one. An empty target makes rare words
    weigh more; an empty ``docs`` gives no rows. Other columns are ignored.
    """
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    target = target.selectExpr("cast(text as string) as text")
    gains = bucket_gains(_bucket_counts(docs.select("text"), BUCKETS), _bucket_counts(target, BUCKETS))
    weighed = docs.mapInArrow(_weighing(gains), "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _gumbel(F.col("doc_id"), seed)), "importance-scores")

    # Scores are whole thousandths of logarithms of bounded numbers: at most some 100,000 different ones.
    open_to_draw = F.col("n_words") >= min_words
    counts = scored.where(open_to_draw).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    drawn = int(counts["count"].sum()) * percent // 100
    counts["before"] = counts["count"].cumsum() - counts["count"]
    places = counts.loc[counts["before"] < drawn, ["score", "before"]].astype("int64")
    lowest = int(places["score"].min()) if len(places) else None

    near = open_to_draw & (F.col("score") >= lowest) if lowest is not None else F.lit(False)
    columns = ["doc_id", "n_features", "weight", "score"]
    others = scored.where(~near).select(*columns, F.lit(None).cast("long").alias("rank"))
    if lowest is None:
        return others
    equal = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "n_features")
    placed = scored.where(near).join(F.broadcast(docs.sparkSession.createDataFrame(pd.DataFrame(places))), "score")
    rank = F.col("before") + F.row_number().over(equal)
    return placed.select(*columns, F.when(rank <= drawn, rank).alias("rank")).unionByName(others)


def resampled_documents(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; rows without an id are left out, those that share one stay together."""
    drawn = importance_sample(docs, target, percent, min_words, seed).where("rank is not null and doc_id is not null")
    ids = drawn.select(F.col("doc_id").alias("drawn id")).distinct()
    return docs.join(ids, F.col("doc_id").cast("long") == F.col("drawn id"), "left_semi")
