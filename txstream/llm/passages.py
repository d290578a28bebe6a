"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over a text's words: shifted left by one bit, plus the value of the next word. Where two
of its bits are zero, a chunk ends. These bits depend on the last few words alone, so a passage is cut the
same way wherever it stands, and words put in before it shift nothing. Chunks with equal digests are equal;
runs of chunks that other documents have too are repeated passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txstream.llm.frequency import frequency_ranks, ranks_of
from txstream.llm.words import Words, characters, mix, text_slices

# A chunk ends after a quarter of all words; which ones depends on five words.
GEAR_BITS = np.uint64(0b11000)
GEAR_WORDS = 5
MIN_WORDS = 20
# Chunks that occur more often than 2**HOT_RANK times are counted first and looked up, not compared row by
# row. The table holds the most common ones; any chunk beyond it is too small a share of all to burden a task.
HOT_RANK = 14
COMMON_CHUNKS = 1 << 16
NO_ID = -(2**63)


def _chunks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and digest of each chunk; chunks don't span texts."""
    count = len(words.hashes)
    if not count:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    gear = np.zeros(count, dtype=np.uint64)
    for back in range(GEAR_WORDS):
        gear[back:] += words.hashes[: count - back] << np.uint64(back)
    ends = (gear & GEAR_BITS) == 0
    # What a text's first words are cut by must not depend on the text before.
    starts = words.rows[:-1][np.diff(words.rows) > 0]
    for place in range(GEAR_WORDS - 1):
        early = starts + place
        ends[early[early < count]] = False
    ends[words.rows[1:][words.rows[1:] > 0] - 1] = True
    last = np.flatnonzero(ends) + 1
    first = np.concatenate([[0], last[:-1]])
    place = np.arange(count) - np.repeat(first, last - first)
    powers = np.cumprod(np.full(int((last - first).max()), 0xD6E8FEB86659FD93, dtype=np.uint64))
    return first, last, mix(np.add.reduceat(words.hashes * powers[place], first))


def _digests(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield _chunks(Words(batch["text"]))[2]


def _chunks_in(hot: np.ndarray) -> Callable:
    """Digest and document of each chunk whose counter is ``hot``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = Words(part["text"])
                first, _, digests = _chunks(words)
                found = np.flatnonzero(ranks_of(digests, hot))
                row = np.searchsorted(words.rows, first[found], side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests[found].view(np.int64)), part["doc_id"].take(pa.array(row))], names=["digest", "doc_id"]
                )

    return run


def _common_chunks(docs: DataFrame, ranks: np.ndarray) -> pd.DataFrame:
    """``digest, least, most`` of the most common chunks, by digest: the smallest and largest document of each.

    A counter is shared by many chunks, so those of the hot counters are counted one by one.
    """
    hot = ranks > HOT_RANK
    if not hot.any():
        return pd.DataFrame({"digest": [], "least": [], "most": []}, dtype=np.int64)
    document = F.coalesce("doc_id", F.lit(NO_ID))
    counted = (
        docs.mapInArrow(_chunks_in(hot), "digest long, doc_id long")
        .groupBy("digest")
        .agg(F.min(document).alias("least"), F.max(document).alias("most"), F.count("*").alias("n"))
    )
    common = counted.where(F.col("n") > 1 << HOT_RANK).orderBy(F.desc("n"), "digest").limit(COMMON_CHUNKS)
    return common.drop("n").toPandas().sort_values("digest", ignore_index=True)


def _cut(common: pd.DataFrame) -> Callable:
    """All chunks but common ones of a single document.

    ``known`` is 0 for chunks that are still to be compared. Common ones have a number that spreads them over
    the tasks: above 0 in the first document that has the chunk, below 0 in the others.
    """
    digest, least, most = (common[name].to_numpy() for name in ("digest", "least", "most"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = Words(part["text"])
                first, last, digests = _chunks(words)
                row = np.searchsorted(words.rows, first, side="right") - 1
                before = characters(words)
                text_start = before[words.offsets[:-1]][row]
                doc = part["doc_id"].take(pa.array(row))
                known, keep = np.zeros(len(first), np.int32), np.ones(len(first), bool)
                entry = np.searchsorted(digest, digests.view(np.int64))
                found = np.flatnonzero(entry < len(digest))
                found = found[digest[entry[found]] == digests.view(np.int64)[found]]
                entry = entry[found]
                spread = 1 + (mix(found.astype(np.uint64)) >> np.uint64(34)).astype(np.int32)
                known[found] = np.where(np.asarray(pc.fill_null(doc, NO_ID))[found] == least[entry], spread, -spread)
                keep[found] = least[entry] < most[entry]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(digests.view(np.int64)),
                        pa.array(known),
                        doc,
                        pa.array((before[words.starts[first]] - text_start).astype(np.int32)),
                        pa.array((before[words.ends[last - 1]] - text_start).astype(np.int32)),
                        pa.array((last - first).astype(np.int32)),
                        pa.array((first - words.rows[row]).astype(np.int32)),
                    ],
                    names=["digest", "known", "doc_id", "start", "end", "words", "word"],
                ).filter(pa.array(keep))

    return run


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that stand in another document as well.

    Returns ``doc_id, start, end, n_words, first``: where the passage stands, in characters, its length in
    words, and whether most of it stands in no document with a smaller id, so that this copy can stay while
    the others go. Runs of repeated chunks of fewer than ``min_words`` words are left out. The ends of a
    passage can miss or add a few words, up to the next chunk's end; a passage of more than 50 words is found but
    for about one in 200. Null texts have no passages. Rows without a ``doc_id``, and rows that repeat one,
    count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chunks = docs.mapInArrow(
        _cut(_common_chunks(docs, frequency_ranks(docs, _digests))),
        "digest long, known int, doc_id long, start int, end int, words int, word int",
    )
    same = Window.partitionBy("digest", "known")
    document = F.coalesce("doc_id", F.lit(NO_ID))
    first = F.when(F.col("known") == 0, F.col("least") == document).otherwise(F.col("known") > 0)
    repeated = (
        chunks.withColumns({"least": F.min(document).over(same), "most": F.max(document).over(same)})
        .where("known != 0 or least < most")
        .select("doc_id", "start", "end", "word", (F.col("word") + F.col("words")).alias("next"), first.alias("first"))
    )
    in_text = Window.partitionBy("doc_id").orderBy("word", "next")
    reached = F.max("next").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    runs = repeated.withColumn("starts", (F.col("word") > F.coalesce(reached, F.lit(-1))).cast("int"))
    size = F.col("next") - F.col("word")
    return (
        runs.withColumn("run", F.sum("starts").over(in_text))
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("next") - F.min("word")).cast("long").alias("n_words"),
            (F.sum(F.when(F.col("first"), size).otherwise(-size)) > 0).alias("first"),
        )
        .where(F.col("n_words") >= min_words)
        .drop("run")
    )
