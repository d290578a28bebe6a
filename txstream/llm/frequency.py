"""How common hashed items are over a whole corpus, in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txstream.llm.words import text_slices

COUNTER_BITS = 18


def _counts(hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                for hashes in hashes_of(part):
                    np.add.at(counts, hashes >> np.uint64(64 - COUNTER_BITS), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])

    return run


def frequency_ranks(docs: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """Count the items of all texts in 2**18 counters, by the first bits of their hashes.

    ``hashes_of`` gives the 64-bit hashes of a batch's items. Returns a rank per counter: 0 for the usual
    count, else about the binary logarithm of what is above it. The table has the same size for any input,
    so it fits the driver and every task. An item's true count can exceed ``2**rank`` by no more than
    chance allows for the usual counter.
    """
    counted = docs.select("text").mapInArrow(_counts(hashes_of), "counter long, n long")
    rows = counted.groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNTER_BITS)
    counts[rows["counter"]] = rows["n"]
    usual = float(np.median(counts))
    excess = counts - usual - 5 * np.sqrt(usual) - 8
    return np.where(excess > 0, 1 + np.log2(np.maximum(excess, 1)), 0).astype(np.uint8)


def ranks_of(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    return ranks[hashes >> np.uint64(64 - COUNTER_BITS)]
