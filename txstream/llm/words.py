"""Hashing the words of many texts at once, on Arrow buffers.

A word is a maximal run of characters other than the six ASCII white-space characters. Hashes are
64 bits, the same on every machine, and depend on the word's bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_random = np.random.default_rng(20240611)
_BYTE_VALUES = _random.integers(1, 2**63, size=256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_PLACES = _random.integers(1, 2**63, size=64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES`` of text, so that working memory is bounded."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)))
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield batch.slice(first, last - first)
        first = last


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of an array of texts: hash, first byte and end of each, and the texts they belong to.

    ``rows[i]`` to ``rows[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False, punctuation: bool = True):
        """``fold_case`` ignores the case of A-Z. Without ``punctuation``, ASCII signs part words as white space does."""
        data, offsets = utf8(texts)
        inside = (_IN_WORD if punctuation else _LETTERS)[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        self.data, self.offsets = data, offsets
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.rows = np.searchsorted(self.starts, offsets)
        lengths = self.ends - self.starts
        if not len(lengths):
            self.hashes = np.empty(0, dtype=np.uint64)
            return
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data[inside]]
        firsts = np.cumsum(lengths) - lengths
        place = np.arange(len(values)) - np.repeat(firsts, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _BASE, dtype=np.uint64))
        self.hashes = mix(np.add.reduceat(values * powers[place], firsts) + lengths.astype(np.uint64))


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; a shorter text is one run, an empty one has none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for place in range(size):
        total += hashes[place : place + count] * _PLACES[place]
    return mix(total)


def characters(words: Words) -> np.ndarray:
    """For each byte position, and the end, how many characters (code points) of the array come before it."""
    return np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
