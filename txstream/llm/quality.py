"""A text-quality score from compression.

Two zstandard dictionaries hold samples of good and of bad text. A text is compressed with each; the closer
it is to one kind, the better that dictionary serves it. The difference of the two sizes, as a share of the
larger, becomes a probability by a logistic fit on labelled texts that the dictionaries did not see.

What is compressed is the outline of a text: letters, digits and capitals become one sign each, runs shrink
to one, and a word that repeats the one before is marked. That makes few labels enough, in any language.
Short pieces are compressed one by one, so that a text can't serve as its own dictionary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txstream.llm.words import Words, text_slices

# At most so many labelled texts of each kind are used, each as a whole.
SAMPLE_TEXTS = 3000
MIN_SCORE = 0.7

PIECE_BYTES = 128
DICTIONARY_BYTES = 65_536
# A dictionary takes pieces of at least so many bytes from its texts.
EXCERPT_BYTES = 64
LEVEL = 3

_SIGNS = np.arange(256, dtype=np.uint8)
_SIGNS[[9, 11, 12, 13]] = ord(" ")
_SIGNS[48:58] = ord("0")
_SIGNS[65:91] = ord("A")
_SIGNS[97:123] = _SIGNS[128:] = ord("a")


def outlines(texts: pa.Array) -> list[bytes]:
    """The outline of each text; null counts as empty."""
    words = Words(texts)
    signs = _SIGNS[words.data]
    signs[words.starts[np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1]] = ord("=")
    keep = np.ones(len(signs), dtype=bool)
    keep[1:] = signs[1:] != signs[:-1]
    keep[words.offsets[:-1][words.offsets[:-1] < len(signs)]] = True
    ends = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    kept = signs[keep].tobytes()
    return [kept[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


@dataclass
class QualityModel:
    """Dictionaries of bad and good outlines, and the weights of the logistic fit."""

    bad: bytes
    good: bytes
    weights: np.ndarray

    def differences(self, texts: pa.Array) -> np.ndarray:
        """Per text: 1, the size difference as a share, and the same in bytes, limited and scaled."""
        packers = []
        for samples in (self.bad, self.good):
            # zstandard takes raw dictionaries of eight bytes or more.
            held = zstandard.ZstdCompressionDict(samples.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            packers.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_checksum=False, write_dict_id=False)
            )
        rows = []
        for outline in outlines(texts):
            pieces = [outline[i : i + PIECE_BYTES] for i in range(0, len(outline), PIECE_BYTES)]
            bad, good = (sum(len(packer.compress(piece)) for piece in pieces) for packer in packers)
            rows.append((1.0, 10 * (bad - good) / max(bad, good, 1), np.clip(bad - good, -100, 100) / 20))
        return np.array(rows).reshape(-1, 3)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1: how likely each text is a good one."""
        return 1 / (1 + np.exp(-self.differences(texts) @ self.weights))


def _logistic(inputs: np.ndarray, good: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Newton's method with a little shrinkage, which also keeps the fit finite for one kind of label.

    ``share`` weighs each row, so that the sample counts good and bad texts as often as they occur.
    """
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        expected = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (share * (good - expected)) - 0.1 * weights
        curve = (inputs * (share * expected * (1 - expected))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def _excerpts(outline: bytes, room: int) -> bytes:
    """Up to ``room`` bytes of an outline, in pieces from places spread evenly over it."""
    if len(outline) <= room:
        return outline
    count = max(1, room // (2 * EXCERPT_BYTES))
    size = room // count
    return b"\n".join(outline[int(start) : int(start) + size] for start in np.linspace(0, len(outline) - size, count + 2)[1:-1])


def _from_texts(sample: DataFrame, values: Callable[[pa.Array], pa.Array], kind: str) -> pd.DataFrame:
    """``quality``, ``order`` and ``values`` of each text, computed in tasks; only these reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays([part["quality"], part["order"], values(part["text"])], names=["quality", "order", "values"])

    return sample.mapInArrow(run, f"quality int, order long, values {kind}").toPandas().sort_values("order", ignore_index=True)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Fit on ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most ``sample_texts`` labels of each kind are used, chosen by a hash of ``doc_id``, with their whole texts.
    Half of them give the dictionaries an equal share each, from places spread over the text; the other half are
    measured for the logistic fit. Labels without a quality and ids without a text are ignored. Without labels
    every score is 0.5; with one kind only, scores lean to it.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = dict(known.groupBy("quality").count().collect())
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts) for q in (0, 1)]
    sample = docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select(
        F.col("quality").cast("int").alias("quality"), F.xxhash64("doc_id", "text").alias("order"), F.col("text").cast("string").alias("text")
    )
    room = max(EXCERPT_BYTES, 2 * DICTIONARY_BYTES // max(1, min(sample_texts, max(counts.values(), default=1))))
    shown = _from_texts(sample.where("order % 2 = 0"), lambda texts: pa.array([_excerpts(o, room) for o in outlines(texts)], pa.binary()), "binary")
    held = [b"\n".join(shown.loc[shown["quality"] == kind, "values"])[:DICTIONARY_BYTES] for kind in (0, 1)]
    model = QualityModel(*held, np.zeros(3))
    measured = _from_texts(sample.where("order % 2 != 0"), lambda texts: pa.array(list(model.differences(texts)), pa.list_(pa.float64())), "array<double>")
    if len(measured):
        kinds = measured["quality"].to_numpy(dtype=float)
        share = np.array([counts[int(kind)] / (kinds == kind).sum() for kind in kinds])
        model.weights = _logistic(np.stack(measured["values"]), kinds, share / share.mean())
    return model


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for measuring: never fit on them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id, score, predicted`` for every row; ``predicted`` is 1 from ``min_score`` up. Null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                scores = model.scores(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(scores), pa.array((scores >= min_score).astype(np.int32))],
                    names=["doc_id", "score", "predicted"],
                )

    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    return docs.mapInArrow(run, "doc_id long, score double, predicted int")


def good_documents(docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the rows that score below ``min_score``; all columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(model.scores(part["text"]) >= min_score))

    return docs.mapInArrow(run, docs.schema)
