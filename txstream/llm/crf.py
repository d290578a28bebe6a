"""A small linear-chain conditional random field: trained on a table of examples, decoded in numpy batches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

STEPS = 150
RATE = 0.1
SHRINKAGE = 0.01


@dataclass
class ChainModel:
    """Weights by feature and label, and by pair of neighbouring labels."""

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def score(self, features: Iterable[str]) -> np.ndarray:
        """What the features of one item say for each label."""
        return self.weights[[self.features[f] for f in features if f in self.features]].sum(axis=0)

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best labels (Viterbi) of many sequences at once; ``scores`` has their items one after another."""
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        starts, lengths = starts[order], lengths[order]
        labels = np.zeros(len(scores), dtype=np.int64)
        if not len(order):
            return labels
        # Sequences stand from long to short, so those that go on are always the first ones.
        going = np.searchsorted(-lengths, -np.arange(int(lengths[0])), side="left")
        best = self.first[:, None] + scores[starts].T
        came_from = np.zeros((len(scores), len(self.first)), dtype=np.int8)
        for step in range(1, len(going)):
            active = going[step]
            through = best[:, None, :active] + self.steps[:, :, None]
            came_from[starts[:active] + step] = through.argmax(axis=0).T
            best[:, :active] = through.max(axis=0) + scores[starts[:active] + step].T
        label = (best + self.last[:, None]).argmax(axis=0)
        for step in range(len(going) - 1, -1, -1):
            at = starts[: going[step]] + step
            labels[at] = label[: going[step]]
            label[: going[step]] = came_from[at, label[: going[step]]]
        return labels

    def decode_rare(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The labels of ``decode``, sooner where nearly all are 0.

        An item whose lead for 0 exceeds all that its neighbours could add for another label is 0 on the best
        path, whatever they are. Only the runs between such items are left to decode.
        """
        labels = np.zeros(len(scores), dtype=np.int64)
        before = np.vstack([self.steps, self.first])
        after = np.column_stack([self.steps, self.last])
        most = (before - before[:, :1]).max(axis=0) + (after - after[0]).max(axis=1)
        is_open = (scores[:, 1:] + most[1:] >= scores[:, :1]).any(axis=1)
        items = np.flatnonzero(is_open)
        if not len(items):
            return labels
        ends = np.cumsum(lengths)
        text_start, text_end = np.zeros(len(scores) + 1, dtype=bool), np.zeros(len(scores) + 1, dtype=bool)
        text_start[(ends - lengths)[lengths > 0]] = text_end[ends[lengths > 0] - 1] = True
        starts_run = text_start[items] | ~is_open[items - 1]
        ends_run = np.append(starts_run[1:], True)
        scores = scores[items]
        scores[starts_run & ~text_start[items]] += self.steps[0] - self.first
        scores[ends_run & ~text_end[items]] += self.steps[:, 0] - self.last
        labels[items] = self.decode(scores, np.diff(np.append(np.flatnonzero(starts_run), len(items))))
        return labels


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def train_chain(sequences: Sequence[Sequence[Sequence[str]]], labels: Sequence[Sequence[int]], n_labels: int) -> ChainModel:
    """Fit to ``sequences`` of items, each a list of features, and their ``labels``; no sequence is empty.

    Climbs the likelihood with a fixed number of adaptive steps. The same examples give the same model.
    """
    names = sorted({f for sequence in sequences for item in sequence for f in item})
    index = {name: i for i, name in enumerate(names)}
    longest, count = max(map(len, sequences)), len(sequences)
    there = np.zeros((count, longest), dtype=bool)
    truth = np.zeros((count, longest), dtype=np.int64)
    owner, used = [], []
    for row, (sequence, known) in enumerate(zip(sequences, labels, strict=True)):
        there[row, : len(sequence)] = True
        truth[row, : len(sequence)] = known
        for place, item in enumerate(sequence):
            owner += [row * longest + place] * len(item)
            used += [index[f] for f in item]
    owner, used = np.array(owner), np.array(used)
    ends = there.sum(axis=1) - 1
    rows = np.arange(count)
    one = np.eye(n_labels)

    sizes = [(len(names), n_labels), (n_labels, n_labels), (n_labels,), (n_labels,)]
    values = [np.zeros(size) for size in sizes]
    mean, spread = [np.zeros(size) for size in sizes], [np.zeros(size) for size in sizes]
    seen_steps = np.zeros((n_labels, n_labels))
    np.add.at(seen_steps, (truth[:, :-1][there[:, 1:]], truth[:, 1:][there[:, 1:]]), 1)
    for turn in range(1, STEPS + 1):
        weights, steps, first, last = values
        scores = np.zeros((count * longest, n_labels))
        np.add.at(scores, owner, weights[used])
        scores = scores.reshape(count, longest, n_labels)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = first + scores[:, 0]
        for place in range(1, longest):
            ahead[:, place] = _log_sum(ahead[:, place - 1, :, None] + steps, 1) + scores[:, place]
        behind[rows, ends] = last
        for place in range(longest - 2, -1, -1):
            onward = _log_sum(steps + (scores[:, place + 1] + behind[:, place + 1])[:, None, :], 2)
            behind[:, place] = np.where(there[:, place + 1, None], onward, behind[:, place])
        total = _log_sum(ahead[rows, ends] + last, 1)
        expected = np.exp(ahead + behind - total[:, None, None]) * there[:, :, None]
        pairs = ahead[:, :-1, :, None] + steps + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
        pairs = np.exp(np.where(there[:, 1:, None, None], pairs, -np.inf)).sum(axis=(0, 1))
        missing = (one[truth] * there[:, :, None] - expected).reshape(-1, n_labels)
        slopes = [np.zeros(size) for size in sizes]
        np.add.at(slopes[0], used, missing[owner])
        slopes[1] = seen_steps - pairs
        slopes[2] = missing.reshape(scores.shape)[:, 0].sum(axis=0)
        slopes[3] = missing.reshape(scores.shape)[rows, ends].sum(axis=0)
        for i, slope in enumerate(slopes):
            slope = slope - SHRINKAGE * values[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope**2
            values[i] = values[i] + RATE * (mean[i] / (1 - 0.9**turn)) / (np.sqrt(spread[i] / (1 - 0.99**turn)) + 1e-8)
    return ChainModel(index, *values)
