"""A hashed maximum-entropy model of word classes, trained and applied in numpy batches.

A word's probability is that of its class, given the words before it, times its
share of the class. Classes follow from a word's last two bytes, so they need no
dictionary. The softmax over classes is factored once more, into one over groups of
classes and one over the classes of a group, which takes a fraction of the work.

Features are hashes of the words before: the last word, the classes of the last two,
and two that skip words. Each picks a row of weights, and the sum of these rows goes
through the softmax.
"""

from __future__ import annotations

import numpy as np

from curbside.llm.texts import (
    SPACES, as_bytes, lower_ascii, prefix_hashes, separator_table, substring_hashes, words,
)

WIDTH = 8
CLASSES = WIDTH * WIDTH
ROWS = 1 << 12
FEATURES = 4
END = np.uint64(0x0E4D)
_ONES = np.ones(WIDTH, np.float32)
_SPACE = separator_table(SPACES)


class Tokens:
    """Hash, class and row of every word of a block; each text ends with the token ``END``."""

    def __init__(self, column):
        data, offsets = as_bytes(column)
        data = lower_ascii(data)
        starts, ends, first = words(data, offsets, _SPACE)
        rows = len(offsets) - 1
        # Each row's words are followed by its end.
        self.first = first + np.arange(rows + 1)
        self.row = np.repeat(np.arange(rows), np.diff(self.first))
        ending = np.zeros(len(self.row), bool)
        ending[self.first[1:] - 1] = True
        self.hash = np.full(len(ending), END)
        self.hash[~ending] = substring_hashes(prefix_hashes(data), starts, ends)
        last = data[ends - 1].astype(np.int64) * 263 + np.where(ends - starts > 1, data[ends - 2], 0)
        self.kind = np.zeros(len(ending), np.int64)
        self.kind[~ending] = 1 + (last * 40503 >> 4) % (CLASSES - 1)

    def before(self) -> np.ndarray:
        """Hash of the token before each; a text's first word follows an ``END``."""
        return np.r_[END, self.hash[:-1]]

    def features(self) -> np.ndarray:
        """Weight rows of each token's features; a text's start is a class of its own."""
        n = len(self.row)
        place = np.arange(n) - self.first[self.row]

        def before(values: np.ndarray, k: int, none: int) -> np.ndarray:
            return np.where(place >= k, values[np.maximum(np.arange(n) - k, 0)], none)

        word = (self.hash >> np.uint64(40)).astype(np.int64)
        kinds = [before(self.kind, k, CLASSES) for k in (1, 2, 3, 4)]
        pair = lambda a, b: a * (CLASSES + 1) + b
        found = [before(word, 1, -1), pair(kinds[0], kinds[1]), before(word, 2, -2), pair(kinds[2], kinds[3])]
        return np.stack([x % ROWS for x in found]).astype(np.uint16)


def new_weights() -> np.ndarray:
    """For each feature: rows for the choice of a group, then rows for that within each group."""
    return np.zeros((FEATURES, ROWS * (1 + WIDTH), WIDTH), np.float32)


def _choices(features: np.ndarray, kind: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weight rows and right answer of the two choices that lead to each class."""
    group = (kind // WIDTH).astype(np.uint16)
    return [(features, kind // WIDTH), (ROWS + features * np.uint16(WIDTH) + group, kind % WIDTH)]


def _log_softmax(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = weights[0].take(rows[0], 0)
    for table, row in zip(weights[1:], rows[1:]):
        total += table.take(row, 0)
    np.clip(total, -40, 40, out=total)
    total -= np.log(np.exp(total) @ _ONES)[:, None]
    return total


def class_log_probabilities(
    weights: np.ndarray, features: np.ndarray, kind: np.ndarray, batch: int = 8192
) -> np.ndarray:
    """Natural log probability of the class ``kind`` of each token, given its features."""
    out = np.zeros(len(kind))
    for at in range(0, len(out), batch):
        for rows, answer in _choices(features[:, at : at + batch], kind[at : at + batch]):
            out[at : at + batch] += _log_softmax(weights, rows)[np.arange(len(answer)), answer]
    return out


class Trainer:
    """Gradient steps with a step size for each weight row that falls as the row is used."""

    def __init__(self, weights: np.ndarray, rate: float = 0.5):
        self.weights, self.rate = weights.copy(), rate
        self.used = np.ones(weights.shape[:2], np.float32)

    def learn(self, tokens: Tokens, batch: int = 4096) -> None:
        features = tokens.features()
        for at in range(0, len(tokens.row), batch):
            for rows, answer in _choices(features[:, at : at + batch], tokens.kind[at : at + batch]):
                self._step(rows, answer)

    def _step(self, rows: np.ndarray, answer: np.ndarray) -> None:
        error = np.exp(_log_softmax(self.weights, rows))
        error[np.arange(len(answer)), answer] -= 1
        for table, used, row in zip(self.weights, self.used, rows):
            order = np.argsort(row, kind="stable")
            row = row[order]
            first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            touched = row[first].astype(np.int64)
            used[touched] += np.diff(np.r_[first, len(row)])
            step = (self.rate / np.sqrt(used[touched])).astype(np.float32)
            table[touched] -= step[:, None] * np.add.reduceat(error.take(order, 0), first)
