"""An FM-index over a sequence of numbered words, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by ranking prefixes of doubled length until all differ."""
    _, rank = np.unique(text, return_inverse=True)
    step = 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[:-step or None] = rank[step:] + 1 if step < len(text) else 0
        key = rank * (len(text) + 2) + following
        order = np.argsort(key, kind="stable")
        changed = np.r_[0, np.diff(key[order]) != 0]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(changed)
        if rank[order[-1]] == len(text) - 1:
            return order
        step *= 2


class WaveletRanks:
    """Counts of a symbol before a place, from one bit array for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            before = np.r_[0, np.cumsum(ones)]
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        first, last = np.zeros(len(place), np.int64), place
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            first = np.where(one, zeros + before[first], first - before[first])
            last = np.where(one, zeros + before[last], last - before[last])
        return last - first


class FMIndex:
    """Backward search over words numbered from 1.

    Phrases may hold word numbers up to ``largest``, or up to the text's own largest
    one if that is higher. Every ``sample``-th place of the text keeps its suffix position.
    The others are found by stepping back to the nearest of these.
    """

    def __init__(self, text: np.ndarray, largest: int = 0, sample: int = 8):
        text = np.r_[text, 0].astype(np.int64)
        order = suffix_array(text)
        self.last = text[order - 1]
        largest = max(largest, int(text.max()))
        self.ranks = WaveletRanks(self.last, max(1, largest.bit_length()))
        self.smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=largest + 1))]
        self.position = np.where(order % sample == 0, order, -1)

    def _back(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.ranks.rank(symbol, place)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each phrase.

        A row of ``phrases`` ends with its last word at the right edge.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        width = phrases.shape[1]
        for step in range(width):
            live = np.flatnonzero((lengths > step) & (low < high))
            if not len(live):
                break
            word = phrases[live, width - 1 - step]
            low[live], high[live] = self._back(word, low[live]), self._back(word, high[live])
        return low, np.maximum(low, high)

    def locate(self, place: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, given by their place in sorted order."""
        out, steps = self.position[place], 0
        left, place = np.flatnonzero(out < 0), place[out < 0]
        while len(left):
            place, steps = self._back(self.last[place], place), steps + 1
            found = self.position[place]
            known = found >= 0
            out[left[known]] = found[known] + steps
            left, place = left[~known], place[~known]
        return out
