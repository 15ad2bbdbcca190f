"""Suffix sorting by hashes: common extensions by binary search, order by mergesort.

Two suffixes are compared through hashes of their prefixes: binary search finds
the longest common extension in a logarithmic number of steps, and the byte
after it decides. All comparisons of one merge step run as one array operation.
"""

from __future__ import annotations

import numpy as np

from curbside.llm.texts import powers, prefix_hashes, steps


class Suffixes:
    """Strings ``data[start:start + length]`` that can be compared and sorted by index."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.data, self.starts, self.lengths = data, starts.astype(np.int64), lengths.astype(np.int64)
        self.prefix, self.up = prefix_hashes(data), powers(len(data) + 1)[0]

    def _hash(self, at: np.ndarray, n: np.ndarray) -> np.ndarray:
        return self.prefix[at + n] - self.prefix[at]

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of strings i and j, by binary search."""
        a, b = self.starts[i], self.starts[j]
        low, high = np.zeros(len(i), np.int64), np.minimum(self.lengths[i], self.lengths[j])
        up_a, up_b = self.up[a], self.up[b]
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = self._hash(a, middle) * up_a == self._hash(b, middle) * up_b
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, i: np.ndarray, j: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether string i sorts before j (or is equal, where ``or_equal``)."""
        n = self.common(i, j)
        end_i, end_j = n == self.lengths[i], n == self.lengths[j]
        last = max(len(self.data) - 1, 0)
        byte_i = self.data[np.minimum(self.starts[i] + n, last)]
        byte_j = self.data[np.minimum(self.starts[j] + n, last)]
        return np.where(end_i & end_j, or_equal, ~end_j & (end_i | (byte_i < byte_j)))

    def sort(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order the strings within each group; groups must stand together already.

        Returns the order and each sorted string's common prefix with the one
        before it (-1 for a group's first). Equal hashes are not taken on
        trust: the bytes of every common prefix are compared, and strings that
        a hash collision has misplaced are sorted again by their bytes.
        """
        n = len(group)
        order = np.arange(n)
        if not n:
            return order, np.zeros(0, np.int64)
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        size = np.diff(np.r_[first, n])
        begin, count = np.repeat(first, size), np.repeat(size, size)
        place = np.arange(n) - begin
        run = 1
        while run < size.max():
            right = (place // run) % 2 == 1
            other = (place // run ^ 1) * run
            low, high = np.zeros(n, np.int64), np.clip(count - other, 0, run)
            todo = np.flatnonzero(low < high)
            while len(todo):
                middle = (low[todo] + high[todo]) >> 1
                theirs = order[begin[todo] + other[todo] + middle]
                passed = self.before(theirs, order[todo], right[todo])
                low[todo] = np.where(passed, middle + 1, low[todo])
                high[todo] = np.where(passed, high[todo], middle)
                todo = todo[low[todo] < high[todo]]
            moved = np.empty(n, np.int64)
            moved[begin + place // (2 * run) * (2 * run) + place % run + low] = order
            order, run = moved, run * 2
        common = self._adjacent(order, first)
        if not self._verified(order, common):
            text = self.data.tobytes()
            key = [text[s : s + k] for s, k in zip(self.starts.tolist(), self.lengths.tolist())]
            order = np.array(sorted(range(n), key=lambda x: (begin[x], key[x])))
            common = np.array([-1] + [_common_bytes(key[a], key[b]) for a, b in zip(order, order[1:])])
            common[first] = -1
        return order, common

    def _adjacent(self, order: np.ndarray, first: np.ndarray) -> np.ndarray:
        common = np.r_[-1, self.common(order[:-1], order[1:])]
        common[first] = -1
        return common

    def _verified(self, order: np.ndarray, common: np.ndarray) -> bool:
        at = np.flatnonzero(common > 0)
        n = common[at]
        a, b = (np.repeat(self.starts[order[x]], n) + steps(n) for x in (at - 1, at))
        return bool((self.data[a] == self.data[b]).all())


def _common_bytes(a: bytes, b: bytes) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
