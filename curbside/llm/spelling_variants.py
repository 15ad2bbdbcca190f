"""Groups of spelling variants: words one letter apart, found by their letter counts.

A word becomes a point that counts its letters. One edit moves a point little: an
inserted or deleted letter by 1, a replaced one by 2, summed over all letters. A k-d
tree over the points of one word length therefore finds all candidates of a word
in the boxes within this distance, once for its own length and once for the next
longer one. Whether the letters also stand in the right order is checked afterwards.

Large vocabularies are cut into cells by the upper levels of such a tree, one for each
length. A word lives in one cell and also asks in every other one within reach.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.spelling_words import word_counts
from curbside.llm.texts import mix, steps, stored

_PAIRS = 2_000_000
_AXES = 32

# How a word takes part in a cell: it lives there, or visits words of its own or the next length.
HOME, SAME, LONGER = 0, 1, 2


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """One point for each row of Latin-1 letters. The letters beyond z share six axes."""
    axis = np.r_[(np.arange(256) - 97) % 26]
    axis[123:] = 26 + np.arange(133) % 6
    points = np.zeros((len(letters), _AXES), np.min_scalar_type(-letters.shape[1] - 1))
    row = np.arange(len(letters))
    for column in letters.T:
        points[row, axis[column]] += 1
    return points


class LetterTree:
    """A k-d tree whose nodes know their boxes, for words of up to ``size`` letters.

    With ``tight`` boxes end at the outermost points. Otherwise they fill all space, so that
    points which the tree was not built from also have a leaf.
    """

    def __init__(self, points: np.ndarray, size: int, leaf: int, tight: bool):
        self.order = np.arange(len(points))
        self.low, self.high, self.child, self.range = [], [], [], []
        kind = np.min_scalar_type(-size - 1)
        todo = [(0, len(points), np.zeros(_AXES, kind), np.full(_AXES, size, kind), -1)]
        while todo:
            start, end, low, high, parent = todo.pop()
            node = len(self.child)
            if parent >= 0:
                self.child[parent].append(node)
            own = points[self.order[start:end]]
            least, most = (own.min(0), own.max(0)) if len(own) else (low, low)
            self.low.append(least if tight and len(own) else low)
            self.high.append(most if tight and len(own) else high)
            self.child.append([])
            self.range.append((start, end))
            if end - start <= leaf or (least == most).all():
                continue
            axis = int(np.argmax(own.var(0, dtype=np.float32)))
            border = min(int(np.median(own[:, axis])), int(most[axis]) - 1)
            right = own[:, axis] > border
            self.order[start:end] = self.order[start:end][np.argsort(right, kind="stable")]
            middle = end - int(right.sum())
            below, above = high.copy(), low.copy()
            below[axis], above[axis] = border, border + 1
            todo += [(start, middle, low, below, node), (middle, end, above, high, node)]
        self.low, self.high = np.array(self.low, kind), np.array(self.high, kind)
        self.child = np.array([c or [-1, -1] for c in self.child])
        self.range = np.array(self.range)

    def leaves(self, points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs of a point and a leaf whose box is within ``distance`` of it."""
        found = []
        todo = [(np.arange(len(points)), np.zeros(len(points), np.int64))]
        while todo:
            point, node = todo.pop()
            if len(point) > _PAIRS // 8:
                half = len(point) // 2
                todo += [(point[:half], node[:half]), (point[half:], node[half:])]
                continue
            at = points[point].astype(self.low.dtype)
            gap = np.maximum(self.low[node] - at, 0) + np.maximum(at - self.high[node], 0)
            near = gap.sum(1) <= distance
            point, node = point[near], node[near]
            inner = self.child[node, 0] >= 0
            found.append((point[~inner], node[~inner]))
            if inner.any():
                todo.append((np.repeat(point[inner], 2), self.child[node[inner]].ravel()))
        return tuple(map(np.concatenate, zip(*found)))


def _products(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All index pairs between ranges (start, end) of two lists, in pieces of bounded size."""
    sizes = (left[1] - left[0]) * (right[1] - right[0])
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        done = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + _PAIRS, "right")))
        part = slice(first, last)
        width = np.repeat(right[1][part] - right[0][part], sizes[part])
        step = steps(sizes[part])
        yield np.repeat(left[0][part], sizes[part]) + step // width, np.repeat(right[0][part], sizes[part]) + step % width
        first = last


def _part_hashes(letters: np.ndarray) -> np.ndarray:
    h = np.zeros(len(letters), np.uint64)
    for column in letters.T:
        h = (h + column + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return mix(h)


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows that one replaced or, if ``long`` has one more column, inserted letter tells apart."""
    extra = long.shape[1] - short.shape[1]
    if not len(short) or not len(long):
        return
    # Words with the same letters share a point and stand together.
    (points, order, group), (goals, goal_order, goal_group) = map(_grouped, (short, long))
    short, long = short[order], long[goal_order]
    tree = LetterTree(goals, long.shape[1], leaf=16, tight=True)
    # An edit leaves the letters on one side of the middle as they are.
    half = short.shape[1] // 2
    sides = [_part_hashes(m) for m in (short[:, :half], short[:, half:])]
    goal_sides = [_part_hashes(m) for m in (long[:, :half], long[:, half + extra :])]
    distance = 2 - extra
    point, leaf = tree.leaves(points, distance)
    ranges = tree.range[leaf]
    for i, j in _products((point, point + 1), (ranges[:, 0], ranges[:, 1])):
        j = tree.order[j]
        moved = np.abs(points[i] - goals[j]).sum(1)
        i, j = i[moved <= distance], j[moved <= distance]
        for a, b in _products((group[i], group[i + 1]), (goal_group[j], goal_group[j + 1])):
            same = (sides[0][a] == goal_sides[0][b]) | (sides[1][a] == goal_sides[1][b])
            a, b = a[same], b[same]
            right = _in_order(short[a], long[b])
            yield order[a[right]], goal_order[b[right]]


def _grouped(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct points, an order of the words by point, and where each point's words begin."""
    points = letter_counts(letters)
    width = points.itemsize * _AXES
    rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(points), [None, pa.py_buffer(points)])
    number = rows.dictionary_encode().indices.to_numpy()
    order = np.argsort(number, kind="stable")
    first = np.r_[0, np.cumsum(np.bincount(number))]
    return points[order[first[:-1]]], order, first


def _in_order(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each pair of rows differs by exactly one replaced or inserted letter."""
    width = short.shape[1]
    if long.shape[1] == width:
        return (short != long).sum(1) == 1
    front = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    back = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return front + back >= width


def _matrix(words: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(words.to_pylist()), np.uint8).reshape(-1, size)


def _joined(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.Table]:
    """Batches put together to at least ``rows`` rows, but for the last."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def _route(trees: dict[int, LetterTree]) -> Callable:
    """Send each word to its own cell and to all others that may hold a near one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches):
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                points = letter_counts(_matrix(batch["word"].take(pa.array(rows)), size))
                for goal, kind in ((size, HOME), (size, SAME), (size + 1, LONGER)):
                    if goal not in trees:
                        continue
                    point, leaf = trees[goal].leaves(points, (0, 2, 1)[kind])
                    if kind == HOME:
                        home = leaf[np.argsort(point)]
                    elif kind == SAME:
                        away = leaf != home[point]
                        point, leaf = point[away], leaf[away]
                    sent = batch.select(["word", "n"]).take(pa.array(rows[point]))
                    yield from pa.table({
                        "cell": leaf + (goal << 32), "kind": np.full(len(leaf), kind, np.int32),
                        "word": sent["word"], "n": sent["n"]}).to_batches()
    return run


def _search_cell(table: pa.Table) -> pa.Table:
    """For each word of a cell: how many near words it has here, and the most frequent of them."""
    table = table.combine_chunks()
    kind, n = table["kind"].to_numpy(), table["n"].to_numpy()
    size = table["cell"][0].as_py() >> 32
    column = table["word"].combine_chunks()
    rows = {k: np.flatnonzero(kind == k) for k in (HOME, SAME, LONGER)}
    home = _matrix(column.take(pa.array(rows[HOME])), size)
    same = np.r_[rows[HOME], rows[SAME]]
    askers = [(same, _matrix(column.take(pa.array(same)), size)),
              (rows[LONGER], _matrix(column.take(pa.array(rows[LONGER])), size - 1))]
    # Places in the order of preference: frequent words first, then by their letters.
    preferred = np.asarray(pa.compute.sort_indices(table, [("n", "descending"), ("word", "ascending")]))
    place = np.empty(len(n), np.int64)
    place[preferred] = np.arange(len(n))
    near, best = np.zeros(len(n), np.int64), np.full(len(n), len(n))
    for asking, matrix in askers:
        for i, j in one_edit_apart(matrix, home):
            i, j = asking[i], rows[HOME][j]
            # A visitor of the same length is asked about in its own cell; a shorter one is not.
            ways = [(i, j), (j, i)] if matrix.shape[1] < size else [(i, j)]
            for a, b in ways:
                near += np.bincount(a, minlength=len(n))
                np.minimum.at(best, a, place[b])
    found = np.flatnonzero(near)
    form = pa.array(preferred[best[found]])
    return pa.table({
        "word": column.take(pa.array(found)), "n_near": near[found],
        "form_n": table["n"].take(form), "form": column.take(form)})


def _cells(words: DataFrame, cell_words: int, sample: int) -> dict[int, LetterTree]:
    """A tree for each word length whose leaves hold about ``cell_words`` words."""
    one_in = max(1, words.count() // sample)
    chosen = words.where(F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0).select("word", "size").toArrow()
    known = {r["size"] for r in words.select("size").distinct().collect()}
    sizes, column = chosen["size"].to_numpy(), chosen["word"].combine_chunks()
    trees = {}
    for size in known:
        own = column.take(pa.array(np.flatnonzero(sizes == size)))
        trees[size] = LetterTree(letter_counts(_matrix(own, size)), size, max(4, cell_words // one_in), tight=False)
    return trees


def spelling_variants(words: DataFrame, times: int = 10, cell_words: int = 50_000, sample: int = 100_000) -> DataFrame:
    """The more frequent form of every word, and the last one reached from form to form.

    ``words`` holds distinct ``word`` values (Latin-1 bytes), their ``size`` in letters and number ``n``, as from
    ``word_counts``. Two words are near if one inserted, deleted or replaced letter tells them
    apart. The form of a word is its most frequent near word (of several the first by code points)
    if that occurs at least ``times`` as often, a number above 1, and null otherwise.

    Returns ``word``, ``form``, ``root`` (the word itself if it has no form) as text, ``n``, ``n_near``
    (how many near words it has) and ``form_n``. An empty table gives an empty result.
    About ``sample`` words, chosen by hash, shape the cells; every word is searched.
    """
    words = stored(words, "words")
    trees = _cells(words, cell_words, sample)
    cells = sum(int((t.child[:, 0] < 0).sum()) for t in trees.values())
    parts = max(cells, int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sent = words.mapInArrow(_route(trees), "cell long, kind int, word binary, n long")
    hits = sent.repartition(parts, "cell").groupBy("cell").applyInArrow(
        _search_cell, "word binary, n_near long, form_n long, form binary")
    found = hits.select("word", F.lit(None).cast("long").alias("n"), "n_near", F.struct(
        (-F.col("form_n")).alias("rank"), "form").alias("best"))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    every = alone.unionByName(found).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    frequent = -F.col("best.rank") >= times * F.col("n")
    every = stored(every.select(
        "word", "n", "n_near", F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "word-forms")

    roots = every.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``times`` as frequent as the word before, which bounds the steps; each round doubles them.
    most = every.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, times))))):
        roots = stored(roots, "word-roots")
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    text = lambda name: F.decode(name, "ISO-8859-1").alias(name)
    return every.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word")).select(
        text("word"), text("form"), text("root"), "n", "n_near", "form_n")


def variant_forms(spark, root: str) -> DataFrame:
    """Spelling variants among the words of all documents of ``root``, a thirty-first of them misspelt by rule."""
    return spelling_variants(word_counts(spark.read.parquet(f"{root}/documents.parquet")))
