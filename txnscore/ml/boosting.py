"""Gradient-boosted trees over large training sets, as a loop of short Spark jobs.

The method is that of Spark ML's boosted trees: logistic loss, variance as impurity, the same
candidate thresholds, leaves that predict their mean. Rows are kept as blocks of small
numbers, one per feature value, so that a pass over them is a few array operations. A pass
sums the rows of one tree level by node, feature and value; the driver gets these sums, whose
size does not depend on the number of rows, and picks the splits. Everything summed is a whole
number, so the same rows give the same trees in whatever order tasks finish.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that a task works on at once. Its arrays then fit the processor's cache.
BLOCK_ROWS = 20_000
# Targets, which lie between -4 and 4, are counted in units of 1 / SCALE: fine enough for any
# split, they fit 32 bits, and the sum over billions of rows fits 64.
SCALE = 2.0**28
# Rounds after which the rows' margins are computed from all trees again instead of from the
# last margins, so that a lost executor never replays more than this many steps.
FRESH_MARGINS = 25


@dataclass
class Tree:
    """A binary tree as one array per property, with children behind their parents.

    A leaf has itself as its left child and sends nothing right, so following the
    tree for ``depth`` steps brings every row to its leaf.
    """

    feature: np.ndarray
    cut: np.ndarray  # the last bin that goes left
    left: np.ndarray
    count: np.ndarray
    total: np.ndarray
    gain: np.ndarray
    depth: int = 0

    @property
    def means(self) -> np.ndarray:
        return self.total / self.count / SCALE


def candidate_thresholds(values: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` thresholds between the distinct ``values``, with about equally many
    values between two of them; all of them if there are few."""
    distinct, counts = np.unique(values, return_counts=True)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(between) > most:
        below, step, chosen = np.cumsum(counts).tolist(), len(values) / (most + 1), []
        target = step
        for at in range(1, len(distinct)):
            if abs(below[at - 1] - target) < abs(below[at] - target):
                chosen.append(at - 1)
                target += step
        between = between[chosen[:most]]
    return between[~np.isnan(between)]


def sampled_thresholds(rows: DataFrame, features: Sequence[str], max_bins: int, n_rows: int, seed: int):
    """Candidate thresholds of every feature, from a random sample of bounded size."""
    wanted = max(max_bins**2, 10_000)
    columns = rows.select(*[F.col(f"`{f}`").cast("double").alias(str(at)) for at, f in enumerate(features)])
    if n_rows > wanted:
        columns = columns.sample(wanted / n_rows, seed)
    sample = columns.toArrow()
    return [candidate_thresholds(column.to_numpy(), max_bins - 1) for column in sample.columns]


def packed_rows(rows: DataFrame, features: Sequence[str], label: str, thresholds: list[np.ndarray]) -> DataFrame:
    """The rows as blocks ``bins, labels``: the bin of every feature value, and the label, as small numbers."""
    small = np.uint8 if max(map(len, thresholds)) < 256 else np.uint16

    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        *values, labels = [column.to_numpy() for column in table.columns]
        if not np.isin(labels, np.arange(100)).all():
            raise ValueError("trees need labels of 0 and 1, or of a few more classes counted from 0")
        bins = np.stack([np.searchsorted(t, v) for t, v in zip(thresholds, values)]).astype(small)
        columns = [pa.array([bins.tobytes()]), pa.array([labels.astype(np.uint8).tobytes()])]
        return pa.RecordBatch.from_arrays(columns, ["bins", "labels"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield block(waiting)
                waiting, n = [], 0
        if n:
            yield block(waiting)

    columns = [F.col(f"`{c}`").cast("double") for c in (*features, label)]
    return rows.select(*columns).mapInArrow(blocks, "bins binary, labels binary")


def unpacked(bins: bytes, labels: bytes, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """A block of ``packed_rows`` as arrays: bins by feature and row, and labels."""
    small = np.uint8 if len(bins) == len(labels) * n_features else np.uint16
    return np.frombuffer(bins, small).reshape(n_features, -1), np.frombuffer(labels, np.uint8)


def blocks_of(rows: DataFrame, features: Sequence[str], label: str, thresholds: list[np.ndarray]) -> RDD:
    """The rows as blocks ``(bins, signs)``: the bin of every feature value, and 1 or -1 for the label."""

    def signed(row) -> tuple[np.ndarray, np.ndarray]:
        bins, labels = unpacked(*row, len(thresholds))
        if labels.max() > 1:
            raise ValueError("boosted trees need labels of 0 and 1")
        return bins, np.where(labels == 1, 1, -1).astype(np.int8)

    return packed_rows(rows, features, label, thresholds).rdd.map(signed)


def reached(bins: np.ndarray, tree: Tree) -> np.ndarray:
    """The node of ``tree`` where each row of a block ends.

    Split by split over whole columns of small numbers, which processors compare by the dozen;
    in trees of many nodes each row looks up its own split instead.
    """
    n_nodes = len(tree.left)
    if n_nodes <= 256:
        node = np.zeros(bins.shape[1], np.uint8)
        for at, (feature, cut, left) in enumerate(zip(*(a.tolist() for a in (tree.feature, tree.cut, tree.left)))):
            if left != at:
                here = (node == at).view(np.uint8)
                node += here * np.uint8(left - at) + (here & (bins[feature] > cut))
        return node
    node, row = np.zeros(bins.shape[1], np.int64), np.arange(bins.shape[1])
    for _ in range(tree.depth):
        node = tree.left[node] + (bins[tree.feature[node], row] > tree.cut[node])
    return node


def residuals(signs: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """What the next tree has to learn: the loss's negative gradient, as whole numbers."""
    return np.rint(4.0 * signs / (1.0 + np.exp(2.0 * signs * margin)) * SCALE).astype(np.int32)


def with_margins(blocks: RDD, trees: Sequence[Tree], weights: Sequence[float], fresh: bool) -> RDD:
    """Blocks ``(bins, signs, margin, target)`` after adding ``trees``.

    ``fresh`` blocks hold no margins yet. The first tree learns the signs themselves.
    """
    steps = [(tree, tree.means * weight) for tree, weight in zip(trees, weights)]

    def add(block: tuple) -> tuple:
        bins, signs = block[:2]
        margin = np.zeros(len(signs)) if fresh else block[2]
        for tree, values in steps:
            margin = margin + values[reached(bins, tree)]
        return bins, signs, margin, residuals(signs, margin) if steps else signs * np.int32(SCALE)

    return blocks.map(add)


def level_sums(state: RDD, tree: Tree, nodes: np.ndarray, n_features: int, n_bins: int) -> np.ndarray:
    """Rows and summed targets of ``nodes`` by feature and bin: an array (2, node, feature, bin)."""
    wanted, first_bin = np.zeros(len(tree.left), bool), np.zeros(len(tree.left), np.int64)
    wanted[nodes], first_bin[nodes] = True, np.arange(len(nodes)) * n_bins
    size = len(nodes) * n_bins

    def add_up(blocks: Iterable[tuple]) -> Iterator[np.ndarray]:
        sums = np.zeros((2, n_features, size), np.int64)
        for bins, _, _, target in blocks:
            node = reached(bins, tree)
            if tree.depth:
                inside = np.flatnonzero(wanted[node])
                node, bins, target = node[inside], bins[:, inside], target[inside]
            start, target = first_bin[node], target.astype(float)
            for at in range(n_features):
                key = start + bins[at]
                sums[0, at] += np.bincount(key, minlength=size)
                sums[1, at] += np.bincount(key, target, size).astype(np.int64)
        yield sums

    total = state.mapPartitions(add_up).reduce(np.add)
    return total.reshape(2, n_features, len(nodes), n_bins).transpose(0, 2, 1, 3)


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per node: the feature and bin whose split lowers the variance most, by how much (0 if
    none does), and the rows and summed targets that go left."""
    whole = sums[:, :, :1].sum(axis=3, keepdims=True)
    left = np.cumsum(sums, axis=3)[..., :-1]
    right = whole - left
    (n, total), parts = whole[:, :, 0, 0].astype(float), 0.0
    with np.errstate(divide="ignore", invalid="ignore"):
        for count, target in (left.astype(float), right.astype(float)):
            parts = parts + target**2 / count
    parts = np.where((left[0] > 0) & (right[0] > 0), parts, -np.inf).reshape(len(n), -1)
    best, each = parts.argmax(axis=1), np.arange(len(n))
    feature, cut = np.divmod(best, left.shape[3])
    before = total**2 / n
    better = parts[each, best] - before
    gain = np.where(better > 1e-12 * before, better / n / SCALE**2, 0.0)
    return feature, cut, gain, left[:, each, feature, cut]


def grow(state: RDD, max_depth: int, n_features: int, n_bins: int) -> Tree:
    """The regression tree of the blocks' targets, one pass over them per level.

    Of two sibling nodes only the smaller one is summed; the other is what it leaves of their parent.
    """
    leaf = dict(feature=[0], cut=[n_bins], left=[0], gain=[-1.0])
    tree = Tree(**{name: np.array(value) for name, value in leaf.items()}, count=np.zeros(1), total=np.zeros(1))
    nodes = np.array([0])
    sums = level_sums(state, tree, nodes, n_features, n_bins)
    tree.count, tree.total = sums[:, :, 0].sum(axis=2)
    while tree.depth < max_depth and n_bins > 1:
        feature, cut, gain, lefts = best_splits(sums)
        split = np.flatnonzero(gain > 0)
        if not len(split):
            break
        parents, first = nodes[split], len(tree.left)
        children = first + np.arange(2 * len(split))
        tree.feature[parents], tree.cut[parents], tree.gain[parents] = feature[split], cut[split], gain[split]
        tree.left[parents] = children[::2]
        lefts = lefts[:, split]
        rights = np.stack([tree.count[parents], tree.total[parents]]) - lefts
        count, total = np.stack([lefts, rights], axis=2).reshape(2, -1)
        tree = Tree(
            feature=np.append(tree.feature, np.zeros(len(children), int)),
            cut=np.append(tree.cut, np.full(len(children), n_bins)),
            left=np.append(tree.left, children),
            count=np.append(tree.count, count),
            total=np.append(tree.total, total),
            gain=np.append(tree.gain, np.full(len(children), -1.0)),
            depth=tree.depth + 1,
        )
        if tree.depth < max_depth:
            smaller = (rights[0] < lefts[0]).astype(int)
            each = np.arange(len(split))
            summed = level_sums(state, tree, children[2 * each + smaller], n_features, n_bins)
            both = np.empty((2, len(split), 2, *sums.shape[2:]), np.int64)
            both[:, each, smaller] = summed
            both[:, each, 1 - smaller] = sums[:, split] - summed
            nodes, sums = children, both.reshape(2, len(children), *sums.shape[2:])
    return tree


def boosted_trees(
    rows: DataFrame, features: Sequence[str], label: str, *,
    max_iter: int, step_size: float, max_depth: int, max_bins: int, seed: int,
) -> tuple[list[Tree], list[float], list[np.ndarray]]:
    """Fit ``max_iter`` trees on all ``rows``; returns them, their weights and the features' thresholds."""
    n_rows = rows.count()
    if not n_rows:
        raise ValueError("no complete rows to learn from")
    thresholds = sampled_thresholds(rows, features, max_bins, n_rows, seed)
    shape = len(features), max(map(len, thresholds)) + 1
    # Two tasks a core at most, so that the sums that reach the driver stay few.
    tasks = min(2 * rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // 65_536))
    blocks = blocks_of(rows, features, label, thresholds).coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    trees, weights, kept = [], [], [blocks]
    try:
        for at in range(max_iter):
            if at % FRESH_MARGINS == 0:
                state = with_margins(blocks, trees, weights, fresh=True)
            else:
                state = with_margins(kept[-1], trees[-1:], weights[-1:], fresh=False)
            kept.append(state.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            trees.append(grow(state, max_depth, *shape))
            weights.append(step_size if at else 1.0)
            if len(kept) > 2:
                kept.pop(1).unpersist()
    finally:
        for each in kept:
            each.unpersist()
    return trees, weights, thresholds
