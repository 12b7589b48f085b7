"""Random forests over large training sets.

The method is that of Spark ML's forests: every tree draws its rows with replacement, every
node looks at a random few of the features, and Gini impurity picks the split. Nodes with many
rows are split in passes over all rows, one pass per level for all trees together. As soon as a
node is small, its rows are brought together and one task grows everything below it, so deep
trees need no further passes. Everything summed is a whole number, and a block of rows draws by
its own content: the same rows give the same forest in whatever order tasks finish.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.ml.boosting import BLOCK_ROWS, packed_rows, reached, sampled_thresholds, unpacked
from txnscore.sources.tables import stored

# Drawn rows up to which one task grows a node to the end: about 40 MB of small numbers.
NODE_ROWS = 8_000_000
# Rows that a task holds while it goes through the trees.
TASK_ROWS = 4_000_000
# Rows down to which a task splits one node after the other; below, all nodes of a level at once.
SINGLE_ROWS = 10_000
# Nodes whose counts are held at once while a task grows small nodes.
NODES_AT_ONCE = 256
# How often a row is drawn, by a random number of 16 bits: the Poisson distribution of mean 1,
# which is what drawing as many rows as there are, with replacement, comes to.
_UP_TO = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 12)]))
TIMES = np.searchsorted(_UP_TO, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)

NODES = (
    "tree int, root int, id int, feature int, threshold double, left int, gain double, counts array<double>"
)


@dataclass
class Top:
    """The upper nodes of a tree, with children behind their parents; a leaf is its own left child."""

    feature: np.ndarray
    cut: np.ndarray  # the last bin that goes left
    left: np.ndarray
    gain: np.ndarray
    counts: np.ndarray  # drawn rows by node and class
    depth: int = 0


def draws(block: bytes, tree: int, seed: int, n: int) -> np.ndarray:
    """How often ``tree`` draws each of the ``n`` rows of a block."""
    random = np.random.Generator(np.random.SFC64([seed % 2**64, tree, zlib.crc32(block)]))
    return TIMES[random.integers(0, 2**16, n, np.uint16)]


def class_counts(bins, labels, times, node, shape: tuple[int, int, int]) -> np.ndarray:
    """Drawn rows by node, feature, class and bin; ``shape`` is how many nodes, classes and bins there are."""
    _, n_classes, n_bins = shape
    size = int(np.prod(shape))
    sums, step = np.zeros((len(bins), size)), max(BLOCK_ROWS, size)
    for at in range(0, len(labels), step):
        some = slice(at, at + step)
        start = (node[some].astype(np.int64) * n_classes + labels[some]) * n_bins
        drawn = times[some].astype(float)
        for total, column in zip(sums, bins):
            total += np.bincount(start + column[some], drawn, size)
    return sums.reshape(len(bins), *shape).transpose(1, 0, 2, 3)


def mixed(counts: np.ndarray) -> np.ndarray:
    """Gini impurity times rows, for classes on the third axis."""
    n = counts.sum(axis=2, keepdims=True)
    return (counts * (n - counts)).sum(axis=2) / np.maximum(n[:, :, 0], 1)


def class_splits(counts: np.ndarray, n_chosen: int, random: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Per node: the feature and bin whose split lowers impurity most, among ``n_chosen`` random
    features; by how much (0 if none does); and the rows that go left, by class."""
    left = np.cumsum(counts, axis=3)
    whole, left = left[:, :1, :, -1:], left[..., :-1]
    before = mixed(whole)
    better = before - mixed(left) - mixed(whole - left)
    order = random.random(counts.shape[:2]).argsort(axis=1).argsort(axis=1)
    better = np.where(order[:, :, None] < n_chosen, better, 0.0).reshape(len(counts), -1)
    best, each = better.argmax(axis=1), np.arange(len(counts))
    feature, cut = np.divmod(best, left.shape[3])
    gain, before = better[each, best], before[:, 0, 0]
    gain = np.where(gain > 1e-12 * before, gain / whole[:, 0, :, 0].sum(axis=1), 0.0)
    return feature, cut, gain, left[each, feature, :, cut]


def grow_below(bins, labels, times, levels: int, n_chosen: int, n_classes: int, n_bins: int, random) -> tuple:
    """All nodes below and including the one that holds these rows, at most ``levels`` deep.

    Returns their ids, features, cuts, left children (-1 for leaves), gains and class counts;
    the first node is 0, and a right child follows its left one.
    """
    done, n_nodes = [], 1
    whole = np.bincount(labels, times, n_classes)[None]

    def leaves(ids, counts):
        none = np.full(len(ids), -1)
        done.append((ids, none, none, none, none.astype(float), counts))

    if not levels or n_bins < 2 or np.count_nonzero(whole) < 2:
        leaves(np.array([0]), whole)
        return tuple(map(np.concatenate, zip(*done)))
    waiting = [(bins, labels, times, np.zeros(len(labels), np.uint16), np.array([0]), levels)]
    while waiting:
        bins, labels, times, node, ids, levels = waiting.pop()
        if len(ids) > NODES_AT_ONCE:
            half = len(ids) // 2
            for part, first, some in ((node < half, 0, ids[:half]), (node >= half, half, ids[half:])):
                waiting.append((bins[:, part], labels[part], times[part], node[part] - first, some, levels))
            continue
        if len(ids) == 1 and len(labels) > SINGLE_ROWS:
            chosen = np.sort(random.permutation(len(bins))[:n_chosen])
            counts = class_counts([bins[f] for f in chosen], labels, times, node, (1, n_classes, n_bins))
            feature, cut, gain, lefts = class_splits(counts, n_chosen, random)
            feature, whole = chosen[feature], counts[:, 0].sum(axis=2)
            if gain[0] <= 0:
                leaves(ids, whole)
                continue
            done.append((ids, feature, cut, np.array([n_nodes]), gain, whole))
            right = bins[feature[0]] > cut[0]
            for child, has, side in ((n_nodes, lefts, ~right), (n_nodes + 1, whole - lefts, right)):
                if np.count_nonzero(has) > 1 and levels > 1:
                    on = np.flatnonzero(side)
                    some = np.stack([column[on] for column in bins]), labels[on], times[on], node[: len(on)]
                    waiting.append((*some, np.array([child]), levels - 1))
                else:
                    leaves(np.array([child]), has)
            n_nodes += 2
            continue
        counts = class_counts(bins, labels, times, node, (len(ids), n_classes, n_bins))
        feature, cut, gain, lefts = class_splits(counts, n_chosen, random)
        whole, splits = counts[:, 0].sum(axis=2), gain > 0
        leaves(ids[~splits], whole[~splits])
        if not splits.any():
            continue
        children = n_nodes + np.arange(2 * splits.sum())
        n_nodes += len(children)
        done.append((ids[splits], feature[splits], cut[splits], children[::2], gain[splits], whole[splits]))
        below = np.stack([lefts[splits], (whole - lefts)[splits]], axis=1).reshape(-1, n_classes)
        still = (np.count_nonzero(below, axis=1) > 1) & (levels > 1)
        leaves(children[~still], below[~still])
        # The place of each child among the nodes that go on, by parent and side.
        place = np.full((len(ids), 2), -1)
        place[splits] = np.where(still, np.cumsum(still) - 1, -1).reshape(-1, 2)
        right = bins.ravel()[feature[node] * len(node) + np.arange(len(node))] > cut[node]
        node = place.ravel()[2 * node + right]
        on = np.flatnonzero(node >= 0)
        if len(on):
            waiting.append((bins[:, on], labels[on], times[on], node[on], children[still], levels - 1))
    return tuple(map(np.concatenate, zip(*done)))


def random_forest(
    rows: DataFrame, features: Sequence[str], label: str, *,
    num_trees: int, max_depth: int, max_bins: int, seed: int,
) -> tuple[DataFrame, int]:
    """Fit ``num_trees`` trees on all ``rows``; returns their nodes and the number of classes.

    A node's ``id`` counts within its tree, children behind parents; leaves have -1 as ``left``.
    """
    n_rows, highest = rows.agg(F.count("*"), F.max(F.col(f"`{label}`").cast("double"))).first()
    if not n_rows:
        raise ValueError("no complete rows to learn from")
    thresholds = sampled_thresholds(rows, features, max_bins, n_rows, seed)
    n_features, n_bins, n_classes = len(features), max(map(len, thresholds)) + 1, max(int(highest) + 1, 2)
    n_chosen = int(np.ceil(np.sqrt(n_features)))
    values = np.zeros((n_features, n_bins))
    for at, known in enumerate(thresholds):
        values[at, : len(known)] = known
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(2 * cores, -(-n_rows // 65_536)), -(-n_rows // TASK_ROWS))
    packed = packed_rows(rows, features, label, thresholds).coalesce(tasks).persist()

    def blocks(batches: Iterator[pa.RecordBatch]) -> list[tuple]:
        return [(b, *unpacked(b, y, n_features)) for x in batches for b, y in zip(*(c.to_pylist() for c in x.columns))]

    def drawn(some: list[tuple], tree: int, top: Top, wanted: np.ndarray) -> Iterator[tuple]:
        """The drawn rows of each block that lie in ``wanted`` nodes, with the place of their node there."""
        place = np.full(len(top.left), -1)
        place[wanted] = np.arange(len(wanted))
        for block, bins, labels in some:
            times = draws(block, tree, seed, len(labels))
            node = place[reached(bins, top)]
            on = np.flatnonzero((times > 0) & (node >= 0))
            yield bins[:, on], labels[on], times[on], node[on]

    def level_counts(tops: list[Top], large: dict[int, np.ndarray]) -> DataFrame:
        def add_up(batches):
            some = blocks(batches)
            for tree, nodes in large.items() if some else ():
                shape = len(nodes), n_classes, n_bins
                counts = sum(class_counts(*each, shape) for each in drawn(some, tree, tops[tree], nodes))
                columns = [[tree] * len(nodes), nodes.tolist(), [c.astype(np.int32).tobytes() for c in counts]]
                types = pa.int32(), pa.int32(), pa.binary()
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["tree", "node", "counts"])

        return packed.mapInArrow(add_up, "tree int, node int, counts binary")

    def split(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        tree, node = (k.as_py() for k in key)
        counts = sum(np.frombuffer(c.as_py(), np.int32).astype(float) for c in parts["counts"])
        random = np.random.default_rng([seed % 2**64, tree, node])
        counts = counts.reshape(1, n_features, n_classes, n_bins)
        feature, cut, gain, lefts = class_splits(counts, n_chosen, random)
        row = dict(tree=tree, node=node, feature=int(feature[0]), cut=int(cut[0]), gain=float(gain[0]))
        return pa.Table.from_pylist([row | dict(whole=counts[0, 0].sum(axis=1).tolist(), lefts=lefts[0].tolist())], SPLIT)

    def pieces(tops: list[Top], small: dict[int, np.ndarray]) -> DataFrame:
        def gather(batches):
            some = blocks(batches)
            for tree, nodes in small.items() if some else ():
                *columns, node = (np.concatenate(c, axis=-1) for c in zip(*drawn(some, tree, tops[tree], nodes)))
                order = np.argsort(node.astype(np.uint16), kind="stable") if len(nodes) > 1 else slice(None)
                bins, labels, times = (c[..., order] for c in columns)
                ends = np.cumsum(np.bincount(node, minlength=len(nodes))).tolist()
                for at, start, end in zip(nodes.tolist(), [0, *ends], ends):
                    if end > start:
                        data = [c[..., start:end].tobytes() for c in (bins, labels, times)]
                        yield pa.RecordBatch.from_pylist([dict(zip(PIECE.names, (tree, at, *data)))], PIECE)

        return packed.mapInArrow(gather, "tree int, node int, bins binary, labels binary, times binary")

    def finish(depths: dict[int, list[int]]):
        def grow(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
            tree, root = (k.as_py() for k in key)
            together = [unpacked(b.as_py(), y.as_py(), n_features) for b, y in zip(parts["bins"], parts["labels"])]
            bins, labels = (np.concatenate(c, axis=-1) for c in zip(*together))
            times = np.frombuffer(b"".join(t.as_py() for t in parts["times"]), np.uint8)
            random = np.random.default_rng([seed % 2**64, tree, root])
            levels = max_depth - depths[tree][root]
            return node_table(tree, root, values, *grow_below(
                bins, labels, times, levels, n_chosen, n_classes, n_bins, random
            ))

        return grow

    try:
        tops, depths, small = _grow_tops(level_counts, split, num_trees, n_rows, n_classes, n_bins, max_depth)
        groups = sum(map(len, small.values()))
        below = pieces(tops, small).repartition(min(groups, 16 * cores), "tree", "node")
        below = stored(below.groupBy("tree", "node").applyInArrow(finish(depths), NODES), "forest")
    finally:
        packed.unpersist()
    return _joined(below, tops, small, values), n_classes


SPLIT = pa.schema([
    ("tree", pa.int32()), ("node", pa.int32()), ("feature", pa.int32()), ("cut", pa.int32()),
    ("gain", pa.float64()), ("whole", pa.list_(pa.float64())), ("lefts", pa.list_(pa.float64())),
])
PIECE = pa.schema([
    ("tree", pa.int32()), ("node", pa.int32()), ("bins", pa.binary()), ("labels", pa.binary()), ("times", pa.binary()),
])


def node_table(tree: int, root: int, values: np.ndarray, ids, feature, cut, left, gain, counts) -> pa.Table:
    """Nodes as a table; ``values`` holds the thresholds by feature and bin."""
    same, ints = np.ones(len(ids), np.int32), np.int32
    columns = [same * tree, same * root, ids.astype(ints), feature.astype(ints), values[feature, cut], left.astype(ints), gain]
    names = ["tree", "root", "id", "feature", "threshold", "left", "gain", "counts"]
    return pa.table([*map(pa.array, columns), pa.array(list(counts), pa.list_(pa.float64()))], names)


def _grow_tops(level_counts, split, num_trees, n_rows, n_classes, n_bins, max_depth):
    """Split nodes of more than ``NODE_ROWS`` rows, level by level and in all trees at once.

    Returns the trees' upper nodes, the depth of each, and the nodes still to be grown by tree.
    """
    def leaf() -> Top:
        zero = np.zeros(1, int)
        return Top(zero, np.array([n_bins]), zero, np.array([-1.0]), np.zeros((1, n_classes)))

    tops, depths = [leaf() for _ in range(num_trees)], {tree: [0] for tree in range(num_trees)}
    first = {tree: [0] for tree in range(num_trees)}
    is_large = n_rows > NODE_ROWS and max_depth > 0 and n_bins > 1
    large, small = (first, {}) if is_large else ({}, first)
    while large:
        counts = level_counts(tops, {tree: np.array(nodes) for tree, nodes in large.items()})
        # A row per large node.
        splits = sorted(counts.groupBy("tree", "node").applyInArrow(
            split, "tree int, node int, feature int, cut int, gain double, whole array<double>, lefts array<double>"
        ).collect())
        large = {}
        for tree, node, feature, cut, gain, whole, lefts in splits:
            top, left = tops[tree], len(tops[tree].left)
            top.counts[node] = whole
            if gain <= 0:
                continue
            top.feature[node], top.cut[node], top.gain[node] = feature, cut, gain
            below = np.array([lefts, np.subtract(whole, lefts)])
            depth = depths[tree][node] + 1
            tops[tree] = top = Top(
                feature=np.append(top.feature, [0, 0]),
                cut=np.append(top.cut, [n_bins, n_bins]),
                left=np.append(top.left, [left, left + 1]),
                gain=np.append(top.gain, [-1.0, -1.0]),
                counts=np.concatenate([top.counts, below]),
                depth=depth,
            )
            top.left[node] = left
            depths[tree] += [depth, depth]
            for child, has in zip((left, left + 1), below):
                if np.count_nonzero(has) > 1 and depth < max_depth:
                    (large if has.sum() > NODE_ROWS else small).setdefault(tree, []).append(child)
    return tops, depths, {tree: np.array(nodes) for tree, nodes in small.items()}


def _joined(below: DataFrame, tops: list[Top], small: dict[int, np.ndarray], values: np.ndarray) -> DataFrame:
    """The nodes of whole trees: what was grown below a node takes its place, numbered behind all others."""
    spark = below.sparkSession
    sizes = {(r["tree"], r["root"]): r["count"] for r in below.groupBy("tree", "root").count().collect()}
    upper, shifts = [], []
    for tree, top in enumerate(tops):
        ids, behind = np.arange(len(top.left)), len(top.left) - 1
        leaf, open_nodes = top.left == ids, small.get(tree, np.array([], int))
        closed = np.setdiff1d(ids, open_nodes)
        left, cut = np.where(leaf, -1, top.left), np.where(leaf, 0, top.cut)
        columns = (a[closed] for a in (ids, np.where(leaf, -1, top.feature), cut, left, top.gain, top.counts))
        upper.append(node_table(tree, -1, values, *columns))
        for root in open_nodes.tolist():
            shifts.append((tree, root, behind))
            behind += sizes[tree, root] - 1
    shift = spark.createDataFrame(shifts, "tree int, root int, behind int")
    numbered = below.join(F.broadcast(shift), ["tree", "root"]).withColumns({
        "id": F.when(F.col("id") == 0, F.col("root")).otherwise(F.col("id") + F.col("behind")),
        "left": F.when(F.col("left") < 0, -1).otherwise(F.col("left") + F.col("behind")),
    })
    top_nodes = spark.createDataFrame(pa.concat_tables(upper)).select(*below.columns)
    return numbered.select(*below.columns).unionByName(top_nodes).drop("root")
