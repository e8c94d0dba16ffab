"""Gradient-boosted trees, grown for several settings in the same passes over the rows.

Feature values are cut into at most BINS bins once.  From then on rows travel in blocks of
arrays, and every setting has its own margin for each row.  One boosting step grows the next
tree of all settings:

* A node with many rows is split by a histogram: each task sums gradients by (setting, node,
  feature, bin) over its blocks, and the sums meet by setting and node.
* A node with few rows (LOCAL_ROWS at most) is sent to one task, which grows its whole subtree.
* Where leaves are limited, only nodes that the limit can still reach are split.

So the jobs of a step depend on the depth at which nodes become small, not on the number of
settings or on the depth of the trees.  Rows never reach the driver.  A step is short, so its jobs
run on a cached RDD of blocks, which needs no query planning.  Margins are written every few trees,
and the trees since then are applied again where needed: a lost executor costs no more than that.

A training table that has no more rows than such a small node needs no steps at all: each model
gets a task of its own, which grows up to JOB_TREES trees in one job.  There a wide table may hold
more values (APART_VALUES), as its rows are sent once for many trees and not for every tree.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnkit.sources import storage

# Tasks get this module's functions and classes by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 64
LOCAL_ROWS = 200_000        # rows of a node whose subtree one task grows; fewer if they are wide
LOCAL_WIDTH = 12            # features up to which that number holds
WRITTEN_TREES = 25          # trees between two writes of the margins
TASK_ROWS = 25_000          # rows, counted for each model, that are worth a task of their own
TASK_VALUES = 20_000_000    # feature values of a task, at most about
JOB_TREES = 100             # trees that a task grows in one job where rows are few
APART_VALUES = 60_000_000   # feature values, a byte each, up to which such a task holds a table


@dataclass(frozen=True)
class Settings:
    """How one model is grown; ``leaves``, ``l1`` and ``l2`` limit its trees as in the usual libraries."""

    trees: int = 100
    rate: float = 0.1
    depth: int = 5
    min_rows: int = 1
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    leaves: int | None = None
    l1: float = 0.0
    l2: float = 1.0
    positive_weight: float = 1.0
    seed: int = 42


@dataclass
class Tree:
    """Nodes in arrays.  Children stand side by side behind their parent; a leaf's ``left`` is 0."""

    feature: np.ndarray
    cut: np.ndarray             # rows whose bin is not above it go left
    left: np.ndarray
    value: np.ndarray           # margin that a row gets if the node is a leaf
    gain: np.ndarray
    rows: np.ndarray

    def _ends(self, bins: np.ndarray, of_leaf: np.ndarray) -> np.ndarray:
        """What ``of_leaf`` holds for the leaf of each row, merged upwards from the leaves."""
        found = list(of_leaf)
        for node in np.flatnonzero(self.left)[::-1]:
            left = self.left[node]
            found[node] = np.where(bins[:, self.feature[node]] > self.cut[node], found[left + 1], found[left])
            found[left] = found[left + 1] = None
        return np.broadcast_to(found[0], len(bins))

    def leaf_of(self, bins: np.ndarray) -> np.ndarray:
        if len(self.left) < 64:         # whole columns are compared faster than rows are followed
            return self._ends(bins, np.arange(len(self.left)))
        node = np.zeros(len(bins), np.int64)
        each = np.arange(len(bins))
        while self.left[node].any():
            inner = self.left[node] > 0
            right = bins[each, self.feature[node]] > self.cut[node]
            node = np.where(inner, self.left[node] + right, node)
        return node

    def values(self, bins: np.ndarray) -> np.ndarray:
        return self._ends(bins, self.value) if len(self.left) < 64 else self.value[self.leaf_of(bins)]


COLUMNS = {"feature": np.int32, "cut": np.int32, "left": np.int32, "value": np.float64, "gain": np.float64,
           "rows": np.int64}


def root(rows: int) -> Tree:
    return Tree(*(np.array([rows if name == "rows" else 0], kind) for name, kind in COLUMNS.items()))


# --- splitting -------------------------------------------------------------------------

def histogram(bins: np.ndarray, node: np.ndarray, nodes: int, slopes: np.ndarray) -> np.ndarray:
    """Sums over rows by node, feature and bin: of the ``slopes`` (first and second derivative) and of 1."""
    width = bins.shape[1]
    if len(bins) > 1000:        # by column, so that the sums stay in the processor's cache
        first, size = node * BINS, nodes * BINS
        sums, slopes = np.empty((3, width, size)), np.ascontiguousarray(slopes.T)
        for i in range(width):
            at = first + bins[:, i]
            for j, slope in enumerate((*slopes, None)):
                sums[j, i] = np.bincount(at, slope, size)
        return sums.reshape(3, width, nodes, BINS).transpose(2, 1, 3, 0)
    at = ((node[:, None] * width + np.arange(width)) * BINS + bins).ravel()
    sums = [np.bincount(at, None if s is None else np.repeat(s, width), nodes * width * BINS) for s in (*slopes.T, None)]
    return np.stack(sums, -1).reshape(nodes, width, BINS, 3)


def _shrunk(slope: np.ndarray, s: Settings) -> np.ndarray:
    return np.sign(slope) * np.maximum(np.abs(slope) - s.l1, 0)


def _worth(slope: np.ndarray, bend: np.ndarray, s: Settings) -> np.ndarray:
    return (_shrunk(slope, s) if s.l1 else slope) ** 2 / (bend + s.l2 + 1e-12)


def _leaf_values(total: np.ndarray, s: Settings) -> np.ndarray:
    return -s.rate * _shrunk(total[:, 0], s) / (total[:, 1] + s.l2 + 1e-12)


def best_splits(sums: np.ndarray, s: Settings, features: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each node's histogram: its value, and the feature, cut, gain and left sums of its best split.

    The gain is 0 where no split is allowed or helps.  Equal gains go to the first feature and cut.
    """
    total = sums[:, 0].sum(1)
    left = [np.cumsum(sums[..., i][:, features], 2)[..., :-1] for i in range(3)]
    right = [total[:, i, None, None] - part for i, part in enumerate(left)]
    gain = _worth(*left[:2], s) + _worth(*right[:2], s) - _worth(total[:, 0], total[:, 1], s)[:, None, None]
    gain[(left[2] < s.min_rows) | (right[2] < s.min_rows)] = 0
    flat = gain.reshape(len(sums), -1)
    best = flat.argmax(1)
    each = np.arange(len(sums))
    place, cut = best // (BINS - 1), best % (BINS - 1)
    return (_leaf_values(total, s), features[place], cut, np.where(flat[each, best] > 1e-9, flat[each, best], 0),
            np.stack([part[each, place, cut] for part in left], 1))


def grow(bins: np.ndarray, slopes: np.ndarray, s: Settings, features: np.ndarray, depth: int) -> Tree:
    """A tree of at most ``depth`` levels of splits over the given rows, level by level.

    Of two children only the one with fewer rows is summed: the other is the rest of their parent.
    Pairs too small to be split again are summed over one feature only, and nodes that the limit of leaves cannot
    reach any more stay unsplit.
    """
    bins, own = np.asfortranarray(bins[:, features]), np.arange(len(features))
    levels, node, count, first = [], np.zeros(len(bins), np.int64), 1, 0
    sums = np.ascontiguousarray(histogram(bins, node, 1, slopes))
    total, summed = sums[:, 0].sum(1), np.zeros(1, np.int64)       # summed: the nodes that ``sums`` holds
    for level in range(depth + 1):
        value = _leaf_values(total, s)
        if level == depth:
            none = np.zeros(count, np.int64)
            levels.append((none, none, none, value, none, total[:, 2]))
            break
        if level:
            lesser, large = total[::2, 2] > total[1::2, 2], total[:, 2].reshape(-1, 2).max(1) >= 2 * s.min_rows
            found = []
            for pairs, some in ((np.flatnonzero(~large), bins[:, :1]), (np.flatnonzero(large), bins)):
                fewer, each, place = lesser[pairs].astype(np.int64), 2 * np.arange(len(pairs)), np.full(count, -1)
                place[2 * pairs + fewer] = np.arange(len(pairs))
                rows = np.flatnonzero(place[node] >= 0)
                part = histogram(_taken(some, rows), place[node[rows]], len(pairs), slopes[rows])
                both = np.empty((2 * len(pairs), *part.shape[1:]))
                both[each + fewer], both[each + 1 - fewer] = part, sums[parent[pairs], :some.shape[1]] - part
                found.append(((2 * pairs[:, None] + (0, 1)).ravel(), both))
            (ends, both), (summed, sums) = found
            value[ends] = _leaf_values(both[:, 0].sum(1), s)
        gain, left = np.zeros(count), np.zeros((count, 3))
        feature, cut = np.zeros(count, np.int64), np.zeros(count, np.int64)
        if len(summed):
            value[summed], feature[summed], cut[summed], gain[summed], left[summed] = best_splits(sums, s, own)
        splits = gain > 0
        if s.leaves:
            lefts = np.concatenate([*(x[2] for x in levels), np.where(splits, first + count, 0)])
            gains = np.concatenate([*(x[4] for x in levels), gain])
            splits &= np.isin(first + np.arange(count), useful_splits(lefts, gains, s.leaves))
        children = first + count + 2 * (np.cumsum(splits) - 1)
        levels.append((features[feature], cut, np.where(splits, children, 0), value, gain, total[:, 2]))
        if not splits.any():
            break
        place = np.zeros(count, np.int64)
        place[summed] = np.arange(len(summed))
        parent = place[splits]          # where ``sums`` holds the parent of each pair
        total = np.stack([left[splits], total[splits] - left[splits]], 1).reshape(-1, 3)
        if not splits.all():
            stays = np.flatnonzero(splits[node])
            bins, slopes, node = _taken(bins, stays), slopes[stays], node[stays]
        right = bins.T.ravel()[feature[node] * len(bins) + np.arange(len(bins))] > cut[node]
        node = 2 * (np.cumsum(splits) - 1)[node] + right
        first, count = first + count, 2 * int(splits.sum())
    return Tree(*(np.concatenate(x).astype(kind) for x, kind in zip(zip(*levels), COLUMNS.values())))


def _taken(bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Some of the rows, with each column in one piece."""
    return np.take(bins.T, rows, 1).T


def graft(tree: Tree, places: dict[int, Tree]) -> Tree:
    """``tree`` with whole subtrees in the place of some of its leaves."""
    parts, size = [tree], len(tree.left)
    for place, sub in places.items():
        for name in COLUMNS:
            getattr(tree, name)[place] = getattr(sub, name)[0]
        shift = np.where(sub.left > 0, sub.left + size - 1, 0)
        tree.left[place] = shift[0]
        parts.append(Tree(*(shift[1:] if name == "left" else getattr(sub, name)[1:] for name in COLUMNS)))
        size += len(sub.left) - 1
    return Tree(*(np.concatenate([getattr(p, name) for p in parts]) for name in COLUMNS))


def useful_splits(left: np.ndarray, gain: np.ndarray, leaves: int | None) -> list[int]:
    """The nodes that are split, in order, if the most useful leaf is always split next, up to ``leaves`` leaves.

    Children without an entry in ``gain`` are not looked at yet; they can only push others back.
    """
    waiting, split = [(-gain[0], 0)], []
    while waiting and len(split) + 1 < (leaves or len(left)):
        _, node = heapq.heappop(waiting)
        if left[node]:
            split.append(node)
            for child in (int(left[node]), int(left[node]) + 1):
                if child < len(gain):
                    heapq.heappush(waiting, (-gain[child], child))
    return split


def keep_leaves(tree: Tree, leaves: int | None) -> Tree:
    """The tree that growing the most useful leaf first would have reached with ``leaves`` leaves."""
    kept, left = [0], {}
    for node in useful_splits(tree.left, tree.gain, leaves):
        left[node] = len(kept)
        kept += [int(tree.left[node]), int(tree.left[node]) + 1]
    return Tree(*(np.array([left.get(n, 0) for n in kept], np.int32) if name == "left" else getattr(tree, name)[kept]
                  for name in COLUMNS))


# --- models ------------------------------------------------------------------------------

@dataclass
class Forest:
    """A fitted model: its ordered features, the bounds of their bins, and its trees."""

    features: list[str]
    bounds: list[np.ndarray]
    base: float                 # margin before the first tree
    settings: Settings
    trees: list[Tree] = field(default_factory=list)

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Bin of each value; one that equals a bound belongs to the bin below it."""
        return np.stack([np.searchsorted(b, v, "left") for b, v in zip(self.bounds, values.T)], 1).astype(np.uint8)

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for rows of feature values."""
        bins = self.bins(values)
        return sum((tree.values(bins) for tree in self.trees), np.full(len(values), self.base))

    def nodes(self) -> Iterator[tuple]:
        """Every node with its tree, place and threshold: rows whose value is not above it go left."""
        for number, tree in enumerate(self.trees):
            bounds = [float(self.bounds[f][c]) if left else None for f, c, left in zip(tree.feature, tree.cut, tree.left)]
            columns = [getattr(tree, name).tolist() for name in COLUMNS]
            yield from zip([number] * len(bounds), range(len(bounds)), *columns, bounds)


NODES = "tree int, node int, feature int, cut int, left int, value double, gain double, rows long, threshold double"


def save_forest(spark: SparkSession, forest: Forest, path: str) -> None:
    """Write the nodes as a table and the rest, with the ordered feature list, as a JSON document beside it."""
    storage.write_table(spark.createDataFrame(list(forest.nodes()), NODES).coalesce(1), f"{path}/trees")
    storage.write_json(spark, f"{path}/features", {
        "features": forest.features, "bounds": [b.tolist() for b in forest.bounds], "base": forest.base,
        "settings": asdict(forest.settings)})


def load_forest(spark: SparkSession, path: str) -> Forest:
    known = storage.read_json(spark, f"{path}/features")
    rows = spark.read.parquet(f"{path}/trees").orderBy("tree", "node").collect()     # as many as the model has nodes
    starts = [i for i, r in enumerate(rows) if r["node"] == 0] + [len(rows)]
    trees = [Tree(*(np.array([r[name] for r in rows[s:e]], kind) for name, kind in COLUMNS.items()))
             for s, e in zip(starts, starts[1:])]
    return Forest(known["features"], [np.array(b, float) for b in known["bounds"]], known["base"],
                  Settings(**known["settings"]), trees)


def score_forest(forest: Forest, df: DataFrame, keep: list[str], probability: str = "probability") -> DataFrame:
    """``keep`` and the probability of class 1 for every row of ``df``; features are taken by name."""

    def score(batches):
        for batch in batches:
            values = np.stack([batch.column(f"f{i}").to_numpy(zero_copy_only=False)
                               for i in range(len(forest.features))], 1)
            chance = 1 / (1 + np.exp(-forest.margins(values)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(chance)], [*keep, probability])

    rows = df.select(*keep, *(F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(forest.features)))
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keep]
    return rows.mapInArrow(score, ", ".join([*kept, f"`{probability}` double"]))


def staged_margins(forest: Forest, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, ``trees_used`` and ``margin`` of every row of ``df`` for each number of first trees."""

    def stages(batches):
        for batch in batches:
            bins = forest.bins(np.stack([batch.column(f"f{i}").to_numpy(zero_copy_only=False)
                                         for i in range(len(forest.features))], 1))
            margins = np.full(len(bins), forest.base)
            for number, tree in enumerate(forest.trees, start=1):
                margins = margins + tree.values(bins)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in keep), pa.array(np.full(len(bins), number, np.int32)), pa.array(margins)],
                    [*keep, "trees_used", "margin"])

    rows = df.select(*keep, *(F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(forest.features)))
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keep]
    return rows.mapInArrow(stages, ", ".join([*kept, "trees_used int, margin double"]))


# --- fitting -----------------------------------------------------------------------------

BLOCK = "keys binary, labels binary, fitted binary, bins binary, margins binary"


def _arrays(block: Row, width: int) -> tuple[np.ndarray, ...]:
    keys, labels, bins = (np.frombuffer(block[name], kind) for name, kind in (
        ("keys", np.int64), ("labels", np.int8), ("bins", np.uint8)))
    fitted, margins = (np.frombuffer(block[name], kind).reshape(-1, len(keys)) for name, kind in (
        ("fitted", np.bool_), ("margins", np.float64)))     # a row for each model
    return keys, labels, fitted, bins.reshape(-1, width), margins


def _chosen(keys: np.ndarray, seed: int, tree: int, fraction: float) -> np.ndarray:
    """A repeatable part of the rows, drawn anew for each tree."""
    mixed = keys.astype(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed >> np.uint64(11)).astype(np.float64) < fraction * 2.0 ** 53


def _slopes(labels: np.ndarray, margins: np.ndarray, s: Settings) -> np.ndarray:
    chance = 1 / (1 + np.exp(-margins))
    weight = np.where(labels == 1, s.positive_weight, 1.0)
    return np.stack([weight * (chance - labels), weight * chance * (1 - chance)], 1)


def _features(s: Settings, tree: int, width: int) -> np.ndarray:
    """The features that a tree may use, drawn anew for each."""
    draw = np.random.default_rng([s.seed, tree])
    return np.sort(draw.permutation(width)[:max(1, round(width * s.feature_fraction))])


@dataclass
class Growing:
    """The next tree of one setting: what is grown so far, and which nodes are still to be split."""

    settings: Settings
    number: int
    recent: list[Tree]          # trees that the written margins do not hold yet
    tree: Tree
    features: np.ndarray
    open: dict[int, tuple[int, int]]    # rows (about) and depth

    def slopes(self, labels: np.ndarray, margins: np.ndarray, bins: np.ndarray) -> np.ndarray:
        return _slopes(labels, sum((tree.values(bins) for tree in self.recent), margins), self.settings)


def _is_small(rows: int, width: int) -> bool:
    return rows * max(width, LOCAL_WIDTH) <= LOCAL_ROWS * LOCAL_WIDTH


def _send(growing: dict[int, Growing], places: dict[tuple[int, int], int], small: set[int], width: int) -> Callable:
    """Histograms of large nodes, and the rows of small ones, from the blocks of a task, by the node's place."""
    def send(blocks):
        sums: dict[int, np.ndarray] = {}
        for block in blocks:
            keys, labels, fitted, bins, margins = _arrays(block, width)
            for model, g in growing.items():
                wanted = [node for node in g.open if (model, node) in places]
                if not wanted:
                    continue
                rows = np.flatnonzero(fitted[model] & _chosen(keys, g.settings.seed, g.number, g.settings.row_fraction))
                inside, slopes = bins[rows], g.slopes(labels[rows], margins[model][rows], bins[rows])
                leaf = g.tree.leaf_of(inside)
                for node in wanted:
                    here, place = leaf == node if len(g.tree.left) > 1 else slice(None), places[model, node]
                    if place in small:
                        yield place, (inside[here].tobytes(), slopes[here].tobytes())
                    elif len(inside[here]):
                        found = histogram(inside[here], np.zeros(len(inside[here]), np.int64), 1, slopes[here])
                        sums[place] = sums.get(place, 0) + found
        yield from ((place, (b"", found.tobytes())) for place, found in sums.items())
    return send


def _split(nodes: list[tuple], small: set[int], width: int) -> Callable:
    """The subtree below a small node, or the best split of a large one."""
    def split(sent):
        place, parts = sent
        s, features, depth = nodes[place]
        bins, slopes = map(b"".join, zip(*parts))
        if place in small:
            return place, grow(np.frombuffer(bins, np.uint8).reshape(-1, width), np.frombuffer(slopes).reshape(-1, 2), s,
                               features, s.depth - depth)
        sums = np.frombuffer(slopes).reshape(-1, 1, width, BINS, 3).sum(0)
        value, feature, cut, gain, left = (x[0] for x in best_splits(sums, s, features))
        rows = int(sums[0, 0, :, 2].sum())
        inner = depth < s.depth and gain > 0
        return place, Tree(*(np.array(x if inner else x[:1], kind) for x, kind in zip(
            ([feature, 0, 0], [cut, 0, 0], [int(inner), 0, 0], [value, 0, 0], [gain * inner, 0, 0],
             [rows, left[2], rows - left[2]]), COLUMNS.values())))
    return split


def _grow_trees(blocks: RDD, growing: dict[int, Growing], width: int) -> None:
    """Grow the next tree of all settings, in as many jobs as it takes until their open nodes are small."""
    while any(g.open for g in growing.values()):
        # Small nodes wait until no large ones are left.  The largest come first and are dealt out in turn.
        order = sorted(((model, node) for model, g in growing.items() for node in g.open),
                       key=lambda at: -growing[at[0]].open[at[1]][0])
        large = [(m, node) for m, node in order if not _is_small(growing[m].open[node][0], width)]
        order, small = large or order, set() if large else set(range(len(order)))
        nodes = [(growing[m].settings, growing[m].features, growing[m].open[node][1]) for m, node in order]
        found = (blocks.mapPartitions(_send(growing, {at: i for i, at in enumerate(order)}, small, width))
                 .groupByKey(min(len(order), blocks.getNumPartitions()), lambda place: place)
                 .map(_split(nodes, small, width)).collect())
        subtrees: dict[int, dict[int, Tree]] = {model: {} for model in growing}
        for place, tree in found:
            model, node = order[place]
            subtrees[model][node] = tree
        for model, g in growing.items():
            g.tree = graft(g.tree, subtrees[model])
            reached = set(useful_splits(g.tree.left, g.tree.gain, g.settings.leaves)) if large else ()
            for node in [node for m, node in order if m == model]:
                _, depth = g.open.pop(node)
                if node in reached:
                    g.open |= {int(child): (int(g.tree.rows[child]), depth + 1)
                               for child in (g.tree.left[node], g.tree.left[node] + 1)}


def _grow_apart(blocks: DataFrame, settings: list[Settings], trees: range, width: int) -> dict[int, list[Tree]]:
    """The next ``trees`` of all settings over few rows, each model in a task of its own."""
    # The longest work begins first, so that no task is left over at the end.
    models = sorted((m for m, s in enumerate(settings) if trees[0] < s.trees), key=lambda m: (
        -settings[m].depth * settings[m].row_fraction * settings[m].feature_fraction))
    kinds = (np.int64, np.int8, np.uint8, np.float64)

    def send(blocks):
        for block in blocks:
            keys, labels, fitted, bins, margins = _arrays(block, width)
            for place, model in enumerate(models):
                rows = fitted[model]
                yield place, tuple(a[rows].tobytes() for a in (keys, labels, bins, margins[model]))

    def grow_model(sent):
        place, parts = sent
        s, grown = settings[models[place]], []
        keys, labels, bins, margins = (np.frombuffer(b"".join(p), kind) for p, kind in zip(zip(*parts), kinds))
        bins = np.asfortranarray(bins.reshape(-1, width))
        for number in trees:
            rows = np.flatnonzero(_chosen(keys, s.seed, number, s.row_fraction))
            slopes = _slopes(labels[rows], margins[rows], s)
            grown.append(keep_leaves(grow(_taken(bins, rows), slopes, s, _features(s, number, width), s.depth), s.leaves))
            margins = margins + grown[-1].values(bins)
        return models[place], grown

    found = dict(blocks.rdd.mapPartitions(send).groupByKey(len(models), lambda place: place).map(grow_model).collect())
    # Without any rows nothing is sent, and trees are single leaves.
    return {m: found.get(m) or [root(0) for _ in trees] for m in models}


def fit_forests(rows: DataFrame, features: list[str], settings: list[Settings], key: str, label: str,
                fitted: list[str] | None = None, finished: Callable[[list[int], list[Forest], DataFrame], None] | None = None
                ) -> list[Forest]:
    """Fit one model for each of ``settings`` on ``rows``: an integer ``key``, a 0/1 ``label`` and ``features``.

    ``fitted`` names a boolean column for each model: rows where it is false only get margins.  ``finished`` is called with the
    numbers of the models whose last tree is grown, all models, and a table that :func:`row_margins`
    reads, which is gone after the next trees.  Results do not depend on how the rows are stored, but for rounding.
    """
    spark = rows.sparkSession
    inside = F.array(*(F.col(fitted[i]) if fitted else F.lit(True) for i in range(len(settings))))
    table = rows.select(F.col(key).cast("long").alias("key"), F.col(label).cast("byte").alias("label"),
                        inside.alias("fitted"), *(F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(features)))
    shares = [i / BINS for i in range(1, BINS)]
    columns = [f"f{i}" for i in range(len(features))]
    bounds = [np.unique(q) for q in table.filter("exists(fitted, x -> x)").approxQuantile(columns, shares, 0.1 / BINS)]
    counts = table.agg(*(F.count_if(F.col("fitted")[i] & (F.col("label") == y)) for i in range(len(settings))
                         for y in (0, 1))).first()
    classes = list(zip(counts[::2], counts[1::2]))
    forests = [Forest(features, bounds, float(np.log((some * s.positive_weight + 1e-9) / (none + 1e-9))), s)
               for s, (none, some) in zip(settings, classes)]
    width, folder = len(features), storage.scratch_location(spark, "boosting")

    def cut(batches):
        for batch in batches:
            values = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in columns], 1)
            margins = np.repeat([[f.base] for f in forests], len(values), 1)
            arrays = [batch.column("key").to_numpy(), batch.column("label").to_numpy(),
                      batch.column("fitted").flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).T, forests[0].bins(values), margins]
            if len(values):
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()]) for a in arrays],
                                                 ["keys", "labels", "fitted", "bins", "margins"])

    count = table.count()
    tasks = max(min(spark.sparkContext.defaultParallelism, count * len(settings) // TASK_ROWS), count * width // TASK_VALUES, 1)
    blocks = storage.save_table(spark, table.repartition(tasks).mapInArrow(cut, BLOCK), f"{folder}/0")
    written, number, most = f"{folder}/0", 0, max(s.trees for s in settings)
    small = count <= LOCAL_ROWS and count * width <= APART_VALUES
    while number < most:
        trees = range(number, min(number + (JOB_TREES if small else WRITTEN_TREES),
                                  *(s.trees for s in settings if s.trees > number)))
        if small:
            recent = _grow_apart(blocks, settings, trees, width)
        else:
            recent = _grow_in_steps(blocks, settings, trees, [sum(c) for c in classes], width)
        for model, grown in recent.items():
            forests[model].trees += grown
        number = trees.stop
        done = [m for m in recent if settings[m].trees == number]
        if number < most or finished:
            path = f"{folder}/{number}"
            every = {m: recent.get(m, []) for m in range(len(settings))}
            blocks = storage.save_table(spark, blocks.mapInArrow(_add_margins(every, width), BLOCK), path)
            storage.discard(spark, written)
            written = path
            if done and finished:
                finished(done, forests, blocks)
    return forests


def _grow_in_steps(blocks: DataFrame, settings: list[Settings], trees: range, rows: list[int], width: int
                   ) -> dict[int, list[Tree]]:
    """The next ``trees`` of all settings, one after the other."""
    held = _held(blocks)
    recent: dict[int, list[Tree]] = {m: [] for m, s in enumerate(settings) if trees[0] < s.trees}
    for number in trees:
        growing = {}
        for model in recent:
            s, expected = settings[model], int(rows[model] * settings[model].row_fraction)
            growing[model] = Growing(s, number, recent[model], root(expected), _features(s, number, width),
                                     {0: (expected, 0)})
        _grow_trees(held, growing, width)
        for model, g in growing.items():
            recent[model].append(keep_leaves(g.tree, g.settings.leaves))
    held.unpersist()
    return recent


def _held(blocks: DataFrame) -> RDD:
    """The blocks as Python reads them, kept by the executors until the next margins are written."""
    return blocks.rdd.map(lambda block: block).persist(StorageLevel.MEMORY_AND_DISK)


def _add_margins(recent: dict[int, list[Tree]], width: int) -> Callable:
    def add(batches):
        for batch in batches:
            for block in batch.to_pylist():
                *_, bins, margins = _arrays(block, width)
                new = np.stack([sum((tree.values(bins) for tree in trees), margins[model])
                                for model, trees in recent.items()])
                yield pa.RecordBatch.from_pylist([{**block, "margins": new.tobytes()}])
    return add


def row_margins(blocks: DataFrame, models: list[int], width: int) -> DataFrame:
    """``model``, ``key``, ``label``, ``fitted`` and ``margin`` of every row for some of the models."""
    names = ["model", "key", "label", "fitted", "margin"]

    def read(batches):
        for batch in batches:
            for block in batch.to_pylist():
                keys, labels, fitted, _, margins = _arrays(block, width)
                for model in models:
                    yield pa.RecordBatch.from_arrays(
                        list(map(pa.array, (np.full(len(keys), model, np.int32), keys, labels.astype(np.int32), fitted[model],
                                            margins[model]))), names)

    return blocks.mapInArrow(read, "model int, key long, label int, fitted boolean, margin double")
