"""Growing and evaluating one isolation forest (Liu, Ting and Zhou, 2008) inside a task.

All trees advance together, one level at a time. A forest is an array of nodes in which the
children of node ``i`` are ``2i + 1`` and ``2i + 2``. No index is ever out of range; ``mode="wrap"``
only spares NumPy its checks and a copy.
"""

from itertools import pairwise

import numpy as np

from siloscope.tasks import chunk_slices

N_TREES = 200
TREE_SAMPLES = 256
LEAF = -1

NODE = np.dtype(
    [
        ("tree_id", "<i2"),
        ("node_id", "<i2"),
        ("depth", "i1"),
        ("feature", "i1"),
        ("threshold", "<f8"),
        ("n_samples", "<i2"),
    ]
)

_ROWS_PER_BLOCK = 1024
_ROWS_PER_SUM = 16 * _ROWS_PER_BLOCK
_PATH_UNIT = 2**30
_LANES = 32


def draw_samples(n_rows: int, seed: int, n_trees: int = N_TREES) -> np.ndarray:
    """For each tree, its own uniform sample of different numbers below ``n_rows``."""
    random = np.random.default_rng([seed, 0])
    size = min(TREE_SAMPLES, n_rows)
    return np.stack(
        [random.choice(n_rows, size, False, shuffle=False) for _ in range(n_trees)]
    )


def _roots(n_trees: int) -> np.ndarray:
    level = np.zeros(n_trees, NODE)
    level["tree_id"] = np.arange(n_trees)
    return level


def _child_indices(level: np.ndarray) -> np.ndarray:
    parents = np.flatnonzero(level["feature"] != LEAF)
    children = np.zeros(2 * len(parents), NODE)
    children["tree_id"] = np.repeat(level["tree_id"][parents], 2)
    children["node_id"] = (2 * level["node_id"][parents, None] + [1, 2]).ravel()
    children["depth"] = np.repeat(level["depth"][parents] + 1, 2)
    return children


def build_forest(points: np.ndarray, samples: np.ndarray, seed: int) -> np.ndarray:
    """Grow a tree on each row of ``samples``, which holds numbers of rows of ``points``."""
    random = np.random.default_rng([seed, 1])
    n_trees, per_tree = samples.shape
    max_depth = (per_tree - 1).bit_length()
    points, cells = np.ascontiguousarray(points), samples.ravel() * points.shape[1]
    home = np.repeat(np.arange(n_trees), per_tree)
    level = _roots(n_trees)
    levels = []
    for depth in range(max_depth + 1):
        level["feature"] = LEAF
        level["n_samples"] = np.bincount(home, minlength=len(level))
        levels.append(level)
        if depth == max_depth:
            break
        feature, threshold, values = _draw_splits(
            points, cells, home, level["n_samples"], random
        )
        level["feature"], level["threshold"] = feature, threshold
        inner = feature != LEAF
        left_child = np.where(inner, 2 * np.cumsum(inner) - 2, -2)
        goes_right = values > threshold.take(home, mode="wrap")
        home = left_child.take(home, mode="wrap")
        home += goes_right
        if not inner.all():
            goes_on = home >= 0
            cells, home = cells[goes_on], home[goes_on]
        level = _child_indices(level)
    return np.concatenate(levels)


def to_bytes(nodes: np.ndarray) -> bytes:
    """A forest that is in order of depth, tree and node, without what follows from that order."""
    inner = nodes["feature"] != LEAF
    sizes = (nodes["n_samples"] - 1).astype(np.uint8)
    parts = (
        np.array(len(nodes), "<i4"),
        nodes["feature"],
        sizes,
        nodes["threshold"][inner],
    )
    return b"".join(part.tobytes() for part in parts)


def from_bytes(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:4], "little")
    features = np.frombuffer(data, np.int8, count, 4)
    levels, level = [], _roots(N_TREES)
    while len(level):
        level["feature"], features = np.split(features, [len(level)])
        levels.append(level)
        level = _child_indices(level)
    nodes = np.concatenate(levels)
    nodes["n_samples"] = np.frombuffer(data, np.uint8, count, 4 + count).astype(int) + 1
    nodes["threshold"][nodes["feature"] != LEAF] = np.frombuffer(
        data[4 + 2 * count :], "<f8"
    )
    return nodes


def _draw_splits(
    points: np.ndarray,
    cells: np.ndarray,
    home: np.ndarray,
    sizes: np.ndarray,
    random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node, a uniformly chosen feature that varies in it and a threshold in its range.

    A first draw nearly always varies. Only the nodes where it does not look at all features.
    ``cells`` tells where each sample begins in ``points``; its chosen value is returned too.
    """
    width = points.shape[1]
    feature = random.integers(width, size=len(sizes))
    low = np.full(len(sizes), np.inf)
    high = np.full(len(sizes), -np.inf)
    values = points.take(cells + feature.take(home, mode="wrap"), mode="wrap")
    np.minimum.at(low, home, values)
    np.maximum.at(high, home, values)

    is_flat = (low == high) & (sizes > 1)
    if len(nodes := np.flatnonzero(is_flat)):
        again = np.flatnonzero(is_flat.take(home, mode="wrap"))
        again = again[np.argsort(home[again])]
        starts = np.cumsum(sizes[nodes]) - sizes[nodes]
        members = points.take(cells[again] // width, axis=0)
        lows = np.minimum.reduceat(members, starts)
        highs = np.maximum.reduceat(members, starts)
        feature[nodes] = np.where(lows < highs, random.random(lows.shape), -1).argmax(
            axis=1
        )
        chosen = np.arange(len(nodes)), feature[nodes]
        low[nodes], high[nodes] = lows[chosen], highs[chosen]
        values[again] = points.take(cells[again] + feature[home[again]])

    threshold = low + random.random(len(sizes)) * (high - low)
    return (
        np.where(low < high, feature, LEAF),
        np.where(threshold < high, threshold, low),
        values,
    )


def expected_path_length(n_samples: np.ndarray) -> np.ndarray:
    """The mean depth at which a point is isolated among ``n_samples`` by random splits."""
    n = np.maximum(n_samples, 2).astype(float)
    many = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(n_samples > 2, many, n_samples - 1.0)


class Scorer:
    """A forest through which points descend as sets of bits, 64 of them in one operation.

    The nodes must be in order of depth, tree and node. A point's turns in a tree spell the number
    of its leaf in one byte, going on leftwards below a shallow leaf. The leaves' path lengths are
    whole numbers, so that equal points get equal sums in blocks of any shape.
    """

    def __init__(self, nodes: np.ndarray):
        tree, node, depth, feature = (
            nodes[name].astype(np.intp) for name in NODE.names[:4]
        )
        self.n_trees = int(tree.max()) + 1
        height = int(depth.max())
        self.typical = (
            self.n_trees
            * _PATH_UNIT
            * float(expected_path_length(nodes["n_samples"].max()))
        )

        # All splits are ranked by feature and threshold.
        self.thresholds = []
        self.n_splits = 0
        rank = np.zeros(len(nodes), np.intp)
        for index in range(feature.max() + 1):
            own = np.flatnonzero(feature == index)
            own = own[np.argsort(nodes["threshold"][own])]
            rank[own] = self.n_splits + np.arange(len(own))
            self.thresholds.append((self.n_splits, nodes["threshold"][own]))
            self.n_splits += len(own)

        # Ranks are dealt in turn to lanes, so that a running sum can add whole lanes at a time.
        self.slots = (
            np.arange((self.n_splits // _LANES + 1) * _LANES)
            .reshape(_LANES, -1)
            .T.ravel()
        )

        # Below the roots, a level holds all left children and then all right ones.
        self.levels = []
        for start, end in pairwise(np.searchsorted(depth, np.arange(height + 1))):
            inner = np.flatnonzero(feature[start:end] != LEAF)
            firsts = np.flatnonzero(np.diff(tree[start + inner], prepend=-1))
            places = inner // 2 + inner % 2 * ((end - start) // 2) if start else inner
            splits = self.slots[rank[start + inner]]
            self.levels.append((places, splits, firsts, tree[start + inner[firsts]]))

        leaf = np.flatnonzero(feature == LEAF)
        turns = (node[leaf] + 1 - (1 << depth[leaf])) << (height - depth[leaf])
        lengths = depth[leaf] + expected_path_length(nodes["n_samples"][leaf])
        self.path = np.zeros((self.n_trees, 1 << height), np.int64)
        self.path[tree[leaf], turns] = np.rint(lengths * _PATH_UNIT)

    def raw_scores(self, points: np.ndarray) -> np.ndarray:
        """Minus the forest's score of each point: in [-1, 0), and lower for stranger ones."""
        if not self.typical:
            return np.full(len(points), -0.5)
        paths = [
            self._total_paths(points[rows])
            for rows in chunk_slices(len(points), _ROWS_PER_SUM)
        ]
        return -np.exp2(-np.concatenate(paths) / self.typical)

    def _total_paths(self, points: np.ndarray) -> np.ndarray:
        ends = self._ends(points)
        turns = [
            self._turns(ends[:, rows])
            for rows in chunk_slices(len(points), _ROWS_PER_BLOCK)
        ]
        total = np.zeros(len(points), np.int64)
        for path, leaves in zip(self.path, np.hstack(turns)):
            total += path.take(leaves, mode="wrap")
        return total

    def _ends(self, points: np.ndarray) -> np.ndarray:
        """By feature and point, the slot of the first split that the point is not above."""
        ends = np.empty((len(self.thresholds), len(points)), np.intp)
        columns = np.fmax(points.T, -np.inf, order="C")
        for own, values, (first, thresholds) in zip(ends, columns, self.thresholds):
            order = values.argsort()
            own[order] = self.slots[first:].take(
                thresholds.searchsorted(values.take(order))
            )
        return ends

    def _above(self, ends: np.ndarray) -> np.ndarray:
        """For each split by slot, the set of the points that are above its threshold.

        A point is in the sets of a feature's first few splits, so all sets are a running sum.
        """
        word, bit = np.divmod(np.arange(ends.shape[1]), 64)
        bits = np.uint64(1) << bit.astype(np.uint64)
        n_words = word[-1] + 1
        everyone = np.add.reduceat(bits, np.arange(0, len(bits), 64))
        sets = np.zeros((len(self.slots), n_words), np.uint64)
        for cells, (first, _) in zip(ends * n_words + word, self.thresholds):
            sets[self.slots[first]] += everyone
            np.subtract.at(sets.ravel(), cells, bits)
        lanes = sets.reshape(_LANES, -1, n_words)
        lanes[0, 1:] += lanes.sum(axis=0).cumsum(axis=0)[:-1]
        for before, lane in pairwise(lanes):
            lane += before
        return sets

    def _turns(self, ends: np.ndarray) -> np.ndarray:
        """The leaf that each point reaches, by tree and point."""
        above = self._above(ends)
        n_words = above.shape[1]
        present = ~np.zeros((self.n_trees, n_words), np.uint64)
        turns = np.zeros((self.n_trees, 64 * n_words), np.uint8)
        for places, splits, firsts, trees in self.levels:
            left, right = children = np.empty((2, len(places), n_words), np.uint64)
            present.take(places, axis=0, out=left, mode="wrap")
            above.take(splits, axis=0, out=right, mode="wrap")
            right &= left
            left ^= right
            present = children.reshape(-1, n_words)
            turned = np.zeros((self.n_trees, n_words), "<u8")
            turned[trees] = np.bitwise_or.reduceat(right, firsts)
            turns += turns
            turns += np.unpackbits(turned.view(np.uint8), axis=1, bitorder="little")
        return turns[:, : ends.shape[1]]
