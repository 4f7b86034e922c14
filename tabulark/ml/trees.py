"""Array-based decision trees and their task-level operations: row routing, histogram aggregation and split selection.

A histogram cell is indexed by (open node, candidate feature, bin, statistic), where an open node is one that can still
be split. All statistics are integers, and all random draws are derived from the seed and a row ID or node key, so
training produces the same trees regardless of how the rows are partitioned.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREE_BATCH_SCHEMA = pa.schema(
    dict.fromkeys(("number", "n_trees", "depth", "max_depth", "max_bins"), pa.int32())
    | dict.fromkeys(("feature", "threshold", "is_leaf", "value", "gains"), pa.binary())
)

_MAX_DENSE_CELLS = 2**24
_COLUMNWISE_LEVELS = 5
_CELLS_PER_TREE_BATCH = 2**18
# Lookup table from a 16-bit random value to a row's bootstrap count, distributed as Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_BOOTSTRAP_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


class TreeSettings(NamedTuple):
    """Tree training parameters. Statistics are per-class counts, or a row count and target sum if `n_classes` is 0."""

    n_features: int
    n_tried: int
    n_classes: int
    max_depth: int
    max_bins: int
    seed: int

    @property
    def n_statistics(self) -> int:
        return self.n_classes or 2

    @property
    def cells_per_node(self) -> int:
        return self.n_tried * self.max_bins * self.n_statistics


def forest_settings(
    n_features: int, n_classes: int, max_depth: int, max_bins: int, seed: int
) -> TreeSettings:
    """Return settings for Gini trees that consider sqrt(`n_features`) candidate features per split."""
    return TreeSettings(
        n_features,
        math.ceil(math.sqrt(n_features)),
        n_classes,
        max_depth,
        max_bins,
        seed,
    )


class TreeBatch(NamedTuple):
    """The nodes of one or more trees, stored in breadth-first order.

    Values above a node's threshold go to its right child at `left + 1`. A leaf's `left` points to itself, and no value
    exceeds its threshold. `value` has one row per output, and `gains` holds the impurity decrease per tree and feature.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    depth: int
    value: np.ndarray
    gains: np.ndarray


class Level(NamedTuple):
    """The training state of a tree batch at one depth, with bin indices as thresholds.

    Each open node has a `slot` below `n_open` and a column of candidate features in `tried`. In a `halved` level, only
    the root or the smaller child of each latest split is open, and all features are candidates.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    depth: int
    slot: np.ndarray
    tried: np.ndarray
    n_open: int
    halved: bool = False


class Siblings(NamedTuple):
    """The parent slot and the `smaller` and `larger` child node of each split in the previous level."""

    parents: np.ndarray
    smaller: np.ndarray
    larger: np.ndarray


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value with SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at `indices`, which must be in bounds. Uses wrap mode because it is NumPy's fastest."""
    return values.take(indices, mode="wrap")


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def generate_tree_keys(n_trees: int, seed: int) -> np.ndarray:
    """Generate a random odd key per tree to seed that tree's random draws."""
    return _splitmix64(
        _splitmix64(np.array([seed % 2**64], np.uint64))
        + np.arange(n_trees, dtype=np.uint64)
    ) | np.uint64(1)


def bootstrap(row_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the bootstrap sample count of each row for each tree key."""
    return _take_unchecked(
        _BOOTSTRAP_COUNT_LOOKUP,
        (row_ids.view(np.uint64) * keys >> np.uint64(48)).view(np.int64),
    )


def edge_sample_size(max_bins: int) -> int:
    """Return the number of rows to sample for computing bin edges, matching MLlib."""
    return max(max_bins**2, 10_000)


def bin_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute upper bin edges per feature: between distinct values at low cardinality, otherwise at quantiles."""
    edges = np.full((len(sample), max_bins), np.inf)
    for feature_edges, column in zip(edges, sample, strict=True):
        values, counts = np.unique(column, return_counts=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(midpoints) >= max_bins:
            steps = np.arange(1, max_bins)
            nearest = np.searchsorted(
                (counts.cumsum() - counts / 2)[1:],
                steps * len(column) / max_bins,
                "right",
            )
            distinct_indices = np.maximum.accumulate(nearest - steps) + steps
            midpoints = midpoints[distinct_indices[distinct_indices < len(midpoints)]]
        feature_edges[: len(midpoints)] = midpoints
    return edges


def binned(columns: Iterable[np.ndarray], edges: np.ndarray) -> np.ndarray:
    """Return the bin index of every value, with one row per feature."""
    bins = [
        np.searchsorted(feature_edges, column)
        for feature_edges, column in zip(edges, columns, strict=True)
    ]
    return np.array(bins, np.min_scalar_type(edges.shape[1] - 1))


def _descend_columnwise(
    trees: TreeBatch | Level, columns: np.ndarray, node: int, n_levels: int
) -> np.ndarray:
    """Route all rows `n_levels` down from `node`. With few nodes, comparing whole columns is faster than row lookups."""
    left = int(trees.left[node])
    if not n_levels or left == node:
        return np.uint8(node)
    left_nodes = _descend_columnwise(trees, columns, left, n_levels - 1)
    right_nodes = _descend_columnwise(trees, columns, left + 1, n_levels - 1)
    goes_right = (columns[trees.feature[node]] > trees.threshold[node]).view(np.uint8)
    return left_nodes + (
        goes_right if n_levels == 1 else goes_right * (right_nodes - left_nodes)
    )


def descend(
    trees: TreeBatch | Level,
    columns: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    n_levels: int,
) -> np.ndarray:
    """Route `rows` `n_levels` down from their current `nodes` and return the nodes they reach."""
    if n_levels <= 0:
        return nodes
    values = columns.ravel()
    feature_offsets = trees.feature.astype(np.intp) * columns.shape[1]
    left = trees.left.astype(np.intp)
    for _ in range(n_levels):
        nodes = _take_unchecked(left, nodes) + (
            _take_unchecked(values, _take_unchecked(feature_offsets, nodes) + rows)
            > _take_unchecked(trees.threshold, nodes)
        )
    return nodes


def route_to_leaves(
    tree: TreeBatch | Level, columns: np.ndarray, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf that each of `rows` (all rows by default) reaches in a single tree."""
    nodes = _descend_columnwise(tree, columns, 0, _COLUMNWISE_LEVELS) + np.zeros(
        columns.shape[1], np.uint8
    )
    nodes = (nodes if rows is None else _take_unchecked(nodes, rows)).astype(np.intp)
    if rows is None and tree.depth > _COLUMNWISE_LEVELS:
        rows = np.arange(len(nodes))
    return descend(tree, columns, rows, nodes, tree.depth - _COLUMNWISE_LEVELS)


def sum_leaf_values(batch: TreeBatch, columns: np.ndarray) -> np.ndarray:
    """Sum the leaf values across the trees in `batch`, for each output and row."""
    n_trees = len(batch.gains)
    n_rows = columns.shape[1]
    if n_trees == 1:
        leaves = route_to_leaves(batch, columns)
        return np.array([_take_unchecked(values, leaves) for values in batch.value])
    roots = np.broadcast_to(np.arange(n_trees)[:, None], (n_trees, n_rows))
    leaves = descend(batch, columns, np.arange(n_rows), roots, batch.depth)
    return np.array(
        [
            _take_unchecked(values, leaves).sum(axis=0, dtype=np.float64)
            for values in batch.value
        ]
    )


def iter_class_cell_indices(
    level: Level,
    settings: TreeSettings,
    bins: np.ndarray,
    labels: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the histogram cell indices of `rows` for each candidate feature of their `nodes`."""
    slots = _take_unchecked(level.slot.astype(np.intp), nodes)
    cell_offsets = slots * settings.cells_per_node + _take_unchecked(labels, rows)
    for feature_offsets in level.tried.astype(np.intp) * bins.shape[1]:
        yield np.multiply(
            _take_unchecked(bins, _take_unchecked(feature_offsets, slots) + rows),
            settings.n_classes,
            dtype=np.intp,
        ) + cell_offsets
        cell_offsets += settings.max_bins * settings.n_classes


def sum_by_cell(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
    n_cells: int,
    n_entries: int,
    dtype: type = np.int64,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum about `n_entries` (cell, weight) pairs by cell, returning the sorted non-empty cells and their totals."""
    if n_cells <= min(_MAX_DENSE_CELLS, 8 * n_entries):
        totals = np.zeros(n_cells, dtype)
        for cells, weights in chunks:
            np.add.at(totals, cells, weights.astype(dtype, copy=False))
        nonzero_cells = np.flatnonzero(totals != 0)
        return nonzero_cells, totals.take(nonzero_cells)
    cells, weights = map(np.concatenate, zip(*chunks, strict=True))
    order = np.argsort(cells)
    starts = _run_starts(cells := cells.take(order))
    return cells.take(starts), np.add.reduceat(weights.take(order), starts, dtype=dtype)


def halved(level: Level, siblings: Siblings, settings: TreeSettings) -> Level:
    """Restrict `level` to the smaller siblings, the only nodes to aggregate when the parent histograms are known."""
    n_open = len(siblings.smaller)
    slot = np.full_like(level.slot, n_open)
    slot[siblings.smaller] = np.arange(n_open)
    candidate_features = np.arange(settings.n_features, dtype=level.tried.dtype)[
        :, None
    ].repeat(n_open + 1, axis=1)
    return level._replace(
        slot=slot, tried=candidate_features, n_open=n_open, halved=True
    )


def derive_sibling_histograms(
    level: Level,
    siblings: Siblings,
    smaller_hists: np.ndarray,
    parent_hists: np.ndarray,
) -> np.ndarray:
    """Return a dense histogram per open node, deriving each larger sibling as its parent minus the smaller sibling."""
    histograms = np.empty((level.n_open + 1, smaller_hists.shape[1]), np.int64)
    histograms[level.slot[siblings.smaller]] = smaller_hists
    histograms[level.slot[siblings.larger]] = (
        parent_hists.reshape(-1, smaller_hists.shape[1])[siblings.parents]
        - smaller_hists
    )
    return histograms[:-1]


def select_candidate_cells(
    level: Level, histograms: np.ndarray, settings: TreeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Extract the nonzero cells and totals of each open node's candidate features from its dense histogram."""
    by_feature = histograms.reshape(level.n_open, settings.n_features, -1)
    candidate_totals = by_feature[
        np.arange(level.n_open)[:, None], level.tried.T[:-1]
    ].ravel()
    nonzero_cells = np.flatnonzero(candidate_totals != 0)
    return nonzero_cells, candidate_totals.take(nonzero_cells)


def find_best_splits(
    cells: np.ndarray, totals: np.ndarray, settings: TreeSettings
) -> tuple[np.ndarray, ...]:
    """Find the best split for each slot, omitting slots with no positive gain.

    Returns the slot, candidate feature index, last bin of the left child, gain, and the sums of both children. The
    sums are the row count followed by either the per-class counts or the target sum. For both Gini impurity and
    variance, the gain is the squared distance between the children's means, weighted by their sizes.
    """
    bin_ids = cells // settings.n_statistics
    bin_starts = _run_starts(bin_ids)
    sums = np.zeros((max(settings.n_classes, 1) + 1, len(bin_starts)), np.int64)
    stat_indices = cells - bin_ids * settings.n_statistics + bool(settings.n_classes)
    sums[
        stat_indices,
        np.repeat(np.arange(len(bin_starts)), np.diff(bin_starts, append=len(cells))),
    ] = totals
    if settings.n_classes:
        sums[0] = sums.sum(axis=0)
    bin_ids = bin_ids.take(bin_starts)
    feature_starts = _run_starts(bin_ids // settings.max_bins)
    lengths = np.diff(feature_starts, append=len(bin_ids))
    cumulative = sums.cumsum(axis=1)
    left = cumulative - np.repeat(
        cumulative[:, feature_starts] - sums[:, feature_starts], lengths, axis=1
    )
    right = (
        np.repeat(cumulative[:, feature_starts + lengths - 1], lengths, axis=1)
        - cumulative
    )
    squared_distance = np.square(
        left[1:] / left[0] - right[1:] / np.maximum(right[0], 1)
    ).sum(axis=0)
    gains = squared_distance * left[0] * right[0] / (left[0] + right[0])
    node_starts = _run_starts(bin_ids // (settings.max_bins * settings.n_tried))
    max_gain_indices = np.flatnonzero(
        gains
        == np.repeat(
            np.maximum.reduceat(gains, node_starts),
            np.diff(node_starts, append=len(gains)),
        )
    )
    best = max_gain_indices[np.searchsorted(max_gain_indices, node_starts)]
    best = best[gains[best] > 0]
    node_feature_ids, last_bins = np.divmod(bin_ids[best], settings.max_bins)
    return (
        *np.divmod(node_feature_ids, settings.n_tried),
        last_bins,
        gains[best],
        left[:, best],
        right[:, best],
    )


class TreeGrower:
    """Grows a batch of trees one `level` at a time until no open nodes remain.

    Callers may cache the previous level's histograms in `above`, so that only the smaller `siblings` need aggregating.
    """

    def __init__(self, keys: np.ndarray, settings: TreeSettings):
        self._settings = settings
        self._gains = np.zeros((len(keys), settings.n_features))
        self._value = np.zeros((max(settings.n_classes, 1), 0), np.float32)
        self._feature = np.zeros(0, np.min_scalar_type(settings.n_features))
        self._last_bin = np.zeros(0, np.min_scalar_type(settings.max_bins - 1))
        self._left = np.zeros(0, np.int32)
        self.siblings = Siblings(np.arange(0), np.arange(len(keys)), np.arange(0))
        self.above = None
        placeholder_values = np.zeros((len(self._value), len(keys)))
        self._add_nodes(
            keys, np.arange(len(keys)), placeholder_values, np.ones(len(keys), bool), 0
        )

    def _add_nodes(
        self,
        keys: np.ndarray,
        tree_ids: np.ndarray,
        values: np.ndarray,
        is_open: np.ndarray,
        depth: int,
    ):
        nodes = len(self._left) + np.arange(len(keys), dtype=np.int32)
        self._feature = np.append(
            self._feature, np.zeros(len(keys), self._feature.dtype)
        )
        self._last_bin = np.append(
            self._last_bin, ~np.zeros(len(keys), self._last_bin.dtype)
        )
        self._left, self._value = np.append(self._left, nodes), np.hstack(
            [self._value, values], dtype=np.float32
        )
        is_open = is_open & (depth < self._settings.max_depth or not depth)
        self._open, self._keys, self._trees = (
            nodes[is_open],
            keys[is_open],
            tree_ids[is_open],
        )
        # All closed nodes share a sentinel slot after the open ones; its histogram cells are discarded.
        slot = np.full(len(self._left), len(self._open), np.int32)
        slot[self._open] = np.arange(len(self._open))
        feature_hashes = _splitmix64(np.arange(self._settings.n_features))
        sampled_features = np.argsort(
            _splitmix64(np.append(self._keys, np.uint64(0))[:, None] + feature_hashes)
        )[:, : self._settings.n_tried]
        candidate_features = np.ascontiguousarray(
            np.sort(sampled_features).T, self._feature.dtype
        )
        self.level = Level(
            self._feature,
            self._last_bin,
            self._left,
            depth,
            slot,
            candidate_features,
            len(self._open),
        )

    def start(self, cells: np.ndarray, totals: np.ndarray) -> None:
        """Split the roots using their histograms, first setting the value each tree predicts if it is never split."""
        settings = self._settings
        sums = np.zeros((settings.n_statistics, self.level.n_open))
        np.add.at(
            sums,
            (cells % settings.n_statistics, cells // settings.cells_per_node),
            totals,
        )
        output_sums, counts = (
            (sums, sums.sum(axis=0)) if settings.n_classes else (sums[1:], sums[0])
        )
        self._value[:] = output_sums / np.maximum(counts, 1)
        cell_slice = slice(None if settings.max_depth else 0)
        self.split(*find_best_splits(cells[cell_slice], totals[cell_slice], settings))

    def split(self, *splits: np.ndarray) -> None:
        """Apply the result of `find_best_splits` to this level. Open nodes without a split become leaves."""
        slots, candidate_indices, last_bins, gains, left, right = splits
        nodes = self._open[slots]
        features = self.level.tried[candidate_indices, slots]
        tree_ids = self._trees[slots]
        self._feature[nodes], self._last_bin[nodes] = features, last_bins
        self._left[nodes] = len(self._left) + 2 * np.arange(len(nodes))
        right_is_smaller = right[0] < left[0]
        self.siblings = Siblings(
            slots,
            self._left[nodes] + right_is_smaller,
            self._left[nodes] + ~right_is_smaller,
        )
        np.add.at(self._gains, (tree_ids, features), gains)
        sums = np.stack([left, right], axis=2).reshape(len(left), -1)
        is_splittable = (
            sums[1:].max(axis=0) < sums[0] if self._settings.n_classes else sums[0] > 1
        )
        keys = _splitmix64(
            self._keys[slots, None] + np.array([1, 2], np.uint64)
        ).ravel()
        self._add_nodes(
            keys,
            tree_ids.repeat(2),
            sums[1:] / sums[0],
            is_splittable,
            self.level.depth + 1,
        )

    def grove(self, edges: np.ndarray | None = None, scale: float = 1.0) -> TreeBatch:
        """Return the trees with leaf values multiplied by `scale`. Thresholds are bins, or raw values given `edges`."""
        is_leaf = self._left == np.arange(len(self._left))
        threshold = self._last_bin
        if edges is not None:
            threshold = edges[
                self._feature, np.minimum(self._last_bin, self._settings.max_bins - 1)
            ]
        return TreeBatch(
            self._feature,
            threshold,
            self._left,
            self.level.depth,
            self._value * is_leaf * scale,
            self._gains,
        )


def forest_of_group(
    bins: np.ndarray,
    labels: np.ndarray,
    row_ids: np.ndarray,
    n_trees: int,
    settings: TreeSettings,
) -> Iterator[TreeGrower]:
    """Train a random forest on one group's rows within a task, yielding tree batches sized to aggregate at once."""
    keys = generate_tree_keys(n_trees, settings.seed)
    trees_per_batch = max(
        _CELLS_PER_TREE_BATCH // (len(labels) * settings.n_tried * settings.n_classes),
        1,
    )
    for batch_keys in np.split(keys, range(trees_per_batch, n_trees, trees_per_batch)):
        grower = TreeGrower(batch_keys, settings)
        bootstrap_counts = bootstrap(row_ids, batch_keys[:, None])
        nodes, rows = np.nonzero(bootstrap_counts)
        weights = bootstrap_counts[nodes, rows].astype(np.int32)
        while (level := grower.level).n_open:
            chunks = (
                (cells, weights)
                for cells in iter_class_cell_indices(
                    level, settings, bins, labels, rows, nodes
                )
            )
            histogram = sum_by_cell(
                chunks,
                level.n_open * settings.cells_per_node,
                len(rows) * settings.n_tried,
                np.int32,
            )
            if level.depth:
                grower.split(*find_best_splits(*histogram, settings))
            else:
                grower.start(*histogram)
            nodes = descend(grower.level, bins, rows, nodes, 1)
            active_indices = np.flatnonzero(
                grower.level.slot.take(nodes) < grower.level.n_open
            )
            nodes, rows, weights = (
                nodes.take(active_indices),
                rows.take(active_indices),
                weights.take(active_indices),
            )
        yield grower


def compute_feature_importances(
    gains: np.ndarray, normalize_per_tree: bool
) -> np.ndarray:
    """Return each feature's share of `gains` (one row per tree), or all zeros if no tree has a split."""
    gains = gains[gains.any(axis=1)]
    feature_gains = (
        gains / gains.sum(axis=1, keepdims=True) if normalize_per_tree else gains
    ).sum(axis=0)
    return feature_gains / (feature_gains.sum() or 1)


def serialize_tree_batch(
    batch: TreeBatch, batch_number: int, max_depth: int, max_bins: int
) -> pa.Table:
    """Serialize a tree batch's split conditions and leaf values as one `TREE_BATCH_SCHEMA` row."""
    is_leaf = batch.left == np.arange(len(batch.left))
    splits = batch.feature[~is_leaf].astype("<i4"), batch.threshold[~is_leaf].astype(
        "<f8"
    )
    arrays = (
        *splits,
        is_leaf,
        batch.value[:, is_leaf].astype("<f4"),
        batch.gains.astype("<f8"),
    )
    row = (
        batch_number,
        len(batch.gains),
        batch.depth,
        max_depth,
        max_bins,
        *(array.tobytes() for array in arrays),
    )
    return pa.table([[value] for value in row], schema=TREE_BATCH_SCHEMA)


def restored_grove(row: dict) -> TreeBatch:
    """Deserialize a tree batch from a `TREE_BATCH_SCHEMA` row."""
    is_leaf = np.frombuffer(row["is_leaf"], bool)
    internal_nodes = np.flatnonzero(~is_leaf)
    leaf_values = np.frombuffer(row["value"], "<f4").reshape(-1, is_leaf.sum())
    feature = np.zeros(len(is_leaf), np.int32)
    threshold = np.full(len(is_leaf), np.inf)
    left = np.arange(len(is_leaf), dtype=np.int32)
    value = np.zeros((len(leaf_values), len(is_leaf)), np.float32)
    feature[internal_nodes], threshold[internal_nodes] = np.frombuffer(
        row["feature"], "<i4"
    ), np.frombuffer(row["threshold"], "<f8")
    left[internal_nodes], value[:, is_leaf] = (
        row["n_trees"] + 2 * np.arange(len(internal_nodes)),
        leaf_values,
    )
    gains = np.frombuffer(row["gains"], "<f8").reshape(row["n_trees"], -1)
    return TreeBatch(feature, threshold, left, row["depth"], value, gains)


def to_feature_matrix(arrays: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow double columns into a matrix with one row per feature, converting nulls to NaN."""
    return np.array(
        [array.to_numpy(zero_copy_only=False) for array in arrays], np.float64
    )
