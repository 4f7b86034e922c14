"""Gradient-boosted trees for large training sets, using MLlib's algorithm on cached blocks of binned rows."""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, cloudpickle

from tabulark.ml.ensemble import Ensemble
from tabulark.ml.growing import (
    BLOCK_STORAGE,
    SparseHistogram,
    grow_level,
    concat_blocks,
)
from tabulark.ml.trees import (
    TreeBatch,
    TreeGrower,
    Level,
    TreeSettings,
    sum_by_cell,
    sum_leaf_values,
    route_to_leaves,
    generate_tree_keys,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rounds between refreshes of the cached margins. In between, each pass applies the newer trees on the fly.
ROUNDS_PER_CACHE = 5

# Targets are summed as fixed-point integers so that results do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-22
# The row count (high bits) and target sum (low bits) are packed into one integer, so one addition updates both.
# Neither overflows within `_ROWS_PER_SUM` rows.
_COUNT_SHIFT = 44
_ROWS_PER_SUM = 2**18
# A pass holds one block at a time and does little work on it, so coalesce partitions to amortize task startup.
_PARTITIONS_PER_TASK = 4


def _init_margins(partition: Iterable, positive: int) -> Iterator[tuple]:
    for bins, labels, _ in concat_blocks(partition):
        yield bins, np.where(labels == positive, np.int8(1), np.int8(-1)), np.zeros(
            len(labels), np.float32
        )


def _advanced(block: tuple, latest: Sequence[TreeBatch]) -> tuple:
    bins, signs, margins = block
    for tree in latest:
        margins = margins + sum_leaf_values(tree, bins)[0]
    return bins, signs, margins


def _select_active_rows(block: tuple, level: Level) -> tuple[tuple, np.ndarray]:
    """Return the block's rows that fall in active nodes below the root, along with their node slots."""
    nodes = route_to_leaves(level, block[0])
    active_rows = np.flatnonzero((level.slot < level.n_open).take(nodes))
    return tuple(
        values.take(active_rows, axis=-1) for values in block
    ), level.slot.take(nodes.take(active_rows))


def _compute_level_histogram(
    partition: Iterable,
    round_idx: int,
    level: Level,
    latest: Sequence[TreeBatch],
    settings: TreeSettings,
) -> SparseHistogram:
    """Compute the row count and target sum for each histogram cell.

    The first tree fits the +1/-1 labels, and later trees fit the negative gradient of the log loss.
    """
    cells_per_node = settings.n_features * settings.max_bins
    n_cells = level.n_open * cells_per_node
    offsets = np.arange(
        0, cells_per_node, settings.max_bins, np.min_scalar_type(n_cells)
    )[:, None]

    def iter_partial_histograms() -> Iterator[SparseHistogram]:
        # Start with an empty histogram, as a partition may have no rows in any active node.
        yield np.arange(0), np.arange(0)
        for block in partition:
            block, slots = (
                _select_active_rows(block, level)
                if level.depth
                else (block, level.slot)
            )
            if not len(slots):
                continue
            bins, signs, margins = _advanced(block, latest)
            targets = signs.astype(np.float32)
            if round_idx:
                targets *= 4 / (1 + np.exp(np.minimum(2 * targets * margins, 80)))
            packed = (
                np.rint(targets / _FIXED_POINT_UNIT).astype(np.int64) + 2**_COUNT_SHIFT
            )
            cells_by_feature = (
                bins + offsets + slots.astype(offsets.dtype) * cells_per_node
            )
            for start in range(0, len(signs), _ROWS_PER_SUM):
                rows = slice(start, start + _ROWS_PER_SUM)
                entries = (
                    (feature_cells.astype(np.intp), packed[rows])
                    for feature_cells in cells_by_feature[:, rows]
                )
                cells, totals = sum_by_cell(entries, n_cells, bins[:, rows].size)
                counts = totals + 2 ** (_COUNT_SHIFT - 1) >> _COUNT_SHIFT
                yield 2 * cells, counts
                yield 2 * cells + 1, totals - (counts << _COUNT_SHIFT)

    return sum_by_cell(iter_partial_histograms(), 2 * n_cells, n_cells)


def _compute_level_histograms(
    partition: Iterable, levels: dict[int, Level], **arguments
) -> Iterator[tuple[int, SparseHistogram]]:
    ((round_idx, level),) = levels.items()
    yield round_idx, _compute_level_histogram(partition, round_idx, level, **arguments)


def fit_boosted_trees(
    blocks: RDD,
    bin_edges: np.ndarray,
    positive: int,
    num_rounds: int,
    max_depth: int,
    learning_rate: float,
) -> Ensemble:
    """Fit gradient-boosted trees on binned `blocks`. Leaf values sum to half the log-odds of the `positive` class."""
    n_features, max_bins = bin_edges.shape
    settings = TreeSettings(n_features, n_features, 0, max_depth, max_bins, seed=0)
    n_cores = blocks.context.defaultParallelism
    n_tasks = n_cores * math.ceil(
        blocks.getNumPartitions() / _PARTITIONS_PER_TASK / n_cores
    )
    if n_tasks < blocks.getNumPartitions():
        blocks = blocks.coalesce(n_tasks)
    cached_rdds = [
        blocks.mapPartitions(partial(_init_margins, positive=positive)).persist(
            BLOCK_STORAGE
        )
    ]
    trees, recent_trees = [], ()
    try:
        for round_idx in range(num_rounds):
            if len(recent_trees) == ROUNDS_PER_CACHE:
                cached_rdds.append(
                    cached_rdds[0]
                    .map(partial(_advanced, latest=recent_trees))
                    .persist(BLOCK_STORAGE)
                )
                recent_trees = ()
            grower = TreeGrower(generate_tree_keys(1, settings.seed), settings)
            compute_histograms = partial(
                _compute_level_histograms, latest=recent_trees, settings=settings
            )
            while grower.level.n_open:
                grow_level(
                    cached_rdds[-1], {round_idx: grower}, settings, compute_histograms
                )
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
            scale = _FIXED_POINT_UNIT * (learning_rate if round_idx else 1.0)
            recent_trees += (grower.grove(scale=scale),)
            trees.append(grower.grove(bin_edges, scale))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return Ensemble(trees, max_depth, max_bins, boosted=True)
