"""Histogram-based tree training for large datasets, with one pass over the binned rows per tree level.

Each partition builds histograms for the open nodes. These are shuffled by tree and node range to reducers, which
return only the best splits to the driver. No state is stored per (row, tree), so each row takes one byte per feature
plus nine bytes, regardless of the number of trees.

Upper levels use histogram subtraction (a "halved" level): only the smaller child of each split is aggregated, and
its sibling's histogram is the parent's minus that child's. Each tree therefore retains the histograms of its previous
level, whose size is independent of the row count.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, Row

from tabulark.frames import get_parallelism
from tabulark.functions.columns import column
from tabulark.ml.ensemble import Ensemble
from tabulark.ml.features import TrainingSet, feature_struct
from tabulark.ml.row_sets import (
    MAX_SETS,
    PATH_LEVELS,
    build_bin_bitsets,
    nodes_by_path,
    evaluate_splits,
    encode_paths,
    compute_right_branch_bitsets,
    unpack_bitset,
)
from tabulark.ml.trees import (
    TreeGrower,
    Level,
    TreeSettings,
    Siblings,
    sum_by_cell,
    find_best_splits,
    bin_edges,
    binned,
    bootstrap,
    derive_sibling_histograms,
    iter_class_cell_indices,
    edge_sample_size,
    to_feature_matrix,
    forest_settings,
    halved,
    route_to_leaves,
    generate_tree_keys,
    select_candidate_cells,
)
from tabulark.operators.sampling import ROW_ID_COL, with_materialized_row_id, row_draws

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 2**15
PARTITION_BYTES = 2**25
# A serialised cache is compressed and would have to be decompressed on every pass.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
# Histogram cell limits per reduce group and per pass. A single tree may exceed the per-pass limit.
CELLS_PER_RANGE = 2**19
CELLS_PER_PASS = 2**27
# Up to this many cells across all partitions are aggregated on the driver to avoid a shuffle.
COLLECTED_CELLS = 2**22

# Histogram cells a task aggregates at once, across all trees that share its row bitsets.
_CELLS_PER_TASK = 2**23
# Histogram subtraction aggregates all features, so it only pays off up to this ratio of total to candidate features.
_FEATURES_PER_CANDIDATE = 4
_BLOCKS_PER_BATCH = 3

SparseHistogram = tuple[np.ndarray, np.ndarray]
HistogramBuilder = Callable[
    [Iterable, dict[int, Level]], Iterable[tuple[int, SparseHistogram]]
]


def edge_draw(seed: int) -> Column:
    """Return a uniform [0, 1) value per `ROW_ID_COL`. Rows with the lowest values are sampled to compute bin edges."""
    return row_draws(seed).uniform("bins")


@contextmanager
def binned_blocks(
    data: TrainingSet, max_bins: int, seed: int
) -> Iterator[tuple[RDD, np.ndarray]]:
    """Yield all training rows as a cached RDD of (bins, label indexes, row IDs) blocks, along with the bin edges."""
    if data.binned and data.binned.serves(data.task.features, max_bins, seed):
        feature_idx = [data.binned.features.index(name) for name in data.task.features]
        yield data.binned.blocks.map(
            lambda block: (block[0][feature_idx], *block[1:])
        ), data.binned.edges[feature_idx]
        return
    df_with_ids = (
        data.rows
        if ROW_ID_COL in data.rows.columns
        else with_materialized_row_id(data.rows)
    )
    label = data.classes.index_of(column(data.task.target))
    n_features = len(data.task.features)
    df = df_with_ids.select(
        feature_struct(data.task.features).alias("features"),
        label.alias("label"),
        ROW_ID_COL,
    )
    sample = (
        df.filter(edge_draw(seed) < edge_sample_size(max_bins) / data.n_rows)
        .select("features.*")
        .toArrow()
    )
    edges = bin_edges(to_feature_matrix(sample.columns), max_bins)
    bin_dtype = np.min_scalar_type(max_bins - 1)

    def serialize_block(chunks: list[tuple]) -> pa.RecordBatch:
        arrays = [
            [np.concatenate(column_chunks, axis=-1).tobytes()]
            for column_chunks in zip(*chunks, strict=True)
        ]
        return pa.record_batch(arrays, names=["bins", "labels", "ids"])

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, n_buffered = [], 0
        for features, labels, ids in (batch.columns for batch in batches):
            bins = binned(to_feature_matrix(features.flatten()), edges)
            chunks.append(
                (bins, labels.to_numpy().astype(np.uint8), ids.to_numpy().copy())
            )
            n_buffered += len(ids)
            if n_buffered >= BLOCK_ROWS:
                yield serialize_block(chunks)
                chunks, n_buffered = [], 0
        if n_buffered:
            yield serialize_block(chunks)

    def deserialize_block(row: Row) -> tuple[np.ndarray, ...]:
        bins = np.frombuffer(row.bins, bin_dtype).reshape(n_features, -1)
        return (
            bins,
            np.frombuffer(row.labels, np.uint8),
            np.frombuffer(row.ids, np.int64),
        )

    n_cores = get_parallelism(df)
    n_bytes = data.n_rows * (n_features * bin_dtype.itemsize + 9)
    n_partitions = min(
        n_cores * math.ceil(n_bytes / PARTITION_BYTES / n_cores),
        math.ceil(data.n_rows / BLOCK_ROWS),
    )
    blocks_df = df.mapInArrow(
        build_blocks, "bins binary, labels binary, ids binary"
    ).repartition(n_partitions)
    blocks = blocks_df.rdd.map(deserialize_block).persist(BLOCK_STORAGE)
    try:
        blocks.count()
        yield blocks, edges
    finally:
        blocks.unpersist()


def concat_blocks(partition: Iterable) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate blocks in batches. Small blocks balance better across partitions, but large ones aggregate faster."""
    block_iter = iter(partition)
    while blocks := list(islice(block_iter, _BLOCKS_PER_BATCH)):
        yield tuple(
            np.concatenate(chunks, axis=-1) for chunks in zip(*blocks, strict=True)
        )


def _compress_array(values: np.ndarray) -> tuple:
    downcast = values.astype(
        np.int64 if values.min() < 0 else np.min_scalar_type(values.max())
    )
    return (
        pa.compress(downcast.tobytes(), "zstd", asbytes=True),
        downcast.nbytes,
        downcast.dtype.str,
    )


def _decompress_array(data: bytes, n_bytes: int, dtype: str) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(data, n_bytes, "zstd", asbytes=True), dtype
    ).astype(np.int64)


def _plan_histogram_level(grower: TreeGrower, settings: TreeSettings) -> Level:
    """Return the level to aggregate, halved while it fits in one reduce group and the feature count is small enough."""
    n_bitsets = settings.n_features * settings.max_bins
    has_few_features = (
        settings.n_features <= _FEATURES_PER_CANDIDATE * settings.n_tried
        and n_bitsets <= MAX_SETS
    )
    fits_one_group = (
        len(grower.siblings.smaller) * n_bitsets * settings.n_statistics
        <= CELLS_PER_RANGE
    )
    if has_few_features and fits_one_group and (grower.above or not grower.level.depth):
        return halved(grower.level, grower.siblings, settings)
    return grower.level


def _histogram_size(level: Level, settings: TreeSettings) -> int:
    return level.n_open * len(level.tried) * settings.max_bins * settings.n_statistics


def grow_level(
    blocks: RDD,
    growths: dict[int, TreeGrower],
    settings: TreeSettings,
    count: HistogramBuilder,
) -> None:
    """Split the open nodes of each tree in `growths`. `count` builds their histograms from one partition's blocks."""
    planned_levels = {
        tree_id: _plan_histogram_level(grower, settings)
        for tree_id, grower in growths.items()
    }
    sizes = {
        tree_id: _histogram_size(level, settings)
        for tree_id, level in planned_levels.items()
    }
    range_width = (
        max(CELLS_PER_RANGE // settings.cells_per_node, 1) * settings.cells_per_node
    )
    range_widths = {
        tree_id: sizes[tree_id] if level.halved else range_width
        for tree_id, level in planned_levels.items()
    }
    is_root_level = not any(grower.level.depth for grower in growths.values())
    broadcast_levels = blocks.context.broadcast(
        {tree_id: tuple(level) for tree_id, level in planned_levels.items()}
    )
    subtraction_state = {
        tree_id: (tuple(grower.level), tuple(grower.siblings), grower.above)
        for tree_id, grower in growths.items()
        if planned_levels[tree_id].halved
    }

    def aggregate_partition(partition: Iterable) -> Iterator[tuple]:
        levels = {
            tree_id: Level(*level) for tree_id, level in broadcast_levels.value.items()
        }
        for tree_id, (cells, totals) in count(partition, levels):
            offsets = range(0, sizes[tree_id], range_widths[tree_id])
            for offset, (start, end) in zip(
                offsets,
                pairwise(cells.searchsorted([*offsets, sizes[tree_id]])),
                strict=True,
            ):
                if start < end:
                    deltas = np.diff(cells[start:end], prepend=offset)
                    yield (tree_id, offset), (
                        _compress_array(deltas),
                        _compress_array(totals[start:end]),
                    )

    def reduce_group(group: tuple, subtraction_state: dict[int, tuple]) -> tuple:
        (tree_id, offset), partials = group
        n_cells = min(range_widths[tree_id], sizes[tree_id] - offset)
        next_parent_totals = None
        histograms = (
            (_decompress_array(*deltas).cumsum(), _decompress_array(*totals))
            for deltas, totals in partials
        )
        cells, totals = sum_by_cell(histograms, n_cells, n_cells)
        if tree_id in subtraction_state:
            level, siblings, parent_totals = subtraction_state[tree_id]
            (cells, totals), next_parent_totals = _reconstruct_level_histogram(
                (cells, totals),
                Level(*level),
                Siblings(*siblings),
                parent_totals,
                settings,
            )
        return (
            tree_id,
            offset,
            (
                (cells, totals)
                if is_root_level
                else find_best_splits(cells + offset, totals, settings)
            ),
            next_parent_totals,
        )

    histograms_rdd = blocks.mapPartitions(aggregate_partition)
    if sum(sizes.values()) * blocks.getNumPartitions() <= COLLECTED_CELLS:
        groups = defaultdict(list)
        for key, histogram in histograms_rdd.collect():
            groups[key].append(histogram)
        results = [reduce_group(group, subtraction_state) for group in groups.items()]
    else:
        broadcast_state = blocks.context.broadcast(subtraction_state)
        results_rdd = histograms_rdd.groupByKey(blocks.getNumPartitions()).map(
            lambda group: reduce_group(group, broadcast_state.value)
        )
        results = results_rdd.collect()
        results_rdd.cleanShuffleDependencies()
        broadcast_state.destroy()
    broadcast_levels.destroy()
    for tree_id, tree_results in groupby(
        sorted(results, key=lambda result: result[:2]), lambda result: result[0]
    ):
        _, _, range_outputs, (growths[tree_id].above, *_) = zip(
            *tree_results, strict=True
        )
        arrays = (
            np.concatenate(chunks, axis=-1)
            for chunks in zip(*range_outputs, strict=True)
        )
        (growths[tree_id].start if is_root_level else growths[tree_id].split)(*arrays)
    # A bootstrap sample of very few rows may be empty.
    for tree_id in growths.keys() - {result[0] for result in results}:
        growths[tree_id].start(np.zeros(0, np.int64), np.zeros(0, np.int64))


def _reconstruct_level_histogram(
    half_histogram: SparseHistogram,
    level: Level,
    siblings: Siblings,
    parent_totals: tuple | None,
    settings: TreeSettings,
) -> tuple[SparseHistogram, tuple | None]:
    """Rebuild a level's histogram by subtraction. Also return its compressed totals if the next level needs them."""
    cells_per_node = settings.n_features * settings.max_bins * settings.n_statistics
    totals = np.zeros((len(siblings.smaller), cells_per_node), np.int64)
    totals.put(*half_histogram)
    if level.depth:
        totals = derive_sibling_histograms(
            level, siblings, totals, _decompress_array(*parent_totals)
        )
    retain_totals = level.depth + 1 < settings.max_depth and level.depth <= PATH_LEVELS
    return select_candidate_cells(level, totals, settings), (
        _compress_array(totals) if retain_totals else None
    )


def _select_next_tree_batch(
    growths: Sequence[TreeGrower], settings: TreeSettings
) -> dict[int, TreeGrower]:
    """Select as many of the shallowest unfinished trees as fit in one pass, bounding the shuffle size at any depth."""
    unfinished = {
        tree_id: grower for tree_id, grower in enumerate(growths) if grower.level.n_open
    }
    min_depth = min((grower.level.depth for grower in unfinished.values()), default=0)
    tree_batch = {}
    n_cells = 0
    for tree_id, grower in unfinished.items():
        if grower.level.depth == min_depth:
            n_cells += max(
                _histogram_size(level, settings)
                for level in (grower.level, _plan_histogram_level(grower, settings))
            )
            if tree_batch and n_cells > CELLS_PER_PASS:
                break
            tree_batch[tree_id] = grower
    return tree_batch


def _compute_candidate_histogram(
    blocks: Sequence, level: Level, key: np.uint64, settings: TreeSettings
) -> SparseHistogram:
    """Compute the histogram for any level of one tree from its full bootstrap sample."""

    def iter_weighted_cells() -> Iterator[SparseHistogram]:
        for bins, labels, ids in blocks:
            sample_counts = bootstrap(ids, key)
            rows = np.flatnonzero(sample_counts != 0)
            weights = sample_counts.take(rows).astype(np.int32)
            for cells in iter_class_cell_indices(
                level, settings, bins, labels, rows, route_to_leaves(level, bins, rows)
            ):
                yield cells, weights

    n_entries = settings.n_tried * sum(len(ids) for _, _, ids in blocks)
    return sum_by_cell(
        iter_weighted_cells(),
        (level.n_open + 1) * settings.cells_per_node,
        n_entries,
        np.int32,
    )


class _HalfLevelAggregator:
    """Accumulates the histogram for a halved level of one tree, sampling and reading only rows in its open nodes."""

    def __init__(self, level: Level, key: np.uint64, settings: TreeSettings):
        self._key = key
        self._per_feature = settings.max_bins * settings.n_classes
        self._totals = np.zeros(_histogram_size(level, settings), np.int32)
        *ancestor_levels, current_nodes = nodes_by_path(level.left, level.depth)
        bitset_indices = (
            np.minimum(level.threshold.astype(np.intp), settings.max_bins - 1)
            * settings.n_features
            + level.feature
        )
        self._tests = [bitset_indices[nodes] for nodes in ancestor_levels]
        slots = (
            level.slot[current_nodes]
            .astype(np.intp)
            .reshape(-1, 2 if ancestor_levels else 1)
        )
        self._firsts = slots.min(axis=1) * settings.n_features * self._per_feature
        if ancestor_levels:
            self._tests[-1] = np.where(
                slots[:, 0] < level.n_open, ~self._tests[-1], self._tests[-1]
            )

    def add(
        self, bitsets: np.ndarray | None, codes: np.ndarray, ids: np.ndarray
    ) -> None:
        """Aggregate a block, given its `build_bin_bitsets` output and a (bin, class) cell index per feature and row."""
        if not self._tests:
            self._add_cells(
                (feature_codes.astype(np.intp) for feature_codes in codes),
                bootstrap(ids, self._key),
            )
            return
        right_branches = compute_right_branch_bitsets(bitsets, self._tests[:-1])
        rows = np.flatnonzero(
            unpack_bitset(
                evaluate_splits(bitsets, self._tests[-1], right_branches), len(ids)
            ).view(bool)
        )
        sample_counts = bootstrap(ids.take(rows), self._key)
        in_sample = np.flatnonzero(sample_counts != 0)
        rows = rows.take(in_sample)
        offsets = self._firsts.take(encode_paths(right_branches, len(ids)).take(rows))
        self._add_cells(
            (offsets + feature_codes.take(rows) for feature_codes in codes),
            sample_counts.take(in_sample),
        )

    def _add_cells(
        self, cells_by_feature: Iterable[np.ndarray], sample_counts: np.ndarray
    ) -> None:
        weights = sample_counts.astype(np.int32)
        for feature, cells in enumerate(cells_by_feature):
            np.add.at(self._totals[feature * self._per_feature :], cells, weights)

    def tally(self) -> SparseHistogram:
        nonzero_cells = np.flatnonzero(self._totals != 0)
        return nonzero_cells, self._totals.take(nonzero_cells)


def _compute_forest_histograms(
    partition: Iterable,
    levels: dict[int, Level],
    keys: np.ndarray,
    settings: TreeSettings,
) -> Iterator[tuple[int, SparseHistogram]]:
    """Yield each tree's histogram. Trees with halved levels share each block's bitsets, in memory-bounded batches."""
    halved_tree_ids = [tree_id for tree_id, level in levels.items() if level.halved]
    if not (blocks := list(concat_blocks(partition) if halved_tree_ids else partition)):
        return
    for tree_id, level in levels.items():
        if not level.halved:
            yield tree_id, _compute_candidate_histogram(
                blocks, level, keys[tree_id], settings
            )
    batch_size = max(
        _CELLS_PER_TASK
        // max(
            (_histogram_size(levels[tree_id], settings) for tree_id in halved_tree_ids),
            default=1,
        ),
        1,
    )
    for start in range(0, len(halved_tree_ids), batch_size):
        tree_ids = halved_tree_ids[start : start + batch_size]
        aggregators = {
            tree_id: _HalfLevelAggregator(levels[tree_id], keys[tree_id], settings)
            for tree_id in tree_ids
        }
        is_root_level = not any(levels[tree_id].depth for tree_id in tree_ids)
        for bins, labels, ids in blocks:
            bitsets = (
                None
                if is_root_level
                else build_bin_bitsets(bins, (settings.max_bins - 1).bit_length())
            )
            codes = bins.astype(
                np.min_scalar_type(settings.max_bins * settings.n_classes - 1)
            )
            codes = codes * settings.n_classes + labels
            for aggregator in aggregators.values():
                aggregator.add(bitsets, codes, ids)
        for tree_id in tree_ids:
            yield tree_id, aggregators.pop(tree_id).tally()


def grow_forest(
    data: TrainingSet, num_trees: int, max_depth: int, max_bins: int, seed: int
) -> Ensemble:
    """Train a random forest on all rows of `data`, using bootstrap sampling and Gini impurity."""
    settings = forest_settings(
        len(data.task.features), len(data.classes), max_depth, max_bins, seed
    )
    keys = generate_tree_keys(num_trees, seed)
    growers = [
        TreeGrower(keys[tree_id : tree_id + 1], settings)
        for tree_id in range(num_trees)
    ]
    with binned_blocks(data, max_bins, seed) as (blocks, edges):
        while tree_batch := _select_next_tree_batch(growers, settings):
            grow_level(
                blocks,
                tree_batch,
                settings,
                partial(_compute_forest_histograms, keys=keys, settings=settings),
            )
    return Ensemble([grower.grove(edges) for grower in growers], max_depth, max_bins)
