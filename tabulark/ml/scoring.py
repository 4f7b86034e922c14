"""Tree ensemble scoring for the rows of a task. Split conditions shared by several trees are evaluated once."""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tabulark.ml.row_sets import (
    MAX_SETS,
    PATH_LEVELS,
    nodes_by_path,
    packed,
    encode_paths,
    compute_right_branch_bitsets,
)
from tabulark.ml.trees import TreeBatch, descend, to_feature_matrix, sum_leaf_values

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Buffer batches until their features and outputs total this many values.
_VALUES_AT_ONCE = 2**19


class Scorer:
    """Scores rows by summing their leaf values across trees.

    Upper-level splits are deduplicated when every tree batch holds a single tree and at most `MAX_SETS` are distinct.
    """

    def __init__(self, groves: Sequence[TreeBatch]):
        self._groves = groves
        self._tests = {}
        self._routes = []
        for tree_batch in groves:
            *upper_levels, last_level = nodes_by_path(
                tree_batch.left, min(tree_batch.depth, PATH_LEVELS)
            )
            self._routes.append(
                (
                    [self._numbered(tree_batch, nodes) for nodes in upper_levels],
                    last_level,
                )
            )
            if len(tree_batch.gains) > 1 or not 0 < len(self._tests) <= MAX_SETS:
                self._routes = None
                break

    def _numbered(self, tree_batch: TreeBatch, nodes: np.ndarray) -> np.ndarray:
        splits = zip(
            tree_batch.feature[nodes].tolist(),
            tree_batch.threshold[nodes].tolist(),
            strict=True,
        )
        return np.array(
            [self._tests.setdefault(split, len(self._tests)) for split in splits]
        )

    def _leaf_values(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        if not self._routes:
            yield from (
                sum_leaf_values(tree_batch, columns) for tree_batch in self._groves
            )
            return
        bitsets = np.array(
            [packed(columns[feature] > threshold) for feature, threshold in self._tests]
        )
        rows = np.arange(columns.shape[1])
        for tree_batch, (split_ids, nodes) in zip(
            self._groves, self._routes, strict=True
        ):
            start_nodes = nodes.take(
                encode_paths(
                    compute_right_branch_bitsets(bitsets, split_ids), len(rows)
                )
            )
            yield tree_batch.value.take(
                descend(
                    tree_batch,
                    columns,
                    rows,
                    start_nodes,
                    tree_batch.depth - len(split_ids),
                ),
                axis=1,
            )

    def sums(self, columns: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values across all trees for each output and row."""
        sums = np.zeros((len(self._groves[0].value), columns.shape[1]))
        for values in self._leaf_values(columns):
            sums += values
        return sums

    def of_batches(self, batches: Iterable[pa.StructArray]) -> Iterator[np.ndarray]:
        """Yield `sums` for all rows in input order, scoring one or more feature batches at a time."""
        buffer, n_values = [], 0
        for batch in batches:
            buffer.append(to_feature_matrix(batch.flatten()))
            n_values += buffer[-1].size + len(batch) * len(self._groves[0].value)
            if n_values >= _VALUES_AT_ONCE:
                yield self.sums(np.hstack(buffer))
                buffer, n_values = [], 0
        if buffer:
            yield self.sums(np.hstack(buffer))
