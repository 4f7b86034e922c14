"""Row bitsets for routing the same rows through many trees, 64 rows at a time.

Each split condition is evaluated once and its bitset is shared by all trees. The work per tree then doubles with each
level, so this only suits the upper levels. A row's path has one bit per level from the root, 1 for the right branch.
"""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A path with this many levels fits in one byte.
PATH_LEVELS = 8
# This many bitsets take 512 bytes per row.
MAX_SETS = 2**12

# The bitsets for all paths through this many levels fit in the CPU cache.
_LEVELS_PER_BATCH = 4


def packed(flags: np.ndarray) -> np.ndarray:
    """Pack `flags` along the last axis into a bitset of the rows with a nonzero flag."""
    bits = np.packbits(flags, axis=-1)
    words = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 8)), np.uint64)
    words.view(np.uint8)[..., : bits.shape[-1]] = bits
    return words


def unpack_bitset(bitset: np.ndarray, n_rows: int) -> np.ndarray:
    """Return an array with 1 for each row in the bitset and 0 for the others."""
    return np.unpackbits(bitset.view(np.uint8), count=n_rows)


def build_bin_bitsets(bins: np.ndarray, n_bits: int) -> np.ndarray:
    """Build a bitset of the rows above each bin of each feature, indexed by `bin * len(bins) + feature`."""
    bitsets = np.zeros((2**n_bits, len(bins), -(-bins.shape[1] // 64)), np.uint64)
    for bit_value in (2**bit for bit in range(n_bits)):
        has_bit = packed(bins & bit_value)
        np.bitwise_and(
            bitsets[:bit_value], has_bit, out=bitsets[bit_value : 2 * bit_value]
        )
        bitsets[:bit_value] |= has_bit
    return bitsets.reshape(-1, bitsets.shape[-1])


def nodes_by_path(left: np.ndarray, levels: int) -> list[np.ndarray]:
    """Map each path in a single tree to its node, for depths 0 to `levels`. Paths that reach a leaf stay there."""
    nodes = [np.zeros(1, np.intp)]
    for _ in range(levels):
        left_children = left[nodes[-1]].astype(np.intp)
        nodes.append(
            np.stack(
                [left_children, left_children + (left_children != nodes[-1])], axis=1
            ).ravel()
        )
    return nodes


def _select_by_path(
    bitsets: np.ndarray, right_branches: Sequence[np.ndarray]
) -> np.ndarray:
    """Select each row's bit from the bitset for its path. `bitsets` holds one per path and is overwritten."""
    for goes_right in right_branches:
        bitsets, right = bitsets[: len(bitsets) // 2], bitsets[len(bitsets) // 2 :]
        right ^= bitsets
        right &= goes_right
        bitsets ^= right
    return bitsets[0].copy()


def evaluate_splits(
    bitsets: np.ndarray, split_ids: np.ndarray, right_branches: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a bitset of the rows that satisfy the split condition for their path.

    `split_ids` holds one index into `bitsets` per path; `~index` selects the complement of that bitset.
    """
    if len(right_branches) > _LEVELS_PER_BATCH:
        upper = right_branches[:-_LEVELS_PER_BATCH]
        lower = right_branches[-_LEVELS_PER_BATCH:]
        return _select_by_path(
            np.array(
                [
                    evaluate_splits(bitsets, subtree_ids, lower)
                    for subtree_ids in split_ids.reshape(2 ** len(upper), -1)
                ]
            ),
            upper,
        )
    path_bitsets = bitsets.take(np.maximum(split_ids, ~split_ids), axis=0)
    for path in np.flatnonzero(split_ids < 0):
        np.invert(path_bitsets[path], out=path_bitsets[path])
    return _select_by_path(path_bitsets, right_branches)


def compute_right_branch_bitsets(
    bitsets: np.ndarray, split_ids_by_level: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return a bitset of the rows that branch right at each level, given an index into `bitsets` per level and path."""
    right_branches = []
    for split_ids in split_ids_by_level:
        right_branches.append(evaluate_splits(bitsets, split_ids, right_branches))
    return right_branches


def encode_paths(right_branches: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
    """Encode each row's path as one byte, from at most `PATH_LEVELS` right-branch bitsets."""
    paths = np.zeros(n_rows, np.uint8)
    for goes_right in right_branches:
        paths += paths
        paths += unpack_bitset(goes_right, n_rows)
    return paths
