"""Feature extraction for the quality classifier: structural statistics, metadata and hashed bag-of-words features."""

import string

import numpy as np
import pyarrow as pa

from tabulark.llm.arrays import (
    flatten_bytes,
    offsets_to_row_indices,
    row_sums,
    row_value_counts,
    mix64,
)
from tabulark.llm.factorisation import SparseRows
from tabulark.llm.words import (
    Hashes,
    find_spans,
    hash_spans,
    is_space,
    ngram_hashes,
    word_hashes,
)

WORD_BUCKETS = 2**18
BUCKETS_PER_METADATA_COLUMN = 2**12
# Each statistic also gets a linear spline basis with this many evenly spaced knots, to model non-linear effects.
KNOTS = 7

# Character classes whose ratios are used as statistics: uppercase, digits, punctuation, emphasis and symbols.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_N_STATISTICS = len(_CHARACTER_CLASSES) + 7
_WORD_FEATURE_OFFSET = 1 + _N_STATISTICS * (1 + KNOTS)
_METADATA_FEATURE_OFFSET = _WORD_FEATURE_OFFSET + WORD_BUCKETS


def n_features(n_metadata_columns: int) -> int:
    """Return the dimension of the feature vector."""
    return _METADATA_FEATURE_OFFSET + n_metadata_columns * BUCKETS_PER_METADATA_COLUMN


def _duplicate_fraction(items: Hashes) -> np.ndarray:
    counts = np.diff(items.offsets)
    return (counts - np.diff(row_value_counts(*items)[2])) / np.maximum(counts, 1)


def structure_statistics(texts: pa.Array, words: Hashes) -> np.ndarray:
    """Compute per-text statistics in [0, 1]: character class ratios, lengths, repetition and terminal punctuation."""
    data, offsets = flatten_bytes(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES, start=1):
        byte_to_class[list(chars.encode())] = class_id
    class_ids = byte_to_class.take(data)
    n_words = np.diff(words.offsets)
    non_space_bytes = np.maximum(row_sums(~is_space(data), offsets, np.int64), 1)
    counts = (
        np.searchsorted(np.flatnonzero(class_ids == i + 1), offsets)
        for i in range(len(_CHARACTER_CLASSES))
    )

    starts, ends = find_spans((data != 10) & (data != 13), offsets)
    lines = Hashes(hash_spans(data, starts, ends), np.searchsorted(starts, offsets))
    n_lines = np.maximum(np.diff(lines.offsets), 1)
    n_punctuated_lines = row_sums(
        np.isin(data[ends - 1], list(b".!?\"'")), lines.offsets, np.int64
    )
    statistics = (
        *(np.sqrt(np.diff(count) / non_space_bytes) for count in counts),
        np.log1p(n_words) / 10,
        np.log1p(n_words / n_lines) / 8,
        non_space_bytes / np.maximum(n_words, 1) / 15,
        _duplicate_fraction(words),
        _duplicate_fraction(ngram_hashes(words, 3)),
        _duplicate_fraction(lines),
        n_punctuated_lines / n_lines,
    )
    return np.clip(np.column_stack(statistics), 0, 1)


def document_features(texts: pa.Array, *metadata_hashes: pa.Array) -> SparseRows:
    """Build a sparse feature vector for each text. Word features have unit L2 norm regardless of word count."""
    words, n_texts = word_hashes(texts), len(texts)
    statistics = structure_statistics(texts, words)
    knot = np.minimum(statistics * (KNOTS - 1), KNOTS - 2).astype(np.int64)
    upper_weight = statistics * (KNOTS - 1) - knot
    stat_idx = np.broadcast_to(1 + np.arange(_N_STATISTICS) * (1 + KNOTS), knot.shape)
    metadata = [
        _METADATA_FEATURE_OFFSET
        + position * BUCKETS_PER_METADATA_COLUMN
        + hashes.to_numpy() % BUCKETS_PER_METADATA_COLUMN
        for position, hashes in enumerate(metadata_hashes)
    ]
    fixed_indices = np.column_stack(
        [
            np.zeros(n_texts, np.int64),
            *metadata,
            stat_idx,
            stat_idx + 1 + knot,
            stat_idx + 2 + knot,
        ]
    )
    fixed_values = np.column_stack(
        [
            np.ones((n_texts, 1 + len(metadata))),
            statistics,
            1 - upper_weight,
            upper_weight,
        ]
    )

    word_buckets = (mix64(words.values) & np.uint64(WORD_BUCKETS - 1)).astype(np.int32)
    buckets, counts, offsets = row_value_counts(word_buckets, words.offsets)
    weights = np.sqrt(
        counts / np.diff(words.offsets)[offsets_to_row_indices(offsets)],
        dtype=np.float32,
    )
    n_fixed = fixed_indices.shape[1]
    row_starts = np.repeat(offsets[:-1], n_fixed)
    return SparseRows(
        np.insert(buckets + _WORD_FEATURE_OFFSET, row_starts, fixed_indices.ravel()),
        np.insert(weights, row_starts, fixed_values.ravel()),
        offsets + n_fixed * np.arange(n_texts + 1),
    )
