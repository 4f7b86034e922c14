"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabulark.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    row_value_counts,
    mix64,
)

_ORDER_FACTOR = np.uint64(0xD6E8FEB86659FD93)


class Hashes(NamedTuple):
    """A flat array of hashes for a batch of texts, with each text's offset into it."""

    values: np.ndarray
    offsets: np.ndarray


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each non-empty span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def read_blocks(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        excess_bits = 8 * np.maximum(positions + 8 - limits, 0)
        return uint64_view[positions] << excess_bits.view(np.uint64)

    lengths = ends - starts
    hashes = mix64(read_blocks(starts, ends)) + lengths.view(np.uint64) * _ORDER_FACTOR
    long_spans = np.flatnonzero(lengths > 8)
    n_blocks = (lengths[long_spans] - 1) // 8
    block_ids = concat_ranges(np.ones_like(n_blocks), n_blocks)
    tails = read_blocks(
        np.repeat(starts[long_spans], n_blocks) + 8 * block_ids,
        np.repeat(ends[long_spans], n_blocks),
    )
    hashes[long_spans] += row_sums(
        mix64(tails ^ mix64(block_ids)), lengths_to_offsets(n_blocks)
    )
    return hashes


def find_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values, splitting runs at `offsets`."""
    before = np.concatenate([[False], mask])
    after = np.concatenate([mask, [False]])
    is_boundary = before != after
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def word_hashes(texts: pa.Array) -> Hashes:
    """Tokenize each text on ASCII whitespace, lowercase A-Z, and return the word hashes in order."""
    data, offsets = flatten_bytes(texts)
    starts, ends = find_spans(~is_space(data), offsets)
    lowercased = data | (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32)
    return Hashes(
        hash_spans(lowercased, starts, ends), np.searchsorted(starts, offsets)
    )


def ngram_hashes(words: Hashes, size: int) -> Hashes:
    """Hash each n-gram of `size` words in order. A shorter text yields a single hash, or none if it has no words."""
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - size + 1, n_words > 0)
    padded = np.concatenate([words.values, np.zeros(size, np.uint64)])
    rolling_hashes = np.zeros(len(words.values), np.uint64)
    text_hashes = np.zeros(len(n_words), np.uint64)
    for length in range(1, size + 1):
        rolling_hashes *= _ORDER_FACTOR
        rolling_hashes += padded[length - 1 : length - 1 + len(rolling_hashes)]
        text_hashes[n_words == length] = rolling_hashes[
            words.offsets[:-1][n_words == length]
        ]
    is_short = (n_words > 0) & (n_words < size)
    rolling_hashes[words.offsets[:-1][is_short]] = text_hashes[is_short]
    return Hashes(
        mix64(rolling_hashes[concat_ranges(words.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def shingle_sets(texts: pa.Array, size: int) -> Hashes:
    """Return the distinct hashes of each text's `size`-word shingles, in ascending order."""
    values, _, offsets = row_value_counts(*ngram_hashes(word_hashes(texts), size))
    return Hashes(values, offsets)
