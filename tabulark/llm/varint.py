"""Stream VByte encoding: byte-aligned variable-length integers with separate control and data streams.

Each value takes one to four little-endian data bytes. A control byte stores the byte length minus one of four values,
two bits each, least significant bits first. Every row starts at a new control byte and is zero-padded to a multiple
of four values, so encoded rows can be sliced, reordered and concatenated without decoding them.
"""

from typing import NamedTuple

import numpy as np

from tabulark.llm.arrays import lengths_to_offsets, concat_ranges

# Lookup tables by control byte: the lengths of its four values, and which of their sixteen bytes are stored.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTE_MASK = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
_GROUP_BYTES = _LENGTHS.sum(axis=1)


class EncodedRows(NamedTuple):
    """Control and data bytes for a batch of rows, with the row offsets into each stream."""

    control: np.ndarray
    control_offsets: np.ndarray
    data: np.ndarray
    data_offsets: np.ndarray


def encode_rows(values: np.ndarray, offsets: np.ndarray) -> EncodedRows:
    """Encode rows of unsigned 32-bit `values`, delimited by `offsets`."""
    lengths = np.diff(offsets)
    padded = np.insert(
        values.astype("<u4", copy=False), np.repeat(offsets[1:], -lengths % 4), 0
    )
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)).reshape(
        -1, 4
    )
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = padded.view(np.uint8).compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel()
    )
    control_offsets = lengths_to_offsets((lengths + 3) // 4)
    return EncodedRows(
        control,
        control_offsets,
        data,
        lengths_to_offsets(_GROUP_BYTES[control])[control_offsets],
    )


def decode_rows(
    control: np.ndarray, data: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode consecutive rows of the given `lengths` into a flat array, using one table lookup per control byte."""
    unpacked = np.zeros(16 * len(control), np.uint8)
    unpacked[np.flatnonzero(_STORED_BYTE_MASK.take(control, axis=0))] = data
    padding = -lengths % 4
    return np.delete(
        unpacked.view("<u4"),
        concat_ranges(lengths_to_offsets(lengths + padding)[1:] - padding, padding),
    )
