"""Compute pairwise second moments per partition using matrix products on Arrow batches.

Aggregate expressions would need one accumulator per column pair, thousands for a wide table. Entry [i, j] of each
matrix describes column i over the rows where columns i and j are both finite. Each mean is stored as an observed
value (the anchor) plus an offset, which preserves precision for large values and keeps constant columns exact.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = (
    "x int, y int, n_rows bigint, n bigint, co double, "
    "anchor_x double, anchor_y double, offset_x double, offset_y double, m2_x double, m2_y double"
)

# Guards against catastrophic cancellation: recompute a sum of squares if centering shrinks it below this fraction.
_CANCELLATION_LIMIT = 1e-4


def partition_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate batches of `width` numeric columns into one `SCHEMA` row per column pair x <= y."""
    n_rows = 0
    n, anchor, offset, m2, comoment = np.zeros((5, width, width))
    for batch in batches:
        values = np.array(
            [array.to_numpy(zero_copy_only=False) for array in batch.columns],
            dtype=np.float64,
        )
        if values.size == 0:
            continue
        batch_n, batch_anchor, batch_offset, batch_m2, batch_comoment = _batch_moments(
            values
        )
        batch_weight = batch_n / np.maximum(n + batch_n, 1)
        anchor = np.where(n > 0, anchor, batch_anchor)
        delta = (batch_anchor - anchor) + (batch_offset - offset)
        m2 += batch_m2 + n * batch_weight * delta * delta
        comoment += batch_comoment + n * batch_weight * delta * delta.T
        offset += batch_weight * delta
        n += batch_n
        n_rows += batch.num_rows
    x, y = np.triu_indices(width)
    keys_and_counts = [
        x.astype(np.int32),
        y.astype(np.int32),
        np.full(len(x), n_rows, np.int64),
        n[x, y].astype(np.int64),
    ]
    column_stats = [
        stat for matrix in (anchor, offset, m2) for stat in (matrix[x, y], matrix[y, x])
    ]
    yield pa.record_batch(
        [*keys_and_counts, comoment[x, y], *column_stats],
        names=[field.split()[0] for field in SCHEMA.split(",")],
    )


def _batch_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the count, anchor, offset, sum of squared deviations and co-moment of a (columns, rows) array."""
    width, n_rows = values.shape
    is_finite = np.isfinite(values)
    origin = np.where(
        is_finite.any(axis=1), values[np.arange(width), is_finite.argmax(axis=1)], 0.0
    )[:, None]
    centered = np.where(is_finite, values - origin, 0.0)
    products = centered @ centered.T
    if is_finite.all():
        n = np.full((width, width), float(n_rows))
        sums = centered.sum(axis=1)[:, None]
        squares = products.diagonal()[:, None]
    else:
        mask = is_finite.astype(np.float64)
        n = mask @ mask.T
        sums = centered @ mask.T
        squares = (centered * centered) @ mask.T
    offset = sums / np.maximum(n, 1)
    anchor = np.repeat(origin, width, axis=1)
    m2 = squares - sums * offset
    comoment = products - sums * offset.T
    for i, j in np.argwhere((squares > 0) & (m2 < _CANCELLATION_LIMIT * squares)):
        pair = values[[i, j]][:, is_finite[i] & is_finite[j]]
        shifted = pair - pair[:, :1]
        deviations_i, deviations_j = shifted - shifted.mean(axis=1, keepdims=True)
        anchor[i, j], offset[i, j], m2[i, j] = (
            pair[0, 0],
            shifted[0].mean(),
            deviations_i @ deviations_i,
        )
        comoment[i, j] = comoment[j, i] = deviations_i @ deviations_j
    return n, anchor, offset, m2, comoment
