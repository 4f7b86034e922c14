"""Equal-width binning in which bin assignment is exactly consistent with the reported edges."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulark.functions.columns import lookup_by_position

DEFAULT_BINS = 50


@dataclass(frozen=True)
class Bins:
    """`count` bins from `lo` to `hi`. Each includes its lower edge, and the last also includes `hi`."""

    lo: float
    hi: float
    count: int = DEFAULT_BINS

    @classmethod
    def spanning(
        cls, min_value: float | None, max_value: float | None, count: int = DEFAULT_BINS
    ) -> "Bins":
        """Create bins from a column's min and max. Constant columns get a unit-wide range; empty ones get [0, 1]."""
        if count < 1:
            raise ValueError(f"at least one bin is needed, not {count}")
        if min_value is None:
            return cls(0.0, 1.0, count)
        margin = 0.5 if min_value == max_value else 0.0
        return cls(min_value - margin, max_value + margin, count)

    @property
    def width(self) -> float:
        return (self.hi - self.lo) / self.count

    @property
    def edges(self) -> list[float]:
        return [
            self.lo,
            *(self.lo + i * self.width for i in range(1, self.count)),
            self.hi,
        ]

    @property
    def well_spaced(self) -> bool:
        """Whether the bin width is finite and large relative to floating-point rounding error."""
        return 16 * math.ulp(max(abs(self.lo), abs(self.hi))) < self.width < math.inf


def bin_index(value: Column, axes: Sequence[Bins], axis: Column) -> Column:
    """Return the bin index of a non-NaN `value` in `axes[axis]`: -1 below the range, `count` above, null for null."""
    lo = lookup_by_position([bins.lo for bins in axes], axis, "double")
    hi = lookup_by_position([bins.hi for bins in axes], axis, "double")
    last_bin = lookup_by_position([bins.count - 1 for bins in axes], axis, "int")
    if all(bins.well_spaced for bins in axes):
        # Division can round a value across an edge, so use it only to find the nearest edge, then compare directly.
        width = lookup_by_position([bins.width for bins in axes], axis, "double")
        edge_index = F.rint((F.least(F.greatest(value, lo), hi) - lo) / width)
        index = edge_index.cast("int") - (value < lo + edge_index * width).cast("int")
    else:
        edges = lookup_by_position(
            [[min(edge, bins.hi) for edge in bins.edges] for bins in axes],
            axis,
            "array<double>",
        )
        index = F.size(F.filter(edges, lambda edge: edge <= value)) - 1
    return F.least(index, last_bin) + (value > hi).cast("int")
