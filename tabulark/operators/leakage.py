"""Detect label leakage in numeric columns.

With rows sorted by a column's value, define the cumulative difference as the running count of 0 labels minus that of
1 labels. Predicting 0 up to a threshold and 1 above it classifies `ones + cum_diff` rows correctly, and the inverse
rule `zeros - cum_diff`. The best threshold is therefore at the maximum or minimum of the cumulative difference.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tabulark.frames import create_local_df
from tabulark.functions.bins import Bins
from tabulark.functions.columns import (
    column,
    lookup_by_position,
    numeric_columns,
    quoted,
    require_numeric,
    sql_array,
)
from tabulark.functions.percent import percent
from tabulark.operators.histogram import binned_values, column_extents

_COARSE_BINS = 512
_MAX_EXACT_DOUBLE_INT = 2**53


def label_leak_check(df: DataFrame, label: str) -> DataFrame:
    """Measure how well a single threshold on each other numeric column can predict a binary (0/1) label.

    Returns `column_name`, `n`, `best_correct`, `majority_correct`, `accuracy`, and `leaks`, which is true if both
    classes are present and a threshold separates them perfectly.

    The result is exact and avoids a global sort. A histogram gives the cumulative difference at each bin edge, and
    individual values are examined only in bins with enough rows of one class to improve on the best edge.
    """
    require_numeric(df, [label])
    labelled_df = df.filter(column(label).isin(0, 1))
    positive = (column(label) == 1).alias("positive")
    extents = column_extents(
        labelled_df, [name for name in numeric_columns(df) if name != label]
    )
    axes = {name: extent.bins(_COARSE_BINS) for name, extent in extents.items()}
    bin_stats_df = (
        binned_values(labelled_df, axes, positive)
        .groupBy("position", "bin")
        .agg(
            F.expr("count_if(NOT positive) AS zeros"),
            F.expr("count_if(positive) AS ones"),
            F.expr("min(value) AS lo"),
            F.expr("max(value) AS hi"),
        )
    )
    searches = {name: _ThresholdSearch([]) for name in axes}
    for position, bins in groupby(
        sorted(bin_stats_df.collect()), key=lambda row: row.position
    ):
        searches[list(axes)[position]] = _ThresholdSearch(list(bins))
    if pending := {
        name: search for name, search in searches.items() if search.open_bins
    }:
        for block in sorted(
            _aggregate_candidate_blocks(labelled_df, positive, axes, pending).collect()
        ):
            pending[block.column_name].follow(block)
    result_df = create_local_df(
        df.sparkSession,
        [
            (name, s.zeros + s.ones, s.best, max(s.zeros, s.ones))
            for name, s in searches.items()
        ],
        "column_name string, n bigint, best_correct bigint, majority_correct bigint",
    )
    leaks = F.expr("best_correct = n AND best_correct > majority_correct")
    return result_df.withColumns(
        {"accuracy": percent("best_correct", "n"), "leaks": leaks}
    )


class _ThresholdSearch:
    """State of the threshold search for one column.

    `best` is the highest count of correct predictions so far. `open_bins` maps each bin that may contain a better
    threshold to its current cumulative difference.
    """

    def __init__(self, bins: Sequence[Row]):
        self.zeros = sum(row.zeros for row in bins)
        self.ones = sum(row.ones for row in bins)
        cum_diffs = list(accumulate((row.zeros - row.ones for row in bins), initial=0))
        self.best = self._correct(max(cum_diffs), min(cum_diffs))
        self.open_bins = {
            row.bin: cum_diff
            for row, cum_diff in zip(bins, cum_diffs, strict=False)
            if (row.lo < row.hi or _MAX_EXACT_DOUBLE_INT <= abs(row.lo) < math.inf)
            and self._correct(cum_diff + row.zeros, cum_diff - row.ones) > self.best
        }

    def follow(self, block: Row) -> None:
        """Update the search with the next block of values from a candidate bin."""
        cum_diff = self.open_bins[block.bin]
        self.best = max(
            self.best, self._correct(cum_diff + block.highest, cum_diff + block.lowest)
        )
        self.open_bins[block.bin] += block.gain

    def _correct(self, max_cum_diff: int, min_cum_diff: int) -> int:
        return max(self.ones + max_cum_diff, self.zeros - min_cum_diff)


def _aggregate_candidate_blocks(
    labelled_df: DataFrame,
    positive: Column,
    axes: Mapping[str, Bins],
    searches: Mapping[str, _ThresholdSearch],
) -> DataFrame:
    """Return the final (`gain`), `highest` and `lowest` cumulative difference of each block, relative to its start.

    A single outlier can skew nearly all values into one bin, so the values are range-partitioned into blocks. The
    result size is bounded by the number of candidate bins plus the number of partitions.
    """
    bin_masks = [
        [index in search.open_bins for index in range(_COARSE_BINS)]
        for search in searches.values()
    ]
    residuals = sql_array(
        _rounding_residual_sql(labelled_df, name) for name in searches
    ).alias("residues")
    sort_cols = ("position", "bin", "value", "residue")
    diffs_df = (
        binned_values(
            labelled_df, {name: axes[name] for name in searches}, positive, residuals
        )
        .filter(
            F.get(lookup_by_position(bin_masks, "position", "array<boolean>"), "bin")
        )
        .withColumn("residue", F.get("residues", "position"))
        .groupBy(*sort_cols)
        .agg(F.expr("sum(IF(positive, -1, 1)) AS gain"))
    )
    block_window = Window.partitionBy("position", "bin", "block").orderBy(
        "value", "residue"
    )
    blocks_df = (
        diffs_df.repartitionByRange(*sort_cols)
        .withColumn("block", F.spark_partition_id())
        .withColumn(
            "lead",
            F.sum("gain").over(
                block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .groupBy("position", "bin", "block")
        .agg(
            F.sum("gain").alias("gain"),
            F.max("lead").alias("highest"),
            F.min("lead").alias("lowest"),
        )
    )
    return blocks_df.withColumn(
        "column_name", lookup_by_position(list(searches), "position")
    )


def _rounding_residual_sql(df: DataFrame, name: str) -> str:
    """Return SQL for a tie-breaker that orders distinct bigints that round to the same double."""
    return quoted(name) if isinstance(df.schema[name].dataType, LongType) else "0L"
