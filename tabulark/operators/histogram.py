"""Histograms as DataFrames. Any number of columns takes two scans: one for the ranges and one for the bin counts."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.errors import InvalidRequestError
from tabulark.frames import create_local_df
from tabulark.functions.bins import DEFAULT_BINS, Bins, bin_index
from tabulark.functions.columns import (
    column,
    to_double_array,
    finite,
    numeric_columns,
    quoted,
    require_numeric,
    sql_array,
)
from tabulark.functions.draws import DEFAULT_SEED
from tabulark.functions.percent import percent
from tabulark.operators.sampling import positional_sample

DEFAULT_SAMPLE_SIZE = 100_000
_VALUES_COL = "__values"


@dataclass(frozen=True)
class Extent:
    """The range and count of a column's finite values, and whether it also contains infinite values."""

    least: float | None
    greatest: float | None
    n_finite: int
    has_infinity: bool

    def bins(self, n_bins: int = DEFAULT_BINS) -> Bins:
        return Bins.spanning(self.least, self.greatest, n_bins)


def column_extents(df: DataFrame, cols: Sequence[str]) -> dict[str, Extent]:
    """Compute the extent of each numeric column in a single scan."""
    require_numeric(df, cols)

    def build_extent_sql(name: str) -> str:
        value = f"double({quoted(name)})"
        finite_value = f"IF(abs({value}) < double('Infinity'), {value}, NULL)"
        return f"struct(min({finite_value}), max({finite_value}), count({finite_value}), count_if(abs({value}) = double('Infinity')) > 0)"

    ((_, extents),) = df.agg(
        F.count("*"), sql_array(map(build_extent_sql, cols))
    ).collect()
    return {name: Extent(*extent) for name, extent in zip(cols, extents, strict=True)}


def unpivot_values(
    df: DataFrame, cols: Iterable[str], *passthrough_cols: Column
) -> DataFrame:
    """Unpivot `cols` to one row per `value` with its column's `position`. Both are null if `cols` is empty.

    The array is built in a separate projection. Otherwise its null checks would be compiled together with all
    downstream work on the values, and tasks would stall on recompilation at each column's first missing value.
    """
    array_df = df.select(
        *passthrough_cols, to_double_array(df, cols).alias(_VALUES_COL)
    )
    # Use an outer explode: with an inner one, Spark would build each array a second time to check its size.
    return array_df.select(
        "*", F.posexplode_outer(_VALUES_COL).alias("position", "value")
    ).drop(_VALUES_COL)


def binned_values(
    df: DataFrame, axes: Mapping[str, Bins], *passthrough_cols: Column
) -> DataFrame:
    """Return one row per non-missing value, with its column's `position` in `axes` and its `bin`."""
    non_missing_df = unpivot_values(df, axes, *passthrough_cols).filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )
    index = (
        bin_index(F.col("value"), list(axes.values()), F.col("position"))
        if axes
        else F.lit(0)
    )
    # Neither key is ever null, but the schema must mark them non-nullable. Otherwise a join on them would recompute
    # each bin for its null check. The streaming state schema also requires a non-nullable position.
    return non_missing_df.withColumns(
        {
            "position": F.coalesce("position", F.lit(0)),
            "bin": F.coalesce(index, F.lit(0)),
        }
    )


def bin_counts(df: DataFrame, axes: Mapping[str, Bins]) -> DataFrame:
    """Return the count `n` for each non-empty (`position`, `bin`). Supports streaming DataFrames."""
    return (
        binned_values(df, axes).groupBy("position", "bin").agg(F.count("*").alias("n"))
    )


def with_empty_bins(
    counts: DataFrame, axes: Mapping[str, Bins], outer_bins: bool = False
) -> DataFrame:
    """Expand counts by `position` and `bin` to `column_name`, `bin`, `bin_lo`, `bin_hi` and zero-filled counts.

    `outer_bins` adds underflow and overflow bins for out-of-range values.
    """
    rows = []
    for position, (name, bins) in enumerate(axes.items()):
        edges = [-math.inf, *bins.edges, math.inf]
        indices = range(-1, bins.count + 1) if outer_bins else range(bins.count)
        rows += [
            (position, name, index, edges[index + 1], edges[index + 2])
            for index in indices
        ]
    schema = "position int, column_name string, bin int, bin_lo double, bin_hi double"
    count_cols = [name for name in counts.columns if name not in ("position", "bin")]
    # The counts are safe to broadcast: they have at most one row per bin, regardless of input size.
    all_bins_df = create_local_df(counts.sparkSession, rows, schema).join(
        F.broadcast(counts), ["position", "bin"], "left"
    )
    return all_bins_df.select(
        "column_name", "bin", "bin_lo", "bin_hi", *count_cols
    ).fillna(0, count_cols)


def histogram(df: DataFrame, col_name: str, bins: int = DEFAULT_BINS) -> DataFrame:
    """Return `bin`, `bin_lo`, `bin_hi` and the count `n` for an entire numeric column. Raise on infinite values."""
    extent = column_extents(df, [col_name])[col_name]
    if extent.has_infinity:
        raise InvalidRequestError(
            "not_finite",
            f"column {col_name!r} holds an infinity, so it has no equal-width bins",
        )
    axes = {col_name: extent.bins(bins)}
    return with_empty_bins(bin_counts(df, axes), axes).drop("column_name")


def histograms(
    df: DataFrame, cols: Sequence[str] | None = None, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a `histogram` per numeric column, keyed by `column_name`, skipping columns with infinite values."""
    extents = column_extents(df, cols or numeric_columns(df))
    axes = {
        name: extent.bins(bins)
        for name, extent in extents.items()
        if not extent.has_infinity
    }
    return with_empty_bins(bin_counts(df, axes), axes)


def histograms_by_label(
    df: DataFrame, cols: Sequence[str], label: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute histograms of finite values for both classes of a 0/1 label, using shared bins.

    Each bin has `n_negative`, `n_positive` and `positive_pct`, which is null if the bin is empty.
    """
    require_numeric(df, [label])
    labelled_df = df.filter(column(label).isin(0, 1))
    axes = {
        name: extent.bins(bins)
        for name, extent in column_extents(labelled_df, cols).items()
    }
    counts_df = (
        binned_values(labelled_df, axes, (column(label) == 1).alias("positive"))
        .groupBy("position", "bin")
        .agg(
            F.expr("count_if(NOT positive) AS n_negative"),
            F.expr("count_if(positive) AS n_positive"),
        )
    )
    positive_pct = percent("n_positive", F.expr("n_negative + n_positive"))
    return with_empty_bins(counts_df, axes).withColumn("positive_pct", positive_pct)


def sampled_histogram(
    df: DataFrame,
    col_name: str,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    bins: int = DEFAULT_BINS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the `histogram` of a uniform sample of up to `sample_size` finite values, binned over the full range."""
    extent = column_extents(df, [col_name])[col_name]
    finite_df = df.select(
        finite(column(col_name).cast("double")).alias("sampled")
    ).dropna()
    axes = {"sampled": extent.bins(bins)}
    sample_df = positional_sample(finite_df, sample_size, seed, n_rows=extent.n_finite)
    return with_empty_bins(bin_counts(sample_df, axes), axes).drop("column_name")
