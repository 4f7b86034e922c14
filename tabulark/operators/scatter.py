"""Prepare scatter plot data as sampled points or as a 2D histogram of all points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.functions.bins import DEFAULT_BINS, bin_index
from tabulark.functions.columns import (
    finite,
    lookup_by_position,
    quoted,
    require_numeric,
)
from tabulark.functions.draws import DEFAULT_SEED
from tabulark.operators.histogram import column_extents
from tabulark.operators.projection import complete_cases
from tabulark.operators.sampling import exact_sample, positional_sample

MAX_POINTS = 50_000


def _select_points(df: DataFrame, x: str, y: str, key: Sequence[str] = ()) -> DataFrame:
    require_numeric(df, [x, y])
    return complete_cases(df, [x, y], key).selectExpr(
        *map(quoted, key), f"double({quoted(x)}) AS x", f"double({quoted(y)}) AS y"
    )


def scatter_points(
    df: DataFrame,
    x: str,
    y: str,
    max_points: int = MAX_POINTS,
    key: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    n_points: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sample up to `max_points` complete points, returning the `key` and `keep` columns, then `x` and `y` as doubles.

    Sampling is random and includes duplicates, so it is not biased towards the first rows of a sorted table and
    frequent points keep their weight. It happens during the scan and is reproducible across runs. With a `key` it is
    also independent of partitioning and row order, at the cost of a second pass. The same column may be used for
    both axes. Pass `n_points` if the number of complete points is already known.
    """
    sample_fn = exact_sample if key else positional_sample
    return sample_fn(
        _select_points(df, x, y, [*key, *keep]), max_points, seed, n_points
    )


def scatter_density(
    df: DataFrame, x: str, y: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count the finite points in each non-empty grid cell. Returns `x_bin`, `y_bin`, `x_lo`, `y_lo` and `n`."""
    points_df = _select_points(df, x, y).filter(
        finite(F.col("x")).isNotNull() & finite(F.col("y")).isNotNull()
    )
    axes = {
        axis: extent.bins(bins)
        for axis, extent in column_extents(points_df, ["x", "y"]).items()
    }
    bin_cols = [
        bin_index(F.col(axis), [axes[axis]], F.lit(0)).alias(f"{axis}_bin")
        for axis in axes
    ]
    lower_edges = [
        lookup_by_position(axes[axis].edges, f"{axis}_bin", "double").alias(
            f"{axis}_lo"
        )
        for axis in axes
    ]
    return (
        points_df.groupBy(*bin_cols)
        .agg(F.count("*").alias("n"))
        .select("x_bin", "y_bin", *lower_edges, "n")
    )
