"""Pearson correlations between numeric columns, computed in a single scan without shuffling the input rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulark.errors import InvalidRequestError
from tabulark.frames import create_positions_df
from tabulark.functions import pair_moments
from tabulark.functions.columns import (
    lookup_by_position,
    numeric_columns,
    require_numeric,
)
from tabulark.operators.projection import complete_cases, project


def resolve_correlation_columns(df: DataFrame, cols: Sequence[str] | None) -> list[str]:
    """Return the deduplicated `cols`, defaulting to all numeric columns. Raise if there are fewer than two."""
    cols = list(dict.fromkeys(cols or numeric_columns(df)))
    require_numeric(df, cols)
    if len(cols) < 2:
        raise InvalidRequestError(
            "bad_column", "a correlation needs at least two numeric columns"
        )
    return cols


def _partition_moments(numeric_df: DataFrame) -> DataFrame:
    # `mapInArrow` cannot resolve column names that contain a dot.
    renamed_df = numeric_df.toDF(
        *(f"c{position}" for position in range(len(numeric_df.columns)))
    )
    return renamed_df.mapInArrow(
        partial(pair_moments.partition_moments, width=len(renamed_df.columns)),
        pair_moments.SCHEMA,
    )


def _pearson(moments_df: DataFrame) -> DataFrame:
    """Merge partial moments into `x`, `y`, `n_rows`, `n` and `pearson`, which is null if either column is constant."""
    # Center means on the anchor of the largest partial aggregate, so a constant column's deltas are exactly zero.
    centered_df = moments_df.selectExpr(
        "*",
        *(
            f"anchor_{a} - max_by(anchor_{a}, n) OVER (PARTITION BY x, y) + offset_{a} AS d{a}"
            for a in "xy"
        ),
    )
    pooled_moments = [
        F.expr(
            f"sum({moment} + n * d{a} * d{b}) - try_divide(sum(n * d{a}) * sum(n * d{b}), sum(n)) AS {moment}"
        )
        for moment, a, b in (("m2_x", "x", "x"), ("m2_y", "y", "y"), ("co", "x", "y"))
    ]
    merged_df = centered_df.groupBy("x", "y").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n").alias("n"), *pooled_moments
    )
    pearson_sql = "IF(m2_x > 0 AND m2_y > 0, greatest(-1, least(1, co / (sqrt(m2_x) * sqrt(m2_y)))), NULL) AS pearson"
    return merged_df.selectExpr("x", "y", "n_rows", "n", pearson_sql)


def _build_correlation_matrix(moments_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Build the full symmetric matrix from the partial moments of complete rows, even if there are no such rows."""
    all_pairs_df = create_positions_df(moments_df.sparkSession, len(cols)).selectExpr(
        "position AS x",
        f"explode(sequence(position, {len(cols) - 1})) AS y",
        "0L AS n_rows",
        "0L AS n",
    )
    pairs_df = _pearson(moments_df.unionByName(all_pairs_df, allowMissingColumns=True))
    symmetric_df = pairs_df.selectExpr(
        "explode(array_distinct(array(x, y))) AS first",
        "x + y AS both",
        "n_rows",
        # Complete rows have no missing values, so n < n_rows means the pair contains an infinite value.
        "CASE WHEN x = y THEN 1 WHEN n = n_rows THEN pearson END AS pearson",
    )
    return symmetric_df.select(
        lookup_by_position(cols, "first").alias("col_x"),
        lookup_by_position(cols, F.expr("both - first")).alias("col_y"),
        "n_rows",
        "pearson",
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return `col_x`, `col_y`, `n_rows` and `pearson` for every ordered pair of numeric columns.

    Rows with a missing value in any of the columns are excluded from all pairs. The diagonal is 1. Off the diagonal,
    `pearson` is null if either column is constant or contains an infinite value, or if fewer than two rows remain.
    """
    cols = resolve_correlation_columns(df, cols)
    return _build_correlation_matrix(_partition_moments(complete_cases(df, cols)), cols)


def top_correlated_pairs(
    df: DataFrame, cols: Sequence[str] | None = None, k: int = 50
) -> DataFrame:
    """Return the top `k` column pairs by absolute correlation, each using all rows where both values are finite.

    The output has `col_x` and `col_y` in name order, a 1-based `rank_no`, `n_rows` and the signed `pearson`.
    """
    cols = sorted(resolve_correlation_columns(df, cols))
    sort_order = [F.abs("pearson").desc(), "x", "y"]
    pairs_df = _pearson(_partition_moments(project(df, cols))).filter(
        "x < y AND pearson IS NOT NULL"
    )
    top_df = pairs_df.orderBy(*sort_order).limit(k)
    return top_df.select(
        lookup_by_position(cols, "x").alias("col_x"),
        lookup_by_position(cols, "y").alias("col_y"),
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank_no"),
        F.col("n").alias("n_rows"),
        "pearson",
    )
