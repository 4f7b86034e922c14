"""Per-column counts and moments of finite values that can be merged without rescanning the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulark.functions.columns import (
    column,
    to_double_array,
    finite,
    lookup_by_position,
    numeric_columns,
    require_columns,
)
from tabulark.functions.percent import add_missing_severity


def column_moments(
    df: DataFrame, cols: Sequence[str], by: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute the moments of each column, optionally grouped by `by`. Supports streaming DataFrames.

    Returns the grouping columns, `column_name`, `n_rows` and `missing_count`, plus `n_finite`, `mean`, `m2` (sum of
    squared deviations), `min_num` and `max_num` over the finite values. Columns are unpivoted before aggregation,
    which keeps the size of the generated code independent of the table width.
    """
    by = by or {}
    require_columns(df, cols)
    values = F.posexplode(to_double_array(df, cols)).alias("position", "value")
    unpivoted_df = df.select(*(key.alias(name) for name, key in by.items()), values)
    moments_df = (
        unpivoted_df.withColumn("number", finite(F.col("value")))
        .groupBy(*by, "position")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(value IS NULL OR isnan(value)) AS missing_count"),
            F.expr("count(number) AS n_finite"),
            F.expr("IF(min(number) = max(number), min(number), avg(number)) AS mean"),
            F.expr(
                "IF(min(number) = max(number), 0, var_pop(number) * count(number)) AS m2"
            ),
            F.expr("min(number) AS min_num"),
            F.expr("max(number) AS max_num"),
        )
    )
    return moments_df.withColumn(
        "column_name", lookup_by_position(cols, "position")
    ).drop("position")


def running_moments(moments_df: DataFrame, period: str) -> DataFrame:
    """Compute cumulative moments by merging each period with all earlier periods.

    Means are centred on the first period's mean to avoid precision loss for values far from zero.
    """
    running_window = Window.partitionBy("column_name").orderBy(period)
    with_origin_df = moments_df.withColumn(
        "origin", F.first("mean", ignorenulls=True).over(running_window)
    )
    n_finite = F.col("n_finite")
    offset = F.col("mean") - F.col("origin")
    running_count = F.sum(n_finite).over(running_window)
    mean_offset = F.try_divide(
        F.sum(n_finite * offset).over(running_window), running_count
    )
    sum_squares = F.sum(F.col("m2") + n_finite * offset * offset).over(running_window)
    return with_origin_df.select(
        period,
        "column_name",
        F.sum("n_rows").over(running_window).alias("n_rows"),
        F.sum("missing_count").over(running_window).alias("missing_count"),
        running_count.alias("n_finite"),
        (F.col("origin") + mean_offset).alias("mean"),
        F.greatest(
            sum_squares - running_count * mean_offset * mean_offset, F.lit(0.0)
        ).alias("m2"),
        F.min("min_num").over(running_window).alias("min_num"),
        F.max("max_num").over(running_window).alias("max_num"),
    )


def summarise_moments(moments_df: DataFrame) -> DataFrame:
    """Add `missing_pct`, `severity` and the sample `stddev`, which is null for fewer than two finite values."""
    return add_missing_severity(moments_df).withColumn(
        "stddev", F.expr("IF(n_finite > 1, sqrt(m2 / (n_finite - 1)), NULL)")
    )


def profile_by_group(df: DataFrame, group_col: str) -> DataFrame:
    """Compute missing counts and statistics of every numeric column for each value of `group_col`, including null.

    Partial aggregation runs before the shuffle, so skewed groups add no extra cost.
    """
    require_columns(df, [group_col])
    summary_df = summarise_moments(
        column_moments(df, numeric_columns(df), {"group": column(group_col)})
    )
    output_cols = (
        "column_name",
        "n_rows",
        "missing_count",
        "missing_pct",
        "mean",
        "stddev",
        "min_num",
        "max_num",
    )
    return summary_df.select(F.col("group").alias(group_col), *output_cols)
