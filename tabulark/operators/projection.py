"""Column projections and row filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.functions.columns import (
    column,
    complete_sql,
    missing_sql,
    numeric_columns,
    quoted,
    require_columns,
)

PREVIEW_ROWS = 20


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select `cols`, deduplicating the names and quoting them to allow special characters."""
    require_columns(df, cols)
    return df.selectExpr(*map(quoted, dict.fromkeys(cols)))


def numeric_projection(df: DataFrame) -> DataFrame:
    """Select the numeric columns usable in charts or as features, in schema order."""
    return project(df, numeric_columns(df))


def complete_cases(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return rows with no null or NaN in `cols`. The `keep` columns are selected first and are not checked."""
    return project(df, [*keep, *cols]).filter(complete_sql(df, cols))


def missing_rows(df: DataFrame, col_name: str) -> DataFrame:
    """Return the full rows where `col_name` is null or NaN."""
    require_columns(df, [col_name])
    return df.filter(missing_sql(df, col_name))


def preview(
    df: DataFrame, n: int = PREVIEW_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows, in a reproducible order if `order_by` is given.

    Only the first sort column is scanned in full. Its `n`-th value then filters the scan of the other columns, which
    lets Parquet skip nearly all row groups.
    """
    if not order_by:
        return df.limit(n)
    require_columns(df, order_by)
    sort_col = column(order_by[0])
    upper_bound = (
        df.select(sort_col).orderBy(sort_col).limit(n).agg(F.max(sort_col)).scalar()
    )
    return (
        df.filter(sort_col.isNull() | (sort_col <= upper_bound))
        .orderBy(*map(quoted, order_by))
        .limit(n)
    )
