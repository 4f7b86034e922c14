"""Profile missing values per column, per table and by co-occurrence pattern."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.frames import create_local_df
from tabulark.functions.columns import (
    complete_sql,
    lookup_by_position,
    missing_sql,
    numeric_columns,
    require_columns,
    sql_array,
)
from tabulark.functions.percent import add_missing_severity, percent
from tabulark.sources.storage import checkpoint


def _missing_counts(df: DataFrame, cols: Sequence[str]) -> Column:
    return sql_array(f"count_if({missing_sql(df, name)})" for name in cols)


def missing_profile(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    by: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count each column's null and NaN values in one scan and assign a severity, optionally grouped by `by`.

    Returns the grouping columns, then `column_name`, `ordinal`, `n_rows`, `missing_count`, `missing_pct` and
    `severity`. Supports streaming DataFrames.
    """
    cols, by = cols or df.columns, by or {}
    require_columns(df, cols)
    counts_df = df.groupBy(*(key.alias(name) for name, key in by.items())).agg(
        F.count("*").alias("n_rows"), _missing_counts(df, cols).alias("counts")
    )
    profile_df = counts_df.select(
        *by, "n_rows", F.posexplode("counts").alias("position", "missing_count")
    ).select(
        *by,
        lookup_by_position(cols, "position").alias("column_name"),
        (F.col("position") + 1).alias("ordinal"),
        "n_rows",
        "missing_count",
    )
    return add_missing_severity(profile_df)


def table_overview(df: DataFrame) -> DataFrame:
    """Return one row of table-level counts. `n_columns_with_missing` includes columns with even one missing value."""
    totals_df = df.agg(
        F.count("*").alias("n_rows"),
        _missing_counts(df, df.columns).alias("counts"),
        F.expr(f"count_if({complete_sql(df, df.columns)})").alias("n_complete_rows"),
    )
    return totals_df.select(
        "n_rows",
        F.lit(len(df.columns)).alias("n_columns"),
        F.lit(len(numeric_columns(df))).alias("n_numeric_columns"),
        F.size(F.array_remove("counts", 0)).alias("n_columns_with_missing"),
        "n_complete_rows",
    )


def _count_missing_patterns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return `n_rows` per missing-value pattern, where `gaps` holds the positions in `cols` that are missing."""
    positions_sql = ", ".join(
        f"IF({missing_sql(df, name)}, '{i}', NULL)" for i, name in enumerate(cols)
    )
    patterns_df = df.groupBy(
        F.expr(f"concat_ws(',', {positions_sql})").alias("gaps")
    ).agg(F.count("*").alias("n_rows"))
    return patterns_df.withColumn(
        "gaps", F.array_remove(F.split("gaps", ","), "").cast("array<int>")
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Return each observed combination of missing columns as `gap_pattern`, with `n_missing`, `n_rows` and `pct`."""
    missing_cols = F.transform(
        "gaps", lambda position: lookup_by_position(df.columns, position)
    )
    return _count_missing_patterns(df, df.columns).select(
        F.array_join(missing_cols, ",").alias("gap_pattern"),
        F.size("gaps").alias("n_missing"),
        "n_rows",
        percent("n_rows", F.lit(df.count())).alias("pct"),
    )


def complete_case_recovery(
    df: DataFrame, cols: Sequence[str], steps: int = 10
) -> DataFrame:
    """Greedily drop the column that recovers the most complete rows at each step, breaking ties by ascending name.

    The table is scanned once to count rows per missing-value pattern. Only patterns with at most two remaining
    missing columns can become complete within two steps, so each pass over the counts collects those (at most one
    per column pair) and computes two steps. Returns `step_no`, `dropped_column`, `rows_gained` and `complete_rows`.
    """
    require_columns(df, cols)
    cols = sorted(set(cols))
    steps = min(steps, len(cols))
    patterns_df = checkpoint(
        _count_missing_patterns(df, cols).filter(F.size("gaps") <= steps)
    )
    dropped, report_rows = [], []
    for step in range(steps):
        if step % 2 == 0:
            near_complete_patterns = _collect_near_complete_patterns(
                patterns_df, dropped
            )
        rows_gained = {
            position: 0 for position in range(len(cols)) if position not in dropped
        }
        n_complete = 0
        for missing_positions, n_rows in near_complete_patterns:
            remaining_missing = [
                position for position in missing_positions if position in rows_gained
            ]
            if not remaining_missing:
                n_complete += n_rows
            elif len(remaining_missing) == 1:
                rows_gained[remaining_missing[0]] += n_rows
        best = max(rows_gained, key=rows_gained.get)
        dropped.append(best)
        report_rows.append(
            (step + 1, cols[best], rows_gained[best], n_complete + rows_gained[best])
        )
    schema = (
        "step_no int, dropped_column string, rows_gained bigint, complete_rows bigint"
    )
    return create_local_df(df.sparkSession, report_rows, schema)


def _collect_near_complete_patterns(
    patterns_df: DataFrame, dropped: list[int]
) -> list[tuple[list[int], int]]:
    remaining_missing = F.array_except("gaps", F.lit(dropped).cast("array<int>"))
    return (
        patterns_df.filter(F.size(remaining_missing) <= 2)
        .groupBy(remaining_missing)
        .agg(F.sum("n_rows"))
        .collect()
    )
