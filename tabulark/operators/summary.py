"""Schema reports and per-column summary statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabulark.frames import create_local_df
from tabulark.functions.columns import (
    NUMERIC_TYPES,
    column,
    columns_of_type,
    to_double_array,
    lookup_by_position,
    sql_array,
    make_unique_names,
)
from tabulark.functions.percent import add_missing_severity
from tabulark.operators.projection import project

STATISTICS = ("n", "mean", "stddev", "min_num", "max_num", "min_str", "max_str")

_OFFSET_SAMPLE_ROWS = 20
_PADDED_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def schema_report(df: DataFrame) -> DataFrame:
    """Return `ordinal` (1-based), `column_name`, `data_type`, `nullable` and `is_numeric` per column without a scan."""
    rows = [
        (
            ordinal,
            field.name,
            field.dataType.simpleString(),
            field.nullable,
            isinstance(field.dataType, NUMERIC_TYPES),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    schema = "ordinal int, column_name string, data_type string, nullable boolean, is_numeric boolean"
    return create_local_df(df.sparkSession, rows, schema)


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its `ordinal`, name, type, missing-value metrics, severity and `STATISTICS`.

    `n` counts non-null values, including NaN. Any NaN propagates to the mean, standard deviation and maximum so that
    it cannot go unnoticed. String columns get a min and max by code point, and a mean and standard deviation over
    the values that parse as numbers. Columns that are neither numeric nor string have null statistics.

    Each column is read once. String columns are aggregated separately because Spark cannot use codegen for an
    aggregation with a string buffer, which would make all the other aggregates several times slower.
    """
    original_names, df = df.columns, df.toDF(*make_unique_names(df.columns))
    string_cols = columns_of_type(df, StringType)
    stats_df = _compute_non_string_stats(
        df, [name for name in df.columns if name not in string_cols]
    )
    if string_cols:
        stats_df = stats_df.unionByName(
            _compute_string_stats(df, string_cols), allowMissingColumns=True
        )
    return add_missing_severity(stats_df).select(
        "ordinal",
        lookup_by_position(original_names, F.expr("ordinal - 1")).alias("column_name"),
        lookup_by_position(
            [field.dataType.simpleString() for field in df.schema],
            F.expr("ordinal - 1"),
        ).alias("data_type"),
        *("n_rows", "missing_count", "missing_pct", "severity"),
        *STATISTICS,
    )


def describe_stats(df: DataFrame) -> DataFrame:
    """Return `column_name` and the `STATISTICS` from `column_profile` for every numeric and string column."""
    original_names = dict(zip(make_unique_names(df.columns), df.columns, strict=True))
    renamed_df = df.toDF(*original_names)
    cols = columns_of_type(renamed_df, (NumericType, StringType)) or renamed_df.columns
    selected_df = project(renamed_df, cols).toDF(*map(original_names.get, cols))
    return (
        column_profile(selected_df)
        .filter("n IS NOT NULL")
        .select("column_name", *STATISTICS)
    )


def _compute_non_string_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    aggregates_df = (
        df.select(F.posexplode(to_double_array(df, cols)).alias("position", "value"))
        .withColumn(
            "origin",
            lookup_by_position(_get_centering_offsets(df, cols), "position", "double"),
        )
        .groupBy("position")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(*) - count(nanvl(value, NULL)) AS missing_count"),
            F.expr("count(value) AS n"),
            F.expr(
                "struct(avg(value) AS mean, stddev_samp(value - origin) AS stddev, min(value) AS min_num, "
                "max(value) AS max_num, string(NULL) AS min_str, string(NULL) AS max_str) AS statistics"
            ),
        )
    )
    numeric_cols = columns_of_type(df, NumericType)
    metadata_df = create_local_df(
        df.sparkSession,
        [
            (position, df.columns.index(name) + 1, name in numeric_cols)
            for position, name in enumerate(cols)
        ],
        "position int, ordinal int, is_number boolean",
    )
    # The aggregates have one row per column, or no rows if the table is empty.
    stats_df = metadata_df.join(
        F.broadcast(aggregates_df), "position", "left"
    ).selectExpr(
        "ordinal",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(missing_count, 0) AS missing_count",
        "IF(is_number, coalesce(n, 0), NULL) AS n",
        "IF(is_number, statistics, NULL) AS statistics",
    )
    return stats_df.selectExpr("* EXCEPT (statistics)", "statistics.*")


def _get_centering_offsets(df: DataFrame, cols: Sequence[str]) -> list[float]:
    """Pick an offset per column from the first rows to keep stddev numerically stable for large values such as IDs."""
    first_rows = [
        values
        for (values,) in df.select(to_double_array(df, cols)).take(_OFFSET_SAMPLE_ROWS)
    ]
    return [
        next((row[i] for row in first_rows if row[i] and math.isfinite(row[i])), 0.0)
        for i in range(len(cols))
    ]


def _compute_string_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    string_cols = [column(name) for name in cols]
    parsed_cols = [
        F.when(col.rlike(_PADDED_NUMBER_PATTERN), col.try_cast("double"))
        for col in string_cols
    ]
    parsed_df = df.select(*string_cols, *parsed_cols).toDF(
        *(f"{prefix}{i}" for prefix in ("text", "number") for i in range(len(cols)))
    )
    stats_structs = sql_array(
        f"struct({df.columns.index(name) + 1} AS ordinal, count(*) AS n_rows, "
        f"count(*) - count(text{i}) AS missing_count, count(text{i}) AS n, avg(number{i}) AS mean, "
        f"stddev_samp(number{i}) AS stddev, min(text{i}) AS min_str, max(text{i}) AS max_str)"
        for i, name in enumerate(cols)
    )
    return parsed_df.agg(stats_structs.alias("columns")).select(F.inline("columns"))
