"""Approximate percentiles and distinct counts from mergeable sketches, in one scan and without shuffling input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.frames import create_positions_df
from tabulark.functions.columns import (
    constant_array,
    hashable_sql,
    lookup_by_position,
    missing_sql,
    numeric_columns,
    quoted,
    sql_array,
)

DEFAULT_PERCENTILES = (1, 25, 50, 75, 99)

_TASKS_PER_MERGE = 64


def _aggregate_sketches(
    df: DataFrame, value_exprs: Sequence[str], build_sql: str, merge_sql: str
) -> DataFrame:
    """Return the `position`, non-null count `n` and `sketch` of each SQL expression in `value_exprs`.

    `build_sql` and `merge_sql` are aggregate templates with a `{}` placeholder for the input. Sketches are merged per
    group of partitions and then per column, so no single task receives all the partial sketches.
    """
    sketch_structs = sql_array(
        f"struct({position}, count({expr}), {build_sql.format(expr)})"
        for position, expr in enumerate(value_exprs)
    ).cast("array<struct<position: int, n: bigint, sketch: binary>>")
    partials_df = df.groupBy(
        F.expr(f"spark_partition_id() div {_TASKS_PER_MERGE}")
    ).agg(sketch_structs.alias("columns"))
    # An empty table produces no partial sketches, but each column still needs an output row.
    defaults_df = create_positions_df(df.sparkSession, len(value_exprs)).selectExpr(
        "position", "0L", "binary(NULL)"
    )
    by_column = (
        partials_df.select(F.inline("columns")).union(defaults_df).groupBy("position")
    )
    return by_column.agg(
        F.sum("n").alias("n"), F.expr(merge_sql.format("sketch")).alias("sketch")
    )


def approx_distinct_values(df: DataFrame, size_bits: int = 14) -> DataFrame:
    """Return the non-missing count `n` and a distinct count `estimate` per `column_name`.

    A HyperLogLog sketch with `2 ** size_bits` registers is nearly exact at low cardinality, and by default has a
    standard error of 0.8% at high cardinality. Values are hashed first, so all types are supported and empty strings
    are counted.
    """
    hash_exprs = [
        f"IF({missing_sql(df, name)}, NULL, xxhash64({hashable_sql(df, name)}))"
        for name in df.columns
    ]
    sketches_df = _aggregate_sketches(
        df, hash_exprs, f"hll_sketch_agg({{}}, {size_bits})", "hll_union_agg({})"
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), "n")
    return sketches_df.select(
        lookup_by_position(df.columns, "position").alias("column_name"),
        "n",
        estimate.alias("estimate"),
    )


def approx_percentiles(
    df: DataFrame,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    sketch_size: int = 16_384,
) -> DataFrame:
    """Return the non-missing count `n` and a percentile `estimate` per numeric `column_name` and `pct`.

    The estimate is a value from the column, or null if it has none. It comes from a KLL sketch, which is exact up to
    `sketch_size` values and uses randomized compaction beyond that. At the default size the rank has a standard error
    below 0.01% of `n`, so an error of 0.1% is more than ten standard deviations.
    """
    cols = numeric_columns(df)
    ranks_sql = ", ".join(f"{pct / 100}D" for pct in percentiles)
    value_exprs = [f"nanvl(double({quoted(name)}), NULL)" for name in cols]
    build_sql, merge_sql = (
        f"kll_{step}_agg_double({{}}, {sketch_size})" for step in ("sketch", "merge")
    )
    quantiles_df = (
        _aggregate_sketches(df, value_exprs, build_sql, merge_sql)
        .withColumn(
            "estimates",
            F.expr(
                f"IF(n > 0, kll_sketch_get_quantile_double(sketch, array({ranks_sql})), NULL)"
            ),
        )
        .select(
            "position",
            "n",
            "estimates",
            F.posexplode(constant_array(percentiles, "int")).alias("slot", "pct"),
        )
    )
    return quantiles_df.select(
        lookup_by_position(cols, "position").alias("column_name"),
        "pct",
        "n",
        F.get("estimates", "slot").alias("estimate"),
    )
