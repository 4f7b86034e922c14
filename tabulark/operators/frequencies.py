"""Most frequent values of categorical columns, which have no histogram."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from tabulark.functions.columns import (
    columns_of_type,
    lookup_by_position,
    quoted,
    sql_array,
)
from tabulark.functions.percent import percent


def top_values(df: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent values of each string or boolean column, breaking ties by ascending value.

    The output has `column_name`, `rank_no`, `value`, its exact count `n` and its `pct` of all rows. Spark limits each
    partition of the counts to `k` rows per column before ranking, so a high-cardinality column is never sorted
    in a single task.
    """
    cols = columns_of_type(df, (StringType, BooleanType))
    values = sql_array(f"string({quoted(name)})" for name in cols).cast("array<string>")
    counts_df = (
        df.select(F.posexplode(values).alias("position", "value"))
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .agg(F.count("*").alias("n"))
    )
    rank_window = Window.partitionBy("position").orderBy(F.desc("n"), "value")
    top_df = counts_df.withColumn("rank_no", F.row_number().over(rank_window)).filter(
        F.col("rank_no") <= k
    )
    pct = percent("n", F.lit(df.count()))
    return top_df.select(
        lookup_by_position(cols, "position").alias("column_name"),
        "rank_no",
        "value",
        "n",
        pct.alias("pct"),
    )
