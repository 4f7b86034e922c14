"""Small helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def create_positions_df(spark: SparkSession, count: int) -> DataFrame:
    """Create a DataFrame with one row per `position` from 0 to `count` - 1."""
    return spark.range(count, numPartitions=1).selectExpr("int(id) AS position")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def get_parallelism(df: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's SparkContext."""
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row work. Larger scans are unchanged."""
    parallelism = get_parallelism(df)
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
