"""Readers for Parquet tables stored in a data directory as ``<name>.parquet``, either a file or a directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabulark.session import map_jobs
from tabulark.sources.storage import glob_escape

BATCH_BYTES_PER_CORE = 512 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the given tables keyed by name, reading their schemas concurrently."""
    return dict(
        zip(
            names,
            map_jobs(spark, lambda name: read_table(spark, data_dir, name), names),
            strict=True,
        )
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. Micro-batches are sized to the cluster to limit reprocessing after a restart."""
    return (
        spark.readStream.schema(read_table(spark, data_dir, name).schema).option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        # The file source requires a literal path to be a directory, but a glob can also match a single file.
        .parquet(f"{glob_escape(data_dir)}/{{{name}.parquet}}")
    )
