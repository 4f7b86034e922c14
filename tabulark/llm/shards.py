"""Range partitioning of rows into ordered shards, and manifests of the output files."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import lookup_by_position
from tabulark.llm.tasks import get_shuffle_partitions
from tabulark.sources.storage import exists, glob_escape, qualify_path

SAMPLES_PER_SHARD = 32
MAX_SHARDS = 100_000

_MANIFEST_DIR = "manifest"


def compute_shard_bounds(
    docs: DataFrame, weight: Column, shard_weight: int
) -> np.ndarray:
    """Compute the `doc_id` boundaries that give each shard a total weight of about `shard_weight`.

    Uses a weighted sample of ids, like Spark's range partitioner, but samples by hash so the bounds are deterministic
    and independent of the input partitioning. The shard count is capped at `MAX_SHARDS`, after which shards get larger.
    """
    uniform = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52
    priorities_df = docs.select(
        F.col("doc_id").cast("long"),
        (uniform / F.greatest(weight, F.lit(1))).alias("priority"),
    )
    sample_df = priorities_df.filter(
        F.col("doc_id").isNotNull()
        & (F.col("priority") < SAMPLES_PER_SHARD / shard_weight)
    )
    sample_df = sample_df.groupBy("doc_id").agg(F.min("priority").alias("priority"))
    ids = (
        sample_df.orderBy("priority", "doc_id")
        .limit(SAMPLES_PER_SHARD * MAX_SHARDS)
        .toArrow()["doc_id"]
        .to_numpy()
    )
    n_shards = max(1, round(len(ids) / SAMPLES_PER_SHARD))
    return np.sort(ids)[np.arange(1, n_shards) * len(ids) // n_shards]


def shard_number(doc_id: Column, bounds: np.ndarray) -> Column:
    """Count the ascending `bounds` that are <= `doc_id`, using binary search in the JVM. Null ids map to shard 0."""

    def search_step(acc: Column, step: Column) -> Column:
        return F.when(
            lookup_by_position(bounds.tolist(), acc + step - 1, "long") <= doc_id,
            acc + step,
        ).otherwise(acc)

    steps = [2**power for power in range(len(bounds).bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), search_step)


def partition_into_shards(
    docs: DataFrame, bounds: np.ndarray, tie_break: Column
) -> DataFrame:
    """Repartition `docs` into one partition per shard, sorted by ascending `doc_id` (nulls first), then `tie_break`."""
    sharded_df = docs.withColumn(
        "shard", shard_number(F.col("doc_id").cast("long"), bounds)
    )
    return sharded_df.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions(
        "doc_id", tie_break
    )


def resolve_new_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, raising `FileExistsError` if it already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already; choose a new folder")
    return qualify_path(spark, path)


def write_manifest(files_df: DataFrame, directory: str) -> DataFrame:
    """Trigger the file writes in `files_df` and save the manifest. It is committed last, marking the output complete."""
    files_df.write.parquet(f"{directory}/{_MANIFEST_DIR}")
    return read_manifest(files_df.sparkSession, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the file manifest of a fully written output directory."""
    return spark.read.parquet(f"{glob_escape(directory)}/{_MANIFEST_DIR}")


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a short list of large files evenly; Spark would otherwise process so few rows in a single task."""
    return files_df.repartition(get_shuffle_partitions(files_df))
