"""Helpers for running streaming jobs. Each job checkpoints to its output directory and resumes from it on restart.

`every` is the trigger interval, such as ``"1 minute"``. Without it, a job processes the available data and stops.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabulark.errors import UnreadableSourceError
from tabulark.session import child_session
from tabulark.sources.storage import Journal, glob_escape, write_table

_VERSIONS_DIR = "published"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

T = TypeVar("T")


@dataclass(frozen=True)
class StreamingJob(Generic[T]):
    """A running `query` and a `read` function that returns its current output."""

    query: StreamingQuery
    read: Callable[[SparkSession], T]

    def result(self, spark: SparkSession) -> T:
        """Wait for the query to terminate, then read its output using `spark`."""
        self.query.awaitTermination()
        return self.read(spark)


def small_state_session(spark: SparkSession) -> SparkSession:
    """Create a session for low-cardinality aggregations.

    It uses few shuffle partitions, because each partition commits state files in every micro-batch.
    """
    return child_session(
        spark,
        {
            _SHUFFLE_PARTITIONS_KEY: str(
                max(2, spark.sparkContext.defaultParallelism // 16)
            )
        },
    )


def large_state_session(spark: SparkSession) -> SparkSession:
    """Create a session for state that grows with the input, stored on disk in RocksDB with one partition per core.

    A query's partition count is fixed on its first run, so the existing setting is kept under dynamic allocation,
    where the cluster may scale up later.
    """
    conf = dict(_ROCKSDB_CONF)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        conf[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    return child_session(spark, conf)


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start or resume a query with its checkpoint location under `output`."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def publish(
    aggregate: DataFrame,
    output: str,
    every: str | None,
    finalise: Callable[[DataFrame], DataFrame] = lambda state: state,
) -> StreamingJob[DataFrame]:
    """After each micro-batch, apply `finalise` to the full aggregate and publish it as a new version under `output`.

    Running totals are kept in Spark's state store, and a replayed batch publishes the same table, so each row is
    counted exactly once. No watermark is set, so late data is never dropped. Read the result with `published`.
    """
    versions = Journal(aggregate.sparkSession, f"{output}/{_VERSIONS_DIR}")

    def write_version(state: DataFrame, batch_id: int) -> None:
        with versions.append(batch_id) as version_dir:
            write_table(finalise(state), version_dir)

    query = start(
        aggregate.writeStream.outputMode("complete").foreachBatch(write_version),
        output,
        every,
    )
    return StreamingJob(query, lambda spark: published(spark, output))


def published(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest committed version under `output`. Safe to call while the job is writing or after it fails."""
    versions = Journal(spark, f"{output}/{_VERSIONS_DIR}").entries()
    if not versions:
        raise UnreadableSourceError(f"nothing has been published at {output} yet")
    return spark.read.parquet(glob_escape(versions[-1]))
