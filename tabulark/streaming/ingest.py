"""Streaming ingestion of CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabulark.frames import repartition_small_scan
from tabulark.plans.ingest import IngestResult, ingest_lines
from tabulark.streaming.jobs import StreamingJob, start


def ingest_stream(
    lines: DataFrame, schema: StructType, output: str, every: str | None = None
) -> StreamingJob[IngestResult]:
    """Append lines that conform to `schema` to the `typed` table under `output`, and the rest to `quarantine`.

    Both tables are partitioned by batch ID. A replayed batch overwrites its own partitions, so writes are idempotent.
    """
    table_paths = (f"{output}/typed", f"{output}/quarantine")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_lines(
            repartition_small_scan(batch),
            schema,
            *(f"{path}/__batch={batch_id}" for path in table_paths),
        )

    def read_result(spark: SparkSession) -> IngestResult:
        return IngestResult(
            *(spark.read.parquet(path).drop("__batch") for path in table_paths)
        )

    return StreamingJob(
        start(lines.writeStream.foreachBatch(ingest_batch), output, every), read_result
    )
