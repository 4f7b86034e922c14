"""Helpers for running vectorised Python in Spark tasks with bounded memory."""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

SLICE_BYTES = 2 * 2**20

T = TypeVar("T")
Rows = TypeVar("Rows", pa.RecordBatch, pa.StructArray)
Records = TypeVar("Records", pa.RecordBatch, pa.Table)


class WorkerSingleton(Generic[T]):
    """An object built lazily from broadcast data, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, build: Callable[..., T], *arguments: object
    ):
        self._build = build
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark keeps idle workers for each type of Python operator. Their allocators would otherwise retain peak
    allocations, so executor memory usage would accumulate over the steps of a long job.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def apply_to_group(
    func: Callable[..., pa.Table], rows: pa.Table, *arguments: object
) -> pa.Table:
    """Apply `func` to one group's `rows`, then release unused memory if the group is large."""
    result = func(rows, *arguments)
    if rows.nbytes > SLICE_BYTES // 8:
        release_memory()
    return result


def iter_slices(rows: Rows) -> Iterator[Rows]:
    """Yield `rows` in order as non-empty slices of at most `SLICE_BYTES`. An oversized row gets its own slice."""
    if len(rows) > 1 and rows.nbytes > SLICE_BYTES:
        yield from iter_slices(rows.slice(0, len(rows) // 2))
        yield from iter_slices(rows.slice(len(rows) // 2))
    elif len(rows):
        yield rows


def make_record_batch(schema: pa.Schema, *columns: object) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, casting them to the types in `schema`."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for field, values in zip(schema, columns, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def pad_to_schema(rows: Records, schema: pa.Schema) -> Records:
    """Align `rows` to the wider `schema`, filling missing columns with nulls."""
    existing_names = rows.schema.names
    columns = [
        (
            rows[field.name]
            if field.name in existing_names
            else pa.nulls(len(rows), field.type)
        )
        for field in schema
    ]
    return type(rows).from_arrays(columns, schema=schema)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to each partition, passing it an iterator of small record batch slices."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(chunk for batch in batches for chunk in iter_slices(batch))
        release_memory()

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    schema: pa.Schema,
) -> DataFrame:
    """Add the columns in `schema` to `df`, replacing any existing columns with the same names.

    `func` takes a slice of each input as an Arrow array and returns the new columns for those rows. All other
    columns stay in the JVM.
    """

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (chunk for batch in batches for chunk in iter_slices(batch))
        yield from (
            make_record_batch(schema, *func(*chunk.flatten())).to_struct_array()
            for chunk in chunks
        )
        release_memory()

    # Spark would inline a deterministic UDF into every filter on its result, evaluating it twice.
    compute_udf = F.arrow_udf(
        compute_columns, from_arrow_schema(schema)
    ).asNondeterministic()
    input_struct = F.struct(
        *(value.alias(f"input_{position}") for position, value in enumerate(inputs))
    )
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, compute_udf(input_struct))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
