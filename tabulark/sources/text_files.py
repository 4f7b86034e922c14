"""Read UTF-8 text files of any name and size into a DataFrame of numbered lines."""

import io
import sys
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabulark.frames import get_parallelism
from tabulark.sources.task_files import open_seekable

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 2**25

_LINES_PER_BATCH = 2000
_SPLIT_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "path": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_COUNTED_SPLIT_SCHEMA = _SPLIT_SCHEMA.append(pa.field("line_ends", pa.int64()))
_LINE_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "line_no": pa.int64(), "line_text": pa.string()}
)


def _generate_splits(file: dict, split_bytes: int) -> Iterator[dict]:
    with open_seekable(file["path"]) as stream:
        size = stream.size()
    for start in range(0, size, split_bytes):
        yield file | {"start": start, "end": min(start + split_bytes, size)}


def _with_newline_count(split: dict) -> Iterator[dict]:
    with open_seekable(split["path"]) as stream:
        # Skip the last split: no line number depends on its count, and small files are then read only once.
        length = split["end"] - split["start"] if split["end"] < stream.size() else 0
        yield split | {"line_ends": stream.read_at(length, split["start"]).count(b"\n")}


def _read_split_lines(split: dict) -> Iterator[dict]:
    """Yield each line that follows a newline in the split. The first split also yields the file's first line."""
    with io.BufferedReader(open_seekable(split["path"]), 2**18) as stream:
        offset, line_no = stream.seek(split["start"]), split["ends_before"] + 1
        if offset:
            offset, line_no = offset + len(stream.readline()), line_no + 1
        while offset <= split["end"] and (line := stream.readline()):
            text = (
                line.removesuffix(b"\n")
                .removesuffix(b"\r")
                .decode("utf-8" if offset else "utf-8-sig", "replace")
            )
            yield {"file_id": split["file_id"], "line_no": line_no, "line_text": text}
            offset, line_no = offset + len(line), line_no + 1


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Repartition a small `df` across all cores and flat-map `func` over its rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            row
            for batch in batches
            for input_row in batch.to_pylist()
            for row in func(input_row)
        )
        while rows := list(islice(output_rows, _LINES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return df.repartition(get_parallelism(df)).mapInArrow(
        map_partition, from_arrow_schema(schema)
    )


def read_numbered_lines(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read `files` (`file_id`, fully qualified `path`) into rows of `file_id`, 1-based `line_no` and `line_text`.

    Lines end with LF or CRLF, a byte-order mark is stripped, and invalid UTF-8 is replaced with U+FFFD. Large files
    are split across tasks: one pass counts the newlines in each split, and a second numbers the lines from the running
    total, so no lines are shuffled. Unlike Spark's built-in readers, this also reads files whose names begin with a
    dot or an underscore.
    """
    splits = _flat_map_rows(
        files.select("file_id", "path"),
        lambda file: _generate_splits(file, split_bytes),
        _SPLIT_SCHEMA,
    )
    line_offset = F.sum("line_ends").over(
        Window.partitionBy("file_id").orderBy("start")
    ) - F.col("line_ends")
    counted_splits = _flat_map_rows(
        splits, _with_newline_count, _COUNTED_SPLIT_SCHEMA
    ).withColumn("ends_before", line_offset)
    return _flat_map_rows(counted_splits, _read_split_lines, _LINE_SCHEMA)
