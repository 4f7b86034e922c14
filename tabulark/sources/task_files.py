"""Executor-side file I/O for Python tasks, on a shared mount, HDFS, S3 or Google Cloud Storage."""

import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMMIT_MARKER = "_COMMITTED"


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop-style URI (not percent-encoded)."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", uri, re.DOTALL
    ).groups("")
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, root.rstrip("/") + path


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success, so a failed or retried task never exposes a partial file."""
    file_system, parent = _resolve_uri(folder)
    file_system.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{parent}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, decompressing it if its name ends in `.gz`."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_stream(path)


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading, without decompression."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def list_names(folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or an empty list if it does not exist."""
    file_system, path = _resolve_uri(folder)
    return sorted(
        info.base_name
        for info in file_system.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
    )


def read_parquet(folder: str) -> pa.Table:
    """Read an entire Parquet table, which must fit in the memory of a single task."""
    parts = []
    for name in list_names(folder):
        if name.startswith("part-"):
            with open_seekable(f"{folder}/{name}") as file:
                parts.append(pq.ParquetFile(file).read(use_threads=False))
    return pa.concat_tables(parts)


def make_entry_name(sequence_number: int) -> str:
    """Return a `Journal` entry name that sorts by sequence number and is unique to this write attempt."""
    return f"{sequence_number:08d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def journal_entry(root: str) -> Iterator[str]:
    """Yield a new entry directory and commit it on success. This is the executor-side `Journal.append`."""
    entries = (
        name for name in list_names(root) if re.fullmatch(r"\d{8,}-[0-9a-f]{8}", name)
    )
    entry_dir = f"{root}/{make_entry_name(sum(COMMIT_MARKER in list_names(f'{root}/{name}') for name in entries) + 1)}"
    yield entry_dir
    with create_file(entry_dir, COMMIT_MARKER):
        pass
