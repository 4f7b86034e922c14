"""Output directories, shared scratch space and crash-safe appends on any Hadoop-compatible file system."""

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tabulark.sources.task_files import COMMIT_MARKER, make_entry_name

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.tabulark.output.dir"

# Matches everything a completed or interrupted Spark write leaves in its output directory.
_SPARK_OUTPUT_GLOB = "{part-*,.part-*,_SUCCESS,._SUCCESS.crc,_temporary}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _glob(spark: SparkSession, directory: str, pattern: str):
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{glob_escape(directory)}/{pattern}"
    )
    return file_system.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Return sorted (URI, size) pairs for the file at `path`, or for the files directly in that directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_statuses = (
        status for status in file_system.listStatus(hadoop_path) if status.isFile()
    )
    return sorted(
        (status.getPath().toString(), status.getLen()) for status in file_statuses
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory (`spark.checkpoint.dir`); only local mode falls back to a temp dir."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tabulark-")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/tabulark/{prefix}-{uuid.uuid4().hex}"


def get_output_dir(spark: SparkSession, data_dir: str, job_name: str) -> str:
    """Return the directory for the results and state of a job that reads the tables in `data_dir`.

    If `spark.tabulark.output.dir` is set, the path is unique to `data_dir` and stable across runs, so each run
    overwrites or resumes the previous one. Otherwise, each run gets a fresh path from `new_work_dir`.
    """
    if not (root := spark.conf.get(OUTPUT_DIR_KEY, None)):
        return new_work_dir(spark, job_name)
    data_uri = qualify_path(spark, data_dir)
    slug = re.sub(r"[^A-Za-z0-9]+", "-", data_uri.rpartition("/")[2])
    return (
        f"{root}/{slug}-{hashlib.sha256(data_uri.encode()).hexdigest()[:12]}/{job_name}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, preserving its partitioning and row order."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialise `df` as Parquet in the shared directory, so that later scans benefit from column pruning."""
    path = new_work_dir(df.sparkSession, "stage")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(glob_escape(path))


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if `path` contains non-Spark files or the input files of `df`."""
    spark = df.sparkSession
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        if len(file_system.listStatus(hadoop_path)) > len(
            _glob(spark, path, _SPARK_OUTPUT_GLOB)
        ):
            raise FileExistsError(
                f"{path} holds files that are not an earlier output; choose another path"
            )
        part_file_prefix = (
            f"{file_system.makeQualified(hadoop_path).toUri().getRawPath()}/part-"
        )
        if any(part_file_prefix in input_file for input_file in df.inputFiles()):
            raise FileExistsError(
                f"{path} holds the input of this job; choose another path"
            )
    return df.write.mode("overwrite")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet, overwriting any existing table at `path`, and return the written table."""
    create_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(glob_escape(path))


def commit(spark: SparkSession, directory: str) -> None:
    """Write the commit marker that flags `directory` as complete."""
    write_text(spark, f"{directory}/{COMMIT_MARKER}", "")


def list_committed(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the committed subdirectories of `parent`."""
    return sorted(
        marker.getPath().getParent().getName()
        for marker in _glob(spark, parent, f"*/{COMMIT_MARKER}")
    )


@dataclass(frozen=True)
class Journal:
    """A single-writer, append-only log of numbered directories under `root`.

    An entry becomes visible only once it is committed, so a crash at any point leaves the previous state intact.
    """

    spark: SparkSession
    root: str

    def entries(self) -> list[str]:
        """Return the paths of the committed entries, oldest first."""
        return [f"{self.root}/{name}" for name in list_committed(self.spark, self.root)]

    @contextmanager
    def append(self, sequence_number: int | None = None) -> Iterator[str]:
        """Yield a new entry directory, and commit it if the block exits without an error.

        Pass a monotonically increasing `sequence_number` to avoid listing the existing entries.
        """
        sequence_number = (
            len(self.entries()) + 1 if sequence_number is None else sequence_number
        )
        entry_dir = f"{self.root}/{make_entry_name(sequence_number)}"
        yield entry_dir
        commit(self.spark, entry_dir)
