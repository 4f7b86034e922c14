"""Storage for uploaded CSV files, keyed by sanitised file name."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.errors import UnreadableSourceError
from tabulark.frames import create_local_df
from tabulark.functions.csv_text import field_text, is_blank, split_fields
from tabulark.operators.uploads import (
    MAX_UPLOAD_BYTES,
    parse_file_fields,
    summarise_files,
    join_lines,
    validate_uploads,
)
from tabulark.session import run_jobs
from tabulark.sources.csv import LoadedTable, infer_types
from tabulark.sources.storage import (
    Journal,
    exists,
    glob_escape,
    list_files,
    stage,
    write_table,
)
from tabulark.sources.text_files import read_numbered_lines

_FILE_SCHEMA = "stored_name string, upload_id bigint, uploaded_at timestamp_ntz, n_rows bigint, n_columns int"
_UPLOAD_SCHEMA = "upload_id bigint, file_name string, request_bytes bigint, uploaded_at timestamp_ntz, path string"
_LINE_SCHEMA = "upload_id bigint, line_no bigint, line_text string"


class UploadStore:
    """A directory-backed store that serves the latest version of each file name.

    Each ingested batch appends two Parquet tables to a journal: `files` (metadata) and `lines` (content). A name
    resolves to its latest upload across all entries. This makes replacing a file atomic and avoids the small files
    problem when there are millions of small uploads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._journal = Journal(spark, root)

    def upload(self, path: str, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
        """Upload the file at `path`, or all files in that directory, with the current timestamp.

        Returns the result of `intake` with an added `file_name` column.
        """
        if not exists(self._spark, path):
            raise UnreadableSourceError(f"there is no file or folder at {path}")
        last_id = (
            self._read("files", _FILE_SCHEMA).agg(F.max("upload_id")).first()[0] or 0
        )
        now = datetime.now(UTC).replace(tzinfo=None)
        rows = [
            (upload_id, uri.rpartition("/")[2], size, now, uri)
            for upload_id, (uri, size) in enumerate(
                list_files(self._spark, path), start=last_id + 1
            )
        ]
        uploads = create_local_df(self._spark, rows, _UPLOAD_SCHEMA)
        return uploads.select("upload_id", "file_name").join(
            self.intake_files(uploads, max_bytes), "upload_id"
        )

    def intake_files(
        self, uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES
    ) -> DataFrame:
        """Read each upload from its fully qualified `path` and run `intake`. Rejected files are never opened."""
        accepted = validate_uploads(uploads, max_bytes).filter("refusal IS NULL")
        lines = read_numbered_lines(accepted.selectExpr("upload_id AS file_id", "path"))
        return self.intake(
            uploads, stage(lines.withColumnRenamed("file_id", "upload_id")), max_bytes
        )

    def intake(
        self, uploads: DataFrame, lines: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES
    ) -> DataFrame:
        """Upsert the latest valid upload for each file name. This operation is idempotent.

        Returns one row per `upload_id` with its `status` (a rejection reason, ``replaced`` or ``stored``) and, unless
        it was rejected, its `stored_name`, `n_rows` and `n_columns`.
        """
        existing = self._read("files", _FILE_SCHEMA)
        file_stats = (
            summarise_files(lines)
            .withColumn("n_columns", F.size("header"))
            .drop("header")
        )
        validated = validate_uploads(uploads, max_bytes).selectExpr(
            "upload_id", "CAST(uploaded_at AS timestamp_ntz)", "refusal", "stored_name"
        )
        incoming = stage(
            validated.join(file_stats, "upload_id", "left").fillna(
                0, ["n_rows", "n_columns"]
            )
        )
        accepted = incoming.filter("refusal IS NULL")
        latest = _get_latest_versions(
            accepted.select(*existing.columns).union(existing)
        ).selectExpr("upload_id", "true AS is_latest")
        new_uploads = accepted.join(latest, "upload_id", "semi").join(
            existing, "upload_id", "anti"
        )
        if not new_uploads.isEmpty():
            self._append(
                new_uploads.select(*existing.columns), join_lines(lines, new_uploads)
            )
        return incoming.join(latest, "upload_id", "left").selectExpr(
            "upload_id",
            "coalesce(refusal, IF(is_latest, 'stored', 'replaced')) AS status",
            "stored_name",
            "IF(refusal IS NULL, n_rows, NULL) AS n_rows",
            "IF(refusal IS NULL, n_columns, NULL) AS n_columns",
        )

    def files(self) -> DataFrame:
        """Return the `stored_name`, `upload_id`, `uploaded_at`, `n_rows` and `n_columns` of every stored file."""
        return _get_latest_versions(self._read("files", _FILE_SCHEMA))

    def fields(self) -> DataFrame:
        """Return the fields of all stored files: `stored_name`, `upload_id`, `row_no`, `ordinal` and `field_text`."""
        files = self.files().select("stored_name", "upload_id", "n_columns")
        return parse_file_fields(self._read("lines", _LINE_SCHEMA), files)

    def lines(self, stored_name: str) -> DataFrame:
        """Return the `line_no` and `line_text` of a stored file, from its header to its last non-blank line."""
        metadata = self.files().filter(F.col("stored_name") == stored_name).first()
        if metadata is None:
            raise UnreadableSourceError(f"no file is stored as {stored_name!r}")
        return (
            self._read("lines", _LINE_SCHEMA)
            .filter(F.col("upload_id") == metadata.upload_id)
            .drop("upload_id")
        )

    def load(self, stored_name: str) -> LoadedTable:
        """Load a stored file as a table with inferred column types."""
        text = F.col("line_text")
        rows = (
            self.lines(stored_name)
            .filter(~is_blank(text))
            .select("line_no", split_fields(text).alias("fields"))
        )
        header = (
            rows.select("line_no", F.transform("fields", field_text).alias("names"))
            .orderBy("line_no")
            .first()
        )
        if header is None:
            raise UnreadableSourceError(
                f"the file stored as {stored_name!r} has no header"
            )
        return infer_types(rows.filter(F.col("line_no") > header.line_no), header.names)

    def _append(self, files: DataFrame, lines: DataFrame) -> None:
        # Sorting gives each row group a narrow upload_id range, so loading one file can skip unrelated row groups.
        sorted_lines = lines.select(
            "upload_id", "line_no", "line_text"
        ).sortWithinPartitions("upload_id", "line_no")
        with self._journal.append() as entry:
            run_jobs(
                self._spark,
                lambda: write_table(sorted_lines, f"{entry}/lines"),
                lambda: write_table(files, f"{entry}/files"),
            )

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = [f"{glob_escape(entry)}/{table}" for entry in self._journal.entries()]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self._spark, [], schema)
        )


def _get_latest_versions(files: DataFrame) -> DataFrame:
    latest = F.max(F.struct("uploaded_at", "upload_id", "n_rows", "n_columns")).alias(
        "newest"
    )
    return (
        files.groupBy("stored_name")
        .agg(latest)
        .select("stored_name", "newest.*")
        .select(*files.columns)
    )
