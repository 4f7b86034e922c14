"""Read and write comma-delimited CSV files with a header row and double-quote quoting."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulark.errors import UnreadableSourceError
from tabulark.functions.columns import (
    FLOATING_TYPES,
    columns_of_type,
    quoted,
    sql_array,
    make_unique_names,
)
from tabulark.functions.csv_text import (
    infer_common_type,
    field_text,
    field_value,
    is_blank,
    infer_kind,
    split_fields,
)
from tabulark.session import run_jobs
from tabulark.sources.storage import glob_escape, create_overwrite_writer

_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# `monotonically_increasing_id` stores a row's position within its partition in the lower 33 bits.
_ROW_POSITION_MASK = 2**33 - 1


@dataclass(frozen=True)
class LoadedTable:
    """A `table` with inferred types and unique column names, along with its original `header` and row count."""

    table: DataFrame
    header: Sequence[str]
    n_rows: int

    def as_headed(self) -> DataFrame:
        """Return the table with its original column names. For reports only, as names may be empty or duplicated."""
        return self.table.toDF(*self.header)


def infer_types(records: DataFrame, header: Sequence[str]) -> LoadedTable:
    """Expand the `fields` array into columns, casting each to the first type that fits all of its values.

    Type precedence is int, bigint, decimal(p,0), double, boolean, date, timestamp, string. Spark's schema inference is
    more permissive: it reads ``12d`` as a number and ``2024-03`` as a timestamp. This function scans the data once and
    collects one row per column to the driver.
    """
    values = records.select(
        F.posexplode(F.slice("fields", 1, len(header))).alias("position", "text")
    )
    column_stats = (
        values.select("position", infer_kind(F.col("text")).alias("kind"))
        .groupBy("position")
        .agg(
            infer_common_type(F.col("kind")).alias("data_type"),
            F.count("*").alias("n_rows"),
        )
        .collect()
    )
    cast_types = {
        row.position: row.data_type for row in column_stats if row.data_type != "string"
    }

    def cast_field(position: int) -> Column:
        if position in cast_types:
            return F.expr(
                f"CAST(nullif(get(fields, {position}), '') AS {cast_types[position]})"
            )
        return field_value(F.get("fields", position))

    table = records.select(*map(cast_field, range(len(header)))).toDF(
        *make_unique_names(header)
    )
    return LoadedTable(
        table, tuple(header), max((row.n_rows for row in column_stats), default=0)
    )


def _create_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return spark.read.options(**_DIALECT, multiLine=multi_line)


def _read_non_blank_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank `line` with its source `file` and input `split` offset. Only LF is a line separator."""
    strip_cr_expr = (
        "IF(endswith(value, '\\r'), left(value, length(value) - 1), value) AS line"
    )
    metadata_exprs = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
    )
    return (
        spark.read.text(path, lineSep="\n")
        .selectExpr(*metadata_exprs, strip_cr_expr)
        .filter(~is_blank(F.col("line")))
    )


def _read_first_header(spark: SparkSession, files: Sequence[str]) -> list[str] | None:
    for file in sorted(files):
        lines = _read_non_blank_lines(spark, glob_escape(unquote(file)))
        if first_row := lines.select(
            F.transform(split_fields(F.col("line")), field_text)
        ).first():
            return first_row[0]
    return None


def _count_repeated_headers(lines: DataFrame, is_header: Column) -> int:
    """Count data lines equal to the header. Raise `UnreadableSourceError` if a file does not start with it."""
    file_stats = (
        lines.select(
            "file",
            is_header.alias("is_header"),
            F.monotonically_increasing_id().alias("place"),
            "split",
        )
        .groupBy("file", "split")
        .agg(
            F.min_by("is_header", "place").alias("is_headed"),
            F.count_if("is_header").alias("n"),
        )
        .groupBy("file")
        .agg(F.min_by("is_headed", "split").alias("is_headed"), F.sum("n").alias("n"))
    )
    mismatched_file, n_repeats = file_stats.agg(
        F.min(F.when(~F.col("is_headed"), F.col("file"))), F.sum(F.col("n") - 1)
    ).first()
    if mismatched_file:
        raise UnreadableSourceError(
            f"the header of {mismatched_file} differs from that of the first file"
        )
    return n_repeats


def load_csv(spark: SparkSession, path: str, multi_line: bool = False) -> LoadedTable:
    """Load a CSV file, directory or glob, inferring the schema from all rows.

    Column names come from the first file in path order, and all files must have the same header. Empty or space-only
    lines are skipped, empty or missing fields become null and extra fields are dropped. Set `multi_line` only if quoted
    fields contain newlines: it falls back to Spark's CSV reader, which cannot split a file across tasks in that mode.
    """
    try:
        lines = _read_non_blank_lines(spark, path)
        header = _read_first_header(spark, lines.inputFiles())
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableSourceError(f"cannot read CSV data at {path}") from error
    if header is None:
        raise UnreadableSourceError(f"the CSV data at {path} has no header")
    if multi_line:
        raw_df = (
            _create_reader(spark, multi_line).option("enforceSchema", False).csv(path)
        )
        escaped_fields = sql_array(
            f"""replace({quoted(name)}, '"', '""')""" for name in raw_df.columns
        )
        return infer_types(
            raw_df.select(escaped_fields.alias("fields")), raw_df.columns
        )
    line = F.col("line")
    header_fields = F.lit([name.replace('"', '""') for name in header])
    is_header = line.contains(max(header, key=len).replace('"', '""')) & (
        split_fields(line) == header_fields
    )
    records = lines.filter(~is_header).select(split_fields(line).alias("fields"))
    loaded, n_repeats = run_jobs(
        spark,
        lambda: infer_types(records, header),
        lambda: _count_repeated_headers(lines, is_header),
    )
    return (
        infer_types(records.union(spark.range(n_repeats).select(header_fields)), header)
        if n_repeats
        else loaded
    )


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file, directory or glob. Pass a `schema` to skip the schema inference scan."""
    if schema is None:
        return load_csv(spark, path, multi_line).table
    return _create_reader(spark, multi_line).schema(schema).csv(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header, overwriting any previous output at `path`.

    Null, NaN and empty strings are written as empty fields. All other values round-trip exactly.
    """
    nan_to_null = {
        name: F.expr(f"nanvl({quoted(name)}, NULL)")
        for name in columns_of_type(df, FLOATING_TYPES)
    }
    timestamp_cols = [
        field.name
        for field in df.schema
        if field.dataType.typeName().startswith("timestamp")
    ]
    timestamp_to_string = {
        name: F.expr(f"string({quoted(name)})") for name in timestamp_cols
    }
    # In a single-column table, an unquoted empty field would produce a blank line, which CSV readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    writer = create_overwrite_writer(
        df.withColumns(nan_to_null | timestamp_to_string), path
    )
    writer.options(**_DIALECT, nullValue=empty_value, emptyValue=empty_value).csv(path)


def write_csv_lines(lines: DataFrame, path: str) -> None:
    """Write (`file_id`, `line_no`, `line_text`) rows to a directory of CSV files.

    Line 1 of each input file is its header, and every output file uses the header from the lowest `file_id`. Each task
    writes its own partition, so there is no shuffle and large input files are split across tasks like any others.
    """
    line_no = F.col("line_no")
    line_text = F.col("line_text")
    header = lines.filter(line_no == 1).orderBy("file_id").first()
    if header is None:
        raise UnreadableSourceError("the stored lines hold no header")
    # Keep the header row as an empty placeholder so that a dataset with no data rows still produces a file.
    output_lines = lines.filter(
        F.when(line_no == 1, F.col("file_id") == header.file_id).otherwise(
            ~is_blank(line_text)
        )
    )
    is_first_in_partition = (
        F.monotonically_increasing_id().bitwiseAND(_ROW_POSITION_MASK) == 0
    )
    content = output_lines.select(
        F.concat_ws(
            "\n",
            F.when(is_first_in_partition, header.line_text),
            F.when(line_no != 1, line_text),
        )
    )
    create_overwrite_writer(content, path).option("maxRecordsPerFile", 0).text(path)
