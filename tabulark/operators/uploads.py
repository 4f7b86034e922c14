"""Batch operators for uploaded CSV files, each with its own schema.

`lines` always has `upload_id`, `line_no` and `line_text`, and a file's first non-blank line is its header.
No operator processes a whole file in a single task, so file sizes can be arbitrarily skewed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulark.functions.csv_text import (
    FieldKind,
    infer_common_type,
    field_text,
    field_value,
    is_blank,
    is_number,
    infer_kind,
    split_fields,
)
from tabulark.functions.file_names import clean_file_name, has_csv_extension
from tabulark.functions.percent import add_missing_severity

MAX_UPLOAD_BYTES = 500 * 2**20

_LINES_PER_STRETCH = 50_000


def validate_uploads(
    uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Add `refusal` (``too_large``, ``no_file``, ``not_csv`` or null) and, for valid uploads, `stored_name`."""
    file_name = F.col("file_name")
    rejection_reason = (
        F.when(F.col("request_bytes") > max_bytes, "too_large")
        .when(file_name.isNull() | (file_name == ""), "no_file")
        .when(~has_csv_extension(file_name), "not_csv")
    )
    return uploads.withColumns(
        {
            "refusal": rejection_reason,
            "stored_name": F.when(
                rejection_reason.isNull(), clean_file_name(file_name)
            ),
        }
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank(F.col("line_text")))


def summarise_files(lines: DataFrame) -> DataFrame:
    """Return the split `header`, data row count (`n_rows`), `first_line` and `last_line` of each file with a header."""
    return (
        _drop_blank_lines(lines)
        .groupBy("upload_id")
        .agg(
            split_fields(F.min_by("line_text", "line_no")).alias("header"),
            (F.count("*") - 1).alias("n_rows"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )


def join_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Join each row of `files` to the lines of its upload from `first_line` to `last_line`.

    The join key includes a line-number bucket (`stretch`), which avoids skew by spreading a large file over many tasks.
    """
    file_buckets = files.selectExpr(
        "*",
        f"explode(sequence(first_line div {_LINES_PER_STRETCH}, last_line div {_LINES_PER_STRETCH})) AS stretch",
    )
    bucketed_lines = lines.selectExpr(
        "*", f"line_no div {_LINES_PER_STRETCH} AS stretch"
    )
    joined = bucketed_lines.join(file_buckets, ["upload_id", "stretch"]).drop("stretch")
    return joined.filter("line_no BETWEEN first_line AND last_line")


def parse_file_fields(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Explode lines into one row per field. `files` must have `n_columns`; its other columns are passed through.

    `row_no` numbers non-blank lines from 0 (the header), and `ordinal` numbers fields from 1. `field_text` is null if
    the field is empty or missing; extra fields are dropped. Row numbers are computed per line-number bucket.
    """
    keys = ["upload_id", "stretch"]
    non_blank = _drop_blank_lines(lines).selectExpr(
        "*", f"line_no div {_LINES_PER_STRETCH} AS stretch"
    )
    row_offset = F.sum("count").over(
        Window.partitionBy("upload_id").orderBy("stretch")
    ) - F.col("count")
    offsets = (
        non_blank.groupBy(keys)
        .count()
        .select(*keys, row_offset.alias("rows_before"))
        .join(files, "upload_id")
    )
    row_no = (
        F.col("rows_before")
        + F.row_number().over(Window.partitionBy(keys).orderBy("line_no"))
        - 1
    )
    return (
        non_blank.join(offsets, keys)
        .withColumn("row_no", row_no)
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("ordinal", F.explode(F.sequence(F.lit(1), "n_columns")))
        .withColumn("field_text", field_value(F.try_element_at("fields", "ordinal")))
        .select(*files.drop("n_columns").columns, "row_no", "ordinal", "field_text")
    )


def compute_column_stats(lines: DataFrame) -> DataFrame:
    """Return the name, inferred type and value counts of each column, with its file's row count and line range.

    Fields are counted by kind before the header is identified, so the raw lines are never joined or shuffled.
    The header is then subtracted from the one group per column that starts on the header line.
    """
    fields = _drop_blank_lines(lines).select(
        "upload_id",
        "line_no",
        F.posexplode(split_fields(F.col("line_text"))).alias("position", "field"),
    )
    kind_counts = (
        fields.filter("field != ''")
        .groupBy("upload_id", "position", infer_kind(F.col("field")).alias("kind"))
        .agg(F.count("*").alias("n"), F.min("line_no").alias("begins_on"))
    )
    header_fields = summarise_files(lines).select(
        "upload_id",
        "n_rows",
        "first_line",
        "last_line",
        F.posexplode("header").alias("position", "name"),
    )
    n_data = F.expr("coalesce(n - int(begins_on = first_line), 0)")
    kind = F.col("kind")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, n_data).otherwise(0))

    stats = (
        header_fields.join(kind_counts, ["upload_id", "position"], "left")
        .groupBy(*header_fields.columns)
        .agg(
            infer_common_type(F.when(n_data > 0, kind)).alias("data_type"),
            F.sum(n_data).alias("n_values"),
            count_where(kind <= FieldKind.NAN.value).alias("n_numbers"),
            count_where(kind == FieldKind.NAN.value).alias("n_nan"),
        )
    )
    return stats.withColumns(
        {"ordinal": F.col("position") + 1, "column_name": field_text(F.col("name"))}
    )


def profile_uploads(lines: DataFrame) -> DataFrame:
    """Return each file's column types, missing counts and severities. NaN counts as missing only in double columns."""
    counts = compute_column_stats(lines).selectExpr(
        "upload_id",
        "ordinal",
        "column_name",
        "data_type",
        "n_rows",
        "n_rows - n_values + IF(data_type = 'double', n_nan, 0) AS missing_count",
    )
    return add_missing_severity(counts)


def find_non_numeric_values(lines: DataFrame) -> DataFrame:
    """Find the non-numeric values that cause a column with at least 50% numeric values to be inferred as text.

    Returns `upload_id`, `ordinal`, `column_name`, `bad_value`, its count `n`, its `first_line_no` and the column's
    `n_numbers`. Values are grouped only in those columns, never in ordinary text columns.
    """
    mixed_type_columns = (
        compute_column_stats(lines)
        .filter("n_numbers < n_values AND 2 * n_numbers >= n_values")
        .groupBy("upload_id", F.expr("first_line + 1 AS first_line"), "last_line")
        .agg(
            F.collect_list(F.struct("ordinal", "column_name", "n_numbers")).alias(
                "columns"
            )
        )
    )
    non_numeric = (
        join_lines(_drop_blank_lines(lines), mixed_type_columns)
        .withColumn("fields", split_fields(F.col("line_text")))
        .select("upload_id", "line_no", "fields", F.inline("columns"))
        .withColumn("field", F.try_element_at("fields", "ordinal"))
        .filter((F.col("field") != "") & ~is_number(F.col("field")))
    )
    return (
        non_numeric.groupBy(
            "upload_id",
            "ordinal",
            "column_name",
            "n_numbers",
            field_text(F.col("field")).alias("bad_value"),
        )
        .agg(F.count("*").alias("n"), F.min("line_no").alias("first_line_no"))
        .select(
            "upload_id",
            "ordinal",
            "column_name",
            "bad_value",
            "n",
            "first_line_no",
            "n_numbers",
        )
    )


def detect_schema_changes(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Find the columns ``added``, ``removed`` or ``retyped`` since the previous upload of the same `file_name`.

    Returns `upload_id`, `previous_upload_id`, `column_name`, `change_kind`, `old_type` and `new_type`. Columns are
    matched by name, using the first occurrence of a duplicate name. Uploads without a file name or header are ignored.
    """
    # The collected list is bounded by the number of fields in one header line.
    columns = F.sort_array(
        F.collect_list(F.struct("ordinal", "column_name", "data_type"))
    )
    schemas = (
        compute_column_stats(lines).groupBy("upload_id").agg(columns.alias("columns"))
    )
    versions = (
        uploads.filter("file_name IS NOT NULL")
        .join(schemas, "upload_id")
        .selectExpr(
            "file_name",
            "uploaded_at",
            "upload_id",
            "struct(upload_id, columns.column_name AS names, columns.data_type AS types) AS version",
        )
    )
    type_comparison = (
        _with_previous_version(versions)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "*", "explode(array_union(version.names, previous.names)) AS column_name"
        )
        .selectExpr(
            "upload_id",
            "previous.upload_id AS previous_upload_id",
            "column_name",
            "get(previous.types, int(array_position(previous.names, column_name)) - 1) AS old_type",
            "get(version.types, int(array_position(version.names, column_name)) - 1) AS new_type",
        )
    )
    change_kind = "CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END"
    return type_comparison.filter("old_type IS DISTINCT FROM new_type").selectExpr(
        "upload_id",
        "previous_upload_id",
        "column_name",
        f"{change_kind} AS change_kind",
        "old_type",
        "new_type",
    )


def _with_previous_version(versions: DataFrame) -> DataFrame:
    """Add the `previous` version of the same file name, without sorting a skewed file name in a single task.

    The history is range-partitioned into blocks, and a first window applies `lag` within each block. A second window
    over the boundary rows of a file name's blocks links each block's first row to the previous block's last row.
    """
    order_by = ("uploaded_at", "upload_id")
    window = Window.partitionBy("file_name", "block").orderBy(*order_by)
    lagged = (
        versions.repartitionByRange("file_name", *order_by)
        .withColumn("block", F.spark_partition_id())
        .withColumns(
            {
                "previous": F.lag("version").over(window),
                "next_id": F.lead("upload_id").over(window),
            }
        )
    )
    regrouped = lagged.withColumn(
        "block", F.expr("IF(previous IS NULL OR next_id IS NULL, -1, block)")
    )
    return regrouped.withColumn(
        "previous", F.coalesce("previous", F.lag("version").over(window))
    )
