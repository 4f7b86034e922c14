"""Validation of CSV lines against a declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tabulark.functions.columns import quoted
from tabulark.functions.csv_text import (
    field_value,
    is_blank,
    matches_schema,
    split_fields,
)

LINE_COLUMNS = ("file_id", "line_no", "line_text")


def parse_and_validate_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse (`file_id`, `line_no`, `line_text`) rows by field position, skipping headers (line 1) and blank lines.

    Adds `status` and the columns of `schema`, which are null unless the status is ``ok``. The status is ``bad_shape``
    for a wrong field count and ``bad_value`` if a field is invalid for its type. Supports streaming DataFrames.
    """
    line_text = F.col("line_text")
    fields_df = lines_df.filter((F.col("line_no") != 1) & ~is_blank(line_text)).select(
        *LINE_COLUMNS,
        split_fields(line_text).alias("fields"),
        matches_schema(line_text, schema).alias("well_spelled"),
    )
    parsed_df = fields_df.withColumns(
        {
            f"value_{i}": (
                field_value(F.get("fields", i))
                if isinstance(field.dataType, StringType)
                else F.expr(
                    f"try_cast(nullif(get(fields, {i}), '') AS {field.dataType.simpleString()})"
                )
            )
            for i, field in enumerate(schema)
        }
    )
    # A well-formed, non-empty field that still casts to null is out of range for its type.
    non_null_count_sql = " + ".join(
        f"int(value_{i} IS NOT NULL)" for i in range(len(schema))
    )
    status_sql = f"""
        CASE WHEN size(fields) != {len(schema)} THEN 'bad_shape'
             WHEN well_spelled AND size(array_remove(fields, '')) = {non_null_count_sql} THEN 'ok'
             ELSE 'bad_value' END"""
    value_exprs = [
        f"IF(status = 'ok', value_{i}, NULL) AS {quoted(field.name)}"
        for i, field in enumerate(schema)
    ]
    return parsed_df.withColumn("status", F.expr(status_sql)).selectExpr(
        *LINE_COLUMNS, "status", *value_exprs
    )
