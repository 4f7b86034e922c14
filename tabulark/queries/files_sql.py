"""DuckDB reference SQL for the upload and CSV file queries."""

from tabulark.queries.common_sql import (
    CSV_FIELDS_SQL,
    CSV_TYPE_SQL,
    DECIMAL_PATTERN,
    MISSING_SEVERITY_SQL,
    count_where,
    column_stats_sql,
)
from tabulark.queries.lending import LOAN_CSV_COLUMNS

_UPLOAD_COLUMNS = f"""
    lines AS (
        SELECT upload_id, line_no, {CSV_FIELDS_SQL} AS fields,
               line_no = min(line_no) OVER (PARTITION BY upload_id) AS is_header
        FROM upload_lines WHERE ltrim(line_text, ' ') != ''),
    header AS (
        SELECT upload_id, generate_subscripts(fields, 1)::INT AS ordinal, unnest(fields) AS column_name
        FROM lines WHERE is_header),
    cells AS (
        SELECT header.*, line_no, nullif(fields[ordinal], '') AS text
        FROM header LEFT JOIN (FROM lines WHERE NOT is_header) USING (upload_id)),
    typed AS (
        SELECT upload_id, ordinal, column_name, {CSV_TYPE_SQL} AS data_type, count(line_no) AS n_rows,
               n_rows - count(text) + CASE WHEN data_type = 'double' THEN {count_where("text = 'NaN'")} ELSE 0 END
                   AS missing_count
        FROM cells GROUP BY 1, 2, 3)"""

PROFILE_ALL_UPLOADS = (
    f"WITH {_UPLOAD_COLUMNS} SELECT *, {MISSING_SEVERITY_SQL} FROM typed"
)

UPLOAD_NUMERIC_BLOCKERS = f"""
    WITH {_UPLOAD_COLUMNS},
    judged AS (
        SELECT *, {count_where("is_number")} OVER per_column AS n_numbers, count(text) OVER per_column AS n_values
        FROM (SELECT *, regexp_full_match(text, '{DECIMAL_PATTERN}|NaN') AS is_number FROM cells)
        WINDOW per_column AS (PARTITION BY upload_id, ordinal))
    SELECT upload_id, ordinal, column_name, text AS bad_value, count(*) AS n, min(line_no) AS first_line_no, n_numbers
    FROM judged WHERE NOT is_number AND 2 * n_numbers >= n_values GROUP BY ALL"""

UPLOAD_SCHEMA_CHANGES = f"""
    WITH {_UPLOAD_COLUMNS},
    named AS (SELECT upload_id, column_name, arg_min(data_type, ordinal) AS data_type FROM typed GROUP BY 1, 2),
    steps AS (
        SELECT upload_id,
               lag(upload_id) OVER (PARTITION BY file_name ORDER BY uploaded_at, upload_id) AS previous_upload_id
        FROM uploads WHERE file_name IS NOT NULL AND upload_id IN (SELECT upload_id FROM named)
        QUALIFY previous_upload_id IS NOT NULL),
    earlier AS (
        SELECT steps.*, column_name, data_type AS old_type
        FROM steps JOIN named ON named.upload_id = previous_upload_id),
    later AS (SELECT steps.*, column_name, data_type AS new_type FROM steps JOIN named USING (upload_id))
    SELECT upload_id, previous_upload_id, column_name,
           CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END
               AS change_kind,
           old_type, new_type
    FROM earlier FULL JOIN later USING (upload_id, previous_upload_id, column_name)
    WHERE old_type IS DISTINCT FROM new_type"""

_DATA_LINES = f"""(
    SELECT file_id, line_no, {CSV_FIELDS_SQL} AS fields FROM loan_csv WHERE line_no != 1 AND ltrim(line_text, ' ') != '')"""

_LOADED_COLUMNS = f"""
    header AS (
        SELECT generate_subscripts(fields, 1)::INT AS ordinal, unnest(fields) AS column_name
        FROM (SELECT {CSV_FIELDS_SQL} AS fields FROM loan_csv WHERE line_no = 1 ORDER BY file_id LIMIT 1)),
    cells AS (
        SELECT header.*, line_no, nullif(fields[ordinal], '') AS text FROM header LEFT JOIN {_DATA_LINES} ON true),
    typed AS (
        SELECT ordinal, column_name, {CSV_TYPE_SQL} AS data_type, count(line_no) AS n_rows FROM cells GROUP BY 1, 2)"""

CSV_LOAD = f"""
    WITH {_LOADED_COLUMNS}
    SELECT ordinal, column_name, data_type, true AS nullable, data_type IN ('int', 'bigint', 'double') AS is_numeric,
           n_rows, (count(*) OVER ())::INT AS n_columns
    FROM typed"""

CSV_TO_PROFILE = f"""
    WITH {_LOADED_COLUMNS},
    parsed AS (
        SELECT cells.*, data_type, data_type IN ('int', 'bigint', 'double') AS is_number,
               CASE WHEN is_number THEN try_cast(text AS DOUBLE) END AS v,
               text IS NULL OR coalesce(isnan(v), false) AS is_missing
        FROM cells JOIN typed USING (ordinal))
    SELECT column_name, data_type, missing_count, {MISSING_SEVERITY_SQL}, n, mean, stddev, min_num, max_num, min_str, max_str
    FROM {column_stats_sql("parsed")}"""

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": f"{DECIMAL_PATTERN}|NaN",
    "string": "(?s).*",
}
_ALL_FIELDS_VALID = " AND ".join(
    f"(fields[{i}] = '' OR regexp_full_match(fields[{i}], '{_TYPE_PATTERNS[data_type]}') "
    f"AND try_cast(fields[{i}] AS {data_type}) IS NOT NULL)"
    for i, data_type in enumerate(LOAN_CSV_COLUMNS.values(), start=1)
)
_TYPED_FIELDS = ", ".join(
    f"CASE WHEN status = 'ok' THEN try_cast(nullif(fields[{i}], '') AS {data_type}) END AS {name}"
    for i, (name, data_type) in enumerate(LOAN_CSV_COLUMNS.items(), start=1)
)

CSV_TYPED_READ = f"""
    SELECT file_id, line_no,
           CASE WHEN len(fields) != {len(LOAN_CSV_COLUMNS)} THEN 'bad_shape'
                WHEN {_ALL_FIELDS_VALID} THEN 'ok' ELSE 'bad_value' END AS status,
           {_TYPED_FIELDS}
    FROM {_DATA_LINES}"""

CSV_EXPORT_ROUNDTRIP = """
    SELECT * REPLACE (
        nullif(title, '') AS title, nullif(genre, '') AS genre, nullif(shelf_mark, '') AS shelf_mark,
        nullif(blurb, '') AS blurb, CASE WHEN NOT isnan(price) THEN price END AS price,
        CASE WHEN NOT isnan(picture_share) THEN picture_share END AS picture_share,
        CASE WHEN NOT isnan(reading_level) THEN reading_level END AS reading_level)
    FROM books"""
