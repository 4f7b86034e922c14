"""Shared SQL fragments for the DuckDB reference queries. They favour readability over performance."""

from collections.abc import Iterable

from tabulark.queries.lending import LOAN_FEATURES, NON_FEATURE_COLUMNS

LOAN_NUMERIC_COLUMNS = (*NON_FEATURE_COLUMNS, *LOAN_FEATURES, "is_overdue")
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

FINITE_STATISTICS_SQL = """
    avg(CASE WHEN isfinite(v) THEN v END) AS mean,
    stddev_samp(CASE WHEN isfinite(v) THEN v END) AS stddev,
    min(CASE WHEN isfinite(v) THEN v END) AS min_num,
    max(CASE WHEN isfinite(v) THEN v END) AS max_num"""


def count_where(condition: str) -> str:
    """Build an expression that counts the rows matching `condition`, as a bigint."""
    return f"count(CASE WHEN {condition} THEN 1 END)"


def percent(part: str, total: str) -> str:
    """Build an expression for `part` as a percentage of `total`, rounded half up to 2 decimals; null if `total` is 0."""
    return f"((20000 * ({part}) + ({total})) // nullif(2 * ({total}), 0))::DOUBLE / 100"


MISSING_SEVERITY_SQL = f"""
    coalesce({percent("missing_count", "n_rows")}, 0) AS missing_pct,
    CASE WHEN missing_pct = 0 THEN 'ok' WHEN missing_pct < 10 THEN 'low' ELSE 'high' END AS severity"""


def column_names_sql(columns: Iterable[str]) -> str:
    """Build a subquery with one `column_name` row per entry in `columns`."""
    return f"(SELECT unnest({list(columns)}) AS column_name)"


def unpivot_sql(table: str, columns: Iterable[str], *id_columns: str) -> str:
    """Build a subquery that unpivots `columns` into rows of `id_columns`, `column_name` and a double value `v`."""
    structs = ", ".join(
        f"{{'column_name': '{name}', 'v': {name}::DOUBLE}}" for name in columns
    )
    return f"(SELECT {''.join(f'{name}, ' for name in id_columns)}unnest([{structs}], recursive := true) FROM {table})"


def table_schema_sql(table: str) -> str:
    """Build a subquery listing each column's `ordinal`, `column_name` and Spark `data_type` name."""
    return f"""(
        SELECT (row_number() OVER ())::INT AS ordinal, column_name,
               CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type
        FROM (DESCRIBE {table}))"""


def table_cells_sql(table: str) -> str:
    """Build a subquery with one row per cell: its `text`, `row_no`, column schema, numeric `v` and `is_missing`."""
    return f"""(
        SELECT *, regexp_matches(data_type, '^(tinyint|smallint|int|bigint|float|double|decimal)') AS is_number,
               CASE WHEN data_type = 'float' THEN try_cast(text AS FLOAT)::DOUBLE
                    WHEN is_number THEN try_cast(text AS DOUBLE) END AS v,
               text IS NULL OR coalesce(isnan(v), false) AS is_missing
        FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM {table})
             UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
        JOIN {table_schema_sql(table)} USING (column_name))"""


def column_stats_sql(cells: str) -> str:
    """Build a subquery of each column's schema, counts and statistics from cells in the `table_cells_sql` format."""
    return f"""(
        SELECT ordinal, column_name, data_type, count(*) AS n_rows, {count_where("is_missing")} AS missing_count,
               CASE WHEN is_number OR data_type = 'string' THEN count(text) END AS n,
               sum(number) / count(number) AS mean,
               CASE WHEN count(number) > 1 AND NOT bool_and(isfinite(number)) THEN 'NaN'::DOUBLE
                    ELSE stddev_samp(CASE WHEN isfinite(number) THEN number - origin END) END AS stddev,
               min(v) AS min_num, max(v) AS max_num,
               CASE WHEN data_type = 'string' THEN min(text) END AS min_str,
               CASE WHEN data_type = 'string' THEN max(text) END AS max_str
        FROM (SELECT *, CASE WHEN data_type = 'string' AND regexp_full_match(text, '\\s*{DECIMAL_PATTERN}\\s*')
                             THEN try_cast(text AS DOUBLE) ELSE v END AS number,
                     min(number) FILTER (isfinite(number)) OVER (PARTITION BY ordinal) AS origin
              FROM {cells})
        GROUP BY ordinal, column_name, data_type, is_number)"""


def histogram_bins_sql(cells: str, columns: Iterable[str]) -> str:
    """Build a subquery of 50 bins over each column's finite values: `column_name`, `bin`, `bin_lo` and `bin_hi`."""
    return f"""(
        SELECT column_name, bin::INT AS bin, lo + bin * ((hi - lo) / 50) AS bin_lo,
               CASE WHEN bin = 49 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 50) END AS bin_hi
        FROM (SELECT column_name, unnest(range(50)) AS bin,
                     coalesce(low - CASE WHEN low = high THEN 0.5 ELSE 0 END, 0) AS lo,
                     coalesce(high + CASE WHEN low = high THEN 0.5 ELSE 0 END, 1) AS hi
              FROM {column_names_sql(columns)}
              LEFT JOIN (SELECT column_name, min(v) AS low, max(v) AS high FROM {cells} WHERE isfinite(v) GROUP BY 1)
              USING (column_name)))"""


def in_bin_sql(value: str, bins: str = "b") -> str:
    """Build a predicate that checks whether `value` falls in a bin from `histogram_bins_sql`."""
    return f"{value} >= {bins}.bin_lo AND ({value} < {bins}.bin_hi OR ({bins}.bin = 49 AND {value} = {bins}.bin_hi))"


def pearson_matrix_sql(table: str, columns: Iterable[str]) -> str:
    """Build a query for the Pearson correlation matrix of `columns`, excluding rows where any of them is missing."""
    columns = list(columns)
    is_complete = " AND ".join(f"NOT isnan({name}::DOUBLE)" for name in columns)
    return f"""
    WITH kept AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {table} WHERE {is_complete}),
    cells AS (
        SELECT row_no, column_name, CASE WHEN isfinite(v) THEN v END AS v FROM {unpivot_sql("kept", columns, "row_no")}),
    pairs AS (
        SELECT x.column_name AS col_x, y.column_name AS col_y, corr(x.v, y.v) AS pearson
        FROM cells x JOIN cells y USING (row_no) GROUP BY 1, 2
        HAVING count(x.v + y.v) = count(*) AND min(x.v) < max(x.v) AND min(y.v) < max(y.v))
    SELECT col_x, col_y, (SELECT count(*) FROM kept) AS n_rows,
           CASE WHEN col_x = col_y THEN 1 ELSE pairs.pearson END AS pearson
    FROM (SELECT column_name AS col_x, unnest({columns}) AS col_y FROM {column_names_sql(columns)})
    LEFT JOIN pairs USING (col_x, col_y)"""


CSV_FIELDS_SQL = """list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END)"""

CSV_TYPE_SQL = rf"""
    CASE WHEN count(text) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(text, '[+-]?0*\d{{1,38}}')) THEN
              CASE WHEN count(try_cast(text AS INT)) = count(text) THEN 'int'
                   WHEN count(try_cast(text AS BIGINT)) = count(text) THEN 'bigint'
                   ELSE 'decimal(' || max(length(ltrim(text, '+-0'))) || ',0)' END
         WHEN bool_and(regexp_full_match(text, '{DECIMAL_PATTERN}|NaN')) THEN 'double'
         WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
         WHEN count(try_cast(text AS TIMESTAMP)) < count(text) THEN 'string'
         WHEN bool_and(regexp_full_match(text, '\d{{4}}-\d\d-\d\d')) THEN 'date'
         WHEN bool_and(regexp_full_match(text, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')) THEN 'timestamp'
         ELSE 'string' END"""

RULE_POINTS_SQL = """(
      CASE WHEN reader_prev_overdue > 3 AND NOT isnan(reader_prev_overdue) THEN 40 ELSE 0 END
    + CASE WHEN distance_km > 5 AND NOT isnan(distance_km) THEN 30 ELSE 0 END
    + CASE WHEN reader_age < 18 THEN 15 ELSE 0 END
    + CASE WHEN loan_period_days = 14 THEN 15 ELSE 0 END)"""
