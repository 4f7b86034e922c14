"""DuckDB SQL equivalents of the profiling queries."""

from tabulark.queries.common_sql import (
    FINITE_STATISTICS_SQL,
    MISSING_SEVERITY_SQL,
    LOAN_NUMERIC_COLUMNS,
    histogram_bins_sql,
    table_cells_sql,
    count_where,
    column_stats_sql,
    in_bin_sql,
    percent,
    unpivot_sql,
)
from tabulark.queries.lending import LOAN_FEATURES

_STATISTICS = "n, mean, stddev, min_num, max_num, min_str, max_str"
_NUMERIC_MISSING_COUNT = count_where("v IS NULL OR isnan(v)")

ANALYZE_LOANS = f"""
    SELECT ordinal, column_name, data_type, n_rows, missing_count, {MISSING_SEVERITY_SQL}, {_STATISTICS}
    FROM {column_stats_sql(table_cells_sql("loans"))}"""

NUMERIC_PROJECTION = "SELECT reader_id, branch_no, visits, home_km, loans_per_visit, card_fee FROM readers"

COMPLETE_CASES = """
    SELECT loan_id, genre, reader_total_loans, distance_km, is_overdue FROM loans
    WHERE genre IS NOT NULL AND NOT isnan(reader_total_loans) AND NOT isnan(distance_km) AND is_overdue IS NOT NULL"""

MISSING_ROWS = "SELECT * FROM loans WHERE distance_km IS NULL OR isnan(distance_km)"

PREVIEW_ROWS = "SELECT * FROM loans ORDER BY loan_id LIMIT 20"

TABLE_OVERVIEW = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS dataset, count(DISTINCT row_no) AS n_rows, count(DISTINCT column_name)::INT AS n_columns,
           (count(DISTINCT column_name) FILTER (data_type IN ('smallint', 'int', 'bigint', 'float', 'double')))::INT
               AS n_numeric_columns,
           (count(DISTINCT column_name) FILTER (is_missing))::INT AS n_columns_with_missing,
           n_rows - count(DISTINCT row_no) FILTER (is_missing) AS n_complete_rows
    FROM {table_cells_sql(table)}"""
    for table in ("loans", "open_loans", "books", "readers", "reader_surveys")
)

WIDE_MISSING_PROFILE = f"""
    SELECT column_name, ordinal, missing_count, {MISSING_SEVERITY_SQL} FROM {column_stats_sql(table_cells_sql("reader_surveys"))}"""

MISSING_PATTERNS = f"""
    SELECT gap_pattern, n_missing, count(*) AS n_rows, {percent("count(*)", "(SELECT count(*) FROM loans)")} AS pct
    FROM (SELECT coalesce(string_agg(column_name, ',' ORDER BY ordinal) FILTER (is_missing), '') AS gap_pattern,
                 {count_where("is_missing")}::INT AS n_missing
          FROM {table_cells_sql("loans")} GROUP BY row_no)
    GROUP BY 1, 2"""

DESCRIBE_MIXED_TYPES = " UNION ALL ".join(
    f"SELECT '{table}' AS dataset, column_name, {_STATISTICS} FROM {column_stats_sql(table_cells_sql(table))} WHERE n IS NOT NULL"
    for table in ("readers", "books")
)

PROFILE_BY_GENRE = f"""
    SELECT genre, column_name, count(*) AS n_rows, {_NUMERIC_MISSING_COUNT} AS missing_count,
           {percent("missing_count", "n_rows")} AS missing_pct, {FINITE_STATISTICS_SQL}
    FROM {unpivot_sql("loans", LOAN_NUMERIC_COLUMNS, "genre")} GROUP BY 1, 2"""

PROFILE_REFRESH = f"""
    SELECT quarter_start, column_name, count(*) AS n_rows, {_NUMERIC_MISSING_COUNT} AS missing_count, {FINITE_STATISTICS_SQL}
    FROM (SELECT DISTINCT date_trunc('quarter', received_at)::DATE AS quarter_start FROM loans)
    JOIN {unpivot_sql("loans", LOAN_NUMERIC_COLUMNS, "received_at")} ON received_at < quarter_start + INTERVAL 3 MONTH
    GROUP BY 1, 2"""

TOP_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS dataset, column_name,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text))::INT AS rank_no,
           text AS value, count(*) AS n, {percent("count(*)", f"(SELECT count(*) FROM {table})")} AS pct
    FROM {table_cells_sql(table)} WHERE data_type IN ('string', 'boolean') AND NOT is_missing
    GROUP BY column_name, text QUALIFY rank_no <= 10"""
    for table in ("loans", "books", "readers")
)

TARGET_CANDIDATES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS dataset, column_name, count(*)::INT AS n_classes, sum(n)::BIGINT AS n_labelled,
           first(coalesce(try_cast(v AS BIGINT)::VARCHAR, text) ORDER BY n DESC, v, text) AS majority_class,
           {percent("max(n)", "sum(n)")} AS majority_pct, min(n) AS rarest_count
    FROM (SELECT column_name, text, v, count(*) AS n FROM {table_cells_sql(table)}
          WHERE NOT is_missing AND (is_number OR data_type IN ('string', 'boolean')) GROUP BY ALL)
    GROUP BY column_name
    HAVING count(*) BETWEEN 2 AND 100 AND {count_where("NOT isfinite(v) OR v != floor(v)")} = 0"""
    for table in ("loans", "books", "readers")
)

LABEL_LEAK_CHECK = f"""
    WITH cuts AS (
        SELECT column_name, count(*) OVER whole AS n, sum(is_overdue) OVER whole AS ones,
               sum(1 - is_overdue) OVER below + ones - sum(is_overdue) OVER below AS right_if_zeros_below
        FROM {unpivot_sql("loans", LOAN_NUMERIC_COLUMNS, "is_overdue")}
        WHERE is_overdue IN (0, 1) AND NOT isnan(v) AND column_name != 'is_overdue'
        WINDOW whole AS (PARTITION BY column_name), below AS (PARTITION BY column_name ORDER BY v))
    SELECT column_name, n, max(greatest(right_if_zeros_below, n - right_if_zeros_below))::BIGINT AS best_correct,
           greatest(ones, n - ones)::BIGINT AS majority_correct, {percent("best_correct", "n")} AS accuracy,
           best_correct = n AND best_correct > majority_correct AS leaks
    FROM cuts GROUP BY column_name, n, ones"""

FEATURE_DRIFT = f"""
    WITH cells AS (
        SELECT 'old' AS side, * FROM {unpivot_sql("loans", LOAN_FEATURES)}
        UNION ALL SELECT 'new', * FROM {unpivot_sql("open_loans", LOAN_FEATURES)}),
    sides AS (
        SELECT side, column_name, {percent(_NUMERIC_MISSING_COUNT, "count(*)")} AS missing_pct,
               nullif({count_where("isfinite(v)")}, 0) AS n, {FINITE_STATISTICS_SQL}
        FROM cells GROUP BY 1, 2),
    counts AS (
        SELECT b.column_name, {count_where("side = 'old'")} AS n_old, {count_where("side = 'new'")} AS n_new
        FROM {histogram_bins_sql("cells", LOAN_FEATURES)} b JOIN cells c ON c.column_name = b.column_name AND {in_bin_sql("v")}
        GROUP BY b.column_name, bin)
    SELECT column_name AS feature, o.missing_pct AS old_missing_pct, w.missing_pct AS new_missing_pct,
           o.mean AS old_mean, w.mean AS new_mean, sum(abs(n_old / o.n - n_new / w.n)) / 2 AS drift
    FROM (FROM sides WHERE side = 'old') o JOIN (FROM sides WHERE side = 'new') w USING (column_name)
    LEFT JOIN counts USING (column_name)
    GROUP BY ALL"""
