"""DuckDB SQL equivalents of the streaming queries' final results."""

from tabulark.queries.common_sql import (
    FINITE_STATISTICS_SQL,
    MISSING_SEVERITY_SQL,
    histogram_bins_sql,
    table_cells_sql,
    count_where,
    in_bin_sql,
    pearson_matrix_sql,
    percent,
    unpivot_sql,
)
from tabulark.queries.files_sql import CSV_TYPED_READ
from tabulark.queries.lending import LOAN_FEATURES, OVERDUE_TASK

STREAM_CSV_INGEST = f"""
    SELECT file_id, {count_where("status = 'ok'")} AS n_ok, {count_where("status = 'bad_shape'")} AS n_bad_shape,
           {count_where("status = 'bad_value'")} AS n_bad_value, {count_where("is_overdue = 1")} AS n_overdue,
           max(loan_id) AS max_loan_id
    FROM ({CSV_TYPED_READ}) GROUP BY 1"""

STREAM_PROFILE = f"""
    SELECT column_name, n_rows, missing_count, {MISSING_SEVERITY_SQL}, mean, stddev, min_num, max_num
    FROM (SELECT column_name, count(*) AS n_rows, {count_where("is_missing")} AS missing_count, {FINITE_STATISTICS_SQL}
          FROM {table_cells_sql("loans")} GROUP BY 1)"""

STREAM_DAILY_MISSING = f"""
    SELECT *, {MISSING_SEVERITY_SQL}
    FROM (SELECT loaned_at::DATE AS loan_day, column_name AS feature, count(*) AS n_rows,
                 {count_where("v IS NULL OR isnan(v)")} AS missing_count
          FROM {unpivot_sql("loans", LOAN_FEATURES, "loaned_at")} WHERE loaned_at IS NOT NULL GROUP BY 1, 2)"""

STREAM_HISTOGRAM = f"""
    WITH bins AS {histogram_bins_sql(unpivot_sql("loans", LOAN_FEATURES), LOAN_FEATURES)},
    paired AS (FROM bins LEFT JOIN (FROM {unpivot_sql("open_loans", LOAN_FEATURES)} WHERE NOT isnan(v)) USING (column_name))
    SELECT column_name AS feature, bin, {count_where(in_bin_sql("v", "paired"))} AS n FROM paired GROUP BY 1, 2
    UNION ALL SELECT column_name, -1, {count_where("v < bin_lo")} FROM paired WHERE bin = 0 GROUP BY 1
    UNION ALL SELECT column_name, 50, {count_where("v > bin_hi")} FROM paired WHERE bin = 49 GROUP BY 1"""

STREAM_CORRELATION = pearson_matrix_sql("loans", OVERDUE_TASK.columns)

STREAM_DAILY_ACCURACY = f"""
    SELECT model_tag, predicted_at::DATE AS prediction_day, count(*) AS n,
           {count_where("true_label = predicted_label")} AS n_correct, {percent("n_correct", "n")} AS accuracy
    FROM (SELECT DISTINCT * FROM prediction_log)
    WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL AND predicted_at IS NOT NULL
    GROUP BY 1, 2"""
