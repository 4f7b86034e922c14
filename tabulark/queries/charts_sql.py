"""DuckDB reference SQL for the chart queries."""

from tabulark.queries.common_sql import (
    LOAN_NUMERIC_COLUMNS,
    histogram_bins_sql,
    count_where,
    in_bin_sql,
    pearson_matrix_sql,
    percent,
    unpivot_sql,
)
from tabulark.queries.lending import LOAN_FEATURES, QUESTION_COLUMNS

ALL_HISTOGRAMS = f"""
    WITH cells AS {unpivot_sql("loans", LOAN_NUMERIC_COLUMNS)}
    SELECT b.*, count(v) AS n
    FROM {histogram_bins_sql("cells", LOAN_NUMERIC_COLUMNS)} b LEFT JOIN cells c ON c.column_name = b.column_name AND {in_bin_sql("v")}
    WHERE b.column_name NOT IN (SELECT column_name FROM cells WHERE isinf(v))
    GROUP BY ALL"""

HISTOGRAM_CHART = f"SELECT bin, bin_lo, bin_hi, n FROM ({ALL_HISTOGRAMS}) WHERE column_name = 'distance_km'"

HISTOGRAMS_BY_LABEL = f"""
    WITH cells AS (FROM {unpivot_sql("loans", LOAN_FEATURES, "is_overdue")} WHERE is_overdue IN (0, 1))
    SELECT b.column_name AS feature, bin, bin_lo, bin_hi, {count_where("is_overdue = 0")} AS n_on_time,
           {count_where("is_overdue = 1")} AS n_overdue, {percent("n_overdue", "count(v)")} AS overdue_pct
    FROM {histogram_bins_sql("cells", LOAN_FEATURES)} b LEFT JOIN cells c ON c.column_name = b.column_name AND {in_bin_sql("v")}
    GROUP BY 1, 2, 3, 4"""

SCATTER_DENSITY = f"""
    WITH points AS (SELECT reader_age::DOUBLE AS x, distance_km AS y FROM loans WHERE isfinite(x) AND isfinite(y)),
    bins AS {histogram_bins_sql(unpivot_sql("points", "xy"), "xy")}
    SELECT across.bin AS x_bin, up.bin AS y_bin, across.bin_lo AS x_lo, up.bin_lo AS y_lo, count(*) AS n
    FROM points
    JOIN bins across ON across.column_name = 'x' AND {in_bin_sql("x", "across")}
    JOIN bins up ON up.column_name = 'y' AND {in_bin_sql("y", "up")}
    GROUP BY ALL"""

CORRELATION_CHART = pearson_matrix_sql("loans", LOAN_NUMERIC_COLUMNS)

WIDE_CORRELATION = pearson_matrix_sql(
    "reader_surveys", ("response_id", "reader_id", *QUESTION_COLUMNS)
)

TOP_CORRELATED_PAIRS = f"""
    WITH cells AS (FROM {unpivot_sql("reader_surveys", QUESTION_COLUMNS, "response_id")} WHERE isfinite(v)),
    pairs AS (
        SELECT x.column_name AS col_x, y.column_name AS col_y, count(*) AS n_rows, corr(x.v, y.v) AS pearson
        FROM cells x JOIN cells y USING (response_id) WHERE x.column_name < y.column_name
        GROUP BY 1, 2 HAVING min(x.v) < max(x.v) AND min(y.v) < max(y.v))
    SELECT col_x, col_y, (row_number() OVER (ORDER BY abs(pearson) DESC, col_x, col_y))::INT AS rank_no, n_rows, pearson
    FROM pairs QUALIFY rank_no <= 50"""
