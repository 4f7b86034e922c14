"""DuckDB SQL equivalent of the feature table query. Queries that fit models have none."""

from tabulark.queries.lending import BOOK_FEATURES

FEATURE_TABLE = " UNION ALL ".join(
    f"""
    SELECT '{target}' AS target_col, book_id, {target}::VARCHAR AS class_label,
           (dense_rank() OVER (ORDER BY {target}) - 1)::INT AS label_index,
           {", ".join(f"{name}::DOUBLE AS {name}" for name in BOOK_FEATURES)}
    FROM books
    WHERE {target} IS NOT NULL AND {" AND ".join(f"NOT isnan({name}::DOUBLE)" for name in BOOK_FEATURES)}"""
    for target in ("genre", "loan_limit_days")
)
