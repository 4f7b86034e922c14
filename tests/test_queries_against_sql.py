"""Check that every query with a SQL equivalent returns the same schema and rows as DuckDB."""

import shutil
from importlib import import_module

import duckdb
import pytest

from tests.support import assert_rows_equal

# Synthetic dirty data: infinities, constant and all-null columns, invalid labels, malformed lines and duplicate skew.
DIRTY_DATA_SQL = {
    "loans": """
        SELECT * REPLACE (
            CASE loan_id % 97 WHEN 0 THEN 'inf' WHEN 1 THEN '-inf' ELSE reader_total_loans END AS reader_total_loans,
            CASE loan_id % 89 WHEN 0 THEN 'nan' ELSE reader_prev_overdue END AS reader_prev_overdue,
            CASE loan_id % 83 WHEN 0 THEN 'inf' ELSE fine_amount END AS fine_amount,
            CASE loan_id % 79 WHEN 0 THEN 2 ELSE is_overdue END AS is_overdue,
            4 AS copies_available)
        FROM (FROM original UNION ALL SELECT original.* FROM original, range(1500) WHERE loan_id = 2)""",
    "open_loans": """
        SELECT * REPLACE (
            NULL::INT AS reader_age, CASE loan_id % 9 WHEN 0 THEN '-inf' ELSE 9 * distance_km END AS distance_km)
        FROM original""",
    "reader_surveys": """
        SELECT * REPLACE (CASE response_id % 7 WHEN 0 THEN 'inf' ELSE q110 END AS q110, 0.1::DOUBLE AS q111)
        FROM original""",
    "prediction_log": """
        SELECT * REPLACE (CASE WHEN model_tag < (SELECT max(model_tag) FROM original) THEN true_label END AS true_label)
        FROM (FROM original UNION ALL SELECT original.* FROM original, range(300) WHERE entry_id = 2)""",
    "loan_csv": """
        SELECT * REPLACE (
            CASE line_no % 23 WHEN 2 THEN '  ' WHEN 3 THEN line_text || ',' WHEN 4 THEN line_text || '0000000000'
                              WHEN 5 THEN '+' || line_text WHEN 6 THEN replace(line_text, '.0,', 'e0,')
                              WHEN 7 THEN repeat('"",', 13) ELSE line_text END AS line_text)
        FROM original""",
    "upload_lines": """
        SELECT * REPLACE (CASE WHEN line_no = 1 AND upload_id % 3 = 0 THEN ' ' ELSE line_text END AS line_text)
        FROM original
        UNION ALL SELECT upload_id, 1000000, line_text FROM original WHERE line_no = 1 AND upload_id % 3 = 1""",
    "uploads": "SELECT * REPLACE ('file' || upload_id % 2 AS file_name) FROM original",
}


@pytest.fixture(scope="module")
def damaged_dir(data_root, tmp_path_factory) -> str:
    out_dir = tmp_path_factory.mktemp("damaged")
    for path in (data_root / "sf0.001").glob("*.parquet"):
        if path.stem in DIRTY_DATA_SQL:
            duckdb.sql(
                f"COPY (WITH original AS (FROM '{path}') {DIRTY_DATA_SQL[path.stem]}) TO '{out_dir / path.name}'"
            )
        else:
            shutil.copyfile(path, out_dir / path.name)
    return str(out_dir)


@pytest.fixture(scope="module")
def odd_dir(data_root) -> str:
    """Return the directory of edge-case tables with many nulls, duplicate rows and duplicate keys."""
    if not (data_root / "odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no folder `odd`")
    return str(data_root / "odd")


def _queries_with_sql():
    for area in (
        "files",
        "profiling",
        "charts",
        "sampling",
        "evaluation",
        "training",
        "streams",
    ):
        query_module, sql_module = (
            import_module(f"tabulark.queries.{name}") for name in (area, f"{area}_sql")
        )
        for name, sql in vars(sql_module).items():
            if name.isupper() and callable(
                query := getattr(query_module, name.lower(), None)
            ):
                yield pytest.param(query, sql, id=query.__name__)


@pytest.mark.parametrize("tables", ["data_dir", "damaged_dir"])
@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, run_sql, request, query, sql, tables):
    input_dir = request.getfixturevalue(tables)
    actual = query(spark, input_dir).toArrow()
    expected = run_sql(input_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert expected.num_rows > 0
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql_on_edge_cases(spark, run_sql, odd_dir, query, sql):
    assert_rows_equal(query(spark, odd_dir), run_sql(odd_dir, sql))
