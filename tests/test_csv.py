"""Tests for CSV reading, schema inference and writing. All malformed lines are synthetic test data."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulark.errors import UnreadableSourceError
from tabulark.functions.csv_text import field_text, split_fields
from tabulark.plans.export import export_csv
from tabulark.plans.ingest import ingest_lines
from tabulark.queries import files
from tabulark.session import child_session
from tabulark.sources.csv import csv_scan, csv_sink, load_csv, write_csv_lines
from tests.support import INF, NAN, assert_rows_equal, collect_rows, make_df

LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"

INFERRED_TYPES = [
    ("int", ["1", '"-2"', "+2147483647", "-2147483648", "000000000000000000000007"]),
    ("bigint", ["1", "2147483648"]),
    ("bigint", ["9223372036854775807", "-9223372036854775808"]),
    ("decimal(19,0)", ["9223372036854775808"]),
    ("decimal(21,0)", ["5", "-460000000000000081625"]),
    ("double", ["1" * 39]),
    ("double", ["1", "2.", ".5", "-1e-3", "NaN", "460000000000000081625"]),
    ("boolean", ["true", "FALSE", "True"]),
    ("date", ["2024-02-29"]),
    ("timestamp", ["2024-02-29 23:59:59"]),
    ("string", [""]),
    ("string", ["3", "NA"]),
    ("string", ["12d"]),
    ("string", [" 12"]),
    ("string", ["nan"]),
    ("string", ["1", "true"]),
    ("string", ["2023-02-29"]),
    ("string", ["2024-03"]),
    ("string", ["2024-02-29", "2024-02-29 23:59:59"]),
    ("string", ["2024-02-29 25:00:00"]),
]


def test_infers_first_type_matching_all_column_values(spark, tmp_path):
    lines = [[f"c{i}" for i in range(len(INFERRED_TYPES))]]
    lines += [
        [values[row] if row < len(values) else "" for _, values in INFERRED_TYPES]
        for row in range(6)
    ]
    (tmp_path / "types.csv").write_text("\n".join(",".join(line) for line in lines))
    df = csv_scan(spark, str(tmp_path / "types.csv"))
    assert [data_type for _, data_type in df.dtypes] == [
        data_type for data_type, _ in INFERRED_TYPES
    ]
    non_null_counts = df.agg(*map(F.count, df.columns)).first()
    assert list(non_null_counts) == [
        sum(map(bool, values)) for _, values in INFERRED_TYPES
    ]


def test_handles_ragged_blank_and_duplicate_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,"a.b, c"\n1,"say ""hi"""\n\n   \n2\n3,#x,surplus\n3,#x,surplus\n'
    )
    loaded = load_csv(spark, str(tmp_path))
    assert (loaded.table.columns, loaded.n_rows) == (["id", "a.b, c"], 4)
    assert_rows_equal(loaded.table, [(1, 'say "hi"'), (2, None), (3, "#x"), (3, "#x")])


def test_preserves_raw_header_and_deduplicates_column_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,ID,,x,x,id0\n1,2,3,4,5,6\n")
    loaded = load_csv(spark, str(tmp_path))
    assert loaded.as_headed().columns == ["id", "ID", "", "x", "x", "id0"]
    assert_rows_equal(
        loaded.table.select("id0_", "ID1", "_c2", "x3", "x4", "id0"),
        [(1, 2, 3, 4, 5, 6)],
    )


@pytest.mark.parametrize(
    ("content", "rows"),
    [
        ("a,b\n1,x\n\t\n2,y\n", [("1", "x"), ("\t", None), ("2", "y")]),
        ('a,b\n1,"x\ry"\n', [(1, "x\ry")]),
        ('\ufeff\r\n"a",b\r\n1,2\r\n \r\n3,4', [(1, 2), (3, 4)]),
        ("a,b\n1,2\na,b\n", [("1", "2"), ("a", "b")]),
    ],
    ids=["tab", "quoted return", "CRLF and byte-order mark", "header as data"],
)
def test_line_parsing_edge_cases(spark, tmp_path, content, rows):
    (tmp_path / "a [1]%.csv").write_bytes(content.encode())
    loaded = load_csv(spark, str(tmp_path))
    assert (loaded.header, loaded.n_rows) == (("a", "b"), len(rows))
    assert_rows_equal(loaded.table, rows)


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("age,km\n30,1\n")
    (tmp_path / "b.csv").write_text("km,age\n" + "2,40\n" * 9)
    with pytest.raises(UnreadableSourceError, match="b.csv differs"):
        load_csv(spark, str(tmp_path))


def test_large_file_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"n\r\n" + b"".join(b"%d\r\n" % n for n in range(2000))
    )
    df = csv_scan(
        child_session(spark, {"spark.sql.files.maxPartitionBytes": "1001"}),
        str(tmp_path),
    )
    assert df.rdd.getNumPartitions() > 8
    assert_rows_equal(df, spark.range(2000))


def test_multi_line_option_reads_quoted_newlines(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,"x\n""""y"\n')
    assert_rows_equal(csv_scan(spark, str(tmp_path), multi_line=True), [(1, 'x\n""y')])


def test_missing_and_empty_sources_raise(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    for name in ("absent.csv", "empty.csv"):
        with pytest.raises(UnreadableSourceError, match=name):
            load_csv(spark, str(tmp_path / name))


@pytest.mark.parametrize("partitions", [1, 5])
def test_write_csv_lines_uses_header_of_lowest_file_id(spark, tmp_path, partitions):
    rows = [
        (7, 1, "x,y"),
        (7, 2, "3,c"),
        (2, 1, "id,name"),
        (2, 2, "1,a"),
        (2, 3, " "),
        (2, 4, "1,a"),
        (9, 1, "x"),
    ]
    write_csv_lines(
        make_df(spark, LINE_SCHEMA, *rows).repartition(partitions),
        str(tmp_path / "files"),
    )
    df = csv_scan(spark, str(tmp_path / "files"))
    assert df.dtypes == [("id", "int"), ("name", "string")]
    assert_rows_equal(df, [(1, "a"), (1, "a"), (3, "c")])


def test_loaded_loans_match_stdlib_csv_reader(spark, data_dir, table):
    loaded = files.csv_scan(spark, data_dir)
    lines = table("loan_csv")
    parsers = [
        {"int": int, "bigint": int, "double": float, "string": str}[data_type]
        for _, data_type in loaded.dtypes
    ]
    records = csv.reader(
        lines.line_text[(lines.line_no > 1) & (lines.line_text.str.strip() != "")]
    )
    padded = (
        zip(parsers, record + [""] * len(parsers), strict=False) for record in records
    )
    assert_rows_equal(
        loaded,
        [
            tuple(parse(text) if text else None for parse, text in fields)
            for fields in padded
        ],
    )


def test_header_only_file_loads_as_empty_table_with_string_columns(spark, tmp_path):
    write_csv_lines(make_df(spark, LINE_SCHEMA, (1, 1, "a,b")), str(tmp_path / "files"))
    loaded = load_csv(spark, str(tmp_path / "files"))
    assert (loaded.table.dtypes, loaded.n_rows) == (
        [("a", "string"), ("b", "string")],
        0,
    )


@settings(max_examples=8)
@given(
    records=st.lists(
        st.lists(st.text('a,"\\ я', max_size=5), min_size=2, max_size=4),
        min_size=30,
        max_size=60,
    )
)
def test_split_fields_parses_stdlib_csv_writer_output(spark, records):
    records = [*records, ['long "' * 50_000, ""]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = make_df(spark, "line string", *zip(buffer.getvalue().splitlines()))
    assert [
        fields
        for (fields,) in collect_rows(
            lines.select(F.transform(split_fields(lines.line), field_text))
        )
    ] == records


@settings(max_examples=6)
@given(
    values=st.lists(
        st.tuples(st.text("a ,\"\\\t\n\r#;'é́📚", max_size=8) | st.none(), st.floats()),
        min_size=40,
        max_size=80,
    )
)
def test_export_round_trips_values(spark, tmp_path, values):
    values = [
        *values,
        ("NA", INF),
        ('""', NAN),
        ("x" * 100_000, 0.1 + 0.2),
        ("text", -INF),
    ]
    rows = [(text, number, i) for i, (text, number) in enumerate(values)]
    reloaded_df = export_csv(
        make_df(spark, "text string, `a.b` double, id int", *rows),
        str(tmp_path / "export"),
    )
    expected = [
        (text or None, number if number == number else None, i)
        for text, number, i in rows
    ]
    assert sorted(collect_rows(reloaded_df), key=lambda row: row[2]) == expected


def test_infers_schema_of_exported_csv(spark, tmp_path):
    row = (
        1,
        2**40,
        Decimal(10**20),
        0.5,
        True,
        date(2024, 1, 2),
        datetime(2024, 1, 2, 3, 4, 5),
    )
    schema = (
        "a int, b bigint, c decimal(21,0), d float, e boolean, f date, g timestamp_ntz"
    )
    assert_rows_equal(
        export_csv(make_df(spark, schema, row), str(tmp_path / "export")), [row]
    )
    inferred = [
        data_type for _, data_type in csv_scan(spark, str(tmp_path / "export")).dtypes
    ]
    assert inferred == [
        "int",
        "bigint",
        "decimal(21,0)",
        "double",
        "boolean",
        "date",
        "timestamp",
    ]


def test_missing_values_export_as_empty_fields_and_round_trip_in_single_column(
    spark, tmp_path
):
    csv_sink(
        make_df(spark, "a string, b double, c int", ("", NAN, None)),
        str(tmp_path / "wide"),
    )
    assert [part.read_text() for part in (tmp_path / "wide").glob("part-*")] == [
        "a,b,c\n,,\n"
    ]
    single_column_df = make_df(spark, "a double", (1.0,), (None,), (NAN,))
    assert_rows_equal(
        export_csv(single_column_df, str(tmp_path / "single")),
        [(1.0,), (None,), (None,)],
    )


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    cases = {
        '+1," a,""b""",-1.5e3': ("ok", 1, ' a,"b"', -1500.0),
        '"2",NA,NaN': ("ok", 2, "NA", NAN),
        ',"",': ("ok", None, None, None),
        "1,a": ("bad_shape", None, None, None),
        "x,a,1,": ("bad_shape", None, None, None),
        **dict.fromkeys(
            ["2147483648,a,1", "1.0,a,1", " 1,a,1", "1,a,NA", "1,a,2d"],
            ("bad_value", None, None, None),
        ),
    }
    raw_lines = ["id,name,size", "  ", *cases]
    lines_df = make_df(
        spark,
        LINE_SCHEMA,
        *((1, line_no, text) for line_no, text in enumerate(raw_lines, start=1)),
    )
    schema = StructType.fromDDL("id int, name string, size double")
    ingested = ingest_lines(
        lines_df, schema, str(tmp_path / "typed"), str(tmp_path / "quarantine")
    )
    assert_rows_equal(
        ingested.all_lines(),
        [(1, i, *expected) for i, expected in enumerate(cases.values(), start=3)],
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "line_text", "status"
    )
    assert_rows_equal(
        quarantined_df,
        [
            (text, expected[0])
            for text, expected in cases.items()
            if expected[0] != "ok"
        ],
    )
