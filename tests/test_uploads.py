"""Test upload ingestion, storage and profiling. All file names and contents are synthetic."""

import csv
import re
import unicodedata
from datetime import datetime

import pytest

from tabulark.errors import UnreadableSourceError
from tabulark.operators import uploads
from tabulark.queries import files
from tabulark.sources.text_files import read_numbered_lines
from tabulark.sources.upload_store import UploadStore
from tests.support import assert_rows_equal, make_df


def make_uploads_df(spark, *entries):
    """Build an uploads DataFrame from (id, file name, day of January[, size in bytes]) tuples."""
    rows = [
        (i, name, size[0] if size else None, datetime(2024, 1, day))
        for i, name, day, *size in entries
    ]
    return make_df(
        spark,
        "upload_id bigint, file_name string, request_bytes bigint, uploaded_at timestamp_ntz",
        *rows,
    )


def make_lines_df(spark, contents: dict[int, str]):
    rows = [
        (i, line_no, line)
        for i, text in contents.items()
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]
    return make_df(
        spark, "upload_id bigint, line_no bigint, line_text string", *rows
    ).repartition(3)


def test_file_names_are_validated_and_sanitized(spark):
    cases = [
        (None, 2**30, "too_large", None),
        (None, 1, "no_file", None),
        ("", 1, "no_file", None),
        ("a.csv ", 1, "not_csv", None),
        ("a.csv\n", 1, "not_csv", None),
        ("A.CSV", 500 * 2**20, None, "A.CSV"),
        ("../../etc/résumé  (1).csv", None, None, "etc_resume_1.csv"),
        ("отчёт № ５.csv", 1, None, "No_5.csv"),
        ("книги.csv", 1, None, "csv"),
    ]
    validated_df = uploads.validate_uploads(
        make_uploads_df(
            spark, *((i, case[0], 1, case[1]) for i, case in enumerate(cases))
        )
    )
    expected = [(i, *case[2:]) for i, case in enumerate(cases)]
    assert_rows_equal(
        validated_df.select("upload_id", "refusal", "stored_name"), expected
    )


def test_store_keeps_latest_version_per_file_name(spark, tmp_path):
    lines = make_lines_df(
        spark,
        {
            1: "a,b\n1,2\n3,4",
            2: '\nid,"x,y",ID,\n7,true\n \n7,true',
            3: "z\n9",
            4: "old\n0",
        },
    )

    def ingest(*entries):
        return UploadStore(spark, str(tmp_path)).intake(
            make_uploads_df(spark, *entries), lines
        )

    assert_rows_equal(
        ingest((1, "a b.csv", 2), (5, "empty.csv", 2)),
        [(1, "stored", "a_b.csv", 2, 2), (5, "stored", "empty.csv", 0, 0)],
    )
    second_batch = [(2, "a/b.csv", 2), (3, "a_b.csv", 9, 2**30), (4, "a_b.csv", 1)]
    expected = [
        (2, "stored", "a_b.csv", 2, 4),
        (3, "too_large", None, None, None),
        (4, "replaced", "a_b.csv", 1, 1),
    ]
    assert_rows_equal(ingest(*second_batch), expected)
    paths_before = sorted(tmp_path.rglob("*"))
    assert_rows_equal(ingest(*second_batch), expected)
    assert sorted(tmp_path.rglob("*")) == paths_before

    store = UploadStore(spark, str(tmp_path))
    assert_rows_equal(
        store.files().select("stored_name", "upload_id"),
        [("a_b.csv", 2), ("empty.csv", 5)],
    )
    loaded = store.load("a_b.csv")
    assert loaded.table.dtypes == [
        ("id0", "int"),
        ("x,y", "boolean"),
        ("ID2", "string"),
        ("_c3", "string"),
    ]
    assert_rows_equal(loaded.table, [(7, True, None, None)] * 2)
    for name in ("absent.csv", "empty.csv"):
        with pytest.raises(UnreadableSourceError):
            store.load(name)


def test_upload_intake_matches_python_reference(spark, data_dir, table):
    lines = table("upload_lines").sort_values("line_no")
    lines_by_upload = (
        lines[lines.line_text.str.strip(" ") != ""]
        .groupby("upload_id")
        .line_text.agg(list)
    )
    expected, latest_id_by_name = {}, {}
    for upload in (
        table("uploads").sort_values(["uploaded_at", "upload_id"]).itertuples()
    ):
        if upload.request_bytes > 524_288_000:
            expected[upload.upload_id] = ["too_large", None, None, None]
        elif not upload.file_name or not upload.file_name.lower().endswith(".csv"):
            expected[upload.upload_id] = [
                "not_csv" if upload.file_name else "no_file",
                None,
                None,
                None,
            ]
        else:
            ascii_name = "".join(
                filter(str.isascii, unicodedata.normalize("NFKD", upload.file_name))
            )
            name = re.sub(
                r"[^\w.-]", "", "_".join(re.findall(r"[^/\s]+", ascii_name))
            ).strip("._")
            if name in latest_id_by_name:
                expected[latest_id_by_name[name]][0] = "replaced"
            latest_id_by_name[name] = upload.upload_id
            header, *records = list(
                csv.reader(lines_by_upload.get(upload.upload_id, []))
            ) or [[]]
            expected[upload.upload_id] = ["stored", name, len(records), len(header)]
    assert_rows_equal(
        files.upload_intake(spark, data_dir),
        [(i, *outcome) for i, outcome in expected.items()],
    )


def test_stored_file_profile_matches_upload_profile(spark, data_dir):
    stored = files.upload_intake(spark, data_dir).where("status = 'stored'").toPandas()
    largest = stored.loc[stored.n_rows.idxmax()]
    expected = (
        files.profile_all_uploads(spark, data_dir)
        .where(f"upload_id = {largest.upload_id}")
        .drop("upload_id")
    )
    assert_rows_equal(
        files.stored_file_profile(spark, data_dir).select(*expected.columns), expected
    )


def test_profile_excludes_header_row(spark):
    lines = make_lines_df(
        spark,
        {
            1: " \n2024,x,,NaN\n1.5,NaN,a\nNaN,NA\n,1,b,,surplus",
            2: "1,true",
            3: "a\n1\na",
            4: " ",
        },
    )
    assert_rows_equal(
        uploads.profile_uploads(lines),
        [
            (1, 1, "2024", "double", 3, 2, 66.67, "high"),
            (1, 2, "x", "string", 3, 0, 0.0, "ok"),
            (1, 3, "", "string", 3, 1, 33.33, "high"),
            (1, 4, "NaN", "string", 3, 3, 100.0, "high"),
            (2, 1, "1", "string", 0, 0, 0.0, "ok"),
            (2, 2, "true", "string", 0, 0, 0.0, "ok"),
            (3, 1, "a", "string", 2, 0, 0.0, "ok"),
        ],
    )


def test_finds_non_numeric_values_across_file_chunks(spark, monkeypatch):
    monkeypatch.setattr(uploads, "_LINES_PER_STRETCH", 2)
    text = 'km,word,n\n1,a,1\n"a ""b""",b,2\nNaN,3,3\nkm,c\n2e3\n"a ""b"""\n,d'
    assert_rows_equal(
        uploads.find_non_numeric_values(make_lines_df(spark, {1: text})),
        [(1, 1, "km", 'a "b"', 2, 3, 3), (1, 1, "km", "km", 1, 5, 3)],
    )


def test_schema_changes_ignore_column_order_and_headerless_uploads(spark):
    lines = make_lines_df(
        spark,
        {
            1: "a,b,a\n1,2,x",
            2: "b,a\n2,1",
            4: "a,c\n1.5,true",
            5: "z\n1",
            6: "y\n1",
            7: "x\n1",
        },
    )
    entries = [
        (1, "f", 1),
        (2, "f", 1),
        (3, "f", 2),
        (4, "f", 3),
        (5, "F", 4),
        (6, None, 5),
        (7, None, 6),
    ]
    assert_rows_equal(
        uploads.detect_schema_changes(make_uploads_df(spark, *entries), lines),
        [
            (4, 2, "a", "retyped", "int", "double"),
            (4, 2, "b", "removed", "int", None),
            (4, 2, "c", "added", None, "boolean"),
        ],
    )


def test_schema_changes_track_file_name_across_partitions(uncoalesced):
    ids = range(1, 61)
    lines = make_lines_df(uncoalesced, {i: f"a\n{'1' if i % 2 else 'x'}" for i in ids})
    changes = uploads.detect_schema_changes(
        make_uploads_df(uncoalesced, *((i, "f", 1) for i in ids)), lines
    )
    assert_rows_equal(
        changes.select("upload_id", "previous_upload_id"), [(i, i - 1) for i in ids[1:]]
    )


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, split_bytes):
    lines = [
        "имя,b",
        "",
        '"x\ry"',
        "\t",
        "a line that spans several splits",
        "",
        "last",
    ]
    (tmp_path / "_1").write_bytes("".join(f"{line}\n" for line in lines).encode())
    (tmp_path / ".2").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    files_df = make_df(
        spark,
        "file_id bigint, path string",
        (1, f"file:{tmp_path}/_1"),
        (2, f"file:{tmp_path}/.2"),
    )
    expected = [
        (file_id, line_no, line)
        for file_id in (1, 2)
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_rows_equal(read_numbered_lines(files_df, split_bytes), expected)


def test_local_files_are_stored_replaced_and_read_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(uploads, "_LINES_PER_STRETCH", 2)
    input_dir = tmp_path / "inbox"
    store = UploadStore(spark, str(tmp_path / "store"))
    input_dir.mkdir()
    contents = {
        "_my é.csv": "old\n1\n2\n3\n4",
        "big.csv": "a\n" * 99,
        "gone.csv": "a\n1",
        "notes.txt": "a",
    }
    for name, content in contents.items():
        (input_dir / name).write_text(content)
    statuses = store.upload(str(input_dir), max_bytes=99).select("file_name", "status")
    assert_rows_equal(
        statuses,
        list(zip(contents, ["stored", "too_large", "stored", "not_csv"], strict=True)),
    )
    for name, content in {
        "my_e.csv": '\na,\n \n1,"x""y",surplus\n\n2',
        "gone.csv": "",
    }.items():
        (input_dir / name).write_text(content)
        store.upload(str(input_dir / name))
    assert_rows_equal(
        store.files().select("stored_name", "n_rows"),
        [("my_e.csv", 2), ("gone.csv", 0)],
    )
    fields = [
        (0, 1, "a"),
        (0, 2, None),
        (1, 1, "1"),
        (1, 2, 'x"y'),
        (2, 1, "2"),
        (2, 2, None),
    ]
    assert_rows_equal(
        store.fields().drop("upload_id"), [("my_e.csv", *field) for field in fields]
    )
    assert_rows_equal(store.load("my_e.csv").table, [(1, 'x"y'), (2, None)])
    with pytest.raises(UnreadableSourceError):
        store.upload(str(input_dir / "absent.csv"))
