import pandas as pd
import pytest

from tabulark.cli import main
from tabulark.ml.classifier import load_model

TABLES = (
    "profile",
    "overview",
    "schema",
    "preview",
    "histogram",
    "correlation",
    "confusion_matrix",
    "report",
)


@pytest.fixture(scope="module")
def demo(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("cli") / "new" / "loans")
    assert main(["demo", path, "--rows", "1000"]) == 0
    return path


def test_session_rerun_does_not_duplicate_output(demo, tmp_path):
    options = [
        "--target",
        "is_overdue",
        "--model",
        "logistic_regression",
        "--exclude",
        "days_overdue",
        "fine_amount",
    ]
    for _ in range(2):
        assert main(["session", demo, str(tmp_path), *options]) == 0
    assert [len(pd.read_parquet(tmp_path / name)) for name in TABLES] == [
        14,
        1,
        14,
        20,
        50,
        169,
        4,
        1,
    ]
    assert (
        main(
            [
                "score",
                demo,
                str(tmp_path / "scored"),
                "--model-path",
                str(tmp_path / "model"),
            ]
        )
        == 0
    )
    assert (
        len(pd.read_parquet(tmp_path / "scored"))
        == len(pd.read_parquet(tmp_path / "scatter"))
        == 1000
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("analyze", "severity"),
        ("histogram --column reader_age", "bin_lo"),
        ("correlation", "pearson"),
        ("scatter --x reader_age --y distance_km", "|"),
        (
            "train --target genre --features reader_age --model logistic_regression --cap 500",
            "accuracy",
        ),
    ],
)
def test_commands_print_their_result(demo, tmp_path, capsys, command, shown):
    name, *options = command.split()
    assert main([name, demo, str(tmp_path), *options]) == 0
    assert shown in capsys.readouterr().out


def test_invalid_request_prints_one_line_error_and_exits_nonzero(
    demo, tmp_path, capsys
):
    assert main(["histogram", demo, str(tmp_path), "--column", "genre"]) == 1
    assert (
        capsys.readouterr().err
        == "tabulark: the table has no numeric column called ['genre']\n"
    )


def test_uploaded_file_is_listed_and_usable_by_name(spark, tmp_path, capsys):
    (tmp_path / "my table.csv").write_text(
        "x,X,y\n" + "".join(f"{n},{n % 3},{n > 9}\n" for n in range(20))
    )
    store_args = ["--store", str(tmp_path / "store")]
    assert (
        main(["upload", str(tmp_path / "my table.csv"), *store_args]) == 0
        and "stored" in capsys.readouterr().out
    )
    assert (
        main(["list", *store_args]) == 0 and "my_table.csv" in capsys.readouterr().out
    )
    for command, *options in (
        ["load"],
        ["analyze"],
        ["train", "--target", "y", "--max-depth", "12"],
    ):
        assert (
            main(
                [
                    command,
                    "my_table.csv",
                    str(tmp_path / command),
                    *store_args,
                    *options,
                ]
            )
            == 0
        )
    assert pd.read_parquet(tmp_path / "load").shape == (20, 3)
    assert list(pd.read_parquet(tmp_path / "analyze" / "schema").column_name) == [
        "x",
        "X",
        "y",
    ]
    assert (
        load_model(spark, str(tmp_path / "train" / "model")).members[0].getMaxDepth()
        == 12
    )
    assert main(["load", "other.csv", str(tmp_path / "load"), *store_args]) == 1
