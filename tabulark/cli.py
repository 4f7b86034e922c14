"""Command-line interface: ``python -m tabulark <command> ...``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabulark.errors import InvalidRequestError, UnreadableSourceError
from tabulark.functions.columns import numeric_columns, make_unique_names
from tabulark.ml.estimators import DEFAULT_MODEL, MODEL_TYPES
from tabulark.ml.task import TEST_SIZES, Task
from tabulark.operators.sampling import DEFAULT_TEST_SIZE
from tabulark.operators.synthetic import DEFAULT_ROWS
from tabulark.plans.analysis import analyze
from tabulark.plans.charts import write_correlation, write_histogram, write_scatter
from tabulark.plans.csv_session import run_csv_session
from tabulark.plans.export import export_demo_loans
from tabulark.plans.training import score_table, train_report
from tabulark.session import get_session
from tabulark.sources.csv import load_csv
from tabulark.sources.storage import write_table
from tabulark.sources.upload_store import UploadStore

_MAX_DISPLAY_ROWS = 50
_SOURCE_HELP = (
    "CSV file, folder or glob, a *.parquet table, or with --store a stored name"
)
_STORE_HELP = "folder of the upload store"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabulark", description="Profile, chart and classify tables on Spark."
    )
    parser.add_argument(
        "--master",
        help="where Spark runs; by default as spark-submit says, or else locally",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=_MAX_DISPLAY_ROWS,
        help="how many rows of the result to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, description: str, source_help: str | None = _SOURCE_HELP
    ):
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        if source_help:
            subparser.add_argument("source", help=source_help)
        if source_help == _SOURCE_HELP:
            subparser.add_argument("--store", help=_STORE_HELP)
        subparser.add_argument(
            "output", help="folder for the results; earlier results there are replaced"
        )
        return subparser

    upload = subparsers.add_parser(
        "upload",
        help="check CSV files and store them in place of older ones of their names",
    )
    upload.add_argument("source", help="a file, or a folder of files")
    upload.add_argument("--store", required=True, help=_STORE_HELP)
    subparsers.add_parser("list", help="list the stored files").add_argument(
        "--store", required=True, help=_STORE_HELP
    )
    add_command("load", "write a table with its inferred types as Parquet")
    add_command("demo", "write made-up library loans as CSV", None).add_argument(
        "--rows", type=int, default=DEFAULT_ROWS
    )
    add_command("analyze", "write a table's schema, overview, preview and profile")
    add_command("histogram", "write the 50-bin histogram of a column").add_argument(
        "--column", required=True
    )
    add_command("correlation", "write the Pearson matrix of all numeric columns")
    scatter = add_command("scatter", "write up to 50,000 points of two columns")
    scatter.add_argument("--x", required=True)
    scatter.add_argument("--y", required=True)
    train = add_command("train", "fit, evaluate and save a classifier")
    train.add_argument("--target", required=True)
    train.add_argument(
        "--features", nargs="+", help="by default all other numeric columns"
    )
    train.add_argument("--model", choices=MODEL_TYPES, default=DEFAULT_MODEL)
    train.add_argument(
        "--test-size", type=float, choices=TEST_SIZES, default=DEFAULT_TEST_SIZE
    )
    train.add_argument(
        "--cap",
        type=int,
        help="use a random sample of about this many rows instead of all",
    )
    train.add_argument(
        "--max-depth", type=int, help="depth limit of the trees; 30 grows them fully"
    )
    score = add_command("score", "write a saved model's predictions for a table")
    score.add_argument(
        "--model-path", required=True, help="the folder `model` that training wrote"
    )
    session = add_command(
        "session", "analyse, chart and train in one run", "CSV file, folder or glob"
    )
    session.add_argument("--target", required=True)
    session.add_argument(
        "--exclude",
        nargs="+",
        default=(),
        help="numeric columns that must not be features",
    )
    session.add_argument("--model", choices=MODEL_TYPES, default=DEFAULT_MODEL)
    return parser


def _load_source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the command's input table with its original column names."""
    if args.store:
        return UploadStore(spark, args.store).load(args.source).as_headed()
    is_parquet = args.source.rstrip("/").endswith(".parquet")
    return (
        spark.read.parquet(args.source)
        if is_parquet
        else load_csv(spark, args.source).as_headed()
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    match args.command:
        case "upload":
            return (
                UploadStore(spark, args.store).upload(args.source).orderBy("upload_id")
            )
        case "list":
            return UploadStore(spark, args.store).files().orderBy("stored_name")
        case "demo":
            return export_demo_loans(spark, args.output, args.rows)
        case "session":
            return run_csv_session(
                spark, args.source, args.target, args.output, args.exclude, args.model
            )
        case "analyze":
            return analyze(_load_source(spark, args), args.output)
        case _:
            source_df = _load_source(spark, args)
            return _run_table_command(
                source_df.toDF(*make_unique_names(source_df.columns)), args
            )


def _run_table_command(df: DataFrame, args: argparse.Namespace) -> DataFrame:
    match args.command:
        case "load":
            return write_table(df, args.output)
        case "histogram":
            return write_histogram(df, args.column, args.output)
        case "correlation":
            return write_correlation(df, args.output)
        case "scatter":
            return write_scatter(df, args.x, args.y, args.output)
        case "score":
            return score_table(df, args.model_path, args.output)
        case _:
            task = Task(
                args.target,
                args.features
                or [name for name in numeric_columns(df) if name != args.target],
            )
            run = train_report(
                df,
                task,
                args.output,
                args.model,
                args.test_size,
                args.cap,
                max_depth=args.max_depth,
            )
            return run.report


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    try:
        _run(get_session(args.master), args).show(
            args.show, truncate=0 if args.command in ("upload", "list") else 30
        )
    except (InvalidRequestError, UnreadableSourceError, FileExistsError) as error:
        print(f"tabulark: {error}", file=sys.stderr)
        return 1
    return 0
