"""Queries on uploads and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.errors import UnreadableSourceError
from tabulark.frames import repartition_small_scan
from tabulark.operators import uploads
from tabulark.operators.summary import schema_report
from tabulark.plans.analysis import analyze, analyze_csv
from tabulark.plans.csv_session import run_csv_session
from tabulark.plans.export import export_csv, export_demo_loans
from tabulark.plans.ingest import ingest_lines
from tabulark.queries.lending import NON_FEATURE_COLUMNS, loan_csv_schema
from tabulark.sources.csv import load_csv, write_csv_lines
from tabulark.sources.storage import get_output_dir, new_work_dir
from tabulark.sources.tables import read_table, read_tables
from tabulark.sources.upload_store import UploadStore


def _loan_csv_folder(spark: SparkSession, data_dir: str) -> str:
    csv_dir = new_work_dir(spark, "loan_csv")
    write_csv_lines(read_table(spark, data_dir, "loan_csv"), csv_dir)
    return csv_dir


def _read_uploads_and_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(read_tables(spark, data_dir, ["uploads", "upload_lines"]).values())


def upload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all uploads, store the latest per sanitised file name, and return each upload's status."""
    output_dir = get_output_dir(spark, data_dir, "upload_intake")
    return UploadStore(spark, output_dir).intake(
        *_read_uploads_and_lines(spark, data_dir)
    )


def stored_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads, find the stored file with the most rows, load it by name and profile it."""
    output_dir = get_output_dir(spark, data_dir, "stored_file_profile")
    store = UploadStore(spark, f"{output_dir}/store")
    store.intake(*_read_uploads_and_lines(spark, data_dir))
    largest_file = (
        store.files()
        .filter("n_columns > 0")
        .orderBy(F.desc("n_rows"), "stored_name")
        .first()
    )
    if largest_file is None:
        raise UnreadableSourceError("no upload with a header was stored")
    profile_df = analyze(store.load(largest_file.stored_name).as_headed(), output_dir)
    return profile_df.select(F.lit(largest_file.stored_name).alias("stored_name"), "*")


def profile_all_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and missing-value severity of every column in every uploaded file."""
    return uploads.profile_uploads(read_table(spark, data_dir, "upload_lines"))


def upload_numeric_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the non-numeric values that exclude an upload's mostly numeric columns from charts and training."""
    return uploads.find_non_numeric_values(read_table(spark, data_dir, "upload_lines"))


def upload_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns that were added, removed or changed type between uploads with the same file name."""
    return uploads.detect_schema_changes(*_read_uploads_and_lines(spark, data_dir))


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred schema and the row and column counts of the loans CSV dataset."""
    loaded_csv = load_csv(spark, _loan_csv_folder(spark, data_dir))
    size_cols = {
        "n_rows": F.lit(loaded_csv.n_rows).cast("bigint"),
        "n_columns": F.lit(len(loaded_csv.table.columns)),
    }
    return schema_report(loaded_csv.as_headed()).withColumns(size_cols)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loans CSV dataset with inferred column types."""
    return load_csv(spark, _loan_csv_folder(spark, data_dir)).table


def csv_to_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the loans CSV dataset directly from its files."""
    output_dir = get_output_dir(spark, data_dir, "csv_to_profile")
    profile_df = analyze_csv(spark, _loan_csv_folder(spark, data_dir), output_dir)
    return profile_df.drop("ordinal", "n_rows")


def csv_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and chart the loans CSV dataset, train a random forest to predict overdue loans, and return its report."""
    csv_dir = _loan_csv_folder(spark, data_dir)
    output_dir = get_output_dir(spark, data_dir, "csv_to_model")
    report_df = run_csv_session(
        spark, csv_dir, "is_overdue", output_dir, exclude=NON_FEATURE_COLUMNS
    )
    return report_df.drop("model_name", "has_importance", "train_time")


def csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the loan CSV lines, quarantine malformed ones, and return every line with its status and typed values."""
    lines_df = repartition_small_scan(read_table(spark, data_dir, "loan_csv"))
    output_dir = get_output_dir(spark, data_dir, "csv_typed_read")
    return ingest_lines(
        lines_df, loan_csv_schema(), f"{output_dir}/typed", f"{output_dir}/quarantine"
    ).all_lines()


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the books table, whose text includes CSV edge cases, and return it as read back from the export."""
    output_dir = get_output_dir(spark, data_dir, "csv_export_roundtrip")
    return export_csv(
        repartition_small_scan(read_table(spark, data_dir, "books")), output_dir
    )


def demo_loans_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export synthetic loans to CSV, matching the row count of the loans table."""
    output_dir = get_output_dir(spark, data_dir, "demo_loans_export")
    return export_demo_loans(
        spark, output_dir, read_table(spark, data_dir, "loans").count()
    )
