"""Export tables as CSV."""

from pyspark.sql import DataFrame, SparkSession

from tabulark.functions.draws import DEFAULT_SEED
from tabulark.operators.synthetic import DEFAULT_ROWS, synthetic_loans
from tabulark.sources.csv import csv_scan, csv_sink
from tabulark.sources.storage import glob_escape


def export_csv(df: DataFrame, path: str, multi_line: bool = True) -> DataFrame:
    """Write `df` as CSV to `path`, and read it back with the same schema."""
    csv_sink(df, path)
    return csv_scan(df.sparkSession, glob_escape(path), df.schema, multi_line)


def export_demo_loans(
    spark: SparkSession, path: str, n_rows: int = DEFAULT_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write `n_rows` synthetic loans as CSV to `path`, and read them back."""
    return export_csv(synthetic_loans(spark, n_rows, seed), path, multi_line=False)
