"""Analyse a table and write the results as four summary tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import require_columns, make_unique_names
from tabulark.operators.projection import preview
from tabulark.operators.summary import column_profile, schema_report
from tabulark.session import run_jobs
from tabulark.sources.csv import load_csv
from tabulark.sources.storage import write_table


def analyze(df: DataFrame, output: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite `profile`, `overview`, `schema` and `preview` under `output`, and return the profile.

    The overview is derived from the profile to avoid rescanning the table.
    `order_by` makes the preview deterministic. Column names that are empty or differ only in case are reported
    unchanged, but numbered in the preview because a Parquet table cannot store them.
    """
    require_columns(df, order_by)
    renamed_df = df.toDF(*make_unique_names(df.columns))
    sort_columns = [renamed_df.columns[df.columns.index(name)] for name in order_by]

    def write_profile_and_overview() -> DataFrame:
        profile = write_table(column_profile(df), f"{output}/profile")
        overview = profile.coalesce(1).agg(
            F.max("n_rows").alias("n_rows"),
            F.count("*").cast("int").alias("n_columns"),
            F.count_if(F.col("missing_count") > 0)
            .cast("int")
            .alias("n_columns_with_missing"),
        )
        write_table(overview, f"{output}/overview")
        return profile

    profile, _, _ = run_jobs(
        df.sparkSession,
        write_profile_and_overview,
        lambda: write_table(schema_report(df), f"{output}/schema"),
        lambda: write_table(
            preview(renamed_df, order_by=sort_columns), f"{output}/preview"
        ),
    )
    return profile


def analyze_csv(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load CSV files with inferred types and `analyze` them."""
    return analyze(load_csv(spark, path).as_headed(), output)
