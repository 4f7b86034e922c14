"""Data profiling queries: row previews, missing values, summary statistics and training readiness checks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.frames import union_all
from tabulark.operators import (
    drift,
    frequencies,
    leakage,
    missing,
    moments,
    projection,
    sketches,
    summary,
    targets,
)
from tabulark.plans.analysis import analyze
from tabulark.plans.profile_refresh import refresh_profile
from tabulark.queries.lending import LOAN_FEATURES, QUESTION_COLUMNS
from tabulark.session import map_jobs
from tabulark.sources.storage import get_output_dir
from tabulark.sources.tables import read_table


def _apply_per_dataset(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def apply_operator(name: str) -> DataFrame:
        return operator(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("dataset"), "*"
        )

    return union_all(map_jobs(spark, apply_operator, table_names))


def analyze_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full analysis of closed loans and return their column profile."""
    output_dir = get_output_dir(spark, data_dir, "analyze_loans")
    return analyze(read_table(spark, data_dir, "loans"), output_dir)


def numeric_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the readers table for use in charts or as features."""
    return projection.numeric_projection(read_table(spark, data_dir, "readers"))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans with no missing ID, genre, prior loan count, distance or label."""
    cols = ["loan_id", "genre", "reader_total_loans", "distance_km", "is_overdue"]
    return projection.complete_cases(read_table(spark, data_dir, "loans"), cols)


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans with a missing distance."""
    return projection.missing_rows(read_table(spark, data_dir, "loans"), "distance_km")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 loans ordered by ID."""
    return projection.preview(
        read_table(spark, data_dir, "loans"), order_by=["loan_id"]
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, column counts and completeness of each dataset."""
    table_names = ["loans", "open_loans", "books", "readers", "reader_surveys"]
    return _apply_per_dataset(spark, data_dir, table_names, missing.table_overview)


def wide_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value count and severity for each survey column."""
    return missing.missing_profile(read_table(spark, data_dir, "reader_surveys")).drop(
        "n_rows"
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by the combination of columns that have missing values."""
    return missing.missing_patterns(read_table(spark, data_dir, "loans"))


def complete_case_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten survey questions to drop to maximize the number of complete rows."""
    return missing.complete_case_recovery(
        read_table(spark, data_dir, "reader_surveys"), QUESTION_COLUMNS
    )


def describe_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min and max for the numeric and string columns of readers and books."""
    return _apply_per_dataset(
        spark, data_dir, ["readers", "books"], summary.describe_stats
    )


def profile_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value counts and statistics for numeric loan columns, grouped by raw genre value."""
    return moments.profile_by_group(read_table(spark, data_dir, "loans"), "genre")


def profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored loan profile with each quarterly batch and return a snapshot per quarter."""
    output_dir = get_output_dir(spark, data_dir, "profile_refresh")
    return refresh_profile(
        read_table(spark, data_dir, "loans"), "received_at", output_dir
    )


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail percentiles for numeric loan columns."""
    return sketches.approx_percentiles(read_table(spark, data_dir, "loans"))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count for each column of loans and books."""
    return _apply_per_dataset(
        spark, data_dir, ["loans", "books"], sketches.approx_distinct_values
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values in each string or boolean column of loans, books and readers."""
    return _apply_per_dataset(
        spark, data_dir, ["loans", "books", "readers"], frequencies.top_values
    )


def target_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate classification target columns in loans, books and readers."""
    return _apply_per_dataset(
        spark, data_dir, ["loans", "books", "readers"], targets.target_candidates
    )


def label_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect label leakage by testing how well a single threshold on each numeric column predicts `is_overdue`."""
    return leakage.label_leak_check(read_table(spark, data_dir, "loans"), "is_overdue")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between closed and open loans."""
    closed_loans = read_table(spark, data_dir, "loans")
    open_loans = read_table(spark, data_dir, "open_loans")
    return drift.feature_drift(closed_loans, open_loans, LOAN_FEATURES)
