"""Queries that compute chart data."""

from pyspark.sql import DataFrame, SparkSession

from tabulark.operators import correlation, histogram, scatter
from tabulark.plans.chart_queue import process_chart_requests
from tabulark.plans.charts import write_correlation, write_histogram, write_scatter
from tabulark.queries.lending import (
    LOAN_FEATURES,
    QUESTION_COLUMNS,
    REQUESTABLE_DATASETS,
)
from tabulark.sources.storage import get_output_dir
from tabulark.sources.tables import read_table, read_tables


def histogram_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the histogram of home-to-branch distance across all loans."""
    output_dir = get_output_dir(spark, data_dir, "histogram_chart")
    return write_histogram(
        read_table(spark, data_dir, "loans"), "distance_km", output_dir
    )


def correlation_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the Pearson correlation matrix of the numeric loan columns."""
    output_dir = get_output_dir(spark, data_dir, "correlation_chart")
    return write_correlation(read_table(spark, data_dir, "loans"), output_dir)


def scatter_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return scatter plot points of reader age and distance for up to 50,000 loans."""
    output_dir = get_output_dir(spark, data_dir, "scatter_chart")
    loans_df = read_table(spark, data_dir, "loans")
    return write_scatter(
        loans_df, "reader_age", "distance_km", output_dir, keep=["loan_id"]
    )


def all_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for every numeric loan column."""
    return histogram.histograms(read_table(spark, data_dir, "loans"))


def histograms_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's histogram with separate counts for on-time and overdue loans."""
    bins_df = histogram.histograms_by_label(
        read_table(spark, data_dir, "loans"), LOAN_FEATURES, "is_overdue"
    )
    return bins_df.withColumnsRenamed(
        {
            "column_name": "feature",
            "n_negative": "n_on_time",
            "n_positive": "n_overdue",
            "positive_pct": "overdue_pct",
        }
    )


def sampled_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of readers' previous loan counts from a random sample of 100,000 values."""
    bins_df = histogram.sampled_histogram(
        read_table(spark, data_dir, "loans"), "reader_total_loans"
    )
    return bins_df.withColumnRenamed("n", "n_sampled")


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of reader age and distance across all loans."""
    return scatter.scatter_density(
        read_table(spark, data_dir, "loans"), "reader_age", "distance_km"
    )


def wide_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of all numeric columns over complete survey responses."""
    return correlation.correlation_matrix(read_table(spark, data_dir, "reader_surveys"))


def top_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most strongly correlated pairs of survey questions."""
    return correlation.top_correlated_pairs(
        read_table(spark, data_dir, "reader_surveys"), QUESTION_COLUMNS
    )


def chart_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all submitted chart requests and return the outcome of each."""
    output_dir = get_output_dir(spark, data_dir, "chart_request_batch")
    datasets = read_tables(spark, data_dir, ["chart_requests", *REQUESTABLE_DATASETS])
    return process_chart_requests(datasets.pop("chart_requests"), datasets, output_dir)
