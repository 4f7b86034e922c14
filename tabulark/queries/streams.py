"""Queries that read a table as a stream and return the job's output after all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.ml.classifier import save_model
from tabulark.ml.estimators import logistic_regression
from tabulark.ml.features import TrainingSet
from tabulark.queries.lending import (
    LOAN_FEATURES,
    OVERDUE_TASK,
    read_labelled_loans,
    loan_csv_schema,
)
from tabulark.sources.storage import get_output_dir
from tabulark.sources.tables import read_table, stream_table
from tabulark.streaming.charts import publish_correlation, publish_histograms
from tabulark.streaming.ingest import ingest_stream
from tabulark.streaming.jobs import large_state_session, small_state_session
from tabulark.streaming.predictions import publish_daily_accuracy, score_stream
from tabulark.streaming.profile import publish_daily_missing, live_profile


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of loan CSV lines and count accepted and rejected records per file."""
    output_dir = get_output_dir(spark, data_dir, "stream_csv_ingest")
    job = ingest_stream(
        stream_table(spark, data_dir, "loan_csv"), loan_csv_schema(), output_dir
    )
    return (
        job.result(spark)
        .all_lines()
        .groupBy("file_id")
        .agg(
            F.expr("count_if(status = 'ok') AS n_ok"),
            F.expr("count_if(status = 'bad_shape') AS n_bad_shape"),
            F.expr("count_if(status = 'bad_value') AS n_bad_value"),
            F.expr("count_if(is_overdue = 1) AS n_overdue"),
            F.expr("max(loan_id) AS max_loan_id"),
        )
    )


def stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the column profile of the loan stream."""
    output_dir = get_output_dir(spark, data_dir, "stream_profile")
    loans = stream_table(small_state_session(spark), data_dir, "loans")
    return live_profile(loans, output_dir).result(spark)


def stream_daily_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track missing values in the loan stream by feature and checkout date to help detect outages."""
    output_dir = get_output_dir(spark, data_dir, "stream_daily_missing")
    loans = stream_table(small_state_session(spark), data_dir, "loans")
    daily_missing = publish_daily_missing(
        loans, LOAN_FEATURES, "loaned_at", output_dir
    ).result(spark)
    return daily_missing.withColumnsRenamed(
        {"day": "loan_day", "column_name": "feature"}
    )


def stream_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of the open loan stream using closed-loan bin edges, plus underflow and overflow bins."""
    open_loans = stream_table(small_state_session(spark), data_dir, "open_loans")
    closed_loans = read_table(spark, data_dir, "loans")
    output_dir = get_output_dir(spark, data_dir, "stream_histogram")
    bins = publish_histograms(
        open_loans, closed_loans, LOAN_FEATURES, output_dir
    ).result(spark)
    return bins.select(F.col("column_name").alias("feature"), "bin", "n")


def stream_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the correlation matrix of the loan stream's features and label."""
    output_dir = get_output_dir(spark, data_dir, "stream_correlation")
    loans = stream_table(small_state_session(spark), data_dir, "loans")
    return publish_correlation(loans, OVERDUE_TASK.columns, output_dir).result(spark)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression model, then predict overdue probabilities for the open loan stream."""
    output_dir = get_output_dir(spark, data_dir, "stream_scoring")
    model = logistic_regression(
        TrainingSet.of_table(read_labelled_loans(spark, data_dir), OVERDUE_TASK)
    )
    save_model(spark, model, f"{output_dir}/model")
    job = score_stream(
        stream_table(spark, data_dir, "open_loans"),
        f"{output_dir}/model",
        ["loan_id"],
        output_dir,
    )
    return job.result(spark).withColumnRenamed("probability", "p_overdue")


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy per model from a prediction log that may contain late or duplicate events."""
    output_dir = get_output_dir(spark, data_dir, "stream_daily_accuracy")
    job = publish_daily_accuracy(
        stream_table(large_state_session(spark), data_dir, "prediction_log"),
        label="true_label",
        prediction="predicted_label",
        event_time="predicted_at",
        key=["entry_id"],
        by=["model_tag"],
        output=output_dir,
    )
    return job.result(spark).withColumnRenamed("day", "prediction_day")
