"""Queries that train, save and apply classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.frames import union_all
from tabulark.ml import assessment, features
from tabulark.ml.classifier import save_model
from tabulark.ml.estimators import gradient_boosting, logistic_regression, random_forest
from tabulark.ml.features import TrainingSet
from tabulark.ml.holdout import make_holdout_split
from tabulark.ml.task import Task
from tabulark.plans.retraining import retrain_quarterly
from tabulark.plans.training import score_table, train_report
from tabulark.plans.training_queue import check_training_requests, run_training_requests
from tabulark.plans.upload_training import train_uploads
from tabulark.queries.lending import (
    GENRE_TASK,
    LOAN_LIMIT_TASK,
    OVERDUE_TASK,
    REQUESTABLE_DATASETS,
    read_labelled_loans,
)
from tabulark.session import map_jobs
from tabulark.sources.storage import get_output_dir
from tabulark.sources.tables import read_table, read_tables


def _build_confusion_report(
    spark: SparkSession, data_dir: str, model_type: str
) -> DataFrame:
    output_dir = get_output_dir(spark, data_dir, f"train_{model_type}")
    run = train_report(
        read_table(spark, data_dir, "loans"), OVERDUE_TASK, output_dir, model_type
    )
    report = run.report.drop("train_time", "n_correct")
    (report_row,) = report.collect()
    report_cols = {
        field.name: F.lit(report_row[field.name]).cast(field.dataType)
        for field in report.schema
    }
    return run.confusion.select("true_label", "predicted_label", "n").withColumns(
        report_cols
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest to predict overdue loans; return its confusion matrix and report."""
    return _build_confusion_report(spark, data_dir, "random_forest")


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression model to predict overdue loans; return its confusion matrix and report."""
    return _build_confusion_report(spark, data_dir, "logistic_regression")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a gradient boosting model to predict overdue loans; return its confusion matrix and report."""
    return _build_confusion_report(spark, data_dir, "gradient_boosting")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of book features and label indexes for both the genre and loan limit targets."""
    books = read_table(spark, data_dir, "books")

    def build_task_features(task: Task) -> DataFrame:
        return features.build_feature_table(books, task, keep=["book_id"]).select(
            F.lit(task.target).alias("target_col"), "*"
        )

    return union_all(
        map_jobs(spark, build_task_features, [GENRE_TASK, LOAN_LIMIT_TASK])
    )


def genre_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then return its predicted genre for every usable book."""
    output_dir = get_output_dir(spark, data_dir, "genre_forest")
    split = make_holdout_split(
        read_table(spark, data_dir, "books"), GENRE_TASK, keep=["book_id"]
    )
    model = random_forest(split.training_set())
    save_model(spark, model, output_dir)
    return assessment.holdout_predictions(split, {"predicted_genre": model})


def loan_limit_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a gradient boosting model, then return its predicted loan limit for every usable book."""
    output_dir = get_output_dir(spark, data_dir, "loan_limit_boosting")
    split = make_holdout_split(
        read_table(spark, data_dir, "books"), LOAN_LIMIT_TASK, keep=["book_id"]
    )
    model = gradient_boosting(split.training_set())
    save_model(spark, model, output_dir)
    return assessment.holdout_predictions(split, {"predicted_days": model})


def genre_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multinomial logistic regression model on all usable books and return its coefficients per genre."""
    training_set = TrainingSet.of_table(
        read_table(spark, data_dir, "books"), GENRE_TASK
    )
    coefficients = assessment.logistic_coefficients(
        logistic_regression(training_set, multinomial=True), training_set
    )
    return coefficients.withColumnRenamed("class_label", "genre")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression coefficients as the change in overdue log-odds per unit of each feature."""
    training_set = TrainingSet.of_table(
        read_labelled_loans(spark, data_dir), OVERDUE_TASK
    )
    return assessment.logistic_coefficients(
        logistic_regression(training_set), training_set
    ).drop("class_label")


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on all closed loans, then reload it to score open loans for overdue risk."""
    output_dir = get_output_dir(spark, data_dir, "saved_model_scoring")
    model = random_forest(
        TrainingSet.of_table(read_table(spark, data_dir, "loans"), OVERDUE_TASK)
    )
    save_model(spark, model, f"{output_dir}/model")
    open_loans = read_table(spark, data_dir, "open_loans")
    return score_table(
        open_loans, f"{output_dir}/model", f"{output_dir}/predictions", keep=["loan_id"]
    )


def periodic_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quarterly retraining: train on all previously received loans and evaluate on each quarter."""
    loans = read_table(spark, data_dir, "loans")
    output_dir = get_output_dir(spark, data_dir, "periodic_retrain")
    reports = retrain_quarterly(loans, OVERDUE_TASK, "received_at", output_dir)
    return reports.withColumnRenamed("mean_probability", "mean_p_overdue")


def train_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each training request and report its usable row count."""
    datasets = read_tables(spark, data_dir, ["train_requests", *REQUESTABLE_DATASETS])
    return check_training_requests(datasets.pop("train_requests"), datasets)


def train_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model for every valid request, and return the training reports."""
    output_dir = get_output_dir(spark, data_dir, "train_request_batch")
    datasets = read_tables(spark, data_dir, ["train_requests", *REQUESTABLE_DATASETS])
    reports = run_training_requests(
        datasets.pop("train_requests"), datasets, output_dir
    )
    return reports.select(
        "request_id",
        "model_name",
        "total_rows",
        "train_size",
        "test_size_count",
        "has_importance",
        "accuracy",
    )


def train_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fully grown random forest for every uploaded file with a usable `target` column."""
    output_dir = get_output_dir(spark, data_dir, "train_uploaded_files")
    return train_uploads(read_table(spark, data_dir, "later_upload_lines"), output_dir)
