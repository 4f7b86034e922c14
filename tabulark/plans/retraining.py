"""Quarterly walk-forward retraining: train on all earlier data and evaluate on the next quarter."""

from collections import defaultdict
from contextlib import closing
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.frames import create_local_df
from tabulark.functions.columns import column
from tabulark.functions.quarters import is_before, is_in_quarter, quarter_of
from tabulark.ml.assessment import compute_error_metrics
from tabulark.ml.classifier import Classifier, save_model
from tabulark.ml.estimators import logistic_regression
from tabulark.ml.features import TrainingSet
from tabulark.ml.task import Task
from tabulark.session import iter_job_results
from tabulark.sources.storage import commit, list_committed, write_table

_REPORT_SCHEMA = (
    "quarter_start date, train_size bigint, test_size_count bigint, "
    "mean_probability double, log_loss double, n_correct bigint"
)


def retrain_quarterly(
    df: DataFrame, task: Task, received_col: str, output: str
) -> DataFrame:
    """For each quarter of `received_col`, fit logistic regression on earlier rows and evaluate on that quarter.

    Only rows labelled 0 or 1 are used. Returns all quarterly reports, stored under `output/reports`. The fits are
    independent and run concurrently, but quarters are committed in order, each after overwriting `output/model`,
    so an interrupted run resumes from the first uncommitted quarter.
    """
    spark = df.sparkSession
    reports_dir = f"{output}/reports"
    rows = task.usable_rows(df, keep=[received_col]).filter(
        column(task.target).isin(0, 1)
    )
    quarters = _get_test_quarters(rows, task.target, received_col)

    def fit_and_evaluate(quarter: date) -> Classifier:
        training_set = TrainingSet.of_rows(
            rows.filter(is_before(rows, received_col, quarter)), task
        )
        classifier = logistic_regression(training_set)
        report = compute_error_metrics(
            classifier, rows.filter(is_in_quarter(rows, received_col, quarter))
        ).select(
            F.lit(quarter).alias("quarter_start"),
            F.lit(training_set.n_rows).cast("bigint").alias("train_size"),
            F.col("n").alias("test_size_count"),
            F.expr("expected_positive / n AS mean_probability"),
            "log_loss",
            "n_correct",
        )
        write_table(report, f"{reports_dir}/{quarter}")
        return classifier

    committed = set(list_committed(spark, reports_dir))
    pending = [quarter for quarter in quarters if str(quarter) not in committed]
    with closing(iter_job_results(spark, fit_and_evaluate, pending)) as classifiers:
        for quarter, classifier in zip(pending, classifiers, strict=True):
            save_model(spark, classifier, f"{output}/model")
            commit(spark, f"{reports_dir}/{quarter}")
    paths = [
        f"{reports_dir}/{quarter}" for quarter in list_committed(spark, reports_dir)
    ]
    return (
        spark.read.schema(_REPORT_SCHEMA).parquet(*paths)
        if paths
        else create_local_df(spark, [], _REPORT_SCHEMA)
    )


def _get_test_quarters(rows: DataFrame, target: str, received_col: str) -> list[date]:
    """Return the non-empty quarters whose preceding data contains both labels, in chronological order."""
    labels_by_quarter = defaultdict(set)
    for quarter, label in (
        rows.select(quarter_of(received_col), column(target)).distinct().collect()
    ):
        labels_by_quarter[quarter].add(label)
    labels_by_quarter.pop(None, None)
    seen_labels, quarters = set(), []
    for quarter in sorted(labels_by_quarter):
        if len(seen_labels) == 2:
            quarters.append(quarter)
        seen_labels |= labels_by_quarter[quarter]
    return quarters
