"""Queries that evaluate externally generated predictions."""

from pyspark.sql import DataFrame, SparkSession

from tabulark.operators import evaluation
from tabulark.operators.synthetic import OVERDUE_RULES
from tabulark.sources.tables import read_table

_PER_MODEL_KWARGS = {
    "label": "true_label",
    "prediction": "predicted_label",
    "by": ["model_tag"],
}


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each model in the prediction log."""
    return evaluation.accuracy(
        read_table(spark, data_dir, "prediction_log"), **_PER_MODEL_KWARGS
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full confusion matrix of each model in the prediction log."""
    return evaluation.confusion_matrix(
        read_table(spark, data_dir, "prediction_log"), **_PER_MODEL_KWARGS
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and the most common misclassification per model and class in the prediction log."""
    return evaluation.per_class_metrics(
        read_table(spark, data_dir, "prediction_log"), **_PER_MODEL_KWARGS
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the risk rules alone predict overdue loans at each threshold, as a baseline for models."""
    return evaluation.rule_threshold_sweep(
        read_table(spark, data_dir, "loans"), OVERDUE_RULES, "is_overdue"
    )
