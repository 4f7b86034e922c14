"""End-to-end batch pipeline from raw CSV files to a profile, charts and a saved model."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import numeric_columns
from tabulark.ml.estimators import DEFAULT_MODEL
from tabulark.ml.task import Task
from tabulark.plans.analysis import analyze
from tabulark.plans.charts import write_correlation, write_histogram, write_scatter
from tabulark.plans.training import train_report
from tabulark.session import run_jobs
from tabulark.sources.csv import load_csv
from tabulark.sources.storage import stage


def run_csv_session(
    spark: SparkSession,
    path: str,
    target: str,
    output: str,
    exclude: Collection[str] = (),
    model_type: str = DEFAULT_MODEL,
) -> DataFrame:
    """Load, analyse and chart CSV data, and train a model for `target` on all other numeric columns not in `exclude`.

    The histogram shows the first feature, and the scatter plot shows the first against the last. The CSV is parsed
    once and staged as Parquet for all later steps. Each step overwrites its own output, so an interrupted run can be
    rerun without duplicating data. Returns the training report with `loaded_rows` and `feature_list`.
    """
    loaded = load_csv(spark, path)
    task = Task(
        target,
        [
            name
            for name in numeric_columns(loaded.table)
            if name != target and name not in exclude
        ],
    )
    task.check_schema(loaded.table)
    staged_df = stage(loaded.table)
    training_run, *_ = run_jobs(
        spark,
        lambda: train_report(staged_df, task, output, model_type),
        lambda: analyze(staged_df, output),
        lambda: write_histogram(staged_df, task.features[0], output),
        lambda: write_scatter(staged_df, task.features[0], task.features[-1], output),
        lambda: (
            write_correlation(staged_df, output)
            if len(numeric_columns(staged_df)) > 1
            else None
        ),
    )
    return training_run.report.select(
        F.lit(loaded.n_rows).cast("bigint").alias("loaded_rows"),
        F.lit(",".join(task.features)).alias("feature_list"),
        "*",
    )
