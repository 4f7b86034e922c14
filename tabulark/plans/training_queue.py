"""Validate and process a queue of training requests across multiple tables.

A request has `request_id`, `dataset`, `target_col`, `feature_cols`, `model_type` and `test_size`. An unknown model
type falls back to random forest, and a missing test size defaults to 0.2.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row

from tabulark.errors import InvalidRequestError
from tabulark.frames import create_local_df
from tabulark.ml.classifier import model_name
from tabulark.ml.estimators import DEFAULT_MODEL, MODEL_TYPES
from tabulark.ml.task import Task, TaskStats, inspect_tasks
from tabulark.operators.sampling import DEFAULT_TEST_SIZE, holdout_fraction
from tabulark.plans.queues import process_by_dataset
from tabulark.plans.training import REPORT_SCHEMA, train_report
from tabulark.session import map_jobs
from tabulark.sources.storage import commit, list_committed, write_table


@dataclass(frozen=True)
class _Request:
    request_id: int
    table: DataFrame | None
    task: Task
    model_type: str
    test_size: float
    facts: TaskStats | None = None

    @classmethod
    def of_row(cls, table: DataFrame | None, row: Row) -> "_Request":
        model_type = row.model_type if row.model_type in MODEL_TYPES else DEFAULT_MODEL
        test_size = DEFAULT_TEST_SIZE if row.test_size is None else row.test_size
        return cls(
            row.request_id,
            table,
            Task(row.target_col, row.feature_cols),
            model_type,
            test_size,
        )

    @property
    def refusal(self) -> InvalidRequestError | None:
        """The first validation error, or None. Checks the dataset, the schema and, if available, the task statistics."""
        if self.table is None:
            return InvalidRequestError("no_dataset", "there is no such dataset")
        try:
            self.task.check_schema(self.table)
            if self.facts:
                self.facts.check(self.test_size)
        except InvalidRequestError as error:
            return error
        return None

    @property
    def folder(self) -> str:
        return f"request_id={self.request_id}"


def _collect_request_stats(table: DataFrame | None, rows: list[Row]) -> list[_Request]:
    """Compute the task statistics for all of a table's requests in a single scan."""
    requests = [_Request.of_row(table, row) for row in rows]
    tasks = list(
        dict.fromkeys(request.task for request in requests if not request.refusal)
    )
    stats_by_task = (
        dict(zip(tasks, inspect_tasks(table, tasks), strict=True)) if tasks else {}
    )
    return [
        replace(request, facts=stats_by_task.get(request.task)) for request in requests
    ]


def check_training_requests(
    requests: DataFrame, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate requests without training. Return each `status`, plus the model name, class and row counts if ``ok``."""

    def build_status_row(request: _Request) -> tuple:
        if error := request.refusal:
            return request.request_id, error.reason, None, None, None, None, None
        n_rows = request.facts.n_rows
        n_test = holdout_fraction(request.test_size).size(n_rows)
        counts = (request.facts.n_classes, n_rows, n_rows - n_test, n_test)
        return request.request_id, "ok", model_name(request.model_type), *counts

    return create_local_df(
        requests.sparkSession,
        map(
            build_status_row,
            process_by_dataset(requests, datasets, _collect_request_stats),
        ),
        "request_id bigint, status string, model_name string, n_classes int, "
        "total_rows bigint, train_size bigint, test_size_count bigint",
    )


def run_training_requests(
    requests: DataFrame, datasets: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Run each valid request that is not yet committed; return the reports of all valid requests by `request_id`.

    Each run writes to `output/runs/request_id=<id>`. Rejected requests and their reasons go to `output/refused`.
    """
    spark = requests.sparkSession
    runs_dir = f"{output}/runs"
    valid_requests, rejected = [], []
    for request in process_by_dataset(requests, datasets, _collect_request_stats):
        if error := request.refusal:
            rejected.append((request.request_id, error.reason, str(error)))
        else:
            valid_requests.append(request)
    write_table(
        create_local_df(
            spark, rejected, "request_id bigint, status string, message string"
        ),
        f"{output}/refused",
    )

    def train_and_commit(request: _Request) -> None:
        run_dir = f"{runs_dir}/{request.folder}"
        train_report(
            request.table,
            request.task,
            run_dir,
            request.model_type,
            request.test_size,
            facts=request.facts,
        )
        commit(spark, run_dir)

    committed = set(list_committed(spark, runs_dir))
    map_jobs(
        spark,
        train_and_commit,
        [request for request in valid_requests if request.folder not in committed],
    )
    schema = f"{REPORT_SCHEMA}, request_id bigint"
    if not valid_requests:
        return create_local_df(spark, [], schema)
    report_paths = [f"{runs_dir}/{request.folder}/report" for request in valid_requests]
    return spark.read.schema(schema).option("basePath", runs_dir).parquet(*report_paths)
