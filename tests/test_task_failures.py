"""Check that results are unchanged when every input task fails once after emitting some of its rows."""

import pytest
from pyspark import TaskContext

from tabulark.operators.correlation import correlation_matrix
from tabulark.operators.leakage import label_leak_check
from tabulark.operators.sampling import exact_sample, train_test_split
from tabulark.plans.export import export_csv
from tests.support import assert_rows_equal


@pytest.fixture
def steady(spark):
    return spark.range(4000, numPartitions=2).selectExpr(
        "id % 1500 AS a", "hash(id % 1500) AS b", "id % 2 AS label"
    )


@pytest.fixture
def failing(steady):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 500)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")
            yield batch.slice(500)

    return steady.mapInArrow(fail_on_first_attempt, steady.schema)


@pytest.mark.parametrize(
    "operator",
    [
        train_test_split,
        correlation_matrix,
        lambda df: exact_sample(df, 100),
        lambda df: label_leak_check(df, "label"),
    ],
    ids=["split", "correlation", "sample", "leak check"],
)
def test_task_retries_do_not_change_operator_results(steady, failing, operator):
    assert_rows_equal(operator(failing), operator(steady))


def test_export_discards_rows_from_failed_attempts(steady, failing, tmp_path):
    assert_rows_equal(export_csv(failing, str(tmp_path / "export")), steady)
