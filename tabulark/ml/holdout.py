"""Split a task's usable rows into training and test sets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tabulark.functions.draws import DEFAULT_SEED
from tabulark.ml.features import TrainingSet
from tabulark.ml.task import Task, TaskStats, validate_task
from tabulark.operators.sampling import (
    DEFAULT_TEST_SIZE,
    exact_sample_predicates,
    holdout_fraction,
    with_materialized_row_id,
    sample_cap_predicate,
)


@dataclass(frozen=True)
class HoldoutSplit:
    """A train/test split of `rows` on the `is_test` predicate. `total_rows` is the usable row count before sampling."""

    task: Task
    rows: DataFrame
    is_test: Column
    total_rows: int
    train_size: int
    test_size_count: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~self.is_test)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(self.is_test)

    def training_set(self) -> TrainingSet:
        """Build a training set from the train split. Classes found only in the test split can never be predicted."""
        return TrainingSet.of_rows(self.train, self.task)


@dataclass(frozen=True)
class UsableRows:
    """The usable rows of a validated task, materialized once with row IDs for reuse across splits."""

    task: Task
    rows: DataFrame
    n_rows: int

    @classmethod
    def of_table(
        cls,
        df: DataFrame,
        task: Task,
        test_size: float = DEFAULT_TEST_SIZE,
        keep: Sequence[str] = (),
        facts: TaskStats | None = None,
    ) -> "UsableRows":
        facts = validate_task(df, task, test_size, facts)
        return cls(
            task, with_materialized_row_id(task.usable_rows(df, keep)), facts.n_rows
        )

    def split(
        self,
        test_size: float = DEFAULT_TEST_SIZE,
        cap: int | None = None,
        seed: int = DEFAULT_SEED,
    ) -> HoldoutSplit:
        """Hold out an exact `test_size` fraction, rounded up, after optionally downsampling to about `cap` rows."""
        df, n_rows = self.rows, self.n_rows
        if cap and n_rows > cap:
            df = df.filter(sample_cap_predicate(cap, n_rows, seed))
            n_rows = df.count()
        fraction = holdout_fraction(test_size)
        (is_test,) = exact_sample_predicates(df, [fraction], seed)
        return HoldoutSplit(
            self.task,
            df,
            is_test,
            self.n_rows,
            n_rows - fraction.size(n_rows),
            fraction.size(n_rows),
        )


def make_holdout_split(
    df: DataFrame,
    task: Task,
    test_size: float = DEFAULT_TEST_SIZE,
    cap: int | None = None,
    keep: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    facts: TaskStats | None = None,
) -> HoldoutSplit:
    """Validate the task against `df` or precomputed `facts`, then split the usable rows, retaining `keep` columns."""
    return UsableRows.of_table(df, task, test_size, keep, facts).split(
        test_size, cap, seed
    )
