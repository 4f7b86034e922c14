"""Classification task definitions and their validation against a DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabulark.errors import InvalidRequestError
from tabulark.functions.columns import (
    complete_sql,
    fractional_sql,
    infinite_sql,
    quoted,
    require_columns,
    require_numeric,
    sql_array,
)
from tabulark.operators.projection import complete_cases
from tabulark.operators.sampling import DEFAULT_TEST_SIZE
from tabulark.operators.targets import MAX_CLASSES, MIN_CLASSES, TARGET_TYPES

# Supported fractions of rows to hold out for testing.
TEST_SIZES = (0.1, 0.2, 0.3)


@dataclass(frozen=True)
class Task:
    """A classification task that predicts `target` from numeric `features`. Feature names are deduplicated."""

    target: str
    features: Sequence[str]

    def __post_init__(self):
        object.__setattr__(self, "features", tuple(dict.fromkeys(self.features or ())))

    @property
    def columns(self) -> list[str]:
        return [self.target, *self.features]

    def check_schema(self, df: DataFrame) -> None:
        """Validate the task against the schema of `df` without reading any rows."""
        if not self.target or not self.features:
            raise InvalidRequestError(
                "no_columns", "training needs a target and at least one feature"
            )
        require_columns(df, self.columns)
        if self.target in self.features:
            raise InvalidRequestError(
                "bad_feature", f"the target {self.target!r} cannot also be a feature"
            )
        require_numeric(df, self.features, reason="bad_feature")

    def usable_rows(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the `keep` columns, target and features, dropping rows with a missing target or feature value."""
        self.check_schema(df)
        return complete_cases(df, self.columns, keep)


@dataclass(frozen=True)
class TaskStats:
    """Summary statistics for the usable rows of a task."""

    n_rows: int
    features_are_finite: bool
    target_is_discrete: bool
    n_classes: int

    def check(self, test_size: float = DEFAULT_TEST_SIZE) -> None:
        """Raise `InvalidRequestError` for the first validation check that fails."""
        if not self.features_are_finite:
            raise InvalidRequestError("bad_feature", "a feature holds an infinity")
        if test_size not in TEST_SIZES:
            raise InvalidRequestError(
                "bad_test_size",
                f"the test size must be one of {TEST_SIZES}, not {test_size}",
            )
        if not self.target_is_discrete:
            raise InvalidRequestError(
                "bad_target", "the target must hold text, booleans or whole numbers"
            )
        if not MIN_CLASSES <= self.n_classes <= MAX_CLASSES:
            raise InvalidRequestError(
                "bad_class_count",
                f"the target must have {MIN_CLASSES} to {MAX_CLASSES} classes",
            )


def inspect_tasks(df: DataFrame, tasks: Sequence[Task]) -> list[TaskStats]:
    """Compute statistics for all `tasks` in one scan without shuffling rows. Each must match the schema of `df`."""
    # Spark evaluates a sketch's input expression in interpreted mode, but uses codegen for a preceding projection.
    checks_df = df.selectExpr(
        *(expr for i, task in enumerate(tasks) for expr in _row_checks_sql(df, task, i))
    )
    ((stats,),) = checks_df.agg(
        sql_array(_task_stats_sql(df, task, i) for i, task in enumerate(tasks))
    ).collect()
    return [TaskStats(*row) for row in stats]


def _has_supported_target_type(df: DataFrame, task: Task) -> bool:
    return isinstance(df.schema[task.target].dataType, TARGET_TYPES)


def _row_checks_sql(df: DataFrame, task: Task, at: int) -> list[str]:
    """Build SQL expressions for a usable row's class hash, infinite-feature flag and fractional-target flag."""
    is_usable = complete_sql(df, task.columns)
    class_hash = (
        f"xxhash64({quoted(task.target)})"
        if _has_supported_target_type(df, task)
        else "0L"
    )
    return [
        f"IF({is_usable}, {class_hash}, NULL) AS __class_{at}",
        f"{is_usable} AND ({' OR '.join(map(infinite_sql, task.features))}) AS __infinite_{at}",
        f"{is_usable} AND {fractional_sql(df, task.target)} AS __fractional_{at}",
    ]


def _task_stats_sql(df: DataFrame, task: Task, at: int) -> str:
    is_discrete, n_classes = "false", "0L"
    if _has_supported_target_type(df, task):
        is_discrete = f"count_if(__fractional_{at}) = 0"
        # The sketch retains up to 2 ** 9 hashes without sampling, so the count is exact well beyond `MAX_CLASSES`.
        n_classes = f"theta_sketch_estimate(theta_sketch_agg(__class_{at}, 9))"
    return f"struct(count(__class_{at}), count_if(__infinite_{at}) = 0, {is_discrete}, {n_classes})"


def validate_task(
    df: DataFrame,
    task: Task,
    test_size: float = DEFAULT_TEST_SIZE,
    facts: TaskStats | None = None,
) -> TaskStats:
    """Validate that `task` can be trained on `df` and return its statistics. Scans `df` unless `facts` is provided."""
    task.check_schema(df)
    facts = facts or inspect_tasks(df, [task])[0]
    facts.check(test_size)
    return facts
