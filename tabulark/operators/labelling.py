"""Weighted rule-based scoring, and generation of labels, label noise and missing values for synthetic data.

The randomized operators accept an optional unique `key`, which avoids the shuffle needed to distinguish duplicate rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.columns import column, require_columns, require_numeric
from tabulark.functions.draws import DEFAULT_SEED
from tabulark.operators.sampling import (
    ROW_ID_COL,
    SampleFraction,
    exact_sample_predicates,
    with_materialized_row_id,
    row_draws,
    with_row_id,
)

MAX_DAYS_OVERDUE = 89
FINE_PER_DAY = 10


@dataclass(frozen=True)
class Rule:
    """Awards `points` out of 100 when `compare(value, threshold)` is true for the named column."""

    name: str
    compare: Callable[[Column, float], Column]
    threshold: float
    points: int

    def holds(self) -> Column:
        """Return the rule's predicate. It never matches null or NaN, although Spark sorts NaN above every threshold."""
        return ~F.isnan(column(self.name)) & self.compare(
            column(self.name), self.threshold
        )


def rule_points(rules: Sequence[Rule]) -> Column:
    """Sum the points of the rules that a row matches."""
    return sum(
        (F.when(rule.holds(), rule.points).otherwise(0) for rule in rules), F.lit(0)
    )


def rule_score(
    df: DataFrame, rules: Sequence[Rule], output: str = "score"
) -> DataFrame:
    """Add a score column with the total points of each row's matching rules, divided by 100."""
    require_numeric(df, [rule.name for rule in rules])
    return df.withColumn(output, rule_points(rules) / 100)


def bernoulli_label(
    df: DataFrame,
    score_col: str,
    output: str,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = (),
) -> DataFrame:
    """Add a label that is 1 with the probability in `score_col`, and 0 otherwise."""
    label = (column(score_col) > row_draws(seed).uniform("label")).cast("int")
    return with_row_id(df, key).withColumn(output, label).drop(ROW_ID_COL)


def flip_label_where(condition: Column, label: str) -> Column:
    """Return the 0/1 `label`, flipped where `condition` is true."""
    return F.when(condition, 1 - column(label)).otherwise(column(label))


def flip_labels(
    df: DataFrame,
    label: str,
    output: str,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = (),
) -> DataFrame:
    """Add a copy of `label`, flipped on exactly `fraction` of the rows where it is 0 or 1, rounded down."""
    keyed_df = with_materialized_row_id(df, key)
    is_binary = column(label).isin(0, 1)
    (is_sampled,) = exact_sample_predicates(
        keyed_df.filter(is_binary), [SampleFraction("flip", fraction)], seed
    )
    return keyed_df.withColumn(
        output, flip_label_where(is_binary & is_sampled, label)
    ).drop(ROW_ID_COL)


def overdue_charges(
    df: DataFrame,
    label: str,
    days_output: str,
    fine_output: str,
    rate: float = FINE_PER_DAY,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = (),
) -> DataFrame:
    """Add days overdue (uniform from 1 to 89 where `label` is 1, otherwise 0) and a fine of `rate` per day."""

    def add_charges(input_df: DataFrame, days: Column) -> DataFrame:
        return input_df.withColumns(
            {days_output: days.cast("double"), fine_output: days.cast("double") * rate}
        )

    is_overdue = column(label).eqNullSafe(1)
    random_days = row_draws(seed).integer("days", 1, MAX_DAYS_OVERDUE)
    overdue_df = add_charges(with_row_id(df.filter(is_overdue), key), random_days).drop(
        ROW_ID_COL
    )
    return overdue_df.union(add_charges(df.filter(~is_overdue), F.lit(0)))


def inject_nulls(
    df: DataFrame,
    fractions: Mapping[str, float],
    flag_cols: Mapping[str, str] | None = None,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = (),
) -> DataFrame:
    """Set each column in `fractions` to null on exactly that fraction of rows, rounded down and sampled independently.

    `flag_cols` maps a nulled column to the name of a new indicator column that marks the sampled rows.
    """
    require_columns(df, fractions)
    keyed_df = with_materialized_row_id(df, key)
    sample_fractions = [
        SampleFraction(f"blank:{name}", fraction)
        for name, fraction in fractions.items()
    ]
    predicates = dict(
        zip(
            fractions,
            exact_sample_predicates(keyed_df, sample_fractions, seed),
            strict=True,
        )
    )
    nulled_cols = {name: F.when(~predicates[name], column(name)) for name in fractions}
    return keyed_df.withColumns(
        nulled_cols
        | {flag: predicates[name] for name, flag in (flag_cols or {}).items()}
    ).drop(ROW_ID_COL)
