"""Helpers for calendar quarters, each represented by its start date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.columns import column


def quarter_of(time_col: str) -> Column:
    """Truncate a date or timestamp column to the start of its quarter."""
    return F.trunc(column(time_col).cast("date"), "quarter")


def next_quarter(quarter: date) -> date:
    """Return the start date of the quarter after `quarter`."""
    return (quarter + timedelta(days=92)).replace(day=1)


def is_before(df: DataFrame, time_col: str, cutoff: date) -> Column:
    """Check whether `time_col` is before `cutoff`. Only the literal is cast, to allow predicate pushdown."""
    return column(time_col) < F.lit(cutoff).cast(df.schema[time_col].dataType)


def is_in_quarter(df: DataFrame, time_col: str, quarter: date) -> Column:
    """Check whether `time_col` falls within `quarter`."""
    return ~is_before(df, time_col, quarter) & is_before(
        df, time_col, next_quarter(quarter)
    )
