"""Helpers for quoting column names and identifying numeric columns and missing values.

Per-column expressions are built as SQL strings, which takes one JVM call for the whole table rather than several
per column.
"""

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
)

from tabulark.errors import InvalidRequestError

# The column types that can be charted or used as features.
NUMERIC_TYPES = (ShortType, IntegerType, LongType, FloatType, DoubleType)
FLOATING_TYPES = (FloatType, DoubleType)


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column `name`, escaping any special characters."""
    return F.col(quoted(name))


def make_unique_names(names: Sequence[str]) -> list[str]:
    """Make column names unique by appending the position to empty names and case-insensitive duplicates."""

    def normalize_case(name: str) -> str:
        return name.upper().casefold()

    name_counts = Counter(map(normalize_case, names))
    unique_names = []
    for position, name in enumerate(names):
        if not name or name_counts[normalize_case(name)] > 1:
            name = f"{name or '_c'}{position}"
            while name_counts[normalize_case(name)]:
                name += "_"
            name_counts[normalize_case(name)] = 1
        unique_names.append(name)
    return unique_names


def columns_of_type(df: DataFrame, types: type | tuple[type, ...]) -> list[str]:
    """Return the names of columns matching any of `types`, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of columns that can be charted or used as features, in schema order."""
    return columns_of_type(df, NUMERIC_TYPES)


def require_columns(df: DataFrame, names: Iterable[str | None]) -> None:
    """Raise `InvalidRequestError` if any name is not a column of `df` (case-sensitive)."""
    existing_cols = set(df.columns)
    if unknown_cols := [name for name in names if name not in existing_cols]:
        raise InvalidRequestError(
            "unknown_column", f"the table has no column called {unknown_cols}"
        )


def require_numeric(
    df: DataFrame, names: Iterable[str | None], reason: str = "bad_column"
) -> None:
    """Raise `InvalidRequestError` if any name is not a numeric column of `df` (case-sensitive)."""
    numeric_cols = set(numeric_columns(df))
    if invalid_cols := [name for name in names if name not in numeric_cols]:
        raise InvalidRequestError(
            reason, f"the table has no numeric column called {invalid_cols}"
        )


def missing_sql(df: DataFrame, name: str) -> str:
    """Build a SQL predicate that is true where the column is null or NaN."""
    if isinstance(df.schema[name].dataType, FLOATING_TYPES):
        return f"({quoted(name)} IS NULL OR isnan({quoted(name)}))"
    return f"({quoted(name)} IS NULL)"


def complete_sql(df: DataFrame, names: Iterable[str]) -> str:
    """Build a SQL predicate that is true where none of the columns is null or NaN."""
    return (
        "("
        + (" AND ".join(f"NOT {missing_sql(df, name)}" for name in names) or "true")
        + ")"
    )


def infinite_sql(name: str) -> str:
    """Build a SQL predicate that is true where a numeric column is positive or negative infinity."""
    return f"abs(double({quoted(name)})) = double('Infinity')"


def fractional_sql(df: DataFrame, name: str) -> str:
    """Build a SQL predicate that is true where the column's value is fractional or infinite."""
    if df.schema[name].dataType.typeName() not in ("float", "double", "decimal"):
        return "false"
    return f"(NOT {missing_sql(df, name)} AND {quoted(name)} % 1 != 0)"


def hashable_sql(df: DataFrame, name: str) -> str:
    """Build a hashable SQL expression for the column. Maps are serialized to JSON because `xxhash64` rejects them."""
    return (
        f"to_json({quoted(name)})"
        if "map<" in df.schema[name].dataType.simpleString()
        else quoted(name)
    )


def sql_array(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr("array(" + ", ".join(expressions) + ")")


def to_double_array(df: DataFrame, names: Iterable[str]) -> Column:
    """Combine columns into an array of doubles. Non-numeric values become infinity: non-null, but not finite."""
    return sql_array(
        (
            f"double({quoted(name)})"
            if isinstance(df.schema[name].dataType, NumericType)
            else f"IF({quoted(name)} IS NULL, NULL, double('Infinity'))"
        )
        for name in names
    ).cast("array<double>")


def constant_array(values: Sequence, data_type: str = "string") -> Column:
    """Convert a Python list to a single array literal. The optimizer parses the JSON only once."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{data_type}>")


def lookup_by_position(
    values: Sequence, position: Column | str, data_type: str = "string"
) -> Column:
    """Look up the element of a Python list at a zero-based `position`."""
    return F.get(constant_array(values, data_type), position)


def finite(value: Column) -> Column:
    """Replace non-finite values with null. Spark sorts NaN above infinity, so one comparison excludes both."""
    return F.when(F.abs(value) < math.inf, value)
