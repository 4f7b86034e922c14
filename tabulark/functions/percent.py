"""Exact percentages and severity levels for missing values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH_SEVERITY_PCT = 10


def percent(part: Column | str, total: Column | str) -> Column:
    """Return the count `part` as a percentage of `total`, rounded half up to 2 decimals, or null if `total` is 0.

    Rounding uses integer arithmetic, so ties never depend on floating-point representation.
    """
    part, total = (
        (F.col(count) if isinstance(count, str) else count).cast("bigint")
        for count in (part, total)
    )
    return F.when(
        total > 0, F.call_function("div", part * 20_000 + total, total * 2) / 100
    )


def severity(missing_pct: Column) -> Column:
    """Map a rounded missing-value percentage to a severity: ``ok`` at 0, ``low`` below 10, otherwise ``high``."""
    return (
        F.when(missing_pct == 0, "ok")
        .when(missing_pct < HIGH_SEVERITY_PCT, "low")
        .otherwise("high")
    )


def add_missing_severity(counts_df: DataFrame) -> DataFrame:
    """Add `missing_pct` (0 if `n_rows` is 0) and `severity` to a DataFrame with `missing_count` and `n_rows`."""
    missing_pct = F.coalesce(percent("missing_count", "n_rows"), F.lit(0.0))
    return counts_df.withColumns(
        {"missing_pct": missing_pct, "severity": severity(missing_pct)}
    )
