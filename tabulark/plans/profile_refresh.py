"""Incrementally update a stored profile from quarterly batches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabulark.errors import InvalidRequestError
from tabulark.frames import create_local_df, union_all
from tabulark.functions.columns import column, numeric_columns, require_columns
from tabulark.functions.quarters import quarter_of
from tabulark.operators.moments import (
    column_moments,
    running_moments,
    summarise_moments,
)
from tabulark.sources.storage import Journal, glob_escape, write_table

_PROFILE_COLUMNS = (
    "quarter_start",
    "column_name",
    "n_rows",
    "missing_count",
    "mean",
    "stddev",
    "min_num",
    "max_num",
)
# The received timestamp is profiled like any other column to record each batch's time range.
_RECEIVED_COL = "__received"


def refresh_profile(df: DataFrame, received_col: str, output: str) -> DataFrame:
    """Upsert quarterly batches into the profile under `output`; return the cumulative profile per `quarter_start`.

    A batch is all rows to date whose `received_col` falls in one calendar quarter; `df` may contain any number of
    batches. Each batch's moments are stored in a journal, so other quarters never need to be rescanned. Resubmitting
    a quarter replaces its stored moments, so new rows are included and existing rows are not double-counted.
    A batch is rejected as incomplete if it has fewer rows than the stored batch or does not cover its time range.
    """
    require_columns(df, [received_col])
    spark = df.sparkSession
    journal = Journal(df.sparkSession, f"{output}/deliveries")
    timestamped_df = df.withColumn(
        _RECEIVED_COL, F.unix_micros(column(received_col).cast("timestamp"))
    ).dropna(subset=_RECEIVED_COL)
    moments = column_moments(
        timestamped_df,
        numeric_columns(timestamped_df),
        {"quarter_start": quarter_of(received_col)},
    )
    # Moments are safe to collect: one row per quarter and column, regardless of batch size.
    entries = [
        spark.read.schema(moments.schema).parquet(glob_escape(entry_path))
        for entry_path in journal.entries()
    ]
    stored = _index_by_quarter_and_column(union_all(entries)) if entries else {}
    incoming = _index_by_quarter_and_column(moments)
    _require_complete_quarters(incoming, stored)
    if incoming:
        with journal.append() as entry_path:
            write_table(
                create_local_df(spark, incoming.values(), moments.schema), entry_path
            )
    history = running_moments(
        create_local_df(spark, (stored | incoming).values(), moments.schema),
        "quarter_start",
    )
    profile = summarise_moments(history).filter(F.col("column_name") != _RECEIVED_COL)
    return write_table(profile.select(*_PROFILE_COLUMNS), f"{output}/profile")


def _index_by_quarter_and_column(moments: DataFrame) -> dict[tuple, Row]:
    """Collect moments into a dict keyed by quarter and column, keeping the last row for each key."""
    return {(row.quarter_start, row.column_name): row for row in moments.collect()}


def _require_complete_quarters(
    incoming: Mapping[tuple, Row], stored: Mapping[tuple, Row]
) -> None:
    for quarter in {quarter for quarter, _ in incoming}:
        new = incoming[quarter, _RECEIVED_COL]
        old = stored.get((quarter, _RECEIVED_COL))
        if old and (
            new.n_rows < old.n_rows
            or new.min_num > old.min_num
            or new.max_num < old.max_num
        ):
            raise InvalidRequestError(
                "partial_delivery",
                f"the delivery for the quarter from {quarter} lacks rows that are stored",
            )
