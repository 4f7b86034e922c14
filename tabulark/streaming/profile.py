"""Streaming data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.frames import create_local_df
from tabulark.functions.columns import column, require_columns
from tabulark.operators.missing import missing_profile
from tabulark.operators.moments import column_moments, summarise_moments
from tabulark.streaming.jobs import StreamingJob, publish

_METRIC_COLUMNS = (
    "n_rows",
    "missing_count",
    "missing_pct",
    "severity",
    "mean",
    "stddev",
    "min_num",
    "max_num",
)


def live_profile(
    stream: DataFrame, output: str, every: str | None = None
) -> StreamingJob[DataFrame]:
    """Publish each column's missing-value metrics and severity, plus summary statistics of its finite values.

    State is one row per column.
    """

    def build_profile(moments: DataFrame) -> DataFrame:
        columns = create_local_df(
            moments.sparkSession, zip(stream.columns), "column_name string"
        )
        # There are no moments until the first row arrives; the left join keeps every column in the profile.
        all_moments = columns.join(F.broadcast(moments), "column_name", "left").fillna(
            0, ["n_rows", "missing_count"]
        )
        return summarise_moments(all_moments).select("column_name", *_METRIC_COLUMNS)

    return publish(column_moments(stream, stream.columns), output, every, build_profile)


def publish_daily_missing(
    stream: DataFrame,
    cols: Sequence[str],
    event_time: str,
    output: str,
    every: str | None = None,
) -> StreamingJob[DataFrame]:
    """Publish missing-value metrics and severity for `cols` per `day` of `event_time`.

    State is one row per day. Late rows update the day of their event time, and rows without one are dropped.
    """
    require_columns(stream, [event_time])
    timestamped = stream.filter(column(event_time).isNotNull())
    daily_profile = missing_profile(
        timestamped, cols, {"day": column(event_time).cast("date")}
    )
    return publish(daily_profile.drop("ordinal"), output, every)
