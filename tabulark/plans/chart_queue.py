"""Process a queue of chart requests across multiple tables."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabulark.errors import InvalidRequestError
from tabulark.frames import create_local_df
from tabulark.functions.bins import DEFAULT_BINS, Bins
from tabulark.functions.columns import complete_sql, quoted, require_numeric, sql_array
from tabulark.operators.correlation import (
    resolve_correlation_columns,
    correlation_matrix,
)
from tabulark.operators.histogram import bin_counts, with_empty_bins
from tabulark.operators.scatter import MAX_POINTS, scatter_points
from tabulark.plans.queues import process_by_dataset
from tabulark.session import map_jobs
from tabulark.sources.storage import checkpoint, write_table

_REPORT_SCHEMA = (
    "request_id bigint, status string, n_usable bigint, n_marks bigint, "
    "x_min double, x_max double, y_min double, y_max double"
)


class _ChartResult(NamedTuple):
    status: str
    n_usable: int | None = None
    n_marks: int | None = None
    x_min: float | None = None
    x_max: float | None = None
    y_min: float | None = None
    y_max: float | None = None


@dataclass(frozen=True)
class _Chart:
    """A chart type and the columns that must be non-missing for a row to be plotted."""

    kind: str
    columns: tuple[str, ...]

    @classmethod
    def requested(cls, table: DataFrame | None, request: Row) -> "_Chart":
        if table is None:
            raise InvalidRequestError(
                "no_dataset", f"there is no dataset {request.dataset!r}"
            )
        match request.chart_kind:
            case "histogram":
                columns = (request.col_x,)
            case "scatter":
                columns = (request.col_x, request.col_y)
            case "correlation":
                columns = tuple(resolve_correlation_columns(table, None))
            case unknown_kind:
                raise InvalidRequestError(
                    "bad_kind", f"there is no chart {unknown_kind!r}"
                )
        require_numeric(table, columns)
        return cls(request.chart_kind, columns)

    def measure_sql(self, table: DataFrame) -> str:
        """Build the SQL aggregate for the usable row count and the min and max of each axis."""
        usable = complete_sql(table, self.columns)
        axes = () if self.kind == "correlation" else self.columns
        bounds = [
            f"{agg}(double({quoted(name)})) FILTER (WHERE {usable})"
            for name in axes
            for agg in ("min", "max")
        ]
        return f"struct(count_if({usable}), CAST(array({', '.join(bounds)}) AS array<double>))"

    def outcome(self, n_usable: int, bounds: Sequence[float | None]) -> _ChartResult:
        if self.kind == "histogram" and (-math.inf in bounds or math.inf in bounds):
            return _ChartResult("not_finite")
        mark_counts = {
            "histogram": DEFAULT_BINS,
            "scatter": min(n_usable, MAX_POINTS),
            "correlation": len(self.columns) ** 2,
        }
        return _ChartResult("ok", n_usable, mark_counts[self.kind], *bounds)


@dataclass(frozen=True)
class _ChartJob:
    """A request that passed column validation, with the result of scanning its table."""

    request_id: int
    chart: _Chart
    outcome: _ChartResult


def process_chart_requests(
    requests: DataFrame, datasets: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Overwrite `output/<request_id>` with each valid request's chart data, and return a report of all requests.

    `requests` has `request_id`, `dataset`, `chart_kind`, `col_x` and `col_y`. The report's `status` is ``ok``,
    ``no_dataset``, ``bad_kind``, ``bad_column`` or ``not_finite``. For valid requests it also includes the usable row
    count (`n_usable`), the output row count (`n_marks`) and the min and max of each axis.
    """
    report = process_by_dataset(
        requests, datasets, partial(_process_table_requests, output=output)
    )
    return create_local_df(requests.sparkSession, report, _REPORT_SCHEMA)


def _process_table_requests(
    table: DataFrame | None, requests: list[Row], output: str
) -> list[tuple]:
    charts, rejected = {}, []
    for request in requests:
        try:
            charts[request.request_id] = _Chart.requested(table, request)
        except InvalidRequestError as error:
            rejected.append((request.request_id, *_ChartResult(error.reason)))
    if not charts:
        return rejected
    jobs = _compute_chart_stats(table, charts)
    _write_charts(table, [job for job in jobs if job.outcome.status == "ok"], output)
    return rejected + [(job.request_id, *job.outcome) for job in jobs]


def _compute_chart_stats(
    table: DataFrame, charts: Mapping[int, _Chart]
) -> list[_ChartJob]:
    """Compute the statistics for all of a table's charts in a single scan."""
    ((chart_stats,),) = table.agg(
        sql_array(chart.measure_sql(table) for chart in charts.values())
    ).collect()
    return [
        _ChartJob(request_id, chart, chart.outcome(*stats))
        for (request_id, chart), stats in zip(charts.items(), chart_stats, strict=True)
    ]


def _write_charts(table: DataFrame, jobs: Sequence[_ChartJob], output: str) -> None:
    """Write the charts concurrently. All histograms share one scan, using the precomputed ranges."""
    bins_by_column = {
        job.chart.columns[0]: Bins.spanning(job.outcome.x_min, job.outcome.x_max)
        for job in jobs
        if job.chart.kind == "histogram"
    }
    histograms = (
        checkpoint(with_empty_bins(bin_counts(table, bins_by_column), bins_by_column))
        if bins_by_column
        else None
    )

    def write_chart(job: _ChartJob) -> None:
        match job.chart:
            case _Chart("histogram", (name,)):
                chart_df = histograms.filter(F.col("column_name") == name).drop(
                    "column_name"
                )
            case _Chart("scatter", (x, y)):
                chart_df = scatter_points(table, x, y, n_points=job.outcome.n_usable)
            case _:
                chart_df = correlation_matrix(table)
        write_table(chart_df, f"{output}/{job.request_id}")

    map_jobs(table.sparkSession, write_chart, jobs)
