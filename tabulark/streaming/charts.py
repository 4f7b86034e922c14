"""Streaming histograms and correlation matrices for charts."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.errors import InvalidRequestError
from tabulark.frames import create_local_df
from tabulark.functions.bins import Bins
from tabulark.functions.columns import to_double_array, require_numeric, sql_array
from tabulark.operators.correlation import resolve_correlation_columns
from tabulark.operators.histogram import bin_counts, column_extents, with_empty_bins
from tabulark.operators.projection import complete_cases
from tabulark.sources.storage import Journal, read_text, write_text
from tabulark.streaming.jobs import StreamingJob, publish


def publish_histograms(
    stream: DataFrame,
    baseline: DataFrame,
    cols: Sequence[str],
    output: str,
    every: str | None = None,
) -> StreamingJob[DataFrame]:
    """Publish histograms using the bins of a static `baseline`, plus underflow (-1) and overflow (50) bins.

    Bin edges are persisted on the first run, so the counts stay comparable even if the baseline changes later.
    """
    require_numeric(stream, cols)
    axes = _load_or_create_bins(baseline, cols, f"{output}/edges")
    return publish(
        bin_counts(stream, axes),
        output,
        every,
        partial(with_empty_bins, axes=axes, outer_bins=True),
    )


def _load_or_create_bins(
    baseline: DataFrame, cols: Sequence[str], path: str
) -> dict[str, Bins]:
    spark = baseline.sparkSession
    journal = Journal(spark, path)
    if not journal.entries():
        baseline_bins = {
            name: asdict(extent.bins())
            for name, extent in column_extents(baseline, cols).items()
        }
        with journal.append() as entry:
            write_text(spark, f"{entry}/bins.json", json.dumps(baseline_bins, indent=2))
    stored = json.loads(read_text(spark, f"{journal.entries()[0]}/bins.json"))
    if list(stored) != list(cols):
        raise InvalidRequestError(
            "bad_column",
            f"the job at this output was started with the columns {list(stored)}",
        )
    return {name: Bins(**bins) for name, bins in stored.items()}


def publish_correlation(
    stream: DataFrame, cols: Sequence[str] | None, output: str, every: str | None = None
) -> StreamingJob[DataFrame]:
    """Publish the running `correlation_matrix` over complete cases. State is one row of covariances per column."""
    cols = resolve_correlation_columns(stream, cols)
    vectors = complete_cases(stream, cols).select(
        to_double_array(stream, cols).alias("row")
    )
    state = (
        vectors.select("row", F.posexplode("row").alias("position", "value"))
        .groupBy("position")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(
                "min(value) < max(value) AND max(abs(value)) < double('Infinity') AS is_usable"
            ),
            sql_array(f"covar_pop(value, row[{i}])" for i in range(len(cols))).alias(
                "covariances"
            ),
        )
    )
    return publish(
        state,
        output,
        every,
        lambda covariances: _compute_pearson_matrix(covariances, cols),
    )


def _compute_pearson_matrix(state: DataFrame, cols: Sequence[str]) -> DataFrame:
    column_stats = state.collect()
    n_rows = column_stats[0].n_rows if column_stats else 0
    covariance = {
        row.position: row.covariances for row in column_stats if row.is_usable
    }
    stddev = {
        x: math.sqrt(covariance[x][x]) for x in covariance if covariance[x][x] > 0
    }

    def pearson(x: int, y: int) -> float | None:
        if x == y:
            return 1.0
        if x in stddev and y in stddev:
            return max(
                -1.0,
                min(1.0, covariance[min(x, y)][max(x, y)] / (stddev[x] * stddev[y])),
            )
        return None

    cells = [
        (cols[x], cols[y], n_rows, pearson(x, y))
        for x in range(len(cols))
        for y in range(len(cols))
    ]
    return create_local_df(
        state.sparkSession,
        cells,
        "col_x string, col_y string, n_rows bigint, pearson double",
    )
