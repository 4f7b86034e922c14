"""Write histogram, correlation and scatter data as tables. An output directory holds the latest chart of each type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabulark.operators.correlation import correlation_matrix
from tabulark.operators.histogram import histogram
from tabulark.operators.scatter import scatter_points
from tabulark.sources.storage import write_table


def write_histogram(df: DataFrame, column_name: str, output: str) -> DataFrame:
    """Write the bins of one numeric column as `histogram` under `output`, and return them."""
    return write_table(histogram(df, column_name), f"{output}/histogram")


def write_correlation(df: DataFrame, output: str) -> DataFrame:
    """Write the Pearson correlation matrix of all numeric columns as `correlation` under `output`, and return it."""
    return write_table(correlation_matrix(df), f"{output}/correlation")


def write_scatter(
    df: DataFrame, x: str, y: str, output: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Write the scatter plot points of two numeric columns as `scatter` under `output`, and return them."""
    return write_table(scatter_points(df, x, y, keep=keep), f"{output}/scatter")
