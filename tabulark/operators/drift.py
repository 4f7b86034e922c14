"""Feature drift between a model's training data and the data to be scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulark.frames import create_local_df, union_all
from tabulark.functions.bins import DEFAULT_BINS, Bins, bin_index
from tabulark.functions.columns import finite, require_numeric
from tabulark.functions.percent import percent
from tabulark.operators.histogram import column_extents, unpivot_values
from tabulark.operators.projection import project

_SIDES = ("old", "new")
_SIDE_COL = "__side"
# Sentinel bins, both lower than any index that `bin_index` returns.
_MISSING_BIN, _INFINITE_BIN = -2, -3


def feature_drift(
    old_df: DataFrame,
    new_df: DataFrame,
    features: Sequence[str],
    n_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute `drift` per `feature`, along with each table's missing percentage and mean of finite values.

    Drift is the total variation distance between the two histograms on shared bins: 0 for identical distributions, 1 if
    they do not overlap, and null if either table has no finite values. Each table is scanned twice.
    """
    require_numeric(old_df, features)
    require_numeric(new_df, features)
    combined_df = union_all(
        project(df, features).withColumn(_SIDE_COL, F.lit(side))
        for side, df in enumerate([old_df, new_df])
    )
    extents = column_extents(combined_df, features)
    bin_stats_df = _aggregate_bins(
        combined_df, features, [extents[name].bins(n_bins) for name in features]
    )

    feature_window = Window.partitionBy("position")
    old_fraction, new_fraction = (
        F.try_divide(n, F.sum(n).over(feature_window))
        for n in ("old_finite", "new_finite")
    )
    missing_pcts = [
        percent(F.sum(f"{side}_missing"), F.sum(f"{side}_rows")).alias(
            f"{side}_missing_pct"
        )
        for side in _SIDES
    ]
    means = [
        F.try_divide(F.sum(f"{side}_total"), F.sum(f"{side}_finite")).alias(
            f"{side}_mean"
        )
        for side in _SIDES
    ]
    metrics_df = (
        bin_stats_df.withColumn("difference", F.abs(old_fraction - new_fraction))
        .groupBy("position")
        .agg(*missing_pcts, *means, (F.sum("difference") / 2).alias("drift"))
    )
    feature_names_df = create_local_df(
        old_df.sparkSession, enumerate(features), "position int, feature string"
    )
    # Broadcast the metrics, which have one row per feature. Left join, as they have no rows if both tables are empty.
    result_df = feature_names_df.join(F.broadcast(metrics_df), "position", "left").drop(
        "position"
    )
    return result_df.fillna(0, [f"{side}_missing_pct" for side in _SIDES])


def _aggregate_bins(
    combined_df: DataFrame, features: Sequence[str], axes: Sequence[Bins]
) -> DataFrame:
    """Aggregate both tables' counts and sums per feature and bin, with separate bins for missing and infinite values.

    The bin therefore identifies the kind of value counted and is never null. Spark aggregates null keys in a second,
    slower hash map, which would turn tasks that read many missing values into stragglers.
    """
    unpivoted_df = unpivot_values(combined_df, features, F.col(_SIDE_COL)).withColumn(
        "number", finite(F.col("value"))
    )
    sentinel_bin = F.when(
        F.expr("value IS NULL OR isnan(value)"), _MISSING_BIN
    ).otherwise(_INFINITE_BIN)
    index = F.coalesce(
        bin_index(F.col("number"), axes, F.col("position")), sentinel_bin
    )
    aggregates = {"rows": "count(*)", "total": "sum(number)"}
    bin_stats_df = unpivoted_df.groupBy("position", index.alias("bin")).agg(
        *(
            F.expr(f"{agg_sql} FILTER (WHERE {_SIDE_COL} = {side}) AS {prefix}_{name}")
            for side, prefix in enumerate(_SIDES)
            for name, agg_sql in aggregates.items()
        )
    )
    predicates = {
        "missing": f"bin = {_MISSING_BIN}",
        "finite": f"bin NOT IN ({_MISSING_BIN}, {_INFINITE_BIN})",
    }
    return bin_stats_df.withColumns(
        {
            f"{side}_{kind}": F.expr(f"IF({predicate}, {side}_rows, 0)")
            for side in _SIDES
            for kind, predicate in predicates.items()
        }
    )
