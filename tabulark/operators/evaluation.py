"""Classification metrics, computed overall or grouped by the `by` columns.

Counts are partially aggregated within each task, so a log skewed towards one model does not increase shuffle cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulark.frames import get_parallelism
from tabulark.functions.columns import column, quoted, require_columns, require_numeric
from tabulark.functions.percent import percent
from tabulark.operators.labelling import Rule, rule_points
from tabulark.sources.storage import checkpoint


def _select_outcomes(
    df: DataFrame, label: str, prediction: str, by: Sequence[str]
) -> DataFrame:
    require_columns(df, [label, prediction, *by])
    return df.selectExpr(
        *map(quoted, by),
        f"{quoted(label)} AS true_label",
        f"{quoted(prediction)} AS predicted_label",
    )


def _count_outcomes(
    df: DataFrame, label: str, prediction: str, by: Sequence[str]
) -> DataFrame:
    valid_df = _select_outcomes(df, label, prediction, by).filter(
        "true_label IS NOT NULL AND predicted_label IS NOT NULL"
    )
    return valid_df.groupBy(*map(quoted, valid_df.columns)).agg(F.count("*").alias("n"))


def accuracy(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return `n` (rows with both labels), `n_skipped`, `n_correct` and percentage `accuracy` (null if `n` is 0)."""
    counts_df = (
        _select_outcomes(df, label, prediction, by)
        .groupBy(*map(quoted, by))
        .agg(
            F.expr("count(true_label = predicted_label) AS n"),
            F.expr("count(*) - count(true_label = predicted_label) AS n_skipped"),
            F.expr("count_if(true_label = predicted_label) AS n_correct"),
        )
    )
    return counts_df.withColumn("accuracy", percent("n_correct", "n"))


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count `n` of every (`true_label`, `predicted_label`) pair, including zero counts.

    Both axes cover the classes in either column; `true_index` and `predicted_index` number them from 0 in ascending
    order. The input is scanned once, and the matrix is built from the counts, its rows repartitioned across all cores.
    """
    # Wrap the group keys in a struct to make the joins null-safe.
    group_key = F.struct(F.lit(0), *map(quoted, by)).alias("group")
    counts_df = checkpoint(
        _count_outcomes(df, label, prediction, by).select(
            group_key, "true_label", "predicted_label", "n"
        )
    )
    group_window = Window.partitionBy("group")
    classes_df = (
        counts_df.selectExpr(
            "group", "explode(array(true_label, predicted_label)) AS label"
        )
        .distinct()
        .withColumns(
            {
                "index": F.row_number().over(group_window.orderBy("label")) - 1,
                "size": F.count("*").over(group_window),
            }
        )
    )
    cells_df = classes_df.repartition(get_parallelism(df), "group", "index").selectExpr(
        "group",
        "label AS true_label",
        "index AS true_index",
        "explode(sequence(0, int(size) - 1)) AS predicted_index",
    )
    predicted_df = classes_df.selectExpr(
        "group", "label AS predicted_label", "index AS predicted_index"
    )
    matrix_df = cells_df.join(predicted_df, ["group", "predicted_index"]).join(
        counts_df, counts_df.columns[:-1], "left"
    )
    group_cols = (f"group.{quoted(name)}" for name in by)
    return matrix_df.selectExpr(
        *group_cols,
        "true_label",
        "predicted_label",
        "true_index",
        "predicted_index",
        "nvl(n, 0) AS n",
    )


def per_class_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, precision, recall, F1 and the most frequent misclassification (`mistaken_for`) per `class_label`.

    Precision and recall are null when their denominator is 0. Ties for `mistaken_for` resolve to the lowest label.
    """
    group_cols = [quoted(name) for name in by]
    class_outcomes_df = _count_outcomes(df, label, prediction, by).selectExpr(
        "*",
        "explode(array_distinct(array(true_label, predicted_label))) AS class_label",
    )
    totals_df = class_outcomes_df.groupBy(*group_cols, "class_label").agg(
        F.expr("sum(IF(true_label = class_label, n, 0)) AS n_true"),
        F.expr("sum(IF(predicted_label = class_label, n, 0)) AS n_predicted"),
        F.expr("sum(IF(true_label = predicted_label, n, 0)) AS n_correct"),
        F.expr(
            "min(struct(-n, predicted_label)) FILTER (WHERE predicted_label != class_label) AS mistake"
        ),
    )
    return totals_df.selectExpr(
        "* EXCEPT (mistake)",
        "try_divide(n_correct, n_predicted) AS class_precision",
        "try_divide(n_correct, n_true) AS class_recall",
        "2 * n_correct / (n_true + n_predicted) AS f1",
        "mistake.predicted_label AS mistaken_for",
    )


def rule_threshold_sweep(df: DataFrame, rules: Sequence[Rule], label: str) -> DataFrame:
    """Evaluate the rules against a 0/1 label at every threshold, predicting 1 for rows with at least `min_points`."""
    require_numeric(df, [label, *(rule.name for rule in rules)])
    score_counts_df = (
        df.filter(column(label).isin(0, 1))
        .groupBy(rule_points(rules).alias("min_points"))
        .agg(
            F.count_if(column(label) == 1).alias("ones"),
            F.count_if(column(label) == 0).alias("zeros"),
        )
    )
    # Points are integers out of 100, so this single-partition window holds about a hundred rows at most.
    threshold_window = Window.partitionBy(F.lit(0)).orderBy("min_points")
    positive_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    negative_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    outcomes_df = score_counts_df.select(
        "min_points",
        F.sum("ones").over(positive_window).alias("true_pos"),
        F.sum("zeros").over(positive_window).alias("false_pos"),
        F.zeroifnull(F.sum("ones").over(negative_window)).alias("false_neg"),
        F.zeroifnull(F.sum("zeros").over(negative_window)).alias("true_neg"),
    )
    n_correct = F.expr("true_pos + true_neg")
    n_incorrect = F.expr("false_pos + false_neg")
    return outcomes_df.withColumn(
        "accuracy", percent(n_correct, n_correct + n_incorrect)
    )
