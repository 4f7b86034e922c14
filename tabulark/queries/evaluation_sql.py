"""DuckDB reference SQL for the prediction evaluation queries."""

from tabulark.queries.common_sql import RULE_POINTS_SQL, count_where, percent

_CELLS_AND_CLASSES = """
    cells AS (
        SELECT model_tag, true_label, predicted_label, count(*) AS n FROM prediction_log
        WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL GROUP BY ALL),
    classes AS (
        SELECT *, (row_number() OVER (PARTITION BY model_tag ORDER BY class_label) - 1)::INT AS class_index
        FROM (SELECT model_tag, true_label AS class_label FROM cells
              UNION SELECT model_tag, predicted_label FROM cells))"""

MODEL_ACCURACY = f"""
    SELECT model_tag, {count_where("true_label IS NOT NULL AND predicted_label IS NOT NULL")} AS n,
           count(*) - n AS n_skipped, {count_where("true_label = predicted_label")} AS n_correct,
           {percent("n_correct", "n")} AS accuracy
    FROM prediction_log GROUP BY 1"""

CONFUSION_COUNTS = f"""
    WITH {_CELLS_AND_CLASSES}
    SELECT grid.*, coalesce(cells.n, 0) AS n
    FROM (SELECT model_tag, t.class_label AS true_label, p.class_label AS predicted_label,
                 t.class_index AS true_index, p.class_index AS predicted_index
          FROM classes t JOIN classes p USING (model_tag)) grid
    LEFT JOIN cells USING (model_tag, true_label, predicted_label)"""

PER_CLASS_METRICS = f"""
    WITH {_CELLS_AND_CLASSES}
    SELECT model_tag, class_label,
           coalesce(sum(n) FILTER (true_label = class_label), 0)::BIGINT AS n_true,
           coalesce(sum(n) FILTER (predicted_label = class_label), 0)::BIGINT AS n_predicted,
           coalesce(sum(n) FILTER (true_label = class_label AND predicted_label = class_label), 0)::BIGINT AS n_correct,
           n_correct / nullif(n_predicted, 0) AS class_precision, n_correct / nullif(n_true, 0) AS class_recall,
           2 * n_correct / (n_true + n_predicted) AS f1,
           first(predicted_label ORDER BY n DESC, predicted_label)
               FILTER (true_label = class_label AND predicted_label != class_label) AS mistaken_for
    FROM classes JOIN cells USING (model_tag) GROUP BY 1, 2"""

RULE_THRESHOLD_SWEEP = f"""
    WITH scored AS (SELECT {RULE_POINTS_SQL} AS points, is_overdue FROM loans WHERE is_overdue IN (0, 1))
    SELECT min_points,
           {count_where("points >= min_points AND is_overdue = 1")} AS true_pos,
           {count_where("points >= min_points AND is_overdue = 0")} AS false_pos,
           {count_where("points < min_points AND is_overdue = 1")} AS false_neg,
           {count_where("points < min_points AND is_overdue = 0")} AS true_neg,
           {percent("true_pos + true_neg", "count(*)")} AS accuracy
    FROM (SELECT *, unnest((SELECT list(DISTINCT points) FROM scored)) AS min_points FROM scored)
    GROUP BY 1"""
