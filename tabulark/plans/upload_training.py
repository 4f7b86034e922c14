"""Train a model for every uploaded file that has a target column."""

from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabulark.frames import create_local_df
from tabulark.functions.csv_text import field_value, is_blank, split_fields
from tabulark.functions.draws import DEFAULT_SEED
from tabulark.ml.assessment import compute_accuracy_pct
from tabulark.ml.estimators import DEFAULT_MODEL, MAX_TREE_DEPTH, get_estimator
from tabulark.ml.task import Task
from tabulark.operators.targets import MAX_CLASSES, MIN_CLASSES
from tabulark.operators.uploads import compute_column_stats, join_lines
from tabulark.plans.training import train_report
from tabulark.plans.upload_groups import SUMMARY_SCHEMA, task_columns, train_groups
from tabulark.session import map_jobs
from tabulark.sources.storage import glob_escape, stage, new_work_dir, write_table

FILES_PER_WAVE = 256
# Maximum size of a file trained in a single task, measured as rows * (features + classes).
MAX_GROUP_VALUES = 2**21

_REJECTION_REASON_SQL = f"""
    CASE WHEN n_namesakes IS NULL THEN 'no_header'
         WHEN target_position IS NULL THEN 'no_target'
         WHEN n_namesakes > 1 THEN 'repeated_target'
         WHEN size(feature_positions) = 0 THEN 'no_features'
         WHEN has_infinity THEN 'bad_feature'
         WHEN has_fraction OR target_type IN ('date', 'timestamp') THEN 'bad_target'
         WHEN coalesce(n_classes, 0) NOT BETWEEN {MIN_CLASSES} AND {MAX_CLASSES} THEN 'bad_class_count' END"""


def train_uploads(
    lines_df: DataFrame,
    output: str,
    target: str = "target",
    max_depth: int = MAX_TREE_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a random forest per `upload_id` that predicts the file's `target` column from all its numeric columns.

    All files are parsed and validated together in a few passes over `lines_df`. For each trainable file, the
    `train_report` outputs are written to `output/runs/upload_id=<id>`; `output/refused` lists rejected files with a
    `reason`. Returns each model's feature, class and row counts, and its train and test accuracy.

    Files within `MAX_GROUP_VALUES` are trained in parallel in one job. Larger files use distributed training: the
    driver submits them in batches of `FILES_PER_WAVE` and writes each batch's results before starting the next.
    Names starting with two underscores are reserved for internal training columns, so input columns with that prefix
    get a positional name, as unnamed columns do.
    """
    get_estimator(DEFAULT_MODEL, max_depth)
    spark = lines_df.sparkSession
    layouts_df = stage(_resolve_file_layouts(lines_df, target))
    # Sorting keeps each row group's upload_id range narrow, so a fit can skip most data from other uploads.
    rows_df = stage(
        _usable_rows(lines_df, layouts_df).sortWithinPartitions("upload_id")
    )
    file_stats_df = layouts_df.join(_compute_class_stats(rows_df), "upload_id", "left")
    validation_df = stage(
        lines_df.select("upload_id").distinct().join(file_stats_df, "upload_id", "left")
    )
    validation_df = validation_df.withColumn("reason", F.expr(_REJECTION_REASON_SQL))
    write_table(
        validation_df.filter("reason IS NOT NULL").select("upload_id", "reason"),
        f"{output}/refused",
    )

    def train_distributed(upload: Row) -> tuple:
        task = Task(*task_columns(upload.asDict()))
        select_exprs = F.col("label").cast(upload.target_type), *(
            F.col("features")[i] for i in range(len(task.features))
        )
        upload_df = (
            rows_df.filter(F.col("upload_id") == upload.upload_id)
            .select(*select_exprs)
            .toDF(*task.columns)
        )
        run = train_report(
            upload_df,
            task,
            f"{output}/runs/upload_id={upload.upload_id}",
            seed=seed,
            max_depth=max_depth,
        )
        sizes = run.split.total_rows, run.split.train_size, run.split.test_size_count
        accuracies = (
            compute_accuracy_pct(run.classifier, run.split.train),
            run.report.first().accuracy,
        )
        return (
            upload.upload_id,
            len(task.features),
            upload.n_classes,
            *sizes,
            *accuracies,
        )

    trainable_df = validation_df.filter("reason IS NULL")
    small_files_df = trainable_df.filter(
        F.expr("n_rows * (size(feature_positions) + n_classes)") <= MAX_GROUP_VALUES
    )
    group_summaries_df = train_groups(
        rows_df, small_files_df, f"{output}/runs", max_depth, seed
    )
    results_dir = new_work_dir(spark, "upload-models")
    remaining_uploads = trainable_df.join(
        group_summaries_df, "upload_id", "left_anti"
    ).toLocalIterator()
    while True:
        batch_results = map_jobs(
            spark, train_distributed, islice(remaining_uploads, FILES_PER_WAVE)
        )
        create_local_df(spark, batch_results, SUMMARY_SCHEMA).write.parquet(
            results_dir, mode="append"
        )
        if len(batch_results) < FILES_PER_WAVE:
            return group_summaries_df.union(
                spark.read.schema(SUMMARY_SCHEMA).parquet(glob_escape(results_dir))
            )


def _resolve_file_layouts(lines_df: DataFrame, target: str) -> DataFrame:
    """Return each file's `header`, data line range, and target and feature column positions."""
    name = F.col("column_name")
    position = F.col("position")
    is_feature = (name != target) & F.col("data_type").isin("int", "bigint", "double")
    return (
        compute_column_stats(lines_df)
        .groupBy("upload_id", F.expr("first_line + 1 AS first_line"), "last_line")
        .agg(
            F.sort_array(F.collect_list(F.struct(position, name)))["column_name"].alias(
                "header"
            ),
            F.count_if(F.lower(name) == target.lower()).alias("n_namesakes"),
            F.min(F.when(name == target, position)).alias("target_position"),
            F.min(F.when(name == target, F.col("data_type"))).alias("target_type"),
            F.sort_array(F.collect_list(F.when(is_feature, position))).alias(
                "feature_positions"
            ),
        )
    )


def _normalise_class_label(text: Column, data_type: Column) -> Column:
    """Convert a class label to its canonical string, e.g. ``+07`` to ``7``. NaN becomes null."""
    return (
        F.when(data_type == "boolean", F.lower(text))
        .when(
            data_type == "double",
            (F.nanvl(text.try_cast("double"), F.lit(None)) + 0.0).cast("string"),
        )
        .when(
            data_type.rlike("int|decimal"),
            text.try_cast("decimal(38,0)").cast("string"),
        )
        .otherwise(text)
    )


def _usable_rows(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Parse `label` and `features` from the files that have both, dropping rows with missing values."""
    candidates_df = layouts_df.filter(
        "target_position IS NOT NULL AND n_namesakes = 1 AND size(feature_positions) > 0"
    )
    text = F.col("line_text")
    target_type = F.col("target_type")
    fields_df = join_lines(
        lines_df.filter(~is_blank(text)), candidates_df.drop("header")
    ).withColumn("fields", split_fields(text))
    label = _normalise_class_label(
        field_value(F.get("fields", "target_position")), target_type
    )
    features = F.transform(
        "feature_positions",
        lambda pos: field_value(F.get("fields", pos)).try_cast("double"),
    )
    # The generator blocks predicate pushdown; otherwise the filters below would split each line again.
    inlined_cols = F.inline(
        F.array(F.struct(label.alias("label"), features.alias("features")))
    )
    parsed_df = fields_df.select(
        "upload_id", (target_type == "double").alias("may_be_fraction"), inlined_cols
    )
    return parsed_df.filter(
        "label IS NOT NULL AND forall(features, value -> value IS NOT NULL AND NOT isnan(value))"
    )


def _compute_class_stats(rows: DataFrame) -> DataFrame:
    per_class_df = rows.groupBy("upload_id", "may_be_fraction", "label").agg(
        F.expr(
            "any(exists(features, value -> abs(value) = double('Infinity'))) AS has_infinity"
        ),
        F.expr("count(*) AS n_rows"),
    )
    return per_class_df.groupBy("upload_id").agg(
        F.expr("count(*) AS n_classes"),
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("any(has_infinity) AS has_infinity"),
        F.expr(
            "any(may_be_fraction AND try_cast(label AS double) % 1 != 0) AS has_fraction"
        ),
    )
