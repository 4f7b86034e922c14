"""Train models for many small uploads in one Spark job, partitioning rows by upload and writing one run per group.

Each run has the same split and outputs that `train_report` would produce for the file.
"""

import json
import sys
import time
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulark.frames import get_parallelism
from tabulark.functions import columns
from tabulark.functions.columns import make_unique_names
from tabulark.ml.classifier import METADATA_FILE, ForestClassifier, model_name
from tabulark.ml.estimators import DEFAULT_BINS, DEFAULT_TREES
from tabulark.ml.growing import edge_draw
from tabulark.ml.trees import (
    TREE_BATCH_SCHEMA,
    TreeSettings,
    bin_edges,
    binned,
    edge_sample_size,
    forest_of_group,
    forest_settings,
    compute_feature_importances,
    sum_leaf_values,
    serialize_tree_batch,
)
from tabulark.operators.sampling import (
    DEFAULT_TEST_SIZE,
    ROW_ID_COL,
    holdout_fraction,
    row_draws,
)
from tabulark.plans.training import REPORT_SCHEMA
from tabulark.sources.storage import qualify_path, stage
from tabulark.sources.task_files import create_file, journal_entry, list_names

# Pickle these modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(columns)

SUMMARY_SCHEMA = (
    "upload_id bigint, n_features int, n_classes int, total_rows bigint, train_size bigint, test_size_count bigint, "
    "train_accuracy double, test_accuracy double"
)

_TASKS_PER_CORE = 4
_PART_FILE_NAME = "part-00000.parquet"
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
}
_OUTPUT_TABLES = ("confusion_matrix", "feature_importance", "report")
_MODEL_TYPE = ForestClassifier.model_type
_MODEL_NAME = model_name(_MODEL_TYPE)
_TEST_PERCENT = round(100 * DEFAULT_TEST_SIZE)
_ARROW_TYPES = {
    "int": "int32",
    "bigint": "int64",
    "double": "double",
    "boolean": "bool",
    "string": "string",
}


def task_columns(layout: dict) -> tuple[str, list[str]]:
    """Return the target and feature column names for a file layout."""
    names = make_unique_names(
        [
            name if name and not name.startswith("__") else ""
            for name in layout["header"]
        ]
    )
    return names[layout["target_position"]], [
        names[position] for position in layout["feature_positions"]
    ]


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add the `ROW_ID_COL` that `with_row_id` would assign in each file's typed table. Hashing ignores nulls."""
    # Integral decimals with precision above 18 hash identically regardless of their exact precision.
    cast_types = {name: name for name in _ARROW_TYPES} | {"decimal%": "decimal(38,0)"}
    label_casts = (
        f"IF(target_type LIKE '{pattern}', try_cast(label AS {dtype}), NULL)"
        for pattern, dtype in cast_types.items()
    )
    row_hash = F.expr(
        f"xxhash64({', '.join(label_casts)}, false, transform(features, value -> struct(value, false)))"
    )
    neg_zero_positions = F.expr(
        "transform(features, (value, i) -> IF(value = 0 AND pow(value, -1) < 0, i + int(target_type = 'double'), NULL))"
    )
    duplicate_index = (
        F.row_number().over(
            Window.partitionBy(
                "upload_id", F.xxhash64(row_hash, neg_zero_positions)
            ).orderBy("label")
        )
        - 1
    )
    return df.withColumn(
        ROW_ID_COL,
        F.xxhash64(row_hash, duplicate_index.cast("bigint"), neg_zero_positions),
    )


def _encode_labels(
    labels: pa.Array, data_type: str
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the class names and typed values, both sorted by typed value, and each row's class index."""
    encoded = labels.dictionary_encode()
    is_decimal = data_type.startswith("decimal")
    precision = data_type.removeprefix("decimal(").partition(",")[0]
    class_values = encoded.dictionary.cast(
        pa.decimal128(int(precision)) if is_decimal else _ARROW_TYPES[data_type]
    )
    order = np.argsort(np.array(class_values.to_pylist(), object))
    return (
        encoded.dictionary.take(order),
        class_values.take(order),
        np.argsort(order)[encoded.indices.to_numpy()],
    )


def _percent_true(mask: np.ndarray) -> float:
    """Return the percentage of true values, rounded half up to 2 decimal places."""
    return (int(mask.sum()) * 20_000 + len(mask)) // (2 * len(mask)) / 100


def _fit_and_save(
    rows: pa.Table,
    train_idx: np.ndarray,
    labels: np.ndarray,
    settings: TreeSettings,
    model_dir: str,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit and save a forest on the `train_idx` rows, one batch of trees at a time.

    Returns the predictions for all rows, the feature importances and the training time in seconds.
    """
    features = (
        rows["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rows), -1)
        .T.copy()
    )
    votes = np.zeros((settings.n_classes, len(rows)))
    gains = []
    with create_file(model_dir, _PART_FILE_NAME) as stream, pq.ParquetWriter(
        stream, TREE_BATCH_SCHEMA, **_PARQUET_WRITE_OPTIONS
    ) as writer:
        start_time, train_seconds = time.perf_counter(), 0.0
        sample_idx = train_idx[
            rows["edge_draw"].to_numpy()[train_idx]
            < edge_sample_size(settings.max_bins) / len(train_idx)
        ]
        edges = bin_edges(features[:, sample_idx], settings.max_bins)
        bins = binned(features[:, train_idx], edges)
        row_ids = rows[ROW_ID_COL].to_numpy()[train_idx]
        for batch_index, builder in enumerate(
            forest_of_group(bins, labels, row_ids, DEFAULT_TREES, settings)
        ):
            tree_batch = builder.grove(edges)
            train_seconds += time.perf_counter() - start_time
            writer.write_table(
                serialize_tree_batch(
                    tree_batch, batch_index, settings.max_depth, settings.max_bins
                )
            )
            votes += sum_leaf_values(tree_batch, features)
            gains.append(tree_batch.gains)
            start_time = time.perf_counter()
    return (
        votes.argmax(axis=0),
        compute_feature_importances(np.vstack(gains), True),
        round(train_seconds, 2),
    )


def _build_confusion_matrix(
    class_values: pa.Array, y_true: np.ndarray, y_pred: np.ndarray
) -> pa.Table:
    observed_classes, indices = np.unique([y_true, y_pred], return_inverse=True)
    counts = np.zeros((len(observed_classes), len(observed_classes)), np.int64)
    np.add.at(counts, tuple(indices.reshape(2, -1)), 1)
    cell_indices = np.indices(counts.shape, np.int32).reshape(2, -1)
    names = ["true_label", "predicted_label", "true_index", "predicted_index", "n"]
    return pa.table(
        [
            *(class_values.take(observed_classes[idx]) for idx in cell_indices),
            *cell_indices,
            counts.ravel(),
        ],
        names,
    )


def _rank_importances(features: Sequence[str], importances: np.ndarray) -> pa.Table:
    scores, names = zip(
        *sorted(zip(importances.tolist(), features, strict=True)), strict=True
    )
    return pa.table(
        {
            "feature": names,
            "importance": scores,
            "rank_no": np.arange(1, len(names) + 1, dtype=np.int32),
        }
    )


def _train_file(
    rows: pa.Table,
    layout: dict,
    run_dir: str,
    report_schema: pa.Schema,
    max_depth: int,
    seed: int,
) -> tuple:
    """Split one file's rows, fit and evaluate a model, write the run, and return its `SUMMARY_SCHEMA` row."""
    target, features = task_columns(layout)
    class_names, class_values, labels = _encode_labels(
        rows["label"].combine_chunks(), layout["target_type"]
    )
    test_idx, train_idx = np.split(
        np.argsort(rows["ticket"].to_numpy()), [-(-len(rows) * _TEST_PERCENT // 100)]
    )
    train_classes, train_labels = np.unique(labels[train_idx], return_inverse=True)
    settings = forest_settings(
        len(features), len(train_classes), max_depth, DEFAULT_BINS, seed
    )
    metadata = {
        "model_type": _MODEL_TYPE,
        "task": {"target": target, "features": features},
        "classes": {
            "names": class_names.take(train_classes).to_pylist(),
            "data_type": layout["target_type"],
        },
        "members": 1,
        "groves": True,
    }
    with journal_entry(f"{run_dir}/model") as version_dir:
        predictions, importances, train_seconds = _fit_and_save(
            rows, train_idx, train_labels, settings, f"{version_dir}/member-0"
        )
        with create_file(version_dir, METADATA_FILE) as stream:
            stream.write(json.dumps(metadata, indent=2).encode())
    is_correct = train_classes[predictions] == labels
    sizes = (len(rows), len(train_idx), len(test_idx))
    test_accuracy = _percent_true(is_correct[test_idx])
    report_row = (
        _MODEL_NAME,
        *sizes,
        True,
        train_seconds,
        int(is_correct[test_idx].sum()),
        test_accuracy,
    )
    confusion_matrix = _build_confusion_matrix(
        class_values, labels[test_idx], train_classes[predictions[test_idx]]
    )
    tables = (
        confusion_matrix,
        _rank_importances(features, importances),
        pa.table([[value] for value in report_row], schema=report_schema),
    )
    for name, table in zip(_OUTPUT_TABLES, tables, strict=True):
        with create_file(f"{run_dir}/{name}", _PART_FILE_NAME) as stream:
            pq.write_table(table, stream, **_PARQUET_WRITE_OPTIONS)
    return (
        layout["upload_id"],
        len(features),
        len(class_names),
        *sizes,
        _percent_true(is_correct[train_idx]),
        test_accuracy,
    )


def train_groups(
    rows_df: DataFrame, files_df: DataFrame, runs_dir: str, max_depth: int, seed: int
) -> DataFrame:
    """Train a model for each file in `files_df` on its usable rows in `rows_df`.

    Writes each run under `runs_dir` and returns one `SUMMARY_SCHEMA` row per trained file. Tasks only overwrite
    tables written directly by a task; a file is skipped if its output table directories contain anything else.
    """
    runs_dir, n_partitions = qualify_path(
        rows_df.sparkSession, runs_dir
    ), _TASKS_PER_CORE * get_parallelism(rows_df)
    report_schema, summary_schema = (
        to_arrow_schema(StructType.fromDDL(schema))
        for schema in (REPORT_SCHEMA, SUMMARY_SCHEMA)
    )

    def train_group(group_rows: pa.Table, layout_table: pa.Table) -> pa.Table:
        (layout,) = layout_table["file"].to_pylist()
        run_dir = f"{runs_dir}/upload_id={layout['upload_id']}"
        existing_files = {
            name
            for table in _OUTPUT_TABLES
            for name in list_names(f"{run_dir}/{table}")
        }
        if any(
            name != _PART_FILE_NAME and not name.endswith(".draft")
            for name in existing_files
        ):
            return summary_schema.empty_table()
        summary_row = _train_file(
            group_rows, layout, run_dir, report_schema, max_depth, seed
        )
        return pa.table([[value] for value in summary_row], schema=summary_schema)

    partitioned_df = rows_df.join(
        files_df.select("upload_id", "target_type"), "upload_id"
    ).repartition(n_partitions, "upload_id")
    sampling_cols = {
        "ticket": row_draws(seed).ticket(holdout_fraction(DEFAULT_TEST_SIZE).purpose),
        "edge_draw": edge_draw(seed),
    }
    prepared_df = (
        _with_row_id(partitioned_df)
        .withColumns(sampling_cols)
        .select("upload_id", "label", "features", ROW_ID_COL, *sampling_cols)
    )
    layouts_df = files_df.select(
        F.col("upload_id").alias("file_id"), F.struct("*").alias("file")
    )
    cogrouped = prepared_df.groupBy("upload_id").cogroup(
        layouts_df.repartition(n_partitions, "file_id").groupBy("file_id")
    )
    return stage(cogrouped.applyInArrow(train_group, SUMMARY_SCHEMA))
