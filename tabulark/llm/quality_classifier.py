"""Document quality scoring with a factorisation machine trained on labelled documents."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabulark.functions.columns import column
from tabulark.llm.arrays import to_binary_array, flatten_items
from tabulark.llm.factorisation import FactorisationMachine, SparseRows, fit
from tabulark.llm.quality_features import document_features, n_features
from tabulark.llm.tasks import make_record_batch, map_slices, with_computed_columns
from tabulark.sources.storage import stage

MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 2**26

_EXAMPLES_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "label": pa.float64(),
        "bytes": pa.int64(),
        "indices": pa.binary(),
        "values": pa.binary(),
    }
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses in addition to `text`."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def _build_input_columns(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    """Return the text column and a hash of each metadata column, binning numeric values on a log scale first."""

    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.signum(column(name)) * F.rint(
                F.log2(1 + F.abs(column(name).cast("double")))
            )
        return column(name).cast("string")

    return [
        F.col("text"),
        *(
            F.xxhash64(to_category(name)).alias(f"metadata_{i}")
            for i, name in enumerate(metadata)
        ),
    ]


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices, values, offsets = document_features(*batch["inputs"].flatten())
        sizes = np.diff(offsets) * (indices.itemsize + values.itemsize)
        packed = to_binary_array(indices, offsets), to_binary_array(values, offsets)
        yield make_record_batch(
            _EXAMPLES_SCHEMA, batch["draw"], batch["label"], sizes, *packed
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 8,
    epochs: int = 3,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 42,
) -> QualityModel:
    """Train a binary classifier on the `text` and `metadata` columns of `docs`, joined to `labels` on `doc_id`.

    The model is fitted on a reproducible random sample, capped at `max_rows` labelled documents and `max_bytes` of
    features. Features are extracted from the full text. Only this sample is collected to the driver.

    Labels other than 0 or 1, including null, are ignored. Multiple labels for a document are averaged, and document
    rows are deduplicated. Null text is treated as empty, and null metadata as its own category. With no training
    examples, every score is 0.5.
    """
    label = column(label_column).cast("double")
    avg_labels_df = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
    )
    matched_labels_df = avg_labels_df.join(docs.select("doc_id").distinct(), "doc_id")
    sample_df = stage(
        matched_labels_df.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("draw")
        .limit(max_rows)
    )
    inputs_df = docs.select(
        "doc_id", F.struct(*_build_input_columns(docs, metadata)).alias("inputs")
    )
    sampled_inputs_df = (
        inputs_df.join(F.broadcast(sample_df), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("inputs").alias("inputs"))
    )
    examples_df = stage(
        map_slices(sampled_inputs_df, _build_examples, _EXAMPLES_SCHEMA)
    )
    cumulative_bytes_df = examples_df.select(
        "draw", F.sum("bytes").over(Window.orderBy("draw")).alias("bytes_so_far")
    )
    max_sample_key = (
        cumulative_bytes_df.filter(F.col("bytes_so_far") <= max_bytes)
        .agg(F.max("draw"))
        .first()[0]
    )
    training_table = (
        examples_df.filter(F.col("draw") <= F.lit(max_sample_key))
        .toArrow()
        .sort_by("draw")
    )

    indices, offsets = flatten_items(
        training_table["indices"].combine_chunks(), np.dtype(np.int32)
    )
    values, _ = flatten_items(
        training_table["values"].combine_chunks(), np.dtype(np.float32)
    )
    features = SparseRows(indices, values, offsets)
    targets = training_table["label"].to_numpy()
    return QualityModel(
        fit(features, targets, n_features(len(metadata)), rank, epochs, seed),
        tuple(metadata),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output: str = "score"
) -> DataFrame:
    """Add the probability of label 1 to `docs` as column `output`, replacing any existing column with that name.

    Each row is scored independently from its full text, without a shuffle. The size of the broadcast model does not
    depend on the data. Null text is treated as empty, and duplicate rows are preserved.
    """
    params_bc = docs.sparkSession.sparkContext.broadcast(tuple(model.machine))

    def score_batch(*inputs: pa.Array) -> tuple[np.ndarray]:
        return (
            FactorisationMachine(*params_bc.value).probabilities(
                document_features(*inputs)
            ),
        )

    return with_computed_columns(
        docs,
        _build_input_columns(docs, model.metadata),
        score_batch,
        pa.schema({output: pa.float64()}),
    )
