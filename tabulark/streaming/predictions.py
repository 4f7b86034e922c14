"""Streaming inference and accuracy monitoring for logged predictions."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.functions.columns import column
from tabulark.ml.classifier import load_model
from tabulark.operators.evaluation import accuracy
from tabulark.operators.projection import complete_cases
from tabulark.streaming.jobs import StreamingJob, publish, start


def score_stream(
    stream: DataFrame,
    model_path: str,
    keep: Sequence[str],
    output: str,
    positive=1,
    every: str | None = None,
) -> StreamingJob[DataFrame]:
    """Score `stream` with a saved model, appending each row exactly once to the `predictions` table under `output`.

    The table has the `keep` columns, the `probability` of the `positive` class and the `predicted_label`. The last
    two are null if any feature is missing.
    """
    classifier = load_model(stream.sparkSession, model_path)
    path = f"{output}/predictions"
    predictions = classifier.with_probabilities(stream).select(
        *map(column, keep),
        classifier.probability_of(F.lit(positive)).alias("probability"),
        classifier.likeliest_class().alias("predicted_label"),
    )
    query = start(
        predictions.writeStream.format("parquet").option("path", path), output, every
    )
    return StreamingJob(
        query, lambda spark: spark.read.schema(predictions.schema).parquet(path)
    )


def publish_daily_accuracy(
    stream: DataFrame,
    label: str,
    prediction: str,
    event_time: str,
    key: Sequence[str],
    by: Sequence[str],
    output: str,
    every: str | None = None,
) -> StreamingJob[DataFrame]:
    """Publish the `accuracy` for each `by` group and `day` of `event_time`, deduplicating on `key`.

    Records and their duplicates can arrive arbitrarily late, so keys are never evicted from state; run the job in a
    `large_state_session`. Records missing a label, prediction or event time are dropped before they reach the state.
    """
    records = complete_cases(stream, [label, prediction, event_time], keep=[*key, *by])
    with_day = records.withColumn("day", column(event_time).cast("date")).drop(
        event_time
    )
    metrics = accuracy(
        _deduplicate_within_batches(with_day).dropDuplicates(list(key)),
        label,
        prediction,
        [*by, "day"],
    )
    return publish(metrics.drop("n_skipped"), output, every)


def _deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to limit skew: streaming `dropDuplicates` sends all rows for a key to one task."""

    def deduplicate(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    renamed = stream.toDF(*(f"c{i}" for i in range(len(stream.columns))))
    return renamed.mapInArrow(deduplicate, renamed.schema).toDF(*stream.columns)
