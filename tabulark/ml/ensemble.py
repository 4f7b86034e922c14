"""Tree ensembles trained on binned rows, used as classifier members."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tabulark.ml.features import feature_struct
from tabulark.ml.scoring import Scorer
from tabulark.ml.trees import (
    TreeBatch,
    compute_feature_importances,
    restored_grove,
    serialize_tree_batch,
)
from tabulark.sources.storage import glob_escape


class Ensemble:
    """A random forest or `boosted` tree ensemble whose accessors mirror those of MLlib's tree models."""

    def __init__(
        self,
        groves: Sequence[TreeBatch],
        max_depth: int,
        max_bins: int,
        boosted: bool = False,
    ):
        self.groves, self.boosted = groves, boosted
        self._max_depth = max_depth
        self._max_bins = max_bins
        self._shared = {}

    @property
    def getNumTrees(self) -> int:
        return sum(len(batch.gains) for batch in self.groves)

    def getMaxDepth(self) -> int:
        return self._max_depth

    def getMaxBins(self) -> int:
        return self._max_bins

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(
            compute_feature_importances(
                np.vstack([batch.gains for batch in self.groves]), not self.boosted
            )
        )

    def shared(self, spark: SparkSession) -> Broadcast:
        """Broadcast the tree batches as plain tuples, once per SparkContext."""
        sc = spark.sparkContext
        if sc not in self._shared:
            self._shared[sc] = sc.broadcast([tuple(batch) for batch in self.groves])
        return self._shared[sc]

    def outputs(self, spark: SparkSession, features: Sequence[str]) -> Column:
        """Return an array of per-class vote totals or, if boosted, `[-margin, margin]` (half the log-odds)."""
        broadcast_trees = self.shared(spark)
        boosted = self.boosted

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for scores in Scorer(
                [TreeBatch(*fields) for fields in broadcast_trees.value]
            ).of_batches(batches):
                scores = np.vstack([-scores, scores]) if boosted else scores
                yield pa.ListArray.from_arrays(
                    np.arange(0, scores.size + 1, len(scores), np.int32),
                    scores.T.ravel(),
                )

        # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and evaluate it twice.
        return F.arrow_udf(score, "array<double>").asNondeterministic()(
            feature_struct(features)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tree batches to a new Parquet table."""
        tables = (
            serialize_tree_batch(batch, i, self._max_depth, self._max_bins)
            for i, batch in enumerate(self.groves)
        )
        spark.createDataFrame(pa.concat_tables(tables)).write.parquet(
            path, compression="zstd"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, boosted: bool) -> "Ensemble":
        """Load an ensemble from the tree batches saved at `path`."""
        rows = (
            spark.read.parquet(glob_escape(path))
            .toArrow()
            .sort_by("number")
            .to_pylist()
        )
        return cls(
            list(map(restored_grove, rows)),
            rows[0]["max_depth"],
            rows[0]["max_bins"],
            boosted,
        )
