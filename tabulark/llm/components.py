"""Connected components, computed locally with NumPy or distributed with iterative joins."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.frames import get_parallelism
from tabulark.sources.storage import stage

EDGES_PER_FILE = 2**20


def union_components(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each (src, dst) pair in place. On entry and exit, `labels` maps each index to its component's minimum."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def _canonicalize_edges(
    pairs: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")
    return (
        pairs.filter(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
    )


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` with its component's smallest node as `component_id`. The smallest node itself is omitted.

    Edges point from the larger node to the smaller. Each iteration redirects a node's minimum edge to its target's
    parent (pointer jumping) and reattaches its other edges to that minimum target. The edge count never grows, path
    lengths halve, and no task collects a whole component: minima are aggregated map-side before the shuffle, and both
    sides of each join are materialized, so adaptive query execution can split skewed keys.
    """
    # Each iteration writes two tables. Size them by edge count to avoid writing one small file per shuffle partition.
    n_files = max(get_parallelism(pairs), pairs.count() // EDGES_PER_FILE)
    edges = stage(
        _canonicalize_edges(
            pairs, F.col(src_col), F.col(dst_col), F.lit(True)
        ).coalesce(n_files)
    )
    while not edges.filter("moved").isEmpty():
        parents = stage(
            edges.groupBy("node").agg(F.min("target").alias("parent")).coalesce(n_files)
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("target", "beyond"), "target", "left"
        )
        is_min_edge = F.col("target") == F.col("parent")
        src = F.when(is_min_edge, F.col("node")).otherwise(F.col("parent"))
        dst = F.coalesce("beyond", "target")
        edges = stage(
            _canonicalize_edges(
                joined, src, dst, ~is_min_edge | F.col("beyond").isNotNull()
            ).coalesce(n_files)
        )
    return edges.select("node", F.col("target").alias("component_id"))
