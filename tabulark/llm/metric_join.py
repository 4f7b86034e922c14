"""Distributed Jaccard similarity join that recursively partitions regions around pivots until each fits in a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabulark.frames import union_all
from tabulark.llm.arrays import flatten_items, mix64
from tabulark.llm.tasks import (
    make_record_batch,
    map_slices,
    apply_to_group,
    get_shuffle_partitions,
    pad_to_schema,
)
from tabulark.llm.voronoi import N_PIVOTS, SHRINKAGE, JoinCriteria, Region, MetricSpace
from tabulark.llm.words import Hashes
from tabulark.sources.storage import qualify_path, stage, new_work_dir
from tabulark.sources.task_files import read_parquet

# Per-task load limit, in shingles, for each side of the join: queries (`seeks`) and candidates (`offered`).
# Each set adds a fixed overhead, which also bounds the number of sets per task.
TASK_LOAD = 2**20
LOAD_PER_SET = 2**10

MEMBERS_SCHEMA = pa.schema(
    dict.fromkeys(("region", "doc_id", "copies", "n_shingles"), pa.int64())
    | {"typicality": pa.float64(), "shingles": pa.binary()}
)

_ASSIGNED_SCHEMA = pa.schema(
    [
        *MEMBERS_SCHEMA,
        ("seeks", pa.bool_()),
        ("offered", pa.bool_()),
        ("offer_load_before", pa.int64()),
    ]
)
_SPLIT_SCHEMA = _ASSIGNED_SCHEMA.append(pa.field("linked_to", pa.int64()))
_LINKS_SCHEMA = pa.schema(dict.fromkeys(("doc_id", "linked_to", "n_links"), pa.int64()))


def _build_space(shingles: pa.ChunkedArray, goal: JoinCriteria) -> MetricSpace:
    return MetricSpace(
        Hashes(*flatten_items(shingles.combine_chunks(), np.dtype(np.uint64))), goal
    )


def _build_region(rows: pa.Table) -> Region:
    return Region(
        np.flatnonzero(rows["seeks"].to_numpy()),
        np.flatnonzero(rows["offered"].to_numpy()),
    )


def _join_task(rows: pa.Table, goal: JoinCriteria) -> pa.Table:
    """Join the sets in one task, returning each linked set's smallest locally reachable ID and its link count."""
    # A set may appear twice: once as a query and once as a candidate.
    ids, first_indices, inverse = np.unique(
        rows["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    sets = rows.take(first_indices)
    region = Region(*(inverse[side] for side in _build_region(rows)))
    space = _build_space(sets["shingles"], goal)
    n_links = space.join(
        region, sets["typicality"].to_numpy(), sets["copies"].to_numpy()
    )
    linked_to = ids[space.classes]
    return pa.table(
        make_record_batch(_LINKS_SCHEMA, ids, linked_to, n_links).filter(
            (n_links > 0) | (linked_to != ids)
        )
    )


def _split_task(rows: pa.Table, pivots: pa.Table, goal: JoinCriteria) -> pa.Table:
    """Assign one bucket of a region's sets to subregions. Links to pivots are appended as rows with a null region."""
    if not len(rows):
        return _SPLIT_SCHEMA.empty_table()
    combined = pa.concat_tables(
        table.select(["doc_id", "shingles"]) for table in (rows, pivots.sort_by("slot"))
    )
    space = _build_space(combined["shingles"], goal)
    ids = combined["doc_id"].to_numpy()
    members = rows.select(MEMBERS_SCHEMA.names[1:])
    parent_hashes = mix64(rows["region"].to_numpy())
    subregion_tables = []
    for i, subregion in enumerate(
        space.split(_build_region(rows), np.arange(len(rows), len(combined)))
    ):
        row_indices = np.union1d(*subregion)
        side_flags = np.isin(row_indices, subregion.seekers), np.isin(
            row_indices, subregion.offers
        )
        region_ids = mix64(parent_hashes[row_indices] + np.uint64(i)).view(np.int64)
        columns = [
            region_ids,
            *members.take(row_indices).columns,
            *side_flags,
            rows["offer_load"].take(row_indices),
        ]
        subregion_tables.append(pa.table(columns, _ASSIGNED_SCHEMA.names))
    links = pa.table({"doc_id": ids, "linked_to": ids[space.classes]}).filter(
        ids != ids[space.classes]
    )
    return pa.concat_tables(
        pad_to_schema(table, _SPLIT_SCHEMA) for table in (*subregion_tables, links)
    )


def _assign_load_buckets(load: Column, task_load: int) -> tuple[Column, Column]:
    """Split a region's `load` into task-sized hash buckets, returning the row's bucket and an array of all buckets."""
    n_buckets = F.ceil(load / task_load)
    return F.pmod(F.xxhash64("doc_id", "region"), n_buckets), F.sequence(
        F.lit(0), n_buckets - 1
    )


def _split_regions(rows: DataFrame, goal: JoinCriteria, task_load: int) -> DataFrame:
    """Partition oversized regions around pivots, which are replicated to each of the region's tasks.

    The pivots are the query set with the highest typicality and a few randomly sampled query sets.
    """
    sample_key = F.xxhash64("region", "doc_id")
    slot_scores = F.array(
        F.struct(
            F.lit(-1).cast("long").alias("slot"), F.col("typicality").alias("merit")
        ),
        F.struct(
            F.pmod(sample_key, F.lit(N_PIVOTS - 1)).alias("slot"),
            sample_key.cast("double").alias("merit"),
        ),
    )
    row_bucket, all_buckets = _assign_load_buckets(
        F.col("seek_load") + F.col("offer_load"), task_load
    )
    pivots_df = (
        rows.where("seeks")
        .select("*", F.inline(slot_scores))
        .groupBy("region", "seek_load", "offer_load", "slot")
        .agg(F.max(F.struct("merit", "doc_id", "shingles")).alias("pivot"))
        .select(
            F.col("region").alias("pivot_region"),
            F.explode(all_buckets).alias("pivot_share"),
            "slot",
            "pivot.*",
        )
    )
    return (
        rows.withColumn("share", row_bucket)
        .groupBy("region", "share")
        .cogroup(pivots_df.groupBy("pivot_region", "pivot_share"))
        .applyInArrow(
            lambda bucket_rows, pivots: _split_task(bucket_rows, pivots, goal),
            from_arrow_schema(_SPLIT_SCHEMA),
        )
    )


def _join_grid(rows: DataFrame, goal: JoinCriteria, task_load: int) -> DataFrame:
    """Run a block nested-loop join of query and candidate buckets for regions that pivots cannot split.

    Each bucket is written once and read by the tasks that need it. A shuffle would write one copy per task, making
    disk usage quadratic in the region size.
    """
    spark = rows.sparkSession

    def build_join_side(side_col: str, load_col: str) -> DataFrame:
        row_bucket, _ = _assign_load_buckets(F.col(load_col), task_load)
        side_flags = {name: F.lit(name == side_col) for name in ("seeks", "offered")}
        return rows.where(side_col).withColumns(
            side_flags
            | {"share": F.concat_ws("_", F.lit(side_col), "region", row_bucket)}
        )

    sides_df = (
        build_join_side("seeks", "seek_load")
        .unionByName(build_join_side("offered", "offer_load"))
        .select(*_ASSIGNED_SCHEMA.names, "share")
    )
    staging_dir = qualify_path(spark, new_work_dir(spark, "shares"))
    sides_df.repartition("share").write.partitionBy("share").parquet(staging_dir)
    buckets_df = stage(sides_df.select("region", "seeks", "share").distinct())
    query_buckets_df = buckets_df.where("seeks").selectExpr(
        "region", "share AS seekers"
    )
    candidate_buckets_df = buckets_df.where("NOT seeks").selectExpr(
        "region", "share AS offers"
    )
    bucket_pairs_df = (
        query_buckets_df.join(candidate_buckets_df, "region")
        .drop("region")
        .repartition(get_shuffle_partitions(rows))
    )

    def join_bucket_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                sets = pa.concat_tables(
                    read_parquet(f"{staging_dir}/share={bucket}")
                    for bucket in pair.values()
                )
                yield from _join_task(sets, goal).to_batches()

    return map_slices(bucket_pairs_df, join_bucket_pairs, _LINKS_SCHEMA)


def join_regions(
    members: DataFrame, goal: JoinCriteria, task_load: int = TASK_LOAD
) -> DataFrame:
    """Run a similarity self-join within each `region`, returning `doc_id`, `linked_to` and `n_links`.

    The returned edges have the same connected components as the full similarity graph. If `goal` requests counts, a
    set's `n_links` values sum to the total `copies` of the other sets it matches.
    """
    initial_columns = {
        "seeks": F.lit(True),
        "offered": F.lit(True),
        "offer_load_before": F.lit(2**62),
    }
    pending_df = stage(members).withColumns(initial_columns)
    small_region_dfs = []
    link_dfs = []
    load = F.col("n_shingles") + LOAD_PER_SET
    while True:
        loads_df = pending_df.groupBy("region").agg(
            F.sum(F.when(F.col("seeks"), load)).alias("seek_load"),
            F.sum(F.when(F.col("offered"), load)).alias("offer_load"),
            (F.max("offer_load_before") * SHRINKAGE).alias("worth_splitting"),
        )
        oversized_df = stage(
            loads_df.where(F.greatest("seek_load", "offer_load") > task_load)
        )
        small_region_dfs.append(pending_df.join(oversized_df, "region", "left_anti"))
        joinable_df = oversized_df.dropna()
        should_split = F.col("offer_load") <= F.col("worth_splitting")
        n_splittable, n_unsplittable = joinable_df.agg(
            F.count_if(should_split), F.count_if(~should_split)
        ).first()
        if n_unsplittable:
            link_dfs.append(
                _join_grid(
                    pending_df.join(joinable_df.where(~should_split), "region"),
                    goal,
                    task_load,
                )
            )
        if not n_splittable:
            break
        split_df = stage(
            _split_regions(
                pending_df.join(joinable_df.where(should_split), "region"),
                goal,
                task_load,
            )
        )
        link_dfs.append(
            split_df.where("region IS NULL").selectExpr(
                "doc_id", "linked_to", "0L AS n_links"
            )
        )
        pending_df = split_df.where("region IS NOT NULL").drop("linked_to")
    regions = union_all(small_region_dfs).groupBy("region")
    link_dfs.append(
        regions.applyInArrow(
            lambda sets: apply_to_group(_join_task, sets, goal),
            from_arrow_schema(_LINKS_SCHEMA),
        )
    )
    return stage(union_all(link_dfs))
