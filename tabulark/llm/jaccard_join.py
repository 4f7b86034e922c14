"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingle sets.

Identical sets are deduplicated first. The distinct sets are partitioned into `neighbourhoods`, the initial regions for
the pivot-based join in `metric_join` and `voronoi`. That join finds every link between distinct sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.errors import InvalidRequestError
from tabulark.functions.columns import column
from tabulark.llm.arrays import to_binary_array
from tabulark.llm.components import connected_components
from tabulark.llm.id_filter import split_by_bloom_filter
from tabulark.llm.metric_join import MEMBERS_SCHEMA, TASK_LOAD, join_regions
from tabulark.llm.neighbourhoods import (
    FREQUENT_SHINGLES_SCHEMA,
    find_neighbourhoods,
    find_frequent_shingles,
)
from tabulark.llm.tasks import make_record_batch, map_slices, pad_to_schema
from tabulark.llm.voronoi import JoinCriteria
from tabulark.llm.words import shingle_sets
from tabulark.sources.storage import stage

_SET_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "version", "n_shingles"), pa.int64())
    | {"digest": pa.binary()}
)
_SHINGLE_STATS_SCHEMA = pa.unify_schemas(
    [_SET_SUMMARY_SCHEMA, FREQUENT_SHINGLES_SCHEMA]
)


def _compute_shingle_stats(
    texts: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Compute the size and digest of each row's shingle set, and the frequent shingles, in a single pass."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingles)
                for shingles in np.split(sets.values, sets.offsets[1:-1])
            ]
            summary_batch = make_record_batch(
                _SET_SUMMARY_SCHEMA,
                batch["doc_id"],
                batch["version"],
                np.diff(sets.offsets),
                digests,
            )
            yield pad_to_schema(summary_batch, _SHINGLE_STATS_SCHEMA)
            yield pad_to_schema(
                find_frequent_shingles(batch["doc_id"].fill_null(0).to_numpy(), sets),
                _SHINGLE_STATS_SCHEMA,
            )

    stats = stage(map_slices(texts, summarize_batches, _SHINGLE_STATS_SCHEMA))
    return (
        stats.filter("digest IS NOT NULL").select(_SET_SUMMARY_SCHEMA.names),
        stats.select(FREQUENT_SHINGLES_SCHEMA.names).dropna(),
    )


def _drop_duplicate_sets(
    texts: DataFrame, documents: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Keep one representative document per shingle set.

    A duplicate would make every shingle of its representative count as shared.
    """
    duplicated_sets = distinct_sets.filter("copies > 1").selectExpr(
        "digest", "doc_id AS original"
    )
    duplicate_ids = stage(
        documents.join(duplicated_sets, "digest")
        .filter("doc_id != original")
        .select("doc_id")
    )
    candidates, non_candidates = split_by_bloom_filter(texts, duplicate_ids)
    return non_candidates.unionByName(
        candidates.join(duplicate_ids, "doc_id", "left_anti")
    )


def _attach_shingle_sets(
    texts: DataFrame, neighbours: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], shingle_words)
            passthrough_columns = (
                batch[name] for name in ("region", "doc_id", "copies")
            )
            yield make_record_batch(
                MEMBERS_SCHEMA,
                *passthrough_columns,
                np.diff(sets.offsets),
                batch["typicality"],
                to_binary_array(*sets)
            )

    candidates, _ = split_by_bloom_filter(texts, neighbours)
    return map_slices(
        candidates.join(neighbours, ["doc_id", "version"]).dropDuplicates(["doc_id"]),
        shingle_batches,
        MEMBERS_SCHEMA,
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    count_links: bool = False,
    task_load: int = TASK_LOAD,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent`.

    Returns one row per `doc_id` with `n_shingles` (the size of its shingle set), `component_id` (the smallest id in its
    connected component) and `n_rows` (the number of input rows with that id). With `count_links`, `n_links` holds the
    number of directly linked documents. Counting requires an all-pairs comparison within each group of near-duplicates,
    which is not needed to compute the components alone.

    The full `text` is tokenized on ASCII whitespace, with A to Z lowercased. Shingles are compared by 64-bit hashes.
    A text with fewer than `shingle_words` words forms a single shingle. A text that is null or has no words is never
    linked. Rows that share an id are treated as one document, using the text with the largest hash. A row with a null
    id is never linked and has a null `component_id`. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise InvalidRequestError(
            "bad_similarity",
            "shingles need at least one word, and the percent must be from 1 to 100",
        )
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version")
    )
    row_summaries, frequent_shingles = _compute_shingle_stats(texts, shingle_words)
    documents = stage(
        row_summaries.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.max(F.struct("version", "n_shingles", "digest")).alias("chosen"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "chosen.*", "n_rows")
    )
    distinct_sets = stage(
        documents.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("version", "doc_id").alias("version"),
            F.count("*").alias("copies"),
            F.min_by("n_rows", "doc_id").alias("n_rows"),
        )
    )
    representative_texts = _drop_duplicate_sets(
        texts.filter("doc_id IS NOT NULL"), documents, distinct_sets
    )
    neighbours = stage(
        find_neighbourhoods(
            representative_texts,
            distinct_sets,
            frequent_shingles,
            shingle_words,
            percent,
        )
    )
    links = join_regions(
        _attach_shingle_sets(texts, neighbours, shingle_words),
        JoinCriteria(percent, count_links),
        task_load,
    )

    components = connected_components(links, "doc_id", "linked_to").withColumnRenamed(
        "node", "doc_id"
    )
    initial_components = distinct_sets.selectExpr(
        "doc_id", "digest", "doc_id AS component_id", "copies - 1 AS n_links"
    )
    components_by_digest = stage(
        initial_components.unionByName(components, allowMissingColumns=True)
        .unionByName(links.drop("linked_to"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.max("digest"), F.min("component_id"), F.sum("n_links"))
        .drop("doc_id")
        .toDF("digest", "component_id", "n_links")
    )
    labelled_docs = documents.join(components_by_digest, "digest", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    all_docs = labelled_docs.unionByName(
        row_summaries.filter("doc_id IS NULL"), allowMissingColumns=True
    )
    columns = [
        "doc_id",
        "n_shingles",
        "component_id",
        "n_rows",
        *(["n_links"] if count_links else []),
    ]
    return all_docs.fillna({"n_rows": 1, "n_links": 0}).select(columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one row per component of `find_near_duplicates`, choosing the smallest `doc_id`. Columns are unchanged.

    All unlinked documents are kept, including those with no words or a null id.
    """
    components = find_near_duplicates(docs, shingle_words, percent)
    affected_ids = stage(
        components.filter("doc_id != component_id OR n_rows > 1").select(
            "doc_id", "component_id"
        )
    )
    candidates, non_candidates = split_by_bloom_filter(docs, affected_ids)
    unaffected_docs = non_candidates.unionByName(
        candidates.join(affected_ids.select("doc_id"), "doc_id", "left_anti")
    )
    repeated_representative_ids = affected_ids.filter("doc_id = component_id").select(
        "doc_id"
    )
    if repeated_representative_ids.isEmpty():
        return unaffected_docs
    duplicates_by_id = docs.join(
        repeated_representative_ids, "doc_id", "left_semi"
    ).groupBy("doc_id")
    max_hash_row = F.max_by(F.struct(*map(column, docs.columns)), F.xxhash64("text"))
    return unaffected_docs.union(
        duplicates_by_id.agg(max_hash_row.alias("row")).select("row.*")
    )
