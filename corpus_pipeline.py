"""Corpus pipeline: filter out low-quality documents, remove near-duplicates, and pack training sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.llm.jaccard_join import drop_near_duplicates
from tabulark.llm.quality_classifier import score_quality
from tabulark.llm.quality_rules import drop_rejected
from tabulark.llm.recipe import (
    MIN_QUALITY_SCORE,
    train_corpus_quality_model,
    packing_layout,
)
from tabulark.llm.tasks import temp_column_name
from tabulark.sources.storage import stage
from tabulark.sources.tables import read_table


def keep_well_scored(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the corpus quality model's score threshold. Null text is scored as empty."""
    score_col = temp_column_name()
    scored_df = score_quality(
        docs, train_corpus_quality_model(spark, sf_dir), output=score_col
    )
    return scored_df.filter(F.col(score_col) >= MIN_QUALITY_SCORE).drop(score_col)


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are rejected as too short."""
    return drop_rejected(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping a single row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 2048 tokens. Empty input produces no rows."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_well_scored),
    ("quality_rules", keep_rule_abiding),
    ("jaccard_join", keep_one_per_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing each result to shared storage before the next stage.

    The filtering stages pass all columns through unchanged, regardless of their names.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
