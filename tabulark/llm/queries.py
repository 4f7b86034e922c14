"""Predefined jobs for a corpus directory containing the `documents`, `labels`, `pages` and `embeddings` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.llm.bpe import bpe_encode
from tabulark.llm.embedding_dedup import find_embedding_duplicates
from tabulark.llm.html_extraction import extract_main_text
from tabulark.llm.jaccard_join import find_near_duplicates
from tabulark.llm.language_id import identify_languages
from tabulark.llm.language_profiles import train_language_profiles
from tabulark.llm.quality_classifier import score_quality
from tabulark.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_rules
from tabulark.llm.recipe import (
    END_ID_IN_FILES,
    MIN_QUALITY_SCORE,
    train_corpus_quality_model,
    ids_crc32,
    is_held_out,
    packing_layout,
)
from tabulark.llm.token_files import read_token_files, write_token_files
from tabulark.llm.warc import read_warc, build_record_index, write_warc
from tabulark.sources.storage import glob_escape, new_work_dir
from tabulark.sources.tables import read_table


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95 and keep the first in each cluster."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def warc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back and index the records."""
    work_dir = new_work_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), work_dir)
    return build_record_index(read_warc(spark, glob_escape(work_dir)))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through binary token files and return each document's offset and checksum."""
    work_dir = new_work_dir(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), work_dir, end_id=END_ID_IN_FILES
    )
    return read_token_files(spark, work_dir).select(
        "doc_id", "start", "n_tokens", ids_crc32()
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. `held_out` marks the 20% split reserved for model evaluation."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"),
        train_corpus_quality_model(spark, data_dir),
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of the token ids and the decoded text."""
    decoded_df = bpe_encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        decoded="decoded",
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return decoded_df.select("doc_id", "n_tokens", *digests)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, in order, into sequences of at most 2048 tokens, splitting at sentence boundaries."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page using profiles trained on the documents."""
    profiles = train_language_profiles(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), profiles)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = apply_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        report=metric_names,
    )
    metrics = {name: F.col(name) for name in metric_names}
    base_failed = TOO_SHORT.verdict(metrics) | REPETITIVE.verdict(metrics)
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )
