"""Settings and steps shared by the predefined corpus jobs and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.llm.packing import pack_sequences
from tabulark.llm.quality_classifier import QualityModel, train_quality_model
from tabulark.sources.tables import read_table

MIN_QUALITY_SCORE = 0.3
END_ID_IN_SEQUENCES = 1
END_ID_IN_FILES = 2


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on a corpus directory, excluding held-out labels and using `n_chars` as metadata."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(
        read_table(spark, data_dir, "documents"), train_labels, metadata=["n_chars"]
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token ids."""
    chunks_df = pack_sequences(docs, END_ID_IN_SEQUENCES)
    return chunks_df.select(
        "doc_id", "start", "length", ids_crc32(), "doc_tokens", "sequence_id", "offset"
    )


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 20% holdout split, whose labels are excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def ids_crc32() -> Column:
    """Return the CRC32 checksum of the packed `token_ids` column."""
    return F.crc32("token_ids").alias("ids_crc32")
