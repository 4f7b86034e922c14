"""Language profiles that score text using hashed byte-trigram frequencies."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.errors import InvalidRequestError
from tabulark.functions.columns import column
from tabulark.llm.arrays import flatten_bytes, row_sums
from tabulark.llm.tasks import make_record_batch, map_slices

BUCKET_BITS = 16
MAX_LANGUAGES = 256
# Smoothing weight of the all-language background distribution, so that unseen trigrams favour no language.
BACKGROUND_SHARE = 0.02

_COUNTS_SCHEMA = pa.schema(
    {"language": pa.string(), "bucket": pa.int32(), "n": pa.int64()}
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language codes and a matrix of trigram-bucket log-probabilities, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def language_code(tag: Column) -> Column:
    """Extract the lowercase primary language subtag (`pt` from `pt-BR`), or an empty string if there is none."""
    return F.regexp_extract(F.lower(tag), r"^\s*([a-z]+)", 1)


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram ending at each byte, along with the text offsets.

    ASCII letters are lowercased and each text is left-padded with spaces.
    """
    data, offsets = flatten_bytes(texts)
    current_bytes = np.maximum(
        data | (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32), 32
    )
    trigrams = current_bytes.astype(np.uint32)
    text_starts = offsets[offsets < len(data)]
    for _ in range(2):
        current_bytes = np.roll(current_bytes, 1)
        current_bytes[text_starts] = 32
        trigrams <<= 8
        trigrams |= current_bytes
    return trigrams * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS), offsets


def log_likelihoods(texts: pa.Array, log_probabilities: np.ndarray) -> np.ndarray:
    """Return log-likelihoods with one row per text and one column per language.

    Scores are divided by three because each byte appears in three trigrams.
    """
    buckets, offsets = _trigram_buckets(texts)
    buckets = buckets.astype(np.intp)
    return (
        np.column_stack(
            [
                row_sums(profile.take(buckets), offsets, np.float64)
                for profile in log_probabilities
            ]
        )
        / 3
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(int)
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            buckets, _ = _trigram_buckets(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            counts_by_language[language] += np.bincount(
                buckets, minlength=2**BUCKET_BITS
            )
    for language, counts in counts_by_language.items():
        yield make_record_batch(
            _COUNTS_SCHEMA,
            [language] * np.count_nonzero(counts),
            np.flatnonzero(counts),
            counts[counts > 0],
        )


def train_language_profiles(
    docs: DataFrame, label_column: str = "lang", text_column: str = "text"
) -> LanguageProfiles:
    """Train trigram profiles on the full text of all labelled documents. Rows missing a label or text are ignored.

    Counts are pre-aggregated per task, so the shuffled and collected data is bounded by `MAX_LANGUAGES` times the
    number of buckets.
    """
    labelled_df = docs.select(
        language_code(column(label_column)).alias("language"),
        column(text_column).alias("text"),
    )
    if labelled_df.select("language").distinct().count() > MAX_LANGUAGES:
        raise InvalidRequestError(
            "too_many_classes",
            f"{label_column} names more than {MAX_LANGUAGES} languages",
        )
    counts_df = map_slices(
        labelled_df.filter("language != '' AND text != ''"),
        _count_trigrams,
        _COUNTS_SCHEMA,
    )
    totals = (
        counts_df.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["language"].unique().to_pylist())
    frequencies = np.zeros((len(languages), 2**BUCKET_BITS))
    row_indices = pc.index_in(
        totals["language"], pa.array(languages, pa.string())
    ).to_numpy()
    frequencies[row_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 2**-BUCKET_BITS) / (len(languages) + 1)
    smoothed = (1 - BACKGROUND_SHARE) * frequencies + BACKGROUND_SHARE * background
    return LanguageProfiles(tuple(languages), np.log(smoothed).astype(np.float32))
