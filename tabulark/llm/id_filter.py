"""A Bloom filter on document ids, used to avoid shuffling most document text in selective joins."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.llm.tasks import temp_column_name

IDS_PER_WORD = 6
MAX_WORDS = 2**21

_ID_BITMASK_SQL = " | ".join(
    f"shiftleft(1L, int(xxhash64(bigint(doc_id), {seed}) & 63))" for seed in range(4)
)


def split_by_bloom_filter(
    docs_df: DataFrame, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs_df` into rows whose `doc_id` may be in `ids_df` and rows whose id is definitely absent.

    `ids_df` should already be materialised. The filter is a broadcast table of at most `MAX_WORDS` 64-bit words, and
    each id sets four bits in one word. The false positive rate is about 2% and rises beyond roughly ten million ids.
    There are no false negatives.
    """
    n_words = min(math.ceil((ids_df.count() + 1) / IDS_PER_WORD), MAX_WORDS)
    word_index = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(n_words))
    id_bitmask = F.expr(_ID_BITMASK_SQL)
    word_col = temp_column_name()
    bits_col = temp_column_name()
    bloom_filter_df = ids_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(id_bitmask).alias(bits_col)
    )
    joined_df = docs_df.join(
        F.broadcast(bloom_filter_df), word_index == F.col(word_col), "left"
    )
    may_match = F.col(bits_col).bitwiseAND(id_bitmask).eqNullSafe(id_bitmask)
    return joined_df.filter(may_match).drop(word_col, bits_col), joined_df.filter(
        ~may_match
    ).drop(word_col, bits_col)
