"""Reproducible samples, splits and folds. Results are independent of partitioning and row order unless noted."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.frames import get_parallelism
from tabulark.functions.columns import (
    FLOATING_TYPES,
    columns_of_type,
    quoted,
    require_columns,
)
from tabulark.functions.draws import (
    DEFAULT_SEED,
    RANDOM_KEY_BITS,
    RowRandomizer,
    fingerprint,
)
from tabulark.sources.storage import checkpoint, stage

ROW_ID_COL = "__row_id"
DEFAULT_CAP = 200_000
DEFAULT_TEST_SIZE = 0.2

_COPIES_PER_RUN = 1024
_BITS_PER_PASS = 12
_MAX_SHUFFLE_FRACTION = 0.05
_MAX_BROADCAST_RECORDS = 4_000_000
# A record expected 64 times in a sample appears less than a sixth as often with probability below 1e-16.
_MIN_EXPECTED_SAMPLE_HITS = 64
_SAMPLE_HIT_MARGIN = 6


def with_row_id(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Add `ROW_ID_COL`, a 64-bit ID that gives every row, including each duplicate, its own random values.

    With a unique `key` this is a projection. Otherwise identical rows are counted in one pre-aggregated shuffle and
    then exploded back out with a duplicate index. Heavily duplicated rows are exploded in chunks distributed across
    all cores to avoid skew.
    """
    if key:
        require_columns(df, key)
        return df.withColumn(ROW_ID_COL, fingerprint(df, key))
    return _with_duplicate_index(df).drop("__copy")


def _with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add `ROW_ID_COL` and `__copy`, a zero-based index within each group of identical rows."""
    quoted_cols = [quoted(name) for name in df.columns]
    parallelism = get_parallelism(df)
    chunk_size = _COPIES_PER_RUN
    # Grouping normalises -0.0 to 0.0, so flag negative zeros and restore them afterwards.
    sign_cols = {
        name: f"__sign_{position}"
        for position, name in enumerate(columns_of_type(df, FLOATING_TYPES))
    }
    negative_zero_flags = (
        F.expr(
            f"IF({quoted(name)} = 0 AND pow({quoted(name)}, -1) < 0, {position}, NULL) AS {sign}"
        )
        for position, (name, sign) in enumerate(sign_cols.items())
    )
    counts_df = df.groupBy(*quoted_cols, *negative_zero_flags).agg(
        F.count("*").alias("__copies")
    )
    infrequent_df = counts_df.filter(f"__copies <= {chunk_size}").selectExpr(
        "*", "0L AS __start"
    )
    frequent_df = (
        counts_df.filter(f"__copies > {chunk_size}")
        .selectExpr(
            "*",
            f"explode(sequence(0L, least(__copies, {parallelism * chunk_size}) - 1, {chunk_size})) AS __lane",
        )
        .repartition(parallelism, fingerprint(df, df.columns), "__lane")
        .selectExpr(
            "* EXCEPT (__lane)",
            f"explode(sequence(__lane, __copies - 1, {parallelism * chunk_size})) AS __start",
        )
    )
    exploded_df = infrequent_df.union(frequent_df).selectExpr(
        "*",
        f"explode(sequence(__start, least(__start + {chunk_size}, __copies) - 1)) AS __copy",
    )
    restored_cols = {
        name: F.expr(f"IF({sign} IS NULL, {quoted(name)}, -{quoted(name)})")
        for name, sign in sign_cols.items()
    }
    row_id = F.xxhash64(fingerprint(df, df.columns), "__copy", *sign_cols.values())
    return exploded_df.withColumns(restored_cols | {ROW_ID_COL: row_id}).select(
        *quoted_cols, ROW_ID_COL, "__copy"
    )


def with_materialized_row_id(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Apply `with_row_id`, materializing the result if it needs a shuffle so that repeated reads shuffle only once."""
    return with_row_id(df, key) if key else stage(with_row_id(df))


def row_draws(seed: int) -> RowRandomizer:
    """Return a `RowRandomizer` keyed on `ROW_ID_COL`."""
    return RowRandomizer(F.col(ROW_ID_COL), seed)


@dataclass(frozen=True)
class SampleFraction:
    """An exact fraction of rows to sample. Samples with the same `purpose` are nested; others are independent."""

    purpose: str
    fraction: float | Fraction
    rounding: Callable[[Fraction], int] = math.floor

    def __post_init__(self):
        if not 0 <= self.fraction <= 1:
            raise ValueError(f"a share lies between 0 and 1, unlike {self.fraction}")

    def size(self, n_rows: int) -> int:
        """Return the sample size for `n_rows` rows. Uses rational arithmetic, so 0.1 of 30 is exactly 3."""
        return self.rounding(Fraction(str(self.fraction)) * n_rows)


def holdout_fraction(test_size: float) -> SampleFraction:
    """Return the `SampleFraction` for a test set: `test_size` of all rows, rounded up."""
    return SampleFraction("split", test_size, math.ceil)


@dataclass
class _CutoffSearch:
    """Radix search for a cutoff with exactly `wanted` random keys in [`start`, `start + 2 ** bits`) at or below it."""

    ticket: Column
    wanted: int | None = None
    start: int = 0
    bits: int = RANDOM_KEY_BITS
    last_ticket: int | None = None

    @property
    def slot_bits(self) -> int:
        return max(self.bits - _BITS_PER_PASS, 0)

    def slot(self) -> Column:
        """Return the bucket of a row's random key, or null if the key is outside the search range."""
        in_range = self.ticket.between(self.start, self.start + 2**self.bits - 1)
        return F.when(in_range, F.shiftright(self.ticket, self.slot_bits))

    def narrow(self, bucket_counts: dict[int, int]) -> None:
        """Set the cutoff if the target count ends on a bucket boundary; otherwise narrow the search to its bucket."""
        if self.wanted == 0:
            self.last_ticket = -1
            return
        self.bits = self.slot_bits
        for bucket, count in sorted(bucket_counts.items()):
            self.start = bucket << self.bits
            if count == self.wanted:
                self.last_ticket = self.start + 2**self.bits - 1
            if count >= self.wanted:
                break
            self.wanted -= count
        if self.last_ticket is None and self.bits == 0:
            raise ValueError(
                "rows with the same identity lie across the cut; the key must be unique"
            )


def exact_sample_predicates(
    rows: DataFrame, fractions: Sequence[SampleFraction], seed: int = DEFAULT_SEED
) -> list[Column]:
    """Return one predicate per fraction that selects a uniform sample of exactly that size from `rows`.

    Each sample consists of the rows with the lowest random keys. The cutoff is found without sorting: each pass reads
    only `ROW_ID_COL`, counts the keys in 4,096 buckets of a range and narrows the range to one bucket. All fractions
    share the same passes; two are enough for millions of rows and four for trillions.
    """
    searches = [
        _CutoffSearch(row_draws(seed).ticket(fraction.purpose))
        for fraction in fractions
    ]
    while pending := [
        i for i, search in enumerate(searches) if search.last_ticket is None
    ]:
        buckets_df = rows.select(
            F.posexplode(F.array(*(searches[i].slot() for i in pending))).alias(
                "search", "slot"
            )
        )
        bucket_counts = defaultdict(dict)
        for position, bucket, count in (
            buckets_df.filter("slot IS NOT NULL")
            .groupBy("search", "slot")
            .count()
            .collect()
        ):
            bucket_counts[pending[position]][bucket] = count
        for i in pending:
            if searches[i].wanted is None:
                searches[i].wanted = fractions[i].size(sum(bucket_counts[i].values()))
            searches[i].narrow(bucket_counts[i])
    return [search.ticket <= search.last_ticket for search in searches]


def split_name(is_test: Column) -> Column:
    """Return ``test`` where `is_test` is true and ``train`` otherwise."""
    return F.when(is_test, "test").otherwise("train")


def train_test_split(
    df: DataFrame,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = (),
) -> DataFrame:
    """Add `split`, which is ``test`` for exactly `test_size` of the rows, rounded up, and ``train`` for the rest."""
    with_id_df = with_materialized_row_id(df, key)
    (is_test,) = exact_sample_predicates(
        with_id_df, [holdout_fraction(test_size)], seed
    )
    return with_id_df.withColumn("split", split_name(is_test)).drop(ROW_ID_COL)


def holdout_splits(
    df: DataFrame,
    test_sizes: Sequence[float],
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = (),
) -> DataFrame:
    """Return every row once per test size, with `test_pct` and the `split` that `train_test_split` assigns it."""
    with_id_df = with_materialized_row_id(df, key)
    predicates = exact_sample_predicates(
        with_id_df, [holdout_fraction(size) for size in test_sizes], seed
    )
    splits = [
        F.struct(
            F.lit(round(100 * size)).alias("test_pct"),
            split_name(is_test).alias("split"),
        )
        for size, is_test in zip(test_sizes, predicates, strict=True)
    ]
    return with_id_df.select("*", F.inline(F.array(*splits))).drop(ROW_ID_COL)


def assign_folds(rows: DataFrame, folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign `rows` to folds 1 to `folds`, whose sizes differ by at most one. Requires `ROW_ID_COL`."""
    fractions = [
        SampleFraction("fold", Fraction(fold, folds)) for fold in range(1, folds)
    ]
    return sum(
        (
            (~in_sample).cast("int")
            for in_sample in exact_sample_predicates(rows, fractions, seed)
        ),
        F.lit(1),
    )


def sample_cap_predicate(
    cap: int | Column, n_rows: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects each row with probability `cap / n_rows`. Requires `ROW_ID_COL`."""
    return row_draws(seed).uniform("sample") < cap / max(n_rows, 1)


def bernoulli_sample(
    df: DataFrame, chance: float, seed: int = DEFAULT_SEED, key: Sequence[str] = ()
) -> DataFrame:
    """Sample each row, including each duplicate, independently with probability `chance`, and add `ROW_ID_COL`.

    A row's hash determines the index of its first sampled duplicate. Most rows have too few duplicates to reach that
    index and are filtered out during the scan; only the rest are shuffled to assign duplicate indices.
    """
    if key or not 0 < chance < 1:
        return with_row_id(df, key).filter(row_draws(seed).uniform("thinning") < chance)
    row_hash = fingerprint(df, df.columns)
    dup_threshold = math.ceil(
        min(
            _MAX_SHUFFLE_FRACTION / chance,
            math.sqrt(_MIN_EXPECTED_SAMPLE_HITS / chance),
        )
    )

    def first_sampled_index(hash_col: Column) -> Column:
        return F.floor(
            RowRandomizer(hash_col, seed).exponential(
                "first copy", -1 / math.log1p(-chance)
            )
        )

    hashes_df = df.select(row_hash.alias("__record")).filter(
        first_sampled_index(F.col("__record")) >= dup_threshold
    )
    frequent_df = checkpoint(
        _estimate_max_duplicates(hashes_df, dup_threshold, seed).filter(
            first_sampled_index(F.col("__record")) < F.col("__most")
        )
    )
    if frequent_df.count() <= _MAX_BROADCAST_RECORDS:
        joined_df = df.join(
            F.broadcast(frequent_df), row_hash == F.col("__record"), "left"
        )
        df = joined_df.filter(
            first_sampled_index(row_hash) < F.coalesce("__most", F.lit(dup_threshold))
        ).drop(*frequent_df.columns)
    later_dup_sampled = (F.col("__copy") > first_sampled_index(row_hash)) & (
        row_draws(seed).uniform("thinning") < chance
    )
    return (
        _with_duplicate_index(df)
        .filter((F.col("__copy") == first_sampled_index(row_hash)) | later_dup_sampled)
        .drop("__copy")
    )


def _estimate_max_duplicates(
    records: DataFrame, dup_threshold: int, seed: int
) -> DataFrame:
    """Estimate an upper bound `__most` on the count of each `__record` that occurs more than `dup_threshold` times.

    A higher threshold needs a smaller sample of the hashes to detect all such records with near certainty.
    """
    sample_rate = min(1.0, _MIN_EXPECTED_SAMPLE_HITS / dup_threshold)
    scale_factor = 1.0 if sample_rate == 1 else _SAMPLE_HIT_MARGIN / sample_rate
    return (
        records.sample(sample_rate, seed)
        .groupBy("__record")
        .agg((F.count("*") * scale_factor).alias("__most"))
    )


def capped_sample(
    df: DataFrame,
    cap: int = DEFAULT_CAP,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = (),
) -> DataFrame:
    """Return all rows if there are at most `cap`; otherwise return a Bernoulli sample of about `cap` rows."""
    n_rows = df.count()
    return (
        df
        if n_rows <= cap
        else bernoulli_sample(df, cap / n_rows, seed, key).drop(ROW_ID_COL)
    )


def capped_samples(
    df: DataFrame,
    caps: Sequence[int],
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = (),
) -> DataFrame:
    """Return nested samples of about `cap` rows for each value in `caps`. The largest matches `capped_sample`."""
    n_rows = max(df.count(), 1)
    per_cap_df = bernoulli_sample(df, max(caps) / n_rows, seed, key).select(
        "*", F.explode(F.lit(list(caps))).alias("cap")
    )
    return per_cap_df.filter(
        sample_cap_predicate(F.col("cap"), min(max(caps), n_rows), seed)
    ).drop(ROW_ID_COL)


def _oversampling_fraction(size: int, n_rows: int) -> float:
    """Return the sampling fraction that yields `size` rows plus about ten standard deviations, at any table size."""
    return (size + 10 * math.isqrt(size) + 100) / n_rows


def exact_sample(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED, n_rows: int | None = None
) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or return all rows if there are at most `size`.

    Oversamples slightly with `bernoulli_sample`, then takes the rows with the lowest random keys. Pass `n_rows` if
    the row count is already known.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= size:
        return df
    candidates_df = bernoulli_sample(df, _oversampling_fraction(size, n_rows), seed)
    return (
        candidates_df.orderBy(row_draws(seed).ticket("sample"))
        .limit(size)
        .drop(ROW_ID_COL)
    )


def positional_sample(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED, n_rows: int | None = None
) -> DataFrame:
    """Sample like `exact_sample`, but in one scan and without a shuffle.

    The result is reproducible only for the same partitioning and row order.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= size:
        return df
    candidates_df = df.withColumn("__draw", F.rand(seed)).filter(
        F.col("__draw") < _oversampling_fraction(size, n_rows)
    )
    return candidates_df.orderBy("__draw").limit(size).drop("__draw")
