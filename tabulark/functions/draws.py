"""Deterministic pseudorandom values derived from a row id, a seed and a salt.

Unlike `rand()`, they are stable across partitioning changes and task retries.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.columns import hashable_sql, quoted

DEFAULT_SEED = 42
RANDOM_KEY_BITS = 63
_MANTISSA_BITS = 53


def fingerprint(df: DataFrame, names: Iterable[str]) -> Column:
    """Hash the named columns to 64 bits. `xxhash64` skips nulls, so null flags distinguish (null, 1) from (1, null)."""
    hash_args = ", ".join(
        f"{hashable_sql(df, name)}, {quoted(name)} IS NULL" for name in names
    )
    return F.expr(f"xxhash64({hash_args})")


@dataclass(frozen=True)
class RowRandomizer:
    """Generates deterministic random values keyed by `row_id`. Different salts give independent values."""

    row_id: Column
    seed: int = DEFAULT_SEED

    def ticket(self, salt: str) -> Column:
        """Return a uniform random integer key of `RANDOM_KEY_BITS` bits. Sorting by it randomizes the row order."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self.seed}:{salt}"), self.row_id), 64 - RANDOM_KEY_BITS
        )

    def uniform(self, salt: str) -> Column:
        """Sample uniformly from [0, 1), preserving the order of the random keys for the same salt."""
        return (
            F.shiftright(self.ticket(salt), RANDOM_KEY_BITS - _MANTISSA_BITS)
            * 2.0**-_MANTISSA_BITS
        )

    def integer(self, salt: str, min_value: int, max_value: int) -> Column:
        """Sample an integer uniformly between `min_value` and `max_value`, inclusive."""
        return (self.ticket(salt) % (max_value - min_value + 1) + min_value).cast("int")

    def choice(self, salt: str, options: Sequence) -> Column:
        """Choose one of `options` uniformly at random."""
        return F.get(F.lit(list(options)), self.integer(salt, 0, len(options) - 1))

    def exponential(self, salt: str, mean: float) -> Column:
        """Sample from an exponential distribution with the given mean."""
        return F.log1p(-self.uniform(salt)) * -mean
