"""Deterministic pseudorandom values generated by hashing a seed and a row key.

Unlike `rand`, they do not depend on row order or partitioning, so a retried task produces the same
values. Each `purpose` gives an independent random stream.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_long(
    *key_columns: Column | str, purpose: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(seed), F.lit(purpose), *key_columns)


def random_index(
    size: Column | int,
    *key_columns: Column | str,
    purpose: str,
    seed: int = DEFAULT_SEED
) -> Column:
    """Return a pseudorandom integer in [0, size)."""
    return F.pmod(random_long(*key_columns, purpose=purpose, seed=seed), F.lit(size))


def random_fraction(
    *key_columns: Column | str, purpose: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a pseudorandom double in [0, 1)."""
    return F.shiftrightunsigned(
        random_long(*key_columns, purpose=purpose, seed=seed), 11
    ) / float(2**53)
