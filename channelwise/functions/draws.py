"""Deterministic pseudo-random values hashed from a row key, a seed and a salt.

Unlike ``rand``, they are stable across repartitioning and task retries, and each salt gives an independent stream.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def random_int64(key: str, seed: int, salt: str) -> Column:
    """Return a pseudo-random 64-bit integer."""
    # Hashing the salt last mixes the key's bits once more, so adjacent keys get independent values.
    return xxhash64(lit(f"{salt}:{seed}"), expr(key), lit(salt))


def random_uniform(key: str, seed: int, salt: str) -> Column:
    """Return a pseudo-random double uniformly distributed in [0, 1)."""
    return shiftrightunsigned(random_int64(key, seed, salt), 64 - _DOUBLE_BITS) / float(
        2**_DOUBLE_BITS
    )
