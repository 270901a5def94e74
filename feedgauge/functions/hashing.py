"""Stable hash bucketing and deterministic pseudo-random values."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, when, xxhash64

# Spark seeds xxhash64 with 42 and uses each argument's hash as the next seed. This value hashes to 0 under
# seed 42, so the following argument is hashed with plain XXH64 and seed 0.
_SEED_RESET_VALUE = -365884300664092260


def user_bucket(user_id: str, n_buckets: int) -> Column:
    """Return the unsigned XXH64 (seed 0) of the id's eight little-endian bytes, modulo `n_buckets`."""
    signed_hash = xxhash64(lit(_SEED_RESET_VALUE), col(user_id).cast("bigint"))
    unsigned_offset = when(signed_hash < 0, 2**64 % n_buckets).otherwise(0)
    return pmod(pmod(signed_hash, n_buckets) + unsigned_offset, n_buckets).cast("int")


def deterministic_random_bigint(seed: int, *keys: Column | str) -> Column:
    """Derive a non-negative pseudo-random bigint from the seed and keys, independent of row order and retries."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), *keys), 1)
