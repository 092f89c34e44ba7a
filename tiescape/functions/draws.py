"""Deterministic pseudo-random numbers hashed from row keys, so task retries are reproducible.

Each column expression has a NumPy equivalent that produces the same values inside a task.
"""

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

_XXHASH_SEED = 42
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def scramble(seed: int | str, *keys: Column | str) -> Column:
    """Return a 64-bit hash. The seed is passed as a string so all seeds share the generated code."""
    return xxhash64(lit(str(seed)), *keys)


def uniform(seed: int | str, *keys: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(scramble(seed, *keys), 11) / float(2**53)


def bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys uniformly to a bucket index in [0, ``n_buckets``)."""
    return pmod(xxhash64(*keys), n_buckets).cast("int")


def get_seed_states(spark: SparkSession, *seeds: int | str) -> list[int]:
    """Return each seed's hash state, which the NumPy functions take instead of the seed."""
    return list(spark.range(1, numPartitions=1).select(*map(scramble, seeds)).first())


def _rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
    return bits << shift | bits >> 64 - shift


def hash_array(state: int | np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Compute ``scramble`` on 32- or 64-bit integer arrays. Pass a result as ``state`` to chain keys."""
    prime1, prime2, prime3, prime4, prime5 = _XXHASH_PRIMES
    bits = np.array(state, np.int64, ndmin=1).view(np.uint64)
    for key in keys:
        bits = bits + (prime5 + key.itemsize)
        value = key.view(f"u{key.itemsize}").astype(np.uint64)
        if key.itemsize == 8:
            bits = (
                _rotate_left(bits ^ _rotate_left(value * prime2, 31) * prime1, 27)
                * prime1
                + prime4
            )
        else:
            bits = _rotate_left(bits ^ value * prime1, 23) * prime2 + prime3
        bits = (bits ^ bits >> 33) * prime2
        bits = (bits ^ bits >> 29) * prime3
        bits ^= bits >> 32
    return bits.view(np.int64)


def uniform_array(state: int | np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Compute ``uniform`` on NumPy arrays."""
    return (hash_array(state, *keys).view(np.uint64) >> 11) / float(2**53)


def bucket_array(n_buckets: int, *keys: np.ndarray) -> np.ndarray:
    """Compute ``bucket`` on NumPy arrays."""
    return hash_array(_XXHASH_SEED, *keys) % n_buckets
