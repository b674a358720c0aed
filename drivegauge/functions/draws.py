"""Deterministic, hash-based random values.

Each value is a hash of a seed, a namespace and a row key. Unlike ``rand()``, it is stable across
partitioning, file order and task retries. Values from different namespaces are independent.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def salt(seed: int, namespace: str) -> int:
    """Derive a signed 64-bit salt from a seed and a namespace."""
    digest = hashlib.blake2b(f"{seed}/{namespace}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def ticket(key: Column, salt_value: Column | int) -> Column:
    """Hash an integer key to a uniform 64-bit value. The hash is bijective, so never collides."""
    return F.xxhash64(key.cast("long").bitwiseXOR(salt_value))


def uniform(key: Column, seed: int, namespace: str) -> Column:
    """Map an integer key to a uniform random value in [0, 1)."""
    return F.shiftrightunsigned(ticket(key, salt(seed, namespace)), 11) * 2.0**-53
