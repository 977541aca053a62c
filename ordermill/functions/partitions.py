"""The partition that a keyed producer sends a record to.

Producers hash the key bytes with 32-bit MurmurHash2 and take the result, without its
sign bit, modulo the number of partitions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Seed, multiplier and shift that producers use.
SEED, FACTOR, SHIFT = 0x9747B28C, 0x5BD1E995, 24
WORD = 0xFFFFFFFF


def key_hash(key: bytes) -> int:
    """MurmurHash2 of a key as an unsigned 32-bit number."""
    found = SEED ^ len(key)
    whole = len(key) & ~3
    for start in range(0, whole, 4):
        part = int.from_bytes(key[start : start + 4], "little") * FACTOR & WORD
        part = (part ^ part >> SHIFT) * FACTOR & WORD
        found = found * FACTOR & WORD ^ part
    if len(key) > whole:
        found = (found ^ int.from_bytes(key[whole:], "little")) * FACTOR & WORD
    found = (found ^ found >> 13) * FACTOR & WORD
    return found ^ found >> 15


@F.pandas_udf(T.LongType())
def _key_hash_udf(keys: pd.Series) -> pd.Series:
    # Few products make up most records, so each distinct key of a batch is hashed once.
    return keys.map({key: key_hash(key) for key in keys.dropna().unique()}).astype("Int64")


def key_partition(key: Column | str, partitions: int) -> Column:
    """Which of so many partitions a key's records go to; null for a null key."""
    return (_key_hash_udf(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
