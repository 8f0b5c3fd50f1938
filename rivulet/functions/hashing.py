"""Stable, seedable choices: the same identity always gets the same bucket.

The bucket of an identity is the first 8 hex digits of
``md5(salt + ":" + identity)`` read as a number.  It drives key labels for
window sums, branch choice and repeatable sampling, so results never depend
on a random generator, the partition count or the order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(text: Column) -> Column:
    """First 8 hex digits of the MD5 of ``text`` (UTF-8), as a non-negative long."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def salted_bucket(salt: str, identity: Column) -> Column:
    return md5_bucket(F.concat(F.lit(f"{salt}:"), identity.cast("string")))


def key_label(bucket: Column, n_keys: int, prefix: str = "key") -> Column:
    """``prefix`` + (bucket mod n + 1), e.g. ``key1`` .. ``key5``."""
    return F.concat(F.lit(prefix), (F.pmod(bucket, F.lit(n_keys)) + 1).cast("string"))


def crc32_partition(key: Column, n_partitions: int) -> Column:
    """Partition of a keyed record under a CRC-32 partitioner: crc32(key bytes) mod n."""
    return F.pmod(F.crc32(key), F.lit(n_partitions)).cast("int")
