"""Repeatable hash buckets for sampling and splitting.

A row's bucket depends only on a key and a salt, never on partitioning or on
the order rows arrive in, so reruns and streams make the same decisions.  The
bucket is the first eight hex digits of ``md5(salt || ':' || key)``, a value
in ``[0, 2^32)`` that any SQL engine with ``md5`` can reproduce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key, salt: str) -> Column:
    """Unsigned 32-bit bucket of ``key`` under ``salt``; NULL key gives NULL."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt + ":"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_fraction(key, salt: str, numerator: int, denominator: int) -> Column:
    """True for about ``numerator / denominator`` of keys: ``bucket mod d < n``."""
    return F.pmod(hash_bucket(key, salt), F.lit(denominator)) < F.lit(numerator)
