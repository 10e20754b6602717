"""Hash-based keys and reproducible splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_unit(seed: str, *parts: Column, sep: str = ":") -> Column:
    """The first 32 bits of ``md5(seed:part1:part2...)`` as a non-negative BIGINT."""
    text = F.concat_ws(sep, F.lit(seed), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_split(seed: str, test_share: float, *parts: Column) -> Column:
    """True for test rows: ``hash_unit < test_share * 2^32``.

    The assignment depends only on the key and the seed, never on row order or
    partitioning, so it is stable across reruns and cluster shapes.
    """
    return hash_unit(seed, *parts) < F.lit(test_share * 4294967296.0)


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts' text joined without a separator; null if any part is null."""
    return F.md5(F.concat(*[p.cast("string") for p in parts]))
