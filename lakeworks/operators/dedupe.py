"""Keep one row per key, chosen by an explicit order.

Implemented as an aggregation (``min``/``max`` of a struct whose leading fields
encode the sort order) rather than a ``row_number`` window: aggregation
combines rows map-side before the shuffle, so a key holding a large share of
the rows does not pile up in one task, and the final pick is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_one_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    ascending: bool = True,
) -> DataFrame:
    """One row per ``keys``: the first by ``order`` then by every other column in table order.

    Nulls sort last in both directions.  Identical rows are interchangeable,
    so the result is the same on every run and under any partitioning.
    """
    tie_break = [c for c in df.columns if c not in keys and c not in order]
    sort_fields = []
    for i, name in enumerate(order + tie_break):
        col = F.col(name)
        # ascending: (is null, value) under min; descending: (is not null, value) under max
        flag = col.isNull() if ascending else col.isNotNull()
        sort_fields += [flag.alias(f"_f{i}"), col.alias(f"_v{i}")]
    packed = F.struct(*sort_fields, F.struct(*[F.col(c) for c in df.columns]).alias("_row"))
    pick = F.min(packed) if ascending else F.max(packed)
    return df.groupBy(*keys).agg(pick.alias("_best")).select("_best._row.*")
