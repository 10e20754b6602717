"""Exact quantiles without holding a large group's values in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not scale when one group holds a large share
of the rows.  Here repeated values are counted first, each group's value range
is cut into parts of about equal size, and only the parts that hold a wanted
rank are ordered, each on its own.  The cuts come from a sketch, but any cuts
give the exact answer: they only decide how evenly the work is spread.
Interpolation follows the usual definition: position (n - 1) * p between the
neighbouring order statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 256


def _part_of(value: Column, cuts: Column, parts: int) -> Column:
    """How many of the ``parts - 1`` sorted cuts lie below ``value``, by halving (``parts`` is a power of two)."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(parts.bit_length() - 1))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.element_at(cuts, at + step) < value, at + step).otherwise(at))


def exact_quantiles_frame(
    long_df: DataFrame, groups: list[str], value: str, probs: list[float], names: list[str] | None = None, parts: int = PARTS
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group, as a DataFrame ``(*groups, *names)``.

    Null and NaN values are skipped, infinite ones count; a group without
    values, or with a null key, is absent.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    clean = long_df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value))).select(*groups, F.col(value).cast("double").alias("_v"))
    counts = clean.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    shares = [i / parts for i in range(1, parts)]
    sizes = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"), F.percentile_approx("_v", shares, 10 * parts).alias("_cuts"))
    placed = counts.join(sizes, groups).withColumn("_part", _part_of(F.col("_v"), F.col("_cuts"), parts)).drop("_cuts")

    # rows before each part: a window over at most `parts` rows a group
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*groups, "_part").agg(F.sum("_c").alias("_t"), F.first("_n").alias("_m"))
    totals = totals.withColumn("_before", F.coalesce(F.sum("_t").over(earlier), F.lit(0)))

    def neighbours(n: Column, p: float) -> tuple[Column, Column, Column]:
        position = (n - 1) * F.lit(float(p))
        return F.floor(position), F.ceil(position), position - F.floor(position)

    ranks = F.array(*[rank for p in probs for rank in neighbours(F.col("_m"), p)[:2]])
    wanted = F.exists(ranks, lambda rank: (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_t")))
    chosen = placed.join(totals.where(wanted).select(*groups, "_part", "_before"), [*groups, "_part"])
    upto = F.col("_before") + F.sum("_c").over(Window.partitionBy(*groups, "_part").orderBy("_v"))
    ordered = chosen.withColumn("_upto", upto)

    picks = []
    for i, p in enumerate(probs):
        low, high, share = neighbours(F.col("_n"), p)
        for name, rank in (("_a", low), ("_b", high)):
            holds = (rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_c"))
            picks.append(F.max(F.when(holds, F.col("_v"))).alias(f"{name}{i}"))
        picks.append(F.max(share).alias(f"_f{i}"))
    found = ordered.groupBy(*groups).agg(*picks)
    between = [
        F.when(F.col(f"_a{i}") == F.col(f"_b{i}"), F.col(f"_a{i}"))
        .otherwise(F.col(f"_a{i}") + (F.col(f"_b{i}") - F.col(f"_a{i}")) * F.col(f"_f{i}"))
        for i in range(len(probs))
    ]
    return found.select(*groups, *[q.alias(name) for q, name in zip(between, names)])


def exact_quantiles(long_df: DataFrame, groups: list[str], value: str, probs: list[float], parts: int = PARTS) -> dict:
    """The same for a small number of groups, collected: {group tuple: [q for p in probs]}."""
    frame = exact_quantiles_frame(long_df, groups, value, probs, None, parts)
    return {tuple(r[c] for c in groups): [r[f"q{i}"] for i in range(len(probs))] for r in frame.collect()}
