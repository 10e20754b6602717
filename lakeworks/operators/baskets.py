"""Market-basket mining: baskets, frequent itemsets and association rules.

Baskets are built by aggregation (never a dense order-by-product matrix).
Frequent itemsets come from Spark's distributed FP-growth with the support
threshold applied exactly on integer counts; rules are derived from the
itemsets by enumerating every antecedent/consequent split and joining the
split's parts back to their itemset counts.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.sources.sinks import written


def build_baskets(lines: DataFrame, basket: str, item: str, quantity: str) -> DataFrame:
    """One row per basket id: the sorted distinct items whose summed quantity is above 0.

    Baskets whose every item nets to 0 or less keep an empty array.
    """
    net = lines.groupBy(basket, item).agg(F.sum(quantity).alias("_q"))
    return net.groupBy(basket).agg(
        F.sort_array(F.collect_list(F.when(F.col("_q") > 0, F.col(item)))).alias("items")
    )


def frequent_itemsets(baskets: DataFrame, min_support_pct: int, items: str = "items") -> tuple[DataFrame, int]:
    """Itemsets in at least ``min_support_pct`` percent of all baskets (empty ones included).

    Returns ``(itemsets, n)`` with columns ``items`` (sorted), ``size``,
    ``count`` and ``support``.  The threshold is ``count * 100 >= pct * n`` in
    integers; FP-growth runs with a slightly lower fraction so rounding can
    only add candidates, which the exact test then removes.
    """
    n = baskets.count()
    if n == 0:
        empty = baskets.sparkSession.createDataFrame([], "items array<string>, size int, count bigint, support double")
        return empty, 0
    min_count = (min_support_pct * n + 99) // 100
    fraction = max(min_count - 0.5, 0.5) / n
    model = FPGrowth(itemsCol=items, minSupport=fraction, minConfidence=1.0).fit(baskets.select(items))
    # mining is repeated for every use of the model's own frame; rules use the itemsets three times
    found = written(model.freqItemsets, "frequent_itemsets").where(F.col("freq") * 100 >= F.lit(min_support_pct * n))
    return (
        found.select(
            F.sort_array("items").alias("items"),
            F.size("items").cast("int").alias("size"),
            F.col("freq").cast("bigint").alias("count"),
            (F.col("freq") / F.lit(float(n))).alias("support"),
        ),
        n,
    )


def association_rules(itemsets: DataFrame, n: int, min_lift: float = 1.0) -> DataFrame:
    """Every split of each frequent itemset into antecedent and consequent, with lift at least ``min_lift``.

    Lift is compared exactly on counts: ``count(S) * n >= min_lift * count(A) * count(B)``.
    """
    big = itemsets.where(F.col("size") >= 2)
    # every non-empty proper subset of an itemset of size k is a bit mask in 1 .. 2^k - 2
    masks = F.expr("sequence(1, shiftleft(1, size) - 2)")
    splits = big.select("items", F.col("count").alias("_cs"), F.explode(masks).alias("_mask"))
    splits = splits.select(
        F.expr("filter(items, (x, i) -> (shiftright(_mask, i) & 1) = 1)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> (shiftright(_mask, i) & 1) = 0)").alias("consequent"),
        "_cs",
    )
    counts_a = itemsets.select(F.col("items").alias("antecedent"), F.col("count").alias("_ca"))
    counts_b = itemsets.select(F.col("items").alias("consequent"), F.col("count").alias("_cb"))
    rules = splits.join(counts_a, "antecedent").join(counts_b, "consequent")
    keep = F.col("_cs") * F.lit(n) >= F.lit(min_lift) * F.col("_ca") * F.col("_cb")
    return rules.where(keep).select(
        "antecedent", "consequent",
        (F.col("_cs") / F.lit(float(n))).alias("support"),
        (F.col("_cs") / F.col("_ca")).cast("double").alias("confidence"),
        (F.col("_cs") * F.lit(float(n)) / (F.col("_ca") * F.col("_cb"))).alias("lift"),
    )


def recommendations(baskets: DataFrame, rules: DataFrame, basket: str) -> DataFrame:
    """(``basket``, product, confidence): products that rules expect in a basket that lacks them.

    A rule with one product as its consequent applies to a basket that holds its whole
    antecedent but not that product; the highest confidence counts.  A basket meets a rule
    only through the rule's first antecedent, so they are never all compared.
    """
    single = rules.where(F.size("consequent") == 1).select(
        "antecedent", F.col("consequent")[0].alias("product"), "confidence", F.col("antecedent")[0].alias("_item"))
    held = baskets.select(basket, "items", F.explode("items").alias("_item"))
    applies = (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("product"))
    return held.join(single, "_item").where(applies).groupBy(basket, "product").agg(F.max("confidence").alias("confidence"))
