"""Store market-basket analysis over order lines.

Product names are stripped of surrounding white space; a basket holds the
products whose summed quantity in the order is positive (returns can cancel
purchases).  Frequent itemsets use a 9% support floor; rules keep lift >= 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.text import strip_ws
from lakeworks.operators import baskets as mining
from lakeworks.operators.features import one_hot, ordinal_encode
from lakeworks.operators.relational import number_sorted
from lakeworks.sources.sinks import publish, write_csv, written
from lakeworks.sources.tables import read_table

MIN_SUPPORT_PCT = 9
# Ordinal codes of order priority and of the satisfaction survey answer.
PRIORITY_CODES = {"Low": 0, "Medium": 1, "High": 2}
SATISFACTION_CODES = {
    "Prefer not to answer": 0, "Very Dissatisfied": 1, "Dissatisfied": 2, "Satisfied": 3, "Very Satisfied": 4,
}


def _lines(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "order_lines")
    return lines.withColumn("ProductName", strip_ws(F.col("ProductName")))


def _baskets(spark: SparkSession, root: str) -> DataFrame:
    return mining.build_baskets(_lines(spark, root), "OrderID", "ProductName", "Quantity")


def encode_orders(lines: DataFrame) -> DataFrame:
    """Ordinal codes for priority and satisfaction, one-hot indicators for region and segment."""
    coded = lines.withColumns({
        "OrderPriority": ordinal_encode(F.col("OrderPriority"), PRIORITY_CODES),
        "CustomerOrderSatisfaction": ordinal_encode(F.col("CustomerOrderSatisfaction"), SATISFACTION_CODES),
    })
    return one_hot(coded, ["Region", "Segment"])


def order_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Encoded order lines (stripped product names, ordinal and one-hot columns)."""
    return encode_orders(_lines(spark, root))


def order_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the sorted products whose summed quantity is positive (empty when all net to zero or less)."""
    return _baskets(spark, root)


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Product sets contained in at least 9% of all baskets (empty baskets count), with size and support."""
    itemsets, _ = mining.frequent_itemsets(_baskets(spark, root), MIN_SUPPORT_PCT)
    return itemsets.select("items", "size", "support")


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every antecedent/consequent split of each frequent itemset with support, confidence and lift, keeping lift >= 1."""
    itemsets, n = mining.frequent_itemsets(_baskets(spark, root), MIN_SUPPORT_PCT)
    return mining.association_rules(itemsets, n)


def basket_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the products that the association rules expect in its basket but that it lacks."""
    baskets = written(_baskets(spark, root), "baskets")
    itemsets, n = mining.frequent_itemsets(baskets, MIN_SUPPORT_PCT)
    return mining.recommendations(baskets, mining.association_rules(itemsets, n), "OrderID")


def region_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Lookup of trimmed region labels with 1-based ids in code-point order.

    The order lines are rewritten with ``region_id`` in place of ``Region`` and
    published; the returned frame is the lookup table.
    """
    lines = read_table(spark, root, "order_lines")
    region = strip_ws(F.col("Region"))
    labels = lines.select(region.alias("region")).where(F.col("region").isNotNull()).distinct()
    lookup = publish(number_sorted(labels, "region", "region_id"), "store", "region")
    rewritten = lines.withColumn("region", region).join(lookup, "region", "left")
    publish(rewritten.select(*[F.col("region_id") if c == "Region" else F.col(c) for c in lines.columns]), "store", "order_lines_by_region")
    return lookup


def market_basket_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode, build baskets, mine itemsets and rules, write them, and report their sizes."""
    lines = _lines(spark, root)
    write_csv(encode_orders(lines), "store", "encoded_order_lines")
    baskets = publish(mining.build_baskets(lines, "OrderID", "ProductName", "Quantity"), "store", "baskets")
    itemsets, n = mining.frequent_itemsets(baskets, MIN_SUPPORT_PCT)
    itemsets = publish(itemsets, "store", "frequent_itemsets")
    rules = mining.association_rules(itemsets, n).orderBy(F.desc("lift"), "antecedent", "consequent")
    rules = publish(rules, "store", "association_rules")
    summary = rules.agg(F.count(F.lit(1)).alias("rules"), F.max("lift").alias("best_lift")).collect()[0]
    empty = baskets.where(F.size("items") == 0).count()
    row = (n, empty, itemsets.count(), summary.rules, summary.best_lift)
    return spark.createDataFrame([row], "orders bigint, empty_baskets bigint, itemsets bigint, rules bigint, best_lift double")


_RE2_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
ORDER_BASKETS_SQL = f"""
WITH l AS (SELECT OrderID, regexp_replace(ProductName, '^{_RE2_WS}+|{_RE2_WS}+$', '', 'g') AS p, Quantity FROM order_lines),
net AS (SELECT OrderID, p, sum(Quantity) AS q FROM l GROUP BY 1, 2)
SELECT OrderID, coalesce(list_sort(list(p) FILTER (WHERE q > 0)), []::VARCHAR[]) AS items FROM net GROUP BY OrderID
"""
REGION_DIMENSION_SQL = f"""
SELECT (row_number() OVER (ORDER BY region))::INTEGER AS region_id, region FROM (
  SELECT DISTINCT regexp_replace(Region, '^{_RE2_WS}+|{_RE2_WS}+$', '', 'g') AS region FROM order_lines WHERE Region IS NOT NULL) t
"""
