"""Business balance-sheet KPIs per state.

Every question first collapses identical rows (nulls and NaNs equal), then
aggregates per state; NaN and null are both treated as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.operators.profile import grouped_stats
from lakeworks.sources.tables import read_table

MEASURES = ["total_long_term_debt", "total_equity", "debt_to_equity", "total_liabilities", "total_revenue", "profit_margin"]


def _businesses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "business_finance").distinct()


def safe_ratio(numerator, denominator):
    """numerator / denominator, 0 when the denominator is exactly 0, null when either is null."""
    return F.when(denominator.isNull() | numerator.isNull(), F.lit(None).cast("double")).when(
        denominator == 0, F.lit(0.0)
    ).otherwise(numerator / denominator)


def state_finance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median, min and max of every measure per state."""
    return grouped_stats(_businesses(spark, root), "business_state", MEASURES)


def negative_debt_to_equity(spark: SparkSession, root: str) -> DataFrame:
    """Businesses whose debt-to-equity ratio is below zero."""
    return _businesses(spark, root).where(F.col("debt_to_equity") < 0)


def debt_to_income_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Every business with long-term debt over revenue (0 when revenue is 0)."""
    df = _businesses(spark, root)
    return df.withColumn("debt_to_income_ratio", safe_ratio(F.col("total_long_term_debt"), F.col("total_revenue")))


def state_revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    """States ranked by mean revenue, largest first; ties share a rank, missing means rank last.

    The ranking window runs over the per-state result (one row per state), not
    over the business rows.
    """
    df = _businesses(spark, root)
    revenue = F.when(~F.isnan("total_revenue"), F.col("total_revenue"))
    means = df.where(F.col("business_state").isNotNull()).groupBy("business_state").agg(F.avg(revenue).alias("mean_revenue"))
    order = Window.orderBy(F.col("mean_revenue").desc_nulls_last())
    return means.withColumn("rank", F.rank().over(order).cast("int"))


def businesses_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct business ids per state."""
    df = _businesses(spark, root)
    return df.where(F.col("business_state").isNotNull()).groupBy("business_state").agg(
        F.count_distinct("business_id").alias("businesses")
    )


_DEDUP = "(SELECT DISTINCT * FROM business_finance)"
STATE_FINANCE_STATS_SQL = "SELECT business_state, " + ", ".join(
    f"avg(v_{m}) AS {m}_mean, median(v_{m}) AS {m}_median, min(v_{m}) AS {m}_min, max(v_{m}) AS {m}_max"
    for m in MEASURES
) + " FROM (SELECT business_state, " + ", ".join(
    f"CASE WHEN lower({m}::VARCHAR) LIKE '%nan%' THEN NULL ELSE {m} END AS v_{m}" for m in MEASURES
) + f" FROM {_DEDUP} d WHERE business_state IS NOT NULL) t GROUP BY business_state"
NEGATIVE_DEBT_TO_EQUITY_SQL = f"SELECT * FROM {_DEDUP} d WHERE debt_to_equity < 0 AND lower(debt_to_equity::VARCHAR) NOT LIKE '%nan%'"
DEBT_TO_INCOME_RATIO_SQL = f"""
SELECT *, CASE WHEN total_revenue IS NULL OR total_long_term_debt IS NULL THEN NULL
  WHEN total_revenue = 0 THEN 0.0 ELSE total_long_term_debt / total_revenue END AS debt_to_income_ratio
FROM {_DEDUP} d
"""
STATE_REVENUE_RANKING_SQL = f"""
SELECT business_state, mean_revenue, (rank() OVER (ORDER BY mean_revenue DESC NULLS LAST))::INTEGER AS rank
FROM (SELECT business_state, avg(CASE WHEN lower(total_revenue::VARCHAR) LIKE '%nan%' THEN NULL ELSE total_revenue END) AS mean_revenue
      FROM {_DEDUP} d WHERE business_state IS NOT NULL GROUP BY business_state) t
"""
BUSINESSES_PER_STATE_SQL = f"""
SELECT business_state, count(DISTINCT business_id)::BIGINT AS businesses FROM {_DEDUP} d
WHERE business_state IS NOT NULL GROUP BY business_state
"""
