"""Are the residuals of the price and sales regressions normally distributed?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.regression import residual_normality
from lakeworks.plans.houses import pca_price_fit, price_fit
from lakeworks.plans.weather import sales_fit


def residual_normality_tests(spark: SparkSession, root: str) -> DataFrame:
    """Omnibus test of the training residuals of each regression; a p-value near zero speaks against a normal distribution."""
    _, price_rows, price = price_fit(spark, root)
    tests = [("house_price_ols", *residual_normality(price, price_rows))]
    for model, (rows, fit) in (
        ("weather_sales_regression", sales_fit(spark, root)),
        ("pca_price_regression", pca_price_fit(spark, root)),
    ):
        tests.append((model, *residual_normality(fit, rows.where(F.col("split") == "train"))))
    return spark.createDataFrame(
        tests, "model string, n bigint, skew_z double, kurtosis_z double, omnibus double, p_value double")
