"""House-price and luxury models: OLS with inference and selection, logistic
regression, PCA and k-means on the housing table.

Rows are split into training and test sets by a hash of ``house_id`` and a
seed, so the split is reproducible and independent of partitioning.  Every
fit reads the data through a fixed number of aggregations; only
feature-sized matrices reach the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import logistic, regression
from lakeworks.operators.clustering import cluster_assignments, elbow
from lakeworks.operators.features import split_column
from lakeworks.operators.moments import Moments, moments
from lakeworks.operators.pca import principal_components
from lakeworks.operators.regression import LinearFit
from lakeworks.sources.tables import read_table

MODEL_FEATURES = [
    "SquareFootage", "NumBathrooms", "CrimeRate", "SchoolRating", "RenovationQuality", "LocalAmenities",
    "DistanceToCityCenter", "Garage",
]
PCA_FEATURES = [
    "SquareFootage", "NumBathrooms", "BackyardSpace", "CrimeRate", "SchoolRating", "AgeOfHome",
    "DistanceToCityCenter", "EmploymentRate", "PropertyTaxRate", "RenovationQuality", "LocalAmenities",
    "PreviousSalePrice",
]
PRICE_SPLIT = ("42", 0.2)
LUXURY_SPLIT = ("1", 0.4)
PCA_SPLIT = ("42", 0.4)
FORMULA = "Price ~ SquareFootage + NumBathrooms + SchoolRating + Garage"


def _houses(spark: SparkSession, root: str) -> DataFrame:
    """Houses with Garage as 1 ('Yes'), 0 ('No') or null."""
    df = read_table(spark, root, "houses")
    garage = F.when(F.col("Garage") == "Yes", 1.0).when(F.col("Garage") == "No", 0.0)
    return df.withColumn("Garage", garage)


def _complete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose ``columns`` are all non-null and not NaN."""
    cond = F.lit(True)
    for c in columns:
        col = F.col(c)
        cond = cond & col.isNotNull()
        if df.schema[c].dataType.typeName() in ("double", "float"):
            cond = cond & ~F.isnan(col)
    return df.where(cond)


def _split(df: DataFrame, seed_share: tuple[str, float]) -> DataFrame:
    seed, share = seed_share
    return df.withColumn("split", split_column(seed, share, F.col("house_id")))


def _price_rows(spark: SparkSession, root: str, features=MODEL_FEATURES) -> DataFrame:
    return _split(_complete(_houses(spark, root), ["Price", *features]), PRICE_SPLIT)


def _price_moments(rows: DataFrame) -> Moments:
    return moments(rows.where(F.col("split") == "train"), ["Price", *MODEL_FEATURES])


def price_fit(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, LinearFit]:
    """Houses with ``split``, the training rows among them, and price fitted on the model features for those."""
    rows = _price_rows(spark, root)
    return rows, rows.where(F.col("split") == "train"), regression.fit_ols(_price_moments(rows), "Price", MODEL_FEATURES)


def house_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 80/20 assignment of every house."""
    return _split(read_table(spark, root, "houses").select("house_id"), PRICE_SPLIT)


def house_price_ols(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient table of the price regression on the training rows."""
    _, _, fit = price_fit(spark, root)
    return spark.createDataFrame(
        regression.coefficient_table(fit),
        "term string, coefficient double, std_error double, t double, p_value double, ci_lower double, ci_upper double",
    )


def house_price_fit_statistics(spark: SparkSession, root: str) -> DataFrame:
    """R-squared, adjusted R-squared, F test, log-likelihood, AIC, BIC and the selection AIC of the price regression."""
    _, _, fit = price_fit(spark, root)
    return spark.createDataFrame(
        [regression.fit_statistics(fit)],
        "n bigint, r2 double, adj_r2 double, f_stat double, f_p_value double, log_likelihood double, aic double, bic double, selection_aic double",
    )


def house_price_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Residual skew, kurtosis, Jarque-Bera, Durbin-Watson (in house_id order) and the design's condition number."""
    _, train, fit = price_fit(spark, root)
    return spark.createDataFrame(
        [regression.residual_diagnostics(fit, train, "house_id")],
        "skew double, kurtosis double, jarque_bera double, jb_p_value double, durbin_watson double, condition_number double",
    )


def parse_formula(formula: str) -> tuple[str, list[str]]:
    """``'y ~ a + b'`` into ``('y', ['a', 'b'])``; white space is ignored."""
    left, _, right = formula.partition("~")
    terms = [t for t in re.sub(r"\s+", "", right).split("+") if t]
    return re.sub(r"\s+", "", left), terms


def price_formula_fit(spark: SparkSession, root: str, formula: str = FORMULA) -> DataFrame:
    """Least-squares coefficients of a model given as a formula, on the training rows."""
    target, terms = parse_formula(formula)
    rows = _split(_complete(_houses(spark, root), [target, *terms]), PRICE_SPLIT)
    train = rows.where(F.col("split") == "train")
    fit = regression.fit_ols(moments(train, [target, *terms]), target, terms)
    return spark.createDataFrame(fit.coefficients(), "term string, coefficient double")


def price_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted and actual price with the residual for every test house."""
    rows, _, fit = price_fit(spark, root)
    test = rows.where(F.col("split") == "test")
    pred = fit.prediction()
    return test.select("house_id", F.col("Price").alias("actual"), pred.alias("predicted"), (F.col("Price") - pred).alias("residual"))


def price_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics per split, both splits always reported."""
    rows, _, fit = price_fit(spark, root)
    metrics = regression.error_metrics(rows, F.col("Price"), fit.prediction(), "split")
    splits = spark.createDataFrame([("train",), ("test",)], "split string")
    return splits.join(metrics, "split", "left").select(
        "split", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "me", "rmse", "mse", "mae", "mpe", "mape"
    )


_STEPS = "step int, action string, variable string, aic double, variables string"


def price_backward_elimination(spark: SparkSession, root: str) -> DataFrame:
    """Backward elimination of price features by the selection AIC; one row per accepted step."""
    m = _price_moments(_price_rows(spark, root))
    return spark.createDataFrame(regression.backward_elimination(m, "Price", MODEL_FEATURES), _STEPS)


def price_stepwise_selection(spark: SparkSession, root: str) -> DataFrame:
    """Stepwise (add or drop) selection of price features from the intercept-only model by the selection AIC."""
    m = _price_moments(_price_rows(spark, root))
    return spark.createDataFrame(regression.stepwise_selection(m, "Price", MODEL_FEATURES), _STEPS)


def _luxury_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = _complete(_houses(spark, root), ["IsLuxury", *MODEL_FEATURES]).where(F.col("IsLuxury").isin(0, 1))
    return _split(rows, LUXURY_SPLIT)


def _luxury_fit(spark: SparkSession, root: str):
    rows = _luxury_rows(spark, root)
    train = rows.where(F.col("split") == "train").select("IsLuxury", *MODEL_FEATURES).cache()
    fit = logistic.fit_logit_many(train, "IsLuxury", [MODEL_FEATURES])[0]
    return rows, train, fit


def luxury_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient table of the unpenalized logistic regression of the luxury flag."""
    _, train, fit = _luxury_fit(spark, root)
    train.unpersist()
    return spark.createDataFrame(
        logistic.coefficient_table(fit),
        "term string, coefficient double, std_error double, z double, p_value double, ci_lower double, ci_upper double",
    )


def luxury_logit_fit_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihoods, pseudo R-squared, likelihood-ratio test and AIC of the luxury classifier."""
    _, train, fit = _luxury_fit(spark, root)
    positives = train.agg(F.sum("IsLuxury")).collect()[0][0] or 0
    train.unpersist()
    return spark.createDataFrame(
        [logistic.fit_statistics(fit, positives)],
        "n bigint, log_likelihood double, null_log_likelihood double, pseudo_r2 double, llr double, llr_p_value double, aic double",
    )


def luxury_backward_elimination(spark: SparkSession, root: str) -> DataFrame:
    """Backward elimination of classifier features by -2 logL + 2q, every candidate of a step fitted in shared passes."""
    rows = _luxury_rows(spark, root)
    train = rows.where(F.col("split") == "train").select("IsLuxury", *MODEL_FEATURES).cache()
    steps = logistic.logit_backward_elimination(train, "IsLuxury", MODEL_FEATURES)
    train.unpersist()
    return spark.createDataFrame(steps, _STEPS)


def _luxury_predictions(spark: SparkSession, root: str) -> DataFrame:
    rows, train, fit = _luxury_fit(spark, root)
    train.unpersist()
    p1 = fit.probability()
    return rows.where(F.col("split") == "test").select(
        "house_id", F.col("IsLuxury").cast("int").alias("actual"), (F.lit(1.0) - p1).alias("p0"), p1.alias("p1"),
        F.when(p1 > 0.5, 1).otherwise(0).alias("predicted"),
    )


def luxury_predict_proba(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities and predicted class for every held-out house."""
    return _luxury_predictions(spark, root)


def luxury_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual-by-predicted counts on held-out houses, zero cells included, with accuracy."""
    pred = _luxury_predictions(spark, root)
    counts = pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    grid = cells.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
    totals = grid.agg(F.sum("n").alias("t"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).alias("c")).collect()[0]
    accuracy = (totals.c / totals.t) if totals.t else None
    return grid.withColumn("accuracy", F.lit(accuracy).cast("double"))


def feature_vif(spark: SparkSession, root: str) -> DataFrame:
    """Variance inflation factor of each classifier feature on the classifier's training rows."""
    rows = _luxury_rows(spark, root).where(F.col("split") == "train")
    m = moments(rows, MODEL_FEATURES)
    return spark.createDataFrame(regression.variance_inflation(m, MODEL_FEATURES), "feature string, vif double")


def _pca_rows(spark: SparkSession, root: str) -> DataFrame:
    return _complete(read_table(spark, root, "houses"), PCA_FEATURES)


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores (population standard deviation) of the twelve PCA features."""
    rows = _pca_rows(spark, root)
    comp = principal_components(rows, PCA_FEATURES)
    return rows.select("house_id", *[comp.z(f).alias(f) for f in PCA_FEATURES])


def pca_variance(spark: SparkSession, root: str) -> DataFrame:
    """Explained and cumulative variance ratio of each principal component of the twelve standardized features."""
    comp = principal_components(_pca_rows(spark, root), PCA_FEATURES)
    return spark.createDataFrame(comp.explained(), "component int, explained_ratio double, cumulative_ratio double")


def _scores(spark: SparkSession, root: str) -> DataFrame:
    rows = _pca_rows(spark, root)
    comp = principal_components(rows, PCA_FEATURES)
    return rows.select("house_id", *[comp.score(k).alias(f"PC{k}") for k in range(1, len(PCA_FEATURES) + 1)])


def pca_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every house projected onto the twelve principal components."""
    return _scores(spark, root)


def pca_price_fit(spark: SparkSession, root: str) -> tuple[DataFrame, LinearFit]:
    """Houses with ``split``, price and their first two components, and price fitted on these for the training rows."""
    rows = _split(_pca_rows(spark, root).where(F.col("Price").isNotNull() & ~F.isnan("Price")), PCA_SPLIT)
    train = rows.where(F.col("split") == "train")
    comp = principal_components(train, PCA_FEATURES)
    scored = rows.select("split", "Price", comp.score(1).alias("PC1"), comp.score(2).alias("PC2"))
    fit = regression.fit_ols(moments(scored.where(F.col("split") == "train"), ["Price", "PC1", "PC2"]), "Price", ["PC1", "PC2"])
    return scored, fit


def pca_price_regression(spark: SparkSession, root: str) -> DataFrame:
    """Price on the first two components (fitted on training rows), with train and test MSE."""
    scored, fit = pca_price_fit(spark, root)
    errors = regression.error_metrics(scored, F.col("Price"), fit.prediction(), "split")
    mse = {r.split: r.mse for r in errors.collect()}
    out = fit.coefficients() + [("mse_train", mse.get("train")), ("mse_test", mse.get("test"))]
    return spark.createDataFrame(out, "name string, value double")


def kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Two clusters of the houses' principal-component scores."""
    scores = _scores(spark, root).cache()
    out = cluster_assignments(scores, [f"PC{k}" for k in range(1, len(PCA_FEATURES) + 1)], "house_id", 2)
    scores.unpersist()
    return out


def kmeans_elbow(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1 to 11."""
    scores = _scores(spark, root).cache()
    out = elbow(scores, [f"PC{k}" for k in range(1, len(PCA_FEATURES) + 1)])
    scores.unpersist()
    return spark.createDataFrame(out, "k int, wcss double")


HOUSE_TRAIN_TEST_SPLIT_SQL = """
SELECT house_id, CASE WHEN ('0x' || substr(md5('42:' || CAST(house_id AS VARCHAR)), 1, 8))::UBIGINT < 0.2 * 4294967296
  THEN 'test' ELSE 'train' END AS split FROM houses
"""

_PCA_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND lower({c}::VARCHAR) NOT LIKE '%nan%'" for c in PCA_FEATURES)
STANDARDIZED_FEATURES_SQL = (
    "WITH r AS (SELECT * FROM houses WHERE " + _PCA_COMPLETE + "), s AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in PCA_FEATURES)
    + " FROM r) SELECT house_id, "
    + ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in PCA_FEATURES)
    + " FROM r, s"
)
