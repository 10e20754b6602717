"""Least-squares regression from moments: coefficients, inference, diagnostics, selection.

Fits are solved on the driver from the centred cross-product matrix of one
:func:`~lakeworks.operators.moments.moments` pass; predictions, residual
statistics and error metrics are column expressions evaluated on the cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.operators.distributions import f_sf, t_quantile, t_two_sided_p
from lakeworks.operators.moments import Moments


@dataclass
class LinearFit:
    """An ordinary least-squares fit with intercept."""

    target: str
    features: list[str]
    n: int
    intercept: float
    coef: np.ndarray
    sse: float
    sst: float
    xtx_inv: np.ndarray = field(repr=False)
    xtx: np.ndarray = field(repr=False)

    @property
    def p(self) -> int:
        return len(self.features) + 1

    def prediction(self) -> Column:
        out = F.lit(self.intercept)
        for name, b in zip(self.features, self.coef):
            out = out + F.lit(float(b)) * F.col(name).cast("double")
        return out

    def coefficients(self) -> list[tuple[str, float]]:
        return [("Intercept", self.intercept)] + [(f, float(b)) for f, b in zip(self.features, self.coef)]


def fit_ols(m: Moments, target: str, features: list[str], rcond: float | None = None) -> LinearFit:
    """OLS of ``target`` on ``features`` (with intercept) from moments.

    With ``rcond`` the slopes come from a pseudo-inverse of the standardized
    cross products, which gives the minimum-norm solution when features are
    collinear (fitted values are still unique).
    """
    n = m.n
    xi, yi = m.index(features), m.names.index(target)
    sxx = m.cov[np.ix_(xi, xi)] * n
    sxy = m.cov[xi, yi] * n
    syy = m.cov[yi, yi] * n
    xbar = m.mean[xi]
    if features:
        if rcond is None:
            beta = np.linalg.solve(sxx, sxy)
            sxx_inv = np.linalg.inv(sxx)
        else:
            scale = np.sqrt(np.diag(sxx))
            scale[scale == 0] = 1.0
            std = sxx / np.outer(scale, scale)
            pinv = np.linalg.pinv(std, rcond=rcond)
            sxx_inv = pinv / np.outer(scale, scale)
            beta = sxx_inv @ sxy
        sse = float(syy - beta @ sxy)
    else:
        beta, sxx_inv, sse = np.zeros(0), np.zeros((0, 0)), float(syy)
    sse = max(sse, 0.0)
    intercept = float(m.mean[yi] - beta @ xbar)
    p = len(features) + 1
    inv = np.zeros((p, p))
    inv[0, 0] = 1.0 / n + xbar @ sxx_inv @ xbar
    inv[0, 1:] = inv[1:, 0] = -(sxx_inv @ xbar)
    inv[1:, 1:] = sxx_inv
    xtx = np.zeros((p, p))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = n * xbar
    xtx[1:, 1:] = sxx + n * np.outer(xbar, xbar)
    return LinearFit(target, list(features), n, intercept, beta, sse, float(syy), inv, xtx)


def coefficient_table(fit: LinearFit) -> list[tuple]:
    """(term, coefficient, std_error, t, p_value, ci_lower, ci_upper) per term."""
    dof = fit.n - fit.p
    s2 = fit.sse / dof
    q = t_quantile(0.975, dof)
    rows = []
    for k, (term, b) in enumerate(fit.coefficients()):
        se = math.sqrt(max(s2 * fit.xtx_inv[k, k], 0.0))
        t = b / se if se > 0 else float("nan")
        rows.append((term, b, se, t, t_two_sided_p(t, dof), b - q * se, b + q * se))
    return rows


def selection_aic(n: int, sse: float, q: int) -> float:
    """n ln(SSE/n) + n + n ln(2 pi) + 2(q + 1), q counting the intercept."""
    return n * math.log(sse / n) + n + n * math.log(2 * math.pi) + 2 * (q + 1)


def fit_statistics(fit: LinearFit) -> tuple:
    """(n, r2, adj_r2, f_stat, f_p_value, log_likelihood, aic, bic, selection_aic)."""
    n, p, sse, sst = fit.n, fit.p, fit.sse, fit.sst
    r2 = 1.0 - sse / sst
    adj = 1.0 - (1.0 - r2) * (n - 1) / (n - p)
    f_stat = ((sst - sse) / (p - 1)) / (sse / (n - p))
    ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(sse / n) + 1.0)
    return (n, r2, adj, f_stat, f_sf(f_stat, p - 1, n - p), ll, -2 * ll + 2 * p, -2 * ll + p * math.log(n),
            selection_aic(n, sse, p))


def ordered_square_diff_sum(df: DataFrame, order_col: str, value: Column, rows_per_bucket: int = 100_000) -> float:
    """Sum of squared differences of consecutive values in ``order_col`` order.

    The rows are dealt into ranges of about ``rows_per_bucket`` rows by sampled
    quantiles of the order key; each range is ordered on its own, and only its
    first and last value meet in a small table to add the differences across edges.
    """
    v = df.select(F.col(order_col).alias("_k"), value.alias("_v"))
    n = v.count()
    if n < 2:
        return 0.0
    ranges = v.repartitionByRange(max(1, math.ceil(n / rows_per_bucket)), "_k").withColumn("_b", F.spark_partition_id())
    w = Window.partitionBy("_b").orderBy("_k")
    inside = ranges.withColumn("_d", F.col("_v") - F.lag("_v").over(w)).groupBy("_b").agg(
        F.sum(F.col("_d") * F.col("_d")).alias("_inner"), F.min_by("_v", "_k").alias("_first"), F.max_by("_v", "_k").alias("_last"))
    # one row per range: a window over this small table pairs each range with the one before it
    edge = F.col("_first") - F.lag("_last").over(Window.orderBy("_b"))
    total = inside.select("_inner", edge.alias("_edge")).agg(F.sum("_inner"), F.sum(F.col("_edge") * F.col("_edge"))).first()
    return float((total[0] or 0.0) + (total[1] or 0.0))


def residual_diagnostics(fit: LinearFit, train: DataFrame, order_col: str) -> tuple:
    """(skew, kurtosis, jarque_bera, jb_p_value, durbin_watson, condition_number) of the training residuals."""
    e = (F.col(fit.target).cast("double") - fit.prediction())
    r = train.select(e.alias("e")).agg(
        F.skewness("e").alias("s"), F.kurtosis("e").alias("k"), F.sum(F.col("e") * F.col("e")).alias("ss"), F.count(F.lit(1)).alias("n")
    ).collect()[0]
    skew, kurt = float(r.s), float(r.k) + 3.0
    jb = r.n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    dw = ordered_square_diff_sum(train, order_col, e) / r.ss
    eig = np.linalg.eigvalsh(fit.xtx)
    cond = math.sqrt(eig.max() / eig.min())
    return (skew, kurt, jb, math.exp(-jb / 2.0), dw, cond)


def omnibus_normality(n: int, skew: float | None, kurtosis: float | None) -> tuple:
    """(skew_z, kurtosis_z, omnibus, p_value): is a sample of ``n`` values normally distributed?

    ``skew`` is m3 / m2^1.5 and ``kurtosis`` m4 / m2^2 (3 for a normal), with central
    moments of divisor n.  Each is brought to a standard normal score (D'Agostino for the
    skewness, Anscombe and Glynn for the kurtosis); the sum of their squares is chi-squared
    with two degrees of freedom.  All four are None for fewer than eight values and for
    values that don't vary, whose skewness is None or NaN.
    """
    if n < 8 or skew is None or math.isnan(skew):
        return (None,) * 4
    spread = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2.0 * (spread - 1.0)) - 1.0
    scaled = skew * math.sqrt((n + 1.0) * (n + 3) / (6.0 * (n - 2))) / math.sqrt(2.0 / (w2 - 1.0))
    skew_z = math.asinh(scaled) / math.sqrt(math.log(w2) / 2.0)

    variance = 24.0 * n * (n - 2) * (n - 3) / ((n + 1.0) ** 2 * (n + 3) * (n + 5))
    x = (kurtosis - 3.0 * (n - 1) / (n + 1)) / math.sqrt(variance)
    third = 6.0 * (n * n - 5 * n + 2) / ((n + 7.0) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2.0) * (n - 3)))
    freedom = 6.0 + 8.0 / third * (2.0 / third + math.sqrt(1.0 + 4.0 / third ** 2))
    part = 2.0 / (9.0 * freedom)
    kurtosis_z = (1.0 - part - math.cbrt((1.0 - 2.0 / freedom) / (1.0 + x * math.sqrt(2.0 / (freedom - 4.0))))) / math.sqrt(part)
    omnibus = skew_z ** 2 + kurtosis_z ** 2
    return skew_z, kurtosis_z, omnibus, math.exp(-omnibus / 2.0)


def residual_normality(fit: LinearFit, train: DataFrame) -> tuple:
    """(n, skew_z, kurtosis_z, omnibus, p_value) of the residuals of a fit on its training rows.

    With no more rows than coefficients every residual is zero, so there is nothing to test.
    """
    if fit.n <= fit.p:
        return (fit.n, *omnibus_normality(0, None, None))
    e = F.col(fit.target).cast("double") - fit.prediction()
    shape = train.agg(F.skewness(e), F.kurtosis(e)).first()
    return (fit.n, *omnibus_normality(fit.n, shape[0], None if shape[1] is None else shape[1] + 3.0))


def error_metrics(df: DataFrame, actual: Column, predicted: Column, group: str) -> DataFrame:
    """ME, RMSE, MSE, MAE, MPE and MAPE per value of ``group`` in one aggregation."""
    e = actual - predicted
    nz = actual != 0
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e).alias("me"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.avg(F.when(nz, e / actual)) * 100).alias("mpe"),
        (F.avg(F.when(nz, F.abs(e) / F.abs(actual))) * 100).alias("mape"),
    )


def backward_elimination(m: Moments, target: str, features: list[str]) -> list[tuple]:
    """Drop the feature whose removal most lowers the selection AIC until none does.

    Every candidate is refitted from the shared moments, so the search costs
    no extra pass over the data.  Returns (step, action, variable, aic, variables).
    """
    def score(cols):
        return selection_aic(m.n, fit_ols(m, target, cols).sse, len(cols) + 1)

    current = list(features)
    best = score(current)
    steps = [(0, "start", None, best, ",".join(current))]
    while current:
        scored = [(score([c for c in current if c != drop]), i, drop) for i, drop in enumerate(current)]
        value, _, drop = min(scored, key=lambda s: (s[0], s[1]))
        if value >= best:
            break
        current = [c for c in current if c != drop]
        best = value
        steps.append((len(steps), "drop", drop, value, ",".join(current)))
    return steps


def stepwise_selection(m: Moments, target: str, features: list[str]) -> list[tuple]:
    """Add or drop one feature per step from the intercept-only model while the AIC falls.

    Ties go to additions before drops, then to feature order.
    """
    def score(cols):
        return selection_aic(m.n, fit_ols(m, target, cols).sse, len(cols) + 1)

    def ordered(cols):
        return [f for f in features if f in cols]

    current: list[str] = []
    best = score(current)
    steps = [(0, "start", None, best, "")]
    for _ in range(4 * len(features) + 1):
        options = []
        for i, f in enumerate(features):
            if f not in current:
                options.append((score(ordered(current + [f])), 0, i, "add", f))
        for i, f in enumerate(features):
            if f in current:
                options.append((score([c for c in current if c != f]), 1, i, "drop", f))
        if not options:
            break
        value, _, _, action, f = min(options, key=lambda o: (o[0], o[1], o[2]))
        if value >= best:
            break
        current = ordered(current + [f]) if action == "add" else [c for c in current if c != f]
        best = value
        steps.append((len(steps), action, f, value, ",".join(current)))
    return steps


def variance_inflation(m: Moments, features: list[str]) -> list[tuple[str, float | None]]:
    """VIF of each feature: 1 / (1 - R2) of its regression on the others (null when R2 = 1).

    A constant feature gets null and is left out of the other regressions.
    """
    out = []
    varying = [f for f, i in zip(features, m.index(features)) if m.cov[i, i] > 0]
    for f in features:
        if f not in varying:
            out.append((f, None))
            continue
        others = [c for c in varying if c != f]
        fit = fit_ols(m, f, others)
        if fit.sst <= 0:
            out.append((f, None))
            continue
        r2 = 1.0 - fit.sse / fit.sst
        out.append((f, None if r2 >= 1.0 - 1e-15 else 1.0 / (1.0 - r2)))
    return out
