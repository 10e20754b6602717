"""Unpenalized logistic regression by Newton steps, one pass over the rows per step.

Each Newton step needs the gradient and Hessian of the log-likelihood, which
are sums over rows: one pass computes them (and the log-likelihood) for every
model being fitted at once, so a variable-selection step refits all of its
candidate models in the same passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.distributions import chi2_sf, normal_two_sided_p

Z_975 = 1.959964


class SeparationError(ValueError):
    """No finite maximum-likelihood estimate exists (the classes are separable)."""


@dataclass
class LogitFit:
    """A fitted logistic model: features, coefficients (intercept first), their covariance, log-likelihood and n."""

    features: list[str]
    coef: np.ndarray  # intercept first
    cov: np.ndarray
    log_likelihood: float
    n: int

    def linear(self) -> Column:
        return linear_predictor(self.features, self.coef)

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear()))


def linear_predictor(features: list[str], coef) -> Column:
    """Intercept plus coefficient times feature, as a column expression."""
    out = F.lit(float(coef[0]))
    for name, b in zip(features, coef[1:]):
        out = out + F.lit(float(b)) * F.col(name).cast("double")
    return out


def _newton_sums(df: DataFrame, target: str, models: dict, betas: dict):
    """Log-likelihood, gradient and Hessian of every model at its coefficients, in one pass.

    Each task accumulates the sums for all models with numpy and emits only
    their entries; Spark adds the partial sums in a shuffle of
    (models x entries) rows.  Returns ({(k, part): value}, n).
    """
    feats = sorted({f for m in models.values() for f in m})
    layout = {k: len(m) + 1 for k, m in models.items()}

    def partial(batches):
        acc = {k: [0.0, np.zeros(q), np.zeros((q, q))] for k, q in layout.items()}
        count = 0
        for pdf in batches:
            y = pdf[target].to_numpy(dtype=float)
            count += len(y)
            for k, feats_k in models.items():
                x = np.column_stack([np.ones(len(y))] + [pdf[f].to_numpy(dtype=float) for f in feats_k])
                eta = x @ betas[k]
                p = 1.0 / (1.0 + np.exp(-eta))
                acc[k][0] += float(np.sum(y * eta - (np.maximum(eta, 0) + np.log1p(np.exp(-np.abs(eta))))))
                acc[k][1] += x.T @ (y - p)
                acc[k][2] += x.T @ (x * (p * (1.0 - p))[:, None])
        keys, cells, values = [-1], [0], [float(count)]
        for k, (ll, g, h) in acc.items():
            q = layout[k]
            upper = np.triu_indices(q)
            part = np.concatenate([[ll], g, h[upper]])
            keys += [k] * len(part)
            cells += list(range(len(part)))
            values += list(part)
        yield pd.DataFrame({"model": np.array(keys, dtype=np.int32), "cell": np.array(cells, dtype=np.int32), "value": values})

    data = df.select(F.col(target).cast("double").alias(target), *[F.col(f).cast("double").alias(f) for f in feats])
    sums = data.mapInPandas(partial, "model int, cell int, value double").groupBy("model", "cell").agg(F.sum("value").alias("value"))
    by_model: dict = {}
    for r in sums.collect():
        by_model.setdefault(r.model, {})[r.cell] = r.value
    n = int(by_model.get(-1, {}).get(0, 0))
    out = {}
    for k, q in layout.items():
        cells = by_model[k]
        upper = np.triu_indices(q)
        g = np.array([cells[1 + i] for i in range(q)])
        h = np.zeros((q, q))
        h[upper] = [cells[1 + q + i] for i in range(len(upper[0]))]
        h = h + np.triu(h, 1).T
        out[(k, "ll")], out[(k, "g")], out[(k, "h")] = cells[0], g, h
    return out, n


def fit_logit_many(
    df: DataFrame,
    target: str,
    models: list[list[str]],
    start: list[np.ndarray] | None = None,
    max_iter: int = 100,
    tol: float = 1e-10,
) -> list[LogitFit]:
    """Fit every feature list in ``models`` by Newton's method, sharing each pass over ``df``.

    ``start`` optionally gives initial coefficients (intercept first) per model;
    a warm start near the optimum saves passes.  Raises
    :class:`SeparationError` when a fit diverges (separated classes).
    """
    betas = [np.zeros(len(m) + 1) for m in models] if start is None else [np.array(b, dtype=float) for b in start]
    done = [False] * len(models)
    results: list[LogitFit | None] = [None] * len(models)
    # last accepted point, its log-likelihood and the Newton step taken from it
    base = [None] * len(models)
    base_ll = [-math.inf] * len(models)
    base_step = [None] * len(models)
    halvings = [0] * len(models)
    for _ in range(max_iter):
        active = [k for k in range(len(models)) if not done[k]]
        if not active:
            break
        row, n = _newton_sums(df, target, {k: models[k] for k in active}, {k: betas[k] for k in active})
        for k in active:
            ll = float(row[(k, "ll")])
            if base[k] is not None and ll < base_ll[k] - 1e-12 * (1 + abs(base_ll[k])) and halvings[k] < 40:
                # the full step overshot: try half of it from the last accepted point
                halvings[k] += 1
                betas[k] = base[k] + base_step[k] * 0.5 ** halvings[k]
                continue
            g, h = row[(k, "g")], row[(k, "h")]
            try:
                step = np.linalg.solve(h, g)
            except np.linalg.LinAlgError as exc:
                raise SeparationError(f"singular information matrix for {models[k]}: classes may be separated") from exc
            size = np.max(np.abs(step)) / (1.0 + np.max(np.abs(betas[k])))
            stalled = base[k] is not None and abs(ll - base_ll[k]) < 1e-13 * (1 + abs(ll)) and halvings[k] == 0
            if stalled and size > 1e-4:
                # the likelihood is at its limit while the coefficients still run away
                raise SeparationError(f"coefficients diverge for {models[k]}: classes are separated")
            converged = size < tol or stalled
            if converged:
                results[k] = LogitFit(models[k], betas[k].copy(), np.linalg.inv(h), ll, n)
                done[k] = True
                continue
            base[k], base_ll[k], base_step[k], halvings[k] = betas[k].copy(), ll, step, 0
            betas[k] = betas[k] + step
            if not np.all(np.isfinite(betas[k])) or np.max(np.abs(betas[k])) > 1e8:
                raise SeparationError(f"coefficients diverge for {models[k]}: classes are separated")
    if not all(done):
        raise SeparationError("Newton iterations did not converge: classes may be separated")
    return results


def coefficient_table(fit: LogitFit) -> list[tuple]:
    """(term, coefficient, std_error, z, p_value, ci_lower, ci_upper) per term."""
    rows = []
    for k, term in enumerate(["Intercept"] + fit.features):
        b = float(fit.coef[k])
        se = math.sqrt(fit.cov[k, k])
        z = b / se
        rows.append((term, b, se, z, normal_two_sided_p(z), b - Z_975 * se, b + Z_975 * se))
    return rows


def fit_statistics(fit: LogitFit, positives: int) -> tuple:
    """(n, log_likelihood, null_log_likelihood, pseudo_r2, llr, llr_p_value, aic)."""
    n, k = fit.n, len(fit.features) + 1
    rate = positives / n
    null_ll = 0.0 if rate in (0.0, 1.0) else n * (rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    ll = fit.log_likelihood
    llr = 2.0 * (ll - null_ll)
    return (n, ll, null_ll, 1.0 - ll / null_ll, llr, chi2_sf(llr, k - 1), -2.0 * ll + 2.0 * k)


def logit_backward_elimination(df: DataFrame, target: str, features: list[str]) -> list[tuple]:
    """Drop the feature whose removal most lowers -2 logL + 2q, until none does; ties go to the earliest."""
    current = list(features)
    full = fit_logit_many(df, target, [current])[0]
    best = -2 * full.log_likelihood + 2 * (len(current) + 1)
    steps = [(0, "start", None, best, ",".join(current))]
    parent = full
    while current:
        candidates = [[c for c in current if c != drop] for drop in current]
        # each candidate starts from its parent's coefficients without the dropped feature
        warm = [np.delete(parent.coef, i + 1) for i in range(len(current))]
        fits = fit_logit_many(df, target, candidates, start=warm)
        scored = [(-2 * f.log_likelihood + 2 * (len(c) + 1), i) for i, (f, c) in enumerate(zip(fits, candidates))]
        value, i = min(scored)
        if value >= best:
            break
        dropped = current[i]
        current = candidates[i]
        parent = fits[i]
        best = value
        steps.append((len(steps), "drop", dropped, value, ",".join(current)))
    return steps
