"""k-means for many models at once: runs on a weighted summary, then shared passes over all rows.

Choosing k by the elbow rule needs a clustering for every k, ideally from
several seeds.  Fitting each model separately costs one scan per Lloyd
iteration per model.  Here every run is seeded by k-means++ and settled on a
weighted summary of bounded size, the runs side by side on the cluster.  Then all
models take their last steps over all rows in shared passes: each task assigns
its rows to the nearest centre of every model with numpy and emits only
per-cluster partial sums, which Spark combines in a shuffle of (models x
clusters) rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Points in the weighted summary of a table; it is sent to every task.
SUMMARY_ROWS = 20_000


@dataclass
class KMeansModel:
    """One fitted k-means model: its k, seed, final centres, cost (wcss) and Lloyd steps taken over all rows."""

    k: int
    seed: int
    centers: np.ndarray
    cost: float
    iterations: int


def _distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every centre, by one matrix product."""
    out = x @ (-2.0 * centers.T)
    out += (x * x).sum(axis=1)[:, None]
    out += (centers * centers).sum(axis=1)
    return np.maximum(out, 0.0, out=out)


def weighted_summary(df: DataFrame, features: list[str], rows: int = SUMMARY_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """About ``rows`` points with weights that stand for all rows of ``df`` in any clustering.

    Half the chance of a row to be drawn is the same for all, half grows with its squared
    distance from the mean, so far groups are met as well; the weight is one over the
    chance.  A table of up to half as many rows is its own summary, each row with weight one.
    """
    total = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{j}") for j, c in enumerate(features)],
                   *[F.var_pop(c).alias(f"v{j}") for j, c in enumerate(features)]).first()
    if not total.n:
        return np.zeros((0, len(features))), np.zeros(0)
    spread = sum(total[f"v{j}"] for j in range(len(features)))
    away = sum(((F.col(c) - F.lit(total[f"m{j}"])) ** 2 for j, c in enumerate(features)), F.lit(0.0))
    share = F.lit(0.5 * rows / total.n) * (F.lit(1.0) + (away / F.lit(spread) if spread else F.lit(1.0)))
    drawn = df.select(*features, F.least(share, F.lit(1.0)).alias("_share")).where(F.rand(1) < F.col("_share"))
    drawn = drawn.toPandas().sort_values([*features, "_share"])
    return drawn[features].to_numpy(dtype=float), 1.0 / drawn["_share"].to_numpy(dtype=float)


def _settled(x: np.ndarray, weights: np.ndarray, k: int, seed: int, max_iter: int) -> np.ndarray:
    """Centres of one k-means++-seeded run on weighted points."""
    rng = np.random.default_rng([seed, k])
    centers = x[[rng.choice(len(x), p=weights / weights.sum())]]
    nearest = _distances(x, centers)[:, 0]
    for _ in range(1, k):
        chance = weights * nearest
        chance = chance if chance.sum() > 0 else weights
        centers = np.vstack((centers, x[rng.choice(len(x), p=chance / chance.sum())]))
        nearest = np.minimum(nearest, _distances(x, centers[-1:])[:, 0])
    weighted = x * weights[:, None]
    before = None
    for _ in range(max_iter):
        near = _distances(x, centers).argmin(axis=1)
        if before is not None and (near == before).all():
            break
        before = near
        mass = np.bincount(near, weights, minlength=k)
        sums = np.stack([np.bincount(near, column, minlength=k) for column in weighted.T], axis=1)
        centers = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1e-300)[:, None], centers)
    return centers


def _starts(df: DataFrame, features: list[str], models: list[tuple[int, int]], max_iter: int) -> dict:
    """For each model (k, seed), the centres that its run on the summary settles at; the runs are dealt over the cluster."""
    x, weights = weighted_summary(df, features)
    if not len(x):
        return {(k, seed): np.zeros((k, len(features))) for k, seed in models}

    def work(batches):
        for pdf in batches:
            for at in pdf["id"]:
                centers = _settled(x, weights, *models[at], max_iter)
                yield pd.DataFrame({"id": [at], "centers": [centers.ravel()]})

    runs = df.sparkSession.range(0, len(models), 1, len(models)).mapInPandas(work, "id long, centers array<double>")
    return {models[r.id]: np.array(r.centers).reshape(-1, len(features)) for r in runs.collect()}


def cluster_sums(x: np.ndarray, models: list[np.ndarray]) -> list[np.ndarray]:
    """Per model, a row (rows, squared distances, coordinate sums) for each centre, over the rows nearest to it.

    Rows lie side by side, so that each step is one operation over all of them, and one
    matrix product adds up everything that a cluster needs.  Ties go to the first centre.
    """
    own = np.column_stack((np.ones(len(x)), np.zeros(len(x)), x))
    norms, columns, out = (x * x).sum(axis=1), np.ascontiguousarray(x.T), []
    for centers in models:
        away = (-2.0 * centers) @ columns
        away += (centers * centers).sum(axis=1)[:, None]
        near, least = np.zeros(len(x), dtype=np.int32), away[0]
        for c in range(1, len(centers)):
            np.copyto(near, c, where=away[c] < least)
            np.minimum(least, away[c], out=least)
        own[:, 1] = np.maximum(least + norms, 0.0)
        out.append((near == np.arange(len(centers), dtype=np.int32)[:, None]).astype(float) @ own)
    return out


def _lloyd_pass(df: DataFrame, features: list[str], centers: dict) -> dict:
    """One Lloyd step of every model in one pass over the rows.

    ``centers`` maps a model to its current centres.  Tasks emit counts, coordinate sums
    and squared distances per (model, cluster), and a single shuffle adds them up.
    Returns (rows, squared distances, coordinate sums) by (k, seed, cluster).
    """
    dim = len(features)
    coords = [f"s{j}" for j in range(dim)]

    def work(batches):
        acc = {m: np.zeros((len(c), dim + 2)) for m, c in centers.items()}
        for pdf in batches:
            for total, sums in zip(acc.values(), cluster_sums(pdf.to_numpy(dtype=float), list(centers.values()))):
                total += sums
        rows = [(*m, c, *sums) for m, total in acc.items() for c, sums in enumerate(total) if sums[0]]
        yield pd.DataFrame(rows, columns=["k", "seed", "cluster", "n", "sse", *coords])

    schema = "k int, seed int, cluster int, n double, sse double, " + ", ".join(f"{c} double" for c in coords)
    combined = df.select(*features).mapInPandas(work, schema).groupBy("k", "seed", "cluster").agg(
        *[F.sum(c).alias(c) for c in ["n", "sse", *coords]])
    return {(r.k, r.seed, r.cluster): (r.n, r.sse, np.array([r[c] for c in coords])) for r in combined.collect()}


def fit_many(
    df: DataFrame,
    features: list[str],
    ks,
    seeds=(42, 7, 2024),
    max_iter: int = 300,
    tol: float = 1e-9,
) -> dict:
    """Fit k-means for every k in ``ks`` and every seed; returns {(k, seed): KMeansModel}.

    Each run is seeded and settled on a weighted summary first.  From there all runs go on
    over all rows, in shared passes, until no centre moves more than ``tol`` (relative to the
    data scale), so each final centre is the mean of its cluster.
    """
    models = [(k, s) for k in ks for s in seeds]
    centers = _starts(df, features, models, max_iter)
    costs, steps, active = {}, dict.fromkeys(models, 0), set(models)
    while active:
        stats = _lloyd_pass(df, features, {m: centers[m] for m in active})
        for m in list(active):
            new, costs[m] = centers[m].copy(), 0.0
            for c in range(m[0]):
                if (*m, c) in stats:
                    n, sse, sums = stats[(*m, c)]
                    new[c] = sums / n
                    costs[m] += sse
            steps[m] += 1
            moved = float(np.abs(new - centers[m]).max())
            if moved <= tol * (1.0 + float(np.abs(centers[m]).max())) or steps[m] >= max_iter:
                active.discard(m)
            centers[m] = new
    return {m: KMeansModel(m[0], m[1], centers[m], costs[m], steps[m]) for m in models}


def nearest_center(centers: np.ndarray, features: list[str]) -> Column:
    """0-based index of the nearest centre, as a column expression (stays in the JVM)."""
    d = [sum(((F.col(f) - F.lit(float(c[j]))) ** 2 for j, f in enumerate(features)), F.lit(0.0)) for c in centers]
    arr = F.array(*d)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def cluster_assignments(df: DataFrame, features: list[str], key: str, k: int, seeds=tuple(range(1, 11))) -> DataFrame:
    """(key, cluster) for every row, from the lowest-cost of several seeded runs."""
    fits = fit_many(df, features, [k], seeds)
    best = min(fits.values(), key=lambda m: m.cost)
    return df.select(key, nearest_center(best.centers, features).alias("cluster"))


def total_sum_of_squares(df: DataFrame, features: list[str]) -> float:
    """Sum of squared distances to the overall mean (the k = 1 cost), one aggregation."""
    row = df.agg(*[(F.var_pop(c) * F.count(c)).alias(c) for c in features]).collect()[0]
    return float(sum(row[c] or 0.0 for c in features))


def elbow(df: DataFrame, features: list[str], ks=range(1, 12), seeds=tuple(range(1, 11))) -> list[tuple[int, float]]:
    """(k, within-cluster sum of squares) for each k; all k > 1 and seeds are fitted together.

    Every run continues until its centres settle; the reported value is the
    lowest cost over the seeds.
    """
    out = [(1, total_sum_of_squares(df, features))] if 1 in ks else []
    multi = [k for k in ks if k > 1]
    if multi:
        fits = fit_many(df, features, multi, seeds)
        for k in multi:
            out.append((k, min(fits[(k, s)].cost for s in seeds)))
    return out
