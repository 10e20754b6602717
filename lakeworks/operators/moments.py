"""First and second moments of numeric columns in two light distributed passes.

The first pass takes the column means; the second computes, inside each
task, the cross-product matrix of the centred rows with numpy (centring
first keeps the sums free of cancellation) and emits only its p(p+1)/2
entries, which Spark sums in a shuffle of that many rows.  Only a p-by-p
matrix -- the size of the model, not of the data -- reaches the driver.  Linear fits, their
standard errors, every subset of a variable selection and variance inflation
factors are all derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Row count, column means and population covariance (divisor n) of ``names``."""

    names: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray

    def index(self, cols: list[str]) -> list[int]:
        return [self.names.index(c) for c in cols]


def moments(df: DataFrame, names: list[str]) -> Moments:
    """Compute :class:`Moments` of ``names`` over the rows of ``df`` (rows must be complete)."""
    p = len(names)
    # the mean of a constant column is its value exactly, so that its deviations are zero and not rounding errors
    columns = [F.col(c).cast("double") for c in names]
    means = [F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.avg(c)).alias(f"m{i}") for i, c in enumerate(columns)]
    first = df.agg(F.count(F.lit(1)).alias("n"), *means).collect()[0]
    n = int(first["n"])
    mean = np.array([first[f"m{i}"] if first[f"m{i}"] is not None else np.nan for i in range(p)], dtype=float)
    if n == 0:
        return Moments(list(names), 0, mean, np.full((p, p), np.nan))
    upper = np.triu_indices(p)

    def partial_products(batches):
        acc = np.zeros((p, p))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float) - mean
            acc += x.T @ x
        yield pd.DataFrame({"cell": np.arange(len(upper[0]), dtype=np.int32), "value": acc[upper]})

    cols = df.select(*[F.col(c).cast("double").alias(f"d{i}") for i, c in enumerate(names)])
    sums = cols.mapInPandas(partial_products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    cov = np.zeros((p, p))
    for r in sums.collect():
        i, j = upper[0][r.cell], upper[1][r.cell]
        cov[i, j] = cov[j, i] = r.value / n
    return Moments(list(names), n, mean, cov)
