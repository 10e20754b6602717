"""Principal components from a correlation matrix computed in one pass.

The eigen-decomposition is of a p-by-p matrix on the driver; projecting rows
onto the components is a column expression, so scores stay on the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.moments import moments


@dataclass
class Components:
    """Principal components: feature means and population deviations, eigenvalues and unit eigenvectors."""

    features: list[str]
    mean: np.ndarray
    sd: np.ndarray
    eigenvalues: np.ndarray
    vectors: np.ndarray  # column k is component k+1

    def explained(self) -> list[tuple[int, float, float]]:
        total = float(self.eigenvalues.sum())
        ratios = self.eigenvalues / (total or 1.0)
        cumulative = np.cumsum(ratios)
        cumulative[-1] = 1.0
        return [(k + 1, float(r), float(c)) for k, (r, c) in enumerate(zip(ratios, cumulative))]

    def z(self, name: str) -> Column:
        i = self.features.index(name)
        if self.sd[i] == 0:
            return F.lit(0.0)
        return (F.col(name).cast("double") - F.lit(float(self.mean[i]))) / F.lit(float(self.sd[i]))

    def score(self, k: int, standardized: bool = False) -> Column:
        """Score on component ``k`` (1-based) from raw columns, or from z columns when ``standardized``."""
        out = F.lit(0.0)
        for i, f in enumerate(self.features):
            z = F.col(f) if standardized else self.z(f)
            out = out + F.lit(float(self.vectors[i, k - 1])) * z
        return out


def principal_components(df: DataFrame, features: list[str]) -> Components:
    """Unit eigenvectors of the features' correlation matrix, by decreasing eigenvalue.

    Each vector is signed so that its largest-magnitude loading is positive.
    Constant features get zero correlation with everything.
    """
    m = moments(df, features)
    sd = np.sqrt(np.clip(np.diag(m.cov), 0, None))
    safe = np.where(sd > 0, sd, 1.0)
    corr = m.cov / np.outer(safe, safe)
    for i in range(len(features)):
        if sd[i] == 0:
            corr[i, :] = corr[:, i] = 0.0
    values, vectors = np.linalg.eigh(corr)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    for k in range(vectors.shape[1]):
        lead = np.argmax(np.abs(vectors[:, k]))
        if vectors[lead, k] < 0:
            vectors[:, k] = -vectors[:, k]
    return Components(list(features), m.mean, sd, values, vectors)
