"""Least squares over any number of rows: Spark sums products, the driver solves one small system."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Fit(NamedTuple):
    """Per feature: coefficient, its standard error, and the feature's sample standard deviation."""

    coefficient: np.ndarray
    error: np.ndarray
    spread: np.ndarray


def least_squares(rows: DataFrame, features: Sequence[str], label: str) -> Fit | None:
    """Fit ``label`` on a constant and all ``features`` together; None if the fit isn't unique or leaves no freedom.

    Columns are first centred and scaled, so features of very different size
    cost no precision.
    """
    columns = [F.col(c).cast("double") for c in (*features, label)]
    first = rows.agg(F.count(F.lit(1)), *map(F.avg, columns), *map(F.stddev_samp, columns)).first()
    n, k = first[0], len(features)
    if n <= k + 1:
        return None
    mean, spread = np.array(first[1 : k + 2]), np.array(first[k + 2 :])
    if not (spread[:k] > 0).all():
        return None
    scale = np.append(spread[:k], spread[k] or 1.0)
    scaled = rows.select(*(((c - float(m)) / float(s)).alias(f"z{i}") for i, (c, m, s) in enumerate(zip(columns, mean, scale))))
    pairs = [(i, j) for i in range(k + 1) for j in range(i, k + 1)]
    sums = scaled.agg(*(F.sum(F.col(f"z{i}") * F.col(f"z{j}")) for i, j in pairs)).first()
    products = np.zeros((k + 1, k + 1))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total
    own, with_label = products[:k, :k], products[:k, k]
    if np.linalg.matrix_rank(own, tol=1e-10 * n) < k:
        return None
    inverse = np.linalg.inv(own)
    beta = inverse @ with_label
    rest = max(0.0, products[k, k] - beta @ with_label)
    error = np.sqrt(np.diag(inverse) * rest / (n - k - 1))
    return Fit(beta * scale[k] / spread[:k], error * scale[k] / spread[:k], spread[:k])
