"""How much group means truly vary, apart from noise: variance components of highest likelihood.

With residuals ``b_v + noise`` in group ``v``, the likelihood depends on the rows
only through their number, sum and sum of squares per group, and on the groups
only through totals per group size.  So Spark reduces any number of rows to one
row per group size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_sums(rows: DataFrame, key: str, residual: str) -> DataFrame:
    """``key, n, total, squares`` of ``residual`` in each group; null is a group."""
    r = F.col(residual)
    return rows.groupBy(key).agg(F.count(r).alias("n"), F.sum(r).alias("total"), F.sum(r * r).alias("squares"))


def likeliest(n: np.ndarray, groups: np.ndarray, between: np.ndarray, within: float) -> tuple[float, float]:
    """Variances of effect and noise from ``groups`` groups of ``n`` rows each.

    ``between`` sums n times the squared mean over these groups, and ``within``
    the squared deviations from group means over all rows.  For a given ratio of
    the two variances the best noise follows, so only the ratio is searched:
    coarsely over many magnitudes, then by halving where the slope changes sign.
    """
    rows = float((n * groups).sum())
    if not rows or not within + between.sum():
        return 0.0, 0.0
    if within <= 1e-12 * between.sum():  # nothing varies within groups, so all variation is the effect's
        return float((between / n).sum() / groups.sum()), 0.0

    def noise(ratio: float) -> float:
        return (within + (between / (1 + n * ratio)).sum()) / rows

    def height(ratio: float) -> float:
        return -rows * np.log(noise(ratio)) - (groups * np.log1p(n * ratio)).sum()

    def slope(ratio: float) -> float:
        return (between * n / (1 + n * ratio) ** 2).sum() / noise(ratio) - (groups * n / (1 + n * ratio)).sum()

    ratios = np.concatenate([[0.0], np.logspace(-12, 9, 841)])
    best = int(np.argmax([height(r) for r in ratios]))
    if best == 0 and slope(0.0) <= 0:
        return 0.0, float(noise(0.0))
    low, high = ratios[max(best - 1, 0)], ratios[min(best + 1, len(ratios) - 1)]
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return float(low * noise(low)), float(noise(low))


def components(groups: DataFrame) -> tuple[float, float]:
    """Variances of effect and noise from the result of ``group_sums``."""
    sizes = groups.where("n > 0").groupBy("n").agg(
        F.count(F.lit(1)).alias("groups"), F.sum(F.col("total") * F.col("total") / F.col("n")).alias("between"),
        F.sum("squares").alias("squares")).toPandas()
    n, count, between = (sizes[c].to_numpy(float) for c in ("n", "groups", "between"))
    return likeliest(n, count, between, max(0.0, float(sizes["squares"].sum() - between.sum())))
