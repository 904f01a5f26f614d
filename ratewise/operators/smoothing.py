"""Local quadratic regression (LOESS) evaluated on a grid, for many series at once.

For each series of points ``(x, y)`` and grid point ``s``: ``q = floor(span * m)``,
``d`` is the distance to the q-th nearest point, weights are the tricube
``(1 - (|x - s| / d)^3)^3`` inside ``d``, and the fitted value is the weighted
least-squares quadratic at ``s``, falling to a line, then a constant, when the
points with weight do not determine it.  The 3x3 normal equations are solved
by Cramer's rule in column expressions, centred at ``s`` for stability.

Points are aggregates (one per distinct x), so each series is small; the
grid join is an equi-join on the series key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _det3(a, b, c, d, e, f, g, h, i) -> Column:
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def loess_grid(points: DataFrame, series: Sequence[str], x: str, y: str,
               n_grid: int = 80, span: float = 0.75) -> DataFrame:
    """Fitted LOESS curve per series: one row per (series, i) with ``s`` and ``fitted``."""
    series = list(series)
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *series, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    )
    stats = pts.groupBy(*series).agg(
        F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.count(F.lit(1)).alias("_m")
    )
    step = F.when(F.lit(n_grid) > 1, (F.col("_hi") - F.col("_lo")) / F.lit(max(n_grid - 1, 1))).otherwise(F.lit(0.0))
    grid = stats.select(
        *series, "_m", "_lo", step.alias("_step"), F.explode(F.sequence(F.lit(0), F.lit(n_grid - 1))).alias("i")
    ).withColumn("s", F.col("_lo") + F.col("i") * F.col("_step"))
    pairs = grid.join(pts, series).withColumn("_dist", F.abs(F.col("_x") - F.col("s")))
    at = Window.partitionBy(*series, "i")
    nearest = at.orderBy("_dist", "_x")
    q = F.greatest(F.floor(F.lit(span) * F.col("_m")), F.lit(1))
    pairs = pairs.withColumn("_rn", F.row_number().over(nearest))
    pairs = pairs.withColumn("_d", F.max(F.when(F.col("_rn") == q, F.col("_dist"))).over(at))
    u = F.col("_dist") / F.col("_d")
    w = F.when(F.col("_d") > 0, F.when(u < 1, F.pow(1 - F.pow(u, 3), 3)).otherwise(F.lit(0.0))).otherwise(
        F.when(F.col("_dist") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    )
    t = F.col("_x") - F.col("s")
    yy = F.col("_y")
    pairs = pairs.withColumn("_w", w)
    W = F.col("_w")
    sums = pairs.groupBy(*series, "i", "s").agg(
        F.sum(W).alias("S0"), F.sum(W * t).alias("S1"), F.sum(W * t * t).alias("S2"),
        F.sum(W * t * t * t).alias("S3"), F.sum(W * t * t * t * t).alias("S4"),
        F.sum(W * yy).alias("T0"), F.sum(W * t * yy).alias("T1"), F.sum(W * t * t * yy).alias("T2"),
        F.count_distinct(F.when(W > 0, F.col("_x"))).alias("_k"),
    )
    S0, S1, S2, S3, S4 = (F.col(c) for c in ("S0", "S1", "S2", "S3", "S4"))
    T0, T1, T2 = (F.col(c) for c in ("T0", "T1", "T2"))
    det = _det3(S0, S1, S2, S1, S2, S3, S2, S3, S4)
    quad = _det3(T0, S1, S2, T1, S2, S3, T2, S3, S4) / det
    lin = (T0 * S2 - S1 * T1) / (S0 * S2 - S1 * S1)
    const = T0 / S0
    fitted = (
        F.when((F.col("_k") >= 3) & (det != 0), quad)
        .when(F.col("_k") >= 2, lin)
        .when(S0 > 0, const)
    )
    return sums.select(*series, F.col("i").cast("int").alias("i"), "s", fitted.alias("fitted"))
