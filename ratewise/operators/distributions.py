"""Distribution statistics per group: points, box statistics, outliers, densities.

Inputs are long tables ``(group..., value)``.  Per-group statistics are one
aggregation; the few group rows (measures x scores) are broadcast back to the
values, so each statistic costs one or two passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import present


def present_values(long: DataFrame, value: str) -> DataFrame:
    return long.where(present(value))


def point_counts(long: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Distinct (group, value) points with their row counts; null and NaN left out."""
    return present_values(long, value).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))


def quartiles(long: DataFrame, groups: Sequence[str], value: str, approx_accuracy: int | None = None) -> DataFrame:
    """n, q1, median, q3 and the 1.5 IQR fences per group.

    Exact quartiles use ``percentile`` (one counter per distinct value, right
    for fixed-precision measurements); with ``approx_accuracy`` a quantile
    sketch with rank error 1/accuracy is used instead.
    """
    v = F.col(value).cast("double")
    q = (F.percentile(v, [0.25, 0.5, 0.75]) if approx_accuracy is None
         else F.percentile_approx(v, [0.25, 0.5, 0.75], approx_accuracy))
    stats = present_values(long, value).groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    iqr = F.col("q3") - F.col("q1")
    return stats.select(
        *groups, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    ).withColumns({"lower_fence": F.col("q1") - 1.5 * iqr, "upper_fence": F.col("q3") + 1.5 * iqr})


def box_stats(long: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts per group.

    Whiskers reach the most extreme values inside the fences and never end
    inside the box; outliers lie strictly outside the fences.
    """
    q = quartiles(long, groups, value)
    v = F.col(value)
    joined = present_values(long, value).join(F.broadcast(q), list(groups))
    extra = joined.groupBy(*groups).agg(
        F.min(F.when((v >= F.col("lower_fence")) & (v <= F.col("q1")), v)).alias("lower_whisker"),
        F.max(F.when((v <= F.col("upper_fence")) & (v >= F.col("q3")), v)).alias("upper_whisker"),
        F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("n_outliers"),
    )
    out = q.join(extra, list(groups))
    return out.select(
        *groups, "n", "q1", "median", "q3", "lower_fence", "upper_fence",
        F.coalesce("lower_whisker", "q1").alias("lower_whisker"),
        F.coalesce("upper_whisker", "q3").alias("upper_whisker"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )


def box_outliers(long: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Rows strictly outside their group's fences, with ``side`` 'low' or 'high'."""
    q = quartiles(long, groups, value).select(*groups, "lower_fence", "upper_fence")
    v = F.col(value)
    joined = present_values(long, value).join(F.broadcast(q), list(groups))
    side = F.when(v < F.col("lower_fence"), F.lit("low")).when(v > F.col("upper_fence"), F.lit("high"))
    return joined.withColumn("side", side).where(F.col("side").isNotNull()).drop("lower_fence", "upper_fence")


def grouped_density(long: DataFrame, measure: str, group: str, value: str, order: str,
                    n_grid: int = 512, min_size: int = 3) -> DataFrame:
    """Gaussian kernel density per (measure, group) on a shared grid per measure.

    Group bandwidth ``0.9 min(sd, IQR/1.34) n^-0.2`` (zero spread falls back to
    sd, then |value of the row with smallest ``order``|, then 1); each measure
    uses the mean of its groups' bandwidths on ``n_grid`` points from
    min - 3h to max + 3h.  Kernels are summed exactly over the distinct values
    of each group, joined to the measure's grid (``n_grid`` rows per measure).
    """
    vals = present_values(long, value)
    v = F.col(value).cast("double")
    stats = vals.groupBy(measure, group).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(v).alias("sd"),
        F.percentile(v, [0.25, 0.75]).alias("_q"),
        F.min(v).alias("lo"),
        F.max(v).alias("hi"),
        F.min_by(v, F.col(order)).alias("first_value"),
    ).where(F.col("n") >= min_size)
    iqr = F.col("_q")[1] - F.col("_q")[0]
    spread = F.least(F.col("sd"), iqr / 1.34)
    spread = F.when(spread > 0, spread).when(F.col("sd") > 0, F.col("sd")).when(
        F.abs("first_value") > 0, F.abs("first_value")).otherwise(F.lit(1.0))
    bw = stats.withColumn("bw", 0.9 * spread * F.pow(F.col("n").cast("double"), -0.2))
    per_measure = bw.groupBy(measure).agg(
        F.avg("bw").alias("h"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    step = (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(n_grid - 1)
    grid = per_measure.select(
        measure, "h", (F.col("lo") - 3 * F.col("h")).alias("start"), step.alias("step"),
        F.explode(F.sequence(F.lit(0), F.lit(n_grid - 1))).alias("i"),
    ).withColumn("t", F.col("start") + F.col("i") * F.col("step"))
    counts = vals.join(bw.select(measure, group, "n"), [measure, group]).groupBy(measure, group, value, "n").agg(
        F.count(F.lit(1)).alias("c")
    )
    pairs = counts.join(F.broadcast(grid.select(measure, "h", "i", "t")), measure)
    z = (F.col("t") - F.col(value)) / F.col("h")
    kernel = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = pairs.groupBy(measure, group, "i", "t").agg(
        (F.sum(F.col("c") * kernel) / (F.first("n") * F.first("h"))).alias("density")
    )
    return dens.select(measure, group, F.col("i").cast("int").alias("i"), "t", "density")
