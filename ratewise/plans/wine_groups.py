"""Two groups of wines with similar measurements, as hidden grape types would form them."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import session
from ratewise.functions.columns import present
from ratewise.plans.wine import MEASURES, samples, wine_table

#: Most rows that a task should hold in memory while groups are searched.
ROWS_A_TASK = 250_000


def standardized(rows: DataFrame, columns: list[str]) -> list:
    """Each column minus its mean over its sample standard deviation; 0 where it is constant."""
    stats = rows.agg(*(f(c).alias(f"{n}_{c}") for c in columns for n, f in (("mean", F.avg), ("sd", F.stddev_samp)))).first()
    return [(F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"sd_{c}"]) if stats[f"sd_{c}"] else F.lit(0.0)
            for c in columns]


def spread(rows: DataFrame, key: str, most: int = ROWS_A_TASK) -> DataFrame:
    """Stored ``rows``, dealt out anew by ``key`` if their parts hold more than ``most`` on average.

    Files are packed tightly, so a task's share of them can unfold to many times its size.
    """
    parts = -(-rows.count() // most)
    return rows.repartition(parts, key) if parts > rows.rdd.getNumPartitions() else rows


def wine_type_groups(spark: SparkSession, table_dir: str, seed: int = 1) -> DataFrame:
    """Every completely measured sample in one of two groups; group 1 has the higher fixed acidity.

    Wines that all measure the same form one group.
    """
    session.prepare(spark)
    writer = session.TableWriter(spark, "wine_type_groups")
    rows = samples(wine_table(spark, table_dir))
    for c in MEASURES:
        rows = rows.where(present(c))
    rows = writer(rows.select("x", *MEASURES), "wines")
    if rows.isEmpty():
        return rows.select("x", F.lit(1).alias("wine_group"))
    points = writer(rows.select("x", "fixed_acidity", F.array(*standardized(rows, MEASURES)).alias("point")), "points")
    features = array_to_vector("point").alias("features")
    # Run until the means stand still, so that every wine is nearest to its own group's mean.
    model = KMeans(k=2, seed=seed, maxIter=500, tol=1e-9).fit(spread(points.select("x", "point"), "x").select(features))
    points = points.select("x", "fixed_acidity", features)
    grouped = writer(model.transform(points).select("x", "fixed_acidity", "prediction"), "grouped")
    sourest = grouped.groupBy("prediction").agg(F.avg("fixed_acidity").alias("a")).orderBy(
        F.col("a").desc(), "prediction").first()["prediction"]
    return grouped.select("x", F.when(F.col("prediction") == sourest, 1).otherwise(2).alias("wine_group"))
