"""Learned taste, recommendations and wine groups keep their laws."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise import session
from ratewise.functions.columns import present
from ratewise.plans import wine, wine_groups
from ratewise.plans.ratings import ratings_table, valid_ratings

TABLES = ["sf0.001", "odd"]


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("tables", TABLES)
def test_wines_lie_nearest_to_their_own_group(spark, tables):
    groups = wine_groups.wine_type_groups(spark, folder(tables))
    rows = wine.samples(wine.wine_table(spark, folder(tables)))
    for c in wine.MEASURES:
        rows = rows.where(present(c))
    table = rows.join(groups, "x").toPandas()
    assert len(table) == rows.count()
    points = table[wine.MEASURES].to_numpy(float)
    points = (points - points.mean(0)) / points.std(0, ddof=1)
    group = table["wine_group"].to_numpy()
    means = np.stack([points[group == g].mean(0) for g in (1, 2)])
    nearest = 1 + np.linalg.norm(points[:, None] - means, axis=2).argmin(1)
    assert np.mean(nearest != group) <= 0.001
    assert table.groupby("wine_group")["fixed_acidity"].mean().diff().iloc[-1] < 0


def test_many_rows_in_one_small_file_are_dealt_out(spark, tmp_path):
    spark.range(10_000).withColumn("same", F.lit(1.0)).coalesce(1).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    held = wine_groups.spread(rows, "id", 1000).groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert held[0] == 10_000 and held[1] < 1500
    assert wine_groups.spread(rows, "id") is rows
