"""Whole-table audits across the project tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise import session
from ratewise.operators import profile

PROJECT_TABLES = ["ratings", "rating_lines", "movie_lines", "wine_samples"]


def missing_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per table and column: rows, missing cells (null, or NaN in floating columns) and a flag."""
    session.prepare(spark)
    return profile.missing_check({t: session.read_table(spark, table_dir, t) for t in PROJECT_TABLES})
