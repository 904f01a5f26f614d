"""How much each measurement moves the wine score while all others stay the same."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ratewise import session
from ratewise.operators.regression import least_squares
from ratewise.plans.wine import MEASURES, valid_samples, wine_table


def drivers(rows: DataFrame) -> DataFrame:
    """Coefficient, its standard error and t value, and the effect of one standard deviation, ranked."""
    fit = least_squares(rows, MEASURES, "quality")
    schema = "feature string, coefficient double, std_error double, t_value double, per_sd double, rank int"
    if fit is None:
        return rows.sparkSession.createDataFrame([(m, *[None] * 5) for m in MEASURES], schema)
    per_sd = fit.coefficient * fit.spread
    rank = np.argsort(np.argsort(-np.abs(per_sd), kind="stable")) + 1
    ratio = [c / e if e else None for c, e in zip(fit.coefficient.tolist(), fit.error.tolist())]
    return rows.sparkSession.createDataFrame(
        list(zip(MEASURES, fit.coefficient.tolist(), fit.error.tolist(), ratio, per_sd.tolist(), rank.tolist())), schema)


def wine_quality_drivers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Effect of each measurement on the score with the others held fixed, which pairwise correlations can't tell."""
    session.prepare(spark)
    return drivers(valid_samples(wine_table(spark, table_dir)))
