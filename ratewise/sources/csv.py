"""Headered CSV with inferred types and normalized column names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def snake_case(name: str) -> str:
    """Lower snake case: dots and other separators become underscores (``pH`` gives ``ph``)."""
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_")
    return s.lower()


def read_csv_normalized(spark: SparkSession, path: str, blank_name: str = "x", null_value: str = "NA") -> DataFrame:
    """Read CSV with a header and inferred types; names become snake case.

    An unnamed first column (a row number) is named ``blank_name`` and held as
    bigint; ``NA`` reads as null and ``NaN`` as NaN.  Type inference costs an
    extra pass over the files; pass a schema in production loads.
    """
    raw = (
        spark.read.option("header", "true").option("inferSchema", "true").option("nullValue", null_value)
        .option("nanValue", "NaN").csv(path)
    )
    names = []
    for i, c in enumerate(raw.columns):
        bare = c.strip()
        names.append(blank_name if (not bare or (i == 0 and re.fullmatch(r"_c0", bare))) else snake_case(bare))
    df = raw.toDF(*names)
    if isinstance(df.schema[blank_name].dataType, (T.IntegerType, T.LongType, T.ShortType)):
        df = df.withColumn(blank_name, F.col(blank_name).cast("bigint"))
    return df
