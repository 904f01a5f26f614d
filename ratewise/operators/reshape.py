"""Reshaping and encoding: wide to long, categorical levels, feature arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.ordering import global_positions


def wide_to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "analysis",
                 value: str = "results", position: str | None = "analysis_pos") -> DataFrame:
    """Melt ``values`` into (name, value) rows, keeping ``ids``; nulls and NaN stay.

    ``unpivot`` is an ``Expand`` inside the scan stage: no shuffle.
    """
    long = df.unpivot(list(ids), list(values), name, value)
    if position:
        order = F.array(*[F.lit(v) for v in values])
        long = long.withColumn(position, F.array_position(order, F.col(name)).cast("int"))
    return long


def encode_fixed_levels(c: Column, levels: Sequence[str]) -> tuple[Column, Column]:
    """(level text, 1-based code) for values in ``levels``; anything else is null."""
    text = c.cast("string")
    code = F.array_position(F.array(*[F.lit(v) for v in levels]), text)
    code = F.when(code > 0, code.cast("int"))
    return F.when(code.isNotNull(), text), code


def encode_seen_levels(df: DataFrame, value: str, order: str,
                       materialize: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Dense 1-based codes for the distinct values of ``value`` in order of first appearance.

    First appearances are a map-side-combined ``min``; the dense numbering is a
    distributed sort with per-task offsets, not a single-task window.
    """
    first = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.min(order).alias(f"first_{order}"))
    numbered = global_positions(first, [F.col(f"first_{order}").asc(), F.col(value).asc()], materialize, "level")
    return numbered.withColumn("level", F.col("level").cast("int"))


def feature_array(columns: Sequence[str]) -> Column:
    """The columns as one ordered ``array<double>``; null and NaN keep their position."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def assemble_vector(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """MLlib feature vector of ``columns`` (rows with missing values are kept as NaN)."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="keep").transform(df)
