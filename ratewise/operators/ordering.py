"""Global order positions and argmin without a single-partition window.

A window ordered over a whole table runs in one task.  ``global_positions``
instead range-sorts the table across all tasks, tags each row with its task
and offset (``monotonically_increasing_id``), writes that, and turns per-task
row counts (one row per task, broadcast) into offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def global_positions(df: DataFrame, order: Sequence[Column], materialize: Callable[[DataFrame, str], DataFrame],
                     name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``."""
    tagged = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    stored = materialize(tagged, "sorted")
    part = F.shiftright(F.col("_id"), _ROW_BITS)
    counts = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_part", (F.sum("_c").over(Window.orderBy("_part")) - F.col("_c")).alias("_offset")
    )
    local = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        stored.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_id", "_part", "_offset")
    )


def argmin(df: DataFrame, metric: str, position: str) -> DataFrame:
    """The row with the lowest non-null ``metric``; the smallest ``position`` wins ties.

    ``orderBy().limit(1)`` becomes a per-task top-1 and a merge, never a sort
    of the whole table; an all-null metric gives no row.
    """
    return df.where(F.col(metric).isNotNull() & ~F.isnan(F.col(metric))).orderBy(
        F.col(metric).asc(), F.col(position).asc()
    ).limit(1)
