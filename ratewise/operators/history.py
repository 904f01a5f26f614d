"""What came before a row: totals over the earlier rows of the same key.

A window over a whole key would run in one task, and one title holds a tenth of
all ratings.  So the time of each key is cut into spans.  Totals are taken inside
a span, and those of the key's earlier spans, one row each, are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def earlier_totals(rows: DataFrame, keys: Sequence[str], time: str, totals: dict[str, tuple[str, str]], own: bool = False,
                   span: int = DAY) -> DataFrame:
    """Add totals over the rows of the same ``keys`` (none: all rows) with a smaller ``time``, a whole number.

    ``totals`` maps each new column to ``(column, function)``, the function
    being ``sum`` or ``max``.  It is null where no row is earlier.  With
    ``own``, rows of the same time count too.  Null keys are keys of their own.
    """
    functions = {"sum": F.sum, "max": F.max}
    merge = {"sum": lambda a, b: F.coalesce(a + b, a, b), "max": lambda a, b: F.greatest(a, b)}
    spanned = rows.withColumn("_span", F.floor(F.col(time) / span))
    inside = Window.partitionBy(*keys, "_span").orderBy(time).rangeBetween(Window.unboundedPreceding, 0 if own else -1)
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spanned.groupBy(*keys, "_span").agg(*(functions[f](c).alias(n) for n, (c, f) in totals.items())).select(
        *(F.col(k).alias(f"_key_{k}") for k in keys), F.col("_span").alias("_at"),
        *(functions[f](n).over(before).alias(f"_before_{n}") for n, (_, f) in totals.items()))
    same = F.col("_span") == F.col("_at")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return spanned.withColumns({n: functions[f](c).over(inside) for n, (c, f) in totals.items()}).join(spans, same).withColumns(
        {n: merge[f](F.col(n), F.col(f"_before_{n}")) for n, (_, f) in totals.items()}
    ).drop("_span", "_at", *(f"_key_{k}" for k in keys), *(f"_before_{n}" for n in totals))


def in_time_slices(rows: DataFrame, time: str) -> DataFrame:
    """Rows with their ``slice`` of ``time``, a whole slice in one task.

    Slices follow each other in time and hold about equally many rows; rows of the same time share one.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile(time, [i / slices for i in range(1, slices)], 0.25 / slices))) if slices > 1 else []
    number = F.lit(0)
    if cuts:
        rows = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol=time, outputCol="slice").transform(rows)
        number = F.col("slice").cast("int")
    return rows.withColumn("slice", number).repartitionById(slices, F.col("slice"))


def earlier_counts_and_means(sliced: DataFrame, groups: dict[str, str | None], time: str, value: str) -> DataFrame:
    """Add ``<name>_n`` and ``<name>_mean`` of ``value`` over the rows with a smaller ``time`` and the same key.

    ``groups`` maps each name to its key column, or to None for all rows.  The
    rows, which come from ``in_time_slices``, stay where they are for every key.
    Only the totals of each key and slice travel, to be summed over earlier slices.
    """
    slices = int(sliced.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = sliced
    for name, key in groups.items():
        keys = [key] if key else []
        inside = Window.partitionBy("slice", *keys).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
        totals = sliced.groupBy(F.col("slice").alias("_at"), *(F.col(k).alias("_key") for k in keys)).agg(
            F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
        before = Window.partitionBy(*(["_key"] if key else [])).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        carried = totals.select("_at", *(["_key"] if key else []), F.sum("_n").over(before).alias("_before_n"),
                                F.sum("_sum").over(before).alias("_before_sum")).where("_before_n is not null")
        same = F.col("slice") == F.col("_at")
        if key:
            carried = carried.repartitionById(slices, F.col("_at"))
            same &= F.col(key).eqNullSafe(F.col("_key"))
        else:
            carried = F.broadcast(carried)  # one row for each slice
        n = F.count(F.lit(1)).over(inside) + F.coalesce("_before_n", F.lit(0))
        total = F.coalesce(F.sum(value).over(inside), F.lit(0.0)) + F.coalesce("_before_sum", F.lit(0.0))
        out = out.join(carried, same, "left").withColumns({f"{name}_n": n, f"{name}_mean": total}).withColumn(
            f"{name}_mean", F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_mean") / F.col(f"{name}_n"))
        ).drop("_at", "_key", "_before_n", "_before_sum")
    return out
