"""Table profiles: summaries, structure, missing values, group means, cross tabs.

Every profile scans its table once for all columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Materialize = Callable[[DataFrame, str], DataFrame]
QUARTILES = (0.25, 0.5, 0.75)
FLOAT_TYPES = (T.DoubleType, T.FloatType)


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, FLOAT_TYPES)


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    return col.isNull() | F.isnan(col) if _is_float(df, c) else col.isNull()


def summary_profile(df: DataFrame, materialize: Materialize, columns: Sequence[str] | None = None) -> DataFrame:
    """Min, quartiles, mean, max and missing count of each numeric column.

    Statistics skip null and NaN; quartiles interpolate linearly between order
    statistics at 1 + (n - 1) p.  Equal values are counted first, the counts
    are sorted over all tasks and written, and each task's share of rows tells
    where the wanted order statistics lie.
    """
    columns = list(columns or df.columns)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.when(~_missing(df, c), F.col(c).cast("double")).alias("v")) for c in columns])
    counts = df.select(F.inline(cells)).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    ordered = materialize(counts.orderBy("column_name", "v").withColumn("task", F.spark_partition_id()), "value_counts")
    present = ordered.where(F.col("v").isNotNull())
    filled = F.sum(F.when(F.col("v").isNotNull(), F.col("n")))
    totals = ordered.groupBy("column_name").agg(
        F.min("v").alias("min_value"), F.try_divide(F.sum(F.col("v") * F.col("n")), filled).alias("mean_value"),
        F.max("v").alias("max_value"), F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"),
        filled.alias("total"))
    # One row per column and task of the sort.
    shares = present.groupBy("column_name", "task").agg(F.sum("n").alias("share"))
    before = F.sum("share").over(Window.partitionBy("column_name").orderBy("task")) - F.col("share")
    shares = shares.withColumn("before", before)
    spot = F.lit(1) + (F.col("total") - 1) * F.col("p")
    spots = totals.select("column_name", "total", F.explode(F.array(*map(F.lit, QUARTILES))).alias("p")).select(
        "column_name", "p", (spot - F.floor(spot)).alias("part"), F.explode(F.array(F.floor(spot), F.ceil(spot))).alias("k"))
    spots = spots.distinct()
    inside = (F.col("k") > F.col("before")) & (F.col("k") <= F.col("before") + F.col("share"))
    wanted = spots.join(shares, "column_name").where(inside)
    # Only the tasks that hold a wanted place are counted through, each on its own.
    place = F.sum("n").over(Window.partitionBy("column_name", "task").orderBy("v"))
    placed = present.join(F.broadcast(wanted.select("column_name", "task").distinct()), ["column_name", "task"], "left_semi")
    placed = placed.withColumn("upto", place)
    found = placed.join(F.broadcast(wanted), ["column_name", "task"]).where(
        (F.col("k") - F.col("before") <= F.col("upto")) & (F.col("k") - F.col("before") > F.col("upto") - F.col("n")))
    low, high = F.min_by("v", "k"), F.max_by("v", "k")
    quartiles = found.groupBy("column_name", "p").agg((low + (high - low) * F.first("part")).alias("q"))
    wide = quartiles.groupBy("column_name").agg(
        *(F.max(F.when(F.col("p") == p, F.col("q"))).alias(name) for p, name in zip(QUARTILES, ("q1", "median", "q3"))))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(totals, "column_name", "left").join(wide, "column_name", "left").select(
        "column_name", "min_value", "q1", "median", "mean_value", "q3", "max_value",
        F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"))


def missing_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): row count, null (and NaN) cells and whether any.

    A row with column_name '*' sums the table's missing cells.  Each table is
    scanned once.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_n")] + [
            F.count_if(_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)
        ]
        total = F.lit(0)
        for i in range(len(cols)):
            total = total + F.col(f"m{i}")
        rows = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("bigint").alias("n_missing"))
              for i, c in enumerate(cols)],
            F.struct(F.lit("*").alias("column_name"), total.cast("bigint").alias("n_missing")),
        )
        parts.append(
            df.agg(*aggs).select(F.lit(name).alias("table_name"), F.col("_n").alias("n_rows"), F.inline(rows))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", "n_rows", "n_missing", (F.col("n_missing") > 0).alias("any_missing")
    )


def value_text(c: Column, is_float: bool) -> Column:
    text = c.cast("string")
    if is_float:
        text = F.when(F.isnan(c), F.lit("NaN")).otherwise(text)
    return F.when(c.isNull(), F.lit("NA")).otherwise(text)


def structure_profile(df: DataFrame, order_by: str, k: int = 5) -> DataFrame:
    """Per column: position, name, Spark type name, row count and the first ``k`` values as text.

    The first values come from the ``k`` rows with the smallest ``order_by``:
    a per-task top-k and a merge, not a sort of the table.
    """
    n_rows = df.count()
    head = df.orderBy(order_by).limit(k)
    first = head.agg(
        *[
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("_o"), value_text(F.col(c), _is_float(df, c)).alias("_v")))),
                lambda s: s["_v"],
            ).alias(f"f{i}")
            for i, c in enumerate(df.columns)
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"f{i}").alias("first_values"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return first.select(F.inline(rows), F.lit(n_rows).cast("bigint").alias("n_rows")).select(
        "position", "name", "data_type", "n_rows", "first_values"
    )


def group_mean_count(df: DataFrame, key: str | Sequence[str], measures: Mapping[str, str],
                     count_name: str = "n") -> DataFrame:
    """Mean of each measure (null and NaN skipped) and row count per key, in one pass."""
    keys = [key] if isinstance(key, str) else list(key)
    aggs = []
    for out, c in measures.items():
        v = F.col(c)
        v = F.when(~F.isnan(v), v) if _is_float(df, c) else v
        aggs.append(F.avg(v).alias(out))
    return df.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias(count_name))


def cross_tabulate(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts per (a, b) including zero cells, rows with a missing a or b left out.

    ``b`` is the label with few levels: the counts are pivoted on it (zero
    cells filled) and unpivoted back to long rows, so every observed ``a`` gets
    a row for every observed ``b``.
    """
    clean = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    counts = clean.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    levels = sorted(r[0] for r in counts.select(b).distinct().collect())
    if not levels:
        return counts.select(a, b, F.col("n").cast("bigint"))
    names = [f"_l{i}" for i in range(len(levels))]
    wide = counts.groupBy(a).pivot(b, levels).agg(F.sum("n"))
    wide = wide.toDF(a, *names).fillna(0, subset=names)
    cells = F.array(*[F.struct(F.lit(v).alias(b), F.col(nm).cast("bigint").alias("n")) for v, nm in zip(levels, names)])
    return wide.select(a, F.inline(cells))
