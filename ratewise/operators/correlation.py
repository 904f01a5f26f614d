"""Midranks and Spearman rank correlation over pairwise-complete rows.

Rows are never paired with each other.  Per column pair, the rows with both
values present are counted by their distinct pairs of values: first among many
rows of a task at once, then over all tasks.  Midranks per pair and column come
from running sums over the distinct values, and the correlation of midranks is a
weighted sum over the distinct value pairs.  Columns with fixed precision keep
the distinct-value tables small whatever the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import present

#: Rows of a task whose pairs of values are counted together.
COUNTED_TOGETHER = 1 << 19
PAIR_SCHEMA = "pos_a int, pos_b int, va double, vb double, c long"


def midranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and distinct present value: count ``n`` and ``midrank`` (ties share the mean position)."""
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                           for c in columns]))
    ).where(present("value"))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("midrank", F.sum("n").over(w) - (F.col("n") - 1) / 2.0)


def value_pairs(columns: Sequence[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For every two of ``columns`` (positions from 1): the distinct pairs of values, and how many rows have each.

    Rows where either value is NaN are left out.
    """
    coded = []
    for values in columns:
        known = ~np.isnan(values)
        distinct, code = np.unique(values[known] + 0.0, return_inverse=True)  # -0.0 becomes 0.0
        place = np.full(len(values), len(distinct))  # the last code stands for NaN
        place[known] = code
        coded.append((distinct, place))
    for (i, (left, a)), (j, (right, b)) in combinations(enumerate(coded, 1), 2):
        width = len(right) + 1
        pair = a * width + b
        if (len(left) + 1) * width <= 4 * len(pair):
            count = np.bincount(pair)
            pair = np.flatnonzero(count)
            count = count[pair]
        else:
            pair, count = np.unique(pair, return_counts=True)
        a_code, b_code = np.divmod(pair, width)
        both = (a_code < len(left)) & (b_code < len(right))
        yield i, j, left[a_code[both]], right[b_code[both]], count[both]


def _pair_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column pair and distinct pair of present values: the number ``c`` of rows."""

    def count(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows)
        for i, j, va, vb, c in value_pairs([column.to_numpy() for column in table.columns]):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(c), i), pa.int32()), pa.array(np.full(len(c), j), pa.int32()),
                 pa.array(va), pa.array(vb), pa.array(c, pa.int64())], names=["pos_a", "pos_b", "va", "vb", "c"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= COUNTED_TOGETHER:
                yield from count(held)
                held, size = [], 0
        if size:
            yield from count(held)

    # A missing value travels as NaN.
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(f"v{i}") for i, c in enumerate(columns)]
    return df.select(*numbers).mapInArrow(run, PAIR_SCHEMA).groupBy("pos_a", "pos_b", "va", "vb").agg(F.sum("c").alias("c"))


def _ranked(counts: DataFrame, v: str, r: str) -> DataFrame:
    marg = counts.groupBy("pos_a", "pos_b", v).agg(F.sum("c").alias("_m"))
    w = Window.partitionBy("pos_a", "pos_b").orderBy(v).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marg.select("pos_a", "pos_b", v, (F.sum("_m").over(w) - (F.col("_m") - 1) / 2.0).alias(r))


def spearman(df: DataFrame, columns: Sequence[str],
             materialize: Callable[[DataFrame, str], DataFrame] = lambda table, name: table) -> DataFrame:
    """Spearman rho and pair count for every ordered pair of ``columns`` (diagonal included).

    Each pair uses the rows where both values are present; rho is null for a
    constant column or fewer than two rows.  ``materialize`` can store the counts
    of value pairs, which ranks and moments read several times.
    """
    columns = list(columns)
    df = materialize(df.select(*columns), "rows")
    counts = materialize(_pair_counts(df, columns), "pair_counts")
    ranked = counts.join(_ranked(counts, "va", "ra"), ["pos_a", "pos_b", "va"]).join(
        _ranked(counts, "vb", "rb"), ["pos_a", "pos_b", "vb"]
    )
    sizes = counts.groupBy("pos_a", "pos_b").agg(F.sum("c").alias("n"))
    centred = ranked.join(F.broadcast(sizes), ["pos_a", "pos_b"]).withColumn("_m", (F.col("n") + 1) / 2.0)
    da = F.col("ra") - F.col("_m")
    db = F.col("rb") - F.col("_m")
    moments = centred.groupBy("pos_a", "pos_b").agg(
        F.first("n").alias("n"),
        F.sum(F.col("c") * da * db).alias("sab"),
        F.sum(F.col("c") * da * da).alias("saa"),
        F.sum(F.col("c") * db * db).alias("sbb"),
    )
    rho = F.when((F.col("n") >= 2) & (F.col("saa") > 0) & (F.col("sbb") > 0),
                 F.col("sab") / F.sqrt(F.col("saa") * F.col("sbb")))
    lower = moments.select("pos_a", "pos_b", "n", rho.alias("rho"))
    upper = lower.select(F.col("pos_b").alias("pos_a"), F.col("pos_a").alias("pos_b"), "n", "rho")

    diag_aggs = []
    for i, c in enumerate(columns):
        v = F.when(present(c), F.col(c).cast("double"))
        diag_aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    one = df.agg(*diag_aggs)
    diag = one.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("pos_a"), F.lit(i + 1).alias("pos_b"), F.col(f"n{i}").alias("n"),
                 F.when((F.col(f"n{i}") >= 2) & (F.col(f"hi{i}") > F.col(f"lo{i}")), F.lit(1.0)).alias("rho"))
        for i in range(len(columns))
    ])))
    found = lower.unionByName(upper).unionByName(diag)
    names = F.array(*[F.lit(c) for c in columns])
    spark: SparkSession = df.sparkSession
    k = len(columns)
    every = spark.range(k * k).select(
        (F.col("id") / k).cast("int").alias("_a"), (F.col("id") % k).cast("int").alias("_b")
    ).select((F.col("_a") + 1).alias("pos_a"), (F.col("_b") + 1).alias("pos_b"))
    out = every.join(found, ["pos_a", "pos_b"], "left")
    return out.select(
        F.element_at(names, F.col("pos_a")).alias("col_a"), F.element_at(names, F.col("pos_b")).alias("col_b"),
        F.col("pos_a").cast("int"), F.col("pos_b").cast("int"), "rho",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def t_test_p(rho: Column, n: Column, diagonal: Column) -> Column:
    """Two-sided p-value of Student's t for a correlation on n - 2 degrees of freedom.

    p = I(1 - rho^2; (n - 2)/2, 1/2), the regularized incomplete beta function,
    evaluated in the JVM by Apache Commons Math.  Null on the diagonal, for a
    null rho and for n < 3.
    """
    df_ = (n - 2).cast("double")
    x = F.greatest(F.lit(0.0), F.lit(1.0) - rho * rho)
    beta = F.call_function(
        "reflect", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x, df_ / 2.0, F.lit(0.5),
    ).cast("double")
    ok = rho.isNotNull() & (n >= 3) & ~diagonal
    return F.when(ok, F.when(F.abs(rho) >= 1.0, F.lit(0.0)).otherwise(beta))
