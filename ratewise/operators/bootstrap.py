"""Intervals by resampling, in one pass over the rows.

Drawing as many rows as there are, with replacement, takes each row about a
Poisson-distributed number of times.  So every row gets such a count for each of
many replicates, and only the replicates' sums leave a task.  The counts follow
from a hash of the row's key, and errors are summed as whole numbers, so the
result does not depend on how rows are spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLICATES = 2000
#: Steps per unit of squared error.
FINE = 1 << 20
ROWS_AT_ONCE = 1024


def poisson_counts(keys: np.ndarray, replicates: int) -> np.ndarray:
    """How often each key (rows) is drawn in each replicate (columns): Poisson numbers with mean 1."""
    chance = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    table = np.searchsorted(chance, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)
    h = keys.astype(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift in (30, 27):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return table[(h ^ (h >> np.uint64(31))) >> np.uint64(48)]


def resampled_sums(rows: DataFrame, key: Column, squares: Sequence[Column], replicates: int) -> DataFrame:
    """Per ``replicate``: ``sums``, the number of rows drawn and the drawn sum of each of ``squares`` in steps of 1 / ``FINE``."""
    names = [f"s{i}" for i in range(len(squares) + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((replicates, len(names)))
        for batch in batches:
            keys = batch.column(0).to_numpy()
            values = np.stack([np.ones(len(keys)), *(c.to_numpy() for c in batch.columns[1:])], axis=1)
            for start in range(0, len(keys), ROWS_AT_ONCE):
                part = slice(start, start + ROWS_AT_ONCE)
                sums += poisson_counts(keys[part], replicates).T @ values[part]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(replicates), pa.int32()), *(pa.array(s.astype(np.int64)) for s in sums.T)],
            names=["replicate", *names])

    steps = [F.round(s * FINE).cast("long").alias(f"q{i}") for i, s in enumerate(squares)]
    drawn = rows.select(key.alias("key"), *steps).mapInArrow(run, "replicate int, " + ", ".join(f"{n} long" for n in names))
    return drawn.groupBy("replicate").agg(F.array(*(F.sum(n) for n in names)).alias("sums"))


def rmse_differences(rows: DataFrame, errors: dict[int, Column], key: Sequence[str], seed: int, level: float = 0.95,
                     replicates: int = REPLICATES) -> DataFrame:
    """For every two of ``errors``: ``a, b``, ``diff`` (RMSE of ``a`` less that of ``b``) and its interval ``lower, upper``.

    ``key`` names the columns that tell rows apart.  Without rows, or where an
    error is null, the differences concerned are null.
    """
    pairs = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(i).alias("i"), F.lit(j).alias("j"))
                      for (i, a), (j, b) in combinations(enumerate(errors, 1), 2)))
    complete = rows.where(F.greatest(*(e.isNull().cast("int") for e in errors.values())) == 0)
    sums = resampled_sums(complete, F.xxhash64(F.lit(seed), *key), [e * e for e in errors.values()], replicates)
    rmse = lambda i: F.sqrt(F.get("sums", F.col(f"p.{i}")) / F.get("sums", F.lit(0)) / FINE)
    tail = (1 - level) / 2
    ends = sums.where("sums[0] > 0").select(F.explode(pairs).alias("p"), "sums").groupBy("p.a", "p.b").agg(
        F.percentile(rmse("i") - rmse("j"), F.array(F.lit(tail), F.lit(1 - tail))).alias("ends"))
    whole = rows.agg(F.array(F.lit(None).cast("double"), *(
        F.when(F.count(e) == F.count(F.lit(1)), F.sqrt(F.avg(e * e))) for e in errors.values())).alias("rmse"))
    diff = F.round(F.get("rmse", F.col("p.i")) - F.get("rmse", F.col("p.j")), 12).alias("diff")
    known = F.col("diff").isNotNull()
    return whole.select(F.explode(pairs).alias("p"), "rmse").select("p.a", "p.b", diff).join(ends, ["a", "b"], "left").select(
        "a", "b", "diff", F.when(known, F.col("ends")[0]).alias("lower"), F.when(known, F.col("ends")[1]).alias("upper"))
