"""Seeded, exact, stratified splits and folds.

A row's place in its stratum comes from a seeded 64-bit hash of its key
columns, so the choice is a fixed function of the seed and the row's values,
independent of partitioning and row order.  Ranking a whole stratum with one
window would put it in one task, so ranks are built in two levels instead: the
hash's top 16 bits name a bucket, per-(stratum, bucket) counts become offsets
(at most 4 x 65,536 rows, broadcast), and rows are ranked only within their
bucket, which spreads the work over all tasks whatever the label skew.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16
QUARTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)


def quantile_breaks(df: DataFrame, label: str, probs=QUARTILE_PROBS) -> list[float]:
    """Distinct exact quantiles (linear interpolation) of ``label``, ascending.

    ``percentile`` keeps a count per distinct value, which suits a label with
    few distinct values such as a star rating or a score.
    """
    row = df.agg(F.percentile(F.col(label).cast("double"), list(probs)).alias("q")).first()
    qs = row["q"] or []
    return sorted({float(q) for q in qs if q is not None})


def stratum_of(label: Column, breaks: list[float]) -> Column:
    """1-based stratum between consecutive breaks, right-closed, lowest closed both sides."""
    if len(breaks) <= 1:
        return F.when(label.isNotNull(), F.lit(1))
    expr = None
    for i, b in enumerate(breaks[1:], start=1):
        cond = label <= F.lit(b)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def seeded_hash(seed: int, cols: list[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def stratified_rank(df: DataFrame, label: str, seed: int, key_cols: list[str],
                    probs=QUARTILE_PROBS) -> DataFrame:
    """Add ``stratum``, ``n_stratum`` and ``rank`` (1-based, in seeded-hash order)."""
    breaks = quantile_breaks(df, label, probs)
    h = seeded_hash(seed, key_cols)
    staged = df.withColumns(
        {
            "stratum": stratum_of(F.col(label), breaks),
            "_h": h,
        }
    ).withColumn("_bucket", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))
    counts = staged.groupBy("stratum", "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    by_bucket = Window.partitionBy("stratum").orderBy("_bucket")
    whole = Window.partitionBy("stratum")
    offsets = counts.select(
        "stratum",
        "_bucket",
        (F.sum("_c").over(by_bucket) - F.col("_c")).alias("_offset"),
        F.sum("_c").over(whole).alias("n_stratum"),
    )
    in_bucket = Window.partitionBy("stratum", "_bucket").orderBy("_h", *key_cols)
    ranked = staged.join(F.broadcast(offsets), ["stratum", "_bucket"]).withColumn(
        "rank", F.col("_offset") + F.row_number().over(in_bucket)
    )
    return ranked.drop("_h", "_bucket", "_offset")


def ceil_share(n: Column, p: float) -> Column:
    """ceil(n * p) in exact decimal arithmetic, so 0.1 * 30 gives 3, not 4."""
    share = F.lit(Decimal(repr(p)))
    return F.ceil(n.cast("decimal(38,0)") * share).cast("bigint")


def stratified_select(df: DataFrame, label: str, p: float, seed: int,
                      key_cols: list[str], probs=QUARTILE_PROBS) -> DataFrame:
    """Select exactly ceil(p * n_s) rows of every quantile stratum of ``label``.

    Adds ``stratum`` and ``selected``; the key columns must identify a row.
    Rows are taken in seeded-hash order up to a last one per stratum.  Counts per
    bucket tell where it lies, so only the rows of that bucket are ranked.
    """
    breaks = quantile_breaks(df, label, probs)
    staged = df.withColumns({"stratum": stratum_of(F.col(label), breaks), "_h": seeded_hash(seed, key_cols)}).where(
        F.col("stratum").isNotNull())
    bucket = F.shiftright(F.col("_h"), 64 - BUCKET_BITS)
    counts = staged.groupBy("stratum", bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_c"))
    whole = Window.partitionBy("stratum")
    wanted = ceil_share(F.sum("_c").over(whole), p) - F.sum("_c").over(whole.orderBy("_bucket")) + F.col("_c")
    ends = counts.select("stratum", "_bucket", "_c", wanted.alias("_rank")).where(F.col("_rank").between(1, F.col("_c")))
    order = F.struct("_h", *key_cols)
    ranked = staged.withColumn("_bucket", bucket).join(F.broadcast(ends), ["stratum", "_bucket"]).select(
        "stratum", "_rank", order.alias("_last"),
        F.row_number().over(whole.orderBy("_h", *key_cols)).alias("_place"))
    # One row per stratum.
    last = ranked.where(F.col("_place") == F.col("_rank")).select("stratum", "_last")
    last = df.sparkSession.createDataFrame(last.collect(), last.schema)
    return staged.join(F.broadcast(last), "stratum", "left").withColumn(
        "selected", F.coalesce(order <= F.col("_last"), F.lit(False))).select(*df.columns, "stratum", "selected")


def stratified_folds(df: DataFrame, label: str, k: int, seed: int,
                     key_cols: list[str], probs=QUARTILE_PROBS) -> DataFrame:
    """Assign ``fold`` in 0..k-1 round-robin over the seeded order within each stratum.

    Fold sizes within a stratum differ by at most one.
    """
    ranked = stratified_rank(df, label, seed, key_cols, probs)
    return ranked.withColumn("fold", ((F.col("rank") - 1) % k).cast("int")).drop("rank", "n_stratum")


def return_unseen_to_training(df: DataFrame, candidate: Column, keys: list[str]) -> DataFrame:
    """Side per row: candidates go to the hold-out only when each key value occurs among non-candidates.

    Only the candidates are joined, against the distinct key values of the
    rest; the key sets are aggregated map-side, and adaptive execution
    broadcasts them when their runtime size is small and splits the partitions
    of a hot key otherwise.
    """
    flagged = df.withColumn("_cand", candidate)
    rest = flagged.filter(~F.col("_cand"))
    cands = flagged.filter(F.col("_cand"))
    for i, k in enumerate(keys):
        seen = rest.select(k).where(F.col(k).isNotNull()).distinct().withColumn(f"_seen{i}", F.lit(True))
        cands = cands.join(seen, k, "left")
    covered = F.lit(True)
    for i in range(len(keys)):
        covered = covered & F.col(f"_seen{i}").isNotNull()
    cands = cands.withColumn("side", F.when(covered, F.lit("holdout")).otherwise(F.lit("training")))
    cands = cands.drop(*[f"_seen{i}" for i in range(len(keys))])
    out = rest.withColumn("side", F.lit("training")).unionByName(cands)
    return out.drop("_cand")


def keep_seen(df: DataFrame, reference: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose value of each key, separately, occurs in ``reference``.

    One semi join per key (not one composite-key join); doubles must match exactly.
    """
    out = df
    for k in keys:
        out = out.join(reference.select(k).distinct(), k, "left_semi")
    return out


def drop_natural_matches(df: DataFrame, other: DataFrame) -> DataFrame:
    """Rows of ``df`` with no row of ``other`` equal on all shared columns, nulls matching nulls."""
    shared = [c for c in df.columns if c in other.columns]
    o = other.select(*[F.col(c).alias(f"_o_{c}") for c in shared]).distinct()
    cond = None
    for c in shared:
        e = F.col(c).eqNullSafe(F.col(f"_o_{c}"))
        cond = e if cond is None else cond & e
    return df.join(o, cond, "left_anti")
