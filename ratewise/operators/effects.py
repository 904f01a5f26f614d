"""Additive mean-plus-effects models, fitted in one forward pass over ordered keys.

With training mean ``mu`` and keys k_1..k_m::

    b_j(v) = sum over training rows with k_j = v of (y - mu - b_1 - ... - b_(j-1)) / (n_v + lam)
    pred   = mu + b_1 + ... + b_m

Key order matters, one ``lam`` serves every key and ``mu`` is not shrunk;
``lam = 0`` gives plain mean residuals.  A null key value is a group of its
own, so joins use null-safe equality.

A whole grid of ``lam`` values is fitted at once: each effect table carries
one column per value, so the number of scans and shuffles depends on the
number of keys, not on the size of the grid.  The first key's sums do not
depend on ``lam``: they are aggregated once, and rows carry a sum and a count
through later steps instead of an effect for every ``lam``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.lookup import sent_if_small

Materialize = Callable[[DataFrame, str], DataFrame]


def _checkpoint(df: DataFrame, name: str) -> DataFrame:
    return df.checkpoint(eager=True)


@dataclass
class EffectModel:
    """A fitted model: the mean, the ordered keys, the grid and one table per key.

    Table ``j`` has the key column, ``n`` (training rows with that value) and
    ``b0 .. b{L-1}``, the effect for each grid value.  ``sums`` is the stored
    form of the first table: the key column, ``n`` and ``total``.
    """

    mu: float
    keys: list[str]
    lambdas: list[float]
    tables: list[DataFrame] = field(default_factory=list)
    sums: DataFrame | None = None

    def effect_column(self, i: int) -> str:
        return f"b{i}"


def grid(start: float, stop: float, step: float) -> list[float]:
    """Evenly spaced values from ``start`` to ``stop`` inclusive, free of float drift."""
    n = int(round((stop - start) / step))
    return [round(start + i * step, 12) for i in range(n + 1)]


def training_mean(train: DataFrame, label: str) -> float:
    return float(train.agg(F.avg(F.col(label).cast("double"))).first()[0])


def _attach(df: DataFrame, model: EffectModel, upto: int, how: str = "inner") -> DataFrame:
    """Join the first ``upto`` effect tables to ``df`` (null-safe on each key)."""
    out = df
    for j in range(upto):
        k = model.keys[j]
        if j == 0 and model.sums is not None:
            renamed = model.sums.select(F.col(k).alias("_k0"), F.col("n").alias("_n"), F.col("total").alias("_total"))
        else:
            renamed = model.tables[j].select(
                F.col(k).alias(f"_k{j}"),
                *[F.col(f"b{i}").alias(f"_e{j}_{i}") for i in range(len(model.lambdas))],
            )
        out = out.join(sent_if_small(renamed), F.col(k).eqNullSafe(F.col(f"_k{j}")), how).drop(f"_k{j}")
    return out


def _sum_effects(upto: int, i: int, model: EffectModel | None = None) -> Column:
    total = F.lit(0.0)
    for j in range(upto):
        from_sums = j == 0 and model is not None and model.sums is not None
        total = total + (F.col("_total") / (F.col("_n") + F.lit(model.lambdas[i])) if from_sums else F.col(f"_e{j}_{i}"))
    return total


def fit_effects(train: DataFrame, label: str, keys: Sequence[str], lambdas: Sequence[float],
                mu: float | None = None, materialize: Materialize = _checkpoint,
                fitted: Sequence[DataFrame] = ()) -> EffectModel:
    """Fit sequential (optionally shrunken) effects for every ``lam`` in ``lambdas``.

    ``fitted`` may hold tables already fitted, on the same rows, mean and
    grid, for the first keys; they are reused and only the later keys are
    aggregated.
    """
    keys = list(keys)
    lambdas = [float(x) for x in lambdas]
    if mu is None:
        mu = training_mean(train, label)
    model = EffectModel(mu=mu, keys=keys, lambdas=lambdas)
    y = F.col(label).cast("double")
    for j, k in enumerate(keys):
        if j < len(fitted):
            model.tables.append(fitted[j])
            continue
        base = _attach(train.select(*keys[: j + 1], label), model, j)
        grouped = base.groupBy(k)
        if j == 0:
            sums = grouped.agg(F.count(F.lit(1)).alias("n"), F.sum(y - F.lit(mu)).alias("total"))
            model.sums = materialize(sums, f"effect_{k}")
            effects = [(F.col("total") / (F.col("n") + F.lit(lam))).alias(f"b{i}") for i, lam in enumerate(lambdas)]
            model.tables.append(model.sums.select(k, "n", *effects))
            continue
        sums = [F.sum(y - F.lit(mu) - _sum_effects(j, i, model)).alias(f"_s{i}") for i in range(len(lambdas))]
        effects = [(F.col(f"_s{i}") / (F.col("n") + F.lit(lam))).alias(f"b{i}") for i, lam in enumerate(lambdas)]
        table = grouped.agg(F.count(F.lit(1)).alias("n"), *sums).select(k, "n", *effects)
        model.tables.append(materialize(table, f"effect_{k}"))
    return model


def predict(df: DataFrame, model: EffectModel, i: int = 0, effect_names: Sequence[str] | None = None) -> DataFrame:
    """Add one column per effect and ``pred`` = mu + effects for grid value ``i``.

    Rows with an unseen key get a null effect and a null prediction; nothing is
    clipped.
    """
    names = list(effect_names) if effect_names else [f"b_{k}" for k in model.keys]
    out = df
    for j, k in enumerate(model.keys):
        t = model.tables[j].select(F.col(k).alias(f"_k{j}"), F.col(f"b{i}").alias(names[j]))
        out = out.join(sent_if_small(t), F.col(k).eqNullSafe(F.col(f"_k{j}")), "left").drop(f"_k{j}")
    pred = F.lit(model.mu)
    for n in names:
        pred = pred + F.col(n)
    return out.withColumn("pred", pred)


def rmse_expr(label: Column, pred: Column) -> Column:
    """Root mean squared error, null when any row lacks a label or a prediction."""
    err = label.cast("double") - pred
    complete = F.count(err) == F.count(F.lit(1))
    return F.when(complete & (F.count(F.lit(1)) > 0), F.sqrt(F.avg(err * err)))


def sweep_rmse(test: DataFrame, label: str, model: EffectModel) -> DataFrame:
    """Hold-out RMSE for every grid value: one row per ``lam`` with ``rmse``.

    The test rows are joined once to every effect table and scored with one
    squared-error column per grid value; the single aggregate row is then
    turned into rows by ``explode``.
    """
    m = len(model.keys)
    scored = _attach(test.select(*model.keys, label), model, m, how="left")
    y = F.col(label)
    aggs = []
    for i in range(len(model.lambdas)):
        pred = F.lit(model.mu) + _sum_effects(m, i, model)
        aggs.append(rmse_expr(y, pred).alias(f"r{i}"))
    one = scored.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(lam).alias("lam"), F.col(f"r{i}").alias("rmse")) for i, lam in enumerate(model.lambdas)]
    )
    return one.select(F.inline(rows))


def best_lambda(sweep: DataFrame) -> DataFrame:
    """The grid row with the lowest non-null rmse, the smallest ``lam`` on ties."""
    return sweep.where(F.col("rmse").isNotNull()).orderBy("rmse", "lam").limit(1)


def effect_rows(model: EffectModel, names: Sequence[str], i: int = 0, key_type: str = "bigint") -> DataFrame:
    """The effect tables as long rows ``(effect, key_value, b, n)`` for grid value ``i``."""
    parts = []
    for j, k in enumerate(model.keys):
        parts.append(
            model.tables[j].select(
                F.lit(names[j]).alias("effect"),
                F.col(k).cast(key_type).alias("key_value"),
                F.col(f"b{i}").alias("b"),
                F.col("n").cast("bigint").alias("n"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class FoldEffects:
    """Effects fitted for every cross-validation fold at once.

    Fold ``f``'s model is fitted on the rows outside fold ``f``; ``mus[f]`` is
    its mean.  Table ``j`` has ``cvf`` (the fold whose model it belongs to),
    the key column, ``n`` and ``b0 .. b{L-1}`` like an ordinary effect table.
    """

    mus: list[float | None]
    keys: list[str]
    lambdas: list[float]
    k: int
    tables: list[DataFrame] = field(default_factory=list)


def _fold_attach(df: DataFrame, model: FoldEffects, upto: int, fold_col: str, how: str) -> DataFrame:
    """Join the first ``upto`` tables on (fold, key), null-safe on the key."""
    out = df
    for j in range(upto):
        key = model.keys[j]
        t = model.tables[j].select(
            F.col("cvf").alias(f"_f{j}"), F.col(key).alias(f"_k{j}"),
            *[F.col(f"b{i}").alias(f"_e{j}_{i}") for i in range(len(model.lambdas))],
        )
        cond = (F.col(fold_col) == F.col(f"_f{j}")) & F.col(key).eqNullSafe(F.col(f"_k{j}"))
        out = out.join(t, cond, how).drop(f"_f{j}", f"_k{j}")
    return out


def _fold_mean(mus: Sequence[float | None], fold_col: str) -> Column:
    values = [F.lit(x if x is not None else float("nan")) for x in mus]
    return F.element_at(F.array(*values), F.col(fold_col) + 1)


def fit_effects_folds(rows: DataFrame, label: str, keys: Sequence[str], lambdas: Sequence[float], k: int,
                      fold: str = "fold", materialize: Materialize = _checkpoint) -> FoldEffects:
    """Fit the sequential effects of every fold's training rows in one pass per key.

    Each row is repeated once for every fold it trains (``cvf``, the ``k - 1``
    folds other than its own) inside the scan's stage, so one aggregation per
    key, grouped by (``cvf``, key) and partially aggregated before the
    shuffle, fits all folds.  The aggregate stays narrow (a count and one sum
    per grid value) and inside whole-stage code generation.
    """
    keys, lambdas = list(keys), [float(x) for x in lambdas]
    parts = {r[fold]: (r["s"], r["n"]) for r in rows.groupBy(fold).agg(
        F.sum(F.col(label).cast("double")).alias("s"), F.count(F.lit(1)).alias("n")).collect()}
    total_s = sum(s for s, _ in parts.values())
    total_n = sum(n for _, n in parts.values())
    mus: list[float | None] = []
    for f in range(k):
        s_f, n_f = parts.get(f, (0.0, 0))
        mus.append((total_s - s_f) / (total_n - n_f) if total_n > n_f else None)
    model = FoldEffects(mus=mus, keys=keys, lambdas=lambdas, k=k)
    y = F.col(label).cast("double")
    train = rows.select(*keys, label, F.col(fold).alias("_own")).withColumn(
        "cvf", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    ).where(F.col("cvf") != F.col("_own"))
    mu = _fold_mean(mus, "cvf")
    for j, key in enumerate(keys):
        base = _fold_attach(train, model, j, "cvf", "inner")
        sums = [F.sum(y - mu - _sum_effects(j, i)).alias(f"_s{i}") for i in range(len(lambdas))]
        grouped = base.groupBy("cvf", key).agg(F.count(F.lit(1)).alias("n"), *sums)
        effects = [(F.col(f"_s{i}") / (F.col("n") + F.lit(lam))).alias(f"b{i}") for i, lam in enumerate(lambdas)]
        model.tables.append(materialize(grouped.select("cvf", key, "n", *effects), f"fold_effect_{key}"))
    return model


def score_folds(rows: DataFrame, label: str, model: FoldEffects, fold: str = "fold") -> DataFrame:
    """Out-of-fold predictions: each row scored by its own fold's model, for every grid value.

    Inner joins keep only rows whose every key value occurs in their fold's
    training rows.  The result has ``fold``, the label and ``pred``, an array
    with one prediction per grid value.
    """
    m = len(model.keys)
    attached = _fold_attach(rows.select(*model.keys, label, fold), model, m, fold, "inner")
    mu = _fold_mean(model.mus, fold)
    preds = [mu + _sum_effects(m, i) for i in range(len(model.lambdas))]
    return attached.select(fold, F.col(label).cast("double").alias(label), F.array(*preds).alias("pred"))
