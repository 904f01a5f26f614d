"""Fold-parallel effect fits equal one plain fit per fold."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ratewise.operators import effects, split
from ratewise.plans import wine


def fold_by_fold(rows, label, keys, lambdas, k):
    """Brute force: fit each fold's training rows on their own and score the fold."""
    out = {}
    for f in range(k):
        train = rows.where(F.col("fold") != f)
        if train.count() == 0:
            continue
        test = split.keep_seen(rows.where(F.col("fold") == f), train, keys)
        model = effects.fit_effects(train, label, keys, lambdas, materialize=lambda df, _: df.cache())
        tables = [{r[key]: r for r in model.tables[j].collect()} for j, key in enumerate(keys)]
        for r in test.collect():
            preds = [model.mu + sum(tables[j][r[key]][f"b{i}"] for j, key in enumerate(keys))
                     for i in range(len(lambdas))]
            out.setdefault(f, []).append((r[label], preds))
    return out


def fold_parallel(rows, label, keys, lambdas, k):
    model = effects.fit_effects_folds(rows, label, keys, lambdas, k, materialize=lambda df, _: df)
    out = {}
    for r in effects.score_folds(rows, label, model).collect():
        out.setdefault(r["fold"], []).append((r[label], list(r["pred"])))
    return out


def same(a, b):
    assert sorted(a) == sorted(b)
    for f in a:
        x = sorted(a[f], key=lambda t: (t[0], [round(v, 9) for v in t[1]]))
        y = sorted(b[f], key=lambda t: (t[0], [round(v, 9) for v in t[1]]))
        assert len(x) == len(y)
        for (ya, pa), (yb, pb) in zip(x, y):
            assert ya == yb
            assert pa == pytest.approx(pb, abs=1e-9)


def test_small_table_with_unseen_keys(spark):
    # Made-up rows: fold 2 holds the only "c" and the only 30, so its rows are never scored.
    rows = spark.createDataFrame(
        [(0, "a", 10, 5.0), (0, "b", 20, 3.0), (1, "a", 20, 4.0), (1, "b", 10, 2.0),
         (2, "c", 30, 1.0), (2, "a", 10, 4.5), (0, "a", 20, 3.5), (1, "b", 20, 2.5)],
        "fold int, g string, h int, y double",
    )
    lambdas = [0.0, 1.0, 2.5]
    want = fold_by_fold(rows, "y", ["g", "h"], lambdas, 3)
    got = fold_parallel(rows, "y", ["g", "h"], lambdas, 3)
    same(got, want)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_wine_folds_match_fold_by_fold(spark, tables):
    table_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    rows = wine.valid_samples(wine.wine_table(spark, table_dir)).withColumn("fold", (F.col("x") % 4).cast("int"))
    rows = rows.select("fold", "quality", *wine.EFFECT_KEYS).cache()
    lambdas = [0.0, 3.0]
    same(fold_parallel(rows, "quality", wine.EFFECT_KEYS, lambdas, 4),
         fold_by_fold(rows, "quality", wine.EFFECT_KEYS, lambdas, 4))


def test_effects_cv_metrics_rows(spark):
    table_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = wine.effects_cv_metrics(spark, table_dir).orderBy("lam").collect()
    assert [r["lam"] for r in got] == wine.WINE_GRID
    assert all(r["rmse"] > 0 and r["mae"] > 0 and not math.isnan(r["rmse"]) for r in got)
    assert all(r["mae"] <= r["rmse"] + 1e-12 for r in got)
