"""Shifts, resampled intervals, learned shrinkage and regression against plain computations on small made-up rows."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import bootstrap, regression, segments, variance
from ratewise.operators.history import earlier_totals
from ratewise.plans import histories, wine_drivers
from ratewise.plans.wine import MEASURES

MONTH = 31 * 86_400


def cost(parts, price):
    return sum(((np.concatenate(p) - np.concatenate(p).mean()) ** 2).sum() + price for p in parts)


@pytest.mark.parametrize("seed", range(8))
def test_segments_cost_least_of_all_divisions(seed):
    rng = np.random.default_rng(seed)
    months = [rng.integers(1, 11, rng.integers(1, 5)) / 2 + (i > 4) for i in range(9)]
    price = float(rng.random() * 4)
    best = min(
        (round(cost([months[a:b] for a, b in zip((0, *cuts), (*cuts, 9))], price), 9), len(cuts), cuts)
        for k in range(9) for cuts in combinations(range(1, 9), k))
    sums = [np.array([f(m) for m in months], float) for f in (len, np.sum, lambda m: (m**2).sum())]
    assert segments.cheapest_segments(*sums, price) == [0, *best[2]]


def test_many_series_are_divided_as_each_alone():
    rng = np.random.default_rng(5)
    series = []
    for length in rng.integers(1, 40, 300):
        months = [rng.integers(1, 11, rng.integers(1, 4)) / 2 + (i > length / 2) for i in range(length)]
        series.append(tuple(np.array([f(m) for m in months], float) for f in (len, np.sum, lambda m: (m**2).sum())))
    prices = rng.random(300) * 8 * (rng.random(300) > 0.1)
    got = segments.cheapest_divisions(series, prices)
    assert got == [segments.cheapest_segments(*s, p) for s, p in zip(series, prices)]
    assert max(map(len, got)) > 3


def test_shifts_of_single_constant_and_changing_movies(spark):
    rows = [(1, 3.0, 0)] + [(2, 4.0, i * MONTH) for i in range(5)]
    rows += [(3, (2.0 if i < 12 else 4.5) + 0.5 * (k % 2), i * MONTH + k) for i in range(24) for k in range(10)]
    df = spark.createDataFrame(rows, "movie_id long, rating double, epoch_s long")
    got = {(r.movie_id, r.segment): (r.n_ratings, r.mean_rating) for r in histories.mean_shifts(df).collect()}
    assert got == {(1, 1): (1, 3.0), (2, 1): (5, 4.0), (3, 1): (120, 2.25), (3, 2): (120, 4.75)}


def test_totals_continue_over_spans_and_null_keys(spark):
    rng = np.random.default_rng(2)
    rows = [(None if k == 0 else int(k), int(t), float(v)) for k, t, v in zip(rng.integers(0, 3, 200), rng.integers(-50, 50, 200), range(200))]
    df = spark.createDataFrame(rows, "k int, t long, v double")
    got = earlier_totals(df, ["k"], "t", {"s": ("v", "sum"), "m": ("v", "max")}, span=7).collect()
    assert len(got) == 200
    for r in got:
        before = [v for k, t, v in rows if k == r.k and t < r.t]
        assert (r.s, r.m) == ((sum(before), max(before)) if before else (None, None))


def shuffles(df):
    """How often the executed plan moves rows between tasks, reused exchanges counted once."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [line for line in plan.splitlines() if " Exchange " in line]


def test_history_features_see_only_earlier_ratings(spark):
    rng = np.random.default_rng(4)
    rows = {(int(u), int(m), float(r) / 2, int(t)) for u, m, r, t in zip(*(rng.integers(1, n, 300) for n in (6, 9, 11, 90)))}
    df = spark.createDataFrame([*rows, *list(rows)[:20], (1, 1, 7.0, 5), (1, 1, 3.0, None)], "user_id long, movie_id long, rating double, epoch_s long")
    result = histories.history_features(df)
    got = [tuple(r) for r in result.collect()]
    assert {r[:4] for r in got} == rows and len(got) == len(rows)
    for user, movie, _, time, *found in got:
        earlier = [r for r in rows if r[3] < time]
        want = []
        for own in (earlier, [r for r in earlier if r[1] == movie], [r for r in earlier if r[0] == user]):
            want += [len(own), pytest.approx(np.mean([r[2] for r in own])) if own else None]
        assert found == want
    # All ratings move once; besides them only totals do.
    assert not [line for line in shuffles(result) if "hashpartitioning(user_id" in line or "hashpartitioning(slice" in line]


def test_sittings_move_the_ratings_once(spark, tmp_path):
    rows = [(1, m, 3.0, t) for m, t in enumerate([0, 1800, 1800, 3601, 3600, 9000])] + [(2, 1, 4.0, 5), (2, 1, 4.0, 5)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, epoch_s long").write.parquet(f"{tmp_path}/ratings.parquet")
    result = histories.rating_sessions(spark, str(tmp_path))
    assert sorted((r.user_id, r.session, r.n_ratings, r.n_movies) for r in result.collect()) == [(1, 1, 5, 5), (1, 2, 1, 1), (2, 1, 1, 1)]
    assert len(shuffles(result)) == 1


def test_intervals_agree_with_plain_resampling(spark):
    rng = np.random.default_rng(5)
    errors = rng.normal(0, 1, (3000, 3)) * [1.0, 1.02, 1.3] + rng.normal(0, 0.5, (3000, 1))
    df = spark.createDataFrame([(i, *map(float, e)) for i, e in enumerate(errors)], "id long, a double, b double, c double")
    run = lambda rows: {(r.a, r.b): r for r in bootstrap.rmse_differences(
        rows, {1: F.col("a"), 2: F.col("b"), 3: F.col("c")}, ["id"], seed=1).collect()}
    got = run(df)
    assert got == run(df.repartition(7, "b"))  # however the rows are spread
    draws = rng.integers(0, 3000, (4000, 3000))
    rmse = np.sqrt((errors**2)[draws].mean(axis=1))
    for a, b in ((1, 2), (1, 3), (2, 3)):
        low, high = np.quantile(rmse[:, a - 1] - rmse[:, b - 1], [0.025, 0.975])
        whole = np.sqrt((errors**2).mean(axis=0))
        assert got[a, b]["diff"] == pytest.approx(whole[a - 1] - whole[b - 1])
        assert abs(got[a, b].lower - low) < 0.1 * (high - low) > abs(got[a, b].upper - high)
    assert [r["diff"] for r in run(df.limit(0)).values()] == [None] * 3


def likelihood(groups, effect, noise):
    total = 0.0
    for g in groups:
        cov = noise * np.eye(len(g)) + effect
        total -= np.linalg.slogdet(cov)[1] + g @ np.linalg.solve(cov, g)
    return total


def test_variances_have_the_highest_likelihood(spark):
    rng = np.random.default_rng(3)
    groups = [rng.normal(0, 0.6) + rng.normal(0, 1, rng.integers(1, 9)) for _ in range(60)]
    df = spark.createDataFrame([(i, float(x)) for i, g in enumerate(groups) for x in g], "k int, r double")
    effect, noise = variance.components(variance.group_sums(df, "k", "r"))
    best = likelihood(groups, effect, noise)
    for a, b in ((1.01, 1), (0.99, 1), (1, 1.01), (1, 0.99)):
        assert likelihood(groups, effect * a, noise * b) < best


def test_groups_that_do_not_differ_have_no_effect():
    assert variance.likeliest(np.array([2.0]), np.array([50.0]), np.array([0.0]), 100.0) == (0.0, 1.0)
    assert variance.likeliest(np.array([]), np.array([]), np.array([]), 0.0) == (0.0, 0.0)


def test_regression_matches_a_direct_solution(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 1, (200, 11)) * 10.0 ** np.arange(-5, 6) + 3
    y = np.round(x @ (10.0 ** -np.arange(-5, 6)) + rng.normal(0, 1, 200), 3)
    df = spark.createDataFrame([(*map(float, r), float(q)) for r, q in zip(x, y)], [*MEASURES, "quality"])
    design = np.column_stack([np.ones(200), x])
    beta, rest = np.linalg.lstsq(design / np.abs(design).max(0), y, rcond=None)[:2]
    got = {r.feature: r for r in wine_drivers.drivers(df).collect()}
    want = (beta / np.abs(design).max(0))[1:]
    assert [got[m].coefficient for m in MEASURES] == pytest.approx(want.tolist(), rel=1e-6)
    fit = regression.least_squares(df, MEASURES, "quality")
    centred = (x - x.mean(0)) / x.std(0, ddof=1)
    error = np.sqrt(np.diag(np.linalg.inv(centred.T @ centred)) * rest[0] / (200 - 12)) / x.std(0, ddof=1)
    assert fit.error.tolist() == pytest.approx(error.tolist(), rel=1e-6)
    assert sorted(r["rank"] for r in got.values()) == list(range(1, 12))
    same = df.withColumn(MEASURES[0], F.col(MEASURES[1]) * 2)
    assert all(r.coefficient is None for r in wine_drivers.drivers(same).collect())
    assert all(r.coefficient is None for r in wine_drivers.drivers(df.limit(12)).collect())

