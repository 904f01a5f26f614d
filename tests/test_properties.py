"""Properties of splits, orderings, smoothing, densities and correlations, checked against brute force."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratewise.operators import correlation, distributions, ordering, smoothing, split
from ratewise.plans import ratings as rp
from ratewise.plans import wine as wp
from ratewise.session import TableWriter


@pytest.fixture(scope="module")
def valid(spark, sf_small):
    return rp.valid_ratings(rp.ratings_table(spark, sf_small)).persist()


def test_stratified_counts_are_exact(valid):
    chosen = split.stratified_select(valid, "rating", 0.1, 1, rp.RATING_FIELDS)
    per = chosen.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.count_if("selected").alias("k")).collect()
    assert len(per) >= 2
    for r in per:
        assert r["k"] == math.ceil(r["n"] * 0.1 - 1e-9)


def test_selection_takes_the_first_ranks_without_sorting_all_rows(spark, capsys):
    rows = [(i % 7, i % 5 / 2, None if i % 3 == 0 else i // 2) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, label double, t long").distinct()
    chosen = split.stratified_select(df, "label", 0.3, 4, ["k", "label", "t"])
    ranked = split.stratified_rank(df, "label", 4, ["k", "label", "t"])
    wanted = ranked.where(F.col("rank") <= split.ceil_share(F.col("n_stratum"), 0.3)).select("k", "label", "t", "stratum")
    got = chosen.where("selected").drop("selected")
    assert got.count() == wanted.count() > 100 and got.exceptAll(wanted).count() == 0
    chosen.explain()
    assert "Window" not in capsys.readouterr().out


def test_selection_ignores_partitioning_and_order(valid):
    a = split.stratified_select(valid, "rating", 0.1, 1, rp.RATING_FIELDS).where("selected")
    b = split.stratified_select(valid.repartition(3).orderBy(F.rand(7)), "rating", 0.1, 1, rp.RATING_FIELDS).where("selected")
    assert a.select(*rp.RATING_FIELDS).exceptAll(b.select(*rp.RATING_FIELDS)).count() == 0
    other = split.stratified_select(valid, "rating", 0.1, 2, rp.RATING_FIELDS).where("selected")
    assert a.select(*rp.RATING_FIELDS).exceptAll(other.select(*rp.RATING_FIELDS)).count() > 0


def test_returned_rows_keep_every_row_and_cover_keys(valid):
    chosen = split.stratified_select(valid, "rating", 0.1, 1, rp.RATING_FIELDS)
    sides = split.return_unseen_to_training(chosen, F.col("selected"), ["user_id", "movie_id"]).persist()
    assert sides.count() == valid.count()
    train = sides.where("side = 'training'")
    hold = sides.where("side = 'holdout'")
    assert hold.where(~F.col("selected")).count() == 0
    for k in ("user_id", "movie_id"):
        assert hold.join(train.select(k).distinct(), k, "left_anti").count() == 0


def test_folds_are_balanced_within_strata(spark, sf_small):
    v = wp.valid_samples(wp.wine_table(spark, sf_small))
    folds = split.stratified_folds(v, "quality", 10, 1, ["x"])
    sizes = folds.groupBy("stratum", "fold").count().toPandas()
    for _, g in sizes.groupby("stratum"):
        assert g["count"].max() - g["count"].min() <= 1


def test_ceil_share_is_exact_decimal(spark):
    df = spark.createDataFrame([(30,), (10,), (7,)], "n long")
    got = [r[0] for r in df.select(split.ceil_share(F.col("n"), 0.1)).collect()]
    assert got == [3, 1, 1]


def test_global_positions_follow_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(5)
    writer = TableWriter(spark, "test_positions")
    got = ordering.global_positions(df, [F.col("v")], writer).orderBy("pos").select("v", "pos").collect()
    assert [r["pos"] for r in got] == list(range(1, 5001))
    assert [r["v"] for r in got] == sorted(r["v"] for r in got)


def test_regularized_at_zero_equals_sequential(spark, sf_small):
    a = rp.sequential_effects(spark, sf_small)
    from ratewise.operators import effects as fx

    writer = TableWriter(spark, "test_zero")
    train, _ = rp._sides(spark, sf_small, writer)
    b = fx.effect_rows(fx.fit_effects(train, "rating", ["movie_id", "user_id"], [5.25, 0.0]), ["movie", "user"], 1)
    diff = a.join(b.withColumnRenamed("b", "b2"), ["effect", "key_value"]).where(F.abs(F.col("b") - F.col("b2")) > 1e-12)
    assert diff.count() == 0 and a.count() == b.count()


def _loess_numpy(x, y, s, span=0.75):
    m = len(x)
    q = max(int(math.floor(span * m)), 1)
    d = np.sort(np.abs(x - s))[q - 1]
    u = np.abs(x - s) / d if d > 0 else np.where(np.abs(x - s) == 0, 0.0, 2.0)
    w = np.where(u < 1, (1 - u ** 3) ** 3, 0.0)
    k = len(np.unique(x[w > 0]))
    deg = 2 if k >= 3 else (1 if k == 2 else 0)
    X = np.vander(x - s, deg + 1, increasing=True)
    W = np.diag(w)
    beta = np.linalg.solve(X.T @ W @ X, X.T @ W @ y)
    return beta[0]


def test_loess_matches_weighted_least_squares(spark):
    rng = np.random.default_rng(3)
    xs = np.arange(1950, 2000, dtype=float)
    ys = np.sin(xs / 7) + rng.normal(0, 0.1, len(xs))
    pts = spark.createDataFrame(pd.DataFrame({"series": "a", "x": xs, "y": ys}))
    got = smoothing.loess_grid(pts, ["series"], "x", "y", 80, 0.75).orderBy("i").toPandas()
    for _, r in got.iterrows():
        assert math.isclose(r["fitted"], _loess_numpy(xs, ys, r["s"]), rel_tol=1e-7, abs_tol=1e-9)


def test_density_matches_numpy(spark, sf_small):
    long = wp.long_measures(wp.scored_samples(wp.wine_table(spark, sf_small))).where(F.col("analysis") == "alcohol")
    got = distributions.grouped_density(long, "analysis", "quality", "value", "x", 512, 3).toPandas()
    pdf = long.toPandas()
    pdf = pdf[pdf["value"].notna() & ~np.isnan(pdf["value"].astype(float))]
    groups = {q: g for q, g in pdf.groupby("quality") if len(g) >= 3}
    bws = []
    for _, g in groups.items():
        v = g["value"].to_numpy()
        sd = v.std(ddof=1)
        iqr = np.quantile(v, 0.75) - np.quantile(v, 0.25)
        spread = min(sd, iqr / 1.34)
        if not spread > 0:
            spread = sd if sd > 0 else (abs(g.sort_values("x")["value"].iloc[0]) or 1.0)
        bws.append(0.9 * spread * len(v) ** -0.2)
    h = float(np.mean(bws))
    lo = min(g["value"].min() for g in groups.values()) - 3 * h
    hi = max(g["value"].max() for g in groups.values()) + 3 * h
    grid = np.linspace(lo, hi, 512)
    for q, g in groups.items():
        v = g["value"].to_numpy()
        dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        mine = got[got["quality"] == q].sort_values("i")["density"].to_numpy()
        np.testing.assert_allclose(mine, dens, rtol=1e-7, atol=1e-12)


def test_spearman_matches_pairwise_ranks(spark, odd_tables):
    df = wp.samples(wp.wine_table(spark, odd_tables))
    cols = ["alcohol", "sulphates", "quality", "ph"]
    got = {(r["col_a"], r["col_b"]): (r["rho"], r["n"]) for r in correlation.spearman(df, cols).collect()}
    pdf = df.select(*cols).toPandas().astype(float)
    for a in cols:
        for b in cols:
            if a == b:
                continue
            both = pdf[[a, b]].dropna()
            ra, rb = both[a].rank(method="average"), both[b].rank(method="average")
            want = np.corrcoef(ra, rb)[0, 1]
            assert got[(a, b)][1] == len(both)
            assert math.isclose(got[(a, b)][0], want, rel_tol=1e-9)


def _t_two_sided(t: float, df: int) -> float:
    """Two-sided Student t tail by the finite series for integer degrees of freedom."""
    theta = math.atan(abs(t) / math.sqrt(df))
    if df == 1:
        a = 2 * theta / math.pi
    elif df % 2 == 1:
        s, term = 0.0, math.cos(theta)
        for k in range(1, (df - 1) // 2 + 1):
            s += term
            term *= math.cos(theta) ** 2 * (2 * k) / (2 * k + 1)
        a = 2 / math.pi * (theta + math.sin(theta) * s)
    else:
        s, term = 0.0, 1.0
        for k in range(0, (df - 2) // 2 + 1):
            s += term
            term *= math.cos(theta) ** 2 * (2 * k + 1) / (2 * k + 2)
        a = math.sin(theta) * s
    return 1 - a


@pytest.mark.parametrize("rho, n", [(0.8, 5), (0.3, 12), (-0.45, 9), (0.05, 40)])
def test_p_value_matches_series(spark, rho, n):
    df = spark.createDataFrame([(rho, n)], "rho double, n long")
    p = df.select(correlation.t_test_p(F.col("rho"), F.col("n"), F.lit(False))).first()[0]
    t = rho * math.sqrt((n - 2) / (1 - rho * rho))
    assert math.isclose(p, _t_two_sided(t, n - 2), rel_tol=1e-9)


def test_rank_correlation_counts_value_pairs_once(spark, tmp_path):
    def store(table, name):
        table.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 5.0), (4.0, 4.0)], "a double, b double")
    stored = correlation.spearman(df, ["a", "b"], store)
    assert "Generate explode" not in stored._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, correlation.spearman(df, ["a", "b"]).collect()))


def test_equal_value_pairs_are_counted_before_they_leave_a_task():
    a, b = np.tile([1.0, 2.0, np.nan, -0.0], 1000), np.tile([5.0, 5.0, 5.0, np.nan], 1000)
    c = np.arange(4000.0)
    pairs = {(i, j): sorted(zip(va, vb, n)) for i, j, va, vb, n in correlation.value_pairs([a, b, c])}
    assert pairs[1, 2] == [(1.0, 5.0, 1000), (2.0, 5.0, 1000)]
    assert pairs[1, 3] == sorted((x, y, 1) for x, y in zip(a, c) if x == x)
    assert len(pairs[2, 3]) == 3000


def test_more_ratings_make_more_parts_of_whole_users(spark, monkeypatch):
    monkeypatch.setattr(rp, "RATINGS_A_TASK", 500)
    n = F.col("id")
    rows = spark.range(50_000).select((n % 5000).alias("user_id"), n.alias("movie_id"), F.lit(3.0).alias("rating"), n.alias("epoch_s"))
    parts = rp.valid_by_user(rows).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("users"))
    largest, total, users = parts.agg(F.max("n"), F.sum("n"), F.sum("users")).first()
    assert total == 50_000 and users == 5000 and largest < 1200
