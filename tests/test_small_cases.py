"""Hand-computed cases for nulls, ties, short titles, unseen keys and constant columns."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ratewise import session
from ratewise.functions.columns import epoch_to_timestamp, release_year, title_without_year, year_text
from ratewise.operators import correlation, distributions, effects, ordering, profile, split
from ratewise.plans.ratings import histogram
from ratewise.sources.delimited import parse_rating_lines, split_catalogue_line


@pytest.fixture(scope="module")
def tiny_ratings(spark):
    train = spark.createDataFrame(
        [(1, "A", 5.0), (1, "B", 3.0), (2, "A", 4.0), (3, "B", 2.0)], "user string, movie string, rating double"
    ).withColumn("user", F.col("user").cast("int"))
    hold = spark.createDataFrame([(2, "B", 3.0), (3, "A", 4.0)], "user int, movie string, rating double")
    return train, hold


def test_baseline_mean_and_rmse(tiny_ratings):
    train, hold = tiny_ratings
    mu = effects.training_mean(train, "rating")
    assert mu == 3.5
    r = hold.agg(effects.rmse_expr(F.col("rating"), F.lit(mu))).first()[0]
    assert math.isclose(r, 0.5)


@pytest.mark.parametrize(
    "lam, movies, users, preds, rmse",
    [
        (0.0, {"A": 1.0, "B": -1.0}, {1: 0.5, 2: -0.5, 3: -0.5}, [2.0, 4.0], 0.707107),
        (2.0, {"A": 0.5, "B": -0.5}, {1: 0.25, 2: 0.0, 3: -1 / 3}, [3.0, 11 / 3], 0.235702),
    ],
)
def test_sequential_shrunken_effects(tiny_ratings, lam, movies, users, preds, rmse):
    train, hold = tiny_ratings
    m = effects.fit_effects(train, "rating", ["movie", "user"], [lam])
    got_m = {r["movie"]: r["b0"] for r in m.tables[0].collect()}
    got_u = {r["user"]: r["b0"] for r in m.tables[1].collect()}
    for k, v in movies.items():
        assert math.isclose(got_m[k], v, abs_tol=1e-12)
    for k, v in users.items():
        assert math.isclose(got_u[k], v, abs_tol=1e-12)
    scored = effects.predict(hold, m).orderBy("user").collect()
    assert [round(r["pred"], 9) for r in scored] == [round(p, 9) for p in preds]
    sweep = effects.sweep_rmse(hold, "rating", m).first()
    assert math.isclose(sweep["rmse"], rmse, abs_tol=1e-6)


def test_first_key_is_kept_as_sums_whatever_the_grid(tiny_ratings):
    stored = []
    keep = lambda table, name: stored.append(table.columns) or table
    effects.fit_effects(tiny_ratings[0], "rating", ["movie", "user"], effects.grid(0, 10, 0.25), materialize=keep)
    assert stored[0] == ["movie", "n", "total"] and len(stored[1]) == 43


def test_grid_fit_equals_separate_fits(tiny_ratings):
    train, hold = tiny_ratings
    both = effects.sweep_rmse(hold, "rating", effects.fit_effects(train, "rating", ["movie", "user"], [0.0, 2.0]))
    got = {r["lam"]: r["rmse"] for r in both.collect()}
    for lam in (0.0, 2.0):
        one = effects.sweep_rmse(hold, "rating", effects.fit_effects(train, "rating", ["movie", "user"], [lam]))
        assert math.isclose(got[lam], one.first()["rmse"], rel_tol=1e-12)


def test_unseen_key_gives_null_prediction_and_rmse(spark, tiny_ratings):
    train, _ = tiny_ratings
    hold = spark.createDataFrame([(1, "C", 3.0), (2, "A", 4.0)], "user int, movie string, rating double")
    m = effects.fit_effects(train, "rating", ["movie", "user"], [0.0])
    preds = {r["movie"]: r["pred"] for r in effects.predict(hold, m).collect()}
    assert preds["C"] is None and preds["A"] is not None
    assert effects.sweep_rmse(hold, "rating", m).first()["rmse"] is None


def test_null_key_is_its_own_group(spark):
    df = spark.createDataFrame([(None, 4.0), (None, 2.0), (1, 3.0)], "k int, y double")
    m = effects.fit_effects(df, "y", ["k"], [0.0])
    got = {r["k"]: (r["b0"], r["n"]) for r in m.tables[0].collect()}
    assert got[None] == (0.0, 2) and got[1] == (0.0, 1)
    scored = effects.predict(spark.createDataFrame([(None, 1.0)], "k int, y double"), m).first()
    assert scored["pred"] == 3.0


def test_split_fixed_keeps_remainder_and_fills_missing(spark):
    lines = spark.createDataFrame([(1, "1::a::b::c"), (2, "1::a"), (3, "")], "line_id long, value string")
    got = {r["line_id"]: (r["f1"], r["f2"], r["f3"]) for r in split_catalogue_line(lines).collect()}
    assert got == {1: ("1", "a", "b::c"), 2: ("1", "a", ""), 3: ("", "", "")}


def test_title_year_and_stripping(spark):
    df = spark.createDataFrame([("Blue Anvil (1995)",), ("No Year Here",), ("(19)",)], "t string")
    got = df.select(release_year("t").alias("y"), title_without_year("t").alias("c")).collect()
    assert (got[0]["y"], got[0]["c"]) == (1995, "Blue Anvil ")
    assert got[1]["y"] is None
    assert (got[2]["y"], got[2]["c"]) == (None, "")


def test_rating_year_is_utc(spark):
    df = spark.createDataFrame([(946684799,), (946684800,)], "e long")
    got = [r[0] for r in df.select(year_text(epoch_to_timestamp("e"))).collect()]
    assert got == ["1999", "2000"]


def test_strict_line_parse_and_reasons(spark):
    # Made-up delivery lines covering each malformation.
    values = [
        "1::2::3.5::100", "  7::8::4::200\r", "﻿userId::movieId::rating::timestamp", "1\t2\t3\t4",
        "1::2::4,5::100", "1::2::3::100::9", "1::2::3", "1::2::3::100.0", "", "1::2::5.5::100", "1::x::3::1",
    ]
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    got = {r["line_id"]: r for r in parse_rating_lines(lines).collect()}
    assert got[0]["valid"] and got[0]["rating"] == 3.5
    assert got[1]["valid"] and got[1]["user_id"] == 7 and got[1]["epoch_s"] == 200
    assert got[2]["reason"] == "header"
    assert got[3]["reason"] == "field_count"
    assert got[4]["reason"] == "rating_format"
    assert got[5]["reason"] == "field_count" and got[6]["reason"] == "field_count"
    assert got[7]["reason"] == "epoch_s"
    assert got[8]["reason"] == "empty"
    assert got[9]["reason"] == "rating_scale"
    assert got[10]["reason"] == "movie_id"


def test_keep_seen_checks_each_key_separately(spark):
    train = spark.createDataFrame([(1, "A"), (2, "B")], "u int, m string")
    probe = spark.createDataFrame([(1, "B")], "u int, m string")
    assert split.keep_seen(probe, train, ["u", "m"]).count() == 1


def test_natural_anti_join_matches_nulls(spark):
    a = spark.createDataFrame([(1, None), (2, "x")], "u int, m string")
    b = spark.createDataFrame([(1, None)], "u int, m string")
    assert [tuple(r) for r in split.drop_natural_matches(a, b).collect()] == [(2, "x")]


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "v double")
    df = df.withColumn("gone", F.lit(None).cast("double"))
    table = profile.summary_profile(df, session.TableWriter(spark, "test_summary")).collect()
    r, gone = sorted(table, key=lambda row: row["n_missing"])
    assert (r["q1"], r["median"], r["q3"], r["n_missing"]) == (1.75, 2.5, 3.25, 2)
    assert tuple(gone) == ("gone", None, None, None, None, None, None, 6)


def test_histogram_fills_empty_bins(spark):
    df = spark.createDataFrame([(0.5,), (0.75,), (1.0,), (2.0,)], "v double")
    got = sorted((r["center"], r["n"]) for r in histogram(df, "v", 0.5).collect())
    assert got == [(0.5, 2), (1.0, 1), (1.5, 0), (2.0, 1)]


def test_box_stats_and_outliers(spark):
    df = spark.createDataFrame([("m", 1, float(v), i) for i, v in enumerate([1, 2, 3, 4, 100])],
                               "analysis string, quality int, value double, x int")
    r = distributions.box_stats(df, ["analysis", "quality"], "value").first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == (1.0, 4.0, 1)
    out = distributions.box_outliers(df, ["analysis", "quality"], "value").collect()
    assert [(o["value"], o["side"]) for o in out] == [(100.0, "high")]


def test_spearman_and_p_value(spark):
    df = spark.createDataFrame([Row(a=float(a), b=float(b), c=1.0) for a, b in zip([1, 2, 3, 4, 5], [2, 1, 4, 3, 5])])
    s = correlation.spearman(df, ["a", "b", "c"])
    s = s.withColumn("p", correlation.t_test_p(F.col("rho"), F.col("n"), F.col("pos_a") == F.col("pos_b")))
    got = {(r["col_a"], r["col_b"]): (r["rho"], r["p"], r["n"]) for r in s.collect()}
    assert len(got) == 9
    assert math.isclose(got[("a", "b")][0], 0.8) and math.isclose(got[("b", "a")][0], 0.8)
    assert math.isclose(got[("a", "b")][1], 0.104088, abs_tol=1e-6)
    assert got[("a", "a")][0] == 1.0 and got[("a", "a")][1] is None
    assert got[("a", "c")][0] is None and got[("a", "c")][1] is None
    assert got[("c", "c")][0] is None


def test_midranks_share_ties(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (20.0,), (30.0,)], "v double")
    got = sorted((r["value"], r["midrank"]) for r in correlation.midranks(df, ["v"]).collect())
    assert got == [(10.0, 1.0), (20.0, 2.5), (30.0, 4.0)]


def test_argmin_skips_nulls_and_takes_first(spark):
    df = spark.createDataFrame([(0, 0.0, None), (1, 1.0, 0.5), (2, 2.0, 0.5)], "pos int, lam double, metric double")
    assert ordering.argmin(df, "metric", "pos").first()["lam"] == 1.0
    empty = spark.createDataFrame([(0, 0.0, None)], "pos int, lam double, metric double")
    assert ordering.argmin(empty, "metric", "pos").count() == 0


def test_fixed_levels(spark):
    from ratewise.operators.reshape import encode_fixed_levels

    df = spark.createDataFrame([(3,), (8,), (9,), (None,)], "q int")
    level, code = encode_fixed_levels(F.col("q"), ["3", "4", "5", "6", "7", "8"])
    got = [(r["l"], r["c"]) for r in df.select(level.alias("l"), code.alias("c")).collect()]
    assert got == [("3", 1), ("8", 6), (None, None), (None, None)]
