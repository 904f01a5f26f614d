"""Approximate jobs stay within their stated errors."""

import math
import os

import pandas as pd
import pytest

from ratewise.plans import ratings, wine
from ratewise.plans.wine import MEASURES


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def timed(tables):
    rows = pd.read_parquet(f"{tables}/ratings.parquet").drop_duplicates()
    rows = rows[rows["rating"].isin([x / 2 for x in range(1, 11)]) & rows["epoch_s"].notna()]
    seconds = rows["epoch_s"].astype("int64")
    year = 1970 + (seconds // 86_400).map(lambda d: (pd.Timestamp(0) + pd.Timedelta(days=d)).year - 1970)
    return rows.assign(rating_year=year.astype(str))


def close_rank(values, q, p, error=0.01):
    n, rank = len(values), math.ceil(p * len(values))
    return q in set(values) and (values <= q).sum() >= rank - error * n and (values < q).sum() <= rank + error * n


def test_rating_quartiles(spark, tables, timed):
    got = ratings.approx_rating_quantiles(spark, tables).collect()
    groups = dict(list(timed.groupby("rating_year")["rating"]))
    assert {r.rating_year: r.n for r in got} == {y: len(v) for y, v in groups.items()}
    for r in got:
        assert all(close_rank(groups[r.rating_year], q, p) for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)))


def test_distinct_raters(spark, tables, timed):
    want = timed.groupby("rating_year").agg(n=("rating", "size"), users=("user_id", "nunique"), movies=("movie_id", "nunique"))
    got = ratings.approx_distinct_raters(spark, tables).collect()
    assert {r.rating_year: r.n_ratings for r in got} == want["n"].to_dict()
    for r in got:
        for estimate, true in ((r.n_users, want["users"][r.rating_year]), (r.n_movies, want["movies"][r.rating_year])):
            assert abs(estimate - true) <= (0.05 * true if true >= 100 else 0)


def test_top_movies(spark, tables):
    counts = pd.read_parquet(f"{tables}/ratings.parquet")["movie_id"].value_counts()
    got = ratings.approx_top_movies(spark, tables).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    assert all(0 <= r.n_est - counts[r.movie_id] <= 0.001 * counts.sum() for r in got)
    assert [(-r.n_est, r.movie_id) for r in got] == sorted((-r.n_est, r.movie_id) for r in got)
    assert set(counts.index[counts > 0.05 * counts.sum()]) <= {r.movie_id for r in got}


def test_box_statistics(spark, tables):
    rows = pd.read_parquet(f"{tables}/wine_samples.parquet").drop_duplicates("x")
    rows = rows[rows["quality"].between(3, 8)]
    got = wine.approx_box_stats(spark, tables).collect()
    assert {r.analysis for r in got} == set(MEASURES)
    for r in got:
        values = rows.loc[rows["quality"] == r.quality, r.analysis].dropna()
        assert r.n == len(values) and all(close_rank(values, q, p) for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)))
        assert (r.lower_fence, r.upper_fence) == pytest.approx((2.5 * r.q1 - 1.5 * r.q3, 2.5 * r.q3 - 1.5 * r.q1))
