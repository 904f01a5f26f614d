"""Jobs over the course of ratings in time: earlier means, sittings and lasting shifts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise import session
from ratewise.functions.columns import on_rating_scale
from ratewise.operators.history import earlier_counts_and_means, in_time_slices
from ratewise.operators.segments import cheapest_divisions
from ratewise.plans.ratings import ratings_table, valid_ratings
from ratewise.sources.delimited import RATING_FIELDS

SESSION_GAP = 1800


def rating_history_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every rating with what was known just before it, as features that do not leak the future."""
    session.prepare(spark)
    return history_features(ratings_table(spark, table_dir))


def history_features(ratings: DataFrame) -> DataFrame:
    """Count and mean of all valid ratings before each one, of those of its movie and of those of its user."""
    sliced = in_time_slices(ratings.select(*RATING_FIELDS).where(on_rating_scale("rating") & F.col("epoch_s").isNotNull()), "epoch_s")
    groups = {"all": None, "movie": "movie_id", "user": "user_id"}
    return earlier_counts_and_means(sliced.distinct(), groups, "epoch_s", "rating").select(
        *RATING_FIELDS, *(f"{k}_{c}" for k in groups for c in ("n", "mean")))


def sittings(rows: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Ratings grouped into sittings: a user's next one starts after more than ``gap`` seconds without a rating."""
    course = Window.partitionBy("user_id").orderBy("epoch_s")
    starts = F.coalesce(F.col("epoch_s") - F.lag("epoch_s").over(course) > gap, F.lit(True)).cast("int")
    # Ratings of the same second are counted together, so they share a sitting.
    numbered = rows.withColumn("new", starts).withColumn("session", F.sum("new").over(course).cast("int"))
    return numbered.groupBy("user_id", "session").agg(
        F.timestamp_seconds(F.min("epoch_s")).alias("started_at"), F.timestamp_seconds(F.max("epoch_s")).alias("ended_at"),
        F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("movie_id").alias("n_movies"), F.avg("rating").alias("mean_rating"))


def rating_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each user's sittings, which tell ratings entered in bulk from those given one at a time."""
    session.prepare(spark)
    # Dealt by user once, the ratings stay in place for every later step.
    by_user = ratings_table(spark, table_dir).repartition("user_id")
    return sittings(valid_ratings(by_user).where("epoch_s is not null"))


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for movies in batches:
        series = [tuple(map(np.asarray, s)) for s in zip(movies["n"], movies["s"], movies["q"])]
        prices = np.zeros(len(series))
        for i, (n, total, squares) in enumerate(series):
            count = n.sum()
            variance = max(0.0, (squares.sum() - total.sum() ** 2 / count) / (count - 1)) if count > 1 else 0.0
            prices[i] = 2 * variance * math.log(count)
        parts = []
        for movie, month, (n, total, _), starts in zip(movies["movie_id"], movies["month"], series, cheapest_divisions(series, prices)):
            count, last = np.add.reduceat(n, starts), np.array([*starts[1:], len(n)]) - 1
            parts.append((np.full(len(starts), movie), np.arange(1, len(starts) + 1), month[starts], month[last], count.astype(int),
                          np.add.reduceat(total, starts) / count))
        if parts:
            yield pd.DataFrame(dict(zip(("movie_id", "segment", "first", "last", "n_ratings", "mean_rating"), map(np.concatenate, zip(*parts)))))


def mean_shifts(ratings: DataFrame) -> DataFrame:
    """Segments of months in which each movie's mean rating stayed at one level; identical rows count once."""
    month = F.unix_date(F.trunc(F.to_date(F.timestamp_seconds("epoch_s")), "month"))
    # Dealt by movie and month once, the ratings stay in place until they are added up.
    rows = ratings.withColumn("month", month).repartition("movie_id", "month").distinct()
    months = rows.groupBy("movie_id", "month").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("rating").alias("s"), F.sum(F.col("rating") * F.col("rating")).alias("q"))
    course = months.groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct("month", "n", "s", "q"))).alias("m"))
    found = course.select("movie_id", "m.month", "m.n", "m.s", "m.q").mapInPandas(
        _segments, "movie_id long, segment int, first int, last int, n_ratings long, mean_rating double")
    return found.select("movie_id", "segment", F.date_from_unix_date("first").alias("first_month"),
                        F.date_from_unix_date("last").alias("last_month"), "n_ratings", "mean_rating")


def movie_rating_shifts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per movie, the months between lasting shifts of its mean rating, and its level there."""
    session.prepare(spark)
    return mean_shifts(ratings_table(spark, table_dir).select(*RATING_FIELDS).where(on_rating_scale("rating") & F.col("epoch_s").isNotNull()))
