"""How well the rating model predicts the future: each year scored by all years before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import session
from ratewise.plans.ratings import SHRINKAGE, ratings_table, valid_by_user, with_rating_year


def rating_model_backtest(spark: SparkSession, table_dir: str, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Per rating year, the errors of the mean and of the effect model fitted on earlier years.

    All years are fitted together.  Sums per movie and year give a movie's
    effect as of every later year; a rating then adds what that effect leaves to
    its user's sum for each later year, before anything is shuffled.
    """
    session.prepare(spark)
    writer = session.TableWriter(spark, "rating_model_backtest")
    rows = with_rating_year(valid_by_user(ratings_table(spark, table_dir)).where(F.col("epoch_s").isNotNull()))
    rows = writer(rows.select("user_id", "movie_id", "rating", "rating_year"), "rated")

    # One row per calendar year: the training mean and size of every year's model.
    totals = rows.groupBy("rating_year").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    history, s, n = [], 0.0, 0
    for year in totals.orderBy("rating_year").collect():
        history.append((year["rating_year"], s / n if n else None, n))
        s, n = s + year["s"], n + year["n"]
    models = spark.createDataFrame([(i, *h) for i, h in enumerate(history)], "as_of int, rating_year string, mu double, n_train long")
    # From here on years go by their place in the history, and what is known per year is an array.
    places = range(len(history))
    means = F.array(*[F.lit(mu).cast("double") for _, mu, _ in history]).cast("array<double>")
    later = F.array(*[F.array(*map(F.lit, places[i + 1:])).cast("array<int>") for i in places]).cast("array<array<int>>")
    place = (F.array_position(F.array(*[F.lit(y) for y, _, _ in history]).cast("array<string>"), F.col("rating_year")) - 1).cast("int")

    by_year = rows.groupBy("movie_id", "rating_year").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    so_far = by_year.select("movie_id", "s", "n", F.explode(F.get(later, place)).alias("as_of")).groupBy("movie_id", "as_of").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"))
    effect = (F.col("s") - F.get(means, F.col("as_of")) * F.col("n")) / (F.col("n") + shrinkage)
    # One entry per calendar year for each movie.
    movies = so_far.groupBy("movie_id").agg(F.map_from_entries(F.collect_list(F.struct("as_of", effect.alias("b")))).alias("known"))
    movies = movies.select("movie_id", F.transform(
        F.array(*map(F.lit, places)).cast("array<int>"), lambda y: F.try_element_at("known", y)).alias("b_movie"))
    known = writer(rows.join(movies, "movie_id", "left").select("user_id", "rating", "b_movie", place.alias("place")), "with_movie_effects")

    left = F.col("rating") - F.get(means, F.col("as_of")) - F.get("b_movie", F.col("as_of"))
    users = known.select("user_id", "rating", "b_movie", F.explode(F.get(later, F.col("place"))).alias("as_of")).groupBy(
        "user_id", "as_of").agg((F.sum(left) / (F.count(F.lit(1)) + shrinkage)).alias("b_user"))

    scored = known.select("user_id", "rating", F.col("place").alias("as_of"), F.get("b_movie", F.col("place")).alias("b"))
    scored = scored.join(users, ["user_id", "as_of"], "left").join(F.broadcast(models), "as_of")
    plain = F.col("rating") - F.col("mu")
    error = plain - F.coalesce("b", F.lit(0.0)) - F.coalesce("b_user", F.lit(0.0))
    return scored.groupBy("rating_year").agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("b").isNull() | F.col("b_user").isNull()).alias("n_unseen"),
        F.sqrt(F.avg(plain * plain)).alias("rmse_mean"), F.sqrt(F.avg(error * error)).alias("rmse"))
