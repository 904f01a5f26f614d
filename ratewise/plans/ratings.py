"""Jobs over the rating history (``ratings``) and the movie catalogue (``movie_lines``).

Each public function takes ``(spark, table_dir)`` and returns a DataFrame.
Valid ratings are those on the half-star scale; identical rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise import session
from ratewise.functions.columns import epoch_to_timestamp, is_half_star, on_rating_scale, year_text
from ratewise.operators import effects as fx
from ratewise.operators import bootstrap, ordering, profile, smoothing, split, variance
from ratewise.operators.lookup import sent_if_small
from ratewise.sources.delimited import RATING_FIELDS, movies_dimension

RATING_GRID = fx.grid(0.0, 10.0, 0.25)
SHRINKAGE = 5.25
SEED = 1
HOLDOUT_SHARE = 0.1
# Span of plausible rating times: 1995-01-01 up to the end of 2009, UTC.
SPAN_START = 788918400
SPAN_END = 1262304000
#: Most ratings that one task should compare to find identical ones, which it holds in memory.
RATINGS_A_TASK = 1_000_000


# ---------------------------------------------------------------- inputs

def ratings_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return session.read_table(spark, table_dir, "ratings")


def movies_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The catalogue as one typed row per movie id (smallest line_id wins)."""
    return movies_dimension(session.read_table(spark, table_dir, "movie_lines"))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings on the half-star scale, identical rows once."""
    return ratings.select(*RATING_FIELDS).where(on_rating_scale("rating")).distinct()


def valid_by_user(ratings: DataFrame) -> DataFrame:
    """Valid ratings with those of a user in one place, where later steps add them up before anything is shuffled.

    More ratings make more parts, not larger ones.
    """
    parts = -(-ratings.count() // RATINGS_A_TASK)
    many = parts > ratings.sparkSession.sparkContext.defaultParallelism
    return valid_ratings(ratings.repartition(parts, "user_id") if many else ratings.repartition("user_id"))


def with_rating_year(df: DataFrame) -> DataFrame:
    return df.withColumn("rating_year", year_text(epoch_to_timestamp("epoch_s")))


def with_release_year(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach the catalogue's release year (null when the movie is not catalogued)."""
    return df.join(movies.select("movie_id", "release_year"), "movie_id", "left")


def release_years(movies: DataFrame, writer: session.TableWriter) -> DataFrame:
    return sent_if_small(writer(movies.select("movie_id", "release_year"), "release_years"))


def candidate_split(valid: DataFrame) -> DataFrame:
    """Hold-out by rule: candidates are rows with (user_id + 7 movie_id) mod 10 = 0.

    A candidate is held out when its user and its movie each have a
    non-candidate row; every other row trains.
    """
    cand = F.pmod(F.col("user_id") + F.lit(7) * F.col("movie_id"), F.lit(10)) == 0
    return split.return_unseen_to_training(valid, cand, ["user_id", "movie_id"])


def _sides(spark: SparkSession, table_dir: str, writer: session.TableWriter,
           release_year: bool = False) -> tuple[DataFrame, DataFrame]:
    sides = candidate_split(writer(valid_by_user(ratings_table(spark, table_dir)), "valid"))
    if release_year:
        sides = with_release_year(sides, release_years(movies_table(spark, table_dir), writer))
    sides = writer.table(sides, "split")
    return sides.where("side = 'training'").drop("side"), sides.where("side = 'holdout'").drop("side")


# ---------------------------------------------------------------- exploration

def global_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean valid rating, the constant every baseline predicts, and the row count."""
    session.prepare(spark)
    valid = valid_ratings(ratings_table(spark, table_dir))
    return valid.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n"))


def rating_year_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean rating and count per UTC calendar year of rating; a null year is its own row."""
    session.prepare(spark)
    valid = with_rating_year(valid_ratings(ratings_table(spark, table_dir)))
    return valid.groupBy("rating_year").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")
    )


def release_year_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean rating and count per release year; no catalogue year gives the null row."""
    session.prepare(spark)
    valid = with_release_year(valid_ratings(ratings_table(spark, table_dir)), movies_table(spark, table_dir))
    return valid.groupBy("release_year").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")
    )


def half_star_share_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per rating year, how many valid ratings use half stars and their share."""
    session.prepare(spark)
    valid = with_rating_year(valid_ratings(ratings_table(spark, table_dir))).where(F.col("epoch_s").isNotNull())
    out = valid.groupBy("rating_year").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_if(is_half_star("rating")).alias("n_half")
    )
    return out.withColumn("half_share", F.col("n_half") / F.col("n_ratings"))


def histogram(values: DataFrame, column: str, width: float) -> DataFrame:
    """Counts in bins centred on multiples of ``width``, right-closed, empty bins included.

    Bin ``k`` holds (k w - w/2, k w + w/2]; the lowest bin also holds its left
    edge.  One pass counts per bin; the bin range is then filled by
    ``sequence`` over the (small) table of occupied bins.
    """
    x = F.col(column).cast("double") / F.lit(width)
    v = values.where(F.col(column).isNotNull() & ~F.isnan(F.col(column)))
    per_bin = v.groupBy(F.ceil(x - 0.5).alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.floor(x + 0.5)).alias("_edge")
    )
    # per_bin has one row per occupied bin, so these windows over it are small.
    everything = Window.partitionBy()
    lowest = per_bin.select(F.greatest("k", F.min("_edge").over(everything)).alias("k"), "n")
    counted = lowest.groupBy("k").agg(F.sum("n").alias("n"))
    bins = counted.agg(F.min("k").alias("lo"), F.max("k").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("k")
    )
    return bins.join(counted, "k", "left").select(
        (F.col("k") * F.lit(width)).alias("center"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def rating_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every non-null rating counted in half-star bins, empty bins with 0."""
    session.prepare(spark)
    return histogram(ratings_table(spark, table_dir).select("rating"), "rating", 0.5)


def rmse(spark: SparkSession, table_dir: str) -> DataFrame:
    """RMSE of ratings against the constant 3.5 and against an epoch-scaled column."""
    session.prepare(spark)
    r = ratings_table(spark, table_dir).where(F.col("rating").isNotNull())
    scaled = F.lit(1.0) + F.lit(4.0) * (F.col("epoch_s") - F.lit(820454400)) / F.lit(410313599.0)
    one = r.agg(
        F.count(F.lit(1)).alias("n"),
        fx.rmse_expr(F.col("rating"), F.lit(3.5)).alias("r_const"),
        fx.rmse_expr(F.col("rating"), scaled).alias("r_col"),
    )
    return one.select(
        F.inline(
            F.array(
                F.struct(F.lit("constant").alias("target"), F.col("n"), F.col("r_const").alias("rmse")),
                F.struct(F.lit("column").alias("target"), F.col("n"), F.col("r_col").alias("rmse")),
            )
        )
    )


def ratings_summary_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Min, quartiles, mean, max and null count of each ratings column, all rows counted."""
    session.prepare(spark)
    return profile.summary_profile(ratings_table(spark, table_dir), session.TableWriter(spark, "summary_profile"), RATING_FIELDS)


def validate_ratings(spark: SparkSession, table_dir: str, max_share: float = 0.01) -> DataFrame:
    """Count ratings rows per problem kind and refuse the load when a problem is too common."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "validate_ratings")
    report = writer.table(rating_checks(ratings_table(spark, table_dir), movies_table(spark, table_dir)), "checks")
    accept_load(report, max_share)
    return report


def rating_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per check with the number of ratings rows it flags, plus 'rows'."""
    r = ratings.select(*RATING_FIELDS)
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    flagged = r.join(known, "movie_id", "left")
    e = F.col("epoch_s")
    per_row = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("rating").isNotNull() & ~on_rating_scale("rating")).alias("bad_rating"),
        F.count_if(e.isNull()).alias("null_time"),
        F.count_if((e < SPAN_START) | (e >= SPAN_END)).alias("time_out_of_span"),
        F.count_if(F.col("_known").isNull()).alias("unknown_movie"),
    )
    distinct_rows = r.distinct()
    n_distinct = distinct_rows.count()
    n_pairs = distinct_rows.select("user_id", "movie_id").distinct().count()
    one = per_row.withColumns({"n_distinct": F.lit(n_distinct), "n_pairs": F.lit(n_pairs)})
    checks = ["null_rating", "bad_rating", "null_time", "time_out_of_span", "unknown_movie"]
    rows = [F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("n")) for c in checks]
    rows += [
        F.struct(F.lit("repeated_row").alias("check"), (F.col("rows") - F.col("n_distinct")).alias("n")),
        F.struct(F.lit("rerated_pair").alias("check"), (F.col("n_distinct") - F.col("n_pairs")).alias("n")),
        F.struct(F.lit("rows").alias("check"), F.col("rows").cast("bigint").alias("n")),
    ]
    return one.select(F.inline(F.array(*rows)))


class LoadRejected(RuntimeError):
    """A rating load with too many rows failing a check."""


def accept_load(report: DataFrame, max_share: float) -> None:
    """Raise ``LoadRejected`` when a blocking check flags more than ``max_share`` of the rows."""
    counts = {r["check"]: r["n"] for r in report.collect()}
    total = counts.get("rows", 0) or 0
    tolerated = {"repeated_row", "rerated_pair", "rows"}
    bad = {k: v for k, v in counts.items() if k not in tolerated and total and v > max_share * total}
    if bad:
        raise LoadRejected(f"checks over {max_share:.2%} of {total} rows: {bad}")


def enrich_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every rating with title, genres, release year, time and rating year attached."""
    session.prepare(spark)
    r = ratings_table(spark, table_dir)
    movies = movies_table(spark, table_dir).select("movie_id", "title_clean", "genres", "release_year")
    ts = epoch_to_timestamp("epoch_s")
    return r.join(movies, "movie_id", "left").select(
        "user_id", "movie_id", "rating", "epoch_s", ts.alias("rated_at"), year_text(ts).alias("rating_year"),
        "title_clean", "genres", "release_year",
    )


def stable_sort(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ratings ordered by release year (missing last), ties in a fixed column order, with positions."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "stable_sort")
    r = with_release_year(ratings_table(spark, table_dir), movies_table(spark, table_dir))
    order = [
        F.col("release_year").asc_nulls_last(), F.col("user_id").asc(), F.col("movie_id").asc(),
        F.col("epoch_s").asc_nulls_last(), F.col("rating").asc_nulls_last(),
    ]
    placed = ordering.global_positions(r, order, writer)
    return placed.select("pos", "release_year", "user_id", "movie_id", "rating", "epoch_s")


def movie_effect_leaders(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` movies by shrunken movie effect over all valid ratings, with titles."""
    session.prepare(spark)
    valid = valid_ratings(ratings_table(spark, table_dir))
    model = fx.fit_effects(valid, "rating", ["movie_id"], [SHRINKAGE])
    top = model.tables[0].orderBy(F.col("b0").desc(), F.col("movie_id").asc()).limit(k)
    titles = movies_table(spark, table_dir).select("movie_id", "title")
    ranked = top.join(titles, "movie_id", "left")
    # ranked holds k rows, so one ordered window over it is cheap.
    w = Window.orderBy(F.col("b0").desc(), F.col("movie_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "movie_id", "title",
        F.col("b0").alias("b"), F.col("n").cast("bigint").alias("n"),
    )


def release_year_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """LOESS curve of mean valid rating over release year, on 80 grid points."""
    session.prepare(spark)
    valid = with_release_year(valid_ratings(ratings_table(spark, table_dir)), movies_table(spark, table_dir))
    points = valid.where(F.col("release_year").isNotNull()).groupBy("release_year").agg(F.avg("rating").alias("y"))
    points = points.withColumn("series", F.lit("rating"))
    curve = smoothing.loess_grid(points, ["series"], "release_year", "y", n_grid=80, span=0.75)
    return curve.select("i", "s", "fitted")


# ---------------------------------------------------------------- approximate

def approx_rating_quantiles(spark: SparkSession, table_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of the valid rating per rating year from a quantile sketch (rank error 1/accuracy)."""
    session.prepare(spark)
    valid = with_rating_year(valid_ratings(ratings_table(spark, table_dir))).where(F.col("epoch_s").isNotNull())
    out = valid.groupBy("rating_year").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return out.select("rating_year", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"))


def approx_distinct_raters(spark: SparkSession, table_dir: str, buckets: int = 4096) -> DataFrame:
    """Distinct users and movies per rating year from bitmaps of hashed ids.

    Each id sets one bit in one of ``buckets`` bitmaps of 32,768 bits.  The number
    of bits set counts small years as they are (two ids fall together with
    probability 1 in 134 million), and stays within the bound up to tens of
    millions of ids.  A year's state is bounded, whatever its number of rows.
    """
    session.prepare(spark)
    valid = with_rating_year(valid_ratings(ratings_table(spark, table_dir))).where(F.col("epoch_s").isNotNull())
    ids = valid.select("rating_year", F.explode(F.array(
        F.struct(F.lit(True).alias("user"), F.col("user_id").alias("id")),
        F.struct(F.lit(False).alias("user"), F.col("movie_id").alias("id")))).alias("k")).select("rating_year", "k.*")
    width = 32_768
    slot = F.pmod(F.xxhash64("id"), F.lit(buckets * width))
    bits = ids.groupBy("rating_year", "user", F.floor(slot / width).alias("bucket")).agg(
        F.bitmap_count(F.bitmap_construct_agg(slot % width)).alias("n"))
    seen = F.sum("n")
    room = float(buckets * width)
    # Ids that fall together are made up for by the expected share of free bits.
    estimate = lambda n: F.round(-room * F.log1p(-n / room)).cast("bigint")
    counts = bits.groupBy("rating_year").pivot("user", [True, False]).agg(seen)
    totals = valid.groupBy("rating_year").agg(F.count(F.lit(1)).alias("n_ratings"))
    return totals.join(counts, "rating_year").select(
        "rating_year", "n_ratings", estimate(F.col("true")).alias("n_users"), estimate(F.col("false")).alias("n_movies"))


def approx_top_movies(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most-rated movies with their counts, all rows counted.

    Counting is combined map-side, so the hot title costs one partial counter
    per task; the top ``k`` is a per-task top-k and a merge.  The counts are
    exact, which meets any estimate bound.
    """
    session.prepare(spark)
    counts = ratings_table(spark, table_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_est"))
    top = counts.orderBy(F.col("n_est").desc(), F.col("movie_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_est").desc(), F.col("movie_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "movie_id", "n_est")


# ---------------------------------------------------------------- splits

def stratified_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Seeded selection of ceil(0.1 n_s) valid ratings in each rating quartile stratum."""
    session.prepare(spark)
    valid = valid_ratings(ratings_table(spark, table_dir))
    writer = session.TableWriter(spark, "stratified_split")
    valid = writer(valid, "valid")
    return split.stratified_select(valid, "rating", HOLDOUT_SHARE, SEED, RATING_FIELDS)


def holdout_return_unseen(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stratified 10% hold-out; held-out rows with an unseen user or movie return to training."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "holdout_return_unseen")
    sides = seeded_holdout(valid_by_user(ratings_table(spark, table_dir)), writer)
    return sides.select(*RATING_FIELDS, "side")


def anti_join_natural(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hold-out candidates that match no hold-out row on all columns: the rows that go back to training.

    Candidates are a fixed tenth of the rows by user and movie; those whose user
    and movie both occur among the other rows form the hold-out.
    """
    session.prepare(spark)
    rows = ratings_table(spark, table_dir).select(*RATING_FIELDS)
    chosen = (F.col("user_id") + 7 * F.col("movie_id")) % 10 == 0
    candidates = rows.where(chosen)
    holdout = split.keep_seen(candidates, rows.where(~chosen), ["user_id", "movie_id"])
    return split.drop_natural_matches(candidates, holdout).select(*RATING_FIELDS)


def seeded_holdout(valid: DataFrame, writer: session.TableWriter) -> DataFrame:
    """Split valid ratings into written training and hold-out tables; return all rows with ``side``."""
    valid = writer(valid, "valid")
    chosen = split.stratified_select(valid, "rating", HOLDOUT_SHARE, SEED, RATING_FIELDS)
    sides = split.return_unseen_to_training(chosen.drop("stratum"), F.col("selected"), ["user_id", "movie_id"])
    training, holdout = (
        writer.table(sides.where(F.col("side") == side).drop("selected", "side"), side).withColumn("side", F.lit(side))
        for side in ("training", "holdout"))
    return training.unionByName(holdout)


# ---------------------------------------------------------------- effect models

def baseline_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training mean predicted for every hold-out rating, scored by RMSE."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "baseline_model")
    train, hold = _sides(spark, table_dir, writer)
    mu = fx.training_mean(train, "rating")
    scored = hold.agg(fx.rmse_expr(F.col("rating"), F.lit(mu)).alias("rmse"), F.count(F.lit(1)).alias("n_holdout"))
    n_train = train.count()
    return scored.select(F.lit(mu).alias("mu"), "rmse", F.lit(n_train).cast("bigint").alias("n_training"),
                         F.col("n_holdout").cast("bigint"))


MODELS = ["mean", "movie", "user", "release_year", "movie+user", "movie+user+release_year", "regularized movie+user"]
EFFECT_NAMES = {"movie_id": "movie", "user_id": "user", "release_year": "release_year"}


def single_effect(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean residual per movie, per user and per release year, each fitted alone."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "single_effect")
    train, _ = _sides(spark, table_dir, writer, release_year=True)
    mu = fx.training_mean(train, "rating")
    parts = []
    for k in ["movie_id", "user_id", "release_year"]:
        m = fx.fit_effects(train, "rating", [k], [0.0], mu=mu, materialize=writer)
        parts.append(fx.effect_rows(m, [EFFECT_NAMES[k]]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _effects_job(spark, table_dir, job, keys, lam):
    session.prepare(spark)
    writer = session.TableWriter(spark, job)
    train, _ = _sides(spark, table_dir, writer, release_year="release_year" in keys)
    m = fx.fit_effects(train, "rating", keys, [lam], materialize=writer)
    return fx.effect_rows(m, [EFFECT_NAMES[k] for k in keys])


def sequential_effects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Movie effect, then user effect on the movie residual (no shrinkage)."""
    return _effects_job(spark, table_dir, "sequential_effects", ["movie_id", "user_id"], 0.0)


def sequential_effects_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Movie, user and release-year effects fitted in turn (no shrinkage)."""
    return _effects_job(spark, table_dir, "sequential_effects_year", ["movie_id", "user_id", "release_year"], 0.0)


def regularized_effects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Movie and user effects shrunk by lambda = 5.25, with support counts."""
    return _effects_job(spark, table_dir, "regularized_effects", ["movie_id", "user_id"], SHRINKAGE)


def predict_effects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every hold-out rating scored with shrunken movie and user effects, unclipped."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "predict_effects")
    train, hold = _sides(spark, table_dir, writer)
    m = fx.fit_effects(train, "rating", ["movie_id", "user_id"], [SHRINKAGE], materialize=writer)
    scored = fx.predict(hold, m, 0, ["b_movie", "b_user"])
    return scored.select(*RATING_FIELDS, "b_movie", "b_user", "pred")


def lambda_sweep(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hold-out RMSE of shrunken movie + user effects for lambda = 0, 0.25, ..., 10."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "lambda_sweep")
    train, hold = _sides(spark, table_dir, writer)
    m = fx.fit_effects(train, "rating", ["movie_id", "user_id"], RATING_GRID, materialize=writer)
    return fx.sweep_rmse(hold, "rating", m)


def tuned_effects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pick the lambda with the lowest hold-out RMSE and write its effect tables."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "tuned_effects")
    train, hold = _sides(spark, table_dir, writer)
    m = fx.fit_effects(train, "rating", ["movie_id", "user_id"], RATING_GRID, materialize=writer)
    best = fx.best_lambda(fx.sweep_rmse(hold, "rating", m)).first()
    if best is None:
        return spark.createDataFrame([], "lam double, rmse double, n_movies bigint, n_users bigint")
    i = m.lambdas.index(best["lam"])
    movies = writer.table(m.tables[0].select("movie_id", F.col(f"b{i}").alias("b"), "n"), "movie_effects")
    users = writer.table(m.tables[1].select("user_id", F.col(f"b{i}").alias("b"), "n"), "user_effects")
    return spark.createDataFrame([(best["lam"], best["rmse"])], "lam double, rmse double").select(
        "lam", "rmse", F.lit(movies.count()).cast("bigint").alias("n_movies"),
        F.lit(users.count()).cast("bigint").alias("n_users"),
    )


def model_predictions(train: DataFrame, hold: DataFrame, writer: session.TableWriter) -> DataFrame:
    """Hold-out rows with a prediction ``p1`` to ``p7`` by each model of ``MODELS``, fitted on ``train``.

    Three fits cover them all: movie and user over the whole lambda grid, whose
    tables at lambda 0 the three-key model takes over, user alone and year alone.
    Without a best lambda, as for an empty hold-out, ``p7`` is null.
    """
    mu = fx.training_mean(train, "rating")
    fit = lambda keys, lambdas, fitted=(): fx.fit_effects(train, "rating", keys, lambdas, mu=mu, materialize=writer, fitted=fitted)
    movies, users = (grid_fit := fit(["movie_id", "user_id"], RATING_GRID)).tables
    zero = f"b{RATING_GRID.index(0.0)}"
    plain = [t.select(k, "n", F.col(zero).alias("b0")) for k, t in (("movie_id", movies), ("user_id", users))]
    years = fit(["movie_id", "user_id", "release_year"], [0.0], plain).tables[2]
    best = fx.best_lambda(writer(fx.sweep_rmse(hold, "rating", grid_fit), "sweep")).first()
    tuned = F.col(f"b{RATING_GRID.index(best['lam'])}") if best else F.lit(None).cast("double")
    scored = hold
    for key, table, columns in (
        ("movie_id", movies, {"movie": F.col(zero), "tuned_movie": tuned}),
        ("user_id", users, {"user": F.col(zero), "tuned_user": tuned}),
        ("release_year", years, {"year": F.col("b0")}),
        ("user_id", fit(["user_id"], [0.0]).tables[0], {"only_user": F.col("b0")}),
        ("release_year", fit(["release_year"], [0.0]).tables[0], {"only_year": F.col("b0")}),
    ):
        effects = table.select(F.col(key).alias("_key"), *(c.alias(n) for n, c in columns.items()))
        scored = scored.join(sent_if_small(effects), F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    terms = [[], ["movie"], ["only_user"], ["only_year"], ["movie", "user"], ["movie", "user", "year"], ["tuned_movie", "tuned_user"]]
    return scored.select(*hold.columns, *(sum(map(F.col, t), F.lit(mu)).alias(f"p{i}") for i, t in enumerate(terms, 1)))


def model_comparison(train: DataFrame, hold: DataFrame, writer: session.TableWriter) -> DataFrame:
    """Hold-out RMSE of the seven rating models, all scored in one pass; null where a prediction is missing."""
    scored = model_predictions(train, hold, writer).agg(
        *(fx.rmse_expr(F.col("rating"), F.col(f"p{i}")).alias(f"r{i}") for i in range(1, len(MODELS) + 1)))
    return scored.select(F.inline(F.array(*(
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("model"), F.col(f"r{i}").alias("rmse")) for i, name in enumerate(MODELS, 1)))))


def ratings_model_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """The seven rating models scored on the rule-based hold-out."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "ratings_model_comparison")
    train, hold = _sides(spark, table_dir, writer, release_year=True)
    return writer.table(model_comparison(train, hold, writer), "results")


def rating_model_intervals(spark: SparkSession, table_dir: str) -> DataFrame:
    """95% intervals of the hold-out RMSE difference of every two rating models, which tell gains from chance."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "rating_model_intervals")
    train, hold = _sides(spark, table_dir, writer, release_year=True)
    scored = writer(model_predictions(train, hold, writer), "scored")
    errors = {i: F.col("rating") - F.col(f"p{i}") for i in range(1, len(MODELS) + 1)}
    return bootstrap.rmse_differences(scored, errors, RATING_FIELDS, SEED).select(
        F.col("a").alias("step_a"), F.col("b").alias("step_b"), "diff", "lower", "upper")


def learned_shrinkage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Release-year, movie and user effects, each shrunken as much as the ratings say, without trying values."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "learned_shrinkage")
    train, hold = _sides(spark, table_dir, writer, release_year=True)
    mu = fx.training_mean(train, "rating")
    train, hold = (df.withColumn("left", F.col("rating") - F.lit(mu)) for df in (train, hold))
    rows = []
    for step, key in enumerate(["release_year", "movie_id", "user_id"], 1):
        groups = writer(variance.group_sums(train, key, "left"), "groups")
        effect, noise = variance.components(groups)
        lam = noise / effect if effect else None
        b = F.col("total") / (F.col("n") + F.lit(lam)) if effect else F.lit(0.0)
        table = writer.table(groups.select(key, b.alias("b"), "n"), f"{EFFECT_NAMES[key]}_effects")
        known = table.select(F.col(key).alias("_key"), "b")
        train, hold = (
            writer(df.join(known, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn("left", F.col("left") - F.col("b"))
                   .drop("_key", "b"), "residuals") for df in (train, hold))
        rmse = hold.agg(fx.rmse_expr(F.col("left"), F.lit(0.0))).first()[0]
        rows.append((step, EFFECT_NAMES[key], effect, noise, lam, rmse))
    return spark.createDataFrame(rows, "step int, effect string, var_effect double, var_noise double, lam double, rmse double")


def ratings_model_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """End to end: catalogue parse, seeded stratified hold-out, seven models, results table."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "ratings_model_report")
    movies = writer.table(movies_table(spark, table_dir), "movies")
    valid = with_release_year(valid_by_user(ratings_table(spark, table_dir)), release_years(movies, writer))
    sides = seeded_holdout(valid, writer)
    train = sides.where("side = 'training'").drop("side")
    hold = sides.where("side = 'holdout'").drop("side")
    return writer.table(model_comparison(train, hold, writer), "results")
