"""Jobs over the wine measurements (``wine_samples``).

Rows that repeat a sample number ``x`` are copies and count once.  Valid rows
have a score from 3 to 8 and every measurement present (neither null nor NaN).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import session
from ratewise.functions.columns import present
from ratewise.operators import correlation, distributions, reshape, smoothing, split
from ratewise.operators import effects as fx
from ratewise.operators import profile

# The eleven laboratory measurements, in table order.
MEASURES = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]
# The measurements and the score, the columns of the rank-correlation matrix.
CORRELATED = MEASURES + ["quality"]
# The three measurements the effect models use, in fitting order.
EFFECT_KEYS = ["alcohol", "volatile_acidity", "sulphates"]
# The score levels of a categorical score.
SCORE_LEVELS = ["3", "4", "5", "6", "7", "8"]
WINE_GRID = fx.grid(0.0, 10.0, 0.5)
SEED = 1
TRAINING_SHARE = 0.5


def wine_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return session.read_table(spark, table_dir, "wine_samples")


def samples(wine: DataFrame) -> DataFrame:
    """One row per sample number (repeated numbers are copies)."""
    return wine.dropDuplicates(["x"])


def scored_samples(wine: DataFrame) -> DataFrame:
    """Distinct samples with a score of 3 to 8."""
    return samples(wine).where(F.col("quality").between(3, 8))


def valid_samples(wine: DataFrame) -> DataFrame:
    """Distinct samples with a score of 3 to 8 and all eleven measurements present."""
    cond = F.col("quality").between(3, 8)
    for c in MEASURES:
        cond = cond & present(c)
    return samples(wine).where(cond)


def parity_split(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training: even sample numbers.  Hold-out: odd numbers whose three effect values occur in training."""
    train = valid.where(F.col("x") % 2 == 0)
    rest = valid.where(F.col("x") % 2 != 0)
    return train, split.keep_seen(rest, train, EFFECT_KEYS)


def _parity_sides(spark, table_dir, writer):
    valid = writer(valid_samples(wine_table(spark, table_dir)), "valid")
    train, hold = parity_split(valid)
    return writer.table(train, "training"), writer.table(hold, "holdout")


def long_measures(df: DataFrame) -> DataFrame:
    return reshape.wide_to_long(df, ["x", "quality"], MEASURES, "analysis", "value", None)


# ---------------------------------------------------------------- reshaping and profiles

def wide_to_long(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per sample row and measure, copies kept, with the measure's position."""
    session.prepare(spark)
    long = reshape.wide_to_long(wine_table(spark, table_dir), ["x", "quality"], MEASURES, "analysis", "results")
    return long.select("x", "quality", "analysis", "analysis_pos", "results")


def encode_fixed_levels(spark: SparkSession, table_dir: str) -> DataFrame:
    """The score as a categorical with levels '3'..'8'; other scores are missing."""
    session.prepare(spark)
    w = wine_table(spark, table_dir)
    level, code = reshape.encode_fixed_levels(F.col("quality"), SCORE_LEVELS)
    return w.select("x", "quality", level.alias("score_level"), code.alias("score_code"))


def assemble_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The eleven measurements as one ordered array per sample row, beside the label."""
    session.prepare(spark)
    w = wine_table(spark, table_dir)
    return w.select("x", F.col("quality").cast("double").alias("label"), reshape.feature_array(MEASURES).alias("features"))


def structure_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Position, type, row count and first five values (by sample number) of each column."""
    session.prepare(spark)
    return profile.structure_profile(wine_table(spark, table_dir), "x", 5)


def summary_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Min, quartiles, mean, max and missing (null or NaN) count of every wine column."""
    session.prepare(spark)
    return profile.summary_profile(wine_table(spark, table_dir), session.TableWriter(spark, "summary_profile"))


def wine_score_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean alcohol, volatile acidity and sulphates and sample count per score."""
    session.prepare(spark)
    return profile.group_mean_count(
        samples(wine_table(spark, table_dir)), "quality",
        {"mean_alcohol": "alcohol", "mean_volatile_acidity": "volatile_acidity", "mean_sulphates": "sulphates"},
        "n_samples",
    )


# ---------------------------------------------------------------- distributions

def facet_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct (measure, score, value) points with sample counts."""
    session.prepare(spark)
    long = long_measures(scored_samples(wine_table(spark, table_dir)))
    return distributions.point_counts(long, ["analysis", "quality"], "value")


def box_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts per measure and score."""
    session.prepare(spark)
    long = long_measures(scored_samples(wine_table(spark, table_dir)))
    return distributions.box_stats(long, ["analysis", "quality"], "value")


def box_outliers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Samples whose measurement lies beyond its score group's fences."""
    session.prepare(spark)
    long = long_measures(scored_samples(wine_table(spark, table_dir)))
    out = distributions.box_outliers(long, ["analysis", "quality"], "value")
    return out.select("x", "analysis", "quality", "value", "side")


def approx_box_stats(spark: SparkSession, table_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles and fences per measure and score from a quantile sketch (rank error 1/accuracy)."""
    session.prepare(spark)
    long = long_measures(scored_samples(wine_table(spark, table_dir)))
    q = distributions.quartiles(long, ["analysis", "quality"], "value", approx_accuracy=accuracy)
    return q.select("analysis", "quality", F.col("n").cast("bigint"), "q1", "median", "q3", "lower_fence", "upper_fence")


def grouped_density(spark: SparkSession, table_dir: str) -> DataFrame:
    """Gaussian kernel density of each measure per score on a 512-point grid per measure."""
    session.prepare(spark)
    long = long_measures(scored_samples(wine_table(spark, table_dir)))
    return distributions.grouped_density(long, "analysis", "quality", "value", "x", 512, 3)


def smooth_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """LOESS curve through the per-score means of alcohol, volatile acidity and sulphates."""
    session.prepare(spark)
    s = scored_samples(wine_table(spark, table_dir))
    long = reshape.wide_to_long(s, ["x", "quality"], EFFECT_KEYS, "series", "value", None).where(present("value"))
    points = long.groupBy("series", "quality").agg(F.avg("value").alias("mean_value"))
    return smoothing.loess_grid(points, ["series"], "quality", "mean_value", 80, 0.75)


# ---------------------------------------------------------------- rank correlation

def midrank(spark: SparkSession, table_dir: str) -> DataFrame:
    """Midrank of every distinct value of each of the twelve columns."""
    session.prepare(spark)
    return correlation.midranks(samples(wine_table(spark, table_dir)), CORRELATED)


def _spearman(spark, table_dir):
    return correlation.spearman(samples(wine_table(spark, table_dir)), CORRELATED, session.TableWriter(spark, "spearman"))


def spearman_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Spearman rho and pair count for all 144 ordered pairs of the twelve columns."""
    session.prepare(spark)
    return _spearman(spark, table_dir)


def spearman_pvalues(spark: SparkSession, table_dir: str) -> DataFrame:
    """Two-sided p-value of each Spearman correlation."""
    session.prepare(spark)
    s = _spearman(spark, table_dir)
    p = correlation.t_test_p(F.col("rho"), F.col("n"), F.col("pos_a") == F.col("pos_b"))
    return s.select("col_a", "col_b", "rho", "n", p.alias("p"))


def significant_correlations(spark: SparkSession, table_dir: str, alpha: float = 0.05) -> DataFrame:
    """Lower triangle without the diagonal; correlations with p above ``alpha`` blanked."""
    session.prepare(spark)
    s = _spearman(spark, table_dir).where(F.col("pos_a") > F.col("pos_b"))
    p = correlation.t_test_p(F.col("rho"), F.col("n"), F.lit(False))
    s = s.withColumn("p", p)
    return s.select("col_a", "col_b", "pos_a", "pos_b", "rho", "p",
                    F.when(F.col("p") <= alpha, F.col("rho")).alias("rho_shown"))


# ---------------------------------------------------------------- splits

def holdout_drop_unseen(spark: SparkSession, table_dir: str) -> DataFrame:
    """Seeded half of each score stratum trains; hold-out rows with an unseen effect value are dropped."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "holdout_drop_unseen")
    train, hold = seeded_sides(valid_samples(wine_table(spark, table_dir)), writer)
    return train.select("x", "quality", F.lit("training").alias("side")).unionByName(
        hold.select("x", "quality", F.lit("holdout").alias("side"))
    )


def seeded_sides(valid: DataFrame, writer: session.TableWriter) -> tuple[DataFrame, DataFrame]:
    """Write and return the seeded stratified training table and the reduced hold-out table."""
    valid = writer(valid, "valid")
    chosen = split.stratified_select(valid, "quality", TRAINING_SHARE, SEED, ["x"])
    chosen = writer(chosen, "chosen")
    train = writer.table(chosen.where("selected").drop("selected", "stratum"), "training")
    rest = chosen.where(~F.col("selected")).drop("selected", "stratum")
    hold = writer.table(split.keep_seen(rest, train, EFFECT_KEYS), "holdout")
    return train, hold


def stratified_folds(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Ten folds balanced within score quartile strata, a fixed function of the seed and rows."""
    session.prepare(spark)
    valid = valid_samples(wine_table(spark, table_dir))
    writer = session.TableWriter(spark, "stratified_folds")
    valid = writer(valid, "valid")
    folds = split.stratified_folds(valid, "quality", k, SEED, ["x"])
    return folds.select("x", "quality", F.col("stratum").cast("int"), "fold")


# ---------------------------------------------------------------- effect models

def wine_sequential_effects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Alcohol, volatile acidity and sulphates effects fitted in turn on the score."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "wine_sequential_effects")
    train, _ = _parity_sides(spark, table_dir, writer)
    m = fx.fit_effects(train, "quality", EFFECT_KEYS, [0.0], materialize=writer)
    return fx.effect_rows(m, EFFECT_KEYS, 0, "double")


def wine_lambda_sweep(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hold-out RMSE of the three shrunken effects for lambda = 0, 0.5, ..., 10."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "wine_lambda_sweep")
    train, hold = _parity_sides(spark, table_dir, writer)
    m = fx.fit_effects(train, "quality", EFFECT_KEYS, WINE_GRID, materialize=writer)
    return fx.sweep_rmse(hold, "quality", m)


def wine_tuned_effects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Best lambda by hold-out RMSE; its three effect tables are written."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "wine_tuned_effects")
    train, hold = _parity_sides(spark, table_dir, writer)
    m = fx.fit_effects(train, "quality", EFFECT_KEYS, WINE_GRID, materialize=writer)
    best = fx.best_lambda(fx.sweep_rmse(hold, "quality", m)).first()
    if best is None:
        return spark.createDataFrame([], "lam double, rmse double")
    i = m.lambdas.index(best["lam"])
    for j, k in enumerate(EFFECT_KEYS):
        writer.table(m.tables[j].select(k, F.col(f"b{i}").alias("b"), "n"), f"{k}_effects")
    return spark.createDataFrame([(best["lam"], best["rmse"])], "lam double, rmse double")


def effect_comparison(train: DataFrame, hold: DataFrame, writer) -> DataFrame:
    """Steps 1-3: the mean, the three effects, and the three effects at the best lambda."""
    mu = fx.training_mean(train, "quality")
    m = fx.fit_effects(train, "quality", EFFECT_KEYS, WINE_GRID, mu=mu, materialize=writer)
    sweep = writer(fx.sweep_rmse(hold, "quality", m), "sweep")
    best = fx.best_lambda(sweep).first()
    mean_row = hold.agg(fx.rmse_expr(F.col("quality"), F.lit(mu)).alias("rmse"))
    parts = [
        mean_row.select(F.lit(1).alias("step"), F.lit("mean").alias("model"), "rmse"),
        sweep.where(F.col("lam") == 0.0).select(F.lit(2).alias("step"),
                                                F.lit("alcohol+volatile_acidity+sulphates").alias("model"), "rmse"),
    ]
    if best is not None:
        parts.append(sweep.where(F.col("lam") == best["lam"]).select(
            F.lit(3).alias("step"), F.lit("regularized three effects").alias("model"), "rmse"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("step").cast("int"), "model", "rmse")


def wine_model_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hold-out RMSE of the mean, the three effects and the tuned shrunken effects."""
    session.prepare(spark)
    writer = session.TableWriter(spark, "wine_model_comparison")
    train, hold = _parity_sides(spark, table_dir, writer)
    return writer.table(effect_comparison(train, hold, writer), "results")


def effects_cv_metrics(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Ten-fold cross-validated RMSE, R-squared and MAE of the shrunken effects per lambda.

    The fold of a sample is ``x mod 10``.  Every fold's model and every lambda
    are fitted together: one aggregation per effect key, whatever the number
    of folds.  Scores are out-of-fold predictions of rows whose three values
    were seen in their fold's training rows.
    """
    session.prepare(spark)
    writer = session.TableWriter(spark, "effects_cv_metrics")
    valid = writer(valid_samples(wine_table(spark, table_dir)).withColumn("fold", (F.col("x") % k).cast("int")), "valid")
    model = fx.fit_effects_folds(valid, "quality", EFFECT_KEYS, WINE_GRID, k, materialize=writer)
    per_fold = writer(fold_metrics(fx.score_folds(valid, "quality", model), "quality", model.lambdas), "fold_metrics")
    return per_fold.groupBy("lam").agg(
        F.avg("rmse").alias("rmse"), F.avg("rsquared").alias("rsquared"), F.avg("mae").alias("mae"),
        F.stddev_samp("rmse").alias("rmse_sd"), F.stddev_samp("rsquared").alias("rsquared_sd"),
        F.stddev_samp("mae").alias("mae_sd"),
    )


def fold_metrics(scored: DataFrame, label: str, lambdas: list[float]) -> DataFrame:
    """RMSE, squared correlation and MAE per (fold, lam) from out-of-fold prediction arrays."""
    y = F.col(label)
    long = scored.select("fold", y, F.posexplode("pred").alias("i", "p"))
    err = y - F.col("p")
    return long.groupBy("fold", "i").agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        # Null where predictions or scores are constant.
        F.pow(F.try_divide(F.covar_samp("p", y), F.stddev_samp("p") * F.stddev_samp(y)), 2).alias("rsquared"),
        F.avg(F.abs(err)).alias("mae"),
    ).select("fold", F.element_at(F.array(*[F.lit(x) for x in lambdas]), F.col("i") + 1).alias("lam"),
             "rmse", "rsquared", "mae")
