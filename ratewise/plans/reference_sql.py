"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

Each constant is a complete query over the project tables registered as views
under their own names; tests run it in DuckDB and compare with the Spark job.
Shared pieces are common table expressions: valid ratings, the parsed
catalogue, the rule-based hold-out and the strict parse of delivered lines.
"""

from __future__ import annotations

# White space trimmed from text fields: space, tab, newline, carriage return, form feed, vertical tab.
WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
SCALE = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"


def nan(expr: str) -> str:
    """True for NaN; tested through its text form, which every DuckDB scan path keeps."""
    return f"(lower(CAST({expr} AS VARCHAR)) = 'nan')"


VALID = f"""valid AS (
  SELECT DISTINCT user_id, movie_id, rating, epoch_s FROM ratings WHERE rating IN {SCALE})"""

CATALOGUE = f"""cat_raw AS (
  SELECT line_id, value, instr(value, '::') AS p1 FROM movie_lines),
cat_split AS (
  SELECT line_id,
         CASE WHEN p1 = 0 THEN value ELSE substr(value, 1, p1 - 1) END AS f1,
         CASE WHEN p1 = 0 THEN '' ELSE substr(value, p1 + 2) END AS rest
  FROM cat_raw),
cat_fields AS (
  SELECT line_id, f1,
         CASE WHEN instr(rest, '::') = 0 THEN rest ELSE substr(rest, 1, instr(rest, '::') - 1) END AS f2,
         CASE WHEN instr(rest, '::') = 0 THEN '' ELSE substr(rest, instr(rest, '::') + 2) END AS f3
  FROM cat_split),
cat_typed AS (
  SELECT line_id, f1, f2, f3,
         CASE WHEN regexp_full_match(trim(f1, {WS}), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f1, {WS}) AS BIGINT) END AS movie_id
  FROM cat_fields),
movies AS (
  SELECT movie_id, arg_min(f2, line_id) AS title, arg_min(f3, line_id) AS genres
  FROM cat_typed WHERE movie_id IS NOT NULL GROUP BY movie_id),
movies_y AS (
  SELECT movie_id, title, genres,
         CASE WHEN length(title) >= 5 AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{{4}}')
              THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END AS release_year,
         CASE WHEN length(title) > 6 THEN substr(title, 1, length(title) - 6) ELSE '' END AS title_clean
  FROM movies)"""

RULE_SPLIT = f"""{VALID},
cand AS (SELECT *, (user_id + 7 * movie_id) % 10 = 0 AS is_cand FROM valid),
rest_users AS (SELECT DISTINCT user_id FROM cand WHERE NOT is_cand),
rest_movies AS (SELECT DISTINCT movie_id FROM cand WHERE NOT is_cand),
sides AS (
  SELECT c.*, CASE WHEN is_cand AND user_id IN (SELECT user_id FROM rest_users)
                        AND movie_id IN (SELECT movie_id FROM rest_movies)
                   THEN 'holdout' ELSE 'training' END AS side
  FROM cand c),
training AS (SELECT user_id, movie_id, rating, epoch_s FROM sides WHERE side = 'training'),
holdout AS (SELECT user_id, movie_id, rating, epoch_s FROM sides WHERE side = 'holdout'),
mu AS (SELECT avg(rating) AS mu FROM training)"""

LINES = f"""ln AS (
  SELECT line_id, file_name, received_at, value, trim(value, {WS}) AS v FROM rating_lines),
ln_parts AS (
  SELECT *, string_split(v, '::') AS parts FROM ln),
ln_fields AS (
  SELECT *, len(parts) AS n_fields,
         trim(parts[1], {WS}) AS s1, trim(parts[2], {WS}) AS s2,
         trim(parts[3], {WS}) AS s3, trim(parts[4], {WS}) AS s4
  FROM ln_parts),
ln_typed AS (
  SELECT line_id, file_name, received_at, value, n_fields,
         CASE WHEN regexp_full_match(s1, '[0-9]+') THEN TRY_CAST(s1 AS BIGINT) END AS u,
         CASE WHEN regexp_full_match(s2, '[0-9]+') THEN TRY_CAST(s2 AS BIGINT) END AS m,
         CASE WHEN regexp_full_match(s3, '[0-9]+([.][0-9]+)?') THEN TRY_CAST(s3 AS DOUBLE) END AS r,
         CASE WHEN regexp_full_match(s4, '[0-9]+') THEN TRY_CAST(s4 AS BIGINT) END AS e
  FROM ln_fields),
ln_valid AS (
  SELECT *, (n_fields = 4 AND u IS NOT NULL AND m IS NOT NULL AND e IS NOT NULL
             AND r IS NOT NULL AND r IN {SCALE}) AS valid
  FROM ln_typed),
ln_ranked AS (
  SELECT *, CASE WHEN valid THEN row_number() OVER (PARTITION BY valid, u, m, r, e ORDER BY line_id) END AS rn
  FROM ln_valid),
delivered AS (
  SELECT line_id, file_name, received_at, u AS user_id, m AS movie_id, r AS rating, e AS epoch_s
  FROM ln_ranked WHERE valid AND rn = 1)"""

GLOBAL_MEAN = f"""WITH {VALID}
SELECT avg(rating) AS mu, count(*) AS n FROM valid"""

RATING_YEAR_MEANS = f"""WITH {VALID}
SELECT strftime(make_timestamp(epoch_s * 1000000), '%Y') AS rating_year,
       avg(rating) AS mean_rating, count(*) AS n_ratings
FROM valid GROUP BY 1"""

RELEASE_YEAR_MEANS = f"""WITH {VALID}, {CATALOGUE}
SELECT y.release_year, avg(v.rating) AS mean_rating, count(*) AS n_ratings
FROM valid v LEFT JOIN movies_y y USING (movie_id) GROUP BY 1"""

HALF_STAR_SHARE_BY_YEAR = f"""WITH {VALID}
SELECT strftime(make_timestamp(epoch_s * 1000000), '%Y') AS rating_year, count(*) AS n_ratings,
       count(*) FILTER (WHERE rating IN (0.5, 1.5, 2.5, 3.5, 4.5)) AS n_half,
       count(*) FILTER (WHERE rating IN (0.5, 1.5, 2.5, 3.5, 4.5)) / count(*) AS half_share
FROM valid WHERE epoch_s IS NOT NULL GROUP BY 1"""

RATING_HISTOGRAM = f"""WITH v AS (SELECT rating / 0.5 AS z FROM ratings WHERE rating IS NOT NULL AND NOT {nan('rating')}),
lo AS (SELECT CAST(floor(min(z) + 0.5) AS BIGINT) AS lo, CAST(max(ceil(z - 0.5)) AS BIGINT) AS hi FROM v),
binned AS (SELECT greatest(CAST(ceil(z - 0.5) AS BIGINT), lo) AS k FROM v, lo),
counts AS (SELECT k, count(*) AS n FROM binned GROUP BY k),
bins AS (SELECT unnest(range(lo, hi + 1)) AS k FROM lo)
SELECT CAST(b.k * 0.5 AS DOUBLE) AS center, coalesce(c.n, 0) AS n FROM bins b LEFT JOIN counts c USING (k)"""

RMSE = """WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL)
SELECT 'constant' AS target, count(*) AS n, sqrt(avg((rating - 3.5) ^ 2)) AS rmse FROM r
UNION ALL
SELECT 'column', count(*),
       CASE WHEN count(epoch_s) = count(*)
            THEN sqrt(avg((rating - (1 + 4 * (epoch_s - 820454400) / 410313599.0)) ^ 2)) END
FROM r"""


def _summary(table: str, columns: list[str], floats: bool) -> str:
    parts = []
    for c in columns:
        val = f"CAST({c} AS DOUBLE)"
        keep = f"{c} IS NOT NULL" + (f" AND NOT {nan(val)}" if floats else "")
        miss = f"{c} IS NULL" + (f" OR {nan(val)}" if floats else "")
        v = f"(CASE WHEN {keep} THEN {val} END)"
        parts.append(
            f"SELECT '{c}' AS column_name, min({v}) AS min_value, quantile_cont({v}, 0.25) AS q1, "
            f"quantile_cont({v}, 0.5) AS median, avg({v}) AS mean_value, quantile_cont({v}, 0.75) AS q3, "
            f"max({v}) AS max_value, count(*) FILTER (WHERE {miss}) AS n_missing FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


RATINGS_SUMMARY_PROFILE = _summary("ratings", ["user_id", "movie_id", "rating", "epoch_s"], floats=False)

WINE_COLUMNS = [
    "x", "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol", "quality",
]
MEASURES = WINE_COLUMNS[1:12]
SUMMARY_PROFILE = _summary("wine_samples", WINE_COLUMNS, floats=True)

VALIDATE_RATINGS = f"""WITH {CATALOGUE},
r AS (SELECT user_id, movie_id, rating, epoch_s FROM ratings),
known AS (SELECT DISTINCT movie_id FROM cat_typed WHERE movie_id IS NOT NULL),
d AS (SELECT DISTINCT * FROM r)
SELECT 'null_rating' AS "check", count(*) FILTER (WHERE rating IS NULL) AS n FROM r
UNION ALL SELECT 'bad_rating', count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN {SCALE}) FROM r
UNION ALL SELECT 'null_time', count(*) FILTER (WHERE epoch_s IS NULL) FROM r
UNION ALL SELECT 'time_out_of_span', count(*) FILTER (WHERE epoch_s < 788918400 OR epoch_s >= 1262304000) FROM r
UNION ALL SELECT 'unknown_movie', count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM known)) FROM r
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM r) - (SELECT count(*) FROM d)
UNION ALL SELECT 'rerated_pair', (SELECT count(*) FROM d) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM d))
UNION ALL SELECT 'rows', count(*) FROM r"""

ENRICH_RATINGS = f"""WITH {CATALOGUE}
SELECT r.user_id, r.movie_id, r.rating, r.epoch_s, make_timestamp(r.epoch_s * 1000000) AS rated_at,
       strftime(make_timestamp(r.epoch_s * 1000000), '%Y') AS rating_year,
       y.title_clean, y.genres, y.release_year
FROM ratings r LEFT JOIN movies_y y USING (movie_id)"""

STABLE_SORT = f"""WITH {CATALOGUE}
SELECT row_number() OVER (ORDER BY y.release_year ASC NULLS LAST, r.user_id, r.movie_id,
                                   r.epoch_s ASC NULLS LAST, r.rating ASC NULLS LAST) AS pos,
       y.release_year, r.user_id, r.movie_id, r.rating, r.epoch_s
FROM ratings r LEFT JOIN movies_y y USING (movie_id)"""

MOVIE_EFFECT_LEADERS = f"""WITH {VALID}, {CATALOGUE},
mu AS (SELECT avg(rating) AS mu FROM valid),
b AS (SELECT movie_id, sum(rating - mu) / (count(*) + 5.25) AS b, count(*) AS n FROM valid, mu GROUP BY movie_id),
top AS (SELECT *, row_number() OVER (ORDER BY b DESC, movie_id ASC) AS rank FROM b)
SELECT CAST(rank AS INTEGER) AS rank, top.movie_id, y.title, b, n
FROM top LEFT JOIN movies_y y USING (movie_id) WHERE rank <= 20"""

BASELINE_MODEL = f"""WITH {RULE_SPLIT}
SELECT mu, (SELECT sqrt(avg((rating - mu) ^ 2)) FROM holdout) AS rmse,
       (SELECT count(*) FROM training) AS n_training, (SELECT count(*) FROM holdout) AS n_holdout
FROM mu"""


def _effects(lam: str) -> str:
    return f"""bm AS (SELECT movie_id, sum(rating - mu) / (count(*) + {lam}) AS b, count(*) AS n
        FROM training, mu GROUP BY movie_id),
bu AS (SELECT t.user_id, sum(t.rating - mu - bm.b) / (count(*) + {lam}) AS b, count(*) AS n
        FROM training t JOIN bm USING (movie_id), mu GROUP BY t.user_id)"""


SEQUENTIAL_EFFECTS = f"""WITH {RULE_SPLIT}, {_effects('0')}
SELECT 'movie' AS effect, movie_id AS key_value, b, n FROM bm
UNION ALL SELECT 'user', user_id, b, n FROM bu"""

REGULARIZED_EFFECTS = f"""WITH {RULE_SPLIT}, {_effects('5.25')}
SELECT 'movie' AS effect, movie_id AS key_value, b, n FROM bm
UNION ALL SELECT 'user', user_id, b, n FROM bu"""

PREDICT_EFFECTS = f"""WITH {RULE_SPLIT}, {_effects('5.25')}
SELECT h.user_id, h.movie_id, h.rating, h.epoch_s, bm.b AS b_movie, bu.b AS b_user, mu + bm.b + bu.b AS pred
FROM holdout h LEFT JOIN bm USING (movie_id) LEFT JOIN bu USING (user_id), mu"""

_YEAR_SPLIT = f"""{RULE_SPLIT}, {CATALOGUE},
ty AS (SELECT t.*, y.release_year FROM training t LEFT JOIN movies_y y USING (movie_id))"""

SINGLE_EFFECT = f"""WITH {_YEAR_SPLIT}
SELECT 'movie' AS effect, movie_id AS key_value, avg(rating - mu) AS b, count(*) AS n FROM ty, mu GROUP BY movie_id
UNION ALL SELECT 'user', user_id, avg(rating - mu), count(*) FROM ty, mu GROUP BY user_id
UNION ALL SELECT 'release_year', release_year, avg(rating - mu), count(*) FROM ty, mu GROUP BY release_year"""

SEQUENTIAL_EFFECTS_YEAR = f"""WITH {_YEAR_SPLIT},
bm AS (SELECT movie_id, avg(rating - mu) AS b, count(*) AS n FROM ty, mu GROUP BY movie_id),
bu AS (SELECT t.user_id, avg(t.rating - mu - bm.b) AS b, count(*) AS n FROM ty t JOIN bm USING (movie_id), mu
       GROUP BY t.user_id),
by_ AS (SELECT t.release_year, avg(t.rating - mu - bm.b - bu.b) AS b, count(*) AS n
        FROM ty t JOIN bm USING (movie_id) JOIN bu USING (user_id), mu GROUP BY t.release_year)
SELECT 'movie' AS effect, movie_id AS key_value, b, n FROM bm
UNION ALL SELECT 'user', user_id, b, n FROM bu
UNION ALL SELECT 'release_year', release_year, b, n FROM by_"""

_SWEEP = f"""{RULE_SPLIT},
lams AS (SELECT i * 0.25 AS lam FROM range(0, 41) t(i)),
bm AS (SELECT lam, movie_id, sum(rating - mu) / (count(*) + lam) AS b FROM training, mu, lams GROUP BY lam, movie_id),
bu AS (SELECT bm.lam, t.user_id, sum(t.rating - mu - bm.b) / (count(*) + bm.lam) AS b
       FROM training t JOIN bm USING (movie_id), mu GROUP BY bm.lam, t.user_id),
preds AS (SELECT l.lam, h.rating, mu + bm.b + bu.b AS pred
          FROM holdout h CROSS JOIN lams l
          LEFT JOIN bm ON bm.lam = l.lam AND bm.movie_id = h.movie_id
          LEFT JOIN bu ON bu.lam = l.lam AND bu.user_id = h.user_id, mu),
sweep AS (SELECT lam, CASE WHEN count(pred) = count(*) THEN sqrt(avg((rating - pred) ^ 2)) END AS rmse
          FROM preds GROUP BY lam)"""

LAMBDA_SWEEP = f"""WITH {_SWEEP}
SELECT CAST(lam AS DOUBLE) AS lam, rmse FROM sweep"""

TUNED_EFFECTS = f"""WITH {_SWEEP},
best AS (SELECT lam, rmse FROM sweep WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1)
SELECT CAST(lam AS DOUBLE) AS lam, rmse,
       (SELECT count(DISTINCT movie_id) FROM training) AS n_movies,
       (SELECT count(DISTINCT user_id) FROM training) AS n_users
FROM best"""

RATINGS_MODEL_COMPARISON = f"""WITH {_SWEEP}, {CATALOGUE},
ty AS (SELECT t.*, y.release_year FROM training t LEFT JOIN movies_y y USING (movie_id)),
hy AS (SELECT h.*, y.release_year FROM holdout h LEFT JOIN movies_y y USING (movie_id)),
m0 AS (SELECT movie_id, avg(rating - mu) AS b FROM ty, mu GROUP BY movie_id),
u0 AS (SELECT user_id, avg(rating - mu) AS b FROM ty, mu GROUP BY user_id),
y0 AS (SELECT release_year, avg(rating - mu) AS b FROM ty, mu GROUP BY release_year),
mu1 AS (SELECT t.user_id, avg(t.rating - mu - m0.b) AS b FROM ty t JOIN m0 USING (movie_id), mu GROUP BY t.user_id),
my1 AS (SELECT t.release_year, avg(t.rating - mu - m0.b - mu1.b) AS b
        FROM ty t JOIN m0 USING (movie_id) JOIN mu1 USING (user_id), mu GROUP BY t.release_year),
scored AS (
  SELECT h.rating, mu AS p1, mu + m0.b AS p2, mu + u0.b AS p3, mu + y0.b AS p4, mu + m0.b + mu1.b AS p5,
         mu + m0.b + mu1.b + my1.b AS p6
  FROM hy h LEFT JOIN m0 USING (movie_id) LEFT JOIN u0 USING (user_id)
  LEFT JOIN y0 ON y0.release_year IS NOT DISTINCT FROM h.release_year
  LEFT JOIN mu1 USING (user_id) LEFT JOIN my1 ON my1.release_year IS NOT DISTINCT FROM h.release_year, mu),
best AS (SELECT rmse FROM sweep WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1)
SELECT 1 AS step, 'mean' AS model, sqrt(avg((rating - p1) ^ 2)) AS rmse FROM scored
UNION ALL SELECT 2, 'movie', CASE WHEN count(p2) = count(*) THEN sqrt(avg((rating - p2) ^ 2)) END FROM scored
UNION ALL SELECT 3, 'user', CASE WHEN count(p3) = count(*) THEN sqrt(avg((rating - p3) ^ 2)) END FROM scored
UNION ALL SELECT 4, 'release_year', CASE WHEN count(p4) = count(*) THEN sqrt(avg((rating - p4) ^ 2)) END FROM scored
UNION ALL SELECT 5, 'movie+user', CASE WHEN count(p5) = count(*) THEN sqrt(avg((rating - p5) ^ 2)) END FROM scored
UNION ALL SELECT 6, 'movie+user+release_year',
                 CASE WHEN count(p6) = count(*) THEN sqrt(avg((rating - p6) ^ 2)) END FROM scored
UNION ALL SELECT 7, 'regularized movie+user', rmse FROM best"""

READ_DELIMITED = f"""WITH p AS (SELECT line_id, string_split(value, '::') AS parts FROM rating_lines),
f AS (SELECT line_id, trim(parts[1], {WS}) AS s1, trim(parts[2], {WS}) AS s2,
             trim(parts[3], {WS}) AS s3, trim(parts[4], {WS}) AS s4 FROM p)
SELECT line_id,
       CASE WHEN regexp_full_match(s1, '[+-]?[0-9]+') THEN TRY_CAST(s1 AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(s2, '[+-]?[0-9]+') THEN TRY_CAST(s2 AS BIGINT) END AS movie_id,
       CASE WHEN regexp_full_match(s3, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(s3 AS DOUBLE) END AS rating,
       CASE WHEN regexp_full_match(s4, '[+-]?[0-9]+') THEN TRY_CAST(s4 AS BIGINT) END AS epoch_s
FROM f"""

READ_SPLIT_FIXED = f"""WITH {CATALOGUE}
SELECT line_id, f1, f2, f3 FROM cat_fields"""

REPLACE_ALL = """SELECT line_id, replace(value, '::', chr(9)) AS value FROM rating_lines"""

ENCODE_SEEN_LEVELS = f"""WITH u AS (
  SELECT line_id, trim(CASE WHEN instr(value, '::') = 0 THEN value ELSE substr(value, 1, instr(value, '::') - 1) END,
                       {WS}) AS s FROM rating_lines),
t AS (SELECT line_id, TRY_CAST(s AS BIGINT) AS user_id FROM u WHERE regexp_full_match(s, '[0-9]+')),
f AS (SELECT user_id, min(line_id) AS first_line_id FROM t WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, first_line_id, CAST(row_number() OVER (ORDER BY first_line_id, user_id) AS INTEGER) AS level FROM f"""

INGEST_MOVIE_CATALOGUE = f"""WITH {CATALOGUE}
SELECT movie_id, title, genres, release_year, title_clean FROM movies_y"""

INGEST_RATING_LINES = f"""WITH {LINES}
SELECT line_id, file_name, received_at, user_id, movie_id, rating, epoch_s,
       make_timestamp(epoch_s * 1000000) AS event_time
FROM delivered"""

DELIVERY_FILE_AUDIT = f"""WITH {LINES}
SELECT file_name, min(received_at) AS received_at, count(*) AS n_lines,
       count(*) FILTER (WHERE valid AND rn = 1) AS n_valid,
       count(*) FILTER (WHERE valid AND rn > 1) AS n_resent,
       count(*) FILTER (WHERE NOT valid) AS n_malformed,
       count(*) FILTER (WHERE valid AND rn = 1 AND e < epoch(received_at) - 86400) AS n_late,
       bool_or(lower(trim(regexp_replace(trim(value, {WS}), '^' || chr(65279), ''), {WS})) LIKE 'userid%') AS has_header
FROM ln_ranked GROUP BY file_name"""

_MERGED = f"""{LINES},
hist AS (SELECT DISTINCT user_id, movie_id, rating, epoch_s, 0 AS src FROM ratings
         WHERE rating IN {SCALE} AND epoch_s IS NOT NULL),
dl AS (SELECT user_id, movie_id, rating, epoch_s, 1 AS src FROM delivered),
allr AS (SELECT * FROM hist UNION ALL SELECT * FROM dl),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC, src DESC, rating DESC) AS rn
           FROM allr),
merged AS (SELECT user_id, movie_id, rating, epoch_s, CASE WHEN src = 1 THEN 'delivery' ELSE 'history' END AS source
           FROM ranked WHERE rn = 1)"""

MERGE_RATING_DELIVERIES = f"""WITH {_MERGED}
SELECT * FROM merged"""

REFRESH_EFFECT_TABLES = f"""WITH {_MERGED},
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM merged),
bm AS (SELECT movie_id, sum(rating - mu) / (count(*) + 5.25) AS b, count(*) AS n FROM merged, mu GROUP BY movie_id),
bu AS (SELECT t.user_id, sum(t.rating - mu - bm.b) / (count(*) + 5.25) AS b, count(*) AS n
       FROM merged t JOIN bm USING (movie_id), mu GROUP BY t.user_id)
SELECT 'movie' AS effect, movie_id AS key_value, b, n FROM bm
UNION ALL SELECT 'user', user_id, b, n FROM bu
UNION ALL SELECT 'mu', NULL, mu, n FROM mu"""

SCORE_DELIVERIES = f"""WITH {VALID}, {LINES},
mu AS (SELECT avg(rating) AS mu FROM valid),
bm AS (SELECT movie_id, sum(rating - mu) / (count(*) + 5.25) AS b FROM valid, mu GROUP BY movie_id),
bu AS (SELECT t.user_id, sum(t.rating - mu - bm.b) / (count(*) + 5.25) AS b
       FROM valid t JOIN bm USING (movie_id), mu GROUP BY t.user_id),
s AS (SELECT d.received_at, d.rating, bm.b AS bmv, bu.b AS buv FROM delivered d
      LEFT JOIN bm USING (movie_id) LEFT JOIN bu USING (user_id))
SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, count(*) AS n_lines,
       count(*) FILTER (WHERE bmv IS NULL OR buv IS NULL) AS n_unseen,
       sqrt(avg((rating - (mu + coalesce(bmv, 0) + coalesce(buv, 0))) ^ 2)) AS rmse
FROM s, mu GROUP BY 1, mu"""


EFFECT_DRIFT = f"""WITH {_MERGED}, {VALID},
old AS (SELECT user_id, movie_id, max(struct_pack(e := epoch_s, r := rating)).r AS rating
        FROM valid WHERE epoch_s IS NOT NULL GROUP BY 1, 2),
mo AS (SELECT avg(rating) AS mu FROM old), mn AS (SELECT avg(rating) AS mu FROM merged),
o AS (SELECT movie_id, sum(rating - mu) / (count(*) + 5.25) AS b, count(*) AS n FROM old, mo GROUP BY movie_id),
w AS (SELECT movie_id, sum(rating - mu) / (count(*) + 5.25) AS b, count(*) AS n FROM merged, mn GROUP BY movie_id)
SELECT movie_id, o.b AS b_old, coalesce(o.n, 0) AS n_old, w.b AS b_new, coalesce(w.n, 0) AS n_new, w.b - o.b AS drift
FROM o FULL JOIN w USING (movie_id)"""

USER_GENRE_TASTE = f"""WITH {VALID}, {CATALOGUE},
names AS (SELECT DISTINCT movie_id, trim(g, {WS}) AS genre
          FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies)),
own AS (SELECT user_id, avg(rating) AS user_mean FROM valid GROUP BY user_id)
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS mean_rating, any_value(user_mean) AS user_mean
FROM valid JOIN names USING (movie_id) JOIN own USING (user_id) WHERE genre <> '' GROUP BY user_id, genre"""

RATING_MODEL_BACKTEST = f"""WITH {VALID},
rated AS (SELECT *, strftime(make_timestamp(epoch_s * 1000000), '%Y') AS year FROM valid WHERE epoch_s IS NOT NULL),
years AS (SELECT DISTINCT year AS rating_year FROM rated),
past AS (SELECT * FROM years JOIN rated ON year < rating_year),
mu AS (SELECT rating_year, avg(rating) AS mu, count(*) AS n_train FROM past GROUP BY rating_year),
bm AS (SELECT rating_year, movie_id, sum(rating - mu) / (count(*) + 5.25) AS bm
       FROM past JOIN mu USING (rating_year) GROUP BY 1, 2),
bu AS (SELECT rating_year, user_id, sum(rating - mu - bm) / (count(*) + 5.25) AS bu
       FROM past JOIN mu USING (rating_year) JOIN bm USING (rating_year, movie_id) GROUP BY 1, 2)
SELECT y.rating_year, coalesce(any_value(n_train), 0) AS n_train, count(*) AS n_scored,
       count(*) FILTER (WHERE bm IS NULL OR bu IS NULL) AS n_unseen, sqrt(avg((rating - mu) ^ 2)) AS rmse_mean,
       sqrt(avg((rating - mu - coalesce(bm, 0) - coalesce(bu, 0)) ^ 2)) AS rmse
FROM years y JOIN rated r ON r.year = y.rating_year LEFT JOIN mu ON mu.rating_year = y.rating_year
LEFT JOIN bm ON bm.rating_year = y.rating_year AND bm.movie_id = r.movie_id
LEFT JOIN bu ON bu.rating_year = y.rating_year AND bu.user_id = r.user_id GROUP BY y.rating_year"""


def _missing(table: str, columns: dict[str, bool]) -> str:
    parts = []
    for c, is_float in columns.items():
        cond = f"{c} IS NULL" + (f" OR {nan(c)}" if is_float else "")
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                     f"count(*) FILTER (WHERE {cond}) AS n_missing FROM {table}")
    return "\nUNION ALL\n".join(parts)


_MISSING_PARTS = "\nUNION ALL\n".join([
    _missing("ratings", {"user_id": False, "movie_id": False, "rating": True, "epoch_s": False}),
    _missing("rating_lines", {"line_id": False, "file_name": False, "received_at": False, "value": False}),
    _missing("movie_lines", {"line_id": False, "value": False}),
    _missing("wine_samples", {c: c not in ("x", "quality") for c in WINE_COLUMNS}),
])

MISSING_CHECK = f"""WITH cells AS ({_MISSING_PARTS}),
tables AS (SELECT table_name, '*' AS column_name, max(n_rows) AS n_rows, sum(n_missing) AS n_missing
           FROM cells GROUP BY table_name)
SELECT table_name, column_name, n_rows, n_missing, n_missing > 0 AS any_missing FROM cells
UNION ALL SELECT table_name, column_name, n_rows, n_missing, n_missing > 0 FROM tables"""

# ---------------------------------------------------------------- wine

_MEASURE_LIST = ", ".join(MEASURES)
_SAMPLES = "samples AS (SELECT DISTINCT * FROM wine_samples)"
_SCORED = f"{_SAMPLES},\nscored AS (SELECT * FROM samples WHERE quality BETWEEN 3 AND 8)"
_LONG = f"""{_SCORED},
long AS (SELECT x, quality, analysis, value FROM scored
         UNPIVOT (value FOR analysis IN ({_MEASURE_LIST}))),
pv AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT {nan('value')})"""

WIDE_TO_LONG = f"""SELECT x, quality, analysis,
       CAST(list_position([{", ".join(repr(m) for m in MEASURES)}], analysis) AS INTEGER) AS analysis_pos, results
FROM wine_samples UNPIVOT INCLUDE NULLS (results FOR analysis IN ({_MEASURE_LIST}))"""

ENCODE_FIXED_LEVELS = """SELECT x, quality,
       CASE WHEN quality BETWEEN 3 AND 8 THEN CAST(quality AS VARCHAR) END AS score_level,
       CASE WHEN quality BETWEEN 3 AND 8 THEN CAST(quality - 2 AS INTEGER) END AS score_code
FROM wine_samples"""

WINE_SCORE_MEANS = f"""WITH {_SAMPLES}
SELECT quality,
       avg(alcohol) FILTER (WHERE NOT {nan('alcohol')}) AS mean_alcohol,
       avg(volatile_acidity) FILTER (WHERE NOT {nan('volatile_acidity')}) AS mean_volatile_acidity,
       avg(sulphates) FILTER (WHERE NOT {nan('sulphates')}) AS mean_sulphates,
       count(*) AS n_samples
FROM samples GROUP BY quality"""

FACET_POINTS = f"""WITH {_LONG}
SELECT analysis, quality, value, count(*) AS n FROM pv GROUP BY ALL"""

_QUARTILES = """q AS (SELECT analysis, quality, count(*) AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM pv GROUP BY analysis, quality),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)"""

BOX_STATS = f"""WITH {_LONG}, {_QUARTILES}
SELECT f.analysis, f.quality, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       coalesce(min(value) FILTER (WHERE value >= lower_fence AND value <= q1), f.q1) AS lower_whisker,
       coalesce(max(value) FILTER (WHERE value <= upper_fence AND value >= q3), f.q3) AS upper_whisker,
       count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS n_outliers
FROM f JOIN pv USING (analysis, quality)
GROUP BY f.analysis, f.quality, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence"""

BOX_OUTLIERS = f"""WITH {_LONG}, {_QUARTILES}
SELECT x, analysis, quality, value, CASE WHEN value < lower_fence THEN 'low' ELSE 'high' END AS side
FROM pv JOIN f USING (analysis, quality) WHERE value < lower_fence OR value > upper_fence"""

GROUPED_DENSITY = f"""WITH {_LONG},
g AS (SELECT analysis, quality, count(*) AS n, stddev_samp(value) AS sd,
             quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
             min(value) AS lo, max(value) AS hi, arg_min(value, x) AS first_value
      FROM pv GROUP BY analysis, quality HAVING count(*) >= 3),
bw AS (SELECT *, 0.9 * (CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34)
                              WHEN sd > 0 THEN sd WHEN abs(first_value) > 0 THEN abs(first_value) ELSE 1 END)
                 * pow(n, -0.2) AS bw FROM g),
m AS (SELECT analysis, avg(bw) AS h, min(lo) AS lo, max(hi) AS hi FROM bw GROUP BY analysis),
grid AS (SELECT analysis, h, i, lo - 3 * h + i * (hi - lo + 6 * h) / 511 AS t FROM m, range(0, 512) r(i))
SELECT b.analysis, b.quality, CAST(grid.i AS INTEGER) AS i, grid.t,
       sum(exp(-0.5 * ((grid.t - pv.value) / grid.h) ^ 2) / sqrt(2 * pi())) / (b.n * grid.h) AS density
FROM bw b JOIN grid USING (analysis) JOIN pv ON pv.analysis = b.analysis AND pv.quality = b.quality
GROUP BY b.analysis, b.quality, grid.i, grid.t, b.n, grid.h"""

_CORR_COLUMNS = MEASURES + ["quality"]

MIDRANK = f"""WITH {_SAMPLES},
long AS (SELECT column_name, CAST(value AS DOUBLE) AS value FROM
         (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _CORR_COLUMNS)} FROM samples)
         UNPIVOT (value FOR column_name IN ({", ".join(_CORR_COLUMNS)}))),
c AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL AND NOT {nan('value')} GROUP BY ALL)
SELECT column_name, value, n,
       sum(n) OVER (PARTITION BY column_name ORDER BY value ROWS UNBOUNDED PRECEDING) - (n - 1) / 2.0 AS midrank
FROM c"""

_WINE_SPLIT = f"""{_SAMPLES},
valid AS (SELECT * FROM samples WHERE quality BETWEEN 3 AND 8
          {"".join(f" AND {m} IS NOT NULL AND NOT {nan(m)}" for m in MEASURES)}),
training AS (SELECT * FROM valid WHERE x % 2 = 0),
holdout AS (SELECT * FROM valid WHERE x % 2 <> 0
            AND alcohol IN (SELECT alcohol FROM training)
            AND volatile_acidity IN (SELECT volatile_acidity FROM training)
            AND sulphates IN (SELECT sulphates FROM training)),
mu AS (SELECT avg(quality) AS mu FROM training)"""

WINE_SEQUENTIAL_EFFECTS = f"""WITH {_WINE_SPLIT},
ba AS (SELECT alcohol, avg(quality - mu) AS b, count(*) AS n FROM training, mu GROUP BY alcohol),
bv AS (SELECT t.volatile_acidity, avg(t.quality - mu - ba.b) AS b, count(*) AS n
       FROM training t JOIN ba USING (alcohol), mu GROUP BY t.volatile_acidity),
bs AS (SELECT t.sulphates, avg(t.quality - mu - ba.b - bv.b) AS b, count(*) AS n
       FROM training t JOIN ba USING (alcohol) JOIN bv USING (volatile_acidity), mu GROUP BY t.sulphates)
SELECT 'alcohol' AS effect, alcohol AS key_value, b, n FROM ba
UNION ALL SELECT 'volatile_acidity', volatile_acidity, b, n FROM bv
UNION ALL SELECT 'sulphates', sulphates, b, n FROM bs"""

_WINE_SWEEP = f"""{_WINE_SPLIT},
lams AS (SELECT i * 0.5 AS lam FROM range(0, 21) t(i)),
ba AS (SELECT lam, alcohol, sum(quality - mu) / (count(*) + lam) AS b FROM training, mu, lams GROUP BY lam, alcohol),
bv AS (SELECT ba.lam, t.volatile_acidity, sum(t.quality - mu - ba.b) / (count(*) + ba.lam) AS b
       FROM training t JOIN ba USING (alcohol), mu GROUP BY ba.lam, t.volatile_acidity),
bs AS (SELECT ba.lam, t.sulphates, sum(t.quality - mu - ba.b - bv.b) / (count(*) + ba.lam) AS b
       FROM training t JOIN ba USING (alcohol) JOIN bv ON bv.lam = ba.lam AND bv.volatile_acidity = t.volatile_acidity,
            mu GROUP BY ba.lam, t.sulphates),
preds AS (SELECT l.lam, h.quality, mu + ba.b + bv.b + bs.b AS pred
          FROM holdout h CROSS JOIN lams l
          LEFT JOIN ba ON ba.lam = l.lam AND ba.alcohol = h.alcohol
          LEFT JOIN bv ON bv.lam = l.lam AND bv.volatile_acidity = h.volatile_acidity
          LEFT JOIN bs ON bs.lam = l.lam AND bs.sulphates = h.sulphates, mu),
sweep AS (SELECT lam, CASE WHEN count(pred) = count(*) THEN sqrt(avg((quality - pred) ^ 2)) END AS rmse
          FROM preds GROUP BY lam)"""

WINE_LAMBDA_SWEEP = f"""WITH {_WINE_SWEEP}
SELECT CAST(lam AS DOUBLE) AS lam, rmse FROM sweep"""

WINE_TUNED_EFFECTS = f"""WITH {_WINE_SWEEP}
SELECT CAST(lam AS DOUBLE) AS lam, rmse FROM sweep WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1"""

WINE_MODEL_COMPARISON = f"""WITH {_WINE_SWEEP}
SELECT 1 AS step, 'mean' AS model, (SELECT sqrt(avg((quality - mu) ^ 2)) FROM holdout, mu) AS rmse
UNION ALL SELECT 2, 'alcohol+volatile_acidity+sulphates', rmse FROM sweep WHERE lam = 0
UNION ALL SELECT 3, 'regularized three effects', rmse
          FROM (SELECT rmse FROM sweep WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1)"""


TIMED = f"""timed AS (
  SELECT DISTINCT user_id, movie_id, rating, epoch_s FROM ratings WHERE rating IN {SCALE} AND epoch_s IS NOT NULL)"""

EARLIER = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
RATING_HISTORY_FEATURES = f"""WITH {TIMED}
SELECT *, count(*) OVER a AS all_n, avg(rating) OVER a AS all_mean, count(*) OVER m AS movie_n,
       avg(rating) OVER m AS movie_mean, count(*) OVER u AS user_n, avg(rating) OVER u AS user_mean
FROM timed
WINDOW a AS (ORDER BY epoch_s {EARLIER}),
       m AS (PARTITION BY movie_id ORDER BY epoch_s {EARLIER}),
       u AS (PARTITION BY user_id ORDER BY epoch_s {EARLIER})"""

RATING_SESSIONS = f"""WITH {TIMED},
starts AS (
  SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) <= 1800 THEN 0 ELSE 1 END AS new
  FROM timed),
numbered AS (
  SELECT *, CAST(sum(new) OVER (PARTITION BY user_id ORDER BY epoch_s) AS INTEGER) AS session FROM starts)
SELECT user_id, session, make_timestamp(min(epoch_s) * 1000000) AS started_at,
       make_timestamp(max(epoch_s) * 1000000) AS ended_at, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, session"""


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL over views named after the project tables."""
    return {
        "global_mean": GLOBAL_MEAN,
        "rating_year_means": RATING_YEAR_MEANS,
        "release_year_means": RELEASE_YEAR_MEANS,
        "half_star_share_by_year": HALF_STAR_SHARE_BY_YEAR,
        "rating_histogram": RATING_HISTOGRAM,
        "rmse": RMSE,
        "ratings_summary_profile": RATINGS_SUMMARY_PROFILE,
        "validate_ratings": VALIDATE_RATINGS,
        "enrich_ratings": ENRICH_RATINGS,
        "stable_sort": STABLE_SORT,
        "movie_effect_leaders": MOVIE_EFFECT_LEADERS,
        "baseline_model": BASELINE_MODEL,
        "single_effect": SINGLE_EFFECT,
        "sequential_effects": SEQUENTIAL_EFFECTS,
        "sequential_effects_year": SEQUENTIAL_EFFECTS_YEAR,
        "regularized_effects": REGULARIZED_EFFECTS,
        "predict_effects": PREDICT_EFFECTS,
        "lambda_sweep": LAMBDA_SWEEP,
        "tuned_effects": TUNED_EFFECTS,
        "ratings_model_comparison": RATINGS_MODEL_COMPARISON,
        "rating_model_backtest": RATING_MODEL_BACKTEST,
        "rating_history_features": RATING_HISTORY_FEATURES,
        "rating_sessions": RATING_SESSIONS,
        "missing_check": MISSING_CHECK,
        "wide_to_long": WIDE_TO_LONG,
        "encode_fixed_levels": ENCODE_FIXED_LEVELS,
        "summary_profile": SUMMARY_PROFILE,
        "wine_score_means": WINE_SCORE_MEANS,
        "facet_points": FACET_POINTS,
        "box_stats": BOX_STATS,
        "box_outliers": BOX_OUTLIERS,
        "grouped_density": GROUPED_DENSITY,
        "midrank": MIDRANK,
        "wine_sequential_effects": WINE_SEQUENTIAL_EFFECTS,
        "wine_lambda_sweep": WINE_LAMBDA_SWEEP,
        "wine_tuned_effects": WINE_TUNED_EFFECTS,
        "wine_model_comparison": WINE_MODEL_COMPARISON,
    }
