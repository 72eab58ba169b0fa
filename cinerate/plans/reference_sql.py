"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each ``*_SQL`` constant computes the same table as the job of the same name,
written the direct way over the raw tables ``ratings``, ``movies``,
``rating_feed`` and ``movie_feed``: no pre-aggregation tricks, no one-plan
cross-validation algebra. Tests run both and compare. Doubles are rounded to
six places like the jobs' report output.
"""

from __future__ import annotations

# The validity rule: a rating on the half-star scale at a time in [1995-01-01, 2030-01-01) UTC.
VALID = ("rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) "
         "AND epoch_s >= 788918400 AND epoch_s < 1893456000")

VALID_CTE = f"v AS (SELECT * FROM ratings WHERE {VALID})"

# Landed rating lines, one per file position at its earliest landing, parsed and classified.
FEED_CTE = """
f0 AS (
  SELECT file_name, line_no, min(landed_at) AS landed_at, arg_min(line, landed_at) AS line
  FROM rating_feed GROUP BY file_name, line_no),
f1 AS (
  SELECT *, trim(regexp_replace(line, '^' || chr(65279), ''), ' ' || chr(9) || chr(13)) AS txt FROM f0),
f2 AS (SELECT *, string_split(txt, '::') AS p FROM f1),
f3 AS (
  SELECT *,
    CASE WHEN regexp_full_match(p[1], '[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS u,
    CASE WHEN regexp_full_match(p[2], '[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS i,
    CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(p[3] AS DOUBLE) END AS r,
    CASE WHEN regexp_full_match(p[4], '[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS e
  FROM f2),
fc AS (
  SELECT *,
    CASE WHEN txt = '' THEN 'blank'
         WHEN len(p) <> 4 THEN 'field_count'
         WHEN u IS NULL OR i IS NULL OR r IS NULL OR e IS NULL THEN 'bad_number'
         WHEN NOT (r IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
                   AND e >= 788918400 AND e < 1893456000) THEN 'invalid_value'
    END AS reason
  FROM f3),
parsed AS (
  SELECT file_name, line_no, landed_at, u AS user_id, i AS item_id, r AS rating, e AS epoch_s
  FROM fc WHERE reason IS NULL OR reason = 'invalid_value'),
feed AS (
  SELECT file_name, line_no, landed_at, u AS user_id, i AS item_id, r AS rating, e AS epoch_s
  FROM fc WHERE reason IS NULL)
"""


def _week_s(col: str) -> str:
    return f"(CAST(604800 * floor(({col} + 43200) / 604800.0) AS BIGINT) + 259200)"


def _ts(seconds: str) -> str:
    return f"make_timestamp(CAST({seconds} AS BIGINT) * 1000000)"


def _log_histogram(sizes_sql: str, bins: int, count_name: str) -> str:
    return f"""
WITH {VALID_CTE},
s AS ({sizes_sql}),
x AS (SELECT log10(n) AS x FROM s),
w AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {bins - 1} AS w FROM x),
b AS (SELECT CASE WHEN w.w = 0 THEN 0 ELSE CAST(ceil(x.x / w.w - 0.5) AS BIGINT) END AS k FROM x, w),
c AS (SELECT k, count(*) AS n FROM b GROUP BY k),
r AS (SELECT unnest(generate_series(min(k), max(k))) AS k FROM c)
SELECT CASE WHEN w.w = 0 THEN w.lo ELSE r.k * w.w END AS bin_center,
       coalesce(c.n, 0) AS {count_name}
FROM r LEFT JOIN c USING (k), w
"""


ITEM_ACTIVITY_SQL = f"""
WITH {VALID_CTE}
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users FROM v GROUP BY item_id
"""

USER_ACTIVITY_SQL = f"""
WITH {VALID_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items FROM v GROUP BY user_id
"""

RATING_DISTRIBUTION_SQL = "SELECT rating, count(*) AS n_rows FROM ratings GROUP BY rating"

MOST_GIVEN_RATINGS_SQL = f"""
WITH {VALID_CTE}
SELECT rating, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, rating) AS INTEGER) AS rank
FROM v GROUP BY rating
"""

MOST_RATED_ITEMS_SQL = f"""
WITH {VALID_CTE}, c AS (SELECT item_id, count(*) AS n FROM v GROUP BY item_id)
SELECT c.item_id, m.title, c.n AS n_ratings, row_number() OVER (ORDER BY c.n DESC, c.item_id) AS rank
FROM c LEFT JOIN movies m USING (item_id)
"""


def _key_stats(key: str) -> str:
    return f"""
WITH {VALID_CTE}
SELECT {key}, avg(rating) AS rating_avg,
       CASE WHEN count(*) > 1 THEN stddev_samp(rating) ELSE 0 END AS rating_sd,
       count(*) AS n_ratings,
       row_number() OVER (ORDER BY avg(rating), {key}) AS rank
FROM v GROUP BY {key}
"""


ITEM_STATS_SQL = _key_stats("item_id")
USER_STATS_SQL = _key_stats("user_id")

STAR_KIND_COUNTS_SQL = f"""
WITH {VALID_CTE}
SELECT 'full star' AS kind, count(*) FILTER (WHERE rating = floor(rating)) AS n_rows FROM v
UNION ALL
SELECT 'half star', count(*) FILTER (WHERE rating <> floor(rating)) FROM v
"""

RATING_WIDTH_HISTOGRAM_SQL = f"""
WITH {VALID_CTE},
b AS (SELECT CAST(ceil(rating / 0.5 - 0.5) AS BIGINT) AS k FROM v),
c AS (SELECT k, count(*) AS n FROM b GROUP BY k),
r AS (SELECT unnest(generate_series(min(k), max(k))) AS k FROM c)
SELECT r.k * 0.5 AS bin_center, coalesce(c.n, 0) AS n_rows FROM r LEFT JOIN c USING (k)
"""

ITEM_ACTIVITY_HISTOGRAM_SQL = _log_histogram("SELECT count(*) AS n FROM v GROUP BY item_id", 30, "n_items")
USER_ACTIVITY_HISTOGRAM_SQL = _log_histogram("SELECT count(*) AS n FROM v GROUP BY user_id", 40, "n_users")
GENRE_SIZE_HISTOGRAM_SQL = _log_histogram(
    "SELECT count(*) AS n FROM v LEFT JOIN movies m USING (item_id) GROUP BY m.genres", 30, "n_genres")

GENRE_COUNTS_SQL = f"""
WITH {VALID_CTE}
SELECT m.genres, avg(rating) AS rating_avg, count(*) AS n_ratings,
       row_number() OVER (ORDER BY count(*) DESC, m.genres NULLS LAST) AS rank
FROM v LEFT JOIN movies m USING (item_id) GROUP BY m.genres
"""

GENRE_STATS_SQL = f"""
WITH {VALID_CTE},
g AS (SELECT m.genres, avg(rating) AS a, stddev_samp(rating) AS sd, count(*) AS n
      FROM v LEFT JOIN movies m USING (item_id) GROUP BY m.genres HAVING count(*) >= 1000)
SELECT genres, a AS rating_avg, sd AS rating_sd, n AS n_ratings,
       row_number() OVER (ORDER BY a, genres NULLS LAST) AS rank
FROM g
"""

GENRE_TAG_COUNTS_SQL = f"""
WITH {VALID_CTE}, j AS (SELECT m.genres FROM v LEFT JOIN movies m USING (item_id))
SELECT 'Drama' AS tag, count(*) FILTER (WHERE contains(genres, 'Drama')) AS n_ratings FROM j
UNION ALL SELECT 'Comedy', count(*) FILTER (WHERE contains(genres, 'Comedy')) FROM j
UNION ALL SELECT 'Thriller', count(*) FILTER (WHERE contains(genres, 'Thriller')) FROM j
UNION ALL SELECT 'Romance', count(*) FILTER (WHERE contains(genres, 'Romance')) FROM j
"""

WEEKLY_MEAN_SQL = f"""
WITH {VALID_CTE}, w AS (SELECT {_week_s('epoch_s')} AS ws, rating FROM v)
SELECT {_ts('ws')} AS week, strftime({_ts('ws')}, '%d %b %Y') AS week_label,
       avg(rating) AS rating_avg, count(*) AS n_ratings
FROM w GROUP BY ws
"""

PRESENCE_CELLS_SQL = f"""
WITH {VALID_CTE}, p AS (SELECT DISTINCT user_id, item_id FROM v)
SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_id) AS user_pos,
       dense_rank() OVER (ORDER BY item_id) AS item_pos
FROM p
"""

TABLE_SHAPE_SQL = """
SELECT 'ratings' AS table_name, count(*) AS n_rows, 4 AS n_columns FROM ratings
UNION ALL SELECT 'movies', count(*), 3 FROM movies
UNION ALL SELECT 'rating_feed', count(*), 4 FROM rating_feed
UNION ALL SELECT 'movie_feed', count(*), 4 FROM movie_feed
"""

COUNT_RATING_VALUE_SQL = """
SELECT 0.0 AS rating, count(*) FILTER (WHERE rating = 0.0) AS n_rows FROM ratings
UNION ALL SELECT 3.0, count(*) FILTER (WHERE rating = 3.0) FROM ratings
"""

DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items FROM ratings
"""

GLOBAL_STATS_SQL = f"""
WITH {VALID_CTE}
SELECT count(*) AS n_rows, avg(rating) AS mu,
       {_ts('min(epoch_s)')} AS first_rated_at, {_ts('max(epoch_s)')} AS last_rated_at
FROM v
"""

NULL_COUNTS_SQL = """
SELECT 'ratings' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS n_missing FROM ratings
UNION ALL SELECT 'ratings', 'item_id', count(*) FILTER (WHERE item_id IS NULL) FROM ratings
UNION ALL SELECT 'ratings', 'rating', count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) FROM ratings
UNION ALL SELECT 'ratings', 'epoch_s', count(*) FILTER (WHERE epoch_s IS NULL) FROM ratings
UNION ALL SELECT 'movies', 'item_id', count(*) FILTER (WHERE item_id IS NULL) FROM movies
UNION ALL SELECT 'movies', 'title', count(*) FILTER (WHERE title IS NULL) FROM movies
UNION ALL SELECT 'movies', 'genres', count(*) FILTER (WHERE genres IS NULL) FROM movies
UNION ALL SELECT 'rating_feed', 'file_name', count(*) FILTER (WHERE file_name IS NULL) FROM rating_feed
UNION ALL SELECT 'rating_feed', 'line_no', count(*) FILTER (WHERE line_no IS NULL) FROM rating_feed
UNION ALL SELECT 'rating_feed', 'line', count(*) FILTER (WHERE line IS NULL) FROM rating_feed
UNION ALL SELECT 'rating_feed', 'landed_at', count(*) FILTER (WHERE landed_at IS NULL) FROM rating_feed
UNION ALL SELECT 'movie_feed', 'file_name', count(*) FILTER (WHERE file_name IS NULL) FROM movie_feed
UNION ALL SELECT 'movie_feed', 'line_no', count(*) FILTER (WHERE line_no IS NULL) FROM movie_feed
UNION ALL SELECT 'movie_feed', 'line', count(*) FILTER (WHERE line IS NULL) FROM movie_feed
UNION ALL SELECT 'movie_feed', 'landed_at', count(*) FILTER (WHERE landed_at IS NULL) FROM movie_feed
"""

COLUMN_PROFILE_SQL = """
WITH e AS (
  SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres
  FROM ratings r LEFT JOIN movies m USING (item_id)
  ORDER BY user_id NULLS LAST, item_id NULLS LAST, epoch_s NULLS LAST, rating NULLS LAST, title NULLS LAST
  LIMIT 5),
n AS (SELECT *, row_number() OVER () AS rn FROM e)
SELECT 1 AS position, 'user_id' AS column_name, 'bigint' AS data_type,
       string_agg(coalesce(CAST(user_id AS VARCHAR), 'NA'), ' ' ORDER BY rn) AS first_values FROM n
UNION ALL SELECT 2, 'item_id', 'bigint', string_agg(coalesce(CAST(item_id AS VARCHAR), 'NA'), ' ' ORDER BY rn) FROM n
UNION ALL SELECT 3, 'rating', 'double', string_agg(coalesce(CAST(rating AS VARCHAR), 'NA'), ' ' ORDER BY rn) FROM n
UNION ALL SELECT 4, 'epoch_s', 'bigint', string_agg(coalesce(CAST(epoch_s AS VARCHAR), 'NA'), ' ' ORDER BY rn) FROM n
UNION ALL SELECT 5, 'title', 'string', string_agg(coalesce(title, 'NA'), ' ' ORDER BY rn) FROM n
UNION ALL SELECT 6, 'genres', 'string', string_agg(coalesce(genres, 'NA'), ' ' ORDER BY rn) FROM n
"""

MATRIX_DENSITY_SQL = f"""
WITH {VALID_CTE},
a AS (SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, count(*) AS n_ratings FROM v),
p AS (SELECT count(*) AS n_pairs FROM (SELECT DISTINCT user_id, item_id FROM v))
SELECT n_users, n_items, n_users * n_items AS possible_pairs, n_ratings, n_pairs,
       CASE WHEN n_users * n_items > 0 THEN n_pairs / (n_users * n_items) END AS density
FROM a, p
"""

ORPHAN_RATINGS_SQL = """
SELECT item_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, min(epoch_s) AS first_epoch_s
FROM ratings WHERE item_id NOT IN (SELECT item_id FROM movies) GROUP BY item_id
"""

VALIDATE_RATINGS_SQL = f"""
WITH r AS (SELECT * FROM ratings),
c AS (SELECT
  count(*) AS n,
  count(*) FILTER (WHERE rating IS NULL) AS rating_null,
  count(*) FILTER (WHERE rating IS NOT NULL
                   AND NOT coalesce(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false)) AS off,
  count(*) FILTER (WHERE epoch_s IS NULL) AS epoch_null,
  count(*) FILTER (WHERE epoch_s < 788918400 OR epoch_s >= 1893456000) AS oor,
  count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM movies)) AS unknown,
  count(*) FILTER (WHERE {VALID}) AS valid
  FROM r),
d AS (SELECT count(*) AS dr FROM (SELECT DISTINCT * FROM r)),
k AS (SELECT count(*) AS dk FROM (SELECT DISTINCT user_id, item_id FROM r))
SELECT 'rating_null' AS rule, rating_null AS rows FROM c
UNION ALL SELECT 'rating_off_scale', off FROM c
UNION ALL SELECT 'epoch_null', epoch_null FROM c
UNION ALL SELECT 'epoch_out_of_range', oor FROM c
UNION ALL SELECT 'item_unknown', unknown FROM c
UNION ALL SELECT 'repeat_row', n - dr FROM c, d
UNION ALL SELECT 'repeat_key', n - dk FROM c, k
UNION ALL SELECT 'valid', valid FROM c
"""

DEDUPE_RATINGS_SQL = f"""
WITH {VALID_CTE},
o AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, rating DESC) AS rn FROM v)
SELECT user_id, item_id, rating, epoch_s FROM o WHERE rn = 1
"""

CLEAN_RATINGS_SQL = f"SELECT user_id, item_id, rating, {_ts('epoch_s')} AS rated_at FROM ratings"

INTRO_QUESTIONS_SQL = f"""
WITH {VALID_CTE}, j AS (SELECT v.*, m.title, m.genres FROM v LEFT JOIN movies m USING (item_id)),
top_item AS (SELECT item_id, count(*) AS n FROM j GROUP BY item_id ORDER BY n DESC, item_id LIMIT 1),
top5 AS (SELECT rating, count(*) AS n FROM j GROUP BY rating ORDER BY n DESC, rating LIMIT 5)
SELECT 'rows' AS question, CAST(count(*) AS VARCHAR) AS answer FROM j
UNION ALL SELECT 'columns', '6'
UNION ALL SELECT 'ratings_0', CAST(count(*) FILTER (WHERE rating = 0) AS VARCHAR) FROM j
UNION ALL SELECT 'ratings_3', CAST(count(*) FILTER (WHERE rating = 3) AS VARCHAR) FROM j
UNION ALL SELECT 'items', CAST(count(DISTINCT item_id) AS VARCHAR) FROM j
UNION ALL SELECT 'users', CAST(count(DISTINCT user_id) AS VARCHAR) FROM j
UNION ALL SELECT 'drama', CAST(count(*) FILTER (WHERE contains(genres, 'Drama')) AS VARCHAR) FROM j
UNION ALL SELECT 'comedy', CAST(count(*) FILTER (WHERE contains(genres, 'Comedy')) AS VARCHAR) FROM j
UNION ALL SELECT 'thriller', CAST(count(*) FILTER (WHERE contains(genres, 'Thriller')) AS VARCHAR) FROM j
UNION ALL SELECT 'romance', CAST(count(*) FILTER (WHERE contains(genres, 'Romance')) AS VARCHAR) FROM j
UNION ALL SELECT 'most_rated_title', coalesce((SELECT m.title FROM top_item t LEFT JOIN movies m USING (item_id)), '')
UNION ALL SELECT 'top_ratings', (SELECT string_agg(CAST(rating AS VARCHAR), ',' ORDER BY n DESC, rating) FROM top5)
UNION ALL SELECT 'half_rarer', CASE WHEN count(*) FILTER (WHERE rating <> floor(rating))
                                       < count(*) FILTER (WHERE rating = floor(rating))
                                    THEN 'true' ELSE 'false' END FROM j
"""

READ_RATING_LINES_SQL = f"""
WITH {FEED_CTE}
SELECT file_name, line_no, landed_at, user_id, item_id, rating, epoch_s FROM parsed
"""

QUARANTINE_RATING_LINES_SQL = f"""
WITH {FEED_CTE}
SELECT file_name, line_no, landed_at, line, reason FROM fc WHERE reason IS NOT NULL
"""

STREAM_INGEST_RATINGS_SQL = f"""
WITH {FEED_CTE}
SELECT file_name, line_no, landed_at, user_id, item_id, rating, epoch_s FROM feed
"""

READ_MOVIE_LINES_SQL = """
WITH f0 AS (
  SELECT file_name, line_no, min(landed_at) AS landed_at, arg_min(line, landed_at) AS line
  FROM movie_feed GROUP BY file_name, line_no),
f1 AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS txt FROM f0),
f2 AS (SELECT *, string_split(txt, '::') AS p FROM f1)
SELECT file_name, line_no, landed_at, TRY_CAST(p[1] AS BIGINT) AS item_id,
       coalesce(p[2], '') AS title,
       CASE WHEN len(p) >= 3 THEN array_to_string(p[3:], '::') ELSE '' END AS genres
FROM f2
WHERE txt <> '' AND regexp_full_match(p[1], '[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
"""

UPSERT_MOVIES_SQL = f"""
WITH lines AS ({READ_MOVIE_LINES_SQL}),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id
                    ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn FROM lines) WHERE rn = 1)
SELECT coalesce(m.item_id, l.item_id) AS item_id,
       CASE WHEN l.item_id IS NOT NULL THEN l.title ELSE m.title END AS title,
       CASE WHEN l.item_id IS NOT NULL THEN l.genres ELSE m.genres END AS genres,
       l.landed_at AS updated_at
FROM movies m FULL OUTER JOIN latest l ON m.item_id = l.item_id
"""

UPSERT_RATINGS_SQL = f"""
WITH {VALID_CTE}, {FEED_CTE},
cand AS (
  SELECT user_id, item_id, rating, epoch_s, 0 AS is_feed, NULL::TIMESTAMPTZ AS landed_at,
         NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no FROM v
  UNION ALL
  SELECT user_id, item_id, rating, epoch_s, 1, landed_at, file_name, line_no FROM feed),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, is_feed DESC,
        landed_at DESC NULLS LAST, file_name DESC NULLS LAST, line_no DESC NULLS LAST, rating DESC) AS rn
      FROM cand)
SELECT user_id, item_id, rating, epoch_s, CASE WHEN is_feed = 1 THEN 'feed' ELSE 'archive' END AS source
FROM o WHERE rn = 1
"""


def _effects(train: str, lam: float) -> str:
    return f"""
tr AS ({train}),
mu AS (SELECT avg(rating) AS mu, min(epoch_s) AS t0 FROM tr),
bi AS (SELECT item_id, count(*) AS n, sum(rating - mu) / (count(*) + {lam}) AS b_i FROM tr, mu GROUP BY item_id),
bu AS (SELECT user_id, count(*) AS n, sum(rating - mu - b_i) / (count(*) + {lam}) AS b_u
       FROM tr JOIN bi USING (item_id), mu GROUP BY user_id)
"""


def _predict(expr: str, lam: float, extra: str = "") -> str:
    return f"""
WITH {FEED_CTE}, {_effects(f"SELECT * FROM ratings WHERE {VALID}", lam)}
{extra}
SELECT file_name, line_no, user_id, item_id, rating, {expr} AS prediction
FROM feed LEFT JOIN bi USING (item_id) LEFT JOIN bu USING (user_id), mu
"""


PREDICT_MEAN_SQL = _predict("mu", 0.0)

PREDICT_ITEM_SQL = _predict("mu + b_i", 0.0)

PREDICT_USER_SQL = f"""
WITH {FEED_CTE},
tr AS (SELECT * FROM ratings WHERE {VALID}),
mu AS (SELECT avg(rating) AS mu FROM tr),
bu AS (SELECT user_id, avg(rating - mu) AS b_u FROM tr, mu GROUP BY user_id)
SELECT file_name, line_no, user_id, item_id, rating, mu + b_u AS prediction
FROM feed LEFT JOIN bu USING (user_id), mu
"""

PREDICT_ITEM_USER_SQL = _predict("mu + b_i + b_u", 0.0)

PREDICT_REGULARISED_SQL = _predict("mu + b_i + b_u", 5.0)

ITEM_USER_EFFECTS_SQL = f"""
WITH {_effects(f"SELECT * FROM ratings WHERE {VALID}", 5.0)}
SELECT 'item' AS effect, item_id AS id, n, b_i AS value FROM bi
UNION ALL SELECT 'user', user_id, n, b_u FROM bu
"""

EFFECT_SHRINKAGE_PATH_SQL = f"""
WITH {VALID_CTE}, mu AS (SELECT avg(rating) AS mu FROM v),
s AS (SELECT item_id, count(*) AS n_i, sum(rating - mu) AS s FROM v, mu GROUP BY item_id),
g AS (SELECT range * 0.25 AS "lambda" FROM range(41))
SELECT item_id, "lambda", n_i, s / (n_i + "lambda") AS b_i FROM s, g
"""

USER_EFFECT_PATH_SQL = f"""
WITH {VALID_CTE}, mu AS (SELECT avg(rating) AS mu FROM v),
g AS (SELECT range * 0.25 AS "lambda" FROM range(41)),
bi AS (SELECT item_id, count(*) AS n_i, sum(rating - mu) AS s FROM v, mu GROUP BY item_id),
bu AS (SELECT user_id, "lambda", count(*) AS n_u, sum(rating - mu - s / (n_i + "lambda")) AS s
       FROM v JOIN bi USING (item_id), mu, g GROUP BY user_id, "lambda")
SELECT user_id, "lambda", n_u, s / (n_u + "lambda") AS b_u FROM bu
"""

_GENRE_EFFECTS_CTE = f"""
{_effects(f"SELECT * FROM ratings WHERE {VALID}", 5.0)},
ge AS (
  SELECT m.genres, count(*) AS n,
         avg(tr.rating - mu - b_i - b_u) / (count(*) + 0.0) AS g_as_coded,
         sum(tr.rating - mu - b_i - b_u) / (count(*) + 0.0) AS g_shrunken
  FROM tr LEFT JOIN movies m USING (item_id) JOIN bi USING (item_id) JOIN bu USING (user_id), mu
  GROUP BY m.genres)
"""

GENRE_EFFECT_PATH_SQL = f"""
WITH {_effects(f"SELECT * FROM ratings WHERE {VALID}", 5.0)},
s AS (
  SELECT m.genres, count(*) AS n, sum(tr.rating - mu - b_i - b_u) AS s
  FROM tr LEFT JOIN movies m USING (item_id) JOIN bi USING (item_id) JOIN bu USING (user_id), mu
  GROUP BY m.genres),
g AS (SELECT range * 0.25 AS lambda_g FROM range(41))
SELECT genres, lambda_g, n, (s / n) / (n + lambda_g) AS g_as_coded,
       s / (n + lambda_g) AS g_shrunken
FROM s, g
"""

GENRE_EFFECTS_SQL = f"""
WITH {_GENRE_EFFECTS_CTE}
SELECT genres, n, g_as_coded AS g_as_coded, g_shrunken AS g_shrunken FROM ge
"""

PREDICT_WITH_GENRE_SQL = f"""
WITH {FEED_CTE}, {_GENRE_EFFECTS_CTE}
SELECT f.file_name, f.line_no, f.user_id, f.item_id, f.rating,
       mu + b_i + b_u + ge.g_as_coded AS prediction,
       mu + b_i + b_u + ge.g_shrunken AS prediction_shrunken
FROM feed f LEFT JOIN movies m USING (item_id) LEFT JOIN bi USING (item_id) LEFT JOIN bu USING (user_id)
     LEFT JOIN ge ON ge.genres IS NOT DISTINCT FROM m.genres, mu
"""

RMSE_SCORE_SQL = f"""
WITH p AS ({PREDICT_REGULARISED_SQL.replace("mu + b_i + b_u", "mu + b_i + b_u")})
SELECT count(*) AS n_rows, count(prediction) AS n_predicted,
       CASE WHEN count(*) > 0 AND count(prediction) = count(*)
                  THEN sqrt(avg((prediction - rating) ^ 2)) END AS rmse,
       CASE WHEN count(prediction) > 0
                  THEN sqrt(avg((prediction - rating) ^ 2) FILTER (WHERE prediction IS NOT NULL)) END
           AS rmse_known
FROM p
"""

WEEKLY_RESIDUAL_SQL = f"""
WITH {_effects(f"SELECT * FROM ratings WHERE {VALID}", 5.0)},
w AS (SELECT {_week_s('tr.epoch_s')} AS ws, tr.rating - mu - b_i - b_u AS resid, t0
      FROM tr JOIN bi USING (item_id) JOIN bu USING (user_id), mu)
SELECT {_ts('ws')} AS week, (ws - t0) / 604800.0 AS week_index,
       avg(resid) AS d_ui, count(*) AS n_ratings
FROM w GROUP BY ws, t0
"""

COVERAGE_AUDIT_SQL = f"""
WITH {VALID_CTE}, {FEED_CTE},
tg AS (SELECT DISTINCT m.genres FROM v LEFT JOIN movies m USING (item_id)),
fg AS (SELECT m.genres FROM feed LEFT JOIN movies m USING (item_id))
SELECT 'item' AS kind, CAST(item_id AS VARCHAR) AS value, count(*) AS n_rows FROM feed
WHERE item_id NOT IN (SELECT item_id FROM v) GROUP BY item_id
UNION ALL
SELECT 'user', CAST(user_id AS VARCHAR), count(*) FROM feed
WHERE user_id NOT IN (SELECT user_id FROM v) GROUP BY user_id
UNION ALL
SELECT 'genres', genres, count(*) FROM fg
WHERE NOT EXISTS (SELECT 1 FROM tg WHERE tg.genres IS NOT DISTINCT FROM fg.genres) GROUP BY genres
"""

FEED_LATENESS_PROFILE_SQL = """
WITH l AS (SELECT file_name, landed_at, line_no, min(line) AS line FROM rating_feed
           GROUP BY file_name, landed_at, line_no),
t AS (SELECT *, trim(regexp_replace(line, '^' || chr(65279), ''), ' ' || chr(9) || chr(13)) AS txt FROM l),
s AS (SELECT *, string_split(txt, '::') AS p FROM t),
q AS (SELECT *,
        CASE WHEN regexp_full_match(p[1], '[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS u,
        CASE WHEN regexp_full_match(p[2], '[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS i,
        CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(p[3] AS DOUBLE) END AS r,
        CASE WHEN regexp_full_match(p[4], '[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS e
      FROM s),
a AS (SELECT *, (txt <> '' AND len(p) = 4 AND u IS NOT NULL AND i IS NOT NULL AND r IS NOT NULL
                 AND e IS NOT NULL AND r IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
                 AND e >= 788918400 AND e < 1893456000) AS ok,
             CAST(epoch(landed_at) AS BIGINT) - e AS lag
      FROM q),
per AS (SELECT file_name, landed_at, count(*) AS n_lines,
               count(*) FILTER (WHERE ok) AS n_accepted, count(*) FILTER (WHERE NOT ok) AS n_rejected,
               count(*) FILTER (WHERE ok AND lag > 86400) AS n_late,
               count(*) FILTER (WHERE ok AND lag < 0) AS n_future,
               max(lag) FILTER (WHERE ok) AS max_lag_s
        FROM a GROUP BY file_name, landed_at)
SELECT *, landed_at > min(landed_at) OVER (PARTITION BY file_name) AS is_repeat FROM per
"""

STREAM_ITEM_RATING_COUNTS_SQL = f"""
WITH {FEED_CTE}
SELECT item_id, count(*) AS n_ratings, sum(rating) AS rating_sum,
       avg(rating) AS rating_avg, max(epoch_s) AS last_epoch_s
FROM feed GROUP BY item_id
"""

STREAM_WEEKLY_MEAN_SQL = f"""
WITH {FEED_CTE}, w AS (SELECT {_week_s('epoch_s')} AS ws, rating,
                              CAST(epoch(landed_at) AS BIGINT) - epoch_s > 86400 AS late FROM feed)
SELECT {_ts('ws')} AS week, avg(rating) AS rating_avg, count(*) AS n_ratings,
       count(*) FILTER (WHERE late) AS n_late
FROM w GROUP BY ws
"""

STREAM_SCORE_RATINGS_SQL = f"""
WITH {FEED_CTE}, {_effects(f"SELECT * FROM ratings WHERE {VALID}", 5.0)}
SELECT file_name, line_no, user_id, item_id, rating, mu + b_i + b_u AS prediction,
       mu + b_i + b_u - rating AS error
FROM feed LEFT JOIN bi USING (item_id) LEFT JOIN bu USING (user_id), mu
"""

REFIT_EFFECTS_AFTER_FEED_SQL = f"""
WITH u AS ({UPSERT_RATINGS_SQL}), {_effects("SELECT * FROM u", 5.0)}
SELECT 'item' AS effect, item_id AS id, n, b_i AS value FROM bi
UNION ALL SELECT 'user', user_id, n, b_u FROM bu
"""

APPROX_TOP_ITEMS_SQL = f"""
WITH {VALID_CTE}, c AS (SELECT item_id, count(*) AS n FROM v GROUP BY item_id)
SELECT item_id, n AS est_ratings FROM c WHERE n >= 0.01 * (SELECT count(*) FROM v)
"""

PREDICT_WITH_SINGLE_GENRES_SQL = f"""
WITH {FEED_CTE}, {_effects(f"SELECT * FROM ratings WHERE {VALID}", 5.0)},
tags AS (SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS tag FROM movies),
beta AS (SELECT tag, avg(tr.rating - mu - b_i - b_u) AS beta
         FROM tr JOIN bi USING (item_id) JOIN bu USING (user_id) JOIN tags USING (item_id), mu
         WHERE tag <> '' GROUP BY tag),
g AS (SELECT item_id, sum(beta) AS g FROM tags JOIN beta USING (tag) GROUP BY item_id)
SELECT f.file_name, f.line_no, f.user_id, f.item_id, f.rating, mu + b_i + b_u + coalesce(g, 0) AS prediction
FROM feed f LEFT JOIN bi USING (item_id) LEFT JOIN bu USING (user_id) LEFT JOIN g USING (item_id), mu
"""

MONTHLY_BACKTEST_SQL = f"""
WITH v AS (SELECT *, CAST(date_trunc('month', {_ts('epoch_s')}) AS DATE) AS month FROM ratings WHERE {VALID}),
m AS (SELECT month, count(*) AS n_test FROM v GROUP BY month),
tr AS (SELECT m.month AS cutoff, v.* FROM m JOIN v ON v.month < m.month),
mu AS (SELECT cutoff, avg(rating) AS mu, count(*) AS n_train FROM tr GROUP BY cutoff),
bi AS (SELECT cutoff, item_id, sum(rating - mu) / (count(*) + 5) AS b_i FROM tr JOIN mu USING (cutoff) GROUP BY cutoff, item_id),
bu AS (SELECT cutoff, user_id, sum(rating - mu - b_i) / (count(*) + 5) AS b_u
       FROM tr JOIN mu USING (cutoff) JOIN bi USING (cutoff, item_id) GROUP BY cutoff, user_id),
p AS (SELECT cutoff, count(*) AS n_scored, sqrt(avg((mu + b_i + b_u - rating) ^ 2)) AS rmse
      FROM (SELECT month AS cutoff, user_id, item_id, rating FROM v)
           JOIN mu USING (cutoff) JOIN bi USING (cutoff, item_id) JOIN bu USING (cutoff, user_id) GROUP BY cutoff)
SELECT m.month, n_train, n_test, coalesce(n_scored, 0) AS n_scored, rmse
FROM m JOIN mu ON mu.cutoff = m.month LEFT JOIN p ON p.cutoff = m.month
"""

SIMILAR_FILMS_SQL = f"""
WITH {_effects(f"SELECT * FROM ratings WHERE {VALID}", 5.0)},
e AS (SELECT user_id, item_id, avg(tr.rating - mu - b_i - b_u) AS e
      FROM tr JOIN bi USING (item_id) JOIN bu USING (user_id), mu GROUP BY user_id, item_id),
s AS (SELECT item_id, sum(e * e) AS s FROM e GROUP BY item_id HAVING count(*) >= 20),
pairs AS (
  SELECT a.item_id, b.item_id AS similar_id, sum(a.e * b.e) AS product, count(*) AS n_common
  FROM e a JOIN e b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY a.item_id, b.item_id),
o AS (
  SELECT p.item_id, p.similar_id, product / sqrt(sa.s * sb.s) AS similarity, n_common,
         row_number() OVER (PARTITION BY p.item_id ORDER BY round(product / sqrt(sa.s * sb.s), 9) DESC, similar_id) AS rank
  FROM pairs p JOIN s sa ON sa.item_id = p.item_id JOIN s sb ON sb.item_id = p.similar_id)
SELECT o.item_id, CAST(rank AS INTEGER) AS rank, similar_id, title AS similar_title, similarity, n_common
FROM o LEFT JOIN movies m ON m.item_id = similar_id WHERE rank <= 10
"""

REFRESH_RECOMMENDATIONS_SQL = f"""
WITH ur AS ({UPSERT_RATINGS_SQL}), um AS ({UPSERT_MOVIES_SQL}), {_effects("SELECT * FROM ur", 5.0)},
c AS (SELECT bu.user_id, bi.item_id, title, mu + b_i + b_u AS prediction
      FROM bu, bi JOIN um USING (item_id), mu
      WHERE (bu.user_id, bi.item_id) NOT IN (SELECT (user_id, item_id) FROM ur)),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, item_id) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, title, prediction FROM o WHERE rank <= 10
"""

ERROR_BY_SUPPORT_SQL = f"""
WITH p AS ({PREDICT_ITEM_USER_SQL}), r AS ({PREDICT_REGULARISED_SQL}), g AS ({PREDICT_WITH_GENRE_SQL}), {VALID_CTE},
i AS (SELECT item_id, CAST(10 ^ floor(log10(count(*))) AS BIGINT) AS item_support FROM v GROUP BY item_id),
u AS (SELECT user_id, CAST(10 ^ floor(log10(count(*))) AS BIGINT) AS user_support FROM v GROUP BY user_id)
SELECT item_support, user_support, count(*) AS n_test, sqrt(avg((p.prediction - p.rating) ^ 2)) AS rmse_item_user,
       sqrt(avg((r.prediction - p.rating) ^ 2)) AS rmse_regularised,
       sqrt(avg((g.prediction - p.rating) ^ 2)) AS rmse_with_genre
FROM p JOIN r USING (file_name, line_no) JOIN g USING (file_name, line_no)
     JOIN i ON i.item_id = p.item_id JOIN u ON u.user_id = p.user_id
GROUP BY item_support, user_support
"""

UNIFY_FILM_IDS_SQL = """
WITH t AS (SELECT item_id, trim(regexp_replace(title, '[ \\t\\r\\n]+', ' ', 'g')) AS name FROM movies),
f AS (SELECT name, min(item_id) AS film_id FROM t WHERE name <> '' GROUP BY name)
SELECT r.user_id, r.item_id, coalesce(f.film_id, r.item_id) AS film_id, r.rating, r.epoch_s
FROM ratings r LEFT JOIN t USING (item_id) LEFT JOIN f USING (name)
"""

_EARLIER = "ORDER BY epoch_s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

RATING_HISTORY_FEATURES_SQL = f"""
WITH {VALID_CTE}
SELECT user_id, item_id, rating, epoch_s,
       count(*) OVER u AS user_n, avg(rating) OVER u AS user_avg, epoch_s - max(epoch_s) OVER u AS user_gap_s,
       count(*) OVER i AS item_n, avg(rating) OVER i AS item_avg, avg(rating) OVER a AS overall_avg
FROM v WINDOW u AS (PARTITION BY user_id {_EARLIER}), i AS (PARTITION BY item_id {_EARLIER}), a AS ({_EARLIER})
"""

# Job name -> reference SQL, for every job whose result the tables fully determine.
BY_JOB = {
    "item_activity": ITEM_ACTIVITY_SQL,
    "user_activity": USER_ACTIVITY_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "most_given_ratings": MOST_GIVEN_RATINGS_SQL,
    "most_rated_items": MOST_RATED_ITEMS_SQL,
    "item_stats": ITEM_STATS_SQL,
    "user_stats": USER_STATS_SQL,
    "star_kind_counts": STAR_KIND_COUNTS_SQL,
    "rating_width_histogram": RATING_WIDTH_HISTOGRAM_SQL,
    "item_activity_histogram": ITEM_ACTIVITY_HISTOGRAM_SQL,
    "user_activity_histogram": USER_ACTIVITY_HISTOGRAM_SQL,
    "genre_counts": GENRE_COUNTS_SQL,
    "genre_stats": GENRE_STATS_SQL,
    "genre_tag_counts": GENRE_TAG_COUNTS_SQL,
    "genre_size_histogram": GENRE_SIZE_HISTOGRAM_SQL,
    "weekly_mean": WEEKLY_MEAN_SQL,
    "presence_cells": PRESENCE_CELLS_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "count_rating_value": COUNT_RATING_VALUE_SQL,
    "distinct_counts": DISTINCT_COUNTS_SQL,
    "global_stats": GLOBAL_STATS_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "matrix_density": MATRIX_DENSITY_SQL,
    "orphan_ratings": ORPHAN_RATINGS_SQL,
    "validate_ratings": VALIDATE_RATINGS_SQL,
    "dedupe_ratings": DEDUPE_RATINGS_SQL,
    "clean_ratings": CLEAN_RATINGS_SQL,
    "intro_questions": INTRO_QUESTIONS_SQL,
    "predict_mean": PREDICT_MEAN_SQL,
    "predict_item": PREDICT_ITEM_SQL,
    "predict_user": PREDICT_USER_SQL,
    "predict_item_user": PREDICT_ITEM_USER_SQL,
    "predict_regularised": PREDICT_REGULARISED_SQL,
    "item_user_effects": ITEM_USER_EFFECTS_SQL,
    "effect_shrinkage_path": EFFECT_SHRINKAGE_PATH_SQL,
    "user_effect_path": USER_EFFECT_PATH_SQL,
    "genre_effect_path": GENRE_EFFECT_PATH_SQL,
    "genre_effects": GENRE_EFFECTS_SQL,
    "predict_with_genre": PREDICT_WITH_GENRE_SQL,
    "rmse_score": RMSE_SCORE_SQL,
    "weekly_residual": WEEKLY_RESIDUAL_SQL,
    "stream_ingest_ratings": STREAM_INGEST_RATINGS_SQL,
    "stream_item_rating_counts": STREAM_ITEM_RATING_COUNTS_SQL,
    "stream_weekly_mean": STREAM_WEEKLY_MEAN_SQL,
    "stream_score_ratings": STREAM_SCORE_RATINGS_SQL,
    "refit_effects_after_feed": REFIT_EFFECTS_AFTER_FEED_SQL,
    "approx_top_items": APPROX_TOP_ITEMS_SQL,
    "predict_with_single_genres": PREDICT_WITH_SINGLE_GENRES_SQL,
    "monthly_backtest": MONTHLY_BACKTEST_SQL,
    "error_by_support": ERROR_BY_SUPPORT_SQL,
    "rating_history_features": RATING_HISTORY_FEATURES_SQL,
}
