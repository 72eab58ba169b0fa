"""Exploration jobs: each reads the tables below ``base_dir`` and returns one report table.

Every job takes ``(spark, base_dir)``: ``base_dir`` holds ``ratings``,
``movies``, ``rating_feed`` and ``movie_feed`` as Parquet. Rows failing the
validity rule (rating off the half-star scale, missing or out-of-period time)
are excluded wherever a job describes "the archive"; the data-quality jobs
look at every row.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.operators import effects as E
from cinerate.operators import loess as L
from cinerate.operators import profile as P
from cinerate.session import materialize, prepare_session, work_path
from cinerate.sources import tables as T
from cinerate.store import new_version, publish


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return P.valid_ratings(T.read_ratings(spark, base_dir))


def item_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings and distinct raters per film."""
    return P.item_activity(_valid(spark, base_dir))


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings and distinct films per user."""
    return P.user_activity(_valid(spark, base_dir))


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every stored rating value, invalid and NULL included."""
    prepare_session(spark)
    return P.rating_distribution(T.read_ratings(spark, base_dir))


def most_given_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating values ranked by how often they are given."""
    return P.most_given_ratings(_valid(spark, base_dir))


def most_rated_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films ranked by number of ratings, with titles."""
    return P.most_rated_items(_valid(spark, base_dir), T.read_movies(spark, base_dir))


def item_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per film mean, sd and count, ranked by mean."""
    return P.item_stats(_valid(spark, base_dir))


def user_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user mean, sd and count, ranked by mean."""
    return P.user_stats(_valid(spark, base_dir))


def star_kind_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-star versus half-star ratings."""
    return P.star_kind_counts(_valid(spark, base_dir))


def rating_width_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings in half-star bins."""
    return P.rating_width_histogram(_valid(spark, base_dir))


def item_activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per film on a log scale, 30 bins."""
    return P.item_activity_histogram(_valid(spark, base_dir))


def user_activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per user on a log scale, 40 bins."""
    return P.user_activity_histogram(_valid(spark, base_dir))


def genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and count per genre combination, largest first."""
    return P.genre_counts(_valid(spark, base_dir), T.read_movies(spark, base_dir))


def genre_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sd and count for genre combinations with at least 1,000 ratings."""
    return P.genre_stats(_valid(spark, base_dir), T.read_movies(spark, base_dir))


def genre_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings mentioning each of Drama, Comedy, Thriller and Romance."""
    return P.genre_tag_counts(_valid(spark, base_dir), T.read_movies(spark, base_dir))


def genre_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per genre combination on a log scale, 30 bins."""
    return P.genre_size_histogram(_valid(spark, base_dir), T.read_movies(spark, base_dir))


def weekly_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per nearest-Sunday week."""
    return P.weekly_mean(_valid(spark, base_dir))


def presence_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-by-film presence matrix over the 20 most rated films."""
    return P.presence_matrix(_valid(spark, base_dir))


def presence_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled cells of the user-by-film matrix with dense positions."""
    return P.presence_cells(_valid(spark, base_dir))


def loess_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quadratic LOESS (span 0.75) of the weekly mean on 80 grid points, with a 95% band."""
    weekly = materialize(P.weekly_mean(_valid(spark, base_dir)), "weekly-mean")
    points = weekly.select(F.unix_seconds("week").cast("double").alias("x"), F.col("rating_avg").alias("y"))
    grid = L.even_grid(points, "x", 80, "x0")
    band = L.loess_band(points, grid, span=0.75, degree=2, target_x="x0")
    return band.select(F.timestamp_seconds("x0").alias("x"), "fit", "lower", "upper")


def residual_trend(spark: SparkSession, base_dir: str, lam: float = 5.0) -> DataFrame:
    """Quadratic LOESS of the weekly residual after film and user effects, with a 95% band."""
    train = _valid(spark, base_dir)
    model = E.fit_item_user(train, lam)
    weekly = materialize(E.weekly_residual(train, model.items, model.users, model.params["mu"], model.params["t0"]),
                         "weekly-residual")
    points = weekly.select(F.col("week_index").alias("x"), F.col("d_ui").alias("y"))
    grid = L.even_grid(points, "x", 80, "x0")
    band = L.loess_band(points, grid, span=0.75, degree=2, target_x="x0")
    return band.select(F.col("x0").alias("week_index"), "fit", "lower", "upper")


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of the four input tables."""
    prepare_session(spark)
    return P.table_shape(T.read_all(spark, base_dir))


def count_rating_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with rating exactly 0 and exactly 3."""
    prepare_session(spark)
    return P.count_rating_value(T.read_ratings(spark, base_dir))


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users and films over all archive rows."""
    prepare_session(spark)
    return P.distinct_counts(T.read_ratings(spark, base_dir))


def global_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, mean rating, first and last rating time of the valid archive."""
    return P.global_stats(_valid(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of every input table."""
    prepare_session(spark)
    return P.null_counts(T.read_all(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, type and first five values of each column of the enriched archive."""
    prepare_session(spark)
    enriched = P.enrich(T.read_ratings(spark, base_dir), T.read_movies(spark, base_dir))
    return P.column_profile(enriched)


def matrix_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of the user-by-film matrix and the share of filled cells."""
    return P.matrix_density(_valid(spark, base_dir))


def orphan_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated films missing from the catalogue."""
    prepare_session(spark)
    return P.orphan_ratings(T.read_ratings(spark, base_dir), T.read_movies(spark, base_dir))


def clean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating row with its epoch replaced by a UTC timestamp."""
    prepare_session(spark)
    return P.clean_ratings(T.read_ratings(spark, base_dir))


def validate_ratings(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rule-break counts over the archive; failing rows are written to a quarantine table."""
    prepare_session(spark)
    ratings = T.read_ratings(spark, base_dir)
    path = quarantine_path or new_version(spark, base_dir, "quarantined_ratings")
    P.quarantine_ratings(ratings).write.mode("overwrite").parquet(path)
    publish(spark, path)
    return P.validate_ratings(ratings, T.read_movies(spark, base_dir))


def dedupe_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current rating per user and film."""
    return P.dedupe_ratings(_valid(spark, base_dir))


def intro_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to the introductory questions about the valid, enriched archive."""
    valid = _valid(spark, base_dir)
    movies = T.read_movies(spark, base_dir)
    r = F.col("rating")
    base = valid.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(r == 0.0).alias("r0"), F.count_if(r == 3.0).alias("r3"),
                     F.count_if(r == F.floor(r)).alias("whole"), F.count_if(r != F.floor(r)).alias("half"))
    tags = P.genre_tag_counts(valid, movies)
    tag_rows = tags.select(F.lower("tag").alias("question"), F.col("n_ratings").cast("string").alias("answer"))
    dc = P.distinct_counts(valid)
    top_item = P.most_rated_items(valid, movies).where(F.col("rank") == 1).select(
        F.lit("most_rated_title").alias("question"), F.coalesce(F.col("title"), F.lit("")).alias("answer"))
    top5 = (P.most_given_ratings(valid).where(F.col("rank") <= 5)
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "rating"))),
                                          lambda s: s["rating"].cast("string")), ",").alias("answer"))
            .select(F.lit("top_ratings").alias("question"), "answer"))
    facts = base.select(F.explode(F.array(
        F.struct(F.lit("rows").alias("question"), F.col("rows").cast("string").alias("answer")),
        F.struct(F.lit("columns").alias("question"), F.lit("6").alias("answer")),
        F.struct(F.lit("ratings_0").alias("question"), F.col("r0").cast("string").alias("answer")),
        F.struct(F.lit("ratings_3").alias("question"), F.col("r3").cast("string").alias("answer")),
        F.struct(F.lit("half_rarer").alias("question"),
                 F.when(F.col("half") < F.col("whole"), F.lit("true")).otherwise(F.lit("false"))
                 .alias("answer")),
    )).alias("q")).select("q.question", "q.answer")
    counts = dc.select(F.explode(F.array(
        F.struct(F.lit("items").alias("question"), F.col("n_items").cast("string").alias("answer")),
        F.struct(F.lit("users").alias("question"), F.col("n_users").cast("string").alias("answer")),
    )).alias("q")).select("q.question", "q.answer")
    if not top_item.take(1):
        top_item = spark.createDataFrame([("most_rated_title", "")], "question string, answer string")
    return facts.unionByName(counts).unionByName(tag_rows).unionByName(top_item).unionByName(top5)


EXPLORE_TABLES = (
    "item_activity", "user_activity", "rating_distribution", "most_given_ratings", "most_rated_items",
    "item_stats", "user_stats", "star_kind_counts", "rating_width_histogram", "item_activity_histogram",
    "user_activity_histogram", "genre_counts", "genre_stats", "genre_tag_counts", "genre_size_histogram",
    "weekly_mean", "presence_cells", "loess_trend", "table_shape", "null_counts", "column_profile",
    "matrix_density", "orphan_ratings", "intro_questions",
)


def explore_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   parallel_jobs: int = 4) -> DataFrame:
    """Run every exploration job, write each table as Parquet, and return the index.

    The index has one row per table: its name, row count and location. The
    tables are independent, so up to ``parallel_jobs`` of them are planned and
    run at once from driver threads; the cluster shares its slots between
    them, and the driver-side planning of one overlaps the tasks of another.
    """
    prepare_session(spark)
    root = out_dir or work_path(spark, "explore_report")
    jobs = globals()

    def build(name: str) -> tuple[str, int, str]:
        path = os.path.join(root, name)
        jobs[name](spark, base_dir).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        rows = list(pool.map(build, EXPLORE_TABLES))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, path string")
