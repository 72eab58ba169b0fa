"""Declared schemas and readers for the four input tables.

``ratings``      user_id, item_id, rating, epoch_s  (the rating archive)
``movies``       item_id, title, genres             (the film catalogue)
``rating_feed``  file_name, line_no, line, landed_at (raw landed rating lines)
``movie_feed``   file_name, line_no, line, landed_at (raw landed catalogue lines)

Tables are Parquet, one folder or file per table below a base folder. Reading
with a declared schema skips inference and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinerate.session import size_shuffles

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("epoch_s", T.LongType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "movie_feed": FEED_SCHEMA,
}

TABLE_NAMES = ("ratings", "movies", "rating_feed", "movie_feed")


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, and let shuffles have enough partitions for it."""
    table = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    size_shuffles(spark, table_path(base_dir, name))
    return table


def read_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ratings")


def read_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


def read_rating_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_feed")


def read_movie_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_feed")


def read_all(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All four input tables by name."""
    return {name: read_table(spark, base_dir, name) for name in TABLE_NAMES}
