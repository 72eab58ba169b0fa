"""Merging landed feeds into the current ratings and catalogue tables.

Both merges are "latest wins" reductions expressed as one ``max(struct(...))``
aggregate per key, so they are order-independent: merging files one at a
time or all at once, or merging a file twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.functions.columns import is_valid, valid_row_filter
from cinerate.sources.feeds import accepted_rating_lines, read_movie_lines


def rating_candidates(archive: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Valid archive rows and accepted feed rows in one shape, tagged with their source."""
    a = (archive.where(valid_row_filter("rating", "epoch_s"))
         .select("user_id", "item_id", "rating", "epoch_s",
                 F.lit(0).alias("_is_feed"), F.lit(None).cast("timestamp").alias("landed_at"),
                 F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no")))
    f = (feed_rows.where(is_valid("rating", "epoch_s"))
         .select("user_id", "item_id", "rating", "epoch_s", F.lit(1).alias("_is_feed"),
                 "landed_at", "file_name", "line_no"))
    return a.unionByName(f)


def merge_ratings(candidates: DataFrame) -> DataFrame:
    """One row per (user, item): the latest rating.

    Order of preference: greater epoch_s; then a feed row over an archive row;
    among feed rows the later landing, then the greater file name, then the
    greater line number; among archive rows the greater rating.
    """
    best = F.max(F.struct("epoch_s", "_is_feed", "landed_at", "file_name", "line_no", "rating")).alias("b")
    return (candidates.groupBy("user_id", "item_id").agg(best)
            .select("user_id", "item_id", F.col("b.rating").alias("rating"),
                    F.col("b.epoch_s").alias("epoch_s"),
                    F.when(F.col("b._is_feed") == 1, F.lit("feed")).otherwise(F.lit("archive")).alias("source")))


def upsert_ratings(archive: DataFrame, rating_feed: DataFrame) -> DataFrame:
    """Current ratings after merging the landed feed into the archive."""
    return merge_ratings(rating_candidates(archive, accepted_rating_lines(rating_feed)))


def upsert_movies(movies: DataFrame, movie_feed: DataFrame) -> DataFrame:
    """Catalogue after applying landed lines: restated films replaced, new films added.

    The latest line per film wins (landed_at, then file name, then line number);
    ``updated_at`` is its landing time, NULL for films the feed did not touch.
    """
    lines = read_movie_lines(movie_feed)
    latest = (lines.groupBy("item_id")
              .agg(F.max(F.struct("landed_at", "file_name", "line_no", "title", "genres")).alias("b"))
              .select("item_id", F.col("b.title").alias("_ft"), F.col("b.genres").alias("_fg"),
                      F.col("b.landed_at").alias("updated_at")))
    merged = movies.select("item_id", "title", "genres").join(latest, "item_id", "full_outer")
    touched = F.col("updated_at").isNotNull()
    return merged.select("item_id",
                         F.when(touched, F.col("_ft")).otherwise(F.col("title")).alias("title"),
                         F.when(touched, F.col("_fg")).otherwise(F.col("genres")).alias("genres"),
                         "updated_at")
