"""Sketch-based sizing jobs over the archive (distinct counts, quantiles, heavy films)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerate.operators import approx as A
from cinerate.operators import profile as P
from cinerate.session import prepare_session
from cinerate.sources import tables as T


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users, films and user-film pairs over all archive rows."""
    prepare_session(spark)
    return A.approx_distinct_counts(T.read_ratings(spark, base_dir))


def approx_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartile breaks of the valid ratings."""
    prepare_session(spark)
    return A.approx_rating_quantiles(P.valid_ratings(T.read_ratings(spark, base_dir)))


def approx_activity_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of ratings per user and per film."""
    prepare_session(spark)
    return A.approx_activity_percentiles(P.valid_ratings(T.read_ratings(spark, base_dir)))


def approx_top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films holding at least one per cent of all valid ratings."""
    prepare_session(spark)
    return A.heavy_items(P.valid_ratings(T.read_ratings(spark, base_dir)), 0.01)
