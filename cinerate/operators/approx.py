"""Sketch-based summaries for sizing work on very large archives.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) are mergeable sketches: each task builds one and only
the small sketches are shuffled, whatever the size or skew of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.session import materialize

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
ACTIVITY_PERCENTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_counts(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users, films and user-film pairs (relative sd ``rsd``)."""
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("item_id", rsd).alias("n_items"),
        F.approx_count_distinct(F.xxhash64("user_id", "item_id"), rsd).alias("n_pairs"))


def approx_quantiles(df: DataFrame, col: str, probs, accuracy: int = 10000) -> DataFrame:
    """``(p, value)`` rows: rank error at most n / accuracy; p = 0 and 1 are the exact extremes."""
    inner = [p for p in probs if 0.0 < p < 1.0]
    aggs = [F.min(col).alias("_lo"), F.max(col).alias("_hi")]
    if inner:
        aggs.append(F.percentile_approx(col, list(inner), accuracy).alias("_q"))
    row_df = df.agg(*aggs)
    parts = []
    for p in probs:
        if p <= 0.0:
            v = F.col("_lo")
        elif p >= 1.0:
            v = F.col("_hi")
        else:
            v = F.col("_q")[inner.index(p)]
        parts.append(F.struct(F.lit(float(p)).alias("p"), v.alias("value")))
    return row_df.select(F.explode(F.array(*parts)).alias("q")).select("q.p", "q.value")


def approx_rating_quantiles(valid: DataFrame, probs=QUARTILES) -> DataFrame:
    return approx_quantiles(valid, "rating", probs).withColumnRenamed("value", "rating")


def approx_activity_percentiles(valid: DataFrame, probs=ACTIVITY_PERCENTILES) -> DataFrame:
    """Approximate percentiles of ratings per user and per film: ``(entity, p, n_ratings)``."""
    out = None
    for entity, key in (("user", "user_id"), ("item", "item_id")):
        counts = valid.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        q = approx_quantiles(counts, "n", probs).select(
            F.lit(entity).alias("entity"), "p", F.col("value").cast("long").alias("n_ratings"))
        out = q if out is None else out.unionByName(q)
    return out


def heavy_items(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Films holding at least ``share`` of all rows, with their row counts.

    Counting is one pass with map-side combining, so each task ships one
    partial count per film it saw; the threshold is applied to the merged
    counts, which makes the reported counts exact (zero error).
    """
    counts = materialize(valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("est_ratings")), "film-counts")
    total = counts.agg(F.sum("est_ratings")).first()[0] or 0
    return counts.where(F.col("est_ratings") >= F.lit(share * total))
