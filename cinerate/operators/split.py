"""Stratified holdout, its repair, cross-validation folds and bootstrap draws.

Randomness comes from a seeded hash of each row's values (``row_hash``), so a
split depends only on the data and the seed, never on partitioning.

Strata are rating quartile bins: breaks at the distinct 0, 25, 50, 75 and 100%
quantiles (linear interpolation), bins closed on the right with the lowest value
in the first bin. The exact quantiles come from one ``percentile`` aggregate,
which keeps a value-to-count map per task and so stays small for ratings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerate.functions.columns import row_hash

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
ROW_COLUMNS = ("user_id", "item_id", "rating", "epoch_s")


def _breaks_and_count(df: DataFrame, value_col: str) -> tuple[list[float], int]:
    row = df.agg(F.array_distinct(F.percentile(F.col(value_col), QUARTILES)).alias("breaks"),
                 F.count(F.lit(1)).alias("n")).first()
    return [float(b) for b in (row["breaks"] or [])], int(row["n"])


def quartile_breaks(df: DataFrame, value_col: str = "rating") -> list[float]:
    """The distinct quartile values of ``value_col`` in ascending order.

    One exact ``percentile`` aggregate; only the five numbers reach the driver.
    """
    return _breaks_and_count(df, value_col)[0]


def stratum_of(value: Column, breaks: list[float]) -> Column:
    """1-based right-closed bin of ``value`` for the given ascending breaks."""
    interior = breaks[1:-1]
    stratum = F.lit(1)
    for b in interior:
        stratum = stratum + F.when(value > F.lit(b), 1).otherwise(0)
    return stratum.cast("int")


def with_strata(df: DataFrame, value_col: str = "rating", name: str = "stratum") -> DataFrame:
    """Add the 1-based quartile bin of ``value_col`` (right-closed bins)."""
    return df.withColumn(name, stratum_of(F.col(value_col), quartile_breaks(df, value_col)))


MAX_BUCKET_BITS = 16


def _hash_buckets(n_rows: int, rows_per_bucket: int = 200_000) -> int:
    """Bits of hash prefix so that a bucket holds about ``rows_per_bucket`` rows.

    Capped at ``MAX_BUCKET_BITS``: the per-bucket table that is broadcast then
    has at most 4 x 65,536 rows (a few MB) at any data size, and past that cap
    buckets simply grow (a trillion rows gives about 4M rows per bucket and
    stratum, an ordinary sort for one task).
    """
    bits = 6
    while (1 << bits) * rows_per_bucket < n_rows and bits < MAX_BUCKET_BITS:
        bits += 1
    return bits


def _bucketed(df: DataFrame, seed: int, key_cols, bits: int) -> DataFrame:
    """Add the row hash ``_h`` and ``_b``, its top ``bits`` bits (an order-preserving bucket).

    Within one bucket all hashes share their top bit, so signed order equals
    unsigned order, and (bucket, hash) orders rows exactly as the unsigned hash.
    """
    h = row_hash(seed, *key_cols)
    return df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - bits))


def _bucket_offsets(keyed: DataFrame) -> DataFrame:
    """Rows in earlier buckets of the same stratum: ``(stratum, _b, _n, _off)``.

    One row per (stratum, bucket): at most 4 x 2^bits rows, so the window over
    it and its broadcast are bounded by the bucket count, not the data.
    """
    counts = keyed.groupBy("stratum", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("stratum").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))


def _order_in_bucket(key_cols):
    return [F.col("_h").asc()] + [F.col(c).asc_nulls_first() for c in key_cols]


def _rank_in_stratum(df: DataFrame, stratum: Column, seed: int, key_cols, n_rows: int) -> DataFrame:
    """Add ``_rank``: 1-based position of the row in its stratum, by seeded hash.

    Rows are numbered inside (stratum, hash-prefix bucket) groups, which are
    small and balanced because the hash is uniform, and shifted by the sizes of
    the earlier buckets. No single task sees a whole stratum. Stratum and hash
    follow from the row, so they are computed after the shuffle, not sent along.
    """
    bits = _hash_buckets(n_rows)
    bucket = F.shiftrightunsigned(row_hash(seed, *key_cols), 64 - bits)
    offsets = _bucket_offsets(df.select(stratum.alias("stratum"), bucket.alias("_b"))).select("stratum", "_b", "_off")
    keyed = df.repartition(stratum, bucket).withColumns(
        {"stratum": stratum, "_b": bucket, "_h": row_hash(seed, *key_cols)})
    w = Window.partitionBy("stratum", "_b").orderBy(*_order_in_bucket(key_cols))
    return (keyed.withColumn("_nth", F.row_number().over(w)).drop("_h")
            .join(F.broadcast(offsets), ["stratum", "_b"])
            .withColumn("_rank", F.col("_off") + F.col("_nth"))
            .drop("_b", "_off", "_nth", "stratum"))


def stratified_holdout(df: DataFrame, p: float = 0.1, seed: int = 1,
                       value_col: str = "rating", key_cols=ROW_COLUMNS) -> DataFrame:
    """Add boolean ``held``: exactly ``ceil(p * n)`` rows of each stratum, at random.

    The held rows of a stratum are those with the smallest seeded hashes. Only
    the one hash-prefix bucket per stratum that straddles the cut is ranked;
    every other row is decided by its bucket alone, so the data is never sorted.
    """
    breaks, n_rows = _breaks_and_count(df, value_col)
    strata = df.withColumn("stratum", stratum_of(F.col(value_col), breaks))
    keyed = _bucketed(strata, seed, key_cols, _hash_buckets(n_rows))
    offsets = _bucket_offsets(keyed)
    sizes = offsets.groupBy("stratum").agg(F.sum("_n").alias("_size"))
    plan = (offsets.join(sizes, "stratum")
            .withColumn("_take", F.ceil(F.col("_size") * F.lit(p)))
            .select("stratum", "_b", "_off", "_n", "_take"))
    decided = keyed.join(F.broadcast(plan), ["stratum", "_b"])
    inside = F.col("_off") + F.col("_n") <= F.col("_take")
    outside = F.col("_off") >= F.col("_take")
    clear = decided.where(inside | outside).withColumn("held", inside)
    w = Window.partitionBy("stratum", "_b").orderBy(*_order_in_bucket(key_cols))
    edge = (decided.where(~(inside | outside))
            .withColumn("held", F.col("_off") + F.row_number().over(w) <= F.col("_take")))
    return (clear.unionByName(edge)
            .drop("_h", "_b", "_off", "_n", "_take", "stratum"))


def repair_holdout(df: DataFrame, held_col: str = "held",
                   user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """Add ``split``: held rows become 'test' only when their user and item occur in training.

    Training is the rows not held out, as they were before any row moves back.
    Only held rows go through the two semi-joins; the rest pass through.
    """
    train = df.where(~F.col(held_col))
    held = df.where(F.col(held_col))
    users = train.select(user_col).distinct()
    items = train.select(item_col).distinct()
    known_u = users.withColumn("_ku", F.lit(True))
    known_i = items.withColumn("_ki", F.lit(True))
    flagged = (held.join(known_u, user_col, "left").join(known_i, item_col, "left")
               .withColumn("split", F.when(F.coalesce(F.col("_ku"), F.lit(False))
                                           & F.coalesce(F.col("_ki"), F.lit(False)),
                                           F.lit("test")).otherwise(F.lit("train")))
               .drop("_ku", "_ki"))
    return (train.withColumn("split", F.lit("train"))
            .unionByName(flagged)
            .drop(held_col))


def holdout_split(df: DataFrame, p: float = 0.1, seed: int = 1) -> DataFrame:
    """Stratified random holdout of ``p`` of the rows, repaired so tests have known keys."""
    return repair_holdout(stratified_holdout(df, p, seed))


def assign_folds(df: DataFrame, k: int = 25, seed: int = 342, value_col: str = "rating",
                 key_cols=ROW_COLUMNS) -> DataFrame:
    """Add ``fold`` 1..k: stratified, random, disjoint; sizes differ by at most one per stratum.

    Rows are dealt round-robin in seeded-hash order within their stratum.
    """
    breaks, n_rows = _breaks_and_count(df, value_col)
    ranked = _rank_in_stratum(df, stratum_of(F.col(value_col), breaks), seed, key_cols, n_rows)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k + 1).cast("int")).drop("_rank")


def fold_layout(folds: DataFrame, k: int = 25) -> DataFrame:
    """Rows before, in and after each fold, long form ``(fold, part, n_rows)``."""
    spark = folds.sparkSession
    all_folds = spark.range(1, k + 1).select(F.col("id").cast("int").alias("fold"))
    sizes = folds.groupBy("fold").agg(F.count(F.lit(1)).alias("n_in"))
    # k rows at most: the windows over the fold table are tiny.
    w = Window.orderBy("fold").rowsBetween(Window.unboundedPreceding, -1)
    wide = (all_folds.join(sizes, "fold", "left")
            .withColumn("n_in", F.coalesce(F.col("n_in"), F.lit(0)).cast("long"))
            .withColumn("n_before", F.coalesce(F.sum("n_in").over(w), F.lit(0)).cast("long"))
            .withColumn("n_total", F.sum("n_in").over(Window.partitionBy(F.lit(1))).cast("long"))
            .withColumn("n_after", F.col("n_total") - F.col("n_in") - F.col("n_before")))
    return (wide.select("fold", F.col("n_before").alias("before"), F.col("n_in").alias("in"),
                        F.col("n_after").alias("after"))
            .unpivot("fold", ["before", "in", "after"], "part", "n_rows"))


def sample_exact(df: DataFrame, n: int = 1000, seed: int = 123, key_cols=ROW_COLUMNS) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded hash (a top-k)."""
    h = row_hash(seed, *key_cols)
    order = [h.asc()] + [F.col(c).asc_nulls_first() for c in key_cols]
    return df.orderBy(*order).limit(n)


def bootstrap_draws(points: DataFrame, key_col: str, n_resamples: int = 25, seed: int = 2024) -> DataFrame:
    """Bootstrap resamples of a small point table: ``(resample, key, draws)``.

    Each resample draws n points with replacement: draw j of resample b takes
    the point at position ``hash(seed, b, j) mod n``. Every point appears in
    every resample, with ``draws = 0`` marking it out of bag. The points are
    an aggregated series (one row per week), so the positions are assigned with
    a window over that small table.
    """
    spark: SparkSession = points.sparkSession
    indexed = points.select(key_col).withColumn(
        "_pos", F.row_number().over(Window.orderBy(key_col)) - 1)
    n = indexed.count()
    draws = (spark.range(0, n_resamples * n)
             .select((F.col("id") / n + 1).cast("int").alias("resample"),
                     (F.col("id") % n).alias("_j"))
             .withColumn("_pos", F.pmod(row_hash(seed, "resample", "_j"), F.lit(n)))
             .groupBy("resample", "_pos").agg(F.count(F.lit(1)).cast("int").alias("draws")))
    grid = indexed.withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(n_resamples))))
    return (grid.join(draws, ["resample", "_pos"], "left")
            .select(F.col("resample").cast("int").alias("resample"), key_col,
                    F.coalesce(F.col("draws"), F.lit(0)).alias("draws")))


def ceil_count(n: int, p: float) -> int:
    """``ceil(p * n)`` as the holdout size of a stratum of n rows."""
    return int(math.ceil(p * n))
