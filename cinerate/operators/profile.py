"""Profiles of the rating archive: activity, distributions, genres, weeks and data quality.

Wherever a result needs the catalogue (titles, genres), the rating rows are
first reduced to one row per film with partial aggregation, and only that
film-sized table is joined to the catalogue. The hot film that holds a large
share of all rows is therefore collapsed map-side and never meets a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.columns import (
    is_missing,
    is_valid,
    nearest_sunday_seconds,
    rating_on_scale,
    valid_row_filter,
    week_label,
)
from cinerate.operators.ranking import global_row_number
from cinerate.session import materialize

# Genre tags counted by the tag summary, in report order.
DEFAULT_TAGS = ("Drama", "Comedy", "Thriller", "Romance")


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows fit for analysis: a rating on the half-star scale at a valid time."""
    return ratings.where(valid_row_filter("rating", "epoch_s"))


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings left-joined to the catalogue; unmatched ratings keep NULL title and genres."""
    return ratings.join(movies.select("item_id", "title", "genres"), "item_id", "left") \
        .select(*ratings.columns, "title", "genres")


def per_item_moments(ratings: DataFrame) -> DataFrame:
    """``(item_id, n, s, ss)``: count, sum and sum of squares of ratings per film."""
    r = F.col("rating")
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.sum(r).alias("s"),
                                          F.sum(r * r).alias("ss"))


def with_genres(item_table: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach the film's genres (NULL when the film is not in the catalogue)."""
    return item_table.join(movies.select("item_id", "genres"), "item_id", "left")


def activity(valid: DataFrame, key: str, other: str, n_other: str) -> DataFrame:
    """Rows and distinct partners per key, e.g. ratings and distinct users per film."""
    return valid.groupBy(key).agg(F.count(F.lit(1)).alias("n_ratings"),
                                  F.count_distinct(other).alias(n_other))


def item_activity(valid: DataFrame) -> DataFrame:
    return activity(valid, "item_id", "user_id", "n_users")


def user_activity(valid: DataFrame) -> DataFrame:
    return activity(valid, "user_id", "item_id", "n_items")


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per stored rating value, invalid and NULL values included."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))


def most_given_ratings(valid: DataFrame) -> DataFrame:
    """Rating values by descending frequency, ties to the smaller value; rank 1 is most given."""
    counts = rating_distribution(valid)
    ranked = global_row_number(counts, [F.col("n_rows").desc(), F.col("rating").asc()])
    return ranked.select("rating", "n_rows", F.col("rank").cast("int").alias("rank"))


def most_rated_items(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Films by descending number of ratings with their titles; ties to the smaller id."""
    counts = valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    titled = counts.join(movies.select("item_id", "title"), "item_id", "left")
    ranked = global_row_number(titled, [F.col("n_ratings").desc(), F.col("item_id").asc()])
    return ranked.select("item_id", "title", "n_ratings", "rank")


def key_stats(valid: DataFrame, key: str) -> DataFrame:
    """Mean, sample sd (0 for a single row) and count per key, ranked by ascending mean."""
    stats = valid.groupBy(key).agg(
        F.avg("rating").alias("rating_avg"),
        F.stddev_samp("rating").alias("_sd"),
        F.count(F.lit(1)).alias("n_ratings"))
    stats = stats.withColumn("rating_sd", F.when(F.col("n_ratings") > 1, F.col("_sd"))
                             .otherwise(F.lit(0.0))).drop("_sd")
    ranked = global_row_number(stats, [F.col("rating_avg").asc(), F.col(key).asc()])
    return ranked.select(key, "rating_avg", "rating_sd", "n_ratings", "rank")


def item_stats(valid: DataFrame) -> DataFrame:
    return key_stats(valid, "item_id")


def user_stats(valid: DataFrame) -> DataFrame:
    return key_stats(valid, "user_id")


def star_kind_counts(valid: DataFrame) -> DataFrame:
    """Rows with whole-star ratings ('full star') and the rest ('half star')."""
    whole = F.col("rating") == F.floor(F.col("rating"))
    agg = valid.agg(F.count_if(whole).alias("full"), F.count_if(~whole).alias("half"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("full star").alias("kind"), F.col("full").cast("long").alias("n_rows")),
        F.struct(F.lit("half star").alias("kind"), F.col("half").cast("long").alias("n_rows")),
    )).alias("k")).select("k.kind", "k.n_rows")


def _fill_bins(spark: SparkSession, counts: DataFrame, k_lo: int, k_hi: int, width: float,
               count_name: str) -> DataFrame:
    bins = spark.range(k_lo, k_hi + 1).select(F.col("id").alias("_k"))
    return (bins.join(counts, "_k", "left")
            .select((F.col("_k").cast("double") * F.lit(width)).alias("bin_center"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(count_name)))


def width_histogram(df: DataFrame, value_col: str, width: float, count_name: str = "n_rows") -> DataFrame:
    """Fixed-width bins centred on multiples of ``width``, right-closed; empty bins show 0."""
    k = F.ceil(F.col(value_col) / F.lit(width) - F.lit(0.5))
    counts = materialize(df.where(F.col(value_col).isNotNull()).groupBy(k.alias("_k")).agg(
        F.count(F.lit(1)).alias("_n")), "histogram")
    row = counts.agg(F.min("_k").alias("lo"), F.max("_k").alias("hi")).first()
    spark = df.sparkSession
    if row["lo"] is None:
        return spark.createDataFrame([], f"bin_center double, {count_name} bigint")
    return _fill_bins(spark, counts, int(row["lo"]), int(row["hi"]), width, count_name)


def log_histogram(sizes: DataFrame, size_col: str, bins: int, count_name: str) -> DataFrame:
    """Histogram of ``log10(size)`` in ``bins`` centred bins of width range / (bins - 1).

    Bin k holds ``(k - 0.5) w < x <= (k + 0.5) w``; when every x is equal there
    is one bin centred on that x. Empty bins between occupied ones show 0.
    The rows of each size are counted and stored first, so ``sizes`` is computed once.
    """
    spark = sizes.sparkSession
    x = materialize(sizes.groupBy(F.log10(F.col(size_col).cast("double")).alias("x")).agg(
        F.count(F.lit(1)).alias("n")), "size-counts").where(F.col("x").isNotNull())
    row = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if row["lo"] is None:
        return spark.createDataFrame([], f"bin_center double, {count_name} bigint")
    lo, hi = float(row["lo"]), float(row["hi"])
    if hi == lo:
        n = x.first()["n"]
        return spark.createDataFrame([(lo, n)], f"bin_center double, {count_name} bigint")
    width = (hi - lo) / (bins - 1)
    k = F.ceil(F.col("x") / F.lit(width) - F.lit(0.5))
    counts = x.groupBy(k.alias("_k")).agg(F.sum("n").alias("_n"))
    kr = counts.agg(F.min("_k").alias("lo"), F.max("_k").alias("hi")).first()
    return _fill_bins(spark, counts, int(kr["lo"]), int(kr["hi"]), width, count_name)


def genre_moments(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """``(genres, n, s, ss)`` per genre combination (whole string, NULL a group)."""
    per_item = with_genres(per_item_moments(valid), movies)
    return per_item.groupBy("genres").agg(F.sum("n").alias("n"), F.sum("s").alias("s"),
                                          F.sum("ss").alias("ss"))


def genre_counts(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating and count per genre combination, ranked by count (ties: genres, NULL last)."""
    g = genre_moments(valid, movies).select(
        "genres", (F.col("s") / F.col("n")).alias("rating_avg"),
        F.col("n").cast("long").alias("n_ratings"))
    ranked = global_row_number(g, [F.col("n_ratings").desc(), F.col("genres").asc_nulls_last()])
    return ranked.select("genres", "rating_avg", "n_ratings", "rank")


def genre_stats(valid: DataFrame, movies: DataFrame, min_ratings: int = 1000) -> DataFrame:
    """Mean, sample sd (NULL for one row) and count for combinations with enough ratings."""
    g = genre_moments(valid, movies).where(F.col("n") >= F.lit(min_ratings))
    n, s, ss = F.col("n").cast("double"), F.col("s"), F.col("ss")
    var = (ss - s * s / n) / (n - F.lit(1.0))
    g = g.select("genres", (s / n).alias("rating_avg"),
                 F.when(F.col("n") > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("rating_sd"),
                 F.col("n").cast("long").alias("n_ratings"))
    ranked = global_row_number(g, [F.col("rating_avg").asc(), F.col("genres").asc_nulls_last()])
    return ranked.select("genres", "rating_avg", "rating_sd", "n_ratings", "rank")


def genre_tag_counts(valid: DataFrame, movies: DataFrame, tags=DEFAULT_TAGS) -> DataFrame:
    """Ratings whose genres contain each tag (case-sensitive substring); one row may count many times."""
    per_genre = genre_moments(valid, movies)
    sums = per_genre.agg(*[F.sum(F.when(F.col("genres").contains(t), F.col("n")).otherwise(0))
                           .alias(f"t{i}") for i, t in enumerate(tags)])
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("tag"), F.coalesce(F.col(f"t{i}"), F.lit(0)).cast("long").alias("n_ratings"))
        for i, t in enumerate(tags)])).alias("t")).select("t.tag", "t.n_ratings")


def genre_size_histogram(valid: DataFrame, movies: DataFrame, bins: int = 30) -> DataFrame:
    return log_histogram(genre_moments(valid, movies), "n", bins, "n_genres")


def item_activity_histogram(valid: DataFrame, bins: int = 30) -> DataFrame:
    sizes = valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return log_histogram(sizes, "n", bins, "n_items")


def user_activity_histogram(valid: DataFrame, bins: int = 40) -> DataFrame:
    sizes = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return log_histogram(sizes, "n", bins, "n_users")


def rating_width_histogram(valid: DataFrame, width: float = 0.5) -> DataFrame:
    return width_histogram(valid, "rating", width, "n_rows")


def weekly_mean(valid: DataFrame) -> DataFrame:
    """Mean rating and count per nearest-Sunday week (UTC)."""
    week_s = nearest_sunday_seconds("epoch_s")
    return (valid.groupBy(week_s.alias("_ws"))
            .agg(F.avg("rating").alias("rating_avg"), F.count(F.lit(1)).alias("n_ratings"))
            .select(F.timestamp_seconds("_ws").alias("week"),
                    week_label(F.timestamp_seconds("_ws")).alias("week_label"),
                    "rating_avg", "n_ratings"))


def dense_positions(keys: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct keys with their 1-based ascending position."""
    return global_row_number(keys.select(key).distinct(), [F.col(key).asc()], name)


def presence_cells(valid: DataFrame) -> DataFrame:
    """Filled cells of the user-by-film matrix with dense row and column positions."""
    pairs = valid.select("user_id", "item_id").distinct()
    users = dense_positions(pairs, "user_id", "user_pos")
    items = dense_positions(pairs, "item_id", "item_pos")
    return (pairs.join(users, "user_id").join(items, "item_id")
            .select("user_id", "item_id", "user_pos", "item_pos"))


def presence_matrix(valid: DataFrame, n_items: int = 20) -> DataFrame:
    """Wide user-by-film matrix on the ``n_items`` most rated films: 1 where rated, else NULL.

    Every user of ``valid`` has a row, also one who rated none of these films. The
    film set is bounded (a top-k by rating count, ties to the smaller id), so the
    matrix has a fixed number of columns whatever the data size.
    """
    counts = valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    top = [r["item_id"] for r in counts.orderBy(F.col("n").desc(), F.col("item_id").asc())
           .limit(n_items).collect()]
    if not top:
        return valid.select("user_id").distinct()
    return valid.groupBy("user_id").agg(*[
        F.max(F.when(F.col("item_id").eqNullSafe(F.lit(i)), 1)).alias(f"item_{i}") for i in top])


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows",
                     F.lit(len(df.columns)).cast("int").alias("n_columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_rating_value(ratings: DataFrame, values=(0.0, 3.0)) -> DataFrame:
    """Rows whose rating equals each given value exactly; absent values show 0."""
    agg = ratings.agg(*[F.count_if(F.col("rating") == F.lit(float(v))).alias(f"v{i}")
                        for i, v in enumerate(values)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(float(v)).alias("rating"), F.col(f"v{i}").cast("long").alias("n_rows"))
        for i, v in enumerate(values)])).alias("v")).select("v.rating", "v.n_rows")


def distinct_counts(ratings: DataFrame) -> DataFrame:
    """Exact distinct users and films over all rows."""
    users = ratings.select("user_id").distinct().agg(F.count(F.lit(1)).alias("n_users"))
    items = ratings.select("item_id").distinct().agg(F.count(F.lit(1)).alias("n_items"))
    return _side_by_side(users, items)


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two one-row frames next to each other (equi-join on a constant key)."""
    key = "_one"
    return a.withColumn(key, F.lit(1)).join(b.withColumn(key, F.lit(1)), key).drop(key)


def global_stats(valid: DataFrame) -> DataFrame:
    """Row count, mean rating and first and last rating time."""
    return valid.agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("mu"),
                     F.timestamp_seconds(F.min("epoch_s")).alias("first_rated_at"),
                     F.timestamp_seconds(F.max("epoch_s")).alias("last_rated_at"))


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values (NULL, and NaN in floating columns) per table and column."""
    out = None
    for name, df in tables.items():
        agg = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in df.columns])
        long = agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_missing"))
            for c in df.columns])).alias("m")).select(
            F.lit(name).alias("table_name"), "m.column_name", "m.n_missing")
        out = long if out is None else out.unionByName(long)
    return out


def column_profile(enriched: DataFrame, n_first: int = 5,
                   order=("user_id", "item_id", "epoch_s", "rating", "title")) -> DataFrame:
    """Per column: position, name, Spark SQL type and its first values joined by a space."""
    first = enriched.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n_first)
    # The top-k result is one ordered partition: number its rows before aggregating.
    cols = enriched.columns
    numbered = first.withColumn("_rn", F.monotonically_increasing_id())
    aggs = []
    for c in cols:
        text = F.coalesce(F.col(c).cast("string"), F.lit("NA"))
        ordered = F.sort_array(F.collect_list(F.struct(F.col("_rn").alias("rn"), text.alias("v"))))
        aggs.append(F.array_join(F.transform(ordered, lambda s: s["v"]), " ").alias(c))
    wide = numbered.agg(*aggs)
    types = dict(enriched.dtypes)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(types[c]).alias("data_type"), F.col(c).alias("first_values"))
        for i, c in enumerate(cols)]))
    return wide.select(stacked.alias("p")).select(
        F.col("p.position").cast("int").alias("position"), "p.column_name", "p.data_type",
        "p.first_values")


def matrix_density(valid: DataFrame) -> DataFrame:
    """Users, films, possible pairs, ratings, observed pairs and the observed share."""
    users = valid.select("user_id").distinct().agg(F.count(F.lit(1)).alias("n_users"))
    items = valid.select("item_id").distinct().agg(F.count(F.lit(1)).alias("n_items"))
    pairs = valid.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("_c")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.coalesce(F.sum("_c"), F.lit(0)).alias("n_ratings"))
    out = _side_by_side(_side_by_side(users, items), pairs)
    possible = (F.col("n_users") * F.col("n_items")).cast("long")
    return out.select("n_users", "n_items", possible.alias("possible_pairs"),
                      F.col("n_ratings").cast("long").alias("n_ratings"), "n_pairs",
                      F.when(possible > 0, F.col("n_pairs") / possible).alias("density"))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Films rated in the archive but missing from the catalogue, with counts."""
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
        F.min("epoch_s").alias("first_epoch_s"))
    return per_item.join(movies.select("item_id"), "item_id", "left_anti")


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows breaking each data rule (a row may break several), plus the valid rows."""
    r, e = F.col("rating"), F.col("epoch_s")
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    unknown = per_item.join(movies.select("item_id"), "item_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("item_unknown"))
    whole = ratings.groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("_c")).agg(
        F.count(F.lit(1)).alias("_distinct_rows"))
    keys = ratings.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("_c")).agg(
        F.count(F.lit(1)).alias("_distinct_keys"))
    counts = ratings.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(r.isNull()).alias("rating_null"),
        F.count_if(r.isNotNull() & ~rating_on_scale(r)).alias("rating_off_scale"),
        F.count_if(e.isNull()).alias("epoch_null"),
        F.count_if(e.isNotNull() & ((e < 788918400) | (e >= 1893456000))).alias("epoch_out_of_range"),
        F.count_if(is_valid(r, e)).alias("valid"))
    wide = _side_by_side(_side_by_side(_side_by_side(counts, unknown), whole), keys)
    rules = [
        ("rating_null", F.col("rating_null")),
        ("rating_off_scale", F.col("rating_off_scale")),
        ("epoch_null", F.col("epoch_null")),
        ("epoch_out_of_range", F.col("epoch_out_of_range")),
        ("item_unknown", F.col("item_unknown")),
        ("repeat_row", F.col("_rows") - F.col("_distinct_rows")),
        ("repeat_key", F.col("_rows") - F.col("_distinct_keys")),
        ("valid", F.col("valid")),
    ]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), expr.cast("long").alias("rows")) for name, expr in rules
    ])).alias("x")).select("x.rule", "x.rows")


def failing_rule(rating: Column, epoch_s: Column) -> Column:
    """The first validity rule a row breaks, or NULL for a valid row."""
    return (F.when(rating.isNull(), F.lit("rating_null"))
            .when(~rating_on_scale(rating), F.lit("rating_off_scale"))
            .when(epoch_s.isNull(), F.lit("epoch_null"))
            .when(~is_valid(rating, epoch_s), F.lit("epoch_out_of_range")))


def quarantine_ratings(ratings: DataFrame) -> DataFrame:
    """Archive rows failing the validity rule, each with the first rule it breaks."""
    return (ratings.withColumn("rule", failing_rule(F.col("rating"), F.col("epoch_s")))
            .where(F.col("rule").isNotNull()))


def dedupe_ratings(valid: DataFrame) -> DataFrame:
    """One current rating per user and film: latest epoch, then the greater rating."""
    best = F.max(F.struct(F.col("epoch_s"), F.col("rating"))).alias("b")
    return (valid.groupBy("user_id", "item_id").agg(best)
            .select("user_id", "item_id", F.col("b.rating").alias("rating"),
                    F.col("b.epoch_s").alias("epoch_s")))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Replace epoch seconds with a UTC timestamp column placed last."""
    others = [c for c in ratings.columns if c != "epoch_s"]
    return ratings.select(*others, F.timestamp_seconds("epoch_s").alias("rated_at"))
