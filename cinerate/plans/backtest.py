"""Jobs that look at ratings in the order they came: backtests, features from the past, errors by what was known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerate.operators import effects as E
from cinerate.operators import profile as P
from cinerate.plans.models import LAMBDA, fit_genre_model, predict_genre
from cinerate.session import materialize, prepare_session
from cinerate.sources import feeds as FD
from cinerate.sources import tables as T


def backtest_months(ratings: DataFrame, lam: float = LAMBDA) -> DataFrame:
    """Error of the film and user model for each month, fitted on all rows before it.

    ``ratings`` holds user_id, item_id, rating and epoch_s. Nothing is refitted: rows are
    summed once per user, film and month, and running sums give every month's mean and film
    effects. A user effect also needs the effects of the films that the user had rated by
    then, so earlier sums are repeated only for months in which their user is scored.
    Returns month, n_train, n_test, n_scored and rmse (null if nothing could be scored) for
    every month with rows but the first.
    """
    month = F.trunc(F.timestamp_seconds("epoch_s").cast("date"), "month")
    r = F.col("rating")
    sums = materialize(ratings.groupBy("user_id", "item_id", month.alias("month")).agg(
        F.count("*").alias("n"), F.sum("rating").alias("s"), F.sum(r * r).alias("q")), "monthly-sums")
    # one row per month of the validity period, a few hundred at most
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = materialize(
        sums.groupBy("month").agg(F.sum("n").alias("n_test"), F.sum("s").alias("s"))
        .select("month", "n_test", F.sum("n_test").over(before).alias("n_train"),
                (F.sum("s").over(before) / F.sum("n_test").over(before)).alias("mu"))
        .where(F.col("n_train").isNotNull()), "months")
    scored_months = F.array(*[F.lit(row.month) for row in months.select("month").collect()]).cast("array<date>")

    # a film's running sums hold from the month after a rating up to its next month with one
    of_film = Window.partitionBy("item_id").orderBy("month")
    running = (sums.groupBy("item_id", "month").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
               .select("item_id", "month", F.sum("n").over(of_film).alias("n"), F.sum("s").over(of_film).alias("s"),
                       F.coalesce(F.lead("month").over(of_film), F.lit("9999-01-01").cast("date")).alias("until")))
    films = materialize(
        running.withColumn("month", F.explode(F.filter(
            scored_months, lambda m: (m > F.col("month")) & (m <= F.col("until")))))
        .join(F.broadcast(months), "month")
        .select("item_id", "month", ((F.col("s") - F.col("n") * F.col("mu")) / (F.col("n") + lam)).alias("b_i")),
        "film-months")

    asked = materialize(sums.select("user_id", F.col("month").alias("scored")).distinct(), "user-months")
    users = (sums.join(asked, "user_id").where(F.col("scored") > F.col("month"))
             .select("user_id", "item_id", F.col("scored").alias("month"), "n", "s")
             .join(films, ["item_id", "month"]).groupBy("user_id", "month")
             .agg(F.sum("n").alias("n"), F.sum(F.col("s") - F.col("n") * F.col("b_i")).alias("s"))
             .join(F.broadcast(months.select("month", "mu")), "month")
             .select("user_id", "month", "mu",
                     ((F.col("s") - F.col("n") * F.col("mu")) / (F.col("n") + lam)).alias("b_u")))
    p = F.col("mu") + F.col("b_i") + F.col("b_u")
    errors = (sums.join(films, ["item_id", "month"]).join(users, ["user_id", "month"])
              .groupBy("month").agg(F.sum("n").alias("n_scored"),
                                    F.sum(F.col("n") * p * p - 2 * p * F.col("s") + F.col("q")).alias("squares")))
    return months.join(errors, "month", "left").select(
        "month", "n_train", "n_test", F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        F.sqrt(F.greatest(F.col("squares"), F.lit(0.0)) / F.col("n_scored")).alias("rmse"))


def monthly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the ratings before each month of the archive predict that month's."""
    prepare_session(spark)
    return backtest_months(P.valid_ratings(T.read_ratings(spark, base_dir)))


def known_before(ratings: DataFrame) -> DataFrame:
    """Every row with what was known of its user, its film and all films in earlier seconds.

    Adds ``<name>_n`` and ``<name>_sum`` (number and sum of the earlier ratings) for user,
    item and overall, and ``user_last`` (the latest earlier second of the user). Rows are
    shuffled twice: by user, and by day. A day also gets one row per film with the sums of
    the days before, so no task sees all rows of a film, however often it is rated.
    """
    def earlier(*keys: str):
        return Window.partitionBy(*keys).orderBy("epoch_s").rangeBetween(Window.unboundedPreceding, -1)

    of_user = earlier("user_id")
    rows = ratings.select("*", F.count("*").over(of_user).alias("user_n"), F.sum("rating").over(of_user).alias("user_sum"),
                          F.max("epoch_s").over(of_user).alias("user_last"))
    day = F.floor(F.col("epoch_s") / 86_400).alias("day")
    sums = [F.count("*").alias("n"), F.sum("rating").alias("s")]
    film_days = ratings.groupBy("item_id", day).agg(*sums)
    days_before = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = (film_days.select("item_id", "day", F.sum("n").over(days_before).alias("n"), F.sum("s").over(days_before).alias("s"))
            .where("n IS NOT NULL").withColumn("epoch_s", F.col("day") * 86_400 - 1))
    # one row per day of the validity period, some thousands at most
    all_before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past_days = ratings.groupBy(day).agg(*sums).select(
        "day", *[F.coalesce(F.sum(c).over(all_before), F.lit(0)).alias(f"day_{c}") for c in ("n", "s")])

    both = (rows.select("*", day).unionByName(past, allowMissingColumns=True)
            .repartition("day"))
    n, s, own = F.coalesce("n", F.lit(1)), F.coalesce("s", "rating"), F.col("n").isNull()
    of_film, of_day = earlier("day", "item_id"), earlier("day")
    return (both.select("*", F.sum(n).over(of_film).alias("item_n"), F.sum(s).over(of_film).alias("item_sum"))
            .where(own).drop("n", "s")
            .select("*", F.count("*").over(of_day).alias("own_n"), F.sum("rating").over(of_day).alias("own_s"))
            .join(F.broadcast(past_days), "day")
            .select(*rows.columns, F.coalesce("item_n", F.lit(0)).alias("item_n"), "item_sum",
                    (F.col("own_n") + F.col("day_n")).alias("overall_n"),
                    (F.coalesce("own_s", F.lit(0)) + F.col("day_s")).alias("overall_sum")))


def rating_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every archive rating with what its user, its film and the archive had seen in earlier seconds.

    Training data for models that must not see the future: numbers and means of earlier
    ratings, and the seconds since the user's last one. Means and gaps are NULL at first.
    """
    prepare_session(spark)
    rows = known_before(P.valid_ratings(T.read_ratings(spark, base_dir)))

    def mean(name: str):
        return F.try_divide(f"{name}_sum", f"{name}_n").alias(f"{name}_avg")

    return rows.select("user_id", "item_id", "rating", "epoch_s", "user_n", mean("user"),
                       (F.col("epoch_s") - F.col("user_last")).alias("user_gap_s"), "item_n", mean("item"), mean("overall"))


def error_by_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of three models on new ratings, by how many archive ratings their film and user had.

    Supports are rounded down to a power of ten.
    """
    prepare_session(spark)
    train = P.valid_ratings(T.read_ratings(spark, base_dir))
    genres = T.read_movies(spark, base_dir).select("item_id", "genres")
    model = fit_genre_model(train, genres)
    plain = E.fit_item_user(train, 0.0)

    def power(n: str):
        return F.rpad(F.lit("1"), F.length(F.col(n).cast("string")), "0").cast("bigint")

    rows = predict_genre(FD.accepted_rating_lines(T.read_rating_feed(spark, base_dir)), model, genres)
    rows = rows.select("user_id", "item_id", "rating", F.col("prediction").alias("with_genre"),
                       (F.lit(model.params["mu"]) + F.col("b_i") + F.col("b_u")).alias("regularised"))
    rows = (E.predict_item_user(rows, plain, name="item_user")
            .join(plain.items.select("item_id", power("n").alias("item_support")), "item_id")
            .join(plain.users.select("user_id", power("n").alias("user_support")), "user_id"))
    errors = [F.sqrt(F.avg(F.pow(F.col(name) - F.col("rating"), 2))).alias(f"rmse_{name}")
              for name in ("item_user", "regularised", "with_genre")]
    return rows.groupBy("item_support", "user_support").agg(F.count("*").alias("n_test"), *errors)
