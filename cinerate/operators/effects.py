"""Additive rating models: a global mean plus shrunken item, user, genre and time effects.

The model family is ``prediction = mu + b_i + b_u (+ g) (+ f(week_index))``.
Effects are fitted once each, in order, each on the residual of those before:

* ``b_i = sum(r - mu) / (n_i + lambda)`` per item (lambda = 0: the mean residual);
* ``b_u = sum(r - mu - b_i) / (n_u + lambda)`` per user;
* per genre combination (the whole genres string, NULL a group of its own)
  ``g = mean(resid) / (n_g + lambda_g)`` in the coded form, or
  ``sum(resid) / (n_g + lambda_g)`` in the shrunken form;
* ``f`` a LOESS curve through the weekly mean residual.

Each effect is a ``groupBy`` with partial aggregation. Joining rows to the item
effects meets one hot film that may hold a large share of all rows. Its rows are
dealt into parts of bounded size, so that no task sorts or sums all of them.
Predictions are never clipped; any missing
effect makes the prediction NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.functions.columns import nearest_sunday_seconds, weeks_between
from cinerate.session import materialize


PART_ROWS = 500_000  # a film's rows that meet its effects together
SENT_FILMS = 1_000_000  # with more films, ratings are shuffled to meet their effects


@dataclass
class TrainStats:
    """Constants every model starts from."""

    n_train: int
    mu: float | None
    t0: int | None


def train_stats(train: DataFrame) -> TrainStats:
    """Row count, mean rating and earliest epoch of the training rows (one aggregate)."""
    first = F.min("epoch_s") if "epoch_s" in train.columns else F.lit(None).cast("long")
    row = train.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mu"),
                    first.alias("t0")).first()
    return TrainStats(int(row["n"]), row["mu"], row["t0"])


def item_effects(train: DataFrame, mu: float, lam: float = 0.0, key: str = "item_id",
                 name: str = "b_i") -> DataFrame:
    """``(key, n, name)``: shrunken mean residual per key."""
    return (train.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mu)).alias("_s"))
            .select(key, "n", (F.col("_s") / (F.col("n") + F.lit(float(lam)))).alias(name)))


def stored_films(films: DataFrame) -> DataFrame:
    """``films`` (one row per film) computed once.

    Joins send them to every executor unless they are more than ``SENT_FILMS``, and no rating is shuffled then.
    """
    stored = materialize(films, "film-effects")
    return F.broadcast(stored) if stored.count() <= SENT_FILMS else stored


def join_films(rows: DataFrame, films: DataFrame, how: str = "inner", part_rows: int = PART_ROWS,
               sizes: DataFrame | None = None) -> DataFrame:
    """Join rows (user_id, item_id, ...) to ``films``, which have one row per film and ``n``, its number of rows.

    The rows of a film with more than ``part_rows`` are dealt by user into parts, each with
    a copy of the film. ``sizes`` can give item_id and ``n`` more cheaply than ``films``.
    ``n`` is not in the result.
    """
    parts = F.ceil(F.col("n") / F.lit(part_rows)).cast("int")
    large = (films if sizes is None else sizes).where((F.col("n") > part_rows) & F.col("item_id").isNotNull())
    hot = large.agg(F.map_from_entries(F.collect_set(F.struct("item_id", parts.alias("parts"))))).scalar()
    part = F.pmod(F.xxhash64("user_id"), F.try_element_at(hot, F.col("item_id"))).cast("int")
    copies = films.withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1))).drop("n")
    return (rows.withColumn("part", F.coalesce(part, F.lit(0)))
            .join(copies, ["item_id", "part"], how).drop("part"))


def user_effects(train: DataFrame, items: DataFrame | None, mu: float, lam: float = 0.0,
                 key: str = "user_id", name: str = "b_u") -> DataFrame:
    """``(key, n, name)``: shrunken mean residual after the item effect (if any)."""
    rows = train
    resid = F.col("rating") - F.lit(mu)
    if items is not None:
        rows = join_films(train, items.select("item_id", "n", "b_i"))
        resid = resid - F.col("b_i")
    return (rows.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(resid).alias("_s"))
            .select(key, "n", (F.col("_s") / (F.col("n") + F.lit(float(lam)))).alias(name)))


def with_effects(df: DataFrame, items: DataFrame | None, users: DataFrame | None,
                 how: str = "left") -> DataFrame:
    """Attach ``b_i`` and ``b_u`` to rows by item and user."""
    out = df
    if items is not None:
        out = join_films(out, items.select("item_id", "n", "b_i"), how)
    if users is not None:
        out = out.join(users.select("user_id", "b_u"), "user_id", how)
    return out


def residual(mu: float, use_item: bool = True, use_user: bool = True) -> "F.Column":
    r = F.col("rating") - F.lit(mu)
    if use_item:
        r = r - F.col("b_i")
    if use_user:
        r = r - F.col("b_u")
    return r


def with_genre_residuals(train: DataFrame, items: DataFrame, users: DataFrame,
                         genres_by_item: DataFrame) -> DataFrame:
    """Rating rows with ``b_i``, ``b_u`` and ``genres``.

    Genres join the item effects first (one row per item), so that rating rows meet
    one table by item and the hot item's partition can be split there.
    """
    films = items.select("item_id", "n", "b_i").join(genres_by_item, "item_id", "left")
    return with_effects(join_films(train, films, sizes=items), None, users, "inner")


def genre_effects(train: DataFrame, items: DataFrame, users: DataFrame, genres_by_item: DataFrame, mu: float,
                  lam_g: float = 0.0) -> DataFrame:
    """``(genres, n, g_as_coded, g_shrunken)`` on the residual after item and user effects."""
    rows = with_genre_residuals(train, items, users, genres_by_item)
    return genre_effects_of(rows.groupBy("genres").agg(F.count(F.lit(1)).alias("n"), F.sum(residual(mu)).alias("_s")), lam_g)


def genre_effects_of(sums: DataFrame, lam_g: float = 0.0) -> DataFrame:
    """Both forms of the genre effect from ``(genres, n, _s)``, the count and sum of residuals."""
    lg = F.lit(float(lam_g))
    return sums.select("genres", "n",
                       ((F.col("_s") / F.col("n")) / (F.col("n") + lg)).alias("g_as_coded"),
                       (F.col("_s") / (F.col("n") + lg)).alias("g_shrunken"))


def join_genre_effects(df: DataFrame, genres: DataFrame) -> DataFrame:
    """Attach genre effects by the whole genres string; NULL genres match the NULL group."""
    g = genres.select(F.col("genres").alias("_g_genres"), "g_as_coded", "g_shrunken")
    return (df.join(g, df["genres"].eqNullSafe(g["_g_genres"]), "left").drop("_g_genres"))


def weekly_residual(train: DataFrame, items: DataFrame, users: DataFrame, mu: float,
                    t0: int) -> DataFrame:
    """``(week, week_index, d_ui, n_ratings)``: mean residual per nearest-Sunday week.

    ``week_index`` counts fractional weeks from the earliest training time ``t0``
    (unrounded), so it may be negative.
    """
    rows = with_effects(train, items, users, "inner")
    week_s = nearest_sunday_seconds("epoch_s")
    return weekly_means(rows.groupBy(week_s.alias("week_s")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(residual(mu)).alias("_s")), t0)


def weekly_means(sums: DataFrame, t0: int) -> DataFrame:
    """``weekly_residual`` from ``(week_s, n, _s)``, the count and sum of residuals."""
    return sums.select(F.timestamp_seconds("week_s").alias("week"),
                       weeks_between(F.col("week_s"), F.lit(t0)).alias("week_index"),
                       (F.col("_s") / F.col("n")).alias("d_ui"), F.col("n").alias("n_ratings"))


def residuals_by_genre_and_week(train: DataFrame, fits: list[FittedModel], genres_by_item: DataFrame) -> DataFrame:
    """Residuals after the film and user effects of each fit, summed in one pass over the ratings.

    Has a row for every genre combination (``by_week`` false) and one for every nearest-Sunday
    week (``by_week`` true, ``week_s``): ``n`` ratings, and ``s0``, ``s1``, ... for the fits.
    """
    films, users = fits[0].items.select("item_id", "n"), None
    for k, fit in enumerate(fits):
        films = films.join(fit.items.select("item_id", F.col("b_i").alias(f"b{k}")), "item_id")
        of_fit = fit.users.select("user_id", F.col("b_u").alias(f"u{k}"))
        users = of_fit if users is None else users.join(of_fit, "user_id")
    films = stored_films(films.join(genres_by_item, "item_id", "left"))
    rows = join_films(train, films, sizes=fits[0].items).select(
        "user_id", "genres", nearest_sunday_seconds("epoch_s").alias("week_s"),
        *[(F.col("rating") - F.lit(fit.params["mu"]) - F.col(f"b{k}")).alias(f"e{k}") for k, fit in enumerate(fits)])
    return (rows.join(users, "user_id").groupingSets([["genres"], ["week_s"]], "genres", "week_s")
            .agg((F.grouping("week_s") == 0).alias("by_week"), F.count("*").alias("n"),
                 *[F.sum(F.col(f"e{k}") - F.col(f"u{k}")).alias(f"s{k}") for k in range(len(fits))]))


def week_index_of(epoch_col: str, t0: int) -> "F.Column":
    """Fractional weeks from ``t0`` to the nearest Sunday of ``epoch_col``."""
    return weeks_between(nearest_sunday_seconds(epoch_col), F.lit(t0))


@dataclass
class FittedModel:
    """A fitted additive model: parameters plus one DataFrame per effect."""

    params: dict = field(default_factory=dict)
    items: DataFrame | None = None
    users: DataFrame | None = None
    genres: DataFrame | None = None
    curve: DataFrame | None = None


def single_genre_effects(train: DataFrame, model: FittedModel, genres_by_item: DataFrame,
                         lam_g: float = 0.0) -> DataFrame:
    """``(item_id, g)``: the summed effects of each film's single genres.

    Genres are the distinct non-empty parts of ``genres`` between '|'. The effect of one is
    ``sum(resid) / (n + lambda_g)`` over all ratings of its films, so a rating counts for
    every genre of its film. Ratings are summed per film before genres come in.
    """
    tags = genres_by_item.select("item_id", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("tag"))
    tags = tags.where(F.col("tag") != "")
    films = (with_effects(train, model.items, model.users, "inner").groupBy("item_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(residual(model.params["mu"])).alias("s")))
    betas = (films.join(tags, "item_id").groupBy("tag")
             .agg((F.sum("s") / (F.sum("n") + F.lit(float(lam_g)))).alias("beta")))
    return tags.join(betas, "tag").groupBy("item_id").agg(F.sum("beta").alias("g"))


def fit_item_user(train: DataFrame, lam: float = 5.0, stats: TrainStats | None = None) -> FittedModel:
    """Mean, then shrunken item effects, then shrunken user effects, one penalty.

    Film effects are stored, so that ratings needn't be shuffled to meet them.
    """
    stats = stats or train_stats(train)
    items = stored_films(item_effects(train, stats.mu, lam))
    users = user_effects(train, items, stats.mu, lam)
    params = {"mu": stats.mu, "t0": stats.t0, "n_train": stats.n_train, "lambda": float(lam)}
    return FittedModel(params, items, users)


def predict_item_user(df: DataFrame, model: FittedModel, use_item: bool = True,
                      use_user: bool = True, name: str = "prediction") -> DataFrame:
    """``mu + b_i + b_u`` per row; NULL when a used effect is missing."""
    mu = model.params["mu"]
    out = with_effects(df, model.items if use_item else None, model.users if use_user else None)
    pred = F.lit(mu).cast("double")
    if use_item:
        pred = pred + F.col("b_i")
    if use_user:
        pred = pred + F.col("b_u")
    return out.withColumn(name, pred)


def rmse_summary(scored: DataFrame, pred: str = "prediction", actual: str = "rating") -> DataFrame:
    """One row: ``n_rows, n_predicted, rmse, rmse_known``.

    ``rmse`` is NULL when there are no rows or any prediction is missing (a
    missing value poisons the mean); ``rmse_known`` scores the predicted rows only.
    """
    err2 = F.pow(F.col(pred) - F.col(actual), 2)
    agg = scored.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count(F.col(pred)).alias("n_predicted"),
                     F.avg(err2).alias("_mse"))
    return agg.select(
        "n_rows", "n_predicted",
        F.when((F.col("n_rows") > 0) & (F.col("n_rows") == F.col("n_predicted")),
               F.sqrt("_mse")).alias("rmse"),
        F.when(F.col("n_predicted") > 0, F.sqrt("_mse")).alias("rmse_known"))
