"""Modelling jobs: fit on the valid archive, score the newly landed ratings, tune, store.

Training rows are the valid archive rows (repeats kept). The "new ratings"
scored by the predict jobs are the accepted lines of the rating feed, one per
file position. Parameters default to the published choices: penalty 5 for
film and user effects, genre penalty 0, LOESS span 0.30 for the time effect.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.columns import lambda_grid
from cinerate.operators import crossval as CV
from cinerate.operators import effects as E
from cinerate.operators import loess as L
from cinerate.operators import profile as P
from cinerate.operators import split as S
from cinerate.operators.upsert import upsert_ratings as merge_feed
from cinerate.session import discard, materialize, prepare_session, work_path
from cinerate.sources import feeds as FD
from cinerate.sources import tables as T
from cinerate.store import current_version, fingerprint, new_version, publish

LAMBDA = 5.0
LAMBDA_G = 0.0
SPAN = 0.30
SPAN_GRID = [round(0.10 + 0.05 * i, 2) for i in range(11)]
TEST_KEY = ["file_name", "line_no", "user_id", "item_id", "rating"]


def _train(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return P.valid_ratings(T.read_ratings(spark, base_dir))


def _test(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.accepted_rating_lines(T.read_rating_feed(spark, base_dir))


def _genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.read_movies(spark, base_dir).select("item_id", "genres")


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialise an expensive intermediate once, in the shared checkpoint folder."""
    return materialize(df, "models")


# ---------------------------------------------------------------- fitting


def fit_genre_model(train: DataFrame, genres_by_item: DataFrame, lam: float = LAMBDA,
                    lam_g: float = LAMBDA_G) -> E.FittedModel:
    """Item + user effects plus a genre-combination effect (both forms kept).

    User effects are stored like film effects, since the genre effect and every later use need them again.
    """
    model = E.fit_item_user(train, lam)
    model.users = _checkpoint(model.users)
    model.genres = E.genre_effects(train, model.items, model.users, genres_by_item, model.params["mu"], lam_g)
    model.params["lambda_g"] = float(lam_g)
    return model


def fit_genre_and_time(train: DataFrame, genres_by_item: DataFrame, lam: float,
                       lam_g: float) -> tuple[E.FittedModel, DataFrame, DataFrame]:
    """The genre model, and the weekly residuals after its film and user effects and after those at penalty ``LAMBDA``.

    Ratings meet the user effects once for all three.
    """
    fits = [E.fit_item_user(train, penalty) for penalty in dict.fromkeys([lam, LAMBDA])]
    for fit in fits:
        fit.users = _checkpoint(fit.users)
    model, last = fits[0], len(fits) - 1
    sums = _checkpoint(E.residuals_by_genre_and_week(train, fits, genres_by_item))
    model.genres = E.genre_effects_of(sums.where(~F.col("by_week")).select("genres", "n", F.col("s0").alias("_s")), lam_g)
    model.params["lambda_g"] = float(lam_g)
    own, plain = (E.weekly_means(sums.where("by_week").select("week_s", "n", F.col(f"s{k}").alias("_s")), model.params["t0"])
                  for k in (0, last))
    return model, own, plain


def predict_genre(test: DataFrame, model: E.FittedModel, genres_by_item: DataFrame) -> DataFrame:
    scored = E.predict_item_user(test.join(genres_by_item, "item_id", "left"), model)
    scored = E.join_genre_effects(scored, model.genres)
    base = F.col("prediction")
    return (scored.withColumn("prediction_shrunken", base + F.col("g_shrunken"))
            .withColumn("prediction", base + F.col("g_as_coded")))


def fit_time_curve(train: DataFrame, model: E.FittedModel) -> DataFrame:
    """Weekly residual series (the support points of the time curve)."""
    return E.weekly_residual(train, model.items, model.users, model.params["mu"], model.params["t0"])


def time_effect(points: DataFrame, targets: DataFrame, span: float = SPAN) -> DataFrame:
    """``(week_index, f)``: local linear LOESS of the weekly residual at each target."""
    return L.loess_fit(points.select(F.col("week_index").alias("x"), F.col("d_ui").alias("y")),
                       targets.select("week_index"), span, degree=1,
                       target_x="week_index").select("week_index", F.col("fit").alias("f"))


def predict_time(test: DataFrame, model: E.FittedModel, points: DataFrame, span: float = SPAN) -> DataFrame:
    t0 = model.params["t0"]
    rows = E.predict_item_user(test, model).withColumn("week_index", E.week_index_of("epoch_s", t0))
    curve = time_effect(points, rows.select("week_index").distinct(), span)
    return (rows.join(curve, "week_index", "left")
            .withColumn("prediction", F.col("prediction") + F.col("f")))


def smoothed_curve(points: DataFrame, span: float = SPAN) -> DataFrame:
    """The weekly residual points with the LOESS curve ``f`` at each of them."""
    return points.join(time_effect(points, points, span), "week_index")


def predict_fitted(test: DataFrame, model: E.FittedModel, genres_by_item: DataFrame) -> DataFrame:
    """Score rows with a complete fitted model: film and user effects alone, with time, and with genres.

    The time effect is the curve through the model's weekly points at its own span.
    """
    scored = E.predict_item_user(test.join(genres_by_item, "item_id", "left"), model)
    scored = E.join_genre_effects(scored, model.genres).withColumn(
        "week_index", E.week_index_of("epoch_s", model.params["t0"]))
    curve = time_effect(model.curve.drop("f"), scored.select("week_index").distinct(), model.params["span"])
    return (scored.join(curve, "week_index", "left")
            .withColumn("prediction_with_time", F.col("prediction") + F.col("f"))
            .withColumn("prediction_with_genre", F.col("prediction") + F.col("g_as_coded")))


# ---------------------------------------------------------------- predict jobs


def _predict_job(spark, base_dir, use_item: bool, use_user: bool, lam: float) -> DataFrame:
    train = _train(spark, base_dir)
    stats = E.train_stats(train)
    model = E.FittedModel({"mu": stats.mu, "t0": stats.t0, "n_train": stats.n_train})
    if use_item:
        model.items = E.item_effects(train, stats.mu, lam)
    if use_user:
        model.users = E.user_effects(train, model.items, stats.mu, lam)
    scored = E.predict_item_user(_test(spark, base_dir), model, use_item, use_user)
    return scored.select(*TEST_KEY, "prediction")


def predict_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every new rating predicted by the training mean."""
    return _predict_job(spark, base_dir, False, False, 0.0)


def predict_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean plus film effect."""
    return _predict_job(spark, base_dir, True, False, 0.0)


def predict_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean plus user effect."""
    return _predict_job(spark, base_dir, False, True, 0.0)


def predict_item_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean plus film effect plus user effect, unshrunken."""
    return _predict_job(spark, base_dir, True, True, 0.0)


def predict_regularised(spark: SparkSession, base_dir: str, lam: float = LAMBDA) -> DataFrame:
    """Mean plus shrunken film and user effects (one penalty)."""
    return _predict_job(spark, base_dir, True, True, lam)


def effects_long(model: E.FittedModel) -> DataFrame:
    items = model.items.select(F.lit("item").alias("effect"), F.col("item_id").alias("id"), "n",
                               F.col("b_i").alias("value"))
    users = model.users.select(F.lit("user").alias("effect"), F.col("user_id").alias("id"), "n",
                               F.col("b_u").alias("value"))
    return items.unionByName(users)


def item_user_effects(spark: SparkSession, base_dir: str, lam: float = LAMBDA) -> DataFrame:
    """Fitted shrunken film and user effects with their support."""
    return effects_long(E.fit_item_user(_train(spark, base_dir), lam))


def effect_shrinkage_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each film's effect across the penalty grid 0, 0.25, ..., 10."""
    train = _train(spark, base_dir)
    mu = E.train_stats(train).mu
    per = train.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_i"),
                                       F.sum(F.col("rating") - F.lit(mu)).alias("_s"))
    grid = F.array(*[F.lit(v) for v in lambda_grid()])
    out = per.withColumn("lambda", F.explode(grid)).select(
        "item_id", "lambda", "n_i", (F.col("_s") / (F.col("n_i") + F.col("lambda"))).alias("b_i"))
    return out


def user_effect_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's effect across the penalty grid, after the film effect at the same penalty.

    Rows come together by user with their film's count and sum alone. The residuals of
    all penalties are summed there, so neither rows nor sums are shuffled once per penalty.
    """
    train = _train(spark, base_dir)
    mu = E.train_stats(train).mu
    grid = lambda_grid()
    films = train.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mu)).alias("s_i"))
    rows = (E.join_films(train.select("item_id", "user_id", "rating"), films.withColumn("n_i", F.col("n")))
            .select("user_id", "rating", "n_i", "s_i").repartition("user_id"))
    sums = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_u"), *[
        F.sum(F.col("rating") - F.lit(mu) - F.col("s_i") / (F.col("n_i") + F.lit(lam))).alias(f"_s{k}")
        for k, lam in enumerate(grid)])
    pairs = F.array(*[F.struct(F.lit(lam).alias("lambda"), F.col(f"_s{k}").alias("s"))
                      for k, lam in enumerate(grid)])
    out = (sums.select("user_id", "n_u", F.explode(pairs).alias("p"))
           .select("user_id", F.col("p.lambda").alias("lambda"), "n_u",
                   (F.col("p.s") / (F.col("n_u") + F.col("p.lambda"))).alias("b_u")))
    return out


def genre_effect_path(spark: SparkSession, base_dir: str, lam: float = LAMBDA) -> DataFrame:
    """Each genre combination's effect across the genre penalty grid 0, 0.25, ..., 10.

    Film and user effects are fitted once at ``lam``; the residual is summed per
    genre combination (a small table) and only those sums meet the grid.
    """
    train = _train(spark, base_dir)
    model = E.fit_item_user(train, lam)
    rows = E.with_genre_residuals(train, model.items, model.users, _genres(spark, base_dir))
    per = rows.groupBy("genres").agg(F.count(F.lit(1)).alias("n"),
                                     F.sum(E.residual(model.params["mu"])).alias("_s"))
    grid = F.array(*[F.lit(v) for v in lambda_grid()])
    out = per.withColumn("lambda_g", F.explode(grid)).select(
        "genres", "lambda_g", "n",
        ((F.col("_s") / F.col("n")) / (F.col("n") + F.col("lambda_g"))).alias("g_as_coded"),
        (F.col("_s") / (F.col("n") + F.col("lambda_g"))).alias("g_shrunken"))
    return out


def genre_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre-combination effects after film and user effects, coded and shrunken forms."""
    model = fit_genre_model(_train(spark, base_dir), _genres(spark, base_dir))
    return model.genres


def predict_with_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shrunken film and user effects plus a genre-combination effect."""
    genres = _genres(spark, base_dir)
    model = fit_genre_model(_train(spark, base_dir), genres)
    scored = predict_genre(_test(spark, base_dir), model, genres)
    return scored.select(*TEST_KEY, "prediction", "prediction_shrunken")


def predict_with_single_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shrunken film and user effects plus one effect for each of the film's genres."""
    train, genres = _train(spark, base_dir), _genres(spark, base_dir)
    model = E.fit_item_user(train, LAMBDA)
    films = E.single_genre_effects(train, model, genres, LAMBDA_G)
    scored = E.predict_item_user(_test(spark, base_dir), model).join(films, "item_id", "left")
    return scored.select(*TEST_KEY, (F.col("prediction") + F.coalesce("g", F.lit(0.0))).alias("prediction"))


def rmse_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of the regularised model on the new ratings (NULL if any row is unpredictable)."""
    model = E.fit_item_user(_train(spark, base_dir), LAMBDA)
    scored = E.predict_item_user(_test(spark, base_dir), model)
    return E.rmse_summary(scored)


def holdout_rmse_item_user(spark: SparkSession, base_dir: str, lam: float = LAMBDA) -> DataFrame:
    """Test RMSE of the regularised model on the repaired random holdout."""
    from cinerate.plans.ingest import load_snapshot
    split = load_snapshot(spark, base_dir)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = E.fit_item_user(train, lam)
    summary = E.rmse_summary(E.predict_item_user(test, model))
    out = summary.select(F.lit(model.params["n_train"]).cast("long").alias("n_train"),
                         F.col("n_rows").alias("n_test"), "rmse")
    return out


def weekly_residual(spark: SparkSession, base_dir: str, lam: float = LAMBDA) -> DataFrame:
    """Mean residual per week after film and user effects."""
    train = _train(spark, base_dir)
    return fit_time_curve(train, E.fit_item_user(train, lam))


def loess_predict(spark: SparkSession, base_dir: str, span: float = SPAN) -> DataFrame:
    """The time curve at every residual week and every new rating's week."""
    train = _train(spark, base_dir)
    model = E.fit_item_user(train, LAMBDA)
    points = _checkpoint(fit_time_curve(train, model))
    test_weeks = _test(spark, base_dir).select(E.week_index_of("epoch_s", model.params["t0"]).alias("week_index"))
    targets = points.select("week_index").unionByName(test_weeks).distinct()
    return time_effect(points, targets, span)


def predict_with_time(spark: SparkSession, base_dir: str, span: float = SPAN) -> DataFrame:
    """Film and user effects plus the smoothed weekly time effect."""
    train = _train(spark, base_dir)
    model = E.fit_item_user(train, LAMBDA)
    points = _checkpoint(fit_time_curve(train, model))
    scored = predict_time(_test(spark, base_dir), model, points, span)
    return scored.select("file_name", "line_no", "user_id", "item_id", "rating",
                                       "week_index", "prediction")


def draw_points(points: DataFrame, n_resamples: int = 25, seed: int = 2024) -> DataFrame:
    """Bootstrap draws of weekly points."""
    return S.bootstrap_draws(points, "week", n_resamples, seed)


def bootstrap_points(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    train = _train(spark, base_dir)
    points = _checkpoint(fit_time_curve(train, E.fit_item_user(train, LAMBDA)))
    return points, draw_points(points)


def bootstrap_resamples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty-five bootstrap draws of the weekly residual points."""
    _, draws = bootstrap_points(spark, base_dir)
    return draws


def span_scores(points: DataFrame, draws: DataFrame, spans=SPAN_GRID) -> DataFrame:
    """Out-of-bag RMSE per (resample, span) of the degree-1 curve fitted on drawn points."""
    series = draws.join(points.select("week", F.col("week_index").alias("x"), F.col("d_ui").alias("y")), "week")
    return L.held_out_errors(series, list(spans))


def tune_span_table(points: DataFrame, draws: DataFrame, spans=SPAN_GRID) -> DataFrame:
    per = _checkpoint(span_scores(points, draws, spans))
    return CV.summarise_cv(per, "span")


def save_tuning(spark: SparkSession, base_dir: str, job: str, summary: DataFrame, param: str,
                out_dir: str | None = None) -> float | None:
    """Store a tuning curve, its best value and the ratings' fingerprint for later runs; returns the best value."""
    target = out_dir or new_version(spark, base_dir, job)
    best = CV.best_value(summary, param)
    summary.write.mode("overwrite").parquet(os.path.join(target, "curve"))
    ratings = fingerprint(T.read_ratings(spark, base_dir))
    spark.createDataFrame([(param, best, ratings)], "name string, value double, ratings string") \
        .write.mode("overwrite").parquet(os.path.join(target, "best"))
    publish(spark, target)
    return best


def stored_best(spark: SparkSession, base_dir: str, job: str) -> float | None:
    """The best value that a tuning job stored for this folder's present ratings, or None."""
    version = current_version(spark, base_dir, job)
    if version is None:
        return None
    best = spark.read.parquet(os.path.join(version, "best")).first().asDict()
    return best["value"] if best.get("ratings") == fingerprint(T.read_ratings(spark, base_dir)) else None


def tune_span(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Span chosen by out-of-bag error over bootstrap resamples; curve and choice are saved."""
    points, draws = bootstrap_points(spark, base_dir)
    summary = _checkpoint(tune_span_table(points, draws))
    save_tuning(spark, base_dir, "tune_span", summary, "span", out_dir)
    return summary.select("span", "rmse_avg", "rmse_sd", "is_best")


def _folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.assign_folds(_train(spark, base_dir))


def assign_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid archive rows with a stratified fold 1..25."""
    return _folds(spark, base_dir).select("user_id", "item_id", "rating", "epoch_s", "fold")


def fold_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before, in and after each fold."""
    return S.fold_layout(_folds(spark, base_dir))


def _cv_item_user_table(spark, base_dir) -> tuple[DataFrame, DataFrame]:
    folds = _checkpoint(_folds(spark, base_dir).select("user_id", "item_id", "rating", "fold"))
    return _checkpoint(CV.cv_item_user(folds)), folds


def cv_item_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold RMSE of the regularised film-plus-user model for every penalty."""
    cv, folds = _cv_item_user_table(spark, base_dir)
    discard(folds)
    return cv


def tune_lambda_table(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    cv, folds = _cv_item_user_table(spark, base_dir)
    return _checkpoint(CV.summarise_cv(cv, "lambda")), folds


def tune_lambda(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Penalty chosen by 25-fold cross-validation over 41 values; curve and choice are saved."""
    summary, folds = tune_lambda_table(spark, base_dir)
    discard(folds)
    save_tuning(spark, base_dir, "tune_lambda", summary, "lambda", out_dir)
    return summary


def _cv_genre_table(spark, base_dir) -> tuple[DataFrame, float]:
    """The genre sweep at the stored best film and user penalty, which is tuned first if there is none."""
    lam = stored_best(spark, base_dir, "tune_lambda")
    if lam is None:
        summary, folds = tune_lambda_table(spark, base_dir)
        lam = save_tuning(spark, base_dir, "tune_lambda", summary, "lambda")
    else:
        folds = _checkpoint(_folds(spark, base_dir).select("user_id", "item_id", "rating", "fold"))
    lam = LAMBDA if lam is None else lam
    cv = _checkpoint(CV.cv_genre(folds, _genres(spark, base_dir), lam))
    discard(folds)
    return cv, lam


def cv_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold RMSE with a genre effect for every genre penalty (film/user penalty tuned)."""
    cv, _ = _cv_genre_table(spark, base_dir)
    return cv


def tune_genre_lambda(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Genre penalty chosen by cross-validation; curve and choice are saved."""
    cv, _ = _cv_genre_table(spark, base_dir)
    summary = _checkpoint(CV.summarise_cv(cv, "lambda_g"))
    save_tuning(spark, base_dir, "tune_genre_lambda", summary, "lambda_g", out_dir)
    return summary


def model_errors(train: DataFrame, test: DataFrame, genres: DataFrame, lam: float = LAMBDA, lam_g: float = LAMBDA_G,
                 span: float = SPAN, fitted: tuple[E.FittedModel, DataFrame] | None = None) -> DataFrame:
    """Errors of the seven models, fitted on ``train`` and applied to ``test``: ``(method, n_test, rmse)``.

    The time curve smooths the weekly residuals at penalty ``LAMBDA``. ``rmse`` is NULL if
    ``test`` is empty or a prediction is missing. Both tables are read several times.
    ``fitted`` can give the genre model and these residuals, if there are any already.
    """
    stats = E.train_stats(train)
    mu = stats.mu
    plain_items = E.stored_films(E.item_effects(train, mu, 0.0))
    plain_users_only = E.user_effects(train, None, mu, 0.0)
    plain_users = E.user_effects(train, plain_items, mu, 0.0)
    if fitted is None:
        model, _, weekly = fit_genre_and_time(train, genres, lam, lam_g)
        fitted = model, weekly
    reg, points = fitted
    rows = (test.join(genres, "item_id", "left")
            .join(plain_items.select("item_id", F.col("b_i").alias("p_bi")), "item_id", "left")
            .join(plain_users_only.select("user_id", F.col("b_u").alias("p_bu_only")), "user_id", "left")
            .join(plain_users.select("user_id", F.col("b_u").alias("p_bu")), "user_id", "left"))
    rows = E.with_effects(rows, reg.items, reg.users)
    rows = E.join_genre_effects(rows, reg.genres).withColumn("week_index", E.week_index_of("epoch_s", stats.t0))
    rows = rows.join(time_effect(points, rows.select("week_index").distinct(), span), "week_index", "left")
    m = F.lit(mu)
    preds = {
        "mean": m,
        "item": m + F.col("p_bi"),
        "user": m + F.col("p_bu_only"),
        "item_user": m + F.col("p_bi") + F.col("p_bu"),
        "regularised": m + F.col("b_i") + F.col("b_u"),
        "with_time": m + F.col("b_i") + F.col("b_u") + F.col("f"),
        "with_genre": m + F.col("b_i") + F.col("b_u") + F.col("g_as_coded"),
    }
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name, p in preds.items():
        aggs += [F.count(p).alias(f"c_{name}"), F.avg(F.pow(p - F.col("rating"), 2)).alias(f"m_{name}")]
    wide = rows.agg(*aggs)

    def ok(name: str):
        return (F.col("_n") > 0) & (F.col(f"c_{name}") == F.col("_n"))

    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("method"), F.col("_n").alias("n_test"),
                 F.when(ok(name), F.sqrt(F.col(f"m_{name}"))).alias("rmse"))
        for name in preds])).alias("r")).select("r.*")


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of the seven models on new ratings with a known film and user."""
    train = _checkpoint(_train(spark, base_dir).select("user_id", "item_id", "rating", "epoch_s"))
    test = _checkpoint(_test(spark, base_dir)
                       .join(train.select("user_id").distinct(), "user_id", "left_semi")
                       .join(train.select("item_id").distinct(), "item_id", "left_semi"))
    return model_errors(train, test, _genres(spark, base_dir)).select("method", "rmse")


def holdout_model_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole study: tune all models on the training side of the split, compare them on its test side.

    The split is the stored one (``ingest_split`` runs first if there is none). The tuning
    curves and the ``report`` with the chosen values are stored below the job's folder.
    Returns method, lambda, lambda_g and span as used, n_test and rmse.
    """
    from cinerate.plans.ingest import load_snapshot
    split = load_snapshot(spark, base_dir).select("user_id", "item_id", "rating", "epoch_s", "split")
    train, test = (_checkpoint(split.where(F.col("split") == side).drop("split")) for side in ("train", "test"))
    genres = _genres(spark, base_dir)
    target = out_dir or new_version(spark, base_dir, "holdout_model_report")
    chosen = {}

    def choose(curve: DataFrame, name: str, default: float) -> float:
        curve = _checkpoint(curve)
        curve.write.mode("overwrite").parquet(os.path.join(target, f"{name}_curve"))
        best = CV.best_value(curve, name)
        chosen[name] = default if best is None else best
        return chosen[name]

    folds = _checkpoint(S.assign_folds(train).select("user_id", "item_id", "rating", "fold"))
    lam = choose(CV.summarise_cv(_checkpoint(CV.cv_item_user(folds)), "lambda"), "lambda", LAMBDA)
    lam_g = choose(CV.summarise_cv(_checkpoint(CV.cv_genre(folds, genres, lam)), "lambda_g"), "lambda_g", LAMBDA_G)
    discard(folds)
    model, _, points = fit_genre_and_time(train, genres, lam, lam_g)
    span = choose(tune_span_table(points, draw_points(points)), "span", SPAN)

    def used(value: float, *methods: str):
        return F.when(F.col("method").isin(*methods), F.lit(value))

    report = model_errors(train, test, genres, lam, lam_g, span, (model, points)).select(
        "method", used(lam, "regularised", "with_time", "with_genre").alias("lambda"),
        used(lam_g, "with_genre").alias("lambda_g"), used(span, "with_time").alias("span"), "n_test", "rmse")
    report.write.mode("overwrite").parquet(os.path.join(target, "report"))
    publish(spark, target)
    return spark.read.parquet(os.path.join(target, "report"))


def save_model(model: E.FittedModel, path: str) -> None:
    """Write effect tables and a one-row parameter table below ``path``."""
    spark = model.items.sparkSession
    params = spark.createDataFrame([tuple(float(v) if v is not None else None for v in model.params.values())],
                                   ", ".join(f"`{name}` double" for name in model.params))
    params.write.mode("overwrite").parquet(os.path.join(path, "params"))
    for name in ("items", "users", "genres", "curve"):
        table = getattr(model, name)
        if table is not None:
            table.write.mode("overwrite").parquet(os.path.join(path, name))


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def load_model(spark: SparkSession, path: str) -> E.FittedModel:
    """Read a model written by ``save_model``; nothing is refitted."""
    params = spark.read.parquet(os.path.join(path, "params")).first().asDict()
    if params.get("t0") is not None:
        params["t0"] = int(params["t0"])
    model = E.FittedModel(params)
    for name in ("items", "users", "genres", "curve"):
        sub = os.path.join(path, name)
        if _exists(spark, sub):
            setattr(model, name, spark.read.parquet(sub))
    return model


def fit_best_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tune both penalties and the span, fit the final model, store it; returns its parameters."""
    train = _train(spark, base_dir)
    genres = _genres(spark, base_dir)
    lam_summary, folds = tune_lambda_table(spark, base_dir)
    lam = CV.best_value(lam_summary, "lambda")
    lam = LAMBDA if lam is None else lam
    g_summary = _checkpoint(CV.summarise_cv(_checkpoint(CV.cv_genre(folds, genres, lam)), "lambda_g"))
    discard(folds)
    lam_g = CV.best_value(g_summary, "lambda_g")
    lam_g = LAMBDA_G if lam_g is None else lam_g
    model, points, plain = fit_genre_and_time(train, genres, lam, lam_g)
    span = CV.best_value(_checkpoint(tune_span_table(plain, draw_points(plain))), "span")
    span = SPAN if span is None else span
    model.curve = smoothed_curve(points, span)
    model.params["span"] = span
    target = out_dir or new_version(spark, base_dir, "best_model")
    save_model(model, target)
    publish(spark, target)
    p = model.params
    rows = [("lambda", float(lam)), ("lambda_g", float(lam_g)), ("span", float(span)),
            ("mu", p["mu"]), ("t0", float(p["t0"]) if p["t0"] is not None else None),
            ("n_train", float(p["n_train"]))]
    return spark.createDataFrame(rows, "name string, value double")


def _scored_by_best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    if current_version(spark, base_dir, "best_model") is None:
        fit_best_model(spark, base_dir)
    model = load_model(spark, current_version(spark, base_dir, "best_model"))
    return predict_fitted(_test(spark, base_dir), model, _genres(spark, base_dir))


def predict_with_best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """New ratings scored with the stored tuned model, which is fitted first if there is none."""
    return _scored_by_best_model(spark, base_dir).select(
        *TEST_KEY, "prediction", "prediction_with_time", "prediction_with_genre")


def score_with_best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored tuned model's error on every new rating.

    ``prediction`` has the genre effect, ``prediction_time`` the time effect instead.
    """
    best = F.col("prediction_with_genre")
    return _scored_by_best_model(spark, base_dir).select(
        *TEST_KEY, best.alias("prediction"), F.col("prediction_with_time").alias("prediction_time"),
        (best - F.col("rating")).alias("error"))


def stored_time_curve(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the time effect at its tuned span, store it, and evaluate every week from what was stored.

    A LOESS curve is its points and span. They are stored as ``points`` and, with the time
    origin, ``params`` below the job's folder, so later sessions can evaluate any week with
    ``time_effect`` and need no rating. The span is tuned first if none is stored for the
    present ratings.
    """
    span = stored_best(spark, base_dir, "tune_span")
    if span is None:
        tune_span(spark, base_dir)
        span = stored_best(spark, base_dir, "tune_span")
    train = _train(spark, base_dir)
    model = E.fit_item_user(train, LAMBDA)
    target = out_dir or new_version(spark, base_dir, "time_curve")
    fit_time_curve(train, model).write.mode("overwrite").parquet(os.path.join(target, "points"))
    params = [(SPAN if span is None else span, model.params["t0"])]
    spark.createDataFrame(params, "span double, t0 bigint").write.mode("overwrite").parquet(os.path.join(target, "params"))
    publish(spark, target)
    points = spark.read.parquet(os.path.join(target, "points"))
    stored = spark.read.parquet(os.path.join(target, "params")).first()
    return smoothed_curve(points, stored.span).select("week", "week_index", "d_ui", F.lit(stored.span).alias("span"), "f")


def model_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the genre model, store it, reload it and compare predictions row by row."""
    genres = _genres(spark, base_dir)
    model = fit_genre_model(_train(spark, base_dir), genres)
    model.genres = _checkpoint(model.genres)
    target = out_dir or work_path(spark, "model_roundtrip")
    save_model(model, target)
    reloaded = load_model(spark, target)
    test = _checkpoint(_test(spark, base_dir))
    before = predict_genre(test, model, genres).select("file_name", "line_no",
                                                       F.col("prediction").alias("prediction_before"))
    after = predict_genre(test, reloaded, genres).select("file_name", "line_no",
                                                         F.col("prediction").alias("prediction_after"))
    return before.join(after, ["file_name", "line_no"])


def refit_effects_after_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Film and user effects refitted on the archive merged with the landed feed."""
    prepare_session(spark)
    merged = merge_feed(T.read_ratings(spark, base_dir), T.read_rating_feed(spark, base_dir))
    target = out_dir or new_version(spark, base_dir, "refit_effects")
    effects_long(E.fit_item_user(merged, LAMBDA)).write.mode("overwrite").parquet(os.path.join(target, "effects"))
    publish(spark, target)
    return spark.read.parquet(os.path.join(target, "effects"))
