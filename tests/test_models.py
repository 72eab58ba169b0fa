"""Additive models on the nine-row fixture, worked by hand, plus model laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinerate import session
from cinerate.operators import effects as E
from cinerate.plans.models import (
    LAMBDA,
    fit_genre_and_time,
    fit_genre_model,
    fit_time_curve,
    load_model,
    predict_fitted,
    predict_genre,
    save_model,
    smoothed_curve,
)
from cinerate.session import prepare_session
from cinerate.sources.tables import read_movies, read_ratings

SCHEMA = "user_id bigint, item_id bigint, rating double, genres string, epoch_s bigint"
TRAIN = [(1, 10, 5.0, "A|B", 900000000), (1, 20, 3.0, "B", 900000000), (2, 10, 4.0, "A|B", 900000000),
         (2, 30, 2.0, "B", 900000000), (3, 20, 3.5, "B", 900000000), (3, 30, 0.5, "B", 900000000)]
TEST = [(1, 30, 2.0, "B", 900000000), (2, 20, 3.0, "B", 900000000), (3, 10, 4.0, "A|B", 900000000)]


@pytest.fixture()
def frames(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    test = spark.createDataFrame(TEST, SCHEMA)
    genres = train.select("item_id", "genres").distinct()
    return train.drop("genres"), test.drop("genres"), genres


def _rmse(df, col="prediction"):
    return df.agg(F.sqrt(F.avg(F.pow(F.col(col) - F.col("rating"), 2)))).first()[0]


def _effects(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("lam,items,users,rmse", [
    (0.0, {10: 1.5, 20: 0.25, 30: -1.75}, {1: 0.125, 2: 0.125, 3: -0.25}, 0.444878),
    (2.0, {10: 0.75, 20: 0.125, 30: -0.875}, {1: 0.28125, 2: 0.03125, 3: -0.3125}, 0.410633),
])
def test_item_user_effects_by_hand(frames, lam, items, users, rmse):
    train, test, _ = frames
    model = E.fit_item_user(train, lam)
    assert model.params["mu"] == pytest.approx(3.0)
    assert _effects(model.items, "item_id", "b_i") == pytest.approx(items)
    assert _effects(model.users, "user_id", "b_u") == pytest.approx(users)
    assert _rmse(E.predict_item_user(test, model)) == pytest.approx(rmse, abs=1e-6)


def test_single_effect_models(frames):
    train, test, _ = frames
    model = E.fit_item_user(train, 0.0)
    assert _rmse(E.predict_item_user(test, model, False, False)) == pytest.approx(0.816497, abs=1e-6)
    assert _rmse(E.predict_item_user(test, model, True, False)) == pytest.approx(0.540062, abs=1e-6)
    users_only = E.FittedModel(dict(model.params), None,
                               E.user_effects(train, None, model.params["mu"], 0.0))
    assert _rmse(E.predict_item_user(test, users_only, False, True)) == pytest.approx(1.632993, abs=1e-6)


@pytest.mark.parametrize("lam,coded,shrunken", [(0.0, 0.431695, 0.417707), (2.0, 0.250020, 0.104427)])
def test_genre_model_both_forms(frames, lam, coded, shrunken):
    train, test, genres = frames
    model = fit_genre_model(train, genres, lam, 0.0)
    scored = predict_genre(test, model, genres)
    assert _rmse(scored) == pytest.approx(coded, abs=1e-6)
    assert _rmse(scored, "prediction_shrunken") == pytest.approx(shrunken, abs=1e-6)


def test_stored_model_scores_as_fitted(spark, frames, tmp_path):
    train, test, genres = frames
    model = fit_genre_model(train, genres, 2.0, 0.0)
    model.params["span"] = 0.5
    weekly = spark.createDataFrame([(float(i), 0.2 + 0.1 * i) for i in range(-5, 6)], "week_index double, d_ui double")
    model.curve = smoothed_curve(weekly, 0.5)
    save_model(model, str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))
    assert loaded.params == model.params
    scored = predict_fitted(test, loaded, genres)
    assert _rmse(scored) == pytest.approx(0.410633, abs=1e-6)
    assert _rmse(scored, "prediction_with_genre") == pytest.approx(0.250020, abs=1e-6)
    # the curve through points on a line is that line
    assert all(row["f"] == pytest.approx(row["d_ui"]) for row in loaded.curve.collect())
    for row in scored.collect():
        assert row["prediction_with_time"] == pytest.approx(row["prediction"] + 0.2 + 0.1 * row["week_index"])


def test_genre_model_joins_ratings_by_film_once(spark, frames):
    train, _, genres = frames
    items, users = (E.item_effects(train, 3.0), E.item_effects(train, 3.0, key="user_id", name="b_u"))
    rows = E.with_genre_residuals(train, items, users, genres)
    assert sorted((r.user_id, r.item_id, r.genres) for r in rows.collect()) == sorted((t[0], t[1], t[3]) for t in TRAIN)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Join") == 3  # genres to films, films, users


def test_genre_model_stores_its_effects(spark, frames):
    train, _, genres = frames
    model = fit_genre_model(train, genres)
    for effects in (model.items, model.users):
        plan = spark._jvm.PythonSQLUtils.explainString(effects._jdf.queryExecution(), "simple")
        assert "FileScan parquet" in plan and "Exchange" not in plan


def test_ratings_are_not_shuffled_to_meet_film_effects(spark, frames):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        model = E.fit_item_user(frames[0], 2.0)
        plan = spark._jvm.PythonSQLUtils.explainString(model.users._jdf.queryExecution(), "simple")
    finally:
        spark.conf.set(limit, before)
    assert "hashpartitioning(user_id" in plan and "hashpartitioning(item_id" not in plan


@pytest.mark.parametrize("lam", [2.0, LAMBDA])
def test_genre_and_weekly_residuals_come_from_one_pass(frames, lam):
    train, _, genres = frames
    train = train.withColumn("epoch_s", F.col("epoch_s") + F.col("user_id") * 1_000_000)
    model, own, plain = fit_genre_and_time(train, genres, lam, 1.0)

    def rows(table):
        return sorted((tuple(row) for row in table.collect()), key=lambda row: str(row[0]))

    def same(found, expected):
        assert len(found) == len(expected) > 1
        for a, b in zip(found, expected, strict=True):
            assert a[0] == b[0] and a[1:] == pytest.approx(b[1:])

    same(rows(model.genres), rows(fit_genre_model(train, genres, lam, 1.0).genres))
    same(rows(own), rows(fit_time_curve(train, E.fit_item_user(train, lam))))
    same(rows(plain), rows(fit_time_curve(train, E.fit_item_user(train, LAMBDA))))


def test_tasks_read_a_bounded_part_of_a_table(spark):
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        for asked, used in (("128MB", str(16 << 20)), ("2MB", "2MB")):
            spark.conf.set(size, asked)
            prepare_session(spark)
            assert spark.conf.get(size) == used
    finally:
        spark.conf.set(size, before)


def test_large_tables_get_more_shuffle_partitions(spark, tmp_path, monkeypatch):
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    monkeypatch.setattr(session, "LARGEST_TASK_INPUT", 1 << 12)
    before = spark.conf.get(initial, None)
    rows = spark.range(20_000).selectExpr("id AS user_id", "id % 7 AS item_id", "3.5D AS rating", "id AS epoch_s")
    rows.write.parquet(str(tmp_path / "ratings.parquet"))
    rows.limit(1).write.parquet(str(tmp_path / "movies.parquet"))
    try:
        read_ratings(spark, str(tmp_path))
        sized = int(spark.conf.get(initial))
        assert sized > int(spark.conf.get("spark.sql.shuffle.partitions"))
        read_movies(spark, str(tmp_path))
        assert int(spark.conf.get(initial)) == sized  # a small table doesn't take them away again
    finally:
        spark.conf.unset(initial) if before is None else spark.conf.set(initial, before)


def test_unseen_user_gives_null_prediction_and_null_rmse(spark, frames):
    train, _, _ = frames
    test = spark.createDataFrame([(9, 10, 4.0, 900000000), (1, 20, 3.0, 900000000)],
                                 "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    scored = E.predict_item_user(test, E.fit_item_user(train, 5.0))
    preds = {r["user_id"]: r["prediction"] for r in scored.collect()}
    assert preds[9] is None and preds[1] is not None
    summary = E.rmse_summary(scored).first()
    assert summary["n_rows"] == 2 and summary["n_predicted"] == 1
    assert summary["rmse"] is None and summary["rmse_known"] is not None


def test_empty_test_gives_null_rmse(spark, frames):
    train, test, _ = frames
    scored = E.predict_item_user(test.limit(0), E.fit_item_user(train, 5.0))
    row = E.rmse_summary(scored).first()
    assert row["n_rows"] == 0 and row["rmse"] is None and row["rmse_known"] is None


def test_item_effects_shrink_with_lambda(frames):
    train, _, _ = frames
    previous = None
    for lam in (0.0, 0.5, 2.0, 10.0):
        current = _effects(E.item_effects(train, 3.0, lam), "item_id", "b_i")
        if previous:
            for k, v in current.items():
                assert abs(v) <= abs(previous[k]) + 1e-12
                assert v * previous[k] >= 0
        previous = current


def test_weekly_residual_origin_is_first_rating(spark):
    # Made-up rows: the first rating is on a Monday, so the first week index is negative.
    monday = 838598400  # 1996-07-29 00:00 UTC
    rows = [(1, 1, 4.0, monday), (1, 2, 3.0, monday + 7 * 86400)]
    train = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    model = E.fit_item_user(train, 5.0)
    weekly = E.weekly_residual(train, model.items, model.users, model.params["mu"], model.params["t0"])
    idx = sorted(r["week_index"] for r in weekly.collect())
    assert idx[0] == pytest.approx(-1 / 7)
    assert idx[1] == pytest.approx(6 / 7)


@pytest.mark.parametrize("lam", [0.0, 5.0])
def test_effect_paths_match_single_penalty_fits(spark, sf0001, lam):
    from cinerate.plans import models as M
    train = M._train(spark, sf0001)
    model = E.fit_item_user(train, lam)
    users = M.user_effect_path(spark, sf0001).where(F.col("lambda") == lam)
    assert _effects(users, "user_id", "b_u") == pytest.approx(_effects(model.users, "user_id", "b_u"), abs=1e-5)
    films = M.effect_shrinkage_path(spark, sf0001).where(F.col("lambda") == lam)
    assert _effects(films, "item_id", "b_i") == pytest.approx(_effects(model.items, "item_id", "b_i"), abs=1e-5)
    genres = M.genre_effect_path(spark, sf0001).where(F.col("lambda_g") == lam)
    fitted = M.fit_genre_model(train, M._genres(spark, sf0001), M.LAMBDA, lam).genres
    got = {r["genres"]: (r["g_as_coded"], r["g_shrunken"]) for r in genres.collect()}
    want = {r["genres"]: (r["g_as_coded"], r["g_shrunken"]) for r in fitted.collect()}
    assert got.keys() == want.keys()
    for key, pair in want.items():
        assert got[key] == pytest.approx(pair, abs=1e-5)
