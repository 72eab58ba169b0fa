"""The one-plan cross-validation equals refitting the model fold by fold."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from cinerate.operators import crossval as CV
from cinerate.operators import effects as E

K = 5
GRID = [0.0, 1.25, 5.0]


@pytest.fixture(scope="module")
def data(spark):
    # Made-up ratings with folds: sparse users, a hot item and repeated rows.
    rng = random.Random(3)
    rows = []
    for n in range(400):
        item = 1 if rng.random() < 0.25 else rng.randint(2, 25)
        rows.append((rng.randint(1, 60), item, rng.choice([1.0, 2.5, 3.0, 4.0, 4.5, 5.0]), rng.randint(1, K)))
    rows += rows[:10]
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, fold int")


@pytest.fixture(scope="module")
def genres(spark):
    rows = [(i, None if i % 7 == 0 else ("A|B" if i % 3 == 0 else "B")) for i in range(1, 26)]
    return spark.createDataFrame(rows, "item_id bigint, genres string")


def _naive_item_user(data, lam, fold):
    train = data.where(F.col("fold") != fold)
    test = data.where(F.col("fold") == fold)
    test = test.join(train.select("user_id").distinct(), "user_id", "left_semi") \
        .join(train.select("item_id").distinct(), "item_id", "left_semi")
    model = E.fit_item_user(train, lam)
    scored = E.predict_item_user(test, model)
    row = scored.agg(F.count("*").alias("n"), F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)).alias("m")).first()
    return row["n"], (math.sqrt(row["m"]) if row["n"] else None)


def test_cv_item_user_matches_refits(spark, data):
    got = {(r["lambda"], r["fold"]): (r["n_scored"], r["rmse"]) for r in CV.cv_item_user(data, GRID, K).collect()}
    assert len(got) == len(GRID) * K
    for lam in GRID:
        for fold in range(1, K + 1):
            n, rmse = _naive_item_user(data, lam, fold)
            assert got[(lam, fold)][0] == n
            assert got[(lam, fold)][1] == pytest.approx(rmse, abs=1e-9)


def test_rows_of_hot_users_are_summed_in_parts(spark, data):
    whole = {(r["lambda"], r["fold"]): r for r in CV.cv_item_user(data, GRID, K).collect()}
    assert CV._user_parts(data, 1000) is None
    assert CV._user_parts(data, 4).agg(F.max("parts")).first()[0] > 2
    for r in CV.cv_item_user(data, GRID, K, part_rows=4).collect():
        expected = whole[r["lambda"], r["fold"]]
        assert (r["n_scored"], r["rmse"]) == (expected["n_scored"], pytest.approx(expected["rmse"], abs=1e-12))


def test_genre_sums_of_hot_users_are_the_same(spark, data, genres):
    whole = {(r["lambda_g"], r["fold"]): r for r in CV.cv_genre(data, genres, 5.0, [0.0, 2.0], K).collect()}
    for r in CV.cv_genre(data, genres, 5.0, [0.0, 2.0], K, part_rows=7).collect():
        expected = whole[r["lambda_g"], r["fold"]]
        assert (r["n_scored"], r["rmse"]) == (expected["n_scored"], pytest.approx(expected["rmse"], abs=1e-9))


def _shuffled_columns(spark, df):
    """The columns of every exchange in the plan of ``df``."""
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", plan)


def test_rating_rows_are_shuffled_without_film_arrays(spark, data, genres):
    shuffled = _shuffled_columns(spark, CV.cv_item_user(data, GRID, K))
    assert any("user_id" in columns for columns in shuffled)
    assert not [columns for columns in shuffled if "user_id" in columns and ("_arr" in columns or "B0" in columns)]


def _naive_genre(data, genres, lam, lam_g, fold):
    rows = data.join(genres, "item_id", "left")
    train = rows.where(F.col("fold") != fold)
    test = rows.where(F.col("fold") == fold)
    for key in ("user_id", "item_id"):
        test = test.join(train.select(key).distinct(), key, "left_semi")
    model = E.fit_item_user(train.drop("genres"), lam)
    g = E.genre_effects(train.drop("genres"), model.items, model.users,
                            train.select("item_id", "genres").distinct(), model.params["mu"], lam_g)
    scored = E.join_genre_effects(E.predict_item_user(test, model), g).where(F.col("g_as_coded").isNotNull())
    pred = F.col("prediction") + F.col("g_as_coded")
    row = scored.agg(F.count("*").alias("n"), F.avg(F.pow(pred - F.col("rating"), 2)).alias("m")).first()
    return row["n"], (math.sqrt(row["m"]) if row["n"] else None)


def test_cv_genre_matches_refits(spark, data, genres):
    grid_g = [0.0, 2.0]
    got = {(r["lambda_g"], r["fold"]): (r["n_scored"], r["rmse"])
           for r in CV.cv_genre(data, genres, 5.0, grid_g, K).collect()}
    for lam_g in grid_g:
        for fold in range(1, K + 1):
            n, rmse = _naive_genre(data, genres, 5.0, lam_g, fold)
            assert got[(lam_g, fold)][0] == n
            assert got[(lam_g, fold)][1] == pytest.approx(rmse, abs=1e-9)


def test_empty_fold_is_null_and_skipped(spark, data):
    only = data.where(F.col("fold") <= 2)
    cv = CV.cv_item_user(only, [0.0], 3).collect()
    by_fold = {r["fold"]: r for r in cv}
    assert by_fold[3]["n_scored"] == 0 and by_fold[3]["rmse"] is None
    summary = CV.summarise_cv(CV.cv_item_user(only, [0.0], 3), "lambda").first()
    assert summary["n_folds"] == 2


def test_best_parameter_ties_go_to_smaller(spark):
    cv = spark.createDataFrame([(1.0, 1, 1, 0.5), (0.5, 1, 1, 0.5), (2.0, 1, 0, None)],
                               "lambda double, fold int, n_scored bigint, rmse double")
    summary = CV.summarise_cv(cv, "lambda")
    assert CV.best_value(summary, "lambda") == 0.5
    assert summary.where("is_best").count() == 1


def test_packed_film_sums_are_the_same(spark):
    arrays = [(1, "a", [0, 3, 70000], [0.0, 10.5, 0.1 + 0.2]), (2, None, [1, 0, 0], [-1e300, 0.0, 5.0])]
    films = spark.createDataFrame(arrays, "item_id bigint, genres string, n_arr array<bigint>, s_arr array<double>")
    packed = CV._packed(films).orderBy("item_id").toArrow()
    n, s = CV._unpacked(packed.column("folds"), 3)
    assert packed.column("genres").to_pylist() == ["a", None]
    assert (n.T.tolist(), s.T.tolist()) == ([a[2] for a in arrays], [a[3] for a in arrays])


def test_blocks_get_few_bytes_for_each_film(spark):
    films = spark.range(200).selectExpr("id AS item_id", "transform(sequence(1, 25), f -> (id * f) % 90) AS n_arr",
                                        "transform(sequence(1, 25), f -> ((id * f) % 600) / 2D) AS s_arr")
    assert CV._packed(films).agg(F.avg(F.length("folds"))).first()[0] < 130


def test_rows_reach_their_block_in_few_bytes(spark):
    rng = random.Random(5)
    rows = [(n % 3, rng.randint(-50, 5_000), rng.choice([-1, 7, 2**40]) + rng.randint(0, 300), rng.randint(1, 10) / 2,
             rng.randint(1, 25)) for n in range(20_000)]
    table = spark.createDataFrame(rows, "block int, user_id bigint, item_id bigint, rating double, fold int").coalesce(1)
    packed = CV._packed_rows(table).toArrow()
    found = []
    for n, block in enumerate(packed["block"].to_pylist()):
        found += [(block, *row) for row in zip(*(c.tolist() for c in CV._unpacked_rows(packed.slice(n, 1))), strict=True)]
    assert sorted(found) == sorted(rows)
    assert packed.nbytes < 8 * len(rows)
