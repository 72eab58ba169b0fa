"""Features from the past, and joins of rating rows to films that hold a large share of them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cinerate.operators import effects as E
from cinerate.plans import backtest, models

DAY = 86_400


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up ratings: few users and films, a hot film, equal seconds and exact copies.
    rng = random.Random(5)
    start = 1_000_000_000 // DAY * DAY
    rows = [(rng.randint(1, 12), 1 if rng.random() < 0.4 else rng.randint(2, 8), rng.randint(1, 10) / 2,
             start + rng.randint(0, 4) * DAY + rng.choice([0, 1, 7, DAY - 1])) for _ in range(150)]
    path = str(tmp_path_factory.mktemp("history"))
    spark.createDataFrame(rows + rows[:5], "user_id bigint, item_id bigint, rating double, epoch_s bigint") \
        .write.parquet(f"{path}/ratings.parquet")
    return path, rows + rows[:5]


def _known(rows, at):
    earlier = [r for r in rows if r[3] < at]
    return len(earlier), sum(r[2] for r in earlier) / len(earlier) if earlier else None, max((r[3] for r in earlier), default=None)


def _exchanges(spark, df):
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted").count("Exchange\nInput")


def test_history_features_match_a_plain_search(spark, folder):
    path, rows = folder
    expected = []
    for user, item, rating, at in rows:
        n, avg, last = _known([r for r in rows if r[0] == user], at)
        item_n, item_avg, _ = _known([r for r in rows if r[1] == item], at)
        expected.append((user, item, rating, at, n, avg, None if last is None else at - last, item_n, item_avg, _known(rows, at)[1]))
    features = backtest.rating_history_features(spark, path)

    def key(row):
        return tuple((v is not None, v or 0) for v in row)

    for got, want in zip(sorted(map(tuple, features.collect()), key=key), sorted(expected, key=key), strict=True):
        assert [v is None for v in got] == [v is None for v in want]
        assert [v or 0 for v in got] == pytest.approx([v or 0 for v in want], rel=1e-12)


def test_rating_rows_are_shuffled_twice_for_their_history(spark, folder):
    assert _exchanges(spark, backtest.rating_history_features(spark, folder[0])) <= 7


def test_rows_of_a_hot_film_are_dealt_into_parts(spark, folder):
    ratings = spark.read.parquet(f"{folder[0]}/ratings.parquet")
    films = E.item_effects(ratings, 3.0, 5.0)
    plain = ratings.join(films.drop("n"), "item_id").select("user_id", "item_id", "rating", "epoch_s", "b_i")
    for how in ("inner", "left"):
        joined = E.join_films(ratings, films, how, part_rows=4).select(plain.columns)
        assert joined.exceptAll(plain).isEmpty() and plain.exceptAll(joined).isEmpty()


def test_sums_of_all_penalties_are_not_shuffled(spark, folder):
    path = models.user_effect_path(spark, folder[0])
    plan = spark._jvm.PythonSQLUtils.explainString(path._jdf.queryExecution(), "formatted")
    assert not [part for part in plan.split("Exchange\nInput ")[1:] if part.split("\n")[0].count("sum#") > 2]
    best = path.where("lambda = 5").select("user_id", F.col("b_u").alias("path"))
    fitted = E.fit_item_user(spark.read.parquet(f"{folder[0]}/ratings.parquet"), 5.0).users
    for row in fitted.join(best, "user_id").collect():
        assert row.path == pytest.approx(row.b_u, abs=1e-12)
