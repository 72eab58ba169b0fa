"""Stratified holdout, repair, folds, layouts and bootstrap draws."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from cinerate.operators import split as S

SCHEMA = "user_id bigint, item_id bigint, rating double, epoch_s bigint"


@pytest.fixture(scope="module")
def ratings(spark):
    # Made-up ratings: 40 users, 30 items, repeated rows and a hot item.
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        item = 1 if rng.random() < 0.3 else rng.randint(2, 30)
        rows.append((rng.randint(1, 40), item, rng.choice([0.5, 1.0, 2.0, 3.0, 3.5, 4.0, 5.0]),
                     900000000 + rng.randint(0, 10 ** 7)))
    rows += rows[:40]
    return spark.createDataFrame(rows, SCHEMA)


def _breaks(values):
    vals = sorted(values)
    n = len(vals)
    out = []
    for p in S.QUARTILES:
        pos = p * (n - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        out.append(vals[lo] + (vals[hi] - vals[lo]) * (pos - lo))
    return sorted(set(out))


def test_strata_are_right_closed_quartile_bins(spark, ratings):
    values = [r["rating"] for r in ratings.select("rating").collect()]
    breaks = _breaks(values)
    assert S.quartile_breaks(ratings) == pytest.approx(breaks)
    got = {(r["rating"], r["stratum"]) for r in S.with_strata(ratings).select("rating", "stratum").collect()}
    for rating, stratum in got:
        expected = 1 + sum(1 for b in breaks[1:-1] if rating > b)
        assert stratum == expected


def test_holdout_takes_ceil_share_per_stratum_and_is_stable(spark, ratings):
    held = S.stratified_holdout(ratings, 0.1, 1)
    strata = S.with_strata(ratings).groupBy("stratum").count().collect()
    per = S.with_strata(held).where("held").groupBy("stratum").count().collect()
    want = {r["stratum"]: math.ceil(0.1 * r["count"]) for r in strata}
    assert {r["stratum"]: r["count"] for r in per} == want
    again = S.stratified_holdout(ratings.repartition(5), 0.1, 1)
    assert sorted(map(tuple, held.collect())) == sorted(map(tuple, again.collect()))


def test_repaired_split_keeps_every_row_and_known_keys(spark, ratings):
    split = S.holdout_split(ratings, 0.1, 1)
    assert split.count() == ratings.count()
    assert sorted(map(tuple, split.drop("split").collect())) == sorted(map(tuple, ratings.collect()))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    assert test.count() > 0
    assert test.join(train, "user_id", "left_anti").count() == 0
    assert test.join(train, "item_id", "left_anti").count() == 0


def test_repair_moves_unseen_keys_back(spark):
    rows = [(1, 1, 4.0, 900000000, True), (2, 1, 3.0, 900000000, False), (1, 2, 5.0, 900000000, False),
            (3, 3, 2.0, 900000000, True)]
    df = spark.createDataFrame(rows, SCHEMA + ", held boolean")
    out = {(r["user_id"], r["item_id"]): r["split"] for r in S.repair_holdout(df).collect()}
    assert out == {(1, 1): "test", (2, 1): "train", (1, 2): "train", (3, 3): "train"}


def test_folds_partition_rows_evenly_per_stratum(spark, ratings):
    folds = S.assign_folds(ratings, 25, 342)
    assert folds.count() == ratings.count()
    sizes = S.with_strata(folds).groupBy("stratum", "fold").count()
    spread = sizes.groupBy("stratum").agg(F.max("count") - F.min("count")).collect()
    assert all(r[1] <= 1 for r in spread)
    assert folds.select(F.min("fold"), F.max("fold")).first() == (1, 25)
    again = S.assign_folds(ratings.repartition(3), 25, 342)
    assert sorted(map(tuple, folds.collect())) == sorted(map(tuple, again.collect()))


def test_fold_layout_sums_to_total(spark, ratings):
    folds = S.assign_folds(ratings, 25, 342)
    layout = S.fold_layout(folds).collect()
    assert len(layout) == 75
    total = ratings.count()
    per = {}
    for r in layout:
        per.setdefault(r["fold"], {})[r["part"]] = r["n_rows"]
    assert all(sum(v.values()) == total for v in per.values())
    assert per[1]["before"] == 0 and per[25]["after"] == 0


def test_bootstrap_draws_sum_to_points(spark):
    points = spark.range(37).select(F.col("id").alias("week"))
    draws = S.bootstrap_draws(points, "week", 25, 11)
    per = draws.groupBy("resample").agg(F.sum("draws").alias("s"), F.count("*").alias("c")).collect()
    assert len(per) == 25 and all(r["s"] == 37 and r["c"] == 37 for r in per)
    assert draws.where("draws = 0").count() > 0
    again = S.bootstrap_draws(points.repartition(4), "week", 25, 11)
    assert sorted(map(tuple, draws.collect())) == sorted(map(tuple, again.collect()))


def test_sample_exact_size(spark, ratings):
    assert S.sample_exact(ratings, 100, 123).count() == 100
    assert S.sample_exact(ratings.limit(20), 100, 123).count() == 20


def test_folds_are_dealt_without_shuffling_hashes(spark):
    rows = spark.range(50).selectExpr("id AS user_id", "id % 7 AS item_id", "(id % 10 + 1) / 2D AS rating", "id AS epoch_s")
    plan = spark._jvm.PythonSQLUtils.explainString(S.assign_folds(rows, 5)._jdf.queryExecution(), "formatted")
    shuffled = [columns for columns in re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", plan) if "user_id" in columns]
    assert len(shuffled) == 1 and "_h#" not in shuffled[0]
