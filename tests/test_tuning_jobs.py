"""Jobs that tune, smooth and compare models, on small tables with results worked out another way."""

from __future__ import annotations

import math
import os
import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from cinerate.operators import loess as L
from cinerate.plans import approx, explore, models
from cinerate.sources import tables as T
from cinerate.store import current_version

from compare import duck_rows
from cinerate.plans.reference_sql import BY_JOB


def _write_ratings(spark, base, n):
    """Made-up ratings of few users and films, and an empty catalogue."""
    rng = random.Random(n)
    rows = [(rng.randint(1, 12), rng.randint(1, 9), rng.randint(1, 10) / 2, 900_000_000 + 86_400 * rng.randint(0, 400))
            for _ in range(n)]
    spark.createDataFrame(rows, T.RATINGS_SCHEMA).write.mode("append").parquet(f"{base}/ratings.parquet")


def _weekly_curve(spark, base, weeks, span=0.3):
    points = np.array([(r.week_index, r.d_ui) for r in models.weekly_residual(spark, base).collect()])
    return L.local_lines(points[:, 0], points[:, 1], np.ones(len(points)), np.array(weeks), [span])[0]


def test_span_errors_equal_the_curves(spark):
    rng = np.random.default_rng(1)
    rows = [(b, float(x), float(np.sin(x / 5) + rng.standard_normal()), int(rng.integers(0, 4)))
            for b in range(3) for x in range(30)]
    points = spark.createDataFrame([*rows, (7, 1.0, 2.0, 0), (8, 1.0, 2.0, 3)], "resample int, x double, y double, draws bigint")
    spans = [0.05, 0.2, 0.6]
    fits = L.loess_fit(points.where("draws > 0"), points.where("draws = 0").select("resample", F.col("x").alias("x0")), spans,
                       weight="draws", group_cols=["resample"])
    held = points.where("draws = 0").select("resample", F.col("x").alias("x0"), "y")
    expected = {(r.resample, r.span): r.rmse for r in fits.join(held, ["resample", "x0"]).groupBy("resample", "span").agg(
        F.sqrt(F.avg(F.pow(F.col("fit") - F.col("y"), 2))).alias("rmse")).collect()}
    found = {(r.resample, r.span): r.rmse for r in L.held_out_errors(points, spans).collect()}
    assert len(found) == 9
    assert found == pytest.approx(expected)


def test_changed_ratings_are_tuned_again(spark, tmp_path, monkeypatch):
    base = str(tmp_path)
    _write_ratings(spark, base, 150)
    spark.createDataFrame([], T.MOVIES_SCHEMA).write.parquet(f"{base}/movies.parquet")
    summary = models.tune_lambda(spark, base).collect()
    best = [r["lambda"] for r in summary if r["is_best"]]
    assert len(summary) == 41
    assert best == [min((r["rmse_avg"], r["lambda"]) for r in summary if r["rmse_avg"] is not None)[1]]
    assert models.stored_best(spark, base, "tune_lambda") == best[0]
    _write_ratings(spark, base, 40)
    spark.catalog.refreshByPath(base)
    assert models.stored_best(spark, base, "tune_lambda") is None
    curve = models.tune_genre_lambda(spark, base).collect()
    assert len(curve) == 41
    assert sum(r["is_best"] for r in curve) == 1
    assert models.stored_best(spark, base, "tune_lambda") is not None


def test_time_effect_is_the_curve_through_the_weekly_residuals(spark, sf0001):
    scored = models.predict_with_time(spark, sf0001).orderBy("file_name", "line_no").collect()
    plain = models.predict_regularised(spark, sf0001).orderBy("file_name", "line_no").collect()
    f = _weekly_curve(spark, sf0001, [r.week_index for r in scored])
    assert len(scored) == len(plain) > 100
    for row, base, effect in zip(scored, plain, f, strict=True):
        assert (row.prediction is None) == (base.prediction is None)
        assert row.prediction is None or row.prediction == pytest.approx(base.prediction + effect, abs=1e-9)
    curve = models.loess_predict(spark, sf0001).collect()
    assert np.allclose([r.f for r in curve], _weekly_curve(spark, sf0001, [r.week_index for r in curve]))


def test_leaderboard_scores_each_models_own_predictions(spark, sf0001):
    board = {r.method: r.rmse for r in models.model_leaderboard(spark, sf0001).collect()}
    known = {r[:2] for r in duck_rows(sf0001, BY_JOB["predict_item_user"])[1] if r[-1] is not None}
    jobs = {"mean": "predict_mean", "item": "predict_item", "user": "predict_user", "item_user": "predict_item_user",
            "regularised": "predict_regularised"}
    for method, job in jobs.items():
        errors = [(r[5] - r[4]) ** 2 for r in duck_rows(sf0001, BY_JOB[job])[1] if r[:2] in known]
        assert board.pop(method) == pytest.approx(math.sqrt(np.mean(errors)))
    for method, job in (("with_time", models.predict_with_time), ("with_genre", models.predict_with_genre)):
        errors = [(r.prediction - r.rating) ** 2 for r in job(spark, sf0001).collect() if (r.file_name, r.line_no) in known]
        assert board.pop(method) == pytest.approx(math.sqrt(np.mean(errors)))
    assert not board


def test_stored_model_predicts_as_the_fitted_one(spark, sf0001):
    rows = models.model_roundtrip(spark, sf0001).collect()
    assert rows
    assert all(r.prediction_before == r.prediction_after for r in rows)


PREDICT_ELSEWHERE = """
import sys
from cinerate.plans import models
from cinerate.session import build_session
base, stored, out = sys.argv[1:]
spark = build_session(master="local[2]", shuffle_partitions=4)
models.predict_genre(models._test(spark, base), models.load_model(spark, stored), models._genres(spark, base)).select(
    "file_name", "line_no", "prediction").write.parquet(out)
"""


def test_another_process_predicts_with_the_stored_model(spark, sf0001, tmp_path):
    stored, out = str(tmp_path / "model"), str(tmp_path / "predictions")
    before = {(r.file_name, r.line_no): r.prediction_before for r in models.model_roundtrip(spark, sf0001, stored).collect()}
    own = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "SPARK_"))}
    own["PYTHONPATH"] = os.pathsep.join(p for p in sys.path if p)
    top = os.path.dirname(os.path.dirname(os.path.dirname(models.__file__)))
    subprocess.run([sys.executable, "-c", PREDICT_ELSEWHERE, sf0001, stored, out], check=True, env=own, cwd=top, timeout=300)
    assert {(r.file_name, r.line_no): r.prediction for r in spark.read.parquet(out).collect()} == before


def test_best_model_is_tuned_stored_and_repeatable(spark, tmp_path):
    base = str(tmp_path)
    _write_ratings(spark, base, 170)
    spark.createDataFrame([(i, f"film {i}", "Drama" if i % 2 else "Comedy|Drama") for i in range(1, 10)],
                          T.MOVIES_SCHEMA).write.parquet(f"{base}/movies.parquet")
    first, again = ({r.name: r.value for r in models.fit_best_model(spark, base, f"{base}/{run}").collect()} for run in "ab")
    assert first == pytest.approx(again, rel=1e-12)
    known = T.read_ratings(spark, base).agg(F.avg("rating"), F.min("epoch_s"), F.count("*")).first()
    assert (first["mu"], first["t0"], first["n_train"]) == pytest.approx(tuple(known))
    stored = models.load_model(spark, f"{base}/b").params
    assert {name: stored[name] for name in first} == pytest.approx(again)
    for table in ("items", "users", "genres", "curve"):
        a, b = (spark.read.parquet(f"{base}/{run}/{table}") for run in "ab")
        assert a.count() == b.count() > 0


@pytest.mark.parametrize("job", [explore.loess_trend, explore.residual_trend])
def test_trends_have_a_band_around_them(spark, sf0001, job):
    rows = job(spark, sf0001).collect()
    columns = [c for c in rows[0].asDict() if isinstance(rows[0][c], float)]
    fit, lower, upper = (next(c for c in columns if c.endswith(end)) for end in ("fit", "lower", "upper"))
    assert len(rows) == 80
    assert all(r[lower] < r[fit] < r[upper] for r in rows)


def test_sketches_are_close_to_exact_figures(spark, sf001):
    exact = dict(zip(*(lambda c, r: (c, r[0]))(*duck_rows(sf001, BY_JOB["distinct_counts"])), strict=True))
    found = approx.approx_distinct_counts(spark, sf001).first().asDict()
    pairs = sorted(v for v in found.values() if isinstance(v, int))
    for value in exact.values():
        assert min(abs(value - p) / value for p in pairs) < 0.1
    ratings = T.read_ratings(spark, sf001).where("rating between 0.5 and 5").select("rating").toPandas()["rating"]
    for row in approx.approx_rating_quantiles(spark, sf001).collect():
        p, value = (v for v in row if isinstance(v, float))
        assert ratings.quantile(max(0, p - 0.02)) <= value <= ratings.quantile(min(1, p + 0.02))


def test_stored_curve_and_model_are_read_back(spark, sf0001):
    curve = models.stored_time_curve(spark, sf0001).collect()
    (span,) = {r.span for r in curve}
    assert span == models.stored_best(spark, sf0001, "tune_span")
    assert np.allclose([r.f for r in curve], _weekly_curve(spark, sf0001, [r.week_index for r in curve], span))
    scored = {(r.file_name, r.line_no): r for r in models.score_with_best_model(spark, sf0001).collect()}
    version = current_version(spark, sf0001, "best_model")
    for r in models.predict_with_best_model(spark, sf0001).collect():
        own = scored.pop((r.file_name, r.line_no))
        assert (own.prediction, own.prediction_time) == (r.prediction_with_genre, r.prediction_with_time)
        assert own.error == (None if own.prediction is None else own.prediction - own.rating)
    assert not scored
    assert current_version(spark, sf0001, "best_model") == version  # scoring never fits again
