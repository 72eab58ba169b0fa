"""Streams over files that land one by one, and results that later runs find again."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cinerate.plans import models
from cinerate.sources import tables as T
from cinerate.store import current_version, new_version, publish
from cinerate.streaming import feed_stream as FS

CLEAN = ["1::10::4::1230000000", "2::10::3.5::1230000100"]
BAD = ["no rating at all", "1::x::4::1230000000"]  # made up to fail


def land(spark, folder, name, lines, hour=0):
    rows = [(name, i + 1, line, dt.datetime(2009, 1, 6, hour)) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, T.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("order", [[CLEAN, BAD, CLEAN], [BAD, CLEAN], [CLEAN, CLEAN]])
def test_stream_takes_files_one_by_one(spark, order):
    base = tempfile.mkdtemp(prefix="stream-")
    feed = f"{base}/rating_feed.parquet"
    jobs = [FS.stream_ingest_ratings, FS.stream_item_rating_counts, FS.stream_weekly_mean]
    for i, lines in enumerate(order):
        land(spark, feed, f"f{i}", lines, hour=i)
        for job in jobs:  # each call goes on where the last one stopped
            job(spark, base, max_files_per_trigger=1)
    land(spark, feed, "f0", order[0], hour=9)  # the first file lands again
    good = sum(2 for lines in order if lines is CLEAN)
    assert jobs[0](spark, base).count() == good
    assert [(r.item_id, r.n_ratings, r.rating_sum) for r in jobs[1](spark, base).collect()] == [(10, good, 3.75 * good)]
    assert [(r.n_ratings, r.rating_avg) for r in jobs[2](spark, base).collect()] == [(good, 3.75)]
    once = jobs[1](spark, base, store_dir=tempfile.mkdtemp(prefix="stream-"))
    assert [(r.item_id, r.n_ratings) for r in once.collect()] == [(10, good)]


def test_only_complete_versions_are_current(spark):
    base = tempfile.mkdtemp(prefix="versions-")
    assert current_version(spark, base, "job") is None
    first = publish(spark, new_version(spark, base, "job"))
    new_version(spark, base, "job")
    assert current_version(spark, base, "job") == first


def test_large_genre_groups_keep_their_effect(spark, sf001):
    largest = models.genre_effects(spark, sf001).orderBy(F.desc("n")).first()
    assert largest["g_as_coded"] != 0
    assert abs(largest["g_as_coded"] * largest["n"] - largest["g_shrunken"]) < 1e-12
