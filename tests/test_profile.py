"""Profiles of small rating tables with known results."""

from __future__ import annotations

import os

import numpy as np
import pytest

from cinerate.operators.profile import log_histogram, presence_matrix
from cinerate.plans import approx, explore
from cinerate.sources import tables as T


def test_presence_matrix_keeps_every_user(spark):
    pairs = [(1, 10), (1, 20), (2, 10), (2, 10), (3, 20), (4, 30)]  # user 4 rated none of the top two
    found = presence_matrix(spark.createDataFrame(pairs, "user_id int, item_id int"), n_items=2)
    assert found.columns == ["user_id", "item_10", "item_20"]
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (2, 1, None), (3, None, 1), (4, None, None)]


def test_presence_matrix_of_an_empty_table(spark):
    assert presence_matrix(spark.createDataFrame([], "user_id int, item_id int")).collect() == []


@pytest.mark.parametrize("sizes", [[1, 1, 2, 3, 50, 1000, 1000, 700], [7, 7, 7], []])
def test_log_histogram_counts_every_size_once(spark, sizes):
    bins = log_histogram(spark.createDataFrame([(n,) for n in sizes], "n bigint"), "n", 5, "rows").collect()
    assert sum(r.rows for r in bins) == len(sizes)
    x = np.log10(sizes)
    if len(set(sizes)) > 1:
        width = (x.max() - x.min()) / 4
        for r in bins:
            assert r.rows == np.sum((x > r.bin_center - width / 2) & (x <= r.bin_center + width / 2))
    elif sizes:
        assert [(r.bin_center, r.rows) for r in bins] == [(x[0], len(sizes))]


def test_activity_percentiles_are_close_to_exact_ranks(spark, sf001):
    valid = T.read_ratings(spark, sf001).where("rating * 2 in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)"
                                               " and epoch_s >= 788918400 and epoch_s < 1893456000")
    counts = {entity: np.array([r["count"] for r in valid.groupBy(key).count().collect()])
              for entity, key in (("user", "user_id"), ("item", "item_id"))}
    rows = approx.approx_activity_percentiles(spark, sf001).collect()
    assert sorted((r.entity, r.p) for r in rows) == [(e, p) for e in ("item", "user") for p in (0.5, 0.9, 0.99, 0.999)]
    for r in rows:
        n = counts[r.entity]
        assert np.mean(n < r.n_ratings) - 0.01 <= r.p <= np.mean(n <= r.n_ratings) + 0.01


def test_report_stores_every_table(spark, sf0001, tmp_path):
    index = explore.explore_report(spark, sf0001, str(tmp_path)).collect()
    assert {r.table_name for r in index} == set(os.listdir(tmp_path)) == set(explore.EXPLORE_TABLES)
    for r in index:
        assert spark.read.parquet(r.path).count() == r.n_rows > 0 or r.table_name == "orphan_ratings"
    stored = spark.read.parquet(str(tmp_path / "user_activity"))
    assert sorted(stored.collect()) == sorted(explore.user_activity(spark, sf0001).collect())
