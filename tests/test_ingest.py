"""The split job's stored samples against a brute-force draw over the whole split."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from cinerate.functions.columns import row_hash
from cinerate.session import prepare_session
from cinerate.sources import tables as T


def _brute_force_sample(split, side, n, seed):
    # Number every row of the side in seeded-hash order in one window: fine for a test table.
    keys = ["user_id", "item_id", "rating", "epoch_s"]
    w = Window.orderBy(row_hash(seed, *keys).asc(), *[F.col(c).asc_nulls_first() for c in keys])
    return (split.where(F.col("split") == side).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= n).drop("_r"))


def test_tables_of_few_partitions_are_written_without_a_sort(spark, tmp_path):
    prepare_session(spark)
    spark.sql(f"CREATE TABLE written_split (user_id BIGINT, split STRING) USING parquet PARTITIONED BY (split) LOCATION '{tmp_path}/split'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO written_split SELECT id, IF(id % 10 = 0, 'test', 'train') FROM range(1000)").first()[0]
        assert "Range" in plan and "Sort" not in plan
    finally:
        spark.sql("DROP TABLE written_split")
