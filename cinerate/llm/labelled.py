"""A bounded, repeatable sample of labelled documents to fit a classifier on."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def constant_bias(ones: int, rows: int) -> float:
    """Log odds of label 1 when not both labels occur: of 0 or 1, or of 0.5 without any label."""
    return math.copysign(500.0, 2 * ones - rows) if rows else 0.0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` rows of ``labels`` (doc_id, ``label`` 0 or 1) with their texts from ``docs``.

    Rows are chosen by a hash of their id; an id with both labels counts as 1. Returns doc_id, text and label. The
    chosen ids are at most ``most`` rows, so they are broadcast and no text is shuffled.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
