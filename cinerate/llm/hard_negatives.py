"""Hard negatives for contrastive training, ranked by exact integer inner products.

Vectors are rounded down to whole numbers. Float32 matrix products are fast but exact
only up to 2**24, so each product is taken modulo several small primes, with residues
small enough to stay exact, and the signed scores are put together by the Chinese
remainder theorem. Anchors and rows meet in cells of bounded size. A first pass finds
each anchor's positives; a second one finds the best rows within the window of scores
that each positive sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerate.session import discard, materialize

EXACT = 1 << 24  # float32 holds every whole number up to here
PIECE = 1024  # components multiplied at once
CELL_COMPONENTS = 1 << 22
SLICE_SCORES = 1 << 20


def choose_primes(width: int, bound: int) -> list[int]:
    """The largest primes whose residues give exact products, enough of them for scores up to ``bound``."""
    top = 2 * math.isqrt(EXACT // max(1, min(width, PIECE))) + 1
    primes, reach = [], 1
    for p in range(top, 2, -1):
        if primes and reach > 2 * bound + 1:
            break
        if all(p % q for q in range(2, math.isqrt(p) + 1)):
            primes.append(p)
            reach *= p
    return primes


def _balanced(x: np.ndarray, p: int) -> np.ndarray:
    """The residue of each whole number modulo an odd ``p`` that is nearest to zero."""
    return (x + p // 2) % p - p // 2 if x.dtype == np.int64 else x - p * np.rint(x / p)


class ResidueMatrix:
    """Whole-number rows, kept as float32 residues modulo each prime."""

    def __init__(self, rows: np.ndarray, primes: list[int]):
        self.primes = primes
        self.residues = [_balanced(rows, p).astype(np.float32) for p in primes]

    def scores(self, other: "ResidueMatrix", chosen: slice, bound: int) -> np.ndarray:
        """Exact inner products of the ``chosen`` rows with all rows of ``other``."""
        # doubles hold every intermediate value unless scores come near 2**53
        kind = np.float64 if bound < 1 << 50 else np.int64
        total, weight = np.zeros((len(self.residues[0][chosen]), len(other.residues[0])), kind), 1
        for p, own, theirs in zip(self.primes, self.residues, other.residues, strict=True):
            own, residue = own[chosen], np.zeros_like(total)
            for at in range(0, own.shape[1], PIECE):
                residue += (own[:, at:at + PIECE] @ theirs[:, at:at + PIECE].T).astype(kind)
            digit = _balanced(_balanced(residue - _balanced(total, p), p) * pow(weight, -1, p), p)
            total += digit * weight
            weight *= p
        return total.astype(np.int64)


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest allowed scores, highest first, ties in order of position."""
    at = np.flatnonzero(allowed)
    own = scores[at]
    if len(at) > k:
        near = own >= np.partition(own, len(own) - k)[len(own) - k]
        at, own = at[near], own[near]
    return at[np.argsort(-own, kind="stable")[:k]]


def _whole(table: pa.Table, width: int, scale: int) -> np.ndarray:
    flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * flat.astype(np.float64)).reshape(len(table), width)


def _cell_scores(cell: pa.Table, bound: int, scale: int) -> tuple[pa.Table, pa.Table, Iterator[tuple[int, np.ndarray]]]:
    """Anchors and rows of a cell (rows by vec_id), and each anchor's position with its scores."""
    asks = cell.column("asks")
    anchors = cell.filter(asks)
    rows = cell.filter(pa.compute.invert(asks)).sort_by("vec_id")
    width = cell.column("width")[0].as_py()
    primes = choose_primes(width, bound)
    kind = np.float64 if bound < 1 << 50 else np.int64
    left, right = (ResidueMatrix(_whole(t, width, scale).astype(kind), primes) for t in (anchors, rows))
    step = max(1, SLICE_SCORES // max(1, len(rows)))

    def scored() -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(anchors), step):
            yield from enumerate(left.scores(right, slice(start, start + step), bound), start)

    return anchors, rows, scored()


def _result(names: list[str], parts: list[tuple], like: pa.Table) -> pa.Table:
    """A table of id columns and int64 scores from one tuple of arrays per anchor."""
    id_type = like.schema.field("vec_id").type
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.table({n: pa.array(c, id_type if n.endswith("_id") else pa.int64())
                     for n, c in zip(names, columns, strict=True)})


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                   low: int = 80, high: int = 100, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best rows of other labels in the positive's window of scores.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` tells which of its rows are
    anchors. Every component x counts as floor(scale * x), and a score is the inner
    product with the anchor. Positives are the ``n_positives`` rows of the anchor's label
    with the highest scores, itself left out. Negatives have another label and a score
    from ``low`` to ``high`` per cent of the positive's. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; pairs without a negative have no row. Rows with a null id, label or
    vector, or with a null or non-finite component, take no part, nor do vectors so long
    that a score could exceed 62 bits. Vectors of different widths aren't compared. Of
    rows that repeat a vec_id, the one of smallest label, then vector, counts. Other
    columns are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale), 2))
    rows = materialize(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        .withColumn("asks", F.coalesce(is_anchor, F.lit(False)))
        .groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "asks")).alias("row")).select("vec_id", "row.*")
        .withColumns({"width": F.size("embedding"), "squares": squares}).where(F.col("squares") < 2.0**62),
        "negative-rows")
    n_rows, n_anchors, longest, widest = rows.agg(
        F.count("*"), F.count_if("asks"), F.max("squares"), F.max("width")).first()
    bound = int(1.001 * (longest or 0)) + 1
    most = max(1, CELL_COMPONENTS // max(1, widest or 0))
    # enough shards to keep all cores busy, but none so small that anchors are mostly copied
    spread = min(2 * vectors.sparkSession.sparkContext.defaultParallelism, n_rows // 1024)
    shards, blocks = max(1, -(-n_rows // most), spread), max(1, -(-n_anchors // most))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def cells(anchors: DataFrame, limits: Column) -> DataFrame:
        """Every row beside every anchor of its width, in groups of bounded size."""
        columns = ["vec_id", "label", "embedding", "width"]
        left = anchors.select(*columns, F.lit(True).alias("asks"), limits.alias("limits"),
                              dealt(blocks).alias("block"), everywhere(shards).alias("shard"))
        no_limits = F.lit(None).cast(left.schema["limits"].dataType).alias("limits")
        right = rows.select(*columns, F.lit(False).alias("asks"), no_limits,
                            everywhere(blocks).alias("block"), dealt(shards).alias("shard"))
        return left.union(right).groupBy("width", "block", "shard")

    def find_positives(cell: pa.Table) -> pa.Table:
        anchors, found, scored = _cell_scores(cell, bound, scale)
        ids, labels = (found.column(c).to_numpy() for c in ("vec_id", "label"))
        own_ids, own_labels = (anchors.column(c).to_numpy() for c in ("vec_id", "label"))
        parts = []
        for at, scores in scored:
            best = highest(scores, (labels == own_labels[at]) & (ids != own_ids[at]), n_positives)
            parts.append((np.repeat(own_ids[at:at + 1], len(best)), ids[best], scores[best]))
        return _result(["anchor_id", "positive_id", "positive_score"], parts, cell)

    def find_negatives(cell: pa.Table) -> pa.Table:
        anchors, found, scored = _cell_scores(cell, bound, scale)
        ids, labels = (found.column(c).to_numpy() for c in ("vec_id", "label"))
        own_ids, own_labels = (anchors.column(c).to_numpy() for c in ("vec_id", "label"))
        limits = anchors.column("limits").to_pylist()
        parts = []
        for at, scores in scored:
            others = labels != own_labels[at]
            for limit in limits[at]:
                lowest, top = -(-low * limit["score"] // 100), high * limit["score"] // 100
                best = highest(scores, others & (scores >= lowest) & (scores <= top), n_negatives)
                parts.append((np.repeat(own_ids[at:at + 1], len(best)), np.repeat([limit["id"]], len(best)), ids[best],
                              np.repeat([limit["score"]], len(best)), scores[best]))
        return _result(["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], parts, cell)

    id_type = rows.schema["vec_id"].dataType.simpleString()
    anchors = rows.where("asks")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (cells(anchors, F.lit(None).cast("int"))
                 .applyInArrow(find_positives, f"anchor_id {id_type}, positive_id {id_type}, positive_score bigint")
                 .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= n_positives)
                 .groupBy("anchor_id").agg(F.collect_list(F.struct(
                     F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")))
    asked = materialize(anchors.join(positives, F.col("vec_id") == F.col("anchor_id")), "negative-anchors")
    in_window = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    mined = materialize(
        cells(asked, F.col("positives"))
        .applyInArrow(find_negatives, f"anchor_id {id_type}, positive_id {id_type}, negative_id {id_type}, "
                                      "positive_score bigint, negative_score bigint")
        .withColumn("rank", F.row_number().over(in_window)).where(F.col("rank") <= n_negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "negatives")
    discard(rows, asked)
    return mined
