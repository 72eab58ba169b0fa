"""Approximate nearest neighbours by multi-index hashing.

Vectors are dealt into shards, and each shard indexes its rows by every 16-bit
substring of their learned binary codes. If two codes differ in at most r bits, then
by the pigeonhole principle some substring differs in no more than its share of r.
Probing each table for all substrings within that share therefore retrieves every
code within r bits; these are ranked by the distance of the original vectors. Queries
go to all shards in blocks, and each shard returns its nearest rows only.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerate.llm.rotation_codes import PART_BITS, learn_codes, of_length, usable_vectors, vector_lengths
from cinerate.session import materialize

SHARD_ROWS = 8192
QUERY_ROWS = 1024

_VALUES = np.arange(1 << PART_BITS, dtype=np.uint16)
_WEIGHT = np.bitwise_count(_VALUES)
_BY_WEIGHT = _VALUES[np.argsort(_WEIGHT, kind="stable")]  # bit flips, fewest first
_WITHIN = np.cumsum(np.bincount(_WEIGHT))  # how many flips change at most so many bits


class HammingIndex:
    """One hash table per substring over the codes of a shard."""

    def __init__(self, parts: np.ndarray):
        self.parts = parts
        self.order = np.argsort(parts, axis=0, kind="stable")
        self.sizes = [np.bincount(own, minlength=1 << PART_BITS) for own in parts.T]
        self.starts = [np.cumsum(size) - size for size in self.sizes]

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose codes differ from ``query`` in at most ``radius`` bits."""
        seen = np.zeros(len(self.parts), bool)
        tables = len(query)
        for t in range(tables):
            share = (radius + 1 + t) // tables - 1  # the shares and one for each table add up to radius + 1
            if share < 0:
                continue
            keys = query[t] ^ _BY_WEIGHT[:_WITHIN[min(share, PART_BITS)]]
            keys = keys[self.sizes[t][keys] > 0]
            size = self.sizes[t][keys]
            at = np.arange(size.sum()) + np.repeat(self.starts[t][keys] - np.cumsum(size) + size, size)
            seen[self.order[at, t]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.parts[rows] ^ query).sum(axis=1) <= radius]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, radius: int = 30) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries`` (both vec_id, embedding).

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance of the
    original vectors in double precision; ties go to the smaller vec_id. A query is no
    neighbour of itself. Candidates are the codes within ``radius`` of 64 bits; the
    radius grows where a shard has fewer than ``k`` of them. Vectors that are null, zero
    or not finite take no part, and each length has its own index. Of rows that share a
    vec_id, the one of the smallest vector counts. Other columns are left out.
    """
    rows, asked = (usable_vectors(v).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
                   for v in (vectors, queries))
    rows = materialize(rows, "search-vectors")
    near = reduce(DataFrame.union, [_nearest_of_shards(of_length(rows, n), of_length(asked, n), k, radius)
                                    for n in vector_lengths(rows)])
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _nearest_of_shards(rows: DataFrame, asked: DataFrame, k: int, radius: int) -> DataFrame:
    """query_id, vec_id and score of the ``k`` nearest rows of every shard; all vectors have one length."""
    codes = learn_codes(rows)
    n_rows, n_asked = rows.count(), asked.count()
    shards, blocks = -(-n_rows // SHARD_ROWS) or 1, -(-n_asked // QUERY_ROWS) or 1

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    cells = (rows.select("vec_id", "embedding", F.lit(False).alias("asks"), dealt(shards).alias("shard"),
                         everywhere(blocks).alias("block"))
             .union(asked.select("vec_id", "embedding", F.lit(True), everywhere(shards), dealt(blocks).alias("block"))))

    def search(cell: pa.Table) -> pa.Table:
        ids, asks = cell.column("vec_id").to_numpy(), cell.column("asks").to_numpy()
        x = np.array(cell.column("embedding").to_pylist(), np.float64)
        parts = codes.parts(x / np.linalg.norm(x, axis=1, keepdims=True))
        own, own_ids = x[~asks], ids[~asks]
        index = HammingIndex(parts[~asks])
        found: list[tuple[np.ndarray, ...]] = []
        for query in np.flatnonzero(asks):
            others = len(own_ids) - int((own_ids == ids[query]).sum())
            reach = radius
            while True:
                near = index.within(parts[query], reach)
                near = near[own_ids[near] != ids[query]]
                if len(near) >= min(k, others):
                    break
                reach += 4
            distance = np.sqrt(((own[near] - x[query]) ** 2).sum(axis=1))
            best = np.lexsort((own_ids[near], distance))[:k]
            found.append((np.full(len(best), ids[query]), own_ids[near][best], distance[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [ids[:0], ids[:0], np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    id_type = rows.schema["vec_id"].dataType.simpleString()
    return cells.groupBy("shard", "block").applyInArrow(search, f"query_id {id_type}, vec_id {id_type}, score double")
