"""Link vectors of high cosine similarity through multi-index Hamming tables.

Several learned rotations turn each vector into binary codes, which are cut into
16-bit substrings. Vectors with a substring that differs in one bit at most are
compared by the cosine of the original vectors. For that, each substring has several
tables, and each table leaves out other bits of it: wherever the differing bit is, one
table doesn't see it. The codes are centred, so that vectors with a strong common
direction differ in more bits than their cosine suggests; equal substrings alone
would miss many of their links. The fewer rows there are, the more bits a table
leaves out, and the fewer tables are needed. Other pairs that meet there don't count,
so the number of rows changes the work but never which pairs are linked.

A pair counts only in the first table where it meets, so nothing has to be removed
later. Tables report how many
links a vector has and one link per vector that keeps the groups connected, never
the pairs. A bucket larger than a block is cut into blocks that are compared two at
a time, each pair of blocks on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.llm.components import connected_components
from cinerate.llm.rotation_codes import PART_BITS, learn_codes, of_length, usable_vectors, vector_lengths
from cinerate.session import materialize

BLOCK = 1024
SMALL_CELL = 32
LEAST_KEPT = 8  # bits of a substring that a table keeps at least, if it has more


def bits_left_out(rows: int) -> int:
    """How many bits a table can leave out so that its buckets hold about half a block at most."""
    return next((n for n in (8, 4, 2) if rows <= BLOCK // 2 << PART_BITS - n), 1)


def table_masks(bits: int, left_out: int) -> list[tuple[int, int]]:
    """For each table of a code of ``bits`` bits, its substring's number and the bits kept of it.

    Each bit is left out by one table of its substring.
    """
    masks = []
    for part, start in enumerate(range(0, bits, PART_BITS)):
        width = min(PART_BITS, bits - start)
        step = min(left_out, max(width - LEAST_KEPT, 1))
        for at in range(0, width, step):
            gone = sum(1 << PART_BITS - 1 - bit for bit in range(at, min(at + step, width)))
            masks.append((part, (1 << PART_BITS) - 1 - gone))
    return masks


def one_bit_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of two code arrays have a substring that differs in one bit at most."""
    other = left ^ right
    return np.any(other & (other - (other != 0)) == 0, axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of unit length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _whole_cells(batches: Iterator[pa.RecordBatch], least: int = 4 * BLOCK) -> Iterator[pa.Table]:
    """Rows sorted by table, bucket and blocks, in runs that never split such a cell."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < least:
            continue
        rows = pa.Table.from_batches(held)
        other = np.flatnonzero(_new_cell(rows))
        if len(other) > 1:
            yield rows.slice(0, other[-1])
            held = rows.slice(other[-1]).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _new_cell(rows: pa.Table) -> np.ndarray:
    new = np.ones(rows.num_rows, bool)
    if rows.num_rows:
        new[1:] = np.any([np.diff(rows.column(c).to_numpy()) != 0 for c in ("bucket", "low", "high")], axis=0)
    return new


def _near_pairs(unit: np.ndarray, cell_starts: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs within a cell whose dot product is ``least`` or more."""
    sizes = np.diff(np.append(cell_starts, len(unit)))
    left, right = [], []
    small = np.repeat(np.where(sizes <= SMALL_CELL, sizes, 0), sizes)
    place = np.arange(len(unit)) - np.repeat(cell_starts, sizes)
    for step in range(1, min(SMALL_CELL, int(sizes.max(initial=0)))):  # neighbours in cells of few rows, all at once
        i = np.flatnonzero(place + step < small)
        near = np.einsum("ij,ij->i", unit[i], unit[i + step]) >= least
        left.append(i[near])
        right.append(i[near] + step)
    for start, size in zip(cell_starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL], strict=True):
        own = unit[start:start + size]
        for at in range(0, size, BLOCK // 2):
            i, j = np.nonzero(own[at:at + BLOCK // 2] @ own.T >= least)
            keep = i + at < j
            left.append(start + at + i[keep])
            right.append(start + j[keep])
    return np.concatenate([*left, np.zeros(0, np.int64)]), np.concatenate([*right, np.zeros(0, np.int64)])


def _lowest_reachable(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row, the smallest id that the pairs lead to."""
    low = ids.copy()
    while True:
        before = low.copy()
        joint = np.minimum(low[left], low[right])
        np.minimum.at(low, left, joint)
        np.minimum.at(low, right, joint)
        if (low == before).all():
            return low


def link_vectors(vectors: DataFrame, least_cosine: float = 0.95, rotations: int = 4) -> DataFrame:
    """Links and groups of all rows of ``vectors`` (vec_id, embedding) with a cosine of ``least_cosine`` or more.

    Returns for each row its vec_id, n_links (other vectors linked with it) and
    component_id (the smallest vec_id that links lead to). Vectors that are null, zero
    or not finite link with nothing, and each length has its own codes. Rows with equal
    vectors are links of each other and are compared with others once. Every link
    reported has the cosine asked for; more ``rotations`` miss fewer near the limit.
    Other columns are left out.
    """
    rows = usable_vectors(vectors)
    placed = reduce(DataFrame.union, [_links_of_classes(of_length(rows, n), least_cosine, rotations)
                                      for n in vector_lengths(rows)])
    return (vectors.select("vec_id", F.col("embedding").alias("vector")).join(placed, "vector", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))


def _links_of_classes(rows: DataFrame, least_cosine: float, rotations: int) -> DataFrame:
    """vector, component and number of links of each distinct vector; ``rows`` have vectors of one length."""
    codes = learn_codes(rows, rotations)
    classes = rows.groupBy("embedding").agg(F.min("vec_id").cast("bigint").alias("class_id"), F.count("*").alias("copies"))
    classes = materialize(classes, "vector-classes")

    bits = codes.projections[0].shape[1]
    own_masks = table_masks(bits, bits_left_out(classes.count()))
    parts_each = -(-bits // PART_BITS)
    part_of = np.array([r * parts_each + part for r in range(rotations) for part, _ in own_masks])
    kept = np.array([mask for _ in range(rotations) for _, mask in own_masks], np.uint16)
    first = np.arange(len(kept), dtype=np.int32) << PART_BITS

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = codes.parts(_matrix(batch.column("embedding")))
                buckets = (parts[:, part_of] & kept).astype(np.int32) | first
                yield (batch.append_column("code", pa.array([row.tobytes() for row in parts], pa.binary()))
                       .append_column("buckets", pa.array(list(buckets), pa.list_(pa.int32()))))

    kind = classes.schema["embedding"].dataType.simpleString()
    coded = materialize(classes.mapInArrow(
        encode, f"embedding {kind}, class_id bigint, copies bigint, code binary, buckets array<int>"), "vector-codes")

    blocks = F.ceil(F.col("rows") / BLOCK).cast("int")
    large = materialize(  # as a table of known size, it is broadcast unless it is large itself
        coded.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("rows"))
        .where(F.col("rows") > BLOCK).select("bucket", blocks.alias("blocks")), "large-buckets")
    own = F.pmod(F.xxhash64("class_id"), F.coalesce("blocks", F.lit(1))).cast("int")
    cells = (coded.select("class_id", "copies", "embedding", "code", F.explode("buckets").alias("bucket"))
             .join(large, "bucket", "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
             .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "class_id", "copies", "embedding", "code"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            starts = np.flatnonzero(_new_cell(table))
            if not len(starts):
                continue
            ids, copies, own, low, high, bucket = (
                table.column(c).to_numpy() for c in ("class_id", "copies", "own", "low", "high", "bucket"))
            parts = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint16).reshape(len(ids), -1)
            left, right = _near_pairs(_matrix(table.column("embedding")), starts, least_cosine)
            keep = (low[left] == high[left]) | (own[left] != own[right])
            left, right = left[keep], right[keep]
            keep = one_bit_apart(parts[left], parts[right])
            left, right = left[keep], right[keep]
            for earlier, (part, mask) in enumerate(zip(part_of, kept, strict=True)):  # pairs that met there count there
                keep = (bucket[left] >> PART_BITS <= earlier) | ((parts[left, part] ^ parts[right, part]) & mask != 0)
                left, right = left[keep], right[keep]
            links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
            root = _lowest_reachable(ids, left, right)
            some = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(root[some]), pa.array(links[some].astype(np.int64))], ["a", "b", "links"])

    found = materialize(
        cells.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(compare, "a bigint, b bigint, links bigint"), "vector-links")
    links = found.groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("id", "class_id")
    return (classes.join(links, "class_id", "left").join(groups, "class_id", "left")
            .select(F.col("embedding").alias("vector"), F.coalesce("component", "class_id").alias("component"),
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n")))
