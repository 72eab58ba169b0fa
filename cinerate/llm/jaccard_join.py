"""Group documents whose word shingles overlap, by an exact set similarity join.

Two sets of sizes a and b with a Jaccard similarity of p % differ in at most
(a + b)(100 - p)/(100 + p) shingles. Sets of similar size hash their shingles into
the same segments, more than can differ, so that two similar sets have whole
segments in common. Each set lists its segments by estimated cost, the rarest first,
and indexes one more than can differ: then two similar sets share an indexed
segment. A segment costs what its rarest shingle does, by a fixed-size count of all
shingles. Sets too small for that index themselves and every copy with as many
shingles deleted as a similar set may lack: one at most at 80 %. Pairs that share a key are verified on the full sets.

Groups of copies are not expanded into pairs: each set is first compared with the
one it shares most keys with among the first of each key, and only sets that are not
connected by then are compared pair by pair. Most of those pairs fall to a parity
sketch: every shingle that only one of two sets has flips one bit, so more differing
bits than shingles may differ rule a pair out. Each row of the index also knows the
keys just before its own in its set: two sets that share one of those have met there,
so that a pair is not listed again for every key it shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerate.llm.components import connected_components
from cinerate.llm.text_arrays import byte_sums, hash_words, mix, row_slices, shingle_sets, text_bytes, word_spans
from cinerate.session import discard, materialize

COUNTERS = 1 << 21
BLOCK = 1 << 12
SMALL = 8  # sets below this size are indexed by deletion neighbourhoods
LEAST_SEGMENTS = 256
SEGMENTS_PER_SHINGLE = 0.4  # of the largest set of a size band, at least
SKETCH = 32  # 64-bit words of the parity sketch
LOOK_BACK = 8  # keys before its own that a row of the index knows


def _sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    starts, ends, of_row = word_spans(data, offsets)
    return shingle_sets(hash_words(byte_sums(data, starts), starts, ends), of_row, width)


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many sets hold a shingle of each of ``COUNTERS`` hash classes, over all documents.

    Every task sends one array of that size, in blocks that are added up by Spark.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in row_slices(batch, "text"):
                hashes, _ = _sets(part.column("text"), width)
                total += np.bincount((hashes & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        blocks = np.minimum(total, 65535).astype("<u2").reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(
            [blocks[i].tobytes() for i in used], pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(counts, "<u2").astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(
            [np.minimum(own, 2**32 - 1).astype("<u4").tobytes() for own in total.values()], pa.binary())],
            ["block", "counts"])

    kind = "block int, counts binary"
    out = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint32)
    rows = docs.select("text").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind)
    for row in rows.toLocalIterator():
        out[row["block"]] = np.frombuffer(row["counts"], "<u4")
    return out.ravel()


def _segment_keys(hashes: np.ndarray, row: np.ndarray, band: np.ndarray, most: np.ndarray,
                  counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of the ``most[row] + 1`` cheapest segments of each row, in the segments of ``band[row]``."""
    per_shingle = max(SEGMENTS_PER_SHINGLE, (100 - percent) / percent)  # more segments than shingles can differ
    segments = np.maximum(LEAST_SEGMENTS, per_shingle * (SMALL << band)).astype(np.uint64)[row]
    segment = (hashes >> np.uint64(32)) * segments >> np.uint64(32)  # rises with the hash
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (segment[1:] != segment[:-1])
    at = np.flatnonzero(new)
    if not len(at):
        return row[:0], hashes[:0]
    key = mix(np.add.reduceat(mix(hashes + np.uint64(1)), at) + band[row[at]].astype(np.uint64))
    cost = np.minimum.reduceat(counts[(hashes & np.uint64(len(counts) - 1)).astype(np.int64)], at)
    owner = row[at]
    order = np.lexsort((key, cost, owner))
    rank = np.arange(len(order)) - np.searchsorted(owner, owner[order])
    chosen = order[rank <= most[owner[order]]]
    return owner[chosen], key[chosen]


def index_keys(hashes: np.ndarray, offsets: np.ndarray, percent: int,
               counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of everything that the sets (flat hashes with row offsets) are indexed by."""
    size = np.diff(offsets)
    row = np.repeat(np.arange(len(size)), size)
    band = np.where(size < SMALL, 0, np.log2(np.maximum(size, 1)).astype(np.int64) - SMALL.bit_length() + 2)
    largest = size * 100 // percent
    found = []

    own = band > 0
    most = (size + largest) * (100 - percent) // (100 + percent)
    found.append(_segment_keys(hashes[own[row]], row[own[row]], band, most, counts, percent))

    # a set near the lower end of its band may resemble one of the band below
    below = (SMALL << np.maximum(band, 1)) // 2 - 1
    reaches = (band > 0) & (size * percent <= below * 100)
    lower = reaches & (band > 1)
    most = (size + below) * (100 - percent) // (100 + percent)
    found.append(_segment_keys(hashes[lower[row]], row[lower[row]], band - 1, most, counts, percent))

    small = (size > 0) & ((band == 0) | (reaches & (band == 1)))
    values = np.where(small[row], mix(hashes + np.uint64(1)), np.uint64(0))
    total = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    of = np.flatnonzero(small)
    left, last = (total[offsets[1:]] - total[offsets[:-1]])[of], offsets[of] - 1
    deleted = 0
    while len(of):  # each round deletes one more shingle, behind the last one deleted
        found.append((of, mix(left)))
        deleted += 1
        more = size[of] * (100 - percent) // 100 >= deleted
        of, left, last = of[more], left[more], last[more]
        n = offsets[of + 1] - last - 1
        at = np.arange(n.sum()) + np.repeat(last + 1 - np.cumsum(n) + n, n)
        of, left, last = np.repeat(of, n), np.repeat(left, n) - values[at], at
    return np.concatenate([r for r, _ in found]), np.concatenate([k for _, k in found])


def parity_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each set, which bits of a hash class an odd number of its shingles has."""
    bits = 64 * SKETCH
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = row * bits + (hashes >> np.uint64(8) & np.uint64(bits - 1)).astype(np.int64)
    odd = np.bincount(place, minlength=(len(offsets) - 1) * bits) % 2
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(-1, SKETCH)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows with a ``key``, sorted by it, those whose key has more than one row."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        key = rows.column("key").to_numpy()
        if not len(key):
            continue
        same = key[1:] == key[:-1]
        again = np.append(False, same) | np.append(same, False)
        # the last row waits for the next batch, unless its key is known to be shared
        held = rows.slice(len(key) - 1).to_batches()[0]
        if again[-1]:
            yield from rows.slice(0, len(key) - 1).filter(pa.array(again[:-1])).to_batches()
            yield held
        else:
            yield from rows.filter(pa.array(again)).to_batches()


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Connect documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs of bytes other than ASCII white space, with A-Z as a-z. A text of
    fewer words has its whole sequence as its one shingle; a null or empty text has
    none and is alone. Returns for each row of ``docs`` (doc_id, text) its doc_id,
    n_shingles, and component_id, the smallest doc_id that links lead to. Other
    columns are left out. Sets are compared by 64-bit hashes of their shingles.
    ``percent`` is 50 to 100; below that, similar sets may be more than one size band apart.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, width))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                hashes, offsets = _sets(part.column("text"), width)
                row, key = index_keys(hashes, offsets, percent, counts.value)
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(part.num_rows + 1))
                sums = [np.append(np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64))
                        for salt in (2, 3)]
                first, second = ((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(first), pa.array(second),
                    pa.array(list(parity_sketches(hashes, offsets)), pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(key[order].view(np.int64)))],
                    ["doc_id", "n_shingles", "first", "second", "sketch", "keys"])

    indexed = materialize(docs.mapInArrow(
        index, f"doc_id {id_type}, n_shingles bigint, first bigint, second bigint, sketch array<bigint>, "
               "keys array<bigint>"), "shingle-index")

    # equal sets: one of them stands for all, and it alone is looked up by its keys. What is joined
    # to many rows of one text or key is stored first, so that Spark can split such a join.
    same = ["n_shingles", "first", "second"]
    classes = materialize(
        indexed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id")), "shingle-classes")
    members = materialize(indexed.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "shingle-members")
    stands = indexed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    keyed = (stands.select(F.explode("keys").alias("key"), F.col("doc_id").alias("class_id"), "n_shingles")
             .repartition("key").sortWithinPartitions("key"))
    shared = materialize(
        keyed.mapInArrow(_shared, f"key bigint, class_id {id_type}, n_shingles bigint").distinct(), "shared-keys")

    sets = materialize(
        docs.join(shared.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id")
        .mapInArrow(lambda batches: _listed(batches, width), f"doc_id {id_type}, shingles array<bigint>"), "shingle-sets")

    def verified(pairs: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("left.shingles", "right.shingles"))
        union = F.size("left.shingles") + F.size("right.shingles") - both
        return (pairs.join(sets.alias("left"), F.col("a") == F.col("left.doc_id"))
                .join(sets.alias("right"), F.col("b") == F.col("right.doc_id"))
                .where(both * 100 >= union * percent).select("a", "b"))

    def near(a: str, b: str) -> Column:
        return F.least(a, b) * 100 >= F.greatest(a, b) * percent

    firsts = materialize(shared.groupBy("key").agg(F.min(F.struct("class_id", "n_shingles")).alias("first")), "first-sets")
    best = (shared.join(firsts, "key")
            .where((F.col("class_id") != F.col("first.class_id")) & near("n_shingles", "first.n_shingles"))
            .groupBy(F.col("class_id").alias("a"), F.col("first.class_id").alias("b")).count()
            .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))
    links = materialize(verified(best), "shingle-links")

    groups = connected_components(links)
    placed = materialize(shared.join(groups, F.col("class_id") == F.col("id"), "left").select(
        "key", "class_id", "n_shingles", F.coalesce("component", "class_id").alias("component")), "placed-keys")
    split = materialize(placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                        .where("low != high").select("key"), "open-key-list")
    sketches = indexed.join(placed.join(split, "key").select(F.col("class_id").alias("doc_id")).distinct(), "doc_id").select(
        F.col("doc_id").alias("class_id"), *(F.get("sketch", F.lit(i)).alias(f"s{i}") for i in range(SKETCH)))
    before = Window.partitionBy("class_id").orderBy("key").rowsBetween(-LOOK_BACK, -1)
    open_keys = materialize(placed.join(split, "key").withColumn("before", F.collect_list("key").over(before))
                            .join(sketches, "class_id"), "open-keys")
    left, right = open_keys.alias("l"), open_keys.alias("r")
    differ = reduce(add, (F.bit_count(F.col(f"l.s{i}").bitwiseXOR(F.col(f"r.s{i}"))) for i in range(SKETCH)))
    may_differ = (F.col("l.n_shingles") + F.col("r.n_shingles")) * (100 - percent) / (100 + percent)
    rest = (left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.class_id") < F.col("r.class_id"))
                      & (F.col("l.component") != F.col("r.component")) & near("l.n_shingles", "r.n_shingles")
                      & (differ <= may_differ) & ~F.arrays_overlap("l.before", "r.before"))
            .select(F.col("l.class_id").alias("a"), F.col("r.class_id").alias("b")).distinct()
            .join(best, ["a", "b"], "left_anti"))
    groups = connected_components(links.union(verified(rest)))
    discard(indexed, classes, shared, firsts, sets, links, placed, split, open_keys)
    return (members.join(groups, F.col("class_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id")))


def _listed(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in row_slices(batch, "text"):
            hashes, offsets = _sets(part.column("text"), width)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))], ["doc_id", "shingles"])
