"""Pack tokenised documents into as few fixed-length sequences as best fit finds.

Which bin best-fit decreasing gives a piece depends only on how many pieces there
are of every length. So the packing of any number of documents is worked out on
the length histogram (at most ``capacity`` entries): equal pieces that go into
equally filled sequences are placed as one run. The placement of run after run is
a table whose size is bounded by the capacity, not by the corpus, and each piece
finds its own sequence from its length and its number among the pieces of that
length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerate.llm.text_arrays import row_slices, text_bytes, word_spans
from cinerate.session import materialize

CACHED_WORDS = 250_000

_SMALL = bytes(range(256)).lower()
_SPACE = b" \t\n\x0b\f\r"
_LETTER = np.isin(np.arange(256), [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])
_MARK = np.isin(np.arange(256), [ord(c) for c in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"])


class WordTokens:
    """Token ids of whole texts, each distinct word encoded once.

    For tokenizers whose tokens never span white space, nor a letter and a punctuation
    mark beside it, and that ignore the case of A-Z, as those of the ``word_bpe`` kind.
    An apostrophe stays with its word, as it can be part of a contraction.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column, and the rows' offsets in them."""
        data, offsets = text_bytes(column)
        letter, mark = _LETTER[data], _MARK[data]
        cuts = np.flatnonzero(letter[:-1] & mark[1:] | mark[:-1] & letter[1:]) + 1
        starts, ends, of_row = word_spans(data, offsets, cuts)
        # words lie one after another once white space is gone
        raw, bounds = data.tobytes().translate(_SMALL, _SPACE), np.append(0, np.cumsum(ends - starts))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
        words = words.dictionary_encode()
        keys, at = words.dictionary.to_pylist(), words.indices.to_numpy()
        if len(self.known) > CACHED_WORDS:  # words in use move on to the new cache, the others go with the next change
            self.known, self.older = {}, self.known
        parts = [self.known.get(k) or self.older.get(k) for k in keys]
        new = [n for n, part in enumerate(parts) if part is None]
        texts = [keys[n].decode("utf-8", "replace") for n in new]
        for n, found in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            parts[n] = array("I", found.ids).tobytes()
        self.known.update(zip(keys, parts, strict=True))
        ids = np.frombuffer(b"".join(parts), "<u4")
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        size = sizes[at]
        end = np.cumsum(size)
        source = np.arange(end[-1] if len(end) else 0) + np.repeat((np.cumsum(sizes) - sizes)[at] - end + size, size)
        return ids[source], np.append(0, end)[of_row]


@lru_cache(maxsize=1)
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def _cut(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int,
         keep_ids: bool) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    seen = [0] * (capacity + 1)
    tokens = _tokens(path)
    for batch in batches:
        for part in row_slices(batch, "text"):
            ids, offsets = tokens.encode(part.column("text"))
            row, piece, length, number, content = [], [], [], [], []
            for i in range(part.num_rows):
                own = np.append(ids[offsets[i]:offsets[i + 1]], np.uint32(end_id)).astype("<u4")
                for k, start in enumerate(range(0, len(own), capacity)):
                    cut = own[start:start + capacity]
                    row.append(i)
                    piece.append(k)
                    length.append(len(cut))
                    number.append(seen[len(cut)])
                    seen[len(cut)] += 1
                    content.append(cut if keep_ids else zlib.crc32(cut))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                pa.array(length, pa.int64()), pa.array([task] * len(row), pa.int64()), pa.array(number, pa.int64()),
                pa.array(content, pa.list_(pa.int32()) if keep_ids else pa.int64())],
                ["doc_id", "piece", "length", "task", "number", "ids" if keep_ids else "ids_crc32"])


class OpenBins:
    """Runs of equally filled bins under a segment tree over their remaining capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _count(self, left: int, change: int) -> None:
        node = left + self.leaves
        while node:
            self.filled[node] += change
            node //= 2

    def add(self, left: int, first_bin: int, bins: int) -> None:
        """Note ``bins`` bins from ``first_bin`` on, each with ``left`` tokens of room."""
        if bins and left:
            self.runs[left].append((first_bin, bins))
            self._count(left, 1)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove the run with the least room that holds ``length``: room, first bin, bins."""
        node = length + self.leaves
        if not self.filled[node]:
            while node > 1 and (node % 2 or not self.filled[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        left = node - self.leaves
        self._count(left, -1)
        return left, *self.runs[left].pop()


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` pieces of each length.

    Each run (length, number of its first piece, first bin, pieces per bin, offset)
    holds until the next one of its length.
    """
    runs, open_bins, bins = [], OpenBins(capacity), 0
    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            found = open_bins.take(length)
            left, first, n = found or (capacity, bins, -(-(total - placed) // (capacity // length)))
            if not found:
                bins += n
            each = left // length
            runs.append((length, placed, first, each, capacity - left))
            whole, rest = divmod(min(total - placed, each * n), each)
            open_bins.add(left, first + whole + (rest > 0), n - whole - (rest > 0))
            open_bins.add(left - each * length, first, whole)
            if rest:
                open_bins.add(left - rest * length, first + whole, 1)
            placed += whole * each + rest
    return runs


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   keep_ids: bool = True) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences of at most ``capacity`` tokens.

    Every document ends with ``end_id``; only documents longer than ``capacity``
    are cut. One row per piece: doc_id, piece, start (the document's tokens before
    it), length, sequence_id, offset (its place in the sequence), and its ``ids``,
    or their CRC-32 as ``ids_crc32`` when ``keep_ids`` is off. A null or empty text
    is the end token alone; repeated rows are packed as often as they occur; other
    columns are left out.
    """
    spark = docs.sparkSession
    content = "ids array<int>" if keep_ids else "ids_crc32 bigint"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = materialize(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _cut(batches, tokenizer_file, capacity, end_id, keep_ids),
        f"doc_id {id_type}, piece int, length bigint, task bigint, number bigint, {content}"), "packing-pieces")

    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    # as a table of known size, it is broadcast unless it is large itself, and the ids stay where they are
    before = materialize(by_task.select("task", "length", (F.sum("n").over(
        Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before")), "packing-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(best_fit_runs(counts, capacity)), np.int64).reshape(-1, 5)
    plan = spark.sparkContext.broadcast(runs)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, number, first, each, offset = plan.value.T
        starts = np.searchsorted(length, np.arange(capacity + 2))
        wide = int(number.max(initial=0)) + 1
        for batch in batches:
            own, nth = (batch.column(c).to_numpy() for c in ("length", "nth"))
            at = np.searchsorted(length * wide + number, own * wide + np.minimum(nth, wide - 1), "right") - 1
            assert (at >= starts[own]).all()
            along = nth - number[at]
            columns = {c: batch.column(c) for c in batch.schema.names if c != "nth"}
            columns["sequence_id"] = pa.array(first[at] + along // each[at])
            columns["offset"] = pa.array(offset[at] + along % each[at] * own)
            yield pa.RecordBatch.from_pydict(columns)

    return (pieces.join(before, ["task", "length"])
            .select("doc_id", "piece", (F.col("piece").cast("bigint") * capacity).alias("start"), "length",
                    content.split()[0], (F.col("number") + F.col("before")).alias("nth"))
            .mapInArrow(place, f"doc_id {id_type}, piece int, start bigint, length bigint, {content}, "
                               "sequence_id bigint, offset bigint"))
