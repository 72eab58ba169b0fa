"""Byte-level BPE encoding and decoding of whole text columns.

Distinct pieces of the split pattern are encoded together: pieces of similar
length form a padded matrix of token ids, and in every round each row merges its
leftmost pair of lowest rank. Rows that have no pair left drop out of the matrix.
Only the two pairs beside a merge are looked up again, in a hash table of all
pairs that join into a token.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cinerate.llm.text_arrays import row_slices

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CACHED_PIECES = 400_000
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128)
ROWS = 20_000
NO_PAIR = np.int32(np.iinfo(np.int32).max)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of base64 tokens and ranks, one pair a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Hash table from two adjacent token ids to the id of the token they join into."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, np.int32)
        slots = self._slots(keys)
        while len(keys):  # each free slot takes one of its keys; the others try the next slot
            _, first = np.unique(slots, return_index=True)
            first = first[self.keys[slots[first]] == -1]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joined token of each pair, or ``NO_PAIR``. Negative ids are padding."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.values[slots], NO_PAIR)
        open_at = np.flatnonzero((found != keys) & (found != -1))
        while len(open_at):
            slots[open_at] = (slots[open_at] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_at]]
            hit = found == keys[open_at]
            out[open_at[hit]] = self.values[slots[open_at[hit]]]
            open_at = open_at[~hit & (found != -1)]
        return out


class ByteTokens:
    """Encoder and decoder for one rank file, with a bounded cache of encoded pieces."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        ranks = read_ranks(path)
        self.table = PairTable(ranks)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def _encode_matrix(self, pieces: list[bytes], width: int) -> list[bytes]:
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        place = np.arange(width)
        ids = np.where(place < size[:, None], self.single[raw], np.int32(-1))
        pairs = np.full(ids.shape, NO_PAIR, np.int32)
        pairs[:, :-1] = self.table.joined(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width - 1)
        out: list[bytes] = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = pairs.argmin(axis=1)
            lowest = pairs[np.arange(len(rows)), at]
            over = lowest == NO_PAIR
            if over.any():
                for row, done in zip(rows[over].tolist(), ids[over], strict=True):
                    out[row] = done[done >= 0].astype("<u4").tobytes()
                rows, ids, pairs, at, lowest = (x[~over] for x in (rows, ids, pairs, at, lowest))
                if not len(rows):
                    break
            every = np.arange(len(rows))
            after = place[:-1] > at[:, None]
            ids[:, :-1] = np.where(after, ids[:, 1:], ids[:, :-1])
            pairs[:, :-1] = np.where(after, pairs[:, 1:], pairs[:, :-1])
            ids[:, -1], pairs[:, -1] = -1, NO_PAIR
            ids[every, at] = lowest
            right = np.minimum(at + 1, width - 1)
            pairs[every, at] = np.where(at + 1 < width, self.table.joined(lowest, ids[every, right]), NO_PAIR)
            left = np.flatnonzero(at > 0)
            pairs[left, at[left] - 1] = self.table.joined(ids[left, at[left] - 1], lowest[left])
        return out

    def _encode_long(self, piece: bytes) -> bytes:
        """One piece too long for a matrix: the same merges in the same order, from a heap."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pairs = self.table.pairs
        heap = [(rank, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1)
                if (rank := pairs.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (new := pairs.get(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(heap, (new, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _learn(self, pieces: Iterable[str]) -> None:
        by_width: dict[int, list[tuple[str, bytes]]] = {w: [] for w in WIDTHS}
        for text in pieces:
            raw = text.encode("utf-8", "surrogatepass")
            width = next((w for w in WIDTHS if len(raw) <= w), None)
            if width is None:
                self.known[text] = self._encode_long(raw)
            else:
                by_width[width].append((text, raw))
        for width, own in by_width.items():
            for i in range(0, len(own), ROWS):
                part = own[i:i + ROWS]
                found = self._encode_matrix([raw for _, raw in part], width)
                self.known.update(zip((text for text, _ in part), found, strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, special tokens' strings being ordinary text."""
        pieces = [self.pieces(text) for text in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        self._learn(set().union(*pieces).difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<u4") for own in pieces]

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=1)
def _tokens(path: str) -> ByteTokens:
    return ByteTokens(path)


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode the whole text of each row of ``docs`` (doc_id, text) and decode it again.

    Returns doc_id, ``ids`` (array<int>) and ``decoded`` (the bytes that the ids
    stand for), one row per input row. A null text counts as empty and has no ids.
    Other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(rank_file)
        for batch in batches:
            for part in row_slices(batch, "text", 1 << 20):
                ids = tokens.encode([text or "" for text in part.column("text").to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                             pa.array(np.concatenate(ids).astype(np.int32))),
                    pa.array([tokens.decode(own.tolist()) for own in ids], pa.binary())],
                    ["doc_id", "ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>, decoded binary")
