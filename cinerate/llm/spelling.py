"""Group spelling variants: words that differ in one letter, under the most common form.

One edit changes a word's letter counts by a squared distance of at most two: one for an
inserted or deleted letter, two for a replaced one. Matrix products of letter counts give
these distances for many pairs of words at once. To keep most pairs apart, the letters
are dealt into groups. An edit touches the counts of at most two groups, so words one
edit apart agree in all the others, and each word is compared only with those that share
its letters in all groups but two. Pairs near enough, of equal or adjacent lengths, are
then checked letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.llm.line_dedup import LETTERS
from cinerate.llm.text_arrays import mix, text_bytes
from cinerate.session import discard, materialize

WORD = r"([A-Za-zÀ-ÿ]+)"
GROUPS = 5
LEFT_OUT = list(combinations(range(GROUPS), 2))
COMMON = "enatiorhsucldgbfmwypvkzjxq"  # dealt back and forth, so that each group holds about as much text
BLOCK_ROWS = 128
TILE_ROWS = 2048
BUCKET_ROWS = 16384
CHECK_BYTES = 1 << 22

_GROUP = np.arange(256) % GROUPS
_GROUP[list(COMMON.encode())] = [i % GROUPS if i // GROUPS % 2 == 0 else GROUPS - 1 - i % GROUPS
                                 for i in range(len(COMMON))]
_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def words_of(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in ``docs`` (doc_id, text) as one row doc_id, word, with A-Z as a-z.

    A null text has none.
    """
    run = F.col("run")
    word = F.when(F.octet_length(run) == F.length(run), F.lower(run)).otherwise(
        F.translate(run, LETTERS, LETTERS.lower()))
    return (docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(1))).alias("run"))
            .select("doc_id", word.alias("word")))


class Letters:
    """Words as bytes, one per letter, with a hash of each word's letters in every group."""

    def __init__(self, words: pa.Array):
        utf8, offsets = text_bytes(words)
        # two-byte letters become one byte: the lead byte C3 moves the second one up by 64
        second = np.append(False, utf8[:-1] == 0xC3)[:len(utf8)]
        kept = utf8 != 0xC3
        self.data = (utf8 + np.where(second, 64, 0).astype(np.uint8))[kept]
        self.starts = np.append(0, np.cumsum(kept))[offsets]
        self.lengths = np.diff(self.starts)
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.sums = np.zeros((len(words), GROUPS), np.uint64)
        np.add.at(self.sums, (self.word, _GROUP[self.data]), _VALUE[self.data])

    def keys(self) -> np.ndarray:
        """Per word and pair of groups, a hash of the letters in all other groups."""
        out = np.empty((len(self.sums), len(LEFT_OUT)), np.uint64)
        for c, pair in enumerate(LEFT_OUT):
            key = np.full(len(self.sums), c, np.uint64)
            for g in set(range(GROUPS)) - set(pair):
                key = mix(key + self.sums[:, g])
            out[:, c] = key
        return out.view(np.int64)

    def counts(self, start: int, end: int) -> np.ndarray:
        """Letter counts of the words from ``start`` to ``end``, without letters that none of them has."""
        at = slice(self.starts[start], self.starts[end])
        used, column = np.unique(self.data[at], return_inverse=True)
        cells = (self.word[at] - start) * len(used) + column
        exact = np.float32 if self.lengths[start:end].max(initial=0) < 4096 else np.float64
        return np.bincount(cells, minlength=(end - start) * len(used)).reshape(end - start, len(used)).astype(exact)

    def padded(self, words: np.ndarray, width: int, right: bool) -> np.ndarray:
        """The letters of some words in rows of ``width``, zeros after or (``right``) before them."""
        place = np.arange(width) - (width - self.lengths[words, None] if right else 0)
        inside = (place >= 0) & (place < self.lengths[words, None])
        return np.where(inside, self.data[np.where(inside, self.starts[words, None] + place, 0)], 0)

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each word ``a`` becomes ``b``, as long or one letter longer, by one edit."""
        out = np.zeros(len(a), bool)
        order = np.argsort(self.lengths[b], kind="stable")
        sizes = np.cumsum(self.lengths[b][order]) // CHECK_BYTES
        for part in np.split(order, np.flatnonzero(np.diff(sizes)) + 1):
            if len(part):
                width = int(self.lengths[b[part]].max())
                same_start = self.padded(a[part], width, False) == self.padded(b[part], width, False)
                same_end = self.padded(a[part], width, True) == self.padded(b[part], width, True)
                ahead = np.logical_and.accumulate(same_start, axis=1).sum(axis=1)
                behind = np.logical_and.accumulate(same_end[:, ::-1], axis=1).sum(axis=1)
                out[part] = ahead + behind >= self.lengths[b[part]] - 1
        return out


def _near_pairs(letters: Letters, left: tuple[int, int], right: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs between two runs of words whose letter counts and lengths allow for one edit."""
    start, end = min(left[0], right[0]), max(left[1], right[1])
    counts = letters.counts(start, end)
    squares = (counts * counts).sum(axis=1)
    a, b = (slice(run[0] - start, run[1] - start) for run in (left, right))
    distance = squares[a, None] + squares[None, b] - 2 * (counts[a] @ counts[b].T)
    i, j = np.nonzero((distance > 0) & (distance <= 2))
    i, j = i + left[0], j + right[0]
    apart = letters.lengths[j] - letters.lengths[i]
    # the shorter word comes first; of equal ones, the first
    fitting = (apart == 1) | ((apart == 0) & (i < j)) | ((apart == -1) if left != right else False)
    i, j, apart = i[fitting], j[fitting], apart[fitting]
    return np.where(apart < 0, j, i), np.where(apart < 0, i, j)


def _blocks(keys: np.ndarray) -> Iterator[tuple[tuple[int, int], tuple[int, int]]]:
    """Pairs of row runs that cover every two rows of equal key; ``keys`` are sorted."""
    bounds = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
    start = 0
    while start < len(keys):
        end = int(bounds[np.searchsorted(bounds, start + BLOCK_ROWS, "right") - 1])
        if end > start:  # whole keys, compared together
            yield (start, end), (start, end)
        else:  # one large key, in squares
            end = int(bounds[np.searchsorted(bounds, start, "right")])
            cuts = [*range(start, end, 8 * BLOCK_ROWS), end]
            runs = list(zip(cuts[:-1], cuts[1:], strict=True))
            yield from ((a, b) for n, a in enumerate(runs) for b in runs[n:])
        start = end


def _compare(bucket: pa.Table) -> pa.Table:
    """Pairs of words one edit apart among the rows (word, key, pair, tile, home) that share a cell.

    A pair that agrees in more groups than it must is listed by the first of its keys only.
    """
    bucket = bucket.sort_by([("key", "ascending"), ("tile", "ascending")])
    words = bucket.column("word").combine_chunks()
    letters = Letters(words)
    key, tile, home, pair = (bucket.column(c).to_numpy() for c in ("key", "tile", "home", "pair"))
    cell = np.cumsum(np.append(True, (key[1:] != key[:-1]) | (tile[1:] != tile[:-1])))[:len(key)]
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for left, right in _blocks(cell):
        i, j = _near_pairs(letters, left, right)
        differ = letters.sums[i] != letters.sums[j]
        listed = np.full(len(i), -1)
        for c in reversed(range(len(LEFT_OUT))):
            others = [g for g in range(GROUPS) if g not in LEFT_OUT[c]]
            listed[~differ[:, others].any(axis=1)] = c
        # in a cell of two tiles, pairs within one tile belong to that tile's own cell
        crossing = (home[i] != home[j]) | (home[i] * (1 << 20) + home[i] == tile[i])
        kept = (cell[i] == cell[j]) & (listed == pair[i]) & crossing
        first.append(i[kept])
        second.append(j[kept])
    a, b = np.concatenate(first), np.concatenate(second)
    edited = letters.one_edit(a, b)
    return pa.table({"a": words.take(pa.array(a[edited])), "b": words.take(pa.array(b[edited]))})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct ``word`` values that one inserted, deleted or replaced letter turns into each other.

    Returns each pair once, as a and b. Words must consist of Latin letters up to
    U+00FF. Keys that many words share are cut into tiles, compared two by two.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = Letters(batch.column("word")).keys()
            n = len(LEFT_OUT)
            yield pa.record_batch({"word": batch.column("word").take(pa.array(np.repeat(np.arange(len(keys)), n))),
                                   "key": keys.ravel(), "pair": np.tile(np.arange(n, dtype=np.int32), len(keys))})

    rows = materialize(words.select("word").distinct().mapInArrow(keyed, "word string, key bigint, pair int"),
                       "word-keys")
    shared = materialize(rows.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > 1)
                         .select("key", F.ceil(F.col("n") / TILE_ROWS).cast("bigint").alias("tiles")), "shared-keys")
    home = F.pmod(F.xxhash64("word"), F.col("tiles"))
    tile = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1), lambda t:
                       F.least(t, F.col("home")) * (1 << 20) + F.greatest(t, F.col("home")))
    buckets = max(1, rows.count() // BUCKET_ROWS)
    tiled = (rows.join(shared, "key").withColumn("home", home)
             .select("word", "key", "pair", "home", F.explode(tile).alias("tile"))
             .withColumn("bucket", F.pmod(F.xxhash64("key", "tile"), F.lit(buckets))))
    pairs = materialize(tiled.groupBy("bucket").applyInArrow(
        lambda bucket: _compare(bucket), "a string, b string"), "near-words")
    discard(rows, shared)
    return pairs


def spelling_variants(words: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Link every word to its most common near word, and follow these links to a root.

    ``words`` has one row per occurrence in ``word``, as ``words_of`` returns them. Words
    of at least ``min_chars`` letters and ``min_count`` occurrences take part; null and
    empty ones don't. Two words are near if they differ in exactly one inserted, deleted
    or replaced letter. A word's ``form`` is its near word of the most occurrences (ties:
    the first in code-point order), if these are at least ``ratio`` (2 or more) times its
    own, else null. Returns word, n, n_near, form, form_n and root, one row per word;
    other columns are left out.
    """
    counted = materialize(words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
                          .where(F.col("n") >= min_count), "word-counts")
    pairs = near_words(counted)
    both = pairs.union(pairs.select("b", "a"))
    best = (both.join(counted.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b").groupBy("a")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("n"), F.col("b"))).alias("best")))
    form_n = -F.col("best.n")
    common = form_n >= ratio * F.col("n")
    formed = materialize(
        counted.join(best.withColumnRenamed("a", "word"), "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                F.when(common, F.col("best.b")).alias("form"), F.when(common, form_n).alias("form_n")), "word-forms")
    # every step doubles the distance that a link spans; counts at least double along a chain, so few are needed
    links = materialize(formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(links.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        discard(links)
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return (formed.join(links, "word", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
