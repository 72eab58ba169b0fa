"""Toxicity scores that don't hinge on which group a text mentions.

A logistic model over words and word beginnings. For every labelled document that
names a group, a copy with the identity terms swapped is scored too, and the fit
pays for each change of score between the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.llm.labelled import constant_bias, labelled_sample
from cinerate.llm.text_arrays import byte_sums, hash_words, mix, row_slices, text_bytes, word_spans
from cinerate.session import materialize

# Terms that name a group; each is swapped with the next one of its line
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"), ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("black", "white", "asian", "latino"), ("immigrants", "natives", "refugees"),
    ("disabled", "blind", "deaf"), ("old", "young"),
)
BEGINNINGS = (4, 5, 6)
_ENDING = np.uint64((1 << 18) - 1)


def _word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of each word without punctuation at its ends, and of its first bytes."""
    sums = byte_sums(data, starts)
    return [hash_words(sums, starts, ends),
            *(mix(hash_words(sums, starts, ends, n) + np.uint64(n)) for n in BEGINNINGS)]


def _letters_only(column: pa.Array) -> pa.Array:
    """The texts with ASCII punctuation as spaces, so that it doesn't change a word's hash."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    data, offsets = text_bytes(column)
    table = np.arange(256, dtype=np.uint8)
    table[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32
    return pa.Array.from_buffers(pa.large_string(), len(column),
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(table[data])])


def row_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and feature hash, for every feature of every word."""
    data, offsets = text_bytes(_letters_only(column))
    starts, ends, of_row = word_spans(data, offsets)
    row = np.repeat(np.arange(len(column)), np.diff(of_row))
    found = _word_features(data, starts, ends)
    return np.tile(row, len(found)), np.concatenate(found)


def _distinct(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def _swapped(column: pa.Array) -> pa.Array:
    """The texts with each identity term replaced by the next one of its kind."""
    following = {a: b for terms in IDENTITY_TERMS for a, b in zip(terms, terms[1:] + terms[:1], strict=True)}
    return pa.array([" ".join(following.get(word.lower(), word) for word in text.split())
                     for text in _letters_only(column).to_pylist()], pa.large_string())


@dataclass(frozen=True)
class ToxicityModel:
    """Features in ascending order of their hash, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _endings(self) -> np.ndarray:
        """Whether some feature's hash ends in these bits."""
        known = np.zeros(int(_ENDING) + 1, bool)
        known[self.features & _ENDING] = True
        return known

    def matches(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Row number and feature number, once for each feature that a text has."""
        row, value = row_features(column)
        if not len(self.features) or not len(row):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        maybe = self._endings[value & _ENDING]  # few others pass; only these are searched for
        row, value = row[maybe], value[maybe]
        at = np.minimum(np.searchsorted(self.features, value), len(self.features) - 1)
        hit = self.features[at] == value
        return _distinct(row[hit], at[hit])

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        row, at = self.matches(column)
        total = self.bias + np.bincount(row, self.weights[at], len(column))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit_weights(rows: list[set[int]], label: np.ndarray, swapped: list[set[int]], n_features: int,
                penalty: float = 1e-5, swap_penalty: float = 1.0, steps: int = 500) -> tuple[np.ndarray, float]:
    """Logistic weights, none below zero, that change little between a text and its swapped copy.

    ``rows`` and ``swapped`` hold the features of each labelled text and of its copy.
    Accelerated projected gradient steps, each weight's step bounded by its own curvature.
    """
    n = len(rows)
    row = np.repeat(np.arange(n), [len(x) for x in rows])
    at = np.array([f for x in rows for f in x], np.int64)
    gone = [(i, f, 1.0) for i, (a, b) in enumerate(zip(rows, swapped, strict=True)) for f in a - b]
    come = [(i, f, -1.0) for i, (a, b) in enumerate(zip(rows, swapped, strict=True)) for f in b - a]
    change = np.array(gone + come, np.float64).reshape(-1, 3)
    pair, moved, sign = change[:, 0].astype(np.int64), change[:, 1].astype(np.int64), change[:, 2]
    pairs = max(len(set(pair.tolist())), 1)

    size = np.bincount(row, minlength=n) + 1
    curve = np.append(np.bincount(at, 0.25 * size[row] / n, n_features), 0.25 * size.mean()) + penalty
    curve[:-1] += swap_penalty * np.bincount(moved, np.bincount(pair, minlength=n)[pair] / pairs, n_features)
    w = np.zeros(n_features + 1)
    look, momentum = w.copy(), 1.0
    for _ in range(steps):
        total = look[-1] + np.bincount(row, look[at], n)
        pull = (1 / (1 + np.exp(-np.clip(total, -500, 500))) - label) / n
        slope = np.append(np.bincount(at, pull[row], n_features) + penalty * look[:-1], pull.sum())
        shift = np.bincount(pair, sign * look[moved], n)
        slope[:-1] += swap_penalty * np.bincount(moved, sign * shift[pair] / pairs, n_features)
        new = look - slope / curve
        new[:-1] = np.maximum(new[:-1], 0)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        look = new + (momentum - 1) / after * (new - w)
        w, momentum = new, after
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000, features: int = 4096,
                 least_docs: int = 5) -> ToxicityModel:
    """Fit the model on at most ``most`` labelled documents; ``labels`` has doc_id and toxic (0 or 1).

    Spark counts in how many toxic and other documents each feature occurs; the
    ``features`` that tell them apart best, of those in ``least_docs`` or more, are used.
    If the sample lacks one of the labels, every text gets the share of toxic documents
    (0 or 1) as its score, and 0.5 if there are no labelled documents.
    """
    sample = materialize(labelled_sample(docs, labels, "toxic", most).select("text", "label"), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                row, value = _distinct(*row_features(part.column("text")))
                toxic = part.column("label").to_numpy()[row]
                value, at = np.unique(value, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), pa.array(np.bincount(at, minlength=len(value))),
                     pa.array(np.bincount(at, toxic, len(value)).astype(np.int64))], ["feature", "docs", "toxic"])

    sizes = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    if not 0 < sizes["toxic"] < sizes["n"]:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), constant_bias(sizes["toxic"], sizes["n"]))
    base = sizes["toxic"] / sizes["n"]
    lift = (F.col("toxic") + base) / (F.col("docs") + 1) / base
    chosen = (sample.mapInArrow(count, "feature bigint, docs bigint, toxic bigint")
              .groupBy("feature").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
              .where((F.col("docs") >= least_docs) & (lift > 2))
              .orderBy((F.col("toxic") * F.log(lift)).desc(), "feature").limit(features)
              .select("feature").toArrow().column("feature").to_numpy())
    terms = row_features(pa.array([term for kind in IDENTITY_TERMS for term in kind]))[1]
    chosen = np.unique(np.append(chosen.astype(np.int64).view(np.uint64), terms))
    model = ToxicityModel(chosen, np.zeros(len(chosen)), 0.0)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                own = []
                for column in (part.column("text"), _swapped(part.column("text"))):
                    row, at = model.matches(column)
                    own.append(np.split(at, np.searchsorted(row, np.arange(1, part.num_rows))))
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), *(pa.array(x, pa.list_(pa.int64())) for x in own)],
                    ["label", "own", "swapped"])

    rows = sample.mapInArrow(find, "label int, own array<bigint>, swapped array<bigint>").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["label"], r["own"], r["swapped"]))  # the same sums whatever order they came in
    weights, bias = fit_weights([set(r["own"]) for r in rows], np.array([r["label"] for r in rows]),
                                [set(r["swapped"]) for r in rows], len(chosen))
    return ToxicityModel(chosen[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is more likely toxic) of every whole text of ``docs``.

    A null or empty text has the score of a text without any known feature. Other
    columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.score(part.column("text")))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns.

    A model without features can't tell texts apart, so it drops none.
    """
    if not len(model.features):
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                yield part.filter(pa.array(model.score(part.column("text")) < threshold))

    return docs.mapInArrow(run, docs.schema)
