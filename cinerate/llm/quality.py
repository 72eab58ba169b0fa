"""Quality scores from a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinerate.llm.labelled import constant_bias, labelled_sample
from cinerate.llm.text_arrays import byte_sums, hash_words, row_slices, text_bytes, word_spans

_PRINTABLE = np.arange(256)
_CLASSES = {
    "upper": (_PRINTABLE >= ord("A")) & (_PRINTABLE <= ord("Z")),
    "lower": (_PRINTABLE >= ord("a")) & (_PRINTABLE <= ord("z")),
    "digit": (_PRINTABLE >= ord("0")) & (_PRINTABLE <= ord("9")),
    "stop": np.isin(_PRINTABLE, [ord(c) for c in ".,;:?'\""]),
    "symbol": np.isin(_PRINTABLE, [ord(c) for c in "!#$%&()*+-/<=>@[\\]^_`{|}~"]),
    "line": _PRINTABLE == ord("\n"),
}


def _log_odds(part: np.ndarray, whole: np.ndarray, prior: float = 0.5) -> np.ndarray:
    return np.log((part + prior) / (np.maximum(whole - part, 0) + prior))


def document_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text: character classes, word shapes and repetition.

    Shares become log odds with a pseudo-count of one half, so that a short text
    lies near the middle and an empty or null one has defined values.
    """
    data, offsets = text_bytes(column)
    starts, ends, of_row = word_spans(data, offsets)
    size, words = np.diff(offsets), np.diff(of_row)

    def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0.0, np.cumsum(values, dtype=np.float64))[bounds])

    count = {name: per_row(own[data], offsets) for name, own in _CLASSES.items()}
    hashes = hash_words(byte_sums(data, starts), starts, ends)
    row = np.repeat(np.arange(len(size)), words)
    order = np.lexsort((hashes, row))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(row[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    length = np.minimum(ends - starts, 64).astype(np.float64)
    mean = per_row(length, of_row) / np.maximum(words, 1)
    spread = np.sqrt(np.maximum(per_row(length**2, of_row) / np.maximum(words, 1) - mean**2, 0))
    last = data[np.maximum(ends - 1, 0)] if len(ends) else np.zeros(0, np.uint8)
    marked = (_CLASSES["stop"] | _CLASSES["symbol"])[last]
    single = _CLASSES["symbol"][last] & (ends - starts == 1)
    return np.column_stack([
        np.log1p(words),
        _log_odds(count["upper"], count["upper"] + count["lower"]),
        _log_odds(count["digit"], size),
        _log_odds(count["stop"], size),
        _log_odds(count["symbol"], size),
        _log_odds(count["line"], words),
        _log_odds(per_row(new[np.argsort(order)], of_row), words),
        _log_odds(per_row(again, of_row), words),
        _log_odds(per_row(marked, of_row), words),
        _log_odds(per_row(single, of_row), words),
        np.log1p(mean), np.log1p(spread),
    ])


@dataclass(frozen=True)
class QualityModel:
    """Class means with Cholesky factors of their precision, and the calibration of the score."""

    centre: np.ndarray
    scale: np.ndarray
    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    slope: float
    bias: float

    def log_ratio(self, statistics: np.ndarray) -> np.ndarray:
        """Log density of the good class less that of the bad one."""
        x = np.clip((statistics - self.centre) / self.scale, -8, 8)
        density = [np.log(np.diag(factor)).sum() - 0.5 * (((x - mean) @ factor) ** 2).sum(axis=1)
                   for mean, factor in zip(self.means, self.factors, strict=True)]
        return density[1] - density[0]

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.log_ratio(statistics) + self.bias, -500, 500)))


def fit_discriminant(statistics: np.ndarray, label: np.ndarray, shrinkage: float = 0.1) -> QualityModel:
    """Fit both classes; each covariance is drawn towards a multiple of the identity by ``shrinkage``.

    The log-density difference is scaled by a one-dimensional logistic fit, as
    statistics that depend on each other would otherwise make it too sure. Without both
    labels the score is the share of label 1 for every text, and 0.5 without any label.
    """
    if len(set(label.tolist())) < 2:
        n = statistics.shape[1]
        return QualityModel(np.zeros(n), np.ones(n), (np.zeros(n),) * 2, (np.eye(n),) * 2, 0.0,
                            constant_bias(int(label.sum()), len(label)))
    centre, scale = statistics.mean(axis=0), statistics.std(axis=0) + 1e-6
    x = np.clip((statistics - centre) / scale, -8, 8)
    means, factors = [], []
    for k in (0, 1):
        own = x[label == k]
        spread = np.cov(own, rowvar=False, bias=True)
        size = np.trace(spread) / len(spread)
        shrunk = (1 - shrinkage) * spread + shrinkage * max(size, 1e-3) * np.eye(len(spread))
        means.append(own.mean(axis=0))
        factors.append(np.linalg.cholesky(np.linalg.inv(shrunk)))
    raw = QualityModel(centre, scale, tuple(means), tuple(factors), 1.0, 0.0)
    z = np.clip(raw.log_ratio(statistics), -50, 50)
    design, weights = np.column_stack([z, np.ones(len(z))]), np.array([0.1, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (p - label) + 1e-2 * weights
        weights = weights - np.linalg.solve(
            (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), slope)
    return QualityModel(centre, scale, tuple(means), tuple(factors), float(max(weights[0], 1e-3)), float(weights[1]))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> QualityModel:
    """Fit the model on at most ``most`` labelled documents; ``labels`` has doc_id and quality (0 or 1).

    If the sample lacks one of the labels, every text gets the share of good documents
    (0 or 1) as its score, and 0.5 if there are no labelled documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                found = pa.array(list(document_statistics(part.column("text"))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("label"), found], ["label", "statistics"])

    rows = (labelled_sample(docs, labels, "quality", most).select("text", "label")
            .mapInArrow(run, "label int, statistics array<double>").toArrow())
    width = document_statistics(pa.array([""])).shape[1]
    statistics = np.array(rows.column("statistics").to_pylist(), np.float64).reshape(-1, width)
    label = rows.column("label").to_numpy()
    order = np.lexsort((*statistics.T, label))  # the same sums whatever order the rows came in
    return fit_discriminant(statistics[order], label[order])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is better) of every whole text of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                score = model.score(document_statistics(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")
