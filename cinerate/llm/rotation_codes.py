"""Binary codes for vectors from a learned rotation (iterative quantisation)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_BITS = 16


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the usable rows that have an id."""
    return vectors.select("vec_id", "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())


def vector_lengths(rows: DataFrame) -> list[int]:
    """The lengths of the vectors, or 0 alone without rows; only vectors of one length can be compared."""
    return sorted(r["n"] for r in rows.select(F.size("embedding").alias("n")).distinct().collect()) or [0]


def of_length(rows: DataFrame, length: int) -> DataFrame:
    return rows.where(F.size("embedding") == length)


@dataclass(frozen=True)
class RotationCodes:
    """Mean of the vectors and one projection onto code bits per learned rotation."""

    mean: np.ndarray
    projections: tuple[np.ndarray, ...]

    def parts(self, x: np.ndarray) -> np.ndarray:
        """The codes of each row of ``x``, cut into substrings of ``PART_BITS`` bits."""
        out = []
        for projection in self.projections:
            bits = (x - self.mean) @ projection > 0
            bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % PART_BITS)))
            out.append(np.packbits(bits, axis=1).view(">u2").astype(np.uint16))
        return np.hstack(out)


def learn_codes(vectors: DataFrame, rotations: int = 1, most: int = 10_000, bits: int = 64,
                steps: int = 30) -> RotationCodes:
    """Learn the codes from at most ``most`` vectors, chosen by a hash of their id.

    Each of the ``rotations`` starts from another random one and alternates between
    the nearest binary codes and the rotation that fits them best, over the leading
    principal directions.
    """
    rows = (vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).select("embedding").toArrow()
            .column("embedding"))
    x = np.array(rows.to_pylist(), np.float64) if len(rows) else np.zeros((0, 1))
    x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    mean = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
    _, directions = np.linalg.eigh((x - mean).T @ (x - mean))
    leading = directions[:, ::-1][:, :bits]
    v = (x - mean) @ leading
    projections = []
    for seed in range(rotations):
        rotation, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((v.shape[1], v.shape[1])))
        for _ in range(steps):
            left, _, right = np.linalg.svd(v.T @ np.where(v @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        projections.append(leading @ rotation)
    return RotationCodes(mean, tuple(projections))
