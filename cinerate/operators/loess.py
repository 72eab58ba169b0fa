"""Local regression (LOESS) as a Spark query.

A series of points ``(x, y)`` -- optionally with a multiplicity ``w`` and group
columns so that many series (resamples, spans) run side by side -- is smoothed
at target positions ``x0``. For each target:

* the bandwidth ``h`` is the distance to its q-th nearest point, counting
  multiplicities, with ``q = floor(span * n)``;
* point weights are ``w * (1 - (|x - x0| / h)^3)^3`` inside ``h`` and 0 beyond;
* the fit is the intercept of the weighted least-squares polynomial of the
  given degree (1 or 2) in ``u = (x - x0) / h``; when that system is singular
  the fit falls back to the weighted mean of the points with positive weight.

Targets outside the range of the points get the extended local fit, not a
clamped value. Points are always an aggregated series (one row per week, so at
most a few thousand per series), which is what makes the target-by-point join
cheap.

The equivalent-kernel weights ``l_j(x0)`` are available for a standard error:
``sum_j l_j(x0)^2`` scales the residual variance into the variance of the fit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SINGULAR_TOL = 1e-10


def _pairs(points: DataFrame, targets: DataFrame,
           group_cols: list[str]) -> tuple[DataFrame, list[str]]:
    keys = list(group_cols)
    if not keys:
        points = points.withColumn("_series", F.lit(0))
        targets = targets.withColumn("_series", F.lit(0))
        keys = ["_series"]
    return targets.join(points, keys), keys


def _bandwidths(pairs: DataFrame, keys: list[str], spans: list[float]) -> DataFrame:
    """Per (series, target, span): h, the q-th smallest distance counting multiplicity."""
    series_n = Window.partitionBy(*keys, "x0")
    nearest = Window.partitionBy(*keys, "x0").orderBy("_ad")
    ranked = (pairs.withColumn("_n", F.sum("_w").over(series_n))
              .withColumn("_cum", F.sum("_w").over(nearest)))
    exprs = [F.min(F.when(F.col("_cum") >= F.floor(F.lit(s) * F.col("_n")), F.col("_ad"))).alias(f"_h{i}")
             for i, s in enumerate(spans)]
    wide = ranked.groupBy(*keys, "x0").agg(*exprs)
    stacked = F.explode(F.array(*[F.struct(F.lit(float(s)).alias("span"), F.col(f"_h{i}").alias("h"))
                                  for i, s in enumerate(spans)]))
    return wide.select(*keys, "x0", stacked.alias("_sh")).select(
        *keys, "x0", F.col("_sh.span").alias("span"), F.col("_sh.h").alias("h"))


def _kernel_weight(ad: Column, h: Column, w: Column) -> Column:
    t = ad / h
    return F.when((h > 0) & (ad < h), w * F.pow(F.lit(1.0) - F.pow(t, 3), 3)).otherwise(F.lit(0.0))


def loess_fit(points: DataFrame, targets: DataFrame, spans: list[float] | float = 0.75,
              degree: int = 1, x: str = "x", y: str = "y", weight: str | None = None,
              target_x: str = "x0", group_cols: list[str] | tuple = (),
              with_kernel: bool = False) -> DataFrame:
    """Evaluate the LOESS curve of each series at each target.

    ``points``: group columns, ``x``, ``y`` and optionally ``weight`` (a
    multiplicity, 1 when absent); one row per distinct x in a series.
    ``targets``: group columns and ``target_x``.
    Returns group columns, ``target_x``, ``span``, ``fit`` and, with
    ``with_kernel``, ``kernel_ss`` = sum of squared equivalent-kernel weights.
    """
    if degree not in (1, 2):
        raise ValueError("degree must be 1 or 2")
    span_list = [float(spans)] if isinstance(spans, (int, float)) else [float(s) for s in spans]
    group_cols = list(group_cols)
    pts = points.select(*group_cols, F.col(x).cast("double").alias("_x"),
                        F.col(y).cast("double").alias("_y"),
                        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"))
    tgs = targets.select(*group_cols, F.col(target_x).cast("double").alias("x0")).distinct()
    pairs, keys = _pairs(pts, tgs, group_cols)
    pairs = pairs.withColumn("_ad", F.abs(F.col("_x") - F.col("x0")))
    bands = _bandwidths(pairs, keys, span_list)
    weighted = (pairs.join(bands, [*keys, "x0"])
                .withColumn("_k", _kernel_weight(F.col("_ad"), F.col("h"), F.col("_w")))
                .withColumn("_u", F.when(F.col("h") > 0, (F.col("_x") - F.col("x0")) / F.col("h"))
                            .otherwise(F.lit(0.0))))
    k, u, yy = F.col("_k"), F.col("_u"), F.col("_y")
    moments = [F.sum(k).alias("S0"), F.sum(k * u).alias("S1"), F.sum(k * u * u).alias("S2"),
               F.sum(k * yy).alias("T0"), F.sum(k * u * yy).alias("T1"),
               F.count(F.when(k > 0, 1)).alias("n_pos")]
    if degree == 2:
        moments += [F.sum(k * u * u * u).alias("S3"), F.sum(k * u * u * u * u).alias("S4"),
                    F.sum(k * u * u * yy).alias("T2")]
    m = weighted.groupBy(*keys, "x0", "span").agg(*moments)
    S0, S1, S2, T0, T1 = (F.col(c) for c in ("S0", "S1", "S2", "T0", "T1"))
    if degree == 1:
        det = S0 * S2 - S1 * S1
        # First row of the inverse normal matrix, times det.
        ca, cb, cc = S2, -S1, F.lit(0.0)
        scale = S0 * S0
    else:
        S3, S4 = F.col("S3"), F.col("S4")
        ca = S2 * S4 - S3 * S3
        cb = -(S1 * S4 - S2 * S3)
        cc = S1 * S3 - S2 * S2
        det = S0 * ca + S1 * cb + S2 * cc
        scale = S0 * S0 * S0
    singular = (F.col("n_pos") <= degree) | (F.abs(det) <= F.lit(_SINGULAR_TOL) * scale) | det.isNull()
    mean_fit = F.when(S0 > 0, T0 / S0)
    if degree == 1:
        solved = (ca * T0 + cb * T1) / det
    else:
        solved = (ca * T0 + cb * T1 + cc * F.col("T2")) / det
    m = m.withColumns({
        "_singular": singular,
        "fit": F.when(singular, mean_fit).otherwise(solved),
        "_a": F.when(singular, F.when(S0 > 0, F.lit(1.0) / S0)).otherwise(ca / det),
        "_b": F.when(singular, F.lit(0.0)).otherwise(cb / det),
        "_c": F.when(singular, F.lit(0.0)).otherwise(cc / det),
    })
    out_cols = [*group_cols, F.col("x0").alias(target_x), "span", "fit"]
    if not with_kernel:
        return m.select(*out_cols)
    coef = m.select(*keys, "x0", "span", "_a", "_b", "_c")
    lw = (weighted.join(coef, [*keys, "x0", "span"])
          .withColumn("_l", F.col("_k") * (F.col("_a") + F.col("_b") * F.col("_u")
                                           + F.col("_c") * F.col("_u") * F.col("_u"))))
    kss = lw.groupBy(*keys, "x0", "span").agg(
        F.sum(F.col("_l") * F.col("_l")).alias("kernel_ss"),
        F.sum(F.when(F.col("_ad") == 0, F.col("_l"))).alias("self_weight"))
    return (m.join(kss, [*keys, "x0", "span"])
            .select(*out_cols, "kernel_ss", "self_weight"))


def local_lines(x: np.ndarray, y: np.ndarray, w: np.ndarray, x0: np.ndarray, spans: list[float]) -> np.ndarray:
    """The degree-1 curve of one short series at ``x0`` for every span, as ``loess_fit`` defines it."""
    away = np.abs(x - x0[:, None])
    nearest = np.argsort(away, axis=1, kind="stable")
    reached = np.cumsum(w[nearest], axis=1)
    fits = np.full((len(spans), len(x0)), np.nan)
    for row, span in enumerate(spans):
        last = (reached < np.floor(span * w.sum())).sum(axis=1)
        h = np.take_along_axis(away, np.take_along_axis(nearest, last[:, None], 1), 1)
        with np.errstate(all="ignore"):
            k = np.where(away < h, w * (1 - (away / h) ** 3) ** 3, 0.0)
            u = np.where(h > 0, (x - x0[:, None]) / h, 0.0)
            s0, s1, s2, t0, t1 = (v.sum(axis=1) for v in (k, k * u, k * u * u, k * y, k * u * y))
            det = s0 * s2 - s1 * s1
            singular = ((k > 0).sum(axis=1) <= 1) | (np.abs(det) <= _SINGULAR_TOL * s0 * s0)
            fits[row] = np.where(singular, t0 / s0, (s2 * t0 - s1 * t1) / det)
    return fits


def held_out_errors(points: DataFrame, spans: list[float]) -> DataFrame:
    """Error of each resample's curves at the points left out of it: ``(resample, span, rmse)``.

    ``points`` holds resample, x, y and ``draws``, how often the point was drawn. A
    resample is one short series, so one task fits all its curves in memory, and no table
    of point pairs is built. ``rmse`` leaves out points without a fit; it is NULL if none
    has one.
    """
    def score(series: pa.Table) -> pa.Table:
        x, y, draws = (series.column(c).to_numpy().astype(np.float64) for c in ("x", "y", "draws"))
        drawn, left = draws > 0, draws == 0
        n = len(spans) if left.any() and drawn.any() else 0
        fits = local_lines(x[drawn], y[drawn], draws[drawn], x[left], spans[:n])
        squares = (fits - y[left]) ** 2
        rmse = [float(np.sqrt(np.mean(s[~np.isnan(s)]))) if not np.isnan(s).all() else None for s in squares]
        return pa.table({"resample": series.column("resample")[:1].take(pa.array([0] * n, pa.int64())),
                         "span": pa.array(spans[:n], pa.float64()), "rmse": pa.array(rmse, pa.float64())})

    kind = points.schema["resample"].dataType.simpleString()
    return points.select("resample", "x", "y", "draws").groupBy("resample").applyInArrow(
        score, f"resample {kind}, span double, rmse double")


def loess_band(points: DataFrame, grid: DataFrame, span: float = 0.75, degree: int = 2,
               x: str = "x", y: str = "y", target_x: str = "x0", z: float = 1.959963984540054
               ) -> DataFrame:
    """LOESS fit on ``grid`` with a pointwise normal 95% band.

    The residual scale comes from the fit at the points themselves:
    ``sigma^2 = RSS / (n - 2 tr(L) + tr(L'L))``, with L the smoother matrix; the
    band is ``fit +- z * sigma * sqrt(sum_j l_j(x0)^2)``.
    """
    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    at_points = loess_fit(pts, pts.select(F.col("x").alias("x0")), span, degree,
                          target_x="x0", with_kernel=True)
    resid = (at_points.join(pts, at_points["x0"] == pts["x"])
             .agg(F.sum(F.pow(F.col("y") - F.col("fit"), 2)).alias("rss"),
                  F.count(F.lit(1)).alias("n"),
                  F.sum("self_weight").alias("tr_l"),
                  F.sum("kernel_ss").alias("tr_ll")))
    row = resid.first()
    dof = (row["n"] or 0) - 2 * (row["tr_l"] or 0.0) + (row["tr_ll"] or 0.0)
    sigma = (row["rss"] / dof) ** 0.5 if row["rss"] is not None and dof > 0 else None
    fitted = loess_fit(pts, grid.select(F.col(target_x).alias("x0")), span, degree,
                       target_x="x0", with_kernel=True)
    half = (F.lit(z * sigma) * F.sqrt(F.col("kernel_ss"))) if sigma is not None else F.lit(None).cast("double")
    return fitted.select(F.col("x0").alias(target_x), "fit",
                         (F.col("fit") - half).alias("lower"), (F.col("fit") + half).alias("upper"))


def even_grid(points: DataFrame, x: str, n: int = 80, name: str = "x0") -> DataFrame:
    """``n`` evenly spaced positions from the smallest to the largest ``x`` inclusive."""
    spark = points.sparkSession
    row = points.agg(F.min(F.col(x).cast("double")).alias("lo"),
                     F.max(F.col(x).cast("double")).alias("hi")).first()
    if row["lo"] is None:
        return spark.createDataFrame([], f"{name} double")
    lo, hi = float(row["lo"]), float(row["hi"])
    step = (hi - lo) / (n - 1) if n > 1 else 0.0
    return spark.range(n).select(
        F.when(F.col("id") == n - 1, F.lit(hi))
        .otherwise(F.lit(lo) + F.col("id").cast("double") * F.lit(step)).alias(name))
