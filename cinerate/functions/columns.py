"""Scalar column expressions: validity rules, weeks, hashing and formatting.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The rating scale: half a star to five stars in half-star steps.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Valid rating times: 1995-01-01 00:00:00 UTC inclusive to 2030-01-01 00:00:00 UTC exclusive.
EPOCH_MIN = 788918400
EPOCH_MAX = 1893456000

SECONDS_PER_WEEK = 604800
# Seconds from 1970-01-01 (a Thursday) to the first Sunday 00:00 UTC, 1970-01-04.
FIRST_SUNDAY_S = 259200
HALF_WEEK_S = 302400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_on_scale(rating: str | Column = "rating") -> Column:
    """True when the rating is one of 0.5, 1.0, ..., 5.0 (NULL and NaN are not)."""
    return F.coalesce(_col(rating).isin(RATING_SCALE), F.lit(False))


def epoch_in_range(epoch_s: str | Column = "epoch_s") -> Column:
    """True when the epoch is non-NULL and inside the valid rating period."""
    e = _col(epoch_s)
    return F.coalesce((e >= F.lit(EPOCH_MIN)) & (e < F.lit(EPOCH_MAX)), F.lit(False))


def is_valid(rating: str | Column = "rating", epoch_s: str | Column = "epoch_s") -> Column:
    """The row rule every analysis applies: a rating on the scale at a valid time."""
    return rating_on_scale(rating) & epoch_in_range(epoch_s)


def valid_row_filter(rating: str | Column = "rating", epoch_s: str | Column = "epoch_s") -> Column:
    """``is_valid`` in the plain form a Parquet scan can push down, for ``where`` only.

    Inside a filter a NULL result drops the row just as FALSE does, so the
    ``coalesce`` wrappers that make ``is_valid`` a true boolean are not needed,
    and without them the IN list and the time bounds reach the scan.
    """
    r, e = _col(rating), _col(epoch_s)
    return r.isin(RATING_SCALE) & (e >= F.lit(EPOCH_MIN)) & (e < F.lit(EPOCH_MAX))


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nearest_sunday_seconds(epoch_s: str | Column = "epoch_s") -> Column:
    """Epoch seconds of the Sunday 00:00 UTC nearest to the given time.

    A time exactly half way (Wednesday 12:00) rounds to the later Sunday. Pure
    integer arithmetic, so negative epochs round the same way.
    """
    shifted = _col(epoch_s) - F.lit(FIRST_SUNDAY_S) + F.lit(HALF_WEEK_S)
    return shifted - F.pmod(shifted, F.lit(SECONDS_PER_WEEK)) + F.lit(FIRST_SUNDAY_S)


def week_label(week: str | Column) -> Column:
    """Day, short English month and year, e.g. '04 Aug 1996'."""
    return F.date_format(_col(week), "dd MMM yyyy")


def weeks_between(later_s: str | Column, origin_s: str | Column) -> Column:
    """Fractional weeks from ``origin_s`` to ``later_s`` (days / 7, may be negative)."""
    return (_col(later_s) - _col(origin_s)).cast("double") / F.lit(float(SECONDS_PER_WEEK))


def row_hash(seed: int, *cols: str | Column) -> Column:
    """A seeded 64-bit hash of the given columns.

    Used as the random number behind splits, folds and resamples: it depends
    only on the row's values, never on partitioning or task order, so reruns
    repeat the same draws.
    """
    return F.xxhash64(F.lit(seed), *[_col(c) for c in cols])


def lambda_grid(start: float = 0.0, stop: float = 10.0, step: float = 0.25) -> list[float]:
    """Inclusive grid of penalty values, e.g. 0, 0.25, ..., 10 (41 values)."""
    n = int(round((stop - start) / step))
    return [round(start + i * step, 10) for i in range(n + 1)]
