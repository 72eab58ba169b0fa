"""Column expressions shared by the operators (all built-in Spark functions)."""

from cinerate.functions.columns import (
    EPOCH_MAX,
    EPOCH_MIN,
    RATING_SCALE,
    SECONDS_PER_WEEK,
    epoch_in_range,
    is_missing,
    is_valid,
    lambda_grid,
    nearest_sunday_seconds,
    rating_on_scale,
    row_hash,
    valid_row_filter,
    week_label,
    weeks_between,
)

__all__ = [
    "EPOCH_MAX", "EPOCH_MIN", "RATING_SCALE", "SECONDS_PER_WEEK", "epoch_in_range",
    "is_missing", "is_valid", "lambda_grid", "nearest_sunday_seconds", "rating_on_scale",
    "row_hash", "valid_row_filter", "week_label", "weeks_between",
]
