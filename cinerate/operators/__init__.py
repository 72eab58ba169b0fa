"""DataFrame operators: profiles, splits, models, cross-validation, smoothing and merges."""
