"""Jobs: each takes ``(spark, base_dir)`` and returns one result table."""
