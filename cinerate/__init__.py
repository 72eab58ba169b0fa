"""cinerate: rating analytics on Spark.

Ingest, validate and split user-item rating archives; profile users, films,
genres and weekly trends; fit additive rating predictors with shrunken item,
user and genre effects and a LOESS-smoothed time effect; tune them by
cross-validation; and keep everything up to date as new rating files land.

Every operator is a plain ``DataFrame -> DataFrame`` function built from the
Spark DataFrame API, so Catalyst prunes, pushes down and plans the work.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
