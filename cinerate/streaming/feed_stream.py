"""Continuous ingestion of landed rating files with Structured Streaming.

Landed lines are read with ``readStream`` and handled per micro-batch in
``foreachBatch``:

1. copies of a file position inside the batch collapse to the earliest landing;
2. positions already stored by an earlier batch are dropped (a file landing
   again adds nothing);
3. lines are parsed and checked: accepted rows go to the ``accepted`` table,
   failing lines to ``quarantine`` with the first rule they break;
4. downstream tables (per-film counts, weekly means, scores) receive the
   batch's contribution.

Every output is written into a ``batch_id=N`` partition with dynamic partition
overwrite. A micro-batch replayed after a crash rewrites exactly its own
partitions, and the dedupe in step 2 only looks at earlier batches, so restarts
neither lose nor duplicate rows. Offsets live in the stream checkpoint folder.

Final tables are small aggregations over the per-batch outputs, so their
result does not depend on how the files were cut into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.columns import nearest_sunday_seconds
from cinerate.operators import effects as E
from cinerate.session import discard, materialize, prepare_session
from cinerate.sources import feeds as FD
from cinerate.sources import tables as T
from cinerate.store import job_folder

ACCEPTED_COLUMNS = ["file_name", "line_no", "landed_at", "user_id", "item_id", "rating", "epoch_s"]
LATE_AFTER_S = 86400
ACCEPTED_SCHEMA = ("file_name string, line_no bigint, landed_at timestamp, user_id bigint, item_id bigint, "
                   "rating double, epoch_s bigint")
QUARANTINE_SCHEMA = "file_name string, line_no bigint, landed_at timestamp, line string, reason string"


def _fs_path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob."""
    p, fs = _fs_path(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed rows as a stream (files are taken in arrival order)."""
    reader = spark.readStream.schema(T.FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _read_store(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A store's rows; one without any, whether written or not, is an empty table."""
    schema += ", batch_id int"
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


class FeedIngest:
    """The ``foreachBatch`` handler that keeps the accepted and quarantine tables.

    ``store_dir`` holds ``accepted/``, ``quarantine/`` and one folder per extra
    output registered with ``add_output``: a function of the batch's new
    accepted rows and the batch id whose result is written to that folder.
    """

    def __init__(self, store_dir: str):
        self.store_dir = store_dir
        self.accepted_path = os.path.join(store_dir, "accepted")
        self.quarantine_path = os.path.join(store_dir, "quarantine")
        self.outputs: list[tuple[str, object]] = []

    def add_output(self, name: str, fn) -> "FeedIngest":
        self.outputs.append((os.path.join(self.store_dir, name), fn))
        return self

    def _seen(self, spark: SparkSession, batch_id: int) -> DataFrame:
        acc = _read_store(spark, self.accepted_path, ACCEPTED_SCHEMA).select("file_name", "line_no", "batch_id")
        qua = _read_store(spark, self.quarantine_path, QUARANTINE_SCHEMA).select("file_name", "line_no", "batch_id")
        return acc.unionByName(qua).where(F.col("batch_id") < batch_id).select("file_name", "line_no")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prepare_session(spark)
        lines = FD.first_landing(batch)
        files = lines.select("file_name").distinct()
        seen = self._seen(spark, batch_id).join(files, "file_name", "left_semi")
        new = lines.join(seen, ["file_name", "line_no"], "left_anti")
        # staged, not cached: a cached plan that reads the stores would run again when they are written
        classified = materialize(FD.classify_rating_lines(new), "stream-batch")
        try:
            accepted = classified.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)
            quarantined = classified.where(F.col("reason").isNotNull()).select(
                "file_name", "line_no", "landed_at", "line", "reason")
            _write_batch(accepted, self.accepted_path, batch_id)
            _write_batch(quarantined, self.quarantine_path, batch_id)
            stored = (_read_store(spark, self.accepted_path, ACCEPTED_SCHEMA)
                      .where(F.col("batch_id") == batch_id).select(*ACCEPTED_COLUMNS))
            for path, fn in self.outputs:
                _write_batch(fn(stored, batch_id), path, batch_id)
        finally:
            discard(classified)


def run_feed_stream(spark: SparkSession, feed_path: str, handler: FeedIngest, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Process every file available now, then stop; rerunning resumes from ``checkpoint``."""
    stream = read_feed_stream(spark, feed_path, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def accepted_table(spark: SparkSession, store_dir: str) -> DataFrame:
    return _read_store(spark, os.path.join(store_dir, "accepted"), ACCEPTED_SCHEMA).select(*ACCEPTED_COLUMNS)


# ------------------------------------------------------------ per-batch outputs


def updated_totals(deltas: str, schema: str, key: str, total):
    """A per-batch output: the new totals of every ``key`` that the batch touched.

    They come from all contributions in the store ``deltas`` up to this batch, so a
    replayed batch writes the same rows again.
    """
    def totals(rows: DataFrame, batch_id: int) -> DataFrame:
        so_far = _read_store(rows.sparkSession, deltas, schema).where(F.col("batch_id") <= batch_id)
        touched = so_far.where(F.col("batch_id") == batch_id).select(key)
        return total(so_far.join(touched, key, "left_semi"))

    return totals


def current_totals(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    """The latest row of each ``key`` in a table of updated totals."""
    rows = _read_store(spark, path, schema)
    columns = [c for c in rows.columns if c != "batch_id"]
    return (rows.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*columns), "batch_id").alias("_latest"))
            .select("_latest.*"))


def item_count_delta(rows: DataFrame, batch_id: int) -> DataFrame:
    """Per-film contribution of one batch: count, rating sum and latest epoch."""
    return rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                       F.sum("rating").alias("rating_sum"),
                                       F.max("epoch_s").alias("last_epoch_s"))


def item_counts(deltas: DataFrame) -> DataFrame:
    """Running totals per film from all batch contributions."""
    return (deltas.groupBy("item_id")
            .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum"),
                 F.max("last_epoch_s").alias("last_epoch_s"))
            .select("item_id", F.col("n_ratings").cast("long").alias("n_ratings"), "rating_sum",
                    (F.col("rating_sum") / F.col("n_ratings")).alias("rating_avg"), "last_epoch_s"))


def weekly_delta(rows: DataFrame, batch_id: int) -> DataFrame:
    """Per-week contribution of one batch: count, sum and late rows (by rating time)."""
    late = (F.unix_seconds("landed_at") - F.col("epoch_s")) > F.lit(LATE_AFTER_S)
    return rows.groupBy(nearest_sunday_seconds("epoch_s").alias("week_s")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum"),
        F.count_if(late).alias("n_late"))


def weekly_means(deltas: DataFrame) -> DataFrame:
    """Weekly mean of all accepted rows, revised by every batch that touches a week."""
    return (deltas.groupBy("week_s")
            .agg(F.sum("n_ratings").alias("n"), F.sum("rating_sum").alias("s"), F.sum("n_late").alias("late"))
            .select(F.timestamp_seconds("week_s").alias("week"), (F.col("s") / F.col("n")).alias("rating_avg"),
                    F.col("n").cast("long").alias("n_ratings"), F.col("late").cast("long").alias("n_late")))


def scorer(model: E.FittedModel):
    """A per-batch output that scores new rows with a stored model (no refit)."""
    def score(rows: DataFrame, batch_id: int) -> DataFrame:
        scored = E.predict_item_user(rows, model)
        return scored.select("file_name", "line_no", "user_id", "item_id", "rating", "prediction",
                             (F.col("prediction") - F.col("rating")).alias("error"))
    return score


# ------------------------------------------------------------ jobs


def _run(spark: SparkSession, base_dir: str, handler: FeedIngest, checkpoint: str,
         max_files_per_trigger: int | None) -> None:
    run_feed_stream(spark, T.table_path(base_dir, "rating_feed"), handler, checkpoint, max_files_per_trigger)


def _dirs(spark: SparkSession, base_dir: str, name: str, store_dir: str | None) -> tuple[str, str]:
    """The job's store and its stream checkpoint, where a later run goes on."""
    root = store_dir or job_folder(spark, base_dir, name)
    return root, os.path.join(root, "_stream_checkpoint")


def stream_ingest_ratings(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed rating files into the accepted table; returns its rows."""
    prepare_session(spark)
    root, ckpt = _dirs(spark, base_dir, "stream_ingest", store_dir)
    _run(spark, base_dir, FeedIngest(root), ckpt, max_files_per_trigger)
    return accepted_table(spark, root)


def stream_item_rating_counts(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count, sum, mean and latest time of new ratings per film.

    Each batch writes the updated rows of the films that it touched to ``item_counts``.
    """
    prepare_session(spark)
    root, ckpt = _dirs(spark, base_dir, "stream_item_counts", store_dir)
    deltas = "item_id bigint, n_ratings bigint, rating_sum double, last_epoch_s bigint"
    handler = FeedIngest(root).add_output("item_count_deltas", item_count_delta).add_output(
        "item_counts", updated_totals(os.path.join(root, "item_count_deltas"), deltas, "item_id", item_counts))
    _run(spark, base_dir, handler, ckpt, max_files_per_trigger)
    return current_totals(spark, os.path.join(root, "item_counts"), "item_id bigint, n_ratings bigint, "
                          "rating_sum double, rating_avg double, last_epoch_s bigint", "item_id")


def stream_weekly_mean(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly mean of new ratings by rating time.

    Each batch writes the weeks that it touched to ``weekly_means``, late lines' weeks included.
    """
    prepare_session(spark)
    root, ckpt = _dirs(spark, base_dir, "stream_weekly_mean", store_dir)
    deltas = "week_s bigint, n_ratings bigint, rating_sum double, n_late bigint"
    handler = FeedIngest(root).add_output("weekly_deltas", weekly_delta).add_output(
        "weekly_means", updated_totals(os.path.join(root, "weekly_deltas"), deltas, "week_s", weekly_means))
    _run(spark, base_dir, handler, ckpt, max_files_per_trigger)
    return current_totals(spark, os.path.join(root, "weekly_means"),
                          "week timestamp, rating_avg double, n_ratings bigint, n_late bigint", "week")


def stream_score_ratings(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                         model_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each newly landed rating with the stored regularised model as it arrives."""
    from cinerate.operators import profile as P
    from cinerate.plans.models import LAMBDA, load_model, save_model
    prepare_session(spark)
    root, ckpt = _dirs(spark, base_dir, "stream_score", store_dir)
    model_path = model_dir or os.path.join(root, "model")
    if not exists(spark, os.path.join(model_path, "params")):
        train = P.valid_ratings(T.read_ratings(spark, base_dir))
        save_model(E.fit_item_user(train, LAMBDA), model_path)
    model = load_model(spark, model_path)
    handler = FeedIngest(root).add_output("scores", scorer(model))
    _run(spark, base_dir, handler, ckpt, max_files_per_trigger)
    scores = _read_store(spark, os.path.join(root, "scores"),
                         "file_name string, line_no bigint, user_id bigint, item_id bigint, "
                         "rating double, prediction double, error double")
    return scores.drop("batch_id")
