"""Session settings and the shared working folder.

Jobs that write intermediate or output tables put them under the folder named
by ``spark.checkpoint.dir``, which on a cluster is shared storage every
executor can reach. The library never invents a machine-local folder: callers
(tests, local runs) set one only when the session has none.
"""

from __future__ import annotations

import os
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: UTC wall clock (timestamps and week
# rounding are defined in UTC) and adaptive execution, which coalesces small
# shuffles, turns joins against small effect tables into broadcasts once their
# real size is known, and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "cinerate",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


# Rating rows are narrow: 1 MB of them in a shuffle takes about 20 MB where a task sorts and sums them.
LARGEST_TASK_INPUT = 8 << 20
# Tasks that read tables sum their rows before the shuffle, which takes less, but grows with the rows as well.
LARGEST_TASK_SCAN = 16 << 20
# Rows take up to about three times the room in a shuffle that they take in their table.
SHUFFLED_PER_STORED = 4
# Partitions of a written table that a task fills side by side instead of sorting its rows first.
OPEN_FILES = 4


def prepare_session(spark: SparkSession) -> None:
    """Pin the settings that results and the memory of tasks depend on in an existing session.

    Small shuffle partitions are put together up to ``LARGEST_TASK_INPUT`` bytes, and tables are
    read up to ``LARGEST_TASK_SCAN`` bytes a task, or less if the session says so. Tables with few
    partitions are written without sorting.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) < OPEN_FILES:
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))
    for size, largest in (("spark.sql.adaptive.advisoryPartitionSizeInBytes", LARGEST_TASK_INPUT),
                          ("spark.sql.files.maxPartitionBytes", LARGEST_TASK_SCAN)):
        if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(size)) > largest:
            spark.conf.set(size, str(largest))


def size_shuffles(spark: SparkSession, path: str) -> None:
    """Let shuffles have enough partitions for the rows of the table at ``path``.

    Adaptive execution puts small partitions together but doesn't split large ones, so a fixed
    number of them would let the memory of a task grow with the table. The number is never lowered.
    """
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    needed = SHUFFLED_PER_STORED * files.getContentSummary(table).getLength() // LARGEST_TASK_INPUT
    if needed > int(spark.conf.get(initial, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(initial, str(needed))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when unset."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark) or fallback


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path below the shared checkpoint folder for one job's output."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return os.path.join(base, "cinerate", *parts, uuid.uuid4().hex)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table below the shared folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint()``, but an eager reliable
    checkpoint runs its plan twice (once to count, once to write) unless the
    frame is cached first; a Parquet write runs it once and stores it columnar
    and compressed. Once written, a lost executor costs a re-read, never a
    recomputation of the plan.
    """
    spark = df.sparkSession
    path = work_path(spark, "stage", name)
    df.write.mode("overwrite").parquet(path)
    staged = spark.read.parquet(path)
    _STAGED[staged] = path
    return staged


# Folders written by ``materialize`` in this process, by the frame that reads them
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*frames: DataFrame) -> None:
    """Remove the tables that ``materialize`` wrote for these frames.

    Only for frames that nothing reads any more: no result that is still to be
    computed may come from them. Other frames are left alone.
    """
    for frame in frames:
        path = _STAGED.pop(frame, None)
        if path:
            spark = frame.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
