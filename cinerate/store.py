"""Where jobs keep results that later runs read: one folder per input folder and job.

Each run writes a new version beside the old ones and marks it complete at the end,
so frames that still read an older version stay valid, and a run that fails leaves
nothing that others would pick up.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.session import checkpoint_dir

COMPLETE = "_COMPLETE"


def _path(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def store_root(spark: SparkSession) -> str:
    """The shared folder set for the session; the context's own one is a new folder inside it each time."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = checkpoint_dir(spark)
    if not current:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that store results need a shared folder")
    return os.path.dirname(current)


def folder_tag(base_dir: str) -> str:
    """A short name for an input folder, the same in every session."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16]


def fingerprint(table: DataFrame) -> str:
    """Changes whenever rows are added, removed or altered; their order doesn't matter."""
    row = table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def job_folder(spark: SparkSession, base_dir: str, job: str) -> str:
    """The stable folder of one job over one input folder."""
    return os.path.join(store_root(spark), "cinerate-store", folder_tag(base_dir), job)


def new_version(spark: SparkSession, base_dir: str, job: str) -> str:
    """A fresh folder for one run's result; ``publish`` makes it the current one."""
    return os.path.join(job_folder(spark, base_dir, job), f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def publish(spark: SparkSession, version: str) -> str:
    """Mark a version as complete."""
    marker, files = _path(spark, os.path.join(version, COMPLETE))
    files.create(marker, True).close()
    return version


def current_version(spark: SparkSession, base_dir: str, job: str) -> str | None:
    """The latest complete version, or None if the job has stored nothing yet."""
    folder, files = _path(spark, job_folder(spark, base_dir, job))
    if not files.exists(folder):
        return None
    names = sorted((status.getPath().getName() for status in files.listStatus(folder)), reverse=True)
    for name in names:
        version = os.path.join(job_folder(spark, base_dir, job), name)
        if files.exists(_path(spark, os.path.join(version, COMPLETE))[0]):
            return version
    return None
