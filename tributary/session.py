"""Session settings and shared working folders.

All time arithmetic in this library is defined in UTC, so every job pins the
session time zone. Working tables (staging copies, checkpoints, ledgers) live
below the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (calendar parts and epoch casts rely on it)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder; raises if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: working tables need a shared folder"
            )
        # A single-machine session (tests, a laptop) may use its own folder.
        root = tempfile.mkdtemp(prefix="tributary-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the shared root for one job's tables."""
    return f"{shared_root(spark)}/tributary/{label}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` as written once to a fresh folder, so that every later use reads the same rows.

    Compressed Parquet columns take a small part of the disk that a checkpoint of the rows takes.
    """
    path = work_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, an action's shuffle files are deleted as soon as the action ends.

    Otherwise they stay until the JVM collects garbage, so a job of many steps
    holds the files of all of them. For steps that store their results; a
    DataFrame used again after its action computes its shuffles anew.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[str]:
    """A new folder below the shared root for tables needed only inside; it is removed at the end."""
    path = work_path(spark, "passing")
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
