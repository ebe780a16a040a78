"""Session settings the jobs rely on, and where they keep intermediate tables."""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs assume; each is set only when the session does not already name it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # A line takes many times as much memory as it takes in a Parquet or shuffle file, so tasks that
    # hold lines get less of them than Spark's 128 and 64 MB.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended SQL options that the session leaves unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write their intermediate and stream-state tables below it, so that a
    lost executor never loses them. Raises when the session names none.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared location"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries that are built and run in this block delete their shuffle files when they end.

    Otherwise the files stay until the session happens to collect garbage. This is for results
    that are written or taken once; running the same DataFrame again would shuffle anew.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, stored below the checkpoint folder, without the shuffle files that led to them."""
    with shuffles_dropped(df.sparkSession):
        return df.select("*").checkpoint()


def full_path(spark: SparkSession, path: str) -> str:
    """A path as Spark reads it: with its file system, absolute, and without links or dots."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(conf)
    place, missing = fs.makeQualified(place), []
    while place.getParent() is not None and not fs.exists(place):
        missing.insert(0, place.getName())
        place = place.getParent()
    uri = fs.resolvePath(place).toUri()
    held = os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else uri.getPath()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{posixpath.join(held, *missing)}"
