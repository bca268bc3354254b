"""File-system metadata calls through Hadoop's FileSystem API.

Markers and listings go through the same FileSystem implementation Spark
uses for the data (HDFS, object stores, local files), so they work on any
cluster storage, not only on the driver's disk.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Metadata calls issued at once when many markers are written.
MARKER_THREADS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting an existing marker)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def touch_all(spark: SparkSession, paths: list[str]) -> None:
    """Create many marker files, a few at a time in parallel (object stores are latency-bound)."""
    if not paths:
        return
    with ThreadPoolExecutor(max_workers=min(MARKER_THREADS, len(paths))) as pool:
        list(pool.map(lambda p: touch(spark, p), paths))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, as fully qualified strings; empty if none."""
    fs, p = _fs(spark, pattern)
    statuses = fs.globStatus(p)
    if statuses is None:
        return []
    return [str(s.getPath().toString()) for s in statuses]

