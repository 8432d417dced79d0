"""File-system checks through Hadoop's FileSystem API, so they work on any
store Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def written_at(spark: SparkSession, folder: str) -> int | None:
    """When Spark last finished writing ``folder``, in milliseconds; None if it never did."""
    found = find(spark, f"{folder}/_SUCCESS")
    return max(found.values()) if found else None


def find(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Paths matching a glob pattern, with their modification times in milliseconds."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {s.getPath().toString(): s.getModificationTime() for s in fs.globStatus(p) or []}
