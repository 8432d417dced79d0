"""Spark settings these jobs are tuned for.

Rule sets and generators compile to wide projections. On HotSpot a generated
method above 8000 bytecodes is never JIT-compiled, so whole-stage code
generation is best limited to methods below that size (Spark falls back to
per-operator code for larger ones). Adaptive execution re-plans joins and
shuffle partitions at runtime and splits skewed join partitions, which the
key-count and lookup joins rely on when one key holds many rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


# Starting points for a large cluster reading tens of terabytes. The initial
# shuffle partition count is high on purpose: adaptive execution coalesces
# partitions down to the advisory size at runtime, but never splits an
# over-full shuffle partition except in joins. Scans are split at 256 MB so a
# task's input fits comfortably in executor memory.
LARGE_CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the recommended runtime settings on an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def builder(master: str | None = None, app_name: str = "rowcheck", large_cluster: bool = False) -> SparkSession.Builder:
    """A session builder with the recommended settings (or the large-cluster
    profile)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in (LARGE_CLUSTER_CONF if large_cluster else RECOMMENDED_CONF).items():
        b = b.config(k, v)
    return b
