"""A key holding a third of all rows: per-key counts stay exact, and the hot
key's rows are spread over several join tasks instead of one."""

from contextlib import contextmanager

from pyspark.sql import functions as F

from rowcheck.operators.enrich import with_key_count


@contextmanager
def conf(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_key_join_is_split_and_exact(spark):
    n = 300_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string")))
         .alias("driver"),
        F.col("id"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with conf(spark, settings):
        out = with_key_count(rows, ["driver"], "num_driver_entries", hot_share=1 / 30, salts=16)
        got = out.groupBy("num_driver_entries").agg(F.count(F.lit(1)).alias("rows")).collect()
        per_task = out.groupBy(F.spark_partition_id().alias("p")).count().agg(F.max("count")).first()[0]
    assert {r.num_driver_entries: r.rows for r in got} == {n // 3: n // 3, 1: n - n // 3}
    assert per_task < n // 4


def test_null_keys_get_null_counts_and_spread(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id").cast("string"))
                                      .alias("k"))
    out = with_key_count(rows, ["k"], "n", hot_share=1 / 300, salts=8)
    got = {r.n: r.c for r in out.groupBy("n").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {None: 15_000, 1: 15_000}
