"""Keeping a current-rows table keyed by id from arriving batches: insert new
keys, replace a row when a strictly newer version arrives, ignore the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rowcheck.functions.literals import typed_literal
from rowcheck.sources.paths import find, path_exists
from rowcheck.sources.tables import register_view
from rowcheck.sources.workspace import Workspace


def merge_newer(current: DataFrame, updates: DataFrame, key: str, order: list[str], partition: str) -> DataFrame:
    """Merged rows: per key, the newest update replaces the current row only
    when its first ``order`` column is strictly greater; on a tie the current
    row stays. ``partition`` is a column that depends on the key alone. Rows are
    shuffled once, by that column, and so arrive as a partitioned write needs them."""
    cols = current.columns
    first, *others = order + [c for c in cols if c not in (key, partition, *order)]
    stamped = current.withColumn("_keep", F.lit(1)).unionByName(updates.withColumn("_keep", F.lit(0)))
    best = (stamped.repartition(partition).groupBy(partition, key)
                   .agg(F.max(F.struct(first, "_keep", *others)).alias("_v")))
    return best.select(*[c if c in (key, partition) else F.col(f"_v.{c}").alias(c) for c in cols])


BUCKET = "_bucket"
BUCKETS = 64


class CurrentTable:
    """A lasting table of current rows, in partitions by a hash of the key.

    A merge finds the updates that are new or newer than what the table holds,
    and rewrites only the partitions they fall into; the others keep their
    files. New partitions are written beside the old ones and take their place
    when all tasks have ended. Use more ``buckets`` for a large table with
    small updates; a table keeps the number it was created with."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str, order: list[str], buckets: int = BUCKETS):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.key, self.order, self.buckets = key, order, buckets

    def _stored(self) -> DataFrame:
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], self.schema).withColumn(BUCKET, F.lit(0))
        whole = StructType([*self.schema.fields, StructField(BUCKET, IntegerType())])
        return self.spark.read.schema(whole).parquet(self.folder)

    def rows(self) -> DataFrame:
        return self._stored().drop(BUCKET)

    def _write(self, stored: DataFrame, arrived: DataFrame) -> None:
        """Merge the given rows and replace the partitions they lie in."""
        merged = merge_newer(stored, arrived, self.key, self.order, BUCKET)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(BUCKET).parquet(self.folder))

    def merge(self, updates: DataFrame, after: Column | None = None) -> int:
        """Insert new keys and replace rows by newer ones. Returns how many partitions were written.
        ``updates`` is read twice, once for a new table, and must give the same rows each time.
        If all of them are later than ``after``, give it: earlier rows of the table are then left
        out of the comparison."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        arrived = updates.select(*self.schema.names).withColumn(BUCKET, bucket)
        stored = self._stored()
        if not path_exists(self.spark, self.folder):  # all rows are new: there is nothing to compare them with
            self._write(stored, arrived)
            return len(find(self.spark, f"{self.folder}/{BUCKET}=*"))
        held = stored.select(F.col(self.key).alias("_key"), F.col(self.order[0]).alias("_at"))
        if after is not None:
            held = held.filter(F.col("_at") > after)
        as_new = (F.col(self.key) == F.col("_key")) & (F.col("_at") >= F.col(self.order[0]))
        # Only keys and times are compared here; whole rows move once, in the merge.
        newer = updates.join(held, as_new, "left_anti")
        touched = [r[0] for r in newer.select(bucket).distinct().collect()]  # at most one number a partition
        if touched:
            inside = F.col(BUCKET).isin(touched)
            self._write(stored.filter(inside), arrived.filter(inside))
        return len(touched)


def arrival_cuts(df: DataFrame, col: str, batches: int) -> list:
    """Batch boundaries on ``col``: approximate quantiles (a few numbers)."""
    if batches <= 1:
        return []
    probs = [i / batches for i in range(1, batches)]
    cuts = df.select(F.col(col)).agg(F.percentile_approx(col, probs, 1000).alias("q")).first()["q"]
    return sorted(set(cuts or []))  # none for a table without rows


def trip_upsert_merge(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Apply the trips in ``batches`` arrival-ordered batches (equal arrival
    times share a batch) to the current-trips table; return its rows."""
    from rowcheck.plans.taxi_jobs import VERSION_ORDER, trips

    ws = Workspace.for_inputs(spark, data_dir)
    src = trips(spark, data_dir)
    table = CurrentTable(spark, ws.lasting_path("current_trips"), src.schema, "trip_id", VERSION_ORDER)
    cuts = arrival_cuts(src, "ingested_at", batches)
    c = F.col("ingested_at")
    kind = src.schema["ingested_at"].dataType.simpleString()
    lo = None
    for hi in cuts + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c > typed_literal(lo, kind))
        if hi is not None:
            cond = cond & (c <= typed_literal(hi, kind))
        table.merge(src.filter(cond), None if lo is None else typed_literal(lo, kind))
        lo = hi
    return register_view(table.rows(), "current_trips")
