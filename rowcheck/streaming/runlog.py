"""Keeping the latest-run quality report current while run-log events
stream in.

Two streaming aggregations keep the state: summed counts per run, dataset
and expectation (over progress events, each event id once), and the latest
start per pipeline. Each writes its complete result after every micro-batch;
``current_report`` joins the two results into the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowcheck.sources import runlog

AVAILABLE_NOW = {"availableNow": True}


def _complete(df: DataFrame, sink: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return (df.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def refresh_report(events: DataFrame, folder: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start both aggregations over a stream of run-log events; results and
    checkpoints go under ``folder``."""
    progress = (events.filter(F.col("event_type") == runlog.PROGRESS)
                      .dropDuplicates(["id"])
                      .select(F.col("origin.pipeline_id").alias("pipeline_id"),
                              F.col("origin.update_id").alias("update_id"),
                              F.explode(runlog._payload(F.col("details"))).alias("e")))
    sums = (progress.groupBy("pipeline_id", "update_id", F.col("e.dataset").alias("dataset"),
                             F.col("e.name").alias("expectation"))
                    .agg(F.sum("e.passed_records").alias("passing_records"),
                         F.sum("e.failed_records").alias("failing_records")))
    starts = (events.filter(F.col("event_type") == runlog.RUN_START)
                    .groupBy(F.col("origin.pipeline_id").alias("pipeline_id"))
                    .agg(F.max(F.struct(F.col("timestamp").alias("ts"),
                                        F.col("origin.update_id").alias("uid"))).alias("m"))
                    .select("pipeline_id", F.col("m.uid").alias("update_id"), F.col("m.ts").alias("started_at")))
    return [_complete(sums, f"{folder}/sums", f"{folder}/checkpoints/sums", trigger),
            _complete(starts, f"{folder}/latest", f"{folder}/checkpoints/latest", trigger)]


def current_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report as of the last completed micro-batches: per pipeline's
    latest started run, counts per dataset and expectation."""
    sums = spark.read.parquet(f"{folder}/sums")
    latest = spark.read.parquet(f"{folder}/latest").select("pipeline_id", "update_id")
    return (sums.join(latest, ["pipeline_id", "update_id"], "left_semi")
                .select("pipeline_id", "dataset", "expectation", "passing_records", "failing_records"))
