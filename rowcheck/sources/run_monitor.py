"""Monitoring the checks themselves, from their run log: runs that never finished, expectations that never
reported, and failure rates far above those of the runs before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowcheck.sources.runlog import PROGRESS, RUN_START, run_history

BASELINE_RUNS = 10
LEAST_BASELINE = 5
DEVIATIONS = 3.0
LEAST_RISE = 0.000001


def run_health(log: DataFrame) -> DataFrame:
    """Per run: started_at, completed_at, declared_expectations and silent_expectations (declared, but without
    any reported count).

    Every event becomes one row for each expectation it declares or reports, and one for the run; two
    aggregations then settle the expectations and the runs, so repeated events change nothing and nothing is
    joined. Unreadable payloads add nothing."""
    payload = F.try_parse_json("details")

    def read(path: str, kind: str):
        return F.try_variant_get(payload, path, kind)

    declares, reports = F.col("event_type") == "flow_definition", F.col("event_type") == PROGRESS
    names = read("$.flow_definition.expectations", "array<struct<name: string>>")
    counts = read("$.flow_progress.data_quality.expectations",
                  "array<struct<name: string, dataset: string, passed_records: bigint, failed_records: bigint>>")

    def entry(dataset, name, counted):
        return F.struct(dataset.alias("dataset"), name.alias("name"), F.lit(counted).alias("reported"))

    declared = F.transform(names, lambda e: entry(F.col("_dataset"), e["name"], False))
    reported = F.transform(F.filter(counts, lambda e: e["passed_records"].isNotNull() | e["failed_records"].isNotNull()),
                           lambda e: entry(e["dataset"], e["name"], True))
    none = F.lit(None).cast("string")
    run_itself = F.array(entry(none, none, False))
    finished = (F.col("event_type") == "update_progress") & (read("$.update_progress.state", "string") == "COMPLETED")
    events = (log.select(F.col("origin.pipeline_id").alias("pipeline_id"), F.col("origin.update_id").alias("update_id"),
                         "timestamp", "event_type", "details")
                 .filter("pipeline_id IS NOT NULL AND update_id IS NOT NULL")
                 .withColumn("_dataset", F.when(declares, read("$.flow_definition.output_dataset", "string"))))
    rows = events.select(
        "pipeline_id", "update_id",
        F.when(F.col("event_type") == RUN_START, F.col("timestamp")).alias("started_at"),
        F.when(finished, F.col("timestamp")).alias("completed_at"),
        F.explode(F.coalesce(F.concat(run_itself, F.when(declares, declared).when(reports, reported)), run_itself)).alias("e"))
    keys = ["pipeline_id", "update_id"]
    pairs = rows.groupBy(*keys, "e.dataset", "e.name").agg(
        F.min("started_at").alias("started_at"), F.max("completed_at").alias("completed_at"),
        F.bool_or(~F.col("e.reported")).alias("_declared"), F.bool_or("e.reported").alias("_reported"))
    known = F.col("dataset").isNotNull() & F.col("name").isNotNull() & F.col("_declared")
    return pairs.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"), F.max("completed_at").alias("completed_at"),
        F.count_if(known).alias("declared_expectations"), F.count_if(known & ~F.col("_reported")).alias("silent_expectations"))


def failure_anomalies(log: DataFrame) -> DataFrame:
    """Each run's failure rate per dataset and expectation beside its baseline, the ``BASELINE_RUNS`` runs of the
    same pipeline just before: baseline_runs, baseline_mean, baseline_sd and is_anomaly.

    A rate is an anomaly if it has at least ``LEAST_BASELINE`` runs to compare with and exceeds their mean by more
    than ``DEVIATIONS`` standard deviations and by more than ``LEAST_RISE``. Later runs never change a row.

    A long series is cut into months, so that it is not one task. The last runs of the months before are copied
    into a month, so its first runs have their baseline too."""
    total = F.col("passing_records") + F.col("failing_records")
    series = ["pipeline_id", "dataset", "expectation"]
    runs = (run_history(log).filter(F.col("started_at").isNotNull() & (total > 0))
            .select("pipeline_id", "update_id", "started_at", "dataset", "expectation", (F.col("failing_records") / total).alias("fail_rate"))
            .withColumn("_month", F.trunc("started_at", "month")))
    place = F.row_number().over(Window.partitionBy(*series, "_month").orderBy(F.desc("started_at"), F.desc("update_id")))
    last = runs.withColumn("_place", place).filter(F.col("_place") <= BASELINE_RUNS).drop("_place")
    # A run belongs to the baseline of a later month only if that month begins within the next ten of these runs.
    order = Window.partitionBy(*series).orderBy("started_at", "update_id")
    months = F.array_distinct(F.collect_list("_month").over(order.rowsBetween(1, BASELINE_RUNS)))
    copies = last.withColumn("_later", F.filter(months, lambda m: m > F.col("_month"))).withColumn("_month", F.explode("_later")).drop("_later")
    every = runs.withColumn("_own", F.lit(True)).unionByName(copies.withColumn("_own", F.lit(False)))
    before = Window.partitionBy(*series, "_month").orderBy("started_at", "update_id").rowsBetween(-BASELINE_RUNS, -1)
    out = every.withColumns({
        "baseline_runs": F.count(F.lit(1)).over(before),
        "baseline_mean": F.avg("fail_rate").over(before),
        "baseline_sd": F.stddev_pop("fail_rate").over(before),
    }).filter("_own")
    rise = F.col("fail_rate") - F.col("baseline_mean")
    anomaly = (F.col("baseline_runs") >= LEAST_BASELINE) & (rise > DEVIATIONS * F.col("baseline_sd")) & (rise > LEAST_RISE)
    return out.select("pipeline_id", "update_id", "started_at", "dataset", "expectation", "fail_rate", "baseline_runs",
                      "baseline_mean", "baseline_sd", F.coalesce(anomaly, F.lit(False)).alias("is_anomaly"))
