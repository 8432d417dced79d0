"""Jobs over the quality run log: reports, history, deltas, validation and
recording runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.plans import taxi
from rowcheck.plans.taxi_jobs import publish_checked, run_log_table, trips
from rowcheck.sources import run_monitor, runlog
from rowcheck.sources.inputs import read_input
from rowcheck.sources.workspace import Workspace


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input run log."""
    return read_input(spark, data_dir, taxi.RUN_LOG)


def quality_report_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline's latest started run: summed counts per dataset and expectation."""
    return runlog.quality_report(log(spark, data_dir))


def latest_run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline: the most recently started run and its start time."""
    return runlog.latest_runs(log(spark, data_dir))


def busiest_pipeline(events: DataFrame):
    """Scalar subquery: the pipeline id with the most log rows (ties to the
    smaller id)."""
    counts = events.groupBy(F.col("origin.pipeline_id").alias("p")).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("p")).limit(1).select("p").scalar()


def run_log_events(spark: SparkSession, data_dir: str, pipeline_id: str | None = None) -> DataFrame:
    """One pipeline's events, flat; by default the pipeline with most rows."""
    events = log(spark, data_dir)
    p = F.lit(pipeline_id) if pipeline_id else busiest_pipeline(events)
    return runlog.flat_events(events.filter(F.col("origin.pipeline_id") == p))


def run_log_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per logged expectation result, each progress event once, across all runs."""
    return runlog.expectation_results(log(spark, data_dir))


def run_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed counts per run, dataset and expectation, with the run's start time."""
    return runlog.run_history(log(spark, data_dir))


def run_score_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rates of each pipeline's latest run, the run before it, and the change."""
    return runlog.run_delta(log(spark, data_dir))


def run_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged run: when it started and completed, and how many declared expectations never reported."""
    return run_monitor.run_health(log(spark, data_dir))


def run_failure_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rates of all runs, flagged where they are far above those of the ten runs before."""
    return run_monitor.failure_anomalies(log(spark, data_dir))


def run_log_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List progress events without usable counts and keep them apart: the
    events are written once, routed into run_log_usable_progress and
    run_log_quarantined_progress. Returns the quarantined events."""
    ws = Workspace.for_inputs(spark, data_dir)
    checked = runlog.payload_problems(log(spark, data_dir))
    _, _, bad = ws.publisher.refresh_split(checked, F.col("reason").isNotNull(), "run_log_usable_progress",
                                           "run_log_quarantined_progress")
    ws.expose("run_log_usable_progress", "run_log_quarantined_progress")
    return bad.select("id", "timestamp", "pipeline_id", "update_id", "flow_name", "reason")


def run_metrics_record(spark: SparkSession, data_dir: str,
                       pipeline_id: str = taxi.TAXI_PIPELINE_ID) -> DataFrame:
    """Write the checked trips table, then append a run with its scores to the
    workspace run log, and read the pipeline's latest report back."""
    ws = Workspace.for_inputs(spark, data_dir)
    scores = publish_checked(ws, trips(spark, data_dir), taxi.TRIPS_DATASET, taxi.TRIPS_COMMENT,
                             taxi.trip_rules(), taxi.TRIPS_DATASET)
    name = run_log_table(ws, data_dir)
    runlog.record_run(spark, name, scores, pipeline_id)
    return runlog.quality_report(spark.table(name).filter(F.col("origin.pipeline_id") == F.lit(pipeline_id)))
