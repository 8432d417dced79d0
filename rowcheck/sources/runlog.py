"""The quality run log: one row per event of a pipeline run.

Schema: id, timestamp (timestamp_ntz), event_type, level,
origin struct<pipeline_id, update_id, flow_name>, details (JSON text). A run
starts with a ``create_update`` event; ``flow_progress`` events carry rule
counts at ``flow_progress.data_quality.expectations`` in ``details``.
Rows equal in ``id`` are re-deliveries of one event and are counted once.

The log is append-only: runs are recorded by appending events, never by
rewriting the table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcheck.functions.literals import ntz_literal

LOG_SCHEMA = ("id string, timestamp timestamp_ntz, event_type string, level string, "
              "origin struct<pipeline_id: string, update_id: string, flow_name: string>, details string")
EXPECTATIONS_PATH = "$.flow_progress.data_quality.expectations"
EXPECTATIONS_TYPE = ("array<struct<name: string, dataset: string, "
                     "passed_records: bigint, failed_records: bigint>>")
RUN_START = "create_update"
PROGRESS = "flow_progress"


def flat_events(log: DataFrame) -> DataFrame:
    """Events with the origin fields lifted to top-level columns."""
    return log.select("id", "timestamp", "event_type", "level",
                      F.col("origin.pipeline_id").alias("pipeline_id"),
                      F.col("origin.update_id").alias("update_id"),
                      F.col("origin.flow_name").alias("flow_name"), "details")


def read_run_log(log: DataFrame, pipeline_id: str) -> DataFrame:
    """One pipeline's events as a flat table (repeated rows kept)."""
    return flat_events(log.filter(F.col("origin.pipeline_id") == F.lit(pipeline_id)))


def progress_events(log: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """``flow_progress`` events, each event id once. With ``runs`` (update_id,
    or pipeline_id and update_id) only events of these runs: they are picked
    before copies are removed, so that the rest of the log is not shuffled.
    Copies of an event share its run."""
    events = log.filter(F.col("event_type") == PROGRESS).select(
        "id", "timestamp", F.col("origin.pipeline_id").alias("pipeline_id"),
        F.col("origin.update_id").alias("update_id"), F.col("origin.flow_name").alias("flow_name"), "details")
    if runs is not None:
        events = events.join(runs, runs.columns, "left_semi").select(*events.columns)
    return events.dropDuplicates(["id"])


def _payload(details: Column) -> Column:
    """The expectation array of a payload, or NULL when the text is NULL or
    not valid JSON as a whole, or the path is missing or not such an array."""
    return F.try_variant_get(F.try_parse_json(details), EXPECTATIONS_PATH, EXPECTATIONS_TYPE)


def expectation_results(log: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """One row per logged expectation result of a progress event: id,
    timestamp, pipeline_id, update_id, dataset, expectation, passed_records,
    failed_records. NULL, malformed, missing or empty payloads give no rows."""
    ev = progress_events(log, runs)
    rows = ev.select("id", "timestamp", "pipeline_id", "update_id",
                     F.explode(_payload(F.col("details"))).alias("e"))
    return rows.select("id", "timestamp", "pipeline_id", "update_id",
                       F.col("e.dataset").alias("dataset"), F.col("e.name").alias("expectation"),
                       F.col("e.passed_records").alias("passed_records"),
                       F.col("e.failed_records").alias("failed_records"))


def latest_runs(log: DataFrame) -> DataFrame:
    """Per pipeline, the run whose ``create_update`` has the greatest
    timestamp, ties to the greater update_id: pipeline_id, update_id,
    started_at. A max over a struct aggregates partially, so a pipeline
    owning most runs costs one row per task."""
    starts = log.filter(F.col("event_type") == RUN_START).select(
        F.col("origin.pipeline_id").alias("pipeline_id"),
        F.struct(F.col("timestamp").alias("ts"), F.col("origin.update_id").alias("uid")).alias("s"))
    best = starts.groupBy("pipeline_id").agg(F.max("s").alias("m"))
    return best.select("pipeline_id", F.col("m.uid").alias("update_id"), F.col("m.ts").alias("started_at"))


def run_sums(log: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Summed counts per run, dataset and expectation over the run's progress
    events, each event once: pipeline_id, update_id, dataset, expectation,
    passing_records, failing_records. Runs without counts give no rows."""
    return (expectation_results(log, runs)
            .groupBy("pipeline_id", "update_id", "dataset", "expectation")
            .agg(F.sum("passed_records").alias("passing_records"),
                 F.sum("failed_records").alias("failing_records")))


def quality_report(log: DataFrame) -> DataFrame:
    """For each pipeline's latest started run, passing and failing counts per
    dataset and expectation. Late events count for their own run; a latest
    run without counts yields no rows for its pipeline. The latest-run table
    has one row per pipeline; adaptive execution broadcasts it when its
    measured size is small."""
    latest = latest_runs(log).select("pipeline_id", "update_id")
    rows = progress_events(log, latest).select("pipeline_id", F.explode(_payload(F.col("details"))).alias("e"))
    return (rows.groupBy("pipeline_id", F.col("e.dataset").alias("dataset"),
                         F.col("e.name").alias("expectation"))
                .agg(F.sum("e.passed_records").alias("passing_records"),
                     F.sum("e.failed_records").alias("failing_records")))


def run_history(log: DataFrame) -> DataFrame:
    """Per run, dataset and expectation: pipeline_id, update_id, started_at
    (earliest start event of the run, NULL if none), dataset, expectation,
    passing_records, failing_records."""
    starts = (log.filter(F.col("event_type") == RUN_START)
                 .groupBy(F.col("origin.update_id").alias("_uid"))
                 .agg(F.min("timestamp").alias("started_at")))
    sums = run_sums(log)
    out = sums.join(starts, sums["update_id"] == starts["_uid"], "left")
    return out.select("pipeline_id", "update_id", "started_at", "dataset", "expectation",
                      "passing_records", "failing_records")


def _fail_rate(passing: Column, failing: Column) -> Column:
    total = passing + failing
    return F.when(total != 0, failing / total)


def run_delta(log: DataFrame) -> DataFrame:
    """Each pipeline's latest run against the run started just before it, per
    dataset and expectation: failure rates and their change. Run sums are
    computed once; each run is tagged as latest or previous and the two
    rates are pivoted by conditional aggregation."""
    starts = (log.filter(F.col("event_type") == RUN_START)
                 .groupBy(F.col("origin.pipeline_id").alias("pipeline_id"), F.col("origin.update_id").alias("uid"))
                 .agg(F.max("timestamp").alias("ts")))
    place = F.row_number().over(Window.partitionBy("pipeline_id").orderBy(F.desc("ts"), F.desc("uid")))
    last_two = starts.withColumn("_place", place).filter("_place <= 2")  # each task keeps two before the shuffle
    runs = last_two.groupBy("pipeline_id").agg(F.max(F.when(F.col("_place") == 1, F.col("uid"))).alias("latest_update_id"),
                                               F.max(F.when(F.col("_place") == 2, F.col("uid"))).alias("previous_update_id"))
    roles = runs.select("pipeline_id", "latest_update_id", "previous_update_id", F.inline(F.array(
        F.struct(F.col("latest_update_id").alias("_uid"), F.lit(True).alias("_is_latest")),
        F.struct(F.col("previous_update_id").alias("_uid"), F.lit(False).alias("_is_latest"))))
    ).filter(F.col("_uid").isNotNull())
    compared = roles.select(F.col("_uid").alias("update_id"))
    sums = run_sums(log, compared).select(F.col("update_id").alias("_uid"), "dataset", "expectation",
                                _fail_rate(F.col("passing_records"), F.col("failing_records")).alias("_rate"))
    tagged = sums.join(roles, "_uid")
    out = tagged.groupBy("pipeline_id", "dataset", "expectation").agg(
        F.first("latest_update_id").alias("latest_update_id"),
        F.first("previous_update_id", ignorenulls=True).alias("previous_update_id"),
        F.max(F.when(F.col("_is_latest"), F.col("_rate"))).alias("latest_fail_rate"),
        F.max(F.when(~F.col("_is_latest"), F.col("_rate"))).alias("previous_fail_rate"))
    return out.select("pipeline_id", "dataset", "expectation", "latest_update_id", "previous_update_id",
                      "latest_fail_rate", "previous_fail_rate",
                      (F.col("latest_fail_rate") - F.col("previous_fail_rate")).alias("delta"))


def payload_problems(log: DataFrame) -> DataFrame:
    """Progress events (each id once) with a reason when their payload holds
    no usable counts, else NULL: all columns of ``progress_events`` plus
    ``reason``: 'null_details', 'malformed_json' or 'no_expectations'."""
    ev = progress_events(log)
    parsed = F.try_parse_json(F.col("details"))
    arr = F.try_variant_get(parsed, EXPECTATIONS_PATH, "array<variant>")
    reason = (F.when(F.col("details").isNull(), F.lit("null_details"))
               .when(parsed.isNull(), F.lit("malformed_json"))
               .when(arr.isNull() | (F.size(arr) == 0), F.lit("no_expectations")))
    return ev.withColumn("reason", reason)


def bad_payloads(log: DataFrame) -> DataFrame:
    """Progress events whose payload carries no usable expectation counts:
    id, timestamp, pipeline_id, update_id, flow_name, reason."""
    return (payload_problems(log).filter(F.col("reason").isNotNull())
            .select("id", "timestamp", "pipeline_id", "update_id", "flow_name", "reason"))


def event_id(*parts: str) -> str:
    """A stable UUID-shaped event id, so a retried append repeats the same ids
    (and readers, which count each id once, are unaffected)."""
    return str(uuid.UUID(hashlib.md5("|".join(parts).encode()).hexdigest()))


def new_run_id() -> str:
    """A fresh run id."""
    return str(uuid.uuid4())


def next_start_time(log: DataFrame) -> dt.datetime:
    """A run start one second after every timestamp in the log."""
    last = log.agg(F.max("timestamp")).first()[0]
    base = last if last is not None else dt.datetime(2026, 1, 1)
    return base.replace(microsecond=0) + dt.timedelta(seconds=1)


def run_events(spark: SparkSession, scores: DataFrame, pipeline_id: str, run_id: str,
               started_at: dt.datetime) -> DataFrame:
    """Events of one run: a start event at ``started_at`` and one progress
    event per dataset of ``scores`` (dataset, expectation, passing_records,
    failing_records), in the run log's schema."""
    start = spark.createDataFrame(
        [(event_id(pipeline_id, run_id, RUN_START), started_at, RUN_START, "INFO",
          (pipeline_id, run_id, None), '{"create_update":{"cause":"API_CALL","full_refresh":true}}')],
        LOG_SCHEMA)
    per_ds = scores.groupBy("dataset").agg(F.collect_list(F.struct(
        F.col("expectation").alias("name"), F.col("dataset").alias("dataset"),
        F.col("passing_records").alias("passed_records"),
        F.col("failing_records").alias("failed_records"))).alias("e"))
    details = F.to_json(F.struct(F.struct(
        F.lit("COMPLETED").alias("status"),
        F.struct(F.lit(0).alias("dropped_records"), F.col("e").alias("expectations")).alias("data_quality"),
    ).alias("flow_progress")))
    eid = F.expr(
        "regexp_replace(md5(concat_ws('|', '%s', '%s', 'flow_progress', dataset)), "
        "'^(.{8})(.{4})(.{4})(.{4})(.{12})$', '$1-$2-$3-$4-$5')" % (pipeline_id, run_id))
    progress = per_ds.select(
        eid.alias("id"),
        ntz_literal(started_at + dt.timedelta(seconds=1)).alias("timestamp"),
        F.lit(PROGRESS).alias("event_type"), F.lit("INFO").alias("level"),
        F.struct(F.lit(pipeline_id).alias("pipeline_id"), F.lit(run_id).alias("update_id"),
                 F.col("dataset").alias("flow_name")).alias("origin"),
        details.alias("details"))
    return start.unionByName(progress)


def record_run(spark: SparkSession, log_table: str, scores: DataFrame, pipeline_id: str,
               run_id: str | None = None, started_at: dt.datetime | None = None) -> str:
    """Append one run's events to the run log table and return the run id.
    Write the checked tables first, then call this."""
    log = spark.table(log_table)
    run_id = run_id or new_run_id()
    started_at = started_at or next_start_time(log)
    events = run_events(spark, scores, pipeline_id, run_id, started_at)
    events.select(*log.columns).write.insertInto(log_table)
    return run_id
