"""Trips on their way to readers: release from quarantine, and publishing by audited days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.operators import checks
from rowcheck.operators.release import quarantine_history
from rowcheck.plans import taxi
from rowcheck.plans.taxi_jobs import VERSION_ORDER, trip_latest_version, trips
from rowcheck.sources.gated import GatedTable
from rowcheck.sources.workspace import Workspace


def trip_quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work off the trip quarantine: a trip is released when its later versions pass every rule.

    Publishes each trip's latest version either in current_valid_trips or, if
    it still fails a rule, in current_quarantined_trips. Returns every trip
    that was ever quarantined, with the times and the reasons."""
    ws = Workspace.for_inputs(spark, data_dir)
    latest = checks.with_quarantine(trip_latest_version(spark, data_dir), taxi.trip_rules())
    ws.publisher.refresh_split(latest, checks.QUARANTINE_FLAG, "current_valid_trips", "current_quarantined_trips")
    ws.expose("current_valid_trips", "current_quarantined_trips")
    return quarantine_history(trips(spark, data_dir), "trip_id", VERSION_ORDER, taxi.trip_rules())


def trips_gated_publish(spark: SparkSession, data_dir: str, greatest_failing_share: float = 0.5) -> DataFrame:
    """Write, audit, publish: each arrival day's trips go to gated_trips, whole,
    if at most ``greatest_failing_share`` of them fail a rule, else to held_trips.

    A day that was published and has not changed since is left as it is.
    Returns one row per day with its counts and whether it is published."""
    ws = Workspace.for_inputs(spark, data_dir)
    gate = GatedTable(spark, ws.lasting_path("gated_trips"), ws.table("gated_trips"), ws.table("held_trips"), "arrival_date")
    audited = gate.submit(trips(spark, data_dir), F.to_date("ingested_at"), taxi.trip_rules(), greatest_failing_share)
    ws.expose("gated_trips", "held_trips")
    return audited.select("arrival_date", F.col("rows").alias("trips"), F.col("failing_rows").alias("failing_trips"),
                          F.col("accepted").alias("published"))
