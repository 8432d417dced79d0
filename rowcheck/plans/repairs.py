"""Repairing trips and the driver roster, and publishing what passes the rules afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.operators import checks, repair
from rowcheck.plans import taxi
from rowcheck.plans.taxi_jobs import drivers, states, trips
from rowcheck.sources.workspace import Workspace


def repaired_trips(source: DataFrame, corrections: DataFrame) -> DataFrame:
    """Trips with times in order, fares of two decimals and corrected driver names (driver, right), plus
    changed_columns, the sorted names of what changed. Row for row; all else stays."""
    fixed = {
        **repair.in_order("tpep_pickup_datetime", "tpep_dropoff_datetime"),
        "fare_amount": F.round("fare_amount", 2),  # rounds the printed value, halves away from zero
        "driver": F.coalesce("right", "driver"),
    }
    joined = source.join(corrections, "driver", "left")
    changed = F.array_compact(F.array(*[F.when(~fixed[c].eqNullSafe(F.col(c)), F.lit(c)) for c in sorted(fixed)]))
    return joined.select(*[fixed.get(c, F.col(c)).alias(c) for c in source.columns], changed.alias("changed_columns"))


def trips_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair what is certain in the trips and check them again.

    Publishes repaired_trips and, for those that still fail a rule,
    unrepaired_trips, and the driver names that were corrected. Returns all
    trips with what changed and whether they are quarantined."""
    ws = Workspace.for_inputs(spark, data_dir)
    source = trips(spark, data_dir)
    # Read back from its files, the table has a known size, and Spark broadcasts it if it is small.
    corrections = ws.publisher.refresh(repair.spelling_corrections(source, "driver", drivers(spark, data_dir), "driver"),
                                       "driver_name_corrections")
    flagged = checks.with_quarantine(repaired_trips(source, corrections), taxi.trip_rules())
    out, _, _ = ws.publisher.refresh_split(flagged, checks.QUARANTINE_FLAG, "repaired_trips", "unrepaired_trips")
    ws.expose("repaired_trips", "unrepaired_trips")
    return out


def driver_roster_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring roster names, states and phone numbers to one form, merge rows that
    become equal, and check them again.

    Publishes repaired_drivers and, for rows that still fail a rule,
    unrepaired_drivers. Returns the merged rows with how many source rows each
    stands for and whether it is quarantined."""
    ws = Workspace.for_inputs(spark, data_dir)
    lookup = states(spark, data_dir)
    tidy = drivers(spark, data_dir).select(*taxi.DRIVER_COLUMNS).withColumns(
        {"driver": repair.tidy_spaces("driver"), "phone_number": repair.ten_digits("phone_number")})
    merged = (repair.with_codes(tidy, "state", lookup, "state", "stateabv")
              .groupBy(*taxi.DRIVER_COLUMNS).agg(F.count(F.lit(1)).alias("source_rows")))
    flagged = checks.with_quarantine(taxi.enrich_drivers(merged, lookup), taxi.driver_rules())
    out, _, _ = ws.publisher.refresh_split(flagged.select(*merged.columns, checks.QUARANTINE_FLAG), checks.QUARANTINE_FLAG,
                                           "repaired_drivers", "unrepaired_drivers")
    ws.expose("repaired_drivers", "unrepaired_drivers")
    return out
