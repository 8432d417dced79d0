"""Building dirty tables from clean ones, for exercising the checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.operators import checks, defects
from rowcheck.plans import taxi
from rowcheck.sources import tables
from rowcheck.sources.inputs import read_input
from rowcheck.sources.workspace import Workspace

SEED = 42


def dirty_trips_build(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Create terrible_trips once from the trips table with keyed defect draws;
    a rerun keeps the first result."""
    ws = Workspace.for_inputs(spark, data_dir)
    src = read_input(spark, data_dir, taxi.TRIPS)
    out = tables.create_once(defects.dirty_trips(src, "trip_id", seed), ws.table("terrible_trips"))
    ws.expose("terrible_trips")
    return out


def defect_detection_report(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Plant known defects in the trips and count, per trip rule, the rows it catches, misses and wrongly flags."""
    dirty = defects.dirty_trips(read_input(spark, data_dir, taxi.TRIPS), "trip_id", seed, planted=True)
    return checks.detection_report(dirty, taxi.trip_rules(), "planted")


def dirty_drivers_build(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Create the roster once from the distinct trip drivers, then append 20
    rows of the fixed duplicate name while it has fewer than 2 rows."""
    ws = Workspace.for_inputs(spark, data_dir)
    src = read_input(spark, data_dir, taxi.TRIPS)
    lookup = read_input(spark, data_dir, taxi.STATES)
    name = ws.table("taxi_drivers")
    tables.create_once(defects.dirty_drivers(src, lookup, seed), name)
    dups = defects.duplicate_rows(spark, defects.DUPLICATE_DRIVER, lookup, 20, seed)
    out = tables.append_if_fewer(dups, name, F.col("driver") == F.lit(defects.DUPLICATE_DRIVER), 2)
    ws.expose("taxi_drivers")
    return out


def defect_sql_functions(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Register the generators as SQL functions and build dirty trips with a
    SQL statement over the trips table."""
    lookup = read_input(spark, data_dir, taxi.STATES)
    defects.register_sql_functions(spark, lookup)
    read_input(spark, data_dir, taxi.TRIPS).createOrReplaceTempView("trips_source")
    return spark.sql(f"""
        SELECT trip_id,
               CASE WHEN defect_swap(cast(trip_id AS string), {seed})
                    THEN tpep_dropoff_datetime ELSE tpep_pickup_datetime END AS tpep_pickup_datetime,
               CASE WHEN defect_swap(cast(trip_id AS string), {seed})
                    THEN tpep_pickup_datetime ELSE tpep_dropoff_datetime END AS tpep_dropoff_datetime,
               defect_distance(cast(trip_id AS string), {seed}) AS trip_distance,
               round(defect_fare(cast(trip_id AS string), {seed}), 5) AS fare_amount,
               defect_pickup_zip(cast(trip_id AS string), {seed}) AS pickup_zip,
               dropoff_zip,
               defect_driver(cast(trip_id AS string), {seed}) AS driver,
               defect_state(cast(trip_id AS string), {seed}) AS driver_state,
               defect_phone(cast(trip_id AS string), {seed}) AS driver_phone
        FROM trips_source""")
