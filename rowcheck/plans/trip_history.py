"""Jobs over the trips' versions and times: restated figures, double bookings and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcheck.operators import running
from rowcheck.plans import taxi
from rowcheck.plans.taxi_jobs import VERSION_ORDER, trip_latest_version, trips


def daily_fare_restatement(spark: SparkSession, data_dir: str, report_after_hours: int = 24) -> DataFrame:
    """Valid trips and their fares per pickup day, as first reported and as known now.

    A day is first reported ``report_after_hours`` after it ended. A version of
    a trip counts in a report if it had arrived by then and the trip's next
    version had not. So one pass over each trip's versions gives both reports."""
    at, rest = VERSION_ORDER[0], VERSION_ORDER[1:]
    versions = trips(spark, data_dir).groupBy("trip_id", at).agg(F.max(F.struct(*rest)).alias("_v")).select("trip_id", at, "_v.*")
    judged = versions.select("trip_id", at, F.to_date("tpep_pickup_datetime").alias("pickup_date"), "fare_amount", taxi.trip_rules().all_passed().alias("_ok"))
    following = judged.withColumn("_next", F.lead(at).over(Window.partitionBy("trip_id").orderBy(at)))
    report = F.col("pickup_date").cast("timestamp_ntz") + F.expr(f"INTERVAL '{24 + report_after_hours}' HOUR")
    current = F.col("_next").isNull()
    first = (F.col(at) < report) & (current | (F.col("_next") >= report))

    def fares(which: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("fare_amount"))), F.lit(0.0))

    return (following.filter("_ok").filter(first | current).groupBy("pickup_date")
            .agg(F.count_if(first).alias("first_trips"), fares(first).alias("first_fares"),
                 F.count_if(current).alias("current_trips"), fares(current).alias("current_fares")))


def driver_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips during which the same driver was also on another trip, and on how many."""
    times = F.array("tpep_pickup_datetime", "tpep_dropoff_datetime")
    spans = (trip_latest_version(spark, data_dir)
             .filter("driver IS NOT NULL AND tpep_pickup_datetime <> tpep_dropoff_datetime")
             .select("trip_id", "driver", F.array_min(times).alias("trip_start"), F.array_max(times).alias("trip_end")))
    return running.overlapping(spans, "trip_id", "driver", "trip_start", "trip_end", "clashing_trips")


def trip_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each numeric trip column's distribution moved from one arrival month to the next."""
    return running.monthly_drift(trips(spark, data_dir), ["trip_distance", "fare_amount", "pickup_zip", "dropoff_zip"], "ingested_at")
