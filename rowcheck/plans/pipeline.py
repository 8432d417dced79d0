"""One complete quality run over the taxi tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.operators import checks
from rowcheck.plans import taxi
from rowcheck.plans.taxi_jobs import _subset_route, drivers, load_lookup, publish_checked, run_log_table, trips
from rowcheck.sources import runlog, tables
from rowcheck.sources.workspace import Workspace


def dq_run_entry(spark: SparkSession, data_dir: str, pipeline_id: str = taxi.TAXI_PIPELINE_ID) -> DataFrame:
    """Merge the lookup; publish the checked trips and drivers (scored while
    written); derive the status table and both quarantine splits from the
    published driver table; then log the run and return its report.

    Counts are logged only after every table is written, so a failed step
    leaves no counts in the log for tables that were not written.
    """
    ws = Workspace.for_inputs(spark, data_dir)
    lookup = load_lookup(ws, data_dir).rows()
    trip_scores = publish_checked(ws, trips(spark, data_dir), taxi.TRIPS_DATASET, taxi.TRIPS_COMMENT,
                                  taxi.trip_rules(), taxi.TRIPS_DATASET)
    driver_scores = publish_checked(ws, taxi.enrich_drivers(drivers(spark, data_dir), lookup),
                                    taxi.DRIVERS_DATASET, taxi.DRIVERS_COMMENT, taxi.driver_rules(),
                                    taxi.DRIVERS_DATASET)
    checked = spark.table(ws.table(taxi.DRIVERS_DATASET))
    rules = taxi.driver_rules()
    status = ws.publisher.refresh(checks.with_status(checked, rules), "taxi_driver_dq_status")
    split, _, _ = ws.publisher.refresh_split(checks.with_quarantine(checked, rules), checks.QUARANTINE_FLAG,
                                             "valid_drivers", "quarantined_drivers")
    tables.register_view(split, "quarantine_drivers")
    ws.publisher.refresh_split(status, _subset_route(), "valid_subset", "quarantine_subset")
    ws.expose("taxi_driver_dq_status", "valid_drivers", "quarantined_drivers", "valid_subset",
              "quarantine_subset")
    log_name = run_log_table(ws, data_dir)
    run_id = runlog.record_run(spark, log_name, trip_scores.unionByName(driver_scores), pipeline_id)
    report = runlog.run_sums(spark.table(log_name).filter(F.col("origin.update_id") == F.lit(run_id)))
    return report.select("dataset", "expectation", "passing_records", "failing_records")
