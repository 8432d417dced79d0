"""Batch quality jobs over the taxi trips and driver roster.

Each job takes a Spark session and the folder of input tables. Jobs that
publish tables write them into the workspace namespace derived from that
folder (see ``rowcheck.sources.workspace``) and return what they published or
counted. Nothing is collected to the driver except single numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.operators import checks, dedup, diagnose, profile
from rowcheck.operators.enrich import key_counts
from rowcheck.plans import taxi
from rowcheck.rules import RuleSet
from rowcheck.sources import runlog, tables
from rowcheck.sources.inputs import read_input
from rowcheck.sources.loads import InsertOnlyTable
from rowcheck.sources.workspace import Workspace


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input trips table."""
    return read_input(spark, data_dir, taxi.TRIPS)


def drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input driver roster."""
    return read_input(spark, data_dir, taxi.DRIVERS)


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input state lookup."""
    return read_input(spark, data_dir, taxi.STATES)


def checked_drivers(spark: SparkSession, data_dir: str, lookup: DataFrame | None = None) -> DataFrame:
    """The roster enriched with lookup matches and per-name row counts."""
    return taxi.enrich_drivers(drivers(spark, data_dir), lookup if lookup is not None else states(spark, data_dir))


# ---------------------------------------------------------------- publishing

def run_log_table(ws: Workspace, data_dir: str) -> str:
    """The workspace's run log: created once as a copy of the input log, then
    only appended to."""
    name = ws.table(taxi.RUN_LOG)
    if not ws.exists(taxi.RUN_LOG):
        tables.create_once(read_input(ws.spark, data_dir, taxi.RUN_LOG), name)
    return name


def publish_checked(ws: Workspace, df: DataFrame, name: str, comment: str, rules, dataset: str) -> DataFrame:
    """Refresh table ``name`` with every row of ``df`` and score ``rules`` in
    the same pass (an observation on the write). Returns the scores."""
    watched, obs = checks.observed(df, rules, f"scores_{name.replace('`', '').replace('.', '_')}")
    ws.publisher.refresh(watched, name, comment)
    ws.expose(name)
    return checks.observed_scores(ws.spark, obs, rules, dataset)


def log_scores(ws: Workspace, data_dir: str, scores: DataFrame, pipeline_id: str = taxi.TAXI_PIPELINE_ID) -> str:
    """Record a run with these scores; the checked table is already written."""
    return runlog.record_run(ws.spark, run_log_table(ws, data_dir), scores, pipeline_id)


# ---------------------------------------------------------------- trips

def trips_dq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish terrible_trips_dq (every trip row, with a comment), score the six
    trip rules in the same pass, and log the run. Returns the scores."""
    ws = Workspace.for_inputs(spark, data_dir)
    scores = publish_checked(ws, trips(spark, data_dir), taxi.TRIPS_DATASET, taxi.TRIPS_COMMENT,
                             taxi.trip_rules(), taxi.TRIPS_DATASET)
    log_scores(ws, data_dir, scores)
    return scores


DISTANCE_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW terrible_trips_dq_sql
AS SELECT *, trip_distance > 0 AS distance_example FROM taxi_trips
"""


def trips_dq_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the checked copy of trips that a SQL view declares: every trip
    and, as a column named after it, whether the constraint holds. Logs the
    constraint's counts and returns them."""
    ws = Workspace.for_inputs(spark, data_dir)
    trips(spark, data_dir).createOrReplaceTempView(taxi.TRIPS)
    spark.sql(DISTANCE_VIEW)
    name, rules = "terrible_trips_dq_sql", RuleSet([("distance_example", "distance_example")])
    scores = publish_checked(ws, spark.table(name), name, "", rules, name)
    log_scores(ws, data_dir, scores)
    return scores


def trip_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish terrible_trips_dq_status: every trip plus one pass flag per rule."""
    ws = Workspace.for_inputs(spark, data_dir)
    status = checks.with_status(trips(spark, data_dir), taxi.trip_rules())
    out = ws.publisher.refresh(status, "terrible_trips_dq_status")
    ws.expose("terrible_trips_dq_status")
    return out


def trips_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trips failing any rule and publish valid_trips and
    quarantined_trips from one write. Returns all flagged trips."""
    ws = Workspace.for_inputs(spark, data_dir)
    flagged = checks.with_quarantine(trips(spark, data_dir), taxi.trip_rules())
    out, _, _ = ws.publisher.refresh_split(flagged, checks.QUARANTINE_FLAG, "valid_trips", "quarantined_trips")
    tables.register_view(out, "quarantine_trips")
    ws.expose("valid_trips", "quarantined_trips")
    return out


def trip_failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per exact sorted set of failing trip rules."""
    return checks.failure_signatures(trips(spark, data_dir), taxi.trip_rules())


def trip_scores_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing and failing trips per pickup date (as stored) and rule."""
    day = F.to_date(F.col("tpep_pickup_datetime")).alias("pickup_date")
    out = checks.score_by(trips(spark, data_dir), [day], taxi.trip_rules(), taxi.TRIPS_DATASET, ["pickup_date"])
    return out.select("pickup_date", "expectation", "passing_records", "failing_records")


def sampled_rule_pass_rates(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """Trip rule pass rates estimated from a seeded Bernoulli sample of trips."""
    return checks.sampled_pass_rates(trips(spark, data_dir), taxi.trip_rules(), fraction, seed)


def missing_driver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose driver is NULL (empty strings are not missing)."""
    return diagnose.find_missing(trips(spark, data_dir), "driver")


def overlong_pickup_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pickup zip prints as more than five characters."""
    return diagnose.find_overlong(trips(spark, data_dir), "pickup_zip", 5)


def excess_precision_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare changes when rounded half-up to two places."""
    return diagnose.find_excess_scale(trips(spark, data_dir), "fare_amount", 2)


def sample_violations(spark: SparkSession, data_dir: str, rule: str = "driver_completeness",
                      n: int = 5) -> DataFrame:
    """Up to ``n`` trips failing ``rule`` (a NULL result fails)."""
    r = taxi.trip_rules()[rule]
    return diagnose.first_rows(diagnose.find_failing(trips(spark, data_dir), r.passed()), n)


def trips_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN and present values per trip column."""
    return profile.null_profile(trips(spark, data_dir))


def trip_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows delivered more than once, identical in every column, with their copies."""
    return dedup.exact_duplicates(trips(spark, data_dir))


VERSION_ORDER = ["ingested_at", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance",
                 "fare_amount", "pickup_zip", "dropoff_zip", "driver"]


def trip_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip id: the latest arrival, ties by the remaining columns."""
    return dedup.latest_version(trips(spark, data_dir), "trip_id", VERSION_ORDER)


def trips_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of trips, written only if the snapshot is absent."""
    ws = Workspace.for_inputs(spark, data_dir)
    out = tables.snapshot(trips(spark, data_dir), ws.table("trips_snapshot"))
    ws.expose("trips_snapshot")
    return out


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per trip column, from HLL sketches in one pass."""
    return profile.approx_distincts(trips(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quantiles at 1%, 25%, 50%, 75% and 99%."""
    q = profile.approx_quantiles(trips(spark, data_dir), "fare_amount", [0.01, 0.25, 0.5, 0.75, 0.99])
    return q.select("p", F.col("quantile").alias("fare_quantile"))


def approx_driver_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Drivers with at least ``share`` of the trips that name a driver, with their trip counts."""
    return profile.heavy_hitters(trips(spark, data_dir), "driver", share, "est_rows")


def distinct_trip_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct driver values of trips, NULL included."""
    return trips(spark, data_dir).select("driver").distinct()


def trip_driver_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip drivers with no roster row, with their trip counts."""
    return profile.orphans(trips(spark, data_dir), "driver", drivers(spark, data_dir), "driver", "trip_rows")


def driver_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver names differing only in case or white space, across trips and roster."""
    out = profile.name_variants({"trip": trips(spark, data_dir), "roster": drivers(spark, data_dir)}, "driver")
    return out.select("name_key", "spellings", "trip_rows", "roster_rows")


def roster_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster driver: 'valid' if any of its rows passes every rule, else
    'quarantined'. NULL names are left out. A name on several rows fails the
    uniqueness rule on all of them, so one aggregation per name decides:
    valid when the name has exactly one row and that row passes the other
    rules. No per-row count is joined back."""
    matched = taxi.match_states(drivers(spark, data_dir), states(spark, data_dir))
    others = RuleSet([r for r in taxi.driver_rules() if r.name != "driver_uniqueness"])
    per_name = (matched.filter(F.col("driver").isNotNull()).groupBy("driver")
                       .agg(F.count(F.lit(1)).alias("_rows"), F.bool_or(others.all_passed()).alias("_ok")))
    valid = (F.col("_rows") == 1) & F.col("_ok")
    return per_name.select(F.col("driver").alias("_rdriver"),
                           F.when(valid, "valid").otherwise("quarantined").alias("_status"))


def trips_by_driver_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip driver (NULL one group): trips, failing trips and the roster
    status. Trips are reduced to one row per driver before the join."""
    per_driver = (trips(spark, data_dir).groupBy("driver")
                  .agg(F.count(F.lit(1)).alias("trips"),
                       F.count_if(taxi.trip_rules().any_failed()).alias("failing_trips")))
    status = roster_status(spark, data_dir)
    out = per_driver.join(status, per_driver["driver"] == status["_rdriver"], "left")
    return out.select("driver", "trips", "failing_trips",
                      F.coalesce(F.col("_status"), F.lit("unknown")).alias("roster_status"))


# ---------------------------------------------------------------- drivers

def drivers_dq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish taxi_driver_dq (roster plus helper columns, with a comment),
    score the eight driver rules in the same pass and log the run. Returns
    the published table."""
    ws = Workspace.for_inputs(spark, data_dir)
    scores = publish_checked(ws, checked_drivers(spark, data_dir), taxi.DRIVERS_DATASET,
                             taxi.DRIVERS_COMMENT, taxi.driver_rules(), taxi.DRIVERS_DATASET)
    log_scores(ws, data_dir, scores)
    return spark.table(ws.table(taxi.DRIVERS_DATASET))


def driver_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the eight driver rules. Uniqueness is scored from per-name
    counts; the other rules need only the lookup matches, so the roster is
    never joined to its own counts."""
    roster = drivers(spark, data_dir)
    matched = taxi.match_states(roster, states(spark, data_dir))
    rules = taxi.driver_rules()
    others = RuleSet([r for r in rules if r.name != "driver_uniqueness"])
    return checks.score(matched, others, taxi.DRIVERS_DATASET).unionByName(
        checks.unique_key_score(roster, ["driver"], "driver_uniqueness", taxi.DRIVERS_DATASET))


def driver_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked roster rows with one never-NULL flag per driver rule (not published)."""
    return checks.with_status(checked_drivers(spark, data_dir), taxi.driver_rules())


def driver_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish taxi_driver_dq_status: checked rows plus one flag per rule."""
    ws = Workspace.for_inputs(spark, data_dir)
    out = ws.publisher.refresh(driver_status(spark, data_dir), "taxi_driver_dq_status")
    ws.expose("taxi_driver_dq_status")
    return out


def driver_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag checked drivers failing any rule; publish valid_drivers and
    quarantined_drivers from one write. Returns the flagged rows."""
    ws = Workspace.for_inputs(spark, data_dir)
    flagged = checks.with_quarantine(checked_drivers(spark, data_dir), taxi.driver_rules())
    out, _, _ = ws.publisher.refresh_split(flagged, checks.QUARANTINE_FLAG, "valid_drivers", "quarantined_drivers")
    tables.register_view(out, "quarantine_drivers")
    ws.expose("valid_drivers", "quarantined_drivers")
    return out


def _subset_route():
    return ~(F.col("age_validity" + checks.FLAG_SUFFIX) & F.col("state_validity" + checks.FLAG_SUFFIX))


def driver_subset_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route status rows on the age and state rules only; publish
    quarantine_subset and valid_subset. Returns the quarantined subset."""
    ws = Workspace.for_inputs(spark, data_dir)
    _, _, quarantined = ws.publisher.refresh_split(driver_status(spark, data_dir), _subset_route(),
                                                   "valid_subset", "quarantine_subset")
    ws.expose("valid_subset", "quarantine_subset")
    return quarantined


def state_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows failing the state validity rule."""
    return checks.where_status(driver_status(spark, data_dir), failed=["state_validity"])


def quarantine_age_passed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the age-or-state quarantine subset that passed the age rule."""
    _, quarantined = checks.split_status(driver_status(spark, data_dir), taxi.SUBSET_RULES)
    return checks.where_status(quarantined, passed=["age_validity"])


def status_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the driver status table and list its columns in order."""
    ws = Workspace.for_inputs(spark, data_dir)
    driver_status_table(spark, data_dir)
    return tables.describe(spark, ws.table("taxi_driver_dq_status"))


def quarantine_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined roster rows with the sorted names of the rules they fail."""
    out = checks.with_failed_rules(checked_drivers(spark, data_dir), taxi.driver_rules())
    return out.filter(F.size("failed_rules") > 0)


def driver_failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked roster rows per exact sorted set of failing driver rules."""
    return checks.failure_signatures(checked_drivers(spark, data_dir), taxi.driver_rules())


def driver_rule_cofailures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing both rules, for every pair of driver rules."""
    return checks.cofailures(checked_drivers(spark, data_dir), taxi.driver_rules())


def driver_entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows per exact driver value, NULL as one group."""
    return key_counts(drivers(spark, data_dir), ["driver"], "num_driver_entries")


def hot_driver_row_count(spark: SparkSession, data_dir: str, name: str = taxi.SHARED_DRIVER) -> DataFrame:
    """Exactly one row: roster rows carrying ``name`` (0 when none)."""
    return drivers(spark, data_dir).filter(F.col("driver") == F.lit(name)).agg(F.count(F.lit(1)).alias("n"))


def hot_driver_records(spark: SparkSession, data_dir: str, name: str = taxi.SHARED_DRIVER) -> DataFrame:
    """Every roster row carrying ``name``."""
    return diagnose.find_records(drivers(spark, data_dir), "driver", name)


def negated_age_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows with age at most zero (NULL ages are left out)."""
    return diagnose.find_false(drivers(spark, data_dir), "age <= 0")


def top_duplicate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent roster names with their row counts."""
    return diagnose.top_keys(drivers(spark, data_dir), "driver", 5, "driver_count")


def top_age_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five oldest roster rows above age 100."""
    return diagnose.top_outliers(drivers(spark, data_dir), "age", 100, 5,
                                 tie_break=["driver", "years_driving", "state", "phone_number"])


def phone_layout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows per phone layout, zero counts included."""
    return profile.classify(drivers(spark, data_dir), "phone_number", taxi.PHONE_LAYOUTS, "missing", "invalid")


# ---------------------------------------------------------------- lookup

def invalid_state_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster states matching no lookup name or code, with their row counts."""
    return profile.unmatched_values(drivers(spark, data_dir), "state", states(spark, data_dir), ["state", "stateabv"])


def state_lookup_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lookup pair: roster rows matching its name and rows matching its code."""
    return profile.lookup_usage(drivers(spark, data_dir), "state", states(spark, data_dir), "state", "stateabv")


def state_lookup_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup names or codes that occur on more than one lookup row."""
    return profile.repeated_values(states(spark, data_dir), ["state", "stateabv"])


def load_lookup(ws: Workspace, data_dir: str) -> InsertOnlyTable:
    """Ensure the lasting lookup table ``states`` exists, created from the
    state list, then merge the proposed rows into it: insert-only on the state
    name, so a rerun adds no row whose name is already present (a NULL name
    matches nothing and is inserted by every run)."""
    lookup = InsertOnlyTable(ws.spark, ws.lasting_path("states"))
    lookup.create_once(states(ws.spark, data_dir).select("state", "stateabv"))
    lookup.insert_missing(read_input(ws.spark, data_dir, taxi.STATE_UPDATES).select("state", "stateabv"), ["state"])
    lookup.register(ws.table("states"))
    ws.expose("states")
    return lookup


def state_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lasting lookup table. Returns the rows it had after its first
    load, whatever was loaded since; the table itself is ``states``."""
    return load_lookup(Workspace.for_inputs(spark, data_dir), data_dir).rows(loads=2)


# ---------------------------------------------------------------- schema

EXPECTED_TYPES = {
    taxi.TRIPS: {"tpep_pickup_datetime": "timestamp", "tpep_dropoff_datetime": "timestamp",
                 "trip_distance": "int", "pickup_zip": "int", "dropoff_zip": "int",
                 "fare_amount": "double", "driver": "string"},
    taxi.DRIVERS: {"driver": "string", "state": "string", "phone_number": "string",
                   "age": "int", "years_driving": "int"},
    taxi.STATES: {"state": "string", "stateabv": "string"},
}


def schema_report(spark: SparkSession, frames: dict[str, DataFrame], expected: dict[str, dict[str, str]]) -> DataFrame:
    """One row per expected column and per unexpected actual column:
    table_name, column_name, expected_type, actual_type, ok. Names match
    ignoring case; timestamp_ntz satisfies timestamp."""
    rows = []
    for table, df in frames.items():
        actual = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
        want = {k.lower(): v for k, v in expected.get(table, {}).items()}
        for col in list(want) + [c for c in actual if c not in want]:
            e, a = want.get(col), actual.get(col)
            ok = e is None or a == e or (e == "timestamp" and a == "timestamp_ntz")
            rows.append((table, col, e, a, bool(ok)))
    return spark.createDataFrame(rows, "table_name string, column_name string, expected_type string, "
                                       "actual_type string, ok boolean")


def input_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and actual column types of the input tables, with an ok flag per column."""
    frames = {t: read_input(spark, data_dir, t) for t in EXPECTED_TYPES}
    return schema_report(spark, frames, EXPECTED_TYPES)


# ---------------------------------------------------------------- versions and arrival

def trip_correction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids delivered in more than one distinct version (corrections):
    trip_id, versions (distinct rows), deliveries (rows), first_arrival and
    last_arrival. Exact copies are merged first, so both steps are partial
    aggregations."""
    src = trips(spark, data_dir)
    copies = src.groupBy(*src.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_trip = copies.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("deliveries"),
        F.min("ingested_at").alias("first_arrival"), F.max("ingested_at").alias("last_arrival"))
    return per_trip.filter(F.col("versions") >= 2)


def arrival_delay_profile(spark: SparkSession, data_dir: str, late_after_hours: int = 24) -> DataFrame:
    """Timeliness per pickup date (NULL pickups form one group): trips,
    late_trips (arrived more than ``late_after_hours`` after the later of the
    two trip times) and max_delay_seconds. Shows how much lateness a
    watermark must allow."""
    src = trips(spark, data_dir)
    delay = F.expr("timestampdiff(MICROSECOND, greatest(tpep_pickup_datetime, tpep_dropoff_datetime), ingested_at)")
    return (src.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
               .agg(F.count(F.lit(1)).alias("trips"),
                    F.count_if(delay > F.lit(late_after_hours * 3600 * 1_000_000)).alias("late_trips"),
                    F.max(F.floor(delay / 1_000_000)).cast("bigint").alias("max_delay_seconds")))
