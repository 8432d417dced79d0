"""Single-operator jobs: each applies one operator or built-in function of the
package to the taxi tables, so its semantics can be checked on real data.
Every job takes a Spark session and the folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.functions import draws
from rowcheck.operators import checks, defects
from rowcheck.operators.enrich import with_key_count, with_match
from rowcheck.plans import taxi
from rowcheck.plans.taxi_jobs import checked_drivers, drivers, states, trips
from rowcheck.rules import RuleSet
from rowcheck.sources import runlog, tables
from rowcheck.sources.inputs import read_input
from rowcheck.sources.workspace import Workspace

# ---------------------------------------------------------------- tables and views


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the trips file as a table of the workspace namespace and read it
    back by name from that namespace."""
    ws = Workspace.for_inputs(spark, data_dir)
    if not ws.exists("taxi_trips_source"):
        spark.catalog.createTable(ws.table("taxi_trips_source"), path=f"{data_dir.rstrip('/')}/{taxi.TRIPS}.parquet",
                                  source="parquet")
    return tables.read_table(spark, "taxi_trips_source", ws.namespace)


def temp_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the run log as a session view and ask it in SQL how many runs each
    pipeline started: pipeline_id, runs."""
    tables.register_view(read_input(spark, data_dir, taxi.RUN_LOG), "run_log")
    return spark.sql("""
        SELECT origin.pipeline_id, count(DISTINCT origin.update_id) AS runs
        FROM run_log WHERE event_type = 'create_update'
        GROUP BY origin.pipeline_id""")


def _split_tables(spark: SparkSession, data_dir: str) -> Workspace:
    from rowcheck.plans.taxi_jobs import driver_quarantine_split
    driver_quarantine_split(spark, data_dir)
    return Workspace.for_inputs(spark, data_dir)


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published quarantined_drivers table: checked rows failing any rule."""
    return spark.table(_split_tables(spark, data_dir).table("quarantined_drivers"))


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published valid_drivers table: checked rows passing every rule."""
    return spark.table(_split_tables(spark, data_dir).table("valid_drivers"))


def valid_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published valid_subset table: status rows passing the age and state rules."""
    from rowcheck.plans.taxi_jobs import driver_subset_split
    driver_subset_split(spark, data_dir)
    return spark.table(Workspace.for_inputs(spark, data_dir).table("valid_subset"))


# ---------------------------------------------------------------- single rules

def _trip_rule(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return checks.score(trips(spark, data_dir), taxi.trip_rules().subset([name]), taxi.TRIPS_DATASET)


def _driver_rule(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Uniqueness is scored from the counts of the names, and only the state
    rule needs the lookup; all others read the roster alone."""
    rows = drivers(spark, data_dir)
    if name == "driver_uniqueness":
        return checks.unique_key_score(rows, ["driver"], name, taxi.DRIVERS_DATASET)
    if name == "state_validity":
        rows = taxi.match_states(rows, states(spark, data_dir))
    return checks.score(rows, taxi.driver_rules().subset([name]), taxi.DRIVERS_DATASET)


def rule_distance_range(spark, data_dir):
    """Pass and fail counts of the trip_distance_validity rule over the trips."""
    return _trip_rule(spark, data_dir, "trip_distance_validity")


def rule_fare_range(spark, data_dir):
    """Pass and fail counts of the fare_amount_validity rule over the trips."""
    return _trip_rule(spark, data_dir, "fare_amount_validity")


def rule_fare_precision(spark, data_dir):
    """Pass and fail counts of the fare_amount_precision rule over the trips."""
    return _trip_rule(spark, data_dir, "fare_amount_precision")


def rule_zip_range(spark, data_dir):
    """Pass and fail counts of the pickup_zip_validity rule over the trips."""
    return _trip_rule(spark, data_dir, "pickup_zip_validity")


def rule_time_order(spark, data_dir):
    """Pass and fail counts of the pickup_dropoff_compliance rule over the trips."""
    return _trip_rule(spark, data_dir, "pickup_dropoff_compliance")


def rule_trip_driver_present(spark, data_dir):
    """Pass and fail counts of the driver_completeness rule over the trips."""
    return _trip_rule(spark, data_dir, "driver_completeness")


def rule_driver_present(spark, data_dir):
    """Pass and fail counts of the driver_completeness rule over the checked roster."""
    return _driver_rule(spark, data_dir, "driver_completeness")


def rule_driver_unique(spark, data_dir):
    """Pass and fail counts of the driver_uniqueness rule over the checked roster."""
    return _driver_rule(spark, data_dir, "driver_uniqueness")


def rule_age_range(spark, data_dir):
    """Pass and fail counts of the age_validity rule over the checked roster."""
    return _driver_rule(spark, data_dir, "age_validity")


def rule_phone_present(spark, data_dir):
    """Pass and fail counts of the phone_number_completeness rule over the checked roster."""
    return _driver_rule(spark, data_dir, "phone_number_completeness")


def rule_phone_format(spark, data_dir):
    """Pass and fail counts of the phone_number_validity rule over the checked roster."""
    return _driver_rule(spark, data_dir, "phone_number_validity")


def rule_experience_range(spark, data_dir):
    """Pass and fail counts of the years_driving_validity rule over the checked roster."""
    return _driver_rule(spark, data_dir, "years_driving_validity")


def rule_state_present(spark, data_dir):
    """Pass and fail counts of the state_completeness rule over the checked roster."""
    return _driver_rule(spark, data_dir, "state_completeness")


def rule_state_known(spark, data_dir):
    """Pass and fail counts of the state_validity rule over the checked roster."""
    return _driver_rule(spark, data_dir, "state_validity")


# ---------------------------------------------------------------- joins

def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows plus valid_us_state: the state when it is a lookup name."""
    return with_match(drivers(spark, data_dir), "state", states(spark, data_dir), "state", "valid_us_state")


def lookup_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows plus valid_us_state_abv: the state when it is a lookup code."""
    return with_match(drivers(spark, data_dir), "state", states(spark, data_dir), "stateabv", "valid_us_state_abv")


def key_count_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows plus num_driver_entries (NULL for a NULL name)."""
    return with_key_count(drivers(spark, data_dir), ["driver"], "num_driver_entries")


def latest_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress events (each id once) of each pipeline's latest started run."""
    log = read_input(spark, data_dir, taxi.RUN_LOG)
    latest = runlog.latest_runs(log).select("pipeline_id", "update_id")
    return runlog.progress_events(log, latest)


def scalar_subquery_gate(spark: SparkSession, data_dir: str, name: str = defects.DUPLICATE_DRIVER,
                         threshold: int = 2, copies: int = 20) -> DataFrame:
    """The duplicate rows to add to the roster: ``copies`` rows of ``name``
    when the roster has fewer than ``threshold`` rows of it, else none. The
    guard is an uncorrelated scalar subquery over the roster."""
    guard = drivers(spark, data_dir).filter(F.col("driver") == F.lit(name)).select(F.count(F.lit(1))).scalar()
    rows = defects.duplicate_rows(spark, name, states(spark, data_dir), copies)
    return rows.filter(guard < F.lit(threshold))


# ---------------------------------------------------------------- built-in functions

def fn_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-up rounding of fares to 2 and 5 places, and of their text form
    (malformed text gives NULL rather than an error)."""
    fare = F.col("fare_amount")
    return trips(spark, data_dir).select(
        "trip_id", "fare_amount", F.round(fare, 2).alias("fare_2"), F.round(fare, 5).alias("fare_5"),
        F.round(F.expr("try_cast(cast(fare_amount as string) as double)"), 2).alias("fare_text_2"))


def fn_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters of each pickup zip written as decimal text (minus counts)."""
    return trips(spark, data_dir).select("trip_id", "pickup_zip",
                                         F.length(F.col("pickup_zip").cast("string")).alias("zip_length"))


def fn_rlike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each phone number matches one accepted layout (NULL stays NULL)."""
    rule = taxi.driver_rules()["phone_number_validity"]
    return drivers(spark, data_dir).select("driver", "phone_number", rule.predicate.alias("layout_ok"))


def fn_cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares truncated toward zero to int (NULL when out of range or NaN)."""
    return trips(spark, data_dir).select("trip_id", "fare_amount",
                                         F.expr("try_cast(fare_amount as int)").alias("fare_int"))


def fn_random_int(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Keyed uniform integers per roster name: age 0..149, years 0..49."""
    return draws.apply(drivers(spark, data_dir).select("driver"),
                       {"age": defects.age(), "years_driving": defects.years_driving()},
                       defects.roster_key(), seed)


def fn_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicate written as SQL text, folded to TRUE/FALSE (NULL is FALSE)."""
    rules = RuleSet([("adult_driver", "age >= 19 and age < 100 and years_driving < age")])
    return checks.with_status(drivers(spark, data_dir), rules)


def fn_sequence_explode(spark: SparkSession, data_dir: str, copies: int = 20) -> DataFrame:
    """One row per copy number 1..copies for each roster row of the shared
    name (none when copies is 0)."""
    hot = drivers(spark, data_dir).filter(F.col("driver") == F.lit(taxi.SHARED_DRIVER))
    seq = F.when(F.lit(copies) > 0, F.sequence(F.lit(1), F.lit(max(copies, 1)))).otherwise(F.array().cast("array<int>"))
    return hot.select("driver", "age", F.explode(seq).alias("copy"))


def fn_json_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expectation array of each progress payload as JSON text, NULL when
    the payload is NULL, malformed or lacks the path."""
    log = read_input(spark, data_dir, taxi.RUN_LOG).filter(F.col("event_type") == runlog.PROGRESS)
    arr = F.try_variant_get(F.try_parse_json(F.col("details")), runlog.EXPECTATIONS_PATH, "variant")
    return log.select("id", F.to_json(arr).alias("expectations"))


# ---------------------------------------------------------------- generators

def _gen(spark, data_dir, outputs, seed=42, keep_times=False):
    """Generated columns keyed by trip id, next to the trip id."""
    src = trips(spark, data_dir).select("trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    out = draws.apply(src, outputs, "trip_id", seed)
    return out if keep_times else out.drop("tpep_pickup_datetime", "tpep_dropoff_datetime")


def gen_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn trip distances keyed by trip id: 5% -99..0, 90% 0..19, 5% 100,000..9,999,999."""
    return _gen(spark, data_dir, {"trip_distance": defects.distance()})


def gen_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn fares keyed by trip id: negative, ordinary or huge, rounded to 0, 1, 2 or 5 places."""
    return _gen(spark, data_dir, {"fare_amount": f"round({defects.fare()}, 5)"})


def gen_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn pickup zips keyed by trip id: 5% three digits, 90% five, 5% eight."""
    return _gen(spark, data_dir, {"pickup_zip": defects.pickup_zip()})


def gen_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn driver names keyed by trip id: 5% NULL, 5% the fixed duplicate name, 90% invented."""
    return _gen(spark, data_dir, {"driver": defects.driver()})


def gen_state(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A drawn state for every roster name (code, name, junk or NULL)."""
    names = drivers(spark, data_dir).select("driver")
    return defects.with_state_and_phone(names, defects.roster_key(), seed, states(spark, data_dir)).select(
        "driver", "state")


def gen_phone(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A drawn phone number for every roster name, in assorted layouts, too long, too short or NULL."""
    return draws.apply(drivers(spark, data_dir).select("driver"), {"phone_number": defects.phone()},
                       defects.roster_key(), seed)


def gen_swap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff exchanged on 5% of trips, keyed by trip id."""
    out = _gen(spark, data_dir, {"_swap": defects.swap_chance()}, keep_times=True)
    swap = F.col("_swap")
    return out.select("trip_id",
                      F.when(swap, F.col("tpep_dropoff_datetime")).otherwise(F.col("tpep_pickup_datetime"))
                       .alias("tpep_pickup_datetime"),
                      F.when(swap, F.col("tpep_pickup_datetime")).otherwise(F.col("tpep_dropoff_datetime"))
                       .alias("tpep_dropoff_datetime"))


def build_dirty_drivers(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One roster row per distinct trip driver with drawn attributes."""
    return defects.dirty_drivers(trips(spark, data_dir), states(spark, data_dir), seed)
