"""Taxi quality domain: table names, the trip and driver rule sets, and the
enrichment that joins helper columns onto the driver roster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.functions.predicates import (any_present, in_range, matches_any, max_scale, not_null,
                                           ordered, unique)
from rowcheck.operators.enrich import with_key_count, with_match
from rowcheck.rules import RuleSet

# Input tables.
TRIPS = "taxi_trips"
DRIVERS = "taxi_drivers"
STATES = "state_codes"
STATE_UPDATES = "state_updates"
RUN_LOG = "dq_event_log"

TRIP_COLUMNS = ["trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance",
                "fare_amount", "pickup_zip", "dropoff_zip", "driver", "ingested_at"]
DRIVER_COLUMNS = ["driver", "age", "years_driving", "state", "phone_number"]

# Published tables and the dataset names under which their counts are logged.
TRIPS_DATASET = "terrible_trips_dq"
DRIVERS_DATASET = "taxi_driver_dq"
TRIPS_SQL_DATASET = "terrible_trips_dq_sql"
TRIPS_COMMENT = "All trips as received; each run logs how many pass the six trip rules."
DRIVERS_COMMENT = "The driver roster with looked-up states; each run logs how many pass the eight driver rules."

# Pipeline id under which this package records its own runs.
TAXI_PIPELINE_ID = str(uuid.uuid5(uuid.NAMESPACE_URL, "rowcheck:taxi-quality"))

# The roster name shared by many rows in the provided tables.
SHARED_DRIVER = "Spare Roster Driver"

# Accepted phone layouts (whole value; d is a digit 0-9, spaces as shown):
# dddddddddd, (ddd)ddd-dddd, (ddd) ddd - dddd, (ddd) ddd-dddd, ddd.ddd.dddd.
PHONE_LAYOUTS = [
    ("ten_digits", r"[0-9]{10}"),
    ("paren_compact", r"\([0-9]{3}\)[0-9]{3}-[0-9]{4}"),
    ("paren_spaced", r"\([0-9]{3}\) [0-9]{3} - [0-9]{4}"),
    ("paren_space", r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}"),
    ("dotted", r"[0-9]{3}\.[0-9]{3}\.[0-9]{4}"),
]


def trip_rules() -> RuleSet:
    """The six trip rules."""
    return RuleSet([
        ("trip_distance_validity", in_range("trip_distance", gt=0, lt=400)),
        ("fare_amount_validity", in_range("fare_amount", gt=3, lt=1500)),
        ("fare_amount_precision", max_scale("fare_amount", 2)),
        ("pickup_zip_validity", in_range("pickup_zip", ge=10000, lt=100000)),
        ("pickup_dropoff_compliance", ordered("tpep_pickup_datetime", "tpep_dropoff_datetime")),
        ("driver_completeness", not_null("driver")),
    ])


def driver_rules() -> RuleSet:
    """The eight driver rules, over a roster enriched by ``enrich_drivers``."""
    return RuleSet([
        ("driver_completeness", not_null("driver")),
        ("driver_uniqueness", unique("num_driver_entries")),
        ("age_validity", in_range("age", ge=19, lt=100)),
        ("phone_number_completeness", not_null("phone_number")),
        ("phone_number_validity", matches_any("phone_number", [p for _, p in PHONE_LAYOUTS])),
        ("years_driving_validity", in_range("years_driving", ge=0, lt=F.col("age"))),
        ("state_completeness", not_null("state")),
        ("state_validity", any_present("valid_us_state", "valid_us_state_abv")),
    ])


# Rules used to route the age-or-state quarantine subset.
SUBSET_RULES = ["age_validity", "state_validity"]


def match_states(drivers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Roster rows plus valid_us_state (the state if it is a lookup name) and
    valid_us_state_abv (the state if it is a lookup code). Lookup keys are
    deduplicated before joining, so the row count is unchanged."""
    out = with_match(drivers, "state", lookup, "state", "valid_us_state")
    return with_match(out, "state", lookup, "stateabv", "valid_us_state_abv")


def enrich_drivers(drivers: DataFrame, lookup: DataFrame) -> DataFrame:
    """``match_states`` plus num_driver_entries (rows sharing the name; NULL
    for a NULL name)."""
    return with_key_count(match_states(drivers, lookup), ["driver"], "num_driver_entries")
