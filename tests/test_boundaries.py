"""Hand-written rows at the edges of every trip and driver rule. Names, phone
numbers, places and times are made up for the test."""

import datetime as dt
from collections import Counter

import pytest

from rowcheck.operators import checks
from rowcheck.plans import taxi

T0 = dt.datetime(2024, 1, 1, 10, 0)
T1 = dt.datetime(2024, 1, 1, 10, 30)
TRIP_SCHEMA = ("trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
               "trip_distance int, fare_amount double, pickup_zip int, dropoff_zip int, driver string, "
               "ingested_at timestamp_ntz")


def trip(i, **change):
    row = dict(trip_id=i, tpep_pickup_datetime=T0, tpep_dropoff_datetime=T1, trip_distance=5,
               fare_amount=12.5, pickup_zip=10001, dropoff_zip=10002, driver="Ana", ingested_at=T1)
    row.update(change)
    return tuple(row.values())


TRIPS = [
    (trip(1), set()),
    (trip(2, trip_distance=0), {"trip_distance_validity"}),
    (trip(3, trip_distance=400), {"trip_distance_validity"}),
    (trip(4, trip_distance=399, fare_amount=3.01, pickup_zip=10000), set()),
    (trip(5, fare_amount=3.0), {"fare_amount_validity"}),
    (trip(6, fare_amount=1500.0), {"fare_amount_validity"}),
    (trip(7, fare_amount=12.34567), {"fare_amount_precision"}),
    (trip(8, pickup_zip=999), {"pickup_zip_validity"}),
    (trip(9, pickup_zip=100000), {"pickup_zip_validity"}),
    (trip(10, tpep_dropoff_datetime=T0), {"pickup_dropoff_compliance"}),
    (trip(11, tpep_pickup_datetime=T1, tpep_dropoff_datetime=T0), {"pickup_dropoff_compliance"}),
    (trip(12, driver=None), {"driver_completeness"}),
    (trip(13, fare_amount=None), {"fare_amount_validity", "fare_amount_precision"}),
    (trip(14, trip_distance=-7), {"trip_distance_validity"}),
    (trip(15, fare_amount=float("nan")), {"fare_amount_validity"}),
    (trip(16, driver=""), set()),
]


@pytest.fixture(scope="module")
def trips_df(spark):
    return spark.createDataFrame([r for r, _ in TRIPS], TRIP_SCHEMA)


def test_trip_rules_fail_exactly_the_listed_rows(trips_df):
    got = {r["trip_id"]: set(r["failed_rules"])
           for r in checks.with_failed_rules(trips_df, taxi.trip_rules()).collect()}
    assert got == {r[0]: fails for r, fails in TRIPS}


def test_trip_scores_count_null_as_failure(trips_df):
    scores = {r["expectation"]: (r["passing_records"], r["failing_records"])
              for r in checks.score(trips_df, taxi.trip_rules(), "t").collect()}
    failing = {k: v[1] for k, v in scores.items()}
    assert failing == {"trip_distance_validity": 3, "fare_amount_validity": 4, "fare_amount_precision": 2,
                       "pickup_zip_validity": 2, "pickup_dropoff_compliance": 2, "driver_completeness": 1}
    assert all(p + f == len(TRIPS) for p, f in scores.values())


def test_trip_diagnostics(trips_df):
    from rowcheck.operators import diagnose
    assert [r.trip_id for r in diagnose.find_missing(trips_df, "driver").collect()] == [12]
    assert [r.trip_id for r in diagnose.find_overlong(trips_df, "pickup_zip", 5).collect()] == [9]
    assert [r.trip_id for r in diagnose.find_excess_scale(trips_df, "fare_amount", 2).collect()] == [7]


DRIVER_SCHEMA = "driver string, age int, years_driving int, state string, phone_number string"


def driver(name, **change):
    row = dict(driver=name, age=40, years_driving=10, state="Ohio", phone_number="2125550100")
    row.update(change)
    return tuple(row.values())


DRIVERS = [
    (driver("r1"), False), (driver("r2", state="OH"), False), (driver("r3", age=19), False),
    (driver("r4", age=18), True), (driver("r5", age=100), True), (driver("r6", age=140, state="OH"), True),
    (driver("r7", years_driving=40), True), (driver("r8", years_driving=-1), True),
    (driver("r9", state=None), True), (driver("r10", state="ohio"), True),
    (driver("r11", phone_number=None), True), (driver(None), True),
    (driver("Twin"), True), (driver("Twin", state="OH"), True),
]


@pytest.fixture(scope="module")
def checked(spark):
    lookup = spark.createDataFrame([("Ohio", "OH"), ("Utah", "UT"), ("Utah", "UT")], "state string, stateabv string")
    roster = spark.createDataFrame([r for r, _ in DRIVERS], DRIVER_SCHEMA)
    return taxi.enrich_drivers(roster, lookup)


def key(r):
    return (r["driver"], r["age"], r["years_driving"], r["state"], r["phone_number"])


def test_quarantine_follows_every_rule(checked):
    flagged = checks.with_quarantine(checked, taxi.driver_rules())
    got = Counter((key(r), r["is_quarantined"]) for r in flagged.collect())
    assert got == Counter((r, q) for r, q in DRIVERS)
    valid, quarantined = checks.split(flagged)
    assert valid.count() == 3 and quarantined.count() == 11


def test_repeated_lookup_rows_add_no_rows(checked):
    assert checked.count() == len(DRIVERS)


def test_null_name_fails_completeness_and_uniqueness(checked):
    status = checks.with_status(checked, taxi.driver_rules())
    row = status.filter("driver is null").first()
    assert row["num_driver_entries"] is None
    assert not row["driver_completeness_passed_dq_check"]
    assert not row["driver_uniqueness_passed_dq_check"]
    assert row["state_completeness_passed_dq_check"]


def test_subset_routing_and_drilldown(checked):
    status = checks.with_status(checked, taxi.driver_rules())
    valid, quarantined = checks.split_status(status, taxi.SUBSET_RULES)
    assert sorted(r.driver for r in quarantined.collect()) == ["r10", "r4", "r5", "r6", "r9"]
    assert valid.count() == 9
    assert sorted(r.driver for r in checks.where_status(status, failed=["state_validity"]).collect()) == ["r10", "r9"]
    assert sorted(r.driver for r in checks.where_status(quarantined, passed=["age_validity"]).collect()) == ["r10", "r9"]


def test_status_columns_sorted_after_inputs(checked):
    status = checks.with_status(checked, taxi.driver_rules())
    flags = [c for c in status.columns if c.endswith(checks.FLAG_SUFFIX)]
    assert status.columns[:8] == checked.columns and flags == sorted(flags) and len(flags) == 8


def test_age_outlier_excludes_100(spark):
    from rowcheck.operators import diagnose
    roster = spark.createDataFrame([r for r, _ in DRIVERS], DRIVER_SCHEMA)
    assert [r.driver for r in diagnose.top_outliers(roster, "age", 100, 5, ["driver"]).collect()] == ["r6"]


PASSING_PHONES = ["2125550100", "(212)555-0100", "(212) 555 - 0100", "(212) 555-0100", "212.555.0100"]
FAILING_PHONES = ["212-555-0100", "+1-212-555-0100", "212.555.0100x12", "212555010", "21255501000", "",
                  " 2125550100", "2125550100 ", "２１２５５５０１００", None]


def test_phone_layouts(spark):
    df = spark.createDataFrame([(p,) for p in PASSING_PHONES + FAILING_PHONES], "phone_number string")
    rule = taxi.driver_rules()["phone_number_validity"]
    got = {r["phone_number"]: r["ok"] for r in df.select("phone_number", rule.passed().alias("ok")).collect()}
    assert all(got[p] for p in PASSING_PHONES)
    assert not any(got[p] for p in FAILING_PHONES)


def test_duplicate_rule_names_are_rejected():
    from rowcheck.rules import RuleSet
    with pytest.raises(ValueError):
        RuleSet([("driver_completeness", "driver is not null"), ("Driver_Completeness", "state is not null")])


def test_or_inside_a_rule_stays_inside(spark):
    from rowcheck.rules import RuleSet
    rules = RuleSet([("a", "x > 0"), ("b", "y = 1 or z = 1")])
    df = spark.createDataFrame([(-1, 0, 1)], "x int, y int, z int")
    assert checks.with_quarantine(df, rules).first()["is_quarantined"] is True
