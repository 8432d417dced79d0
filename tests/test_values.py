"""Values of single-step jobs and of the lasting state lookup, on rows made up for the test."""

import pytest

from rowcheck.plans import building_blocks, taxi, taxi_jobs
from rowcheck.sources.workspace import Workspace


@pytest.fixture()
def folder(spark, tmp_path):
    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def test_fares_round_half_up(spark, folder):
    fares = {1: 2.345, 2: -2.345, 3: 0.000005, 4: None, 5: 7.0}
    data = folder(**{taxi.TRIPS: (list(fares.items()), "trip_id long, fare_amount double")})
    got = {r.trip_id: (r.fare_2, r.fare_5, r.fare_text_2) for r in building_blocks.fn_round(spark, data).collect()}
    assert got == {1: (2.35, 2.345, 2.35), 2: (-2.35, -2.345, -2.35), 3: (0.0, 0.00001, 0.0),
                   4: (None, None, None), 5: (7.0, 7.0, 7.0)}


def test_expectations_are_read_from_their_path(spark, folder):
    found = '{"flow_progress":{"data_quality":{"expectations":[{"name":"a","passed_records":3}]}}}'
    rows = [("found", "flow_progress", found), ("elsewhere", "flow_progress", '{"flow_progress":{}}'),
            ("broken", "flow_progress", "{"), ("none", "flow_progress", None), ("other", "create_update", found)]
    data = folder(**{taxi.RUN_LOG: (rows, "id string, event_type string, details string")})
    got = {r.id: r.expectations for r in building_blocks.fn_json_path(spark, data).collect()}
    assert got == {"found": '[{"name":"a","passed_records":3}]', "elsewhere": None, "broken": None, "none": None}


@pytest.mark.parametrize(("present", "added"), [(0, 20), (1, 20), (2, 0), (3, 0)])
def test_copies_are_added_only_below_the_threshold(spark, folder, present, added):
    data = folder(**{taxi.DRIVERS: ([("Ana",)] * present + [("Bo",), (None,)], "driver string"),
                     taxi.STATES: ([("Ohio", "OH"), ("Utah", "UT")], "state string, stateabv string")})
    got = building_blocks.scalar_subquery_gate(spark, data, name="Ana").collect()
    assert [r.driver for r in got] == ["Ana"] * added


def test_a_second_load_merges_into_the_same_lookup(spark, folder):
    schema = "state string, stateabv string"
    data = folder(**{taxi.STATES: ([("Ohio", "OH"), ("Ohio", "OH")], schema),
                     taxi.STATE_UPDATES: ([("Ohio", "XX"), ("Utah", "UT"), ("Utah", "UT"), (None, "NN")], schema)})
    first = [(None, "NN"), ("Ohio", "OH"), ("Ohio", "OH"), ("Utah", "UT"), ("Utah", "UT")]
    for expected in (first, [(None, "NN"), *first]):  # a missing name matches nothing, so each load adds it
        taxi_jobs.load_lookup(Workspace.for_inputs(spark, data), data)
        assert sorted(map(tuple, spark.table("states").collect()), key=str) == sorted(expected, key=str)
    job = taxi_jobs.state_lookup_load(spark, data)
    assert sorted(map(tuple, job.collect()), key=str) == sorted(first, key=str)  # the rows after the first load
