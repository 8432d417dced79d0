"""Release from quarantine, gated publishing, repairs and run monitoring, on rows made up for the test."""

import datetime as dt
import json

import pytest

from rowcheck.plans import repairs, trip_flow
from rowcheck.sources import runlog, run_monitor
from rowcheck.sources.workspace import Workspace

SCHEMA = ("trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "trip_distance int, fare_amount double, pickup_zip int, dropoff_zip int, driver string, ingested_at timestamp_ntz")
T = dt.datetime(2026, 2, 1, 8, 0)


def trip(i, day=0, **change):
    row = dict(trip_id=i, tpep_pickup_datetime=T, tpep_dropoff_datetime=T + dt.timedelta(minutes=20), trip_distance=4,
               fare_amount=10.0, pickup_zip=10001, dropoff_zip=10002, driver="Ana", ingested_at=T + dt.timedelta(days=day))
    return tuple({**row, **change}.values())


@pytest.fixture()
def folder(spark, tmp_path):
    """Writes tables into a folder of their own; a table that is there is replaced."""
    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def test_trips_leave_quarantine_with_their_last_good_version(spark, folder):
    bad = dict(driver=None)
    rows = [trip(1, 0, **bad), trip(1, 1), trip(1, 2), trip(2, 0, **bad), trip(2, 1), trip(2, 2, fare_amount=1.0, **bad), trip(3, 0),
            trip(4, 0), trip(4, 1, **bad), trip(4, 1, **bad), trip(5, 0, **bad), trip(5, 0), trip(5, 3)]
    data = folder(taxi_trips=(rows, SCHEMA))
    got = {r.trip_id: r for r in trip_flow.trip_quarantine_release(spark, data).collect()}
    day = [T + dt.timedelta(days=k) for k in range(3)]
    assert {i: (r.quarantined_at, r.released_at) for i, r in got.items()} == {1: (day[0], day[1]), 2: (day[0], None), 4: (day[1], None)}
    assert got[2].failed_rules == ["driver_completeness", "fare_amount_validity"]
    ws = Workspace.for_inputs(spark, data)
    held = {r.trip_id for r in spark.table(ws.table("current_quarantined_trips")).collect()}
    free = [r.trip_id for r in spark.table(ws.table("current_valid_trips")).collect()]
    assert held == {i for i, r in got.items() if r.released_at is None} and sorted(free) == [1, 3, 5]


def test_history_reads_complete_rows_once_and_keeps_rows_without_key_or_time(spark, folder):
    """Rows without a time or key can start a quarantine, but nothing follows them."""
    bad, timeless = dict(driver=None), dict(ingested_at=None)
    rows = [trip(1, 0, **bad), trip(1, 1), trip(2, fare_amount=1.0, **timeless), trip(2, 1), trip(3, fare_amount=1.0, **timeless), trip(3, 0, **bad),
            trip(3, 1), trip(4, **timeless), trip(4, 0, **bad), trip(None, 0, **bad), trip(None, 1)]
    data = folder(taxi_trips=(rows + rows, SCHEMA))
    history = trip_flow.trip_quarantine_release(spark, data)
    day, driver, fare = [T + dt.timedelta(days=k) for k in range(2)], ["driver_completeness"], ["fare_amount_validity"]
    assert {r.trip_id: tuple(r)[1:] for r in history.collect()} == {
        1: (day[0], day[1], driver), 2: (None, None, fare), 3: (day[0], day[1], driver), 4: (day[0], None, driver), None: (day[0], None, driver)}
    ran = history._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan parquet") == 2 and ran.count("ReusedExchange") == 2  # one scan looks for incomplete rows


def test_a_day_is_published_whole_once_or_not_at_all(spark, folder, tmp_path):
    good, poor = [trip(i, 0) for i in range(3)] + [trip(9, 0, driver=None)], [trip(10, 1), trip(11, 1, driver=None), trip(12, 1, fare_amount=None)]
    data = folder(taxi_trips=(good + poor, SCHEMA))
    day = [(T + dt.timedelta(days=k)).date() for k in range(3)]

    def run():
        return sorted(map(tuple, trip_flow.trips_gated_publish(spark, data).collect()))

    def shown(name):
        return sorted(r.trip_id for r in spark.table(name).collect())

    expected = [(day[0], 4, 1, True), (day[1], 3, 2, False)]
    assert run() == expected and shown("gated_trips") == [0, 1, 2, 9] and shown("held_trips") == [10, 11, 12]
    folders = Workspace.for_inputs(spark, data).lasting_path("gated_trips", "rows")
    files = spark.read.parquet(folders).inputFiles()
    assert run() == expected and shown("gated_trips") == [0, 1, 2, 9]
    assert spark.read.parquet(folders).inputFiles() == files  # nothing was written again
    # the held day is completed by good trips, and a new day arrives
    folder(taxi_trips=(good + poor + [trip(13, 1), trip(14, 1), trip(15, 2)], SCHEMA))
    assert run() == [expected[0], (day[1], 5, 2, True), (day[2], 1, 0, True)]
    assert shown("gated_trips") == [0, 1, 2, 9, 10, 11, 12, 13, 14, 15] and shown("held_trips") == []


def test_a_stop_before_the_partitions_are_added_is_made_good(spark, folder, monkeypatch):
    data = folder(taxi_trips=([trip(1), trip(2, 1, driver=None)], SCHEMA))
    with monkeypatch.context() as m:
        m.setattr("rowcheck.sources.gated.GatedTable._show", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            trip_flow.trips_gated_publish(spark, data)
    trip_flow.trips_gated_publish(spark, data)
    assert [r.trip_id for r in spark.table("gated_trips").collect()] == [1]
    assert [r.trip_id for r in spark.table("held_trips").collect()] == [2]


def test_repairing_trips_twice_changes_nothing_more(spark, folder):
    late = T + dt.timedelta(hours=1)
    rows = [trip(1, tpep_pickup_datetime=late), trip(2, fare_amount=10.125), trip(3, fare_amount=-10.125), trip(4, fare_amount=float("nan")),
            trip(5, driver=" ana"), trip(6, driver="BO"), trip(7, driver="Bo"), trip(8, driver="nobody"), trip(9, driver=None, fare_amount=None)]
    roster = [("Ana",), ("Ana",), ("Bo",), ("bo",), (None,)]
    data = folder(taxi_trips=(rows, SCHEMA), taxi_drivers=(roster, "driver string"))
    once = repairs.trips_repair(spark, data)
    got = {r.trip_id: r for r in once.collect()}
    assert {i: r.changed_columns for i, r in got.items() if r.changed_columns} == {
        1: ["tpep_dropoff_datetime", "tpep_pickup_datetime"], 2: ["fare_amount"], 3: ["fare_amount"], 5: ["driver"]}
    assert (got[2].fare_amount, got[3].fare_amount, got[5].driver, got[6].driver) == (10.13, -10.13, "Ana", "BO")
    assert {i for i, r in got.items() if r.is_quarantined} == {3, 4, 9}
    folder(taxi_trips=([tuple(r)[:9] for r in got.values()], SCHEMA))
    again = {r.trip_id: r for r in repairs.trips_repair(spark, data).collect()}
    assert not any(r.changed_columns for r in again.values())
    assert {i: str(tuple(r)[:9]) for i, r in again.items()} == {i: str(tuple(r)[:9]) for i, r in got.items()}


def test_roster_rows_that_become_equal_are_merged(spark, folder):
    roster = [("Ana  Li ", 30, 5, "ohio ", "(012) 345-6789"), ("Ana Li", 30, 5, "OH", "+1-012-345-6789"), ("Ana Li", 30, 5, "Ohio", "0123456789"),
              ("Bo", 30, 5, "Nowhere", "0123456789"), (None, None, None, None, None), (None, None, None, None, None), ("Cy", 40, 5, "oh", "12 34")]
    data = folder(taxi_drivers=(roster, "driver string, age int, years_driving int, state string, phone_number string"),
                  state_codes=([("Ohio", "OH"), ("OHIO", "OX"), (None, "NN"), ("Utah", None)], "state string, stateabv string"))
    got = {r.driver: tuple(r)[1:] for r in repairs.driver_roster_repair(spark, data).collect()}
    assert got == {"Ana Li": (30, 5, "OH", "0123456789", 3, False), "Bo": (30, 5, "Nowhere", "0123456789", 1, True),
                   None: (None, None, None, None, 2, True), "Cy": (40, 5, "OH", "12 34", 1, True)}


def event(kind, at, details=None, update="u1", pipeline="p"):
    return (f"{kind}{at}{update}{details}", T + dt.timedelta(minutes=at), kind, "INFO", (pipeline, update, None), details if details is None or isinstance(details, str) else json.dumps(details))


def counts(name, passed, failed, dataset="d"):
    return {"flow_progress": {"data_quality": {"expectations": [{"name": name, "dataset": dataset, "passed_records": passed, "failed_records": failed}]}}}


def test_run_health_tells_silent_expectations(spark):
    declared = {"flow_definition": {"output_dataset": "d", "expectations": [{"name": "a"}, {"name": "b"}, {"name": "c"}, {"name": None}]}}
    rows = [event("create_update", 2), event("create_update", 1), event("flow_definition", 3, declared), event("flow_definition", 4, declared),
            event("flow_progress", 5, counts("a", 1, 0)), event("flow_progress", 6, counts("b", None, None)), event("flow_progress", 7, counts("c", 1, 1, "other")),
            event("flow_progress", 8, '{"flow_progress'), event("update_progress", 9, {"update_progress": {"state": "COMPLETED"}}),
            event("update_progress", 10, {"update_progress": {"state": "RUNNING"}}), event("flow_progress", 1, None, "u2"), event("create_update", 1, None, None)]
    log = spark.createDataFrame(rows + rows, runlog.LOG_SCHEMA)
    at = [T + dt.timedelta(minutes=k) for k in range(10)]
    assert sorted(map(tuple, run_monitor.run_health(log).collect())) == [("p", "u1", at[1], at[9], 3, 2), ("p", "u2", None, None, 0, 0)]


def test_baselines_reach_over_months(spark):
    """Runs with gaps of minutes to months: each baseline is that of the ten runs before, wherever they are."""
    gaps = [0, 1, 50_000, 1, 1, 90_000, 45_000, 45_000, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 45_000, 1, 1, 1, 100_000, 1, 1]
    at = [sum(gaps[: k + 1]) for k in range(len(gaps))]
    failing = [k % 3 if k != 20 else 90 for k in range(len(gaps))]
    rows = [e for k, t in enumerate(at) for e in (event("create_update", t, None, f"u{k:02}"), event("flow_progress", t, counts("a", 100 - failing[k], failing[k]), f"u{k:02}"))]

    def run(rows):
        return {r.update_id: r for r in run_monitor.failure_anomalies(spark.createDataFrame(rows, runlog.LOG_SCHEMA)).collect()}

    got = run(rows)
    for k in range(len(gaps)):
        before, r = [x / 100 for x in failing[max(0, k - 10) : k]], got[f"u{k:02}"]
        assert r.baseline_runs == len(before)
        if before:
            assert r.baseline_mean == pytest.approx(sum(before) / len(before))
    assert [u for u, r in got.items() if r.is_anomaly] == ["u20"]
    assert {u: tuple(r) for u, r in run(rows[:30]).items()} == {u: tuple(got[u]) for u in sorted(got)[:15]}  # later runs change nothing
