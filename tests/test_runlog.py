"""Run-log parsing and reports over hand-written events. The events, run ids
and payloads, including the truncated and empty ones, are made up for the
test."""

import datetime as dt
import json

import pytest

from rowcheck.sources import runlog


def payload(*items):
    return json.dumps({"flow_progress": {"status": "COMPLETED", "data_quality": {"expectations": [
        {"name": n, "dataset": d, "passed_records": p, "failed_records": f} for d, n, p, f in items]}}})


def at(h, m):
    return dt.datetime(2026, 3, 1, h, m)


def event(i, ts, run, kind, details, pipeline="p1"):
    return (f"e{i}", ts, kind, "INFO", (pipeline, run, None if kind == "create_update" else "flow"), details)


EVENTS = [
    event(1, at(9, 0), "u1", "create_update", "{}"),
    event(2, at(9, 1), "u1", "flow_progress", payload(("trips", "present", 1, 9))),
    event(3, at(10, 0), "u2", "create_update", "{}"),
    event(4, at(10, 1), "u2", "flow_progress", payload(("trips", "present", 8, 2), ("trips", "range", 7, 3))),
    event(5, at(10, 2), "u2", "flow_progress", payload(("trips", "present", 4, 1))),
    event(6, at(10, 3), "u2", "flow_progress", payload(("drivers", "present", 3000000000, 0))),
    event(7, at(10, 4), "u2", "flow_progress", json.dumps({"flow_progress": {"status": "RUNNING"}})),
    event(8, at(10, 5), "u1", "flow_progress", payload(("trips", "present", 5, 5))),
    event(9, at(10, 6), "u2", "flow_progress", None),
    event(10, at(10, 7), "u2", "flow_progress", payload(("trips", "present", 1, 1))[:-7]),
    event(11, at(10, 8), "u2", "flow_progress", json.dumps({"flow_progress": {"data_quality": {"expectations": []}}})),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = EVENTS + [EVENTS[4]]  # a re-delivered copy of event e5
    return spark.createDataFrame(rows, runlog.LOG_SCHEMA)


def test_latest_report_sums_the_latest_run_once_per_event(log):
    got = {(r.dataset, r.expectation): (r.passing_records, r.failing_records)
           for r in runlog.quality_report(log).collect()}
    assert got == {("trips", "present"): (12, 3), ("trips", "range"): (7, 3), ("drivers", "present"): (3000000000, 0)}


def test_newer_run_without_counts_empties_the_report(spark, log):
    later = spark.createDataFrame([event(20, at(11, 0), "u3", "create_update", "{}")], runlog.LOG_SCHEMA)
    assert runlog.quality_report(log.unionByName(later)).count() == 0


def test_bad_payload_reasons(log):
    got = {r.id: r.reason for r in runlog.bad_payloads(log).collect()}
    assert got == {"e7": "no_expectations", "e9": "null_details", "e10": "malformed_json", "e11": "no_expectations"}


def test_history_and_delta(log):
    hist = {(r.update_id, r.expectation, r.dataset): (r.passing_records, r.failing_records, r.started_at)
            for r in runlog.run_history(log).collect()}
    assert hist[("u1", "present", "trips")] == (6, 14, at(9, 0))
    delta = {(r.dataset, r.expectation): r for r in runlog.run_delta(log).collect()}
    d = delta[("trips", "present")]
    assert (d.latest_update_id, d.previous_update_id) == ("u2", "u1")
    assert d.latest_fail_rate == pytest.approx(3 / 15) and d.previous_fail_rate == pytest.approx(14 / 20)
    assert delta[("drivers", "present")].previous_fail_rate is None


def test_latest_run_ties_go_to_the_greater_id(spark):
    rows = [event(1, at(9, 0), "a", "create_update", "{}"), event(2, at(9, 0), "b", "create_update", "{}")]
    r = runlog.latest_runs(spark.createDataFrame(rows, runlog.LOG_SCHEMA)).first()
    assert r.update_id == "b"


def test_recorded_run_reads_back(spark):
    name = "recorded_log_test"
    spark.createDataFrame(EVENTS, runlog.LOG_SCHEMA).write.mode("overwrite").saveAsTable(name)
    scores = spark.createDataFrame([("ds", "r1", 5, 1), ("ds", "r2", 3, 3)],
                                   "dataset string, expectation string, passing_records bigint, failing_records bigint")
    before = spark.table(name).count()
    run = runlog.record_run(spark, name, scores, "p1")
    log = spark.table(name)
    assert log.count() == before + 2
    got = {r.expectation: (r.passing_records, r.failing_records) for r in runlog.quality_report(log).collect()}
    assert got == {"r1": (5, 1), "r2": (3, 3)}
    assert runlog.latest_runs(log).first().update_id == run
