"""Overlaps, drift and defect detection on rows made up for the test."""

import datetime as dt
import random

import pytest

from rowcheck.operators import running
from rowcheck.plans import defect_builds

T = dt.datetime(2026, 2, 27, 12, 0)


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    """One busy group over many days, spans longer than a day, and spans that touch or are equal."""
    draw = random.Random(4)
    spans = []
    for i in range(400):
        start = T + dt.timedelta(hours=draw.randint(0, 300))
        spans.append((i, "busy" if i % 4 else f"g{i % 12}", start, start + dt.timedelta(hours=draw.choice([1, 1, 2, 60]))))
    df = spark.createDataFrame(spans, "id int, g string, a timestamp_ntz, b timestamp_ntz")
    want = {i: sum(h == g and j != i and a < d and c < b for j, h, c, d in spans) for i, g, a, b in spans}
    got = {r.id: r.n for r in running.overlapping(df, "id", "g", "a", "b", "n").collect()}
    assert got == {i: n for i, n in want.items() if n} and sum(got.values()) % 2 == 0


def test_drift_between_months(spark):
    months = {"2026-01": [1, 1, 2, 3], "2026-02": [1, 1, 2, 3] * 3, "2026-03": [3, 3, None], "2026-05": [float("nan"), 5]}
    rows = [(None if v is None else float(v), dt.datetime.fromisoformat(f"{m}-15")) for m, vs in months.items() for v in vs]
    df = spark.createDataFrame(rows, "v double, at timestamp_ntz")
    got = {r.arrival_month.month: (r.month_values, r.previous_values, r.drift) for r in running.monthly_drift(df, ["v"], "at").collect()}
    assert got == {1: (4, 0, None), 2: (12, 4, 0.0), 3: (2, 12, pytest.approx(0.75)), 5: (1, 0, None)}
    assert running.monthly_drift(df.limit(0), ["v"], "at").count() == 0


def test_known_defects_are_found(spark, root):
    """Shares follow from the generators: 10% or 5% of rows are planted, and a distance of 0 is a fault that nobody planted."""
    data = f"{root}/sf0.01"
    n = spark.read.parquet(f"{data}/taxi_trips.parquet").count()
    got = {r.expectation: r for r in defect_builds.defect_detection_report(spark, data).collect()}
    assert len(got) == 6 and all(r.caught_rows + r.missed_rows == r.planted_rows for r in got.values())
    for rule, r in got.items():
        share = 0.05 if rule in ("pickup_dropoff_compliance", "driver_completeness") else 0.1
        assert abs(r.planted_rows - share * n) < 4 * (share * (1 - share) * n) ** 0.5
    assert abs(got["trip_distance_validity"].false_alarms - 0.045 * n) < 4 * (0.045 * 0.955 * n) ** 0.5
    for rule in ("trip_distance_validity", "fare_amount_validity", "pickup_zip_validity", "driver_completeness"):
        assert got[rule].missed_rows == 0
    for rule in ("fare_amount_precision", "pickup_zip_validity", "driver_completeness"):
        assert got[rule].false_alarms == 0
