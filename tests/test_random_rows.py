"""Laws on random small trip tables (values made up by the generator,
including NULLs, NaN and repeated rows)."""

import datetime as dt
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowcheck.operators import checks
from rowcheck.plans import taxi

SCHEMA = ("trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "trip_distance int, fare_amount double, pickup_zip int, dropoff_zip int, driver string, "
          "ingested_at timestamp_ntz")
BASE = dt.datetime(2026, 1, 1)
times = st.one_of(st.none(), st.integers(0, 500).map(lambda m: BASE + dt.timedelta(minutes=m)))
trip = st.tuples(
    st.integers(1, 20), times, times,
    st.one_of(st.none(), st.integers(-200, 1000)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64),
              st.sampled_from([3.0, 3.001, 1500.0, 12.345, 0.0, -0.0])),
    st.one_of(st.none(), st.integers(-10, 200000)),
    st.integers(10000, 99999),
    st.one_of(st.none(), st.sampled_from(["", "Ana", " Ana", "ANA"])),
    st.just(BASE),
)


def bag(df):
    """Rows as a multiset; NaN is replaced by a marker, since NaN != NaN."""
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=0, max_size=30).flatmap(lambda rows: st.just(rows + rows[:3])))
def test_scores_flags_and_split_agree(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    rules = taxi.trip_rules()
    scores = {r.expectation: r for r in checks.score(df, rules, "t").collect()}
    status = checks.with_status(df, rules).collect()
    flagged = checks.with_quarantine(df, rules)
    valid, quarantined = checks.split(flagged)
    for r in rules:
        s = scores[r.name]
        assert s.passing_records + s.failing_records == len(rows)
        assert sum(1 for row in status if row[f"{r.name}{checks.FLAG_SUFFIX}"]) == s.passing_records
    assert bag(valid) + bag(quarantined) == bag(flagged)
    all_pass = sum(1 for row in status if all(row[f"{r.name}{checks.FLAG_SUFFIX}"] for r in rules))
    assert valid.count() == all_pass
