"""Approximate and sampling jobs stay within their stated tolerances, checked
against exact values computed by DuckDB."""

import math

import duckdb
import pytest

from rowcheck.plans import taxi_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, root):
    return f"{root}/{request.param}"


def exact(data, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW taxi_trips AS SELECT * FROM read_parquet('{data}/taxi_trips.parquet')")
    return con.execute(sql).fetchall()


def test_heavy_hitters_report_every_driver_above_one_percent(spark, data):
    counts = dict(exact(data, "SELECT driver, count(*) FROM taxi_trips WHERE driver IS NOT NULL GROUP BY driver"))
    n = sum(counts.values())
    got = {r.driver: r.est_rows for r in taxi_jobs.approx_driver_heavy_hitters(spark, data).collect()}
    assert {d for d, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[d] >= 0.009 * n and abs(est - counts[d]) <= 0.001 * n for d, est in got.items())


def test_fare_quantiles_within_rank_error(spark, data):
    fares = [r[0] for r in exact(data, "SELECT fare_amount FROM taxi_trips WHERE fare_amount IS NOT NULL "
                                       "AND NOT isnan(fare_amount) ORDER BY fare_amount")]
    n = len(fares)
    for r in taxi_jobs.approx_fare_quantiles(spark, data).collect():
        assert r.fare_quantile in set(fares)
        lo = fares.index(r.fare_quantile) + 1
        hi = n - fares[::-1].index(r.fare_quantile)
        target = r.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.p, lo, hi, target)


def test_sampled_pass_rates_within_four_standard_errors(spark, data):
    n = exact(data, "SELECT count(*) FROM taxi_trips")[0][0]
    full = {r.expectation: r.passing_records / n for r in taxi_jobs.trips_dq_table(spark, data).collect()}
    rows = taxi_jobs.sampled_rule_pass_rates(spark, data).collect()
    k = rows[0].sampled_rows
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    for r in rows:
        p = full[r.expectation]
        assert abs(r.pass_rate - p) <= 4 * math.sqrt(p * (1 - p) / k) + 1e-12
    again = {r.expectation: r.pass_rate for r in taxi_jobs.sampled_rule_pass_rates(spark, data).collect()}
    assert again == {r.expectation: r.pass_rate for r in rows}


def test_sample_violations_are_failing_input_rows(spark, data):
    failing = exact(data, "SELECT count(*) FROM taxi_trips WHERE driver IS NULL")[0][0]
    rows = taxi_jobs.sample_violations(spark, data).collect()
    assert len(rows) == min(5, failing) and all(r.driver is None for r in rows)
