"""Laws that hold for any input: counts add up, splits partition the input,
flags agree with scores, and rule order does not matter."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowcheck.operators import checks
from rowcheck.plans import taxi
from rowcheck.plans.taxi_jobs import checked_drivers, trips
from rowcheck.rules import RuleSet


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, root):
    return f"{root}/{request.param}"


def rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_scores_add_up_and_match_flags(spark, data):
    for df, rules in ((trips(spark, data), taxi.trip_rules()), (checked_drivers(spark, data), taxi.driver_rules())):
        n = df.count()
        scores = {r.expectation: r for r in checks.score(df, rules, "d").collect()}
        status = checks.with_status(df, rules)
        sums = status.agg(*[F.count_if(F.col(f"{r.name}{checks.FLAG_SUFFIX}")).alias(r.name) for r in rules]).first()
        for r in rules:
            s = scores[r.name]
            assert s.passing_records + s.failing_records == n
            assert sums[r.name] == s.passing_records
        assert status.filter(" or ".join(f"{c} is null" for c in status.columns if c.endswith(checks.FLAG_SUFFIX))).count() == 0


def test_split_partitions_the_input(spark, data):
    df = checked_drivers(spark, data)
    flagged = checks.with_quarantine(df, taxi.driver_rules())
    valid, quarantined = checks.split(flagged)
    assert rows(valid) + rows(quarantined) == rows(flagged)
    assert flagged.filter(F.col(checks.QUARANTINE_FLAG).isNull()).count() == 0
    sig = {tuple(r.failed_rules): r.rows for r in checks.failure_signatures(df, taxi.driver_rules()).collect()}
    assert sig.get((), 0) == valid.count()
    assert sum(sig.values()) == df.count()


def test_rule_order_is_irrelevant(spark, data):
    df = trips(spark, data)
    rules = taxi.trip_rules()
    backwards = RuleSet(list(rules)[::-1])
    assert rows(checks.score(df, rules, "d")) == rows(checks.score(df, backwards, "d"))


def test_enrichment_keeps_row_count(spark, data):
    from rowcheck.plans.taxi_jobs import drivers
    assert checked_drivers(spark, data).count() == drivers(spark, data).count()


def test_cofailures_bounded_by_single_failures(spark, data):
    df = checked_drivers(spark, data)
    fails = {r.expectation: r.failing_records for r in checks.score(df, taxi.driver_rules(), "d").collect()}
    pairs = checks.cofailures(df, taxi.driver_rules()).collect()
    assert len(pairs) == 28
    for p in pairs:
        assert p.rule_a < p.rule_b and p.both_failing <= min(fails[p.rule_a], fails[p.rule_b])


def test_repartitioning_changes_nothing(spark, data):
    df = trips(spark, data)
    assert rows(checks.score(df, taxi.trip_rules(), "d")) == rows(checks.score(df.repartition(7), taxi.trip_rules(), "d"))


def test_distinct_estimates_within_five_percent(spark, data):
    from rowcheck.operators import profile
    df = trips(spark, data)
    est = {r.column_name: r.distinct_estimate for r in profile.approx_distincts(df).collect()}
    exact = df.agg(*[F.countDistinct(c).alias(c) for c in df.columns]).first().asDict()
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n + 1e-9, (c, est[c], n)


def test_lineitem_scores_equal_row_level_scores(spark, data):
    from rowcheck.plans import lineitem
    from rowcheck.sources.inputs import read_input
    fast = lineitem.lineitem_rule_scores(spark, data)
    rows_level = checks.score(lineitem.checked_lineitems(read_input(spark, data, "lineitem"),
                                                         read_input(spark, data, "orders")),
                              lineitem.lineitem_rules(), lineitem.DATASET)
    assert rows(fast) == rows(rows_level)
