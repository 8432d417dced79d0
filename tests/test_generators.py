"""Defect generators: keyed draws are reproducible, and each branch occurs at
its rate within four standard errors."""

import math

import pytest
from pyspark.sql import functions as F

from rowcheck.functions import draws
from rowcheck.operators import defects
from rowcheck.plans import taxi
from rowcheck.sources.inputs import read_input


def within(share_count, n, p):
    se = math.sqrt(p * (1 - p) / n)
    assert abs(share_count / n - p) <= 4 * se, (share_count / n, p)


def test_draws_are_keyed_and_in_range(spark):
    d = F.expr(draws.render(draws.draw("a"), "id", "42"))
    first = [r[0] for r in spark.range(50).select(d).collect()]
    again = [r[0] for r in spark.range(50).repartition(5).orderBy("id").select(d).collect()]
    assert first == again and all(0 <= v < 2 ** 32 for v in first) and len(set(first)) == 50


@pytest.fixture(scope="module")
def source(spark, root):
    return read_input(spark, f"{root}/sf0.01", taxi.TRIPS)


@pytest.fixture(scope="module")
def dirty(source):
    return defects.dirty_trips(source, "trip_id", 7).cache()


def test_trip_defect_rates(dirty):
    n = dirty.count()
    s = dirty.agg(
        F.count_if(F.col("trip_distance") >= 100000).alias("long"),
        F.count_if((F.col("trip_distance") > 0) & (F.col("trip_distance") < 400)).alias("ok_dist"),
        F.count_if(F.col("pickup_zip") < 1000).alias("short_zip"),
        F.count_if(F.col("pickup_zip") >= 10000000).alias("long_zip"),
        F.count_if(F.col("driver").isNull()).alias("no_driver"),
        F.count_if(F.col("driver") == defects.DUPLICATE_DRIVER).alias("dup_driver"),
        F.count_if(F.col("fare_amount") >= 10000000).alias("big_fare"),
        F.count_if(F.col("fare_amount") < 0).alias("neg_fare"),
        F.count_if(F.col("fare_amount") == F.round("fare_amount", 2)).alias("precise"),
    ).first()
    within(s.long, n, 0.05)
    within(s.ok_dist, n, 0.855)
    within(s.short_zip, n, 0.05)
    within(s.long_zip, n, 0.05)
    within(s.no_driver, n, 0.05)
    within(s.dup_driver, n, 0.05)
    within(s.big_fare, n, 0.05)
    assert s.neg_fare <= 0.05 * n + 4 * math.sqrt(n * 0.05 * 0.95)
    assert abs(s.precise / n - 0.90) < 0.02


def test_swaps_and_unchanged_columns(source, dirty):
    j = dirty.alias("d").join(source.alias("s"), "trip_id")
    n = dirty.count()
    swapped = j.filter(F.col("d.tpep_pickup_datetime").eqNullSafe(F.col("s.tpep_dropoff_datetime"))
                       & ~F.col("d.tpep_pickup_datetime").eqNullSafe(F.col("s.tpep_pickup_datetime"))).count()
    within(swapped, n, 0.05)
    assert j.filter(~F.col("d.dropoff_zip").eqNullSafe(F.col("s.dropoff_zip"))).count() == 0
    assert n == source.count()


def test_draws_are_stable_under_repartitioning(source):
    a = defects.dirty_trips(source, "trip_id", 7)
    b = defects.dirty_trips(source.repartition(13), "trip_id", 7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_roster_attribute_rates(spark, root):
    lookup = read_input(spark, f"{root}/sf0.01", taxi.STATES)
    # made-up driver names, enough of them for tight rate checks
    names = spark.range(20000).select(F.concat(F.lit("Test Driver "), F.col("id").cast("string")).alias("driver"))
    roster = defects.dirty_drivers(names, lookup, 11)
    n = roster.count()
    codes = [r.stateabv for r in lookup.select("stateabv").distinct().collect()]
    names = [r.state for r in lookup.select("state").distinct().collect()]
    s = roster.agg(
        F.count_if(F.col("state").isNull()).alias("no_state"),
        F.count_if(F.col("state").isin(codes)).alias("code"),
        F.count_if(F.col("state").isin(names)).alias("name"),
        F.count_if(F.col("state").rlike("^[a-z]{3,10}$") & ~F.col("state").isin(names)).alias("junk"),
        F.count_if(F.col("phone_number").isNull()).alias("no_phone"),
        F.count_if((F.col("age") >= 19) & (F.col("age") < 100)).alias("adult"),
        F.count_if((F.col("years_driving") >= 0) & (F.col("years_driving") < F.col("age"))).alias("years_ok"),
        F.min("age").alias("amin"), F.max("age").alias("amax"), F.max("years_driving").alias("ymax"),
        F.count_if(F.col("phone_number").rlike("^[0-9]{15,19}$")).alias("long_phone"),
        F.count_if(F.col("phone_number").rlike("^[0-9]{2,4}$")).alias("short_phone"),
    ).first()
    within(s.no_state, n, 0.05)
    within(s.code, n, 0.45)
    within(s.name, n, 0.45)
    within(s.junk, n, 0.05)
    within(s.no_phone, n, 0.05)
    within(s.adult, n, 81 / 150)
    within(s.years_ok, n, 1 - 1275 / 7500)
    within(s.long_phone, n, 0.05)
    within(s.short_phone, n, 0.05)
    assert (s.amin, s.amax, s.ymax) == (0, 149, 49)
    valid_phone = roster.filter(taxi.driver_rules()["phone_number_validity"].predicate).count()
    within(valid_phone, n, 0.85 * 5 / 8)


def test_duplicates_are_added_once(spark, root):
    from rowcheck.plans.defect_builds import dirty_drivers_build
    data = f"{root}/sf0.001"
    first = dirty_drivers_build(spark, data)
    n_dup = first.filter(F.col("driver") == defects.DUPLICATE_DRIVER).count()
    distinct = read_input(spark, data, taxi.TRIPS).select("driver").distinct().count()
    assert first.count() in (distinct, distinct + 20)
    assert n_dup >= 2
    again = dirty_drivers_build(spark, data)
    assert again.count() == first.count()


def test_sql_functions_match_column_generators(spark, root):
    data = f"{root}/sf0.001"
    src = read_input(spark, data, taxi.TRIPS)
    from rowcheck.plans.defect_builds import defect_sql_functions
    via_sql = defect_sql_functions(spark, data).select(
        "trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount",
        "pickup_zip", "dropoff_zip", "driver")
    via_cols = defects.dirty_trips(src, "trip_id", 42)
    assert via_sql.exceptAll(via_cols).count() == 0 and via_cols.exceptAll(via_sql).count() == 0


def test_zero_copies_gives_no_rows(spark, root):
    lookup = read_input(spark, f"{root}/sf0.001", taxi.STATES)
    assert defects.duplicate_rows(spark, defects.DUPLICATE_DRIVER, lookup, copies=0).count() == 0
    assert defects.duplicate_rows(spark, defects.DUPLICATE_DRIVER, lookup, copies=3).count() == 3


def test_lookup_of_any_size_is_numbered_without_gaps(spark):
    from rowcheck.operators.defects import indexed_lookup
    lookup = spark.range(200_000).selectExpr("concat('s', id) AS state", "cast(id AS string) AS stateabv")
    got = indexed_lookup(lookup, "state", "stateabv").selectExpr("count(DISTINCT _idx)", "min(_idx)", "max(_idx)").first()
    assert tuple(got) == (200_000, 0, 199_999)
