"""Incremental checking survives a stop between the append and the commit of
its progress mark, and upserts are idempotent."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rowcheck.plans import taxi
from rowcheck.plans.incremental import IncrementalCheck
from rowcheck.plans.taxi_jobs import trips
from rowcheck.plans.upsert import CurrentTable, trip_upsert_merge
from rowcheck.operators import checks
from rowcheck.rules import RuleSet
from rowcheck.sources import runlog, tables
from rowcheck.sources.workspace import Workspace


def test_restart_after_a_stop_counts_each_row_once(spark, root, tmp_path, monkeypatch):
    data = f"{root}/sf0.001"
    src = trips(spark, data)
    job = IncrementalCheck(spark, src, taxi.trip_rules(), "t", "ingested_at", str(tmp_path / "inc"))
    assert job.run_once(dt.timedelta(days=40))
    real = IncrementalCheck._commit

    def stop(self, n, mark, scores):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(IncrementalCheck, "_commit", stop)
    with pytest.raises(RuntimeError):
        job.run_once(dt.timedelta(days=40))
    monkeypatch.setattr(IncrementalCheck, "_commit", real)
    resumed = IncrementalCheck(spark, src, taxi.trip_rules(), "t", "ingested_at", str(tmp_path / "inc"))
    resumed.run_all(dt.timedelta(days=40))
    got = {r.expectation: (r.passing_records, r.failing_records) for r in resumed.cumulative_scores().collect()}
    want = {r.expectation: (r.passing_records, r.failing_records)
            for r in checks.score(src, taxi.trip_rules(), "t").collect()}
    assert got == want
    assert resumed.checked_rows().count() == src.count()
    assert resumed.checked_rows().exceptAll(src).count() == 0


TRIP = "id int, x int, at timestamp_ntz"


def made_up(spark, *hours):
    day = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, i - 1, day + dt.timedelta(hours=h)) for i, h in enumerate(hours)], TRIP)


def counts(scores):
    return {(r.expectation, r.passing_records, r.failing_records) for r in scores.collect()}


def test_late_row_inside_the_span_is_checked(spark, tmp_path):
    rules = RuleSet([("positive", "x > 0")])
    job = IncrementalCheck(spark, made_up(spark, 0), rules, "t", "at", str(tmp_path / "inc"))
    assert job.run_once(dt.timedelta(days=1)) and not job.run_once(dt.timedelta(days=1))
    later = IncrementalCheck(spark, made_up(spark, 0, 5), rules, "t", "at", str(tmp_path / "inc"))
    assert later.run_all(dt.timedelta(days=1)) == 1
    assert later.checked_rows().count() == 2


def test_log_equals_the_counts_after_a_stop_and_new_arrivals(spark, tmp_path, monkeypatch):
    rules, name = RuleSet([("positive", "x > 0")]), f"log_{uuid.uuid4().hex[:8]}"
    tables.ensure_table(spark, name, runlog.LOG_SCHEMA)

    def job(*hours):
        return IncrementalCheck(spark, made_up(spark, *hours), rules, "t", "at", str(tmp_path / "inc"), name)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before logging")

    with monkeypatch.context() as m:
        m.setattr(runlog, "record_run", stop)
        with pytest.raises(RuntimeError):
            job(0, 1).run_all()
    assert job(0, 1, 30, 31, 32).run_all() == 1
    assert job(0, 1, 30, 31, 32).run_all() == 0
    logged = runlog.run_sums(spark.table(name)).groupBy("expectation").agg(
        F.sum("passing_records").alias("passing_records"), F.sum("failing_records").alias("failing_records"))
    assert counts(logged) == counts(job(0).cumulative_scores()) == {("positive", 3, 2)}


def test_state_is_found_by_the_next_application(spark, root):
    ws = Workspace.for_inputs(spark, root)
    assert spark.sparkContext.applicationId in ws.path("x")
    assert spark.sparkContext.applicationId not in ws.lasting_path("x")


def test_merges_rewrite_only_what_they_touch(spark, tmp_path):
    """Batches with new, newer, equal and older rows; partitions without a change keep their files."""
    rows = spark.range(200).select("id", F.lit(1).alias("at"), F.lit("a").alias("v"))
    table = CurrentTable(spark, str(tmp_path / "current"), rows.schema, "id", ["at", "v"], buckets=16)
    assert table.rows().count() == 0 and table.merge(rows.limit(0)) == 0
    assert table.merge(rows) == 16
    files = set(table.rows().inputFiles())
    assert table.merge(rows) == 0 and table.merge(rows.withColumn("v", F.lit("z"))) == 0
    one = rows.filter("id = 7")
    newer = one.select("id", F.lit(2).alias("at"), F.explode(F.array(F.lit("b"), F.lit("c"))).alias("v"))
    assert table.merge(newer.unionByName(rows.withColumn("at", F.lit(0)))) == 1
    assert len(files - set(table.rows().inputFiles())) == 1
    assert table.merge(one.withColumn("id", F.lit(500).cast("long"))) == 1
    got = {r.id: (r["at"], r.v) for r in table.rows().collect()}
    assert got == {**{i: (1, "a") for i in range(200)}, 7: (2, "c"), 500: (1, "a")} and table.rows().count() == 201


def test_merge_shuffles_whole_rows_once(spark, tmp_path, monkeypatch):
    """The rows to write are shuffled once; ties in time go by the order given, not by the order of columns."""
    plans, write = [], DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    rows = spark.createDataFrame([(1, "a", 9, 1), (1, "b", 8, 1), (2, "a", 1, 1)], "id int, v string, w int, at int")
    table = CurrentTable(spark, str(tmp_path / "current"), rows.schema, "id", ["at", "w", "v"], buckets=4)
    table.merge(rows)
    table.merge(spark.createDataFrame([(1, "z", 99, 1), (2, "c", 0, 2), (2, "b", 5, 2), (3, None, None, 0)], rows.schema))
    assert [p.count("Exchange") for p in plans] == [1, 1]
    assert {tuple(r) for r in table.rows().collect()} == {(1, "a", 9, 1), (2, "b", 5, 2), (3, None, None, 0)}


def test_first_merge_reads_its_rows_once(spark, tmp_path, monkeypatch):
    """A new table has nothing to compare rows with, so no job but the write looks at them."""
    rows = spark.range(200).select("id", F.lit(1).alias("at"))
    table = CurrentTable(spark, str(tmp_path / "current"), rows.schema, "id", ["at"], buckets=4)
    with monkeypatch.context() as m:
        m.setattr(type(rows), "collect", lambda _: pytest.fail("rows were read for a comparison"))
        assert table.merge(rows.unionByName(rows)) == 4
    assert table.merge(rows) == 0 and table.rows().count() == 200


def test_merge_compares_only_stored_rows_that_may_be_as_new(spark, tmp_path, monkeypatch):
    plans, rows = [], spark.range(200).select("id", F.lit(1).alias("at"))
    table = CurrentTable(spark, str(tmp_path / "current"), rows.schema, "id", ["at"], buckets=4)
    table.merge(rows.unionByName(rows.filter("id < 9").withColumn("at", F.lit(4))))
    collect = type(rows).collect
    with monkeypatch.context() as m:
        m.setattr(type(rows), "collect", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or collect(df))
        newer = rows.filter("id < 12").withColumn("at", F.lit(3))
        assert table.merge(newer.filter("id < 9"), after=F.lit(2)) == 0 and table.merge(newer, after=F.lit(2)) > 0
    assert all("GreaterThan(at,2)" in p for p in plans)
    assert {tuple(r) for r in table.rows().collect()} == {(i, 4 if i < 9 else 3 if i < 12 else 1) for i in range(200)}


def test_rows_without_key_or_time_are_merged_like_any_other(spark, tmp_path):
    """A merge writes the partitions that hold a row which no stored row of its key is as new as."""
    nan, schema = float("nan"), "id int, at double, v string"
    first = [(i, at, "a") for i, at in enumerate([None, 1.0, nan, 3.0, None, nan, 2.0, 2.0])] + [(None, 1.0, "a")]
    second = [(0, 1.0, "b"), (1, None, "b"), (2, nan, "b"), (3, nan, "b"), (4, None, "b"), (5, 9.0, "b"), (6, 2.0, "b"), (8, None, "b"), (None, 0.0, "b")]
    table = CurrentTable(spark, str(tmp_path / "current"), spark.createDataFrame(first, schema).schema, "id", ["at", "v"], buckets=64)
    table.merge(spark.createDataFrame(first, schema))
    changed = spark.createDataFrame([r for r in second if r[0] in (0, 1, 3, 4, 8, None)], schema)
    partitions = changed.select(F.pmod(F.xxhash64("id"), F.lit(64))).distinct().count()
    assert table.merge(spark.createDataFrame(second, schema)) == partitions
    assert {str(tuple(r)) for r in table.rows().collect()} == {str(r) for r in [
        (0, 1.0, "b"), (1, 1.0, "a"), (2, nan, "a"), (3, nan, "b"), (4, None, "a"), (5, nan, "a"), (6, 2.0, "a"), (7, 2.0, "a"), (8, None, "b"), (None, 1.0, "a")]}


def test_upsert_rerun_changes_nothing(spark, root):
    folder = f"{root}/sf0.001"
    first = trip_upsert_merge(spark, folder)
    before, files = first.count(), sorted(first.inputFiles())
    again = trip_upsert_merge(spark, folder, batches=5)
    assert again.count() == before == trips(spark, folder).select("trip_id").distinct().count()
    assert sorted(again.inputFiles()) == files
