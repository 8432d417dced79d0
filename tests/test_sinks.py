"""Sink guarantees: insert-only merge, guarded append, create once, refresh.
The rows are made up for the test."""

import uuid

import pytest
from pyspark.sql import functions as F
from rowcheck.sources import tables
from rowcheck.sources.loads import InsertOnlyTable
from rowcheck.sources.published import Publisher

LOOKUP = "state string, stateabv string"


def fresh_name():
    return f"t_{uuid.uuid4().hex[:10]}"


def test_insert_only_merge(spark, tmp_path):
    table = InsertOnlyTable(spark, str(tmp_path / "lookup"))
    table.create_once(spark.createDataFrame([("Ohio", "XX")], LOOKUP))
    table.create_once(spark.createDataFrame([("Iowa", "IA")], LOOKUP))
    src = spark.createDataFrame([("Ohio", "OH"), ("Utah", "UT")], LOOKUP)
    for _ in range(2):
        table.insert_missing(src, ["state"])
        assert sorted(tuple(r) for r in table.rows().collect()) == [("Ohio", "XX"), ("Utah", "UT")]
    assert table.rows(loads=1).count() == 1


def test_a_stopped_creation_starts_again(spark, tmp_path):
    """Files without the mark of a finished write are no load."""
    rows = spark.createDataFrame([("Ohio", "XX"), ("Utah", "UT")], LOOKUP)
    rows.limit(1).write.parquet(str(tmp_path / "lookup" / "load=0"))
    (tmp_path / "lookup" / "load=0" / "_SUCCESS").unlink()
    table = InsertOnlyTable(spark, str(tmp_path / "lookup"))
    assert table.loads() == 0
    table.create_once(rows)
    name = fresh_name()
    table.register(name)
    assert table.rows().count() == spark.table(name).count() == 2


@pytest.mark.parametrize("existing,after", [(0, 20), (1, 21), (2, 2)])
def test_guarded_append(spark, existing, after):
    name = fresh_name()
    tables.ensure_table(spark, name, "driver string, n int")
    if existing:
        spark.createDataFrame([("dup", i) for i in range(existing)], "driver string, n int").write.insertInto(name)
    extra = spark.range(20).select(F.lit("dup").alias("driver"), F.col("id").cast("int").alias("n"))
    tables.append_if_fewer(extra, name, F.col("driver") == "dup", 2)
    assert spark.table(name).count() == after


def test_create_once_keeps_the_first_result(spark):
    name = fresh_name()
    tables.create_once(spark.range(3), name)
    assert tables.create_once(spark.range(9), name).count() == 3


@pytest.fixture()
def publisher(spark, tmp_path):
    return Publisher(spark, "default", str(tmp_path / "published"))


def test_refresh_replaces_rows_and_sets_comment(spark, publisher):
    name = fresh_name()
    publisher.refresh(spark.range(3), name, "first")
    publisher.refresh(spark.range(4), name, "it's checked")
    assert spark.table(name).count() == 4
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert info["Comment"] == "it's checked"
    publisher.refresh(spark.range(2).select(F.col("id").cast("string").alias("other")), name)
    assert [r.other for r in spark.table(name).orderBy("other").collect()] == ["0", "1"]


def test_split_publishes_both_sides_from_one_write(spark, publisher):
    df = spark.createDataFrame([(1, True), (2, False), (3, False), (4, None)], "id int, is_quarantined boolean")
    _, valid, bad = publisher.refresh_split(df, "is_quarantined", fresh_name(), fresh_name())
    assert sorted(r.id for r in valid.collect()) == [2, 3] and sorted(r.id for r in bad.collect()) == [1, 4]
    assert valid.columns == ["id", "is_quarantined"]


def test_split_with_an_empty_side(spark, publisher):
    df = spark.createDataFrame([(1, False)], "id int, is_quarantined boolean")
    every, valid, bad = publisher.refresh_split(df, "is_quarantined", fresh_name(), fresh_name())
    assert every.count() == valid.count() == 1 and bad.count() == 0


def test_readers_keep_a_whole_version_and_old_ones_do_not_pile_up(spark, publisher, tmp_path):
    name = fresh_name()
    reader = None
    for n in range(1, 8):
        rows = spark.range(n, n + 5)
        before, reader = reader, publisher.refresh(rows, name)
        if before is not None:  # begun before this refresh
            assert sorted(r.id for r in before.collect()) == list(range(n - 1, n + 4))
    assert len(list((tmp_path / "published" / name).iterdir())) == 3
    publisher.refresh(spark.table(name).filter("id > 8"), name)  # a refresh from the table itself
    assert spark.table(name).count() == 3


def test_a_failed_refresh_leaves_the_version_before(spark, publisher):
    name = fresh_name()
    publisher.refresh(spark.range(3), name)
    with pytest.raises(Exception, match="broken input"):
        publisher.refresh(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("broken input"))).cast("long").alias("id")), name)
    assert spark.table(name).count() == 3
    publisher.refresh(spark.range(5), name)
    assert spark.table(name).count() == 5


def test_a_later_application_finds_published_tables(spark, publisher, tmp_path):
    one, good, bad, none = fresh_name(), fresh_name(), fresh_name(), fresh_name()
    publisher.refresh(spark.range(2), one)
    publisher.refresh(spark.range(3), one)
    publisher.refresh_split(spark.range(4), F.lit(False), good, bad)
    publisher.refresh_split(spark.range(0), F.lit(False), none, fresh_name())
    spark.sql("CREATE DATABASE IF NOT EXISTS reopened")
    Publisher(spark, "reopened", publisher.folder).reopen()
    counts = {n: spark.table(f"reopened.{n}").count() for n in (one, good, bad)}
    assert counts == {one: 3, good: 4, bad: 0}
