"""Table sinks with the guarantees a data-quality job relies on: create once
and append under a guard. They use the
session catalog with Parquet tables; each call is a normal Spark write, so a
lost executor only re-runs its tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """Read a whole table by qualified name, or from ``namespace``."""
    return spark.read.table(f"`{namespace}`.{name}" if namespace else name)


def literal_table(spark: SparkSession, rows: list[tuple], schema: str | StructType) -> DataFrame:
    """A small relation from literal rows, such as a fixed lookup."""
    return spark.createDataFrame(rows, schema)


def ensure_table(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """Create an empty Parquet table with ``schema`` (DDL) unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet")
    return spark.table(name)


def create_once(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as table ``name`` only if absent; a rerun keeps the first
    result. Returns the table."""
    df.write.mode("ignore").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def snapshot(source: DataFrame, target: str) -> DataFrame:
    """An independent copy of the source's schema and rows, written only if
    the target does not exist yet (a copy of data, not a view)."""
    return create_once(source, target)


def append_if_fewer(df: DataFrame, target: str, where, threshold: int) -> DataFrame:
    """Append ``df`` to ``target`` only while fewer than ``threshold`` target
    rows satisfy ``where``. The guard is an uncorrelated scalar subquery in
    the same plan, so it is evaluated once and never collects rows."""
    spark = df.sparkSession
    cond = F.expr(where) if isinstance(where, str) else where
    guard = spark.table(target).filter(cond).select(F.count(F.lit(1))).scalar()
    cols = spark.table(target).columns
    df.filter(guard < F.lit(threshold)).select(*cols).write.insertInto(target)
    return spark.table(target)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query as a session view, replacing an earlier one."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def set_comment(spark: SparkSession, name: str, comment: str) -> None:
    """Set the comment of table ``name``."""
    spark.sql(f"COMMENT ON TABLE {name} IS '{comment.replace(chr(39), chr(39) * 2)}'")


def describe(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a table in order: ordinal (1-based), col_name, data_type."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "ordinal int, col_name string, data_type string")
