"""Input tables stored as Parquet, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``folder``. Column pruning and filters reach the
    Parquet reader, so a query reads only the columns and row groups it needs."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
