"""A lasting table that only grows, by whole loads.

Each load is a folder: ``load=0`` holds the rows the table was created with,
every later one the rows that a merge inserted. A load counts once Spark has
finished writing it, so creating and filling the table is one step, and a load
that was stopped is written again by the next run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rowcheck.sources.paths import find


class InsertOnlyTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def loads(self) -> int:
        """How many loads are finished."""
        return len(find(self.spark, f"{self.folder}/load=*/_SUCCESS"))

    def rows(self, loads: int | None = None) -> DataFrame:
        """The table's rows, or those it had after its first ``loads`` loads."""
        count = self.loads() if loads is None else loads
        return self.spark.read.parquet(*[f"{self.folder}/load={k}" for k in range(count)])

    def create_once(self, df: DataFrame) -> None:
        """Create the table with the rows of ``df`` unless it exists."""
        if not self.loads():
            df.write.mode("overwrite").parquet(f"{self.folder}/load=0")

    def insert_missing(self, df: DataFrame, keys: list[str]) -> None:
        """Insert the rows whose keys equal no row's keys; rows that are there never change.

        A NULL key matches nothing, and repeated new rows are each inserted."""
        held, count = self.rows(), self.loads()
        same = reduce(lambda a, b: a & b, [df[k] == held[k] for k in keys])
        new = df.join(held, same, "left_anti").select(*held.columns)
        new.write.mode("overwrite").parquet(f"{self.folder}/load={count}")

    def register(self, name: str) -> None:
        """Make the table readable as catalog table ``name``."""
        if self.spark.catalog.tableExists(name.replace("`", "")):
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.catalog.createTable(name, path=self.folder, source="parquet", schema=self.rows().schema,
                                           recursiveFileLookup="true")
