"""Published tables: refreshed while readers use them, and kept when the application ends.

A published table has a few version folders. A refresh writes the one that was
finished longest ago, and only then points the table at it. Until that moment,
and for good if the write fails, readers find the version before. A reader that
has begun keeps its version for the next ``VERSIONS - 1`` refreshes. Folders are
reused, so replaced versions do not pile up.

The folders lie in the workspace's lasting folder. An application whose catalog
does not have the tables yet finds them there (``reopen``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowcheck.sources.paths import find, written_at
from rowcheck.sources.tables import set_comment

VERSIONS = 3
SIDE = "_table"


class Publisher:
    """Publishes tables into ``namespace``, with their files under ``folder``."""

    def __init__(self, spark: SparkSession, namespace: str, folder: str):
        self.spark, self.namespace, self.folder = spark, namespace, folder

    def _versions(self, group: str) -> dict[str, int]:
        """The version folders of a table, or of tables written together, and when each was finished (0: not)."""
        folders = [f"{self.folder}/{group}/version={k}" for k in range(VERSIONS)]
        return {f: written_at(self.spark, f) or 0 for f in folders}

    def _point(self, name: str, path: str, schema: StructType, comment: str | None = None) -> None:
        table = f"`{self.namespace}`.`{name}`"
        known = self.spark.catalog.tableExists(f"{self.namespace}.{name}")
        if known and self.spark.table(table).schema.simpleString() == schema.simpleString():
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(table)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
        if comment:
            set_comment(self.spark, table, comment)

    def refresh(self, df: DataFrame, name: str, comment: str | None = None) -> DataFrame:
        """Replace all rows of table ``name`` by those of ``df``, which may read the table itself."""
        versions = self._versions(name)
        folder = min(versions, key=versions.get)
        df.write.mode("overwrite").parquet(folder)
        self._point(name, folder, df.schema, comment)
        return self.spark.table(f"`{self.namespace}`.`{name}`")

    def refresh_split(self, df: DataFrame, quarantined: str | Column, valid_name: str,
                      quarantined_name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Route rows on a boolean (NULL: quarantined) and replace both tables from one write.

        Returns (all rows, valid, quarantined)."""
        versions = self._versions(f"{valid_name}+{quarantined_name}")
        folder = min(versions, key=versions.get)
        bad = F.coalesce(F.col(quarantined) if isinstance(quarantined, str) else quarantined, F.lit(True))
        side = F.when(bad, quarantined_name).otherwise(valid_name)
        df.withColumn(SIDE, side).write.mode("overwrite").partitionBy(SIDE).parquet(folder)
        for name in (valid_name, quarantined_name):
            self._point(name, f"{folder}/{SIDE}={name}", df.schema)
        written = self.spark.read.schema(df.schema).parquet(folder).select(*df.columns)
        return written, *(self.spark.table(f"`{self.namespace}`.`{n}`") for n in (valid_name, quarantined_name))

    def reopen(self) -> None:
        """Make the tables that earlier applications published known to the catalog."""
        groups = {path.split("/")[-3] for path in find(self.spark, f"{self.folder}/*/version=*/_SUCCESS")}
        for group in sorted(groups):
            versions = self._versions(group)
            folder = max(versions, key=versions.get)
            names = group.split("+")
            if len(names) == 1:
                self._point(group, folder, self.spark.read.parquet(folder).schema)
            elif find(self.spark, f"{folder}/{SIDE}=*"):  # nothing is known of two tables without any row
                schema = self.spark.read.parquet(folder).drop(SIDE).schema
                for name in names:
                    self._point(name, f"{folder}/{SIDE}={name}", schema)
