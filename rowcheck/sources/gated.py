"""Write, audit, publish: batches of rows become readable only once they passed an audit.

The rows of a batch are written to a folder that no table covers, and counted
there. An accepted batch is then added to the published table as a partition, a
refused one to a table for review, so that readers see whole batches or nothing
of them. The decisions are written before the partitions are added: they say which
batches are done, and a run that was stopped in between is completed from them by
the next.

Layout of the folder:
  rows/run=<id>/<batch column>=<value>/  the rows of the batches audited by one run
  decisions/run=<id>/                    their counts, the verdicts, and where their rows are
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowcheck.rules import RuleSet
from rowcheck.sources.paths import find

COUNTS = ["rows", "failing_rows"]


class GatedTable:
    """Publishes batches of rows by date into ``published``, or holds them back in ``held`` (qualified names)."""

    def __init__(self, spark: SparkSession, folder: str, published: str, held: str, batch: str):
        self.spark, self.folder, self.published, self.held, self.batch = spark, folder, published, held, batch

    def decisions(self) -> DataFrame | None:
        """The newest decision on each batch: the batch column, rows, failing_rows, accepted, run."""
        runs = sorted(find(self.spark, f"{self.folder}/decisions/run=*/_SUCCESS").items(), key=lambda x: x[1])
        if not runs:
            return None
        every = self.spark.read.option("basePath", f"{self.folder}/decisions").parquet(*[p.rsplit("/", 1)[0] for p, _ in runs])
        newest = F.row_number().over(Window.partitionBy(self.batch).orderBy(F.desc("number")))
        return every.withColumn("_n", newest).filter("_n = 1").drop("_n")

    def submit(self, df: DataFrame, batch: Column, rules: RuleSet, greatest_failing_share: float) -> DataFrame:
        """Audit the batches of ``df`` that are new or have changed, and publish or hold each whole.

        ``batch`` gives the date that a row's batch is named by; rows without
        one belong to no batch. Returns the decisions on all batches."""
        counts = [F.count(F.lit(1)).alias("rows"), F.count_if(rules.any_failed()).alias("failing_rows")]
        source = df.withColumn(self.batch, batch).filter(F.col(self.batch).isNotNull())
        done = self.decisions()
        pending = source
        if done is not None:
            changed = source.groupBy(self.batch).agg(*counts).join(done, [self.batch, *COUNTS], "left_anti")
            dates = [r[0] for r in changed.select(self.batch).collect()]  # one a day
            pending = source.filter(F.col(self.batch).isin(dates)) if dates else None
        if pending is not None:
            run = uuid.uuid4().hex
            place = f"{self.folder}/rows/run={run}"
            pending.write.partitionBy(self.batch).parquet(place)
            number = 1 + len(find(self.spark, f"{self.folder}/decisions/run=*/_SUCCESS"))
            written = self.spark.read.schema(source.schema).parquet(place)
            verdict = F.col("failing_rows") <= greatest_failing_share * F.col("rows")
            (written.groupBy(self.batch).agg(*counts).withColumn("accepted", verdict).withColumn("number", F.lit(number))
                    .coalesce(1).write.parquet(f"{self.folder}/decisions/run={run}"))
        self._show(source.schema)
        return self.decisions().select(self.batch, *COUNTS, "accepted")

    def _show(self, schema: StructType) -> None:
        """Make the tables' partitions those that the decisions call for."""
        rows = self.decisions().collect()  # one a day
        newest = max((r.number for r in rows), default=0)
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        for table, accepted in ((self.published, True), (self.held, False)):
            # A table with a location of its own leaves the files of a partition alone when that is dropped.
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({fields}) USING parquet PARTITIONED BY ({self.batch}) "
                           f"LOCATION '{self.folder}/{'published' if accepted else 'held'}'")
            present = {r.partition for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
            new = []
            for r in rows:
                name = f"{self.batch}={r[self.batch]}"
                part = f"PARTITION ({self.batch} = DATE'{r[self.batch]}')"
                place = f"LOCATION '{self.folder}/rows/run={r.run}/{name}'"
                if name not in present:
                    new += [f"{part} {place}"] if r.accepted == accepted else []
                elif r.accepted != accepted:
                    self.spark.sql(f"ALTER TABLE {table} DROP {part}")
                elif r.number == newest:
                    self.spark.sql(f"ALTER TABLE {table} {part} SET {place}")
            if new:
                self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
            self.spark.catalog.refreshTable(table)
