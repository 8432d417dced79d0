"""Incremental checking: each run checks only rows that arrived after the last
committed progress mark, appends them to the checked table and accumulates
rule counts.

Layout under the job folder:
  rows/run=N/   checked rows of run N (overwritten if run N is redone)
  marks/run=N/  run N's progress mark and rule counts, written last

Run N is committed once its mark exists. A run that stops before that is
redone from the same mark and overwrites its own rows, so rows are appended
and counted exactly once. Counts are committed in the same file as the mark,
and readers take only committed runs. The run log is written from committed
counts alone; a committed run that the log lacks, after a stop between the
two, is logged by the next call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.functions.literals import typed_literal
from rowcheck.operators import checks
from rowcheck.rules import RuleSet
from rowcheck.sources import runlog
from rowcheck.sources.paths import path_exists


class IncrementalCheck:
    def __init__(self, spark: SparkSession, source: DataFrame, rules: RuleSet, dataset: str,
                 mark_col: str, folder: str, log_table: str | None = None, pipeline_id: str | None = None):
        self.spark, self.source, self.rules, self.dataset = spark, source, rules, dataset
        self.mark_col, self.folder = mark_col, folder.rstrip("/")
        self.log_table, self.pipeline_id = log_table, pipeline_id or dataset
        self.mark_type = source.schema[mark_col].dataType.simpleString()

    def _marks(self) -> DataFrame | None:
        path = f"{self.folder}/marks"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def committed(self) -> tuple[int, dt.datetime | None]:
        """(last committed run number, its mark); (0, None) before any run."""
        marks = self._marks()
        if marks is None:
            return 0, None
        row = marks.agg(F.max(F.struct("run", "mark")).alias("m")).first()["m"]
        return (int(row["run"]), row["mark"]) if row else (0, None)

    def _lit(self, value):
        return typed_literal(value, self.mark_type)

    def pending(self, mark) -> DataFrame:
        c = F.col(self.mark_col)
        return self.source if mark is None else self.source.filter(c > self._lit(mark))

    def _run(self, n: int, lo, hi) -> None:
        """Check rows with mark in (lo, hi] as run ``n`` and commit it."""
        c = F.col(self.mark_col)
        batch = self.pending(lo).filter(c <= self._lit(hi))
        watched, obs = checks.observed(batch, self.rules, f"incremental_{n}")
        watched.write.mode("overwrite").parquet(f"{self.folder}/rows/run={n}")
        self._commit(n, hi, checks.observed_scores(self.spark, obs, self.rules, self.dataset))

    def _commit(self, n: int, mark, scores: DataFrame) -> None:
        counts = scores.select(F.collect_list(F.struct("expectation", "passing_records", "failing_records"))
                               .alias("counts"))
        (counts.select(self._lit(mark).alias("mark"), "counts")
               .write.mode("overwrite").parquet(f"{self.folder}/marks/run={n}"))

    def log_committed(self) -> int:
        """Log every committed run that the run log lacks; how many there were."""
        marks = self._marks()
        if self.log_table is None or marks is None:
            return 0
        runs = marks.select("run", F.md5(F.concat_ws("|", F.lit(self.folder), F.col("run").cast("string"))).alias("_id")).distinct()
        events = runlog.read_run_log(self.spark.table(self.log_table), self.pipeline_id)
        logged = events.select(F.replace("update_id", F.lit("-")).alias("_id"))
        missing = [(r.run, runlog.event_id(self.folder, str(r.run))) for r in runs.join(logged, "_id", "left_anti").orderBy("run").collect()]
        for n, run_id in missing:
            scores = marks.filter(F.col("run") == n).select(F.lit(self.dataset).alias("dataset"), F.inline("counts"))
            runlog.record_run(self.spark, self.log_table, scores, self.pipeline_id, run_id)
        return len(missing)

    def run_once(self, span: dt.timedelta | None = None, until: dt.datetime | None = None) -> bool:
        """Check the pending rows up to ``span`` after the first of them (all
        without a span), none with a mark after ``until``. The new mark is
        never later than the newest row seen, so rows that arrive after it are
        found by the next run. Equal mark values always fall in the same run.
        Returns False when nothing is pending."""
        self.log_committed()
        run, mark = self.committed()
        rows = self.pending(mark)
        if until is not None:
            rows = rows.filter(F.col(self.mark_col) <= self._lit(until))
        first, newest = rows.agg(F.min(self.mark_col), F.max(self.mark_col)).first()
        if first is None:
            return False
        self._run(run + 1, mark, newest if span is None else min(first + span, newest))
        self.log_committed()
        return True

    def run_all(self, span: dt.timedelta | None = None) -> int:
        """Process every pending row, in one run or ``span`` of marks per run;
        spans without rows take no run. The end of the pending range is
        measured once; rows arriving meanwhile wait for the next call."""
        last = self.pending(self.committed()[1]).agg(F.max(self.mark_col)).first()[0]
        if last is None:
            self.log_committed()
            return 0
        runs = 0
        while self.run_once(span, last):
            runs += 1
        return runs

    def checked_rows(self) -> DataFrame:
        """Rows of committed runs, as checked (original columns)."""
        run, _ = self.committed()
        rows = self.spark.read.parquet(f"{self.folder}/rows")
        return rows.filter(F.col("run") <= run).drop("run")

    def cumulative_scores(self) -> DataFrame:
        """Counts summed over committed runs: dataset, expectation,
        passing_records, failing_records; zeros before any run."""
        marks = self._marks()
        if marks is None:
            return self.spark.createDataFrame([(self.dataset, name, 0, 0) for name in self.rules.names], checks.SCORE_SCHEMA)
        per_rule = marks.select(F.explode("counts").alias("c"))
        return (per_rule.groupBy(F.col("c.expectation").alias("expectation"))
                        .agg(F.sum("c.passing_records").alias("passing_records"),
                             F.sum("c.failing_records").alias("failing_records"))
                        .select(F.lit(self.dataset).alias("dataset"), "expectation",
                                "passing_records", "failing_records"))


def incremental_trips_dq(spark: SparkSession, data_dir: str, span_days: int | None = None) -> DataFrame:
    """Check the trips that arrived since the last committed run, also one of
    an earlier application, in one run or ``span_days`` of arrivals per run;
    return the cumulative counts."""
    from rowcheck.plans import taxi
    from rowcheck.plans.taxi_jobs import run_log_table, trips
    from rowcheck.sources.workspace import Workspace

    ws = Workspace.for_inputs(spark, data_dir)
    job = IncrementalCheck(spark, trips(spark, data_dir), taxi.trip_rules(), taxi.TRIPS_DATASET,
                           "ingested_at", ws.lasting_path("incremental", "trips"), run_log_table(ws, data_dir),
                           taxi.TAXI_PIPELINE_ID)
    job.run_all(dt.timedelta(days=span_days) if span_days else None)
    return job.cumulative_scores()
