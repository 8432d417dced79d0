"""Scoring, per-rule flags and quarantine routing over a DataFrame.

All rules of a set are evaluated in one pass: ``score`` is a single global
aggregate (partial aggregation per task, one tiny shuffle), and the flag
operators are projections that stay inside whole-stage code generation.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowcheck.rules import RuleSet

FLAG_SUFFIX = "_passed_dq_check"
QUARANTINE_FLAG = "is_quarantined"
SCORE_SCHEMA = "dataset string, expectation string, passing_records bigint, failing_records bigint"


def _long_scores(agg: DataFrame, rules: RuleSet, dataset: str | Column,
                 keys: list[str] | None = None) -> DataFrame:
    """Turn one wide row of pass counts (p0..pn and total ``_n``) per group
    into one row per rule."""
    keys = keys or []
    ds = dataset if isinstance(dataset, Column) else F.lit(dataset)
    entries = F.array(*[
        F.struct(F.lit(r.name).alias("expectation"),
                 F.col(f"_p{i}").alias("passing_records"),
                 (F.col("_n") - F.col(f"_p{i}")).alias("failing_records"))
        for i, r in enumerate(rules)])
    out = agg.select(*keys, ds.alias("dataset"), F.inline(entries))
    return out.select(*keys, "dataset", "expectation", "passing_records", "failing_records")


def pass_counts(rules: RuleSet) -> list[Column]:
    """Aggregate expressions: passing rows per rule, then the row count."""
    return [F.count_if(r.passed()).alias(f"_p{i}") for i, r in enumerate(rules)] + [
        F.count(F.lit(1)).alias("_n")]


def score(df: DataFrame, rules: RuleSet, dataset: str) -> DataFrame:
    """Passing and failing rows per rule; every row is kept and counted.

    NULL results fail, so passing + failing = row count for each rule.
    Output: dataset, expectation, passing_records, failing_records.
    """
    return _long_scores(df.agg(*pass_counts(rules)), rules, dataset)


def unique_key_score(df: DataFrame, keys: list[str], name: str, dataset: str) -> DataFrame:
    """Score a uniqueness rule ("the key occurs on exactly one row; a NULL key
    fails") without joining counts back onto rows: passing rows are the keys
    counted once. One partial/final aggregation over the key columns only."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    agg = counts.agg(F.coalesce(F.sum(F.when(present & (F.col("_c") == 1), F.lit(1)).otherwise(F.lit(0))),
                                F.lit(0)).cast("bigint").alias("_p0"),
                     F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("_n"))
    return _long_scores(agg, RuleSet([(name, F.lit(True))]), dataset)


def score_by(df: DataFrame, keys: list[Column | str], rules: RuleSet, dataset: str,
             key_names: list[str]) -> DataFrame:
    """``score`` per group of ``keys``; one row per group and rule."""
    agg = df.groupBy(*keys).agg(*pass_counts(rules))
    return _long_scores(agg, rules, dataset, key_names)


def observed(df: DataFrame, rules: RuleSet, name: str = "rule_scores") -> tuple[DataFrame, Observation]:
    """Attach pass counts to ``df`` as an observation, so that writing the
    DataFrame also scores it, without a second scan. Read the counts with
    ``observed_scores`` after the write."""
    obs = Observation(name)
    return df.observe(obs, *pass_counts(rules)), obs


def observed_scores(spark: SparkSession, obs: Observation, rules: RuleSet, dataset: str) -> DataFrame:
    """Score rows from a completed observation (a handful of numbers)."""
    v = obs.get
    total = int(v["_n"])
    rows = [(dataset, r.name, int(v[f"_p{i}"]), total - int(v[f"_p{i}"])) for i, r in enumerate(rules)]
    return spark.createDataFrame(rows, SCORE_SCHEMA)


def with_status(df: DataFrame, rules: RuleSet, suffix: str = FLAG_SUFFIX) -> DataFrame:
    """Add one never-NULL boolean per rule, ``<rule><suffix>``, in ascending
    rule-name order after the existing columns."""
    return df.withColumns({f"{r.name}{suffix}": r.passed() for r in rules.sorted()})


def with_quarantine(df: DataFrame, rules: RuleSet, out: str = QUARANTINE_FLAG) -> DataFrame:
    """Add ``out``: TRUE when any rule fails or is NULL; never NULL."""
    return df.withColumn(out, rules.any_failed())


def split(flagged: DataFrame, flag: str = QUARANTINE_FLAG) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) rows of a flagged DataFrame. As the flag is never
    NULL, the two parts partition the input."""
    return flagged.filter(~F.col(flag)), flagged.filter(F.col(flag))


def split_status(status: DataFrame, names: list[str], suffix: str = FLAG_SUFFIX) -> tuple[DataFrame, DataFrame]:
    """Route a status table on chosen rules only: (valid, quarantined), where
    quarantined rows fail at least one chosen rule, whatever the others say."""
    ok = F.lit(True)
    for n in names:
        ok = ok & F.col(f"{n}{suffix}")
    return status.filter(ok), status.filter(~ok)


def where_status(status: DataFrame, failed: list[str] = (), passed: list[str] = (),
                 suffix: str = FLAG_SUFFIX) -> DataFrame:
    """Rows of a status table failing every rule in ``failed`` and passing
    every rule in ``passed``."""
    cond = F.lit(True)
    for n in failed:
        cond = cond & ~F.col(f"{n}{suffix}")
    for n in passed:
        cond = cond & F.col(f"{n}{suffix}")
    return status.filter(cond)


def with_failed_rules(df: DataFrame, rules: RuleSet, out: str = "failed_rules") -> DataFrame:
    """Add the sorted array of the names of failing rules (empty if none)."""
    return df.withColumn(out, rules.failed_names())


def failure_signatures(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows per exact set of failing rules: failed_rules, rows."""
    return (df.select(rules.failed_names().alias("failed_rules"))
              .groupBy("failed_rules").agg(F.count(F.lit(1)).alias("rows")))


def cofailures(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows failing both rules, for every unordered pair (rule_a < rule_b),
    all pairs computed in one aggregate."""
    ordered = rules.sorted()
    pairs = list(combinations(ordered, 2))
    if not pairs:
        raise ValueError("need at least two rules")
    agg = df.agg(*[F.count_if(a.failed() & b.failed()).alias(f"_c{i}") for i, (a, b) in enumerate(pairs)])
    entries = F.array(*[F.struct(F.lit(a.name).alias("rule_a"), F.lit(b.name).alias("rule_b"),
                                 F.col(f"_c{i}").alias("both_failing"))
                        for i, (a, b) in enumerate(pairs)])
    return agg.select(F.inline(entries))


def sampled_pass_rates(df: DataFrame, rules: RuleSet, fraction: float, seed: int) -> DataFrame:
    """Estimate pass rates from a Bernoulli sample (each row kept with
    probability ``fraction``): expectation, sampled_rows, pass_rate (NULL when the
    sample is empty)."""
    agg = df.sample(withReplacement=False, fraction=fraction, seed=seed).agg(*pass_counts(rules))
    entries = F.array(*[F.struct(F.lit(r.name).alias("expectation"), F.col("_n").alias("sampled_rows"),
                                 F.try_divide(f"_p{i}", "_n").alias("pass_rate"))
                        for i, r in enumerate(rules)])
    return agg.select(F.inline(entries))


def detection_report(df: DataFrame, rules: RuleSet, planted: str) -> DataFrame:
    """How well rules find known defects: expectation, planted_rows, caught_rows, missed_rows and false_alarms.

    ``planted`` is a struct with a boolean for each rule. All rules are counted in one aggregate."""
    counts = {}
    for i, r in enumerate(rules):
        known = F.coalesce(F.col(f"{planted}.{r.name}"), F.lit(False))
        counts |= {f"_caught{i}": known & r.failed(), f"_missed{i}": known & ~r.failed(), f"_false{i}": ~known & r.failed()}
    agg = df.agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(r.name).alias("expectation"), (F.col(f"_caught{i}") + F.col(f"_missed{i}")).alias("planted_rows"),
                 F.col(f"_caught{i}").alias("caught_rows"), F.col(f"_missed{i}").alias("missed_rows"),
                 F.col(f"_false{i}").alias("false_alarms")) for i, r in enumerate(rules)])))
