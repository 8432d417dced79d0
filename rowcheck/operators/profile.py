"""Column and key profiles: completeness, cardinality, quantiles, frequent
values, name variants, lookup coverage and referential orphans.

Every profile pre-aggregates before it shuffles or joins, so a hot key (one
value on a third of all rows) costs one partial-aggregate row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StringType



def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: null_rows, nan_rows (0 for non-floating columns) and
    present_rows, all from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null{i}"))
        nan = F.count_if(F.isnan(F.col(c))) if _is_floating(df, c) else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"_nan{i}"))
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null{i}").alias("null_rows"),
                 F.col(f"_nan{i}").alias("nan_rows"),
                 (F.col("_n") - F.col(f"_null{i}") - F.col(f"_nan{i}")).alias("present_rows"))
        for i, c in enumerate(df.columns)])
    return df.agg(*aggs).select(F.inline(entries))


def _sketch_input(df: DataFrame, c: str) -> F.Column:
    """Values in a form the HLL sketch accepts (int, bigint, string), keeping
    distinct values distinct: -0.0 and 0.0 count as one value, NaN as one."""
    dt = df.schema[c].dataType
    if isinstance(dt, (IntegerType, LongType, StringType)):
        return F.col(c)
    if isinstance(dt, (DoubleType, FloatType)):
        return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).cast("string")
    return F.col(c).cast("string")


def approx_distincts(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per column, an HLL sketch estimate of distinct non-NULL values (relative
    standard error about 1.04 / 2^(lg_k/2), 0.8% at 14), all columns in one
    aggregate: column_name, distinct_estimate. Sketches are compact binary
    buffers that merge across tasks."""
    agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_k)).alias(f"_d{i}")
                   for i, c in enumerate(df.columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"_d{i}").cast("double").alias("distinct_estimate"))
                        for i, c in enumerate(df.columns)])
    return agg.select(F.inline(entries))


def approx_quantiles(df: DataFrame, c: str, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the non-NULL, non-NaN values of ``c`` (each a
    value of the input; rank error about n/accuracy): p, quantile."""
    x = F.col(c)
    vals = df.filter(x.isNotNull() & ~F.isnan(x)).agg(
        F.percentile_approx(x, probabilities, accuracy).alias("_q"))
    entries = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col("_q")[i].alias("quantile"))
                        for i, p in enumerate(probabilities)])
    return vals.select(F.inline(entries))


TRACKED_VALUES = 16_384


def heavy_hitters(df: DataFrame, key: str, share: float, out: str = "rows") -> DataFrame:
    """Values of ``key`` (non-NULL) holding at least ``share`` of the non-NULL
    rows, with their approximate row counts, from one frequent-items sketch.

    The sketch tracks ``TRACKED_VALUES`` values at most, however many there are,
    and its counts are off by less than 1 in 4,000 of all rows. Values are
    reported from 95 % of the share on, so none that has it is missed."""
    least = 0.95 * share
    found = df.filter(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key}`, {int(1 / least) + 1}, {TRACKED_VALUES})").alias("_top"), F.count(F.lit(1)).alias("_n"))
    values = found.select("_n", F.inline("_top"))
    return values.filter(F.col("count") >= F.lit(least) * F.col("_n")).select(F.col("item").alias(key), F.col("count").alias(out))


# White space: ASCII controls plus every Unicode space separator.
WHITE_SPACE = r"[\t\n\x0B\f\r\p{Z}]"


def normalized_name(c: str) -> F.Column:
    """Trim white space, collapse inner runs to one space, lower-case."""
    trimmed = F.regexp_replace(F.col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.lower(F.regexp_replace(trimmed, rf"{WHITE_SPACE}+", " "))


def name_variants(sources: dict[str, DataFrame], c: str) -> DataFrame:
    """Raw values of ``c`` across several tables that normalize to the same
    name_key, for keys with at least two spellings. Each source is first
    reduced to (value, rows), so hot names cost nothing extra. Output:
    name_key, spellings (sorted), then ``<source>_rows`` per source."""
    names = list(sources)
    parts = []
    for i, (name, df) in enumerate(sources.items()):
        per_value = (df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_rows"))
                       .select(F.col(c).alias("_value"), F.lit(i).alias("_src"), "_rows"))
        parts.append(per_value)
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = values.withColumn("name_key", normalized_name("_value"))
    agg = values.groupBy("name_key").agg(
        F.array_sort(F.collect_set("_value")).alias("spellings"),
        *[F.coalesce(F.sum(F.when(F.col("_src") == i, F.col("_rows"))), F.lit(0)).cast("bigint")
            .alias(f"{n}_rows") for i, n in enumerate(names)])
    return agg.filter(F.size("spellings") >= 2)


def repeated_values(df: DataFrame, columns: list[str], min_rows: int = 2) -> DataFrame:
    """For each column separately, non-NULL values on at least ``min_rows``
    rows: column_name, value, rows."""
    out = None
    for c in columns:
        part = (df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("rows"))
                  .filter(F.col("rows") >= min_rows)
                  .select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def unmatched_values(df: DataFrame, c: str, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-NULL values of ``c`` equal to no value of any lookup key
    column, with their row counts: ``c``, rows."""
    counts = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("rows"))
    known = None
    for k in keys:
        part = lookup.select(F.col(k).alias("_v")).where(F.col("_v").isNotNull())
        known = part if known is None else known.unionByName(part)
    known = known.distinct()
    return counts.join(known, counts[c] == known["_v"], "left_anti")


def lookup_usage(df: DataFrame, c: str, lookup: DataFrame, name_col: str, code_col: str) -> DataFrame:
    """Per distinct lookup (name, code) pair: rows of ``df`` whose ``c``
    equals the name and rows whose ``c`` equals the code (zeros included)."""
    counts = df.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
    pairs = lookup.select(name_col, code_col).distinct()
    by_name = counts.select(F.col("_v").alias("_nv"), F.col("_rows").alias("name_rows"))
    by_code = counts.select(F.col("_v").alias("_cv"), F.col("_rows").alias("code_rows"))
    out = (pairs.join(by_name, pairs[name_col] == by_name["_nv"], "left")
                .join(by_code, pairs[code_col] == by_code["_cv"], "left"))
    return out.select(name_col, code_col,
                      F.coalesce("name_rows", F.lit(0)).cast("bigint").alias("name_rows"),
                      F.coalesce("code_rows", F.lit(0)).cast("bigint").alias("code_rows"))


def orphans(df: DataFrame, c: str, parent: DataFrame, parent_col: str, out: str = "rows") -> DataFrame:
    """Distinct non-NULL values of ``c`` with no equal value in
    ``parent.parent_col``, with their row counts. Both sides are reduced to
    distinct values before the anti-join."""
    counts = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias(out))
    known = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return counts.join(known, counts[c] == known["_v"], "left_anti")


def classify(df: DataFrame, c: str, classes: list[tuple[str, str]], missing: str, other: str,
             out: str = "rows") -> DataFrame:
    """Count rows per class of ``c``: classes are (label, full-match regex)
    tried in order; NULL is ``missing`` and anything else ``other``. Every
    class appears, zero counts included."""
    label = F.when(F.col(c).isNull(), F.lit(missing))
    for name, pattern in classes:
        label = label.when(F.col(c).rlike(f"^(?:{pattern})\\z"), F.lit(name))
    label = label.otherwise(F.lit(other))
    labels = [n for n, _ in classes] + [missing, other]
    agg = df.agg(*[F.count_if(label == F.lit(n)).alias(f"_c{i}") for i, n in enumerate(labels)])
    entries = F.array(*[F.struct(F.lit(n).alias("layout"), F.col(f"_c{i}").alias(out))
                        for i, n in enumerate(labels)])
    return agg.select(F.inline(entries))
