"""Inspection queries: rows showing one kind of defect, and small top-k
reports. Filters are kept as bare predicates so they reach the Parquet scan.
Unlike rule flags, these use plain WHERE semantics: a NULL test drops the
row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcheck.functions.predicates import ColumnLike, as_col


def find_missing(df: DataFrame, c: ColumnLike) -> DataFrame:
    """Completeness: rows where the column is NULL (empty strings are not)."""
    return df.filter(as_col(c).isNull())


def find_overlong(df: DataFrame, c: ColumnLike, width: int) -> DataFrame:
    """Validity: rows whose value, as plain text, is longer than ``width``
    characters (a minus sign counts). NULLs are not returned."""
    return df.filter(F.length(as_col(c).cast("string")) > width)


def find_excess_scale(df: DataFrame, c: ColumnLike, places: int) -> DataFrame:
    """Precision: rows whose value changes when rounded half-up to ``places``
    decimals. NULLs are not returned; NaN equals itself."""
    x = as_col(c)
    return df.filter(x != F.round(x, places))


def find_records(df: DataFrame, c: ColumnLike, value) -> DataFrame:
    """Consistency: every row whose key equals ``value`` exactly."""
    return df.filter(as_col(c) == F.lit(value))


def find_false(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where the predicate is TRUE, written as a rule's negation (for
    instance ``age <= 0``); rows where it is NULL are left out."""
    return df.filter(F.expr(predicate) if isinstance(predicate, str) else predicate)


def find_failing(df: DataFrame, rule_passed: Column) -> DataFrame:
    """Rows failing a rule, a NULL result counting as failing."""
    return df.filter(~rule_passed)


def first_rows(df: DataFrame, n: int = 5, order_by: list[Column] | None = None) -> DataFrame:
    """Up to ``n`` rows, in the given total order when one is passed (then a
    top-k without a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_keys(df: DataFrame, key: str, n: int = 5, out: str = "count") -> DataFrame:
    """The ``n`` most frequent values of ``key`` with their row counts; NULL
    is one group. Ties by key ascending, NULL last."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.orderBy(F.col(out).desc(), F.col(key).asc_nulls_last()).limit(n)


def top_outliers(df: DataFrame, c: str, above, n: int = 5, tie_break: list[str] | None = None) -> DataFrame:
    """The ``n`` rows with the largest values of ``c`` strictly above ``above``;
    ties broken by ``tie_break`` ascending, NULLs first."""
    order = [F.col(c).desc()] + [F.col(t).asc_nulls_first() for t in (tie_break or [])]
    return df.filter(F.col(c) > F.lit(above)).orderBy(*order).limit(n)
