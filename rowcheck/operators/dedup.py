"""Duplicate detection and version selection for keyed, re-delivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_duplicates(df: DataFrame, out: str = "copies") -> DataFrame:
    """Groups of rows equal in every column (NULL equals NULL, NaN equals NaN)
    with at least two rows, and their row count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out)).filter(F.col(out) >= 2)


def _pick_version(df: DataFrame, key: str, order: list[str], latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c != key]
    ordered = order + [c for c in rest if c not in order]
    pick = F.max if latest else F.min
    agg = df.groupBy(key).agg(pick(F.struct(*[F.col(c) for c in ordered])).alias("_v"))
    return agg.select(key, *[F.col(f"_v.{c}").alias(c) for c in rest]).select(*df.columns)


def latest_version(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the greatest in ``order`` compared left to right
    (then the remaining columns), NULL lowest, NaN highest, strings by bytes.
    A max over a struct is a partial aggregation, so repeated keys shrink
    before the shuffle."""
    return _pick_version(df, key, order, latest=True)


def first_version(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the least in ``order`` (see ``latest_version``)."""
    return _pick_version(df, key, order, latest=False)
