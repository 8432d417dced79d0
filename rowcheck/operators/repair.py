"""Repairs of values whose right form is certain. Each settles in one pass: repairing again changes nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcheck.operators.profile import normalized_name


def in_order(earlier: str, later: str) -> dict[str, Column]:
    """Two columns of times, exchanged where the later one is before the earlier one."""
    swapped = F.col(later) < F.col(earlier)
    return {earlier: F.when(swapped, F.col(later)).otherwise(F.col(earlier)),
            later: F.when(swapped, F.col(earlier)).otherwise(F.col(later))}


def tidy_spaces(c: str) -> Column:
    """Without spaces at the ends and with single ones inside; other white space stays."""
    return F.trim(F.regexp_replace(c, " +", " "))


def ten_digits(c: str) -> Column:
    """A phone number as its ten digits, without layout and a leading +1; others stay as they are."""
    bare = F.regexp_replace(F.translate(c, " ()-.", ""), r"^\+1", "")
    return F.when(bare.rlike(r"^[0-9]{10}\z"), bare).otherwise(F.col(c))


def spelling_corrections(values: DataFrame, c: str, known: DataFrame, known_col: str) -> DataFrame:
    """Values of ``c`` that ``known`` lacks but for spelling: ``c`` and right.

    A value is corrected only if exactly one known spelling differs from it in
    nothing but letter case and white space. Both sides are reduced to distinct
    values first."""
    spellings = known.select(F.col(known_col).alias("right")).filter("right IS NOT NULL").distinct()
    single = (spellings.groupBy(normalized_name("right").alias("_key"))
                       .agg(F.min("right").alias("right"), F.count(F.lit(1)).alias("_n")).filter("_n = 1"))
    used = values.select(c).filter(F.col(c).isNotNull()).distinct()
    wrong = used.join(spellings, F.col(c) == F.col("right"), "left_anti")
    return wrong.join(single, normalized_name(c) == F.col("_key")).select(c, "right")


def with_codes(df: DataFrame, c: str, lookup: DataFrame, name: str, code: str) -> DataFrame:
    """``c`` as the code of the lookup row whose name or code it equals, ignoring letter case and outer spaces.

    Of several codes the least is taken; a value without one stays as it is."""
    def bare(x: Column | str) -> Column:
        return F.lower(F.trim(x))

    keys = F.explode(F.array(bare(name), bare(code))).alias("_key")
    codes = lookup.filter(F.col(code).isNotNull()).select(keys, F.col(code).alias("_code")).groupBy("_key").agg(F.min("_code").alias("_code"))
    joined = df.join(codes, bare(df[c]) == codes["_key"], "left")
    return joined.select(*[F.coalesce("_code", df[x]).alias(x) if x == c else df[x] for x in df.columns])
