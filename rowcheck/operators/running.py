"""Running totals over long ordered groups, and what follows from them: overlaps in time and drift of distributions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, keys: list[str], part: str, order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add, for each output name in ``sums``, the running total of a column within its group.

    ``part`` cuts a group into stretches that follow each other in ``order``.
    Rows are added up within stretches, and each stretch starts from the total of
    those before it, so a long group is spread over as many tasks as it has
    stretches. Keys and parts must not be NULL."""
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys, part).agg(*[F.sum(c).alias(f"_sum_{out}") for out, c in sums.items()])
    starts = totals.select(*keys, part, *[F.coalesce(F.sum(f"_sum_{out}").over(before), F.lit(0)).alias(f"_from_{out}") for out in sums])
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = df.withColumns({out: F.sum(c).over(inside) for out, c in sums.items()}).join(starts, [*keys, part])
    return placed.select(*df.columns, *[(F.col(out) + F.col(f"_from_{out}")).alias(out) for out in sums])


def overlapping(df: DataFrame, key: str, group: str, start: str, end: str, out: str) -> DataFrame:
    """Rows whose time span overlaps that of another row of their group, with how many it overlaps.

    ``df`` has one row per ``key`` and spans with ``start`` before ``end``; one
    that starts just when another ends does not overlap it. Of the spans that
    start before a row's end, all overlap it but those that end by its start, so
    two running totals give the number, without a join of the group with
    itself."""
    points = df.select("*", F.inline(F.array(F.struct(F.col(end).alias("_at"), F.lit(0).alias("_opens"), F.lit(1).alias("_closes")),
                                             F.struct(F.col(start).alias("_at"), F.lit(1).alias("_opens"), F.lit(0).alias("_closes")))))
    points = points.withColumn("_day", F.to_date("_at"))
    # At equal times ends come first.
    counted = running_totals(points, [group], "_day", ["_at", "_opens"], {"_opened": "_opens", "_closed": "_closes"})
    others = F.sum(F.when(F.col("_closes") == 1, F.col("_opened")).otherwise(-F.col("_closed"))) - 1
    return counted.groupBy(key, group, start, end).agg(others.alias(out)).filter(F.col(out) > 0)


CUTS = 256


def monthly_drift(df: DataFrame, columns: list[str], at: str) -> DataFrame:
    """How far each column's distribution moved from one calendar month of ``at`` to the next.

    Output: column_name, arrival_month, month_values, previous_values and drift,
    the greatest difference between the two months' shares of values up to any
    number (NULL without values in the month before). NULL and NaN are no values.

    Values are counted first, so frequent ones are one row. The running shares
    are added up in ranges of values, cut at approximate quantiles."""
    month = F.trunc(at, "month")
    values = df.select(month.alias("_month"), F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_value")) for c in columns])))
    values = values.filter(F.col("_value").isNotNull() & ~F.isnan("_value")).withColumn("_value", F.col("_value") + F.lit(0.0))
    steps = [k / CUTS for k in range(1, CUTS)]
    cuts = df.agg(*[F.percentile_approx(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")), steps, 10_000).alias(c) for c in columns]).first()
    ranges = [F.when(F.col("column_name") == c, F.size(F.filter(F.array(*[F.lit(v) for v in sorted(set(cuts[c] or []))]).cast("array<double>"), lambda v: v < F.col("_value"))))
              for c in columns]
    counts = values.groupBy("column_name", "_month", "_value").agg(F.count(F.lit(1)).alias("_n"))
    # Every count serves its own month, and the next one as the month before.
    both = counts.select("column_name", "_value", F.inline(F.array(
        F.struct(F.col("_month").alias("arrival_month"), F.col("_n").alias("_now"), F.lit(0).cast("bigint").alias("_past")),
        F.struct(F.add_months("_month", 1).alias("arrival_month"), F.lit(0).cast("bigint").alias("_now"), F.col("_n").alias("_past")))))
    keys = ["column_name", "arrival_month"]
    merged = both.groupBy(*keys, "_value").agg(F.sum("_now").alias("_now"), F.sum("_past").alias("_past")).withColumn("_range", reduce(lambda a, b: F.coalesce(a, b), ranges))
    totals = merged.groupBy(*keys).agg(F.sum("_now").alias("month_values"), F.sum("_past").alias("previous_values")).filter("month_values > 0")
    shares = running_totals(merged, keys, "_range", ["_value"], {"_upto": "_now", "_before": "_past"}).join(totals, keys)
    gap = F.abs(F.col("_upto") / F.col("month_values") - F.try_divide("_before", "previous_values"))
    return shares.groupBy(*keys, "month_values", "previous_values").agg(F.max(gap).alias("drift"))
